"""Quality rules, classifiers, URL filter and token counts on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crmhouse.llm import quality_classifier, toxicity
from crmhouse.llm.quality_rules import judge_quality
from crmhouse.llm.tokens import TokenCounts, WordIds, count_tokens, single_token_strings
from crmhouse.llm.url_filter import LONGEST_WORD, UNWANTED, filter_urls, split_name

# Made-up texts: nulls, empty ones, repeats, odd white space, a special token, a very long one.
TEXTS = [
    None, "", " \t\n ", "one two", "a  b   c \n d ", "x<|endoftext|>y don't I'LL", "Été über 12 ½ 😀 z \x1c q",
    "the cat sat on the mat and looked at the dog in the garden of the house by the sea with some joy",
    "buy now cheap pills today ok go " * 9, "the word of it\nthe word of it\n\nthe word of it", "lang " * 30_000,
]


def _frame(spark, texts=TEXTS):
    rows = [(i, text, 1, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, row string")


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_plain_count(spark):
    rows = judge_quality(_frame(spark)).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == {i: _measures(text) for i, text in enumerate(TEXTS)}
    assert {r[0] for r in rows if r.kept} == {7}
    assert [r.doc_id for r in judge_quality(_frame(spark)).filter("kept").select("row.doc_id").collect()] == [7]
    assert judge_quality(_frame(spark, [])).count() == 0


def test_token_counts_and_ids_equal_the_library(spark):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    spaced, cased = Tokenizer.from_file(path), Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    counts, ids = TokenCounts(spaced, single_token_strings(spaced)), WordIds(cased)
    odd = [f"a{chr(c)}b {chr(c)}1 .{chr(c)} " for c in [*range(0x250), *range(0x2000, 0x2070), 0x3000, 0xFB01]]
    for text in [text or "" for text in TEXTS] + odd:
        assert counts.of_text(text) == len(spaced.encode(text, add_special_tokens=False).ids), text[:40]
        assert np.frombuffer(ids.of_text(text), "<u4").tolist() == cased.encode(text, add_special_tokens=False).ids, text[:40]
    rows = count_tokens(_frame(spark), path).collect()
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len((text or "").encode()) for i, text in enumerate(TEXTS)}


def _drawn(seed, extra, count=300, every=2):
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list("aeioulmnrst"), 5)) for _ in range(60)]
    return [" ".join(draw.choice(words, 40).tolist() + [str(draw.choice(extra))] * (i % every == 1)) for i in range(count)]


def test_quality_classifier_on_held_out_texts(spark):
    texts = _drawn(1, ["!! !! !! !! !!"])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(1000, 1), (3, None)], "doc_id long, label int")
    docs = _frame(spark, texts + [None, ""])
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, labels)).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300)]) > 0.95
    assert quality_classifier.score(pa.array(["a"]), quality_classifier.train([], np.zeros(0)))[0] == 0.5


def test_toxicity_finds_unseen_spellings(spark):
    # Mild made-up insults; the held-out spellings occur in no training text.
    texts = _drawn(2, ["stupidhead", "stupidface"], 1500, 8)
    labels = spark.createDataFrame([(i, int(i % 8 == 1)) for i in range(1500)], "doc_id long, label int")
    docs = _frame(spark, texts)
    model = toxicity.learn_toxicity(docs, labels)
    unseen = toxicity.score(["stupidheads " + texts[0], "so stupidfaced " + texts[2]], *model)
    clean = toxicity.score([*texts[0:300:2], None, "", "12 !"], *model)
    assert unseen.min() > clean.max() and (clean < 0.5).all()
    assert toxicity.score_toxicity(docs, model).count() == 1500


def test_url_filter(spark):
    assert split_name("cheappills", {"cheap": 9, "pills": 5, "che": 1}, 15) == ["cheap", "pills"]
    urls = {
        1: "http://www.Example.com/en/1?x", 2: "https://blog.example.com/en/", 3: "http://a.net/es/", 4: "http://a.com", 5: None,
        6: "no url", 7: "http://casinowin.org/x#y", 8: "http://garden.org/", 9: "http://garden.org/", 10: "http://casino-win.org/",
    }
    urls |= {k: "http://casino-win.org/" for k in range(20, 26)}
    pages = spark.createDataFrame([(k, v, "html") for k, v in [*urls.items(), (8, urls[8])]], "page_id long, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert (rows[2].rule, rows[2].verdict, rows[3].rule, rows[4].rule) == ("example.com/en/", "block", "net/es/", None)
    assert (rows[5].host, rows[5].path, rows[6].host) == ("", "", "") and rows[7].path == "/x"
    assert [rows[k].verdict for k in (7, 10, 8)] == ["block", "block", "allow"]
    assert filter_urls(pages).count() == 17 and filter_urls(pages.limit(0)).count() == 0


def test_url_filter_knows_inflected_words(spark):
    urls = ["http://free-bets.org/en/"] * 6 + ["http://green-garden.org/en/"] * 6
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.verdict for r in filter_urls(pages).orderBy("page_id").collect()] == ["block"] * 6 + ["allow"] * 6


def test_url_verdicts_equal_a_plain_naive_bayes(spark):
    draw = random.Random(8)
    plain, shady = ["garden", "green", "tea", "book", "house", "far"], ["casino", "win", "jackpot", "bets", "luck"]
    urls = []
    for i in range(400):
        words = draw.choices(shady if i % 3 == 0 else plain, k=3) + draw.choices(plain, k=1)
        host = draw.choice(["-", ""]).join(words[:2])
        urls.append(f"http://{host}.org/{words[2]}/{words[2]}/{words[3]}{i % 7}")
    names = [re.findall("[a-z]+", u[7:].replace(".org", " ", 1)) for u in urls]
    sure = [w for u in urls for w in re.findall("[a-z]+", (u[7:].split(".org")[0] if "-" in u else "") + " " + u.split(".org")[1])]
    counts = Counter(w for w in sure if 3 <= len(w) <= LONGEST_WORD)
    counts |= {w: 1 for w in UNWANTED if w not in counts}
    words = [[w for n in own for w in split_name(n, counts, sum(counts.values())) if w in counts] for own in names]
    bad = [not set(UNWANTED).isdisjoint(w) for w in words]
    seen = [Counter(w for own, b in zip(words, bad, strict=True) if b == side for w in own) for side in (True, False)]
    known = set(seen[0]) | set(seen[1])
    sums = [sum(s.values()) + len(known) + 1 for s in seen]
    prior = math.log((sum(bad) + 1) / (len(bad) - sum(bad) + 1))
    odds = [prior + sum(math.log((seen[0][w] + 1) / sums[0]) - math.log((seen[1][w] + 1) / sums[1]) for w in own) for own in words]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in filter_urls(pages, rules=()).collect()}
    assert found == {i: "block" if x > 0 else "allow" for i, x in enumerate(odds)}
    assert len({found[i] for i in range(400) if not bad[i]}) == 2  # shady words are found without a listed one
