"""Near duplicates, repeated passages, decontamination, packing and surrogates on small made-up texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each
from crmhouse.llm.components import connected_components
from crmhouse.llm.decontamination import common_subsequence, find_leaks
from crmhouse.llm.near_duplicates import near_duplicates
from crmhouse.llm.packing import OpenSequences, pack_documents
from crmhouse.llm.repeated_passages import repeated_passages
from crmhouse.llm.surrogates import replace_personal_data


def _prose(draw, count):
    return [draw.choice("ka le mi no pu ra so ti".split()) + str(draw.randrange(400)) for _ in range(count)]


def _frame(spark, texts, first=0):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts, first)], "doc_id long, text string, bands string")


def test_components_of_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 300), (5, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, shingle, percent):
    draw, texts = random.Random(4), [None, "", " ", "one", "One", "one two", "one two"]
    for _ in range(8):
        base = _prose(draw, draw.randrange(10, 200))
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            words = list(base)
            for _ in range(changes):
                words[draw.randrange(len(words))] = "new" + str(draw.random())
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = min(label[i], label[j])
    docs = _frame(spark, texts)
    rows = near_duplicates(docs, shingle, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)
    }


def test_repeated_passages_survive_insertions(spark):
    draw = random.Random(5)
    shared = _prose(draw, 60)
    texts = [" ".join(_prose(draw, before) + shared + _prose(draw, 30)) for before in (0, 3, 50)]
    texts += [" ".join(_prose(draw, 300)), " ".join(shared[:8] + _prose(draw, 90)), None, ""]
    rows = {r.doc_id: r for r in repeated_passages(_frame(spark, texts)).collect()}
    assert set(rows) == {0, 1, 2} and [rows[i].removed for i in range(3)] == [False, True, True]
    assert rows[2].start_word >= 50 and rows[2].end_word <= 110 and {r.first_doc_id for r in rows.values()} == {0}
    assert repeated_passages(_frame(spark, [])).count() == 0


def test_phrases_from_several_documents_are_no_passage(spark):
    # Made-up texts: any 19 neighbouring words of the last one stand in some other text, but no 20 do.
    draw = random.Random(8)
    whole = _prose(draw, 80)
    texts = [" ".join(_prose(draw, 20) + whole[i : i + 19] + _prose(draw, 20)) for i in range(62)] + [" ".join(whole)]
    assert repeated_passages(_frame(spark, texts)).count() == 0
    same = " ".join(["again"] * 100)
    assert [(r.start_word, r.end_word) for r in repeated_passages(_frame(spark, [same, same])).collect()] == [(0, 100)] * 2


def test_passages_of_fifty_words_equal_brute_force(spark):
    # Made-up texts with text ids: every third pair shares 50 words or more, the others at most 19.
    draw, texts, sharing = random.Random(9), [], set()
    for pair in range(60):
        shared = _prose(draw, draw.randrange(50, 90) if pair % 3 == 0 else draw.randrange(20))
        sharing |= {f"d{2 * pair:03}", f"d{2 * pair + 1:03}"} if pair % 3 == 0 else set()
        texts += [" ".join(_prose(draw, draw.randrange(80)) + shared + _prose(draw, draw.randrange(80))) for _ in range(2)]
    texts.append(" ".join(_prose(draw, 60_000)))
    docs = spark.createDataFrame([(f"d{i:03}", text) for i, text in enumerate(texts)], "doc_id string, text string")
    rows = repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == sharing
    words = {f"d{i:03}": text.split() for i, text in enumerate(texts)}
    for r in rows:
        passage = " ".join(words[r.doc_id][r.start_word : r.end_word])
        assert sum(passage in text for text in texts) == 2 and r.n_words >= 20


def test_leaks_of_a_large_benchmark_are_all_found(spark):
    # Made-up passages with text ids, more than share one latent space; after every seventh word another is put in.
    draw = random.Random(10)
    items = [_prose(draw, draw.randrange(15, 50)) for _ in range(600)]
    benchmark = spark.createDataFrame([(f"q{i}", " ".join(w)) for i, w in enumerate(items)] + [(None, " ".join(items[0]))], "item_id string, text string")
    texts = [" ".join(_prose(draw, 60) + [w if k % 7 else w + " other" for k, w in enumerate(items[i])] + _prose(draw, 60)) for i in range(0, 600, 3)]
    texts += [" ".join(_prose(draw, 150)) for _ in range(100)]
    found = {(r.doc_id, r.item_id) for r in find_leaks(_frame(spark, texts), benchmark).collect()}
    assert found == {(i, f"q{3 * i}") for i in range(200)} | {(0, None)}


def test_leaks_are_found_when_reworded(spark):
    draw = random.Random(6)
    items = [_prose(draw, size) for size in (15, 30, 60, 20)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, " .")], "item_id long, text string")
    reworded = [w if k % 6 else "other" for k, w in enumerate(items[1])]
    texts = [" ".join(_prose(draw, 100) + part + _prose(draw, 100)) for part in (items[0], reworded, items[2], [])]
    texts += [" ".join(items[3]).upper() + "!!", None, "", " ".join(draw.sample(items[2], 60))]
    found = {(r.doc_id, r.item_id) for r in find_leaks(_frame(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (4, 3)}
    answered = benchmark.selectExpr("*", "case item_id when 0 then 'absent' end as answer")
    assert {(r.doc_id, r.item_id) for r in find_leaks(_frame(spark, texts), answered).collect()} == found - {(0, 0)}
    assert find_leaks(_frame(spark, texts), benchmark.limit(0)).count() == 0
    assert common_subsequence(np.array([1, 2, 3, 2]), np.array([2, 1, 3, 3, 2])) == 3


def test_packing_is_gapless_and_near_the_least(spark):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(7)
    texts = [None, "", "same", "same"] + [" ".join(_prose(draw, draw.randrange(1, 60))) for _ in range(80)]
    rows = pack_documents(_frame(spark, texts), path, size=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (at, len(ids[at : at + 64]), zlib.crc32(np.array(ids[at : at + 64], "<u4").tobytes())) for at in range(0, len(ids), 64)
        ]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len({r.sequence_id for r in rows}) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    few = OpenSequences(10, most=1)
    assert [few.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0)]


def test_surrogates_keep_type_format_and_identity(spark):
    # Made-up people and numbers; the second card fails its check digit and 10.0.0.300 is no address.
    texts = [
        "Mr. John Smith met Mrs. Anna Smith; Mr. Smith wrote to a.b1@mail.example.com, not b.a1@mail.example.com.",
        "Господин Иван Петров, 4111 1111 1111 1111, 4111111111111112, 10.0.0.300, 10.0.0.3.",
        "call +1 (743) 555-3824 or a.b1@mail.example.com", None, "", "nothing to hide 1234",
    ]
    rows = {r.doc_id: r for r in replace_personal_data(_frame(spark, texts), "key").select("row.*", "n_replaced").collect()}
    assert [rows[i].n_replaced for i in range(6)] == [5, 3, 2, 0, 0, 0] and [rows[i].text for i in (3, 4, 5)] == texts[3:]
    words = rows[0].text.split()
    assert words[2] == words[6].rstrip(";") == words[8] != "Smith" and words[11][:-1] == rows[2].text.split()[-1] != words[13]
    assert "4111111111111112, 10.0.0.300" in rows[1].text and "10.0.0.3." not in rows[1].text and "Петров" not in rows[1].text
    card = [int(c) for c in rows[1].text.split(", ")[1] if c.isdigit()][::-1]
    assert (sum(card[::2]) + sum(sum(divmod(2 * n, 10)) for n in card[1::2])) % 10 == 0
    assert replace_personal_data(_frame(spark, []), "key").count() == 0


def test_clashing_surrogates_are_drawn_anew(spark):
    # 1200 made-up addresses of four letters, close enough for some to clash at first.
    names = [a + b + c for a in "abcdefghijkl" for b in "abcdefghij" for c in "abcdefghij"]
    docs = _frame(spark, [f"{name}@x.org" for name in names])
    new = [r.text for r in replace_personal_data(docs, "key").select("row.text").collect()]
    assert len(set(new)) == len(names) and not set(new) & {f"{name}@x.org" for name in names}


def test_surrogates_cover_national_phones_untitled_names_and_any_secret(spark):
    # Made-up numbers, people and a made-up key without three digits in a row.
    phones = [
        "+49 30 12345678", "+33 1 23 45 67 89", "+34 612 345 678", "212 555 1234", "+12125551234", "030 12345678", "01 23 45 67 89",
        "612 345 678", "+49 (0)171 1234567", "0049 30 12345678", "0171/1234567", "2125551234",
    ]
    kept = ["12 345 678 901 people", "on 01.02.2023 12:30", "700 000 000 stars", "2023-01-15 10:20", "1700000000 s", "3.14159265358"]
    secret = "ab1c" * 8
    people = "Mr John Smith's car. John Smith left; Smith, John and Smithers stayed. Miss Ann Lee saw Lee."
    rows = {r.doc_id: r for r in replace_personal_data(_frame(spark, [*phones, *kept, secret, people]), "key").select("row.*", "n_replaced").collect()}
    for i, phone in enumerate(phones):
        new = rows[i].text
        assert new != phone and [c.isdigit() or c for c in new] == [c.isdigit() or c for c in phone], (phone, new)
    assert [rows[len(phones) + i].text for i in range(len(kept))] == kept
    assert rows[len(phones) + len(kept)].text != secret
    words = rows[len(phones) + len(kept) + 1].text.replace("'s", "").replace(";", "").replace(",", "").replace(".", "").split()
    first, family = words[1:3]
    assert not {"John", "Smith", "Lee"} & set(words) and words[4:11] == [first, family, "left", family, first, "and", "Smithers"]


def test_one_person_or_number_keeps_one_surrogate_in_every_spelling(spark):
    # Made-up people and numbers, each written in two or three ways.
    texts = [
        "Mr Smith", "Mr SMITH", "+1 212 555 1234", "(212) 555-1234", "4111 1111 1111 1111", "4111111111111111", "Ann.Lee@Mail.example.com",
        "ann.lee@mail.example.com", "+49 (0)171 1234567", "0171/1234567", "ab1c" * 8, "AB1C" * 8, "Mr Adam Smith: SMITH",
    ]
    new = [r.text for r in replace_personal_data(_frame(spark, texts), "key").select("row.*").orderBy("doc_id").collect()]
    digits = ["".join(c for c in text if c.isdigit()) for text in new]
    assert new[1] == "Mr " + new[0][3:].upper() and digits[2] == "1" + digits[3] and digits[4] == digits[5]
    assert new[6].lower() == new[7] and new[6][0].isupper() and digits[8][3:] == digits[9][1:] and new[10].upper() == new[11]
    assert new[12].split()[2:] == [new[0][3:] + ":", new[0][3:].upper()]
    assert all(len(a) == len(b) and a != b for a, b in zip(new[2:12], texts[2:12], strict=True))


def test_names_are_found_by_common_first_names(spark):
    # Made-up people; places and single first names stay.
    texts = ["Then John Miller came. Miller and Jean-Pierre Blanc left.", "at John Street", "John is here", "Maria Elizabeth College", "Johnny Cash"]
    rows = {r.doc_id: r for r in replace_personal_data(_frame(spark, texts), "key").select("row.*", "n_replaced").collect()}
    assert [rows[i].text for i in range(1, 5)] == texts[1:] and rows[0].n_replaced == 3
    words = rows[0].text.replace(".", "").split()
    assert words[2] == words[4] and not {"John", "Miller", "Jean-Pierre", "Blanc"} & set(words)


def test_first_names_stay_distinct(spark):
    # 40 made-up first names, more than there are surrogates without a further syllable.
    names = [a + b for a in ("Ba", "Do", "Ke", "Lu") for b in ("ban", "den", "fin", "gor", "lan", "min", "nor", "rik", "sam", "tom")]
    docs = _frame(spark, [f"Mr {name} Smith" for name in names])
    new = {r.text for r in replace_personal_data(docs, "key").select("row.text").collect()}
    assert len(new) == len(names) and not {text.split()[1] for text in new} & set(names)


def test_one_of_each_keeps_every_text_without_duplicate(spark):
    # Made-up texts; some rows have no doc_id, and two different texts share one.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "blue", "green", "grey"))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, four), (7, four), (3, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r.text) == sorted([(None, one), (None, two), (7, three), (3, four)], key=lambda r: r[1])


def test_leaks_are_dropped_row_by_row(spark, tmp_path):
    # Made-up texts; the leaked one has no doc_id in one row and shares its id with a clean text in another.
    leaked, clean = (" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "blue"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, leaked), (5, leaked), (5, clean), (None, clean)], "doc_id long, text string")
    assert {tuple(r) for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {(5, clean), (None, clean)}


def test_a_model_still_fits_after_a_search_for_near_duplicates(spark):
    near_duplicates(_frame(spark, ["a b c d e f", "a b c d e f", "x y"])).count()
    rows = spark.range(40).select(F.col("id").cast("double").alias("x"), (F.col("id") > 20).cast("double").alias("label"))
    table = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    assert LogisticRegression().fit(table).transform(table).where("prediction = label").count() > 30
