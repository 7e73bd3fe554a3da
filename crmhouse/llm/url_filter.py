"""URL filter: listed rules first; else segmented host and path words judged by naive Bayes.

All counts and weights are Spark tables without a cap. Urls that consist of the same names are judged
once; a name is split with the words of its own substrings, which a join looks up.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmhouse.session import materialize

#: Words that mark a host as unwanted, in all their forms; the model learns from these which other words go with them.
UNWANTED = (
    "ads", "adult", "adults", "bet", "bets", "betting", "bettor", "bettors", "casino", "casinos", "pill", "pills", "porn", "porno", "porns",
    "poker", "pokers", "spam", "spammed", "spammer", "spammers", "spamming", "spams", "viagra", "warez", "xxx",
)
SHORTEST_WORD, LONGEST_WORD = 3, 24


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """page_id, host (A-Z lower-cased) and path of each url; both empty without ``://`` or a url."""
    url = F.coalesce("url", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), upper, upper.lower())
    return pages.select("page_id", host.alias("host"), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"))


def matching_rule(rules: tuple[Rule, ...], field: str) -> Column:
    """``field`` of the longest rule for the host or a parent domain whose path begins the url's; or null."""
    fits = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        value = rule.verdict if field == "verdict" else rule.host + rule.path
        own = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits.append(F.when(own & F.col("path").startswith(rule.path), F.lit(value)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words of a run-together name under a unigram model (Viterbi).

    ``counts`` has the known words and ``total`` the sum over all words. A stretch without known
    words stays one word, at a cost that grows with its length.
    """
    all_words = log(total + 1)
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = [(best[end - 1][0] + all_words + 3, end - 1)]
        for start in range(max(0, end - LONGEST_WORD), end):
            if n := counts.get(name[start:end]):
                ways.append((best[start][0] + all_words - log(n), start))
        best.append(min(ways))
    words, end, unknown = [], len(name), False
    while end:
        word = name[best[end][1] : end]
        if unknown and word not in counts:
            words[-1] = word + words[-1]
        else:
            words.append(word)
        unknown, end = word not in counts, best[end][1]
    return words[::-1]


def _letters(text: Column) -> Column:
    """The runs of letters a-z in a text, joined with spaces."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z]+", " "))


def _word_counts(urls: DataFrame, unwanted: tuple[str, ...]) -> DataFrame:
    """How often each word occurs where its ends show: in paths and in hyphenated parts of hosts."""
    hyphenated = F.array_join(F.filter(F.split("host", "[.]"), lambda name: name.contains("-")), " ")
    words = urls.select(F.explode(F.split(_letters(F.concat(hyphenated, F.lit(" "), F.col("path"))), " ")).alias("word"), F.lit(1).alias("n"))
    listed = urls.sparkSession.createDataFrame([(word, 0) for word in unwanted], "word string, n int")
    return words.filter(F.length("word").between(SHORTEST_WORD, LONGEST_WORD)).unionAll(listed).groupBy("word").agg(
        F.greatest(F.sum("n"), F.lit(1)).alias("n")
    )


def _split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) of distinct names, words without a count left out and repeated ones kept."""
    total = counts.agg(F.sum("n")).first()[0]
    starts = F.sequence(F.lit(1), F.length("name") - SHORTEST_WORD + 1)
    lengths = F.sequence(F.lit(SHORTEST_WORD), F.lit(LONGEST_WORD))
    long_enough = names.filter(F.length("name") >= SHORTEST_WORD)
    parts = long_enough.select("name", F.explode(starts).alias("start")).select("name", "start", F.explode(lengths).alias("size"))
    parts = parts.filter(F.col("start") + F.col("size") <= F.length("name") + 1)
    parts = parts.select("name", F.expr("substring(name, start, size)").alias("word")).distinct()
    # A name has at most 22 parts for each of its letters.
    known = parts.join(counts, "word").groupBy("name").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = []
            for name, own, n in zip(batch["name"], batch["words"], batch["counts"], strict=True):
                found = dict(zip(own, (int(x) for x in n), strict=True))
                words.append([w for w in split_name(name, found, total) if w in found])
            yield pd.DataFrame({"name": batch["name"], "words": words})

    return known.mapInPandas(split, "name string, words array<string>")


def _log_odds(seen: DataFrame) -> DataFrame:
    """How much each word speaks for blocking: multinomial naive Bayes with add-one smoothing."""
    sums = seen.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("allowed"), F.lit(0)), F.count("*")).first()
    all_blocked, all_allowed = sums[0] + sums[2] + 1, sums[1] + sums[2] + 1
    return seen.select("word", (F.log((F.col("blocked") + 1) / all_blocked) - F.log((F.col("allowed") + 1) / all_allowed)).alias("odds"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page, one row per input row.

    Word counts for the segmentation come from all paths and all hyphenated host names, which show
    where words end. Naive Bayes learns from all pages, those with an unwanted word in the url being
    its examples to block; a word that a url repeats counts as often. The host's last label is not
    looked at. A url without words is as likely to be blocked as pages are on the whole; null and
    malformed urls have none. Ties are allowed.
    """
    urls = with_host_and_path(pages)
    names = _letters(F.concat(F.regexp_replace("host", "[.]?[^.]*$", ""), F.lit(" "), F.col("path")))
    ruled = urls.select("*", names.alias("names"), matching_rule(rules, "name").alias("rule"), matching_rule(rules, "verdict").alias("listed"))
    kinds = materialize(ruled.groupBy("names").agg(F.count("*").alias("pages")), "url_kinds")
    counts = materialize(_word_counts(urls, unwanted), "url_words")
    each = kinds.select("names", "pages", F.explode(F.split("names", " ")).alias("name"))
    split = materialize(_split_names(each.select("name").distinct(), counts), "url_names")

    bad = F.arrays_overlap("words", F.array(*[F.lit(word) for word in unwanted]))
    worded = each.join(split, "name")
    marked = materialize(worded.filter(bad).select("names").distinct().withColumn("bad", F.lit(True)), "unwanted_urls")
    examples = worded.join(marked, "names", "left").select(F.explode("words").alias("word"), "pages", F.coalesce("bad", F.lit(False)).alias("bad"))
    seen = examples.groupBy("word").agg(
        F.sum(F.when(F.col("bad"), F.col("pages")).otherwise(0)).alias("blocked"), F.sum(F.when(F.col("bad"), 0).otherwise(F.col("pages"))).alias("allowed")
    )
    weights = materialize(_log_odds(materialize(seen, "word_examples")), "word_weights")
    of_names = split.select("name", F.explode("words").alias("word")).join(weights, "word").groupBy("name").agg(F.sum("odds").alias("odds"))
    scores = each.join(materialize(of_names, "name_weights"), "name").groupBy("names").agg(F.sum("odds").alias("odds"))
    blocked = kinds.join(marked, "names").agg(F.coalesce(F.sum("pages"), F.lit(0))).first()[0]
    prior = log((blocked + 1) / ((kinds.agg(F.sum("pages")).first()[0] or 0) - blocked + 1))
    judged = F.when(F.coalesce("odds", F.lit(0.0)) + prior > 0, "block").otherwise("allow")
    return ruled.join(materialize(scores, "url_scores"), "names", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", judged).alias("verdict")
    )
