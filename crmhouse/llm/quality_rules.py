"""Quality rules: a table of thresholds compiled into Spark projections, without user functions."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on are this at from an "
    "der die das und den von zu mit sich des auf ist im dem nicht ein eine "
    "le la les de et des en un une du que est pour qui dans par sur au "
    "el los las y del se por con su para al lo como"
).split()


class Threshold(NamedTuple):
    """A text fails if the measure lies outside lowest..highest; None leaves a side open."""

    measure: str
    lowest: float | None
    highest: float | None


THRESHOLDS = (
    Threshold("chars_per_word", 2.0, 15.0),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("exclamations_per_word", None, 0.2),
    Threshold("stop_word_share", 0.04, None),
    Threshold("repeated_line_share", None, 0.4),
    Threshold("stuttered_word_share", None, 0.2),
)


def _repeated_words(windows: str, ranked: str) -> Column:
    """How many words lie in windows found twice or more, from the windows sorted by hash."""

    def again(window: Column, i: Column) -> Column:
        near = [F.get(ranked, i + step)["hash"] for step in (-1, 1)]
        return F.when(reduce(Column.__or__, [F.coalesce(n == window["hash"], F.lit(False)) for n in near]), window["place"])

    places = F.sort_array(F.array_compact(F.transform(ranked, again)))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda sum_, place: F.struct(
            (sum_["words"] + WINDOW - F.greatest(F.lit(0), sum_["end"] - place)).alias("words"),
            (place + WINDOW).alias("end"),
        ),
        lambda sum_: sum_["words"],
    )
    return F.when(F.col(ranked).isNull(), 0).otherwise(covered).cast("long")


def judge_quality(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Measures and verdict of every text; the input row is nested as ``row``, so names can't clash.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, failed_rules
    (measures outside their thresholds) and kept. A null or empty text has no words and fails.
    Repeated rows are judged alike; an empty table gives an empty result. Windows of words are
    compared by 64-bit hashes. Each step is its own projection, so Spark computes the arrays once.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACES}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select(F.struct("*").alias("row")).select("row", text.alias("text"), words.alias("words"), lines.alias("lines"))
    counted = split.select(
        "row",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).alias("n_exclamations"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))).alias("n_stop_words"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    last = F.size("hashes") - WINDOW
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    windows = counted.select(
        *[c for c in counted.columns if c != "hashes"],
        F.size(F.filter("hashes", lambda x, i: x == F.get("hashes", i - 1))).alias("n_stuttered"),
        F.when(last > 0, F.transform(F.sequence(F.lit(0), last), window)).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
    ranked = windows.select(
        *[c for c in windows.columns if c != "windows"], F.when(repeats, F.sort_array(placed)).alias("ranked")
    )
    n = F.col("n_words").cast("long")
    measured = ranked.select(
        "row",
        n.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        _repeated_words("windows", "ranked").alias("n_repeat_words"),
        F.try_divide("word_chars", n).alias("chars_per_word"),
        F.try_divide("n_symbols", n).alias("symbols_per_word"),
        F.try_divide("n_exclamations", n).alias("exclamations_per_word"),
        F.try_divide("n_stop_words", n).alias("stop_word_share"),
        F.try_divide("n_dup_lines", "n_lines").alias("repeated_line_share"),
        F.try_divide("n_stuttered", n).alias("stuttered_word_share"),
    )
    judged = (
        measured.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("failed_rules", failed_rules(thresholds))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
    # Besides its use, an observed metric keeps a later filter on the verdict above these projections.
    # Pushed below them, it would repeat every expression inside every other.
    return judged.observe("quality_rules", F.count("*").alias("judged"), F.count_if("kept").alias("kept"))


def failed_rules(thresholds: tuple[Threshold, ...]) -> Column:
    """The names of the measures outside their thresholds, as one array expression; null passes."""
    outside = []
    for measure, lowest, highest in thresholds:
        value, fails = F.col(measure), F.lit(False)
        if lowest is not None:
            fails = fails | (value < lowest)
        if highest is not None:
            fails = fails | (value > highest)
        outside.append(F.when(fails, F.lit(measure)))
    return F.array_compact(F.array(*outside)) if outside else F.array().cast("array<string>")
