"""Statistics of whole texts as Spark expressions, the basis of quality rules.

Words are runs of characters other than ASCII white space. Null texts count as
empty. Everything stays inside Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]


def _count_of(characters: str) -> Column:
    return F.length("text") - F.length(F.translate("text", characters, ""))


def _window_hashes() -> Column:
    """A hash of every window of ``WINDOW`` words, in order; none for shorter texts."""
    n_windows = F.greatest(F.size("words") - WINDOW + 1, F.lit(0))
    shifted = [F.slice("words", i + 1, n_windows).alias(f"w{i}") for i in range(WINDOW)]
    return F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window))


def _repeated_windows() -> Column:
    """Where the windows start whose hash occurs twice or more, from ``ordered``: sorted (hash, place) pairs."""
    nothing = F.array(F.lit(None).cast("struct<hash:bigint,place:int>"))
    others = F.size("ordered") - 1
    neighbours = F.arrays_zip(
        F.col("ordered").alias("own"),
        F.concat(nothing, F.slice("ordered", 1, others)).alias("before"),
        F.concat(F.slice("ordered", 2, others), nothing).alias("after"),
    )
    own = lambda w: w["own"]["hash"]
    twice = F.filter(neighbours, lambda w: own(w).eqNullSafe(w["before"]["hash"]) | own(w).eqNullSafe(w["after"]["hash"]))
    return F.sort_array(F.transform(twice, lambda w: w["own"]["place"]))


def _covered_words() -> Column:
    """How many words the windows that start at ``places`` cover together."""
    gaps = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(WINDOW)))


def with_text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of each row with the statistics of its whole text, all of type long.

    n_words; word_chars: characters in words; n_symbols: characters of
    ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in five-word windows that occur twice or more in the
    text, the first occurrence included; n_lines: lines with a word;
    n_capitals: characters from A to Z; n_marks: exclamation marks.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    worded = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = texts.select(
        "id",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.transform(worded, lambda line: F.xxhash64(line)).alias("lines"),
        _count_of(SYMBOLS).alias("n_symbols"),
        _count_of(CAPITALS).alias("n_capitals"),
        _count_of("!").alias("n_marks"),
    )
    counted = split.select(
        "id",
        "n_symbols",
        "n_capitals",
        "n_marks",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _window_hashes().alias("windows"),
    )
    # Only texts with a repeated window pay for sorting their windows.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    pairs = F.transform("windows", lambda value, place: F.struct(value.alias("hash"), place.alias("place")))
    plain = [F.col(c) for c in counted.columns if c != "windows"]
    ordered = counted.select(*plain, F.when(repeats, F.sort_array(pairs)).alias("ordered"))
    placed = ordered.select(*plain, F.when(F.col("ordered").isNotNull(), _repeated_windows()).alias("places"))
    repeated = F.when(F.col("places").isNotNull(), _covered_words()).otherwise(0)
    complete = placed.select(*plain, repeated.alias("n_repeat_words"))
    return complete.select(F.col("id").alias(id_column), *[F.col(c).cast("long").alias(c) for c in STATISTICS])
