"""Counts over whole texts, as built-in SQL expressions.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 3


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def with_words(df: DataFrame) -> DataFrame:
    """Adds ``words``, the words of ``text`` in order."""
    return df.withColumn("words", F.array_remove(F.split("text", BLANKS), ""))


def with_word_counts(df: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` to a table with ``words``.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line; ``n_repeat_words`` counts the
    words inside three-word windows that occur at least twice in the text, the first occurrence included.
    Windows are sorted by hash inside the row, so equal ones are neighbours and nothing is shuffled.
    """
    n = F.size("words")
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.struct(
            F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")
        ),
    )
    return (
        df.withColumn("n_words", n.cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long"))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("windows", F.when(n >= WINDOW, F.sort_array(windows)))
        .withColumn(
            "repeated",
            F.filter(
                "windows",
                lambda w, i: (w.hash == F.get("windows", i + 1).hash)
                | ((i > 0) & (w.hash == F.get("windows", F.greatest(i - 1, F.lit(0))).hash)),
            ),
        )
        .withColumn("starts", F.sort_array(F.col("repeated").at))
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                total(F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.get("starts", i + 1) - at))),
                F.lit(0).cast("long"),
            ),
        )
        .drop("lines", "windows", "repeated", "starts")
    )


def with_character_classes(df: DataFrame) -> DataFrame:
    """Adds ``classes``: counts of small letters, other letters, blanks, digits, punctuation and other characters.

    Each step removes one class from what the step before left, so only the first reads the whole text.
    """
    kinds = (r"\p{Ll}+", r"\p{L}+", r"\s+", r"\p{Nd}+", r"[.,;:!?'\"()\-]+")
    df = df.withColumn("left0", F.col("text"))
    for i, kind in enumerate(kinds):
        df = df.withColumn(f"left{i + 1}", F.regexp_replace(f"left{i}", kind, ""))
    counts = [F.length(f"left{i}") - F.length(f"left{i + 1}") for i in range(len(kinds))]
    df = df.withColumn("classes", F.array(*counts, F.length(f"left{len(kinds)}")))
    return df.drop(*[f"left{i}" for i in range(len(kinds) + 1)])
