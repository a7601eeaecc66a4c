"""Drops lines that many documents share, such as menus, notices and footers, and keeps one copy of each.

Documents are cut into lines with their positions. A line's key, its text without outer blanks and in lower
case, is hashed, and the documents of each hash are counted. Lines of hashes over the threshold go, and what
is left of a document is put together again by position.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm.tables import read
from carnet.plans.common import run_folder, written

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5


def lower_ascii(line: Column) -> Column:
    """``line`` with A-Z in lower case and every other letter as it is."""
    plain = F.octet_length(line) == F.char_length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Where lines of at least ``min_chars`` characters lie: ``doc_id, version, at`` and the ``line``'s 128-bit hash.

    ``version`` tells texts apart that share a ``doc_id``.
    """
    lines = docs.select(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))).alias("at", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
    key = lower_ascii(F.col("line"))
    return trimmed.select("doc_id", "version", "at", F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")).alias("line"))


def common_line_places(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """``doc_id, version`` and the positions ``places`` of the lines to drop there.

    Counts are summed up before they are shuffled. The tables written on the way let Spark see how large the
    joined sides are: small ones are broadcast, and a line found everywhere is split among tasks otherwise.
    """
    folder = run_folder(docs.sparkSession, "line-dedup")
    lines = written(long_lines(docs, min_chars), f"{folder}/lines")
    # Within a struct, a missing id counts as a document of its own.
    holders = lines.groupBy("line").agg(F.count_distinct(F.struct("doc_id")).alias("documents"), F.max("doc_id").alias("keeper"))
    common = written(holders.where(F.col("documents") >= min_documents).select("line", "keeper"), f"{folder}/common")
    surplus = lines.join(common, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return written(surplus.groupBy("doc_id", "version").agg(F.collect_set("at").alias("places")), f"{folder}/places")


def without_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The columns of ``docs`` as ``row``, with ``n_lines`` (before dropping), ``n_dropped`` and the ``text`` that stays.

    A line whose key has ``min_chars`` characters and stands in ``min_documents`` documents stays only in the
    document with the largest ``doc_id`` among them, there as often as it occurs. Null and empty texts are one
    empty line. Rows that share a ``doc_id`` count as one document, and so do all rows without one, which
    never keep a shared line. An empty table gives no rows.
    """
    places = common_line_places(docs, min_documents, min_chars)
    same = docs["doc_id"].eqNullSafe(places["doc_id"]) & (F.xxhash64(docs["text"]) == places["version"])
    found = docs.join(places, same, "left").select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), places["places"])
    cut = found.withColumn("lines", text_lines(F.col("row.text")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    rest = F.when(F.size("lines") == F.size("places"), "").otherwise(F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n"))
    return cut.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(rest).alias("text"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before dropping, dropped lines and a checksum of the text that stays, for each document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return without_common_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
