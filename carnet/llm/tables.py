"""Access to the corpus tables, which lie beside the contact-base tables under one root folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored corpus table ``name`` (``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_row(docs: DataFrame) -> DataFrame:
    """``row`` (all columns as given), ``doc_id`` and ``text`` (null: empty).

    Operators add their own columns beside these three, so a column of the input may have any name.
    """
    return docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def settled(df: DataFrame) -> DataFrame:
    """``df`` as it is, but its columns are computed before any later filter.

    Otherwise the optimizer would copy the long expressions behind a column into a filter on it, once for each use.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def where_computed(df: DataFrame, flag: Column) -> DataFrame:
    """The rows for which ``flag``, made from columns that long expressions compute, is true.

    A plain filter would be moved below those expressions, with copies of them all inside it. It can't be
    moved past a row number that it also reads.
    """
    return df.withColumn("row_number", F.monotonically_increasing_id()).where(flag & (F.col("row_number") >= 0)).drop("row_number")
