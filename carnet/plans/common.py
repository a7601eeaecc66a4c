"""Access to the stored tables of a contact base held as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.session import run_folder, written
from carnet.sources.landed import session_timestamps


# Raw line tables: every row carries heavy text work (decoding, splitting, normalising).
LINE_TABLES = ("list_lines", "feed_lines", "archive_lines")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored at ``<root>/<name>.parquet``.

    A line table whose scan yields fewer splits than the cluster has cores is spread
    round-robin first, so the per-line text work uses every core; a table already stored
    as many files or row groups is scanned as is, without a shuffle.
    """
    df = session_timestamps(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))
    if name in LINE_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_table(
    spark: SparkSession, root: str, name: str, id_column: str | None = None, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """A stored table, whole or limited to an inclusive id range (the range reaches the Parquet scan)."""
    df = table(spark, root, name)
    if id_column is not None and lo is not None:
        df = df.where(F.col(id_column) >= lo)
    if id_column is not None and hi is not None:
        df = df.where(F.col(id_column) <= hi)
    return df
