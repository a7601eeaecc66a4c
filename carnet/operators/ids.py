"""Dense id assignment without a single-task window.

New keys are range-partitioned and sorted, materialised with their partition index and
position, and numbered ``base + rows in earlier partitions + position + 1``. Only one row per
partition travels to compute the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_id(df: DataFrame, column: str) -> DataFrame:
    """One-row frame ``base`` holding the current maximum id (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("base"))


def assign_dense_ids(keys: DataFrame, order: list[str | Column], base: DataFrame, id_col: str, partitions: int | None = None) -> DataFrame:
    """Number distinct ``keys`` ``base+1, base+2, ...`` in ascending ``order``.

    ``base`` is a one-row frame with column ``base``; its single value is read once on the
    driver. Range bounds are sampled, so the ordered rows are checkpointed before numbering
    to keep the numbering stable on retry.
    """
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        keys.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this unpartitioned window is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start = base.first()["base"]
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    pos_in_partition = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return numbered.select(
        *keys.columns,
        (F.lit(start).cast("bigint") + F.col("_off") + pos_in_partition + 1).cast("bigint").alias(id_col),
    )
