"""Complaint lists: duplicate report and the three-way merge into the base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.functions.email import email_domain
from carnet.operators.ids import assign_dense_ids, max_id
from carnet.operators.joins import known_addresses
from carnet.plans.common import run_folder, table, written
from carnet.plans.exports import folder_text

COMPLAINT_SOURCE = "PLAI"
MAX_ADDRESS = 100


def complaint_rows(lines: DataFrame) -> DataFrame:
    """Complaint-list lines (always Latin-1) with the stripped, lower-cased first field."""
    rows = folder_text(lines, "complaints", force_latin1=True)
    first = F.substring_index(F.col("text"), ",", 1)
    return rows.withColumn("email", F.lower(F.regexp_replace(first, r"^\s+|\s+$", "")))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    rows = complaint_rows(table(spark, root, "list_lines"))
    return (
        rows.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.when(F.col("email") != "", F.col("email"))).alias("distinct_addresses"))
        .withColumn("duplicates", F.col("rows") - F.col("distinct_addresses"))
    )


def complaint_outcomes(lines: DataFrame, contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes per accepted distinct address, rejected lines).

    ``new``: unknown address; ``first``: known with ``ok_plainte`` true; ``already``: known
    and already flagged.
    """
    rows = complaint_rows(lines)
    ok = (F.instr("email", "@") > 0) & (F.instr("email", ";") == 0)
    rejected = rows.where(~ok).select("file_name", "line_no", "text")
    accepted = rows.where(ok).select(F.substring("email", 1, MAX_ADDRESS).alias("email")).distinct()
    known = known_addresses(contacts)
    status = contacts.select("contact_id", "ok_plainte")
    matched = accepted.join(known, "email", "left").join(status, "contact_id", "left")
    new = assign_dense_ids(
        matched.where(F.col("contact_id").isNull()).select("email"), ["email"], max_id(contacts, "contact_id"), "contact_id"
    ).withColumn("outcome", F.lit("new"))
    old = matched.where(F.col("contact_id").isNotNull()).select(
        "email", "contact_id", F.when(F.col("ok_plainte"), F.lit("first")).otherwise(F.lit("already")).alias("outcome")
    )
    return old.unionByName(new), rejected


def apply_complaints(contacts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next contact snapshot: first complaints cleared and counted, new complainers added."""
    first = outcomes.where(F.col("outcome") == "first").select("contact_id", F.lit(True).alias("_first"))
    updated = contacts.join(first, "contact_id", "left").select(
        *[
            F.when(F.col("_first"), F.lit(False)).otherwise(F.col("ok_plainte")).alias(c)
            if c == "ok_plainte"
            else (F.when(F.col("_first"), F.coalesce(F.col("multi"), F.lit(0)) + 1).otherwise(F.col("multi")).alias(c) if c == "multi" else F.col(c))
            for c in contacts.columns
        ]
    )
    fresh = outcomes.where(F.col("outcome") == "new").select(
        "contact_id",
        "email",
        email_domain(F.col("email")).alias("domain"),
        F.lit(True).alias("ok_mot"),
        F.lit(False).alias("ok_plainte"),
        F.lit(0).alias("multi"),
    )
    return updated.unionByName(fresh, allowMissingColumns=True)


def import_complaints_into(lines: DataFrame, contacts: DataFrame, sources: DataFrame, out: str) -> DataFrame:
    """Merge complaint lists: write the contact snapshot, complaint statuses, source links and rejects."""
    outcomes, rejected = complaint_outcomes(lines, contacts)
    outcomes = written(outcomes, f"{out}/outcomes")
    written(apply_complaints(contacts, outcomes), f"{out}/contacts")
    flagged = outcomes.where(F.col("outcome").isin("new", "first"))
    flagged.select(
        "contact_id", F.lit("complaint").alias("status"), F.lit(None).cast("int").alias("dim_id"),
        F.lit(None).cast("date").alias("status_date"), F.lit(None).cast("string").alias("comment"),
    ).write.mode("overwrite").parquet(f"{out}/statuses/batch=complaints")
    # Source codes are unique, so the filtered side holds at most one row.
    plai = sources.where(F.col("code") == COMPLAINT_SOURCE).select("code", "source_id")
    flagged.select("contact_id", F.lit(COMPLAINT_SOURCE).alias("code")).join(F.broadcast(plai), "code").select(
        "contact_id", "source_id"
    ).write.mode("overwrite").parquet(
        f"{out}/contact_sources/batch=complaints"
    )
    rejected.write.mode("overwrite").parquet(f"{out}/rejects/reason=complaint_syntax")
    return outcomes


def import_complaints(spark: SparkSession, root: str) -> DataFrame:
    return import_complaints_into(
        table(spark, root, "list_lines"),
        table(spark, root, "known_contacts"),
        table(spark, root, "known_sources"),
        run_folder(spark, "import_complaints"),
    )
