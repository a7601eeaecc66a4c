"""Daily feeds from the sending platform: unsubscribe and open files, one per brand and day.

Lines live in a table ``(brand, file_name, landed_at, line_no, line)``. The batch functions
here parse and resolve them; ``run_*`` functions consume the table as a Structured
Streaming file source with ``availableNow`` triggers and a checkpoint, so each landed file
is processed once and a restart resumes where it stopped. No watermark is set: an event
is never dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.functions.contact import feed_time
from carnet.functions.email import email_md5, is_usable_email, normalize_email
from carnet.functions.text import strip_marks
from carnet.operators.ids import assign_dense_ids, max_id
from carnet.operators.joins import hash_owners, known_addresses
from carnet.sources.landed import session_timestamps, split_fields

UNSUBSCRIBE_PREFIX = "desabos_NPAI_plaintes_"
OPEN_PREFIX = "ouvreurs_"
FEED_FIELDS = 7
# Source code of the contacts enrolled from feeds, and the sender id used for them.
FEED_SOURCE = "ROUT"
FEED_SENDER_ID = 2


def feed_kind(file_name: Column) -> Column:
    return F.when(file_name.startswith(UNSUBSCRIBE_PREFIX), F.lit("unsubscribe")).when(
        file_name.startswith(OPEN_PREFIX), F.lit("open")
    )


def feed_day(file_name: Column) -> Column:
    """The ``YYYYMMDD`` before ``.csv`` in a feed file name."""
    return F.try_to_date(F.regexp_extract(file_name, r"([0-9]{8})\.csv$", 1), "yyyyMMdd")


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Feed lines with ``feed``, ``day`` and positional fields ``field_1..field_7`` (quoting honoured)."""
    fields = split_fields(F.col("line"), F.lit(";"))
    return feed.withColumn("_f", fields).select(
        "brand",
        "file_name",
        "line_no",
        feed_kind(F.col("file_name")).alias("feed"),
        feed_day(F.col("file_name")).alias("day"),
        "landed_at",
        *[F.get(F.col("_f"), i).alias(f"field_{i + 1}") for i in range(FEED_FIELDS)],
    )


def optin_ids(dimensions: DataFrame) -> DataFrame:
    """``(brand_code, optin_id)``: a brand's opt-in is the optin code equal to its first three letters."""
    return (
        dimensions.where(F.col("kind") == "optin")
        .groupBy(F.col("code").alias("brand_code"))
        .agg(F.min("dim_id").cast("int").alias("optin_id"))
    )


def with_optin(df: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Attach the brand's opt-in id (the catalogue is fixed-size, so it is broadcast)."""
    return df.withColumn("brand_code", F.substring("brand", 1, 3)).join(
        F.broadcast(optin_ids(dimensions)), "brand_code", "left"
    ).drop("brand_code")


def first_field_address(line: Column) -> Column:
    """Normalised text before the first ``;``."""
    return normalize_email(F.substring_index(line, ";", 1))


# ---------------------------------------------------------------- batch queries


def filter_email_syntax(feed: DataFrame) -> DataFrame:
    rows = feed.select("brand", "file_name", "line_no", first_field_address(F.col("line")).alias("email"))
    return rows.where(is_usable_email(F.col("email")))


def resolve_contact_ids(feed: DataFrame, hashes: DataFrame) -> DataFrame:
    rows = feed.select("brand", "file_name", "line_no", email_md5(first_field_address(F.col("line"))).alias("md5"))
    return rows.join(hash_owners(hashes), "md5", "left").select(
        "brand", "file_name", "line_no", "md5", "contact_id", F.col("contact_id").isNull().alias("is_new")
    )


def assign_contact_ids(feed: DataFrame, contacts: DataFrame) -> DataFrame:
    parsed = parsed_feed(feed).select(normalize_email(F.col("field_1")).alias("email"))
    addrs = parsed.where(F.instr("email", "@") > 0).distinct()
    new = addrs.join(known_addresses(contacts), "email", "left_anti")
    return assign_dense_ids(new, ["email"], max_id(contacts, "contact_id"), "contact_id")


def enrollments(events: DataFrame, known: DataFrame, last_id: DataFrame) -> DataFrame:
    """Usable addresses of feed events that are not ``known``, numbered after ``last_id``, with the brand's opt-in
    and the day of the earliest line (by landing time, file name, line number).

    ``events`` carries ``email``, ``optin_id``, ``day``, ``landed_at``, ``file_name``, ``line_no``.
    """
    unknown = events.where(is_usable_email(F.col("email"))).join(known, "email", "left_anti")
    firsts = unknown.groupBy("email").agg(
        F.min_by(F.struct("optin_id", "day"), F.struct("landed_at", "file_name", "line_no")).alias("_first")
    )
    numbered = assign_dense_ids(firsts, ["email"], last_id, "contact_id")
    return numbered.select(
        "email", "contact_id", email_md5(F.col("email")).alias("md5"), F.col("_first.optin_id").alias("optin_id"),
        F.col("_first.day").alias("first_day"),
    )


def feed_events(feed: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Every feed line with normalised address, opt-in and event time."""
    p = with_optin(parsed_feed(feed), dimensions)
    return p.withColumn("email", normalize_email(F.col("field_1"))).withColumn("event_time", feed_time(F.col("field_2")))


def open_events(feed: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Open-feed lines with address, opt-in, integer campaign id, stripped name and client fields."""
    ev = feed_events(feed.where(F.col("file_name").startswith(OPEN_PREFIX)), dimensions)
    return ev.withColumn("external_id", F.col("field_3").try_cast("bigint"))


def campaign_openers(feed: DataFrame, contacts: DataFrame, dimensions: DataFrame) -> DataFrame:
    ev = open_events(feed, dimensions).where(F.col("external_id").isNotNull())
    known = ev.join(known_addresses(contacts), "email")
    return known.groupBy("optin_id", "external_id", "contact_id").agg(F.count(F.lit(1)).alias("opens"))


def strip_accents(feed: DataFrame) -> DataFrame:
    p = parsed_feed(feed.where(F.col("file_name").startswith(OPEN_PREFIX)))
    raw = p.select(F.col("field_4").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", strip_marks(F.col("raw")).alias("name"))


def upsert_campaigns(feed: DataFrame, campaigns: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Stored campaigns plus one new campaign per unseen (opt-in, external id); first name seen wins."""
    return campaigns_with(open_events(feed, dimensions), campaigns)


def campaigns_with(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``campaigns`` and those seen first in open ``events``."""
    seen = events.where(F.col("external_id").isNotNull() & F.col("optin_id").isNotNull()).groupBy("optin_id", "external_id").agg(
        F.min_by(strip_marks(F.col("field_4")), F.struct("landed_at", "file_name", "line_no")).alias("name")
    )
    # A stored key may repeat; the campaign with the smallest id stands for it.
    stored = campaigns.groupBy(F.col("optin_id").cast("int").alias("optin_id"), "external_id").agg(
        F.min("campaign_id").alias("campaign_id"), F.min_by("name", "campaign_id").alias("name")
    ).select("campaign_id", "optin_id", "external_id", "name")
    fresh = seen.join(stored.select("optin_id", "external_id"), ["optin_id", "external_id"], "left_anti")
    new = assign_dense_ids(fresh, ["optin_id", "external_id"], max_id(campaigns, "campaign_id"), "campaign_id")
    return stored.unionByName(new.select("campaign_id", "optin_id", "external_id", "name"))


def load_report(feed: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per unsubscribe file: lines read, loaded, rejected, new and known, and an OK / PB verdict."""
    p = parsed_feed(feed.where(F.col("file_name").startswith(UNSUBSCRIBE_PREFIX)))
    events = p.select("brand", "file_name", normalize_email("field_1").alias("email"), feed_time(F.col("field_2")).alias("event_time"))
    return report_of(events, known_addresses(contacts).select("email"))


def report_of(events: DataFrame, known: DataFrame) -> DataFrame:
    """The load report of unsubscribe ``events``, given the distinct ``known`` addresses."""
    bad = (F.instr(F.coalesce("email", F.lit("")), "@") == 0) | F.col("event_time").isNull()
    rows = events.withColumn("_bad", bad).join(known.withColumn("_known", F.lit(True)), "email", "left")
    agg = rows.groupBy("brand", "file_name").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if("_bad").alias("rejected"),
        F.count_if(~F.col("_bad") & F.col("_known").isNotNull()).alias("known"),
    )
    return agg.select(
        "brand", "file_name", "read", (F.col("read") - F.col("rejected")).alias("loaded"), "rejected",
        (F.col("read") - F.col("rejected") - F.col("known")).alias("new"), "known",
        F.when(F.col("rejected") == 0, F.lit("OK")).otherwise(F.lit("PB")).alias("status"),
    )


def feed_lateness_report(feed: DataFrame) -> DataFrame:
    p = parsed_feed(feed).withColumn("_t", feed_time(F.col("field_2")))
    agg = p.groupBy("brand", "file_name").agg(
        F.first("day").alias("day"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.to_date("_t") < F.col("day")).alias("early_events"),
        F.count_if(F.col("_t").isNull()).alias("bad_dates"),
    )
    return agg.select(
        "brand", "file_name", "day", "landed_at",
        (F.datediff(F.to_date("landed_at"), F.col("day")) - 1).cast("int").alias("days_late"),
        "lines", "early_events", "bad_dates",
    )


# ---------------------------------------------------------------- streaming


def feed_stream(spark: SparkSession, feed_path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The feed table as a file stream (each landed Parquet file is consumed once).

    ``schema`` is the stored schema; zone-less timestamps are read as session timestamps.
    Files are taken in arrival order; ``files_per_batch`` caps how many one micro-batch takes
    (all available ones when unset), so a backlog of daily files is worked off day by day.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return session_timestamps(reader.parquet(feed_path))


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, then stop; a rerun resumes from the checkpoint."""
    q = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def in_range(df: DataFrame, first_day: str | None, last_day: str | None) -> DataFrame:
    day = feed_day(F.col("file_name"))
    if first_day:
        df = df.where(day >= F.lit(first_day).cast("date"))
    if last_day:
        df = df.where(day <= F.lit(last_day).cast("date"))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
