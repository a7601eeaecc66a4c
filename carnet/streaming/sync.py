"""Streaming ingestion of the daily feeds into the base.

Each micro-batch (``foreachBatch``) sees the contacts and campaigns created by earlier ones. Its rows
of every table go to a partition of its own, which a batch that runs again after a crash replaces, so a
restart leaves the same tables as a run without one. Lines seen in earlier batches are skipped, so a
re-delivered file adds nothing. The output folder also holds the position in the feed: the next run with
the same folder resumes there. Syncs that share a folder run one after the other.

What a batch reads doesn't grow with the feed's history: lines seen are partitioned by landed file and
unsubscribes by day, and only the partitions that the batch's own rows fall into are read. Its lines are
parsed once, and its addresses are looked up in one pass over the stored addresses.

Per-table outputs live under one folder:

``lines_seen``, ``feed``, ``unsubscribes``, ``opens``, ``campaigns``, ``contacts``,
``contact_hashes``, ``contact_sources``, ``statuses``, ``rejects``, ``load_reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carnet.operators.ids import max_id
from carnet.operators.joins import addresses_among
from carnet.plans.common import written
from carnet.streaming.feeds import (
    FEED_SENDER_ID,
    FEED_SOURCE,
    OPEN_PREFIX,
    UNSUBSCRIBE_PREFIX,
    campaigns_with,
    enrollments,
    feed_events,
    feed_stream,
    in_range,
    parsed_feed,
    path_exists,
    report_of,
    run_available,
)

FILE = ["brand", "file_name"]
LINE_KEYS = [*FILE, "line_no"]


class BatchTables:
    """The tables under ``out`` as micro-batch ``batch`` of ``job`` reads and writes them."""

    def __init__(self, out: str, job: str, batch: int) -> None:
        self.out, self.job, self.batch = out, job, batch

    def write(self, df: DataFrame, name: str, by: list[str] | None = None) -> None:
        """The batch's rows of a table, in place of those that an interrupted try left; partitioned by the columns ``by``."""
        path = f"{self.out}/{name}/job={self.job}/batch={self.batch}"
        if by:
            df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)

    def events(self, df: DataFrame) -> DataFrame:
        """The batch's parsed lines, stored until the next try or run of this batch."""
        return written(df, f"{self.out}/_events/job={self.job}/batch={self.batch}")

    def earlier(self, name: str, like: DataFrame) -> DataFrame:
        """What other batches wrote to a table, with the columns of ``like``; no rows if there is no such table."""
        spark, path = like.sparkSession, f"{self.out}/{name}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], like.schema)
        own = (F.col("job") == self.job) & (F.col("batch") >= self.batch)
        return stored(spark, path, like.schema).where(~own).select(*like.columns)

    def new(self, df: DataFrame, name: str, keys: list[str], by: list[str]) -> DataFrame:
        """The rows of ``df`` whose keys no other batch wrote to a table that is partitioned by the columns ``by``.

        Only partitions that ``df`` has rows for are read. Their names, one for each landed file or day in the
        batch, pass through the driver.
        """
        done = self.earlier(name, df.select(*dict.fromkeys([*keys, *by])))
        own = df.select(*by).distinct().collect()
        for column in by:
            values = {row[column] for row in own}
            same = F.col(column).isin([v for v in values if v is not None])
            done = done.where(same | F.col(column).isNull() if None in values else same)
        return df.join(done, [df[k].eqNullSafe(done[k]) for k in keys], "left_anti")


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by batches, with the columns of ``schema``, ``job`` and ``batch``."""
    fields = [StructField(f.name, f.dataType) for f in schema]
    return spark.read.schema(StructType([*fields, StructField("job", StringType()), StructField("batch", LongType())])).parquet(path)


def _materialised(df: DataFrame) -> DataFrame:
    """Checkpoint a micro-batch's new lines; a batch that landed in fewer partitions than the
    cluster has cores (a small one, after adaptive coalescing) is spread round-robin first,
    so the per-line parsing that follows uses every core."""
    lines = df.checkpoint(eager=True)
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores)
    return lines


def read_daily_feed_stream(
    spark: SparkSession, feed_path: str, schema, out: str, first_day: str | None = None, last_day: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume feed files of an inclusive day range once each; return the parsed lines."""
    def batch(df: DataFrame, epoch: int) -> None:
        tables = BatchTables(out, "feed", epoch)
        rows = in_range(df, first_day, last_day).dropDuplicates(LINE_KEYS)
        rows = _materialised(tables.new(rows, "feed", LINE_KEYS, by=FILE))
        tables.write(parsed_feed(rows), "feed", by=FILE)

    stream = feed_stream(spark, feed_path, schema, files_per_batch)
    run_available(stream, f"{out}/_checkpoint_feed", batch)
    parsed = parsed_feed(spark.createDataFrame([], stream.schema))
    return stored(spark, f"{out}/feed", parsed.schema).select(*parsed.columns)


class Addresses:
    """The contact ids of a batch's addresses, as stored before the batch and as enrolled by it."""

    def __init__(self, tables: BatchTables, events: DataFrame, contacts: DataFrame) -> None:
        contacts = contacts.select("contact_id", "email")
        enrolled = tables.earlier("contacts", contacts)
        emails = events.select("email").distinct()
        base = addresses_among(emails, contacts).withColumn("in_base", F.lit(True))
        later = addresses_among(emails, enrolled).withColumn("in_base", F.lit(False))
        first = F.min_by(F.struct("contact_id", "in_base"), F.struct(~F.col("in_base"), "contact_id"))
        self.known = base.union(later).groupBy("email").agg(first.alias("first")).select("email", "first.*").checkpoint(eager=True)
        self.last_id = max_id(contacts.select("contact_id").union(enrolled.select("contact_id")), "contact_id")
        self.all = self.known

    def add(self, fresh: DataFrame) -> None:
        self.all = self.known.unionByName(fresh.select("email", "contact_id", F.lit(False).alias("in_base")))


def enroll(tables: BatchTables, events: DataFrame, addresses: Addresses, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Enroll unknown usable addresses once: write contacts, hashes and links to the feed source.

    Returns the enrolled contacts, and the opt-in and sender rows that the caller writes with the batch's other
    statuses.
    """
    fresh = enrollments(events, addresses.known, addresses.last_id).checkpoint(eager=True)
    addresses.add(fresh)
    tables.write(
        fresh.select(
            "contact_id", "email", F.get(F.split("email", "@"), 1).alias("domain"), F.lit(True).alias("ok_mot"),
            F.lit(True).alias("ok_plainte"), F.lit(0).alias("multi"),
        ),
        "contacts",
    )
    tables.write(fresh.select("contact_id", "md5"), "contact_hashes")
    # Source codes are unique, so the filtered side holds at most one row.
    feed_source = sources.where(F.col("code") == FEED_SOURCE).select("code", "source_id")
    links = fresh.select("contact_id", F.lit(FEED_SOURCE).alias("code")).join(F.broadcast(feed_source), "code")
    tables.write(links.select("contact_id", "source_id"), "contact_sources")
    kinds = F.array(
        F.struct(F.lit("optin").alias("status"), F.col("optin_id").cast("int").alias("dim_id")),
        F.struct(F.lit("sender").alias("status"), F.lit(FEED_SENDER_ID).cast("int").alias("dim_id")),
    )
    statuses = fresh.select("contact_id", F.col("first_day").alias("status_date"), F.inline(kinds)).select(
        "contact_id", "status", "dim_id", "status_date", F.lit(None).cast("string").alias("comment")
    )
    return fresh, statuses


def enroll_from_feed(feed: DataFrame, contacts: DataFrame, sources: DataFrame, dimensions: DataFrame, out: str) -> DataFrame:
    """Enroll the unknown addresses of a whole feed table, with their rows in all tables under ``out``; return them."""
    tables = BatchTables(out, "enrollment", 0)
    events = tables.events(feed_events(feed, dimensions))
    fresh, statuses = enroll(tables, events, Addresses(tables, events, contacts), sources)
    tables.write(statuses, "statuses")
    return fresh


def sync_unsubscribes(
    spark: SparkSession, feed_path: str, schema, contacts: DataFrame, sources: DataFrame, dimensions: DataFrame, out: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the unsubscribe files into statuses, enrolling unknown addresses; return the unsubscribes."""
    keys = ["email", "optin_id", "event_time", "comment"]

    def batch(df: DataFrame, epoch: int) -> None:
        tables = BatchTables(out, "unsubscribes", epoch)
        lines = df.where(F.col("file_name").startswith(UNSUBSCRIBE_PREFIX)).dropDuplicates(LINE_KEYS)
        lines = _materialised(tables.new(lines, "lines_seen", LINE_KEYS, by=FILE))
        ev = tables.events(feed_events(lines, dimensions).withColumn("comment", F.when(F.col("field_3") != "", F.col("field_3"))))
        ok = F.coalesce(F.instr("email", "@") > 0, F.lit(False))
        tables.write(ev.where(~ok).select(*LINE_KEYS, F.lit("no_at").alias("reason")), "rejects")
        accepted = ev.where(ok)
        addresses = Addresses(tables, ev, contacts)
        _, statuses = enroll(tables, accepted, addresses, sources)
        unsub = accepted.select(*keys, F.to_date("event_time").alias("day")).distinct()
        unsub = tables.new(unsub, "unsubscribes", keys, by=["day"]).join(addresses.all, "email", "left")
        unsub = unsub.select(*keys, (~F.coalesce("in_base", F.lit(False))).alias("is_new"), "contact_id", "day").checkpoint(eager=True)
        tables.write(unsub, "unsubscribes", by=["day"])
        unsubscribed = unsub.where(F.col("contact_id").isNotNull()).select(
            "contact_id", F.lit("unsubscribe").alias("status"), F.col("optin_id").alias("dim_id"), F.col("day").alias("status_date"), "comment"
        )
        tables.write(statuses.unionByName(unsubscribed), "statuses")
        tables.write(report_of(ev, addresses.known.where("in_base").select("email")), "load_reports")
        tables.write(ev.select(*LINE_KEYS), "lines_seen", by=FILE)

    run_available(feed_stream(spark, feed_path, schema, files_per_batch), f"{out}/_checkpoint_unsubscribes", batch)
    return spark.read.parquet(f"{out}/unsubscribes").select(*keys, "is_new")


def sync_opens(
    spark: SparkSession, feed_path: str, schema, contacts: DataFrame, campaigns: DataFrame, sources: DataFrame,
    dimensions: DataFrame, out: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the open files: register campaigns, enroll unknown addresses, append every open."""

    def batch(df: DataFrame, epoch: int) -> None:
        tables = BatchTables(out, "opens", epoch)
        lines = df.where(F.col("file_name").startswith(OPEN_PREFIX)).dropDuplicates(LINE_KEYS)
        lines = _materialised(tables.new(lines, "lines_seen", LINE_KEYS, by=FILE))
        ev = tables.events(feed_events(lines, dimensions).withColumn("external_id", F.col("field_3").try_cast("bigint")))
        ok = F.coalesce(F.instr("email", "@") > 0, F.lit(False)) & F.col("external_id").isNotNull()
        tables.write(ev.where(~ok).select(*LINE_KEYS, F.lit("rejected").alias("reason")), "rejects")
        accepted = ev.where(ok)
        known = campaigns.select("campaign_id", F.col("optin_id").cast("int"), "external_id", "name")
        earlier = tables.earlier("campaigns", known)
        first = earlier.isEmpty()  # the first batch also writes the campaigns known before
        known_campaigns = campaigns_with(ev, known if first else earlier).checkpoint(eager=True)
        created = known_campaigns if first else known_campaigns.join(earlier, "campaign_id", "left_anti")
        tables.write(created, "campaigns")
        addresses = Addresses(tables, accepted, contacts)
        _, statuses = enroll(tables, accepted, addresses, sources)
        opens = (
            accepted.join(addresses.all, "email", "left")
            .join(known_campaigns.select("campaign_id", "optin_id", "external_id"), ["optin_id", "external_id"], "left")
            .select(
                *LINE_KEYS, "email", "optin_id", "external_id", "event_time",
                F.when(F.col("field_5") != "", F.col("field_5")).alias("ip"),
                F.when(F.col("field_6") != "", F.col("field_6")).alias("os"),
                F.when(F.col("field_7") != "", F.col("field_7")).alias("browser"),
                (~F.coalesce("in_base", F.lit(False))).alias("is_new"), "contact_id", "campaign_id",
            )
        )
        tables.write(statuses, "statuses")
        tables.write(opens, "opens")
        tables.write(ev.select(*LINE_KEYS), "lines_seen", by=FILE)

    run_available(feed_stream(spark, feed_path, schema, files_per_batch), f"{out}/_checkpoint_opens", batch)
    return spark.read.parquet(f"{out}/opens").select(
        *LINE_KEYS, "email", "optin_id", "external_id", "event_time", "ip", "os", "browser", "is_new"
    )
