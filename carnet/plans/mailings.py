"""Who may be mailed, which mailings drive readers away, and how long readers keep opening them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carnet.plans.common import table
from carnet.plans.identities import golden_identity_of
from carnet.streaming.feeds import OPEN_PREFIX, UNSUBSCRIBE_PREFIX, feed_events, open_events


def mailable(statuses: DataFrame) -> DataFrame:
    """``(contact_id, optin_id)`` of stored opt-ins without an unsubscribe, a complaint or a bounce."""
    per_optin = statuses.where(F.col("status").isin("optin", "unsubscribe") & F.col("dim_id").isNotNull())
    states = per_optin.groupBy("contact_id", F.col("dim_id").alias("optin_id")).agg(F.bool_and(F.col("status") == "optin").alias("open"))
    barred = statuses.where(F.col("status").isin("complaint", "bounce")).select("contact_id")
    return states.where("open").join(barred, "contact_id", "left_anti").select("contact_id", "optin_id")


def build_mailing_audience(spark: SparkSession, root: str) -> DataFrame:
    """For each opt-in the contacts that may still be mailed, with the names to greet them by.

    An unsubscribe bars one opt-in, a complaint or bounce all of them. Unsubscribes count from the stored statuses
    and from the feed.
    """
    contacts = table(spark, root, "known_contacts").where("ok_mot and ok_plainte").select("contact_id", "email")
    feed = table(spark, root, "feed_lines").where(F.col("file_name").startswith(UNSUBSCRIBE_PREFIX))
    left = feed_events(feed, table(spark, root, "dimension_codes")).select(F.col("email").alias("address"), "optin_id").distinct()
    allowed = mailable(table(spark, root, "known_statuses")).join(contacts, "contact_id").withColumn("address", F.lower("email"))
    names = golden_identity_of(table(spark, root, "known_identities")).select("contact_id", "first_name", "last_name", "title")
    audience = allowed.join(left, ["address", "optin_id"], "left_anti").join(names, "contact_id", "left")
    return audience.select(F.col("optin_id").cast("int").alias("optin_id"), "contact_id", "email", "first_name", "last_name", "title")


READER = ["email", "optin_id"]
#: Parts that a reader's opens are dealt into when they are joined, as one address may account for much of a feed.
#: Each part needs a copy of all readers who unsubscribed, so more parts cost more shuffled rows.
PARTS = 8


def dated(events: DataFrame) -> DataFrame:
    """Feed events with an address, a time and an opt-in."""
    return events.where((F.instr("email", "@") > 0) & F.col("event_time").isNotNull() & F.col("optin_id").isNotNull())


def last_opens(unsubscribes: DataFrame, opens: DataFrame) -> DataFrame:
    """Each distinct unsubscribe with the latest open of its reader before it or at the same time.

    Opens of readers who never unsubscribed are dropped first. Opens of one second are one row, so a reader has a
    bounded number of rows a day however often it opens. These rows are dealt by reader and day.
    The last open is looked for within the day first, then among the reader's last opens of earlier days.
    """
    left = unsubscribes.where("email is not null and optin_id is not null and event_time is not null").select(*READER, "event_time")
    readers = left.select(*READER).distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = opens.withColumn("part", F.pmod(F.xxhash64("event_time"), F.lit(PARTS)).cast("int"))
    theirs = dealt.join(readers, [*READER, "part"], "left_semi").select(*READER, "event_time", "external_id", F.lit(True).alias("is_open"))
    events = theirs.union(left.select("*", F.lit(None), F.lit(False)))
    seconds = events.groupBy(*READER, "event_time", "is_open").agg(F.max("external_id").alias("external_id"))
    seconds = seconds.withColumn("day", F.to_date("event_time")).repartition(*READER, "day")
    opened = F.when(F.col("is_open"), F.struct(F.col("event_time").alias("opened_at"), "external_id"))
    seconds = seconds.select(*READER, "day", "event_time", opened.alias("opened"))
    same_day = Window.partitionBy(*READER, "day").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = seconds.withColumn("last", F.max("opened").over(same_day)).where("opened is null")
    days = seconds.groupBy(*READER, "day").agg(F.bool_or(F.isnull("opened")).alias("leaves"), F.max("opened").alias("opened"))
    before = Window.partitionBy(*READER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.withColumn("earlier", F.max("opened").over(before)).where("leaves").select(*READER, "day", "earlier")
    last = found.join(earlier, [*READER, "day"], "left").withColumn("last", F.coalesce("last", "earlier"))
    return last.select(*READER, "event_time", "last.external_id", "last.opened_at")


def attribute_unsubscribes(spark: SparkSession, root: str) -> DataFrame:
    """For each unsubscribe in the feeds, the campaign that its reader had opened last."""
    feed, dimensions = table(spark, root, "feed_lines"), table(spark, root, "dimension_codes")
    unsubscribes = feed_events(feed.where(F.col("file_name").startswith(UNSUBSCRIBE_PREFIX)), dimensions)
    return last_opens(dated(unsubscribes), dated(open_events(feed, dimensions)).where("external_id is not null"))


def retention(opens: DataFrame) -> DataFrame:
    """Per opt-in and week of first opening, how many readers open in each later week."""
    weeks = opens.select(*READER, F.to_date(F.date_trunc("week", "event_time")).alias("week")).distinct()
    # A reader has one row for each week, so these lists are bounded by the calendar.
    readers = weeks.groupBy(*READER).agg(F.min("week").alias("cohort"), F.collect_list("week").alias("weeks"))
    visits = readers.select("optin_id", "cohort", F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later")
    counts = visits.groupBy("optin_id", "cohort", later).agg(F.count("*").alias("readers"))
    whole = counts.where("weeks_later = 0").select("optin_id", "cohort", F.col("readers").alias("cohort_readers"))
    return counts.join(whole, ["optin_id", "cohort"]).select("optin_id", "cohort", "weeks_later", "readers", "cohort_readers")


def reader_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the readers who first opened a mailing in one week still open mailings in later weeks."""
    feed = table(spark, root, "feed_lines").where(F.col("file_name").startswith(OPEN_PREFIX))
    return retention(dated(feed_events(feed, table(spark, root, "dimension_codes"))))
