"""Reports on the base: how good its sources are, how much they overlap, and whether its tables agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carnet.functions.email import email_md5
from carnet.plans.common import run_folder, table, written

#: Counted statuses and the report's columns for them.
COUNTED = {"openers": "opener", "complaints": "complaint", "bounces": "bounce", "unsubscribes": "unsubscribe"}


#: How many links a task sorts and joins at most, on average, so that its memory doesn't grow with the table.
LINKS_PER_TASK = 200_000


def registered_links(links: DataFrame, sources: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct (contact, source) links between known contacts and registered sources."""
    known = links.join(sources.select("source_id"), "source_id", "left_semi").join(contacts.select("contact_id"), "contact_id", "left_semi")
    return known.select("contact_id", "source_id").distinct()


def source_quality(sources: DataFrame, links: DataFrame, contacts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per source its contacts, those from it alone, and those that open, complain, bounce, unsubscribe or are blocked.

    What is counted is found once for each contact, as flags, and then summed up over the contact's sources.
    Links are dealt by contact into as many parts as their number asks for.
    """
    parts = max(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), links.count() // LINKS_PER_TASK + 1)
    flags = statuses.where(F.col("status").isin(list(COUNTED.values()))).groupBy("contact_id").agg(
        *[F.bool_or(F.col("status") == status).alias(name) for name, status in COUNTED.items()]
    )
    own = links.join(sources.select("source_id"), "source_id", "left_semi").select("contact_id", "source_id")
    own = own.repartition(parts, "contact_id").distinct()
    own = own.withColumn("exclusive", F.count("*").over(Window.partitionBy("contact_id")) == 1)
    facts = contacts.select("contact_id", (~F.col("ok_mot") | ~F.col("ok_plainte")).alias("blocked")).join(flags, "contact_id", "left")
    counted = ["exclusive", *COUNTED, "blocked"]
    sums = own.join(facts, "contact_id").groupBy("source_id").agg(F.count("*").alias("contacts"), *[F.count_if(c).alias(c) for c in counted])
    joined = sources.select("source_id", "code").join(sums, "source_id", "left")
    return joined.select("source_id", "code", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["contacts", *counted]])


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [table(spark, root, name) for name in names]


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How many contacts each registered source brought, and how they behave."""
    return source_quality(*_tables(spark, root, "known_sources", "contact_sources", "known_contacts", "known_statuses"))


def overlaps(own: DataFrame) -> DataFrame:
    """Per pair of sources with common contacts, how many they share.

    Contacts with the same sources are counted together first, so pairs are made once for each combination of
    sources, not for each contact.
    """
    combinations = own.groupBy("contact_id").agg(F.sort_array(F.collect_set("source_id")).alias("sources"))
    combinations = combinations.where(F.size("sources") > 1).groupBy("sources").agg(F.count("*").alias("contacts"))
    first = combinations.select("contacts", "sources", F.posexplode("sources").alias("at", "source_a"))
    pairs = first.select("contacts", "source_a", F.explode(F.slice("sources", F.col("at") + 2, F.size("sources"))).alias("source_b"))
    return pairs.groupBy("source_a", "source_b").agg(F.sum("contacts").alias("shared"))


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of registered sources that share contacts: how many, and which share of the smaller source."""
    links, sources, contacts = _tables(spark, root, "contact_sources", "known_sources", "known_contacts")
    own = written(registered_links(links, sources, contacts), f"{run_folder(spark, 'source_overlap')}/links")
    sizes = own.groupBy("source_id").agg(F.count("*").alias("contacts"))
    a, b = sizes.toDF("source_a", "contacts_a"), sizes.toDF("source_b", "contacts_b")
    share = F.col("shared") / F.least("contacts_a", "contacts_b")
    return overlaps(own).join(a, "source_a").join(b, "source_b").select(
        "source_a", "source_b", "shared", "contacts_a", "contacts_b", share.alias("share")
    )


# The dimension kind that a status's dim_id belongs to; other statuses have none.
STATUS_KINDS = {
    "optin": "optin", "unsubscribe": "optin", "network": "network", "network_active": "network", "partner": "partner", "sender": "sender",
}


def audited(name: str, rows: DataFrame, contacts: DataFrame, wrong: Column | None = None) -> DataFrame:
    """Rows, orphans, repeats and ``wrong`` rows of one table.

    ``contacts`` has ``contact_id`` and the columns that ``wrong`` compares. Equal rows are counted together
    first, so repeats cost nothing further on.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    found = counted.join(contacts.withColumn("known", F.lit(True)), "contact_id", "left")
    orphan = F.col("known").isNull()

    def total(flag: Column) -> Column:
        return F.coalesce(F.sum(F.when(flag, F.col("copies"))), F.lit(0)).cast("bigint")

    return found.agg(
        F.lit(name).alias("table_name"),
        total(F.lit(True)).alias("total"),
        total(orphan).alias("orphans"),
        (total(F.lit(True)) - F.count("*")).alias("repeats"),
        total(wrong if wrong is not None else F.lit(False)).alias("wrong"),
    )


def audit_base(spark: SparkSession, root: str) -> DataFrame:
    """Per stored table: rows about unknown contacts, repeated rows, and rows that contradict another table."""
    contacts = table(spark, root, "known_contacts").select("contact_id", "email")
    ids = contacts.select("contact_id")
    # Addresses are hashed after the join, as they take less room in a shuffle than their hashes.
    other_hash = F.col("known") & ~F.lower("md5").eqNullSafe(email_md5("email"))
    parts = [audited("known_hashes", table(spark, root, "known_hashes"), contacts, other_hash)]
    sources = table(spark, root, "known_sources").select("source_id", F.lit(True).alias("registered"))
    links = table(spark, root, "contact_sources").join(sources, "source_id", "left")
    parts.append(audited("contact_sources", links, ids, F.col("registered").isNull()))
    kinds = F.create_map(*[F.lit(x) for pair in STATUS_KINDS.items() for x in pair])
    dimensions = table(spark, root, "dimension_codes").select("kind", "dim_id", F.lit(True).alias("coded")).distinct()
    statuses = table(spark, root, "known_statuses").withColumn("kind", kinds[F.col("status")])
    statuses = statuses.join(F.broadcast(dimensions), ["kind", "dim_id"], "left")  # fixed-size catalogue
    uncoded = F.col("kind").isNotNull() & F.col("dim_id").isNotNull() & F.col("coded").isNull()
    statuses = statuses.withColumn("uncoded", uncoded).drop("kind", "coded")  # the flag alone is grouped and shuffled
    parts.append(audited("known_statuses", statuses, ids, F.col("uncoded")))
    parts += [audited(name, table(spark, root, name), ids) for name in ("known_identities", "known_leads", "known_mobiles", "known_landlines", "known_scores")]
    report = parts[0]
    for part in parts[1:]:
        report = report.union(part)
    return report
