"""People behind the contacts: groups that share a number, double contacts, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.functions.email import email_domain, email_md5, normalize_email
from carnet.operators.components import components
from carnet.plans.common import run_folder, table, written
from carnet.plans.exports import requested_hashes

#: Every stored table with rows about contacts, the contacts themselves first.
CONTACT_TABLES = [
    "known_contacts", "known_hashes", "contact_sources", "known_identities", "known_leads", "known_statuses",
    "known_mobiles", "known_landlines", "known_scores",
]


def people_of(contacts: DataFrame, mobiles: DataFrame, folder: str) -> DataFrame:
    """``contact_id``, its ``person_id`` and the person's number of ``contacts``.

    Each owner of a number is linked to the number's first owner, so a number with a million owners makes a
    million links. Numbers of unknown contacts link nobody.
    """
    ids = contacts.select("contact_id")
    owners = written(mobiles.join(ids, "contact_id", "left_semi").select("contact_id", "mobile").distinct(), f"{folder}/owners")
    firsts = owners.groupBy("mobile").agg(F.min("contact_id").alias("first"), F.count("*").alias("owners")).where("owners > 1")
    links = owners.join(firsts, "mobile").where("contact_id > first").select("contact_id", "first")
    linked = components(links, folder).withColumnRenamed("node", "contact_id")
    people = written(ids.join(linked, "contact_id", "left").select("contact_id", F.coalesce("component", "contact_id").alias("person_id")), f"{folder}/people")
    sizes = people.groupBy("person_id").agg(F.count("*").alias("contacts"))
    return people.join(sizes, "person_id").select("contact_id", "person_id", "contacts")


def resolve_people(spark: SparkSession, root: str) -> DataFrame:
    """Contacts grouped into people by the mobile numbers that they share, directly or through others."""
    return people_of(table(spark, root, "known_contacts"), table(spark, root, "known_mobiles"), run_folder(spark, "resolve_people"))


def _any(column: str) -> Column:
    """True if true anywhere in the group, else false if false anywhere, else null."""
    return F.bool_or(column).alias(column)


def merged_contacts(contacts: DataFrame) -> DataFrame:
    """One contact for each normalised address, with the ids merged into it. A block anywhere in a group stays."""
    groups = contacts.groupBy(normalize_email("email").alias("email")).agg(
        F.min("contact_id").alias("contact_id"),
        F.sort_array(F.collect_set("contact_id")).alias("ids"),
        *[F.bool_and(F.coalesce(flag, F.lit(False))).alias(flag) for flag in ("ok_mot", "ok_plainte")],
        F.sum("multi").cast("int").alias("multi"),
        _any("b2c"),
        _any("b2b"),
    )
    return groups.select(
        "contact_id", F.slice("ids", F.lit(2), F.size("ids")).alias("merged_ids"), "email", email_domain("email").alias("domain"),
        "ok_mot", "ok_plainte", "multi", "b2c", "b2b",
    )


def moved_rows(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with the contact ids of ``moves`` (``contact_id, kept_id``) replaced.

    Of rows about a merged contact that are equal afterwards one stays; rows that were repeated before, about
    contacts that no merge touched, are left alone. An ``identity_id`` tells rows apart that are equal otherwise,
    so the smallest one stays.
    """
    found = rows.join(moves, "contact_id", "left")
    touched = moves.select(F.col("kept_id").alias("contact_id")).distinct().withColumn("touched", F.lit(True))
    moved = found.withColumn("contact_id", F.coalesce("kept_id", "contact_id")).join(touched, "contact_id", "left")
    values = [c for c in rows.columns if c != "identity_id"]
    merged = moved.where("touched").groupBy(*values).agg(*[F.min(c).alias(c) for c in rows.columns if c == "identity_id"] or [F.count("*").alias("n")])
    return moved.where("touched is null").select(*rows.columns).union(merged.select(*rows.columns))


def merge_duplicate_contacts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge contacts of equal normalised address. The whole base after the merge is written under ``out``."""
    out = out or run_folder(spark, "merge_duplicate_contacts")
    merged = written(merged_contacts(table(spark, root, "known_contacts")), f"{out}/merged")
    merged.drop("merged_ids").write.parquet(f"{out}/known_contacts")
    moves = merged.select(F.explode("merged_ids").alias("old_id"), F.col("contact_id").alias("kept_id"))
    moves = written(moves.withColumnRenamed("old_id", "contact_id"), f"{out}/moves")
    for name in CONTACT_TABLES[1:]:
        rows = moved_rows(table(spark, root, name), moves)
        if name == "known_hashes":
            kept = merged.where(F.size("merged_ids") > 0).select("contact_id", email_md5("email").alias("md5"))
            rows = rows.join(kept.select("contact_id"), "contact_id", "left_anti").select("contact_id", "md5").union(kept)
        rows.write.parquet(f"{out}/{name}")
    return merged


def erase_contacts(spark: SparkSession, root: str, requests: DataFrame, out: str) -> DataFrame:
    """Write every contact table without the contacts that ``requests`` (``md5``, lower case) name; count what went.

    A contact is named by the hash of its address or by any hash stored for it.
    """
    wanted = requests.select("md5").distinct()
    hashes = table(spark, root, "known_contacts").select("contact_id", email_md5("email").alias("md5"))
    hashes = hashes.union(table(spark, root, "known_hashes").select("contact_id", F.lower("md5")))
    named = hashes.where("contact_id is not null").join(wanted, "md5", "left_semi").select("contact_id").distinct()
    gone = written(named, f"{out}/erased").withColumn("gone", F.lit(True))
    report = None
    for name in CONTACT_TABLES:
        rows = table(spark, root, name)
        rows.join(gone, "contact_id", "left_anti").select(*rows.columns).write.parquet(f"{out}/{name}")
        counts = rows.select("contact_id").join(gone, "contact_id", "left").agg(F.count("*").alias("total"), F.count("gone").alias("erased"))
        counts = counts.select(F.lit(name).alias("table_name"), "total", "erased", (F.col("total") - F.col("erased")).alias("remaining"))
        report = counts if report is None else report.union(counts)
    return report


def erase_on_request(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Erase the people whose address hashes were handed in as hash lists."""
    requests = requested_hashes(table(spark, root, "list_lines"))
    return erase_contacts(spark, root, requests, out or run_folder(spark, "erase_on_request"))
