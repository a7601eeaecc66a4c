"""Identity consolidation: golden records, value variants and hash-keyed profile documents.

All are one shuffle on ``contact_id`` with partial aggregation; a contact with very many
identity rows only carries its distinct values across the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.functions.contact import fix_century, title_label, title_zero_based
from carnet.operators.joins import bounded_broadcast
from carnet.plans.common import run_folder, table, written

IDENTITY_FIELDS = ["first_name", "last_name", "title", "birth", "postcode", "city"]

# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs below.
GOLDEN_IDENTITY_SQL = """
SELECT contact_id,
  arg_min(first_name, identity_id) FILTER (WHERE first_name IS NOT NULL) AS first_name,
  arg_min(last_name, identity_id) FILTER (WHERE last_name IS NOT NULL) AS last_name,
  arg_min(title, identity_id) FILTER (WHERE title IS NOT NULL) AS title,
  arg_min(birth, identity_id) FILTER (WHERE birth IS NOT NULL) AS birth,
  arg_min(postcode, identity_id) FILTER (WHERE postcode IS NOT NULL) AS postcode,
  arg_min(city, identity_id) FILTER (WHERE city IS NOT NULL) AS city,
  count(*) > 1 AS info_sup
FROM known_identities WHERE contact_id IS NOT NULL GROUP BY contact_id
"""

IDENTITY_VARIANTS_SQL = """
SELECT contact_id,
  string_agg(DISTINCT first_name, ',' ORDER BY first_name) AS first_name,
  string_agg(DISTINCT last_name, ',' ORDER BY last_name) AS last_name,
  string_agg(DISTINCT CAST(title AS VARCHAR), ',' ORDER BY CAST(title AS VARCHAR)) AS title,
  string_agg(DISTINCT CAST(birth AS VARCHAR), ',' ORDER BY CAST(birth AS VARCHAR)) AS birth,
  string_agg(DISTINCT postcode, ',' ORDER BY postcode) AS postcode,
  string_agg(DISTINCT city, ',' ORDER BY city) AS city
FROM known_identities WHERE contact_id IS NOT NULL GROUP BY contact_id
"""

CONSOLIDATED_IDENTITY_SQL = """
SELECT contact_id,
  arg_min(first_name, identity_id) FILTER (WHERE first_name IS NOT NULL) AS first_name,
  arg_min(last_name, identity_id) FILTER (WHERE last_name IS NOT NULL) AS last_name,
  arg_min(title, identity_id) FILTER (WHERE title IS NOT NULL) AS title,
  arg_min(birth, identity_id) FILTER (WHERE birth IS NOT NULL) AS birth,
  arg_min(postcode, identity_id) FILTER (WHERE postcode IS NOT NULL) AS postcode,
  arg_min(city, identity_id) FILTER (WHERE city IS NOT NULL) AS city,
  count(*) > 1 AS info_sup,
  string_agg(DISTINCT first_name, ',' ORDER BY first_name) AS variants_first_name,
  string_agg(DISTINCT last_name, ',' ORDER BY last_name) AS variants_last_name
FROM known_identities WHERE contact_id IS NOT NULL GROUP BY contact_id
"""

BIRTH_CENTURY_SQL = """
SELECT identity_id,
  CASE WHEN year(birth) > 2000 THEN CAST(birth - INTERVAL 100 YEAR AS DATE)
       WHEN year(birth) < 1900 THEN CAST(birth + INTERVAL 100 YEAR AS DATE)
       ELSE birth END AS birth,
  coalesce(year(birth) > 2000 OR year(birth) < 1900, false) AS changed
FROM known_identities
"""

TITLE_CODINGS_SQL = """
SELECT identity_id,
  CASE WHEN title IN (1, 2, 3) THEN title - 1 END AS zero_based,
  CASE WHEN title = 1 THEN 'Mr.' WHEN title IN (2, 3) THEN 'Mme' END AS label
FROM known_identities
"""

ROWS_OF_SOURCE_SQL = """
SELECT identity_id, contact_id FROM known_identities WHERE contact_id IN (
  SELECT cs.contact_id FROM contact_sources cs JOIN known_sources s ON cs.source_id = s.source_id
  WHERE s.code LIKE '1%')
"""

FIRST_IDENTITY_OF_SOURCE_SQL = """
WITH chosen AS (
  SELECT contact_id, email FROM known_contacts
  WHERE ok_plainte IS DISTINCT FROM false
    AND contact_id IN (SELECT contact_id FROM contact_sources WHERE source_id = 3)),
firsts AS (
  SELECT contact_id, min(identity_id) AS identity_id FROM known_identities
  WHERE contact_id IS NOT NULL GROUP BY contact_id)
SELECT ch.contact_id, ch.email, i.first_name, i.last_name, i.title, i.birth, i.postcode, i.city
FROM chosen ch LEFT JOIN firsts f ON f.contact_id = ch.contact_id
LEFT JOIN known_identities i ON i.identity_id = f.identity_id
"""

PROFILE_VIEW_SQL = """
WITH v AS (
  SELECT contact_id,
    string_agg(DISTINCT first_name, ',' ORDER BY first_name) AS variants_first_name,
    string_agg(DISTINCT last_name, ',' ORDER BY last_name) AS variants_last_name
  FROM known_identities WHERE contact_id IS NOT NULL GROUP BY contact_id),
h AS (SELECT DISTINCT contact_id, md5 FROM known_hashes)
SELECT c.contact_id, c.email, h.md5, v.variants_first_name, v.variants_last_name
FROM known_contacts c LEFT JOIN h ON h.contact_id = c.contact_id JOIN v ON v.contact_id = c.contact_id
"""
# Stored (French) names of the identity fields, used as profile keys.
PROFILE_KEYS = {"first_name": "prenom", "last_name": "nom", "title": "civilite", "birth": "birth", "postcode": "cp", "city": "ville"}


def _first_values() -> list[Column]:
    """The first non-null value of each field separately (by ``identity_id``), and whether there are more rows."""
    firsts = [F.min_by(f, F.when(F.col(f).isNotNull(), F.col("identity_id"))).alias(f) for f in IDENTITY_FIELDS]
    return [*firsts, (F.count(F.lit(1)) > 1).alias("info_sup")]


def golden_identity_of(identities: DataFrame) -> DataFrame:
    """Per contact, the first non-null value of each field separately (by ``identity_id``)."""
    return identities.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(*_first_values())


def _as_text(field: str) -> Column:
    return F.col(field).cast("string")


def variant_lists(identities: DataFrame, fields: list[str] = IDENTITY_FIELDS) -> DataFrame:
    """Per contact, the sorted distinct non-null text values of each field, as arrays."""
    ids = identities.where(F.col("contact_id").isNotNull())
    return ids.groupBy("contact_id").agg(*[F.array_sort(F.collect_set(_as_text(f))).alias(f) for f in fields])


def _joined(c: Column) -> Column:
    return F.when(F.size(c) > 0, F.array_join(c, ","))


def identity_variants_of(identities: DataFrame) -> DataFrame:
    """Per contact and field, distinct non-null values sorted and comma-joined (null if none)."""
    lists = variant_lists(identities)
    return lists.select("contact_id", *[_joined(F.col(f)).alias(f) for f in IDENTITY_FIELDS])


def _profile_entries(field: str) -> Column:
    key = PROFILE_KEYS[field]
    vals = F.col(field)

    def entry(v: Column, i: Column) -> Column:
        name = F.when(F.size(vals) == 1, F.lit(key)).otherwise(F.concat(F.lit(key + "_"), (i + 1).cast("string")))
        return F.struct(name.alias("key"), v.alias("value"))

    return F.transform(vals, entry)


def profile_of(lists: DataFrame) -> Column:
    """Key-sorted flat JSON of the variant lists: ``key`` for one value, ``key_1..key_n`` for several."""
    entries = F.concat(*[_profile_entries(f) for f in IDENTITY_FIELDS])
    ordered = F.array_sort(entries, lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    return F.to_json(F.map_from_entries(ordered))


def golden_identity(spark: SparkSession, root: str) -> DataFrame:
    return golden_identity_of(table(spark, root, "known_identities"))


def identity_variants(spark: SparkSession, root: str) -> DataFrame:
    return identity_variants_of(table(spark, root, "known_identities"))


def consolidate_identities_into(identities: DataFrame, out: str) -> DataFrame:
    """Write the golden identity and variants tables under ``out``; return golden rows with name variants.

    Both tables come from one grouping of the identities.
    """
    variants = {f"variants_{f}": F.array_sort(F.collect_set(_as_text(f))) for f in IDENTITY_FIELDS}
    grouped = identities.where(F.col("contact_id").isNotNull()).groupBy("contact_id")
    lists = grouped.agg(*_first_values(), *[c.alias(name) for name, c in variants.items()])
    summary = written(lists.withColumns({name: _joined(F.col(name)) for name in variants}), f"{out}/summary")
    golden = summary.drop(*variants)
    golden.write.mode("overwrite").parquet(f"{out}/golden_identities")
    summary.select("contact_id", *[F.col(f"variants_{f}").alias(f) for f in IDENTITY_FIELDS]).write.mode("overwrite").parquet(f"{out}/identity_variants")
    return summary.select(*golden.columns, "variants_first_name", "variants_last_name")


def consolidate_identities(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both identity summary tables and return the golden rows with name variants."""
    return consolidate_identities_into(table(spark, root, "known_identities"), run_folder(spark, "consolidate_identities"))


def profile_json(spark: SparkSession, root: str) -> DataFrame:
    lists = variant_lists(table(spark, root, "known_identities"))
    return lists.select("contact_id", profile_of(lists).alias("profile"))


def profile_view(spark: SparkSession, root: str, only_with_identity: bool = True) -> DataFrame:
    """Contacts with each distinct hash and their first and last name variants."""
    contacts = table(spark, root, "known_contacts").select("contact_id", "email")
    hashes = table(spark, root, "known_hashes").select("contact_id", "md5").distinct()
    lists = variant_lists(table(spark, root, "known_identities"), ["first_name", "last_name"])
    how = "inner" if only_with_identity else "left"
    return (
        contacts.join(hashes, "contact_id", "left")
        .join(lists, "contact_id", how)
        .select(
            "contact_id",
            "email",
            "md5",
            _joined(F.col("first_name")).alias("variants_first_name"),
            _joined(F.col("last_name")).alias("variants_last_name"),
        )
    )


def profile_documents(contacts: DataFrame, hashes: DataFrame, identities: DataFrame) -> DataFrame:
    """Per distinct (hash, contact) of existing contacts: id, address and profile JSON (null without identity)."""
    lists = variant_lists(identities)
    profiles = lists.select("contact_id", profile_of(lists).alias("profile"))
    pairs = hashes.select("md5", "contact_id").distinct()
    return (
        pairs.join(contacts.select("contact_id", "email"), "contact_id")
        .join(profiles, "contact_id", "left")
        .select("md5", "contact_id", "email", "profile")
    )


def export_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Write the hash-keyed profile dataset as gzip JSON lines and return it."""
    docs = profile_documents(
        table(spark, root, "known_contacts"), table(spark, root, "known_hashes"), table(spark, root, "known_identities")
    )
    out = run_folder(spark, "export_profiles")
    docs.write.mode("overwrite").option("compression", "gzip").json(out)
    return spark.read.schema(docs.schema).json(out)


def fix_birth_century(spark: SparkSession, root: str) -> DataFrame:
    ids = table(spark, root, "known_identities")
    fixed = fix_century(F.col("birth"))
    return ids.select("identity_id", fixed.alias("birth"), F.coalesce(fixed != F.col("birth"), F.lit(False)).alias("changed"))


def format_title(spark: SparkSession, root: str) -> DataFrame:
    ids = table(spark, root, "known_identities")
    return ids.select("identity_id", title_zero_based(F.col("title")).alias("zero_based"), title_label(F.col("title")).alias("label"))


def rows_of_source(spark: SparkSession, root: str, pattern: str = "1%") -> DataFrame:
    """Identity rows of contacts linked to any source whose code matches a LIKE pattern."""
    sources = table(spark, root, "known_sources").where(F.col("code").like(pattern)).select("source_id")
    linked = table(spark, root, "contact_sources").join(bounded_broadcast(sources), "source_id", "left_semi")
    ids = table(spark, root, "known_identities")
    return ids.join(linked.select("contact_id"), "contact_id", "left_semi").select("identity_id", "contact_id")


def first_identity(identities: DataFrame) -> DataFrame:
    """Per contact, its identity row with the smallest ``identity_id``."""
    firsts = identities.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.min_by(F.struct(*IDENTITY_FIELDS), F.col("identity_id")).alias("_id")
    )
    return firsts.select("contact_id", *[F.col(f"_id.{f}").alias(f) for f in IDENTITY_FIELDS])


def attach_one_identity(spark: SparkSession, root: str, source_id: int = 3) -> DataFrame:
    """Contacts of a source, minus complainers, each with its first identity row."""
    linked = table(spark, root, "contact_sources").where(F.col("source_id") == source_id).select("contact_id")
    contacts = table(spark, root, "known_contacts").where(F.coalesce(F.col("ok_plainte"), F.lit(True)))
    chosen = contacts.join(linked, "contact_id", "left_semi").select("contact_id", "email")
    return chosen.join(first_identity(table(spark, root, "known_identities")), "contact_id", "left")
