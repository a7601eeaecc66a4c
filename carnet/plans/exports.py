"""Export-side jobs: suppression lists, earlier exports, hash lists and interest counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.functions.contact import fix_century
from carnet.functions.email import normalize_email
from carnet.functions.text import coerce_integer as to_integer, scrub_null_token
from carnet.operators.ids import assign_dense_ids
from carnet.operators.joins import bounded_broadcast, hash_owners, known_addresses
from carnet.plans.common import run_folder, table, written
from carnet.sources.landed import FILE_KEYS, checked_file_facts, decoded_text, folder_lines
from carnet.sources.manifest import bracket_groups

# Columns of an earlier export, by position.
EXPORT_COLUMNS = ["mail", "prenom", "nom", "civilite", "birth", "cp", "ville", "ip", "provenance"]
# Suppression statuses: complaints, hard bounces and unsubscribes.
SUPPRESSING_STATUSES = ["plainte", "npai", "desabo"]


def folder_text(lines: DataFrame, folder: str, force_latin1: bool = False) -> DataFrame:
    """Decoded lines of one folder with the file's first line number."""
    src = folder_lines(lines, folder)
    facts, _ = checked_file_facts(src)
    rows = src.join(facts.select(*FILE_KEYS, "utf8", "first_line", "delimiter"), FILE_KEYS)
    utf8 = F.lit(False) if force_latin1 else F.col("utf8")
    return rows.withColumn("text", decoded_text(F.col("line"), utf8))


def export_rows(lines: DataFrame) -> DataFrame:
    """Data lines of earlier exports, comma-split into positional ``fields``; a first line that is a header is skipped."""
    rows = folder_text(lines, "exports")
    rows = rows.withColumn("fields", F.split("text", ",", -1))
    header = (F.col("line_no") == F.col("first_line")) & (F.lower(F.trim(F.get(F.col("fields"), 0))) == "mail")
    return rows.where(~F.coalesce(header, F.lit(False)))


def status_names(file_name: Column) -> Column:
    """Names (before any ``:`` code) of the second bracket group; null when there is no such group."""
    g = F.get(bracket_groups(file_name), 1)
    return F.when(g.isNotNull(), F.transform(F.split(g, ","), lambda t: F.trim(F.regexp_extract(t, r"^([^:-]*)", 1))))


def suppress_rows(lines: DataFrame) -> DataFrame:
    """Suppression-list lines with their file's status names; a first line ``mail`` is a header."""
    rows = folder_text(lines, "suppress")
    header = (F.col("line_no") == F.col("first_line")) & (F.lower(F.trim("text")) == "mail")
    return rows.where(~header).withColumn("statuses", status_names(F.col("file_name")))


def carries(statuses: Column, names: list[str]) -> Column:
    return F.exists(statuses, lambda s: s.isin(names))


def suppressed_addresses(lines: DataFrame, names: list[str] = SUPPRESSING_STATUSES) -> DataFrame:
    """Distinct normalised addresses of lists carrying one of ``names`` or no status group."""
    rows = suppress_rows(lines)
    chosen = rows.where(F.col("statuses").isNull() | carries(F.col("statuses"), names))
    email = normalize_email(F.col("text"))
    return chosen.select(email.alias("email")).where(F.col("email") != "").distinct()


def suppress(spark: SparkSession, root: str) -> DataFrame:
    """Earlier export lines whose address is on no complaint, bounce or unsubscribe list."""
    lines = table(spark, root, "list_lines")
    exports = export_rows(lines).select("file_name", "line_no", normalize_email(F.get(F.col("fields"), 0)).alias("email"))
    return exports.join(suppressed_addresses(lines), "email", "left_anti").select("file_name", "line_no", "email")


def union_blocklists(spark: SparkSession, root: str, status: str = "plainte") -> DataFrame:
    """Distinct addresses of lists carrying ``status`` or no status, flagged as complaints."""
    addrs = suppressed_addresses(table(spark, root, "list_lines"), [status])
    return addrs.select("email", F.lit(True).alias("complaint"))


# Status columns of a tagged suppression list.
TAGS = ["plainte", "npai", "desabo", "b2b"]


def read_tagged_export(spark: SparkSession, root: str) -> DataFrame:
    rows = suppress_rows(table(spark, root, "list_lines"))
    mail = F.trim(F.col("text"))
    st = F.coalesce(F.col("statuses"), F.array().cast("array<string>"))
    return rows.where(mail != "").select(
        "file_name", "line_no", mail.alias("mail"), *[F.array_contains(st, t).alias(t) for t in TAGS]
    )


def on_optin_lists(lines: DataFrame) -> DataFrame:
    """Export lines whose address is on an opt-in (or unsubscribe) suppression-folder list."""
    rows = suppress_rows(lines)
    optins = rows.where(F.coalesce(carries(F.col("statuses"), ["optin", "desabo"]), F.lit(False)))
    addrs = optins.select(normalize_email(F.col("text")).alias("email")).distinct()
    exports = export_rows(lines).select("file_name", "line_no", normalize_email(F.get(F.col("fields"), 0)).alias("email"))
    return exports.join(addrs, "email", "left_semi").select("file_name", "line_no", "email")


def intersect_lists(spark: SparkSession, root: str) -> DataFrame:
    return on_optin_lists(table(spark, root, "list_lines"))


def attach_previous_export(spark: SparkSession, root: str) -> DataFrame:
    """Collection origin from the earliest export line of each base address."""
    lines = table(spark, root, "list_lines")
    prov = F.get(F.col("fields"), 8)
    exports = export_rows(lines).select(
        normalize_email(F.get(F.col("fields"), 0)).alias("email"),
        F.when(prov != "", prov).alias("provenance"),
        F.struct("file_name", "line_no").alias("_at"),
    )
    previous = exports.groupBy("email").agg(F.min_by("provenance", "_at").alias("provenance"))
    contacts = table(spark, root, "known_contacts").select("contact_id", F.lower("email").alias("email"))
    return contacts.join(previous, "email", "left").select("contact_id", "provenance")


def coerce_integer(spark: SparkSession, root: str) -> DataFrame:
    rows = export_rows(table(spark, root, "list_lines"))
    codes = F.create_map(*[x for name in ("civilite", "cp") for x in (F.lit(name), F.get("fields", EXPORT_COLUMNS.index(name)))])
    values = rows.select("file_name", "line_no", F.explode(codes).alias("field", "raw")).withColumn("raw", F.when(F.col("raw") != "", F.col("raw")))
    return values.withColumn("value", to_integer(F.col("raw")))


def scrub_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    rows = export_rows(table(spark, root, "list_lines"))
    return rows.select("file_name", "line_no", F.posexplode("fields").alias("pos", "raw")).select(
        "file_name", "line_no", (F.col("pos") + 1).cast("int").alias("position"), scrub_null_token(F.col("raw")).alias("value")
    )


def audience(lines: DataFrame) -> DataFrame:
    """Earlier export rows, suppressed addresses removed, null tokens scrubbed, birth century repaired."""
    rows = export_rows(lines)
    cells = {c: scrub_null_token(F.get(F.col("fields"), i)) for i, c in enumerate(EXPORT_COLUMNS)}
    out = rows.select("file_name", "line_no", *[v.alias(k) for k, v in cells.items()])
    out = out.withColumn("mail", normalize_email(F.col("mail")))
    out = out.withColumn("birth", fix_century(F.try_to_date(F.col("birth"), "yyyy-MM-dd")))
    return out.join(suppressed_addresses(lines).withColumnRenamed("email", "mail"), "mail", "left_anti").select(
        "file_name", "line_no", *EXPORT_COLUMNS
    )


def write_csv(df: DataFrame, path: str, sep: str, header: bool = True, null_value: str = "") -> None:
    """Writes delimited text that keeps every value: outer white space stays, quotes inside a value are doubled."""
    options = {"sep": sep, "header": header, "nullValue": null_value, "emptyValue": "", "escape": '"'}
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**options, **keep).csv(path)


def read_csv(spark: SparkSession, path: str, sep: str, null_value: str = "") -> DataFrame:
    """Text columns of files that ``write_csv`` wrote, every value as it was; an empty value is null.

    Values may hold line breaks, so a file is read by one task. Large tables are written as many files.
    """
    options = {"sep": sep, "header": True, "nullValue": null_value, "quote": '"', "escape": '"', "multiLine": True}
    return spark.read.options(**options).csv(path)


def export_audience(spark: SparkSession, root: str) -> DataFrame:
    """Re-export earlier exports; written as a ``,`` CSV with header, null as empty."""
    out = audience(table(spark, root, "list_lines"))
    path = run_folder(spark, "export_audience")
    stored = written(out, f"{path}/rows")
    write_csv(stored.drop("file_name", "line_no"), f"{path}/csv", ",")
    return stored


def requested_hashes(lines: DataFrame) -> DataFrame:
    """Lines of the hash lists, trimmed and lower-cased, header and empty lines skipped."""
    rows = folder_text(lines, "hashes")
    md5 = F.lower(F.trim(F.col("text")))
    return rows.select("file_name", "line_no", md5.alias("md5")).where((F.col("md5") != "") & (F.col("md5") != "md5"))


# Requested hashes resolved to their owner: every non-empty, non-header line of the hash
# lists (a leading byte-order mark dropped), with the smallest contact holding that hash and
# its address (null when none).
RESOLVED_HASHES_SQL = """
WITH requested AS (
  SELECT file_name, line_no, lower(trim(ltrim(decode(line), chr(65279)))) AS md5 FROM list_lines WHERE folder = 'hashes'
), owners AS (
  SELECT md5, min(contact_id) AS contact_id FROM known_hashes GROUP BY md5
)
SELECT r.file_name, r.line_no, r.md5, o.contact_id, c.email
FROM requested r
LEFT JOIN owners o ON o.md5 = r.md5
LEFT JOIN known_contacts c ON c.contact_id = o.contact_id
WHERE r.md5 <> '' AND r.md5 <> 'md5'
"""


def resolve_hashes(spark: SparkSession, root: str) -> DataFrame:
    hashes = requested_hashes(table(spark, root, "list_lines"))
    owners = hash_owners(table(spark, root, "known_hashes"))
    contacts = table(spark, root, "known_contacts").select("contact_id", "email")
    return hashes.join(owners, "md5", "left").join(contacts, "contact_id", "left").select(
        "file_name", "line_no", "md5", "contact_id", "email"
    )


def enriched_rows(requested: DataFrame, hashes: DataFrame, contacts: DataFrame, identities: DataFrame, leads: DataFrame) -> DataFrame:
    """For each requested hash's contact: one row per identity and lead pair (leads optional).

    The output is, by definition, the product of a contact's identity and lead rows; both
    sides are joined on ``contact_id`` and AQE splits a skewed contact's partition.
    """
    wanted = requested.select("md5").distinct().join(hashes.select("md5", "contact_id"), "md5").select("contact_id").distinct()
    people = contacts.select("contact_id", "email").join(wanted, "contact_id", "left_semi")
    ids = identities.where(F.col("contact_id").isNotNull()).select(
        "contact_id", "first_name", "last_name", "title", fix_century(F.col("birth")).alias("birth"), "postcode", "city"
    )
    return people.join(ids, "contact_id").join(leads.select("contact_id", "ip", "origin", "lead_time"), "contact_id", "left")


def export_enriched_list(spark: SparkSession, root: str) -> DataFrame:
    """Enriched export for the requested hashes, written as a ``;`` CSV."""
    rows = enriched_rows(
        requested_hashes(table(spark, root, "list_lines")),
        table(spark, root, "known_hashes"),
        table(spark, root, "known_contacts"),
        table(spark, root, "known_identities"),
        table(spark, root, "known_leads"),
    )
    path = run_folder(spark, "export_enriched_list")
    stored = written(rows, f"{path}/rows")
    write_csv(stored, f"{path}/csv", ";")
    return stored


# Counter columns start at this 0-based position of an interest file.
FIRST_COUNTER = 9
# Pass-through columns of an interest file, by position.
INTEREST_PASSTHROUGH = ["email", "civilite", "nom", "prenom", "zip", "tel1", "tel2"]


def _counter(v: Column) -> Column:
    return F.when(v.rlike("^[0-9]+$"), v.try_cast("long")).otherwise(F.lit(0).cast("long"))


def interest_catalogue(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(data rows, per-file header positions, catalogue ``(interest_id, name)``).

    Interest ids follow first appearance, scanning files by name and columns left to right.
    """
    rows = folder_text(lines, "interests").withColumn("fields", F.split("text", ",", -1))
    is_header = F.col("line_no") == F.col("first_line")
    headers = rows.where(is_header).select("file_name", F.posexplode("fields").alias("pos", "column"))
    counters = headers.where((F.col("pos") >= FIRST_COUNTER) & F.col("column").rlike("_[OC]$")).withColumn(
        "name", F.regexp_replace("column", "_[OC]$", "")
    )
    first_seen = counters.groupBy("name").agg(F.min(F.struct("file_name", "pos")).alias("_first"))
    catalogue = assign_dense_ids(
        first_seen.select("name", "_first"), ["_first"], first_seen.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("base")), "interest_id"
    ).select(F.col("interest_id").cast("int"), "name")
    return rows.where(~is_header), counters, catalogue


def interest_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    data, counters, catalogue = interest_catalogue(lines)
    cat = bounded_broadcast(catalogue)
    layout = (
        counters.join(cat, "name")
        .groupBy("file_name")
        .agg(F.collect_list(F.struct("pos", "interest_id", F.substring("column", -1, 1).alias("kind"))).alias("layout"))
    )
    rows = data.join(bounded_broadcast(layout), "file_name", "left")
    fields = F.col("fields")
    lay = F.coalesce(F.col("layout"), F.array().cast("array<struct<pos:int,interest_id:int,kind:string>>"))
    weighted = F.transform(
        lay,
        lambda e: F.struct(
            e["interest_id"].alias("k"),
            (_counter(F.get(fields, e["pos"])) * F.when(e["kind"] == "C", 3).otherwise(1)).alias("v"),
        ),
    )
    ids = F.array_distinct(F.transform(lay, lambda e: e["interest_id"]))
    sums = F.transform(
        ids,
        lambda k: F.struct(
            k.alias("key"),
            F.aggregate(F.filter(weighted, lambda w: w["k"] == k), F.lit(0).cast("long"), lambda acc, w: acc + w["v"]).alias("value"),
        ),
    )
    positive = F.filter(sums, lambda s: s["value"] > 0)
    # A sum beyond the range of a score has no score, but its interest stays.
    fitting = F.transform(positive, lambda s: F.struct(s["key"].alias("key"), s["value"].try_cast("int").alias("value")))
    scores = F.when(F.size(positive) > 0, F.map_from_entries(F.array_sort(fitting)))
    out = rows.select(
        "file_name",
        "line_no",
        *[F.when(F.get(fields, i) != "", F.get(fields, i)).alias(c) for i, c in enumerate(INTEREST_PASSTHROUGH)],
        scores.alias("scores"),
    )
    return out, catalogue


def interest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per interest-file line, the map of interest scores; writes the catalogue and known contacts' scores."""
    rows, catalogue = interest_rows(table(spark, root, "list_lines"))
    path = run_folder(spark, "interest_scores")
    catalogue.write.mode("overwrite").parquet(f"{path}/interests")
    stored = written(rows, f"{path}/rows")
    known = known_addresses(table(spark, root, "known_contacts"))
    scored = stored.select(normalize_email(F.col("email")).alias("email"), F.explode("scores").alias("interest_id", "score"))
    scored.join(known, "email").select("contact_id", "interest_id", "score").write.mode("overwrite").parquet(
        f"{path}/interest_scores/batch=interests"
    )
    return stored
