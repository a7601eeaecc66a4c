"""The import of landed contact lists into the base, step by step and as one job.

The cleaned, numbered import frame is materialised once; every table write is an
independent projection of it. Appends are anti-joined with what is already stored, so a
second run over the same files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.functions import contact as C
from carnet.functions import text as T
from carnet.functions.email import email_md5, is_usable_email
from carnet.operators.joins import bounded_broadcast
from carnet.operators.rows import drop_empty_payload, drop_missing_keys
from carnet.plans.common import run_folder, table, written
from carnet.plans.exports import read_csv, write_csv
from carnet.plans.imports import (
    CLEANERS,
    address_ids,
    contact_rows_of,
    dimension_ids,
    flagged_contacts,
    import_rows,
    score_entries,
    upsert_sources,
)

# File-name status tokens and the status they record; the second element names the
# dimension kind whose code must follow the token (``name:code``), if any.
STATUS_TOKENS = {
    "b2b": ("b2b", None), "mimi_b2b": ("b2b", None),
    "ouvreur": ("opener", None), "mimi_ouvreur": ("opener", None),
    "plainte": ("complaint", None), "mimi_plainte": ("complaint", None), "plainte_mimi": ("complaint", None),
    "npai": ("bounce", None), "base_mimi_npai": ("bounce", None),
    "ok": ("verified", None), "ok_npai": ("verified", None),
    "regie": ("network", "network"), "actif": ("network_active", "network"),
    "optin": ("optin", "optin"), "desabo": ("unsubscribe", "optin"),
    "routeur": ("sender", "sender"),
    "partner": ("partner", "partner"),
    "pcp": ("pcp", None), "pcpwl": ("pcpwl", None), "pcpsm": ("pcpsm", None),
    "emarsys": ("emarsys", None), "emarsys_plainte": ("emarsys_plainte", None),
}
STATUS_COLUMNS = ["contact_id", "status", "dim_id", "status_date", "comment"]


def status_vocabulary(spark: SparkSession) -> DataFrame:
    """The token vocabulary as a small replaceable table ``(token, status, kind)``."""
    return spark.createDataFrame([(t, s, k) for t, (s, k) in STATUS_TOKENS.items()], "token string, status string, kind string")


def numbered_rows(rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Usable import rows with their address's contact id and ``is_new`` (repeats share the id)."""
    usable = rows.where(is_usable_email(F.col("email")))
    ids = address_ids(usable.select("email").distinct(), contacts)
    return usable.join(ids, "email")


def numbered_import(spark: SparkSession, root: str, rows: DataFrame, folder: str) -> DataFrame:
    """``numbered_rows`` of import rows that are stored in ``folder`` first.

    Numbering reads all addresses before it reads the rows, so the lines would be parsed twice otherwise. Only the
    columns of ``rows`` are stored.
    """
    return numbered_rows(written(rows, folder), table(spark, root, "known_contacts"))


def _null_safe_anti(df: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    s = stored.select(*keys)
    return df.join(s, [df[k].eqNullSafe(s[k]) for k in keys], "left_anti")


def status_rows(numbered: DataFrame, statuses: DataFrame, dimensions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(status rows to append, tokens whose dimension code is unknown).

    One row per contact and recognised token, dated by the token or the file; rows already
    stored (same contact, status, dimension and date) are skipped.
    """
    spark = numbered.sparkSession
    per_file = numbered.select(
        "file_name", "contact_id", F.explode(F.arrays_zip("status_names", "status_codes", "status_dates")).alias("s")
    ).select(
        "file_name", "contact_id", F.col("s.status_names").alias("token"), F.col("s.status_codes").alias("code"),
        F.col("s.status_dates").alias("status_date"),
    )
    vocab = F.broadcast(status_vocabulary(spark))  # fixed-size vocabulary
    routed = per_file.join(vocab, "token")
    dims = F.broadcast(dimension_ids(dimensions))  # fixed-size catalogue
    resolved = routed.join(dims, ["kind", "code"], "left")
    needs_dim = F.col("kind").isNotNull()
    unresolved = resolved.where(needs_dim & F.col("dim_id").isNull()).select("file_name", "token", "code").distinct()
    ok = resolved.where(~needs_dim | F.col("dim_id").isNotNull()).select(
        "contact_id", "status", F.when(needs_dim, F.col("dim_id")).cast("int").alias("dim_id"), "status_date",
        F.lit(None).cast("string").alias("comment"),
    ).distinct()
    return _null_safe_anti(ok, statuses, ["contact_id", "status", "dim_id", "status_date"]), unresolved


def route_statuses(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).select("email", "file_name", "status_names", "status_codes", "status_dates")
    numbered = numbered_import(spark, root, rows, run_folder(spark, "route_statuses"))
    rows, _ = status_rows(numbered, table(spark, root, "known_statuses"), table(spark, root, "dimension_codes"))
    return rows


def provenance_links(numbered: DataFrame, sources: DataFrame, links: DataFrame) -> DataFrame:
    """Links between usable contacts and their file's source, for files with provenance on, once each."""
    src = bounded_broadcast(sources.select("code", "source_id"))
    pairs = numbered.where(F.col("provenance_on")).select("code", "contact_id").distinct().join(src, "code")
    return pairs.select("contact_id", "source_id").distinct().join(links.select("contact_id", "source_id"), ["contact_id", "source_id"], "left_anti")


def link_provenance(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).select("email", "code", "provenance_on")
    numbered = numbered_import(spark, root, rows, run_folder(spark, "link_provenance"))
    return provenance_links(numbered, upsert_sources(spark, root), table(spark, root, "contact_sources"))


IDENTITY_KEY = ["contact_id", "first_name", "last_name", "title", "postcode", "city"]


def identity_values() -> list[Column]:
    """The identity fields of an import row, cleaned; null where its file doesn't declare them."""
    return [
        T.clean_person_name(F.col("prenom")).alias("first_name"),
        T.clean_person_name(F.col("nom")).alias("last_name"),
        C.clean_title(F.col("civilite")).alias("title"),
        C.clean_birth(F.col("birth")).alias("birth"),
        C.clean_postcode(F.col("cp")).alias("postcode"),
        T.clean_city(F.col("ville")).alias("city"),
    ]


def attribute_values() -> list[Column]:
    """All that the satellites store of an import row, cleaned; null where its file doesn't declare it."""
    return [
        *identity_values(),
        C.clean_ip(F.col("ip")).alias("ip"),
        C.clean_provenance(F.col("provenance")).alias("origin"),
        C.clean_event_date(F.col("date")).alias("lead_time"),
        CLEANERS["port"](F.col("port")).alias("mobile"),
        *[CLEANERS[c](F.col(c)).alias(c) for c in ("tel", "tel1", "tel2")],
        score_entries(F.col("score")).alias("scores"),
    ]


def identity_candidates(numbered: DataFrame) -> DataFrame:
    """Distinct identity rows of numbered ``identity_values``; rows with no value are dropped."""
    fields = ["first_name", "last_name", "title", "birth", "postcode", "city"]
    return drop_empty_payload(numbered.select("contact_id", *fields), fields).distinct()


def new_identities(numbered: DataFrame, identities: DataFrame) -> DataFrame:
    """Identity candidates not already stored for the contact; ``birth`` is ignored in the comparison."""
    return _null_safe_anti(identity_candidates(numbered), identities, IDENTITY_KEY)


def drop_already_loaded(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).select("email", *identity_values())
    numbered = numbered_import(spark, root, rows, run_folder(spark, "drop_already_loaded"))
    return new_identities(numbered, table(spark, root, "known_identities"))


#: The stored table of each satellite of a contact.
SATELLITES = {
    "identities": "known_identities",
    "leads": "known_leads",
    "mobiles": "known_mobiles",
    "landlines": "known_landlines",
    "interest_scores": "known_scores",
}


def satellites(numbered: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows to append per satellite, without those ``stored`` already; its keys are those of ``SATELLITES``."""
    return new_attributes(numbered.select("contact_id", *attribute_values()), stored)


def new_attributes(numbered: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``satellites`` of numbered ``attribute_values``, which each satellite reads: best stored before."""
    lead_rows = drop_empty_payload(numbered.select("contact_id", "ip", "origin", "lead_time"), ["ip", "origin", "lead_time"]).distinct()
    mobiles = drop_missing_keys(numbered.select("contact_id", "mobile"), ["mobile"]).distinct()
    landlines = drop_empty_payload(numbered.select("contact_id", "tel", "tel1", "tel2"), ["tel", "tel1", "tel2"]).distinct()
    scores = numbered.select("contact_id", F.explode("scores").alias("e")).select(
        "contact_id", F.col("e.interest_id").alias("interest_id"), F.col("e.score").alias("score")
    ).distinct()
    return {
        "identities": new_identities(numbered, stored["identities"]),
        "leads": _null_safe_anti(lead_rows, stored["leads"], lead_rows.columns),
        "mobiles": _null_safe_anti(mobiles, stored["mobiles"], mobiles.columns),
        "landlines": _null_safe_anti(landlines, stored["landlines"], landlines.columns),
        "interest_scores": _null_safe_anti(scores, stored["interest_scores"], scores.columns),
    }


def _as_long(name: str, df: DataFrame) -> DataFrame:
    values = [c for c in df.columns if c != "contact_id"]
    return df.select(
        F.lit(name).alias("satellite"), "contact_id",
        F.create_map(*[x for c in values for x in (F.lit(c), F.col(c).cast("string"))]).alias("values"),
    )


def append_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every satellite's new rows, written per satellite and returned in one long table."""
    base = run_folder(spark, "append_attributes")
    numbered = numbered_import(spark, root, import_rows(spark, root).select("email", *attribute_values()), f"{base}/rows")
    numbered = written(numbered, f"{base}/numbered")
    out = None
    sat = new_attributes(numbered, {name: table(spark, root, stored) for name, stored in SATELLITES.items()})
    for name, df in sat.items():
        stored = written(df, f"{base}/{name}")
        long = _as_long(name, stored)
        out = long if out is None else out.unionByName(long)
    return out


# What an import row takes over from its file's name.
FILE_FIELDS = ["code", "provenance_on", "flags", "status_names", "status_codes", "status_dates"]


def import_files_into(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole import of the landed lists; returns one row per usable address.

    Writes sources, new contacts with their hashes, provenance links, statuses, the
    satellites, the contact snapshot with file flags, and rejected lines by reason.

    Lines are parsed and cleaned once, and what concerns an address as a whole is summed up once for all of its rows.
    """
    refused = F.when(F.col("reason").isNotNull(), F.col("text")).alias("text")
    rows = import_rows(spark, root).select("file_name", "line_no", "email", "reason", refused, *FILE_FIELDS, *attribute_values())
    rows = written(rows, f"{out}/rows")
    contacts = table(spark, root, "known_contacts")
    written(rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason"), f"{out}/rejects", partition_by=["reason"])
    usable = rows.where(F.col("reason").isNull()).drop("line_no", "reason", "text")
    addresses = usable.groupBy("email").agg(
        F.count_distinct("file_name").cast("int").alias("n_files"), *[F.bool_or(F.array_contains("flags", f)).alias(f) for f in ("b2c", "b2b")]
    )
    addresses = written(address_ids(addresses, contacts), f"{out}/addresses")
    numbered = written(usable.drop("flags").join(addresses.select("email", "contact_id"), "email").drop("email"), f"{out}/numbered")
    sources = written(upsert_sources(spark, root), f"{out}/sources")
    new = written(contact_rows_of(addresses), f"{out}/contacts_appended")
    new.select("contact_id", email_md5(F.col("email")).alias("md5")).write.mode("overwrite").parquet(f"{out}/contact_hashes_appended")
    provenance_links(numbered, sources, table(spark, root, "contact_sources")).write.mode("overwrite").parquet(f"{out}/contact_sources_appended")
    statuses, unresolved = status_rows(numbered, table(spark, root, "known_statuses"), table(spark, root, "dimension_codes"))
    statuses.write.mode("overwrite").parquet(f"{out}/statuses_appended")
    unresolved.write.mode("overwrite").parquet(f"{out}/rejects_status_codes")
    known = {name: table(spark, root, stored) for name, stored in SATELLITES.items()}
    for name, df in new_attributes(numbered, known).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}_appended")
    flagged_contacts(addresses.select("email", "b2c", "b2b"), contacts).write.mode("overwrite").parquet(f"{out}/contacts")
    return addresses.select("email", "contact_id", "is_new", "n_files")


def import_files(spark: SparkSession, root: str) -> DataFrame:
    return import_files_into(spark, root, run_folder(spark, "import_files"))


def write_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Import lines refused by the address filter, written partitioned by reason."""
    rows = import_rows(spark, root).where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")
    return written(rows, run_folder(spark, "write_rejects"), partition_by=["reason"]).select("file_name", "line_no", "text", "reason")


def delimited_name(num: str, table_name: str, columns: list[str], rows: int, comment: str = "", header: bool = True) -> str:
    """``<num>_[cols]_<comment>_<table>_<rows div 1000>k.csv``; columns are listed when there is no header."""
    parts = [num]
    if not header:
        parts.append("[" + ",".join(columns) + "]")
    if comment:
        parts.append(comment)
    parts += [table_name, f"{rows // 1000}k.csv"]
    return "_".join(parts)


def write_delimited_table(df: DataFrame, folder: str, num: str, table_name: str, staging: bool, comment: str = "") -> str:
    """Write ``df`` as a staging (``;``, null as ``NULL``) or export (``,``, null empty) CSV folder.

    The folder is named by its content. Nothing is written for an empty table.
    """
    n = df.count()
    if n == 0:
        return ""
    name = delimited_name(num, table_name, df.columns, n, comment)
    path = f"{folder}/{name}"
    if staging:
        write_csv(df, path, ";", header=True, null_value="NULL")
    else:
        write_csv(df, path, ",", header=True, null_value="")
    return path


def write_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Stage the identity table and export it; return the export read back as text."""
    ids = table(spark, root, "known_identities")
    folder = run_folder(spark, "write_delimited")
    write_delimited_table(ids, folder, "1", "identities", staging=True)
    path = write_delimited_table(ids, folder, "1", "identities", staging=False, comment="export")
    return read_csv(spark, path, ",")


def bulk_append_csv(spark: SparkSession, staged: str, target: DataFrame, sep: str = ";") -> DataFrame:
    """Staged CSV rows typed to ``target``'s schema by column name; empty text is null."""
    raw = read_csv(spark, staged, sep)
    cols = []
    for field in target.schema.fields:
        c = F.col(field.name) if field.name in raw.columns else F.lit(None)
        cols.append(F.when(c != "", c).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def bulk_append(spark: SparkSession, root: str) -> DataFrame:
    """The lead table with a staged ``;`` file of the same rows appended by column name: each row twice."""
    leads = table(spark, root, "known_leads")
    folder = run_folder(spark, "bulk_append")
    write_csv(leads.select(*reversed(leads.columns)), f"{folder}/staged", ";", header=True, null_value="")
    leads.write.parquet(f"{folder}/leads")
    bulk_append_csv(spark, f"{folder}/staged", leads).write.mode("append").parquet(f"{folder}/leads")
    return spark.read.parquet(f"{folder}/leads")
