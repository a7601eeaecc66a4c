"""Jobs over the landed import lists: normalise, validate, match, number and clean.

Each job reads the line table once through ``contact_rows`` (decode, delimiter, header
skip, positional binding) and expresses the rest as projections, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.functions import contact as C
from carnet.functions import text as T
from carnet.functions.email import email_domain, is_usable_email, normalize_email, reject_reason
from carnet.operators.ids import assign_dense_ids, max_id
from carnet.operators.joins import known_addresses
from carnet.plans.common import table
from carnet.sources.landed import CONTACT_COLUMNS, contact_rows, declares, read_contact_files as _read_contact_files
from carnet.sources.manifest import bracket_groups, file_manifest as _file_manifest, front_tokens


def import_rows(spark: SparkSession, root: str) -> DataFrame:
    """Import-folder data rows with the normalised address ``email`` and its ``reason`` if refused."""
    rows = contact_rows(table(spark, root, "list_lines"), "import")
    email = normalize_email(F.col("mail"))
    return rows.withColumn("email", email).withColumn("reason", reject_reason(F.col("email")))


def import_file_names(spark: SparkSession, root: str) -> DataFrame:
    """The names of the landed import files. They are stored, so a name is parsed once, not for each line of its file."""
    lines = table(spark, root, "list_lines").where(F.col("folder") == "import")
    return lines.select("file_name").distinct().checkpoint(eager=True)


def address_ids(addresses: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct addresses with ``contact_id`` and ``is_new``: known ones keep their id, new ones are
    numbered after the base's maximum in ascending address order. Further columns are kept."""
    # Materialised once: numbering samples range bounds and then shuffles, and both the known
    # and the new branch read these rows, so the line pipeline above must not run again.
    addresses = addresses.checkpoint(eager=True)
    known = known_addresses(contacts)
    matched = addresses.join(known, "email", "left")
    old = matched.where(F.col("contact_id").isNotNull()).withColumn("is_new", F.lit(False))
    fresh = assign_dense_ids(
        matched.where(F.col("contact_id").isNull()).drop("contact_id"), ["email"], max_id(contacts, "contact_id"), "contact_id"
    ).withColumn("is_new", F.lit(True))
    return old.unionByName(fresh)


def usable_addresses(rows: DataFrame) -> DataFrame:
    return rows.where(is_usable_email(F.col("email"))).select("email").distinct()


# ---------------------------------------------------------------- manifest-level queries


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed import file with what its name declares."""
    return _file_manifest(import_file_names(spark, root))


def split_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Which satellite tables each import file feeds, from its declared columns."""
    m = file_manifest(spark, root)

    def any_of(*names: str) -> Column:
        cond = None
        for n in names:
            c = F.array_contains("columns", n)
            cond = c if cond is None else cond | c
        return cond

    return m.select(
        "file_name",
        any_of("prenom", "nom", "civilite", "birth", "cp", "ville").alias("identity"),
        any_of("ip", "provenance", "date").alias("lead"),
        any_of("port").alias("mobile"),
        any_of("tel", "tel1", "tel2").alias("landline"),
        any_of("score").alias("score"),
    )


# Status names that need a dimension code, and the dimension kind they resolve in.
DIMENSION_KINDS = {"optin": "optin", "desabo": "optin", "regie": "network", "actif": "network", "partner": "partner", "routeur": "sender"}


def dimension_ids(dimensions: DataFrame) -> DataFrame:
    return dimensions.groupBy("kind", "code").agg(F.min("dim_id").alias("dim_id"))


def resolve_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Dimension ids of the qualified status tokens (``name:code``) declared in file names."""
    files = import_file_names(spark, root)
    groups = bracket_groups(F.col("file_name"))
    tokens = files.select(
        "file_name", F.explode(F.transform(F.split(F.get(groups, 1), ","), lambda t: F.trim(t))).alias("token")
    )
    pat = r"^([^:-]*):([^-]*)(?:-.*)?$"
    kinds = F.create_map(*[F.lit(x) for kv in DIMENSION_KINDS.items() for x in kv])
    parsed = tokens.where(F.col("token").rlike(pat)).select(
        "file_name",
        "token",
        kinds[F.regexp_extract("token", pat, 1)].alias("kind"),
        F.regexp_extract("token", pat, 2).alias("code"),
    ).where(F.col("kind").isNotNull())
    dims = F.broadcast(dimension_ids(table(spark, root, "dimension_codes")))  # fixed-size catalogue
    return parsed.join(dims, ["kind", "code"], "left").select("file_name", "token", "kind", "code", F.col("dim_id").cast("int"))


def upsert_sources(spark: SparkSession, root: str) -> DataFrame:
    """Get or create one source per import file code; fields overwritten only where supplied."""
    files = import_file_names(spark, root)
    ft = front_tokens(F.col("file_name"))
    groups = bracket_groups(F.col("file_name"))

    def group(i: int) -> Column:
        g = F.get(groups, i)
        return F.when(g.isNotNull() & (F.trim(g) != ""), F.transform(F.split(g, ","), lambda t: F.trim(t)))

    declared = files.where(F.size(ft) > 0).select(
        "file_name",
        F.get(ft, 0).alias("code"),
        F.get(ft, 1).alias("name"),
        F.when(F.size(ft) == 3, F.try_to_date(F.get(ft, 2), "dd-MM-yyyy")).alias("file_date"),
        group(0).alias("columns"),
        group(1).alias("statuses"),
    )
    fields = ["name", "file_date", "columns", "statuses"]
    latest = declared.groupBy("code").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("file_name"))).alias(f) for f in fields]
    )
    stored = table(spark, root, "known_sources")
    # A stored code may repeat; the source with the smallest id stands for it.
    first_stored = stored.groupBy("code").agg(F.min_by(F.struct("source_id", *fields), "source_id").alias("_s"))
    s = first_stored.select("code", "_s.*").alias("s")
    n = latest.alias("n")
    merged = n.join(s, F.col("n.code") == F.col("s.code"), "full").select(
        F.col("s.source_id"),
        F.coalesce("n.code", "s.code").alias("code"),
        *[F.coalesce(f"n.{f}", f"s.{f}").alias(f) for f in fields],
    )
    new = assign_dense_ids(
        merged.where(F.col("source_id").isNull()).drop("source_id"), ["code"], max_id(stored, "source_id"), "source_id"
    )
    return merged.where(F.col("source_id").isNotNull()).unionByName(new).select(
        "source_id", "code", "name", "file_date", "columns", "statuses"
    )


# ---------------------------------------------------------------- row-level queries


def read_contact_files(spark: SparkSession, root: str) -> DataFrame:
    """All import lists as one all-string table with declared column names."""
    return _read_contact_files(table(spark, root, "list_lines"))


def normalize_email_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw and normalised address of every import data line."""
    rows = import_rows(spark, root)
    return rows.select("file_name", "line_no", F.col("mail").alias("raw"), "email")


def domain_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per domain: usable distinct addresses, how many are in the base and how many are new."""
    usable = usable_addresses(import_rows(spark, root))
    known = known_addresses(table(spark, root, "known_contacts")).select("email", F.lit(True).alias("known"))
    return (
        usable.join(known, "email", "left")
        .groupBy(email_domain(F.col("email")).alias("domain"))
        .agg(F.count(F.lit(1)).alias("usable"), F.count("known").alias("existing"))
        .select("domain", "usable", "existing", (F.col("usable") - F.col("existing")).alias("new"))
    )


def mark_existing(spark: SparkSession, root: str) -> DataFrame:
    """Each import line's address marked existing (with the base id) or new."""
    left = import_rows(spark, root).select("file_name", "line_no", "email")
    right = table(spark, root, "known_contacts").select(F.lower("email").alias("key"), "contact_id")
    joined = left.join(right, left["email"].eqNullSafe(right["key"]), "left")
    hit = F.col("key").isNotNull()
    return joined.select("file_name", "line_no", "email", "contact_id", hit.alias("exist"), (~hit).alias("new"))


def match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after the left join of import addresses to the base, existing and new.

    The base side is counted per lower-cased address first, so a repeated base address adds
    its multiplicity to the joined count instead of multiplying rows in the shuffle.
    """
    left = import_rows(spark, root).select("email")
    right = table(spark, root, "known_contacts").groupBy(F.lower("email").alias("key")).agg(F.count(F.lit(1)).alias("_n"))
    joined = left.join(right, left["email"].eqNullSafe(right["key"]), "left")
    hit = F.col("_n").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).alias("initial"),
        F.sum(F.coalesce(F.col("_n"), F.lit(1))).cast("bigint").alias("joined"),
        F.sum(F.when(hit, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("existing"),
        F.count_if(~hit).alias("new"),
    )


def keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Every import line with an address, marked first for the earliest line of that address.

    The earliest line per address comes from a partial aggregate, so a very frequent address
    never lands in one window task.
    """
    rows = import_rows(spark, root).where(F.col("email").isNotNull()).select("file_name", "line_no", "email")
    first = rows.groupBy("email").agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    return rows.join(first, "email").select(
        "file_name", "line_no", "email", (F.struct("file_name", "line_no") == F.col("_first")).alias("first")
    )


def propagate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every import line with an address carries its address's id; repeats share it."""
    rows = import_rows(spark, root).where(F.col("email").isNotNull()).select("file_name", "line_no", "email")
    ids = address_ids(rows.select("email").distinct(), table(spark, root, "known_contacts"))
    return rows.join(ids, "email").select("file_name", "line_no", "email", "contact_id")


def select_by_state(spark: SparkSession, root: str, only_new: bool = False) -> DataFrame:
    """One contact id per usable import address, for all of them or only the new ones."""
    ids = address_ids(usable_addresses(import_rows(spark, root)), table(spark, root, "known_contacts"))
    if only_new:
        ids = ids.where("is_new")
    return ids.select("contact_id", "is_new").distinct()


def file_flag_hits(rows: DataFrame, flags: list[str]) -> DataFrame:
    """Per address, whether any file holding it carries each flag."""
    return rows.groupBy("email").agg(
        *[F.bool_or(F.array_contains("flags", f)).alias(f) for f in flags]
    )


def contact_rows_of(numbered: DataFrame) -> DataFrame:
    """Base rows to append for the new ones of numbered addresses, with domain and file flags."""
    return numbered.where("is_new").select(
        "contact_id",
        "email",
        email_domain(F.col("email")).alias("domain"),
        F.lit(True).alias("ok_mot"),
        F.lit(True).alias("ok_plainte"),
        F.lit(0).cast("int").alias("multi"),
        F.when(F.col("b2c"), F.lit(True)).alias("b2c"),
        F.when(F.col("b2b"), F.lit(True)).alias("b2b"),
    )


def insert_new_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Rows to append to the base for unknown usable import addresses."""
    usable = import_rows(spark, root).where(is_usable_email(F.col("email"))).select("email", "flags")
    return contact_rows_of(address_ids(file_flag_hits(usable, ["b2c", "b2b"]), table(spark, root, "known_contacts")))


def flagged_contacts(hits: DataFrame, contacts: DataFrame) -> DataFrame:
    """Base contacts with the file flags set true where a flagged file holds their address (see ``file_flag_hits``)."""
    c = contacts.withColumn("_key", F.lower("email"))
    joined = c.join(hits.withColumnRenamed("email", "_key"), "_key", "left")
    return joined.select(
        *[
            F.when(F.coalesce(hits[f], F.lit(False)), F.lit(True)).otherwise(c[f]).alias(f) if f in ("b2c", "b2b") else c[f]
            for f in contacts.columns
        ]
    )


def set_flags(spark: SparkSession, root: str) -> DataFrame:
    """File flags set true on existing contacts found in a flagged file; never set false."""
    hits = file_flag_hits(import_rows(spark, root).where(F.col("email").isNotNull()), ["b2c", "b2b"])
    out = flagged_contacts(hits, table(spark, root, "known_contacts"))
    return out.select("contact_id", "b2c", "b2b")


# ---------------------------------------------------------------- field cleaners


def _field_rows(rows: DataFrame, fields: list[str]) -> DataFrame:
    """One row per line and declared field of ``fields``, with the field's ``raw`` value. Lines are parsed once."""
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in fields])
    declared = F.filter(values, lambda v: F.array_contains("columns", v.field))
    return rows.select("file_name", "line_no", F.explode(declared).alias("value")).select("file_name", "line_no", "value.*")


def clean_person_name(spark: SparkSession, root: str) -> DataFrame:
    return _field_rows(import_rows(spark, root), ["prenom", "nom"]).withColumn("name", T.clean_person_name(F.col("raw")))


def clean_city(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).where(declares("ville"))
    return rows.select("file_name", "line_no", F.col("ville").alias("raw"), T.clean_city(F.col("ville")).alias("city"))


def clean_postcode(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).where(declares("cp"))
    return rows.select("file_name", "line_no", F.col("cp").alias("raw"), C.clean_postcode(F.col("cp")).alias("postcode"))


def clean_phone(spark: SparkSession, root: str) -> DataFrame:
    fields = ["port", "tel", "tel1", "tel2"]
    phone = F.coalesce(*[F.when(F.col("field") == f, C.clean_phone(F.col("raw"), f)) for f in fields])
    return _field_rows(import_rows(spark, root), fields).withColumn("phone", phone).withColumn("kind", C.phone_kind(F.col("phone")))


def clean_title(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).where(declares("civilite"))
    return rows.select("file_name", "line_no", F.col("civilite").alias("raw"), C.clean_title(F.col("civilite")).alias("title"))


def clean_birth(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).where(declares("birth"))
    return rows.select("file_name", "line_no", F.col("birth").alias("raw"), C.clean_birth(F.col("birth")).alias("birth"))


def clean_event_date(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).where(declares("date"))
    return rows.select("file_name", "line_no", F.col("date").alias("raw"), C.clean_event_date(F.col("date")).alias("lead_time"))


def clean_lead_fields(spark: SparkSession, root: str) -> DataFrame:
    rows = import_rows(spark, root).where(declares("ip") | declares("provenance"))
    return rows.select(
        "file_name", "line_no", C.clean_ip(F.col("ip")).alias("ip"), C.clean_provenance(F.col("provenance")).alias("provenance")
    )


def _no_separators(c: Column) -> Column:
    return F.regexp_replace(c, "[;,]", "")


# Cleaner applied to each known contact column; callers may extend it with their own.
CLEANERS = {
    "prenom": T.clean_person_name,
    "nom": T.clean_person_name,
    "civilite": C.clean_title,
    "birth": C.clean_birth,
    "cp": C.clean_postcode,
    "ville": T.clean_city,
    "ip": C.clean_ip,
    "provenance": C.clean_provenance,
    "date": C.clean_event_date,
    "port": lambda c: C.clean_phone(c, "port"),
    "tel": lambda c: C.clean_phone(c, "tel"),
    "tel1": lambda c: C.clean_phone(c, "tel1"),
    "tel2": lambda c: C.clean_phone(c, "tel2"),
    "score": lambda c: c,
}


# Columns whose cleaned values can't hold a stray separator.
WHOLE_COLUMNS = ("civilite", "birth", "date", "score")


def clean_values(rows: DataFrame, cleaners: dict | None = None) -> DataFrame:
    """Every known column stripped, cleaned by its cleaner, with ``;`` and ``,`` deleted from text.

    Score maps keep their commas, which part their entries.
    """
    cleaners = cleaners or CLEANERS
    exprs = {}
    for name in CONTACT_COLUMNS:
        if name == "mail":
            exprs[name] = F.col("email")
            continue
        fn = cleaners.get(name)
        v = F.trim(F.col(name))
        cleaned = fn(v) if fn else v
        exprs[name] = cleaned if name in WHOLE_COLUMNS else _no_separators(cleaned)
    return rows.withColumns(exprs)


def clean_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each known column's cleaner applied to all import lines at once."""
    rows = clean_values(import_rows(spark, root))
    return rows.select("file_name", "line_no", *CONTACT_COLUMNS)


def sort_unique(spark: SparkSession, root: str) -> DataFrame:
    """First line per full combination of cleaned values, in ascending address order."""
    rows = clean_values(import_rows(spark, root)).where(is_usable_email(F.col("email")))
    firsts = rows.groupBy(*CONTACT_COLUMNS).agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    return firsts.select("_first.file_name", "_first.line_no", *CONTACT_COLUMNS).orderBy("mail", "file_name", "line_no")


# One '{k: v, ...}' score map: integer keys and values, a space after each ':' and ','.
_SCORE_ENTRY = r"(-?[0-9]+): +(-?[0-9]+)"
_SCORE_MAP = r"^\{ *" + _SCORE_ENTRY + r"(?:, +" + _SCORE_ENTRY + r")* *\}$"


def score_entries(c: Column) -> Column:
    """Array of ``(interest_id, score)`` structs of a score map; a repeated key keeps its last value."""
    keys = F.transform(F.regexp_extract_all(c, F.lit(_SCORE_ENTRY), 1), lambda k: k.try_cast("int"))
    vals = F.transform(F.regexp_extract_all(c, F.lit(_SCORE_ENTRY), 2), lambda v: v.try_cast("int"))
    pairs = F.arrays_zip(keys.alias("interest_id"), vals.alias("score"))
    last = F.filter(
        pairs,
        lambda e, i: ~F.exists(F.slice(keys, i + 2, 1 << 30), lambda k: k == e["interest_id"]),
    )
    return F.when(F.trim(c).rlike(_SCORE_MAP), last)


def explode_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of each line's score map."""
    rows = import_rows(spark, root).where(declares("score"))
    return rows.select("file_name", "line_no", "email", F.explode(score_entries(F.col("score"))).alias("e")).select(
        "file_name", "line_no", "email", F.col("e.interest_id").alias("interest_id"), F.col("e.score").alias("score")
    )
