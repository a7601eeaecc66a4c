"""What a landed file's name declares.

Names look like ``<code>_<name>_<dd-mm-yyyy>_[columns]_[statuses]_[flags]_false.csv``; every
part but the code is optional. The parse is a projection of native string expressions over
the distinct file names, so it runs on executors like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carnet.functions.util import col

DEFAULT_COLUMNS = ["mail"]
# A verified list's code holds OK, in any case, not inside other letters.
VERIFIED_CODE = r"(?i)(?<![a-z])ok(?![a-z])"
_STATUS = r"^([^:-]*)(?::([^-]*))?(?:-(.*))?$"


def _stem(file_name: Column) -> Column:
    return F.regexp_replace(file_name, r"\.csv$", "")


def front_tokens(file_name) -> Column:
    """``_``-separated tokens before the first ``[``; a final token with no ``_`` after it is dropped."""
    stem = _stem(col(file_name))
    pos = F.instr(stem, "[")
    front = F.when(pos > 0, F.substring(stem, 1, pos - 1)).otherwise(stem)
    toks = F.split(front, "_")
    return F.slice(toks, 1, F.size(toks) - 1)


def bracket_groups(file_name) -> Column:
    """Contents of the ``[...]`` groups, in order."""
    return F.regexp_extract_all(_stem(col(file_name)), F.lit(r"\[([^\]]*)\]"), 1)


def _group_list(groups: Column, i: int) -> Column:
    g = F.get(groups, i)
    return F.when(g.isNull() | (F.trim(g) == ""), F.array().cast("array<string>")).otherwise(
        F.transform(F.split(g, ","), lambda t: F.trim(t))
    )


def status_date(text) -> Column:
    """A status date is written month first, with ``.`` or ``/``."""
    t = col(text)
    return F.coalesce(F.try_to_date(t, "M.d.yyyy"), F.try_to_date(t, "M/d/yyyy"))


def parse_file_names(df: DataFrame, name_col: str = "file_name") -> DataFrame:
    """One row per input row with code, name, date, columns, statuses, flags and provenance.

    Rows whose name has no front token are dropped.
    """
    fn = F.col(name_col)
    ft = front_tokens(fn)
    groups = bracket_groups(fn)
    code = F.get(ft, 0)
    file_date = F.when(F.size(ft) == 3, F.try_to_date(F.get(ft, 2), "dd-MM-yyyy"))
    declared = _group_list(groups, 0)
    columns = F.when(F.size(declared) > 0, declared).otherwise(F.array(*[F.lit(c) for c in DEFAULT_COLUMNS]))
    statuses = _group_list(groups, 1)
    flags = _group_list(groups, 2)
    stem = _stem(fn)
    after_last = F.regexp_extract(stem, r"\]([^\]]*)$", 1)
    provenance = ~(F.array_contains(F.split(stem, "_"), "false") | (F.instr(after_last, "false") > 0))
    verified = code.rlike(VERIFIED_CODE)
    out = (
        df.withColumn("_ft", ft)
        .where(F.size("_ft") > 0)
        .select(
            "*",
            code.alias("code"),
            F.get(ft, 1).alias("name"),
            file_date.alias("file_date"),
            verified.alias("verified"),
            columns.alias("_columns"),
            statuses.alias("statuses"),
            flags.alias("flags"),
            provenance.alias("_provenance"),
        )
    )
    names = F.transform("statuses", lambda t: F.regexp_extract(t, _STATUS, 1))
    codes = F.transform("statuses", lambda t: F.when(F.regexp_extract(t, _STATUS, 2) != "", F.regexp_extract(t, _STATUS, 2)))
    dates = F.transform(
        "statuses",
        lambda t: F.coalesce(
            F.when(F.regexp_extract(t, _STATUS, 3) != "", status_date(F.regexp_extract(t, _STATUS, 3))),
            F.col("file_date"),
        ),
    )
    v = F.col("verified")
    return out.select(
        *[c for c in df.columns],
        "code",
        "name",
        "file_date",
        F.when(v, F.array(F.lit("mail"))).otherwise(F.col("_columns")).alias("columns"),
        F.when(v, F.array(F.lit("ok"))).otherwise(names).alias("status_names"),
        F.when(v, F.array(F.lit(None).cast("string"))).otherwise(codes).alias("status_codes"),
        F.when(v, F.array(F.col("file_date"))).otherwise(dates).alias("status_dates"),
        "flags",
        F.when(v, F.lit(False)).otherwise(F.col("_provenance")).alias("provenance"),
        F.col("statuses").alias("status_tokens"),
        "verified",
    )


MANIFEST_COLUMNS = [
    "file_name", "code", "name", "file_date", "columns", "status_names", "status_codes",
    "status_dates", "flags", "provenance",
]


def file_manifest(file_names: DataFrame) -> DataFrame:
    """The manifest of a set of file names (one row per distinct name)."""
    return parse_file_names(file_names.select("file_name").distinct()).select(*MANIFEST_COLUMNS)
