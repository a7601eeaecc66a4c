"""Contact field cleaners: postcode, phone, title, dates, lead fields and export codings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carnet.functions.util import col


def clean_postcode(c) -> Column:
    """Five digits stay; four gain a leading 0; three a leading and a trailing 0; else null."""
    v = F.trim(col(c))
    n = F.length(v)
    digits = v.rlike("^[0-9]+$")
    return (
        F.when(~digits, F.lit(None).cast("string"))
        .when(n == 5, v)
        .when(n == 4, F.concat(F.lit("0"), v))
        .when(n == 3, F.concat(F.lit("0"), v, F.lit("0")))
    )


def phone_digits(c) -> Column:
    """Nine national digits: spaces and dots deleted, a leading +33 or 0033 removed,
    ten digits lose the first; anything else is null."""
    v = F.regexp_replace(col(c), r"[\s.]", "")
    v = F.regexp_replace(v, r"^(?:\+33|0033)", "")
    return F.when(v.rlike("^[0-9]{10}$"), F.substring(v, 2, 9)).when(v.rlike("^[0-9]{9}$"), v)


def phone_kind(digits) -> Column:
    """``mobile`` when the nine digits start with 6 or 7, else ``landline``."""
    d = col(digits)
    return F.when(d.isNull(), F.lit(None).cast("string")).when(d.rlike("^[67]"), "mobile").otherwise("landline")


# Which kinds of number each phone column keeps.
PHONE_COLUMN_KINDS = {"port": ("mobile",), "tel1": ("landline",), "tel": ("mobile", "landline"), "tel2": ("mobile", "landline")}


def clean_phone(c, column: str) -> Column:
    """Nine-digit number when its kind suits the column, else null."""
    d = phone_digits(c)
    return F.when(phone_kind(d).isin(list(PHONE_COLUMN_KINDS[column])), d)


# Title spellings (lower case) and their codes: 1 Mr, 2 Miss, 3 Mrs.
TITLE_CODES = {
    "m": 1, "m.": 1, "mr": 1, "mr.": 1, "monsieur": 1, "1": 1,
    "mlle": 2, "mademoiselle": 2, "2": 2,
    "mme": 3, "madame": 3, "3": 3,
}


def clean_title(c) -> Column:
    """Title code; unknown non-empty text counts as 1, empty as null."""
    v = F.lower(F.trim(col(c)))
    out = F.when(v.isNull() | (v == ""), F.lit(None).cast("int"))
    for code in (1, 2, 3):
        out = out.when(v.isin([k for k, val in TITLE_CODES.items() if val == code]), F.lit(code))
    return out.otherwise(F.lit(1))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def fix_century(c) -> Column:
    """Dates after 2000 lose a century, dates before 1900 gain one; month and day are kept."""
    c = col(c)
    return F.when(F.year(c) > 2000, F.add_months(c, -1200)).when(F.year(c) < 1900, F.add_months(c, 1200)).otherwise(c)


_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def parse_birth(c) -> Column:
    """Day-first or ISO birth date; a two-digit year means 19yy. Impossible dates give null."""
    v = F.trim(col(c))
    y = F.regexp_extract(v, _DAY_FIRST, 3)
    y = F.when(F.length(y) == 2, F.concat(F.lit("19"), y)).otherwise(y)
    day_first = _ymd(y, F.regexp_extract(v, _DAY_FIRST, 2), F.regexp_extract(v, _DAY_FIRST, 1))
    iso = _ymd(F.regexp_extract(v, _ISO_DATE, 1), F.regexp_extract(v, _ISO_DATE, 2), F.regexp_extract(v, _ISO_DATE, 3))
    return F.when(v.rlike(_DAY_FIRST), day_first).when(v.rlike(_ISO_DATE), iso)


BIRTH_MIN, BIRTH_MAX = "1900-01-02", "2000-12-31"


def clean_birth(c) -> Column:
    """Parsed birth date with the century rule; null outside 1900-01-02..2000-12-31."""
    d = fix_century(parse_birth(c))
    return F.when(d.between(F.lit(BIRTH_MIN).cast("date"), F.lit(BIRTH_MAX).cast("date")), d)


_EVENT_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})(?:\s+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
_EVENT_ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"


def _timestamp(y, mo, d, h, mi, s) -> Column:
    def two(x):
        return F.lpad(F.when(x == "", F.lit("0")).otherwise(x), 2, "0")

    text = F.concat(F.lpad(y, 4, "0"), F.lit("-"), two(mo), F.lit("-"), two(d), F.lit(" "), two(h), F.lit(":"), two(mi), F.lit(":"), two(s))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def parse_event_time(c) -> Column:
    """Day-first (two-digit year means 20yy) or ISO date with optional HH:mm[:ss]."""
    v = F.trim(col(c))
    g = [F.regexp_extract(v, _EVENT_DAY_FIRST, i) for i in range(1, 7)]
    year = F.when(F.length(g[2]) == 2, F.concat(F.lit("20"), g[2])).otherwise(g[2])
    day_first = _timestamp(year, g[1], g[0], g[3], g[4], g[5])
    h = [F.regexp_extract(v, _EVENT_ISO, i) for i in range(1, 7)]
    iso = _timestamp(h[0], h[1], h[2], h[3], h[4], h[5])
    return F.when(v.rlike(_EVENT_DAY_FIRST), day_first).when(v.rlike(_EVENT_ISO), iso)


def clean_event_date(c) -> Column:
    """Lead time; a year before 2000 gains a century, time of day kept."""
    t = parse_event_time(c)
    return F.when(F.year(t) < 2000, t + F.make_ym_interval(F.lit(100), F.lit(0))).otherwise(t)


def clean_ip(c) -> Column:
    """Trimmed IP when it holds exactly three dots, else null."""
    v = F.trim(col(c))
    return F.when(F.regexp_count(v, F.lit(r"[.]")) == 3, v)


def clean_provenance(c) -> Column:
    """Trimmed origin text; empty is null."""
    v = F.trim(col(c))
    return F.when(v != "", v)


def feed_time(c) -> Column:
    """Feed event time: ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm``, else null."""
    v = col(c)
    return F.coalesce(
        F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(v, F.lit("dd/MM/yyyy HH:mm")),
    )


def title_zero_based(c) -> Column:
    """Zero-based title code (code minus 1) for codes 1 to 3."""
    c = col(c)
    return F.when(c.isin(1, 2, 3), c - 1).cast("int")


def title_label(c) -> Column:
    """``Mr.`` for 1, ``Mme`` for 2 and 3."""
    c = col(c)
    return F.when(c == 1, F.lit("Mr.")).when(c.isin(2, 3), F.lit("Mme"))
