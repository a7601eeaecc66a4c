"""Text column functions: transliteration, accent stripping, HTML entities and name tidying.

Every function takes and returns a ``Column`` built from native Spark expressions, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from carnet.functions.util import col


# Code point ranges scanned to build the letter tables: Latin-1 Supplement, Latin Extended-A
# and -B and Latin Extended Additional; mark stripping also covers Greek and Cyrillic.
LATIN_RANGES = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
MARKED_RANGES = LATIN_RANGES + [(0x0370, 0x0400), (0x0400, 0x0530)]


def _without_marks(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")


def _decomposable(ranges, ascii_only: bool) -> tuple[str, str]:
    """Letters whose canonical decomposition is one base letter plus nonspacing marks."""
    src, dst = [], []
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = unicodedata.normalize("NFC", _without_marks(ch))
            if base != ch and len(base) == 1 and (base.isascii() or not ascii_only):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def _decomposable_latin() -> tuple[str, str]:
    return _decomposable(LATIN_RANGES, ascii_only=True)


# Letters with a stroke or other built-in mark that Unicode does not decompose, with the
# ASCII letter they are read as.
STROKED_LETTERS = {
    "Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d",
    "Ħ": "H", "ħ": "h", "ı": "i", "Ŧ": "T", "ŧ": "t", "ƀ": "b", "Ɨ": "I", "ƶ": "z", "Ƶ": "Z",
}

# Ligatures and letters that transliterate to two ASCII letters.
LIGATURES = {"Œ": "OE", "œ": "oe", "Æ": "AE", "æ": "ae", "ß": "ss", "Þ": "TH", "þ": "th", "Ĳ": "IJ", "ĳ": "ij"}

_SRC, _DST = _decomposable_latin()
_MARKED_SRC, _MARKED_DST = _decomposable(MARKED_RANGES, ascii_only=False)
TRANSLIT_FROM = _SRC + "".join(STROKED_LETTERS)
TRANSLIT_TO = _DST + "".join(STROKED_LETTERS.values())


def to_ascii(c) -> Column:
    """Transliterate Latin letters to ASCII: accents dropped, ligatures spelled out."""
    c = col(c)
    out = F.translate(c, TRANSLIT_FROM, TRANSLIT_TO)
    for lig, rep in LIGATURES.items():
        out = F.replace(out, F.lit(lig), F.lit(rep))
    # Text with as many bytes as characters is ASCII already.
    return F.when(F.octet_length(c) == F.length(c), c).otherwise(out)


def strip_marks(c) -> Column:
    """Remove combining marks (decompose, drop category Mn, recompose); other letters stay.

    Unlike ``to_ascii`` this keeps ``œ``, ``ß`` and symbols such as ``°``. Precomposed Latin
    letters are mapped to their base letter by a generated table, and any free-standing
    combining mark is deleted.
    """
    out = F.translate(col(c), _MARKED_SRC, _MARKED_DST)
    return F.regexp_replace(out, r"\p{Mn}+", "")


def unescape_html(c) -> Column:
    """Undo the accented-letter and ampersand entities, longest form first.

    ``&eacute;``/``&eacute`` and ``&egrave;``/``&egrave`` become ``e``, ``&agrave;``/``&agrave``
    become ``a``, ``&amp;``/``&amp`` become ``&``. If any ``&`` is left afterwards, every ``&``
    and every ``;`` of the value is deleted.
    """
    out = F.regexp_replace(col(c), "&e(?:acute|grave);?", "e")
    out = F.regexp_replace(out, "&agrave;?", "a")
    out = F.regexp_replace(out, "&amp;?", "&")
    return F.when(F.instr(out, "&") > 0, F.regexp_replace(out, "[&;]", "")).otherwise(out)


def capitalize(c) -> Column:
    """First character upper case, the rest lower case."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def _capitalize_piece(p: Column) -> Column:
    """Capitalise a name piece; a leading elided ``d'`` stays small and the letter after it is the capital."""
    elided = F.lower(F.substring(p, 1, 2)) == "d'"
    return F.when(elided, F.concat(F.lit("d'"), capitalize(F.substring(p, 3, 1 << 30)))).otherwise(capitalize(p))


# Runs of one to four of - / _ : # ~, or two to four of ' , ; separate the parts of a name.
NAME_SEPARATORS = r"[-/_:#~]{1,4}|[',;]{2,4}"
# Name particles kept in lower case; they make the parts join with a space.
PARTICLES = ["de", "du", "des"]
# French link words kept as written in city names.
CITY_WORDS = ["le", "la", "de", "du", "des", "les", "a", "aux", "lez", "en", "dans", "sous", "sur"]
NAME_MAX = 40


def _pre_clean(c) -> Column:
    v = F.trim(F.regexp_replace(col(c), r"\s+", " "))
    v = F.replace(v, F.lit("\\"), F.lit(""))
    return F.replace(v, F.lit("?"), F.lit("e"))


def _tidy(c, city: bool) -> Column:
    v = _pre_clean(c)
    pieces = F.filter(
        F.transform(F.split(v, NAME_SEPARATORS), lambda p: F.trim(p)),
        lambda p: (p != "") & ~p.rlike("^[0-9]+$"),
    )
    if city:
        words = F.lit(CITY_WORDS)
        joined = F.array_join(
            F.transform(pieces, lambda p: F.when(F.array_contains(words, p), p).otherwise(_capitalize_piece(p))),
            "-",
        )
    else:
        parts = F.lit(PARTICLES)
        has_particle = F.exists(pieces, lambda p: F.array_contains(parts, p))
        styled = F.transform(pieces, lambda p: F.when(F.array_contains(parts, p), p).otherwise(_capitalize_piece(p)))
        joined = F.when(has_particle & (F.size(pieces) > 1), F.array_join(styled, " ")).otherwise(
            F.array_join(styled, "-")
        )
    out = F.when(v.rlike(NAME_SEPARATORS), joined).otherwise(capitalize(v))
    out = F.substring(out, 1, NAME_MAX)
    return F.when(out != "", out)


def clean_person_name(c) -> Column:
    """Tidy a first or last name: separators, case, particles, at most 40 characters."""
    return _tidy(c, city=False)


def clean_city(c) -> Column:
    """Tidy a city name: as names, but French link words stay and parts join with ``-``."""
    return _tidy(c, city=True)


# Whole-cell tokens that stand for a missing value in exported text.
NULL_TOKENS = ["NULL", "NaN", "nan", "NaT", "None"]


def scrub_null_token(c) -> Column:
    """Null for empty cells and whole-cell null tokens; backslashes removed elsewhere."""
    c = col(c)
    return F.when(c.isNull() | (c == "") | c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(
        F.replace(c, F.lit("\\"), F.lit(""))
    )


def coerce_integer(c) -> Column:
    """Integer part of a text code: leading sign and digits before any ``.`` or ``,``."""
    digits = F.regexp_extract(F.trim(col(c)), r"^([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def empty_to_null(c) -> Column:
    c = col(c)
    return F.when(c != "", c)
