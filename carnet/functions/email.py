"""E-mail address column functions: normalisation, domain, hash key and validity rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from carnet.functions.text import to_ascii
from carnet.functions.util import col

MAX_EMAIL_LENGTH = 100
DOMAIN_MIN, DOMAIN_MAX = 5, 40
WHITE_SPACE = " \t\n\x0b\f\r"


def normalize_email(c) -> Column:
    """ASCII transliteration, outer white space stripped, lower case, ``"`` deleted, ``@@`` to ``@``.

    ``@@`` is replaced scanning left to right once, so ``a@@@b`` gives ``a@@b``.
    """
    v = to_ascii(col(c))
    v = F.btrim(v, F.lit(WHITE_SPACE))
    v = F.lower(v)
    v = F.replace(v, F.lit('"'), F.lit(""))
    return F.replace(v, F.lit("@@"), F.lit("@"))


def email_domain(c) -> Column:
    """The second ``@``-separated token; null without ``@``."""
    c = col(c)
    return F.when(F.contains(c, F.lit("@")), F.substring_index(F.substring_index(c, "@", 2), "@", -1))


def last_domain(c) -> Column:
    """The text after the last ``@`` (the whole value without one)."""
    return F.substring_index(col(c), "@", -1)


def email_md5(c) -> Column:
    """Hex MD5 of the UTF-8 bytes of the lower-cased address: the base's join key."""
    return F.md5(F.lower(col(c)))


def _holds(c: Column, pattern: str) -> Column:
    """Whether a value matches ``pattern`` anywhere; plain text is looked up as such, which is faster."""
    return F.contains(c, F.lit(pattern)) if re.escape(pattern) == pattern else c.rlike(pattern)


def reject_reason(c, required: tuple[str, ...] = ("@", "."), forbidden: tuple[str, ...] = (",", ";")) -> Column:
    """Why a normalised address is refused, or null when it is usable.

    Reasons, first that applies: ``missing``, ``no_at``, ``forbidden``, ``too_long``, ``domain``.
    Required and forbidden entries are regular expressions, so the default ``.`` accepts
    any character: ``a@localhost`` is usable.
    """
    c = col(c)
    dom = email_domain(c)
    missing_required = None
    for pat in required:
        cond = ~_holds(c, pat)
        missing_required = cond if missing_required is None else (missing_required | cond)
    has_forbidden = None
    for pat in forbidden:
        cond = _holds(c, pat)
        has_forbidden = cond if has_forbidden is None else (has_forbidden | cond)
    return (
        F.when(c.isNull() | (c == ""), F.lit("missing"))
        .when(missing_required, F.lit("no_at"))
        .when(has_forbidden, F.lit("forbidden"))
        .when(F.length(c) > MAX_EMAIL_LENGTH, F.lit("too_long"))
        .when(dom.isNull() | ~F.length(dom).between(DOMAIN_MIN, DOMAIN_MAX), F.lit("domain"))
    )


def is_usable_email(c) -> Column:
    """True when a normalised address passes the import's syntax rules."""
    return F.coalesce(reject_reason(c).isNull(), F.lit(False))


# RFC 2822 section 3.4.1 addr-spec without the obsolete forms. Comments may not nest.
_ATEXT = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]"
_DOT_ATOM_TEXT = rf"{_ATEXT}+(?:\.{_ATEXT}+)*"
_FWS = r"(?:(?:[ \t]*\r\n)?[ \t]+)"
_QUOTED_PAIR = r"\\[\x01-\x09\x0B\x0C\x0E-\x7F]"
_CTEXT = r"[\x21-\x27\x2A-\x5B\x5D-\x7E]"
_COMMENT = rf"\((?:{_FWS}?(?:{_CTEXT}|{_QUOTED_PAIR}))*{_FWS}?\)"
_CFWS = rf"(?:(?:{_FWS}?{_COMMENT})+{_FWS}?|{_FWS})"
_DOT_ATOM = rf"{_CFWS}?{_DOT_ATOM_TEXT}{_CFWS}?"
_QTEXT = r"[\x21\x23-\x5B\x5D-\x7E]"
_QUOTED_STRING = rf'{_CFWS}?"(?:{_FWS}?(?:{_QTEXT}|{_QUOTED_PAIR}))*{_FWS}?"{_CFWS}?'
_DTEXT = r"[\x21-\x5A\x5E-\x7E]"
_DOMAIN_LITERAL = rf"{_CFWS}?\[(?:{_FWS}?(?:{_DTEXT}|{_QUOTED_PAIR}))*{_FWS}?\]{_CFWS}?"
RFC2822_ADDR_SPEC = rf"^(?:{_DOT_ATOM}|{_QUOTED_STRING})@(?:{_DOT_ATOM}|{_DOMAIN_LITERAL})\z"


def rfc_addr_spec(c) -> Column:
    """True when the value is an RFC 2822 addr-spec; advisory, it filters nothing."""
    c = col(c)
    return F.when(c.isNotNull(), F.coalesce(c.rlike(RFC2822_ADDR_SPEC), F.lit(False)))
