"""Personal data: patterns propose spans, checksums confirm them, words before them adjust a score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm import spans
from carnet.llm.tables import read, settled, with_row

#: Patterns of the kinds that are always reported. Possessive quantifiers and the look-behind keep the
#: time linear in the length of a run; "\\G" also lets a match start where the last one ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters in the account numbers (IBAN) of each country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


def iban_pattern() -> str:
    """Account numbers of the length of their country, with single spaces anywhere."""
    countries = {n: "|".join(c for c, length in IBAN_LENGTHS.items() if length == n) for n in sorted(set(IBAN_LENGTHS.values()))}
    return "(?:" + "|".join(rf"(?:{names})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, names in countries.items()) + ")"


#: Kinds that need a checksum, and for short card numbers also a word before them, to be reported.
CHECKED = {
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}}){iban_pattern()}(?![A-Za-z0-9])",
    "short_card": r"(?<![0-9+.-])[0-9](?:[\x20-]?[0-9]){12,14}(?![0-9])",
}
KINDS = [*PATTERNS, *CHECKED]

#: The score of a kind, and what words in the 40 characters before a span add to it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "short_card": 0.3}
CONTEXT_SCORE, MIN_SCORE, CONTEXT_CHARS = 0.2, 0.5, 40
CONTEXT = {
    "email": r"\b(e-?mail|mail|courriel|correo|contact)",
    "ip": r"\b(ip|address|adresse|host|server)\b",
    "card": r"\b(card|visa|amex|mastercard|carte|karte|tarjeta|credit)",
    "phone": r"\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)",
    "iban": r"\b(iban|account|bank|compte|konto|cuenta)",
}
CONTEXT["short_card"] = CONTEXT["card"]

OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"


def digits(span: Column) -> Column:
    return F.regexp_replace(span.value, "[^0-9]+", "")


def mod_97(iban: Column) -> Column:
    """The check remainder of an account number; 1 if it is valid."""
    code = F.regexp_replace(iban, " ", "")
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        value = F.ascii(char)
        return F.when(value < 65, rest * 10 + value - 48).otherwise(rest * 100 + value - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add)


def valid(span: Column) -> Column:
    """Whether the span passes the check of its kind."""
    n = F.length(digits(span))
    return (
        F.when(span.kind == "ip", span.value.rlike(OCTETS))
        .when(span.kind == "card", n.between(16, 19) & F.call_function("luhn_check", digits(span)))
        .when(span.kind == "phone", n.between(8, 15))
        .when(span.kind == "short_card", F.call_function("luhn_check", digits(span)))
        .when(span.kind == "iban", mod_97(span.value) == 1)
        .otherwise(True)
    )


def score(pieces: Column, span: Column) -> Column:
    """The score of a span's kind, higher if a word before the span speaks for it. ``pieces`` are the text's chunks."""
    before = F.lower(spans.cut(pieces, F.greatest(F.lit(0), span.start - CONTEXT_CHARS), span.start))
    found = F.lit(0.0)
    for kind in KINDS:
        spoken = F.when(before.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        found = F.when(span.kind == kind, F.lit(SCORES[kind]) + spoken).otherwise(found)
    return F.round(found, 2)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``with_row(docs)`` with ``known`` (spans of the four main kinds), ``personal`` (checked kinds too) and ``scores``.

    Spans come by kind, then by start. Of the checked kinds only spans that overlap no other one and reach
    ``MIN_SCORE`` are added. Null texts hold no personal data.
    """
    known = spans.together(*[F.filter(spans.found("text", k, p), valid) for k, p in PATTERNS.items()])
    more = spans.together(*[F.filter(spans.found("text", k, p), valid) for k, p in CHECKED.items()])
    return (
        with_row(docs)
        .withColumn("known", known)
        .withColumn("more", more)
        .withColumn("pieces", F.when(F.size("known") + F.size("more") > 0, spans.chunks(F.col("text"))))
        .withColumn("likely", F.filter("more", lambda s: score(F.col("pieces"), s) >= MIN_SCORE))
        .withColumn("personal", F.concat("known", spans.by_kind(spans.apart(F.col("likely"), F.col("known")), KINDS)))
        .withColumn("scores", F.transform("personal", lambda s: score(F.col("pieces"), s)))
        .drop("more", "likely", "pieces")
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, of which kinds, and how sure that is."""
    return settled(with_personal_data(read(spark, root, "documents"))).select(
        "doc_id",
        *[spans.count(F.col("known"), kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(spans.joined(F.col("known")), 256).alias("base_sha256"),
        spans.joined(F.col("personal")).alias("spans"),
        "scores",
    )
