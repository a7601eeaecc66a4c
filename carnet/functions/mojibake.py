"""Repair of text decoded with the wrong character set (UTF-8 bytes read as Latin-1 or Windows-1252).

Each damaged stretch is repaired by itself, so a value may also hold sound text. A stretch is a run of characters
that stand for the bytes of one UTF-8 character. French text has such neighbours by chance (``liberté »`` with a
hard space), so only frequent characters are accepted alone; others need a second stretch beside them. Repeated
passes undo repeated damage. Control characters left at the end are read as Windows-1252.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carnet.functions.util import col


def _windows_characters() -> dict[int, str]:
    """The Windows-1252 characters of bytes 0x80 to 0x9F; five of these bytes have none."""
    found = {b: codecs.decode(bytes([b]), "cp1252", "ignore") for b in range(0x80, 0xA0)}
    return {b: ch for b, ch in found.items() if ch}


WINDOWS = _windows_characters()
WINDOWS_CHARACTERS, CONTROLS = "".join(WINDOWS.values()), "".join(map(chr, WINDOWS))
SUSPECT = r"[^\x00-\x7F]"


def _bytes(first: int, last: int) -> str:
    """A class of the characters that bytes ``first`` to ``last`` were read as."""
    return f"[\\x{{{first:X}}}-\\x{{{last:X}}}{''.join(ch for b, ch in WINDOWS.items() if first <= b <= last)}]"


_NEXT = _bytes(0x80, 0xBF)
# Latin letters and signs, punctuation and symbols, ligatures and byte order marks, pictographs.
FREQUENT = "|".join(
    [
        f"[\\xC2-\\xC5]{_NEXT}",
        f"\\xE1{_bytes(0xB8, 0xBB)}{_NEXT}",
        f"\\xE2{_bytes(0x80, 0x9F)}{_NEXT}",
        f"\\xEF(?:\\xAC{_bytes(0x80, 0x86)}|\\xBB\\xBF|\\xBF\\xBD)",
        f"\\xF0{_bytes(0x90, 0xBF)}{_NEXT}{_NEXT}",
    ]
)
ANY = "|".join(
    [
        f"[\\xC2-\\xDF]{_NEXT}",
        f"\\xE0{_bytes(0xA0, 0xBF)}{_NEXT}",
        f"[\\xE1-\\xEC\\xEE\\xEF]{_NEXT}{_NEXT}",
        f"\\xED{_bytes(0x80, 0x9F)}{_NEXT}",
        f"\\xF0{_bytes(0x90, 0xBF)}{_NEXT}{_NEXT}",
    ]
)
DAMAGED = f"{FREQUENT}|(?:{ANY})(?={ANY})|(?<={ANY})(?:{ANY})"


def _reread(stretch: Column) -> Column:
    return F.encode(F.translate(stretch, WINDOWS_CHARACTERS, CONTROLS), "ISO-8859-1").cast("string")


def _repaired_once(text: Column) -> Column:
    stretches = F.transform(F.regexp_extract_all(text, F.lit(DAMAGED), F.lit(0)), _reread)
    parts = F.zip_with(F.split(text, DAMAGED, -1), stretches, lambda sound, fixed: F.concat(sound, F.coalesce(fixed, F.lit(""))))
    return F.when(text.rlike(DAMAGED), F.array_join(parts, "")).otherwise(text)


def repaired(c) -> Column:
    """``c`` with its damaged stretches read again until nothing changes; null stays null.

    Each wrong decoding at least doubled the number of non-ASCII characters, so their logarithm
    bounds the number of readings that a text can need.
    """
    text = col(c)
    suspects = F.regexp_count(text, F.lit(SUSPECT))
    passes = F.sequence(F.lit(0), F.ceil(F.log2(suspects)).cast("int"))
    sound = F.aggregate(passes, text, lambda t, _: _repaired_once(t))
    return F.when(suspects > 0, F.translate(sound, CONTROLS, WINDOWS_CHARACTERS)).otherwise(text)


def repair_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` with ``target`` holding the repaired text of ``source``."""
    return df.withColumn(target, repaired(source))
