"""Spans of regular-expression matches in a text, as built-in SQL expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``value``. All functions take time
in proportion to the text and its matches, of which one text may have very many.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"
#: Running values are computed in blocks of so many, as an array is copied whenever it grows.
BLOCK = 256
#: Characters of a text in each of its chunks.
CHUNK = 4096
LAST = 2**31 - 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each of some whole numbers joined with all before it, as in running sums. ``join`` of a null and a number may be null."""

    def joined(a: Column, b: Column) -> Column:
        return F.coalesce(join(a, b), b)

    def within(block: Column) -> Column:
        return F.aggregate(
            block, F.array().cast("array<int>"), lambda seen, x: F.concat(seen, F.array(joined(F.get(seen, F.size(seen) - 1), x)))
        )

    def in_blocks(numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
        return F.transform(firsts, lambda first: within(F.slice(numbers, first, BLOCK)))

    def together(blocks: Column) -> Column:
        ends = within(F.transform(blocks, lambda block: F.element_at(block, -1)))
        shifted = let(ends, lambda e: F.transform(blocks, lambda block, i: F.transform(block, lambda x: joined(F.get(e, i - 1), x))))
        return F.flatten(shifted)

    return let(values, lambda numbers: F.when(F.size(numbers) > 0, let(in_blocks(numbers), together)).otherwise(numbers))


def found(text: str, kind: str, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` in the column ``text``, in order.

    Splitting by the pattern gives the texts between the matches, so adding up lengths gives offsets.
    Texts without a match are read once.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(values, F.split(text, pattern, -1), lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda pair: pair.gap + F.length(pair.value)), lambda a, b: a + b)

        def span(pair: Column, end: Column) -> Column:
            start = end - F.length(pair.value)
            return F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair.value.alias("value"))

        return F.zip_with(pairs, ends, span)

    spans = let(F.filter(pairs, lambda pair: pair.value.isNotNull()), placed)
    return F.when(F.col(text).rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``, by start."""

    def marked(some: Column, other: bool) -> Column:
        return F.transform(some, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.lit(other).alias("other"), s.alias("span")))

    def alone(both: Column) -> Column:
        ends = running(F.transform(both, lambda s: F.when(s.other, s.end).otherwise(0)), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(both, lambda s: F.when(s.other, s.start).otherwise(LAST))), F.least))
        near = F.zip_with(ends, starts, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
        free = F.zip_with(both, near, lambda s, n: F.when(~s.other & (n.end <= s.start) & (n.start >= s.end), s.span))
        return F.array_compact(free)

    both = F.sort_array(F.concat(marked(spans, False), marked(others, True)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(both, alone)).otherwise(spans)


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _sorted(spans: Column, order: Callable[[Column, Column], list[Column]], kinds: list[str]) -> Column:
    ranks = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(*order(s.start, F.array_position(ranks, s.kind)), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda x: x.span)


def by_start(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, those with one start in the order of ``kinds``."""
    return _sorted(spans, lambda start, rank: [start.alias("a"), rank.alias("b")], kinds)


def by_kind(spans: Column, kinds: list[str]) -> Column:
    """Spans in the order of ``kinds``, those of a kind by start."""
    return _sorted(spans, lambda start, rank: [rank.alias("a"), start.alias("b")], kinds)


def chunks(text: Column) -> Column:
    """``text`` in pieces of ``CHUNK`` characters, from which ``cut`` takes parts without reading from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text given as ``chunks``."""
    first = F.floor(start / CHUNK).cast("int")
    near = F.slice(pieces, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * CHUNK + 1, end - start)


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each stretch of ``spans`` (sorted by start; they may overlap) replaced by ``mask``."""

    def replaced(pieces: Column, reach: Column) -> Column:
        def before(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(span.start >= done, F.concat(cut(pieces, done, span.start), F.lit(mask))).otherwise("")

        rest = cut(pieces, F.element_at(reach, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    ends = running(F.transform(spans, lambda s: s.end), F.greatest)
    new = let(chunks(text), lambda pieces: let(ends, lambda reach: replaced(pieces, reach)))
    return F.when(F.size(spans) > 0, new).otherwise(text)


def together(*spans: Column) -> Column:
    return reduce(lambda a, b: F.concat(a, b), spans)
