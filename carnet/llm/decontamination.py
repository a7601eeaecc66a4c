"""Benchmark decontamination: finds benchmark items in documents, also with other numbers, names and units.

Words are reduced to templates, in which numbers, names and units are placeholders. Windows of template words are
joined by hash with those of the benchmark and lined up with the item, and what fills the placeholders must be
consistent: places where a number, name or unit of the item became another one than elsewhere do not count.
Windows made mostly of placeholders would fit anything, so these are looked for word by word. Items of a few words
are looked for as whole lines and sentences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carnet.llm.tables import read
from carnet.llm.word_hashes import WordHashes, chunks, mixed, windows
from carnet.plans.common import run_folder, written

WINDOW = 8
#: An item with fewer words is looked for as a whole line or sentence.
MIN_ITEM_WORDS = 5
#: An item counts as leaked if this share of its words, or this many of them, lie in shared windows.
MIN_SHARE, MIN_WORDS = 0.5, 25
#: Tasks pass on the windows whose hash is marked as one of the benchmark. There are so many marks for each window
#: that one in a thousand others passes too, within these powers of two.
MARKS_PER_WINDOW, LEAST_MARKS, MOST_MARKS = 1024, 20, 28
#: Marks in a row of the aggregated bitmap.
BITMAP = 4096 * 8

UNITS = set(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years percent dollar dollars euro euros cent cents degree degrees mph kmh watt watts volt volts".split()
)
PLAIN, NUMBER, NAME, UNIT = range(4)
#: How windows are compared: as templates, word by word, or word by word as a whole line or sentence.
TEMPLATE, EXACT, WHOLE = range(3)
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+")


def bare(word: str) -> str:
    return word if word.isalnum() else EDGES.sub("", word)


def slot(word: str) -> int:
    """The placeholder that stands for a bare word in a template; ``PLAIN`` if the word stands for itself."""
    if not word.isalpha() and any(map(str.isdigit, word)):
        return NUMBER
    if len(word) > 1 and word[0].isupper() and word[1:].islower():
        return NAME
    return UNIT if word.lower() in UNITS else PLAIN


class SlotHashes(WordHashes):
    """Hashes of bare lower-case words, with the word's ``slot`` in the last two bits."""

    def __missing__(self, word: str) -> int:
        known = bare(word)
        self[known] = self[word] = value = super().__missing__(known) & ~3 | slot(known)
        return value


def templates(codes: np.ndarray) -> np.ndarray:
    slots = codes & np.uint64(3)
    return np.where(slots > 0, slots, codes)


def literals(codes: np.ndarray) -> np.ndarray:
    return codes | np.uint64(3)


def keys(codes: np.ndarray, kind: int, size: int) -> np.ndarray:
    """The hashes of all windows of ``size`` words, different for each ``kind`` and size."""
    return mixed(windows(templates(codes) if kind == TEMPLATE else literals(codes), size) + np.uint64(16 * size + kind))


class Reader:
    """Reduces texts to the codes of their words, without words made of marks alone."""

    def __init__(self) -> None:
        self.hashes = SlotHashes()
        self.blank = self.hashes[""]

    def codes(self, text: str) -> np.ndarray:
        codes = self.hashes.of(text.split())
        return codes[codes != self.blank]


Row = tuple[int, int, np.ndarray]
WINDOWS = "{0} bigint, version bigint, {1} int, hash bigint, {2} array<bigint>"


def item_windows(codes: np.ndarray) -> Iterator[Row]:
    """Place, hash and words of each window of a benchmark item."""
    words, size = literals(codes), min(WINDOW, len(codes))
    if 0 < len(codes) < MIN_ITEM_WORDS:
        yield 0, int(keys(codes, WHOLE, size)[0]), words
    elif size:
        plain = codes & np.uint64(3) == PLAIN
        found = [keys(codes, kind, size).tolist() for kind in (TEMPLATE, EXACT)]
        for at in range(len(codes) - size + 1):
            kind = TEMPLATE if 2 * plain[at : at + size].sum() >= size else EXACT
            yield at, found[kind][at], words[at : at + size]


class Marks:
    """Which hashes may be those of benchmark windows."""

    def __init__(self, power: int, rows: list[tuple[int, bytes]]) -> None:
        self.shift = np.uint64(64 - power)
        self.bits = np.zeros(max(2**power, BITMAP) // 8, np.uint8)
        for bucket, bits in rows:
            self.bits[bucket * BITMAP // 8 : (bucket + 1) * BITMAP // 8] = np.frombuffer(bits, np.uint8)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The places of marked hashes."""
        mark = hashes >> self.shift
        return np.flatnonzero(self.bits[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8) & 1)


def text_windows(text: str, reader: Reader, marks: Marks, long: list[int], short: bool) -> Iterator[Row]:
    """Place, hash and words of each window of a document that may be in the benchmark.

    ``long`` gives the sizes of windows to look at, ``short`` says whether to look at whole lines and sentences.
    """
    codes = reader.codes(text)
    words = literals(codes)
    for size in long:
        for kind in (TEMPLATE, EXACT):
            found = keys(codes, kind, size)
            for at in marks.of(found).tolist():
                yield at, int(found[at]), words[at : at + size]
    if short:
        lines = text.split("\n")
        for part in {*lines, *(part for line in lines for part in SENTENCE_END.split(line))}:
            if len(part) < 200 and 0 < len(own := reader.codes(part)) < MIN_ITEM_WORDS:
                found = keys(own, WHOLE, len(own))
                if len(marks.of(found)):
                    yield 0, int(found[0]), literals(own)


def windows_of(names: list[str], search: Callable[[str, Reader], Iterator[Row]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that turns ``(id, text)`` into a row for each window that ``search`` finds. ``version`` tells texts of one id apart."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, types = Reader(), [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in chunks(batch.column(1).to_pylist()):
                rows = []
                for i, text in enumerate(texts):
                    version = None
                    for at, code, words in search(text, reader):
                        version = version or xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))
                        rows.append((ids[first + i], version, at, code, words.view(np.int64)))
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                columns[1], columns[3] = (np.array(columns[k], np.uint64).view(np.int64) for k in (1, 3))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return found


def marks_of(known: DataFrame) -> Marks:
    """The marks of all benchmark windows. At most ``2 ** MOST_MARKS`` bits reach the driver, however large the benchmark is."""
    power = min(MOST_MARKS, max(LEAST_MARKS, (MARKS_PER_WINDOW * known.count()).bit_length()))
    mark = F.shiftrightunsigned("hash", 64 - power)
    bitmaps = known.groupBy(F.floor(mark / BITMAP).alias("bucket")).agg(F.bitmap_construct_agg(mark % BITMAP).alias("bits"))
    return Marks(power, [(int(row.bucket), bytes(row.bits)) for row in bitmaps.collect()])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark item found in a document.

    ``share`` and ``words`` say how much of the item was found, ``changed`` whether numbers, names or units differ.
    Null and empty texts hold and are nothing, items without an id are left out, and an empty benchmark gives no
    rows. Texts that share an id are searched each by itself.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    names = ["item_id", "version", "place", "hash", "old"]
    known = written(items.mapInArrow(windows_of(names, lambda text, reader: item_windows(reader.codes(text))), WINDOWS.format("item_id", "place", "old")), f"{folder}/items")
    lengths = known.groupBy("item_id", "version").agg((F.max(F.col("place") + F.size("old"))).alias("length"))
    sizes = [row[0] for row in known.select(F.size("old")).distinct().collect()]
    marks, long, short = marks_of(known), [n for n in sizes if n >= MIN_ITEM_WORDS], any(n < MIN_ITEM_WORDS for n in sizes)

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    search = windows_of(["doc_id", "version", "at", "hash", "new"], lambda text, reader: text_windows(text, reader, marks, long, short))
    seen = texts.mapInArrow(search, WINDOWS.format("doc_id", "at", "new")).withColumnRenamed("version", "text")
    shared = seen.join(known.join(lengths, ["item_id", "version"]), "hash")

    # All that follows happens within a pair of document and item, so rows are dealt out once.
    pair = ["doc_id", "text", "item_id", "version"]
    lined_up = [*pair, "shift"]
    words = F.inline(F.arrays_zip(F.sequence("place", F.col("place") + F.size("old") - 1).alias("place"), "old", "new"))
    places = shared.select(*pair, "length", (F.col("at") - F.col("place")).alias("shift"), words).repartition(*pair).distinct()
    same = F.col("old") == F.col("new")
    counted = places.withColumn("n", F.count("*").over(Window.partitionBy(*lined_up, "old", "new")))
    filling = F.max(F.struct("n", same.alias("same"), "new")).over(Window.partitionBy(*lined_up, "old"))
    fitting = counted.withColumn("fits", filling["new"] == F.col("new"))
    found = fitting.groupBy(*pair, "length").agg(F.count_distinct(F.when(F.col("fits"), F.col("place"))).alias("words"), F.bool_or(~same).alias("changed"))
    share = F.col("words") / F.col("length")
    leaked = found.withColumn("share", share).where((F.col("share") >= MIN_SHARE) | (F.col("words") >= MIN_WORDS))
    return leaked.select("doc_id", "item_id", "share", "words", "changed")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as given."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
