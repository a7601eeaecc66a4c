"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is the multiset of its runs of five words, in any case of letters. Two texts are near-duplicates if the weighted Jaccard
similarity of their multisets is at least 0.8. Signatures propose pairs, the texts themselves confirm
them, and chains of pairs form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm.tables import read
from carnet.llm.word_hashes import WordHashes, chunks, mixed, windows
from carnet.plans.common import run_folder, written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Signature values, and how many of them make a band. Two texts of similarity 0.8 share a band with
#: probability 0.9998.
VALUES, BAND = 64, 4
#: Texts of a group of near-duplicates with which each of its texts is compared first.
PICKS = 4
#: Texts of a bucket that one task holds while it compares others with them; larger buckets are split.
BLOCK_TEXTS = 256
#: Parts into which the texts of a bucket are dealt when they are joined with facts about the bucket.
PARTS = 32


def shingle_counts(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, sorted, and how often each occurs. A text of one to four words is one shingle."""
    words = hashes.of(text.split())
    return np.unique(windows(words, min(SHINGLE_WORDS, max(1, len(words)))), return_counts=True)


def signatures(texts: list[str], hashes: WordHashes) -> np.ndarray:
    """One row of ``VALUES`` numbers for each text; infinity throughout if it has no word.

    A shingle that occurs ``n`` times covers the weights from 0 to ``n``. These are cut at powers of two,
    and each piece has a Poisson process of its own whose points carry a time, a weight and a place in the
    signature, all from hashes of the shingle. Points with a weight below ``n`` count, and each place keeps
    its earliest time. Points are drawn in order of time, and no further than a place can still gain by.
    """
    found = [shingle_counts(text, hashes) for text in texts]
    text = np.repeat(np.arange(len(texts)), [len(keys) for keys, _ in found])
    keys = np.concatenate([keys for keys, _ in found])
    count = np.concatenate([counts for _, counts in found]).astype(float)
    out = np.full((len(texts), VALUES), np.inf)
    flat = out.reshape(-1)
    # The pieces of weight: [0, 1), [1, 2), [2, 4), [4, 8), ...
    pieces, low, level = [], 0.0, 0
    at = np.arange(len(keys))
    while len(at):
        pieces.append((at, np.full(len(at), low), np.full(len(at), level)))
        low, level = max(1.0, 2 * low), level + 1
        at = at[count[at] > low]
    if not pieces:
        return out
    at, low, level = (np.concatenate(x) for x in zip(*pieces, strict=True))
    width = np.maximum(low, 1.0)
    state = mixed(keys[at] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    text, count, time = text[at], count[at], np.zeros(len(at))
    while len(state):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) / 2.0**53) / width
        other = mixed(state ^ np.uint64(0xD1B54A32D192ED03))
        place = (other % np.uint64(VALUES)).astype(np.int64)
        weight = low + width * (other >> np.uint64(11)).astype(float) / 2.0**53
        counts = weight < count
        np.minimum.at(flat, text[counts] * VALUES + place[counts], time[counts])
        open_ = time < out.max(axis=1)[text]
        state, time, text, count, low, width = (x[open_] for x in (state, time, text, count, low, width))
    return out


def band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, a text, by its band hashes; null if it has no word."""
    hashes = WordHashes()
    for batch in batches:
        *others, column = batch.columns
        for first, texts in chunks(column.to_pylist()):
            values = signatures(texts, hashes).view(np.uint64).reshape(len(texts), -1, BAND)
            bands = np.zeros(values.shape[:2], np.uint64) + np.arange(values.shape[1], dtype=np.uint64)
            for k in range(BAND):
                bands = mixed(bands + values[:, :, k])
            lists = [row if text.strip() else None for text, row in zip(texts, bands.view(np.int64), strict=True)]
            arrays = [x.slice(first, len(texts)) for x in others] + [pa.array(lists, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:-1], "bands"])


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, a text, by its shingles. One that occurs ``n`` times gives ``n`` different numbers."""
    hashes = WordHashes()
    for batch in batches:
        *others, column = batch.columns
        for first, texts in chunks(column.to_pylist()):
            sets = []
            for text in texts:
                keys, counts = shingle_counts(text, hashes)
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                sets.append(mixed(np.repeat(keys, counts) + nth.astype(np.uint64)).view(np.int64))
            arrays = [x.slice(first, len(texts)) for x in others] + [pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:-1], "shingles"])


def are_similar(a: str, b: str) -> Column:
    """Whether two columns of ``shingle_sets`` have a Jaccard similarity of ``MIN_SIMILARITY``, in whole numbers.

    As each occurrence is an element of its own, this is the weighted similarity of the multisets. Sizes that
    differ too much rule a pair out before its elements are compared.
    """
    percent, sizes = round(100 * MIN_SIMILARITY), (F.size(a), F.size(b))
    possible = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    return possible & ((100 + percent) * F.size(F.array_intersect(a, b)) >= percent * (sizes[0] + sizes[1]))


def classes_of(signed: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """``(text_id, class_id)`` of all texts that have a near-duplicate among ``signed`` ``(text_id, bands)``.

    Texts that share a band form a bucket. First each is compared with a few texts of its buckets that hashes
    pick, so a bucket of any size gives a few pairs for each text. That joins most of what belongs
    together. In each bucket the texts outside its largest class are then compared with all texts of other
    classes, so no link between two classes is lost. Only pairs that prove similar leave that join.
    """
    part = F.pmod(F.xxhash64("text_id"), F.lit(PARTS)).cast("int").alias("part")
    members = signed.select("text_id", part, F.posexplode("bands").alias("at", "band"))
    order = F.struct(F.xxhash64("text_id", F.col("at") % PICKS), "text_id")
    parts = members.groupBy("band", "part").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    picked = parts.groupBy("band").agg(F.min("first").text_id.alias("first"), F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
    picked = picked.where("n > 1").select("band", "first", F.explode("parts").alias("part"))
    buckets = written(members.join(picked, ["band", "part"]).select("band", "part", "at", "text_id", "first"), f"{folder}/buckets")
    texts = docs.select(F.col("doc_id").cast("long").alias("text_id"), "text")
    texts = texts.join(buckets.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"])
    sets = written(texts.mapInArrow(shingle_sets, "text_id bigint, shingles array<bigint>"), f"{folder}/shingles")

    pairs = buckets.where("text_id <> first").select(F.greatest("text_id", "first").alias("a"), F.least("text_id", "first").alias("b"))
    left, right = (sets.toDF(c, f"shingles_{c}") for c in "ab")
    similar = pairs.distinct().join(left, "a").join(right, "b").where(are_similar("shingles_a", "shingles_b"))
    classes = connected(written(similar.select("a", "b"), f"{folder}/first-links"), f"{folder}/first")

    placed = buckets.join(classes, "text_id", "left").select("band", "part", "at", "text_id", F.coalesce("class_id", "text_id").alias("class_id"))
    placed = written(placed, f"{folder}/placed")
    more = written(linked_classes(placed, signed.join(sets, "text_id")), f"{folder}/more-links")
    if more.isEmpty():
        return classes
    joined = connected(more, f"{folder}/more").toDF("class_id", "joined")
    texts = placed.select("text_id", "class_id").distinct().join(joined, "class_id", "left")
    return texts.select("text_id", F.coalesce("joined", "class_id").alias("class_id"))


def linked_classes(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of classes with similar texts in one bucket of ``placed`` ``(band, part, at, text_id, class_id)``.

    ``texts`` has the ``bands`` and ``shingles`` of each text. Two texts are compared only in the first bucket that
    they share. The texts of a large bucket are dealt into blocks, and each text outside the largest class visits all.
    """
    sizes = placed.groupBy("band", "class_id").count()
    largest = F.max_by("class_id", F.struct("count", "class_id")).alias("largest")
    blocks = F.ceil(F.sum("count") / BLOCK_TEXTS).cast("int").alias("blocks")
    split = sizes.groupBy("band").agg(largest, blocks, F.count("*").alias("classes")).where("classes > 1")
    split = placed.select("band", "part").distinct().join(split, "band")
    rows = placed.join(split, ["band", "part"]).join(texts, "text_id").withColumn("earlier", F.slice("bands", 1, F.col("at")))
    rows = rows.select("band", "text_id", "class_id", "largest", "blocks", "earlier", "shingles")
    outside = rows.where("class_id <> largest").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = rows.select(
        "band", F.pmod(F.xxhash64("text_id"), "blocks").cast("int").alias("block"), F.col("text_id").alias("other"),
        F.col("class_id").alias("other_class"), F.col("earlier").alias("other_earlier"), F.col("shingles").alias("other_shingles"),
    )
    once = (F.col("other_class") == F.col("largest")) | (F.col("text_id") < F.col("other"))
    once &= (F.col("class_id") != F.col("other_class")) & ~F.arrays_overlap("earlier", "other_earlier")
    found = outside.join(others, ["band", "block"]).where(once & are_similar("shingles", "other_shingles"))
    return found.select(F.greatest("class_id", "other_class").alias("a"), F.least("class_id", "other_class").alias("b")).distinct()


def connected(pairs: DataFrame, folder: str) -> DataFrame:
    """``(text_id, class_id)``: for each text in ``pairs`` the smallest id that chains of pairs lead to.

    Each step gives a text the smallest class among its neighbours, then that class's own class, so a
    chain shortens to a fraction of its length in each step. Steps are tables in ``folder``.
    """
    both = written(pairs.union(pairs.select("b", "a")).toDF("text_id", "other"), f"{folder}/edges")
    classes = written(both.groupBy("text_id").agg(F.least("text_id", F.min("other")).alias("class_id")), f"{folder}/classes-0")
    step = 0
    while True:
        step += 1
        near = both.join(classes.select(F.col("text_id").alias("other"), "class_id"), "other").select("text_id", "class_id")
        least = near.union(classes).groupBy("text_id").agg(F.min("class_id").alias("near"))
        jumped = least.join(classes.select(F.col("text_id").alias("near"), F.col("class_id").alias("far")), "near", "left")
        moved = jumped.select("text_id", F.coalesce("far", "near").alias("class_id")).join(
            classes.withColumnRenamed("class_id", "old"), "text_id"
        )
        moved = written(moved, f"{folder}/classes-{step}")
        classes = moved.select("text_id", "class_id")
        if moved.where("class_id <> old").isEmpty():
            return classes


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` of every row; ``class_id`` is the smallest ``doc_id`` among its near-duplicates.

    Equal texts are one text from the start, so copies cost nothing further on. Texts without a word, null
    ones included, are like no other text and keep their own id. Similarity need not be direct: a
    document belongs to the class of any document that it resembles.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    keys = ["h1", "h2"]
    hashes = [F.xxhash64("text").alias("h1"), F.xxhash64(F.reverse("text")).alias("h2")]
    schema = "doc_id bigint, h1 bigint, h2 bigint, bands array<bigint>"
    rows = docs.select(F.col("doc_id").cast("long"), *hashes, "text").mapInArrow(band_hashes, schema)
    rows = written(rows, f"{folder}/rows")
    texts = rows.where("bands is not null and doc_id is not null").groupBy(*keys)
    texts = written(texts.agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands")), f"{folder}/texts")
    classes = classes_of(texts.select("text_id", "bands"), docs, folder)
    merged = texts.join(classes, "text_id", "left").select(*keys, F.coalesce("class_id", "text_id").alias("class_id"))
    return rows.select("doc_id", *keys).join(merged, keys, "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with its columns as given; repeated rows go too.

    Rows without an id are in no class and stay.
    """
    classes = duplicate_classes(docs)
    kept = docs.join(classes.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(*docs.columns).union(docs.where("doc_id is null"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read(spark, root, "documents"))
