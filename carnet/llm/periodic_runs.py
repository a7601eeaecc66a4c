"""Finds stretches of a text that repeat the same words over and over, and keeps one round of each.

A run of period q has equal words q apart and at least ``ROUNDS`` rounds, so each of its words occurs that often
in it. Words that are rarer in their segment of the text belong to no run and split the segment. The parts are
split again until every word in them is frequent enough. Only these segments are scanned for equal words at
each distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carnet.llm.word_hashes import CHUNK_CHARS, mixed

#: A run has this many rounds and words at least.
ROUNDS = 4
MIN_WORDS = 6
BASE = np.uint64(0x9E3779B97F4A7C15)
#: The scan is exact on any segment. Splitting ends after so many passes even if a text made for it would go on.
MAX_PASSES = 200


def frequent_segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that can be in a run, in order, and each place's segment.

    ``text`` says which text a word belongs to.
    """
    at, segment, done = np.arange(len(words)), text.astype(np.int64), []
    for _ in range(MAX_PASSES):
        if not len(at):
            break
        _, word, count = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        rare = (count[word] < ROUNDS) | (np.bincount(segment)[segment] < MIN_WORDS)
        split = np.bincount(segment, rare)[segment] > 0
        done.append(at[~split])
        at, segment = at[split & ~rare], segment[split & ~rare]
        starts = np.ones(len(at), bool)
        starts[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(starts) - 1
    at = np.sort(np.concatenate([*done, at])) if done else at
    starts = np.ones(len(at), bool)
    starts[1:] = (np.diff(at) > 1) | (np.diff(text[at]) > 0)
    return at, np.cumsum(starts) - 1


def lag_matches(words: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Each lag from ``low`` to below ``high``, and each multiple of it from which three equal rounds seem to start.

    A run of four rounds holds such a place. Rounds are compared by their hashes.
    """
    value = mixed(words.astype(np.uint64) + np.uint64(1))
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), BASE)]), dtype=np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(value * power[:-1], dtype=np.uint64)])
    lags = np.arange(low, high)
    number = np.maximum(0, (len(words) - 3 * lags) // lags + 1)
    lag = np.repeat(lags, number)
    start = (np.arange(len(lag)) - np.repeat(np.cumsum(number) - number, number)) * lag
    first, second = total[start + 2 * lag] - total[start], total[start + 3 * lag] - total[start + lag]
    equal = first * power[lag] == second
    return lag[equal], start[equal]


def runs_in(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs, by start, then period. No run leaves its text."""
    at, segment = frequent_segments(words, text)
    known = np.zeros((0, 3), np.int64)
    low = 1
    while len(at):
        size = np.bincount(segment)[segment]
        keep = size >= ROUNDS * low
        at, segment, size = at[keep], segment[keep], size[keep]
        if not len(at):
            break
        # A word that occurs nowhere else parts neighbouring segments.
        ends = np.flatnonzero(np.diff(segment, append=-1))
        here = np.insert(words[at], ends + 1, 2**62 - np.arange(len(ends)))
        place = np.insert(at, ends + 1, at[ends] + 1)
        high = min(2 * low, int(size.max()) // ROUNDS + 1)
        lag, start = lag_matches(here, low, high)
        if len(known):
            # Inside a run of a shorter period, its multiples match as well.
            reach = np.concatenate([[0], np.maximum.accumulate(known[:, 1])])
            inside = reach[np.searchsorted(known[:, 0], place[start], "right")] >= place[start] + 3 * lag
            lag, start = lag[~inside], start[~inside]
        firsts = np.ones(len(lag), bool)
        firsts[1:] = (np.diff(lag) > 0) | (np.diff(start) > lag[1:])
        found = []
        for i, j in zip(np.flatnonzero(firsts), [*np.flatnonzero(firsts)[1:], len(lag)], strict=False):
            q = int(lag[i])
            begin, end = max(0, int(start[i]) - q), min(len(here), int(start[j - 1]) + 4 * q)
            same = np.concatenate([[False], here[begin : end - q] == here[begin + q : end], [False]])
            edges = np.flatnonzero(np.diff(same))
            for s, e in edges.reshape(-1, 2) + begin:
                if e - s + q >= max(MIN_WORDS, ROUNDS * q):
                    found.append((place[s], place[s] + e - s + q, q))
        if found:
            known = np.concatenate([known, np.array(found, np.int64)])
            known = known[np.lexsort((known[:, 2], known[:, 0]))]
        low *= 2
    return known


def collapsed(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """Each text's runs, and its words without the repeated ones."""
    split = [text.split() for text in texts]
    ends = np.cumsum([len(words) for words in split])
    flat = [word for words in split for word in words]
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    words = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    found = runs_in(words, text) if flat else np.zeros((0, 3), np.int64)
    starts, runs = ends - np.diff(ends, prepend=0), [[] for _ in texts]
    for start, end, period in found.tolist():
        own = text[start]
        runs[own].append({"start": start - int(starts[own]), "length": end - start, "period": period})
    depth = np.zeros(len(flat) + 1, np.int64)
    np.add.at(depth, found[:, 0] + found[:, 2], 1)
    np.add.at(depth, found[:, 1], -1)
    dropped = np.cumsum(depth)[:-1] > 0
    for i in np.flatnonzero(np.bincount(text[dropped], minlength=len(texts))):
        split[i] = [word for word, gone in zip(split[i], dropped[starts[i] : ends[i]].tolist(), strict=True) if not gone]
    return runs, [b" ".join(words) for words in split]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *np.flatnonzero(np.diff(sizes // CHUNK_CHARS, prepend=0)), len(sizes)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if begin < end:
                part = batch.slice(begin, end - begin)
                runs, texts = collapsed(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, RUNS), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def without_repeated_rounds(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of its text and the ``text`` with only the first round of each.

    Words are what stands between blanks (space, tab, line breaks). A run has ``start`` (word number from 0),
    ``length`` in words and its smallest ``period``; it has at least ``ROUNDS`` rounds and ``MIN_WORDS`` words, and no
    neighbouring word continues it. Words of the new text are joined by one space. Null and blank texts give no
    runs and an empty text; repeated rows are treated alike, and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(collapse_batches, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
