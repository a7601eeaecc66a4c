"""Packs tokenised documents into training sequences of a fixed length by the sum-of-squares rule.

Each piece goes where the squared numbers of open sequences with equal room left add up to the least. This
keeps sequences with all kinds of gaps at hand, so nearly every one can be filled to the end. Long pieces
are placed before short ones.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm.tables import read

LENGTH = 1024
END = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Strings that are one token each wherever they stand in a text.
SPECIAL = {"<|endoftext|>": 50256}
#: How text is split into words, and a faster form for texts without two blanks in a row.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT_SINGLE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
BLANKS = re.compile(r"\s\s")
#: Runs of blanks too long for the regular expression that splits text, up to the blank that goes with the next word.
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
#: Tokens that a task holds before it places them.
MAX_HELD = 8_000_000


def tokenizer(ranks: bytes) -> Callable[[str], bytes]:
    """Gives the ids of a text as little-endian 32-bit numbers, ``END`` added."""
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    single, full, whole = (
        tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=tokens, special_tokens=SPECIAL)
        for split in (SPLIT_SINGLE, SPLIT, r"\s+")
    )

    def encoded(text: str) -> bytes:
        ids, at = [], 0
        if not BLANKS.search(text):
            ids = single.encode(text, allowed_special="all")
        else:
            for run in LONG_RUN.finditer(text):
                end = run.end() if run.end() == len(text) or text.startswith(tuple(SPECIAL), run.end()) else run.end() - 1
                ids += full.encode(text[at : run.start()], allowed_special="all") + whole.encode_ordinary(text[run.start() : end])
                at = end
            ids += full.encode(text[at:], allowed_special="all")
        return np.array([*ids, END], "<u4").tobytes()

    return encoded


#: Stands for a gap of which there is none.
FULL = np.iinfo(np.int64).max


class Sequences:
    """Open sequences by the room left in them."""

    def __init__(self, first_id: int) -> None:
        self.next = first_id
        self.open: list[list[int]] = [[] for _ in range(LENGTH + 1)]
        self.count = np.zeros(LENGTH + 1, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length and the offset there. A new one is begun only if none has room."""
        gap = LENGTH
        if length < LENGTH:
            gaps, left = self.count[length:LENGTH], self.count[: LENGTH - length]
            growth = np.where(gaps > 0, 2 * (left - gaps) + 2, FULL)
            if gaps[0]:
                growth[0] = 1 - 2 * gaps[0]  # a filled sequence is no longer counted
            best = int(growth.argmin())
            gap = best + length if growth[best] < FULL else LENGTH
        if gap == LENGTH:
            sequence, self.next = self.next, self.next + 1
        else:
            sequence = self.open[gap].pop()
            self.count[gap] -= 1
        if gap > length:
            self.open[gap - length].append(sequence)
            self.count[gap - length] += 1
        return sequence, LENGTH - gap


def pieces(ids: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and ids of a document's pieces. All but the first are full."""
    total = len(ids) // 4
    start, end = 0, total % LENGTH or min(LENGTH, total)
    while start < total:
        yield start, end - start, ids[4 * start : 4 * end]
        start, end = end, end + LENGTH


SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "tokens": pa.binary(), "sequence_id": pa.int64(), "offset": pa.int64()}.items()
)


def packer(ranks: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that turns ``(doc_id, text)`` into placed pieces. It fills sequences of its own."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequences = tokenizer(ranks), Sequences(TaskContext.get().partitionId() << 40)
        held, tokens = [], 0

        def placed() -> pa.RecordBatch:
            held.sort(key=lambda row: -row[3])
            rows = [(*row, *sequences.place(row[3])) for row in held]
            columns = zip(*rows, strict=True) if rows else [[]] * len(SCHEMA)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA, strict=True)], schema=SCHEMA)

        for batch in batches:
            docs = batch.column(0).to_pylist()
            for doc, text in zip(docs, batch.column(1).to_pylist(), strict=True):
                ids = encode(text or "")
                held += [(doc, i, *part) for i, part in enumerate(pieces(ids))]
                tokens += len(ids) // 4
                if tokens >= MAX_HELD:
                    yield placed()
                    held, tokens = [], 0
        yield placed()

    return packed


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most ``LENGTH`` tokens.

    ``tokens`` holds a piece's ids as little-endian 32-bit numbers; a document ends with the id 2. Texts of
    more than ``LENGTH`` tokens are cut, and their first piece may be shorter. Null texts count as empty
    and give the end token alone. Each task fills its own sequences, so nothing is shuffled.
    ``tokenizer_dir`` (by default the environment variable ``TOKENIZER_DIR``) holds the vocabulary.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    schema = "doc_id bigint, piece int, start bigint, length bigint, tokens binary, sequence_id bigint, offset bigint"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packer(ranks), schema)


def without_tokens(packed: DataFrame) -> DataFrame:
    """The places alone, with a checksum of each piece's ids."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return without_tokens(packed_sequences(read(spark, root, "documents")))
