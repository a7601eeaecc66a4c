"""Quality classifier: a generalised additive model with pairwise interactions.

Features are cut into bins. Boosting goes round the features, again and again, and each time adds a small
tree to the feature's table of scores, first for single features, then for the pairs that help most. A
document's score is the sum of its table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from carnet.llm.quality_rules import VOCABULARY
from carnet.llm.tables import read, with_row
from carnet.llm.text_measures import with_character_classes, with_word_counts, with_words

#: Labelled documents that the model learns from at most, the first by hash of their id.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, SMOOTHING = 150, 0.1, 5.0
CUT = 0.3

FEATURES = [
    "length", "word_length", "symbols", "repeated_lines", "repeated_words", "common_words",
    "small_letters", "other_letters", "blanks", "digits", "marks", "other_characters",
]


def with_features(docs: DataFrame) -> DataFrame:
    """``with_row(docs)`` with ``features``, an array in the order of ``FEATURES``. Empty texts have zeros."""

    def share(part: Column, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, F.col(whole)), F.lit(0.0))

    df = with_character_classes(with_word_counts(with_words(with_row(docs))))
    df = df.withColumn("chars", F.length("text")).withColumn("n_lines", F.size(F.split("text", "\n")))
    common = F.size(F.filter("words", lambda word: word.isin(VOCABULARY)))
    values = [
        F.log1p("n_words"),
        share(F.col("word_chars"), "n_words"),
        share(F.col("n_symbols"), "n_words"),
        share(F.col("n_dup_lines"), "n_lines"),
        share(F.col("n_repeat_words"), "n_words"),
        share(common, "n_words"),
        *[share(F.get("classes", F.lit(i)), "chars") for i in range(6)],
    ]
    return df.select("row", "doc_id", F.array(*[v.cast("double") for v in values]).alias("features"))


@dataclass
class AdditiveModel:
    """Tables of scores by bin: one for each feature, and one for each chosen pair of features."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    start: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(features), self.start)
        coarse = [np.searchsorted(e, x, "right") for e, x in zip(self.pair_edges, features.T, strict=True)]
        for edges, table, values in zip(self.edges, self.single, features.T, strict=True):
            total += table[np.searchsorted(edges, values, "right")]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The step of a tree of up to three leaves over ordered bins, from the sums of each bin."""

    def gain(a: int, b: int) -> float:
        return gradient[a:b].sum() ** 2 / (weight[a:b].sum() + SMOOTHING)

    cuts = [0, len(gradient)]
    for _ in range(2):
        options = [
            (gain(a, c) + gain(c, b) - gain(a, b), c) for a, b in zip(cuts, cuts[1:], strict=False) for c in range(a + 1, b)
        ]
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:], strict=False):
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SMOOTHING)
    return step


def fitted(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learns the model from rows of features and labels 0 or 1. Without rows every score is a half."""
    width = len(FEATURES)
    features = features.reshape(-1, width)

    def cut(values: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)

    edges, pair_edges = ([cut(x, bins) for x in features.T] for bins in (BINS, PAIR_BINS))
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, pair_edges, float(np.log(rate / (1 - rate))), [np.zeros(len(e) + 1) for e in edges], {})
    fine, coarse = ([np.searchsorted(e, x, "right") for e, x in zip(es, features.T, strict=True)] for es in (edges, pair_edges))
    total = np.full(len(labels), model.start)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for table, at in zip(model.single, fine, strict=True):
            step = RATE * leaves(*sums(at, len(table)))
            table += step
            total += step[at]

    cells = {(i, j): coarse[i] * (len(pair_edges[j]) + 1) + coarse[j] for i, j in combinations(range(width), 2)}
    shape = {(i, j): (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1) for i, j in cells}

    def use(pair: tuple[int, int]) -> float:
        gradient, weight = sums(cells[pair], int(np.prod(shape[pair])))
        return float((gradient**2 / (weight + SMOOTHING)).sum())

    for pair in sorted(cells, key=use, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros(shape[pair])
    for _ in range(ROUNDS // 3):
        for pair, table in model.pairs.items():
            gradient, weight = sums(cells[pair], table.size)
            # A tree that first cuts by one feature and then, in each part, by the other.
            first = leaves(gradient.reshape(table.shape).sum(1), weight.reshape(table.shape).sum(1))
            step = np.zeros(table.shape)
            for value in np.unique(first):
                rows = first == value
                step[rows] = leaves(gradient.reshape(table.shape)[rows].sum(0), weight.reshape(table.shape)[rows].sum(0))
            table += RATE * step
            total += RATE * step.reshape(-1)[cells[pair]]
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring the model: every fifth, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def trained(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The model learnt from labelled documents that aren't held out, ``SAMPLE_ROWS`` at most."""
    rows = labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    chosen = with_features(docs.select("doc_id", "text").join(F.broadcast(rows.select("doc_id")), "doc_id", "left_semi"))
    sample = chosen.select("doc_id", "features").join(F.broadcast(rows), "doc_id").select("features", "quality").toPandas()
    return fitted(np.array(sample["features"].tolist(), float), sample["quality"].to_numpy(float))


def with_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document, empty and null texts too."""

    @F.pandas_udf(DoubleType())
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(features.tolist(), float).reshape(-1, len(FEATURES))))

    return with_features(docs).select("doc_id", score("features").alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, and whether it was held out of the training."""
    docs = read(spark, root, "documents")
    scores = with_scores(docs, trained(docs, read(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
