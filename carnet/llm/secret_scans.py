"""Secret scans: known forms of credentials, and random-looking strings.

A string looks random if a character Markov model of random strings explains it better than one of
ordinary words. Both models are counted from labelled samples.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm import spans
from carnet.llm.tables import read, settled, with_row

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings that may be random: 16 characters or more.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
KINDS = ["assign", "access", "hex", "random"]
MASK = "[SECRET]"

#: Documents whose words train the models.
SAMPLE_DOCUMENTS = 200
#: The log-likelihood ratio from which a string counts as random: in all, and for each pair of characters.
MIN_RATIO, MIN_RATIO_PER_PAIR = 12.0, 0.5
#: Printable ASCII characters, from "!" on.
ALPHABET = 94


def pairs(token: Column) -> Column:
    """The index of each pair of neighbouring characters."""

    def after(codes: Column) -> Column:
        return F.transform(F.slice(codes, F.lit(2), F.size(codes)), lambda code, i: F.get(codes, i) * ALPHABET + code)

    return spans.let(F.transform(F.split(token, ""), lambda char: F.ascii(char) - 33), after)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``token`` and ``random``: words of some documents, alone and joined as in names and paths, and digests of them.

    The documents are the ``SAMPLE_DOCUMENTS`` first ones by hash of their id. Their ids alone are sorted
    and sent to all tasks. Words are ASCII letters and identifier characters, three at least.
    """
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    found = texts.select(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{3,}"), F.lit(0))).alias("found"))
    pairs = found.select(F.inline(F.transform("found", lambda w, i: F.struct(w.alias("w"), F.coalesce(F.get("found", i + 1), w).alias("next")))))
    words = pairs.groupBy("w").agg(F.min_by("next", F.xxhash64("w", "next")).alias("next"))
    name, path = F.concat(F.initcap("w"), F.initcap("next")), F.lower(F.concat_ws("/", "w", "next"))
    digest = F.base64(F.unhex(F.sha2("w", 256)))
    tokens = [("w", False), (F.lower("w"), False), (F.upper("w"), False), (name, False), (path, False)]
    tokens += [(digest, True), (F.lower(digest), True), (F.upper(digest), True), (F.sha2("w", 256), True)]
    rows = [F.struct((F.col(t) if isinstance(t, str) else t).alias("token"), F.lit(r).alias("random")) for t, r in tokens]
    return words.select(F.inline(F.array(*rows)))


def trained(samples: DataFrame) -> list[float]:
    """For each pair of characters, the log of its probability in random over that in ordinary strings.

    Probabilities are those of the second character after the first, with one added to each count. At most
    ``2 * ALPHABET ** 2`` counts reach the driver.
    """
    counts = {False: [1] * ALPHABET**2, True: [1] * ALPHABET**2}
    for row in samples.select("random", F.explode(pairs(F.col("token"))).alias("pair")).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    ratios = []
    for first in range(ALPHABET):
        row = slice(first * ALPHABET, (first + 1) * ALPHABET)
        random, ordinary = counts[True][row], counts[False][row]
        shift = math.log(sum(ordinary) / sum(random))
        ratios += [round(math.log(r / o) + shift, 4) for r, o in zip(random, ordinary, strict=True)]
    return ratios


def random_strings(text: str, ratios: list[float]) -> Column:
    """Spans of the strings in the column ``text`` that look random under the model ``ratios``."""
    model = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def looks_random(span: Column) -> Column:
        ratio = F.aggregate(pairs(span.value), F.lit(0.0), lambda total, pair: total + F.get(model, pair))
        return (ratio >= MIN_RATIO) & (ratio >= MIN_RATIO_PER_PAIR * F.length(span.value))

    return F.filter(spans.found(text, "random", CANDIDATE), looks_random)


def with_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``with_row(docs)`` with ``known`` (secrets of a known form) and ``secrets`` (random strings too), by start.

    A random string that overlaps a known secret is not reported again. Null texts have no secrets.
    """

    def long_value(span: Column) -> Column:
        return F.length(F.regexp_extract(span.value, ASSIGNED, 1)) >= 12

    return (
        with_row(docs)
        .withColumn("assigned", F.filter(spans.found("text", "assign", ASSIGNED), long_value))
        .withColumn("others", F.concat(spans.found("text", "access", ACCESS), spans.found("text", "hex", HEX)))
        .withColumn("known", spans.by_start(F.concat("assigned", "others"), KINDS))
        .withColumn("random", random_strings("text", ratios))
        .withColumn("secrets", spans.by_start(F.concat("known", spans.apart(F.col("random"), F.col("known"))), KINDS))
        .drop("assigned", "others", "random")
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents, with their columns as given, each secret in ``text`` replaced by ``[SECRET]``."""
    found = settled(with_secrets(docs, trained(labelled_samples(docs))))
    text = F.when(F.col("row.text").isNotNull(), spans.masked(F.col("text"), F.col("secrets"), MASK))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, and of which kinds."""
    docs = read(spark, root, "documents")
    found = with_secrets(docs, trained(labelled_samples(docs)))
    return settled(found).select(
        "doc_id",
        *[spans.count(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(spans.joined(F.col("known")), 256).alias("base_sha256"),
        spans.joined(F.col("secrets")).alias("spans"),
    )
