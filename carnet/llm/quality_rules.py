"""Quality rules: how far a document's characters and common words lie from those of its language.

A document is compared with reference histograms of each language by Jensen-Shannon distance and
judged by the nearest one. The references are averages over the corpus itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm.tables import read, settled, where_computed, with_row
from carnet.llm.text_measures import total, with_character_classes, with_word_counts, with_words

MIN_WORDS = 50
MIN_WORDS_FOR_COMMON = 200
#: A language needs so many documents for a reference.
MIN_DOCUMENTS = 20
MAX_CLASS_DISTANCE = 0.2
MAX_COMMON_DISTANCE = 0.25

#: Frequent function words of the languages that are also compared by them.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "on", "by"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words})


def shares(counts: Column) -> Column:
    """``counts`` divided by their sum; zeros if there is nothing."""
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x, total(counts)), F.lit(0.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms of shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2))


def with_histograms(df: DataFrame) -> DataFrame:
    """Adds ``class_shares`` and ``common_shares`` to a table with ``text`` and ``words``."""
    common = F.filter("words", lambda word: word.isin(VOCABULARY))
    counts = F.transform(
        F.array(*map(F.lit, VOCABULARY)), lambda word: F.size("common") - F.size(F.array_remove("common", word))
    )
    return (
        with_character_classes(df)
        .withColumn("common", common)
        .withColumn("common_counts", F.concat(counts, F.array(F.size("words") - F.size("common"))))
        .withColumn("class_shares", shares(F.col("classes")))
        .withColumn("common_shares", shares(F.col("common_counts")))
        .drop("common", "common_counts", "classes")
    )


def language_references(docs: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Average histograms of each value of ``lang``, over all its documents of enough words.

    Documents with a symbol for every ten words are left out. One short row for each language reaches the driver,
    whatever the size of the corpus.
    """
    df = with_histograms(with_words(with_row(docs).where(F.col("row.lang").isNotNull())))
    plain = F.element_at("class_shares", -1) * F.length("text") * 10 < F.size("words")
    df = where_computed(df, (F.size("words") >= MIN_WORDS) & plain)
    sizes = {"class_shares": 6, "common_shares": len(VOCABULARY) + 1}
    means = [F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(n)]).alias(name) for name, n in sizes.items()]
    rows = df.groupBy("row.lang").agg(F.count("*").alias("documents"), *means).where(F.col("documents") >= MIN_DOCUMENTS)
    return {r["lang"]: (r["class_shares"], r["common_shares"]) for r in rows.collect()}


def judged(docs: DataFrame) -> DataFrame:
    """``with_row(docs)`` with the word counts, both distances, ``base_failed`` and ``kept``.

    Rejected at once (``base_failed``) are texts of under 50 words and texts of which more than half the
    words lie in repeated three-word windows. Of the others, a text of 200 words or more is kept if its
    character classes and its common words both lie near a language. A shorter one has noisy histograms
    and is kept if either does. A text in a language without a list of common words is judged by character
    classes alone, and one in a language too rare for a reference only by the first rules. Null texts count as
    empty. Rows are judged one by one: repeated rows get equal verdicts.
    """
    references = language_references(docs)
    spoken = [name for name in references if name in COMMON_WORDS]
    df = with_histograms(with_word_counts(with_words(with_row(docs))))
    for i, name in enumerate(("class_shares", "common_shares")):
        distances = [js_distance(F.col(name), F.array(*map(F.lit, references[lang][i]))) for lang in (spoken if i else references)]
        df = df.withColumn(name.replace("shares", "distance"), reduce(F.least, distances[1:], distances[0]) if distances else F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    classes, common = F.col("class_distance") <= MAX_CLASS_DISTANCE, F.col("common_distance") <= MAX_COMMON_DISTANCE
    near = F.when(F.col("n_words") < MIN_WORDS_FOR_COMMON, classes | common).otherwise(classes & common)
    lang = F.col("row.lang")
    near = F.when(lang.isin(spoken), near).when(lang.isin(list(references)) | lang.isNull(), classes).otherwise(True)
    return df.withColumn("base_failed", failed).withColumn("kept", ~failed & near)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as given."""
    return where_computed(judged(docs), F.col("kept")).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, distances and verdict of every document."""
    verdicts = judged(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "common_distance",
    )
    return settled(verdicts)
