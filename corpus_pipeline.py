"""Prepares a document table for training: filter, deduplicate, decontaminate, mask secrets, pack.

``STAGES`` lists the steps in order. Each takes the documents that the step before kept; all but the last
return them with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carnet.llm import decontamination, near_duplicates, packing, quality_rules, secret_scans
from carnet.llm.tables import read
from carnet.plans.common import run_folder, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scans.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of ``documents``. Every stage's result is a table in the work folder."""
    folder, docs = run_folder(spark, "corpus-pipeline"), read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
