"""All text operators on empty tables, and on tables with nulls and repeated rows."""

import os

import pytest

from carnet.llm import (
    decontamination,
    license_scans,
    line_dedup,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scans,
)
from carnet.llm.preference_pairs import conversations_of

ONE_ROW_EACH = {
    "documents": [
        license_scans.document_licenses,
        quality_rules.document_quality,
        secret_scans.document_secrets,
        personal_data.document_personal_data,
        near_duplicates.document_classes,
        quality_classifier.document_scores,
        line_dedup.document_lines,
    ],
    "pages": [page_text.page_texts],
}
ALL = [(table, query) for table, queries in ONE_ROW_EACH.items() for query in queries]


@pytest.fixture(scope="module")
def empty(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "benchmark", "labels", "conversations"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("query", [*(query for _, query in ALL), packing.document_sequences, decontamination.document_leaks])
def test_empty_tables_give_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize(("table", "query"), ALL)
def test_every_row_of_an_odd_table_has_a_result(spark, data_dir, table, query):
    root = f"{data_dir}/odd"
    if not os.path.isdir(root):
        pytest.skip("no such sample")
    rows = query(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/{table}.parquet").count()


def test_conversations_of_odd_turns(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 3, None, None), (2, None, "user", "x"), (None, 1, "user", "y")]
    found = conversations_of(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: [tuple(t)[-2:] for t in r.turns] for r in found} == {
        1: [("user", "a"), ("assistant", "b"), (None, None)], 2: [("user", "x")], None: [("user", "y")],
    }
