"""Jobs compared with plain-Python versions of their rules on the smallest sample tables."""

import pytest

import bruteforce as bf
from carnet.plans import complaints, exports, imports


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_domain_match_summary(spark, root):
    assert rows(imports.domain_match_summary(spark, root)) == bf.domain_match_summary(root)


def test_propagate_ids(spark, root):
    assert rows(imports.propagate_ids(spark, root)) == bf.propagate_ids(root)


def test_keep_first(spark, root):
    assert rows(imports.keep_first(spark, root)) == bf.keep_first(root)


def test_match_counts(spark, root):
    assert tuple(imports.match_counts(spark, root).first()) == bf.match_counts(root)


def test_duplicate_report(spark, root):
    assert rows(complaints.duplicate_report(spark, root)) == bf.duplicate_report(root)


def test_suppress(spark, root):
    assert rows(exports.suppress(spark, root)) == bf.suppress(root)


def test_union_blocklists(spark, root):
    assert rows(exports.union_blocklists(spark, root)) == bf.union_blocklists(root)


def test_export_audience(spark, root):
    assert rows(exports.export_audience(spark, root)) == bf.export_audience(root)


def test_resolve_hashes(spark, root):
    assert rows(exports.resolve_hashes(spark, root)) == bf.resolve_hashes(root)


def test_import_complaints(spark, root):
    assert rows(complaints.import_complaints(spark, root)) == bf.import_complaints(root)


def test_attach_previous_export(spark, root):
    assert rows(exports.attach_previous_export(spark, root)) == bf.attach_previous_export(root)


def test_insert_new_contacts(spark, root):
    assert rows(imports.insert_new_contacts(spark, root)) == bf.insert_new_contacts(root)


def test_read_contact_files(spark, root):
    assert rows(imports.read_contact_files(spark, root)) == bf.read_contact_files(root)
