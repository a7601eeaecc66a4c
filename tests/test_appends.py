"""Appends to stored tables: attributes of imported lists, staged files and whole imports."""

from carnet.plans.common import table, written
from carnet.plans.imports import import_rows
from carnet.plans.pipeline import SATELLITES, bulk_append, drop_already_loaded, import_files, link_provenance, numbered_rows, satellites


def test_a_second_import_appends_no_attributes(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    numbered = written(numbered_rows(import_rows(spark, root), table(spark, root, "known_contacts")), f"{scratch}/numbered")
    stored = {name: table(spark, root, stored) for name, stored in SATELLITES.items()}
    appended = {name: written(df, f"{scratch}/{name}") for name, df in satellites(numbered, stored).items()}
    for name, df in appended.items():
        assert not df.isEmpty() and df.intersect(stored[name].select(*df.columns)).isEmpty(), name
    after = {name: stored[name].select(*df.columns).union(df) for name, df in appended.items()}
    assert {name: df.count() for name, df in satellites(numbered, after).items()} == dict.fromkeys(SATELLITES, 0)


def test_bulk_append_keeps_the_stored_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    leads = table(spark, root, "known_leads")
    both = bulk_append(spark, root)
    assert both.schema.names == leads.columns and both.count() == 2 * leads.count()
    assert both.exceptAll(leads.union(leads)).isEmpty()


def test_import_files_gives_one_row_for_each_address(spark, data_dir):
    rows = import_files(spark, f"{data_dir}/sf0.001")
    assert rows.count() == rows.select("email").distinct().count() == rows.select("contact_id").distinct().count() > 0


def test_landed_lines_are_not_parsed_again_after_numbering(spark, data_dir):
    for job in (link_provenance, drop_already_loaded):
        read = job(spark, f"{data_dir}/sf0.001").inputFiles()
        assert read and not [f for f in read if "list_lines" in f], job
