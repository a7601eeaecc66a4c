"""Feed syncs fed one landed file per micro-batch give the same tables as one batch over all files."""

import os

import pytest
from pyspark.sql import functions as F

from carnet.streaming import sync

FILES = 8


@pytest.fixture(scope="module")
def landed(spark, data_dir, tmp_path_factory):
    """The earliest feed files of the smallest sample, landed as one Parquet file each and as one file."""
    root = f"{data_dir}/sf0.001"
    feed = spark.read.parquet(f"{root}/feed_lines.parquet")
    first = (
        feed.groupBy("brand", "file_name").agg(F.min("landed_at").alias("at"))
        .orderBy("at", "brand", "file_name").limit(FILES).collect()
    )
    folder = tmp_path_factory.mktemp("landing")
    for i, r in enumerate(first):
        path = f"{folder}/daily/{i:03d}"
        feed.where((F.col("brand") == r.brand) & (F.col("file_name") == r.file_name)).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            # arrival order is landing order
            os.utime(f"{path}/{name}", (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
    keys = spark.createDataFrame([(r.brand, r.file_name) for r in first], "brand string, file_name string")
    feed.join(keys, ["brand", "file_name"], "left_semi").coalesce(1).write.parquet(f"{folder}/whole")
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("known_contacts", "known_sources", "dimension_codes", "known_campaigns")}
    return {
        "daily": f"{folder}/daily/*/*.parquet",
        "whole": f"{folder}/whole/*.parquet",
        "schema": feed.schema,
        "out": str(folder),
        **tables,
    }


def _rows(df):
    return sorted((tuple(r) for r in df.drop("job", "batch").collect()), key=repr)


def test_unsubscribes_day_by_day(spark, landed):
    def run(kind, per_batch):
        out = f"{landed['out']}/unsub-{kind}"
        result = sync.sync_unsubscribes(
            spark, landed[kind], landed["schema"], landed["known_contacts"], landed["known_sources"],
            landed["dimension_codes"], out, files_per_batch=per_batch,
        )
        return out, result

    out_day, by_day = run("daily", 1)
    out_all, at_once = run("whole", None)
    assert _rows(by_day) == _rows(at_once)
    for t in ("contacts", "statuses", "contact_sources"):
        if os.path.isdir(f"{out_all}/{t}"):
            assert _rows(spark.read.parquet(f"{out_day}/{t}")) == _rows(spark.read.parquet(f"{out_all}/{t}"))
    batches = len([n for n in os.listdir(f"{out_day}/_checkpoint_unsubscribes/commits") if not n.startswith(".")])
    assert batches == FILES


def test_opens_day_by_day_and_replay(spark, landed):
    def run(kind, per_batch, out):
        return sync.sync_opens(
            spark, landed[kind], landed["schema"], landed["known_contacts"], landed["known_campaigns"],
            landed["known_sources"], landed["dimension_codes"], out, files_per_batch=per_batch,
        )

    out_day = f"{landed['out']}/opens-daily"
    by_day = _rows(run("daily", 1, out_day))
    at_once = _rows(run("whole", None, f"{landed['out']}/opens-whole"))
    assert by_day == at_once
    # campaigns first seen on a later day are numbered later, so ids follow arrival, not key order
    cols = ["optin_id", "external_id", "name"]
    daily = spark.read.parquet(f"{out_day}/campaigns")
    assert _rows(daily.select(*cols)) == _rows(spark.read.parquet(f"{landed['out']}/opens-whole/campaigns").select(*cols))
    stored = {r.campaign_id for r in landed["known_campaigns"].select("campaign_id").collect()}
    ids = [r.campaign_id for r in daily.collect()]
    created = sorted(i for i in ids if i not in stored)
    assert len(ids) == len(set(ids))
    assert created == list(range(max(stored) + 1, max(stored) + 1 + len(created)))
    # a restart over the same files finds nothing new
    assert _rows(run("daily", 1, out_day)) == by_day


@pytest.mark.parametrize("job", ["unsubscribes", "opens"])
def test_a_crash_before_any_table_write_loses_and_repeats_nothing(spark, landed, monkeypatch, job):
    def run(out):
        bases = [landed["known_contacts"], *([landed["known_campaigns"]] if job == "opens" else [])]
        sync_job = sync.sync_opens if job == "opens" else sync.sync_unsubscribes
        return sync_job(spark, landed["whole"], landed["schema"], *bases, landed["known_sources"], landed["dimension_codes"], out)

    clean, broken = f"{landed['out']}/{job}-clean", f"{landed['out']}/{job}-broken"
    run(clean)
    write, crashed = sync.BatchTables.write, set()

    def write_or_crash(self, df, name, by=None):
        if name not in crashed:
            crashed.add(name)
            raise RuntimeError("made-up crash")
        write(self, df, name, by)

    monkeypatch.setattr(sync.BatchTables, "write", write_or_crash)
    names = {name for name in os.listdir(clean) if not name.startswith("_")}
    for _ in names:
        with pytest.raises(Exception, match="made-up crash"):
            run(broken)
    run(broken)
    assert crashed == names and {"contact_hashes", "contact_sources", "statuses", "lines_seen"} <= names
    for name in names:
        rows = _rows(spark.read.parquet(f"{clean}/{name}"))
        assert _rows(spark.read.parquet(f"{broken}/{name}")) == rows
    assert _rows(spark.read.parquet(f"{clean}/contact_hashes"))


def test_a_batch_reads_only_lines_seen_of_its_own_files(spark, scratch, capsys):
    rows = [("b1", f"f{n}.csv", i) for n in range(4) for i in range(3)]
    lines = spark.createDataFrame(rows, "brand string, file_name string, line_no bigint")
    sync.BatchTables(scratch, "opens", 0).write(lines, "lines_seen", by=sync.FILE)
    again = spark.createDataFrame([("b1", "f2.csv", i) for i in range(4)], lines.schema)
    new = sync.BatchTables(scratch, "opens", 1).new(again, "lines_seen", sync.LINE_KEYS, by=sync.FILE)
    new.explain("formatted")
    (filters,) = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    assert "f2.csv" in filters and "f1.csv" not in filters
    assert [tuple(r) for r in new.collect()] == [("b1", "f2.csv", 3)]


def test_enrolling_from_a_feed_writes_all_tables(spark, scratch):
    from datetime import date, datetime

    at = datetime(2016, 3, 2)
    lines = [("New@x.test;2016-03-01 10:00:00;", 1), ("old@x.test;;", 2), ("new@x.test;;", 3), ("no address;;", 4), ("b@x.test;;", 5)]
    feed = spark.createDataFrame(
        [("acmshop", "desabos_NPAI_plaintes_20160301.csv", at, n, line) for line, n in lines],
        "brand string, file_name string, landed_at timestamp, line_no bigint, line string",
    )
    contacts = spark.createDataFrame([(7, "OLD@x.test")], "contact_id bigint, email string")
    sources = spark.createDataFrame([(3, "ROUT"), (4, "PLAI")], "source_id bigint, code string")
    dimensions = spark.createDataFrame([("optin", 5, "acm")], "kind string, dim_id int, code string")
    rows = _rows(sync.enroll_from_feed(feed, contacts, sources, dimensions, scratch).select("email", "contact_id", "optin_id", "first_day"))
    day = date(2016, 3, 1)
    assert rows == [("b@x.test", 8, 5, day), ("new@x.test", 9, 5, day)]
    found = {name: _rows(spark.read.parquet(f"{scratch}/{name}")) for name in ("contacts", "contact_hashes", "contact_sources", "statuses")}
    assert [r[:3] for r in found["contacts"]] == [(8, "b@x.test", "x.test"), (9, "new@x.test", "x.test")]
    assert [r[0] for r in found["contact_hashes"]] == [8, 9] and found["contact_sources"] == [(8, 3), (9, 3)]
    assert found["statuses"] == [(i, status, dim, day, None) for i in (8, 9) for status, dim in (("optin", 5), ("sender", 2))]
