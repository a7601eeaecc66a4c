"""Jobs on small tables built here, with odd rows, checked against hand-traced results."""

import datetime

from pyspark.sql import functions as F

from carnet.operators.ids import assign_dense_ids
from carnet.operators.joins import mark_existing
from carnet.plans.common import read_table
from carnet.plans.complaints import import_complaints_into
from carnet.plans.identities import golden_identity_of, identity_variants_of, profile_of, variant_lists
from carnet.sources.landed import contact_rows, header_cutoff, profile_files
from carnet.sources.manifest import file_manifest
from carnet.sources.manifest import file_manifest

IDENTITY_SCHEMA = "identity_id long, contact_id long, first_name string, last_name string, title int, birth date, postcode string, city string"
CONTACT_SCHEMA = "contact_id long, email string, domain string, ok_mot boolean, ok_plainte boolean, multi int, b2c boolean, b2b boolean"


def test_manifest_golden_names(spark):
    names = [
        "12_acme_25-03-2015_[mail,nom].csv",
        "12_acme_25-03-2015_[mail]_[optin:acm,npai]_[b2c].csv",
        "13_acme_[mail]_[plainte]_false.csv",
        "OK1_acme_25-03-2015_[nom,mail].csv",
        "list.csv",
        "14_acme_25-03-2015_[mail]_[desabo:cot-05.10.2014].csv",
    ]
    m = {r.file_name: r for r in file_manifest(spark.createDataFrame([(n,) for n in names], "file_name string")).collect()}
    d = datetime.date(2015, 3, 25)
    assert "list.csv" not in m
    a = m[names[0]]
    assert (a.code, a.name, a.file_date, a.columns, a.status_names, a.provenance) == ("12", "acme", d, ["mail", "nom"], [], True)
    b = m[names[1]]
    assert (b.columns, b.status_names, b.status_codes, b.status_dates, b.flags) == (["mail"], ["optin", "npai"], ["acm", None], [d, d], ["b2c"])
    c = m[names[2]]
    assert (c.code, c.file_date, c.status_names, c.status_dates, c.provenance) == ("13", None, ["plainte"], [None], False)
    v = m[names[3]]
    assert (v.columns, v.status_names, v.status_dates, v.provenance) == (["mail"], ["ok"], [d], False)
    e = m[names[5]]
    assert (e.status_names, e.status_codes, e.status_dates) == (["desabo"], ["cot"], [datetime.date(2014, 5, 10)])


def _lines(spark, rows):
    return spark.createDataFrame(
        [(folder, name, no, text.encode(enc)) for folder, name, no, text, enc in rows],
        "folder string, file_name string, line_no long, line binary",
    )


def test_contact_reader_skips_headers_and_binds_positions(spark):
    # made-up list files for the test: a Latin-1 headed ';' file with line-number gaps and a ragged line,
    # and a UTF-8 ',' file with a BOM and an '@'-less junk line beyond the first four
    rows = [
        ("import", "1_a_[mail,nom].csv", 10, "mail;nom", "latin-1"),
        ("import", "1_a_[mail,nom].csv", 20, "x@example.org;Hélène", "latin-1"),
        ("import", "1_a_[mail,nom].csv", 35, "y@example.org", "latin-1"),
        ("import", "1_a_[mail,nom].csv", 36, "", "latin-1"),
        ("import", "2_b_[nom,mail].csv", 1, "﻿Durand,z@example.org,extra", "utf-8"),
        ("import", "2_b_[nom,mail].csv", 2, "junk", "utf-8"),
        ("import", "2_b_[nom,mail].csv", 3, "a", "utf-8"),
        ("import", "2_b_[nom,mail].csv", 4, "b", "utf-8"),
        ("import", "2_b_[nom,mail].csv", 9, "nothing here", "utf-8"),
    ]
    got = sorted((r.file_name, r.line_no, r.mail, r.nom) for r in contact_rows(_lines(spark, rows)).collect())
    assert got == [
        ("1_a_[mail,nom].csv", 20, "x@example.org", "Hélène"),
        ("1_a_[mail,nom].csv", 35, "y@example.org", None),
        ("2_b_[nom,mail].csv", 1, "z@example.org", "Durand"),
        ("2_b_[nom,mail].csv", 9, None, "nothing here"),
    ]


def test_file_names_are_not_parsed_for_each_line(spark):
    # made-up line of a list
    rows = contact_rows(_lines(spark, [("import", "7_acme_[mail,nom].csv", 1, "a@exemple.test,Petit", "utf-8")]))
    assert [(r.mail, r.nom) for r in rows.collect()] == [("a@exemple.test", "Petit")]
    assert "regexp_replace(file_name" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_header_cutoff_counts_lines_not_numbers(spark):
    lines = spark.createDataFrame([("f", "a", n) for n in (5, 9, 40, 41, 42)] + [("f", "b", 1)], "folder string, file_name string, line_no long")
    assert {r.file_name: r.cutoff for r in header_cutoff(lines).collect()} == {"a": 41, "b": 1}


def test_profile_files(spark):
    # made-up file for the test: three lines with two separators, one with three, one empty
    rows = [("import", "f.csv", i, t, "utf-8") for i, t in enumerate(["a;b;c", "d;e;f", "g;h;i;j", "k;l;m", ""])]
    r = profile_files(_lines(spark, rows)).first()
    assert (r.utf8, r.lines, r.delimiter, r.expected_seps, r.width, r.bad_lines) == (True, 5, ";", 2, 3, 1)


def test_dense_ids_do_not_depend_on_partitions(spark):
    keys = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("email"))
    base = spark.createDataFrame([(100,)], "base long")
    for n in (1, 3, 8):
        got = assign_dense_ids(keys.repartition(5), ["email"], base, "contact_id", partitions=n).orderBy("email").collect()
        assert [r.contact_id for r in got] == list(range(101, 5101))
        assert [r.email for r in got] == sorted(r.email for r in got)


def test_mark_existing_counts(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    out = mark_existing(left, right, ["k"])
    assert out.count() == 4
    assert out.where("exist").count() == 3 and out.where("new").count() == 1


def test_golden_identity_and_variants(spark):
    ids = spark.createDataFrame(
        [(1, 7, None, "Martin", None, None, "75001", None), (2, 7, "Anne", "Durand", 2, None, "75002", None),
         (3, 7, "Marie", None, None, None, None, None), (4, 7, "Marie", None, None, None, None, None),
         (5, None, "Orphan", None, None, None, None, None)],
        IDENTITY_SCHEMA,
    )
    g = golden_identity_of(ids).collect()
    assert len(g) == 1 and (g[0].first_name, g[0].last_name, g[0].title, g[0].info_sup) == ("Anne", "Martin", 2, True)
    v = identity_variants_of(ids).first()
    assert (v.first_name, v.last_name, v.city) == ("Anne,Marie", "Durand,Martin", None)
    lists = variant_lists(ids)
    profile = lists.select(profile_of(lists).alias("p")).first().p
    assert profile == '{"civilite":"2","cp_1":"75001","cp_2":"75002","nom_1":"Durand","nom_2":"Martin","prenom_1":"Anne","prenom_2":"Marie"}'


def test_complaints_merge_then_rerun(spark, scratch):
    # made-up complaint lines and contacts for the test
    contacts = spark.createDataFrame(
        [(1, "known@example.com", "example.com", True, True, None, None, None), (2, "flagged@example.com", "example.com", True, False, 1, None, None)],
        CONTACT_SCHEMA,
    )
    sources = spark.createDataFrame([(9, "PLAI")], "source_id long, code string")
    lines = _lines(spark, [
        ("complaints", "plaintes_1.csv", 1, " NEW@example.com ,x", "latin-1"),
        ("complaints", "plaintes_1.csv", 2, "known@example.com,x", "latin-1"),
        ("complaints", "plaintes_1.csv", 3, "flagged@example.com,x", "latin-1"),
        ("complaints", "plaintes_1.csv", 4, "new@example.com,again", "latin-1"),
        ("complaints", "plaintes_1.csv", 5, "bad;x@example.com,x", "latin-1"),
    ])
    out = {r.email: (r.contact_id, r.outcome) for r in import_complaints_into(lines, contacts, sources, f"{scratch}/one").collect()}
    assert out == {"new@example.com": (3, "new"), "known@example.com": (1, "first"), "flagged@example.com": (2, "already")}
    snapshot = spark.read.parquet(f"{scratch}/one/contacts")
    assert {r.contact_id: (r.ok_plainte, r.multi) for r in snapshot.collect()} == {1: (False, 1), 2: (False, 1), 3: (False, 0)}
    assert spark.read.parquet(f"{scratch}/one/statuses").count() == 2
    again = import_complaints_into(lines, snapshot, sources, f"{scratch}/two")
    assert {r.outcome for r in again.collect()} == {"already"}


def test_read_table_range_reaches_scan(spark, sf001):
    df = read_table(spark, sf001, "known_contacts", "contact_id", 10, 20)
    assert sorted(r.contact_id for r in df.select("contact_id").collect()) == list(range(10, 21))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "contact_id" in plan.split("PushedFilters")[1].split("]")[0]


def test_codes_of_verified_lists_in_any_case(spark):
    names = ["12ok_a_01-02-2015.csv", "12OK_a_x_[mail,nom].csv", "Ok3_a_x.csv", "12book_a_[mail,nom].csv"]
    rows = file_manifest(spark.createDataFrame([(n,) for n in names], "file_name string")).collect()
    assert [(r.columns, r.status_names, r.provenance) for r in sorted(rows, key=lambda r: names.index(r.file_name))] == [
        *[(["mail"], ["ok"], False)] * 3, (["mail", "nom"], [], True),
    ]
