"""Reports and jobs over the stored base, compared with plain-Python versions of their rules."""

import datetime
import os
import re
from collections import Counter, defaultdict

import bruteforce as bf
import pandas as pd
import pytest

from carnet.plans import mailings, people, reports
from carnet.plans.common import table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    if not os.path.isdir(f"{data_dir}/{request.param}"):
        pytest.skip("no such sample")
    return f"{data_dir}/{request.param}"


def stored(root, name, *columns):
    """The rows of a table as tuples, missing values as None."""
    rows = pd.read_parquet(f"{root}/{name}.parquet", dtype_backend="pyarrow")
    rows = rows[list(columns)] if columns else rows
    return [tuple(None if v is pd.NA or v is None or v != v else v for v in row) for row in rows.astype(object).itertuples(index=False)]


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(map(str, rows)))
    return sorted(rows, key=str)


def groups(pairs, ids):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {i: top(i) for i in ids}


def expected_people(contacts, mobiles):
    first, links = {}, []
    for contact, mobile in mobiles:
        if contact in contacts:
            links.append((first.setdefault(mobile, contact), contact))
    tops = groups(links, contacts)
    sizes = Counter(tops.values())
    return sorted(((i, top, sizes[top]) for i, top in tops.items()), key=str)


def test_resolve_people(spark, root):
    contacts = {c for (c,) in stored(root, "known_contacts", "contact_id")}
    assert found(people.resolve_people(spark, root)) == expected_people(contacts, stored(root, "known_mobiles", "contact_id", "mobile"))


def test_people_in_long_chains(spark, scratch):
    n = 400
    order = [(i * 37) % n for i in range(n)]  # a chain whose ids go up and down
    mobiles = [(c, f"m{i + k}") for i, c in enumerate(order) for k in (0, 1)]
    mobiles += [(c, "shared") for c in range(1000, 1300)] + [(c, f"own{c}") for c in range(1200, 1400)] + [(9999, "m1"), (9999, "own1399")]
    ids = [*range(n), *range(1000, 1400)]
    contacts = spark.createDataFrame([(i,) for i in ids], "contact_id bigint")
    rows = people.people_of(contacts, spark.createDataFrame(mobiles + mobiles[:50], "contact_id bigint, mobile string"), scratch)
    assert found(rows) == expected_people(set(ids), mobiles)


def test_source_quality_report(spark, root):
    contacts = {c: not (word and plea) for c, word, plea in stored(root, "known_contacts", "contact_id", "ok_mot", "ok_plainte")}
    sources = dict(stored(root, "known_sources", "source_id", "code"))
    links = {(c, s) for c, s in stored(root, "contact_sources", "contact_id", "source_id") if c in contacts and s in sources}
    number = Counter(c for c, _ in links)
    having = defaultdict(set)
    for c, status in stored(root, "known_statuses", "contact_id", "status"):
        having[status].add(c)
    own = defaultdict(set)
    for c, s in links:
        own[s].add(c)
    expected = [
        (s, code, len(own[s]), sum(number[c] == 1 for c in own[s]), *[len(own[s] & having[x]) for x in ("opener", "complaint", "bounce", "unsubscribe")], sum(contacts[c] for c in own[s]))
        for s, code in sources.items()
    ]
    assert found(reports.source_quality_report(spark, root)) == sorted(expected, key=str)


def test_source_overlap(spark, root):
    contacts, sources = ({x for (x,) in stored(root, t, c)} for t, c in (("known_contacts", "contact_id"), ("known_sources", "source_id")))
    own = defaultdict(set)
    for c, s in stored(root, "contact_sources", "contact_id", "source_id"):
        if c in contacts and s in sources:
            own[s].add(c)
    expected = [
        (a, b, len(own[a] & own[b]), len(own[a]), len(own[b]), len(own[a] & own[b]) / min(len(own[a]), len(own[b])))
        for a in own for b in own if a < b and own[a] & own[b]
    ]
    assert found(reports.source_overlap(spark, root)) == sorted(expected, key=str)


KINDS = {"optin": "optin", "unsubscribe": "optin", "network": "network", "network_active": "network", "partner": "partner", "sender": "sender"}


def test_audit_base(spark, root):
    emails = dict(stored(root, "known_contacts", "contact_id", "email"))
    sources = {s for (s,) in stored(root, "known_sources", "source_id")}
    codes = set(stored(root, "dimension_codes", "kind", "dim_id"))
    wrong = {
        "known_hashes": lambda r: r["contact_id"] in emails and r["md5"].lower() != bf.email_md5(emails[r["contact_id"]]),
        "contact_sources": lambda r: r["source_id"] not in sources,
        "known_statuses": lambda r: r["status"] in KINDS and r["dim_id"] is not None and (KINDS[r["status"]], r["dim_id"]) not in codes,
    }
    expected = []
    for name in people.CONTACT_TABLES[1:]:
        columns = pd.read_parquet(f"{root}/{name}.parquet").columns
        rows = stored(root, name)
        named = [dict(zip(columns, row, strict=True)) for row in rows]
        expected.append((name, len(rows), sum(r["contact_id"] not in emails for r in named), len(rows) - len(set(rows)), sum(map(wrong.get(name, lambda r: False), named))))
    assert found(reports.audit_base(spark, root)) == sorted(expected)


def test_audit_of_rows_with_missing_values(spark, scratch):
    # made-up base: contact 2 has no address, contact 9 is unknown
    right = bf.email_md5("Ann@x.example")
    ids, hashes = "contact_id bigint", [(1, right.upper()), (1, "other"), (1, "other"), (2, right), (2, None), (9, right), (None, right), (None, right)]
    tables = {
        "known_contacts": ([(1, "Ann@x.example"), (2, None)], f"{ids}, email string"),
        "known_hashes": (hashes, f"{ids}, md5 string"),
        "known_sources": ([(5,)], "source_id bigint"),
        "contact_sources": ([(1, 5), (1, None), (9, 6)], f"{ids}, source_id bigint"),
        "dimension_codes": ([("optin", 1), ("optin", None)], "kind string, dim_id int"),
        "known_statuses": ([(1, "optin", 1), (1, "optin", 2), (1, "optin", 2), (1, "optin", None), (9, "opener", 2), (None, None, 3)], f"{ids}, status string, dim_id int"),
    } | {f"known_{name}": ([(1,), (None,)], ids) for name in ("identities", "leads", "mobiles", "landlines", "scores")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    report = reports.audit_base(spark, scratch)
    expected = [("known_hashes", 8, 3, 2, 3), ("contact_sources", 3, 1, 0, 2), ("known_statuses", 6, 2, 1, 2)]
    assert found(report) == sorted(expected + [(f"known_{name}", 2, 1, 0, 0) for name in ("identities", "leads", "mobiles", "landlines", "scores")])
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Project \[contact_id#\w+, md5\(", plan)  # addresses are shuffled, not their longer hashes
    assert not re.search(r"Aggregate \[contact_id#\w+, [^\]]*kind#", plan)


def test_audit_of_an_empty_table(spark):
    contacts = spark.createDataFrame([(1,)], "contact_id bigint")
    assert found(reports.audited("t", contacts.limit(0), contacts)) == [("t", 0, 0, 0, 0)]


def feed(root, prefix):
    codes = bf.optins(root)
    for brand, name, _, _, fields in bf.feed_rows(root):
        if name.startswith(prefix):
            email = bf.normalize(fields[0]) if fields[0] is not None else None
            yield email, codes.get(brand[:3]), bf.feed_time(fields[1]), fields[2]


def dated(root, prefix):
    return [x for x in feed(root, prefix) if x[0] and "@" in x[0] and x[1] is not None and x[2]]


def test_build_mailing_audience(spark, root):
    statuses = stored(root, "known_statuses", "contact_id", "status", "dim_id")
    barred = {c for c, s, _ in statuses if s in ("complaint", "bounce")}
    left = {(c, d) for c, s, d in statuses if s == "unsubscribe"}
    mailed = {(e, o) for e, o, *_ in feed(root, "desabos_NPAI_plaintes_")}
    contacts = {c: e for c, e, word, plea in stored(root, "known_contacts", "contact_id", "email", "ok_mot", "ok_plainte") if word and plea}
    names = defaultdict(lambda: [None] * 3)
    for _, c, *values in sorted(stored(root, "known_identities", "identity_id", "contact_id", "first_name", "last_name", "title")):
        names[c] = [old if old is not None else new for old, new in zip(names[c], values, strict=True)]
    expected = {
        (d, c, contacts[c], *names[c]) for c, s, d in statuses
        if s == "optin" and d is not None and c in contacts and c not in barred and (c, d) not in left and (contacts[c].lower(), d) not in mailed
    }
    assert found(mailings.build_mailing_audience(spark, root)) == sorted(expected, key=str)


def expected_last_opens(unsubscribes, opens):
    by_reader = defaultdict(list)
    for email, optin, at, campaign in opens:
        by_reader[email, optin].append((at, campaign))
    rows = []
    for email, optin, at in {u[:3] for u in unsubscribes}:
        at_last, campaign = max((o for o in by_reader[email, optin] if o[0] <= at), default=(None, None))
        rows.append((email, optin, at, campaign, at_last))
    return sorted(rows, key=str)


def test_attribute_unsubscribes(spark, root):
    opens = [(e, o, t, int(c)) for e, o, t, c in dated(root, "ouvreurs_") if c and c.strip().lstrip("+-").isdigit()]
    expected = expected_last_opens(dated(root, "desabos_NPAI_plaintes_"), opens)
    assert any(row[3] for row in expected)
    assert found(mailings.attribute_unsubscribes(spark, root)) == expected


def test_opens_at_the_same_time_and_on_earlier_days(spark):
    def at(day, hour):
        return datetime.datetime(2016, 3, day, hour)

    unsubscribes = [("a", 1, at(3, 10)), ("a", 1, at(3, 10)), ("a", 1, at(3, 8)), ("a", 2, at(3, 10)), ("b", 1, at(1, 0)), ("a", 1, at(9, 0))]
    opens = [("a", 1, at(3, 10), 5), ("a", 1, at(3, 10), 7), ("a", 1, at(3, 11), 9), ("a", 1, at(1, 23), 2), ("b", 1, at(1, 1), 3), ("a", 1, at(3, 10), 6)]
    schema = "email string, optin_id int, event_time timestamp"
    rows = mailings.last_opens(spark.createDataFrame(unsubscribes, schema), spark.createDataFrame(opens, schema + ", external_id bigint"))
    assert found(rows) == expected_last_opens(unsubscribes, opens)


def test_events_without_a_reader_or_time(spark):
    noon = datetime.datetime(2016, 3, 3, 12)
    unsubscribes = [("a", 1, noon), ("a", 1, noon), (None, 1, noon), ("a", None, noon), ("a", 1, None), ("b", 1, noon)]
    opens = [(None, 1, noon, 4), ("a", None, noon, 5), ("a", 1, noon, None), ("a", 1, noon - datetime.timedelta(days=1), 6)]
    schema = "email string, optin_id int, event_time timestamp"
    rows = mailings.last_opens(spark.createDataFrame(unsubscribes, schema), spark.createDataFrame(opens, schema + ", external_id bigint"))
    assert found(rows) == [("a", 1, noon, None, noon), ("b", 1, noon, None, None)]


def test_opens_are_read_and_shuffled_once(spark, data_dir):
    rows = mailings.attribute_unsubscribes(spark, f"{data_dir}/sf0.001")
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet.*StartsWith\(file_name#\d+, ouvreurs_", plan)) == 1


def test_reader_retention(spark, root):
    weeks = defaultdict(set)
    for email, optin, at, _ in dated(root, "ouvreurs_"):
        weeks[email, optin].add(at.date() - datetime.timedelta(days=at.weekday()))
    readers = Counter((optin, min(w), (week - min(w)).days // 7) for (_, optin), w in weeks.items() for week in w)
    expected = [(*key, n, readers[key[0], key[1], 0]) for key, n in readers.items()]
    assert found(mailings.reader_retention(spark, root)) == sorted(expected, key=str)


def test_merge_duplicate_contacts(spark, root, tmp_path):
    by_address = defaultdict(list)
    for row in stored(root, "known_contacts", "contact_id", "email", "ok_mot", "ok_plainte", "multi", "b2c", "b2b"):
        by_address[bf.normalize(row[1])].append(row)
    expected, moves = [], {}
    for email, rows in by_address.items():
        ids = sorted(r[0] for r in rows)
        moves |= dict.fromkeys(ids[1:], ids[0])
        counts = [r[4] for r in rows if r[4] is not None]
        flags = [True if True in v else False if False in v else None for v in ({r[i] for r in rows} for i in (5, 6))]
        domain = email.split("@")[1] if "@" in email else None
        expected.append((ids[0], ids[1:], email, domain, all(r[2] for r in rows), all(r[3] for r in rows), sum(counts) if counts else None, *flags))
    assert found(people.merge_duplicate_contacts(spark, root, str(tmp_path))) == sorted(expected, key=str)
    for name in people.CONTACT_TABLES[1:]:
        before, after = table(spark, root, name), spark.read.parquet(f"{tmp_path}/{name}")
        assert after.columns == before.columns and after.count() <= before.count() + len(set(moves.values()))
        assert not {r.contact_id for r in after.select("contact_id").collect()} & set(moves)
    kept = {(r.contact_id, r.md5) for r in spark.read.parquet(f"{tmp_path}/known_hashes").collect()}
    assert {(c, bf.email_md5(e)) for c, ids, e, *_ in expected if ids} <= kept


def test_rows_made_equal_by_a_merge_stay_once(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (5, "c"), (5, "c"), (None, "a")], "contact_id bigint, v string")
    moves = spark.createDataFrame([(2, 1)], "contact_id bigint, kept_id bigint")
    assert sorted(map(tuple, people.moved_rows(rows, moves).collect()), key=str) == [(1, "a"), (1, "b"), (5, "c"), (5, "c"), (None, "a")]


def test_erase_on_request(spark, root, tmp_path):
    wanted = {text.strip().lower() for _, lines in bf.folder_texts(root, "hashes") for _, text in lines} - {"", "md5"}
    gone = {c for c, e in stored(root, "known_contacts", "contact_id", "email") if bf.email_md5(e) in wanted}
    gone |= {c for c, m in stored(root, "known_hashes", "contact_id", "md5") if m.lower() in wanted and c is not None}
    expected = []
    for name in people.CONTACT_TABLES:
        ids = [c for (c,) in stored(root, name, "contact_id")]
        erased = sum(c in gone for c in ids)
        expected.append((name, len(ids), erased, len(ids) - erased))
    assert gone and found(people.erase_on_request(spark, root, str(tmp_path))) == sorted(expected)
    for name, _, _, remaining in expected:
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == remaining


def test_source_quality_deals_links_by_their_number(spark, monkeypatch):
    # made-up base: contact 1 came from both sources, contacts 2 to 40 from the second alone; contact 2 complained
    monkeypatch.setattr(reports, "LINKS_PER_TASK", 2, raising=False)
    sources = spark.createDataFrame([(1, "A"), (2, "B")], "source_id bigint, code string")
    links = spark.createDataFrame([(1, 1)] + [(i, 2) for i in range(1, 41)] + [(2, 2)], "contact_id bigint, source_id bigint")
    contacts = spark.createDataFrame([(i, True, i != 2) for i in range(1, 41)], "contact_id bigint, ok_mot boolean, ok_plainte boolean")
    statuses = spark.createDataFrame([(2, "complaint"), (2, "complaint")], "contact_id bigint, status string")
    report = reports.source_quality(sources, links, contacts, statuses)
    assert sorted(map(tuple, report.collect())) == [(1, "A", 1, 0, 0, 0, 0, 0, 0), (2, "B", 40, 39, 0, 1, 0, 0, 1)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[contact_id#\w+\], 22\b", plan)
