"""Golden values of the column rules, traced by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from carnet.functions import contact as C
from carnet.functions import email as E
from carnet.functions import text as T
from carnet.functions.mojibake import repair_column
from carnet.plans.imports import score_entries
from carnet.sources.landed import repair_line, split_fields


def apply(spark, fn, values, *args):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.o for r in df.select(fn(F.col("v"), *args).alias("o")).collect()]


def test_normalize_email(spark):
    # made-up addresses for the test
    assert apply(spark, E.normalize_email, [' Jéan@@Example.COM ', "a@@@example.com", None, ""]) == [
        "jean@example.com", "a@@example.com", None, ""]


def test_md5_is_case_blind(spark):
    assert apply(spark, E.email_md5, ["Jean.Dupont@example.com", "jean.dupont@EXAMPLE.com"]) == [
        "ac915d2c8b99a634c0f4037498214e2d"] * 2


def test_reject_reasons(spark):
    vals = ["a@localhost", "@example.com", "a b@example.com", "a@b.fr", "a,b@example.com", "example.com", "x" * 95 + "@e.com", None]
    assert apply(spark, E.reject_reason, vals) == [None, None, None, "domain", "forbidden", "no_at", "too_long", "missing"]


def test_rfc_audit(spark):
    vals = ["a@localhost", "@example.com", "a b@example.com", '"a b"@example.org', "a(c)@[192.0.2.1]", "é@example.fr"]
    assert apply(spark, E.rfc_addr_spec, vals) == [True, False, False, True, True, False]


def test_domains(spark):
    assert apply(spark, E.email_domain, ["a@b.c", "a@b@c", "abc", "a@"]) == ["b.c", "b", None, ""]


def test_person_names(spark):
    vals = ["jean--pierre", "JEAN PIERRE", "h?l?ne", "jean-de-latour", "marie_75", "123", "jeanne-d'arc", "", "  garnier\\ "]
    assert apply(spark, T.clean_person_name, vals) == [
        "Jean-Pierre", "Jean pierre", "Helene", "Jean de Latour", "Marie", "123", "Jeanne-d'Arc", None, "Garnier"]


def test_name_is_cut_to_forty(spark):
    assert apply(spark, T.clean_person_name, ["a" * 60]) == ["A" + "a" * 39]


def test_cities(spark):
    assert apply(spark, T.clean_city, ["aix-en-provence", "AIX-EN-PROVENCE"]) == ["Aix-en-Provence", "Aix-En-Provence"]


def test_postcodes(spark):
    assert apply(spark, C.clean_postcode, ["75001", "1000", "610", "75", "2A004", " 75002 "]) == [
        "75001", "01000", "06100", None, None, "75002"]


def test_phones(spark):
    mobiles = ["06.39.98.12.34", "+33 6 39 98 12 34", "06-39-98-12-34", "06 39 98 00 33", "01 99 00 12 34"]
    assert apply(spark, C.clean_phone, mobiles, "port") == ["639981234", "639981234", None, "639980033", None]
    assert apply(spark, C.clean_phone, ["01 99 00 12 34"], "tel1") == ["199001234"]
    assert apply(spark, C.clean_phone, ["0033 6 39 98 12 34"], "tel") == ["639981234"]


def test_titles(spark):
    assert apply(spark, C.clean_title, ["MME", "Mlle", "Dr", "2", "", None, " m. "]) == [3, 2, 1, 2, None, None, 1]


def test_births(spark):
    vals = ["05/03/1985", "05/03/2045", "01/01/1900", "31/02/1985", "7/10/68", "1985-03-05", "x"]
    d = datetime.date
    assert apply(spark, C.clean_birth, vals) == [d(1985, 3, 5), d(1945, 3, 5), None, None, d(1968, 10, 7), d(1985, 3, 5), None]


def test_event_dates(spark):
    t = datetime.datetime
    vals = ["05/03/2014", "05/03/1999", "31/02/2014", "2013-12-11 17:20:00", "11/01/2011 00:40"]
    assert apply(spark, C.clean_event_date, vals) == [
        t(2014, 3, 5), t(2099, 3, 5), None, t(2013, 12, 11, 17, 20), t(2011, 1, 11, 0, 40)]


def test_ips(spark):
    assert apply(spark, C.clean_ip, ["192.0.2.1", "a.b.c.d", "::1"]) == ["192.0.2.1", "a.b.c.d", None]


def test_entities(spark):
    assert apply(spark, T.unescape_html, ["Ren&eacute;e;x", "a&amp;b;x", "caf&eacute"]) == ["Renee;x", "abx", "cafe"]


def test_strip_marks(spark):
    assert apply(spark, T.strip_marks, ["Été à Noël", "œuf n°3 ß"]) == ["Ete a Noel", "œuf n°3 ß"]


def test_coerce_integer(spark):
    assert apply(spark, T.coerce_integer, ["12.0", "12,9", "nan", "01000", "", "99999999999999999999"]) == [
        12, 12, None, 1000, None, None]


def test_null_tokens(spark):
    assert apply(spark, T.scrub_null_token, ["NaN", "fernand", "NULL", "", "l\\'a", "None"]) == [
        None, "fernand", None, None, "l'a", None]


def test_score_maps(spark):
    df = spark.createDataFrame([("{1: 4, 7: 2}",), ("{1: 2, 1: 3}",), ("{1:4}",), ("NaN",), (None,)], "v string")
    got = [[(e.interest_id, e.score) for e in (r.o or [])] for r in df.select(score_entries(F.col("v")).alias("o")).collect()]
    assert got == [[(1, 4), (7, 2)], [(1, 3)], [], [], []]


def test_split_fields_honours_quotes(spark):
    df = spark.createDataFrame([('"x@y.z",a,,"q,r"', ","), ('"a ""b""";c;', ";"), ("a,b", ";")], "t string, d string")
    got = [r.f for r in df.select(split_fields(F.col("t"), F.col("d")).alias("f")).collect()]
    assert got == [["x@y.z", "a", None, "q,r"], ['a "b"', "c", None], ["a,b"]]


def test_ragged_repair(spark):
    df = spark.createDataFrame([("a;b;c;d",), ("a;b",), ("a",), ("a;b;c",)], "t string")
    got = [r.r for r in df.select(repair_line(F.col("t"), F.lit(";"), F.lit(2)).alias("r")).collect()]
    assert got == ["a;b;cd", "a;;b", "a;;", "a;b;c"]


@pytest.mark.parametrize("damaged,clean", [("HÃ©lÃ¨ne", "Hélène"), ("Hélène", "Hélène"), ("HÃƒÂ©lÃƒÂ¨ne", "Hélène"), ("Ã©tÃ© â€“ ok", "été – ok")])
def test_mojibake(spark, damaged, clean):
    df = spark.createDataFrame([(damaged,)], "v string")
    assert repair_column(df, "v", "o").first().o == clean


def test_century_fix(spark):
    df = spark.createDataFrame([(datetime.date(2096, 2, 29),), (datetime.date(1842, 1, 2),), (None,)], "d date")
    got = [r.o for r in df.select(C.fix_century(F.col("d")).alias("o")).collect()]
    assert got == [datetime.date(1996, 2, 29), datetime.date(1942, 1, 2), None]
