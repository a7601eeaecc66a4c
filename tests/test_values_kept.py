"""Values that must come through unharmed: long quoted fields, deep damage, blanks and quotes in written files."""

import csv
import glob

from pyspark.sql import functions as F

from carnet.functions.mojibake import repair_column
from carnet.functions.text import clean_person_name
from carnet.plans.exports import read_csv, write_csv
from carnet.plans.pipeline import bulk_append_csv
from carnet.sources.landed import split_fields


def test_quoted_fields_of_any_length(spark):
    long = "x," * 500_000
    lines = {
        f'a,"{long}",b': ["a", long, "b"],
        '"a ""b"" c",,"d,e"f': ['a "b" c', None, "d,ef"],
        'plain,x"y,z"': ["plain", 'x"y,z"'],
        '"a""': ['a"'],
    }
    df = spark.createDataFrame([(line,) for line in lines], "text string")
    found = df.select("text", split_fields(F.col("text"), F.lit(",")).alias("fields")).collect()
    assert {row.text: row.fields for row in found} == lines


def test_text_damaged_many_times(spark):
    damaged = sound = "Déjà vu à Orléans"
    rows = [(damaged,)]
    for _ in range(6):
        damaged = damaged.encode("utf-8").decode("latin-1")
        rows.append((damaged,))
    df = repair_column(spark.createDataFrame([*rows, (None,), ("",)], "text string"), "text", "repaired")
    assert [row.repaired for row in df.collect()] == [sound] * 7 + [None, ""]


def test_written_files_keep_values(spark, scratch):
    rows = [(" padded ", 'say "hi"', "a;b", "back\\slash")]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string").coalesce(1), f"{scratch}/out", ";")
    (path,) = glob.glob(f"{scratch}/out/*.csv")
    with open(path, newline="") as file:
        assert list(csv.reader(file, delimiter=";"))[1:] == [list(rows[0])]


def test_written_files_are_read_back_as_they_were(spark, scratch):
    values = ['say "hi"; ok', "a;b,c", "back\\slash\\", " padded ", "two\nlines", '"', '""', "\\", "\"quoted\"", None, "é", "'", "\ttab"]
    rows = [(i, value) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, "n int, v string")
    for sep in ";,":
        write_csv(df, f"{scratch}/{sep}", sep)
        assert sorted(map(tuple, bulk_append_csv(spark, f"{scratch}/{sep}", df, sep).collect())) == rows
        assert read_csv(spark, f"{scratch}/{sep}", sep).schema.simpleString() == "struct<n:string,v:string>"


def test_partly_damaged_text(spark):
    lines = {
        "Déjà vu Ã\xa0 l'Ã©cole": "Déjà vu à l'école",
        "l\x92été": "l’été",
        "liberté\xa0», ÉTÉ\xa0» SÃO": "liberté\xa0», ÉTÉ\xa0» SÃO",
        "Ÿ Joël ™": "Ÿ Joël ™",
        "日本 æ—¥æœ¬": "日本 日本",
        "ÃƒÆ’Ã‚Â©tÃ©": "été",
        "Ã©" * 50_000: "é" * 50_000,
    }
    df = repair_column(spark.createDataFrame([(line,) for line in lines], "text string"), "text", "repaired")
    assert {row.text: row.repaired for row in df.collect()} == lines


def test_only_a_leading_elision_stays_small(spark):
    df = spark.createDataFrame([("marie-vald'or",), ("jeanne-d'arc",)], "name string")
    assert [r[0] for r in df.select(clean_person_name("name")).collect()] == ["Marie-Vald'or", "Jeanne-d'Arc"]
