"""Counts and spans of the text scans against plain Python versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carnet.llm import license_scans, personal_data, quality_rules, secret_scans, spans
from carnet.llm.text_measures import with_word_counts, with_words
from carnet.llm.tables import with_row

PROSE = "the house of the old man is in the north and it was sold to a friend for some money, that is all. "
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two",
    "a b c a b c\n\nx\na b c a b c\nx",
    "é|ü #tag 10% *** <b>&</b> x\x0bfine",
    PROSE * 3,
    "word " * 5000,
    'password: "hunter2hunter2" Token=abc secret : abcdefghijklmnop AKIAABCDEFGHIJKLMN AKIA12 deadbeefdeadbeef00',
    "token: secret: x api_key = key-key-key-key é passwd=" + "9" * 3000,
    "a.b@mail.example.com b@x a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 4111-1111-1111-1112",
    "call +1 (706) 555-3138 or +33 1 23. ü +1-2 IBAN DE89 3704 0044 0532 0130 00 visa 3782 822463 10005",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, words string, n_words int")


def test_word_counts(docs):
    for row in with_word_counts(with_words(with_row(docs))).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_quality_rules_keep_prose_and_reject_junk(spark):
    words = [w.strip(",.") for w in PROSE.split()]
    prose = [" ".join(random.Random(i).choices(words, k=80 + i)) for i in range(30)]
    junk = ["$$$ ".join(text.upper().split()) for text in prose[:3]]
    rows = [(i, text, "en") for i, text in enumerate([*prose, *junk, None, "too short"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    result = {row.doc_id: row for row in quality_rules.judged(docs).select("doc_id", "base_failed", "kept").collect()}
    assert all(result[i].kept for i in range(len(prose)))
    assert not any(result[i].kept for i in range(len(prose), len(rows)))
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(row.kept for row in result.values())
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def spans_of(pattern, text, kind, test=lambda m: True):
    return [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if test(m)]


def test_known_secrets(docs):
    assigned = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    model = secret_scans.trained(secret_scans.labelled_samples(docs))
    for row in secret_scans.with_secrets(docs, model).select("doc_id", "known").collect():
        text = TEXTS[row.doc_id] or ""
        expected = spans_of(assigned, text, "assign", lambda m: len(m[1]) >= 12)
        expected += spans_of(r"AKIA[A-Z0-9]+", text, "access", lambda m: len(m[0]) >= 18)
        expected += spans_of(r"[0-9a-f]+", text, "hex", lambda m: len(m[0]) >= 16)
        assert sorted(expected) == sorted((s.start, s.end, s.kind) for s in row.known)


def test_random_strings_are_told_from_words(spark):
    parts, choice = "in ter na tion al stan dard con fi gu ra dis tri bu ted sys tems ad mi nis".split(), random.Random(2).choices
    samples = [(i, " ".join("".join(choice(parts, k=4)) for _ in range(500))) for i in range(3)]
    samples = spark.createDataFrame(samples, "doc_id long, text string")
    model = secret_scans.trained(secret_scans.labelled_samples(samples))
    text = "key gH7a8Kd93JfQz71LmXw0RtYbV5sQ9 and international_standard_configuration2 end"
    docs = spark.createDataFrame([(1, text, 5), (2, None, 6)], "doc_id long, text string, secrets int")
    rows = secret_scans.with_secrets(docs, model).orderBy("doc_id").collect()
    assert [[s.value for s in row.secrets] for row in rows] == [["gH7a8Kd93JfQz71LmXw0RtYbV5sQ9"], []]


def test_random_strings_of_letters_alone(spark):
    parts, choice = "in ter na tion al stan dard con fi gu ra dis tri bu ted sys tems ad mi nis qui jum ver whe zo hy ex ka".split(), random.Random(3).choices
    samples = [(i, " ".join("".join(choice(parts, k=4)) for _ in range(500))) for i in range(3)]
    model = secret_scans.trained(secret_scans.labelled_samples(spark.createDataFrame(samples, "doc_id long, text string")))
    keys = ["gHqaBKdVJfJzQwLmXwRt", "qzjxkvwpyhgqbzkfxwjm"]  # made up for the test
    names = ["InternationalStandardConfiguration", "distributed/systems/administration"]
    docs = spark.createDataFrame([(1, " and ".join([*keys, *names]))], "doc_id long, text string")
    assert [s.value for s in secret_scans.with_secrets(docs, model).first().secrets] == keys


def test_masking_keeps_the_rest(docs):
    masked = {row.doc_id: row for row in secret_scans.mask_secrets(docs).collect()}
    assert masked[0].text is None and masked[6].text == TEXTS[6] and masked[6].words == "x"
    assert masked[8].text.startswith('[SECRET]" Token=abc') and "deadbeef" not in masked[8].text


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(docs):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    for row in personal_data.with_personal_data(docs).select("doc_id", "known", "personal").collect():
        text = TEXTS[row.doc_id] or ""
        expected = spans_of(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, "email")
        expected += spans_of(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, "ip", lambda m: all(int(p) < 256 for p in m[0].split(".")))
        expected += spans_of(r"[0-9]([\x20-]?[0-9])+", text, "card", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)))
        expected += spans_of(r"\+[0-9][\x20().0-9-]+[0-9]", text, "phone", lambda m: 8 <= len(digits(m)) <= 15)
        assert expected == [(s.start, s.end, s.kind) for s in row.known]
        if row.doc_id == 11:
            assert [s.kind for s in row.personal] == ["phone", "iban", "short_card"]


def test_licenses(spark):
    texts = [
        "Some code.\nLicensed under the Apache License,\nVersion 2.0.",
        "Released under the MIT License. This work is licensed under the GNU General Public License, version 3.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy. The above copyright notice and this "
        'permission notice shall be included. The software is provided "as is", without warranty of any kind.',
        'The software is provided "as is", without warranty of any kind. The above copyright notice and this permission notice shall be included.',
        "Your driving license is under review.",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [row.licenses for row in license_scans.with_licenses(docs).orderBy("doc_id").collect()]
    assert found == [["Apache-2.0"], ["MIT", "GPL-3.0"], ["MIT"], [], [], []]


GNU_NOTICE = """ * This {0} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {1}General Public
 * License as published by the Free Software Foundation; either
 * version {2} of the License, or (at your option) any later version.
 *
 * This {0} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
MPL_NOTICE = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
ISC_CONDITION = ", provided that the above\ncopyright notice and this permission notice appear in all copies"
ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""


def test_official_notices(spark):
    cases = [
        (GNU_NOTICE.format("program", "", "2"), ["GPL-2.0"]),
        (GNU_NOTICE.format("library", "Lesser ", "2.1"), ["LGPL-2.1"]),
        (GNU_NOTICE.format("library", "Lesser ", "2.1") + GNU_NOTICE.format("program", "", "3"), ["LGPL-2.1", "GPL-3.0"]),
        (MPL_NOTICE, ["MPL-2.0"]),
        (ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER, ["ISC"]),
        (ISC_GRANT + ISC_DISCLAIMER, ["0BSD"]),
        ("// SPDX-License-Identifier: MIT\n#include <stdio.h>", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR Apache-2.0\nimport os", ["Apache-2.0", "GPL-2.0"]),
        ("# SPDX-License-Identifier: MIT-0\n", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = [row.licenses for row in license_scans.with_licenses(docs).orderBy("doc_id").collect()]
    assert found == [licenses for _, licenses in cases]


def test_licences_named_in_passing(spark):
    cases = {
        "License: MIT": ["MIT"], "license: Apache-2.0\nname: x": ["Apache-2.0"], "This project is MIT licensed.": ["MIT"],
        "Please send it cc by Friday.": [], "Licence: see below": [], "Photo under CC BY 4.0": ["CC-BY"], "Text licensed CC BY.": ["CC-BY"],
    }
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "doc_id long, text string")
    found = [row.licenses for row in license_scans.with_licenses(docs).orderBy("doc_id").collect()]
    assert found == list(cases.values())


def test_account_numbers_beside_other_capitals(spark):
    texts = ["IBAN BE68 5390 0754 7034 BIC GKCCBEBB", "ES91 2100 0418 4502 0005 1332 BIC X", "konto DE89370400440532013000 BE68539007547034", "DE88370400440532013000"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.with_personal_data(docs).orderBy("doc_id").collect()
    found = [[s.value for s in row.personal if s.kind == "iban"] for row in rows]
    assert found == [["BE68 5390 0754 7034"], ["ES91 2100 0418 4502 0005 1332"], ["DE89370400440532013000", "BE68539007547034"], []]


def test_spans_of_very_many_matches(spark):
    text = "".join(f"mail a{i}@b.example or token: {i:012d}x " for i in range(50_000))
    docs = spark.createDataFrame([(1, text), (2, "x" * 300_000)], "doc_id long, text string")
    rows = personal_data.with_personal_data(docs).orderBy("doc_id").collect()
    assert [(s.start, s.end) for s in rows[0].known if s.kind == "email"] == [m.span() for m in re.finditer(r"a\d+@b\.example", text)]
    masked = [row.text for row in secret_scans.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == [re.sub(r"token: \w+", "[SECRET]", text), "x" * 300_000]


def test_overlapping_spans(spark):
    schema = f"a {spans.SPAN}, b {spans.SPAN}"
    rng = random.Random(4)

    def some(n):
        starts = sorted(rng.sample(range(2000), n))
        return [(s, s + rng.randint(1, 9), "k", "") for s in starts]

    rows = [(some(rng.choice([0, 1, 5, 300])), some(rng.choice([0, 1, 5, 300]))) for _ in range(30)]
    result = spark.createDataFrame(rows, schema).select("a", "b", spans.apart(F.col("a"), F.col("b")).alias("free")).collect()
    for a, b, free in result:
        assert free == [s for s in a if not any(o.start < s.end and s.start < o.end for o in b)]


def test_results_can_be_filtered(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for found, flag in [
        (quality_rules.document_quality(spark, root), "kept"),
        (license_scans.document_licenses(spark, root), "size(licenses) > 0"),
        (secret_scans.document_secrets(spark, root), "n_hex > 0"),
        (personal_data.document_personal_data(spark, root), "n_email > 0"),
    ]:
        assert 0 < found.where(flag).count() < found.count()


def test_languages_without_common_words(spark):
    italian = "il cane della casa corre verso il fiume mentre la luna sale sopra i tetti della vecchia città e nessuno parla più di lui "
    russian = "старый дом стоит у реки и никто не помнит кто его построил потому что это было очень давно "
    english = [" ".join(random.Random(i).choices(PROSE.split(), k=250)) for i in range(25)]
    rows = [(text, "en") for text in english] + [(italian * 3 + " ".join(random.Random(5).sample(italian.split(), 20)), "it")]
    rows += [(" ".join(random.Random(i).choices(russian.split(), k=250)), "ru") for i in range(25)] + [("$$$ 12 ## " * 3 + "% ".join(english[0].upper().split()), None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    result = quality_rules.judged(docs).select("doc_id", "base_failed", "kept").orderBy("doc_id").collect()
    assert [row.kept for row in result] == [not row.base_failed for row in result[:-1]] + [False]
    assert sum(row.kept for row in result[26:-1]) > 20
