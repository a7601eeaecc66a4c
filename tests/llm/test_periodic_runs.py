"""Periodic runs against a search that tries every period at every place."""

import random

import pytest

from carnet.llm.periodic_runs import collapsed, without_repeated_rounds


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + q
                if length >= max(6, 4 * q):
                    found.setdefault((start, length), q)  # the smallest period comes first
                start = None
    return sorted((start, length, q) for (start, length), q in found.items())


def expected(text):
    words = [w for w in text.encode().split()]
    runs = all_runs(words)
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed):
    """Random words of small vocabularies, with repeated stretches put in, some inside others."""
    rng = random.Random(seed)
    for _ in range(60):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            at, q = rng.randint(0, len(words)), rng.randint(1, 9)
            words[at:at] = ([rng.choice("abxyz") for _ in range(q)] * 8)[: rng.randint(3 * q, 8 * q)]
        yield rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_those_of_an_exhaustive_search(seed):
    texts = list(made_up_texts(seed))
    runs, kept = collapsed([text.encode() for text in texts])
    for text, found, rest in zip(texts, runs, kept, strict=True):
        assert ([(r["start"], r["length"], r["period"]) for r in found], rest) == expected(text), text


def test_long_texts_take_little_time():
    rng = random.Random(1)
    same = b"word " * 300_000
    two = " ".join(rng.choice("ab") for _ in range(100_000)).encode()
    wide = " ".join(map(str, [*range(50_000)] * 4)).encode()
    runs, kept = collapsed([same, two, wide])
    assert runs[0] == [{"start": 0, "length": 300_000, "period": 1}] and kept[0] == b"word"
    assert len(runs[1]) > 1000
    assert runs[2] == [{"start": 0, "length": 200_000, "period": 50_000}]


def test_words_are_split_at_ascii_blanks_only(spark):
    odd = "x y " * 6 + "\x1c " * 6 + "É é É é É é"
    docs = spark.createDataFrame([(1, odd, "a"), (2, None, "b"), (3, "", "c"), (4, " \n ", "d"), (1, odd, "a"), (None, "a b", "e")], "doc_id bigint, text string, runs string")
    rows = sorted(without_repeated_rounds(docs).collect(), key=str)
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 6
    assert [(r.start, r.length, r.period) for r in by_id[1].runs] == [(0, 6, 1), (6, 6, 1)]
    assert by_id[1].text == "x y \x1c É é É é É é"
    assert [by_id[i].text for i in (2, 3, 4, None)] == ["", "", "", "a b"]
    assert without_repeated_rounds(docs.limit(0)).count() == 0
