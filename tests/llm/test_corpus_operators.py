"""Near-duplicates, benchmark leaks, packing, page text, preference pairs and the classifier on made-up rows."""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from carnet.llm import decontamination, near_duplicates, packing, page_text, preference_pairs, quality_classifier
from carnet.llm.word_hashes import WordHashes

RANDOM = random.Random(5)


def prose(n):
    return " ".join(RANDOM.choice("abcdefghij") + str(RANDOM.randrange(5000)) + "x" for _ in range(n))


def edited(text, n):
    words = text.split()
    for _ in range(n):
        words[RANDOM.randrange(len(words))] = prose(1)
    return " ".join(words)


def shingles(text):
    words = text.lower().split()
    size = min(5, len(words))
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def similarity(a, b):
    return (a & b).total() / (a | b).total()


def classes(texts):
    """The smallest index that chains of similar texts lead to, from all pairs."""
    counts = {i: shingles(t) for i, t in enumerate(texts) if t and t.strip()}
    found = {i: i for i in range(len(texts))}
    for i in counts:
        for j in counts:
            if j < i and found[i] != found[j] and similarity(counts[i], counts[j]) >= 0.8:
                low, high = sorted((found[i], found[j]))
                found = {k: low if v == high else v for k, v in found.items()}
    return found


def test_signatures_estimate_weighted_similarity(monkeypatch):
    monkeypatch.setattr(near_duplicates, "VALUES", 2048)
    base = prose(300)
    texts, hashes = [base, edited(base, 8), base + " " + base, "same " * 500 + base], WordHashes()
    signatures = near_duplicates.signatures(texts, hashes)
    counts = [shingles(text) for text in texts]
    for i in range(4):
        for j in range(i):
            assert abs((signatures[i] == signatures[j]).mean() - similarity(counts[i], counts[j])) < 0.05


def test_duplicate_classes(spark):
    base = [prose(200) for _ in range(6)]
    texts = base + [base[0], base[0], edited(base[1], 2), edited(base[1], 2), edited(base[2], 60), None, None, "", " ", "short text", "short text"]
    drift = [base[3]]
    for _ in range(30):  # a chain whose ends are unlike
        drift.append(edited(drift[-1], 3))
    texts += drift[1:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    expected = classes(texts)
    assert {row.doc_id: row.class_id for row in near_duplicates.duplicate_classes(docs).collect()} == expected
    kept = near_duplicates.keep_one_of_each(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_large_group_of_texts_that_are_barely_alike(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    base = prose(120)
    texts = [edited(base, RANDOM.randrange(1, 8)) for _ in range(150)]
    expected = classes(texts)
    assert 5 < len(set(expected.values())) < 145
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id: row.class_id for row in near_duplicates.duplicate_classes(docs).collect()} == expected


def test_benchmark_leaks(spark):
    question = "On Monday Alice bought 12 apples and 7 pears for 30 dollars while Bob sold 12 of his plums"
    changed = question.replace("Alice", "Maria").replace("12", "45").replace("dollars", "euros")
    inconsistent = question.replace("12 apples", "45 apples")
    texts = ["before it. " + question + " and after", "so: " + changed, inconsistent, prose(80), None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(9, question), (8, None), (7, "too short")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.changed for row in decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {(0, 9): False, (1, 9): True, (2, 9): True}
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and {3, 4, 5} == {row.doc_id for row in kept.collect()}
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_a_conflicting_number_costs_its_own_place_only(spark):
    question = "A shop sells packs of 2 pens and every pack of them costs 2 dollars so what do ten packs cost"
    docs = spark.createDataFrame([(1, question.replace("costs 2", "costs 3"))], "doc_id long, text string")
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    (row,) = decontamination.benchmark_leaks(docs, items).collect()
    assert row.words == len(question.split()) - 1 and row.changed


def test_items_of_numbers_and_names_are_found_as_exact_copies_only(spark):
    items = ["Evaluate 3 * 7 + 12 / 4 - 5 and 9", "Which came first: Paris 1900, London 1908, Berlin 1936 or Rome 1960?"]
    other = ["Evaluate 4 * 8 + 13 / 5 - 6 and 2", "Which came first: Oslo 1952, Tokyo 1964, Munich 1972 or Seoul 1988?"]
    texts = [f"so {text} end" for text in (*items, *other, items[1].lower())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.share, row.changed) for row in found) == [(0, 0, 1.0, False), (1, 1, 1.0, False), (4, 1, 1.0, False)]


def test_short_items_are_found_as_whole_lines_and_sentences(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "2 + 2 = ?"), (3, "..."), (4, None), (None, "Who wrote Hamlet?")]
    texts = ["First line\nwho wrote hamlet\nend", "It is asked: Who wrote Hamlet? Nobody knows.", "He who wrote Hamlet? died", "2 + 2 = ?", "", None]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    leaks = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.share, r.changed) for r in leaks.collect()) == [(0, 1, 1.0, False), (1, 1, 1.0, False), (3, 2, 1.0, False)]


def test_verbatim_passages_in_a_whole_table_are_found(spark):
    root = os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.01"
    items = [(r.item_id, " ".join(r.text.split())) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    docs = [(r.doc_id, " ".join((r.text or "").split())) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    verbatim = {(doc, item) for doc, text in docs for item, passage in items if passage in text}
    found = {(r.doc_id, r.item_id) for r in decontamination.document_leaks(spark, root).collect()}
    assert verbatim and verbatim <= found and len(found) <= 1.1 * len(verbatim)


def test_packing_matches_the_tokenizer_and_fills_sequences(spark):
    tokenizers = pytest.importorskip("tokenizers")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [prose(RANDOM.randrange(400)) for _ in range(200)]
    texts += [None, "", " ", "a  b \n\n c\t", "a <|endoftext|>\n<|endoftext|><|endoftext|> b", "it's <|endoftext|> naïve  x", "long word " * 3000, "tail \n"]
    texts += [" " * 1_000_000, "a" + "\n" * 300_000 + "b", "\t " * 5000 + "<|endoftext|>" + "\xa0" * 2000 + "é"]
    docs = spark.createDataFrame([(i, t, 2) for i, t in enumerate(texts)], "doc_id long, text string, start int").coalesce(1)
    rows = packing.without_tokens(packing.packed_sequences(docs)).collect()
    filled, seen = {}, {}
    encoded = [encoder.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    for row in rows:
        ids = encoded[row.doc_id]
        part = np.array(ids[row.start : row.start + row.length], "<u4")
        assert zlib.crc32(part.tobytes()) == row.ids_crc32 and len(part) == row.length
        seen.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert len(seen) == len(texts)
    for parts in seen.values():
        parts.sort()
        assert [p[0] for p in parts] == list(range(len(parts))) and all(p[2] == 1024 for p in parts[1:])
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and parts[0][0] == 0
        assert sum(n for _, n in parts) <= 1024
    assert len(filled) <= sum(row.length for row in rows) / 1024 * 1.03 + 1


PARAGRAPH = "A long enough paragraph, with commas, that says something about the matter at hand."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>Short</p>", "Short"),
        (f"<nav>Menu</nav><article><h1>Head</h1><p><b>{PARAGRAPH}<br><p>Caf&eacute; &amp\n tea<i>s</i></article><footer>x</footer>", f"Head {PARAGRAPH} Café & teas"),
        (f"<div class='sidebar'><p>{PARAGRAPH}</p></div><div><p>{PARAGRAPH}</p><p>End.</p></div>", f"{PARAGRAPH} End."),
        (f"<article><p>{PARAGRAPH}</p><section id='comments'><p>{PARAGRAPH * 4}</p></section></article>", PARAGRAPH),
        (f"<div><script>var a='</p>'</script><p>{PARAGRAPH}</p><form><p>{PARAGRAPH}</p></form></div>", PARAGRAPH),
        (f"<div class='container has-sidebar'><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><div class='sidebar'><p>{PARAGRAPH}</p></div></div>", f"{PARAGRAPH} {PARAGRAPH}"),
        (f"<article class='post comments-open'><p>{PARAGRAPH * 2}</p><div id='comments'><p>{PARAGRAPH}</p></div></article><p>{PARAGRAPH}</p>", PARAGRAPH * 2),
        (f"<form><div class='menu'><p>Menu</p></div><article><p>{PARAGRAPH}</p></article></form>", PARAGRAPH),
        (f"<form id='page'><div><p>{PARAGRAPH}</p><form class='search'><p>Search</p></form></div></form>", PARAGRAPH),
        (f"<div class='page has-sidebar'><p>{PARAGRAPH}</p></div><div id='comments'><p>{PARAGRAPH * 4}</p></div>", PARAGRAPH),
        (f"<article><p>{PARAGRAPH}</p></article><div class='related'><p>{PARAGRAPH * 4}</p></div>", PARAGRAPH),
        (f"<main><div class='content has-sidebar'><p>{PARAGRAPH}</p></div></main>", PARAGRAPH),
        ("<div>" * 5000 + f"<p>{PARAGRAPH}</p>", PARAGRAPH),
        (f"<article><header class='entry-header'><h1>Title</h1></header><p>{PARAGRAPH}</p></article>", f"Title {PARAGRAPH}"),
        (f"<article><h2 id='search-trees'>Trees</h2><p>{PARAGRAPH}</p><section id='related-work'><p>Work</p></section></article>", f"Trees {PARAGRAPH} Work"),
        (f"<article><p>{PARAGRAPH}</p><div class='share-buttons'>Share</div><div class='related-posts'>More</div></article>", PARAGRAPH),
    ],
)
def test_main_text(html, text):
    assert page_text.main_text(html) == text


def test_pages_of_very_many_elements():
    pages = [f"<div>{PARAGRAPH}" * 20_000, "<div class='ad'>x</div>" * 20_000 + f"<p>{PARAGRAPH}</p>", "<p>x" + f"<blockquote>{PARAGRAPH}" * 20_000]
    started = time.process_time()
    assert [len(page_text.main_text(page)) > 80 for page in pages] == [True] * 3
    assert time.process_time() - started < 30


def test_preference_pairs(spark):
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "Why?"), ("assistant", "So."), ("user", None)]
    rows = [(1, turns, turns[:3] + [("assistant", "No é")]), (2, turns[:2], turns[:2]), (3, None, turns[:1]), (4, turns[:2], turns[:4])]
    turn = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(rows, f"id int, chosen {turn}, rejected {turn}")
    found = {row.id: row for row in preference_pairs.with_formatted_pairs(pairs).collect()}

    def write(some):
        return "".join(f"<|{role}|>\n{text or ''}\n<|end|>\n" for role, text in some)

    for i, chosen, rejected in rows:
        for name, whole in (("chosen", chosen or []), ("rejected", rejected or [])):
            done = found[i][f"{name}_completion"]
            assert found[i].prompt + done.text == write(whole)
            for span in done.trained:
                assert done.text[: span.start].endswith("<|assistant|>\n") and done.text[: span.end].endswith("<|end|>\n")
    assert found[1].prompt == write(turns[:3]) and len(found[1].chosen_completion.trained) == 1
    assert found[2].chosen_completion.text == ""


def test_classifier_learns_interactions_and_stands_empty_input():
    rows = np.random.default_rng(1).random((4000, len(quality_classifier.FEATURES)))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality_classifier.fitted(rows[:3000], labels[:3000])
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert quality_classifier.fitted(rows[:0], labels[:0]).scores(rows[:2]).tolist() == [0.5, 0.5]


def test_classifier_on_held_out_documents(spark):
    root = os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.01"
    scores = quality_classifier.document_scores(spark, root)
    rows = scores.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.9
