"""Near-duplicate classes of a whole sample table, compared with those of all its pairs."""

from collections import Counter, defaultdict
from itertools import combinations

from carnet.llm import near_duplicates
from carnet.llm.tables import read


def shingles(text):
    words = (text or "").lower().split()
    n = min(near_duplicates.SHINGLE_WORDS, max(1, len(words)))
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1 if words else 0))


def similar_pairs(texts):
    """All pairs of ids whose shingles have a weighted Jaccard similarity of 0.8, in whole numbers."""
    bags = {i: shingles(text) for i, text in texts.items()}
    holders, shared = defaultdict(list), Counter()
    for i, bag in bags.items():
        for shingle in bag:
            holders[shingle].append(i)
    for shingle, ids in holders.items():
        for a, b in combinations(ids, 2):
            shared[a, b] += min(bags[a][shingle], bags[b][shingle])
    return [(a, b) for (a, b), n in shared.items() if 5 * n >= 4 * (bags[a].total() + bags[b].total() - n)]


def test_classes_are_those_of_all_pairs(spark, sf001):
    texts = {r.doc_id: r.text for r in read(spark, sf001, "documents").select("doc_id", "text").collect()}
    expected = {i: i for i in texts}
    pairs, changed = similar_pairs(texts), True
    assert len(pairs) > 50
    while changed:
        changed = False
        for a, b in pairs:
            if expected[a] != expected[b]:
                expected[a] = expected[b] = min(expected[a], expected[b])
                changed = True
    assert dict(near_duplicates.document_classes(spark, sf001).collect()) == expected
