"""Hash trees against one built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from carnet.llm import merkle_manifest
from carnet.llm.merkle_manifest import digest, folded, manifest, path_text


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf the digests beside its branch, from the leaf up."""
    proofs, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain(leaves):
    """``leaves``: (source, doc_id, digest)."""
    first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    sources = sorted({s for s, _, _ in leaves}, key=first)
    grouped = [sorted((x for x in leaves if x[0] == s), key=lambda x: (first(x[1]), x[2])) for s in sources]
    built = [tree([x[2] for x in group]) for group in grouped]
    root, above = tree([subroot for subroot, _ in built])
    return sorted(
        ((s, d, leaf, subroot, root, proof + upper) for group, (subroot, proofs), upper in zip(grouped, built, above, strict=True) for (s, d, leaf), proof in zip(group, proofs, strict=True)),
        key=str,
    )


def found(leaves):
    rows = manifest(leaves).select("row.source", "row.doc_id", "row.digest", "subroot", "root", path_text(F.col("path")), folded(F.col("row.digest"), F.col("path")).alias("up"))
    rows = rows.collect()
    assert all(row.up == row.root for row in rows)
    return sorted((tuple(row)[:6] for row in rows), key=str)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_trees_of_all_sizes(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    sizes = {None: 4, "": 1, "a": 1, "b": 2, "c": 3, "é": 10, "z": 28, "Z": 90}
    leaves = [(source, i, h(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    leaves += [("a", None, h("x")), ("a", 0, h("a", "0")), ("b", None, h("y"))]
    frame = spark.createDataFrame([(*x, "tree", 5) for x in leaves], "source string, doc_id bigint, digest string, tree string, rank int")
    assert found(frame) == plain(leaves)


def test_one_leaf_and_none(spark):
    one = spark.createDataFrame([("s", 1, h("x"))], "source string, doc_id bigint, digest string")
    assert found(one) == [("s", 1, h("x"), h("x"), h("x"), "")]
    assert found(one.limit(0)) == []


def test_digests_tell_nulls_and_borders_apart(spark):
    rows = [(1, "é", None), (1, None, "é"), (1, "", "é"), (None, "-", "-"), (11, "", "")]
    made = spark.createDataFrame(rows, "a bigint, b string, c string").select(digest(F.col("a"), F.col("b"), F.col("c"))).collect()
    mark = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert [row[0] for row in made] == [h(*map(mark, row)) for row in rows]


def test_a_changed_document_leads_elsewhere(spark):
    leaves = spark.createDataFrame([("s", i, h(str(i))) for i in range(20)], "source string, doc_id bigint, digest string")
    changed = manifest(leaves).withColumn("up", folded(F.sha2(F.col("row.digest"), 256), F.col("path")))
    assert changed.where("up = root").count() == 0
