"""A manifest that proves which documents a dataset holds: a hash tree for each source, and one over the sources.

Every node covers an interval of leaf ranks. Nodes are gathered by the wider interval that contains them, a few
levels of the tree at a time, so a group holds at most ``FANOUT ** LEVELS`` nodes however large a source is. A
node's siblings are what its parent's interval holds besides its own. Their digests, from the leaf up to
the root, form a leaf's path, with which the root can be computed again from the leaf alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carnet.plans.common import run_folder, written

#: Nodes below one parent.
FANOUT = 3
#: Levels of a tree that one group of nodes spans.
LEVELS = 5
PATH = "array<struct<before:string,after:string>>"


def digest(*fields: Column) -> Column:
    """SHA-256 of the fields' values, each with its length in bytes; a null is written as ``-``."""

    def marked(value: Column) -> Column:
        value = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value), F.lit(":"), value))

    return F.sha2(F.concat(*map(marked, fields)), 256)


def ranked(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``leaves`` with their ``rank`` in their ``tree``, by ``order``, and the tree's number of leaves, ``size``.

    Sorted parts are written with each row's place, so that only the parts' row counts are added up.
    """
    stored = written(leaves, f"{folder}/leaves")
    parts = stored.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written(parts.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), f"{folder}/sorted")
    counts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return placed.join(starts, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def next_level(digests: Column) -> Column:
    """The parents of the nodes with these digests."""
    return F.transform(
        F.sequence(F.lit(1), F.size(digests), F.lit(FANOUT)),
        lambda first: F.sha2(F.array_join(F.slice(digests, first, FANOUT), ""), 256),
    )


def siblings(levels: Column, level: Column, place: Column) -> Column:
    """Digests on both sides of the node that covers leaf ``place`` on ``level``, within its parent's interval."""
    nodes = F.get(levels, level)
    node = F.floor(place / F.pow(F.lit(FANOUT), level)).cast("int")
    first = node - node % FANOUT
    return F.struct(
        F.array_join(F.slice(nodes, first + 1, node - first), "").alias("before"),
        F.array_join(F.slice(nodes, node + 2, first + FANOUT - 1 - node), "").alias("after"),
    )


def tiers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Groups of ``nodes`` (``tree, size, rank, digest, row``) and all ``levels`` of digests above them, bottom to top.

    The top nodes of a tier's groups are the nodes of the next. A tree ends in the tier where one group holds it.
    """
    built: list[DataFrame] = []
    while not built or not nodes.isEmpty():
        bottom = LEVELS * len(built)
        group = F.floor(F.col("rank") / FANOUT**LEVELS).alias("group")
        members = F.sort_array(F.collect_list(F.struct("rank", "digest", "row"))).alias("nodes")
        groups = written(nodes.groupBy("tree", "size", group).agg(members), f"{folder}/tier-{len(built)}")
        height = sum((F.col("size") > FANOUT**k).cast("int") for k in range(bottom, bottom + LEVELS))
        levels = F.aggregate(
            F.array_repeat(F.lit(0), height),
            F.array(F.col("nodes.digest")),
            lambda below, _: F.concat(below, F.array(next_level(F.element_at(below, -1)))),
        )
        whole = F.col("size") <= FANOUT ** (bottom + LEVELS)
        tier = groups.select("*", height.alias("height"), levels.alias("levels"), whole.alias("whole"))
        built.append(tier.withColumn("top", F.element_at(F.element_at("levels", -1), 1)))
        nodes = built[-1].where(~F.col("whole")).select("tree", "size", F.col("group").alias("rank"), F.col("top").alias("digest"), F.lit(0).alias("row"))
    return built


def tree_roots(built: list[DataFrame]) -> DataFrame:
    """``tree``, its root's ``digest`` and the ``tier`` that it ends in."""
    return reduce(DataFrame.union, [t.where("whole").select("tree", F.col("top").alias("digest"), F.lit(k).alias("tier")) for k, t in enumerate(built)])


def paths(built: list[DataFrame], ends: DataFrame) -> DataFrame:
    """``row``, ``subroot``, ``root`` and ``path`` of all leaves.

    ``ends`` has the ``subroot`` and ``tier`` of each ``tree``, and the path from there to the ``root``.
    """

    def placed(node: Column, place: Column) -> Column:
        steps = F.transform(F.array_repeat(F.lit(0), F.col("height")), lambda _, level: siblings(F.col("levels"), level, place))
        return F.struct(node["rank"].alias("group"), node["row"].alias("row"), F.concat(steps, "path").alias("path"))

    found = None
    for k in reversed(range(len(built))):
        above = ends.where(F.col("tier") == k).select("tree", F.lit(0).cast("long").alias("group"), "path", "subroot", "root")
        if found is not None:
            above = above.union(found.select(above.columns))
        groups = built[k].join(above, ["tree", "group"])
        found = groups.select("tree", "subroot", "root", F.explode(F.transform("nodes", placed)).alias("node")).select("tree", "subroot", "root", "node.*")
    return found.drop("tree", "group")


def manifest(leaves: DataFrame) -> DataFrame:
    """The columns of ``leaves`` as ``row``, with ``subroot`` (of their source), ``root`` and the ``path`` to it.

    ``leaves`` has ``source``, ``doc_id``, ``digest`` and any other columns. Leaves of a source are ordered by
    ``doc_id``, then digest; nulls come first. Repeated rows are leaves of their own, a null source is a source
    like any other, and an empty table gives no rows.
    """
    folder = run_folder(leaves.sparkSession, "merkle-manifest")
    # A struct makes a null source equal to itself in joins.
    named = leaves.select(
        F.struct(F.col("source").alias("source")).alias("tree"), F.col("doc_id").alias("doc_id"), F.col("digest").alias("digest"), F.struct("*").alias("row")
    )
    documents = tiers(ranked(named, ["doc_id", "digest"], f"{folder}/documents"), f"{folder}/documents")
    subroots = written(tree_roots(documents), f"{folder}/subroots")
    nodes = subroots.select(F.lit(0).alias("tree"), "digest", F.struct("tree", "tier", F.col("digest").alias("subroot")).alias("row"))
    sources = tiers(ranked(nodes, ["row"], f"{folder}/sources"), f"{folder}/sources")
    root = tree_roots(sources).select("tree", "tier", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    ends = written(paths(sources, root).select("row.*", "root", "path"), f"{folder}/ends")
    return paths(documents, ends)


def path_text(path: Column) -> Column:
    """The digests of a path in order, as one string."""
    return F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to. It equals the dataset's root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))
