"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carnet.plans.common import written


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node > parent").distinct()


def _to_least(edges: DataFrame) -> DataFrame:
    """Links all larger neighbours of a node to the least one of its neighbourhood."""
    both = edges.select("node", "parent").union(edges.select("parent", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("least"))
    larger = both.where("parent > node").join(least, "node")
    return _distinct_edges(larger.select(F.col("parent").alias("node"), F.col("least").alias("parent")))


def _to_least_smaller(edges: DataFrame) -> DataFrame:
    """Links a node and all smaller neighbours to the least one of them."""
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    smaller = edges.join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return _distinct_edges(smaller.union(least))


def components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` of all nodes in ``links`` (two columns of ids); ``component`` is the least id linked to a node.

    The links are rewired until every node hangs on the least of its component. That takes steps that grow
    with the logarithm of the longest chain, each of which is a table in ``folder``. A node with very many
    links is summed up before it is shuffled, and its links are split among tasks when joined.
    """
    a, b = links.columns
    edges = written(_distinct_edges(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))), f"{folder}/links-0")
    before, step = None, 0
    while True:
        step += 1
        edges = written(_to_least_smaller(_to_least(edges)), f"{folder}/links-{step}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == before:
            roots = edges.select(F.col("parent").alias("node")).distinct()
            return edges.union(roots.select("node", "node")).toDF("node", "component")
        before = state
