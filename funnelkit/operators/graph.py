"""Connected components of an undirected edge list, by contraction of the graph.

In each round every node picks the first node among itself and its neighbours,
in an order that is shuffled anew each round, and the edges then join the picked
nodes.  Picking never leaves a component, so its edges run out only when it is a single
node.  At least a constant share of the nodes is expected to go in every round, whatever
the graph's shape: all rounds together move a small multiple of the edges, and
long chains need about log(nodes) rounds.  The picks are then followed back from
the last round to the first, and each component is named after its smallest node.

Everything is joins and aggregations on the executors; the driver only reads
whether edges are left.  Every round is kept as files in the
shared work folder, which also cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.storage import new_run_dir, stored


def _place(node: str, turn: int) -> Column:
    """A node's place in the order of one round; the node itself settles equal hashes."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("at"), F.col(node).alias("node"))


def _picks(edges: DataFrame, turn: int) -> DataFrame:
    """``(node, pick)``: the first of each node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min(_place("b", turn)).alias("near"))
    return first.select(F.col("a").alias("node"), F.least("near", _place("a", turn))["node"].alias("pick"))


def _contracted(edges: DataFrame, picks: DataFrame) -> DataFrame:
    """The edges between picked nodes, without those inside one."""
    a, b = (picks.select(F.col("node").alias(end), F.col("pick").alias(f"_{end}")) for end in "ab")
    return edges.join(a, "a").join(b, "b").where(F.col("_a") != F.col("_b")).select(
        F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that appears in ``edges``; the component is its smallest node."""
    folder = new_run_dir(edges.sparkSession, "components")
    edges = stored(edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"),
                                      (F.col(src).isNull() | F.col(dst).isNull()).alias("open")).distinct(), f"{folder}/edges")
    # Nodes without an edge to another one are components of their own.
    alone = edges.where(F.col("open") | (F.col("a") == F.col("b")))
    left = edges.where(~F.col("open") & (F.col("a") != F.col("b"))).select("a", "b")
    rounds = []
    while not left.isEmpty():
        turn = len(rounds)
        rounds.append(stored(_picks(left, turn), f"{folder}/picks-{turn}"))
        left = stored(_contracted(left, rounds[-1]), f"{folder}/edges-{turn}")
    single = alone.select(F.col("a").alias("node")).unionByName(
        alone.where("open").select(F.lit(None).cast(alone.schema["a"].dataType).alias("node"))).distinct()
    if not rounds:
        return single.withColumn("component", F.col("node"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("_via"), F.col("pick").alias("_root"))
        picks = rounds.pop()
        roots = picks.join(later, picks["pick"] == later["_via"], "left").select("node", F.coalesce("_root", "pick").alias("pick"))
    roots = stored(roots, f"{folder}/roots")
    names = roots.groupBy("pick").agg(F.min("node").alias("component"))
    linked = roots.join(names, "pick").select("node", "component")
    single = single.join(linked.select("node"), "node", "left_anti").withColumn("component", F.col("node"))
    return linked.unionByName(single)
