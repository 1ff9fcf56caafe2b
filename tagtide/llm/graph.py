"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in the edges ``a, b``.

    Each round merges every node into the neighbour that is first in an order drawn anew, which at
    least halves long chains on average, and replaces the edges by those between merged nodes. Edges and
    labels stay distributed. Each round writes them as tables, whose size Spark knows. A checkpoint would keep the
    size estimated for its joins, and that number gets three times as many digits in every round.
    """
    edges = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = written(edges, "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def ranked(c: str, turn: int = turn) -> F.Column:
            return F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("node"))

        merged = both.groupBy("a").agg(F.min(ranked("b")).alias("first")).select(
            F.col("a").alias("old"), F.least("first", ranked("a"))["node"].alias("new")
        )
        merged = written(merged, "merged")
        # each join is sorted: a broadcast would hold a row for every node left
        labels = labels.join(merged.hint("merge"), labels["label"] == merged["old"], "left")
        labels = written(labels.select("node", F.coalesce("new", "label").alias("label")), "labels")
        edges = edges.join(merged.toDF("a", "na").hint("merge"), "a").join(merged.toDF("b", "nb").hint("merge"), "b")
        edges = edges.where("na != nb").select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b"))
        edges = written(edges.distinct(), "edges")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component")).hint("merge")
    return labels.join(smallest, "label").select("node", "component")
