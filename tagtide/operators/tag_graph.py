"""Central tags and communities of the graph of tags used together.

Nodes are tags; an edge weighs as many questions as carry both of its tags. Nodes and edges stay distributed. Each round joins
them once, with the nodes broadcast while they are few, and ends in a written table, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.posts import tag_pairs
from tagtide.session import broadcast_if_bounded, written

#: Part of a tag's importance that comes from its neighbours; the rest is equal for all tags.
DAMPING = 0.85
#: Largest relative change of any tag's importance in the last round.
TOLERANCE = 1e-5
MAX_ROUNDS = 300

#: Local moves end when fewer than this part of the nodes have moved in two rounds.
FEW_MOVES = 0.002
MAX_MOVE_ROUNDS = 12
#: Single tags move first, then the communities found.
LEVELS = 2


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every edge once from each end. Columns: source, target, weight."""
    return pairs.select(
        F.inline(F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("target"), F.col("n_both").alias("weight")) for a, b in (("tag_a", "tag_b"), ("tag_b", "tag_a"))]))
    )


def tag_importance(questions: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """How central each tag of ``questions`` (column ``tags``) is among the tags used together.

    A tag passes its importance on to the tags it is used with, by the number of shared questions; a tag that is never
    used with another passes it to all tags equally. Importances add up to 1.
    Columns: tag, importance.
    """
    edges = written(_both_ways(tag_pairs(questions)), "tag-edges")
    strengths = edges.groupBy("source").agg(F.sum("weight").alias("strength"))
    everything = edges.agg(F.sum("weight")).first()[0] or 1
    tags = questions.select(F.explode("tags").alias("tag")).distinct()
    # importance is close to a tag's part of all edge weights, so the search begins there
    ranks = written(tags.join(strengths, tags["tag"] == strengths["source"], "left").select("tag", "strength"), "tag-ranks")
    n = ranks.count()
    if not n:
        return ranks.select("tag", F.lit(0.0).alias("importance"))
    start = F.coalesce(F.col("strength") / everything, F.lit(0.0)) * DAMPING + (1 - DAMPING) / n
    ranks = ranks.withColumn("importance", start)
    loose = ranks.where("strength is null").agg(F.sum("importance")).first()[0] or 0.0
    for _ in range(MAX_ROUNDS):
        passed = broadcast_if_bounded(ranks.select(F.col("tag").alias("source"), (F.col("importance") / F.col("strength")).alias("part")), n)
        received = edges.join(passed, "source").groupBy("target").agg(F.sum(F.col("part") * F.col("weight")).alias("received"))
        new = (1 - DAMPING) / n + DAMPING * (loose / n + F.coalesce("received", F.lit(0.0)))
        ranks = written(ranks.join(received, F.col("tag") == F.col("target"), "left").select(
            "tag", "strength", new.alias("importance"), (F.abs(new - F.col("importance")) / new).alias("change")
        ), "tag-ranks")
        change, loose = ranks.agg(F.max("change"), F.coalesce(F.sum(F.when(F.col("strength").isNull(), F.col("importance"))), F.lit(0.0))).first()
        ranks = ranks.drop("change")
        if change <= tolerance:
            return ranks.select("tag", "importance")
    raise RuntimeError(f"tag importance still changes by {change} after {MAX_ROUNDS} rounds")


def _move_nodes(edges: DataFrame, nodes: DataFrame, n: int, total: float) -> DataFrame:
    """Move nodes between the communities of their neighbours while that raises modularity.

    ``edges`` has source, target and weight from both ends, ``nodes`` node and degree; ``total`` is twice the weight of all edges.
    All nodes decide at once, so each round lets only a changing half of them move; else neighbours would swap places forever.
    Columns of the result: node, degree, community.
    """
    # an edge of weight 0 to itself lets every node weigh staying where it is
    links = edges.unionByName(nodes.select(F.col("node").alias("source"), F.col("node").alias("target"), F.lit(0).cast("long").alias("weight")))
    placed = nodes.withColumn("community", F.col("node"))
    moved_before = n
    for turn in range(MAX_MOVE_ROUNDS):
        placed_small = broadcast_if_bounded(placed, n)
        inside = links.join(placed_small.select(F.col("node").alias("target"), "community"), "target").groupBy("source", "community").agg(F.sum("weight").alias("inside"))
        sizes = broadcast_if_bounded(placed.groupBy("community").agg(F.sum("degree").alias("size")), n)
        own = placed_small.select(F.col("node").alias("source"), "degree", F.col("community").alias("own"))
        stays = F.col("community") == F.col("own")
        others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.col("inside") - F.col("degree") * others / F.lit(total)
        # between equal gains a node stays, or takes the first community
        best = inside.join(own, "source").join(sizes, "community").groupBy("source", "degree", "own").agg(
            F.min(F.struct((-gain).alias("loss"), (~stays).alias("leaves"), "community")).alias("best")
        )
        may_move = F.pmod(F.xxhash64("source", F.lit(turn // 2)), F.lit(2)) == turn % 2
        target = F.when(may_move, F.col("best.community")).otherwise(F.col("own"))
        decided = written(
            best.select(F.col("source").alias("node"), "degree", target.alias("community"), (target != F.col("own")).alias("moved")), "tag-moves"
        )
        moved = decided.agg(F.count_if("moved")).first()[0]
        placed = decided.drop("moved")
        if moved + moved_before <= FEW_MOVES * n:
            break
        moved_before = moved
    return placed


def tag_communities(questions: DataFrame) -> DataFrame:
    """Groups of tags of ``questions`` (column ``tags``) that are used together more than chance would have it.

    Modularity is raised by moving single tags, then whole communities, until hardly any moves. Tags never used with another are left out.
    Columns: tag, community (its first tag), n_tags.
    """
    edges = written(_both_ways(tag_pairs(questions)), "tag-edges")
    nodes = edges.groupBy(F.col("source").alias("node")).agg(F.sum("weight").cast("double").alias("degree"))
    n, total = nodes.agg(F.count(F.lit(1)), F.sum("degree")).first()
    members = nodes.select(F.col("node").alias("tag"), F.col("node").alias("community"))
    for level in range(LEVELS if n else 0):
        placed = _move_nodes(edges, nodes, n, total)
        step = placed.select("node", F.col("community").alias("next"))
        members = members.join(step, F.col("community") == F.col("node")).select("tag", F.col("next").alias("community"))
        if level + 1 < LEVELS:
            ends = [broadcast_if_bounded(step.select(F.col("node").alias(end), F.col("next").alias(f"next_{end}")), n) for end in ("source", "target")]
            between = edges.join(ends[0], "source").join(ends[1], "target").where("next_source != next_target")
            edges = written(
                between.groupBy(F.col("next_source").alias("source"), F.col("next_target").alias("target")).agg(F.sum("weight").alias("weight")), "tag-edges"
            )
            nodes = placed.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"))
    named = members.groupBy("community").agg(F.min("tag").alias("first"), F.count(F.lit(1)).alias("n_tags"))
    return members.join(named, "community").select("tag", F.col("first").alias("community"), "n_tags")
