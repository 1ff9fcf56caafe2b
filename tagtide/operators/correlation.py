"""Pearson correlation of zero-filled yearly popularity series.

Series come from ``trend_grid``: within a group every found tag has a value for
every year of the group's grid, zeros included, so the set of years depends on
the group. Pairs are formed by an equi-join of the grid with itself on
(group_name, year); the number of pairs is bounded by the request (found tags
squared) times the years of the range, not by the data volume.

The coefficient is covar_pop / sqrt(var_pop * var_pop). A constant series
(including a grid of one year) has zero variance and gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_correlation(grid: DataFrame, anchor: str | None = None) -> DataFrame:
    """Correlation of every ordered pair of tags within each group.

    With ``anchor``, only pairs whose first tag is the anchor are computed.
    Columns: group_name, tag_a, tag_b, corr. A tag with itself gives exactly 1
    unless its series is constant.
    """
    left = grid.select("group_name", "year", F.col("tag").alias("tag_a"), F.col("popularity").alias("x"))
    if anchor is not None:
        left = left.where(F.col("tag_a") == anchor)
    right = grid.select("group_name", "year", F.col("tag").alias("tag_b"), F.col("popularity").alias("y"))
    moments = (
        left.join(right, ["group_name", "year"])
        .groupBy("group_name", "tag_a", "tag_b")
        .agg(
            F.covar_pop("x", "y").alias("cov"),
            F.var_pop("x").alias("var_x"),
            F.var_pop("y").alias("var_y"),
        )
    )
    defined = (F.col("var_x") > 0) & (F.col("var_y") > 0)
    raw = F.try_divide(F.col("cov"), F.sqrt(F.col("var_x") * F.col("var_y")))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
    corr = F.when(defined & (F.col("tag_a") == F.col("tag_b")), F.lit(1.0)).when(defined, clipped)
    return moments.select("group_name", "tag_a", "tag_b", corr.alias("corr"))
