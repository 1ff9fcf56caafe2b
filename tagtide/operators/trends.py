"""Popularity trends of requested tags: rows, zero-filled grids and summaries.

All grids and summaries work in long form (year, tag, value); tags become
column names only in ``wide_trends``, at the very end, for charting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.groups import TagRequest
from tagtide.operators.ranking import number_rows


def group_rows(popularity: DataFrame, request: TagRequest) -> DataFrame:
    """Popularity rows of each group's requested tags.

    Columns: group_name, year, tag, count, popularity. A tag listed twice in a
    group gives its rows once; a tag in several groups appears under each.
    Popularity is computed before selecting, over all clean rows of the year.
    """
    return popularity.join(request.members(), "tag").select("group_name", "year", "tag", "count", "popularity")


def trend_grid(popularity: DataFrame, request: TagRequest) -> DataFrame:
    """Each group's year-by-tag popularity grid, gaps filled with 0, in long form.

    Rows are every found tag of the group crossed with every year in which at
    least one found tag of the group has a row. Both sides of that pairing are
    bounded by the request (tags) and the year range (years), and they are
    paired by an equi-join on the group name.
    Columns: group_name, year, tag, popularity.
    """
    rows = group_rows(popularity, request).select("group_name", "year", "tag", "popularity")
    found = rows.select("group_name", "tag").distinct()
    years = rows.select("group_name", "year").distinct()
    cells = found.join(years, "group_name")
    return cells.join(rows, ["group_name", "year", "tag"], "left").select(
        "group_name", "year", "tag", F.coalesce(F.col("popularity"), F.lit(0.0)).alias("popularity")
    )


def tag_summary(rows: DataFrame, keys: Sequence[str] = ("group_name",)) -> DataFrame:
    """First, last and peak popularity and the change of each tag, over observed years.

    ``rows`` holds (keys..., year, tag, popularity) with one row per observed
    year; there is no zero fill. Output per (keys..., tag): first_year,
    last_year, popularity_first, popularity_last, absolute_change,
    relative_change_pct (NULL unless popularity_first > 0), peak_year (the
    earliest year reaching the peak) and peak_popularity. One aggregation pass.
    """
    year, popularity = F.col("year"), F.col("popularity")
    summary = rows.groupBy(*keys, "tag").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.min_by(popularity, year).alias("popularity_first"),
        F.max_by(popularity, year).alias("popularity_last"),
        F.max_by(year, F.struct(popularity, -year)).alias("peak_year"),
        F.max(popularity).alias("peak_popularity"),
    )
    first, last = F.col("popularity_first"), F.col("popularity_last")
    change = last - first
    return summary.select(
        *keys,
        "tag",
        "first_year",
        "last_year",
        "popularity_first",
        "popularity_last",
        change.alias("absolute_change"),
        F.when(first > 0, change / first * 100).alias("relative_change_pct"),
        "peak_year",
        "peak_popularity",
    )


def change_order() -> list[Column]:
    """Biggest riser first: absolute change descending, then tag ascending."""
    return [F.col("absolute_change").desc(), F.col("tag").asc()]


def rank_by_change_within(summary: DataFrame, keys: Sequence[str] = ("group_name",)) -> DataFrame:
    """Adds change_rank, numbering each group's rows 1..n by change_order().

    A group holds at most the tags of its request, so the window is bounded.
    """
    window = Window.partitionBy(*keys).orderBy(*change_order())
    return summary.withColumn("change_rank", F.row_number().over(window))


def rank_by_change(summary: DataFrame) -> DataFrame:
    """Adds change_rank over all rows, numbered 1..n by change_order().

    The numbering is computed without moving all rows into one partition.
    """
    return number_rows(summary, change_order(), "change_rank")


def year_over_year(popularity: DataFrame) -> DataFrame:
    """Change in each tag's popularity from its previous observed year; NULL in its first.

    Years without the tag are skipped, not filled with 0.
    Columns: year, tag, popularity, previous_year, previous_popularity, absolute_change, relative_change_pct.
    """
    seen = Window.partitionBy("tag").orderBy("year")
    change = F.col("popularity") - F.col("previous_popularity")
    return (
        popularity.select("year", "tag", "popularity")
        .withColumn("previous_year", F.lag("year").over(seen))
        .withColumn("previous_popularity", F.lag("popularity").over(seen))
        .withColumn("absolute_change", change)
        .withColumn("relative_change_pct", F.try_divide("absolute_change", "previous_popularity") * 100)
    )


def wide_trends(grid: DataFrame, tags: Sequence[str]) -> DataFrame:
    """One column per tag (in the given order) with its popularity, per group and year.

    ``tags`` are the found tags (a small, request-bounded list); a tag that is
    not in a group's grid is NULL in that group's rows.
    """
    return grid.groupBy("group_name", "year").pivot("tag", list(tags)).agg(F.first("popularity")).orderBy(
        "group_name", "year"
    )
