"""Shares of tag groups in yearly occurrences.

The share operators deliberately differ in which years they return:

* ``group_split``: every year of the data; a group absent that year has share 0.
* ``group_share`` and ``group_counts``: only years in which the group appears.
* ``tag_ratio``: years in which either side appears; NULL where the numerator
  is absent.
* ``head_to_head``: years in which any tag of the group appears, only for
  groups whose requested tags all exist; NULL share for an absent tag.

Group membership is a broadcast join against the request; year totals are
bounded by the year range and broadcast too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.groups import TagRequest
from tagtide.operators.popularity import found_members, year_totals
from tagtide.session import broadcast_if_bounded


def group_counts(clean: DataFrame, request: TagRequest) -> DataFrame:
    """Sum of count per group and year, over years in which the group appears.

    A tag listed twice in a group counts once. Columns: group_name, year, group_count.
    """
    return (
        clean.select("year", "tag", "count")
        .join(request.members(), "tag")
        .groupBy("group_name", "year")
        .agg(F.sum("count").alias("group_count"))
    )


def group_share(clean: DataFrame, request: TagRequest, year_span: int | None = None) -> DataFrame:
    """Each group's share of all clean occurrences, in years where it appears.

    Columns: group_name, year, group_count, total_count, share.
    """
    totals = broadcast_if_bounded(
        year_totals(clean).withColumnRenamed("total_year_count", "total_count"), year_span
    )
    return group_counts(clean, request).join(totals, "year").select(
        "group_name", "year", "group_count", "total_count", F.try_divide("group_count", "total_count").alias("share")
    )


def group_split(clean: DataFrame, request: TagRequest, year_span: int | None = None) -> DataFrame:
    """In-group and out-of-group counts of every year, per group, with the share.

    One row per group and every year of ``clean``, zero-filled.
    Columns: group_name, year, other_count, group_count, total, share.
    The (group, year) grid comes from the year totals (bounded by the year
    range) and the group names (a small collect, bounded by the request).
    """
    names = request.group_names()
    totals = year_totals(clean).withColumnRenamed("total_year_count", "total")
    grid = totals.select("year", "total", F.explode(F.array(*[F.lit(n) for n in names])).alias("group_name"))
    counts = broadcast_if_bounded(group_counts(clean, request), None if year_span is None else year_span * len(names))
    joined = grid.join(counts, ["group_name", "year"], "left")
    group_count = F.coalesce(F.col("group_count"), F.lit(0).cast("long"))
    return joined.select(
        "group_name",
        "year",
        (F.col("total") - group_count).alias("other_count"),
        group_count.alias("group_count"),
        "total",
        F.try_divide(group_count, F.col("total")).alias("share"),
    )


def tag_ratio(clean: DataFrame, numerator: Sequence[str], denominator: Sequence[str], name: str) -> DataFrame:
    """Yearly sum of the numerator tags' counts over the denominator tags' counts.

    Years in which either side has a row; NULL where the numerator has none.
    Columns: year, <name>. One filtered aggregation with two conditional sums.
    """
    tag = F.col("tag")
    wanted = sorted(set(numerator) | set(denominator))
    counts = (
        clean.where(tag.isin(wanted))
        .groupBy("year")
        .agg(
            F.sum(F.when(tag.isin(list(numerator)), F.col("count"))).alias("num"),
            F.sum(F.when(tag.isin(list(denominator)), F.col("count"))).alias("den"),
        )
    )
    return counts.select("year", F.try_divide("num", "den").alias(name))


def head_to_head(clean: DataFrame, request: TagRequest) -> DataFrame:
    """Each tag's share of its group's yearly count, for groups whose tags all exist.

    One row per distinct tag of a taking group and per year in which any of the
    group's tags has a row; share is NULL where the tag has no row that year.
    Columns: group_name, year, tag, share.
    """
    members = request.rows.select("group_name", "tag").distinct()
    found = found_members(clean, request)
    n_requested = members.groupBy("group_name").agg(F.count(F.lit(1)).alias("n"))
    n_found = found.groupBy("group_name").agg(F.count(F.lit(1)).alias("n"))
    taking = n_requested.join(n_found, ["group_name", "n"]).select("group_name")
    taking_members = broadcast_if_bounded(members.join(taking, "group_name"), request.n_rows)
    rows = clean.select("year", "tag", "count").join(taking_members, "tag")
    years = rows.groupBy("group_name", "year").agg(F.sum("count").alias("group_count"))
    cells = taking_members.join(years, "group_name")
    return cells.join(rows, ["group_name", "year", "tag"], "left").select(
        "group_name", "year", "tag", F.try_divide(F.col("count"), F.col("group_count")).alias("share")
    )
