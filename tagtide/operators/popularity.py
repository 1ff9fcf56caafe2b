"""Year totals, popularity shares and tag presence over clean statistics.

Popularity divides a tag's count by its year's total over all clean rows, so
occurrences removed by cleaning are not in the denominator. Year totals have
one row per year, bounded by the cleaning year range, so they are broadcast
to the clean rows instead of shuffling those rows by year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.groups import TagRequest
from tagtide.session import broadcast_if_bounded


def year_totals(clean: DataFrame) -> DataFrame:
    """Sum of count per year. Columns: year, total_year_count."""
    return clean.groupBy("year").agg(F.sum("count").alias("total_year_count"))


def tag_popularity(clean: DataFrame, year_span: int | None = None) -> DataFrame:
    """Each clean row's share of its year's occurrences.

    Columns: year, tag, count, total_year_count, popularity. ``year_span`` bounds
    the number of distinct years (the width of the cleaning range); with it the
    totals are broadcast.
    """
    totals = broadcast_if_bounded(year_totals(clean), year_span)
    return clean.select("year", "tag", "count").join(totals, "year").withColumn(
        "popularity", F.col("count") / F.col("total_year_count")
    )


def distinct_tags(clean: DataFrame) -> DataFrame:
    """The tag vocabulary of the clean statistics. Column: tag."""
    return clean.select("tag").distinct()


def present_tags(clean: DataFrame, request: TagRequest) -> DataFrame:
    """Requested tags that occur in ``clean`` in any year. Column: tag.

    The clean rows are joined to the broadcast request, so only matching rows
    (bounded by the request) reach the distinct step.
    """
    return clean.select("tag").join(request.tags(), "tag").distinct()


def found_members(clean: DataFrame, request: TagRequest) -> DataFrame:
    """Distinct (group_name, tag) pairs of the request whose tag occurs in ``clean``."""
    present = broadcast_if_bounded(present_tags(clean, request), request.n_rows)
    return request.rows.select("group_name", "tag").distinct().join(present, "tag").select("group_name", "tag")


def tag_coverage(clean: DataFrame, request: TagRequest) -> DataFrame:
    """Every request row with whether its tag occurs in ``clean``.

    Columns: group_name, position, tag, found. A tag requested twice gets a row
    per request.
    """
    present = broadcast_if_bounded(
        present_tags(clean, request).withColumn("found", F.lit(True)), request.n_rows
    )
    return request.rows.join(present, "tag", "left").select(
        "group_name", "position", "tag", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def union_found_tags(clean: DataFrame, request: TagRequest, group_names: Iterable[str]) -> DataFrame:
    """Distinct union of the named groups' tags, limited to tags present in ``clean``."""
    return present_tags(clean, request.only(group_names))


def flag_tags(clean: DataFrame, tags: DataFrame, flag: str, max_tags: int | None) -> DataFrame:
    """Clean rows (year, tag, count) with a boolean ``flag`` set when the tag is in ``tags``.

    ``max_tags`` bounds the rows of ``tags`` so it can be broadcast.
    """
    marked = broadcast_if_bounded(tags.select("tag").distinct().withColumn(flag, F.lit(True)), max_tags)
    return clean.select("year", "tag", "count").join(marked, "tag", "left").select(
        "year", "tag", "count", F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )
