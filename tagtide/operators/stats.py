"""Yearly tag statistics and per-year leaderboards.

``yearly_tag_stats`` is the one wide aggregation of the system. Spark aggregates
partially before the shuffle, so a hot tag costs one row per map task, not one
row per event. ``top_tags`` ranks within each year; because it filters on a row
number, Spark inserts a per-partition group limit on both sides of the year
shuffle, so at most K rows per year and partition cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions import strict_long
from tagtide.vocab import TOP_K

# Part of the error message of a total that doesn't fit.
OVERFLOW = "is outside signed 64 bits"

_TOTALS = (("total_views", "views"), ("total_score", "score"), ("total_answers", "answers"))


def rounded_average(total: Column, count: Column) -> Column:
    """total / count, rounded half away from zero to six decimals, as a double.

    The quotient is taken in decimal arithmetic, so the rounding sees the exact
    value rather than a binary approximation of it.
    """
    exact = total.cast("decimal(38,0)") / count.cast("decimal(38,0)")
    return F.round(exact, 6).cast("double")


def exact_sum(metric: str) -> Column:
    """Sum of a 64-bit column as a decimal, which neither wraps nor depends on the order of rows."""
    return F.sum(F.col(metric).cast("decimal(20,0)"))


def _outside_long(total: Column) -> Column:
    return ~total.between(F.lit(-(2**63)), F.lit(2**63 - 1))


def checked_long(total: str, name: str) -> Column:
    """An exact sum as a 64-bit column ``name``; a sum that doesn't fit fails the job, in any ANSI mode."""
    exact = F.col(total)
    error = F.raise_error(F.concat(F.lit(f"{name} {OVERFLOW}: "), exact.cast("string")))
    return F.when(_outside_long(exact), error).otherwise(exact.try_cast("long")).alias(name)


def tag_totals(events: DataFrame) -> DataFrame:
    """Event count and metric totals per (year, tag); works on streams too."""
    sums = events.groupBy("year", "tag").agg(
        F.count(F.lit(1)).alias("count"), *[exact_sum(metric).alias(name) for name, metric in _TOTALS]
    )
    return sums.select("year", "tag", "count", *[checked_long(name, name) for name, _ in _TOTALS])


def overflowing_totals(events: DataFrame) -> DataFrame:
    """The totals that keep ``yearly_tag_stats`` from succeeding. Columns: year, tag, metric, exact_total."""
    sums = events.groupBy("year", "tag").agg(*[exact_sum(metric).alias(name) for name, metric in _TOTALS])
    named = F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("decimal(38,0)").alias("exact_total")) for name, _ in _TOTALS
    ])
    return sums.select("year", "tag", F.inline(named)).where(_outside_long(F.col("exact_total")))


def yearly_tag_stats(events: DataFrame) -> DataFrame:
    """Per (year, tag): event count, metric totals and six-decimal averages.

    Nothing is filtered. A total outside signed 64 bits fails the job.
    """
    totals = tag_totals(events)
    count = F.col("count")
    return totals.select(
        "year",
        "tag",
        "count",
        *[name for name, _ in _TOTALS],
        rounded_average(F.col("total_views"), count).alias("avg_views"),
        rounded_average(F.col("total_score"), count).alias("avg_score"),
        rounded_average(F.col("total_answers"), count).alias("avg_answers"),
    )


def leaderboard_order() -> list[Column]:
    """Ranking order of a leaderboard: count, then views, descending; then tag."""
    return [F.col("count").desc(), F.col("total_views").desc(), F.col("tag").asc()]


def top_tags(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` tags of each year, ranked 1 to n with no gaps or shared ranks.

    Columns: year, rank, tag, count, total_views, total_score, total_answers.
    ``k`` of 0 or less gives no rows.
    """
    window = Window.partitionBy("year").orderBy(*leaderboard_order())
    return (
        stats.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= F.lit(k))
        .select("year", "rank", "tag", "count", "total_views", "total_score", "total_answers")
    )


def stat_line_totals(lines: DataFrame) -> DataFrame:
    """Leaderboard input read straight from statistics hand-off lines, before cleaning.

    A final carriage return and then trailing tabs are removed, the line is split on single tabs and lines with
    fewer than nine fields, or an empty sixth field, are skipped. year and tag
    stay raw text; the four totals are an optional sign and ASCII digits, else 0,
    without trimming. Repeated lines stay separate rows.
    Columns: year, tag, count, total_views, total_score, total_answers.
    """
    fields = F.split(F.regexp_replace(F.col("value"), r"\t*\r?\z", ""), "\t")
    kept = lines.select(fields.alias("f")).where((F.size("f") >= 9) & (F.col("f")[5] != ""))
    f = F.col("f")
    return kept.select(
        f[0].alias("year"),
        f[1].alias("tag"),
        strict_long(f[2]).alias("count"),
        strict_long(f[3]).alias("total_views"),
        strict_long(f[4]).alias("total_score"),
        strict_long(f[5]).alias("total_answers"),
    )
