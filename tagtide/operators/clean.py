"""Cleaning yearly statistics for trend analysis.

Two inputs are cleaned by the same rules:

* raw statistics lines (the tab-separated hand-off), where every field is text
  and any field may be missing or junk;
* typed statistics computed by ``yearly_tag_stats``, where only the year text
  and the tag can fail.

Rules: a key field (year, tag, count) that is missing drops the row; integer
columns accept any number with a whole value and become NULL otherwise;
averages accept any finite number; then years outside the range and counts
under the threshold are dropped. Missing means absent, empty, or one of the
missing-value markers (case-sensitive); pass ``na_markers=()`` to switch the
markers off so tags such as ``null`` survive.

Cleaning is narrow: filters and projections only, no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions import finite_double, whole_long
from tagtide.schemas import CLEAN_STAT_COLUMN_NAMES
from tagtide.vocab import MIN_COUNT, NA_MARKERS, YEAR_MAX, YEAR_MIN

RAW_STAT_FIELDS = (
    "year",
    "tag",
    "count",
    "total_views",
    "total_score",
    "total_answers",
    "avg_views",
    "avg_score",
    "avg_answers",
)
_INTEGER_FIELDS = ("count", "total_views", "total_score", "total_answers")
_AVERAGE_FIELDS = ("avg_views", "avg_score", "avg_answers")

CLEAN_REJECT_REASONS = ("missing_key", "bad_number", "year_out_of_range", "low_count")


def _missing(c: Column, na_markers: Iterable[str]) -> Column:
    markers = sorted(set(na_markers) | {""})
    return c.isNull() | c.isin(markers)


def _split_lines(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    fields = F.split(text, "\t")
    return lines.select("value", *[F.get(fields, i).alias(name) for i, name in enumerate(RAW_STAT_FIELDS)])


def split_stat_lines(lines: DataFrame) -> DataFrame:
    """Raw statistics fields of every non-empty line, all as text.

    A final carriage return is dropped; a line is split on single tabs into the
    nine named fields; absent fields are NULL and surplus fields are ignored. The
    original line is kept in ``value``.
    """
    return _split_lines(lines.where(~F.col("value").isin("", "\r")))


def _typed_raw(raw: DataFrame) -> DataFrame:
    return raw.select(
        "value",
        "year",
        "tag",
        "count",
        whole_long("year").alias("year_num"),
        whole_long("count").alias("count_num"),
        *[whole_long(name).alias(f"{name}_num") for name in _INTEGER_FIELDS[1:]],
        *[finite_double(name).alias(f"{name}_num") for name in _AVERAGE_FIELDS],
    )


def _range_ok(year: Column, count: Column, year_min: int, year_max: int, min_count: int) -> Column:
    return year.between(year_min, year_max) & (count >= min_count)


def clean_stat_lines(
    lines: DataFrame,
    year_min: int = YEAR_MIN,
    year_max: int = YEAR_MAX,
    min_count: int = MIN_COUNT,
    na_markers: Iterable[str] = NA_MARKERS,
) -> DataFrame:
    """Clean statistics from raw tab-separated lines. Repeated lines stay repeated."""
    typed = _typed_raw(split_stat_lines(lines))
    keys_present = ~(
        _missing(F.col("year"), na_markers) | _missing(F.col("tag"), na_markers) | _missing(F.col("count"), na_markers)
    )
    year, count = F.col("year_num"), F.col("count_num")
    return typed.where(
        keys_present & year.isNotNull() & count.isNotNull() & _range_ok(year, count, year_min, year_max, min_count)
    ).select(
        year.cast("int").alias("year"),
        "tag",
        count.alias("count"),
        *[F.col(f"{name}_num").alias(name) for name in _INTEGER_FIELDS[1:]],
        *[F.col(f"{name}_num").alias(name) for name in _AVERAGE_FIELDS],
    )


def check_stat_lines(
    lines: DataFrame,
    year_min: int = YEAR_MIN,
    year_max: int = YEAR_MAX,
    min_count: int = MIN_COUNT,
    na_markers: Iterable[str] = NA_MARKERS,
) -> DataFrame:
    """Every line with the first reason cleaning drops it for, NULL if it is kept.

    Reasons, in order: empty (nothing but a carriage return), then ``CLEAN_REJECT_REASONS``.
    Columns: value (the original line), reason.
    """
    typed = _typed_raw(_split_lines(lines))
    year, count = F.col("year_num"), F.col("count_num")
    reason = (
        F.when(F.col("value").isin("", "\r"), F.lit("empty"))
        .when(
            _missing(F.col("year"), na_markers)
            | _missing(F.col("tag"), na_markers)
            | _missing(F.col("count"), na_markers),
            F.lit("missing_key"),
        )
        .when(year.isNull() | count.isNull(), F.lit("bad_number"))
        .when(~year.between(year_min, year_max), F.lit("year_out_of_range"))
        .when(count < min_count, F.lit("low_count"))
    )
    return typed.select("value", reason.alias("reason"))


def clean_stat_line_rejects(lines: DataFrame, **rules) -> DataFrame:
    """Non-empty lines that cleaning removes, with the first rule each breaks.

    ``rules`` are those of ``check_stat_lines``. Columns: value (the original line), reason.
    """
    return check_stat_lines(lines, **rules).where(F.col("reason") != "empty")


def clean_stats(
    stats: DataFrame,
    year_min: int = YEAR_MIN,
    year_max: int = YEAR_MAX,
    min_count: int = MIN_COUNT,
    na_markers: Iterable[str] = NA_MARKERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean typed statistics (year as text) into clean statistics (year as INT).

    Drops rows whose tag is missing, whose year text is not a whole number,
    whose year is out of range or whose count is under ``min_count``. Every
    other column keeps its value; ``keep`` names further ones to carry along.
    """
    year = whole_long("year")
    kept = stats.where(~_missing(F.col("tag"), na_markers) & _range_ok(year, F.col("count"), year_min, year_max, min_count))
    return kept.select(year.cast("int").alias("year"), *CLEAN_STAT_COLUMN_NAMES[1:], *keep)


def clean_profile(clean: DataFrame, n_years: int = 5) -> DataFrame:
    """One row: the number of clean rows and the smallest ``n_years`` distinct years.

    Columns: n_rows, first_years (ascending; empty when nothing survives). The
    distinct-year set is bounded by the cleaning year range.
    """
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.slice(F.array_sort(F.collect_set("year")), 1, n_years).alias("first_years"),
    )
