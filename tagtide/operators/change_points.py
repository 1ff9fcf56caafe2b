"""Months in which a tag's popularity shifts to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions import parse_tags, xml_attribute
from tagtide.operators.extract import question_lines
from tagtide.session import written
from tagtide.vocab import YEAR_MAX, YEAR_MIN

# Sums that differ by less than this part are equal.
_EQUAL = 1e-9


def best_cuts(series: np.ndarray) -> list[int]:
    """Where to cut a series into runs so that squared deviations from their means, plus a penalty for each cut, are smallest.

    The penalty is the mean squared difference of neighbours times the logarithm of the length. Of equally good
    divisions the one with fewer cuts counts, then that with the earlier first differing cut. The best division of each rest
    of the series is found from its end, so all divisions are covered.
    """
    n = len(series)
    if n < 2:
        return []
    penalty = np.mean(np.diff(series) ** 2) * np.log(n)
    if penalty == 0:
        return []
    series = series - series.mean()  # smaller squares lose fewer digits below
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (series, series**2))
    rest, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        run = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(run, 0) + rest[ends] + np.where(ends < n, penalty, 0)
        number = np.where(ends < n, cuts[ends] + 1, 0)
        good = np.flatnonzero(total <= total.min() * (1 + _EQUAL))
        chosen = good[np.argmin(number[good])]
        rest[start], cuts[start], following[start] = total[chosen], number[chosen], ends[chosen]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


_SHIFTS = "array<struct<month: int, level_before: double, level_after: double>>"


def _shifts(months: pd.Series, shares: pd.Series) -> pd.Series:
    def one(months: np.ndarray, shares: np.ndarray) -> list[dict[str, float]]:
        series = np.zeros(months.max() - months.min() + 1)
        series[months - months.min()] = shares
        bounds = [0, *best_cuts(series), len(series)]
        levels = [float(series[i:j].mean()) for i, j in zip(bounds, bounds[1:])]
        first = int(months.min())
        return [{"month": first + cut, "level_before": a, "level_after": b} for cut, a, b in zip(bounds[1:-1], levels, levels[1:])]

    return pd.Series([one(m, s) for m, s in zip(months, shares)])


def tag_change_points(lines: DataFrame, established: DataFrame) -> DataFrame:
    """The months in which the popularity of the tags of ``established`` shifts.

    A tag's popularity is its part of all their events in a month, from its first to its last month. A series has at most as many
    values as the cleaning range has months, so each is divided in one go, and tags are spread over the cluster.
    Columns: tag, month (yyyy-mm, the first at the new level), level_before, level_after.
    """
    created = xml_attribute("value", "CreationDate")
    questions = question_lines(lines.select("value", F.substring(created, 1, 7).alias("month")))
    valid = F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$") & F.col("year").between(str(YEAR_MIN), str(YEAR_MAX))
    number = (F.substring("month", 1, 4).try_cast("int") * 12 + F.substring("month", 6, 2).try_cast("int") - 1).alias("month")
    events = questions.where(valid).select(number, F.explode(parse_tags("raw_tags")).alias("tag"))
    counts = events.groupBy("month", "tag").count().join(established.select("tag").distinct(), "tag", "left_semi")
    counts = written(counts, "monthly-counts")
    totals = F.broadcast(counts.groupBy("month").agg(F.sum("count").alias("total")))
    series = counts.join(totals, "month").groupBy("tag").agg(F.collect_list(F.struct("month", (F.col("count") / F.col("total")).alias("share"))).alias("s"))
    month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    shifts = F.pandas_udf(_shifts, _SHIFTS)
    return series.select("tag", F.inline(shifts("s.month", "s.share"))).select("tag", month.alias("month"), "level_before", "level_after")
