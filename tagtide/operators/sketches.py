"""Approximate counts with bounded memory, from Spark's built-in sketches.

Each estimate is a single aggregation whose buffers have a fixed maximum size,
so partial aggregation before the shuffle sends one small sketch per group and
map task, however hot the group.

* ``approx_top_tags``: a frequent-items sketch per year (``approx_top_k``). With
  ``max_items_tracked`` of 10,000 the sketch's count error stays well under
  0.1% of the year's events, and a year with few distinct tags is counted
  exactly.
* ``approx_distinct_tags_per_year`` and ``approx_questions_per_tag``: theta
  sketches. A theta sketch stays in exact mode until it holds more than its
  nominal number of entries (2**14 by default), so small groups are exact,
  and its relative standard error beyond that is under 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.vocab import TOP_K

DEFAULT_ITEMS_TRACKED = 10_000
DEFAULT_LG_NOMINAL_ENTRIES = 14


def approx_top_tags(events: DataFrame, k: int = TOP_K, max_items_tracked: int = DEFAULT_ITEMS_TRACKED) -> DataFrame:
    """Estimated top ``k`` tags per year. Columns: year, rank, tag, est_count.

    Ranks run 1..n by est_count descending, then tag ascending.
    """
    sketch = F.call_function("approx_top_k", F.col("tag"), F.lit(k), F.lit(max_items_tracked))
    top = events.groupBy("year").agg(sketch.alias("top")).select("year", F.explode("top").alias("item"))
    items = top.select("year", F.col("item.item").alias("tag"), F.col("item.count").cast("long").alias("est_count"))
    window = Window.partitionBy("year").orderBy(F.col("est_count").desc(), F.col("tag").asc())
    return items.select("year", F.row_number().over(window).alias("rank"), "tag", "est_count")


def _theta_estimate(column: str, lg_nominal_entries: int):
    sketch = F.theta_sketch_agg(F.col(column), lg_nominal_entries)
    return F.theta_sketch_estimate(sketch).cast("long")


def approx_distinct_tags_per_year(events: DataFrame, lg_nominal_entries: int = DEFAULT_LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated number of distinct tags per year. Columns: year, est_tags."""
    return events.groupBy("year").agg(_theta_estimate("tag", lg_nominal_entries).alias("est_tags"))


def approx_questions_per_tag(events: DataFrame, lg_nominal_entries: int = DEFAULT_LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated number of distinct questions (post_id text) per tag, over all years.

    Columns: tag, est_questions. Repeated lines and a tag repeated on one post
    count once.
    """
    return events.groupBy("tag").agg(_theta_estimate("post_id", lg_nominal_entries).alias("est_questions"))
