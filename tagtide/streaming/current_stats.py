"""Yearly tag statistics of current question versions, kept up to date as parts of the dump arrive.

The state store holds the current version of every question. Questions whose Ids differ only in the last
characters share an entry, so that each call of Python handles many of them at once. When newer versions arrive, Spark
looks up their entries alone, and the change leaves as signed rows: the old versions' values to take away and the new ones to
add. Each part then costs the questions in it plus one pass over the stored statistics, which have a row per year
and tag. Totals are stored exactly, so a sum may leave 64 bits between parts as long as it comes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagtide.functions import parse_tags
from tagtide.operators.extract import question_lines
from tagtide.operators.posts import own_id
from tagtide.operators.stats import checked_long
from tagtide.streaming.dump_stream import start_query, version_before, with_averages

_VALUES = ["year", "raw_tags", "score", "answers", "views"]
_CHANGE = "sign long, year string, raw_tags string, score long, answers long, views long"
#: Questions whose Ids are equal up to this many last characters share an entry of the state store.
SHARED_CHARS = 3
_STATE = ["own_id", "line_no", *_VALUES]
_STATE_SCHEMA = (
    "own_id array<string>, line_no array<long>, year array<string>, raw_tags array<string>, "
    "score array<long>, answers array<long>, views array<long>"
)
_TOTALS = {"total_views": "views", "total_score": "score", "total_answers": "answers"}


def _newest(rows: pd.DataFrame) -> pd.DataFrame:
    """The newest version of each question; one without own Id is never replaced."""
    rows = rows.sort_values("line_no", kind="stable")
    return rows[rows["own_id"].isna() | ~rows["own_id"].duplicated(keep="last")]


def _newest_lines(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop older versions within each batch of rows, so that a question exported very often stays small."""
    for rows in parts:
        yield _newest(rows)


def _replace_versions(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if key[0] is None:
        for rows in parts:
            yield rows.assign(sign=1)[["sign", *_VALUES]]
        return
    arrived = None
    for rows in parts:
        arrived = _newest(rows[_STATE] if arrived is None else pd.concat([arrived, rows[_STATE]]))
    arrived = arrived.assign(sign=1)
    if state.exists:
        stored = pd.DataFrame(dict(zip(_STATE, state.get, strict=True))).assign(sign=-1)
        current = _newest(pd.concat([arrived, stored]))  # of equal lines the stored one stays
        arrived = current[current["sign"] == 1]
        changes = pd.concat([stored[stored["own_id"].isin(arrived["own_id"])], arrived])
    else:
        current = changes = arrived
    if len(arrived):
        state.update(tuple(current[c].tolist() for c in _STATE))
        yield changes[["sign", *_VALUES]]


def start_current_stats_stream(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Update the statistics in ``table_dir`` from arriving lines; every part writes a new version of the table."""
    table = table_dir.rstrip("/")
    questions = question_lines(lines.select("line_no", "value", own_id(F.col("value")).alias("own_id")))
    shared = F.expr(f"left(own_id, length(own_id) - {SHARED_CHARS})").alias("ids")
    alone = F.expr("if(own_id is null, line_no div 1000, null)").alias("alone")
    questions = questions.select(shared, alone, "own_id", "line_no", *_VALUES)
    changes = (
        questions.mapInPandas(_newest_lines, questions.schema)
        .groupBy("ids", "alone")
        .applyInPandasWithState(_replace_versions, _CHANGE, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("count", *_TOTALS)]
        signed = [(F.col("sign") * F.col(c).cast("decimal(20,0)")).alias(name) for name, c in _TOTALS.items()]
        events = batch.select("year", F.explode(parse_tags("raw_tags")).alias("tag"), F.col("sign").alias("count"), *signed)
        stats = events.groupBy("year", "tag").agg(*sums)
        previous = version_before(batch.sparkSession, table, batch_id)
        if previous is not None:
            stored = batch.sparkSession.read.parquet(f"{table}/version={previous}")
            stats = stored.unionByName(stats).groupBy("year", "tag").agg(*sums)
        stats.where("count > 0").write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    return start_query(changes.writeStream.outputMode("append").foreachBatch(merge), checkpoint_dir, available_now, processing_time)


def read_current_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """The statistics after the last part, with the columns of the yearly statistics.

    A total outside signed 64 bits fails the job.
    """
    stored = spark.read.parquet(f"{table_dir.rstrip('/')}/version={version_before(spark, table_dir, 2**62)}")
    return with_averages(stored.select("year", "tag", F.col("count").cast("long").alias("count"), *[checked_long(c, c) for c in _TOTALS]))
