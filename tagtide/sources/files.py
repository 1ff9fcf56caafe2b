"""File formats of the hand-offs between jobs.

Stages pass typed DataFrames; these text formats exist only to exchange files
with other tools:

* tag events: ``tag year post_id score answers views``, space-separated, no header;
* yearly statistics: nine tab-separated columns, no header, averages with six decimals;
* top tags: seven tab-separated columns, no header, each year's rows in rank order;
* clean statistics: tab-separated with a header row, NULL as an empty field and
  fields holding a tab, quote or line break quoted with inner quotes doubled.

Every writer produces a folder of part files, so writes run in parallel; readers
accept a single file or a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.schemas import CLEAN_STATS


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table (file or folder)."""
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of a file or folder, one row per line in column ``value``."""
    return spark.read.text(path)


def number_text_lines(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """Lines of a text file or folder, numbered from 1 in file order. Columns: line_no, value.

    Lines end at a line feed, a carriage return or both together. Files are read in blocks by many tasks; a line's
    number is its position in its block plus the lines of all blocks before. The lines are first written to the
    new folder ``staging``, so that positions and counts come from the same reading, whatever the blocks were. The
    list of blocks is short: one for each ``spark.sql.files.maxPartitionBytes`` of text.
    """
    block = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    spark.read.text(path).select(*block, F.monotonically_increasing_id().alias("position"), "value").write.parquet(staging)
    lines = spark.read.parquet(staging)
    blocks = lines.groupBy("file", "start").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(F.broadcast(offsets), ["file", "start"]).select((F.col("position") + F.col("shift")).alias("line_no"), "value")


def _write_lines(df: DataFrame, line: Column, path: str, mode: str) -> None:
    df.select(line.alias("value")).write.mode(mode).text(path)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def write_tag_events(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write events as ``tag year post_id score answers views`` lines."""
    cols = ["tag", "year", "post_id", "score", "answers", "views"]
    _write_lines(events, F.concat_ws(" ", *[_text(c) for c in cols]), path, mode)


def _six_decimals(c: str) -> Column:
    return F.format_string("%.6f", F.col(c))


def write_yearly_stats(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write statistics as nine tab-separated columns, averages with exactly six decimals."""
    line = F.concat_ws(
        "\t",
        *[_text(c) for c in ("year", "tag", "count", "total_views", "total_score", "total_answers")],
        *[_six_decimals(c) for c in ("avg_views", "avg_score", "avg_answers")],
    )
    _write_lines(stats, line, path, mode)


def write_top_tags(top: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a leaderboard as seven tab-separated columns, each year's rows in rank order.

    A year's rows (at most K) go to one part file, sorted by rank.
    """
    cols = ["year", "rank", "tag", "count", "total_views", "total_score", "total_answers"]
    ordered = top.repartition("year").sortWithinPartitions("year", "rank")
    _write_lines(ordered, F.concat_ws("\t", *[_text(c) for c in cols]), path, mode)


_CLEAN_CSV_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_clean_stats(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write clean statistics as tab-separated text with a header row."""
    clean.write.mode(mode).options(**_CLEAN_CSV_OPTIONS).csv(path)


def read_clean_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read clean statistics back with declared types, inferring nothing."""
    return spark.read.schema(CLEAN_STATS).options(mode="FAILFAST", multiLine=True, **_CLEAN_CSV_OPTIONS).csv(path)
