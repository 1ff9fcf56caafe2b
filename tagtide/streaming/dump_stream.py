"""Streaming extraction, statistics and leaderboard over arriving dump lines.

* ``start_event_stream`` appends each batch's tag events to the hand-off folder
  (space-separated text) and to a typed Parquet copy.
* ``start_yearly_stats_stream`` keeps the (year, tag) totals in Spark's state
  store (update mode) and upserts the changed rows: each batch writes the new
  values of the keys it changed, and readers take the latest value per key.
  The year is a plain key, with no watermark, so late lines are never dropped.
* ``start_clean_stats_stream`` follows that table and keeps its clean rows current.
* ``start_leaderboard_stream`` keeps the same totals and ranks the top K of
  each year anew. A year's new top K is drawn from its previous top K and
  the tags whose totals changed in the batch: a changed tag's count only grows,
  so a tag that did not change cannot overtake anything and needs no rereading.
  Each batch therefore reads one small leaderboard version, never the full
  statistics.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.clean import clean_stats
from tagtide.operators.extract import tag_events
from tagtide.operators.stats import rounded_average, tag_totals, top_tags
from tagtide.schemas import CLEAN_STATS, POST_LINES, YEARLY_STATS
from tagtide.sources import write_tag_events
from tagtide.vocab import TOP_K

_TOTALS = ("count", "total_views", "total_score", "total_answers")


def read_dump_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of dump lines from Parquet files (line_no, value) under ``source``.

    ``source`` may be a folder or a glob. ``max_files_per_trigger`` caps the
    files per micro-batch; without it each batch takes everything new.
    """
    reader = spark.readStream.schema(POST_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_query(frame, checkpoint_dir: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a stream writer that runs once over what is there, at an interval, or continuously."""
    writer = frame.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_event_stream(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append tag events of arriving lines to ``out_dir``/text and ``out_dir``/typed."""
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{out}/typed/batch={batch_id}")
        write_tag_events(batch, f"{out}/text/batch={batch_id}", mode="overwrite")
        batch.unpersist()

    writer = tag_events(lines).writeStream.foreachBatch(write_batch)
    return start_query(writer, checkpoint_dir, available_now, processing_time)


def read_event_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """All typed events written so far by ``start_event_stream``."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/typed").drop("batch")


def with_averages(totals: DataFrame) -> DataFrame:
    """Totals per (year, tag) with their averages."""
    count = F.col("count")
    return totals.select(
        "year",
        "tag",
        *_TOTALS,
        rounded_average(F.col("total_views"), count).alias("avg_views"),
        rounded_average(F.col("total_score"), count).alias("avg_score"),
        rounded_average(F.col("total_answers"), count).alias("avg_answers"),
    )


def start_yearly_stats_stream(
    lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert the changed (year, tag) statistics of each batch into ``table_dir``."""
    table = table_dir.rstrip("/")

    def upsert(changed: DataFrame, batch_id: int) -> None:
        with_averages(changed).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = tag_totals(tag_events(lines)).writeStream.outputMode("update").foreachBatch(upsert)
    return start_query(writer, checkpoint_dir, available_now, processing_time)


def read_upserted_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current statistics: the latest upserted row of every (year, tag)."""
    log = spark.read.parquet(table_dir)
    values = [c for c in log.columns if c not in ("year", "tag", "batch")]
    latest = log.groupBy("year", "tag").agg(F.max_by(F.struct(*values), F.col("batch")).alias("row"))
    return latest.select("year", "tag", *[F.col(f"row.{c}").alias(c) for c in values])


def start_clean_stats_stream(
    spark: SparkSession,
    stats_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Follow the table of ``start_yearly_stats_stream`` and upsert its clean rows into ``table_dir``.

    Its rows hold totals over all lines so far, so the count threshold applies to those: a pair
    appears once its count is high enough. Rows keep the number of the batch they come from, which
    makes the newest values win whatever order the files are read in.
    """
    source = F.regexp_extract("_metadata.file_path", r"/batch=(\d+)/[^/]*$", 1).cast("long")
    changes = spark.readStream.schema(YEARLY_STATS).parquet(f"{stats_dir.rstrip('/')}/*").withColumn("version", source)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")

    return start_query(
        clean_stats(changes, keep=["version"]).writeStream.foreachBatch(upsert), checkpoint_dir, available_now, processing_time
    )


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current clean statistics: the newest row of every (year, tag)."""
    values = CLEAN_STATS.fieldNames()[2:]
    log = spark.read.parquet(table_dir)
    latest = log.groupBy("year", "tag").agg(F.max_by(F.struct(*values), F.col("version")).alias("row"))
    return latest.select("year", "tag", "row.*")


def version_before(spark: SparkSession, board_dir: str, batch_id: int) -> int | None:
    """The last version of a table that was written before ``batch_id``; None if there is none."""
    try:
        versions = spark.read.parquet(board_dir).select("version")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.where(F.col("version") < batch_id).agg(F.max("version")).first()[0]


def start_leaderboard_stream(
    lines: DataFrame,
    board_dir: str,
    checkpoint_dir: str,
    k: int = TOP_K,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the top ``k`` tags of every year current in versioned ``board_dir`` folders."""
    board = board_dir.rstrip("/")
    stat_columns = ["year", "tag", *_TOTALS]

    def refresh(changed: DataFrame, batch_id: int) -> None:
        # the changed totals are read once: every further read would update the state store again
        previous_version = version_before(changed.sparkSession, board, batch_id)
        if previous_version is not None:
            previous = changed.sparkSession.read.parquet(f"{board}/version={previous_version}")
            # at most k replaced rows of a year stand among the first 2 * k; a tag's newest row has its highest count
            first = top_tags(changed.select(*stat_columns).unionByName(previous.select(*stat_columns)), 2 * k)
            newest = first.groupBy("year", "tag").agg(F.max_by(F.struct(*_TOTALS), "count").alias("row"))
            changed = newest.select("year", "tag", "row.*")
        top_tags(changed, k).write.mode("overwrite").parquet(f"{board}/version={batch_id}")

    writer = tag_totals(tag_events(lines)).writeStream.outputMode("update").foreachBatch(refresh)
    return start_query(writer, checkpoint_dir, available_now, processing_time)


def read_leaderboard(spark: SparkSession, board_dir: str) -> DataFrame:
    """The latest leaderboard version written by ``start_leaderboard_stream``."""
    latest = version_before(spark, board_dir, 2**62)
    columns = ["year", "rank", "tag", *_TOTALS]
    if latest is None:
        return spark.createDataFrame([], "year string, rank int, tag string, count long, total_views long, "
                                     "total_score long, total_answers long")
    return spark.read.parquet(f"{board_dir.rstrip('/')}/version={latest}").select(*columns)
