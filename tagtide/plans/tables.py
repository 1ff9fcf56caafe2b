"""Loading the input tables of a tables folder and the shared derived stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.clean import clean_stats
from tagtide.operators.extract import tag_events
from tagtide.operators.groups import TagRequest
from tagtide.operators.popularity import tag_popularity
from tagtide.operators.stats import yearly_tag_stats
from tagtide.session import checkpoint_root
from tagtide.sources import read_table
from tagtide.vocab import YEAR_MAX, YEAR_MIN

# Distinct years that clean statistics can hold with the default range.
YEAR_SPAN = YEAR_MAX - YEAR_MIN + 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder (``<tables_dir>/<name>.parquet``)."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "post_lines")


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "event_lines")


def stat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "stat_lines")


def tag_request(spark: SparkSession, tables_dir: str) -> TagRequest:
    """The ``tag_groups`` table as a counted request."""
    return TagRequest.from_table(table(spark, tables_dir, "tag_groups"))


def dump_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_events(post_lines(spark, tables_dir))


def dump_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_tag_stats(dump_events(spark, tables_dir))


def dump_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean statistics of the dump with the default rules; every trend report reads these."""
    return clean_stats(dump_stats(spark, tables_dir))


def dump_clean_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dump_clean``, computed now and checkpointed, for reports that read it in several branches.

    It has a row per year and common tag, so this costs little next to a second scan of the dump.
    """
    checkpoint_root(spark)
    return dump_clean(spark, tables_dir).checkpoint()


def dump_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_popularity(dump_clean(spark, tables_dir), YEAR_SPAN)
