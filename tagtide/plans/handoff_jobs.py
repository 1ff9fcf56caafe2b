"""Jobs over the delimited hand-off files: tag events and yearly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import clean, events
from tagtide.operators.stats import stat_line_totals, top_tags, yearly_tag_stats
from tagtide.plans.tables import event_lines, stat_lines


def event_lines_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event rows of the space-separated hand-off, malformed lines skipped."""
    return events.typed_events(event_lines(spark, tables_dir))


def event_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-off lines the event reader skips, with their field count."""
    return events.event_line_rejects(event_lines(spark, tables_dir))


def yearly_stats_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (year, tag) counts, totals and six-decimal averages of the event hand-off."""
    return yearly_tag_stats(event_lines_typed(spark, tables_dir))


def leaderboard_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 tags of every year of the event hand-off."""
    return top_tags(yearly_stats_from_events(spark, tables_dir))


def clean_event_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the event hand-off after default cleaning."""
    return clean.clean_stats(yearly_stats_from_events(spark, tables_dir))


def top_tags_from_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 tags per year read straight from the statistics hand-off, before cleaning."""
    return top_tags(stat_line_totals(stat_lines(spark, tables_dir)))


def clean_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics hand-off typed and filtered with the default cleaning rules."""
    return clean.clean_stat_lines(stat_lines(spark, tables_dir))


def clean_yearly_stats_keep_na(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As clean_yearly_stats, with the missing-value markers switched off."""
    return clean.clean_stat_lines(stat_lines(spark, tables_dir), na_markers=())


def clean_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and five earliest years of the cleaned statistics hand-off."""
    return clean.clean_profile(clean_yearly_stats(spark, tables_dir))


def clean_stats_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics hand-off lines removed by cleaning, with the first rule each breaks."""
    return clean.clean_stat_line_rejects(stat_lines(spark, tables_dir))
