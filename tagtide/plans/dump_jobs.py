"""Jobs over the raw post dump: extraction, statistics, leaderboard, quarantine, sketches."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import change_points, extract, posts, sketches, tag_graph, tag_sets
from tagtide.operators.stats import OVERFLOW, overflowing_totals, top_tags, yearly_tag_stats
from tagtide.plans.tables import dump_clean, dump_events, dump_stats, post_lines, table
from tagtide.vocab import MIN_COUNT


def tag_events_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag event per question tag occurrence: tag, year, post_id, score, answers, views."""
    return dump_events(spark, tables_dir)


def yearly_stats_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (year, tag) counts, metric totals and six-decimal averages, unfiltered."""
    return dump_stats(spark, tables_dir)


def tag_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 tags of every year of the dump (uncleaned), by count then views."""
    return top_tags(dump_stats(spark, tables_dir))


def dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines that yield no tag event, with the first reason each fails."""
    return extract.dump_rejects(post_lines(spark, tables_dir))


def dump_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven analysed attributes of every row line, as raw text."""
    return extract.dump_attributes(post_lines(spark, tables_dir))


def question_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed tag list of every qualifying question, untagged ones included."""
    return extract.question_tags(post_lines(spark, tables_dir))


def clean_dump_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump statistics after default cleaning: the input of every trend report."""
    return dump_clean(spark, tables_dir)


def approx_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated top 20 tags per year from a bounded-memory frequent-items sketch."""
    return sketches.approx_top_tags(dump_events(spark, tables_dir))


def approx_distinct_tags_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tags used in each year."""
    return sketches.approx_distinct_tags_per_year(dump_events(spark, tables_dir))


def approx_questions_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct questions carrying each tag, over all years."""
    return sketches.approx_questions_per_tag(dump_events(spark, tables_dir))


def latest_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every question, without re-exports and older snapshots."""
    return posts.latest_questions(post_lines(spark, tables_dir))


def tag_answer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers, answered questions and answer scores per tag and year."""
    return posts.tag_answer_activity(post_lines(spark, tables_dir))


def question_as_answered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer with the question's version that was current when the answer first appeared."""
    return posts.question_as_answered(post_lines(spark, tables_dir))


def tag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags used together on questions, with their overlap."""
    return posts.tag_pairs(latest_questions(spark, tables_dir))


def tag_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each tag is among the tags used together."""
    return tag_graph.tag_importance(latest_questions(spark, tables_dir))


def tag_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of tags that are used together."""
    return tag_graph.tag_communities(latest_questions(spark, tables_dir))


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more tags often used together, with how well the others predict each tag."""
    return tag_sets.frequent_tag_sets(latest_questions(spark, tables_dir))


def misspelt_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare tags one edit away from a tag of the clean statistics."""
    return tag_sets.misspelt_tags(dump_events(spark, tables_dir), dump_clean(spark, tables_dir), MIN_COUNT)


def tag_user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users who first asked about a tag in one year ask about it again later."""
    return posts.tag_user_cohorts(post_lines(spark, tables_dir))


def tag_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which the popularity of a tag of the clean statistics shifts to a new level."""
    return change_points.tag_change_points(post_lines(spark, tables_dir), dump_clean(spark, tables_dir))


def answer_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of the time to an answer, per tag and year."""
    return posts.answer_delay_quantiles(post_lines(spark, tables_dir))


def dump_stats_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the yearly statistics of the damaged dump and name the totals that make them fail.

    The result is empty exactly when the statistics succeed; any other error is raised.
    """
    events = extract.tag_events(table(spark, tables_dir, "overflow_lines"))
    try:
        yearly_tag_stats(events).write.format("noop").mode("overwrite").save()
    except PySparkException as error:
        if OVERFLOW not in str(error):
            raise
    return overflowing_totals(events)
