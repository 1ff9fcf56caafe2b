"""Jobs that write files: result files of the dump and of the hand-offs, quarantine tables, trend reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.clean import CLEAN_REJECT_REASONS, check_stat_lines, clean_stats
from tagtide.operators.events import check_event_lines
from tagtide.operators.extract import REJECT_REASONS, check_dump_lines, line_outcomes, tag_events
from tagtide.operators.stats import top_tags, yearly_tag_stats
from tagtide.plans import handoff_jobs, report_jobs
from tagtide.plans.tables import dump_clean, event_lines, post_lines, stat_lines
from tagtide.session import scratch_path
from tagtide.sources import (
    number_text_lines,
    read_clean_stats,
    read_table,
    read_text_lines,
    write_clean_stats,
    write_tag_events,
    write_top_tags,
    write_yearly_stats,
)


def clean_stats_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dump's clean statistics as headed TSV, then read them back typed.

    The files go to a new folder under the shared checkpoint folder.
    """
    path = scratch_path(spark, "clean-stats")
    write_clean_stats(dump_clean(spark, tables_dir), path)
    return read_clean_stats(spark, path)


REPORTS_AT_ONCE = 6

# Reports written by the full refresh, each a function (spark, tables_dir).
REFRESH_REPORTS = (
    "tag_popularity",
    "all_tag_summary",
    "core_languages_trends",
    "core_languages_summary",
    "frontend_frameworks_trends",
    "frontend_frameworks_summary",
    "mobile_ecosystem_trends",
    "mobile_ecosystem_summary",
    "ml_frameworks_trends",
    "ml_frameworks_summary",
    "react_share",
    "tensorflow_vs_pytorch",
    "ai_tag_coverage",
    "ai_share",
    "llm_share",
    "python_correlation",
    "tag_coverage",
    "group_split",
    "group_share",
    "group_head_to_head",
    "group_trend_grid",
    "group_tag_summary",
    "group_correlation",
)


def refresh_trends(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """One run from the post dump to every hand-off file and trend report.

    Layout of ``out_dir``:
      events/           typed tag events (Parquet), read by every later step
      tag_events/       the space-separated event hand-off
      yearly_stats/     nine-column TSV statistics, plus yearly_stats_typed/ (Parquet)
      top_tags/         the yearly top-20 leaderboard TSV
      clean_stats/      headed TSV clean statistics, plus clean_stats_typed/ (Parquet)
      reports/<name>/   each trend report (Parquet)

    The dump is scanned once: events are written as a typed table and every
    later step reads that table, or the small statistics tables derived from
    it, instead of recomputing the lineage. Returns one row per output with
    its path and row count.
    """
    out = out_dir.rstrip("/")
    tag_events(post_lines(spark, tables_dir)).write.parquet(f"{out}/events")
    events = read_table(spark, f"{out}/events")
    write_tag_events(events, f"{out}/tag_events")

    yearly_tag_stats(events).write.parquet(f"{out}/yearly_stats_typed")
    stats = read_table(spark, f"{out}/yearly_stats_typed")
    write_yearly_stats(stats, f"{out}/yearly_stats")
    write_top_tags(top_tags(stats), f"{out}/top_tags")

    clean_stats(stats).write.parquet(f"{out}/clean_stats_typed")
    clean = read_table(spark, f"{out}/clean_stats_typed")
    write_clean_stats(clean, f"{out}/clean_stats")

    n_events, n_stats = events.count(), stats.count()
    counted = [
        ("events", f"{out}/events", n_events),
        ("tag_events", f"{out}/tag_events", n_events),
        ("yearly_stats", f"{out}/yearly_stats", n_stats),
        ("top_tags", f"{out}/top_tags", read_text_lines(spark, f"{out}/top_tags").count()),
        ("clean_stats", f"{out}/clean_stats", clean.count()),
    ]

    def write_report(name: str) -> tuple[str, str, int]:
        path = f"{out}/reports/{name}"
        getattr(report_jobs, name)(spark, tables_dir, clean=clean).write.parquet(path)
        return name, path, read_table(spark, path).count()

    # the reports are small and independent, so they share the cluster instead of queueing
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        counted += pool.map(inheritable_thread_target(spark)(write_report), REFRESH_REPORTS)
    return spark.createDataFrame(counted, "output string, path string, rows long")


def full_trend_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full refresh into a new folder under the shared checkpoint folder."""
    return refresh_trends(spark, tables_dir, scratch_path(spark, "trend-refresh"))


def refresh_handoffs(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Turn the event and the statistics archive into their result files, with control totals.

    Each output is a text folder ``<archive>/<output>`` and a typed Parquet copy beside it, from which
    the control totals are taken. The archives are never mixed.
    Columns: archive, output, n_rows, total_count, total_views, total_score, total_answers.
    """

    def write(archive: str, output: str, rows: DataFrame, write_text) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{archive}/{output}"
        rows.write.parquet(f"{path}_typed")
        typed = read_table(spark, f"{path}_typed")
        write_text(typed, path)
        written[archive, output] = typed
        return typed

    written: dict[tuple[str, str], DataFrame] = {}
    stats = write("event_lines", "yearly_stats", handoff_jobs.yearly_stats_from_events(spark, tables_dir), write_yearly_stats)
    write("event_lines", "top_tags", top_tags(stats), write_top_tags)
    write("event_lines", "clean_stats", clean_stats(stats), write_clean_stats)
    write("stat_lines", "top_tags", handoff_jobs.top_tags_from_stats(spark, tables_dir), write_top_tags)
    write("stat_lines", "clean_stats", handoff_jobs.clean_yearly_stats(spark, tables_dir), write_clean_stats)

    def control_total(name: str):
        return F.coalesce(F.sum(F.col(name).cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias(name)

    totals = [
        typed.withColumnRenamed("count", "total_count")
        .agg(F.count(F.lit(1)).alias("n_rows"), *map(control_total, ("total_count", "total_views", "total_score", "total_answers")))
        .select(F.lit(archive).alias("archive"), F.lit(output).alias("output"), "*")
        for (archive, output), typed in written.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def handoff_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-off refresh into a new folder under the shared checkpoint folder."""
    return refresh_handoffs(spark, tables_dir, scratch_path(spark, "handoff-refresh"))


def quarantine_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the rejected lines of all three inputs with their reasons, and account for every line.

    Each input is read once: its outcomes are counted while the rejected lines are written to the
    Parquet folder ``<source>``. Empty statistics lines are counted, not written.
    Columns: source, outcome, n_lines; outcomes that don't occur have no row.
    """
    counted = []
    for source, checked, reasons in (
        ("post_lines", check_dump_lines(post_lines(spark, tables_dir)), REJECT_REASONS),
        ("event_lines", check_event_lines(event_lines(spark, tables_dir)), ("malformed",)),
        ("stat_lines", check_stat_lines(stat_lines(spark, tables_dir)), ("empty", *CLEAN_REJECT_REASONS)),
    ):
        outcome = F.coalesce("reason", F.lit("kept"))
        seen = Observation(source)
        checked = checked.observe(seen, *[F.count_if(outcome == name).alias(name) for name in ("kept", *reasons)])
        checked.where(F.col("reason") != "empty").write.parquet(f"{out_dir.rstrip('/')}/{source}")
        counted += [(source, name, n) for name, n in seen.get.items() if n]
    return spark.createDataFrame(counted, "source string, outcome string, n_lines long")


def intake_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine tables in a new folder under the shared checkpoint folder, with counts of all outcomes."""
    return quarantine_lines(spark, tables_dir, scratch_path(spark, "quarantine"))


def intake_text_dump(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Take in a dump delivered as text, and tell what became of each line of the file.

    Writes numbered_lines/ (the lines as read), tag_events/ (the event hand-off), and rejected_lines/, with the number,
    text and reason of every line that yields no event.
    Columns: line_no (from 1, in file order), outcome (``kept`` or the reason), n_events.
    """
    out = out_dir.rstrip("/")
    lines = number_text_lines(spark, path, f"{out}/numbered_lines")
    write_tag_events(tag_events(lines), f"{out}/tag_events")
    check_dump_lines(lines).where(F.col("reason").isNotNull()).write.parquet(f"{out}/rejected_lines")
    return line_outcomes(lines)
