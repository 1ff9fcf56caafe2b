"""Typed reading of the space-separated tag-event hand-off.

Each line is ``tag year post_id score answers views``. The line is trimmed and
split on runs of whitespace; lines with fewer than six fields are malformed and
skipped, fields after the sixth are ignored. A tag that contained a space was
split by the writer, so its parts shift into later fields and are read as they
fall: the format cannot tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions import strict_long, trim_controls

# Field separator: runs of space, tab, line feed, vertical tab, form feed, carriage return.
_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _fields(value):
    trimmed = trim_controls(value)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _WHITESPACE_RUN))


def typed_events(lines: DataFrame) -> DataFrame:
    """Event rows of every well-formed hand-off line; repeated lines each give a row."""
    fields = F.col("fields")
    return (
        lines.select(_fields(F.col("value")).alias("fields"))
        .where(F.size(fields) >= 6)
        .select(
            fields[0].alias("tag"),
            fields[1].alias("year"),
            fields[2].alias("post_id"),
            strict_long(fields[3]).alias("score"),
            strict_long(fields[4]).alias("answers"),
            strict_long(fields[5]).alias("views"),
        )
    )


def check_event_lines(lines: DataFrame) -> DataFrame:
    """Adds ``reason`` to every line: ``malformed`` if the typed reader skips it, else NULL."""
    return lines.withColumn("reason", F.when(F.size(_fields(F.col("value"))) < 6, "malformed"))


def event_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines the typed reader skips, untrimmed, with their field count (0 if empty)."""
    return (
        lines.select("value", F.size(_fields(F.col("value"))).alias("n_fields"))
        .where(F.col("n_fields") < 6)
    )
