"""From post-dump lines to questions, tags and tag events.

A dump line is one ``<row .../>`` element. Only question lines (``PostTypeId``
exactly ``1``) with an ``Id`` and a ``CreationDate`` of at least four characters
qualify. Everything here is a narrow projection, filter or generator over the
scanned lines: no shuffle, so extraction runs in the same stage as the scan and
the partial aggregation that usually follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions import leading_year, parse_tags, strict_long, trim_controls, xml_attribute

# Attributes the analysis reads, with the column name each one gets.
DUMP_ATTRIBUTES = (
    ("id", "Id"),
    ("post_type_id", "PostTypeId"),
    ("creation_date", "CreationDate"),
    ("score", "Score"),
    ("answer_count", "AnswerCount"),
    ("view_count", "ViewCount"),
    ("tags", "Tags"),
)

REJECT_REASONS = ("not_row", "not_question", "no_id", "short_date", "no_tags")


def _is_row_line(value):
    # Same as trim_controls(value).startswith("<row"), without copying the line:
    # only the text before the first "<row" is trimmed and must come out empty.
    found = F.locate("<row", value)
    return (found > 0) & (trim_controls(F.substr(value, F.lit(1), found - F.lit(1))) == "")


def _qualifies(value):
    created = xml_attribute(value, "CreationDate")
    return (
        (xml_attribute(value, "PostTypeId") == "1")
        & xml_attribute(value, "Id").isNotNull()
        & (F.length(created) >= 4)
    )


def row_lines(lines: DataFrame) -> DataFrame:
    """Lines whose trimmed text starts with ``<row``; drops blanks, prolog and wrappers."""
    return lines.where(_is_row_line(F.col("value")))


def dump_attributes(lines: DataFrame) -> DataFrame:
    """The seven analysed attributes of every row line, as raw, undecoded text.

    Columns: line_no, id, post_type_id, creation_date, score, answer_count,
    view_count, tags. A missing or unclosed attribute is NULL.
    """
    value = F.col("value")
    return row_lines(lines).select(
        "line_no", *[xml_attribute(value, attr).alias(name) for name, attr in DUMP_ATTRIBUTES]
    )


def question_lines(lines: DataFrame) -> DataFrame:
    """Qualifying question lines, with post_id, year and the raw Tags attribute.

    Keeps any other input column (such as ``line_no``) in front.
    """
    value = F.col("value")
    kept = [c for c in lines.columns if c != "value"]
    return lines.where(_is_row_line(value) & _qualifies(value)).select(
        *kept,
        xml_attribute(value, "Id").alias("post_id"),
        leading_year(xml_attribute(value, "CreationDate")).alias("year"),
        strict_long(trim_controls(xml_attribute(value, "Score"))).alias("score"),
        strict_long(trim_controls(xml_attribute(value, "AnswerCount"))).alias("answers"),
        strict_long(trim_controls(xml_attribute(value, "ViewCount"))).alias("views"),
        xml_attribute(value, "Tags").alias("raw_tags"),
    )


def question_tags(lines: DataFrame) -> DataFrame:
    """Parsed tag list of every qualifying question, untagged questions included.

    Columns: line_no, post_id, year, tags (array, order and repeats kept), n_tags.
    """
    return question_lines(lines).select(
        "line_no",
        "post_id",
        "year",
        parse_tags("raw_tags").alias("tags"),
    ).withColumn("n_tags", F.size("tags"))


def tag_events(lines: DataFrame) -> DataFrame:
    """One event per tag occurrence of each qualifying question.

    Columns: tag, year, post_id, score, answers, views. Repeated lines and a tag
    repeated on one post each give another event. Metrics that are absent, empty
    or not an integer count as 0.
    """
    questions = question_lines(lines.select("value"))
    # explode_outer plus a null filter keeps a single copy of the tag expression in
    # the plan; a plain explode makes Catalyst repeat it in an inferred filter.
    exploded = questions.select(
        F.explode_outer(parse_tags("raw_tags")).alias("tag"),
        "year",
        "post_id",
        "score",
        "answers",
        "views",
    )
    return exploded.where(F.col("tag").isNotNull())


def check_dump_lines(lines: DataFrame) -> DataFrame:
    """Adds ``reason`` to every line: the first of ``REJECT_REASONS`` it fails for, NULL if it yields events."""
    value = F.col("value")
    post_type = xml_attribute(value, "PostTypeId")
    created = xml_attribute(value, "CreationDate")
    reason = (
        F.when(~_is_row_line(value), F.lit("not_row"))
        .when(post_type.isNull() | (post_type != "1"), F.lit("not_question"))
        .when(xml_attribute(value, "Id").isNull(), F.lit("no_id"))
        .when(created.isNull() | (F.length(created) < 4), F.lit("short_date"))
        .when(F.size(parse_tags(xml_attribute(value, "Tags"))) == 0, F.lit("no_tags"))
    )
    return lines.withColumn("reason", reason)


def line_outcomes(lines: DataFrame) -> DataFrame:
    """What becomes of every line. Columns: line_no, outcome (``kept`` or the reason it is rejected for), n_events."""
    n_events = F.when(F.col("reason").isNull(), F.size(parse_tags(xml_attribute("value", "Tags")))).otherwise(0)
    return check_dump_lines(lines).select("line_no", F.coalesce("reason", F.lit("kept")).alias("outcome"), n_events.cast("long").alias("n_events"))


def dump_rejects(lines: DataFrame) -> DataFrame:
    """Every line that yields no tag event, with the first rule it breaks. Columns: line_no, reason."""
    return check_dump_lines(lines).select("line_no", "reason").where(F.col("reason").isNotNull())
