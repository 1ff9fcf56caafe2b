"""Schemas of the tables the jobs exchange. Types are declared, never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POST_LINES = _schema(("line_no", LongType()), ("value", StringType()))

TAG_EVENTS = _schema(
    ("tag", StringType()),
    ("year", StringType()),
    ("post_id", StringType()),
    ("score", LongType()),
    ("answers", LongType()),
    ("views", LongType()),
)

_STAT_COLUMNS = (
    ("count", LongType()),
    ("total_views", LongType()),
    ("total_score", LongType()),
    ("total_answers", LongType()),
    ("avg_views", DoubleType()),
    ("avg_score", DoubleType()),
    ("avg_answers", DoubleType()),
)

YEARLY_STATS = _schema(("year", StringType()), ("tag", StringType()), *_STAT_COLUMNS)

CLEAN_STATS = _schema(("year", IntegerType()), ("tag", StringType()), *_STAT_COLUMNS)

TOP_TAGS = _schema(
    ("year", StringType()),
    ("rank", IntegerType()),
    ("tag", StringType()),
    ("count", LongType()),
    ("total_views", LongType()),
    ("total_score", LongType()),
    ("total_answers", LongType()),
)

TAG_GROUPS = _schema(("group_name", StringType()), ("position", IntegerType()), ("tag", StringType()))

QUESTION_TAGS = _schema(
    ("line_no", LongType()),
    ("post_id", StringType()),
    ("year", StringType()),
    ("tags", ArrayType(StringType())),
    ("n_tags", IntegerType()),
)

TAG_SUMMARY = _schema(
    ("tag", StringType()),
    ("first_year", IntegerType()),
    ("last_year", IntegerType()),
    ("popularity_first", DoubleType()),
    ("popularity_last", DoubleType()),
    ("absolute_change", DoubleType()),
    ("relative_change_pct", DoubleType()),
    ("peak_year", IntegerType()),
    ("peak_popularity", DoubleType()),
)

COVERAGE = _schema(
    ("group_name", StringType()),
    ("position", IntegerType()),
    ("tag", StringType()),
    ("found", BooleanType()),
)

STAT_COLUMN_NAMES = [name for name, _ in _STAT_COLUMNS]
CLEAN_STAT_COLUMN_NAMES = ["year", "tag", *STAT_COLUMN_NAMES]
