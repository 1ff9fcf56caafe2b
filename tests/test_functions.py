"""Column expressions: attribute extraction, tag parsing and number parsing."""

import pytest
from pyspark.sql import functions as F

from tagtide.functions import date_millis, finite_double, parse_tags, strict_long, trim_controls, unescape_entities, whole_long, xml_attribute


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("&lt;Python&gt;&lt;C#&gt;", ["python", "c#"]),
        ("|python|vue.js|", ["python", "vue.js"]),
        ("&lt;a&gt;&lt;a&gt;", ["a", "a"]),
        ("&lt;a&gt;|b|", ["a"]),
        ("&gt;a&lt;", []),
        ("&lt;a", ["<a"]),
        ("&lt;&lt;a&gt;", ["<a"]),
        ("&lt; &gt;", []),
        ("||", []),
        ("r&amp;d", ["r&d"]),
        ("&amp;lt;a&amp;gt;", ["&lt;a&gt;"]),
        ("", []),
        (None, []),
        (" Java ", ["java"]),
        ("go|go", ["go", "go"]),
        ("&lt; Visual Studio &gt;", ["visual studio"]),
        ("a | b|\tc ", ["a", "b", "c"]),
    ],
)
def test_parse_tags(spark, raw, expected):
    assert _one(spark, parse_tags, raw) == expected


def test_xml_attribute_substring_rules(spark):
    line = '<row PostTypeId="1" Id="7" CreationDate="2021" Tags="a" Score="" Open="x'
    df = spark.createDataFrame([(line,)], "v string")
    got = df.select(
        xml_attribute("v", "Id").alias("id"),
        xml_attribute("v", "Score").alias("score"),
        xml_attribute("v", "Open").alias("open"),
        xml_attribute("v", "ViewCount").alias("views"),
    ).first()
    # Id matches inside PostTypeId first; an empty value is empty; unclosed and absent are NULL.
    assert (got.id, got.score, got.open, got.views) == ("1", "", None, None)


def test_trim_and_unescape(spark):
    assert _one(spark, trim_controls, "\x00\x01 <row \x1f\t") == "<row"
    assert _one(spark, unescape_entities, "&amp;lt;") == "&lt;"


@pytest.mark.parametrize(
    "text, strict, whole",
    [
        ("5", 5, 5),
        ("+5", 5, 5),
        ("-5", -5, -5),
        ("12.0", 0, 12),
        ("1e3", 0, 1000),
        ("1.5", 0, None),
        ("abc", 0, None),
        ("", 0, None),
        (" 5", 0, 5),
        ("NaN", 0, None),
        ("0x1F", 0, None),
        ("99999999999999999999", 0, None),
        ("9223372036854775807", 9223372036854775807, 9223372036854775807),
        ("9223372036854775808", 0, None),
        (None, 0, None),
    ],
)
def test_number_rules(spark, text, strict, whole):
    assert _one(spark, strict_long, text) == strict
    assert _one(spark, whole_long, text) == whole


@pytest.mark.parametrize("text, value", [("1.5", 1.5), (" 2 ", 2.0), ("1e3", 1000.0), ("NaN", None), ("inf", None), ("1e400", None), ("x", None)])
def test_finite_double(spark, text, value):
    assert _one(spark, finite_double, text) == value


@pytest.mark.parametrize(
    "text, whole",
    [
        ("1e-30", None),
        ("12.0000000000000000001", None),
        ("0e40", 0),
        ("0e99999999999999999999", 0),
        ("1e99999999999999999999", None),
        ("-0.00", 0),
        ("1200e-2", 12),
        ("-.5e1", -5),
        ("0001.50e1", 15),
        ("9223372036854775807.000", 2**63 - 1),
        ("9223372036854775808.0", None),
        ("-9.223372036854775808e18", -(2**63)),
        ("1e19", None),
        (".", None),
        ("1e", None),
        (None, None),
    ],
)
def test_whole_values_of_any_precision(spark, text, whole):
    assert _one(spark, whole_long, text) == whole


@pytest.mark.parametrize(
    "created, millis",
    [
        ("1970-01-02T00:00:00.001", 86_400_001),
        ("1969-12-31T23:59:59.999", -1),
        ("2024-02-29T12:00:00.000", 1_709_208_000_000),
        ("2023-02-29T12:00:00.000", None),
        ("2024-02-29T24:00:00.000", None),
        ("2024-02-29T12:00:00", None),
        ("2024-02-29 12:00:00.000", None),
        ("2024", None),
        (None, None),
    ],
)
def test_date_millis(spark, created, millis):
    assert _one(spark, date_millis, created) == millis
