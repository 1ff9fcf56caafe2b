"""Column expressions used by the operators. All are built-in Spark expressions."""

from tagtide.functions.numbers import finite_double, strict_long, whole_long
from tagtide.functions.text import (
    date_millis,
    leading_year,
    parse_tags,
    trim_controls,
    unescape_entities,
    xml_attribute,
)

__all__ = [
    "date_millis",
    "finite_double",
    "leading_year",
    "parse_tags",
    "strict_long",
    "trim_controls",
    "unescape_entities",
    "whole_long",
    "xml_attribute",
]
