"""Readers and writers for the dump and the delimited hand-off files."""

from tagtide.sources.files import (
    number_text_lines,
    read_clean_stats,
    read_table,
    read_text_lines,
    write_clean_stats,
    write_tag_events,
    write_top_tags,
    write_yearly_stats,
)

__all__ = [
    "number_text_lines",
    "read_clean_stats",
    "read_table",
    "read_text_lines",
    "write_clean_stats",
    "write_tag_events",
    "write_top_tags",
    "write_yearly_stats",
]
