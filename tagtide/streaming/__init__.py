"""Incremental versions of the dump jobs on Structured Streaming.

Dump lines arrive as Parquet files of (line_no, value) in a landing folder.
Each job keeps its progress (source offsets, aggregation state, batch commits)
in a checkpoint folder, so a restart after a stop neither loses nor repeats
lines; every micro-batch writes to a folder named after its batch id with
overwrite, so a batch replayed after a failure rewrites the same output.
"""

from tagtide.streaming.answer_delays import read_answer_delays, start_answer_match_stream, start_post_stream
from tagtide.streaming.current_stats import read_current_stats, start_current_stats_stream
from tagtide.streaming.dump_stream import (
    read_clean_table,
    read_dump_stream,
    read_event_output,
    read_leaderboard,
    read_upserted_stats,
    start_clean_stats_stream,
    start_event_stream,
    start_leaderboard_stream,
    start_yearly_stats_stream,
)

__all__ = [
    "read_answer_delays",
    "read_clean_table",
    "read_current_stats",
    "read_dump_stream",
    "read_event_output",
    "read_leaderboard",
    "read_upserted_stats",
    "start_answer_match_stream",
    "start_clean_stats_stream",
    "start_current_stats_stream",
    "start_event_stream",
    "start_leaderboard_stream",
    "start_post_stream",
    "start_yearly_stats_stream",
]
