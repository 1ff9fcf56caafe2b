"""Streaming jobs give the batch answer across micro-batches, stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from compare import normalized
from tagtide.operators.extract import tag_events
from tagtide.operators.posts import latest_questions
from tagtide.operators.stats import top_tags, yearly_tag_stats
from tagtide.streaming import (
    read_answer_delays,
    read_clean_table,
    read_current_stats,
    read_dump_stream,
    read_event_output,
    read_leaderboard,
    read_upserted_stats,
    start_answer_match_stream,
    start_clean_stats_stream,
    start_current_stats_stream,
    start_event_stream,
    start_leaderboard_stream,
    start_post_stream,
    start_yearly_stats_stream,
)


def _row(i, year, tags, views=1):
    return f'  <row Id="{i}" PostTypeId="1" CreationDate="{year}-01-01" Score="1" ViewCount="{views}" Tags="{tags}" />'


# Made-up dump lines; b overtakes a in 2020 in the second half, and a late 2008 line arrives last.
FIRST = [_row(1, 2020, "|a|"), _row(2, 2020, "|a|c|"), _row(3, 2021, "|a|"), "<posts>", _row(4, 2020, "|c|")]
SECOND = [_row(5, 2020, "|b|"), _row(6, 2020, "|b|b|"), _row(7, 2020, "|b|"), _row(8, 2008, "|a|"), "bad"]


def _land(spark, landing, batches, offset):
    for i, batch in enumerate(batches):
        rows = [(offset + i * 100 + j, v) for j, v in enumerate(batch)]
        spark.createDataFrame(rows, "line_no long, value string").coalesce(1).write.parquet(
            os.path.join(landing, f"chunk-{offset + i}")
        )


def _run(spark, root, start):
    landing, checkpoint, out = (os.path.join(root, p) for p in ("landing", "checkpoint", "out"))
    for offset, half in ((0, FIRST), (1000, SECOND)):
        _land(spark, landing, [half[:2], half[2:]], offset)
        query = start(read_dump_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1), out, checkpoint)
        query.awaitTermination()
    return out


def _all_lines(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(FIRST + SECOND)], "line_no long, value string")


def test_event_stream(spark, tmp_dir):
    out = _run(spark, tmp_dir, lambda s, o, c: start_event_stream(s, o, c, available_now=True))
    assert normalized(read_event_output(spark, out).collect()) == normalized(tag_events(_all_lines(spark)).collect())
    text = spark.read.text(os.path.join(out, "text"))
    assert text.count() == tag_events(_all_lines(spark)).count()


def test_stats_stream(spark, tmp_dir):
    out = _run(spark, tmp_dir, lambda s, o, c: start_yearly_stats_stream(s, o, c, available_now=True))
    expected = yearly_tag_stats(tag_events(_all_lines(spark)))
    got = read_upserted_stats(spark, out)
    assert got.columns == expected.columns
    assert normalized(got.collect()) == normalized(expected.collect())


def test_leaderboard_stream(spark, tmp_dir):
    out = _run(spark, tmp_dir, lambda s, o, c: start_leaderboard_stream(s, o, c, k=1, available_now=True))
    expected = top_tags(yearly_tag_stats(tag_events(_all_lines(spark))), 1)
    got = read_leaderboard(spark, out)
    assert normalized(got.collect()) == normalized(expected.collect())
    assert got.where(F.col("year") == "2020").first().tag == "b"


def test_clean_stats_follow_the_statistics_table(spark, tmp_dir):
    # "a" reaches the threshold of ten only with the second half
    halves = [[_row(i, 2020, "|a|nan|") for i in range(6)], [_row(10 + i, 2020, "|a|nan|", views=3) for i in range(6)]]
    landing, stats, clean = (os.path.join(tmp_dir, x) for x in ("landing", "stats", "clean"))
    for i, half in enumerate(halves):
        _land(spark, landing, [half], i * 1000)
        lines = read_dump_stream(spark, f"{landing}/*")
        start_yearly_stats_stream(lines, stats, f"{tmp_dir}/c1", available_now=True).awaitTermination()
        start_clean_stats_stream(spark, stats, clean, f"{tmp_dir}/c2", available_now=True).awaitTermination()
        rows = [tuple(r)[:4] for r in read_clean_table(spark, clean).collect()]
        assert rows == ([] if i == 0 else [(2020, "a", 12, 24)])


def _post(kind, own, second, more=""):
    return f'<row Id="{own}" PostTypeId="{kind}" {more} CreationDate="2020-01-01T00:00:{second:02d}.500" />'


@pytest.mark.parametrize("size", [1, 3, 100])
def test_answer_delays_in_any_order(spark, tmp_dir, size):
    # made-up posts: answers before their question, a question that changes its date, an answer that changes its question
    lines = [
        _post(2, 10, 5, 'ParentId="1"'), _post(2, 11, 9, 'ParentId="2"'), _post(1, 1, 1), _post(2, 12, 7, 'ParentId="1"'),
        _post(2, 13, 7, 'ParentId="404"'), _post(1, 2, 8), _post(1, 1, 3), _post(2, 12, 6, 'ParentId="2"'),
        _post(2, 14, 7, 'ParentId="1"').replace("T", " "), _post(2, "", 4, 'ParentId="1"'), _post(2, 10, 5, 'ParentId="404"'),
    ]
    for i in range(0, len(lines), size):
        _land(spark, f"{tmp_dir}/landing", [lines[i : i + size]], i)
        stream = read_dump_stream(spark, f"{tmp_dir}/landing/*")
        if i % 2 == 0 or i + size >= len(lines):  # stops and restarts, with one or several parts waiting
            start_post_stream(stream, f"{tmp_dir}/out", f"{tmp_dir}/c1", available_now=True).awaitTermination()
            start_answer_match_stream(spark, f"{tmp_dir}/out", f"{tmp_dir}/c2", available_now=True).awaitTermination()
    got = sorted((tuple(r)[1:] for r in read_answer_delays(spark, f"{tmp_dir}/out").collect()), key=str)
    assert got == sorted([("11", "2", 1000), ("12", "2", -2000), (None, "1", 1000)], key=str)


def test_waiting_posts_are_kept_on_disk(spark, tmp_dir):
    _land(spark, f"{tmp_dir}/landing", [[_post(2, 10, 5, 'ParentId="1"'), _post(1, 1, 1)]], 0)  # made-up posts
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    stream = read_dump_stream(spark, f"{tmp_dir}/landing/*")
    start_post_stream(stream, f"{tmp_dir}/out", f"{tmp_dir}/c1", available_now=True).awaitTermination()
    query = start_answer_match_stream(spark, f"{tmp_dir}/out", f"{tmp_dir}/c2", available_now=True)
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.recentProgress[0]["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(provider) == before


@pytest.mark.parametrize("size", [2, 5, 100])
def test_current_stats_take_back_replaced_versions(spark, tmp_dir, size):
    lines = [
        _row(1, 2020, "|a|b|", 5), _row(2, 2020, "|a|", 2**62), _row(1, 2020, "|a|b|", 5), _row(2, 2020, "|a|", 2**62), _row(3, 2020, "|a|", 2**62),
        _row(3, 2020, "|a|", 2**63 - 1), _row(3, 2021, "|c|c|", 1), _row(2, 2020, "", 9), _row("", 2022, "|d|", 1), _row("", 2022, "|d|", 1), "<posts>",
    ]
    for i in range(0, len(lines), size):
        _land(spark, f"{tmp_dir}/landing", [lines[i : i + size]], i)
        stream = read_dump_stream(spark, f"{tmp_dir}/landing/*")
        start_current_stats_stream(stream, f"{tmp_dir}/out", f"{tmp_dir}/c", available_now=True).awaitTermination()
    dump = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    events = latest_questions(dump).select("year", F.explode("tags").alias("tag"), "score", "answers", "views")
    want = yearly_tag_stats(events)
    got = read_current_stats(spark, f"{tmp_dir}/out")
    assert got.columns == want.columns and got.dtypes == want.dtypes
    assert normalized(got.collect()) == normalized(want.collect()) and got.count() == 4


def test_questions_share_entries_of_the_state_store(spark, tmp_dir):
    _land(spark, f"{tmp_dir}/landing", [[_row(i, 2020, "|a|") for i in range(4000, 4050)]], 0)
    stream = read_dump_stream(spark, f"{tmp_dir}/landing/*")
    query = start_current_stats_stream(stream, f"{tmp_dir}/out", f"{tmp_dir}/c", available_now=True)
    query.awaitTermination()
    assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] == 1
    assert read_current_stats(spark, f"{tmp_dir}/out").first()["count"] == 50
