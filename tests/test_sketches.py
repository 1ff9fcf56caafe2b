"""Sketch estimates stay within their error bounds against exact brute-force counts."""

import os

import pytest
from pyspark.sql import functions as F

from tagtide.operators import sketches
from tagtide.operators.extract import tag_events
from tagtide.sources import read_table


@pytest.fixture(scope="module")
def events(spark, data_root):
    cached = tag_events(read_table(spark, os.path.join(data_root, "sf0.01", "post_lines.parquet"))).cache()
    yield cached
    cached.unpersist()  # other tests look at how reports read the same dump


def test_approx_top_tags_bounds(events):
    exact = {(r.year, r.tag): r.c for r in events.groupBy("year", "tag").agg(F.count(F.lit(1)).alias("c")).collect()}
    per_year = {}
    for (year, tag), c in exact.items():
        per_year.setdefault(year, []).append((c, tag))
    got = {}
    for r in sketches.approx_top_tags(events).collect():
        got.setdefault(r.year, []).append((r.rank, r.tag, r.est_count))
    assert set(got) == set(per_year)
    for year, counts in per_year.items():
        n = sum(c for c, _ in counts)
        rows = sorted(got[year])
        assert [rank for rank, _, _ in rows] == list(range(1, len(rows) + 1))
        assert len({tag for _, tag, _ in rows}) == len(rows) <= 20
        for _, tag, est in rows:
            assert abs(est - exact[(year, tag)]) <= 0.001 * n
        ordered = sorted(counts, reverse=True)
        if len(ordered) <= 20:
            assert {tag for _, tag, _ in rows} == {tag for _, tag in ordered}
        else:
            twentieth = ordered[19][0]
            must = {tag for c, tag in ordered if c > twentieth + 0.002 * n}
            assert must <= {tag for _, tag, _ in rows}


def test_approx_distinct_tags_per_year(events):
    exact = {r.year: r.n for r in events.groupBy("year").agg(F.count_distinct("tag").alias("n")).collect()}
    got = {r.year: r.est_tags for r in sketches.approx_distinct_tags_per_year(events).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert got[year] == n if n <= 100 else abs(got[year] - n) <= 0.05 * n


def test_approx_questions_per_tag(events):
    exact = {r.tag: r.n for r in events.groupBy("tag").agg(F.count_distinct("post_id").alias("n")).collect()}
    got = {r.tag: r.est_questions for r in sketches.approx_questions_per_tag(events).collect()}
    assert set(got) == set(exact)
    for tag, n in exact.items():
        assert got[tag] == n if n <= 100 else abs(got[tag] - n) <= 0.05 * n
