"""Popularity, grids, summaries, shares and correlation on a hand-made clean table.

Counts per year (every year totals 100):
  2019: a 20, k 10, z 70
  2020: a 40, b 10, k 10, z 40
  2021: a 40, b 30, c 10, k 10, z 10
  2022: k 10, z 90
"""

import pytest
from pyspark.sql import functions as F

from tagtide.operators import correlation, popularity, shares, trends
from tagtide.operators.groups import TagRequest

COUNTS = {
    2019: {"a": 20, "k": 10, "z": 70},
    2020: {"a": 40, "b": 10, "k": 10, "z": 40},
    2021: {"a": 40, "b": 30, "c": 10, "k": 10, "z": 10},
    2022: {"k": 10, "z": 90},
}


@pytest.fixture()
def clean(spark):
    rows = [(y, t, c) for y, tags in COUNTS.items() for t, c in tags.items()]
    return spark.createDataFrame(rows, "year int, tag string, count long")


def _req(spark, groups):
    return TagRequest.from_lists(spark, groups)


def test_popularity_sums_to_one(clean):
    pop = popularity.tag_popularity(clean, year_span=4)
    sums = {r.year: r.s for r in pop.groupBy("year").agg(F.sum("popularity").alias("s")).collect()}
    assert all(abs(s - 1) < 1e-12 for s in sums.values())


def test_trend_grid(spark, clean):
    grid = trends.trend_grid(popularity.tag_popularity(clean, 4), _req(spark, {"g": ["a", "b", "x"]}))
    got = {(r.year, r.tag): r.popularity for r in grid.collect()}
    assert got == {
        (2019, "a"): 0.2, (2020, "a"): 0.4, (2021, "a"): 0.4,
        (2019, "b"): 0.0, (2020, "b"): 0.1, (2021, "b"): 0.3,
    }


def test_summary(spark, clean):
    rows = trends.group_rows(popularity.tag_popularity(clean, 4), _req(spark, {"g": ["a", "c", "a"]}))
    got = {r.tag: r for r in trends.rank_by_change_within(trends.tag_summary(rows)).collect()}
    a, c = got["a"], got["c"]
    assert (a.first_year, a.last_year, a.peak_year, a.change_rank) == (2019, 2021, 2020, 1)
    assert a.absolute_change == pytest.approx(0.2) and a.relative_change_pct == pytest.approx(100)
    assert (c.first_year, c.last_year, c.absolute_change, c.relative_change_pct, c.change_rank) == (2021, 2021, 0.0, 0.0, 2)


def test_global_rank(spark, clean):
    summary = trends.tag_summary(popularity.tag_popularity(clean, 4), keys=())
    ranked = [r.tag for r in trends.rank_by_change(summary).orderBy("change_rank").collect()]
    expected = [r.tag for r in summary.orderBy(F.desc("absolute_change"), "tag").collect()]
    assert ranked == expected


def test_share_operators(spark, clean):
    req = _req(spark, {"g": ["b", "b"]})
    split = {r.year: r.share for r in shares.group_split(clean, req, 4).collect()}
    assert split == {2019: 0.0, 2020: 0.1, 2021: 0.3, 2022: 0.0}
    share = {r.year: r.share for r in shares.group_share(clean, req, 4).collect()}
    assert share == {2020: 0.1, 2021: 0.3}
    ratio = {r.year: r.r for r in shares.tag_ratio(clean, ["b"], ["a", "b"], "r").collect()}
    assert ratio == {2019: None, 2020: 0.2, 2021: pytest.approx(3 / 7)}


def test_head_to_head(spark, clean):
    h2h = shares.head_to_head(clean, _req(spark, {"ab": ["a", "b"], "ax": ["a", "x"]}))
    got = {(r.group_name, r.year, r.tag): r.share for r in h2h.collect()}
    assert got == {
        ("ab", 2019, "a"): 1.0, ("ab", 2019, "b"): None,
        ("ab", 2020, "a"): 0.8, ("ab", 2020, "b"): 0.2,
        ("ab", 2021, "a"): pytest.approx(4 / 7), ("ab", 2021, "b"): pytest.approx(3 / 7),
    }


def test_correlation(spark, clean):
    pop = popularity.tag_popularity(clean, 4)
    two = correlation.pair_correlation(trends.trend_grid(pop, _req(spark, {"g": ["a", "b"]})), anchor="a")
    assert {r.tag_b: round(r.corr, 6) for r in two.collect()} == {"a": 1.0, "b": 0.755929}
    three = correlation.pair_correlation(trends.trend_grid(pop, _req(spark, {"g": ["a", "b", "k"]})), anchor="a")
    got = {r.tag_b: r.corr for r in three.collect()}
    assert round(got["b"], 6) == 0.738549 and got["k"] is None and got["a"] == 1.0


def test_coverage_in_request_order(spark, clean):
    cov = popularity.tag_coverage(clean, _req(spark, {"g": ["b", "x", "a"]}))
    assert [(r.position, r.tag, r.found) for r in cov.orderBy("position").collect()] == [
        (1, "b", True), (2, "x", False), (3, "a", True)
    ]
