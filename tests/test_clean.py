"""Cleaning of statistics lines and typed statistics."""

from tagtide.operators.clean import clean_profile, clean_stat_line_rejects, clean_stat_lines, clean_stats
from tagtide.operators.events import event_line_rejects, typed_events
from tagtide.operators.stats import stat_line_totals, top_tags


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


STAT_LINES = [
    "2020\tpython\t12\t100\t5\t3\t8.333333\t0.416667\t0.250000",
    "2020\tnull\t12\t1\t1\t1\t1\t1\t1",
    "2020\tnan\t12\t1\t1\t1\t1\t1\t1",
    "2020\tn/a\t12\t1\t1\t1\t1\t1\t1",
    "2020\tnone\t12\t1\t1\t1\t1\t1\t1",
    "2007\tgo\t50\t1\t1\t1\t1\t1\t1",
    "2008\tgo\t50\t1\t1\t1\t1\t1\t1",
    "2024\tgo\t50\t1\t1\t1\t1\t1\t1",
    "2025\tgo\t50\t1\t1\t1\t1\t1\t1",
    "studio\tgo\t50\t1\t1\t1\t1\t1\t1",
    "2016.0\tgo\t10\tabc\t1e3\t12.0\tNaN\t1.5\t\r",
    "2016\tperl\t9\t1\t1\t1\t1\t1\t1",
    "2016\tshort\t10",
    "",
    "2016\t\t10\t1\t1\t1\t1\t1\t1",
]


def test_clean_stat_lines(spark):
    rows = {(r.year, r.tag): r for r in clean_stat_lines(_lines(spark, STAT_LINES)).collect()}
    assert set(rows) == {(2020, "python"), (2020, "none"), (2008, "go"), (2024, "go"), (2016, "go"), (2016, "short")}
    odd = rows[(2016, "go")]
    assert (odd.total_views, odd.total_score, odd.total_answers) == (None, 1000, 12)
    assert (odd.avg_views, odd.avg_score, odd.avg_answers) == (None, 1.5, None)
    short = rows[(2016, "short")]
    assert short.total_views is None and short.avg_answers is None


def test_markers_switched_off(spark):
    tags = {r.tag for r in clean_stat_lines(_lines(spark, STAT_LINES), na_markers=()).collect()}
    assert {"null", "nan", "n/a", "none"} <= tags


def test_rejects_and_profile(spark):
    lines = _lines(spark, STAT_LINES)
    reasons = {r.value: r.reason for r in clean_stat_line_rejects(lines).collect()}
    assert reasons["2020\tnull\t12\t1\t1\t1\t1\t1\t1"] == "missing_key"
    assert reasons["studio\tgo\t50\t1\t1\t1\t1\t1\t1"] == "bad_number"
    assert reasons["2025\tgo\t50\t1\t1\t1\t1\t1\t1"] == "year_out_of_range"
    assert reasons["2016\tperl\t9\t1\t1\t1\t1\t1\t1"] == "low_count"
    assert "" not in reasons and len(reasons) == len(STAT_LINES) - 1 - 6
    profile = clean_profile(clean_stat_lines(lines)).first()
    assert (profile.n_rows, profile.first_years) == (6, [2008, 2016, 2020, 2024])


def test_clean_typed_stats(spark):
    stats = spark.createDataFrame(
        [("2020", "a", 10), ("2020", "null", 10), ("20X4", "a", 10), ("2016", "b", 9), ("2016", "", 10)],
        "year string, tag string, count long",
    ).selectExpr("*", "0L total_views", "0L total_score", "0L total_answers", "0d avg_views", "0d avg_score", "0d avg_answers")
    assert [(r.year, r.tag) for r in clean_stats(stats).collect()] == [(2020, "a")]


def test_event_lines(spark):
    lines = _lines(
        spark,
        [
            "visual studio 2020 7 3 1 50",
            "java 2020 7  1 50",
            "  css 2011 1000000280 -5 0 1253 \r",
            "sql\t2012\t1\t-1\t2\t804 extra",
            "",
            "a 2020 1 x 2",
        ],
    )
    typed = [tuple(r) for r in typed_events(lines).collect()]
    assert typed == [
        ("visual", "studio", "2020", 7, 3, 1),
        ("css", "2011", "1000000280", -5, 0, 1253),
        ("sql", "2012", "1", -1, 2, 804),
    ]
    rejects = sorted((r.value, r.n_fields) for r in event_line_rejects(lines).collect())
    assert rejects == [("", 0), ("a 2020 1 x 2", 5), ("java 2020 7  1 50", 5)]


def test_stat_line_leaderboard(spark):
    lines = _lines(
        spark,
        [
            "2020\tb\t5\t10\t1\t1\t1\t1\t1",
            "2020\ta\t5\t10\t1\t1\t1\t1\t1\t\t",
            "2020\tc\t9\t1\t1\t1\t1\t1\t",
            "2020\td\t9\t1\t1\t\t1\t1\t1",
            "2020\te\tx\t1\t1\t1\t1\t1\t1",
        ],
    )
    ranked = [(r.rank, r.tag, r["count"]) for r in top_tags(stat_line_totals(lines)).orderBy("rank").collect()]
    assert ranked == [(1, "a", 5), (2, "b", 5), (3, "e", 0)]
