"""Dump extraction, statistics and leaderboard on hand-made lines."""

from tagtide.operators.extract import dump_rejects, question_tags, tag_events
from tagtide.operators.stats import top_tags, yearly_tag_stats

# A small invented dump: prolog, wrapper lines, an answer, bad dates, and an
# unclosed last row whose Id is read from inside PostTypeId.
DUMP = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" PostTypeId="1" CreationDate="2020-01-05T10:00:00" Score="5" ViewCount="100" '
    'Tags="&lt;Python&gt;&lt;pandas&gt;" AnswerCount="2" />',
    '  <row Id="2" PostTypeId="1" CreationDate="2020-06-01T10:00:00" Score="-2" ViewCount="51" Tags="|python|c#|" />',
    '  <row Id="3" PostTypeId="2" CreationDate="2020-06-02T10:00:00" Score="9" Tags="python" />',
    '  <row Id="4" PostTypeId="1" CreationDate="2021" Score="abc" Tags=" Java " />',
    '  <row Id="5" PostTypeId="1" CreationDate="202" Tags="java" />',
    '  <row Id="6" PostTypeId="1" CreationDate="2021-03-01T10:00:00" />',
    '  <row PostTypeId="1" Id="7" CreationDate="2021-04-01T10:00:00" ViewCount="10" Tags="go|go"',
    "</posts>",
    "",
]


def _lines(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(DUMP)], "line_no long, value string")


def test_tag_events(spark):
    rows = sorted(tuple(r) for r in tag_events(_lines(spark)).collect())
    assert rows == sorted(
        [
            ("python", "2020", "1", 5, 2, 100),
            ("pandas", "2020", "1", 5, 2, 100),
            ("python", "2020", "2", -2, 0, 51),
            ("c#", "2020", "2", -2, 0, 51),
            ("java", "2021", "4", 0, 0, 0),
            ("go", "2021", "1", 0, 0, 10),
            ("go", "2021", "1", 0, 0, 10),
        ]
    )


def test_leaderboard(spark):
    stats = yearly_tag_stats(tag_events(_lines(spark)))
    top = {(r.year, r.rank): (r.tag, r["count"], r.total_views, r.total_score, r.total_answers) for r in top_tags(stats).collect()}
    assert top == {
        ("2020", 1): ("python", 2, 151, 3, 2),
        ("2020", 2): ("pandas", 1, 100, 5, 2),
        ("2020", 3): ("c#", 1, 51, -2, 0),
        ("2021", 1): ("go", 2, 20, 0, 0),
        ("2021", 2): ("java", 1, 0, 0, 0),
    }
    averages = {(r.year, r.tag): (r.avg_views, r.avg_score, r.avg_answers) for r in stats.collect()}
    assert averages[("2020", "python")] == (75.5, 1.5, 1.0)
    assert top_tags(stats, 0).count() == 0


def test_rounding_half_away_from_zero(spark):
    events = spark.createDataFrame(
        [("t", "2020", str(i), 1 if i == 0 else 0, 0, 0) for i in range(128)]
        + [("n", "2020", str(i), -1 if i == 0 else 0, 0, 0) for i in range(128)],
        "tag string, year string, post_id string, score long, answers long, views long",
    )
    got = {r.tag: r.avg_score for r in yearly_tag_stats(events).collect()}
    assert got == {"t": 0.007813, "n": -0.007813}


def test_leaderboard_tie_breaks_by_tag(spark):
    stats = spark.createDataFrame(
        [("2020", "b", 3, 10, 0, 0), ("2020", "a", 3, 10, 0, 0)],
        "year string, tag string, count long, total_views long, total_score long, total_answers long",
    )
    assert [r.tag for r in top_tags(stats, 1).collect()] == ["a"]


def test_rejects_and_question_tags(spark):
    reasons = {r.line_no: r.reason for r in dump_rejects(_lines(spark)).collect()}
    assert reasons == {1: "not_row", 2: "not_row", 5: "not_question", 7: "short_date", 8: "no_tags", 10: "not_row", 11: "not_row"}
    tags = {r.line_no: (r.tags, r.n_tags) for r in question_tags(_lines(spark)).collect()}
    assert tags[8] == ([], 0) and tags[9] == (["go", "go"], 2)


def test_extraction_has_no_shuffle_or_python(spark):
    plan = tag_events(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_leaderboard_limits_before_shuffle(spark):
    plan = top_tags(yearly_tag_stats(tag_events(_lines(spark))))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    lines = _lines(spark)
    one = sorted(tuple(r) for r in yearly_tag_stats(tag_events(lines.coalesce(1))).collect())
    many = sorted(tuple(r) for r in yearly_tag_stats(tag_events(lines.repartition(7))).collect())
    assert one == many
