"""Round trips through the hand-off file formats."""

import os

from tagtide.operators.clean import clean_stat_lines
from tagtide.operators.events import typed_events
from tagtide.operators.stats import stat_line_totals
from tagtide.schemas import CLEAN_STATS
from tagtide.sources import (
    read_clean_stats,
    read_text_lines,
    write_clean_stats,
    write_tag_events,
    write_top_tags,
    write_yearly_stats,
)

EVENTS = [("python", "2020", "1", 5, 2, 100), ("c#", "2021", "7", -3, 0, 0)]


def test_tag_events_round_trip(spark, tmp_dir):
    events = spark.createDataFrame(EVENTS, "tag string, year string, post_id string, score long, answers long, views long")
    path = os.path.join(tmp_dir, "events")
    write_tag_events(events, path)
    back = typed_events(read_text_lines(spark, path))
    assert sorted(tuple(r) for r in back.collect()) == sorted(EVENTS)


def test_yearly_stats_format(spark, tmp_dir):
    stats = spark.createDataFrame(
        [("2020", "go", 128, 1, 1, 0, 0.007813, 0.007813, 0.0), ("2020", "java", 12, 12, -6, 5, 1.0, -0.5, 0.416667)],
        "year string, tag string, count long, total_views long, total_score long, total_answers long, "
        "avg_views double, avg_score double, avg_answers double",
    )
    path = os.path.join(tmp_dir, "stats")
    write_yearly_stats(stats, path)
    lines = sorted(r.value for r in read_text_lines(spark, path).collect())
    assert lines == [
        "2020\tgo\t128\t1\t1\t0\t0.007813\t0.007813\t0.000000",
        "2020\tjava\t12\t12\t-6\t5\t1.000000\t-0.500000\t0.416667",
    ]
    # The statistics file is valid input for the leaderboard and cleaning readers.
    assert stat_line_totals(read_text_lines(spark, path)).count() == 2
    assert {r.tag for r in clean_stat_lines(read_text_lines(spark, path)).collect()} == {"go", "java"}


def test_top_tags_in_rank_order(spark, tmp_dir):
    top = spark.createDataFrame(
        [("2020", r, f"t{r}", 10 - r, 0, 0, 0) for r in (3, 1, 2)] + [("2021", 1, "x", 1, 0, 0, 0)],
        "year string, rank int, tag string, count long, total_views long, total_score long, total_answers long",
    )
    path = os.path.join(tmp_dir, "top")
    write_top_tags(top, path)
    by_file = {}
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as handle:
                for line in handle.read().splitlines():
                    by_file.setdefault(line.split("\t")[0], []).append(int(line.split("\t")[1]))
    assert by_file == {"2020": [1, 2, 3], "2021": [1]}


def test_clean_stats_round_trip(spark, tmp_dir):
    # Made-up rows: a tag holding a tab and a quote, and NULL totals and averages.
    rows = [
        (2020, 'odd\t"tag"', 10, None, 5, 1, None, 0.5, 1e7),
        (2021, "python", 11, 1, 2, 3, 0.1, -0.25, 2.0),
    ]
    clean = spark.createDataFrame(rows, CLEAN_STATS)
    path = os.path.join(tmp_dir, "clean")
    write_clean_stats(clean, path)
    back = read_clean_stats(spark, path)
    assert back.schema == CLEAN_STATS
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-"))) as handle:
        assert handle.readline().rstrip("\n").split("\t")[:3] == ["year", "tag", "count"]


def test_clean_stats_keep_tags_with_breaks_and_padding(spark, tmp_dir):
    tags = [" pad ", "a\nb", "a\rb", 'q"t', "t\tb"]  # made up: characters that a delimited file must protect
    values = {"bigint": 3, "double": 1.5, "int": 3}
    row = {f.name: values.get(f.dataType.simpleString(), "2010") for f in CLEAN_STATS}
    written = spark.createDataFrame([row | {"tag": t} for t in tags], CLEAN_STATS)
    write_clean_stats(written, f"{tmp_dir}/clean")
    assert sorted(r.tag for r in read_clean_stats(spark, f"{tmp_dir}/clean").collect()) == sorted(tags)
