"""Result files, quarantine tables, failing totals and the number of dump scans."""

import os
import re

import pytest
from pyspark.errors import PySparkException

from compare import normalized
from tagtide.operators.extract import tag_events
from tagtide.operators.groups import TagRequest
from tagtide.operators.posts import latest_questions, question_as_answered, tag_answer_activity, tag_pairs
from tagtide.operators.shares import group_share, head_to_head
from tagtide.operators.stats import overflowing_totals, yearly_tag_stats
from tagtide.plans import dump_jobs, handoff_jobs, refresh_jobs, report_jobs
from tagtide.sources import number_text_lines, read_clean_stats


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _events(spark, views):
    return spark.createDataFrame([("a", "2020", "1", 1, 1, v) for v in views], "tag string, year string, post_id string, score long, answers long, views long")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_beyond_64_bits_fail(spark, ansi):
    largest = 2**63 - 1
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException, match="total_views is outside signed 64 bits"):
            yearly_tag_stats(_events(spark, [largest, 1])).collect()
        # only the whole sum decides, whatever is added first
        fits = _events(spark, [largest, 1, -1])
        assert yearly_tag_stats(fits).first().total_views == largest
        assert overflowing_totals(fits).count() == 0
        assert overflowing_totals(_events(spark, [largest, 1])).first().exact_total == 2**63
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_quarantine_tables(spark, tables, tmp_dir):
    counts = {(r.source, r.outcome): r.n_lines for r in refresh_jobs.quarantine_lines(spark, tables, tmp_dir).collect()}
    for source in ("post_lines", "event_lines", "stat_lines"):
        total = sum(n for (s, _), n in counts.items() if s == source)
        assert total == spark.read.parquet(f"{tables}/{source}.parquet").count()
    read = lambda source, *columns: normalized(spark.read.parquet(f"{tmp_dir}/{source}").select(*columns).collect())
    assert read("post_lines", "line_no", "reason") == normalized(dump_jobs.dump_rejects(spark, tables).collect())
    assert read("stat_lines", "value", "reason") == normalized(handoff_jobs.clean_stats_rejects(spark, tables).collect())
    assert read("event_lines", "value") == normalized(handoff_jobs.event_line_rejects(spark, tables).select("value").collect())


def test_handoff_files(spark, tables, tmp_dir):
    refresh_jobs.refresh_handoffs(spark, tables, tmp_dir)
    for archive, job in (("event_lines", handoff_jobs.clean_event_stats), ("stat_lines", handoff_jobs.clean_yearly_stats)):
        written = read_clean_stats(spark, f"{tmp_dir}/{archive}/clean_stats")
        assert normalized(written.collect()) == normalized(job(spark, tables).collect())
    lines = [r.value.split("\t") for r in spark.read.text(f"{tmp_dir}/event_lines/yearly_stats").collect()]
    assert len(lines) == handoff_jobs.yearly_stats_from_events(spark, tables).count()
    assert all(len(f) == 9 and re.fullmatch(r"-?\d+\.\d{6}", f[8]) for f in lines)
    board = [r.value.split("\t") for r in spark.read.text(f"{tmp_dir}/stat_lines/top_tags").collect()]
    assert len(board) == handoff_jobs.top_tags_from_stats(spark, tables).count()


# Reports with several branches scan the dump for a checkpoint, which alone their own plan reads.
FROM_CHECKPOINT = ["group_split", "group_head_to_head", "tensorflow_vs_pytorch", "python_correlation", "tag_year_wide"]
DIRECT = ["tag_popularity", "ai_share", "group_correlation", "tag_year_over_year"]


@pytest.mark.parametrize("name, scans", [*[(n, 0) for n in FROM_CHECKPOINT], *[(n, 1) for n in DIRECT]])
def test_reports_scan_the_dump_once(spark, tables, name, scans):
    report = getattr(report_jobs, name)(spark, tables)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*\bvalue#", plan)) == scans


def test_shares_on_rows_that_exist(spark):
    clean = spark.createDataFrame(
        [(2020, "tensorflow", 30), (2020, "pytorch", 10), (2020, "llm", 10), (2021, "pytorch", 20)], "year int, tag string, count long"
    )
    pair = head_to_head(clean, TagRequest.from_lists(spark, {"pair": ["tensorflow", "pytorch"]}))
    assert {(r.year, r.tag): r.share for r in pair.collect()} == {
        (2020, "tensorflow"): 0.75, (2020, "pytorch"): 0.25, (2021, "tensorflow"): None, (2021, "pytorch"): 1.0,
    }
    share = group_share(clean, TagRequest.from_lists(spark, {"llm": ["llm", "gpt"]}), 17)
    assert [(r.year, r.group_count, r.total_count, r.share) for r in share.collect()] == [(2020, 10, 50, 0.2)]
    assert report_jobs.tensorflow_vs_pytorch(spark, "", clean).where("year = 2020").first()[1:] == (0.75, 0.25)


def test_wide_trends_have_a_column_for_each_found_tag(spark, tmp_dir):
    groups = [("web", 1, "b"), ("web", 2, "absent"), ("web", 3, "a"), ("data", 1, "c"), ("data", 2, "a")]
    spark.createDataFrame(groups, "group_name string, position int, tag string").write.parquet(f"{tmp_dir}/tag_groups.parquet")
    clean = spark.createDataFrame(
        [(2020, "a", 10), (2020, "b", 30), (2021, "b", 20), (2022, "c", 50), (2022, "other", 50)], "year int, tag string, count long"
    )
    wide = report_jobs.tag_year_wide(spark, tmp_dir, clean)
    # tags in order of request; a tag of another group is NULL, a year without the tag 0
    assert wide.columns == ["group_name", "year", "c", "a", "b"]
    assert [tuple(r) for r in wide.collect()] == [
        ("data", 2020, 0.0, 0.25, None), ("data", 2022, 0.5, 0.0, None), ("web", 2020, None, 0.25, 0.75), ("web", 2021, None, 0.0, 1.0),
    ]


def test_refresh_writes_what_the_jobs_return(spark, tables, tmp_dir):
    written = {r.output: r for r in refresh_jobs.refresh_trends(spark, tables, f"{tmp_dir}/out").collect()}
    jobs = {name: getattr(report_jobs, name) for name in ("all_tag_summary", "group_split", "python_correlation", "react_share")}
    for name, job in jobs.items():
        got = spark.read.parquet(written[name].path).collect()
        assert len(got) == written[name].rows and normalized(got) == normalized(job(spark, tables).collect())
    clean = read_clean_stats(spark, written["clean_stats"].path)
    assert normalized(clean.collect()) == normalized(dump_jobs.clean_dump_stats(spark, tables).collect())
    assert spark.read.text(written["tag_events"].path).count() == dump_jobs.tag_events_from_dump(spark, tables).count()


@pytest.mark.parametrize("block_lines", [2, 1_000_000])
def test_answers_keep_the_question_they_saw(spark, block_lines):
    def question(tags, score=0):
        return f'<row Id="1" PostTypeId="1" CreationDate="2020" Score="{score}" Tags="{tags}" />'

    def answer(own, parent):
        return f'<row {own} PostTypeId="2" {parent} CreationDate="2021" />'

    # made-up lines: question 1 changes twice; answer 2 is exported again after that, two answers have no own Id
    rows = [
        answer('Id="5"', 'ParentId="1"'), question("|a|"), answer('Id="2"', 'ParentId="1"'), question("", 7), answer("", 'ParentId="1"'),
        "<posts>", answer('Id="2"', 'ParentId="1"'), answer('Id=""', ""), answer('Id="6"', 'ParentId="9"'), question("|b|"),
    ]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_no long, value string")
    got = {r.line_no: (r.answer_id, r.question_id, r.question_line_no, r.tags, r.score) for r in question_as_answered(lines, block_lines).collect()}
    assert got == {
        0: ("5", "1", None, None, None), 2: ("2", "1", 1, ["a"], 0), 4: (None, "1", 3, [], 7), 7: (None, None, None, None, None), 8: ("6", "9", None, None, None),
    }


@pytest.mark.parametrize("block_bytes", [7, 64, 1 << 20])
def test_text_lines_keep_their_numbers_however_files_are_split(spark, tmp_dir, block_bytes):
    texts = {"a.txt": "one\r\n\ntwo\rthree\n" * 9, "b.txt": "é\n" * 20 + "no line end"}
    os.mkdir(f"{tmp_dir}/in")
    for name, text in texts.items():
        with open(f"{tmp_dir}/in/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        got = number_text_lines(spark, f"{tmp_dir}/in", f"{tmp_dir}/staged").orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [line for text in texts.values() for line in text.removesuffix("\n").replace("\r\n", "\n").replace("\r", "\n").split("\n")]
    assert [tuple(r) for r in got] == list(enumerate(want, 1))


def test_text_intake_tells_what_became_of_each_line(spark, tmp_dir):
    # made-up lines; the second one is broken by a carriage return and loses its tags
    lines = ['<row Id="1" PostTypeId="1" CreationDate="2020" Tags="|a|b|" />', '<row Id="2" PostTypeId="1" CreationDate="2020"\r Tags="|a|" />', ""]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{tmp_dir}/in")
    got = refresh_jobs.intake_text_dump(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(1, "kept", 2), (2, "no_tags", 0), (3, "not_row", 0), (4, "not_row", 0)]
    rejected = spark.read.parquet(f"{tmp_dir}/out/rejected_lines").orderBy("line_no").collect()
    assert [(r.line_no, r.value, r.reason) for r in rejected][1:] == [(3, ' Tags="|a|" />', "not_row"), (4, "", "not_row")]
    assert spark.read.text(f"{tmp_dir}/out/tag_events").count() == 2


def test_answers_follow_the_current_question(spark):
    # made-up lines: question 1 is exported twice, answer 2 too; answer 3 has no own Id, answer 4 no question
    rows = [
        '<row Id="1" PostTypeId="1" CreationDate="2020-01-01" Tags="|old|" />',
        '<row Id="1" PostTypeId="1" CreationDate="2020-01-01" Tags="|a|b|a|" />',
        '<row Id="2" PostTypeId="2" ParentId="1" CreationDate="2021-01-01" Score="5" />',
        '<row Id="2" PostTypeId="2" ParentId="1" CreationDate="2021-01-01" Score="7" />',
        '<row PostTypeId="2" ParentId="1" CreationDate="2021-01-01" Score="1" />',
        '<row Id="4" PostTypeId="2" ParentId="9" CreationDate="2021-01-01" Score="1" />',
    ]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_no long, value string")
    assert sorted(map(tuple, tag_answer_activity(lines).collect())) == [("2021", "a", 2, 1, 8), ("2021", "b", 2, 1, 8)]
    assert [tuple(r) for r in tag_pairs(latest_questions(lines)).collect()] == [("a", "b", 1, 1, 1, 1.0)]
    assert tag_events(lines).count() == 4
