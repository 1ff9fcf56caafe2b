"""Current versions of posts, and how tags occur together and draw answers.

A dump can hold a post several times, as repeated exports or later snapshots. A
post is identified by its own Id, the text after the first `` Id="`` with its
leading space (so never part of ``PostTypeId``). The line with the largest
line_no is current; a line without an own Id can't be matched and always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions import date_millis, leading_year, parse_tags, strict_long, trim_controls, xml_attribute
from tagtide.operators.extract import question_lines, row_lines
from tagtide.operators.stats import checked_long, exact_sum
from tagtide.session import checkpoint_root, written


def own_id(value: Column) -> Column:
    return F.nullif(F.regexp_extract(value, ' Id="([^"]*)"', 1), F.lit(""))


def _current(posts: DataFrame, *keys: str) -> DataFrame:
    """The newest line of every own Id. Aggregating before the shuffle keeps a much repeated Id small."""
    unmatched = F.when(F.col("own_id").isNull(), F.col("line_no"))
    newest = posts.groupBy(*keys, "own_id", unmatched).agg(F.max_by(F.struct(*posts.columns), "line_no").alias("post"))
    return newest.select("post.*")


def latest_questions(lines: DataFrame) -> DataFrame:
    """The current version of every qualifying question.

    Columns: line_no, question_id (NULL if absent or empty), year, tags, score, answers, views.
    """
    questions = question_lines(lines.select("line_no", "value", own_id(F.col("value")).alias("own_id")))
    return _current(questions).select(
        "line_no", F.col("own_id").alias("question_id"), "year", parse_tags("raw_tags").alias("tags"),
        "score", "answers", "views",
    )


def tag_answer_activity(lines: DataFrame) -> DataFrame:
    """Answers per tag of their question and year of the answer.

    An answer counts once for each distinct tag of the question its ParentId
    names; answers to questions outside the dump are left out. Questions and answers come
    from one scan: answers are first added up per question and year, so a
    question with very many answers is still a handful of rows when it meets its tags.
    Columns: year, tag, n_answers, n_questions, total_score.
    """
    value = F.col("value")
    posts = (
        row_lines(lines)
        .select(
            "line_no",
            own_id(value).alias("own_id"),
            xml_attribute(value, "PostTypeId").alias("kind"),
            xml_attribute(value, "CreationDate").alias("created"),
            xml_attribute(value, "ParentId").alias("parent"),
            strict_long(trim_controls(xml_attribute(value, "Score"))).alias("score"),
            xml_attribute(value, "Tags").alias("raw_tags"),
        )
        .where(F.col("kind").isin("1", "2") & (F.length("created") >= 4))
    )
    is_answer = F.col("kind") == "2"
    per_question = (
        _current(posts, "kind")
        .select(
            F.when(is_answer, F.col("parent")).otherwise(F.col("own_id")).alias("question"),
            F.when(is_answer, leading_year("created")).alias("year"),
            F.when(~is_answer, F.col("raw_tags")).alias("raw_tags"),
            "score",
        )
        .where(F.col("question").isNotNull())
        .groupBy("question", "year")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("score").alias("score"), F.max("raw_tags").alias("raw_tags"))
    )
    tagged = per_question.withColumn("raw_tags", F.max("raw_tags").over(Window.partitionBy("question")))
    return (
        tagged.where(F.col("year").isNotNull())
        .select("year", "n", "score", F.explode_outer(F.array_distinct(parse_tags("raw_tags"))).alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("year", "tag")
        .agg(F.sum("n").alias("n_answers"), F.count(F.lit(1)).alias("n_questions"), F.sum("score").alias("exact"))
        .select("year", "tag", "n_answers", "n_questions", checked_long("exact", "total_score"))
    )


def answer_lines(lines: DataFrame) -> DataFrame:
    """Every line of an answer. Columns: line_no, answer_id (NULL if absent or empty), question_id (its ParentId), created."""
    value = F.col("value")
    answers = row_lines(lines).select(
        "line_no",
        own_id(value).alias("answer_id"),
        xml_attribute(value, "ParentId").alias("question_id"),
        xml_attribute(value, "PostTypeId").alias("kind"),
        xml_attribute(value, "CreationDate").alias("created"),
    )
    return answers.where((F.col("kind") == "2") & (F.length("created") >= 4)).drop("kind")


def tag_user_cohorts(lines: DataFrame) -> DataFrame:
    """Users by the year they first asked about a tag, and how many of them ask about it in each later year.

    A user of a tag becomes one row with all active years, so nobody is counted twice and no distinct count is needed.
    Columns: tag, cohort_year, year, n_users, cohort_size, share.
    """
    value = F.col("value")
    questions = question_lines(lines.select("line_no", "value", own_id(value).alias("own_id"), xml_attribute(value, "OwnerUserId").alias("user")))
    asked = _current(questions).where("user != ''").where(F.col("year").rlike("^[0-9]{4}$"))
    active = asked.select(F.explode(parse_tags("raw_tags")).alias("tag"), "user", F.col("year").try_cast("int").alias("year"))
    users = active.groupBy("tag", "user").agg(F.collect_set("year").alias("years"))
    years = users.select("tag", F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
    counts = years.groupBy("tag", "cohort_year", "year").agg(F.count(F.lit(1)).alias("n_users"))
    cohort = Window.partitionBy("tag", "cohort_year")
    sized = counts.withColumn("cohort_size", F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("n_users"))).over(cohort))
    return sized.select("*", (F.col("n_users") / F.col("cohort_size")).alias("share"))


def answer_delays(lines: DataFrame) -> DataFrame:
    """The time from each answer's question to the answer, for current versions with valid dates.

    One scan keeps what matters of the current posts in a narrow table, where answers then meet their questions.
    Columns: line_no, year (of the answer), tags (of the question), delay_ms (negative if the answer is dated earlier).
    """
    value = F.col("value")
    posts = row_lines(lines).select(
        "line_no",
        own_id(value).alias("own_id"),
        xml_attribute(value, "PostTypeId").alias("kind"),
        xml_attribute(value, "CreationDate").alias("created"),
        xml_attribute(value, "ParentId").alias("parent"),
        xml_attribute(value, "Tags").alias("raw_tags"),
    )
    posts = written(_current(posts.where(F.col("kind").isin("1", "2") & (F.length("created") >= 4)), "kind"), "current-posts")
    questions = posts.where("kind = '1' and own_id is not null").select(
        F.col("own_id").alias("question"), parse_tags("raw_tags").alias("tags"), date_millis("created").alias("asked")
    )
    answers = posts.where("kind = '2'").select("line_no", "parent", leading_year("created").alias("year"), date_millis("created").alias("answered"))
    delays = answers.join(questions, F.col("parent") == F.col("question"))
    return delays.select("line_no", "year", "tags", (F.col("answered") - F.col("asked")).alias("delay_ms")).where("delay_ms is not null")


# Ranks of the estimated quantiles are at most this part of a group away.
RANK_ERROR = 1e-4


def answer_delay_quantiles(lines: DataFrame) -> DataFrame:
    """Median and 95th percentile of the time to an answer, for every tag and year.

    Spark's quantile sketch keeps a bounded summary of each group, merged before and after the shuffle. The values are
    delays that occur; groups of fewer than 1 / ``RANK_ERROR`` answers are exact.
    Columns: year, tag, n_answers, median_ms, p95_ms.
    """
    each = answer_delays(lines).select("year", F.explode(F.array_distinct("tags")).alias("tag"), "delay_ms")
    quantiles = F.percentile_approx("delay_ms", [0.5, 0.95], int(1 / RANK_ERROR)).alias("q")
    return each.groupBy("year", "tag").agg(F.count(F.lit(1)).alias("n_answers"), quantiles).select(
        "year", "tag", "n_answers", F.col("q")[0].alias("median_ms"), F.col("q")[1].alias("p95_ms")
    )


# A question with more lines than this is followed in blocks of line numbers, each in its own task.
BLOCK_LINES = 5_000_000

_VERSION = ("line_no", "raw_tags", "score", "answers", "views")


def question_as_answered(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every answer with the version of its question that was current when the answer first appeared.

    Of answers with the same own Id the first line counts. Questions and answers are sorted by line within
    their question, and the last version is carried forward to the answers after it. Questions with very many
    lines are cut into blocks; each block starts with the last version of the blocks before it.
    Columns: line_no, answer_id, question_id, question_line_no, tags, score, answers, views; the last five are
    NULL if no version came before.
    """
    checkpoint_root(lines.sparkSession)
    value = F.col("value")
    posts = row_lines(lines).select(
        "line_no",
        own_id(value).alias("own_id"),
        xml_attribute(value, "PostTypeId").alias("kind"),
        xml_attribute(value, "CreationDate").alias("created"),
        xml_attribute(value, "ParentId").alias("parent"),
        xml_attribute(value, "Tags").alias("raw_tags"),
        *[strict_long(trim_controls(xml_attribute(value, a))).alias(n) for n, a in (("score", "Score"), ("answers", "AnswerCount"), ("views", "ViewCount"))],
    )
    is_question = F.col("kind") == "1"
    kept = posts.where((F.length("created") >= 4) & ((F.col("kind") == "2") | (is_question & F.col("own_id").isNotNull())))
    # all versions of a question stay, but only the first line of an answer
    alone = F.when(is_question | F.col("own_id").isNull(), F.col("line_no"))
    version = F.when(is_question, F.struct(*_VERSION))
    first = kept.groupBy("own_id", "kind", alone).agg(
        F.min_by(F.struct("line_no", "parent", version.alias("version")), "line_no").alias("post")
    )
    post = F.when(is_question, F.col("own_id")).otherwise(F.col("post.parent")).alias("question_id")
    events = first.select("post.line_no", F.when(~is_question, F.col("own_id")).alias("answer_id"), "kind", post, "post.version").checkpoint()

    # at most one question for every block_lines lines, so the list is short
    long_ones = events.groupBy("question_id").count().where(F.col("count") > block_lines).select("question_id", F.lit(True).alias("is_long"))
    block = F.when(F.col("is_long"), F.floor(F.col("line_no") / block_lines)).when(F.col("question_id").isNull(), F.col("line_no")).otherwise(0)
    placed = events.join(F.broadcast(long_ones), "question_id", "left").withColumn("block", block)
    ends = placed.where("is_long").groupBy("question_id", "block").agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col("line_no"))).alias("version"))
    earlier = Window.partitionBy("question_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("question_id", "block", F.last("version", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("question_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = placed.withColumn("current", F.last("version", ignorenulls=True).over(so_far)).where("kind = '2'")
    found = current.join(F.broadcast(carried), ["question_id", "block"], "left").withColumn("found", F.coalesce("current", "carried"))
    return found.select(
        "line_no",
        "answer_id",
        "question_id",
        F.col("found.line_no").alias("question_line_no"),
        F.when(F.col("found").isNotNull(), parse_tags("found.raw_tags")).alias("tags"),
        *[f"found.{c}" for c in _VERSION[2:]],
    )


# Every pair of a question's tags in order, each tag also with itself.
_PAIRS = """flatten(transform(array_sort(array_distinct(tags)), (a, i) ->
    transform(slice(array_sort(array_distinct(tags)), i + 1, size(tags)), b -> struct(a as tag_a, b as tag_b))))"""


def tag_pairs(questions: DataFrame) -> DataFrame:
    """Tags used together on questions (column ``tags``) and how strongly they overlap.

    One row per pair that shares a question, with tag_a before tag_b. A tag paired
    with itself counts its questions, so one aggregation gives all three numbers;
    its result is checkpointed because three branches read it.
    Columns: tag_a, tag_b, n_both, n_a, n_b, jaccard.
    """
    checkpoint_root(questions.sparkSession)
    counts = questions.select(F.inline(F.expr(_PAIRS))).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    single = counts.where("tag_a = tag_b")
    return (
        counts.where("tag_a != tag_b")
        .withColumnRenamed("n", "n_both")
        .join(single.select("tag_a", F.col("n").alias("n_a")), "tag_a")
        .join(single.select("tag_b", F.col("n").alias("n_b")), "tag_b")
        .select("tag_a", "tag_b", "n_both", "n_a", "n_b", (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("jaccard"))
    )
