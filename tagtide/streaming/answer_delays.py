"""Time from question to answer while both arrive in one stream, in any order.

Two streaming queries share an output folder. ``start_post_stream`` reads the dump once and appends what
matters about each answer and question to narrow tables. ``start_answer_match_stream`` follows these tables and joins them:
Spark keeps both sides in its state store, so an answer meets its question whichever comes first. A question can still be
answered after years and no line may be dropped, so there is no watermark and the state grows with the posts. It is therefore kept
on disk, with a bounded part of it in memory.

A post can arrive again in a newer version. All versions are matched, and ``read_answer_delays`` keeps the newest
answer and its newest question. Matches that a replayed batch writes again therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions import date_millis, xml_attribute
from tagtide.operators.extract import question_lines
from tagtide.operators.posts import answer_lines, own_id
from tagtide.streaming.dump_stream import start_query

#: Into how many tasks the answers of a question are dealt, so that one much answered question fills no task.
ANSWER_SHARES = 4

_STORE = "spark.sql.streaming.stateStore"
#: Settings that the matching stream starts with; a stream that restarts keeps the kind of store it began with.
_STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",  # one store for each task instead of four
}

_ANSWERS = "line_no long, answer_id string, question_id string, created string"
_QUESTIONS = "question_line_no long, asked_id string, asked string"
_MATCHES = "line_no long, question_id string, question_line_no long, delay_ms long"


def start_post_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Append the answers and questions among arriving lines to ``out_dir``/answers and ``out_dir``/questions."""
    out = out_dir.rstrip("/")

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        questions = question_lines(batch.select(
            F.col("line_no").alias("question_line_no"), "value", own_id(F.col("value")).alias("asked_id"),
            xml_attribute("value", "CreationDate").alias("asked"),
        ))
        answer_lines(batch).write.mode("overwrite").parquet(f"{out}/answers/batch={batch_id}")
        questions.select("question_line_no", "asked_id", "asked").where("asked_id is not null").write.mode("overwrite").parquet(
            f"{out}/questions/batch={batch_id}"
        )
        batch.unpersist()

    return start_query(lines.writeStream.foreachBatch(split), checkpoint_dir, available_now, processing_time)


def start_answer_match_stream(
    spark: SparkSession,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Join the answers and questions of ``start_post_stream`` as they arrive, into ``out_dir``/matches."""
    out = out_dir.rstrip("/")
    share = F.pmod(F.col("line_no"), F.lit(ANSWER_SHARES)).cast("int").alias("share")
    answers = spark.readStream.schema(_ANSWERS).parquet(f"{out}/answers/*").where("question_id is not null").select("*", share)
    questions = spark.readStream.schema(_QUESTIONS).parquet(f"{out}/questions/*").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(ANSWER_SHARES - 1))).alias("question_share")
    )
    matches = answers.join(questions, F.expr("question_id = asked_id and share = question_share")).select(
        "line_no", "question_id", "question_line_no", (date_millis("created") - date_millis("asked")).alias("delay_ms")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/matches/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return start_query(matches.writeStream.foreachBatch(write), checkpoint_dir, available_now, processing_time)
    finally:  # a started stream has its own copy of the settings
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_answer_delays(spark: SparkSession, out_dir: str) -> DataFrame:
    """The delay of every answer that belongs to a question, both with a valid date.

    Columns: line_no, answer_id, question_id, delay_ms (negative if the answer is dated earlier).
    """
    out = out_dir.rstrip("/")
    answers = spark.read.schema(_ANSWERS).parquet(f"{out}/answers")
    alone = F.when(F.col("answer_id").isNull(), F.col("line_no"))
    newest = answers.groupBy("answer_id", alone).agg(F.max("line_no").alias("line_no")).select("line_no", "answer_id")
    matches = spark.read.schema(_MATCHES).parquet(f"{out}/matches")
    current = matches.groupBy("line_no").agg(F.max_by(F.struct("question_id", "delay_ms"), "question_line_no").alias("match"))
    return newest.join(current, "line_no").select("line_no", "answer_id", "match.*").where("delay_ms is not null")
