"""Prepare a training corpus from a table of documents.

The stages drop toxic documents, near duplicates and documents that contain benchmark items, mask
personal data, and mix the rest to target shares of sources, languages and topics. Each stage reads
what the one before wrote, so a failed run loses one stage at most.

``documents`` has the columns doc_id, text, lang, source and n_chars. Documents without text or doc_id are
kept by the filters, as nothing speaks against them; an empty table gives an empty result. Further columns keep
their values, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.benchmark_overlap import find_benchmark_items
from tagtide.llm.ngram_join import near_duplicates
from tagtide.llm.personal_data import mask_personal_data
from tagtide.llm.source_mixing import mix_sources
from tagtide.llm.toxicity import labelled_texts, learn_lexicon, score_toxicity
from tagtide.session import scratch_path

MAX_TOXICITY = 0.5
# A letter, digit or other sign beyond ASCII; texts without any have nothing to compare.
_WORD_SIGN = r"[\w\x{80}-\x{10FFFF}]"


def _bare(docs: DataFrame) -> DataFrame:
    """Each document as one column ``document`` beside its text, so that results of any name find their place."""
    return docs.select(F.struct("*").alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below ``MAX_TOXICITY`` by a lexicon learned from the labelled ones."""
    lexicon = learn_lexicon(labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return score_toxicity(_bare(docs), lexicon).where(F.col("score") < MAX_TOXICITY).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near duplicates."""
    others = near_duplicates(docs.where(F.col("text").rlike(_WORD_SIGN))).where("class_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = mask_personal_data(_bare(docs))
    masked = masked.select(*["text" if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sampled mix, with the probability of each document."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_private),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is read from the last stage's files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
