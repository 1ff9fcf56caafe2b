"""Mix documents so that sources, languages and topics get target shares of the tokens.

Documents fall into cells of source, language and topic. Iterative proportional fitting scales the
token weights of the cells to one marginal after the other until all hold; no cell is asked for more
tokens than it has. Documents are then sampled with the probability of their cell. Whether a document is
taken depends on a hash of its id, so a repeated run and a restarted task take the same ones.

All of it is DataFrame work on the table of cells, which holds one row for each combination found. A null
source or language is a value of its own; a null or empty text has no tokens and keeps the probability of its cell.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.session import broadcast_if_bounded, checkpoint_root

#: Phrases that mark a topic, tried in this order; other texts are prose. Masked addresses mark the same topic as plain ones.
TOPICS = {
    "legal": ("License", "license", "Copyright", "copyright", "rights reserved"),
    "table": (" | ",),
    "contact": ("@", "[EMAIL]"),
}

#: Target shares: those of the values listed, or an exponent that flattens the shares found.
TARGETS: dict[str, float | Mapping[str, float]] = {
    "source": 0.7,
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "topic": 0.9,
}
#: Share of all tokens that the mix holds.
KEEP = 0.5
ROUNDS = 12
TOLERANCE = 0.01


def text_topic(text: str = "text") -> Column:
    topic = F.lit("prose")
    for name, phrases in reversed(TOPICS.items()):
        topic = F.when(reduce(or_, (F.contains(F.col(text), F.lit(p)) for p in phrases)), name).otherwise(topic)
    return topic


def text_tokens(text: str = "text") -> Column:
    """Pieces between single spaces, as a cheap measure of a text's size."""
    spaces = F.length(text) - F.length(F.replace(F.col(text), F.lit(" "), F.lit("")))
    return F.when(F.length(text) > 0, spaces + 1).otherwise(0)


def _wanted(cells: DataFrame, column: str, target: float | Mapping[str, float], total: float) -> DataFrame:
    """Tokens wanted for each value of one column."""
    found = cells.groupBy(column).agg(F.sum("tokens").alias("found"))
    if isinstance(target, Mapping):
        listed = F.create_map(*(F.lit(x) for pair in target.items() for x in pair))[F.coalesce(column, F.lit(""))]
        found = found.withColumn("share", F.coalesce(listed, F.col("found") / F.lit(max(total, 1))))
    else:
        found = found.withColumn("share", F.pow("found", F.lit(target)))
    whole = found.agg(F.sum("share")).first()[0] or 1
    return found.select(F.col(column).alias("value"), (F.col("share") / whole * total * KEEP).alias(f"wanted_{column}"))


def fit_cells(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]], rounds: int = ROUNDS) -> DataFrame:
    """Add ``probability`` to a table of cells with ``tokens``, one column for each target."""
    checkpoint_root(cells.sparkSession)
    cells = cells.checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    keys = [*targets]
    for column in keys:
        wanted = _wanted(cells, column, targets[column], total)
        cells = cells.join(wanted, cells[column].eqNullSafe(wanted["value"]), "left").drop("value")
    fitted = cells.withColumn("weight", F.col("tokens") * F.lit(KEEP)).checkpoint()
    for _ in range(rounds):
        before = fitted
        for column in keys:
            now = F.sum("weight").over(Window.partitionBy(column))
            scaled = F.col("weight") * F.col(f"wanted_{column}") / F.greatest(now, F.lit(1e-9))
            fitted = fitted.withColumn("weight", F.least(F.col("tokens").cast("double"), scaled))
        fitted = fitted.withColumnRenamed("weight", "new").join(
            before.select(*(F.col(k).alias(f"_{k}") for k in keys), "weight"),
            F.expr(" and ".join(f"{k} <=> _{k}" for k in keys)),
        ).drop(*(f"_{k}" for k in keys)).checkpoint()
        moved = fitted.agg(F.sum(F.abs(F.col("new") - F.col("weight")))).first()[0] or 0
        fitted = fitted.drop("weight").withColumnRenamed("new", "weight")
        if moved <= TOLERANCE * KEEP * total:
            break
    probability = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(F.lit(KEEP))
    return fitted.select(*keys, probability.alias("probability"))


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 7) -> DataFrame:
    """The sampled documents with their ``topic``, ``tokens`` and ``probability``.

    ``docs`` has the columns ``source`` and ``lang``; all its columns are kept, except those named like a result.
    """
    sized = docs.drop("topic", "tokens", "probability").withColumns(
        {"topic": text_topic(text), "tokens": text_tokens(text).cast("long")}
    )
    keys = [*TARGETS]
    cells = fit_cells(sized.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), TARGETS)
    renamed = broadcast_if_bounded(cells.toDF(*(f"_{k}" for k in keys), "probability"), cells.count())
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (
        sized.join(renamed, F.expr(" and ".join(f"{k} <=> _{k}" for k in keys)))
        .where(draw < F.col("probability")).drop(*(f"_{k}" for k in keys))
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of the mix, with the cell and the probability they were drawn with."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "lang", "topic", "tokens", "probability")
