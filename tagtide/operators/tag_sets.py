"""Sets of tags often used together, and rare tags that look like misspelt ones."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.session import written

MIN_QUESTIONS = 10
#: Questions for each task that builds prefix trees.
TASK_QUESTIONS = 50_000


def frequent_tag_sets(questions: DataFrame, min_questions: int = MIN_QUESTIONS) -> DataFrame:
    """Every set of three or more tags that ``min_questions`` rows of ``questions`` carry, with a rule for each of its tags.

    Spark's FP-growth mines prefix trees in shards, whose number grows with the questions, so that the trees of a task don't.
    A part of a frequent set is frequent too, so its count is among the results.
    Columns: antecedent (the other tags, sorted), consequent, n_set, n_antecedent, n_consequent, confidence, lift.
    """
    baskets = written(questions.select(F.array_distinct("tags").alias("tags")), "tag-baskets")
    n = baskets.count()
    tasks = n // TASK_QUESTIONS + 1
    # half a question less keeps rounding from raising the limit; with too few questions nothing reaches it
    miner = FPGrowth(itemsCol="tags", minSupport=min(1.0, (min_questions - 0.5) / max(n, 1)), numPartitions=tasks)
    found = miner.fit(baskets.repartition(tasks)).freqItemsets.where(F.col("freq") >= min_questions)
    sets = written(found.select(F.array_sort("items").alias("tags"), F.col("freq").alias("n")), "tag-sets")
    rules = sets.where(F.size("tags") >= 3).select("tags", F.col("n").alias("n_set"), F.explode("tags").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("tags", F.col("consequent"))).drop("tags")
    single = sets.where(F.size("tags") == 1).select(F.col("tags")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("n_set") / F.col("n_antecedent")
    return (
        rules.join(sets.select(F.col("tags").alias("antecedent"), F.col("n").alias("n_antecedent")), "antecedent")
        .join(single, "consequent")
        .select("antecedent", "consequent", "n_set", "n_antecedent", "n_consequent", confidence.alias("confidence"), (confidence * n / F.col("n_consequent")).alias("lift"))
    )


def _shortened(tag: str) -> Column:
    """The tag itself and every text that one character less gives."""
    return F.expr(f"array_distinct(concat(array({tag}), transform(sequence(1, length({tag})), i -> concat(left({tag}, i - 1), substring({tag}, i + 1)))))")


def _swapped(a: str, b: str) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    one = f"concat(left({a}, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2))"
    return F.expr(f"length({a}) = length({b}) and length({a}) > 1 and exists(sequence(1, greatest(length({a}) - 1, 1)), i -> {one} = {b})")


def misspelt_tags(events: DataFrame, established: DataFrame, min_count: int) -> DataFrame:
    """Tags with fewer than ``min_count`` ``events`` that are one edit away from a tag of ``established``.

    An edit inserts, deletes or replaces a character, or swaps two neighbours. Two such tags have a text in common among themselves
    and their shortened forms, so these forms are joined and only tags that meet are compared.
    Columns: tag, suggestion, n_tag, n_suggestion.
    """
    counts = written(events.groupBy("tag").agg(F.count(F.lit(1)).alias("n")), "tag-counts")
    rare = counts.where(F.col("n") < min_count).select("tag", F.col("n").alias("n_tag"), F.explode(_shortened("tag")).alias("form"))
    known = counts.join(established.select("tag").distinct(), "tag", "left_semi").select(F.col("tag").alias("suggestion"), F.col("n").alias("n_suggestion"))
    met = rare.join(known.withColumn("form", F.explode(_shortened("suggestion"))), "form").drop("form").distinct()
    one_edit = (F.levenshtein("tag", "suggestion") == 1) | _swapped("tag", "suggestion")
    return met.where(one_edit).select("tag", "suggestion", "n_tag", "n_suggestion")
