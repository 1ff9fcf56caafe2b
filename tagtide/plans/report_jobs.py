"""Trend reports over the clean statistics of the dump.

Every job reads the clean statistics of the dump in ``tables_dir``, unless a
precomputed ``clean`` DataFrame is passed (as the full refresh does with the
statistics it has already written).

Group reports read their tag lists from the ``tag_groups`` table; the preset
reports (core languages, frontend and mobile frameworks, ML frameworks, the
TensorFlow and PyTorch pair, React's share) use the default lists of
``tagtide.vocab``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators import correlation, popularity, shares, trends
from tagtide.operators.groups import TagRequest
from tagtide.plans.tables import YEAR_SPAN, dump_clean, dump_clean_once, dump_popularity, tag_request
from tagtide.vocab import (
    AI_GROUP_NAMES,
    CORE_LANGUAGES,
    FRONTEND_FRAMEWORKS,
    MOBILE_ECOSYSTEM,
    ML_FRAMEWORKS,
    TF_VS_PT,
)

_SUMMARY_COLUMNS = [
    "tag",
    "first_year",
    "last_year",
    "popularity_first",
    "popularity_last",
    "absolute_change",
    "relative_change_pct",
    "peak_year",
    "peak_popularity",
    "change_rank",
]


def _clean(spark: SparkSession, tables_dir: str, clean: DataFrame | None) -> DataFrame:
    """The given clean statistics, or those of the dump in ``tables_dir``."""
    return dump_clean(spark, tables_dir) if clean is None else clean


def _clean_once(spark: SparkSession, tables_dir: str, clean: DataFrame | None) -> DataFrame:
    """As ``_clean``, for reports whose branches would each scan the dump."""
    return dump_clean_once(spark, tables_dir) if clean is None else clean


def _popularity(spark: SparkSession, tables_dir: str, clean: DataFrame | None) -> DataFrame:
    return dump_popularity(spark, tables_dir) if clean is None else popularity.tag_popularity(clean, YEAR_SPAN)


def latest_years(df: DataFrame, n: int = 5) -> DataFrame:
    """The rows of the ``n`` largest years (one row per year), as a top-n report."""
    return df.orderBy(F.col("year").desc()).limit(n)


# ---- popularity basics -------------------------------------------------------


def tag_popularity(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each clean row's share of its year's surviving tag occurrences."""
    return _popularity(spark, tables_dir, clean)


def year_totals(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Total clean tag occurrences per year."""
    return popularity.year_totals(_clean(spark, tables_dir, clean))


def distinct_tags(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The tag vocabulary that survives cleaning."""
    return popularity.distinct_tags(_clean(spark, tables_dir, clean))


def tag_year_over_year(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each clean tag's change in popularity since the year it was last seen in."""
    return trends.year_over_year(_popularity(spark, tables_dir, clean))


def popularity_preview(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """First five popularity rows in year and tag order."""
    return _popularity(spark, tables_dir, clean).orderBy("year", "tag").limit(5)


def all_tag_summary(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """First, last and peak popularity and change of every clean tag, biggest riser first."""
    summary = trends.tag_summary(_popularity(spark, tables_dir, clean), keys=())
    return trends.rank_by_change(summary).select(*_SUMMARY_COLUMNS)


# ---- one preset tag list -----------------------------------------------------


def _preset(spark: SparkSession, name: str, tags: Sequence[str]) -> TagRequest:
    return TagRequest.from_lists(spark, {name: tags})


def _preset_trends(spark: SparkSession, tables_dir: str, clean: DataFrame | None, name: str, tags: Sequence[str]) -> DataFrame:
    grid = trends.trend_grid(_popularity(spark, tables_dir, clean), _preset(spark, name, tags))
    return grid.select("year", "tag", "popularity")


def _preset_summary(spark: SparkSession, tables_dir: str, clean: DataFrame | None, name: str, tags: Sequence[str]) -> DataFrame:
    rows = trends.group_rows(_popularity(spark, tables_dir, clean), _preset(spark, name, tags))
    return trends.rank_by_change_within(trends.tag_summary(rows)).select(*_SUMMARY_COLUMNS)


def core_languages_trends(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly popularity grid of python, java, javascript, php and c#, gaps as zero."""
    return _preset_trends(spark, tables_dir, clean, "core_languages", CORE_LANGUAGES)


def core_languages_summary(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Change summary of python, java, javascript, php and c#, biggest riser first."""
    return _preset_summary(spark, tables_dir, clean, "core_languages", CORE_LANGUAGES)


def frontend_frameworks_trends(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly popularity grid of reactjs, angularjs and vue.js, gaps as zero."""
    return _preset_trends(spark, tables_dir, clean, "frontend_frameworks", FRONTEND_FRAMEWORKS)


def frontend_frameworks_summary(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Change summary of reactjs, angularjs and vue.js, biggest riser first."""
    return _preset_summary(spark, tables_dir, clean, "frontend_frameworks", FRONTEND_FRAMEWORKS)


def mobile_ecosystem_trends(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly popularity grid of android, ios, kotlin, swift and flutter, gaps as zero."""
    return _preset_trends(spark, tables_dir, clean, "mobile_ecosystem", MOBILE_ECOSYSTEM)


def mobile_ecosystem_summary(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Change summary of android, ios, kotlin, swift and flutter, biggest riser first."""
    return _preset_summary(spark, tables_dir, clean, "mobile_ecosystem", MOBILE_ECOSYSTEM)


def ml_frameworks_trends(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly popularity grid of tensorflow, keras, pytorch and scikit-learn, gaps as zero."""
    return _preset_trends(spark, tables_dir, clean, "ml_frameworks", ML_FRAMEWORKS)


def ml_frameworks_summary(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Change summary of tensorflow, keras, pytorch and scikit-learn, biggest riser first."""
    return _preset_summary(spark, tables_dir, clean, "ml_frameworks", ML_FRAMEWORKS)


def react_share(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly share of reactjs among reactjs, angularjs and vue.js."""
    return shares.tag_ratio(_clean(spark, tables_dir, clean), ["reactjs"], FRONTEND_FRAMEWORKS, "react_share")


def react_share_latest(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The five most recent years of react_share."""
    return latest_years(react_share(spark, tables_dir, clean))


def tensorflow_vs_pytorch(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly shares of tensorflow and pytorch within the pair, only if both exist."""
    h2h = shares.head_to_head(_clean_once(spark, tables_dir, clean), _preset(spark, "tf_vs_pt", TF_VS_PT))
    tf, pt = TF_VS_PT
    return h2h.groupBy("year").agg(
        F.max(F.when(F.col("tag") == tf, F.col("share"))).alias("tf_share"),
        F.max(F.when(F.col("tag") == pt, F.col("share"))).alias("pt_share"),
    )


def pytorch_share_latest(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The five most recent years of pytorch's share within the pair."""
    return latest_years(tensorflow_vs_pytorch(spark, tables_dir, clean)).select("year", "pt_share")


# ---- reports driven by the tag_groups table ---------------------------------


def tag_coverage(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Whether each requested tag of each group exists in the clean statistics."""
    return popularity.tag_coverage(_clean(spark, tables_dir, clean), tag_request(spark, tables_dir))


def ai_tag_coverage(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Found and missing tags of the three AI groups."""
    request = tag_request(spark, tables_dir).only(AI_GROUP_NAMES)
    coverage = popularity.tag_coverage(_clean(spark, tables_dir, clean), request)
    return coverage.select(F.col("group_name").alias("tag_group"), "position", "tag", "found")


def union_ai_tags(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Distinct union of the AI groups' tags present in the clean statistics."""
    return popularity.union_found_tags(_clean(spark, tables_dir, clean), tag_request(spark, tables_dir), AI_GROUP_NAMES)


def flag_ai_rows(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Every clean row (year, tag, count) with is_ai set for tags of the AI groups."""
    clean = _clean(spark, tables_dir, clean)
    request = tag_request(spark, tables_dir)
    ai_tags = popularity.union_found_tags(clean, request, AI_GROUP_NAMES)
    return popularity.flag_tags(clean, ai_tags, "is_ai", request.n_rows)


def ai_share(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly split of clean occurrences into AI and non-AI tags, with the AI share."""
    flagged = flag_ai_rows(spark, tables_dir, clean)
    is_ai, count = F.col("is_ai"), F.col("count")
    zero = F.lit(0).cast("long")
    split = flagged.groupBy("year").agg(
        F.sum(F.when(~is_ai, count).otherwise(zero)).alias("non_ai_count"),
        F.sum(F.when(is_ai, count).otherwise(zero)).alias("ai_count"),
    )
    total = F.col("non_ai_count") + F.col("ai_count")
    return split.select(
        "year", "non_ai_count", "ai_count", total.alias("total"), F.try_divide(F.col("ai_count"), total).alias("ai_share")
    )


def ai_share_latest(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The five most recent years of ai_share."""
    return latest_years(ai_share(spark, tables_dir, clean))


def llm_share(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly share of the LLM tags among all clean occurrences, in years they appear."""
    request = tag_request(spark, tables_dir).only(["ai_llm"])
    share = shares.group_share(_clean(spark, tables_dir, clean), request, YEAR_SPAN)
    return share.select(
        "year", F.col("group_count").alias("llm_count"), "total_count", F.col("share").alias("llm_share")
    )


def llm_share_latest(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The five most recent years of llm_share."""
    return latest_years(llm_share(spark, tables_dir, clean))


def group_rows(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Popularity rows of each group's requested tags."""
    return trends.group_rows(_popularity(spark, tables_dir, clean), tag_request(spark, tables_dir))


def group_counts(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each group's clean occurrences per year, in years where it appears."""
    return shares.group_counts(_clean(spark, tables_dir, clean), tag_request(spark, tables_dir))


def group_share(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each group's yearly share of all clean occurrences, in years where it appears."""
    return shares.group_share(_clean(spark, tables_dir, clean), tag_request(spark, tables_dir), YEAR_SPAN)


def group_split(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """In-group and out-of-group counts of every year, per group, with the share."""
    return shares.group_split(_clean_once(spark, tables_dir, clean), tag_request(spark, tables_dir), YEAR_SPAN)


def group_head_to_head(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each tag's share of its group's yearly count, for groups whose tags all exist."""
    return shares.head_to_head(_clean_once(spark, tables_dir, clean), tag_request(spark, tables_dir))


def group_trend_grid(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each group's zero-filled year-by-tag popularity grid, in long form."""
    return trends.trend_grid(_popularity(spark, tables_dir, clean), tag_request(spark, tables_dir))


def group_tag_summary(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Change summary of each group's found tags, ranked within the group."""
    rows = trends.group_rows(_popularity(spark, tables_dir, clean), tag_request(spark, tables_dir))
    return trends.rank_by_change_within(trends.tag_summary(rows)).select("group_name", *_SUMMARY_COLUMNS)


def group_correlation(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Correlation of every ordered pair of found tags within each group's grid."""
    return correlation.pair_correlation(group_trend_grid(spark, tables_dir, clean))


def tag_year_wide(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each group's grid with one popularity column per found tag, for charting.

    Columns: group_name, year, then one column per found tag of any group (in
    order of first request); a tag outside a group is NULL in that group's rows.
    """
    clean = _clean_once(spark, tables_dir, clean)
    request = tag_request(spark, tables_dir)
    found = {r["tag"] for r in popularity.present_tags(clean, request).collect()}
    ordered = [r["tag"] for r in request.rows.orderBy("group_name", "position").collect() if r["tag"] in found]
    columns = list(dict.fromkeys(ordered))
    grid = trends.trend_grid(popularity.tag_popularity(clean, YEAR_SPAN), request)
    return trends.wide_trends(grid, columns)


def _python_stack_request(spark: SparkSession, tables_dir: str) -> TagRequest:
    request = tag_request(spark, tables_dir).only(["ai_python_stack"])
    anchor = TagRequest.from_lists(spark, {"ai_python_stack": ["python"]})
    return TagRequest(request.rows.unionByName(anchor.rows), request.n_rows + anchor.n_rows)


def python_correlation(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Correlation of python's yearly popularity with each found Python AI stack tag."""
    clean = _clean_once(spark, tables_dir, clean)
    grid = trends.trend_grid(popularity.tag_popularity(clean, YEAR_SPAN), _python_stack_request(spark, tables_dir))
    pairs = correlation.pair_correlation(grid, anchor="python")
    return pairs.select(F.col("tag_b").alias("tag"), "corr")


def python_correlation_others(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """python_correlation without python's own row, as charted."""
    return python_correlation(spark, tables_dir, clean).where(F.col("tag") != "python")
