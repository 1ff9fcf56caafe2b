"""Tag-group requests: named, ordered lists of requested tags.

A request is small by nature (a few dozen rows), but it is a table and could
grow. It is counted once when loaded; that count is the proven bound that lets
every side derived from it (members, found tags, group names) be broadcast,
and above the broadcast limit the joins fall back to shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.schemas import TAG_GROUPS
from tagtide.session import broadcast_if_bounded


@dataclass(frozen=True)
class TagRequest:
    """Rows (group_name, position, tag) and their counted number."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def from_table(cls, groups: DataFrame) -> TagRequest:
        rows = groups.select(
            F.col("group_name").cast("string"), F.col("position").cast("int"), F.col("tag").cast("string")
        )
        return cls(rows, rows.count())

    @classmethod
    def from_lists(cls, spark: SparkSession, groups: Mapping[str, Sequence[str]]) -> TagRequest:
        data = [(name, pos, tag) for name, tags in groups.items() for pos, tag in enumerate(tags, start=1)]
        return cls(spark.createDataFrame(data, TAG_GROUPS), len(data))

    def only(self, names: Iterable[str]) -> TagRequest:
        """The request restricted to some group names (the bound still holds)."""
        return TagRequest(self.rows.where(F.col("group_name").isin(list(names))), self.n_rows)

    def renamed(self, name: str) -> TagRequest:
        """All rows under one group name, for a union of several groups."""
        return TagRequest(self.rows.withColumn("group_name", F.lit(name)), self.n_rows)

    def members(self) -> DataFrame:
        """Distinct (group_name, tag) pairs, marked for broadcast when bounded."""
        return broadcast_if_bounded(self.rows.select("group_name", "tag").distinct(), self.n_rows)

    def tags(self) -> DataFrame:
        """Distinct requested tags over all groups, marked for broadcast when bounded."""
        return broadcast_if_bounded(self.rows.select("tag").distinct(), self.n_rows)

    def group_names(self) -> list[str]:
        """Distinct group names, sorted. A small collect, bounded by the request size."""
        return sorted(r[0] for r in self.rows.select("group_name").distinct().collect())
