"""Global row numbering without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned on the ordering (which must be total:
ties broken down to a unique key), each partition is sorted, and a row's number
is its position in its partition plus the sizes of all earlier partitions. The
per-partition sizes are one row per partition, so they are broadcast.

The numbered partitions are materialised with a reliable checkpoint first, so
that positions and partition sizes come from the same physical partitions even
if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name`` = 1..n following ``order`` (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return numbered.drop("_part", "_pos", "_offset")
