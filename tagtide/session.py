"""Session-level helpers: the shared scratch folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write there. When the
    setting is absent and Spark runs in local mode (tests, a laptop), a private
    folder is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tagtide-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table just written to the shared checkpoint folder, which cuts its lineage and computes it once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(df: DataFrame, max_rows: int | None, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is known to be small.

    ``max_rows`` is a proven upper bound on the rows of ``df`` (for example the
    width of a year range, or the counted size of a request table). Without a
    bound, or above ``limit``, the DataFrame is returned unchanged and Spark
    plans a shuffle join, which adaptive execution may still turn into a
    broadcast once it has measured the side.
    """
    if max_rows is not None and max_rows <= limit:
        return F.broadcast(df)
    return df
