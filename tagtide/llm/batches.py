"""Add columns that a function computes from a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tagtide.llm.words import text_slices


def _slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    for at, part in text_slices(batch["__text_0"], slice_bytes):
        yield batch.slice(at, len(part))


def add_text_results(
    df: DataFrame, schema: str, compute: Callable[[], Callable[..., list[pa.Array]]], *texts: str, slice_bytes: int | None = None
) -> DataFrame:
    """Append the columns of ``schema``, replacing those of the same name.

    ``compute`` is called once in each task and returns the function that turns the batch's
    ``texts`` columns into one array for each new column. All rows and other columns stay. With ``slice_bytes``, batches are
    cut so that the first text column has about that size, for results that are larger than the texts.
    """
    added = StructType.fromDDL(schema)
    source = df.select("*", *(df[t].alias(f"__text_{i}") for i, t in enumerate(texts)))
    source = source.drop(*added.names)
    kept = [f for f in source.schema if not f.name.startswith("__text_")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        cut = (part for batch in batches for part in _slices(batch, slice_bytes)) if slice_bytes else batches
        for batch in cut:
            results = function(*(batch[f"__text_{i}"] for i in range(len(texts))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], *results], [*(f.name for f in kept), *added.names]
            )

    return source.mapInArrow(run, StructType([*kept, *added]))
