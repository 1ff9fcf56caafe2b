"""Compress vectors to one small index for each of their parts, with codebooks learned from the vectors.

The nearest codebook entry of a part is found by Orchard's search. Every entry keeps a list of the others by
distance. From a starting entry, its list is read in order; as soon as an entry is nearer to the part, the search
jumps to that entry's list. Entries are compared once. No entry further from the current one than twice the part's own
distance can be nearer, so there the search ends. All parts of a batch take their steps together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.llm.batches import add_text_results
from tagtide.session import BROADCAST_MAX_ROWS, scratch_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this and rounded down, so sums don't depend on their order.
SCALE = 256
#: Largest size of a component; distances of such vectors fit 64 bits.
MAX_COMPONENT = 1 << 16
#: Into how many tasks the rows of a frequent label are dealt where labels are too many to broadcast.
LABEL_SHARES = 64


class Codebook:
    """The entries for one part of the vectors, and each entry's list of the others by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self._order = np.argsort(apart, axis=1, kind="stable")
        self._apart = np.take_along_axis(apart, self._order, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the entry nearest to each part, the lowest of equally near ones, and the squared distance."""
        size = len(self.entries)
        current = np.zeros(len(parts), np.int64)
        distance = ((parts - self.entries[0]) ** 2).sum(axis=1)
        found, error = current.copy(), distance.copy()
        visited = np.zeros((len(parts), size), bool)
        visited[:, 0] = True
        rows, place = np.arange(len(parts)), np.zeros(len(parts), np.int64)
        while len(rows):
            # squared distances, so twice the distance is four times; an equally near entry may have a lower index
            open_ = np.flatnonzero(place < size)
            open_ = open_[self._apart[current[open_], place[open_]] <= 4 * distance[open_]]
            if len(open_) < len(rows):
                found[rows], error[rows] = current, distance
                rows, current, distance, place = rows[open_], current[open_], distance[open_], place[open_]
            entry = self._order[current, place]
            place += 1
            new = np.flatnonzero(~visited[rows, entry])
            candidate = entry[new]
            visited[rows[new], candidate] = True
            apart = ((parts[rows[new]] - self.entries[candidate]) ** 2).sum(axis=1)
            nearer = (apart < distance[new]) | ((apart == distance[new]) & (candidate < current[new]))
            jump = new[nearer]
            current[jump], distance[jump], place[jump] = candidate[nearer], apart[nearer], 0
        return found, error


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled vectors of a batch by row, part and position within the part."""
    if not len(vectors):
        return np.zeros((0, parts, 0), np.int64)
    values = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    sizes = pc.list_value_length(vectors)
    if pc.min(sizes).as_py() != pc.max(sizes).as_py() or sizes[0].as_py() % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    if len(values) and np.abs(values).max() > MAX_COMPONENT * SCALE:
        raise ValueError(f"vector components must lie within {MAX_COMPONENT}")
    return values.astype(np.int64).reshape(len(vectors), parts, -1)


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is neither null nor holds a null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col(vector).isNotNull() & finite)


def train_codebooks(
    rows: DataFrame, vector: str, key: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[Codebook]:
    """One codebook for each part, from ``finite_vectors``. Without rows the list is empty.

    Entries begin as the parts of the rows with the smallest ``key``. In each round every part goes to its
    nearest entry, and an entry becomes the mean of its parts, rounded down; an entry without parts stays. Each
    task sends at most one row of sums for an entry, and Spark adds them up.
    """
    first = pa.array([r[0] for r in rows.orderBy(key).select(vector).limit(entries).collect()], pa.list_(pa.float64()))
    books = [Codebook(b) for b in _whole_numbers(first, parts).transpose(1, 0, 2)] if len(first) else []
    for _ in range(rounds if books else 0):

        def add_up(batches: Iterator[pa.RecordBatch], books: list[Codebook] = books) -> Iterator[pa.RecordBatch]:
            shape = (len(books), *books[0].entries.shape)
            sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
            for batch in batches:
                numbers = _whole_numbers(batch[0], parts)
                for part, book in enumerate(books):
                    index, _ = book.nearest(numbers[:, part])
                    np.add.at(sums[part], index, numbers[:, part])
                    counts[part] += np.bincount(index, minlength=len(book.entries))
            part, entry = np.nonzero(counts)
            place = np.arange(shape[2])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(x, shape[2])) for x in (part, entry)]
                + [pa.array(np.tile(place, len(part))), pa.array(sums[part, entry].ravel()), pa.array(np.repeat(counts[part, entry], shape[2]))],
                ["part", "entry", "place", "total", "n"],
            )

        sums = rows.select(vector).mapInArrow(add_up, "part long, entry long, place long, total long, n long")
        exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("total", "n")]
        changed = [book.entries.copy() for book in books]
        for r in sums.groupBy("part", "entry", "place").agg(*exact).collect():
            changed[r.part][r.entry, r.place] = int(r.total) // int(r.n)
        books = [Codebook(b) for b in changed]
    return books


def encode_vectors(rows: DataFrame, vector: str, books: list[Codebook]) -> DataFrame:
    """Add ``code``, two hex digits for each part, and ``error``, the squared distance to what the code stands for.

    Takes ``finite_vectors``. All rows and other columns stay; columns of these names are replaced.
    """

    def prepare():
        def run(vectors: pa.Array) -> list[pa.Array]:
            if not len(vectors):
                return [pa.array([], pa.string()), pa.array([], pa.int64())]
            numbers = _whole_numbers(vectors, len(books))
            found = [book.nearest(numbers[:, part]) for part, book in enumerate(books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            return [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(error for _, error in found))]

        return run

    return add_text_results(rows, "code string, error long", prepare, vector)


def with_group_total(rows: DataFrame, group: str, value: str, name: str, max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows with an equal ``group``; nulls are one group.

    ``rows`` is read several times, so it should be a written table. The sums are broadcast if they are few; else each is sent
    to ``LABEL_SHARES`` tasks, among which the rows of a frequent group are dealt.
    """
    sums = rows.groupBy(F.col(group).alias("group_")).agg(F.sum(value).alias(name))
    if sums.limit(max_broadcast + 1).count() <= max_broadcast:
        return rows.join(F.broadcast(sums), F.col(group).eqNullSafe(F.col("group_"))).drop("group_")
    shares = sums.withColumn("share_", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))))
    dealt = rows.withColumn("dealt_", F.pmod(F.xxhash64(*rows.columns), F.lit(LABEL_SHARES)).cast("int"))
    return dealt.join(shares, F.col(group).eqNullSafe(F.col("group_")) & (F.col("dealt_") == F.col("share_"))).drop("group_", "share_", "dealt_")


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256 of all components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of its label."""
    rows = finite_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label"), "embedding")
    books = train_codebooks(rows, "embedding", "vec_id")
    path = scratch_path(spark, "vector-codes")
    encode_vectors(rows, "embedding", books).drop("embedding").write.parquet(path)
    return with_group_total(spark.read.parquet(path), "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
