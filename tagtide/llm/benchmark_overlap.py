"""Find documents that contain benchmark items, also when words were changed.

1. The items' passages become TF-IDF vectors; a randomised singular value decomposition, computed on
   partial products of the passages, gives each term a place in a latent space.
2. Every passage of every document that shares terms with the items is placed in that space and
   compared with the items' passages by cosine.
3. Each candidate is checked: the longest common subsequence of the item's words and the words around
   the passage must cover most of the item, and most of the item's rarest words, which carry its answer, must be there.
4. Word-for-word copies are also found by the hash of the whole item, however common its words are.

Terms are words found in few documents, and the rarest words of every item, so that an item copied into many
documents keeps its terms. Items are searched in blocks, so that what tasks receive has a limited size. Null, empty
and wordless texts match nothing; an item of a single word matches every document that holds the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.words import Words, hash_windows, hash_words, run_hashes, running_sums, text_slices

#: Words of half a passage; passages overlap by one half.
HALF = 8
#: Dimensions of the latent space, and extra ones that make the decomposition exact enough.
DIMENSIONS = 96
EXTRA = 16
#: Words found in a larger share of the documents are terms only if they are among the rarest of an item.
MAX_SHARE = 0.05
#: Terms that a passage must share with the items; fewer if an item has fewer in a passage.
MIN_SHARED = 3
MIN_COSINE = 0.6
MIN_COVERED = 0.7
ANSWER_WORDS = 5
MIN_ANSWERED = 0.6
#: Items searched in one pass over the documents.
BLOCK_ITEMS = 20_000

_BUCKETS = 1 << 18


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold a word, by bucket of its hash, added up for a task."""
    counts, n = np.zeros(_BUCKETS, np.int64), 0
    for batch in batches:
        for _, texts in text_slices(batch["text"]):
            words = hash_words(texts)
            doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
            keys = np.unique(doc.astype(np.uint64) * np.uint64(_BUCKETS) + words.hashes % np.uint64(_BUCKETS))
            counts += np.bincount((keys % np.uint64(_BUCKETS)).astype(np.int64), minlength=_BUCKETS)
            n += len(texts)
    parts = np.split(counts, 64)
    yield pa.RecordBatch.from_pydict({"part": [*range(64)], "counts": [p.tobytes() for p in parts], "docs": [n] * 64})


def _add_counts(rows: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(c, np.int64) for c in rows["counts"].to_pylist())
    return pa.table({"part": rows["part"][:1], "counts": [counts.tobytes()], "docs": [sum(rows["docs"].to_pylist())]})


def inverse_frequencies(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each bucket of words, and whether its words are common. Their size doesn't depend on the documents."""
    schema = "part long, counts binary, docs long"
    rows = docs.select("text").mapInArrow(_document_counts, schema).groupBy("part").applyInArrow(_add_counts, schema).collect()
    if not rows:
        return np.ones(_BUCKETS, np.float32), np.zeros(_BUCKETS, bool)
    n = max(r["docs"] for r in rows)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["part"])])
    weights = np.log((n + 1) / (counts + 1)) + 0.1
    return weights.astype(np.float32), counts > max(MAX_SHARE * n, 10)


class _Items(NamedTuple):
    ids: list[int]
    words: list[list[int]]
    answers: list[set[int]]
    terms: np.ndarray
    vectors: np.ndarray
    passages: np.ndarray
    owners: np.ndarray
    needed: np.ndarray
    copies: _Copies


class _Copies:
    """Finds word-for-word copies of items: first by their first words, then by all of them."""

    def __init__(self, items: list[np.ndarray]):
        self.starts: dict[int, np.ndarray] = {}
        self.keys: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.array([len(x) for x in items])
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            keys = np.concatenate([run_hashes(running_sums(items[i]), np.zeros(1, np.int64), size) for i in own])
            order = np.argsort(keys, kind="stable")
            self.keys[size] = keys[order], own[order]
            first = min(size, HALF)
            near = self.starts.setdefault(first, np.zeros(1 << 20, bool))
            near[np.concatenate([hash_windows(items[i][:first], first) for i in own]) & np.uint64(0xFFFFF)] = True

    def find(self, words: Words) -> set[tuple[int, int]]:
        """Text and item of every copy."""
        found: set[tuple[int, int]] = set()
        sums = running_sums(words.hashes)
        maybe = {n: np.flatnonzero(near[hash_windows(words.hashes, n) & np.uint64(0xFFFFF)]) for n, near in self.starts.items()}
        text = {n: np.searchsorted(words.offsets, at, side="right") - 1 for n, at in maybe.items()}
        for size, (keys, items) in self.keys.items():
            at, own = maybe[min(size, HALF)], text[min(size, HALF)]
            inside = at + size <= words.offsets[own + 1]
            hashes, own = run_hashes(sums, at[inside], size), own[inside]
            since, until = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
            hit = until > since
            for doc, a, b in np.unique(np.stack([own[hit], since[hit], until[hit]], axis=1), axis=0).tolist():
                found.update((doc, item) for item in items[a:b].tolist())
        return found


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of the half passage of every word, and the text of each half; every text has one half more than it fills."""
    sizes = np.diff(words.offsets)
    halves = np.where(sizes > 0, -(-sizes // HALF) + 1, 0)
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], sizes)
    return np.repeat(np.cumsum(halves) - halves, sizes) + place // HALF, np.repeat(np.arange(len(sizes)), halves)


def _latent_terms(spark: SparkSession, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> np.ndarray:
    """Latent place of each term, from the terms ``rows, terms, weights`` of the passages.

    Tasks multiply their share of the passages by the current basis and back; the products are added up.
    """
    size = min(n_terms, DIMENSIONS + EXTRA)
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((n_terms, size)))[0]
    table = pa.table({"row": rows, "term": terms, "weight": weights.astype(np.float64)})
    shares = spark.createDataFrame(table).repartition("row").persist()
    values = np.ones(size)
    for _ in range(3):
        sent = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            cells = [*batches]
            if cells:
                row, term, weight = (np.concatenate([b[c].to_numpy() for b in cells]) for c in ("row", "term", "weight"))
                own, row = np.unique(row, return_inverse=True)
                left = np.zeros((len(own), sent.value.shape[1]))
                np.add.at(left, row, sent.value[term] * weight[:, None])
                held, place = np.unique(term, return_inverse=True)
                back = np.zeros((len(held), left.shape[1]))
                np.add.at(back, place, left[row] * weight[:, None])
                yield pa.RecordBatch.from_pydict({"term": held, "product": [x.tobytes() for x in back]})

        product = np.zeros_like(basis)
        for r in shares.mapInArrow(multiply, "term long, product binary").toLocalIterator():
            product[r["term"]] += np.frombuffer(r["product"])
        basis, triangle = np.linalg.qr(product)
        values = np.abs(np.diag(triangle))
        sent.unpersist()
    shares.unpersist()
    return basis[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)


def _least_shared(is_term: np.ndarray) -> int:
    """Terms of an item that some passage of a document holds at least, wherever the document's passages begin."""
    held = np.convolve(is_term, np.ones(2 * HALF, np.int64))
    return int(np.pad(held, (0, -len(held) % HALF)).reshape(-1, HALF).max(axis=0).min())


def _place_items(spark: SparkSession, items: pa.Table, weights: np.ndarray, common: np.ndarray) -> _Items | None:
    words = hash_words(items["text"].combine_chunks().cast(pa.large_string()).fill_null(""))
    if not len(words.hashes):
        return None
    weight = weights[words.hashes % np.uint64(_BUCKETS)]
    split = [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    answers = []
    for own in split:
        rare = np.unique(own)
        rarity = weights[rare % np.uint64(_BUCKETS)]
        answers.append(rare[np.argsort(-rarity, kind="stable")[:ANSWER_WORDS]])
    is_term = ~common[words.hashes % np.uint64(_BUCKETS)] | np.isin(words.hashes, np.concatenate(answers))
    terms, term = np.unique(words.hashes[is_term], return_inverse=True)
    least = [np.clip(_least_shared(is_term[a:b]), 1, MIN_SHARED) if b > a else MIN_SHARED for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    needed = np.full(len(terms), MIN_SHARED)
    np.minimum.at(needed, term, np.repeat(least, np.diff(words.offsets))[is_term])
    half, owners = _passages(words)
    half, weight = half[is_term], weight[is_term]
    # a passage is a half and the next one
    rows = np.concatenate((half, half - 1))
    inside = (rows >= 0) & (owners[np.maximum(rows, 0)] == np.tile(owners[half], 2))
    rows, term, weight = rows[inside], np.tile(term, 2)[inside], np.tile(weight, 2)[inside]
    vectors = _latent_terms(spark, rows, term, weight, len(terms))
    term_weights = weights[terms % np.uint64(_BUCKETS)]
    passages = np.zeros((len(owners), vectors.shape[1]), np.float32)
    np.add.at(passages, rows, vectors[term] * weight[:, None])
    lengths = np.linalg.norm(passages, axis=1)
    full = lengths > 1e-6
    return _Items(
        items["item_id"].to_pylist(), [x.tolist() for x in split], [set(x.tolist()) for x in answers], terms,
        vectors * term_weights[:, None], passages[full] / lengths[full, None], owners[full], needed, _Copies(split),
    )


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    ones = (1 << len(a)) - 1
    row = ones
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & ones
    return len(a) - row.bit_count()


def _search(items: _Items, texts: pa.Array) -> Iterator[tuple[int, int, float, float]]:
    """Text, item, cosine and covered share of every confirmed match, perhaps more than once."""
    words = hash_words(texts)
    for text, item in items.copies.find(words):
        yield text, item, 1.0, 1.0
    place = np.minimum(np.searchsorted(items.terms, words.hashes), len(items.terms) - 1)
    at = np.flatnonzero(items.terms[place] == words.hashes)
    half, owners = _passages(words)
    shared = np.bincount(half[at], minlength=len(owners) + 1)
    starts = np.flatnonzero(np.diff(half[at], prepend=-1))
    needed = np.full(len(owners) + 1, MIN_SHARED)
    if len(at):
        needed[half[at][starts]] = np.minimum.reduceat(items.needed[place[at]], starts)
    chosen = np.flatnonzero(shared[:-1] + shared[1:] >= np.minimum(needed[:-1], needed[1:]))
    chosen = chosen[owners[chosen] == owners[np.minimum(chosen + 1, len(owners) - 1)]]
    if not len(chosen):
        return
    sums = np.zeros((len(owners) + 1, items.vectors.shape[1]), np.float32)
    sums[half[at][starts]] = np.add.reduceat(items.vectors[place[at]], starts, axis=0)
    first_half = np.searchsorted(owners, np.arange(len(texts)))
    for some in np.array_split(chosen, len(chosen) // 4096 + 1):
        vectors = sums[some] + sums[some + 1]
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
        cosines = vectors @ items.passages.T
        for i, passage in zip(*np.nonzero(cosines >= MIN_COSINE), strict=True):
            text, item = owners[some[i]], items.owners[passage]
            wanted = items.words[item]
            start = words.offsets[text] + (some[i] - first_half[text]) * HALF
            near = words.hashes[max(words.offsets[text], start - len(wanted)) : min(words.offsets[text + 1], start + 2 * HALF + len(wanted))]
            near = near.tolist()
            if len(items.answers[item].intersection(near)) >= MIN_ANSWERED * len(items.answers[item]):
                covered = common_subsequence(wanted, near) / len(wanted)
                if covered >= MIN_COVERED:
                    yield int(text), int(item), float(cosines[i, passage]), covered


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``item_id``, ``cosine`` and ``covered`` (share of the item's words) of every document that holds an item.

    ``benchmark`` has the columns ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, item_id long, cosine double, covered double"
    weights, common = inverse_frequencies(docs)
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = benchmark.count() // BLOCK_ITEMS + 1
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        items = _place_items(spark, own.toArrow(), weights, common)
        if items is None:
            continue
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], tuple[float, float]] = {}
                ids = batch["id"].to_pylist()
                for at, texts in text_slices(batch["text"]):
                    for doc, item, cosine, covered in _search(shared.value, texts):
                        key = ids[at + doc], shared.value.ids[item]
                        best[key] = max(best.get(key, (0.0, 0.0)), (covered, cosine))
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([k[0] for k in best], pa.int64()), "item_id": pa.array([k[1] for k in best], pa.int64()),
                    "cosine": pa.array([v[1] for v in best.values()], pa.float64()),
                    "covered": pa.array([v[0] for v in best.values()], pa.float64()),
                })

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found.withColumnRenamed("id", id)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    docs, benchmark = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_items(docs, benchmark)
