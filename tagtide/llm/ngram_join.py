"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Texts with the same words are copies; one of them stands for all.
2. A MinHash forest finds candidates: in each of several trees, documents whose signatures begin with
   the same values share a branch. The matched prefix is shortened from its full length until a pair
   at the threshold is found with the target recall.
3. Documents connected by branches are compared exactly, in blocks of bounded size, by counting shared
   n-grams through an inverted index. Only sums per document leave a block, never the pairs.

Every document gets a row. Texts with fewer words than ``n`` are compared as a whole; null, empty and
wordless texts are copies of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.batches import add_text_results
from tagtide.llm.graph import connected_components
from tagtide.llm.words import Words, document_windows, hash_windows, hash_words, mix, text_slices
from tagtide.session import checkpoint_root

TREES = 40
FULL_PREFIX = 16
#: Documents are compared in blocks with about this many n-grams.
BLOCK_NGRAMS = 1_000_000

_ODD = 0x9E3779B97F4A7C15


def prefix_length(threshold: float, recall: float, trees: int = TREES, full: int = FULL_PREFIX) -> int:
    """The longest matched prefix that finds a pair at the threshold with the target recall."""
    length = full
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams and the offsets of the documents; a shorter text is one n-gram."""
    first, offsets = document_windows(words, n)
    sizes = np.diff(words.offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    grams = hash_windows(words.hashes, n)[first]
    if len(short):
        grams = np.insert(grams, offsets[short], [_sequence_hashes(words, 7)[0][i] for i in short])
        counts = np.diff(offsets)
        counts[short] = 1
        offsets = np.concatenate(([0], np.cumsum(counts)))
    return grams, offsets


def _sequence_hashes(words: Words, seed: int) -> tuple[np.ndarray]:
    """One hash for the whole word sequence of each document; 0 if it has no words."""
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
    mixed = mix(words.hashes + (place.astype(np.uint64) + np.uint64(seed)) * np.uint64(_ODD))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)))
    return (sums[words.offsets[1:]] - sums[words.offsets[:-1]],)


def _branches(grams: np.ndarray, offsets: np.ndarray, trees: int, length: int) -> np.ndarray:
    """The branch of every document in every tree: a hash of the tree and the first values of its signature."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, trees), np.uint64)
    if not len(full):
        return out
    starts, low = offsets[:-1][full], (grams >> np.uint64(32)).astype(np.uint32)
    factors = mix(np.arange(1, 2 * trees * length + 1, dtype=np.uint64)).astype(np.uint32)
    value = np.empty_like(low)
    for tree in range(trees):
        branch = np.full(len(full), tree + 1, np.uint64)
        for i in range(tree * length, (tree + 1) * length):
            np.multiply(low, factors[2 * i] | np.uint32(1), out=value)
            value ^= factors[2 * i + 1]
            branch = mix(branch * np.uint64(_ODD) + np.minimum.reduceat(value, starts))
        out[full, tree] = branch
    return out


def _signatures(docs: DataFrame, n: int, trees: int, length: int) -> DataFrame:
    def sign(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for _, part in text_slices(texts):
            words = hash_words(part)
            grams, offsets = ngram_hashes(words, n)
            parts.append((*_sequence_hashes(words, 1), *_sequence_hashes(words, 2), np.diff(offsets), _branches(grams, offsets, trees, length)))
        if not parts:
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, trees), np.uint64))]
        one, two, sizes, branches = (np.concatenate(x) for x in zip(*parts, strict=True))
        lists = pa.ListArray.from_arrays(np.arange(0, branches.size + 1, trees, dtype=np.int32), branches.ravel().view(np.int64))
        return [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(sizes), lists]

    schema = "words_1 long, words_2 long, n_grams long, branches array<long>"
    return add_text_results(docs, schema, lambda: sign, "text").select("id", *(x.split()[0] for x in schema.split(", ")))


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest connected node of each of ``n`` nodes."""
    labels = np.arange(n)
    while len(a):
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        labels = labels[labels]
        if (labels == before).all() and (labels[a] == labels[b]).all():
            break
    return labels


def _compare_block(n: int, threshold: float):
    """Links of a block's documents: those of its two parts with each other, or of its only part."""

    def compare(block: pa.Table) -> pa.Table:
        order = np.argsort(block["id"].to_numpy(), kind="stable")
        block = block.take(pa.array(order))
        ids, copies, group, part = (block[c].to_numpy() for c in ("id", "copies", "candidates", "part"))
        keys, sizes, at = [], np.zeros(len(ids), np.int64), 0
        for _, texts in text_slices(block["text"]):
            grams, offsets = ngram_hashes(hash_words(texts), n)
            for i in range(len(texts)):
                keys.append(np.unique(grams[offsets[i] : offsets[i + 1]]))
                sizes[at] = len(keys[-1])
                at += 1
        flat, owner = np.concatenate(keys), np.repeat(np.arange(len(ids)), sizes)
        by_key = np.argsort(flat, kind="stable")
        flat, posting = flat[by_key], owner[by_key]
        new = np.concatenate(([True], flat[1:] != flat[:-1])) if len(flat) else np.zeros(0, bool)
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(flat)))
        # for each document, the posting lists of its n-grams that other documents have as well
        gram = np.empty(len(flat), np.int64)
        gram[by_key] = np.cumsum(new) - 1
        ends = np.cumsum(sizes)
        links, pairs = np.zeros(len(ids), np.int64), []
        crossed = len(np.unique(part)) > 1
        for i in range(len(ids)):
            own = gram[ends[i] - sizes[i] : ends[i]]
            own = own[lengths[own] > 1]
            if not len(own):
                continue
            counts = lengths[own]
            take = np.arange(counts.sum()) + np.repeat(starts[own] - np.cumsum(counts) + counts, counts)
            shared = np.bincount(posting[take], minlength=len(ids))
            alike = (shared >= threshold * (sizes[i] + sizes - shared) - 1e-9) & (shared > 0) & (group == group[i])
            alike[i] = False
            if crossed:
                alike &= part != part[i]
            found = np.flatnonzero(alike)
            links[i] = copies[found].sum()
            pairs.append(np.stack((np.full(len(found), i), found)))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
        return pa.table({"id": ids, "links": links, "first": ids[_components(len(ids), a, b)], "whole": block["whole"]})

    return compare


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8, n: int = 5, recall: float = 0.999
) -> DataFrame:
    """``id``, ``class_id`` (the smallest id of its class) and ``n_links`` (similar documents) of every document.

    Documents similar by at least ``threshold`` are linked, and linked documents form a class. ``id`` is an
    integer column without repeats.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    signed = _signatures(docs, n, TREES, prefix_length(threshold, recall)).checkpoint()
    same = ["words_1", "words_2"]
    first = signed.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    placed = signed.select("id", *same).join(first, same).select("id", "first", "copies").checkpoint()

    leaders = placed.where("id = first").select("id", "copies")
    leaves = signed.join(leaders, "id", "left_semi").where("n_grams > 0").select("id", F.explode("branches").alias("branch"))
    shared = leaves.groupBy("branch").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").select("branch", "a")
    candidates = connected_components(leaves.join(shared, "branch").select("a", F.col("id").alias("b")))

    members = (
        candidates.select(F.col("node").alias("id"), F.col("component").alias("candidates"))
        .join(leaders, "id").join(signed.select("id", "n_grams"), "id").checkpoint()
    )
    groups = members.groupBy("candidates").agg(F.sum("n_grams").alias("total"))
    bins = max(1, (members.agg(F.sum("n_grams")).first()[0] or 0) // BLOCK_NGRAMS)
    # a large group is dealt into parts, and every two parts meet in a block; small groups share blocks
    dealt = (
        members.join(groups, "candidates")
        .withColumn("parts", F.ceil(F.col("total") / BLOCK_NGRAMS).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(
            "id", "copies", "candidates", "part", (F.col("parts") == 1).alias("whole"),
            F.when(F.col("parts") == 1, F.struct(F.pmod(F.xxhash64("candidates"), F.lit(bins)).alias("group"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
            .otherwise(F.struct(F.col("candidates").alias("group"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
            .alias("block"),
        )
    )
    compared = (
        dealt.join(docs, "id").groupBy("block")
        .applyInArrow(_compare_block(n, threshold), "id long, links long, first long, whole boolean").checkpoint()
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"), F.min("first").alias("class"), F.min("whole").alias("whole"))
    spread = connected_components(compared.where("not whole").select(F.col("id").alias("a"), F.col("first").alias("b")))
    classes = links.join(spread, links["id"] == spread["node"], "left").select(
        F.col("id").alias("first"), "links", F.when(F.col("whole"), F.col("class")).otherwise(F.coalesce("component", "id")).alias("class")
    )
    return placed.join(classes, "first", "left").select(
        F.col("id").alias(id),
        F.coalesce("class", "first").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The class and the number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
