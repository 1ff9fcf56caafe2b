"""Remove passages that already occur earlier in the corpus, word by word and exactly.

A window is a run of consecutive words of one document. Every word that lies in a window whose words
also begin at an earlier place (a smaller id, or further up in the same document) is removed; the first
occurrence stays. Windows are judged on the input, so the order of removal doesn't matter.

Each window goes to the shard of its smallest short n-gram. Equal windows have the same one and meet
there, and neighbouring windows mostly share it and travel as one run. An n-gram that stands in many different
windows would fill its shard, so these windows are counted first and dealt by their own hash. Windows that repeat among the texts
of one task are settled before anything is shuffled, so a passage that many documents share adds one
window for each task. Windows are known by 56-bit hashes and their shard.

Words are what white space separates. A null text has no words. Kept words are joined by one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.words import TOKEN_BYTES, document_windows, hash_windows, hash_words, mix, positions_in_group, text_slices

#: Characters of text for each shard.
SHARD_CHARS = 16_000_000
#: Bytes of text whose repeated windows are settled together before the shuffle.
TASK_BYTES = 4 << 20
#: Part of a shard's characters; n-grams with more windows than that are dealt by the windows' own hashes.
CROWDED_PART = 16
#: Groups of n-grams that are counted, for each shard.
GROUPS = 64
_HASH_BYTES = 7
_SHORT = 6


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[: len(values) - width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _text_windows(ids: np.ndarray, texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Id, place, hash and shard key of every window of some texts."""
    words = hash_words(texts, TOKEN_BYTES, lower=False)
    first, offsets = document_windows(words, size)
    short = min(_SHORT, size)
    keys = _smallest(hash_windows(words.hashes, short, seed=2), size - short + 1) if len(first) else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return ids[doc], (first - words.offsets[doc]).astype(np.int32), hash_windows(words.hashes, size)[first], keys[first]


def _repeats(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a window also begins at an earlier place."""
    order = np.lexsort((places, ids, hashes))
    again = np.zeros(len(order), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return again


def _runs(ids: np.ndarray, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring windows with the same key begin, and their lengths."""
    if not len(ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + 1) | (keys[1:] != keys[:-1])
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(ids)))


def _removals(ids: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    starts, lengths = _runs(ids, places, np.zeros(len(ids), np.int8))
    return {"id": ids[starts], "start": places[starts].astype(np.int32), "windows": lengths.astype(np.int32)}


_PACKED = ("ids", "starts", "lengths", "hashes")
_SENT = "shard int, " + ", ".join(f"{c} binary" for c in _PACKED)
_SENT_ARROW = pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in _PACKED)])


def _groups(keys: np.ndarray, groups: int) -> np.ndarray:
    return (mix(keys ^ np.uint64(GROUPS)) % np.uint64(groups)).astype(np.int64)


def _settled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Id, place, hash and key of the windows of some texts at a time, and whether each repeats among them."""
    parts, held = [], 0

    def settle() -> tuple[np.ndarray, ...]:
        ids, places, hashes, keys = (np.concatenate(x) for x in zip(*parts, strict=True))
        return ids, places, hashes, keys, _repeats(ids, places, hashes)

    for batch in batches:
        ids = batch["id"].to_numpy()
        for at, texts in text_slices(batch["text"]):
            parts.append(_text_windows(ids[at : at + len(texts)], texts, size))
            held += texts.nbytes
            if held >= TASK_BYTES:
                yield settle()
                parts, held = [], 0
    if parts:
        yield settle()


def _crowded_groups(docs: DataFrame, size: int, groups: int, most: int) -> np.ndarray:
    """Groups of keys that more than ``most`` windows would be sent to."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(groups, np.int64)
        for *_, keys, again in _settled(batches, size):
            total += np.bincount(_groups(keys[~again], groups), minlength=groups)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"group": held, "windows": total[held]})

    counts = docs.mapInArrow(count, "group long, windows long").groupBy("group").agg(F.sum("windows").alias("windows"))
    crowded = np.zeros(groups, bool)
    crowded[[r["group"] for r in counts.where(F.col("windows") > most).collect()]] = True
    return crowded


def _send(size: int, shards: int, crowded: np.ndarray):
    """Packed runs of windows for each shard. Removals that are already certain travel along, without hashes."""

    def pack(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray, keys: np.ndarray, again: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = []
        if again.any():
            certain = _removals(ids[again], places[again])
            shard = int(mix(hashes[:1])[0] % np.uint64(shards))
            rows.append({"shard": shard, "ids": certain["id"].tobytes(), "starts": certain["start"].tobytes(), "lengths": certain["windows"].tobytes()})
        ids, places, hashes, keys = (x[~again] for x in (ids, places, hashes, keys))
        keys = np.where(crowded[_groups(keys, len(crowded))], hashes, keys)
        starts, lengths = _runs(ids, places, keys)
        shard = (mix(keys[starts]) % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        packed = hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
        for s in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[s] : bounds[s + 1]]
            windows = np.repeat(starts[own], lengths[own]) + positions_in_group(lengths[own])
            rows.append({
                "shard": int(s), "ids": ids[starts[own]].tobytes(), "starts": places[starts[own]].tobytes(),
                "lengths": lengths[own].astype(np.int32).tobytes(), "hashes": packed[windows].tobytes(),
            })
        yield pa.RecordBatch.from_pylist(rows, _SENT_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _settled(batches, size):
            yield from pack(*windows)

    return run


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids, first places and lengths of the runs in packed rows."""
    return tuple(np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("ids", np.int64), ("starts", np.int32), ("lengths", np.int32)))


def _meet(shard: pa.Table) -> pa.Table:
    """Windows of a shard that also begin earlier, and the removals that were certain before."""
    certain = dict(zip(("id", "start", "windows"), _unpacked(shard.filter(pc.is_null(shard["hashes"]))), strict=True))
    shard = shard.filter(pc.is_valid(shard["hashes"]))
    ids, starts, lengths = _unpacked(shard)
    packed = np.frombuffer(b"".join(shard["hashes"].to_pylist()), np.uint8).reshape(-1, _HASH_BYTES)
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, :_HASH_BYTES] = packed
    hashes = hashes.view(np.uint64).ravel()
    ids = np.repeat(ids, lengths)
    places = np.repeat(starts, lengths) + positions_in_group(lengths).astype(np.int32)
    again = _repeats(ids, places, hashes)
    return pa.concat_tables([pa.table(certain), pa.table(_removals(ids[again], places[again]))])


def _keep(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words = (text or "").encode().split()
                n = len(words)
                if spans:
                    edges = np.zeros(n + 1, np.int64)
                    start, windows = np.array([(s["start"], s["windows"]) for s in spans]).T
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + windows + size - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                texts.append(b" ".join(words).decode())
                counts.append(n)
                removed.append(n - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["id", "text", "n_words", "n_removed"],
            )

    return run


def deal_windows(docs: DataFrame, size: int) -> DataFrame:
    """Packed windows of ``docs`` (``id`` and ``text``) by shard; the shards stay of limited size as the texts grow."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = chars // SHARD_CHARS + 1
    none = np.zeros(1, bool)
    crowded = _crowded_groups(docs, size, shards * GROUPS, SHARD_CHARS // CROWDED_PART) if shards > 1 else none
    return docs.mapInArrow(_send(size, shards, crowded), _SENT)


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """``id``, ``text`` without its repeated passages, ``n_words`` before and ``n_removed`` of every document.

    ``id`` is an integer column without repeats; ``size`` is the number of words in a window.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    met = deal_windows(docs, size).groupBy("shard").applyInArrow(_meet, "id long, start int, windows int")
    spans = met.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    kept = docs.join(spans, "id", "left").mapInArrow(_keep(size), "id long, text string, n_words long, n_removed long")
    return kept.select(F.col("id").alias(id), F.col("text").alias(text), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every document, words removed from it and a digest of the words it keeps."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
