"""Align the tokens of two tokenizers over the same bytes, and count which tokens end together.

Each tokenizer gives the byte offsets at which its tokens end. Both lists are sorted, so the offsets
they share fall out of merging them. The merge is cut into pieces of equal work: a binary search along
evenly spaced diagonals tells how far each list has come after that many steps, so every piece is merged on its
own, also within one long text. A shared offset whose two ends fall into neighbouring pieces is stitched
from what the pieces report about their edges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagtide.llm.batches import add_text_results
from tagtide.llm.byte_pair_coding import WordTokens, load_coder
from tagtide.llm.words import SLICE_BYTES
from tagtide.session import scratch_path

#: Tokens of both kinds that one piece merges.
PIECE_TOKENS = 1 << 14
#: Pairs of tokens that hold at least this part of all links are broadcast, so there are at most as many as its inverse.
COMMON_PART = 1 / 200_000

#: What ``align_tokens`` can tell about each text.
RESULTS = {
    "n_a": "long",
    "n_b": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_sizes": "array<int>",
    "b_sizes": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
}


class Merged(NamedTuple):
    """Tokens in positions ``a`` and ``b`` of the two lists that end together."""

    a: np.ndarray
    b: np.ndarray


def merge_path(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """How many of each list come first among 0, ``piece``, twice ``piece`` ... merged ends; a tie takes ``a`` first."""
    steps = np.append(np.arange(0, len(a_ends) + len(b_ends), piece), len(a_ends) + len(b_ends))
    low, high = np.maximum(steps - len(b_ends), 0), np.minimum(steps, len(a_ends))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        # the next end of a precedes the last one taken from b: more of a belongs to these steps
        more = np.zeros(len(steps), bool)
        more[open_] = a_ends[middle[open_]] <= b_ends[(steps - middle - 1)[open_]]
        low, high = np.where(open_ & more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low, steps - low


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE_TOKENS) -> Merged:
    """All pairs of positions whose ends are equal. Each list is strictly ascending."""
    a_cuts, b_cuts = merge_path(a_ends, b_ends, piece)
    found_a, found_b = [], []
    for a0, a1, b0, b1 in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:]):
        if a0 and b0 < b1 and a_ends[a0 - 1] == b_ends[b0]:  # the piece before took only its first half
            found_a.append([a0 - 1])
            found_b.append([b0])
        if a0 < a1 and b0 < b1:
            a_part, b_part = a_ends[a0:a1], b_ends[b0:b1]
            at = np.minimum(np.searchsorted(b_part, a_part), b1 - b0 - 1)
            equal = np.flatnonzero(b_part[at] == a_part)
            found_a.append(equal + a0)
            found_b.append(at[equal] + b0)
    nothing = np.zeros(0, np.int64)
    return Merged(np.concatenate([nothing, *found_a]).astype(np.int64), np.concatenate([nothing, *found_b]).astype(np.int64))


class TokenBytes:
    """The bytes that each token of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self._data[np.arange(sizes.sum()) + np.repeat(self._starts[ids] - ends + sizes, sizes)].tobytes()


class Encoding(NamedTuple):
    """Tokens of several texts in one array, the offsets that cut it, and the vocabulary's bytes."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: TokenBytes


Encoder = Callable[[list[str]], Encoding]


@lru_cache(maxsize=2)
def _load_bytes(path: str) -> TokenBytes:
    return TokenBytes(load_coder(path).token_bytes)


def byte_pair_encoder(path: str) -> Encoder:
    """Tokens of a space and the text by a byte-level tokenizer file; names of special tokens are plain text."""

    def encode(texts: list[str]) -> Encoding:
        return Encoding(*load_coder(path).encode([" " + t for t in texts], special=False), _load_bytes(path))

    return encode


class PieceCoder:
    """A piece model that puts a space before each text, and the words it has cut so far.

    A piece that had a space after another character could join two words. Without such pieces every word has the same tokens
    in every text, so each is cut once; with them, whole texts take the place of words.
    """

    def __init__(self, path: str):
        self._pieces = pieces = SentencePieceProcessor(model_file=path)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.vocabulary = TokenBytes([
            bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ])
        self._cuts_words = not any(re.search("[^▁]▁", name) for name in names)
        # the model gives an empty text no tokens, so those of a single space are what it adds to the end of another text
        self._space = pieces.encode("a ")[len(pieces.encode("a")) :]
        self._words = WordTokens(self._cut)

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x if w != " " else self._space for w, x in zip(words, self._pieces.encode([w[1:] for w in words], num_threads=1))]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, counts.sum()), counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in one array, and the offsets that cut it into texts."""
        spaced = [" " + t if t else "" for t in texts]
        bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, spaced), np.int64, len(spaced)))))
        joined = "".join(spaced)
        if not joined:
            return np.zeros(0, np.int32), bounds
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        begins = np.zeros(len(chars) + 1, bool)
        if self._cuts_words:
            begins[1:-1] = (chars[1:] == 32) & (chars[:-1] != 32)
        begins[bounds] = True
        starts = np.flatnonzero(begins[:-1])
        ids, offsets = self._words.look_up(joined, chars, starts)
        return ids, offsets[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def _load_pieces(path: str) -> PieceCoder:
    return PieceCoder(path)


def piece_encoder(path: str) -> Encoder:
    """Tokens of the text by a piece model that puts a space before it."""

    def encode(texts: list[str]) -> Encoding:
        coder = _load_pieces(path)
        return Encoding(*coder.encode(texts), coder.vocabulary)

    return encode


def _same_bytes(code: Encoding, texts: list[bytes]) -> np.ndarray:
    data = code.vocabulary.joined(code.ids)
    bounds = np.concatenate(([0], np.cumsum(code.vocabulary.sizes[code.ids])))[code.offsets].tolist()
    return np.array([data[i:j] == t for i, j, t in zip(bounds, bounds[1:], texts)], bool)


def _only(code: Encoding, kept: np.ndarray) -> Encoding:
    counts = np.diff(code.offsets)
    ids = code.ids[np.repeat(kept, counts)]
    return code._replace(ids=ids, offsets=np.concatenate(([0], np.cumsum(np.where(kept, counts, 0)))))


def _lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class _GroupWriter:
    """Writes groups as the ids of both sides, ``a1,a2|b1``, joined by ``;``."""

    def __init__(self, size: int):
        #: The text of every id before each of the three separators.
        self._names = pa.array([f"{i}{mark}" for mark in (",", "|", ";") for i in range(size)], pa.large_string())
        self._size = size

    def write(self, a: Encoding, b: Encoding, both: Merged) -> pa.Array:
        """The groups of each text."""
        a_names, b_names = a.ids.astype(np.int64), b.ids.astype(np.int64)
        a_names[both.a] += self._size
        b_names[both.b] += 2 * self._size
        # a token stands behind all of its own kind before it, and behind those of the other kind in earlier groups,
        # or up to its own group for b
        a_sizes, b_sizes = (np.diff(side, prepend=-1) for side in both)
        out = np.empty(len(a_names) + len(b_names), np.int64)
        out[np.arange(len(a_names)) + np.repeat(both.b + 1 - b_sizes, a_sizes)] = a_names
        out[np.arange(len(b_names)) + np.repeat(both.a + 1, b_sizes)] = b_names
        joined = pc.take(self._names, pa.array(out))
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(joined).to_numpy())))[a.offsets + b.offsets].tolist()
        data = (joined.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        return pa.array([data[i : max(i, j - 1)].decode() for i, j in zip(ends, ends[1:])], pa.string())


_group_writer = lru_cache(maxsize=2)(_GroupWriter)


def align(texts: list[str], encode_a: Encoder, encode_b: Encoder, results: Iterable[str] = tuple(RESULTS)) -> list[pa.Array]:
    """The columns of ``align_tokens`` for some texts."""
    a, b = encode_a(texts), encode_b(texts)
    expected = [b" " + t.encode() for t in texts]
    kept = np.array([t != "" for t in texts], bool) & _same_bytes(a, expected) & _same_bytes(b, expected)
    a, b = _only(a, kept), _only(b, kept)
    # running byte offsets over all texts; a text's last tokens end together, so no group goes beyond it
    both = shared_ends(*(np.cumsum(code.vocabulary.sizes[code.ids]) for code in (a, b)))
    groups = np.searchsorted(both.a, a.offsets)
    made = {
        "n_a": lambda: pa.array(np.diff(a.offsets)),
        "n_b": lambda: pa.array(np.diff(b.offsets)),
        "a_ids": lambda: _lists(a.ids, a.offsets),
        "b_ids": lambda: _lists(b.ids, b.offsets),
        "a_sizes": lambda: _lists(np.diff(both.a, prepend=-1).astype(np.int32), groups),
        "b_sizes": lambda: _lists(np.diff(both.b, prepend=-1).astype(np.int32), groups),
        "links": lambda: _lists(pa.StructArray.from_arrays([pa.array(a.ids[both.a]), pa.array(b.ids[both.b])], ["a", "b"]), groups),
        "groups": lambda: _group_writer(max(len(a.vocabulary.sizes), len(b.vocabulary.sizes))).write(a, b, both),
    }
    return [made[name]() for name in results]


def align_tokens(
    docs: DataFrame, encode_a: Encoder, encode_b: Encoder, text: str = "text", results: Iterable[str] = tuple(RESULTS)
) -> DataFrame:
    """Cut the tokens of every whole text into the smallest groups that cover the same bytes.

    Adds the named ``results``: a_ids and b_ids, the tokens of the text with a space before it, and their numbers n_a and n_b;
    a_sizes and b_sizes, how many tokens of each kind a group has; links, the tokens that end each group; and groups, all
    groups as text (``a1,a2|b1;a3|b2,b3``). All are empty or 0 where the text is null or empty, or where one of the tokenizers
    changes its bytes. All rows and other columns stay; columns of these names are replaced.
    """
    results = tuple(results)

    def prepare():
        return lambda texts: align([t or "" for t in texts.to_pylist()], encode_a, encode_b, results)

    schema = ", ".join(f"{name} {RESULTS[name]}" for name in results)
    return add_text_results(docs, schema, prepare, text, slice_bytes=SLICE_BYTES)


def score_links(aligned: DataFrame, key: str, common_part: float = COMMON_PART) -> DataFrame:
    """How often the linked pairs of each row of ``aligned`` (columns ``key`` and links) are linked in all rows.

    Columns: ``key``, n_links, n_best (links whose pair is the most frequent of its b token, ties included) and
    count_sum (the pairs' counts, added over the links). Rows without links are left out. ``aligned`` is read twice, so it
    should be a written table.

    A frequent pair occurs in most documents and would fill one task of a join. Such pairs are few by
    definition (``common_part`` of all links each), so their counts are broadcast; only the rest is shuffled.
    """
    spark = aligned.sparkSession
    links = aligned.select(key, F.explode("links").alias("link")).select(
        key, F.shiftleft(F.col("link.a").cast("long"), 32).bitwiseOR(F.col("link.b").cast("long")).alias("pair")
    )
    path = scratch_path(spark, "token-pairs")
    counted = links.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    best = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1))))
    counted.withColumn("is_best", F.col("n") == best).write.parquet(path)
    pairs = spark.read.parquet(path)
    least = (pairs.agg(F.sum("n")).first()[0] or 0) * common_part
    common, rare = F.broadcast(pairs.where(F.col("n") >= least)), pairs.where(F.col("n") < least)
    seldom = links.join(common, "pair", "left_anti").groupBy(key, "pair").agg(F.count(F.lit(1)).alias("times"))
    counts = links.withColumn("times", F.lit(1).cast("long")).join(common, "pair").unionByName(seldom.join(rare, "pair"))
    return counts.groupBy(key).agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two tokenizers aligned over every document: sizes, a digest of the groups, and how common the links are."""
    folder = os.environ["TOKENIZER_DIR"]
    encoders = byte_pair_encoder(f"{folder}/byte_bpe_50k.json"), piece_encoder(f"{folder}/piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    path = scratch_path(spark, "token-links")
    align_tokens(docs, *encoders, results=["n_a", "n_b", "groups", "links"]).select(
        "doc_id",
        "n_a",
        "n_b",
        F.size("links").cast("long").alias("n_groups"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
        "links",
    ).write.parquet(path)
    written = spark.read.parquet(path)
    scores = score_links(written.where(F.size("links") > 0), "doc_id")
    return written.drop("links").join(scores, "doc_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256"
    )
