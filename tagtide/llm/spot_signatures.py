"""Document fingerprints from spot signatures.

A spot is a common word (the anchor) and the chain of content words that follows it. Running text is
full of spots while lists, menus and boilerplate hold few, so the set of a text's signatures follows
its prose. A text with few anchors uses every word as one. The fingerprint is the sorted set of
signatures as hexadecimal text; two fingerprints are compared by the Jaccard likeness of their sets.

A null or empty text has an empty fingerprint; two empty fingerprints are alike (1), an empty and
another are not (0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.batches import add_text_results
from tagtide.llm.words import hash_words, mix, text_slices

#: Common words of English, German, French and Spanish that begin a spot.
ANCHORS = (
    "a an the is are was were be to of and or in on for by with that this it as from "
    "der die das den dem des ein eine ist sind war und oder zu von mit auf für im nicht "
    "le la les un une des du de et ou est sont dans pour par sur que qui avec "
    "el los las una y o es son en por para con del al se su"
)
#: Content words in a chain.
CHAIN = 2
#: A text with fewer anchors than this uses every word as an anchor.
FEW_ANCHORS = 8

_DIGITS = 8


class Fingerprinter:
    """Signature sets of whole batches of texts."""

    def __init__(self, anchors: str = ANCHORS, chain: int = CHAIN):
        self.chain = chain
        self.anchors = np.unique(hash_words(pa.array([*set(anchors.split())], pa.large_string())).hashes)
        self.near = np.zeros(1 << 16, bool)
        self.near[self.anchors & np.uint64(0xFFFF)] = True

    def _is_anchor(self, hashes: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.near[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.anchors, hashes[maybe]), len(self.anchors) - 1)
        out = np.zeros(len(hashes), bool)
        out[maybe] = self.anchors[place] == hashes[maybe]
        return out

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Distinct text number and signature, as one sorted number: the text in the upper half, the signature in the lower."""
        found = [np.zeros(0, np.uint64)]
        for at, part in text_slices(texts):
            words = hash_words(part)
            common = self._is_anchor(words.hashes)
            sums = np.concatenate(([0], np.cumsum(common)))
            few = np.diff(sums[words.offsets]) < FEW_ANCHORS
            sizes = np.diff(words.offsets)
            texts_of = np.repeat(np.arange(len(part)), sizes)
            begins = np.zeros(len(common) + 1, bool)
            begins[words.offsets[:-1]] = True
            content = np.flatnonzero(~common)
            spots = np.flatnonzero(common | begins[:-1] | few[texts_of])
            # the first content word after each anchor; a text's first word may be its own
            first = spots + 1 - sums[spots + 1]
            first -= (begins[:-1] & ~common)[spots]
            last = first + self.chain - 1
            spots, first = (x[last < len(content)] for x in (spots, first))
            whole = texts_of[content[first + self.chain - 1]] == texts_of[spots]
            spots, first = spots[whole], first[whole]
            hashes = np.zeros(len(first), np.uint64)
            for i in range(self.chain):
                hashes = mix(hashes + words.hashes[content[first + i]])
            keys = (texts_of[spots] + at).astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)
            found.append(np.unique(keys))
        return np.concatenate(found)


def as_strings(signatures: np.ndarray, n_texts: int) -> pa.Array:
    """Fingerprint of each text."""
    data = signatures.astype(np.uint32).astype(">u4").tobytes().hex().encode()
    texts = np.arange(n_texts + 1, dtype=np.uint64) << np.uint64(32)
    ends = np.searchsorted(signatures, texts).astype(np.int64) * _DIGITS
    strings = pa.LargeStringArray.from_buffers(n_texts, pa.py_buffer(ends), pa.py_buffer(data))
    return strings.cast(pa.string())


def likeness(a: np.ndarray, b: np.ndarray, n_texts: int) -> np.ndarray:
    """Jaccard likeness of each text's signatures in ``a`` and in ``b``."""
    def count(keys: np.ndarray) -> np.ndarray:
        return np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=n_texts)

    both = np.sort(np.concatenate((a, b)))
    shared = count(both[1:][both[1:] == both[:-1]])
    total = count(both) - shared
    return np.where(total == 0, 1.0, shared / np.maximum(total, 1))


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row."""
    def prepare():
        tool = Fingerprinter()
        return lambda texts: [as_strings(tool.signatures(texts), len(texts))]

    return add_text_results(docs, "fingerprint string", prepare, text)


def alike_fingerprints(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints (``a < b``) with at least the likeness ``threshold``, from rows of ``fingerprint``.

    Fingerprints are first made distinct, so copies add no pairs. Sets are partitioned by length: those
    that can reach the threshold lie in the same or the next partition. Of each set only the rarest
    signatures are joined, as many as two sets so alike must have one of in common, and pairs whose lengths
    rule them out are pruned before the sets are compared.
    """
    # sets alike to the threshold differ in length by less than one partition
    sets = (
        prints.select("fingerprint").where("fingerprint != ''").distinct()
        .withColumn("key", F.xxhash64("fingerprint"))
        .withColumn("size", (F.length("fingerprint") / _DIGITS).cast("int"))
        .withColumn("part", F.floor(F.log(F.col("size")) / F.lit(float(-np.log(threshold))) + 1e-9).cast("int"))
    )
    spots = sets.select(
        "key", "size", "part",
        F.explode(F.expr(f"transform(sequence(0, size - 1), i -> substring(fingerprint, i * {_DIGITS} + 1, {_DIGITS}))"))
        .alias("signature"),
    )
    common = spots.groupBy("signature").agg(F.count("*").alias("texts"))
    order = Window.partitionBy("key").orderBy("texts", "signature")
    rare = (
        spots.join(common, "signature").withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1)
        .where("texts > 1")
    )
    left = rare.select("signature", F.col("part").alias("at"), F.col("key").alias("a"), F.col("size").alias("size_a"))
    right = rare.select("signature", F.explode(F.expr("array(part, part - 1, part + 1)")).alias("at"), F.col("key").alias("b"), F.col("size").alias("size_b"))
    pairs = (
        left.join(right, ["signature", "at"]).where("a < b")
        .where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9)
        .select("a", "b").distinct()
    )
    texts = sets.select("key", "fingerprint")
    split = r"transform(sequence(0, int(length({0}) / 8) - 1), i -> substring({0}, i * 8 + 1, 8))"
    shared = F.size(F.array_intersect(F.expr(split.format("fa")), F.expr(split.format("fb"))))
    return (
        pairs.join(texts.toDF("a", "fa"), "a").join(texts.toDF("b", "fb"), "b")
        .withColumn("shared", shared)
        .withColumn("likeness", F.col("shared") / ((F.length("fa") + F.length("fb")) / _DIGITS - F.col("shared")))
        .where(F.col("likeness") >= threshold)
        .select(F.least("fa", "fb").alias("a"), F.greatest("fa", "fb").alias("b"), "likeness")
    )
