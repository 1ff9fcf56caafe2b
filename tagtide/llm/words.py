"""Word spans and hashes of whole text batches, computed on byte arrays.

``hash_words`` turns a batch of texts into one flat array of 64-bit word hashes plus the
offsets that cut it into documents, so that the operators work on arrays instead of looping
over words. Equal words have equal hashes in every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

_is_white = np.zeros(256, bool)
_is_white[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that belong to a word when words are what white space separates.
TOKEN_BYTES = ~_is_white
#: Bytes that belong to a word when words are letters, digits and _; bytes past ASCII count as letters.
LETTER_BYTES = np.array([b > 127 or chr(b).isalnum() or b == 95 for b in range(256)])


class Words(NamedTuple):
    """The words of a slice of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; the words of text
    ``d`` are ``offsets[d]`` up to ``offsets[d + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words at ``at``, equal to that of a word of these bytes."""
        first = self.starts[at]
        return mix((self.sums[first + size] - self.sums[first]) * _cached_powers("down", _INVERSE, len(self.data))[first])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_power_cache: dict[str, np.ndarray] = {}


def _cached_powers(name: str, base: int, n: int) -> np.ndarray:
    """Powers of ``base``; one slice's worth stays in memory, longer runs are made when needed."""
    if n > 2 * SLICE_BYTES:
        return _powers(base, n)
    if name not in _power_cache:
        _power_cache[name] = _powers(base, 2 * SLICE_BYTES)
    return _power_cache[name][:n]


def text_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of bounded size, each with the row it begins at. A null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + slice_bytes, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def hash_words(texts: pa.Array, word_bytes: np.ndarray = LETTER_BYTES, lower: bool = True) -> Words:
    """Hash every word of a slice of texts (see ``text_slices``)."""
    if lower:
        texts = pc.utf8_lower(texts)
    ended = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    _, bounds, data = ended.buffers()
    bounds = np.frombuffer(bounds, np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    inside = np.concatenate(([False], word_bytes[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _cached_powers("up", _ODD, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _cached_powers("down", _INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, bounds - bounds[0]), starts, ends, data, sums)


def hash_windows(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Hash of the ``size`` consecutive words that begin at each word; there are ``size - 1`` fewer.

    Windows that cross from one document into the next are included; see ``window_offsets``.
    """
    n = max(0, len(hashes) - size + 1)
    out, factor = np.zeros(n, np.uint64), np.uint64(_ODD + 2 * seed)
    for i in range(size):
        out *= factor
        out += hashes[i : i + n]
    return mix(out)


def running_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` takes the hash of any run of words."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _cached_powers("up", _ODD, len(hashes)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words that begin at each of ``first``, whatever the size."""
    return mix((sums[first + size] - sums[first]) * _cached_powers("down", _INVERSE, len(sums))[first])


def document_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window that lies within one document, and offsets of the documents in that list."""
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], counts)
    return first, offsets


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each group, given the groups' sizes."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
