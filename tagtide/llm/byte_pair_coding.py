"""Encode texts into byte-pair tokens and back, with a vocabulary read from a tokenizer file.

Words repeat, so each task merges a distinct word once. The new words of a slice of texts lie in one
array of symbols. Short words are merged side by side: each step merges the pair of the lowest rank in every word.
Long words would take many such steps, so they have an index from each pair of neighbouring symbols to all its positions.
Pairs are taken in ascending order of rank: every position of the pair is merged, and the pairs that begin or end
there move to the lists of their new ranks. A merge only makes pairs of later ranks, so one pass is enough.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tagtide.llm.batches import add_text_results
from tagtide.llm.words import mix, run_hashes, running_sums, text_slices

#: Distinct words that a task remembers, and their tokens; it starts anew when they are more.
MAX_WORDS = 200_000
MAX_WORD_TOKENS = 2_000_000
#: Words of at most this many bytes are merged side by side.
SHORT_WORD = 32

_SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)
_AFTER_QUOTE = [[ord(c) for c in x] for x in ("s", "t", "m", "d", "re", "ve", "ll")]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordSplitter:
    """Cuts texts into words: letters, digits or other signs with one space before, English endings, white space.

    What counts as a letter, digit or space is asked of the tokenizers library once for each character.
    """

    def __init__(self):
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._pieces = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def _kind_of(self, char: str) -> int:
        for kind, other in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._pieces.pre_tokenize_str(other + char)) == 1:
                return kind
        return _SPACE

    def starts(self, chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where words begin in the code points ``chars`` of texts that begin at ``texts``."""
        kinds = self._kinds[chars]
        if (kinds == _UNKNOWN).any():
            for char in np.unique(chars[kinds == _UNKNOWN]):
                self._kinds[char] = self._kind_of(chr(char))
            kinds = self._kinds[chars]
        n = len(chars)
        first = np.zeros(n + 1, bool)
        first[texts] = True
        changes = np.ones(n + 1, bool)
        changes[1:n] = kinds[1:] != kinds[:-1]
        changes |= first
        # the last white space before a word stands alone, or belongs to the word if it is a plain space
        is_space = kinds == _SPACE
        before_word = np.zeros(n + 1, bool)
        before_word[: n - 1] = is_space[:-1] & ~is_space[1:] & ~first[1:n]
        joined = np.zeros(n + 1, bool)
        joined[1:n] = before_word[: n - 1] & (chars[:-1] == 32)
        begins = (changes & ~joined) | before_word
        quotes = np.flatnonzero((chars == 39) & changes[:n] & ~joined[:n])
        padded = np.concatenate((chars, [0, 0, 0]))
        ends_text = np.concatenate((first, [True, True]))
        for ending in _AFTER_QUOTE:
            size = len(ending)
            match = quotes
            for i, char in enumerate(ending, 1):
                match = match[(padded[match + i] == char) & ~ends_text[match + i]]
            begins[match + 1] = False
            begins[match + 1 + size] = True
        return np.flatnonzero(begins[:n])


class WordTokens:
    """The tokens of the words met so far. ``encode`` turns new words into their tokens, in one array, and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[int, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def look_up(self, text: str, chars: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in one array, and offsets that cut it into words.

        ``chars`` are the code points of ``text``, and a word begins at each of ``starts``, the first of which is 0.
        """
        row = self._word_rows(text, chars, starts)
        n = np.diff(self._offsets)[row]
        total = np.concatenate(([0], np.cumsum(n)))
        return self._ids[np.arange(total[-1]) + np.repeat(self._offsets[row] - total[:-1], n)], total

    def _word_rows(self, text: str, chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The row of each word among the words met so far; new ones are encoded together."""
        ends = np.append(starts[1:], len(chars))
        hashes = run_hashes(running_sums(mix(chars.astype(np.uint64) + np.uint64(1))), starts, ends - starts)
        distinct, example, row = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._rows) > MAX_WORDS or len(self._ids) > MAX_WORD_TOKENS:
            self._forget()
        known = self._rows
        new = [i for i, h in enumerate(distinct.tolist()) if h not in known]
        if new:
            at = example[new]
            tokens, counts = self._encode([text[i:j] for i, j in zip(starts[at].tolist(), ends[at].tolist())])
            for h in distinct[new].tolist():
                known[h] = len(known)
            self._ids = np.concatenate((self._ids, tokens))
            self._offsets = np.concatenate((self._offsets, self._offsets[-1] + np.cumsum(counts)))
        return np.fromiter(map(known.__getitem__, distinct.tolist()), np.int64, len(distinct))[row]


class BytePairCoder:
    """The vocabulary of a byte-level tokenizer file, and the words merged so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        value = {s: b for b, s in enumerate(symbols)}
        self._byte_ids = np.array([ids[s] for s in symbols], np.int32)
        self._merges: list[tuple[int, int, int]] = []
        made = {*self._byte_ids.tolist()}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = ids[left], ids[right], ids[left + right]
            if a not in made or b not in made or whole in made:
                raise ValueError(f"merge {rank} isn't made of earlier tokens, so ranks can't be applied in order")
            made.add(whole)
            self._merges.append((a, b, whole))
        self._ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self._merges)}
        keys = np.array([a << 32 | b for a, b, _ in self._merges], np.int64)
        self._pair_ranks = np.argsort(keys)
        self._pair_keys = keys[self._pair_ranks]
        self._wholes = np.array([whole for _, _, whole in self._merges], np.int32)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in ids.items():
            self.token_bytes[i] = bytes(value[c] for c in token) if i not in added.values() else token.encode()
        for token, i in added.items():
            self.token_bytes[i] = token.encode()
        self.special = added
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._splitter = WordSplitter()
        self._words = WordTokens(lambda words: self.merge_words([w.encode() for w in words]))

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in one array, and how many each word has."""
        is_short = np.fromiter(map(len, words), np.int64, len(words)) <= SHORT_WORD
        parts = []
        for merge, chosen in ((self._merge_short, is_short), (self._merge_long, ~is_short)):
            at = np.flatnonzero(chosen)
            if len(at):
                tokens, counts = merge([words[i] for i in at.tolist()])
                parts.append((tokens, np.repeat(at, counts)))
        tokens, owner = (np.concatenate(x) for x in zip(*parts))
        return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _ranks_at(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each of ``at``; the number of merges if it can't be merged."""
        keys = symbols[at].astype(np.int64) << 32 | symbols[at + 1]
        found = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where((self._pair_keys[found] == keys) & (symbols[at + 1] >= 0), self._pair_ranks[found], len(self._merges))

    def _merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        # a separator after each word keeps pairs from going beyond it
        symbols = np.insert(self._byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.cumsum(sizes - 1), -1)
        owner, ranks = np.repeat(np.arange(len(words)), sizes), np.full(len(symbols), len(self._merges))
        ranks[:-1] = self._ranks_at(symbols, np.arange(len(symbols) - 1))
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(owner))))
            is_open = lowest < len(self._merges)
            done.append((symbols[~is_open], owner[~is_open]))
            symbols, owner, ranks, lowest = (x[is_open] for x in (symbols, owner, ranks, lowest))
            at = np.flatnonzero(ranks == lowest)
            # of overlapping pairs, as in a run of one letter, every other one is merged
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))) % 2 == 0]
            symbols[at] = self._wholes[ranks[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, owner, ranks = symbols[left], owner[left], ranks[left]
            at -= np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                ranks[changed] = self._ranks_at(symbols, changed)
        symbols, owner = (np.concatenate(x) for x in zip(*done))
        owner, symbols = owner[symbols >= 0], symbols[symbols >= 0]
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _merge_long(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # a separator after each word keeps pairs from going beyond it
        flat = np.insert(self._byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.cumsum(sizes), -1)
        positions = self._index_pairs(flat)
        symbols = flat.tolist()
        following = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        rank_of = self._ranks.get
        active = list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, whole = self._merges[rank]
            for at in sorted(positions.pop(rank)):
                second = following[at]
                if symbols[at] != left or symbols[second] != right:
                    continue  # an overlapping merge took one of the two
                symbols[at], symbols[second] = whole, -2
                after = following[at] = following[second]
                before[after] = at
                for start, pair in ((before[at], (symbols[before[at]], whole)), (at, (whole, symbols[after]))):
                    made = rank_of(pair)
                    if made is None:
                        continue
                    if made in positions:
                        positions[made].append(start)
                    else:
                        positions[made] = [start]
                        heapq.heappush(active, made)
        merged = np.array(symbols, np.int32)
        ends = np.cumsum(merged >= 0)[np.flatnonzero(merged == -1)]
        return merged[merged >= 0], np.diff(ends, prepend=0)

    def _index_pairs(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """The positions of every pair of neighbours that can be merged, by the pair's rank."""
        keys = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        found = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        at = np.flatnonzero((self._pair_keys[found] == keys) & (symbols[:-1] >= 0) & (symbols[1:] >= 0))
        ranks = self._pair_ranks[found[at]]
        order = np.argsort(ranks, kind="stable")
        distinct, first = np.unique(ranks[order], return_index=True)
        places = at[order].tolist()
        bounds = [*first.tolist(), len(places)]
        return {rank: places[i:j] for rank, i, j in zip(distinct.tolist(), bounds, bounds[1:])}

    def encode(self, texts: list[str], special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in one array, and the offsets that cut it into texts.

        Names of special tokens inside a text become those tokens, unless ``special`` is false.
        """
        pieces, owner, fixed = [], [], []
        for i, text in enumerate(texts):
            parts = self._special.split(text) if special and self._special and self._special.search(text) else (text,)
            for k, part in enumerate(parts):
                if part:
                    pieces.append("" if k % 2 else part)
                    fixed.append(self.special[part] if k % 2 else -1)
                    owner.append(i)
        fixed, owner = np.array(fixed, np.int32), np.array(owner, np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        joined = "".join(pieces)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        counts = np.where(fixed >= 0, 1, 0)
        ids = np.zeros(0, np.int32)
        if len(chars):
            starts = self._splitter.starts(chars, bounds[:-1][lengths > 0])
            ids, total = self._words.look_up(joined, chars, starts)
            counts = counts + np.diff(total[np.searchsorted(starts, bounds)])
        piece_ends = np.cumsum(counts)
        out = np.empty(piece_ends[-1] if len(counts) else 0, np.int32)
        is_fixed = np.zeros(len(out), bool)
        is_fixed[piece_ends[fixed >= 0] - 1] = True
        out[is_fixed], out[~is_fixed] = fixed[fixed >= 0], ids
        ends = np.concatenate(([0], piece_ends))[np.searchsorted(owner, np.arange(len(texts) + 1))]
        return out, ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of tokens; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_coder(path: str) -> BytePairCoder:
    """The coder of a file, kept by each Python worker."""
    return BytePairCoder(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids", read_back: str | None = None) -> DataFrame:
    """Add the column ``ids`` with the tokens of every whole text; a null or empty text has none.

    ``path`` names a byte-level tokenizer file that every executor can read. ``read_back`` names a further column
    for the text decoded from these tokens, as a check that needs no second pass. All rows and other columns
    stay; columns of the same names are replaced.
    """

    def prepare():
        coder = load_coder(path)

        def run(texts: pa.Array) -> list[pa.Array]:
            values, offsets, decoded = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
            for _, part in text_slices(texts):
                tokens, ends = coder.encode(part.to_pylist())
                values.append(tokens)
                offsets.append(ends[1:] + offsets[-1][-1])
                if read_back:
                    decoded.extend(coder.decode(tokens[i:j]) for i, j in zip(ends, ends[1:]))
            columns = [pa.ListArray.from_arrays(pa.array(np.concatenate(offsets), pa.int32()), np.concatenate(values))]
            return [*columns, pa.array(decoded, pa.string())] if read_back else columns

        return run

    schema = f"`{ids}` array<int>" + (f", `{read_back}` string" if read_back else "")
    return add_text_results(docs, schema, prepare, text)


def decode_tokens(docs: DataFrame, path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the column ``text`` with the text of the tokens ``ids``; null gives an empty text."""

    def prepare():
        coder = load_coder(path)
        return lambda tokens: [pa.array([coder.decode(x.values.to_numpy()) if x.is_valid else "" for x in tokens], pa.string())]

    return add_text_results(docs, f"`{text}` string", prepare, ids)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path, read_back="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
