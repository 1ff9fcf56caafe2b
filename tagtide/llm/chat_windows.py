"""Conversations formatted as training windows of a limited number of tokens.

A conversation is cut at turns. Every window begins with the system turn and repeats a limited
stretch of the turns before it; then come the turns that are new. The loss mask covers the new
assistant texts only, so each of them is trained on once. Where the system turn and the next new turn
exceed the budget together, that window goes without the system turn; later ones have it again.

A turn is written as ``<|turn|>role<|text|>text<|end|>`` and a line break, and its tokens are those of all this. The
line break keeps tokens from reaching into the next turn, so that turns add up to the window. Control strings inside roles and texts are
broken up by a backslash, and backslashes are doubled; ``read_turns`` undoes this exactly.

Nulls count as empty strings. Turns are taken in the order of turn, role and text; repeated rows are
kept. A turn longer than the budget fills a window of its own, whole. Other columns are left out.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = re.compile(r"<(?=\||/?s>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(\\?)")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

#: Split pattern of the rank files that ``TokenCounter`` reads.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = (
    "conv_id long, window int, text string, n_tokens long, n_repeated int, loss array<struct<start:int,end:int>>"
)
_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_tokens", pa.int64()),
    ("n_repeated", pa.int32()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_turn(role: str, text: str) -> str:
    """A turn of a window, from escaped role and text."""
    return f"<|turn|>{role}<|text|>{text}<|end|>\n"


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a window."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]


class TokenCounter:
    """Counts the tokens of a text with the byte-pair ranks of a vocabulary file.

    The file is read once where the counter is made; tasks get its content.
    """

    #: Longer texts are counted in pieces, which can only raise the count.
    PIECE_CHARS = 4096

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = None

    def __getstate__(self):
        return {"ranks": self.ranks, "encoding": None}

    def __call__(self, text: str) -> int:
        if self.encoding is None:
            import tiktoken

            self.encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        pieces = range(0, len(text), self.PIECE_CHARS)
        return sum(len(self.encoding.encode_ordinary(text[i : i + self.PIECE_CHARS])) for i in pieces)


class _Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def _windows(turns: Iterable[_Turn], budget: int, history: int) -> Iterator[tuple[list[_Turn], int]]:
    """Turns of each window, and how many of them are repeated. Holds one window at a time."""
    system: list[_Turn] = []
    window: list[_Turn] = []
    repeated = used = 0
    for turn in turns:
        if len(window) > repeated and used + turn.tokens > budget:
            yield window, repeated
            kept = system if turn.tokens + sum(s.tokens for s in system) <= budget else []
            room = min(history, budget - turn.tokens - sum(s.tokens for s in kept))
            earlier = window[len(system) :] if window[: len(system)] == system else window
            # tokens from each earlier turn to the end of the window, by prefix sums
            sums = [*accumulate((t.tokens for t in earlier), initial=0)]
            first = bisect_left(sums, sums[-1] - max(room, 0))
            window = [*kept, *earlier[first:]]
            repeated, used = len(window), sum(t.tokens for t in window)
        if not window and not system and turn.role == "system":
            system = [turn]
        window.append(turn)
        used += turn.tokens
    if len(window) > repeated:
        yield window, repeated


def _written(conv_id: int, number: int, window: list[_Turn], repeated: int) -> dict:
    pieces, loss, at = [], [], 0
    for i, turn in enumerate(window):
        pieces.append(write_turn(turn.role, turn.text))
        at += len(pieces[-1])
        if i >= repeated and turn.role == "assistant":
            end = at - len("<|end|>\n")
            loss.append({"start": end - len(turn.text), "end": end})
    return {
        "conv_id": conv_id, "window": number, "text": "".join(pieces), "n_tokens": sum(t.tokens for t in window),
        "n_repeated": repeated, "loss": loss,
    }


def format_conversations(
    conversations: DataFrame, count_tokens: Callable[[str], int], budget: int = 2048, history: int = 512
) -> DataFrame:
    """Windows of at most ``budget`` tokens, with at most ``history`` tokens of earlier turns, from rows of
    ``conv_id, turn, role, text``.

    Rows are sorted by Spark and read as a stream, so a very long conversation needs no more memory
    than one window. ``loss`` spans count code points of ``text``.
    """
    spark = conversations.sparkSession
    shared = spark.sparkContext.broadcast(count_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        done: list[dict] = []
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            turns = (_Turn(r, t, count(write_turn(r, t))) for r, t in ((escape(r), escape(t)) for _, r, t in own))
            for number, (window, repeated) in enumerate(_windows(turns, budget, history)):
                done.append(_written(conv_id, number, window, repeated))
                if len(done) == 500:
                    yield pa.RecordBatch.from_pylist(done, _ARROW)
                    done = []
        yield pa.RecordBatch.from_pylist(done, _ARROW)

    text = {c: F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")}
    return (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text["role"], text["text"])
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn").mapInArrow(run, SCHEMA)
    )
