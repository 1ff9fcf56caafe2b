"""Secrets in texts, also inside encoded and compressed parts.

A worklist starts with the text itself. Each layer is scanned, and what can be decoded in it (URL
escapes, Unicode escapes, base64, compressed data) becomes a further layer, until nothing new
appears; a layer seen before at the same place is not scanned again, so cyclic data ends. Findings in inner
layers get the span of the original text that holds them, once for each place. Positions count code points, ends are exclusive.

Base64 that is wrapped into lines is decoded line by line and also as a whole, so a secret across a line break
is found; one that a break cuts may be listed for its first line too. Decoded data is read as UTF-8 and, if it
holds zero bytes, as UTF-16; what can't be read is replaced.

A null or empty text has no secrets. Rows and other columns are kept; a column named ``secrets`` is replaced.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.batches import add_text_results

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 over several lines; the last line ends where its run ends.
_WRAPPED = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:\r?\n[A-Za-z0-9+/_-]++(?![ \t]+\S))+")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
#: What a text must hold to be worth scanning; it lets through every text that the patterns above match.
_WORTH_SCANNING = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
    r"|%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|[A-Za-z0-9+/_\-]{16}"
)

#: Decompressed data is scanned in pieces of this many bytes, each with the end of the piece before it.
PIECE_BYTES = 1 << 24
OVERLAP_CHARS = 4096


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    layers: str


class _Part(NamedTuple):
    """A stretch of a layer: where it begins there, and its span in the original text."""

    at: int
    start: int
    end: int
    verbatim: bool


class _Layer(NamedTuple):
    text: str
    parts: list[_Part]
    layers: tuple[str, ...]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        first = self.parts[bisect_right(self.parts, start, key=lambda p: p.at) - 1]
        last = self.parts[bisect_right(self.parts, end - 1, key=lambda p: p.at) - 1]
        return (
            first.start + (start - first.at) * first.verbatim,
            last.start + end - last.at if last.verbatim else last.end,
        )

    def cut(self, start: int, end: int) -> Iterator[_Part]:
        """The parts between two places, the first one shortened to begin there."""
        first = bisect_right(self.parts, start, key=lambda p: p.at) - 1
        until = bisect_right(self.parts, end - 1, key=lambda p: p.at)
        for p in self.parts[first:until]:
            skipped = max(start - p.at, 0)
            yield _Part(p.at + skipped, p.start + skipped * p.verbatim, p.end, p.verbatim)

    def places(self) -> tuple[_Part, ...]:
        """The parts, with neighbours that stand for the same span taken as one."""
        return tuple(p for i, p in enumerate(self.parts) if not i or p.verbatim or p[1:] != self.parts[i - 1][1:])


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= MIN_ASSIGNED:
            yield "assign", *m.span()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def _unescape(layer: _Layer, name: str, pattern: re.Pattern, decode: Callable[[str], str]) -> Iterator[_Layer]:
    """The whole layer with its escapes replaced."""
    pieces, parts, at, done = [], [], 0, 0

    def add(piece: str, start: int, end: int, verbatim: bool) -> None:
        nonlocal at
        if piece:
            if verbatim:
                parts.extend(p._replace(at=at + p.at - start) for p in layer.cut(start, end))
            else:
                parts.append(_Part(at, *layer.origin(start, end), False))
            pieces.append(piece)
            at += len(piece)

    for m in pattern.finditer(layer.text):
        add(layer.text[done : m.start()], done, m.start(), True)
        add(decode(m[0]), m.start(), m.end(), False)
        done = m.end()
    if parts:
        add(layer.text[done:], done, len(layer.text), True)
        yield _Layer("".join(pieces), parts, (*layer.layers, name))


def _from_url(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _from_unicode(run: str) -> str:
    units = (int(x[1:], 16) for x in run.split("\\")[1:])
    return b"".join(u.to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")


def _decompressor(data: bytes):
    if data[:2] == b"\x1f\x8b":
        return "gzip", zlib.decompressobj(31)
    if len(data) > 2 and data[0] == 0x78 and (data[0] * 256 + data[1]) % 31 == 0:
        return "zlib", zlib.decompressobj()
    if data[:3] == b"BZh":
        return "bzip2", bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return "xz", lzma.LZMADecompressor()
    return None


def _decompressed(name: str, tool, data: bytes) -> Iterator[bytes]:
    """Pieces of bounded size; damaged data gives what comes before the damage."""
    try:
        while True:
            piece = tool.decompress(data, PIECE_BYTES)
            if piece:
                yield piece
            if tool.eof:
                return
            data = tool.unconsumed_tail if name in ("gzip", "zlib") else b""
            if not piece and not data:
                return
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def _decoders(data: bytes) -> list[codecs.IncrementalDecoder]:
    names = ("utf-8", "utf-16-le", "utf-16-be") if b"\0" in data else ("utf-8",)
    return [codecs.getincrementaldecoder(name)("replace") for name in names]


def _decode_base64(run: str) -> bytes:
    run = run.replace("-", "+").replace("_", "/")
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _unpack(layer: _Layer, data: bytes, start: int, end: int) -> Iterator[_Layer]:
    """Texts of the compressed data that stands between two places of a layer."""
    name, tool = _decompressor(data)
    place = [_Part(0, *layer.origin(start, end), False)]
    decoders = _decoders(b"\0")
    tails = [""] * len(decoders)
    for piece in _decompressed(name, tool, data):
        for i, decoder in enumerate(decoders):
            text = tails[i] + decoder.decode(piece)
            if not i or b"\0" in piece:
                yield _Layer(text, place, (*layer.layers, "base64", name))
            tails[i] = text[-OVERLAP_CHARS:]


def _from_base64(layer: _Layer) -> Iterator[_Layer]:
    for m in _BASE64.finditer(layer.text):
        data = _decode_base64(m[0].rstrip("="))
        if _decompressor(data):
            yield from _unpack(layer, data, *m.span())
        else:
            place = [_Part(0, *layer.origin(*m.span()), False)]
            for decoder in _decoders(data):
                yield _Layer(decoder.decode(data, True), place, (*layer.layers, "base64"))


def _from_wrapped_base64(layer: _Layer) -> Iterator[_Layer]:
    for m in _WRAPPED.finditer(layer.text):
        lines = [x.span() for x in _LINE.finditer(layer.text, *m.span())]
        padding = len(layer.text[m.end() : m.end() + 2]) - len(layer.text[m.end() : m.end() + 2].lstrip("="))
        lines[-1] = lines[-1][0], m.end() + padding
        run = "".join(layer.text[a:b] for a, b in lines).rstrip("=")
        before = [0, *accumulate(b - a for a, b in lines)][:-1]
        for (start, _), at in zip(lines[:-1], before, strict=False):
            if _decompressor(_decode_base64(run[at : at + 16])):
                yield from _unpack(layer, _decode_base64(run[at:]), start, lines[-1][1])
        # the data may begin at any line, and its bytes are only aligned with that line
        for first in {at % 4: i for i, at in reversed([*enumerate(before[:-1])])}.values():
            data = _decode_base64(run[before[first] :])
            edges = [-(-3 * (at - before[first]) // 4) for at in before[first:]] + [len(data)]
            for decoder in _decoders(data):
                pieces, parts, at = [], [], 0
                for line, a, b in zip(lines[first:], edges, edges[1:], strict=False):
                    if piece := decoder.decode(data[a:b], b >= len(data)):
                        pieces.append(piece)
                        parts.append(_Part(at, *layer.origin(*line), False))
                        at += len(piece)
                yield _Layer("".join(pieces), parts, (*layer.layers, "base64"))


def find_secrets(text: str) -> list[Finding]:
    """All secrets of a text, sorted by start and kind; those of the text itself have no layers."""
    found: dict[tuple[str, int, int], Finding] = {}
    seen: set[tuple[bytes, tuple[_Part, ...]]] = set()
    work = [_Layer(text, [_Part(0, 0, len(text), True)], ())] if text else []
    while work:
        layer = work.pop()
        key = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), layer.places()
        if not layer.text or key in seen:
            continue
        seen.add(key)
        for kind, start, end in _matches(layer.text):
            span = layer.origin(start, end)
            found.setdefault((kind, *span), Finding(kind, *span, "+".join(layer.layers)))
        work += _unescape(layer, "url", _URL, _from_url)
        work += _unescape(layer, "unicode", _UNICODE, _from_unicode)
        work += _from_base64(layer)
        work += _from_wrapped_base64(layer)
    return sorted(found.values(), key=lambda f: (f.start, KINDS.index(f.kind), f.end))


_FINDINGS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layers", pa.string())])
)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of kind, start, end and the layers that were opened to find it."""

    def scan(texts: pa.Array) -> list[pa.Array]:
        worth = pc.fill_null(pc.match_substring_regex(texts, _WORTH_SCANNING), False)
        rows = [
            [f._asdict() for f in find_secrets(t.as_py())] if w else []
            for t, w in zip(texts, worth.to_pylist(), strict=True)
        ]
        return [pa.array(rows, _FINDINGS)]

    return add_text_results(
        docs, "secrets array<struct<kind:string,start:int,end:int,layers:string>>", lambda: scan, text
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document, counted by kind and digested for comparison."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    plain = "filter(secrets, s -> s.layers = '')"
    return scan_secrets(docs).select(
        "doc_id",
        *(F.expr(f"cast(size(filter({plain}, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(listed.format(plain)), 256).alias("base_sha256"),
        F.expr(listed.format("secrets")).alias("spans"),
        F.expr("size(secrets) - size(filter(secrets, s -> s.layers = ''))").alias("n_encoded"),
    )
