"""Find credentials in texts, also inside layers of encoding."""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from leadlake.llm.batches import map_texts

KINDS = ("assign", "access", "hex")
#: Bytes of a compressed value's contents that are scanned at a time, and how many of them the next piece repeats.
PIECE, REPEATED = 1 << 24, 1 << 20
#: Lines of a wrapped value that are tried first for a compressed value.
TRIED = 32

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: An escape, also one whose own first character was escaped any number of times.
_ESCAPE = re.compile(r"%(?:25)*[0-9A-Fa-f]{2}|\\u(?:005[Cc]u)*[0-9A-Fa-f]{4}|\\x(?:5[Cc]x)*[0-9A-Fa-f]{2}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]{16,}+)*+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)?+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]++={0,2}")
#: How compressed data begins in base64.
_PACKED = re.compile("H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]|Qlpo|[/_]Td6")
_UNFOLD = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"\x78": zlib.decompressobj, b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor}


class Layer(NamedTuple):
    """A text and where in the original each of its characters starts and ends."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def original(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of what looks like a credential in a text as it stands."""
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 8:
            yield "assign", *m.span()
    for m in _ACCESS.finditer(text):
        if len(m[0]) >= 16:
            yield "access", *m.span()
    for m in _HEX.finditer(text):
        yield "hex", *m.span()


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """The whole text with its URL and Unicode escapes resolved, if it has any.

    Each escape becomes one character. Escaped UTF-8 thus stays apart as bytes, which makes no
    difference to credentials, as they are ASCII.
    """
    if not _ESCAPE.search(layer.text):
        return
    kept = np.ones(len(layer.text), bool)
    for m in _ESCAPE.finditer(layer.text):
        kept[m.start() + 1:m.end()] = False
    first = np.flatnonzero(kept)
    last = np.append(first[1:], len(kept)) - 1
    text = _ESCAPE.sub(lambda m: chr(int(m[0][-4 if m[0][1] == "u" else -2:], 16)), layer.text)
    yield Layer(text, layer.starts[first], layer.ends[last])


def _values(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines of each base64 value: every line alone, and consecutive lines as one wrapped value.

    Other text may stand before a wrapped value, so it is taken from the first line at each of the
    four alignments, and from each line in which compressed data begins, as far as that goes.
    """
    for m in _BASE64.finditer(text):
        lines, size, aligned = [p.span() for p in _LINE.finditer(text, *m.span())], 0, set()
        yield from ([line] for line in lines)
        for i, (start, end) in enumerate(lines[:-1]):
            if size % 4 not in aligned:
                aligned.add(size % 4)
                yield lines[i:]
            elif _PACKED.match(text, start) and (taken := _packed_lines(text, lines, i)):
                yield lines[i:i + taken]
            size += end - start


def _packed_lines(text: str, lines: list[tuple[int, int]], first: int) -> int:
    """How many lines hold the compressed value that begins in line ``first``, or somewhat more; 0 if none begins there."""
    count = TRIED
    while True:
        data = _decoded(text, lines[first:first + count])
        used = 0
        for _, used in _unpacked(data):
            pass
        if not used or used < len(data) or first + count >= len(lines):
            return count if used else 0
        count *= 8


def _decoded(text: str, lines: list[tuple[int, int]]) -> bytes:
    value = "".join(text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(value[:len(value) - (len(value) % 4 == 1)] + "==")


def _unpacked(data: bytes) -> Iterator[tuple[bytes, int]]:
    """The contents of compressed data, piece by piece, and how many bytes have been read for them; nothing if it isn't any."""
    unfold = next((start() for mark, start in _UNFOLD.items() if data.startswith(mark)), None)
    rest, last = data, b""
    while unfold and not unfold.eof:
        try:
            piece = unfold.decompress(rest, PIECE)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            return
        if not piece:
            return
        rest = getattr(unfold, "unconsumed_tail", b"")
        yield last + piece, len(data) - len(rest) - len(unfold.unused_data)
        last = piece[-REPEATED:]


def _unfolded(layer: Layer) -> Iterator[Layer]:
    """The contents of base64 values, decompressed if they are compressed, with a character for each byte."""
    for lines in _values(layer.text):
        data = _decoded(layer.text, lines)
        if not data:
            continue
        at, bits = np.concatenate([np.arange(a, b, dtype=np.int32) for a, b in lines]), 8 * np.arange(len(data))
        starts, ends = layer.starts[at[bits // 6]], layer.ends[at[(bits + 7) // 6]]
        ends[-1] = layer.ends[lines[-1][1] - 1]  # with what pads the value
        packed = False
        for piece, used in _unpacked(data):
            packed = True
            yield Layer(piece.decode("latin-1"), np.broadcast_to(starts[0], len(piece)), np.broadcast_to(ends[used - 1], len(piece)))
        if not packed:
            yield Layer(data.decode("latin-1"), starts, ends)


def _layers(layer: Layer) -> Iterator[Layer]:
    """What one step of decoding makes of a layer."""
    return chain(_unescaped(layer), _unfolded(layer))


def _add(spans: list[tuple[int, int, bool]], start: int, end: int) -> None:
    """Put an encoded find among those of its kind, which are in order and don't overlap.

    It takes the place of encoded ones that lie within it, and gives way to all others that it meets.
    """
    first, last = bisect_right(spans, start, key=lambda s: s[1]), bisect_left(spans, end, key=lambda s: s[0])
    if all(encoded and start <= a and b <= end for a, b, encoded in spans[first:last]):
        spans[first:last] = [(start, end, True)]


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was encoded, for each credential, by start and then kind.

    A worklist holds the layers being decoded. Each new layer is scanned and joins it, until nothing
    new turns up; one seen before at the same place isn't taken again. A layer is made only
    when its turn comes, so few are in memory at once. A find in a decoded layer covers the
    characters it was decoded from.
    """
    found: dict[str, list[tuple[int, int, bool]]] = {kind: [] for kind in KINDS}
    for kind, start, end in scan(text):
        found[kind].append((start, end, False))
    places, seen = np.arange(len(text) + 1, dtype=np.int32), set()
    work = [_layers(Layer(text, places[:-1], places[1:]))]
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
            continue
        digest = hashlib.blake2b(inner.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        place = (digest, *inner.original(0, len(inner.text)))
        if place not in seen:
            seen.add(place)
            for kind, a, b in scan(inner.text):
                _add(found[kind], *inner.original(a, b))
            work.append(_layers(inner))
    return sorted(((kind, *f) for kind in KINDS for f in found[kind]), key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The credentials in every document's whole text, as doc_id and ``spans``.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``extra``, which is true if
    the credential was encoded. NULL and empty texts have none. Repeated rows give repeated results.
    """
    return map_texts(docs, "spans array<struct<kind: string, start: long, end: long, extra: boolean>>",
                     lambda: lambda texts: [[[dict(zip(("kind", "start", "end", "extra"), f)) for f in find(t)] for t in texts]])
