"""Secrets in texts, also inside encoded and compressed layers.

A text is scanned as it stands. Then a worklist unwraps what it carries: URL
escapes, Unicode escapes, base64 runs, and gzip or zlib streams inside them. Each
unwrapped layer is scanned and unwrapped in turn until nothing new appears, whether
it is text or not. A layer already seen at the same place is skipped, which ends
cycles such as an archive that contains itself. Every byte of a layer knows which
characters of the text it came from, so a find is reported where the reader of the
text sees it.

Base64 may begin anywhere in a run of its characters, such as after the path of a
URL, so a run is decoded from each of its first four characters. It goes on over line
breaks, since long base64 is usually wrapped. What follows the encoded part in the same
run is decoded with it, so a find may end a few characters late, but never early.

A stream that expands to more than a task can hold is scanned in pieces. Each piece
repeats the second half of the one before, so whatever fits in half a piece is seen whole.

Kinds of secrets: an assignment to a password-like name, a cloud access key id,
and a long run of hexadecimal digits.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGNMENT = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(rb"[0-9a-f]{32,}")
ASSIGNED_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
LEAST_VALUE, LEAST_ACCESS_KEY = 8, 16
# Kinds in the order in which spans with the same start are listed. The last one
# marks a compressed stream inside a larger one that no piece of that holds whole.
KINDS = ("assign", "access", "hex", "oversized")

URL_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
UNICODE_ESCAPE = re.compile(rb"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
# The shortest secret, such as token=abcdefgh, has 14 bytes and so 19 characters in base64.
LEAST_RUN = 19
# Runs of at least that length, and shorter ones that go on in the next line.
BASE64_RUN = re.compile(
    rb"""(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{19,}+|[A-Za-z0-9+/_-]++(?=[\x20\t]*+[\r\n]\s*+[A-Za-z0-9+/_-]))
    (?:[\x20\t]*+[\r\n]\s*+[A-Za-z0-9+/_-]++)*+""",
    re.VERBOSE,
)
BLANKS = b" \t\n\r\v\f"
STANDARD = bytes.maketrans(b"-_", b"+/")
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
GZIP = b"\x1f\x8b\x08"
# Largest piece of an expanded stream that is scanned at a time.
MAX_LAYER_BYTES = 64 << 20
# Bytes that are expanded at a time.
STEP_BYTES = 1 << 20

SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("plain", T.BooleanType()),
    ]
)


class Layer(NamedTuple):
    """Bytes of a layer, and for each where in the text its source starts and ends.

    Of a piece of a larger layer, the next piece repeats the bytes from ``repeated`` on.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    repeated: int = 0

    @property
    def one_place(self) -> bool:
        """Whether all bytes come from the same place, as those of an expanded stream do."""
        return self.starts.strides == (0,)

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.one_place:
            return int(self.starts[0]), int(self.ends[0])
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


class Unseen(NamedTuple):
    """Where in the text a stream stands whose end isn't scanned."""

    start: int
    end: int


def _at_one_place(data: bytes, span: tuple[int, int], repeated: int = 0) -> Layer:
    return Layer(data, *(np.broadcast_to(np.int64(place), len(data)) for place in span), repeated)


def find_plain(data: bytes) -> list[tuple[str, int, int]]:
    """Secrets that stand in ``data`` itself: kind, start and end in bytes."""
    found = []
    lower = data.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(data) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(data) if len(m[0]) >= LEAST_ACCESS_KEY]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(data)]
    return found


def _unescaped(layer: Layer, escape: re.Pattern, decode: Callable[[re.Match], bytes]) -> Iterator[Layer]:
    """The whole layer with every escape replaced by what it stands for."""
    if layer.one_place:
        data, count = escape.subn(decode, layer.data)
        if count:
            yield _at_one_place(data, layer.span(0, 1), min(layer.repeated, len(data)))
        return
    parts, starts, ends, at = [], [], [], 0
    for match in escape.finditer(layer.data):
        low, high = match.span()
        value = decode(match)
        start, end = layer.span(low, high)
        parts += [layer.data[at:low], value]
        starts += [layer.starts[at:low], np.full(len(value), start)]
        ends += [layer.ends[at:low], np.full(len(value), end)]
        at = high
    if parts:
        yield Layer(
            b"".join([*parts, layer.data[at:]]),
            np.concatenate([*starts, layer.starts[at:]]),
            np.concatenate([*ends, layer.ends[at:]]),
        )


def _code_unit(match: re.Match) -> bytes:
    return chr(int(match[1] or match[2], 16)).encode("utf-8", "replace")


def _may_hold(data: bytes) -> bool:
    """Whether ``data`` has a secret or anything that can be unwrapped."""
    wrapped = (BASE64_RUN, COMPRESSED, URL_ESCAPE, UNICODE_ESCAPE)
    return any(pattern.search(data) for pattern in wrapped) or bool(find_plain(data))


def _from_base64(layer: Layer) -> Iterator[Layer]:
    for match in BASE64_RUN.finditer(layer.data):
        run = match[0].translate(STANDARD, BLANKS)
        if len(run) < LEAST_RUN:
            continue
        for skipped in range(4):
            part = run[skipped : len(run) - ((len(run) - skipped) % 4 == 1)]
            data = base64.b64decode(part + b"=" * (-len(part) % 4))
            if not _may_hold(data):
                continue
            if layer.one_place:
                cut = match.start() < layer.repeated and match.end() == len(layer.data)
                yield _at_one_place(data, layer.span(0, 1), len(data) if cut else 0)
            else:
                bit = np.arange(len(data)) * 8
                place = match.start() + np.flatnonzero(~np.isin(np.frombuffer(match[0], np.uint8), list(BLANKS)))
                first, last = place[skipped + bit // 6], place[skipped + (bit + 7) // 6]
                yield Layer(data, layer.starts[first], layer.ends[last])


def _expanded(data: bytes, at: int) -> Iterator[tuple[bytes, int, bool]]:
    """The stream that starts at ``at``, with all members of a gzip file, in small parts.

    With each part come the end of the input used so far and whether a member ends there.
    """
    unpacker, part = zlib.decompressobj(47), b""
    while at < len(data) or len(part) == STEP_BYTES:
        given = data[at : at + STEP_BYTES]
        try:
            part = unpacker.decompress(given, STEP_BYTES)
        except zlib.error:
            return
        at += len(given) - len(unpacker.unconsumed_tail) - len(unpacker.unused_data)
        yield part, at, unpacker.eof
        if unpacker.eof:
            if not data.startswith(GZIP, at):
                return
            unpacker, part = zlib.decompressobj(47), b""


def _pieces(parts: Iterator[bytes]) -> Iterator[tuple[bytes, int]]:
    """``parts`` joined to overlapping pieces, and from where on the next piece repeats each."""
    held, half = bytearray(), MAX_LAYER_BYTES // 2
    for part in parts:
        held += part
        while len(held) > MAX_LAYER_BYTES:
            yield bytes(held[:MAX_LAYER_BYTES]), half
            del held[:half]
    yield bytes(held), 0


def _decompressed(layer: Layer) -> Iterator[Layer | Unseen]:
    """Each expanded stream, in pieces where it is large."""
    at = 0
    while match := COMPRESSED.search(layer.data, at):
        begin, at = match.start(), match.start() + 1
        end, ended = begin, False
        for _, end, ended in _expanded(layer.data, begin):
            pass
        if end == begin:
            continue
        span = layer.span(begin, end)
        if ended:
            at = end
        elif begin < layer.repeated and end == len(layer.data):
            yield Unseen(*span)
        for data, repeated in _pieces(part for part, _, _ in _expanded(layer.data, begin)):
            yield _at_one_place(data, span, repeated)


def _unwrap(layer: Layer) -> Iterator[Layer | Unseen]:
    if b"%" in layer.data:
        yield from _unescaped(layer, URL_ESCAPE, lambda m: bytes([int(m[1], 16)]))
    if b"\\" in layer.data:
        yield from _unescaped(layer, UNICODE_ESCAPE, _code_unit)
    yield from _from_base64(layer)
    yield from _decompressed(layer)


def find_secrets(data: bytes) -> list[tuple[str, int, int, bool]]:
    """Secrets of a UTF-8 text in all its layers.

    Each is a kind, its start and end in characters, and whether it stands in
    the text itself; in order of start, then kind.
    """
    plain = find_plain(data)
    found = set(plain)
    if b"%" in data or b"\\" in data or BASE64_RUN.search(data):
        here = np.arange(len(data))
        # Layers are unwrapped one inside the other, so that few are held at a time.
        work, seen = [_unwrap(Layer(data, here, here + 1))], set()
        while work:
            inner = next(work[-1], None)
            if inner is None:
                work.pop()
            elif isinstance(inner, Unseen):
                found.add(("oversized", *inner))
            elif inner.data:
                key = hash(inner.data), *inner.span(0, len(inner.data))
                if key not in seen:
                    seen.add(key)
                    work.append(_unwrap(inner))
                    found.update((kind, *inner.span(low, high)) for kind, low, high in find_plain(inner.data))
    if not found:
        return []
    before = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]).tolist()
    own = set(plain)
    spans = [(kind, before[low], before[high], (kind, low, high) in own) for kind, low, high in found]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: kind, start, end and plain of every secret.

    ``start`` and ``end`` count characters, the end exclusive; ``plain`` is true
    for those in the text itself. A null or empty text has none. All other
    columns and repeated rows stay as they are.
    """
    kinds = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "plain": pa.bool_()}

    @F.arrow_udf(T.ArrayType(SPAN))
    def secrets(column: pa.Array) -> pa.Array:
        rows = [[dict(zip(kinds, s, strict=True)) for s in find_secrets(t.as_py() or b"")] for t in column]
        return pa.array(rows, pa.list_(pa.struct(list(kinds.items()))))

    return docs.withColumn("secrets", secrets(F.col(text).cast("binary")))


def redact(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``mask``; overlapping ones by one."""

    @F.arrow_udf(T.StringType())
    def masked(column: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _masked(t, mask) for t in column.to_pylist()], pa.string())

    return docs.withColumn(text, masked(F.col(text)))


def _masked(text: str, mask: str) -> str:
    parts, at = [], 0
    for _, start, end, _ in find_secrets(text.encode()):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
