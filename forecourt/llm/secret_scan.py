"""Finding credentials in texts, also where they are wrapped in encodings.

Each text is searched as it stands.  Then a worklist unwraps what looks
encoded (URL and Unicode escapes, in place; base64, also broken into lines; and
compressed data within base64), searches every layer and unwraps further, until
nothing new comes up.
A layer is not entered again within itself, so circular encodings end.  Every
character of a layer knows which part of the text it came from, so findings
are reported where they lie in the text.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")

_PERCENT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_ESCAPES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
_URL_SAFE = str.maketrans("-_", "+/")

Span = tuple[int, int, int]
#: Start and end in the text for each character of a layer.
Places = tuple[np.ndarray, np.ndarray]


def find_plain(text: str) -> list[Span]:
    """(kind, start, end) of the credentials that stand unencoded in a text, by start and kind."""
    found: list[Span] = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def _decoded(data: bytes) -> str:
    """Bytes as UTF-8 text; each byte that is none becomes a character of its own."""
    return data.decode("utf-8", "surrogateescape")


def _bytes_of(text: str) -> Places:
    """For each character of a decoded text, where its bytes start and end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    raw = (codes >= 0xDC80) & (codes <= 0xDCFF)  # bytes that are no UTF-8
    sizes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    sizes[raw] = 1
    ends = np.cumsum(sizes)
    return ends - sizes, ends


def _replaced(text: str) -> tuple[str, Places] | None:
    """A text with its escapes decoded in place, and for each character its place in the text.

    A percent sign that was itself escaped, any number of times, is resolved at once.
    """
    out, starts, ends, at = [], [], [], 0
    for m in _ESCAPES.finditer(text):
        if m[0][0] == "%":
            units = list(_PERCENT.finditer(text, *m.span()))
            plain = _decoded(bytes.fromhex("".join(u[1] for u in units)))
            first, last = _bytes_of(plain)
            begin, end = np.array([u.start() for u in units])[first], np.array([u.end() for u in units])[last - 1]
        else:
            plain = _unescaped(m[0])
            if not plain:
                continue
            step = np.arange(len(plain) + 1) * len(m[0]) // len(plain) + m.start()
            begin, end = step[:-1], np.maximum(step[1:], step[:-1] + 1)
        kept = np.arange(at, m.start())
        out += [text[at : m.start()], plain]
        starts += [kept, begin]
        ends += [kept + 1, end]
        at = m.end()
    if not at:
        return None
    kept = np.arange(at, len(text))
    return "".join([*out, text[at:]]), (np.concatenate([*starts, kept]), np.concatenate([*ends, kept + 1]))


def _unescaped(escapes: str) -> str | None:
    codes = re.findall(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})", escapes)
    units = b"".join(int(a or b, 16).to_bytes(2, "big") for a, b in codes)
    return units.decode("utf-16-be", "ignore") or None


def _base64(token: str) -> tuple[str, Places] | None:
    body = token.rstrip("=").translate(_URL_SAFE)
    body = body[: len(body) - (len(body) % 4 == 1)]
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return None
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        try:
            text = _decoded(zlib.decompressobj(47).decompress(data))
        except zlib.error:
            text = None
        if text:  # every character came from the whole token
            return text, (np.broadcast_to(np.int64(0), len(text)), np.broadcast_to(np.int64(len(token)), len(text)))
    text = _decoded(data)
    if not text:
        return None
    first, last = _bytes_of(text)
    ends = np.minimum(len(token), -(-last * 4 // 3))
    ends[-1] = len(token)
    return text, (first * 4 // 3, ends)


def _wrapped(lines: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Lines in groups as broken at a fixed width: all of one length, only the last may be shorter."""
    group: list[tuple[int, int]] = []
    for start, end in lines:
        if group and (end - start > group[0][1] - group[0][0] or group[-1][1] - group[-1][0] < group[0][1] - group[0][0]):
            yield group
            group = []
        group.append((start, end))
    yield group


def _unwrapped(text: str, lines: list[tuple[int, int]]) -> tuple[str, Places] | None:
    """Base64 on one or more lines decoded, and for each character its place in the text."""
    plain = _base64("".join(text[a:b] for a, b in lines))
    if plain is None:
        return None
    spots = np.concatenate([np.arange(a, b) for a, b in lines])
    return plain[0], (spots[plain[1][0]], spots[plain[1][1] - 1] + 1)


def _layers(text: str) -> Iterator[tuple[str, Places]]:
    """What a text holds encoded, decoded once, with the characters' places: all of it without escapes, and each base64 part."""
    if ("%" in text or "\\" in text) and (plain := _replaced(text)):
        yield plain
    for m in _BASE64.finditer(text):
        for lines in _wrapped([part.span() for part in _BASE64_LINE.finditer(text, *m.span())]):
            plain = _unwrapped(text, lines)
            if plain:
                yield plain
            if len(lines) > 1 and (not plain or any("\udc80" <= c <= "\udcff" for c in plain[0])):
                yield from filter(None, (_unwrapped(text, [line]) for line in lines))


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """(plain, all): credentials as they stand in a text, and these with those found in encoded layers."""
    plain = find_plain(text)
    found = set(plain)
    seen: set[tuple[str, int, int]] = set()
    work: list[tuple[str, Places | None, tuple[str, ...]]] = [(text, None, ())]
    while work:
        layer, origin, around = work.pop()
        around = (*around, layer)
        for inner, places in _layers(layer):
            if inner in around:
                continue
            if origin is not None:
                places = origin[0][places[0]], origin[1][np.minimum(places[1], len(layer)) - 1]
            if (place := (inner, int(places[0][0]), int(places[1][-1]))) in seen:
                continue
            seen.add(place)
            found.update((kind, int(places[0][a]), int(places[1][b - 1])) for kind, a, b in find_plain(inner))
            work.append((inner, places, around))
    return plain, sorted(found, key=lambda s: (s[1], s[0], s[2]))


def written(spans: Iterable[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    types = [pa.int64()] * 4 + [pa.string()] * 2
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            plain, spans = find_secrets(text.as_py() or "")
            counts = [sum(s[0] == kind for s in plain) for kind in range(len(KINDS))]
            rows.append((doc_id, *counts, hashlib.sha256(written(plain).encode()).hexdigest(), written(spans)))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    The counts and the checksum cover credentials that stand unencoded;
    ``spans`` also has those in encoded layers, each as ``kind:start:end`` in
    characters of the text, end exclusive.  Null and empty texts have none.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(_scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
