"""Finding credentials in texts, also below layers of URL, Unicode, base64 and compressed encoding.

A worklist starts with the text itself. Each layer is scanned, then unwrapped:
escapes are replaced in place, base64 runs and compressed data become layers of
their own, until nothing new appears. Every character of a layer knows the
characters of the text it came from, so a finding at any depth is reported as a
span of the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import gzip
import hashlib
import itertools
import lzma
import re
import urllib.parse
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shopflow.llm.text_columns import TextFunction, with_text_columns

#: Kinds of findings, in the order in which they are listed at the same start.
KINDS = ("assign", "access", "hex")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: A text without any of these words, in either case, has no assignment.
ASSIGNMENT_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

#: An escaped percent sign may itself be escaped, any number of times.
PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
ESCAPED_PERCENT = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
#: Bytes written as in a URL: letters, digits and a few signs stand for themselves.
URL_BYTES = re.compile(r"(?:[A-Za-z0-9_.~*()'!/-]|%[0-9A-Fa-f]{2})++")
UNICODE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|((?:\\u[0-9A-Fa-f]{4})+)|\\x([0-9A-Fa-f]{2})")
#: The shortest assignment has 12 characters, which base64 writes as 16.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 over several lines, which may be quoted or have their breaks written as escapes.
LINE_BREAK = r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t>#*]*"
#: A run is taken whole or not at all, so that one without line breaks is read once.
WRAPPED = re.compile(
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}+(?:{LINE_BREAK}[A-Za-z0-9+/_-]++)+(?:(?:{LINE_BREAK})?=+)?"
)
LINE = re.compile(rf"(?:{LINE_BREAK})?([A-Za-z0-9+/_-]+)")

#: Decompressed data is scanned in pieces of this size, each with the end of the one before.
PIECE_BYTES = 16 << 20
OVERLAP_BYTES = 1 << 20


@dataclass(frozen=True)
class Layer:
    """Decoded text; character ``i`` came from ``starts[i]`` to ``ends[i]`` of the original, or stands for itself."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())

    def origins(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is None:
            return np.arange(start, end), np.arange(start + 1, end + 1)
        return self.starts[start:end], self.ends[start:end]


def matches(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every finding in one layer, leftmost and without overlaps per kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGNMENT_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return found


def replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match of ``pattern`` decoded in place; None if nothing could be decoded."""
    parts, starts, ends = [], [], []
    at = 0
    for match in pattern.finditer(layer.text):
        decoded = decode(match)
        if not decoded:
            continue
        for piece, (s, e) in ((layer.text[at : match.start()], layer.origins(at, match.start())),):
            parts.append(piece)
            starts.append(s)
            ends.append(e)
        start, end = layer.span(*match.span())
        parts.append(decoded)
        starts.append(np.full(len(decoded), start))
        ends.append(np.full(len(decoded), end))
        at = match.end()
    if not at:
        return None
    s, e = layer.origins(at, len(layer.text))
    return Layer("".join([*parts, layer.text[at:]]), np.concatenate([*starts, s]), np.concatenate([*ends, e]))


def percent_decoded(match: re.Match) -> str:
    return urllib.parse.unquote(ESCAPED_PERCENT.sub("%", match[0]), errors="replace")


def unicode_decoded(match: re.Match) -> str:
    """The characters of ``\\u`` and ``\\x`` escapes; pairs of surrogates become one character."""
    if match[2]:
        units = bytes.fromhex(match[2].replace("\\u", ""))
        return units.decode("utf-16-be", "replace")
    code = int(match[1] or match[3], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else ""


def readings(data: bytes) -> Iterator[str]:
    """``data`` as UTF-8 with a mark for each wrong byte, and, if it has NULs, without them.

    The latter shows the ASCII characters, and so the secrets, of UTF-16 and UTF-32 in either byte order.
    """
    yield data.decode(errors="replace")
    if b"\0" in data:
        yield data.replace(b"\0", b"").decode(errors="replace")


def decompressor(data: bytes):
    """A reader for gzip, zlib, bzip2 or xz, by the first bytes of ``data``; None for anything else."""
    if data[:2] == b"\x1f\x8b":
        return zlib.decompressobj(zlib.MAX_WBITS | 16)
    if data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2], "big") % 31 == 0:
        return zlib.decompressobj()
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def expanded(reader, data: bytes) -> Iterator[bytes]:
    """What ``reader`` makes of ``data``, in chunks of limited size."""
    while True:
        chunk = reader.decompress(data, PIECE_BYTES)
        if chunk:
            yield chunk
        data = getattr(reader, "unconsumed_tail", b"")
        if reader.eof or not (chunk or data):
            return


def unpacked(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Compressed parts that follow one another, unpacked, and then the rest as it is, also after an error."""
    reader, held = None, b""
    for chunk in chunks:
        held += chunk
        while held:
            reader = reader or decompressor(held)
            if reader is None:
                yield held
                yield from chunks
                return
            try:
                yield from expanded(reader, held)
            except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                yield held
                yield from chunks
                return
            held = b""
            if reader.eof:
                held, reader = reader.unused_data.lstrip(b"\0"), None


def contents(data: bytes) -> Iterator[bytes]:
    """``data`` in overlapping pieces, unpacked as often as it is compressed."""
    chunks, met = iter([data]), set()
    while True:
        first = next(chunks, b"")
        chunks = itertools.chain([first], chunks)
        start = hashlib.sha256(first).digest()
        if decompressor(first) is None or start in met:
            break
        met.add(start)
        chunks = unpacked(chunks)
    piece = b""
    for chunk in chunks:
        piece += chunk
        if len(piece) > PIECE_BYTES:
            yield piece
            piece = piece[-OVERLAP_BYTES:]
    yield piece


def wrapped_runs(text: str) -> Iterator[tuple[str, int, int]]:
    """Base64 written over several lines, joined, with its start and end.

    Lines of one length and a shorter last one belong together. As the first
    line may differ, for a word before it, they are also joined with the line before.
    """
    for match in WRAPPED.finditer(text):
        lines = [(m[1], *m.span(1)) for m in LINE.finditer(text, *match.span())]
        first = 0
        while first < len(lines):
            width = len(lines[first][0])
            end = first + 1
            while end < len(lines) and len(lines[end][0]) == width:
                end += 1
            last = end + (end < len(lines) and len(lines[end][0]) < width)
            for start in {first, max(0, first - 1)}:
                if last - start > 1:
                    stop = match.end() if last == len(lines) else lines[last - 1][2]
                    yield "".join(line for line, _, _ in lines[start:last]), lines[start][1], stop
            first = end


def base64_runs(text: str) -> Iterator[tuple[str, int, int]]:
    """Every base64 run without its padding, alone and joined with the lines around it, with its start and end."""
    for match in BASE64.finditer(text):
        run = match[0].rstrip("=")
        if len(run) % 4 != 1:
            yield run, *match.span()
    for run, start, end in wrapped_runs(text):
        yield run[: len(run) - (len(run) % 4 == 1)], start, end


def layers_of(data: bytes, start: int, end: int) -> Iterator[Layer]:
    """The texts in ``data``, which stands for the characters from ``start`` to ``end``."""
    for piece in contents(data):
        for text in readings(piece):
            yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)))


def base64_layers(layer: Layer) -> Iterator[Layer]:
    """The contents of base64 runs, unpacked where compressed."""
    for run, first, last in base64_runs(layer.text):
        run = run.replace("-", "+").replace("_", "/")
        try:
            data = base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
        except binascii.Error:
            continue
        yield from layers_of(data, *layer.span(first, last))


def compressed_url_layers(layer: Layer) -> Iterator[Layer]:
    """The contents of compressed data written with percent escapes."""
    for match in URL_BYTES.finditer(layer.text):
        if "%" in match[0] and decompressor(data := urllib.parse.unquote_to_bytes(match[0])):
            yield from layers_of(data, *layer.span(*match.span()))


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly below ``layer``."""
    if "%" in layer.text:
        if below := replaced(layer, PERCENT, percent_decoded):
            yield below
        yield from compressed_url_layers(layer)
    if "\\" in layer.text and (below := replaced(layer, UNICODE, unicode_decoded)):
        yield below
    yield from base64_layers(layer)


@dataclass(frozen=True)
class Findings:
    """Spans ``(start, kind, end)`` in the text itself, and all spans, those of its layers included."""

    base: list[tuple[int, int, int]]
    spans: list[tuple[int, int, int]]


def scan(text: str | None) -> Findings:
    """Everything found in ``text`` and its layers; a layer met before is not read again.

    Layers are made one at a time and only their digests are kept.
    """
    root = Layer(text or "")
    base = sorted(matches(root.text))
    spans = set(base)
    seen = {_digest(root)}
    work = [unwrapped(root)]
    while work:
        below = next(work[-1], None)
        if below is None:
            work.pop()
        elif (digest := _digest(below)) not in seen:
            seen.add(digest)
            work.append(unwrapped(below))
            for start, kind, end in matches(below.text):
                first, last = below.span(start, end)
                spans.add((first, kind, last))
    return Findings(base, sorted(spans))


def _digest(layer: Layer) -> bytes:
    """Of a layer's text and the part of the original it came from."""
    span = layer.span(0, len(layer.text)) if layer.text else (0, 0)
    return hashlib.sha256(f"{span}{layer.text}".encode(errors="surrogatepass")).digest()


def listed(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_texts(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the secrets found in the whole of each text.

    ``n_assign``, ``n_access`` and ``n_hex`` count what stands openly in the
    text, ``base_sha256`` is the digest of those spans, and ``spans`` lists them
    together with what was found in encoded layers. Spans count code points, end
    exclusive. A null text has no findings. Repeated rows stay; columns with clashing names are
    replaced.
    """

    def row(content: str | None) -> tuple:
        found = scan(content)
        kinds = [kind for _, kind, _ in found.base]
        counts = [kinds.count(k) for k in range(len(KINDS))]
        digest = hashlib.sha256(listed(found.base).encode()).hexdigest()
        return (*counts, digest, listed(found.spans))

    def start() -> TextFunction:
        return lambda texts: list(zip(*map(row, texts), strict=True))

    columns = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return with_text_columns(df, text, columns, start, keep)


def redacted(content: str | None, mark: str = "[secret]") -> str | None:
    """``content`` with every span that holds a secret replaced by ``mark``; overlapping spans by one."""
    if content is None:
        return None
    parts, at = [], 0
    for start, _, end in scan(content).spans:
        if start >= at:
            parts += [content[at:start], mark]
        at = max(at, end)
    return "".join([*parts, content[at:]])


def redact_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the secrets in its text column replaced by ``[secret]``; null texts stay null."""
    columns = df.columns

    def start() -> TextFunction:
        return lambda texts: [list(map(redacted, texts))]

    return with_text_columns(df, text, f"`{text}` string", start).select(*[f"`{c}`" for c in columns])
