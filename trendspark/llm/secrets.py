"""Finding secrets in texts, also inside nested encodings.

Each text starts a worklist. Every layer on it is searched for secrets, and
unwrapped once by each decoder (URL escapes, Unicode escapes, base64, and
compressed data inside base64); what comes out is a new layer, unless the same
text was seen before at the same place. The list runs dry when nothing is left to
unwrap. Every layer knows where each of its characters came from, so findings are
reported as spans of the original text. Base64 that is wrapped over lines is put
together before it is decoded.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import html
import itertools
import lzma
import re
import zlib
from collections.abc import Generator, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets, in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
#: One of these is in every text with an assigned secret.
NAMES = ("passw", "secret", "token", "apikey", "api_key")
SHORTEST_VALUE = 8

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(
    r"(?:\\u[0-9A-Fa-f]{4})+|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|&\#[0-9]{1,7};|&\#[xX][0-9A-Fa-f]{1,6};|&[a-z]{2,6};"
)
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Lines that may be wrapped base64, and one of them.
LINES = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:={0,2}[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}"
)
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")

#: Compressed data is read in pieces of FED bytes and unwrapped in pieces of at most PIECE bytes, each searched
#: with the end of the text before it.
FED = 1 << 16
PIECE = 1 << 20
OVERLAP = 1 << 12

SPANS = "array<struct<kind:string,start:int,end:int,layer:int>>"


def plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand in the text as it is: kind, start, end."""
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        for m in ASSIGNED.finditer(text):
            if len(m[2]) >= SHORTEST_VALUE:
                yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX_KEY)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _url(found: str) -> tuple[str, list[int]] | None:
    try:
        text = bytes.fromhex(found.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None
    return text, [3 * len(c.encode()) for c in text]


def _unicode(found: str) -> tuple[str, list[int]] | None:
    if found[0] == "&":
        text = html.unescape(found)
        return (text, [len(found)] + [0] * (len(text) - 1)) if text != found else None
    digits = found.replace("\\u", "").strip("{}") if found[1] == "u" else found[2:]
    if found[1] == "x" or "{" in found:
        code = int(digits, 16)
        return (chr(code), [len(found)]) if code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF else None
    try:
        text = bytes.fromhex(digits).decode("utf-16-be")
    except UnicodeDecodeError:
        return None
    return text, [6 * len(c.encode("utf-16-be")) // 2 for c in text]


def _from_base64(found: str) -> bytes | None:
    body = found.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return None


def _start_from_base64(found: str) -> bytes:
    """What base64 holds, without the last character if that is one too many."""
    return _from_base64(found) or _from_base64(found[: len(found) // 4 * 4]) or b""


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and all(c.isprintable() or c in "\t\n\r" for c in text) else None


def _decompressor(data: bytes):
    if data[:2] == b"\x1f\x8b" or (len(data) > 2 and data[0] == 0x78 and int.from_bytes(data[:2], "big") % 31 == 0):
        return zlib.decompressobj(wbits=47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def _members(pieces: Iterable[bytes]) -> Generator[bytes, None, bool]:
    """The contents of compressed data, one member after the other; returns whether nothing but members was there."""
    pieces, data = iter(pieces), b""
    while True:
        while len(data := data.lstrip(b"\0")) < 6 and (more := next(pieces, None)) is not None:
            data += more
        if not data or (unpack := _decompressor(data)) is None:
            return not data
        while not unpack.eof:
            try:
                while not unpack.eof and (piece := unpack.decompress(data, PIECE)):
                    data = getattr(unpack, "unconsumed_tail", b"")
                    yield piece
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return False
            if not unpack.eof and (data := next(pieces, None)) is None:
                return False
        data = unpack.unused_data


def _contents(data: bytes, times: int) -> Iterable[bytes]:
    """What is in data that was compressed so many times."""
    pieces: Iterable[bytes] = (data[i : i + FED] for i in range(0, len(data), FED))
    for _ in range(times):
        pieces = _members(pieces)
    return pieces


def _unpacked(data: bytes) -> Iterator[str]:
    """Texts of compressed data, piece by piece, so that memory stays bounded however far it expands.

    What is compressed again is unwrapped too, until it is plain or repeats itself.
    """
    heads = [data]
    while _decompressor(heads[-1]) is not None:
        head = tail = b""
        for piece in _contents(data, len(heads)):
            head = head if len(head) >= 6 else head + piece
            yield (tail + piece).decode(errors="replace")
            tail = (tail + piece)[-OVERLAP:]
        if any(head[: len(h)] == h[: len(head)] for h in heads):
            return
        heads.append(head)


def _starts_well(line: str) -> bool:
    """Whether a line can be the first of wrapped base64 that holds text or compressed data."""
    data = _from_base64(line[: len(line) // 4 * 4]) or b""
    try:
        text = codecs.getincrementaldecoder("utf-8")().decode(data)
    except UnicodeDecodeError:
        text = ""
    return _decompressor(data) is not None or _readable(text.encode()) is not None


def _fit(joined: str) -> int:
    """How well joined lines decode: 2 as a whole, 1 in part, 0 not at all."""
    data = _start_from_base64(joined)
    if _readable(data) is not None:
        return 2 if _from_base64(joined) else 0
    members, some = _members(_contents(data, 0)), 0
    while True:
        try:
            next(members)
            some = 1
        except StopIteration as end:
            return 2 if some and end.value else some


def _wrapped(found: str, after_text: bool) -> Iterator[tuple[int, int]]:
    """The gaps between lines that are one piece of base64.

    Such lines are equally long. The last may be shorter, and so may the first if
    it comes after other text.
    """
    lines = [m.span() for m in LINE.finditer(found)]
    at = 0
    while at < len(lines) - 1:
        (start, end), (next_start, next_end) = lines[at : at + 2]
        stop = at + 1
        if found[end - 1] != "=" and _starts_well(found[start:end]):
            width = max(end - start, next_end - next_start) if after_text and at == 0 else end - start
            while stop < len(lines) and lines[stop][1] - lines[stop][0] == width and found[lines[stop - 1][1] - 1] != "=":
                stop += 1
            stops = [stop]
            if stop < len(lines) and lines[stop][1] - lines[stop][0] < width and found[lines[stop - 1][1] - 1] != "=":
                stops = [stop + 1, stop]
            fits = {s: _fit("".join(found[a:b] for a, b in lines[at:s])) for s in stops if s > at + 1}
            stop = max(fits, key=fits.get) if any(fits.values()) else at + 1
            yield from ((lines[i][1], lines[i + 1][0]) for i in range(at, stop - 1))
        at = stop


class Layer:
    """A text and, for each of its characters, the span of the original text that it came from."""

    def __init__(self, text: str, first: np.ndarray, last: np.ndarray, depth: int):
        self.text, self.first, self.last, self.depth = text, first, last, depth

    def key(self) -> bytes:
        """The same for layers of the same text from the same place, and only for these."""
        digest = hashlib.blake2b(self.text.encode(errors="surrogatepass"))
        for places in (self.first, self.last):
            digest.update(np.ascontiguousarray(places, dtype=np.int64))
        return digest.digest()

    def replaced(self, pattern: re.Pattern, decode) -> Layer | None:
        """This layer with everything that the decoder can read put in its place; None without any."""
        texts, first, last, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            if (decoded := decode(m[0])) is None:
                continue
            text, widths = decoded
            ends = m.start() + np.cumsum(widths)
            starts = np.minimum(ends - np.maximum(widths, 1), m.end() - 1)
            texts += [self.text[at : m.start()], text]
            first += [self.first[at : m.start()], self.first[starts]]
            last += [self.last[at : m.start()], self.last[np.maximum(ends, m.start() + 1) - 1]]
            at = m.end()
        if not texts:
            return None
        return Layer(
            "".join([*texts, self.text[at:]]),
            np.concatenate([*first, self.first[at:]]),
            np.concatenate([*last, self.last[at:]]),
            self.depth + 1,
        )

    def joined(self) -> Layer:
        """This layer without the line breaks inside wrapped base64."""
        keep = None
        for m in LINES.finditer(self.text):
            before = self.text[self.text.rfind("\n", 0, m.start()) + 1 : m.start()]
            for start, end in _wrapped(m[0], bool(before.strip())):
                keep = np.ones(len(self.text), dtype=bool) if keep is None else keep
                keep[m.start() + start : m.start() + end] = False
        if keep is None:
            return self
        text = "".join(itertools.compress(self.text, keep.tolist()))
        return Layer(text, self.first[keep], self.last[keep], self.depth)

    def unwrapped(self) -> Iterator[Layer]:
        """The layers one decoding below this one."""
        if "%" in self.text and (layer := self.replaced(URL_ESCAPES, _url)):
            yield layer
        if ("\\" in self.text or "&" in self.text) and (layer := self.replaced(UNICODE_ESCAPES, _unicode)):
            yield layer

        def plain(found: str) -> tuple[str, list[int]] | None:
            text = _readable(data) if (data := _from_base64(found)) else None
            if text is None:
                return None
            edges = np.cumsum([0, *(len(c.encode()) for c in text)]) * 4 // 3
            return text, np.diff(edges).tolist()

        whole = self.joined()
        if layer := whole.replaced(BASE64, plain):
            yield layer
        for m in BASE64.finditer(whole.text):
            if _decompressor(data := _start_from_base64(m[0])) is not None:
                start, end = whole.first[m.start()], whole.last[m.end() - 1]
                for text in _unpacked(data):
                    yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)), self.depth + 1)


def find_spans(text: str | None) -> list[tuple[str, int, int, int]]:
    """All secrets of a text: kind, start, end, and the number of encodings around it.

    Spans are in code points of the original text, end exclusive. A place that
    shows the same kind of secret in several layers is listed once, with the
    outermost layer. Null and empty texts have none.
    """
    if not text:
        return []
    found = {(kind, start, end): 0 for kind, start, end in plain_spans(text)}
    if "%" in text or "\\" in text or "&" in text or BASE64.search(text):
        places = np.arange(len(text))
        work = [Layer(text, places, places + 1, 0)]
        seen = {work[0].key()}
        while work:
            for layer in work.pop().unwrapped():
                if (key := layer.key()) in seen:
                    continue
                seen.add(key)
                work.append(layer)
                for kind, start, end in plain_spans(layer.text):
                    span = (kind, int(layer.first[start]), int(layer.last[end - 1]))
                    found[span] = min(found.get(span, layer.depth), layer.depth)
    order = sorted(found.items(), key=lambda x: (x[0][1], KINDS.index(x[0][0]), x[0][2]))
    return [(*span, depth) for span, depth in order]


def mask(text: str | None) -> str | None:
    """The text with each secret replaced by its kind in brackets; overlapping ones by the first one's kind."""
    if text is None:
        return None
    parts, at = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """The documents with a column of their secrets (see `find_spans`)."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "layer")
        return pd.Series([[dict(zip(names, span, strict=True)) for span in find_spans(t)] for t in texts])

    return docs.withColumn(into, spans(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every secret in their text replaced by its kind; all rows and columns stay."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    return docs.withColumn(text, masked(F.col(text)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )
