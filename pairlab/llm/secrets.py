"""Find credentials in texts, also those hidden under layers of encoding.

Each text starts a worklist of layers.  A layer is scanned for credentials, then unwrapped:
URL escapes and character escapes are undone over the whole layer, zero bytes between the
letters of wide text go, and what every base64 run holds, packed or not, becomes a layer of its
own, wherever in the run it begins.  New layers join the worklist until none is left; a layer
seen before at the same place is not opened again, so data that unpacks to itself ends too.
Layers are made when their turn comes, so a large packed one is never held as a whole.  Every
layer remembers which part of the original text each of its characters came from, so all
findings are spans of the original.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

URL_ESCAPES = re.compile("(?:%[0-9A-Fa-f]{2})+")
CHARACTER = re.compile(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});|\\u\{([0-9A-Fa-f]{1,6})\}")
ESCAPE = re.compile(f"{URL_ESCAPES.pattern}|{CHARACTER.pattern}")
BASE64 = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{19,}")
WRAPPED = re.compile(BASE64.pattern + r"(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+")
URL_SAFE = str.maketrans("-_", "+/")

#: Compressed layers are unpacked and scanned in windows of about this many bytes, which share their edges.
WINDOW, EDGE = 1_000_000, 65_536
#: How packed data begins, and how much of it is tried where it doesn't begin its run.
PACKED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]1AY&SY|\x78[\x01\x5e\x9c\xda]")
TRIED = 4096
#: Packed layers larger than a window that may lie directly inside each other; ``complete`` is
#: false for a text with more.
LARGE_INSIDE_LARGE = 100
#: An unbroken run of base64 inside a compressed layer is kept whole up to this many bytes;
#: ``complete`` is false for a text with a longer one.
LONGEST_RUN = 64_000_000
RUN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-\r\n"
MARK = "[secret removed]"


@dataclass
class Layer:
    """A text and, for each character, the first and last place it came from in the original."""

    text: str
    begin: np.ndarray
    end: np.ndarray


def scan(text: str) -> list[tuple[int, int, int]]:
    """Credentials in plain sight: start, number of the kind, end."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def byte_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 byte of each character in UTF-8."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    sizes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    ends = np.cumsum(sizes)
    return ends - sizes, ends


def _unescape_url(m: re.Match) -> tuple[str, np.ndarray, np.ndarray]:
    raw = binascii.unhexlify(m[0].replace("%", ""))
    try:
        text = raw.decode()
        first, last = byte_places(text)
    except UnicodeDecodeError:
        text, first = raw.decode("latin-1"), np.arange(len(raw))
        last = first + 1
    return text, m.start() + 3 * first, m.start() + 3 * last


def _unescape_character(m: re.Match) -> tuple[str, np.ndarray, np.ndarray] | None:
    code = int(m[m.lastindex], 10 if m.lastindex == 5 else 16)
    if code > 0x10FFFF or 0xD800 <= code < 0xE000:
        return None
    return chr(code), np.array([m.start()]), np.array([m.end()])


def unescaped(layer: Layer, pattern: re.Pattern, undo) -> Layer | None:
    """The whole layer with every escape of one kind undone; None if it has none."""
    texts, begins, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        if part := undo(m):
            between = np.arange(at, m.start())
            texts += [layer.text[at:m.start()], part[0]]
            begins += [between, part[1]]
            ends += [between + 1, part[2]]
            at = m.end()
    if not texts:
        return None
    rest = np.arange(at, len(layer.text))
    first, last = np.concatenate([*begins, rest]), np.concatenate([*ends, rest + 1])
    return Layer("".join([*texts, layer.text[at:]]), layer.begin[first], layer.end[last - 1])


def decompressor(data: bytes):
    """What unpacks data that begins as ``data`` does; None if it isn't compressed."""
    zipped = data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2]) % 31 == 0)
    if not zipped and data[:3] != b"BZh":
        return None
    make = (lambda: zlib.decompressobj(47)) if zipped else bz2.BZ2Decompressor
    try:
        make().decompress(data, 1)
    except (zlib.error, OSError):
        return None
    return make()


def inflated(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Unpacked data of all members that follow each other; what is damaged or no member ends it."""
    unpack, rest = None, b""
    for block in blocks:
        rest += block
        while rest or unpack and not getattr(unpack, "needs_input", True):
            if unpack is None:
                rest = rest.lstrip(b"\0")  # members may be padded
                if len(rest) < 3:
                    break
                if not (unpack := decompressor(rest)):
                    return
            try:
                out = unpack.decompress(rest, WINDOW)
            except (zlib.error, OSError):
                return
            rest = unpack.unused_data if unpack.eof else getattr(unpack, "unconsumed_tail", b"")
            if out:
                yield out
            if unpack.eof:
                unpack = None
            elif not out:
                break
    while unpack and not unpack.eof:  # output that the last block left behind
        try:
            out = unpack.decompress(b"", WINDOW)
        except (zlib.error, OSError):
            return
        if not out:
            return
        yield out


def packed_at(data: bytes) -> Iterator[int]:
    """Where packed data begins: at the start, or after other bytes if what follows unpacks cleanly."""
    if decompressor(data):
        yield 0
        return
    for m in PACKED.finditer(data, 1):
        head = data[m.start():m.start() + TRIED]
        if unpack := decompressor(head):
            try:
                unpack.decompress(head, EDGE)
            except (zlib.error, OSError):
                continue
            yield m.start()


def windows(data: bytes) -> Iterator[tuple[bytes, bool]]:
    """The content of compressed data, however often it was packed, and whether nothing was cut.

    Data that unpacks to itself has no content.
    """
    blocks: Iterator[bytes] = iter([data])
    size, large, seen = max(WINDOW, 2 * len(data)), 0, set()
    while True:
        parts, held = [], 0
        while held <= size and (more := next(blocks, b"")):
            parts.append(more)
            held += len(more)
        head = b"".join(parts)
        large += held > size
        blocks = chain([head], blocks) if held > size else iter([head])
        if not decompressor(head):
            break
        begin = head[:TRIED]
        if begin in seen:  # only data that holds itself begins like what it was unpacked from
            return
        if large > LARGE_INSIDE_LARGE:
            yield b"", False
            return
        seen.add(begin)
        blocks = inflated(blocks)
    parts.clear()
    del head
    held, kept = b"", 0
    for block in blocks:
        for at in range(0, len(block), WINDOW):
            held += block[at:at + WINDOW]
            if len(held) < 2 * kept + WINDOW:
                continue
            open_run = len(held) - len(held.rstrip(RUN_BYTES))
            yield held, open_run <= LONGEST_RUN
            kept = min(len(held), EDGE if open_run > LONGEST_RUN else max(EDGE, open_run))
            held = held[-kept:]
    yield held, True


def decoded(data: bytes) -> str:
    """Data as UTF-8, or as Latin-1 if it isn't clean."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")


def as_text(data: bytes) -> tuple[str, np.ndarray, np.ndarray]:
    """Data as UTF-8, or as Latin-1 if it isn't clean, with the bytes of each character."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        places = np.arange(len(data) + 1)
        return data.decode("latin-1"), places[:-1], places[1:]
    return text, *byte_places(text)


def worth_opening(data: bytes) -> bool:
    """Whether a layer can hold anything; most runs of letters are no base64 and decode to noise."""
    texts = [data.decode("latin-1")]
    if b"\0" in data:
        texts.append(texts[0].replace("\0", ""))
    return any(scan(text) or ESCAPE.search(text) or BASE64.search(text) for text in texts)


def narrowed(layer: Layer) -> Layer | None:
    """The layer without zero characters, which stand between the letters of UTF-16 and UTF-32 text."""
    if "\0" not in layer.text:
        return None
    kept = np.flatnonzero(np.frombuffer(layer.text.encode("utf-32-le", "surrogatepass"), dtype="<u4"))
    return Layer(layer.text.replace("\0", ""), layer.begin[kept], layer.end[kept])


def unpacked(layer: Layer) -> Iterator[tuple[Layer, bool]]:
    """Layers inside the base64 runs of a layer, each line by itself and wrapped lines together.

    Letters before the encoded data may belong to its run, so each run is read from its first
    four characters on: one of these readings is in step with the data.
    """
    for m in chain(BASE64.finditer(layer.text), WRAPPED.finditer(layer.text)):
        letters = m[0]
        if "\n" in letters:
            codes = np.frombuffer(letters.encode("utf-32-le"), dtype="<u4")
            places = m.start() + np.flatnonzero(codes > 32)
            letters = "".join(letters.split())
        else:
            places = range(m.start(), m.end())
        letters = letters.translate(URL_SAFE)
        for skipped in range(4):
            run = letters[skipped:len(letters) - ((len(letters) - skipped) % 4 == 1)]
            data = binascii.a2b_base64(run + "=" * (-len(run) % 4))
            packed = False
            for start in packed_at(data):
                packed |= start == 0
                first, last = layer.begin[places[skipped + start * 4 // 3]], layer.end[m.end() - 1]
                for part, whole in windows(data[start:]):
                    if worth_opening(part) or not whole:
                        text = decoded(part)
                        yield Layer(text, np.broadcast_to(first, len(text)), np.broadcast_to(last, len(text))), whole
            if not packed and worth_opening(data):
                text, first, last = as_text(data)
                at = np.asarray(places)[skipped:]
                yield Layer(text, layer.begin[at[first * 4 // 3]], layer.end[at[np.minimum((last * 4 + 2) // 3, len(at)) - 1]]), True


def inside(layer: Layer) -> Iterator[tuple[Layer, bool]]:
    """Every layer directly under ``layer``, and whether it was read to its end."""
    for pattern, undo in ((URL_ESCAPES, _unescape_url), (CHARACTER, _unescape_character)):
        if inner := unescaped(layer, pattern, undo):
            yield inner, True
    if inner := narrowed(layer):
        yield inner, True
    yield from unpacked(layer)


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]], bool]:
    """Spans in plain sight, spans of all layers, and whether every layer was read to its end."""
    plain = scan(text)
    if not any(sign in text for sign in ("%", "\\", "&#", "\0")) and not BASE64.search(text):
        return plain, plain, True
    spans, complete = set(plain), True
    places = np.arange(len(text) + 1)
    work, seen = [iter([(Layer(text, places[:-1], places[1:]), True)])], set()
    while work:
        layer, whole = next(work[-1], (None, True))
        complete &= whole
        if layer is None:
            work.pop()
            continue
        if not layer.text:
            continue
        mark = hashlib.sha1(layer.text.encode("utf-8", "surrogatepass")).digest(), int(layer.begin[0]), int(layer.end[-1])
        if mark in seen:
            continue
        seen.add(mark)
        if len(seen) > 1:
            spans.update((int(layer.begin[a]), kind, int(layer.end[b - 1])) for a, kind, b in scan(layer.text))
        work.append(inside(layer))
    return plain, sorted(spans), complete


def written(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with a mark in place of every span; spans that overlap get one mark."""
    parts, at, last = [], 0, -1
    for a, _, b in spans:
        if a >= last:
            parts += [text[at:a], MARK]
        last = max(last, b)
        at = last
    return "".join([*parts, text[at:]])


FOUND = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, complete boolean"


def secrets_in(text: str | Column) -> Column:
    """A struct with the credentials of a text column; a null text has none.

    ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256`` cover what stands in plain sight;
    ``spans`` lists the findings of all layers, in code points of the original text.
    """

    @F.pandas_udf(FOUND)
    def look(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain, spans, complete = find_secrets(text or "")
            counts = [sum(kind == k for _, kind, _ in plain) for k in range(3)]
            rows.append((*counts, hashlib.sha256(written(plain).encode()).hexdigest(), written(spans), complete))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    return look(F.col(text) if isinstance(text, str) else text)


def remove_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a mark; ``n_chars`` follows if it exists."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else without(t, find_secrets(t)[1]) for t in texts], dtype=object)

    cleaned = docs.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", secrets_in("text").alias("found")).select("doc_id", "found.*")
