"""A small PNG codec for image bytes held in table columns.

Spark's ``image`` source decodes files on disk; raw listings and class tables carry their
bytes in ``binary`` columns, so tasks decode and encode them here with ``zlib`` and NumPy.
Only what the jobs accept is decoded: complete 8-bit, non-interlaced PNGs in grey, grey+alpha,
RGB, RGBA or palette form, with every chunk's CRC checked.  Anything else raises
:class:`PngError`, which the jobs turn into a reject reason.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour type -> (channels, mode name) for 8-bit images.
COLOR_TYPES = {0: (1, "L"), 2: (3, "RGB"), 3: (3, "RGB"), 4: (2, "LA"), 6: (4, "RGBA")}
MODES = {1: "L", 2: "LA", 3: "RGB", 4: "RGBA"}
CHANNEL_COLOR_TYPE = {1: 0, 2: 4, 3: 2, 4: 6}


class PngError(ValueError):
    """Content that is not a complete, valid, 8-bit, non-interlaced PNG."""


def _chunks(buf: bytes):
    if buf[:8] != SIGNATURE:
        raise PngError("bad signature")
    pos, n = 8, len(buf)
    while True:
        if pos + 12 > n:
            raise PngError("truncated chunk")
        length, ctype = struct.unpack(">I4s", buf[pos:pos + 8])
        end = pos + 12 + length
        if end > n:
            raise PngError("truncated chunk")
        body = buf[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", buf[pos + 8 + length:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PngError("bad crc")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Pixel bytes of filtered rows.

    A pixel depends on its left, upper and upper-left neighbours, so all pixels whose column
    plus row is the same can be restored together: one NumPy step per diagonal.
    """
    rows = raw.reshape(height, stride + 1)
    types = rows[:, 0]
    if types.max(initial=0) > 4:
        raise PngError("bad filter type")
    if not types.any():
        return rows[:, 1:]
    width = stride // bpp
    # Row r is shifted right by r, which turns diagonals into rows of ``skewed``; one row and
    # one column of zeros stand for the neighbours outside the image.
    skewed = np.zeros((width + height + 1, height + 1, bpp), dtype=np.int16)
    row, column = np.indices((height, width))
    skewed[row + column + 2, row + 1] = rows[:, 1:].reshape(height, width, bpp)
    filters = types[:, None]
    for d in range(2, width + height + 1):
        first, last = max(0, d - 1 - width), min(height, d - 1)
        left, up, corner = skewed[d - 1, first + 1:last + 1], skewed[d - 1, first:last], skewed[d - 2, first:last]
        to_left, to_up = np.abs(up - corner), np.abs(left - corner)
        to_corner = np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        kind = filters[first:last]
        skewed[d, first + 1:last + 1] += np.choose(kind, (0, left, up, (left + up) >> 1, nearest))
        skewed[d, first + 1:last + 1] &= 255
    return skewed[row + column + 2, row + 1].astype(np.uint8).reshape(height, stride)


def decode(buf: bytes) -> tuple[int, int, int, str, bytes]:
    """``(height, width, channels, mode, data)`` with data row-major, channel-interleaved."""
    if buf is None or len(buf) == 0:
        raise PngError("empty")
    ihdr, plte, trns, idat, seen_end = None, None, None, [], False
    for ctype, body in _chunks(bytes(buf)):
        if ihdr is None:
            if ctype != b"IHDR" or len(body) != 13:
                raise PngError("missing header")
            ihdr = struct.unpack(">IIBBBBB", body)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"PLTE":
            plte = body
        elif ctype == b"tRNS":
            trns = body
        elif ctype == b"IEND":
            seen_end = True
    if not seen_end or not idat:
        raise PngError("incomplete")
    width, height, depth, ctype_, comp, filt, interlace = ihdr
    if depth != 8 or ctype_ not in COLOR_TYPES or comp != 0 or filt != 0 or interlace != 0:
        raise PngError("unsupported format")
    if width == 0 or height == 0:
        raise PngError("empty image")
    stored, _ = COLOR_TYPES[ctype_]
    bpp = 1 if ctype_ == 3 else stored
    d = zlib.decompressobj()
    try:
        raw = d.decompress(b"".join(idat))
    except zlib.error as e:
        raise PngError("bad image data") from e
    stride = width * bpp
    if not d.eof or len(raw) != height * (stride + 1):
        raise PngError("bad image data")
    px = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, stride, bpp)
    if ctype_ == 3:
        if plte is None or len(plte) % 3:
            raise PngError("bad palette")
        pal = np.frombuffer(plte, dtype=np.uint8).reshape(-1, 3)
        idx = px.reshape(-1)
        if idx.max(initial=0) >= len(pal):
            raise PngError("bad palette index")
        if trns:
            alpha = np.full(len(pal), 255, dtype=np.uint8)
            alpha[:min(len(trns), len(pal))] = np.frombuffer(trns[:len(pal)], dtype=np.uint8)
            rgba = np.concatenate([pal, alpha[:, None]], axis=1)[idx]
            return height, width, 4, "RGBA", rgba.tobytes()
        return height, width, 3, "RGB", pal[idx].tobytes()
    return height, width, stored, MODES[stored], px.tobytes()


def encode(height: int, width: int, channels: int, data: bytes, level: int = 6) -> bytes:
    """A PNG of 8-bit pixels (1 grey, 2 grey+alpha, 3 RGB, 4 RGBA), rows unfiltered."""
    if channels not in CHANNEL_COLOR_TYPE:
        raise ValueError(f"cannot encode {channels} channels")
    rows = np.frombuffer(bytes(data), dtype=np.uint8).reshape(height, width * channels)
    raw = np.concatenate([np.zeros((height, 1), dtype=np.uint8), rows], axis=1).tobytes()

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, CHANNEL_COLOR_TYPE[channels], 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, level)) + chunk(b"IEND", b"")
