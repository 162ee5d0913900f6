"""NumPy pixel kernels run inside Spark tasks on Arrow batches.

Images travel as ``binary`` row-major, channel-interleaved (HWC) 8-bit pixels with their
``height``, ``width`` and ``channels``.  These kernels are pure functions of one image (or
of a batch of equally shaped images), called from pandas UDFs.
"""

from __future__ import annotations

import numpy as np

# Luminance weights in thousandths for R, G and B, with the rounding offset of 500.
LUMA_WEIGHTS = (299, 587, 114)
LUMA_ROUND = 500
# Divisor the model input uses for every channel, alpha included.
MODEL_DIVISOR = 225.0
# Standardised image shape.
STD_SIZE = 32
STD_CHANNELS = 4
STD_BYTES = STD_SIZE * STD_SIZE * STD_CHANNELS


def as_hwc(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def stack_std(datas) -> np.ndarray:
    """Stack standardised images (4,096 bytes each) into a ``(n, 32, 32, 4)`` uint8 array."""
    if len(datas) == 0:
        return np.zeros((0, STD_SIZE, STD_SIZE, STD_CHANNELS), dtype=np.uint8)
    flat = np.frombuffer(b"".join(datas), dtype=np.uint8)
    return flat.reshape(len(datas), STD_SIZE, STD_SIZE, STD_CHANNELS)


def square_sums(images: np.ndarray, size: int = 8) -> np.ndarray:
    """Each channel's sum over every ``size`` x ``size`` square of standardised images: ``(n, 64)`` for squares of 8.

    The L1 distance of two images' sums is never greater than that of the images.
    """
    squares = images.reshape(len(images), STD_SIZE // size, size, STD_SIZE // size, size, STD_CHANNELS)
    return squares.sum(axis=(2, 4), dtype=np.int64).reshape(len(images), -1).astype(np.float32)


def model_input(batch_hwc: np.ndarray, divisor: float = MODEL_DIVISOR) -> np.ndarray:
    """Channels-first float32 input, every value divided by ``divisor``: ``(n, 4, 32, 32)``."""
    chw = np.transpose(batch_hwc, (0, 3, 1, 2)).astype(np.float64) / divisor
    return chw.astype(np.float32)


def to_rgba(img: np.ndarray) -> np.ndarray:
    """Grey to ``(g, g, g, 255)``, grey+alpha to ``(g, g, g, a)``, RGB gains alpha 255."""
    h, w, c = img.shape
    if c == 4:
        return img
    out = np.empty((h, w, 4), dtype=np.uint8)
    if c in (1, 2):
        out[..., 0] = out[..., 1] = out[..., 2] = img[..., 0]
    else:
        out[..., :3] = img[..., :3]
    out[..., 3] = img[..., 1] if c == 2 else 255
    return out


def to_grayscale(img: np.ndarray) -> np.ndarray:
    """One luminance channel: ``(299 R + 587 G + 114 B + 500) div 1000``; grey keeps its value."""
    h, w, c = img.shape
    if c in (1, 2):
        return np.ascontiguousarray(img[..., :1])
    rgb = img[..., :3].astype(np.int64)
    y = (rgb[..., 0] * LUMA_WEIGHTS[0] + rgb[..., 1] * LUMA_WEIGHTS[1] + rgb[..., 2] * LUMA_WEIGHTS[2]
         + LUMA_ROUND) // 1000
    return y.astype(np.uint8).reshape(h, w, 1)


def triangle_weights(n: int, m: int) -> np.ndarray:
    """Integer weights ``(m, n)`` of input index x for output index o when resizing n -> m.

    ``w[o, x] = max(0, 2 max(n, m) - |(2x + 1) m - (2o + 1) n|)``: an antialiased triangle
    filter on the pixel-centre grid, exact in integers.
    """
    x = np.arange(n, dtype=np.int64)
    o = np.arange(m, dtype=np.int64)
    dist = np.abs((2 * x[None, :] + 1) * m - (2 * o[:, None] + 1) * n)
    return np.maximum(0, 2 * max(n, m) - dist)


def resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear (triangle) resize of each channel: ``(2S + T) div (2T)`` per output pixel."""
    h, w, c = img.shape
    if (h, w) == (height, width):
        return img
    wr = triangle_weights(h, height)           # (height, h)
    wc = triangle_weights(w, width)            # (width, w)
    src = img.astype(np.int64)
    rows = np.einsum("oh,hwc->owc", wr, src)   # exact int64 sums
    s = np.einsum("pw,owc->opc", wc, rows)
    t = (wr.sum(axis=1)[:, None] * wc.sum(axis=1)[None, :])[:, :, None]
    return ((2 * s + t) // (2 * t)).astype(np.uint8)
