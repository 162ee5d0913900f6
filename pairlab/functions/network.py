"""The twin network in NumPy: layer specification, inference, gradients and Adam.

One encoder is shared by both images of a pair:

    conv 9x9 (4 -> 8) + ReLU -> 2x2 mean pool -> [batch norm] -> conv 5x5 (8 -> 2) + ReLU
    -> 2x2 mean pool -> [batch norm] -> flatten (c*16 + row*4 + col) -> dense 64 + sigmoid
    -> [dropout]

and the head scores the element-wise absolute difference of the two embeddings with a
2-unit sigmoid layer; index 1 means "same class".  Bracketed steps belong to the
``regularized`` preset only.  Convolutions are unpadded, stride-1 cross-correlations.

These are per-batch kernels called inside Spark tasks; the jobs around them decide what
data each task sees and how results are combined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import as_strided

# Layer names and shapes of a complete checkpoint, per preset.
REGULARIZED_LAYERS = {
    "conv1.weight": (8, 4, 9, 9), "conv1.bias": (8,),
    "bn1.gamma": (8,), "bn1.beta": (8,), "bn1.mean": (8,), "bn1.var": (8,),
    "conv2.weight": (2, 8, 5, 5), "conv2.bias": (2,),
    "bn2.gamma": (2,), "bn2.beta": (2,), "bn2.mean": (2,), "bn2.var": (2,),
    "dense.weight": (64, 32), "dense.bias": (64,),
    "head.weight": (2, 64), "head.bias": (2,),
}
PLAIN_LAYERS = {k: v for k, v in REGULARIZED_LAYERS.items() if not k.startswith("bn")}
PRESET_LAYERS = {"regularized": REGULARIZED_LAYERS, "plain": PLAIN_LAYERS}
# Running statistics: stored with a checkpoint, but not trained by gradients.
RUNNING_STATS = ("bn1.mean", "bn1.var", "bn2.mean", "bn2.var")
# Weights that L2 regularisation applies to (biases and normalisation parameters are exempt).
L2_LAYERS = ("conv1.weight", "conv2.weight", "dense.weight", "head.weight")
BN_EPS = 1e-3
BN_MOMENTUM = 0.99
EMBEDDING_SIZE = 64


@dataclass
class TrainConfig:
    """Training settings; the defaults are the regularised preset's."""

    preset: str = "regularized"
    epochs: int = 64
    batch_size: int = 32
    learning_rate: float = 1e-3
    l2: float = 1e-6
    dropout: float = 0.75
    beta1: float = 0.9
    beta2: float = 0.999
    adam_eps: float = 1e-8
    seed: int = 0
    # One dropout mask per pair, applied to both images, so the pair's difference keeps only
    # the units both sides kept; False draws an independent mask for each image.
    shared_dropout: bool = True
    # Number type of scores and gradients; weights and Adam's moments are kept as float64.
    precision: str = "float64"

    @classmethod
    def plain(cls, **kw) -> "TrainConfig":
        return cls(preset="plain", l2=0.0, dropout=0.0, **kw)


def trainable(preset: str) -> list[str]:
    return [k for k in PRESET_LAYERS[preset] if k not in RUNNING_STATS]


def init_params(preset: str, seed: int = 0) -> dict[str, np.ndarray]:
    """Glorot-uniform weights, zero biases, unit gamma and variance, zero beta and mean."""
    rng = np.random.default_rng(seed)
    out = {}
    for name, shape in PRESET_LAYERS[preset].items():
        if name.endswith(".weight"):
            if len(shape) == 4:
                fan_in, fan_out = shape[1] * shape[2] * shape[3], shape[0] * shape[2] * shape[3]
            else:
                fan_in, fan_out = shape[1], shape[0]
            limit = np.sqrt(6.0 / (fan_in + fan_out))
            out[name] = rng.uniform(-limit, limit, size=shape)
        elif name.endswith((".gamma", ".var")):
            out[name] = np.ones(shape)
        else:
            out[name] = np.zeros(shape)
    return out


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _patches(x: np.ndarray, k: int) -> np.ndarray:
    """``(n, h, w, c)`` -> ``(windows, (k+1) * (k+1) * c)``: what each 2x2 window of the convolution's output sees.

    Pooling takes the same windows.  Neighbours share most of what they see, so a pixel is copied
    about a quarter as often as for single outputs.
    """
    x = np.ascontiguousarray(x)
    n, h, w, c = x.shape
    image, row, column, value = x.strides
    seen = as_strided(x, (n, (h - k + 1) // 2, (w - k + 1) // 2, k + 1, (k + 1) * c), (image, 2 * row, 2 * column, row, value), writeable=False)
    return seen.reshape(-1, (k + 1) ** 2 * c)


def _window_weights(w: np.ndarray) -> np.ndarray:
    """``(f, c, k, k)`` -> ``((k+1) * (k+1) * c, 4 * f)``: the kernels at each of the four places of a window."""
    f, c, k, _ = w.shape
    out = np.zeros((k + 1, k + 1, c, 2, 2, f), dtype=w.dtype)
    for u in range(2):
        for v in range(2):
            out[u:u + k, v:v + k, :, u, v] = w.transpose(2, 3, 1, 0)
    return out.reshape(-1, 4 * f)


def _unfold(a: np.ndarray, n: int) -> np.ndarray:
    """``(windows, 4 * f)`` -> ``(n, h, w, f)``: the places of square images' 2x2 windows, side by side."""
    half = math.isqrt(len(a) // n)
    return a.reshape(n, half, half, 2, 2, -1).transpose(0, 1, 3, 2, 4, 5).reshape(n, 2 * half, 2 * half, -1)


def _conv_pool(x: np.ndarray, w: np.ndarray, b: np.ndarray):
    """Convolution, ReLU and 2x2 mean pool; also returns the patches and the four ReLU outputs of each window."""
    f, _, k, _ = w.shape
    patches = _patches(x, k)
    a = patches @ _window_weights(w)
    a += np.tile(b, 4)
    np.maximum(a, 0.0, out=a)
    pooled = (a[:, :f] + a[:, 2 * f:3 * f] + (a[:, f:2 * f] + a[:, 3 * f:])) / 4.0
    return pooled.reshape(len(x), (x.shape[1] - k + 1) // 2, -1, f), (patches, a)


def encode(p: dict, x: np.ndarray, preset: str, train: bool = False, rng=None, dropout: float = 0.0,
           cache: dict | None = None, batch_stats: dict | None = None, mask: np.ndarray | None = None) -> np.ndarray:
    """Embeddings ``(n, 64)`` of images ``x`` ``(n, 4, 32, 32)``.

    In training, batch normalisation uses the batch's statistics (returned in
    ``batch_stats``) and dropout zeroes ``dropout`` of the units; at inference both use the
    stored running statistics and no dropout.
    """
    reg = preset == "regularized"
    # Inside, channels come last: (n, rows, columns, channels).
    p1, conv1 = _conv_pool(x.transpose(0, 2, 3, 1), p["conv1.weight"], p["conv1.bias"])
    if reg:
        q1, bn1 = _bn(p1, p, "bn1", train, batch_stats)
    else:
        q1, bn1 = p1, None
    p2, conv2 = _conv_pool(q1, p["conv2.weight"], p["conv2.bias"])
    if reg:
        q2, bn2 = _bn(p2, p, "bn2", train, batch_stats)
    else:
        q2, bn2 = p2, None
    flat = q2.transpose(0, 3, 1, 2).reshape(len(x), -1)
    e = sigmoid(flat @ p["dense.weight"].T + p["dense.bias"])
    if train and dropout > 0.0:
        keep = 1.0 - dropout
        if mask is None:
            mask = ((rng.random(e.shape) < keep) / keep).astype(e.dtype)
        e_out = e * mask
    else:
        mask = None
        e_out = e
    if cache is not None:
        cache.update(conv1=conv1, bn1=bn1, conv2=conv2, bn2=bn2, flat=flat, e=e, mask=mask)
    return e_out


def embed(p: dict, x: np.ndarray, preset: str, chunk: int = 64) -> np.ndarray:
    """Inference embeddings in chunks, so what the convolutions copy of a large batch never
    need more than ``chunk`` images' worth of memory (about 30 MB for 64 images)."""
    if len(x) <= chunk:
        return encode(p, x, preset)
    return np.concatenate([encode(p, x[i:i + chunk], preset) for i in range(0, len(x), chunk)])


def _bn(h: np.ndarray, p: dict, name: str, train: bool, batch_stats: dict | None):
    rows = h.reshape(-1, h.shape[-1])
    if train:
        mu = rows.mean(axis=0)
        var = rows.var(axis=0)
        if batch_stats is not None:
            batch_stats[name] = (mu, var)
    else:
        mu, var = p[f"{name}.mean"], p[f"{name}.var"]
    inv = 1.0 / np.sqrt(var + BN_EPS)
    xhat = (rows - mu) * inv
    return (p[f"{name}.gamma"] * xhat + p[f"{name}.beta"]).reshape(h.shape), (xhat, inv)


def _bn_back(g: np.ndarray, p: dict, name: str, saved, grads: dict) -> np.ndarray:
    xhat, inv = saved
    rows = g.reshape(xhat.shape)
    along, total = np.einsum("mc,mc->c", rows, xhat), rows.sum(axis=0)
    grads[f"{name}.gamma"], grads[f"{name}.beta"] = along, total
    m = len(rows)
    return (p[f"{name}.gamma"] * inv * (rows - total / m - xhat * (along / m))).reshape(g.shape)


def head_scores(p: dict, d: np.ndarray) -> np.ndarray:
    """Two sigmoid scores per pair from the absolute embedding difference ``d``."""
    return sigmoid(d @ p["head.weight"].T + p["head.bias"])


def pair_loss(s: np.ndarray, y: np.ndarray, preset: str) -> tuple[np.ndarray, np.ndarray]:
    """Per-pair loss and its gradient with respect to the scores.

    ``regularized``: cross-entropy of the softmax of the scores.
    ``plain``: ``-ln(s[y] / (s[0] + s[1]))``, the scores normalised by their sum.
    """
    idx = np.arange(len(y))
    if preset == "regularized":
        m = s.max(axis=1, keepdims=True)
        ex = np.exp(s - m)
        sm = ex / ex.sum(axis=1, keepdims=True)
        loss = -np.log(sm[idx, y])
        g = sm.copy()
        g[idx, y] -= 1.0
    else:
        tot = s.sum(axis=1)
        loss = -np.log(s[idx, y] / tot)
        g = np.repeat((1.0 / tot)[:, None], 2, axis=1)
        g[idx, y] -= 1.0 / s[idx, y]
    return loss, g


def loss_and_grads(p: dict, xl: np.ndarray, xr: np.ndarray, y: np.ndarray, cfg: TrainConfig, rng):
    """Mean loss of a mini-batch, gradients of the trainable layers, and batch statistics."""
    n = len(y)
    x = np.concatenate([xl, xr], axis=0)
    cache: dict = {}
    stats: dict = {}
    mask = None
    if cfg.dropout > 0.0 and cfg.shared_dropout:
        keep = 1.0 - cfg.dropout
        half = ((rng.random((n, EMBEDDING_SIZE)) < keep) / keep).astype(x.dtype)
        mask = np.concatenate([half, half], axis=0)
    e = encode(p, x, cfg.preset, train=True, rng=rng, dropout=cfg.dropout, cache=cache, batch_stats=stats, mask=mask)
    el, er = e[:n], e[n:]
    diff = el - er
    d = np.abs(diff)
    zh = d @ p["head.weight"].T + p["head.bias"]
    s = sigmoid(zh)
    loss, gs = pair_loss(s, y, cfg.preset)
    gs = gs / n
    grads: dict = {}
    gzh = gs * s * (1.0 - s)
    grads["head.weight"] = gzh.T @ d
    grads["head.bias"] = gzh.sum(axis=0)
    gd = gzh @ p["head.weight"]
    sign = np.sign(diff)
    ge = np.concatenate([gd * sign, -gd * sign], axis=0)
    if cache["mask"] is not None:
        ge = ge * cache["mask"]
    ee = cache["e"]
    gzd = ge * ee * (1.0 - ee)
    grads["dense.weight"] = gzd.T @ cache["flat"]
    grads["dense.bias"] = gzd.sum(axis=0)
    gq2 = (gzd @ p["dense.weight"]).reshape(2 * n, 2, 4, 4).transpose(0, 2, 3, 1)
    reg = cfg.preset == "regularized"
    gp2 = _bn_back(gq2, p, "bn2", cache["bn2"], grads) if reg else gq2
    gz2 = _conv_pool_grads(gp2, cache["conv2"], p["conv2.weight"].shape, "conv2", grads)
    gq1 = _conv_input_grad(gz2, p["conv2.weight"], 2 * n)
    gp1 = _bn_back(gq1, p, "bn1", cache["bn1"], grads) if reg else gq1
    _conv_pool_grads(gp1, cache["conv1"], p["conv1.weight"].shape, "conv1", grads)
    if cfg.l2 > 0:
        for k in L2_LAYERS:
            grads[k] = grads[k] + cfg.l2 * p[k]
    return float(loss.mean()), grads, stats


def _conv_pool_grads(g: np.ndarray, saved: tuple, shape: tuple, name: str, grads: dict) -> np.ndarray:
    """Gradients of a convolution's layers from that of its pooled output; returns that of the four places of each window."""
    patches, a = saved
    f, c, k, _ = shape
    gz = (a > 0) * np.tile(g.reshape(-1, f) / 4.0, 4)
    found = (patches.T @ gz).reshape(k + 1, k + 1, c, 2, 2, f)
    grads[f"{name}.weight"] = sum(found[u:u + k, v:v + k, :, u, v] for u in range(2) for v in range(2)).transpose(3, 2, 0, 1)
    grads[f"{name}.bias"] = gz.sum(axis=0).reshape(4, f).sum(axis=0)
    return gz


def _conv_input_grad(gz: np.ndarray, w: np.ndarray, n: int) -> np.ndarray:
    """Gradient of a convolution's input: the turned kernels over its output's gradient with a margin of zeros."""
    k = w.shape[2]
    inner = _unfold(gz, n)
    size = inner.shape[1]
    wide = np.zeros((n, size + 2 * k - 2, size + 2 * k - 2, inner.shape[3]), dtype=gz.dtype)
    wide[:, k - 1:k - 1 + size, k - 1:k - 1 + size] = inner
    return _unfold(_patches(wide, k) @ _window_weights(w[:, :, ::-1, ::-1].swapaxes(0, 1)), n)


def adam_step(p: dict, grads: dict, m: dict, v: dict, t: int, cfg: TrainConfig) -> None:
    """One Adam update of the trainable layers, in place; ``t`` is the 1-based step count."""
    b1, b2 = cfg.beta1, cfg.beta2
    for k, g in grads.items():
        m[k] = b1 * m[k] + (1 - b1) * g
        v[k] = b2 * v[k] + (1 - b2) * g * g
        mh = m[k] / (1 - b1 ** t)
        vh = v[k] / (1 - b2 ** t)
        p[k] = p[k] - cfg.learning_rate * mh / (np.sqrt(vh) + cfg.adam_eps)


def update_running_stats(p: dict, stats: dict) -> None:
    for name, (mu, var) in stats.items():
        p[f"{name}.mean"] = BN_MOMENTUM * p[f"{name}.mean"] + (1 - BN_MOMENTUM) * mu
        p[f"{name}.var"] = BN_MOMENTUM * p[f"{name}.var"] + (1 - BN_MOMENTUM) * var
