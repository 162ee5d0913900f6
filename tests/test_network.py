"""The twin network's gradients, losses and distributed training loop."""

from __future__ import annotations


import threading

import numpy as np
import pytest

from pairlab.functions import network as N


@pytest.mark.parametrize("preset", ["regularized", "plain"])
def test_gradients_match_finite_differences(preset):
    cfg = N.TrainConfig(preset=preset, dropout=0.0, l2=1e-3)
    p = N.init_params(preset, 1)
    rng = np.random.default_rng(0)
    xl, xr, y = rng.random((3, 4, 32, 32)), rng.random((3, 4, 32, 32)), np.array([0, 1, 1])
    _, g, _ = N.loss_and_grads(p, xl, xr, y, cfg, rng)

    def f(q):
        loss, _, _ = N.loss_and_grads(q, xl, xr, y, cfg, rng)
        return loss + 0.5 * cfg.l2 * sum((q[k] ** 2).sum() for k in N.L2_LAYERS)

    for k in N.trainable(preset):
        idx = tuple(int(rng.integers(0, s)) for s in p[k].shape)
        up = {a: b.copy() for a, b in p.items()}
        dn = {a: b.copy() for a, b in p.items()}
        up[k][idx] += 1e-5
        dn[k][idx] -= 1e-5
        num = (f(up) - f(dn)) / 2e-5
        # A ReLU kink inside the step can move the estimate slightly; wrong gradients miss by far more.
        assert abs(num - g[k][idx]) <= 2e-3 * max(1e-3, abs(num) + abs(g[k][idx])), k


@pytest.mark.parametrize("preset", ["regularized", "plain"])
def test_single_precision_is_kept_through_all_layers(preset):
    cfg, rng = N.TrainConfig(preset=preset), np.random.default_rng(0)
    p, x, y = N.init_params(preset, 1), rng.random((6, 4, 32, 32)), np.array([0, 1, 1])
    loss, grads, _ = N.loss_and_grads(p, x[:3], x[3:], y, cfg, np.random.default_rng(1))
    single = {k: a.astype(np.float32) for k, a in p.items()}, x[:3].astype(np.float32), x[3:].astype(np.float32)
    near, found, _ = N.loss_and_grads(*single, y, cfg, np.random.default_rng(1))
    assert abs(near - loss) < 1e-5
    assert {g.dtype for g in found.values()} == {np.dtype(np.float32)}
    assert all(np.allclose(found[k], grads[k], atol=1e-4 * max(1e-3, np.abs(grads[k]).max())) for k in grads)


def test_softmax_loss_examples():
    s = np.array([[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]])
    loss, _ = N.pair_loss(s, np.array([0, 0, 0]), "regularized")
    assert np.allclose(loss, [0.313262, 0.693147, 1.313262], atol=1e-6)


def test_parameter_counts():
    for preset, expected in (("regularized", 5264), ("plain", 5244)):
        p = N.init_params(preset)
        assert sum(p[k].size for k in N.trainable(preset)) == expected


def _samples(spark, n, seed):
    """Made-up pairs: equal pictures for label 1, unrelated ones for label 0."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        one, other = rng.bytes(4096), rng.bytes(4096)
        rows.append((i, one, one if i % 2 else other, i % 2))
    return spark.createDataFrame(rows, "pair_id bigint, left binary, right binary, label int")


def _embed_by_definition(p, x, preset):
    """One image through the layers exactly as they are defined, with plain loops."""
    def conv(inp, w, b):
        f, c, k, _ = w.shape
        size = inp.shape[1] - k + 1
        out = np.zeros((f, size, size))
        for o in range(f):
            for i in range(size):
                for j in range(size):
                    out[o, i, j] = b[o] + np.sum(w[o] * inp[:, i:i + k, j:j + k])
        return out

    def pool(a):
        c, h, w = a.shape
        return np.array([[[a[ch, 2 * i:2 * i + 2, 2 * j:2 * j + 2].mean() for j in range(w // 2)]
                          for i in range(h // 2)] for ch in range(c)])

    def bn(a, name):
        g, b, m, v = (p[f"{name}.{k}"] for k in ("gamma", "beta", "mean", "var"))
        return np.stack([g[c] * (a[c] - m[c]) / np.sqrt(v[c] + 0.001) + b[c] for c in range(a.shape[0])])

    h = pool(np.maximum(conv(x, p["conv1.weight"], p["conv1.bias"]), 0))
    if preset == "regularized":
        h = bn(h, "bn1")
    h = pool(np.maximum(conv(h, p["conv2.weight"], p["conv2.bias"]), 0))
    if preset == "regularized":
        h = bn(h, "bn2")
    flat = np.array([h[c, r, k] for c in range(2) for r in range(4) for k in range(4)])
    z = np.array([np.dot(p["dense.weight"][k], flat) + p["dense.bias"][k] for k in range(64)])
    return 1 / (1 + np.exp(-z))


@pytest.mark.parametrize("preset", ["regularized", "plain"])
def test_embedding_matches_layer_definitions(preset):
    rng = np.random.default_rng(4)
    p = N.init_params(preset, 2)
    if preset == "regularized":
        for name in ("bn1", "bn2"):
            c = p[f"{name}.mean"].shape[0]
            p[f"{name}.mean"] = rng.random(c)
            p[f"{name}.var"] = rng.random(c) + 0.5
            p[f"{name}.gamma"] = rng.random(c) + 0.5
            p[f"{name}.beta"] = rng.random(c) - 0.5
    x = rng.random((2, 4, 32, 32))
    fast = N.embed(p, x, preset)
    for i in range(2):
        assert np.allclose(fast[i], _embed_by_definition(p, x[i], preset), atol=1e-12)
