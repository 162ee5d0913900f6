"""Checkpoint inference and metrics against NumPy brute force over the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairlab.functions import network as N
from pairlab.functions import pixels
from pairlab.operators import checkpoints as ck
from pairlab.operators import scoring as sc
from pairlab.plans import models
from pairlab.sources import tables


def test_inventory_flags_the_cut_checkpoint(spark, sf001):
    inv = {r.model_id: r for r in models.checkpoint_inventory(spark, sf001).collect()}
    assert inv["m-reg-0611"].complete is False
    assert inv["m-reg-0611"].missing == ["head.bias", "head.weight"]
    assert inv["m-reg-0419"].complete and inv["m-reg-0419"].trainable == 5264
    assert inv["m-plain-0502"].complete and inv["m-plain-0502"].expected == 5244


def test_scores_match_numpy(spark, sf001):
    ms = ck.collect_models(tables.model_params(spark, sf001))
    scored = models.score_pairs(spark, sf001).collect()
    imgs = {r.image_id: r.data for r in tables.class_images(spark, sf001).collect() if r.data and len(r.data) == 4096
            and (r.height, r.width, r.channels) == (32, 32, 4)}
    pairs = {r.pair_id: r for r in tables.pair_sets(spark, sf001).collect()}
    by_model = {m: (pre, lay) for m, pre, lay in ms}
    assert {r.model_id for r in scored} == set(by_model)
    for r in scored[:40]:
        pre, lay = by_model[r.model_id]
        p = pairs[r.pair_id]
        x = pixels.model_input(pixels.stack_std([imgs[p.left_id], imgs[p.right_id]])).astype(np.float64)
        e = N.encode(lay, x, pre)
        s = N.head_scores(lay, np.abs(e[0] - e[1])[None])[0]
        assert np.allclose(r.scores, s, atol=1e-9)
        assert r.prediction == int(s[1] > s[0])


def test_auc_matches_pairwise_count(spark, sf001):
    scored = models.scored_pairs(spark, sf001)
    auc = {(r.model_id, r.draw, r.split): r.auc for r in sc.pair_roc_auc(scored).collect()}
    pdf = scored.select("model_id", "draw", "split", (F.col("scores")[1] - F.col("scores")[0]).alias("m"), "label").toPandas()
    for key, g in pdf.groupby(["model_id", "draw", "split"]):
        pos, neg = g[g.label == 1].m.to_numpy(), g[g.label == 0].m.to_numpy()
        if len(pos) == 0 or len(neg) == 0:
            assert auc[key] is None
            continue
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert abs(auc[key] - wins / (len(pos) * len(neg))) < 1e-12


@pytest.mark.parametrize("kind", ["array", "bytes"])
def test_blocked_knn_matches_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    q = rng.integers(0, 256, (23, 16)).astype(np.uint8)
    c = rng.integers(0, 256, (41, 16)).astype(np.uint8)
    c[5] = c[6]  # a tie, broken by the smaller id

    def frame(a, base):
        vec = [bytes(v) for v in a] if kind == "bytes" else [v.astype(float).tolist() for v in a]
        return spark.createDataFrame(pd.DataFrame({"g": "x", "id": np.arange(len(a)) + base, "vec": vec}))

    got = sc.blocked_knn(frame(q, 0), frame(c, 1000), 3, kind, block_rows=10).collect()
    d = np.abs(q[:, None, :].astype(int) - c[None, :, :].astype(int)).sum(axis=2)
    for r in got:
        order = np.lexsort((np.arange(len(c)), d[r.image_id]))[:3]
        assert r.neighbor_id == 1000 + order[r.rank - 1]
        assert r.distance == d[r.image_id, order[r.rank - 1]]
    assert len(got) == 23 * 3


def test_nearest_train_images_ranks(spark, sf001):
    rows = models.nearest_train_images(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault((r.model_id, r.image_id), []).append(r)
    for group in by.values():
        group.sort(key=lambda r: r.rank)
        assert [r.rank for r in group] == list(range(1, len(group) + 1))
        assert all(a.distance <= b.distance for a, b in zip(group, group[1:]))


def test_average_of_one_model_is_itself(spark, sf001):
    params = tables.model_params(spark, sf001).where(F.col("model_id") == "m-reg-0419")
    avg = {r.layer: r for r in ck.average_checkpoints(params).collect()}
    orig = {r.layer: r for r in params.collect()}
    assert set(avg) == set(orig)
    for k, r in avg.items():
        assert r.models == 1 and np.allclose(r.vals, orig[k].vals)


def test_nearest_class_recall_agrees_with_neighbours(spark, sf001):
    rec = {r.model_id: r for r in models.nearest_class_recall(spark, sf001).collect()}
    nn = models.nearest_train_images(spark, sf001).collect()
    for mid, r in rec.items():
        rows = [x for x in nn if x.model_id == mid]
        images = {x.image_id for x in rows}
        hit1 = sum(1 for x in rows if x.rank == 1 and x.same_class)
        hit5 = len({x.image_id for x in rows if x.same_class})
        assert r.test_images == len(images)
        assert abs(r.recall_at_1 - hit1 / len(images)) < 1e-12 and abs(r.recall_at_5 - hit5 / len(images)) < 1e-12


def test_list_search_sends_few_rows_and_finds_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(sc, "LISTS_TOGETHER", 3)
    monkeypatch.setattr(sc, "PIECE_ROWS", 25)
    vectors = np.random.default_rng(5).integers(0, 6, (260, 3)).astype(float)  # coarse, so that distances tie
    rows = spark.createDataFrame([("m", k, v.tolist()) for k, v in enumerate(vectors)], "g string, id long, vec array<double>")
    found = sc.ivf_knn(rows.where("id < 60"), rows.where("id >= 60"), 4, probe_share=1.0)
    # Pairs of vectors are compared inside tasks; they are not rows that a join writes to disk.
    assert "FlatMapGroupsInPandas" in found._jdf.queryExecution().toString()
    nearest = {(r.image_id, r["rank"]): (r.neighbor_id, r.distance) for r in found.collect()}
    for q in range(60):
        d = np.abs(vectors[60:] - vectors[q]).sum(axis=1)
        order = np.lexsort((np.arange(len(d)), d))[:4]
        assert [nearest.pop((q, k + 1)) for k in range(4)] == [(int(c) + 60, d[c]) for c in order]
    assert not nearest


def test_nearest_pictures_are_exact_with_few_compared(monkeypatch):
    rng = np.random.default_rng(5)
    kinds = np.kron(rng.integers(0, 200, (20, 4, 4, 4)), np.ones((1, 8, 8, 1), dtype=np.int64))
    pictures = (kinds[rng.integers(0, 20, 300)] + rng.integers(0, 50, (300, 32, 32, 4))).astype(np.uint8).reshape(300, -1)
    queries, candidates = pictures[:40], np.concatenate([pictures[40:], pictures[30:60]])
    compared = []
    maximum = np.maximum
    monkeypatch.setattr(np, "maximum", lambda a, b: (compared.append(len(a)), maximum(a, b))[1])
    found = list(sc.nearest_pictures(queries, candidates, 3))
    assert len(found) == 40 and sum(compared) < 40 * len(candidates) / 4
    for query, (places, distances) in zip(queries, found, strict=True):
        every = np.abs(candidates.astype(np.int64) - query).sum(axis=1)
        best = np.argsort(every, kind="stable")[:3]
        assert places.tolist() == best.tolist() and distances.tolist() == every[best].tolist()
    assert [len(places) for places, _ in sc.nearest_pictures(queries[:2], candidates[:2], 5)] == [2, 2]
