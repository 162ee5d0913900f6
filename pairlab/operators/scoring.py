"""Inference with saved checkpoints: embeddings, pair scores, pair metrics, neighbours.

Images are embedded once per ``(model, image)`` in Arrow batches with the checkpoints'
weights broadcast to the tasks; everything downstream (pair joins, the head, losses,
accuracies, AUC) is relational and built-in.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import network, pixels
from . import checkpoints as ck
from ..session import ship_package
from .indexing import running_sum

EMBEDDED = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])


def embed_with(images: DataFrame, models: list, id_col: str = "image_id", data_col: str = "data") -> DataFrame:
    """Embed every usable image with every model of ``models`` (see ``checkpoints.collect_models``)."""
    spark = images.sparkSession
    ship_package(spark)
    outs = []
    for group in ck.model_groups(models):
        bc = spark.sparkContext.broadcast(group)

        def run(batches, bc=bc):
            ms = bc.value
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = pixels.model_input(pixels.stack_std(list(pdf[data_col]))).astype(np.float64)
                ids = pdf[id_col].to_numpy()
                for mid, preset, layers in ms:
                    e = network.embed(layers, x, preset)
                    yield pd.DataFrame({"model_id": mid, "image_id": ids, "embedding": list(e)})

        id_type = images.schema[id_col].dataType
        schema = T.StructType([EMBEDDED["model_id"], T.StructField("image_id", id_type), EMBEDDED["embedding"]])
        outs.append(images.select(F.col(id_col).alias(id_col), data_col).mapInPandas(run, schema))
    if not outs:
        return spark.createDataFrame([], EMBEDDED)
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def head_table(params: DataFrame) -> DataFrame:
    """Per complete checkpoint: preset and the head's two weight rows and biases."""
    p = ck.complete_params(params).where(F.col("layer").isin("head.weight", "head.bias"))
    v = F.transform("vals", lambda x: x.cast("double"))
    w = p.groupBy("model_id").agg(
        F.max("preset").alias("preset"),
        F.max(F.when(F.col("layer") == "head.weight", v)).alias("hw"),
        F.max(F.when(F.col("layer") == "head.bias", v)).alias("hb"))
    return w.select("model_id", "preset", F.slice("hw", 1, network.EMBEDDING_SIZE).alias("w0"),
                    F.slice("hw", network.EMBEDDING_SIZE + 1, network.EMBEDDING_SIZE).alias("w1"),
                    F.col("hb")[0].alias("b0"), F.col("hb")[1].alias("b1"))


def head_table_from(spark, models: list) -> DataFrame:
    """The same head table built from checkpoints already collected for embedding."""
    rows = [(mid, pre, [float(x) for x in lay["head.weight"][0]], [float(x) for x in lay["head.weight"][1]],
             float(lay["head.bias"][0]), float(lay["head.bias"][1])) for mid, pre, lay in models]
    return spark.createDataFrame(rows, "model_id string, preset string, w0 array<double>, w1 array<double>, "
                                       "b0 double, b1 double")


def _dot(a: str, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def score_pairs(pairs: DataFrame, embeddings: DataFrame, heads: DataFrame) -> DataFrame:
    """Score each pair under each model: ``model_id, pair_id, ..., scores, prediction, label``.

    ``pairs`` needs ``pair_id, left_id, right_id, label``; other columns are carried.  The
    head runs as built-in array expressions: ``d = |e_l - e_r|``, ``s_k = sigmoid(w_k . d + b_k)``.
    """
    emb = embeddings.select("model_id", "image_id", "embedding")
    left = emb.withColumnRenamed("image_id", "left_id").withColumnRenamed("embedding", "el")
    right = emb.withColumnRenamed("image_id", "right_id").withColumnRenamed("embedding", "er")
    j = pairs.join(left, "left_id").join(right, ["model_id", "right_id"]).join(F.broadcast(heads), "model_id")
    d = F.zip_with("el", "er", lambda a, b: F.abs(a - b))
    j = j.withColumn("d", d)
    s0 = 1.0 / (1.0 + F.exp(-(_dot("d", F.col("w0")) + F.col("b0"))))
    s1 = 1.0 / (1.0 + F.exp(-(_dot("d", F.col("w1")) + F.col("b1"))))
    keep = [c for c in pairs.columns if c not in ("left_id", "right_id", "label", "pair_id")]
    return j.select("model_id", "preset", "pair_id", *keep, "left_id", "right_id", F.array(s0, s1).alias("scores"),
                    F.when(s1 > s0, 1).otherwise(0).alias("prediction"), "label")


def pair_loss(scored: DataFrame) -> F.Column:
    """Per-pair loss in the form of the checkpoint's preset."""
    s0, s1 = F.col("scores")[0], F.col("scores")[1]
    sy = F.when(F.col("label") == 1, s1).otherwise(s0)
    softmax = -(sy - F.log(F.exp(s0) + F.exp(s1)))
    normalised = -F.log(sy / (s0 + s1))
    return F.when(F.col("preset") == "plain", normalised).otherwise(softmax)


def pair_cross_entropy(scored: DataFrame, keys=("model_id", "draw", "split")) -> DataFrame:
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("pairs"), F.avg(pair_loss(scored)).alias("mean_loss"))


def pair_top1_accuracy(scored: DataFrame, keys=("model_id", "draw", "split")) -> DataFrame:
    g = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.count_if(F.col("label") == 1).alias("pos"))
    return g.select(*keys, F.col("pairs").cast("long").alias("pairs"), F.col("correct").cast("long").alias("correct"),
                    (F.col("correct") / F.col("pairs")).alias("accuracy"),
                    (F.greatest("pos", F.col("pairs") - F.col("pos")) / F.col("pairs")).alias("majority"))


def pair_confusion_counts(scored: DataFrame, keys=("model_id", "draw", "split")) -> DataFrame:
    p, y = F.col("prediction"), F.col("label")
    g = scored.groupBy(*keys).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"), F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"), F.count_if((p == 0) & (y == 1)).alias("fn"))
    return g.select(*keys, *(F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")))


def pair_roc_auc(scored: DataFrame, keys=("model_id", "draw", "split")) -> DataFrame:
    """Area under the ROC curve of ``scores[1] - scores[0]``, ties counting one half.

    Exact Mann-Whitney form: rows are reduced to label counts per distinct margin, and the
    count of negatives below each margin is a distributed running sum, so a large group is
    never sorted in one task.
    """
    keys = list(keys)
    m = scored.select(*keys, (F.col("scores")[1] - F.col("scores")[0]).alias("margin"), "label")
    per = m.groupBy(*keys, "margin").agg(F.count_if(F.col("label") == 1).alias("npos"),
                                        F.count_if(F.col("label") == 0).alias("nneg"))
    cum = running_sum(per, keys, ["margin"], "nneg", "neg_upto")
    wins = cum.select(*keys, "npos", "nneg",
                      (F.col("npos") * (F.col("neg_upto") - F.col("nneg") + 0.5 * F.col("nneg"))).alias("w"))
    g = wins.groupBy(*keys).agg(F.sum("npos").alias("positives"), F.sum("nneg").alias("negatives"), F.sum("w").alias("w"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("w") / (F.col("positives") * F.col("negatives")))
    return g.select(*keys, F.col("positives").cast("long").alias("positives"),
                    F.col("negatives").cast("long").alias("negatives"), auc.alias("auc"))


def class_embedding_centroids(emb: DataFrame) -> DataFrame:
    """Per ``(model_id, split, class_key)``: size, element-wise mean embedding and mean L1 spread.

    Embeddings are summed position by position as a partial aggregate, then the centroid is
    joined back to its members (AQE broadcasts the centroid table when it is small).
    """
    keys = ["model_id", "split", "class_key"]
    ex = emb.select(*keys, F.posexplode("embedding").alias("pos", "v"))
    means = ex.groupBy(*keys, "pos").agg(F.avg("v").alias("v"))
    cent = means.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("pv")).select(
        *keys, F.col("pv.v").alias("centroid"))
    dist = F.aggregate(F.zip_with("embedding", "centroid", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, x: s + x)
    spread = emb.join(cent, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(dist).alias("spread"))
    return spread.join(cent, keys).select(*keys, F.col("n").cast("long").alias("n"), "centroid", "spread")


KNN_OUT = T.StructType([
    T.StructField("g", T.StringType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])


def l1_distances(a: np.ndarray, b: np.ndarray):
    """Distances of a few rows of ``a`` at a time to all of ``b``, with the first row's position.

    Goes column by column, so that the sums stay in the processor's cache.
    """
    step, columns = max(1, 100_000 // max(1, len(b))), np.ascontiguousarray(b.T)
    for s in range(0, len(a), step):
        total = np.zeros((len(a[s:s + step]), len(b)), dtype=np.result_type(a, b))
        gap = np.empty_like(total)
        for x, y in zip(a[s:s + step].T, columns, strict=True):
            np.subtract(x[:, None], y, out=gap)
            total += np.abs(gap, out=gap)
        yield s, total


def nearest_vectors(queries: np.ndarray, candidates: np.ndarray, k: int):
    """Positions and distances of the ``k`` nearest candidates of each query; of equal ones the first come first."""
    for _, distances in l1_distances(queries, candidates):
        for row in distances:
            best = np.argsort(row, kind="stable")[:k]
            yield best, row[best]


def nearest_pictures(queries: np.ndarray, candidates: np.ndarray, k: int):
    """Like ``nearest_vectors`` for the 8-bit pixels of pictures, and as exact.

    Sums over squares of two pictures are at most as far apart as the pictures.  So standardised pictures
    are only compared pixel by pixel if their sums are no farther apart than the ``k`` nearest found by sums.
    """

    def sums(rows: np.ndarray) -> np.ndarray:
        return pixels.square_sums(rows) if rows.shape[1] == pixels.STD_BYTES else rows.astype(np.float64)

    def distances(rows: np.ndarray, picture: np.ndarray) -> np.ndarray:
        found = candidates[rows]
        gaps = np.maximum(found, picture) - np.minimum(found, picture)
        return gaps.sum(axis=1, dtype=np.int64)

    for start, least in l1_distances(sums(queries), sums(candidates)):
        for picture, low in zip(queries[start:], least, strict=False):
            first = np.argpartition(low, min(k, len(low)) - 1)[:k]
            near = np.flatnonzero(low <= distances(first, picture).max())
            found = distances(near, picture)
            best = np.argsort(found, kind="stable")[:k]
            yield near[best], found[best]


def blocked_knn(queries: DataFrame, candidates: DataFrame, k: int, kind: str = "array",
                block_rows: int = 8192, group_col: str = "g") -> DataFrame:
    """Exact ``k`` nearest candidates by L1 distance for every query, per group ``g``.

    Inputs are ``(g, id, vec)`` with ``vec`` an ``array<double>`` (``kind="array"``) or
    8-bit pixels as ``binary`` (``kind="bytes"``).  Both sides are hashed into blocks of
    about ``block_rows``; each (query block, candidate block) pair is one task that keeps
    the best ``k`` per query, and a final top-``k`` merges the blocks.  No pair of rows is
    ever materialised, and ties go to the smaller candidate id.
    """
    ship_package(queries.sparkSession)
    qn = max(1, queries.count())
    cn = max(1, candidates.count())
    qa = max(1, int(np.ceil(qn / block_rows)))
    cb = max(1, int(np.ceil(cn / block_rows)))
    q = queries.select(group_col, "id", "vec", F.pmod(F.xxhash64("id"), F.lit(qa)).alias("qb"),
                       F.explode(F.sequence(F.lit(0), F.lit(cb - 1))).alias("cb"), F.lit(0).alias("side"))
    c = candidates.select(group_col, "id", "vec", F.explode(F.sequence(F.lit(0), F.lit(qa - 1))).alias("qb"),
                          F.pmod(F.xxhash64("id"), F.lit(cb)).alias("cb"), F.lit(1).alias("side"))
    both = q.unionByName(c)

    def top(pdf: pd.DataFrame) -> pd.DataFrame:
        qs, cs = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1].sort_values("id", kind="stable")
        if len(qs) == 0 or len(cs) == 0:
            return pd.DataFrame(columns=[f.name for f in KNN_OUT.fields])
        if kind == "bytes":
            qv, cv = (np.frombuffer(b"".join(x["vec"]), dtype=np.uint8).reshape(len(x), -1) for x in (qs, cs))
        else:
            qv, cv = (np.stack(x["vec"].to_numpy()) for x in (qs, cs))
        places, distances = zip(*(nearest_pictures if kind == "bytes" else nearest_vectors)(qv, cv, k), strict=True)
        return pd.DataFrame({"g": pdf[group_col].iloc[0], "image_id": np.repeat(qs["id"].to_numpy(), [len(x) for x in places]).astype(np.int64),
                             "neighbor_id": cs["id"].to_numpy()[np.concatenate(places)].astype(np.int64),
                             "distance": np.concatenate(distances).astype(np.float64)})

    part = both.groupBy(group_col, "qb", "cb").applyInPandas(top, KNN_OUT)
    w = Window.partitionBy("g", "image_id").orderBy("distance", "neighbor_id")
    return (part.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumnRenamed("g", group_col))


#: Neighbouring lists that are searched in one piece, and rows of either side in such a piece.
LISTS_TOGETHER, PIECE_ROWS = 16, 20_000


ASSIGNED = T.StructType([
    T.StructField("g", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
    T.StructField("list", T.IntegerType()),
])


def ivf_knn(queries: DataFrame, candidates: DataFrame, k: int, probe_share: float = 0.3, min_probes: int = 2,
            min_candidates_factor: int = 8, seed: int = 0, max_centroid_values: int = 5_000_000) -> DataFrame:
    """Approximate ``k`` nearest candidates by L1 distance with an inverted-file index.

    Per group, about sqrt(n) candidates chosen by keyed hash serve as list centroids; every
    candidate joins the list of its nearest centroid.  A query probes its nearest lists,
    at least ``probe_share`` of them and enough to hold ``min_candidates_factor * k``
    candidates, and exact distances are computed only against those lists, so the work
    grows as n^1.5 instead of n^2.  Returned distances are exact for the returned pairs.

    Lists are searched in pieces of several neighbouring ones: a query is sent once to each piece
    that holds lists it probes, and only its best ``k`` there come back.
    """
    from ..functions.hashing import keyed_hash

    spark = queries.sparkSession
    ship_package(spark)
    sizes = {r["g"]: r["n"] for r in candidates.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return spark.createDataFrame([], "g string, image_id bigint, neighbor_id bigint, distance double, rank int")
    lists = {g: max(1, int(round(np.sqrt(n)))) for g, n in sizes.items()}
    top = max(lists.values())
    w = Window.partitionBy("g").orderBy(keyed_hash(seed, "centroid", "id"), "id")
    picked = (candidates.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
              .select("g", "r", "vec").collect())
    cents: dict = {}
    for r in picked:
        if r["r"] <= lists[r["g"]]:
            cents.setdefault(r["g"], []).append((r["r"] - 1, np.asarray(r["vec"], dtype=np.float64)))
    total = sum(len(v) * len(v[0][1]) for v in cents.values())
    if total > max_centroid_values:
        raise ValueError("too many list centroids to broadcast; raise max_centroid_values or split the groups")
    bc = spark.sparkContext.broadcast({g: np.stack([c for _, c in sorted(v, key=lambda t: t[0])]) for g, v in cents.items()})

    def assign(batches):
        cm = bc.value
        for pdf in batches:
            out = []
            for g, part in pdf.groupby("g"):
                vec = np.stack(part["vec"].to_numpy())
                nearest = np.concatenate([d.argmin(axis=1) for _, d in l1_distances(vec, cm[g])])
                out.append(pd.DataFrame({"g": g, "id": part["id"].to_numpy(), "vec": list(vec), "list": nearest.astype(np.int32)}))
            if out:
                yield pd.concat(out)

    assigned = candidates.select("g", "id", "vec").mapInPandas(assign, ASSIGNED)
    path = _tmp_table(spark, "ivf-lists")
    assigned.write.parquet(path)
    assigned = spark.read.parquet(path)
    counts = {}
    for r in assigned.groupBy("g", "list").agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(r["g"], {})[r["list"]] = r["n"]
    bc_counts = spark.sparkContext.broadcast(counts)

    def probe(batches):
        cm, cn = bc.value, bc_counts.value
        for pdf in batches:
            out = []
            for g, part in pdf.groupby("g"):
                vec = np.stack(part["vec"].to_numpy())
                ids = part["id"].to_numpy()
                sizes_g = np.array([cn.get(g, {}).get(i, 0) for i in range(cm[g].shape[0])])
                need_probes = max(min_probes, int(np.ceil(probe_share * cm[g].shape[0])))
                for start, d in l1_distances(vec, cm[g]):
                    for q, row in enumerate(d, start):
                        order = np.argsort(row, kind="stable")
                        cum = np.cumsum(sizes_g[order])
                        enough = int(np.searchsorted(cum, min(cum[-1], min_candidates_factor * k))) + 1
                        chosen = np.sort(order[:max(need_probes, enough)])
                        pieces, first = np.unique(chosen // LISTS_TOGETHER, return_index=True)
                        out += [(g, int(ids[q]), vec[q], int(piece), lists.astype(np.int32))
                                for piece, lists in zip(pieces, np.split(chosen, first[1:]), strict=True)]
            if out:
                yield pd.DataFrame(out, columns=["g", "id", "vec", "piece", "lists"])

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        qs, cs = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1].sort_values("id", kind="stable")
        found = [np.zeros((3, 0))]
        if len(qs) and len(cs):
            qv, cv = np.stack(qs["vec"].to_numpy()), np.stack(cs["vec"].to_numpy())
            asked, member = np.concatenate(qs["lists"].to_numpy()), np.concatenate(cs["lists"].to_numpy())
            asker = np.repeat(np.arange(len(qs)), [len(x) for x in qs["lists"]])
            for one in np.unique(member):
                q, c = asker[asked == one], np.flatnonzero(member == one)
                for start, d in l1_distances(qv[q], cv[c]):
                    best = np.argsort(d, axis=1, kind="stable")[:, :k]
                    found.append(np.stack([np.repeat(q[start:start + len(d)], best.shape[1]), c[best].ravel(),
                                           np.take_along_axis(d, best, axis=1).ravel()]))
        q, c, d = np.concatenate(found, axis=1)
        order = np.lexsort((c, d, q))
        q, c, d = q[order].astype(np.int64), c[order].astype(np.int64), d[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        return pd.DataFrame({"g": pdf["g"].iloc[0], "image_id": qs["id"].to_numpy()[q[kept]],
                             "neighbor_id": cs["id"].to_numpy()[c[kept]], "distance": d[kept]})

    probes = queries.select("g", "id", "vec").mapInPandas(probe, "g string, id long, vec array<double>, piece int, lists array<int>")
    assigned = assigned.withColumn("piece", F.expr(f"list div {LISTS_TOGETHER}").cast("int"))
    # Large pieces are cut: every part of one side meets every part of the other.
    parts = assigned.groupBy("g", "piece").agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).cast("int").alias("parts"))
    most = queries.groupBy("g").count().agg(F.max("count")).first()[0] or 0
    query_parts = max(1, -(-most // PIECE_ROWS))

    def own(n: F.Column) -> F.Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    def every(n: F.Column) -> F.Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    q = probes.join(parts, ["g", "piece"]).select(
        "g", "piece", "id", "vec", "lists", F.lit(0).alias("side"), own(F.lit(query_parts)).alias("qp"), every(F.col("parts")).alias("cp"))
    c = assigned.join(parts, ["g", "piece"]).select(
        "g", "piece", "id", "vec", F.array("list").alias("lists"), F.lit(1).alias("side"), every(F.lit(query_parts)).alias("qp"),
        own(F.col("parts")).alias("cp"))
    near = q.unionByName(c).groupBy("g", "piece", "qp", "cp").applyInPandas(search, KNN_OUT)
    w2 = Window.partitionBy("g", "image_id").orderBy("distance", "neighbor_id")
    return near.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def _tmp_table(spark, name: str) -> str:
    from ..session import fresh_dir

    return fresh_dir(spark, name)
