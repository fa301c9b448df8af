"""Exact per-row feature attributions (path-dependent TreeSHAP) for the boosted trees.

The trees are read from the saved model's node table and broadcast; their
size is bounded by ``trees * 2^(depth + 1)`` nodes whatever the data size.
Rows are explained in Arrow batches with ``mapInArrow``.

For one leaf with the set U of distinct features on its path, the expected
leaf weight given a feature subset S is ``prod_{j in S} o_j * prod_{j not in S} z_j``,
where ``z_j`` is the product of the cover fractions of the path's edges on
feature j and ``o_j`` is 1 when the row follows all those edges. The Shapley
value of feature i from that leaf is therefore
``v * (o_i - z_i) * sum_k k! (d-k-1)! / d! * e_k``, with ``e_k`` the degree-k
coefficient of ``prod_{j != i} (z_j + o_j t)`` (Lundberg et al., 2020).
Summing over leaves and trees gives exact values that add up, with the base
value, to the model margin.

A few leaves test each feature at a few thresholds only, so their values are the same for
all rows that lie between the same thresholds. Where there are many rows, the values are
therefore worked out once for each such cell and looked up for each row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schema

# MLlib's binary GBT probability is sigmoid(2 * margin); attributions are on
# the log-odds scale, so every tree output is doubled.
LOG_ODDS_SCALE = 2.0
CELLS = 512  # most cells between the thresholds of leaves that are looked up together
CHUNK_ROWS = 200_000  # rows that are explained at once


def read_trees(spark: SparkSession, gbt_path: str, tree_weights: list[float]) -> list[dict]:
    """Read a saved boosted-tree stage into per-tree node arrays (a bounded, small table)."""
    nodes = spark.read.parquet(f"{gbt_path}/data").select(
        "treeID",
        "nodeData.id",
        "nodeData.prediction",
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        "nodeData.leftChild",
        "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.gain").alias("gain"),
    ).toPandas()
    wmap = dict(enumerate(tree_weights))
    trees = []
    for tid, grp in nodes.groupby("treeID"):
        grp = grp.sort_values("id")
        trees.append(
            {
                "weight": float(wmap[tid]) * LOG_ODDS_SCALE,
                "ids": grp["id"].to_numpy(),
                "value": grp["prediction"].to_numpy(float),
                "cover": grp["cover"].to_numpy(float),
                "left": grp["leftChild"].to_numpy(int),
                "right": grp["rightChild"].to_numpy(int),
                "feature": grp["feature"].to_numpy(int),
                "threshold": grp["threshold"].to_numpy(float),
                "gain": grp["gain"].to_numpy(float),
            }
        )
    return trees


def leaf_paths(tree: dict) -> list[tuple[float, list[tuple[int, float, bool, float]]]]:
    """(leaf value, [(feature, threshold, goes_left, cover fraction), ...]) per leaf."""
    index = {int(n): i for i, n in enumerate(tree["ids"])}
    out = []
    stack = [(index[0] if 0 in index else 0, [])]
    while stack:
        i, path = stack.pop()
        left, right = tree["left"][i], tree["right"][i]
        if left < 0:
            out.append((tree["value"][i] * tree["weight"], path))
            continue
        f, thr, cov = tree["feature"][i], tree["threshold"][i], tree["cover"][i]
        li, ri = index[int(left)], index[int(right)]
        lfrac = tree["cover"][li] / cov if cov > 0 else 0.5
        rfrac = tree["cover"][ri] / cov if cov > 0 else 0.5
        stack.append((li, path + [(f, thr, True, lfrac)]))
        stack.append((ri, path + [(f, thr, False, rfrac)]))
    return out


def compile_leaves(trees: list[dict]) -> tuple[list[tuple], float]:
    """Per leaf: (value, features, zero fractions, edge tests); and the base value."""
    leaves = []
    base = 0.0
    for tree in trees:
        for value, path in leaf_paths(tree):
            feats: dict[int, list] = {}
            for f, thr, goes_left, frac in path:
                feats.setdefault(int(f), []).append((thr, goes_left, frac))
            fs = sorted(feats)
            z = np.array([math.prod(e[2] for e in feats[f]) for f in fs], dtype=float)
            tests = [[(e[0], e[1]) for e in feats[f]] for f in fs]
            leaves.append((value, fs, z, tests))
            base += value * float(np.prod(z)) if len(z) else value
    return leaves, base


def _weights(d: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) for k in range(d)])


def shap_matrix(x: np.ndarray, leaves: list[tuple], n_features: int) -> np.ndarray:
    """Attributions (rows x features) for the feature matrix ``x``."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for value, fs, z, tests in leaves:
        d = len(fs)
        if d == 0:
            continue
        o = np.ones((n, d))
        for j, f in enumerate(fs):
            col = x[:, f]
            ok = np.ones(n, dtype=bool)
            for thr, goes_left in tests[j]:
                # NaN compares false, so an undefined value follows the right branch.
                left = col <= thr
                ok &= left if goes_left else ~left
            o[:, j] = ok
        w = _weights(d)
        for i in range(d):
            coef = np.zeros((n, d))
            coef[:, 0] = 1.0
            deg = 0
            for j in range(d):
                if j == i:
                    continue
                nxt = coef * z[j]
                nxt[:, 1:] += coef[:, :-1] * o[:, j : j + 1]
                coef = nxt
                deg += 1
            total = coef @ w
            phi[:, fs[i]] += value * (o[:, i] - z[i]) * total
    return phi


def group_leaves(leaves: list[tuple]) -> list[tuple[list[tuple], dict[int, list[float]]]]:
    """Runs of leaves with up to ``CELLS`` cells (a single leaf may have more), and their thresholds by feature."""
    groups: list[tuple[list[tuple], dict[int, list[float]]]] = []
    for leaf in leaves:
        own = {f: {thr for thr, _ in tests} for f, tests in zip(leaf[1], leaf[3])}
        if groups:
            held, cuts = groups[-1]
            both = {f: sorted(own.get(f, set()).union(cuts.get(f, ()))) for f in {*cuts, *own}}
            if math.prod(len(c) + 1 for c in both.values()) <= CELLS:
                groups[-1] = ([*held, leaf], both)
                continue
        groups.append(([leaf], {f: sorted(c) for f, c in own.items()}))
    return groups


def shap_by_cell(x: np.ndarray, groups: list[tuple[list[tuple], dict[int, list[float]]]], n_features: int) -> np.ndarray:
    """What ``shap_matrix`` gives for the leaves of ``groups``, with one calculation for all rows of a cell."""
    columns, phi = np.ascontiguousarray(x.T), np.zeros((n_features, len(x)))
    for leaves, cuts in groups:
        cells = math.prod(len(c) + 1 for c in cuts.values())
        if 2 * cells > len(x):
            phi += shap_matrix(x, leaves, n_features).T
            continue
        points, cell = np.zeros((cells, n_features)), np.zeros(len(x), np.int64)
        # Each cell is stood for by its upper bounds; NaN lies above all thresholds.
        bounds = np.meshgrid(*([*c, np.inf] for c in cuts.values()), indexing="ij")
        for (f, c), bound in zip(cuts.items(), bounds):
            points[:, f] = bound.ravel()
            cell *= len(c) + 1
            for threshold in c:
                cell += ~(columns[f] <= threshold)
        values = shap_matrix(points, leaves, n_features)
        for f in cuts:
            phi[f] += np.ascontiguousarray(values[:, f]).take(cell)
    return phi.T


def margin(x: np.ndarray, trees: list[dict]) -> np.ndarray:
    """Model log-odds for ``x``, walking every tree (used to check additivity)."""
    out = np.zeros(x.shape[0])
    for tree in trees:
        index = {int(n): i for i, n in enumerate(tree["ids"])}
        for r in range(x.shape[0]):
            i = index[0]
            while tree["left"][i] >= 0:
                go_left = x[r, tree["feature"][i]] <= tree["threshold"][i]
                i = index[int(tree["left"][i] if go_left else tree["right"][i])]
            out[r] += tree["value"][i] * tree["weight"]
    return out


def gain_importance(trees: list[dict], n_features: int) -> np.ndarray:
    """Each feature's share of the total split gain (impurity decrease times node cover)."""
    total = np.zeros(n_features)
    for tree in trees:
        internal = tree["left"] >= 0
        np.add.at(total, tree["feature"][internal], tree["gain"][internal] * tree["cover"][internal])
    s = total.sum()
    return total / s if s > 0 else total


def gbt_stage_path(model_path: str, model: PipelineModel) -> str:
    """Folder of the boosted-tree stage inside a saved pipeline."""
    uid = model.stages[-1].uid
    idx = len(model.stages) - 1
    return f"{model_path}/stages/{idx}_{uid}"


def shap_values(model: PipelineModel, model_path: str, rows: DataFrame) -> DataFrame:
    """(id, feature, attribution, base_value) for every row and model feature."""
    spark = rows.sparkSession
    trees = read_trees(spark, gbt_stage_path(model_path, model), list(model.stages[-1].treeWeights))
    leaves, base = compile_leaves(trees)
    shared = spark.sparkContext.broadcast(group_leaves(leaves))
    names = list(schema.MODEL_FEATURES)
    prepared = model.stages[1].transform(model.stages[0].transform(rows)).select(
        F.col("id").cast("long").alias("id"), *[F.col(c).cast("double").alias(c) for c in names]
    )
    # The holdout may come from a few small files; explaining it takes every core.

    def explained(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        x = np.stack([table[c].to_numpy() for c in names], axis=1)
        phi = np.ascontiguousarray(shap_by_cell(x, shared.value, len(names)))
        ends = pa.array(np.arange(0, phi.size + 1, len(names), dtype=np.int32))
        return pa.RecordBatch.from_arrays([table["id"].combine_chunks(), pa.ListArray.from_arrays(ends, pa.array(phi.ravel()))], ["id", "values"])

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held, count = [*held, batch], count + batch.num_rows
            if count >= CHUNK_ROWS:
                yield explained(held)
                held, count = [], 0
        if count:
            yield explained(held)

    found = prepared.repartition(spark.sparkContext.defaultParallelism, "id").mapInArrow(explain, "id long, values array<double>")
    return found.select("id", F.posexplode("values").alias("at", "attribution")).select(
        "id", F.get(F.array(*map(F.lit, names)), F.col("at")).alias("feature"), "attribution", F.lit(base).alias("base_value")
    )


def shap_summary(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature, ranked (ties by name); 16 rows."""
    from pyspark.sql import Window

    agg = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    # One row per model feature: ranking 16 rows in one partition is bounded.
    w = Window.orderBy(F.desc("mean_abs_attribution"), F.asc("feature"))
    return agg.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_attribution")
