"""Growing many boosted trees together, on binned rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.functions.columns import clean_double
from cardsentry.operators import boosting, model as model_ops
from tests.test_model import made_up_transactions

PLAIN = {"n_estimators": 6, "max_depth": 3, "learning_rate": 0.3, "features": 4, "reg_lambda": 2.0}


@pytest.fixture(scope="module")
def rows(spark):
    """Two folds of 900 rows, of which an eighth is watched and a fifth held out."""
    x = [F.floor(F.rand(i) * 20).alias(f"x{i}") for i in range(4)]
    base = spark.range(900).select("id", *x, F.rand(9).alias("noise")).persist()
    label = (F.col("x0") + F.col("x1") * (F.col("x2") > 9).cast("int") + 12 * F.col("noise") > 22).cast("int")
    role = F.when(F.col("id") % 5 == F.col("fold"), boosting.HOLD).when(F.col("id") % 8 == 0, boosting.WATCH).otherwise(boosting.GROW)
    both = base.withColumn("fold", F.explode(F.array(F.lit(0), F.lit(1))))
    features = F.array(*[F.col(f"x{i}").cast("double") for i in range(4)])
    return both.select("id", "fold", role.alias("role"), label.alias("label"), features.alias("features")).persist()


def grown(rows, blocks, params, patience=None):
    edges = boosting.bin_edges(rows.where("fold = 0"), 4)
    packed = boosting.pack(rows.withColumn("block", (F.col("id") % blocks).cast("int")), edges).persist()
    models = [boosting.Model(i, i % 2, p, 1, patience) for i, p in enumerate(params)]
    return boosting.grow(packed, models, {0: 2.0, 1: 2.0}), packed


def test_blocks_of_a_fold_give_the_trees_of_one_block(rows):
    params = [PLAIN, PLAIN, PLAIN | {"max_depth": 5, "gamma": 1.0, "reg_alpha": 0.5, "min_child_weight": 3.0}]
    one, _ = grown(rows, 1, params)
    many, _ = grown(rows, 3, params)
    for a, b in zip(one, many):
        assert len(a.trees) == len(b.trees) == 6
        for s, t in zip(a.trees, b.trees):
            assert s.feature.tolist() == t.feature.tolist() and s.cut.tolist() == t.cut.tolist()
            assert np.allclose(s.value, t.value, atol=1e-4)


@pytest.mark.parametrize("few", [boosting.FEW_NODES, 0])
def test_trees_are_the_same_however_rows_are_dealt_out(rows, monkeypatch, few):
    monkeypatch.setattr(boosting, "FEW_NODES", few)
    monkeypatch.setattr(boosting, "AFRESH_EVERY", 2)
    (one,), _ = grown(rows, 1, [PLAIN])
    (many,), _ = grown(rows, 3, [PLAIN])
    for s, t in zip(one.trees, many.trees, strict=True):
        assert all(np.array_equal(a, b) for a, b in zip((s.feature, s.cut, s.child, s.value), (t.feature, t.cut, t.child, t.value)))


def test_a_fold_of_some_hundred_thousand_rows_is_grown_in_one_task():
    assert boosting.blocks_for(600_000) == 1
    assert boosting.blocks_for(6_000_000) == 60


@pytest.mark.parametrize("blocks", [1, 2])
def test_a_model_stops_and_keeps_its_best_trees(rows, blocks):
    (model,), packed = grown(rows, blocks, [PLAIN | {"n_estimators": 400, "learning_rate": 0.5, "subsample": 0.7}], patience=5)
    assert len(model.kept()) + 5 == len(model.trees) < 400
    scores = boosting.held_out_scores(packed, [model]).toPandas()
    assert len(scores) == 180
    positive, negative = (scores.score[scores.label == k].to_numpy() for k in (1, 0))
    assert (positive[:, None] > negative).mean() > 0.8


def test_best_split_matches_a_trial_of_every_cut():
    rng = np.random.default_rng(2)
    bins, gradient, weight = rng.integers(0, boosting.BINS, (300, 3)), rng.normal(size=300), rng.random(300)
    sums = np.zeros((1, 3, boosting.BINS, 2))
    for f in range(3):
        np.add.at(sums[0, f], bins[:, f], np.stack([gradient, weight], 1))
    params = {"reg_alpha": 0.4, "reg_lambda": 1.5, "min_child_weight": 20.0}

    def score(rows):
        g = np.sign(gradient[rows].sum()) * max(0, abs(gradient[rows].sum()) - 0.4)
        return g * g / (weight[rows].sum() + 1.5)

    gains = {}
    for f in range(3):
        for cut in range(boosting.BINS - 1):
            left = bins[:, f] <= cut
            if min(weight[left].sum(), weight[~left].sum()) >= 20:
                gains[f, cut] = score(left) + score(~left) - score(left | ~left)
    feature, cut, gain, _, covers = boosting.best_splits(sums, params)
    best = max(gains, key=gains.get)
    assert (feature[0], cut[0]) == best and gain[0] == pytest.approx(gains[best])
    assert covers[0].sum() == pytest.approx(weight.sum())


@pytest.mark.parametrize("depth", [3, 9])
def test_rows_reach_the_same_leaves_whichever_way_they_are_led(monkeypatch, depth):
    rng, full = np.random.default_rng(4), 2 ** (depth + 1) - 1
    child = np.arange(full)
    inner = rng.permutation(2**depth - 1)[: 2**depth - 3]
    child[inner] = 2 * inner + 1
    cut = np.where(child == np.arange(full), 255, rng.integers(0, 31, full)).astype(np.uint8)
    tree = boosting.Tree(rng.integers(0, 5, full), cut, child, *[np.zeros(full)] * 3)
    bins = rng.integers(0, boosting.BINS, (5, 700)).astype(np.uint8)

    def leaf(row):
        node = 0
        while child[node] != node:
            node = child[node] + int(row[tree.feature[node]] > cut[node])
        return node

    for few in (0, boosting.FEW_SPLITS):
        monkeypatch.setattr(boosting, "FEW_SPLITS", few)
        assert tree.leaves(bins, depth).tolist() == [leaf(row) for row in bins.T]


def test_a_tree_on_some_columns_is_counted_in_fewer_groups():
    bins = np.random.default_rng(6).integers(0, boosting.BINS, (8, 50)).astype(np.uint8)
    assert len(boosting.joint_columns(bins, dict.fromkeys(range(8), boosting.BINS))) == 4
    (joint,) = boosting.joint_columns(bins, dict.fromkeys([2, 7], boosting.BINS))
    assert joint.columns == [2, 7] and joint.code.tolist() == (bins[2].astype(int) * boosting.BINS + bins[7]).tolist()


def test_the_pipeline_scores_as_its_trees_do(spark):
    tx = made_up_transactions(spark, n=400, seed=5)
    model, _ = model_ops.fit(tx, {"n_estimators": 8, "max_depth": 4})
    filled = model.stages[1].transform(model.stages[0].transform(tx))
    assert filled.where(clean_double("customer_age").isNull()).count() == 0
    assert model.stages[-1].getNumTrees == 8
    p = model_ops.fraud_probability(model, tx).agg(F.min("p"), F.max("p"), F.count("p")).first()
    assert 0 < p[0] < p[1] < 1 and p[2] == 400


def test_weekly_retrain_tunes_trains_and_scores(spark, tmp_path):
    from cardsentry import schema
    from cardsentry.plans import jobs, runs

    tx = made_up_transactions(spark, n=500, seed=3)
    tx.write.parquet(f"{tmp_path}/transactions.parquet")
    scored = tx.where("id % 2 = 0").selectExpr(
        "id", "id AS transaction_id", "0.5D AS fraud_probability", "true AS predicted_fraud", "0.5D AS threshold",
        "'v1' AS model_version", "timestamp'2025-03-01' AS predicted_at")
    scored.select(*schema.PREDICTION_COLUMNS).write.parquet(f"{tmp_path}/predictions.parquet")
    state = f"{tmp_path}/state"
    out = runs.weekly_retrain(spark, str(tmp_path), n_trials=4, state=state)
    waiting = tx.where("id % 2 = 1 and not coalesce(velocity_score = -1, false)").count()
    assert out.count() == out.select("transaction_id").distinct().count() == waiting
    registry = runs.registry_for(spark, str(tmp_path), state)
    meta = registry.meta(jobs.MODEL_NAME, out.first()["model_version"])
    assert meta["params"]["best_trees"] >= 1 and 100 <= meta["params"]["n_estimators"] <= 1000
