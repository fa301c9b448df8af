"""The fraud model on small made-up training rows: fitting, persistence, the decision
rule, the JVM-only scoring plan and exact TreeSHAP attributions."""

import inspect
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.functions.columns import round_half_even
from cardsentry.operators import explain, model as model_ops

SMALL = {"n_estimators": 4, "max_depth": 3}


def made_up_transactions(spark, n=400, seed=3):
    """Invented rows where large amounts at night are more often fraud."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        amt = rng.uniform(1, 400)
        hour = float(rng.randint(0, 23))
        fraud = int(rng.random() < (0.6 if amt > 250 and hour < 6 else 0.08))
        rows.append((i, amt if rng.random() > 0.05 else None, hour, rng.random() < 0.3, rng.randint(1, 5),
                     float(rng.randint(18, 80)), float(rng.randint(0, 20)), rng.uniform(0, 80),
                     rng.randint(0, 2), rng.uniform(0, 100), rng.random() < 0.1, rng.randint(0, 1),
                     rng.uniform(0, 10) if i != 7 else -1.0, fraud))
    return spark.createDataFrame(rows, schema.TRANSACTIONS)


@pytest.fixture(scope="module")
def fitted(spark):
    tx = made_up_transactions(spark)
    model, weight = model_ops.fit(tx, SMALL)
    return tx, model, weight


def test_fit_weights_the_positive_class(fitted):
    tx, _, weight = fitted
    counts = {r["is_fraud"]: r["count"] for r in tx.groupBy("is_fraud").count().collect()}
    assert weight == pytest.approx(counts[0] / counts[1])


def test_single_class_fails_clearly(spark):
    tx = made_up_transactions(spark).withColumn("is_fraud", F.lit(0))
    with pytest.raises(ValueError, match="single class"):
        model_ops.fit(tx, SMALL)


def test_registry_round_trip_scores_identically(spark, fitted, tmp_path):
    tx, model, _ = fitted
    registry = model_ops.ModelRegistry(spark, str(tmp_path / "models"))
    version = registry.new_version()
    path = registry.save(model, "fraud", version, {"params": SMALL})
    registry.promote("fraud", version)
    loaded, v = registry.load("fraud")
    assert v == version and registry.meta("fraud", version)["params"] == SMALL
    a = model_ops.fraud_probability(model, tx).select("id", F.col("p").alias("a"))
    b = model_ops.fraud_probability(model_ops.ModelRegistry.load_path(path), tx).select("id", F.col("p").alias("b"))
    c = model_ops.fraud_probability(loaded, tx).select("id", F.col("p").alias("c"))
    diff = a.join(b, "id").join(c, "id").where("a != b OR a != c").count()
    assert diff == 0


def test_scoring_plan_stays_in_the_jvm(fitted):
    tx, model, _ = fitted
    records, rejected = model_ops.score_records(model, tx, 0.5, "v", None)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert [r["transaction_id"] for r in rejected.collect()] == [7]
    assert records.where("transaction_id = 7").count() == 0


def test_flag_uses_the_unrounded_probability(spark):
    df = spark.createDataFrame([(0.49996,), (0.5,), (0.00015,)], "p double")
    out = df.select(round_half_even(F.col("p"), 4).alias("r"), (F.col("p") >= 0.5).alias("flag")).collect()
    assert (out[0]["r"], out[0]["flag"]) == (0.5, False)
    assert (out[1]["r"], out[1]["flag"]) == (0.5, True)
    assert out[2]["r"] == 0.0001


def brute_shapley(x, trees, n_features):
    """Shapley values by enumerating every feature subset with path-dependent expectations."""

    def expect(tree, node, subset):
        index = {int(v): i for i, v in enumerate(tree["ids"])}
        i = index[node]
        if tree["left"][i] < 0:
            return tree["value"][i] * tree["weight"]
        f = tree["feature"][i]
        li, ri = int(tree["left"][i]), int(tree["right"][i])
        if f in subset:
            return expect(tree, li if x[f] <= tree["threshold"][i] else ri, subset)
        cov = tree["cover"][i]
        return (tree["cover"][index[li]] / cov) * expect(tree, li, subset) + (
            tree["cover"][index[ri]] / cov) * expect(tree, ri, subset)

    used = sorted({int(f) for t in trees for f, l in zip(t["feature"], t["left"]) if l >= 0})
    phi = np.zeros(n_features)
    m = len(used)
    for i in used:
        others = [j for j in used if j != i]
        for k in range(len(others) + 1):
            for subset in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                s = set(subset)
                phi[i] += w * sum(expect(t, 0, s | {i}) - expect(t, 0, s) for t in trees)
    return phi


def test_treeshap_is_exact_and_additive(spark, fitted, tmp_path):
    tx, model, _ = fitted
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    trees = explain.read_trees(spark, explain.gbt_stage_path(path, model), list(model.stages[-1].treeWeights))
    leaves, base = explain.compile_leaves(trees)
    rows = explain.shap_values(model, path, tx.limit(40)).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], {})[r["feature"]] = r["attribution"]
        assert r["base_value"] == pytest.approx(base)
    prep = model.stages[1].transform(model.stages[0].transform(tx.limit(40))).select(
        "id", *[F.col(c).cast("double").alias(c) for c in schema.MODEL_FEATURES]).toPandas()
    x = prep[schema.MODEL_FEATURES].to_numpy(dtype=float, na_value=np.nan)
    margins = explain.margin(x, trees)
    for k, rid in enumerate(prep["id"]):
        got = np.array([by_id[rid][f] for f in schema.MODEL_FEATURES])
        assert base + got.sum() == pytest.approx(margins[k], abs=1e-6)
        if k < 5:
            assert got == pytest.approx(brute_shapley(x[k], trees, len(schema.MODEL_FEATURES)), abs=1e-9)


def test_many_rows_share_the_attributions_of_their_cell(spark, fitted, tmp_path, monkeypatch):
    tx, model, _ = fitted
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    leaves, _ = explain.compile_leaves(explain.read_trees(spark, explain.gbt_stage_path(path, model), list(model.stages[-1].treeWeights)))
    # Made-up values around the thresholds: on them, between them and missing.
    rng, count = np.random.default_rng(3), len(schema.MODEL_FEATURES)
    x = rng.uniform(-5, 60, (3000, count))
    for _, features, _, tests in leaves:
        for f, of in zip(features, tests):
            x[rng.integers(0, len(x), len(of)), f] = [threshold for threshold, _ in of]
    x[rng.random(x.shape) < 0.05] = np.nan
    plain, worked_out = explain.shap_matrix, []
    monkeypatch.setattr(explain, "shap_matrix", lambda x, part, n: worked_out.append(len(x) * len(part)) or plain(x, part, n))
    got = explain.shap_by_cell(x, explain.group_leaves(leaves), count)
    assert np.allclose(got, plain(x, leaves, count), atol=1e-12)
    assert 0 < sum(worked_out) < len(x) * len(leaves) / 4


def test_rows_of_one_file_are_explained_on_every_core(spark, fitted, tmp_path):
    tx, model, _ = fitted
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    found = explain.shap_values(model, path, tx.limit(200).coalesce(1))
    assert found.select(F.spark_partition_id()).distinct().count() > 1


def test_gain_importance_shares(spark, fitted, tmp_path):
    _, model, _ = fitted
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    trees = explain.read_trees(spark, explain.gbt_stage_path(path, model), list(model.stages[-1].treeWeights))
    shares = explain.gain_importance(trees, len(schema.MODEL_FEATURES))
    used = {int(f) for t in trees for f, l in zip(t["feature"], t["left"]) if l >= 0}
    assert shares.sum() == pytest.approx(1.0) and (shares >= 0).all()
    for i in range(len(schema.MODEL_FEATURES)):
        if i not in used:
            assert shares[i] == 0.0


def test_retrain_starts_when_drift_is_flagged(spark, tmp_path):
    from cardsentry.plans import jobs
    from cardsentry.sources.tables import TableStore

    # Made-up tables: a baseline and a later, shifted, recently scored period.
    tx = made_up_transactions(spark, n=300)
    shifted = tx.withColumn("distance_from_home", F.col("distance_from_home") + 1000.0)
    tables = str(tmp_path / "tables")
    tx.where("id < 150").unionByName(shifted.where("id >= 150")).write.parquet(f"{tables}/transactions.parquet")
    preds = shifted.where("id >= 150").selectExpr(
        "id", "id AS transaction_id", "0.9 AS fraud_probability", "true AS predicted_fraud", "0.5 AS threshold",
        "'v0' AS model_version", "TIMESTAMP '2025-03-28 00:00:00' AS predicted_at")
    preds.write.parquet(f"{tables}/predictions.parquet")
    store = TableStore(spark, tables, str(tmp_path / "store"))
    registry = model_ops.ModelRegistry(spark, str(tmp_path / "models"))
    report = jobs.monitor_drift(
        spark, store, registry=registry, retrain=True, share_threshold=0.05, retrain_params=SMALL
    ).collect()[0]
    assert report["data_drift_detected"] and report["prediction_drift_detected"] and report["needs_retrain"]
    assert store.read("drift_reports").count() == 1
    _, version = registry.load(jobs.MODEL_NAME)
    assert version.startswith("gbt-")


def test_fills_are_learned_on_every_training_row(spark, fitted):
    from cardsentry.operators.features import learn_fills

    tx, model, _ = fitted
    assert model.stages[0].fills() == pytest.approx(learn_fills(tx))


def test_scores_equal_an_independent_walk_of_the_trees(spark, fitted, tmp_path):
    tx, model, _ = fitted
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    trees = explain.read_trees(spark, explain.gbt_stage_path(path, model), list(model.stages[-1].treeWeights))
    rows = model.stages[1].transform(model.stages[0].transform(tx)).select(
        "id", *[F.col(c).cast("double").alias(c) for c in schema.MODEL_FEATURES]).toPandas()
    walked = 1.0 / (1.0 + np.exp(-explain.margin(rows[schema.MODEL_FEATURES].to_numpy(dtype=float, na_value=np.nan), trees)))
    scored = {r["id"]: r["p"] for r in model_ops.fraud_probability(model, tx).select("id", "p").collect()}
    for rid, p in zip(rows["id"], walked):
        assert scored[rid] == pytest.approx(p, abs=1e-12)


def test_training_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    tx = made_up_transactions(spark, n=300, seed=8)
    model_ops.fit(tx.mapInArrow(counted, tx.schema), {"n_estimators": 2, "max_depth": 2})
    assert computed.value == 300


def test_holdout_auc_clearly_beats_chance(spark):
    from cardsentry.operators import splits
    from cardsentry.plans import jobs

    tx = made_up_transactions(spark, n=1500, seed=11)
    split = splits.stratified_split(tx)
    train = splits.training_rows(tx, split)
    test = tx.join(split.where("split = 'test'").select("id"), "id", "left_semi")
    model, _ = model_ops.fit(train, {"n_estimators": 10, "max_depth": 3})
    metrics = jobs.evaluate(model, test)
    assert metrics["roc_auc"] > 0.65
    assert 0.0 <= metrics["pr_auc"] <= 1.0 and 0.0 <= metrics["f1"] <= 1.0


def test_parameters_have_defaults_and_unknown_names_fail():
    settings = model_ops.tree_settings({"max_depth": 4.0, "n_estimators": 300.0, "best_trees": 41.0, "reg_alpha": 1.5, "gamma": None})
    assert settings["n_estimators"] == 41 and settings["max_depth"] == 4 and settings["learning_rate"] == 0.1
    assert settings["reg_alpha"] == 1.5 and "gamma" not in settings
    with pytest.raises(ValueError, match="max_leaves"):
        model_ops.tree_settings({"max_leaves": 4})


@pytest.mark.parametrize("search", ["tune_hyperparameters", "weekly_retrain"])
def test_searches_cover_the_full_ranges_by_default(spark, monkeypatch, search):
    from cardsentry.plans import jobs, runs

    passed = {}

    def keep(*args, **named):
        passed.update(inspect.signature(real).bind(*args, **named).arguments)

    real = getattr(jobs, search)
    monkeypatch.setattr(jobs, search, keep)
    getattr(runs, search)(spark, "/no/such/folder")
    trees = [p["n_estimators"] for p in jobs.draw_trials(passed["n_trials"], space=passed["space"])]
    assert len(trees) == 50 and min(trees) >= 100 and max(trees) > 900


def test_trials_are_seeded_and_in_range():
    from cardsentry.plans import jobs

    a, b = jobs.draw_trials(6, seed=42), jobs.draw_trials(6, seed=42)
    assert a == b and a != jobs.draw_trials(6, seed=7)
    for trial in a:
        for name, (lo, hi, _) in jobs.SEARCH_SPACE.items():
            assert lo <= trial[name] <= hi


def test_saved_best_params_are_read_back_or_defaulted(spark, tmp_path):
    import json

    from cardsentry.plans import jobs

    path = str(tmp_path / "best")
    spark.createDataFrame([(json.dumps({"params": {"n_estimators": 7.0}, "best_cv_roc_auc": 0.7}),)],
                          "value string").coalesce(1).write.text(path)
    assert jobs.load_best_params_or_none(spark, path) == {"n_estimators": 7.0}
    assert jobs.load_best_params_or_none(spark, str(tmp_path / "absent")) is None
