"""Scheduled jobs: train, tune, score the backlog, retrain weekly, monitor drift,
score request tables, ingest CSV uploads and explain the model.

Jobs read and append tables through a ``TableStore`` and keep models in a
``ModelRegistry``; both live under folders passed in by the caller.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.operators import boosting
from cardsentry.operators import drift as drift_ops
from cardsentry.operators import explain as explain_ops
from cardsentry.operators import model as model_ops
from cardsentry.operators import prediction_stats as pred_ops
from cardsentry.operators import splits as split_ops
from cardsentry.operators import validation as valid_ops
from cardsentry.operators import windows as win_ops
from cardsentry.operators.metrics import precision_recall_f1, ranking_metrics
from cardsentry.session import reliable_checkpoint, run_folder
from cardsentry.sources import csv_upload
from cardsentry.sources.tables import TableStore, path_exists

log = logging.getLogger(__name__)

MODEL_NAME = "fraud-gbt"

# Search ranges: (low, high, kind). "int" draws integers, "log" draws on a log scale.
SEARCH_SPACE = {
    "n_estimators": (100, 1000, "int"),
    "max_depth": (3, 10, "int"),
    "learning_rate": (0.01, 0.3, "log"),
    "subsample": (0.5, 1.0, "float"),
    "colsample_bytree": (0.5, 1.0, "float"),
    "min_child_weight": (1, 10, "int"),
    "gamma": (0.0, 5.0, "float"),
    "reg_alpha": (0.0, 5.0, "float"),
    "reg_lambda": (0.0, 5.0, "float"),
}


# -- training ----------------------------------------------------------------

def _holdout(store: TableStore, split_root: str | None, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(transactions, split, train rows); the split is saved for later jobs when a folder is given."""
    tx = store.read("transactions")
    split = split_ops.stratified_split(tx, 0.2, seed)
    if split_root:
        split.write.parquet(split_root)
        split = tx.sparkSession.read.parquet(split_root)
    return tx, split, split_ops.training_rows(tx, split)


def evaluate(model: PipelineModel, rows: DataFrame) -> dict:
    """Holdout metrics: ROC-AUC and average precision on the probability; precision,
    recall and F1 of ``p > 0.5``."""
    scored = model_ops.fraud_probability(model, rows)
    pairs = scored.select(
        F.col(schema.LABEL).alias("label"),
        F.col("p").alias("score"),
        (F.col("p") > 0.5).cast("int").alias("predicted"),
    ).persist()
    try:
        rank = ranking_metrics(pairs).collect()[0]
        prf = precision_recall_f1(pairs).collect()[0]
    finally:
        pairs.unpersist()
    return {
        "roc_auc": rank["roc_auc"],
        "pr_auc": rank["average_precision"],
        "precision": prf["precision"],
        "recall": prf["recall"],
        "f1": prf["f1"],
    }


def train_fraud_model(
    spark: SparkSession,
    store: TableStore,
    registry: model_ops.ModelRegistry,
    params: dict | None = None,
    seed: int = 42,
    promote: bool = True,
) -> DataFrame:
    """Split, weight, fit, evaluate once on the holdout, save and register the model.

    Returns one row: model_version, n_train, n_test, scale_pos_weight and the
    holdout metrics. Appends the same row to ``training_runs``.
    """
    version = registry.new_version()
    tx, split, train = _holdout(store, f"{registry.root}/{MODEL_NAME}/{version}/split", seed)
    test = tx.join(split.where(F.col("split") == "test").select("id"), "id", "left_semi")
    counts = split.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    model, weight = model_ops.fit(train, params, seed)
    metrics = evaluate(model, test)
    registry.save(
        model,
        MODEL_NAME,
        version,
        {"params": {**model_ops.DEFAULT_PARAMS, **(params or {})},
         "scale_pos_weight": weight, "metrics": metrics, "seed": seed},
    )
    if promote:
        registry.promote(MODEL_NAME, version)
    row = spark.createDataFrame(
        [(version, int(n.get("train", 0)), int(n.get("test", 0)), float(weight), metrics["roc_auc"],
          metrics["pr_auc"], metrics["precision"], metrics["recall"], metrics["f1"])],
        "model_version string, n_train bigint, n_test bigint, scale_pos_weight double, roc_auc double, "
        "pr_auc double, precision double, recall double, f1 double",
    )
    run = F.lit(store.claim_ids("training_runs", 1) + 1)
    store.append("training_runs", row.withColumns({"run_id": run, "trained_at": F.current_timestamp()}))
    return row


def promote_model(
    spark: SparkSession, store: TableStore, registry: model_ops.ModelRegistry, params: dict | None = None, seed: int = 42
) -> DataFrame:
    """Train a candidate and put it into service if it ranks the holdout better than the current model.

    Without a model in service, one with the default parameters is trained first. If
    training fails, the current model stays. One row for each of the two, with its holdout
    metrics; on a tie the current one stays.
    """
    if not registry.has(MODEL_NAME):
        train_fraud_model(spark, store, registry, None, seed)
    model, version = registry.load(MODEL_NAME)
    new = train_fraud_model(spark, store, registry, params, seed, promote=False).first()
    tx = store.read("transactions")
    split = split_ops.stratified_split(tx, 0.2, seed)
    old = evaluate(model, tx.join(split.where("split = 'test'").select("id"), "id", "left_semi"))
    better = (new["roc_auc"] or 0.0) > (old["roc_auc"] or 0.0)
    if better:
        registry.promote(MODEL_NAME, new["model_version"])
    metrics = ["roc_auc", "pr_auc", "precision", "recall", "f1"]
    return spark.createDataFrame(
        [("current", version, new["n_test"], *[old[m] for m in metrics], not better),
         ("candidate", new["model_version"], new["n_test"], *[new[m] for m in metrics], better)],
        "role string, model_version string, n_test bigint, " + ", ".join(f"{m} double" for m in metrics) + ", in_service boolean",
    )


def _rows_by_fold(train: DataFrame, folds: DataFrame, k: int, seed: int, watch: bool) -> DataFrame:
    """Each training row once for every fold, with its use there and the 16 model features.

    Gaps are filled with what the fold's other rows teach. With ``watch``, an eighth of those
    rows only tells when to stop.
    """
    rows = train.join(folds.withColumnRenamed("fold", "own"), "id").persist()
    blocks = boosting.blocks_for(rows.count())
    watched = F.pmod(F.xxhash64(F.lit(seed), F.lit("watch"), "id"), F.lit(8)) == 0

    def of(fold: int) -> DataFrame:
        filler = model_ops.GapFiller().fit(rows.where(F.col("own") != fold))
        role = F.when(F.col("own") == fold, boosting.HOLD).when(watched & F.lit(watch), boosting.WATCH).otherwise(boosting.GROW)
        return model_ops.tree_rows(filler, rows, fold, role, blocks)

    with ThreadPoolExecutor(k) as pool:
        return reduce(DataFrame.unionByName, pool.map(of, range(k)))


def cross_validated_trials(
    transactions: DataFrame, trials: list[dict], k: int = 5, seed: int = 42, patience: int | None = boosting.PATIENCE
) -> DataFrame:
    """``trial``, ``fold``, ``n_train``, ``n_valid``, ``roc_auc`` and ``n_trees`` of every trial and fold.

    All models are grown together on the rows outside the holdout of ``stratified_split``.
    With ``patience``, a model stops after so many trees without a better loss on rows set
    aside from its training rows, and keeps its best trees.
    """
    spark = transactions.sparkSession
    train = split_ops.training_rows(transactions, split_ops.stratified_split(transactions, 0.2, seed))
    rows = _rows_by_fold(train, split_ops.stratified_folds(train, k, seed), k, seed, patience is not None)
    folder = run_folder(spark, "folds")
    boosting.pack(rows, boosting.bin_edges(rows.where("fold = 0"), len(schema.MODEL_FEATURES))).write.parquet(folder)
    packed = spark.read.parquet(folder)
    held = F.col("role") == boosting.HOLD
    sizes = {r["fold"]: r for r in rows.select("fold", "role", "label").groupBy("fold").agg(
        F.count_if(held).alias("valid"), F.count_if(~held & (F.col("label") == 0)).alias("neg"), F.count_if(~held & (F.col("label") == 1)).alias("pos")
    ).collect()}
    for fold, r in sizes.items():
        model_ops.both_classes(r["neg"], r["pos"])
    models = [
        boosting.Model(i * k + fold, fold, model_ops.tree_settings(params), seed, patience)
        for i, params in enumerate(trials) for fold in sorted(sizes)
    ]
    models = boosting.grow(packed, models, {fold: r["neg"] / r["pos"] for fold, r in sizes.items()})
    scores = ranking_metrics(boosting.held_out_scores(packed, models), ["model"])
    found = {r["model"]: r["roc_auc"] for r in scores.collect()}
    return spark.createDataFrame(
        [(m.number // k, m.fold, sizes[m.fold]["neg"] + sizes[m.fold]["pos"], sizes[m.fold]["valid"], found[m.number], len(m.kept())) for m in models],
        "trial int, fold int, n_train bigint, n_valid bigint, roc_auc double, n_trees int",
    )


def cross_validate(transactions: DataFrame, params: dict | None = None, k: int = 5, seed: int = 42) -> DataFrame:
    """Per-fold ROC-AUC over ``k`` stratified folds of the training split, refitting
    imputers, features and trees on the other folds each time."""
    found = cross_validated_trials(transactions, [params or {}], k, seed, patience=None)
    mean = found.agg(F.avg("roc_auc").alias("mean_roc_auc"))
    return found.select("fold", "n_train", "n_valid", "roc_auc").crossJoin(F.broadcast(mean))


def draw_trials(n_trials: int, seed: int = 42, space: dict | None = None) -> list[dict]:
    """Seeded random parameter sets from ``space``."""
    space = space or SEARCH_SPACE
    rng = np.random.default_rng(seed)
    trials = []
    for _ in range(n_trials):
        p = {}
        for name, (lo, hi, kind) in space.items():
            if kind == "int":
                p[name] = float(rng.integers(int(lo), int(hi) + 1))
            elif kind == "log":
                p[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            else:
                p[name] = float(rng.uniform(lo, hi))
        trials.append(p)
    return trials


def tune_hyperparameters(
    spark: SparkSession,
    store: TableStore,
    out_path: str,
    n_trials: int = 50,
    k: int = 5,
    seed: int = 42,
    space: dict | None = None,
) -> DataFrame:
    """Seeded random search maximising mean cross-validated ROC-AUC on the training split.

    The holdout of ``stratified_split`` never enters the search. Writes the best
    parameters with ``best_cv_roc_auc``, ``n_trials``, ``test_size`` and
    ``random_state`` to ``out_path`` and returns one row per trial.
    """
    trials = draw_trials(n_trials, seed, space)
    found = cross_validated_trials(store.read("transactions"), trials, k, seed)
    scores = {r["trial"]: r for r in found.groupBy("trial").agg(F.avg("roc_auc").alias("auc"), F.avg("n_trees").alias("trees")).collect()}
    results = [(i, {**params, "best_trees": float(round(scores[i]["trees"]))}, scores[i]["auc"]) for i, params in enumerate(trials)]
    scored = [r for r in results if r[2] is not None]
    best = max(scored, key=lambda r: (r[2], -r[0])) if scored else results[0]
    record = {
        "params": best[1],
        "best_cv_roc_auc": best[2],
        "n_trials": n_trials,
        "test_size": 0.2,
        "random_state": seed,
    }
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(out_path)
    return spark.createDataFrame(
        [(i, p, s, i == best[0]) for i, p, s in results],
        "trial int, params map<string,double>, cv_roc_auc double, is_best boolean",
    )


def load_best_params(spark: SparkSession, path: str) -> dict:
    """The best parameters that the latest tuning run wrote to ``path`` or to a folder in it."""
    records = spark.read.option("recursiveFileLookup", "true").text(path)
    latest = records.orderBy(F.desc("_metadata.file_modification_time")).select("value").first()
    return json.loads(latest["value"])["params"]


def load_best_params_or_none(spark: SparkSession, path: str) -> dict | None:
    """Saved best parameters, or None when no tuning result is there (use the defaults)."""
    if path_exists(spark, path):
        return load_best_params(spark, path)
    log.info("no tuned parameters at %s; using the defaults", path)
    return None


# -- scoring -------------------------------------------------------------------

def score_backlog(
    spark: SparkSession,
    store: TableStore,
    model: PipelineModel,
    model_version: str,
    threshold: float = 0.5,
    as_of=win_ops.DEFAULT_AS_OF,
    limit: int | None = None,
) -> DataFrame:
    """Score every unscored transaction, append the predictions and report the flagged share.

    Returns the appended records (without their new ids). Rows with an
    undefined derived ratio go to ``scoring_rejects``. With no backlog,
    nothing is written.
    """
    tx, log_ = store.read("transactions"), store.read("predictions")
    backlog = win_ops.unscored_transactions(tx, log_)
    if limit is not None:
        backlog = backlog.orderBy("id").limit(limit)
    # The anti join feeds both the scored and the rejected rows: compute it once.
    backlog = backlog.persist()
    scored, rejected = model_ops.score_records(model, backlog, threshold, model_version, as_of)
    scored = scored.persist()
    try:
        summary = scored.agg(
            F.count(F.lit(1)).alias("n"), F.count_if("predicted_fraud").alias("flagged")
        ).collect()[0]
        written = None
        if summary["n"] > 0:
            written = store.append("predictions", pred_ops.append_predictions(scored, store.claim_ids("predictions", summary["n"]), as_of))
        if store.has("scoring_rejects"):
            rejected = rejected.join(store.side("scoring_rejects").select("transaction_id"), "transaction_id", "left_anti")
        if not rejected.isEmpty():
            store.write_side("scoring_rejects", rejected.withColumn("rejected_at", win_ops.as_of_literal(as_of)))
    finally:
        scored.unpersist()
        backlog.unpersist()
    pct = 100.0 * summary["flagged"] / summary["n"] if summary["n"] else 0.0
    log.info("scored %d transactions, %d flagged (%.2f%%)", summary["n"], summary["flagged"], pct)
    cols = ["transaction_id", "fraud_probability", "predicted_fraud", "threshold", "model_version", "predicted_at"]
    if written is None:
        return spark.createDataFrame([], schema.PREDICTIONS).select(*cols)
    return store.side("predictions").where(F.col("part") == F.lit(written)).select(*cols)


def score_request_table(
    requests: DataFrame, model: PipelineModel, threshold: float = 0.5
) -> DataFrame:
    """Validate and score requests: accepted rows get probability and flag, rejected
    rows their sorted failing fields. Nothing is stored."""
    checked = requests.withColumn("errors", valid_ops.request_errors(requests))
    # One pass: every request goes through the model and rejected rows drop
    # their outputs, which avoids joining the accepted scores back.
    scored = model_ops.fraud_probability(model, checked)
    accepted = F.size("errors") == 0
    return scored.select(
        "request_id",
        accepted.alias("accepted"),
        "errors",
        F.when(accepted, model_ops.round_half_even(F.col("p"), 4)).alias("fraud_probability"),
        F.when(accepted, F.col("p") >= F.lit(threshold)).alias("is_fraud"),
        F.lit(float(threshold)).alias("threshold"),
    )


def weekly_retrain(
    spark: SparkSession,
    store: TableStore,
    registry: model_ops.ModelRegistry,
    n_trials: int = 50,
    k: int = 5,
    space: dict | None = None,
    threshold: float = 0.5,
    as_of=win_ops.DEFAULT_AS_OF,
    seed: int = 42,
) -> DataFrame:
    """Tune, train with this run's best parameters, then score the backlog with the new model."""
    params_path = f"{registry.root}/{MODEL_NAME}/tuning-{registry.new_version('run')}"
    tune_hyperparameters(spark, store, params_path, n_trials, k, seed, space)
    best = load_best_params(spark, params_path)
    run = train_fraud_model(spark, store, registry, best, seed).collect()[0]
    model, version = registry.load(MODEL_NAME)
    assert version == run["model_version"]
    return score_backlog(spark, store, model, version, threshold, as_of)


# -- monitoring -------------------------------------------------------------------

def monitor_drift(
    spark: SparkSession,
    store: TableStore,
    as_of=win_ops.DEFAULT_AS_OF,
    days: int = 7,
    n: int | None = 5000,
    share_threshold: float = 0.5,
    prediction_threshold: float = 0.1,
    registry: model_ops.ModelRegistry | None = None,
    retrain: bool = False,
    retrain_params: dict | None = None,
) -> DataFrame:
    """Compare the baseline and current windows, store the report and decide on retraining.

    With ``retrain`` and a registry, a flagged report starts training right away
    (``retrain_params`` or the defaults) and registers the new model.
    """
    tx, log_ = store.read("transactions"), store.read("predictions")
    ref = win_ops.reference_window(tx, n).persist()
    cur = win_ops.current_window(tx, log_, as_of, days, n).persist()
    stats = drift_ops.drift_statistics(ref, cur)
    report = drift_ops.drift_report(
        drift_ops.column_drift(stats), ref, cur, win_ops.as_of_literal(as_of), share_threshold, prediction_threshold
    )
    rows = report.collect()
    ref.unpersist()
    cur.unpersist()
    out = spark.createDataFrame(rows, report.schema)
    if not rows:
        log.info("a drift window is empty; nothing written")
        return out
    r = rows[0]
    if r["data_drift_detected"]:
        log.warning("data drift: %d of 12 features drifted", r["n_drifted_columns"])
    if r["prediction_drift_detected"]:
        log.warning("prediction drift: flagged rate %.4f vs label rate %.4f", r["current_fraud_rate"], r["reference_fraud_rate"])
    previous = store.read("drift_reports").agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).collect()[0]["m"]
    stored = out.drop("needs_retrain").withColumn("id", F.lit(previous + 1).cast("long"))
    store.append("drift_reports", stored)
    if retrain and r["needs_retrain"] and registry is not None:
        log.warning("retraining after drift")
        train_fraud_model(spark, store, registry, retrain_params)
    return out


# -- ingest ----------------------------------------------------------------------

def ingest_transactions_csv(
    spark: SparkSession, store: TableStore, landing: DataFrame
) -> DataFrame:
    """Load uploaded lines: parse, quarantine bad lines, give new ids and append.

    Each loaded or quarantined row keeps its file and line number, and lines found
    there are skipped. A run that broke off between its two writes is therefore
    completed by the next one without loading a line twice. Returns the rows appended
    by this run.
    """
    line, fresh = ["source_file", "line_no"], landing
    for table in ("transactions", "quarantine"):
        if store.has(table):
            fresh = fresh.join(store.side(table).select(*line), line, "left_anti")
    accepted, rejected = csv_upload.ingest_lines(fresh, store.read("transactions"))
    accepted = reliable_checkpoint(accepted)
    run = f"ingest-{registry_token()}"
    store.write_side("transactions", accepted, part=run)
    store.write_side("quarantine", rejected, part=run)
    return accepted


def daily_cycle(
    spark: SparkSession,
    store: TableStore,
    registry: model_ops.ModelRegistry,
    landing: DataFrame,
    model: PipelineModel,
    model_version: str,
    threshold: float = 0.5,
    as_of=win_ops.DEFAULT_AS_OF,
) -> DataFrame:
    """One day's work: load the uploads, score all that is unscored, then check drift.

    Each stage sees what the ones before wrote, and the first that fails ends the cycle.
    Returns the predictions added, with the upload line of transactions that were loaded.
    """
    ingest_transactions_csv(spark, store, landing)
    scored = score_backlog(spark, store, model, model_version, threshold, as_of)
    monitor_drift(spark, store, as_of, registry=registry, retrain=True)
    columns = scored.columns
    if store.has("transactions"):
        lines = store.side("transactions").select(F.col("id").alias("transaction_id"), "source_file", "line_no")
        scored = scored.join(lines, "transaction_id", "left")
    else:
        scored = scored.withColumns({"source_file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")})
    return scored.select(columns[0], "source_file", "line_no", *columns[1:])


# -- validation and appends -----------------------------------------------------

def validate_and_route(store: TableStore, transactions: DataFrame) -> DataFrame:
    """Check every stored transaction against the request rules and write the valid
    rows and the rejected rows (with their failing fields) to separate tables.

    Returns (id, valid, errors) for every row.
    """
    run = f"validate-{registry_token()}"
    rows = transactions.withColumn("errors", valid_ops.transaction_errors())
    store.write_side("valid_transactions", rows.where(F.size("errors") == 0).drop("errors"), part=run)
    store.write_side("rejected_transactions", rows.where(F.size("errors") > 0), part=run)
    return valid_ops.validate_transactions(transactions)


def append_prediction_batch(store: TableStore, batch: DataFrame, as_of=win_ops.DEFAULT_AS_OF) -> DataFrame:
    """Append prediction records with new ids and default times; an empty batch writes nothing.

    Returns exactly the rows appended.
    """
    batch = reliable_checkpoint(batch)
    records = pred_ops.append_predictions(batch, store.claim_ids("predictions", batch.count()), as_of)
    if batch.isEmpty():
        return records
    part = store.append("predictions", records)
    return store.side("predictions").where(F.col("part") == F.lit(part)).select(*schema.PREDICTION_COLUMNS)


# -- explanation ---------------------------------------------------------------

def holdout_rows(spark: SparkSession, registry: model_ops.ModelRegistry, store: TableStore, version: str) -> DataFrame:
    split = spark.read.parquet(f"{registry.root}/{MODEL_NAME}/{version}/split")
    tx = store.read("transactions")
    return tx.join(split.where(F.col("split") == "test").select("id"), "id", "left_semi")


def feature_importance(model: PipelineModel, model_path: str, spark: SparkSession) -> DataFrame:
    """The 16 features ranked by their share of the trees' total split gain (ties by name).

    Gain is read from the saved node table (impurity decrease times node
    cover, summed over every split on the feature in every tree).
    """
    trees = explain_ops.read_trees(
        spark, explain_ops.gbt_stage_path(model_path, model), list(model.stages[-1].treeWeights)
    )
    shares = explain_ops.gain_importance(trees, len(schema.MODEL_FEATURES))
    imp = sorted(zip(schema.MODEL_FEATURES, map(float, shares)), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(
        [(i + 1, f, v) for i, (f, v) in enumerate(imp)], "rank int, feature string, importance double"
    )


def shap_values(
    spark: SparkSession, registry: model_ops.ModelRegistry, store: TableStore, name: str = MODEL_NAME
) -> DataFrame:
    model, version = registry.load(name)
    rows = holdout_rows(spark, registry, store, version)
    return explain_ops.shap_values(model, registry.model_path(name, version), rows)


def registry_token() -> str:
    """A short random token naming one run's parts."""
    return uuid.uuid4().hex[:12]


__all__ = [
    "train_fraud_model", "evaluate", "cross_validate", "draw_trials", "tune_hyperparameters",
    "load_best_params", "load_best_params_or_none", "score_backlog", "score_request_table", "weekly_retrain", "monitor_drift",
    "ingest_transactions_csv", "daily_cycle", "promote_model", "validate_and_route", "append_prediction_batch", "feature_importance",
    "shap_values",
]
