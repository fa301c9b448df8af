"""Model, streaming and ingest jobs as ``(spark, folder)`` calls.

The tables in ``folder`` are only read. What a job appends, its stream checkpoints,
tuned parameters and models go to ``state``, a lasting folder that every executor
can reach: jobs that share it see each other's predictions, loaded lines and models.
Without ``state``, a call works in a fresh run folder under the session's
``spark.checkpoint.dir``, and only the production model of each data folder lasts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.operators import explain as explain_ops
from cardsentry.operators import model as model_ops
from cardsentry.operators import windows as win_ops
from cardsentry.plans import jobs
from cardsentry.session import checkpoint_dir, run_folder, ship_library
from cardsentry.sources.csv_upload import read_uploads
from cardsentry.sources.tables import TableStore, read_table, stream_source
from cardsentry.streaming import publisher, running_stats, scorer

AS_OF = win_ops.DEFAULT_AS_OF
TUNED = "tuned"  # folder of a state with one sub-folder for each tuning run


def _store(spark: SparkSession, folder: str, prefix: str, state: str | None = None) -> TableStore:
    ship_library(spark)
    return TableStore(spark, folder, state or run_folder(spark, prefix))


def registry_for(spark: SparkSession, folder: str, state: str | None = None) -> model_ops.ModelRegistry:
    """The model registry in ``state``, or the one kept for the data folder under the checkpoint folder."""
    if state:
        return model_ops.ModelRegistry(spark, f"{state.rstrip('/')}/models")
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return model_ops.ModelRegistry(spark, f"{checkpoint_dir(spark)}/models-{tag}")


def production_model(spark: SparkSession, folder: str, params: dict | None = None, state: str | None = None):
    """(model, version, registry): the registered production model, trained once if absent."""
    registry = registry_for(spark, folder, state)
    if not registry.has(jobs.MODEL_NAME):
        train_fraud_model(spark, folder, params, state=state)
    model, version = registry.load(jobs.MODEL_NAME)
    return model, version, registry


# -- training and tuning -----------------------------------------------------------

def stratified_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """The seeded holdout split, saved beside the folder's models for later jobs to reuse."""
    from cardsentry.operators import splits

    registry = registry_for(spark, folder)
    path = f"{registry.root}/splits/stratified-seed{seed}-test{test_size}/{registry.new_version('split')}"
    split = splits.stratified_split(read_table(spark, folder, "transactions"), test_size, seed)
    split.write.parquet(path)
    return spark.read.parquet(path)


def train_fraud_model(
    spark: SparkSession,
    folder: str,
    params: dict | None = None,
    params_path: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Train with ``params``, else the best parameters that a tuning run saved at
    ``params_path`` or last saved in ``state``, else the defaults (200 trees, depth 5,
    learning rate 0.1)."""
    if params is None and (params_path or state):
        params = jobs.load_best_params_or_none(spark, params_path or f"{state.rstrip('/')}/{TUNED}")
    store = _store(spark, folder, "train", state)
    return jobs.train_fraud_model(spark, store, registry_for(spark, folder, state), params)


def promote_model(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Train with the best saved parameters and keep the better of the new and the current model in service."""
    params = jobs.load_best_params_or_none(spark, f"{state.rstrip('/')}/{TUNED}") if state else None
    return jobs.promote_model(spark, _store(spark, folder, "promote", state), registry_for(spark, folder, state), params)


def training_runs_history(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Every training run with its holdout metrics, newest first; those of ``state`` included."""
    runs = _store(spark, folder, "history", state).read("training_runs")
    numbers = [f.name for f in schema.TRAINING_RUNS if f.dataType.simpleString() == "double"]
    return runs.withColumns({c: F.nanvl(c, F.lit(None)) for c in numbers}).orderBy(F.desc_nulls_last("trained_at"), F.desc("run_id"))


def drift_report_history(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stored drift reports, oldest first, with the gap between the fraud rates and whether to retrain."""
    reports = _store(spark, folder, "history", state).read("drift_reports")
    rates = ["drift_share", "reference_fraud_rate", "current_fraud_rate"]
    return reports.withColumns({c: F.nanvl(c, F.lit(None)) for c in rates}).orderBy(F.asc_nulls_last("check_date"), "id").select(
        "id", "check_date", "drift_share", "n_drifted_columns", *rates[1:],
        F.abs(F.col(rates[1]) - F.col(rates[2])).alias("drift_diff"),
        (F.coalesce("data_drift_detected", F.lit(False)) | F.coalesce("prediction_drift_detected", F.lit(False))).alias("needs_retrain"),
    )


def cross_validate(spark: SparkSession, folder: str, params: dict | None = None, k: int = 5) -> DataFrame:
    ship_library(spark)
    return jobs.cross_validate(read_table(spark, folder, "transactions"), params, k)


def tune_hyperparameters(
    spark: SparkSession, folder: str, n_trials: int = 50, space: dict | None = None, state: str | None = None
) -> DataFrame:
    store = _store(spark, folder, "tune", state)
    out_path = f"{store.root}/{TUNED}/{jobs.registry_token()}"
    return jobs.tune_hyperparameters(spark, store, out_path, n_trials, 5, 42, space)


def weekly_retrain(
    spark: SparkSession, folder: str, n_trials: int = 50, space: dict | None = None, state: str | None = None
) -> DataFrame:
    store = _store(spark, folder, "retrain", state)
    registry = registry_for(spark, folder, store.root)
    return jobs.weekly_retrain(spark, store, registry, n_trials, 5, space, as_of=AS_OF)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    model, version, registry = production_model(spark, folder)
    return jobs.feature_importance(model, registry.model_path(jobs.MODEL_NAME, version), spark)


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    _, _, registry = production_model(spark, folder)
    return jobs.shap_values(spark, registry, TableStore(spark, folder, run_folder(spark, "shap")))


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explain_ops.shap_summary(shap_values(spark, folder))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the production model as a new version, load it by path and by stage,
    and score every transaction with all three: per id the three probabilities
    and whether they agree."""
    model, _, registry = production_model(spark, folder)
    version = registry.new_version("roundtrip")
    path = registry.save(model, jobs.MODEL_NAME, version, {"source": "roundtrip"})
    registry.promote(jobs.MODEL_NAME, version, stage="Staging")
    by_path = model_ops.ModelRegistry.load_path(path)
    by_stage, loaded_version = registry.load(jobs.MODEL_NAME, stage="Staging")
    tx = read_table(spark, folder, "transactions")
    defined = tx.select("id", *schema.TABLE_FEATURES)

    def probs(m, name):
        return model_ops.fraud_probability(m, defined).select("id", F.col("p").alias(name))

    out = probs(model, "p_fitted").join(probs(by_path, "p_by_path"), "id").join(probs(by_stage, "p_by_stage"), "id")
    return out.select(
        "id", "p_fitted", "p_by_path", "p_by_stage",
        F.lit(loaded_version).alias("model_version"),
        ((F.col("p_fitted") == F.col("p_by_path")) & (F.col("p_fitted") == F.col("p_by_stage"))).alias("identical"),
    )


# -- scoring -----------------------------------------------------------------------

def score_backlog(
    spark: SparkSession, folder: str, threshold: float = 0.5, as_of=AS_OF, state: str | None = None
) -> DataFrame:
    """Score every transaction without a prediction; returns the predictions added."""
    model, version, _ = production_model(spark, folder, state=state)
    return jobs.score_backlog(spark, _store(spark, folder, "backlog", state), model, version, threshold, as_of)


def _appended(store: TableStore, table: str, prefix: str | None = None) -> DataFrame:
    cols = ["transaction_id", "fraud_probability", "predicted_fraud", "threshold", "model_version", "predicted_at"]
    if not store.has(table):
        return store.spark.createDataFrame([], schema.PREDICTIONS).select(*cols)
    rows = store.side(table)
    if prefix:
        rows = rows.where(F.col("part").startswith(prefix))
    return rows.select(*cols)


def score_request_table(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    model, _, _ = production_model(spark, folder)
    return jobs.score_request_table(read_table(spark, folder, "score_requests"), model, threshold)


def monitor_drift(spark: SparkSession, folder: str, as_of=AS_OF, state: str | None = None) -> DataFrame:
    """Drift report for the folder; when retraining is called for, a model is trained
    and registered in ``state``, where the next scoring run finds it."""
    store = _store(spark, folder, "drift", state)
    registry = registry_for(spark, folder, store.root)
    return jobs.monitor_drift(spark, store, as_of, registry=registry, retrain=True)


def ingest_transactions_csv(
    spark: SparkSession, folder: str, files: str | None = None, state: str | None = None
) -> DataFrame:
    """Load the CSV ``files`` (a path or pattern), or else the lines of ``csv_landing``."""
    landing = read_uploads(spark, files) if files else read_table(spark, folder, "csv_landing")
    return jobs.ingest_transactions_csv(spark, _store(spark, folder, "ingest", state), landing)


def daily_cycle(spark: SparkSession, folder: str, as_of=AS_OF, state: str | None = None) -> DataFrame:
    """Load the lines of ``csv_landing``, score every unscored transaction and check drift."""
    model, version, _ = production_model(spark, folder, state=state)
    store = _store(spark, folder, "day", state)
    landing = read_table(spark, folder, "csv_landing")
    return jobs.daily_cycle(spark, store, registry_for(spark, folder, store.root), landing, model, version, as_of=as_of)


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every stored transaction; valid and rejected rows go to separate tables."""
    store = _store(spark, folder, "validate")
    return jobs.validate_and_route(store, read_table(spark, folder, "transactions"))


def append_predictions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Re-submit the prediction log without ids as one batch and append it to a copy
    of the log; returns the appended records."""
    store = _store(spark, folder, "append")
    batch = read_table(spark, folder, "predictions").drop("id")
    return jobs.append_prediction_batch(store, batch, as_of)


# -- streaming ---------------------------------------------------------------------

def _run_scorer(spark: SparkSession, folder: str, threshold: float = 0.5, state: str | None = None) -> TableStore:
    model, version, _ = production_model(spark, folder, state=state)
    store = _store(spark, folder, "stream", state)
    source = stream_source(spark, folder, "txn_messages", schema.MESSAGES)
    query = scorer.start_scorer(source, store, model, version, f"{store.root}/_checkpoint-scorer", threshold)
    query.awaitTermination()
    return store


def score_transaction_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Score all messages that have arrived; returns every prediction the stream has added."""
    return _appended(_run_scorer(spark, folder, state=state), "predictions", "scorer")


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    store = _run_scorer(spark, folder)
    return store.side(scorer.DEAD_LETTERS).drop("part")


def stream_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    store = _run_scorer(spark, folder)
    return store.side(scorer.ALERTS).drop("part")


def publish_unscored_stream(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, "publish")
    # The arrival of the table is the only poll.
    arrivals = stream_source(spark, folder, "transactions", schema.TRANSACTIONS)
    query = publisher.start_publisher(store, f"{store.root}/_checkpoint", {"availableNow": True}, polls=arrivals)
    query.awaitTermination()
    if not store.has("outbox"):
        return spark.createDataFrame([], "transaction_id bigint, payload string")
    return store.side("outbox").drop("part")


def _run_stats(spark: SparkSession, folder: str, start) -> DataFrame:
    root = run_folder(spark, "stream-stats")
    source = stream_source(spark, folder, "predictions", schema.PREDICTIONS)
    start(source, f"{root}/snapshot", f"{root}/_checkpoint").awaitTermination()
    return running_stats.latest_snapshot(spark, f"{root}/snapshot")


def stream_prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _run_stats(spark, folder, running_stats.start_prediction_counts)


def stream_probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _run_stats(spark, folder, running_stats.start_probability_histogram)
