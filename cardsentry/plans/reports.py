"""Read-only reports over the transaction, prediction, upload and message tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame; parameters default to the
production settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import drift as drift_ops
from cardsentry.operators import features as feature_ops
from cardsentry.operators import metrics as metric_ops
from cardsentry.operators import prediction_stats as pred_ops
from cardsentry.operators import profiling as prof_ops
from cardsentry.operators import splits as split_ops
from cardsentry.operators import validation as valid_ops
from cardsentry.operators import windows as win_ops
from cardsentry.sources import csv_upload, messages
from cardsentry.sources.tables import predictions, read_table, transactions
from cardsentry.streaming.scorer import unscored_reasons

AS_OF = win_ops.DEFAULT_AS_OF


# -- windows ---------------------------------------------------------------

def unscored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return win_ops.unscored_transactions(transactions(spark, folder), predictions(spark, folder))


def scored_transactions(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return win_ops.scored_transactions(transactions(spark, folder), predictions(spark, folder), as_of, days)


def lookback_predictions(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return win_ops.lookback_predictions(predictions(spark, folder), as_of, days)


def reference_window(spark: SparkSession, folder: str, n: int | None = 5000) -> DataFrame:
    return win_ops.reference_window(transactions(spark, folder), n)


def current_window(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 7, n: int | None = 5000) -> DataFrame:
    return win_ops.current_window(transactions(spark, folder), predictions(spark, folder), as_of, days, n)


def next_scoring_batch(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return win_ops.next_scoring_batch(transactions(spark, folder), predictions(spark, folder), n)


# -- prediction log ----------------------------------------------------------

def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pred_ops.prediction_counts(predictions(spark, folder))


def probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return pred_ops.probability_histogram(predictions(spark, folder))


def daily_prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pred_ops.daily_prediction_summary(predictions(spark, folder))


def duplicate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return pred_ops.duplicate_predictions(predictions(spark, folder))


def latest_prediction_per_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return pred_ops.latest_prediction_per_transaction(predictions(spark, folder))


def rethreshold_predictions(spark: SparkSession, folder: str, t: float = 0.5) -> DataFrame:
    return pred_ops.rethreshold_predictions(predictions(spark, folder), t)


# -- evaluation ------------------------------------------------------------

def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.scored_pairs(transactions(spark, folder), predictions(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.roc_auc(_pairs(spark, folder))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.average_precision(_pairs(spark, folder))


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.precision_recall_f1(_pairs(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.confusion_matrix(_pairs(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.classification_report(_pairs(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.threshold_sweep(_pairs(spark, folder))


def production_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.production_model_quality(_pairs(spark, folder))


# -- features --------------------------------------------------------------

def feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.feature_projection(transactions(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.median_fills(transactions(spark, folder))


def approx_median_fill(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.approx_median_fills(transactions(spark, folder))


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.mode_fills(transactions(spark, folder))


def preprocess_features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.preprocess_features(transactions(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.standard_scale(preprocess_features(spark, folder))


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.model_features(transactions(spark, folder))


# -- splits ----------------------------------------------------------------

def stratified_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return split_ops.stratified_split(transactions(spark, folder), test_size, seed)


def three_way_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return split_ops.three_way_split(transactions(spark, folder), seed=seed)


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    tx = transactions(spark, folder)
    train = split_ops.training_rows(tx, split_ops.stratified_split(tx, seed=seed))
    return split_ops.stratified_folds(train, k, seed)


def union_splits(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return split_ops.union_splits(transactions(spark, folder), seed)


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    return split_ops.class_weight(transactions(spark, folder))


def split_balance(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return split_ops.split_balance(transactions(spark, folder), seed)


# -- validation and ingest ---------------------------------------------------

def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return valid_ops.validate_transactions(transactions(spark, folder))


def parse_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    return csv_upload.parse_csv_rows(read_table(spark, folder, "csv_landing"))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_messages(read_table(spark, folder, "txn_messages"))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.encode_rows(transactions(spark, folder))


# -- profiling -------------------------------------------------------------

def underage_count(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.underage_count(transactions(spark, folder))


def missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.missing_indicators(transactions(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.missing_profile(transactions(spark, folder))


def missing_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.missing_ranking(transactions(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.table_profile(transactions(spark, folder))


def missingness_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.missingness_correlation(transactions(spark, folder))


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.missing_patterns(transactions(spark, folder))


def little_mcar_test(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.little_mcar_test(transactions(spark, folder))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.iqr_outliers(preprocess_features(spark, folder))


def approx_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.iqr_outliers(preprocess_features(spark, folder), approximate=True)


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.feature_correlation(model_features(spark, folder))


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.target_correlation(model_features(spark, folder))


def top_correlations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return prof_ops.top_correlations(model_features(spark, folder), k)


def profile_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return prof_ops.profile_report(transactions(spark, folder))


# -- drift -----------------------------------------------------------------

def _windows(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 7, n: int | None = 5000):
    tx = transactions(spark, folder)
    ref = win_ops.reference_window(tx, n)
    cur = win_ops.current_window(tx, predictions(spark, folder), as_of, days, n)
    return ref, cur


def _drift_stats(spark: SparkSession, folder: str, **kw) -> DataFrame:
    ref, cur = _windows(spark, folder, **kw)
    return drift_ops.drift_statistics(ref, cur)


def drift_wasserstein(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return drift_ops.wasserstein(_drift_stats(spark, folder, **kw))


def drift_jensen_shannon(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return drift_ops.jensen_shannon(_drift_stats(spark, folder, **kw))


def drift_ks(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return drift_ops.kolmogorov_smirnov(_drift_stats(spark, folder, **kw))


def drift_chi_square(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return drift_ops.chi_square(_drift_stats(spark, folder, **kw))


def drift_z_test(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return drift_ops.z_test(_drift_stats(spark, folder, **kw))


def column_drift(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return drift_ops.column_drift(_drift_stats(spark, folder, **kw))


def dataset_drift(spark: SparkSession, folder: str, share_threshold: float = 0.5, **kw) -> DataFrame:
    return drift_ops.dataset_drift(column_drift(spark, folder, **kw), share_threshold)


def prediction_drift(spark: SparkSession, folder: str, threshold: float = 0.1, **kw) -> DataFrame:
    ref, cur = _windows(spark, folder, **kw)
    return drift_ops.prediction_drift(ref, cur, threshold)


__all__ = sorted(
    name for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)


def missed_by_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Why is a transaction still unscored: never sent, sent but not scorable, or waiting?"""
    unscored = win_ops.unscored_transactions(transactions(spark, folder), predictions(spark, folder))
    return unscored_reasons(unscored.selectExpr("id AS transaction_id"), read_table(spark, folder, "txn_messages"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected CSV lines per upload file and failing column."""
    return csv_upload.rejected_lines(read_table(spark, folder, "csv_landing"))
