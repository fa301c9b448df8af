"""Column layout of the transaction, prediction, message and report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Model input order: six continuous features (median imputed), then six
# categorical ones (mode imputed), then the four derived features.
CONTINUOUS = [
    "transaction_amount",
    "customer_age",
    "distance_from_home",
    "network_quality",
    "prev_transactions",
    "velocity_score",
]
CATEGORICAL = [
    "hour_of_day",
    "device_type",
    "num_items",
    "store_type",
    "is_weekend",
    "is_first_transaction",
]
RAW_FEATURES = CONTINUOUS + CATEGORICAL
DERIVED = ["amount_per_item", "high_amount", "distance_velocity_ratio", "is_young"]
MODEL_FEATURES = RAW_FEATURES + DERIVED
LABEL = "is_fraud"

# Stored column order of the transactions table (id first, label last).
TABLE_FEATURES = [
    "transaction_amount",
    "hour_of_day",
    "is_weekend",
    "num_items",
    "customer_age",
    "prev_transactions",
    "distance_from_home",
    "device_type",
    "network_quality",
    "is_first_transaction",
    "store_type",
    "velocity_score",
]
BOOLEAN_FEATURES = ["is_weekend", "is_first_transaction"]
INT_FEATURES = ["num_items", "device_type", "store_type"]
DOUBLE_FEATURES = [c for c in TABLE_FEATURES if c not in BOOLEAN_FEATURES + INT_FEATURES]
# The ten non-boolean features in table order (missingness patterns, Little's test).
NUMERIC_FEATURES = [c for c in TABLE_FEATURES if c not in BOOLEAN_FEATURES]


def _feature_type(name: str) -> T.DataType:
    if name in BOOLEAN_FEATURES:
        return T.BooleanType()
    if name in INT_FEATURES:
        return T.IntegerType()
    return T.DoubleType()


TRANSACTIONS = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(c, _feature_type(c), True) for c in TABLE_FEATURES]
    + [T.StructField(LABEL, T.IntegerType(), False)]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("fraud_probability", T.DoubleType(), False),
        T.StructField("predicted_fraud", T.BooleanType(), False),
        T.StructField("threshold", T.DoubleType(), False),
        T.StructField("model_version", T.StringType(), False),
        T.StructField("predicted_at", T.TimestampType(), True),
    ]
)

DRIFT_REPORTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("check_date", T.TimestampType(), True),
        T.StructField("data_drift_detected", T.BooleanType(), False),
        T.StructField("drift_share", T.DoubleType(), True),
        T.StructField("n_drifted_columns", T.IntegerType(), True),
        T.StructField("prediction_drift_detected", T.BooleanType(), True),
        T.StructField("reference_fraud_rate", T.DoubleType(), True),
        T.StructField("current_fraud_rate", T.DoubleType(), True),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), False),
        T.StructField("topic_partition", T.IntegerType(), False),
        T.StructField("produced_at", T.TimestampType(), False),
        T.StructField("payload", T.StringType(), True),
    ]
)

CSV_LANDING = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in TABLE_FEATURES + [LABEL]]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in TABLE_FEATURES]
)

PREDICTION_COLUMNS = [f.name for f in PREDICTIONS.fields]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

TRAINING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("model_version", T.StringType(), False),
        T.StructField("trained_at", T.TimestampType(), True),
        T.StructField("n_train", T.LongType(), True),
        T.StructField("n_test", T.LongType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in ("scale_pos_weight", "roc_auc", "pr_auc", "precision", "recall", "f1")]
)
