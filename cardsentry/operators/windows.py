"""Row selections over transactions and predictions: backlog, lookback, drift windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry import schema

DEFAULT_AS_OF = dt.datetime(2025, 3, 29, 0, 0, 0)
DEFAULT_LOOKBACK_DAYS = 7
DEFAULT_WINDOW_ROWS = 5000
MAX_BROADCAST_ROWS = 100_000  # predictions of a window that every executor may hold
DEFAULT_BATCH_ROWS = 1000


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """A timestamp literal for ``as_of``; the current time when None.

    Times without a zone are UTC, wherever the Spark driver runs.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc))


def unscored_transactions(transactions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Transactions with no prediction under any model version (left anti join on id).

    Scored ids are deduplicated first: the partial aggregation collapses a
    transaction scored many times (a hot key) before the shuffle, and the join
    reuses that hash partitioning.
    """
    scored_ids = (
        predictions.select(F.col("transaction_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    )
    return transactions.join(scored_ids, "id", "left_anti").select(*schema.TRANSACTION_COLUMNS)


def lookback_predictions(
    predictions: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Predictions with ``predicted_at >= as_of - days`` (inclusive, no upper bound)."""
    start = as_of_literal(as_of) - F.make_dt_interval(F.lit(days))
    return predictions.where(F.col("predicted_at") >= start)


def scored_transactions(
    transactions: DataFrame,
    predictions: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Each transaction with every score it received in the lookback, one row per prediction."""
    recent = lookback_predictions(predictions, as_of, days).select(
        F.col("transaction_id").alias("id"),
        F.col("id").alias("prediction_id"),
        "fraud_probability",
        "predicted_fraud",
        "predicted_at",
    )
    return transactions.select(*schema.TRANSACTION_COLUMNS).join(recent, "id", "inner")


def reference_window(transactions: DataFrame, n: int | None = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Drift baseline: the ``n`` smallest ids (all rows when ``n`` is None)."""
    rows = transactions.select(*schema.TRANSACTION_COLUMNS)
    if n is None:
        return rows
    return rows.orderBy("id").limit(n)


def current_window(
    transactions: DataFrame,
    predictions: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
    n: int | None = DEFAULT_WINDOW_ROWS,
) -> DataFrame:
    """Drift current side: the ``n`` latest scored rows of the lookback (ties: larger prediction id).

    The latest predictions are chosen by ids alone; features are read for those only.
    """
    if n is None:
        return scored_transactions(transactions, predictions, as_of, days)
    ids = transactions.select(F.col("id").alias("transaction_id"))
    known = lookback_predictions(predictions, as_of, days).join(ids, "transaction_id", "left_semi")
    latest = known.orderBy(F.desc("predicted_at"), F.desc("id")).limit(n)
    if n <= MAX_BROADCAST_ROWS:
        latest = F.broadcast(latest)
    # A repeated transaction id gives more rows than predictions, hence the second limit.
    scored = scored_transactions(transactions, latest, as_of, days)
    return scored.orderBy(F.desc("predicted_at"), F.desc("prediction_id")).limit(n)


def next_scoring_batch(
    transactions: DataFrame, predictions: DataFrame, n: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """The ``n`` lowest-id unscored transactions, features as stored."""
    backlog = unscored_transactions(transactions, predictions)
    return backlog.orderBy("id").limit(n).select("id", *schema.TABLE_FEATURES)


_TX_COLS = ", ".join(schema.TRANSACTION_COLUMNS)
_TX_COLS_T = ", ".join(f"t.{c}" for c in schema.TRANSACTION_COLUMNS)
AS_OF_SQL = "TIMESTAMPTZ '2025-03-29 00:00:00+00'"

UNSCORED_TRANSACTIONS_SQL = f"""
SELECT {_TX_COLS} FROM transactions t
WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.transaction_id = t.id)
"""

LOOKBACK_PREDICTIONS_SQL = f"""
SELECT * FROM predictions
WHERE predicted_at >= {AS_OF_SQL} - INTERVAL 7 DAY
"""

SCORED_TRANSACTIONS_SQL = f"""
SELECT {_TX_COLS_T}, p.id AS prediction_id, p.fraud_probability, p.predicted_fraud, p.predicted_at
FROM transactions t JOIN predictions p ON p.transaction_id = t.id
WHERE p.predicted_at >= {AS_OF_SQL} - INTERVAL 7 DAY
"""

REFERENCE_WINDOW_SQL = f"SELECT {_TX_COLS} FROM transactions ORDER BY id LIMIT 5000"

CURRENT_WINDOW_SQL = f"""
SELECT * FROM ({SCORED_TRANSACTIONS_SQL}) s
ORDER BY predicted_at DESC, prediction_id DESC LIMIT 5000
"""

NEXT_SCORING_BATCH_SQL = f"""
SELECT id, {", ".join(schema.TABLE_FEATURES)} FROM ({UNSCORED_TRANSACTIONS_SQL}) u
ORDER BY id LIMIT 1000
"""
