"""Scoring request rules applied to whole tables: every row gets its failing fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.functions.columns import clean_double, sorted_errors

# Inclusive (low, high) bounds of the request rules; None means unbounded.
REQUEST_BOUNDS = {
    "transaction_amount": (0.0, None),
    "num_items": (0.0, None),
    "prev_transactions": (0.0, None),
    "distance_from_home": (0.0, None),
    "is_weekend": (0.0, 1.0),
    "is_first_transaction": (0.0, 1.0),
    "hour_of_day": (0.0, 23.0),
    "network_quality": (0.0, 100.0),
    "customer_age": (0.0, 120.0),
    "device_type": (None, None),
    "store_type": (None, None),
    "velocity_score": (None, None),
}


def _fails(name: str, value: Column, check_bounds: bool = True) -> Column:
    low, high = REQUEST_BOUNDS[name]
    bad = value.isNull()
    if check_bounds and low is not None:
        bad = bad | (value < F.lit(low))
    if check_bounds and high is not None:
        bad = bad | (value > F.lit(high))
    return bad


def request_errors(df: DataFrame, reject_undefined_ratio: bool = True) -> Column:
    """Sorted names of the features that are missing or out of bounds.

    With ``reject_undefined_ratio``, ``velocity_score = -1`` also fails, since
    the derived distance/velocity ratio is undefined there.
    """
    flags = {}
    for c in schema.TABLE_FEATURES:
        v = clean_double(c)
        bad = _fails(c, v)
        if c == "velocity_score" and reject_undefined_ratio:
            bad = bad | (v == F.lit(-1.0))
        flags[c] = bad
    return sorted_errors(flags)


def transaction_errors() -> Column:
    """Sorted failing fields of a stored transaction under the request rules.

    Booleans always pass when present; fractions pass.
    """
    flags = {}
    for c in schema.TABLE_FEATURES:
        v = clean_double(c)
        flags[c] = _fails(c, v, check_bounds=c not in schema.BOOLEAN_FEATURES)
    return sorted_errors(flags)


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """(id, valid, errors) for every stored transaction."""
    return transactions.select("id", transaction_errors().alias("errors")).select(
        "id", (F.size("errors") == 0).alias("valid"), "errors"
    )


def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"


def _sql_flag(c: str) -> str:
    low, high = REQUEST_BOUNDS[c]
    conds = [_sql_missing(c)]
    if c not in schema.BOOLEAN_FEATURES:
        if low is not None:
            conds.append(f"{c} < {low}")
        if high is not None:
            conds.append(f"{c} > {high}")
    return f"CASE WHEN {' OR '.join(conds)} THEN '{c}' END"


VALIDATE_TRANSACTIONS_SQL = (
    "WITH e AS (SELECT id, list_filter(["
    + ", ".join(_sql_flag(c) for c in sorted(schema.TABLE_FEATURES))
    + "], lambda x: x IS NOT NULL) AS errors FROM transactions) "
    "SELECT id, len(errors) = 0 AS valid, errors FROM e"
)
