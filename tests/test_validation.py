"""Request rules on hand-built rows: bounds are inclusive, gaps and velocity -1 fail."""

import pytest

from cardsentry import schema
from cardsentry.operators import validation

VALID = {
    "transaction_amount": 42.5, "hour_of_day": 17.0, "is_weekend": 1.0, "num_items": 6.0,
    "customer_age": 51.0, "prev_transactions": 12.0, "distance_from_home": 3.25, "device_type": 2.0,
    "network_quality": 88.0, "is_first_transaction": 0.0, "store_type": 1.0, "velocity_score": 0.5,
}


def frame(spark, rows):
    ddl = "request_id string, " + ", ".join(f"{c} double" for c in schema.TABLE_FEATURES)
    return spark.createDataFrame([(k, *[r.get(c) for c in schema.TABLE_FEATURES]) for k, r in rows], ddl)


CASES = [
    ("valid", {}, []),
    ("negative_amount", {"transaction_amount": -0.01}, ["transaction_amount"]),
    ("hour_23_01", {"hour_of_day": 23.01}, ["hour_of_day"]),
    ("age_121", {"customer_age": 121.0}, ["customer_age"]),
    ("absent_amount", {"transaction_amount": None}, ["transaction_amount"]),
    ("nan_amount", {"transaction_amount": float("nan")}, ["transaction_amount"]),
    ("bounds_exact", {"hour_of_day": 23.0, "customer_age": 120.0, "network_quality": 100.0,
                      "is_weekend": 1.0, "transaction_amount": 0.0}, []),
    ("fraction_flag", {"is_weekend": 0.5, "hour_of_day": 13.5}, []),
    ("just_past", {"hour_of_day": 23.5, "customer_age": 120.01, "is_weekend": 1.5}, ["customer_age", "hour_of_day", "is_weekend"]),
    ("velocity_minus_one", {"velocity_score": -1.0}, ["velocity_score"]),
]


@pytest.mark.parametrize("name,change,errors", CASES)
def test_request_rules(spark, name, change, errors):
    df = frame(spark, [(name, {**VALID, **change})])
    got = df.select(validation.request_errors(df).alias("e")).collect()[0]["e"]
    assert got == errors


def test_stored_transactions_ignore_boolean_bounds(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 30.0, True, 2, 40.0, 1.0, 3.0, 1, 50.0, None, 0, 2.0)],
        "id long, transaction_amount double, hour_of_day double, is_weekend boolean, num_items int, "
        "customer_age double, prev_transactions double, distance_from_home double, device_type int, "
        "network_quality double, is_first_transaction boolean, store_type int, velocity_score double",
    )
    r = validation.validate_transactions(df).collect()[0]
    assert r["valid"] is False and r["errors"] == ["hour_of_day", "is_first_transaction"]


def test_lookback_includes_its_start(spark):
    import datetime as dt

    from cardsentry.operators import windows

    start = dt.datetime(2025, 3, 22, 0, 0, 0)
    df = spark.createDataFrame(
        [(1, start), (2, start - dt.timedelta(microseconds=1)), (3, None), (4, dt.datetime(2025, 4, 2))],
        "id long, predicted_at timestamp",
    )
    got = sorted(r["id"] for r in windows.lookback_predictions(df, dt.datetime(2025, 3, 29), 7).collect())
    assert got == [1, 4]
