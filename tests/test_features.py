"""Gap filling and derived features on small hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.operators import features
from cardsentry.functions.columns import derived_features

NAN = float("nan")

# Five rows made up for these tests; NaN marks a gap.
SAMPLE = {
    "transaction_amount": [100, NAN, 200, 150, 80],
    "customer_age": [61, 44, 19, NAN, 30],
    "distance_from_home": [NAN, 7, 9, 2, 40],
    "network_quality": [90, 15, NAN, 35, 55],
    "prev_transactions": [8, 0, 6, NAN, 11],
    "velocity_score": [NAN, 1, 9, 2, 6],
    "hour_of_day": [23, NAN, 7, 7, 12],
    "device_type": [3, 3, 1, NAN, 2],
    "num_items": [NAN, 5, 9, 5, 2],
    "store_type": [4, NAN, 4, 2, 1],
    "is_weekend": [1, 1, NAN, 0, 1],
    "is_first_transaction": [NAN, 0, 0, 1, 0],
}
EXPECTED_FILLS = {
    "transaction_amount": 125, "customer_age": 37, "distance_from_home": 8, "network_quality": 45,
    "prev_transactions": 7, "velocity_score": 4, "hour_of_day": 7, "device_type": 3, "num_items": 5,
    "store_type": 4, "is_weekend": 1, "is_first_transaction": 0,
}


def sample_frame(spark, nan_as_null=False):
    cols = list(SAMPLE)
    rows = []
    for i in range(5):
        vals = [float(SAMPLE[c][i]) for c in cols]
        if nan_as_null:
            vals = [None if math.isnan(v) else v for v in vals]
        rows.append((i, *vals, 0))
    ddl = "id long, " + ", ".join(f"{c} double" for c in cols) + ", is_fraud int"
    return spark.createDataFrame(rows, ddl)


@pytest.mark.parametrize("nan_as_null", [False, True])
def test_fills_match_the_sample(spark, nan_as_null):
    fills = features.learn_fills(sample_frame(spark, nan_as_null))
    assert fills == pytest.approx(EXPECTED_FILLS)
    assert fills["transaction_amount"] == 125


def test_preprocess_leaves_no_gap_and_keeps_rows(spark):
    out = features.preprocess_features(sample_frame(spark))
    rows = out.collect()
    assert len(rows) == 5 and len(out.columns) == 13
    for r in rows:
        for c in schema.RAW_FEATURES:
            assert r[c] is not None and not math.isnan(r[c])


def test_a_feature_without_values_fails_naming_it(spark):
    df = sample_frame(spark).withColumn("network_quality", F.lit(None).cast("double"))
    with pytest.raises(features.MissingFeatureError, match="network_quality"):
        features.learn_fills(df)


def test_boundaries_of_the_derived_flags(spark):
    df = spark.createDataFrame(
        [(200.0, 25.0, 3.0, 10.0, 4.0), (200.01, 24.9, -1.0, 10.0, -1.0)],
        "transaction_amount double, customer_age double, num_items double, distance_from_home double, "
        "velocity_score double",
    )
    a, b = derived_features(df).collect()
    assert (a["high_amount"], a["is_young"]) == (0, 0)
    assert (b["high_amount"], b["is_young"]) == (1, 1)
    assert a["amount_per_item"] == 50.0 and a["distance_velocity_ratio"] == 2.0
    assert b["amount_per_item"] is None and b["distance_velocity_ratio"] is None


def test_mode_ties_go_to_the_smallest_value(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (3.0,), (1.0,), (None,)], "hour_of_day double")
    out = features.mode_fills(df, ["hour_of_day"]).collect()[0]
    assert out["fill"] == 1.0 and out["n_missing"] == 1


def test_standard_scale_has_zero_mean_unit_deviation(spark):
    df = spark.createDataFrame([(i, float(v), 7.0) for i, v in enumerate([1, 2, 3, 10])],
                               "id long, transaction_amount double, customer_age double")
    out = features.standard_scale(df, ["transaction_amount", "customer_age"])
    stats = out.agg(F.avg("transaction_amount"), F.stddev_pop("transaction_amount"),
                    F.max(F.abs("customer_age"))).collect()[0]
    assert stats[0] == pytest.approx(0, abs=1e-12)
    assert stats[1] == pytest.approx(1)
    assert stats[2] == 0.0
