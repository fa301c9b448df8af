"""Values at the edge of what messages, metrics, correlations and ids can hold."""

import datetime as dt
import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsentry import schema
from cardsentry.operators import metrics, profiling, windows
from cardsentry.sources import messages
from cardsentry.sources.tables import ID_RANGE, TableStore


def payload(**changes):
    return json.dumps({"id": 1, **{c: 1 for c in schema.TABLE_FEATURES}, schema.LABEL: 0, **changes})


@pytest.mark.parametrize(
    "text,error,value",
    [
        (payload(), None, 1),
        (payload() + " x", "malformed", None),
        (payload() + payload(), "malformed", None),
        (payload() + "," + payload(), "malformed", None),
        (payload(id=9007199254740993), None, 9007199254740993),
        (payload(id="1234567890123456789"), None, 1234567890123456789),
        (payload(id="99999999999999999999"), "bad_value", None),
    ],
)
def test_message_ids_and_trailing_text(spark, text, error, value):
    rows = spark.createDataFrame([(text,)], "payload string")
    got = messages.decode_payload(rows).select("id", "error").first()
    assert (got["error"], got["id"]) == (error, value)


def test_as_of_is_utc_wherever_the_driver_runs(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        literal = windows.as_of_literal(dt.datetime(2025, 3, 29)).cast("string").alias("t")
        assert spark.range(1).select(literal).first()["t"] == "2025-03-29 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_no_pairs_are_counted_as_zero(spark):
    none = spark.createDataFrame([], "label int, score double")
    assert tuple(metrics.roc_auc(none).first()) == (0, None)


def test_correlation_is_null_where_shared_rows_are_constant(spark):
    rows = [(0.3, 1.0), (0.3, 2.0), (0.3, 4.0), (0.7, None), (0.1, None)]
    frame = spark.createDataFrame(rows, "a double, b double")
    found = {(r["feature_a"], r["feature_b"]): r["corr"] for r in profiling.pairwise_correlation(frame, ["a", "b"]).collect()}
    assert found["a", "b"] is None and found["a", "a"] == 1.0


def test_correlation_of_columns_that_hardly_vary_on_shared_rows(spark):
    rows = [(1_000_000.0, 1.0), (1_000_001.0, 2.0), (0.0, None), (None, 5.0)]
    frame = spark.createDataFrame(rows, "a double, b double").repartition(3)
    found = {(r["feature_a"], r["feature_b"]): r["corr"] for r in profiling.pairwise_correlation(frame, ["a", "b"]).collect()}
    assert found["a", "b"] == found["b", "a"] == pytest.approx(1.0, abs=1e-12)


def test_writers_that_claim_ids_together_get_different_ones(spark, tmp_path):
    stored = spark.createDataFrame([(7, 1, 0.5, True, 0.5, "v", None)], schema.PREDICTIONS)
    stored.write.parquet(f"{tmp_path}/predictions.parquet")
    stores = [TableStore(spark, str(tmp_path), f"{tmp_path}/state") for _ in range(4)]
    with ThreadPoolExecutor(4) as pool:
        starts = list(pool.map(lambda i: stores[i % 4].claim_ids("predictions", 1 + (i % 3) * ID_RANGE), range(24)))
    spans = sorted((start, start + 1 + (i % 3) * ID_RANGE) for i, start in enumerate(starts))
    assert spans[0][0] >= 7 and all(end <= after for (_, end), (after, _) in zip(spans, spans[1:]))
