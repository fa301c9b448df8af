"""Reports whose values are worked out by hand or with plain Python, on made-up rows."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.operators import explain, profiling, splits
from cardsentry.plans import jobs
from tests.test_model import made_up_transactions


@pytest.fixture(scope="module")
def tx(spark):
    return made_up_transactions(spark, n=301, seed=8).persist()


def test_table_profile_counts_present_values(tx):
    got = {r["column_name"]: r for r in profiling.table_profile(tx).collect()}
    assert [r["column_name"] for r in sorted(got.values(), key=lambda r: r["position"])] == schema.TRANSACTION_COLUMNS
    missing = sum(r["transaction_amount"] is None for r in tx.collect())
    assert missing > 0 and got["transaction_amount"]["n_present"] == 301 - missing
    assert got["is_fraud"]["n_present"] == got["id"]["n_rows"] == 301


def test_weights_balance_and_union_follow_the_splits(tx):
    label = {r["id"]: r["is_fraud"] for r in tx.collect()}
    train = [r["id"] for r in splits.stratified_split(tx).where("split = 'train'").collect()]
    weight = splits.class_weight(tx).first()
    positives = sum(label[i] for i in train)
    assert tuple(weight) == (len(train) - positives, positives, (len(train) - positives) / positives)

    parts = collections.defaultdict(list)
    for r in splits.three_way_split(tx).collect():
        parts[r["split"]].append(r["id"])
    balance = {r["split"]: (r["n_rows"], r["fraud_rate"]) for r in splits.split_balance(tx).collect()}
    assert balance == {s: (len(ids), pytest.approx(sum(label[i] for i in ids) / len(ids))) for s, ids in parts.items()}
    union = sorted(map(tuple, splits.union_splits(tx).collect()))
    assert union == sorted((i, s, label[i]) for s in ("train", "validation") for i in parts[s])


def test_top_correlations_are_signed_and_ordered(spark):
    rows = [(i % 2, float(i % 2), -float(i % 2), float(i % 4 < 2), 1.0) for i in range(8)]
    names = schema.MODEL_FEATURES
    table = spark.createDataFrame(rows, "is_fraud int, up double, down double, none double, flat double").select(
        "is_fraud", F.col("down").alias(names[0]), F.col("up").alias(names[1]), F.col("none").alias(names[2]),
        *[F.col("flat").alias(c) for c in names[3:]],
    )
    got = [tuple(r) for r in profiling.top_correlations(table, 3).orderBy("rank").collect()]
    assert got == [(1, names[1], pytest.approx(1.0)), (2, names[2], pytest.approx(0.0)), (3, names[0], pytest.approx(-1.0))]


def test_attributions_are_averaged_by_size(spark):
    rows = [(1, "a", -3.0), (2, "a", 1.0), (1, "b", 2.0), (2, "b", 2.0), (1, "c", 0.5), (2, "c", -0.5)]
    got = explain.shap_summary(spark.createDataFrame(rows, "id bigint, feature string, attribution double"))
    assert sorted(map(tuple, got.collect())) == [(1, "a", 2.0), (2, "b", 2.0), (3, "c", 0.5)]


def test_cross_validation_reports_every_fold(tx):
    rows = jobs.cross_validate(tx, {"n_estimators": 5, "max_depth": 2}).collect()
    label = [r["is_fraud"] for r in tx.collect()]
    train = sum(n - math.ceil(0.2 * n) for n in collections.Counter(label).values())
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4] and {r["n_train"] + r["n_valid"] for r in rows} == {train}
    assert sum(r["n_valid"] for r in rows) == train
    assert [r["mean_roc_auc"] for r in rows] == pytest.approx([sum(r["roc_auc"] for r in rows) / 5] * 5)
