"""Ranking and decision metrics against worked examples and brute force."""

import itertools
import random

import pytest

from cardsentry.operators import metrics


def pairs(spark, labels, scores, flags=None, version="v1"):
    flags = flags or [int(s > 0.5) for s in scores]
    rows = [(i, l, float(s), f, version) for i, (l, s, f) in enumerate(zip(labels, scores, flags))]
    return spark.createDataFrame(rows, "transaction_id long, label int, score double, predicted int, model_version string")


def test_worked_example(spark):
    p = pairs(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    r = metrics.ranking_metrics(p).collect()[0]
    assert r["roc_auc"] == pytest.approx(0.75)
    assert r["average_precision"] == pytest.approx(0.833333, abs=1e-6)


def brute(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    ap = 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for l, x in zip(labels, scores) if x >= s and l == 1)
        fp = sum(1 for l, x in zip(labels, scores) if x >= s and l == 0)
        at = sum(1 for l, x in zip(labels, scores) if x == s and l == 1)
        ap += at / len(pos) * tp / (tp + fp)
    return auc, ap


def test_tied_scores_match_brute_force(spark):
    rng = random.Random(7)
    labels = [rng.randint(0, 1) for _ in range(300)]
    scores = [rng.choice([0.1, 0.2, 0.25, 0.5, 0.7, 0.9]) for _ in labels]
    r = metrics.ranking_metrics(pairs(spark, labels, scores).repartition(5)).collect()[0]
    auc, ap = brute(labels, scores)
    assert r["roc_auc"] == pytest.approx(auc)
    assert r["average_precision"] == pytest.approx(ap)


def test_nothing_flagged_gives_zero_precision(spark):
    p = pairs(spark, [0, 1, 1], [0.1, 0.2, 0.3], flags=[0, 0, 0])
    r = metrics.precision_recall_f1(p).collect()[0]
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_one_class_gives_null_auc(spark):
    r = metrics.ranking_metrics(pairs(spark, [0, 0], [0.1, 0.2])).collect()[0]
    assert r["roc_auc"] is None and r["average_precision"] is None


def test_confusion_cells_sum_and_report(spark):
    p = pairs(spark, [0, 0, 1, 1, 1], [0.1, 0.9, 0.8, 0.2, 0.7])
    cm = {(r["actual"], r["predicted"]): r["n_pairs"] for r in metrics.confusion_matrix(p).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    rep = {r["label"]: r for r in metrics.classification_report(p).collect()}
    assert rep["accuracy"]["f1_score"] == pytest.approx(0.6)
    assert rep["1"]["precision"] == pytest.approx(2 / 3)
    assert rep["macro avg"]["support"] == 5
