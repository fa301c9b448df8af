"""Stratified splits, folds and the distributed ordered scans."""

import math
import random

import numpy as np
import pytest

from cardsentry.functions.scan import column_quantiles, ordered_rank, running_totals
from cardsentry.operators import splits


def labelled(spark, n=1003, positives=97):
    rows = [(i * 7 + 3, 1 if i < positives else 0) for i in range(n)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "id long, is_fraud int")


def test_holdout_quota_is_exact_and_stable(spark):
    df = labelled(spark)
    a = {r["id"]: r["split"] for r in splits.stratified_split(df).collect()}
    b = {r["id"]: r["split"] for r in splits.stratified_split(df.repartition(7)).collect()}
    assert a == b
    labels = {r["id"]: r["is_fraud"] for r in df.collect()}
    for cls, n_c in ((1, 97), (0, 906)):
        n_test = sum(1 for i, s in a.items() if s == "test" and labels[i] == cls)
        assert n_test == math.ceil(0.2 * n_c)


def test_three_way_quotas(spark):
    df = labelled(spark)
    got = splits.three_way_split(df).join(df, "id").groupBy("is_fraud", "split").count().collect()
    counts = {(r["is_fraud"], r["split"]): r["count"] for r in got}
    for cls, n_c in ((1, 97), (0, 906)):
        t = math.ceil(0.3 * n_c)
        assert counts[(cls, "test")] == math.ceil(0.5 * t)
        assert counts[(cls, "validation")] == t - math.ceil(0.5 * t)


def test_folds_are_balanced_within_class(spark):
    df = labelled(spark)
    folds = splits.stratified_folds(df, 5).join(df, "id").groupBy("is_fraud", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in folds if r["is_fraud"] == cls]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_ordered_rank_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.random(), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, i long").repartition(6)
    got = {(r["g"], r["i"]): r["rank"] for r in ordered_rank(df, ["g"], ["v", "i"]).collect()}
    for g in "abc":
        ordered = sorted((v, i) for gg, v, i in rows if gg == g)
        for pos, (v, i) in enumerate(ordered, 1):
            assert got[(g, i)] == pos


def test_running_totals_and_next_value(spark):
    rng = random.Random(5)
    rows = [(g, float(v), rng.randint(0, 3)) for g in "xy" for v in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g string, v double, n long").repartition(4)
    out = running_totals(df, ["g"], "v", {"cum": "n"}, next_value="nxt").collect()
    for g in "xy":
        mine = sorted((r["v"], r["cum"], r["nxt"]) for r in out if r["g"] == g)
        vals = sorted((v, n) for gg, v, n in rows if gg == g)
        cum = np.cumsum([n for _, n in vals])
        for k, (v, c, nxt) in enumerate(mine):
            assert c == cum[k]
            assert nxt == (vals[k + 1][0] if k + 1 < len(vals) else None)


def test_quantiles_match_numpy_for_ties_outliers_and_many_rows(spark):
    rng = np.random.default_rng(11)
    columns = {
        "rounded": np.round(rng.normal(50, 20, 30_000), 1), "fine": rng.normal(0, 1, 30_000),
        "tied": np.where(rng.random(30_000) < 0.4999, 1.0, rng.random(30_000) * 1e-9 + 2), "wide": rng.normal(0, 1, 30_000) ** 9 * 1e200,
    }
    data = np.stack([*columns.values()], 1).tolist()
    rows = [(*row, None, row[0] if i == 7 else None) for i, row in enumerate(data)]
    names = [*columns, "empty", "single"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = column_quantiles(df, names, probs)
    for name, values in columns.items():
        assert [got[name, p] for p in probs] == pytest.approx(np.quantile(values, probs).tolist(), rel=1e-12)
    assert {got["empty", p] for p in probs} == {None} and {got["single", p] for p in probs} == {data[7][0]}


def test_pairwise_correlation_matches_pandas(spark):
    import pandas as pd

    from cardsentry.operators.profiling import pairwise_correlation

    rng = np.random.default_rng(4)
    base = rng.normal(0, 1, (500, 1))
    data = np.hstack([base, base * 2 + rng.normal(0, 0.5, (500, 1)), rng.normal(10, 3, (500, 1)), np.full((500, 1), 3.3)])
    data[rng.random((500, 4)) < 0.1] = np.nan
    pdf = pd.DataFrame(data, columns=["a", "b", "c", "k"])
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in data],
                               "a double, b double, c double, k double").repartition(3)
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in pairwise_correlation(df, list(pdf.columns)).collect()}
    want = pdf.corr()
    for a in "abc":
        for b in "abc":
            assert got[(a, b)] == pytest.approx(want.loc[a, b], abs=1e-9)
        assert got[(a, "k")] is None and got[("k", a)] is None
    assert got[("k", "k")] is None


def test_split_quotas_hold_for_any_class_sizes(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=4, deadline=None)
    @given(st.integers(1, 400), st.integers(0, 60), st.integers(1, 9), st.integers(0, 10**6))
    def check(n_neg, n_pos, parts, offset):
        rows = [(offset + 3 * i, 0) for i in range(n_neg)] + [(offset + 3 * (n_neg + i), 1) for i in range(n_pos)]
        df = spark.createDataFrame(rows, "id long, is_fraud int").repartition(parts)
        got = {r["id"]: r["split"] for r in splits.stratified_split(df).collect()}
        assert len(got) == len(rows)
        for cls, n_c in ((0, n_neg), (1, n_pos)):
            n_test = sum(1 for i, lab in rows if lab == cls and got[i] == "test")
            assert n_test == math.ceil(0.2 * n_c)
        again = {r["id"]: r["split"] for r in splits.stratified_split(df.repartition(parts + 2)).collect()}
        assert again == got

    check()
