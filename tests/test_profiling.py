"""Profiles checked against independent pandas / NumPy calculations."""

import numpy as np
import pytest

from cardsentry import schema
from cardsentry.operators import profiling
from cardsentry.sources.tables import transactions


def test_little_mcar_matches_numpy(spark, sf001):
    tx = transactions(spark, sf001)
    got = profiling.little_mcar_test(tx).collect()[0]
    pdf = tx.toPandas()[schema.NUMERIC_FEATURES].astype(float)
    mu, cov = pdf.mean().to_numpy(), pdf.cov().to_numpy()
    pattern = pdf.isna().apply(lambda r: "".join("1" if v else "0" for v in r), axis=1)
    chi, dof = 0.0, 0
    for pat, grp in pdf.groupby(pattern):
        obs = [i for i, ch in enumerate(pat) if ch == "0"]
        if obs:
            d = grp.iloc[:, obs].mean().to_numpy() - mu[obs]
            chi += len(grp) * d @ np.linalg.pinv(cov[np.ix_(obs, obs)]) @ d
            dof += len(obs)
    assert got["chi_square"] == pytest.approx(chi, rel=1e-9)
    assert got["degrees_of_freedom"] == max(dof - len(schema.NUMERIC_FEATURES), 1)
    assert got["mcar_rejected"] == (got["p_value"] < 0.05)


def test_iqr_fences_match_numpy(spark, sf001):
    from cardsentry.operators.features import preprocess_features

    imputed = preprocess_features(transactions(spark, sf001))
    got = {r["feature"]: r for r in profiling.iqr_outliers(imputed).collect()}
    pdf = imputed.toPandas()
    for c in schema.CONTINUOUS:
        q1, q3 = np.quantile(pdf[c], [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert got[c]["q1"] == pytest.approx(q1) and got[c]["q3"] == pytest.approx(q3)
        assert got[c]["n_outliers"] == int(((pdf[c] < lo) | (pdf[c] > hi)).sum())


def test_approximate_quartiles_stay_within_rank_tolerance(spark, sf001):
    from cardsentry.operators.features import preprocess_features

    imputed = preprocess_features(transactions(spark, sf001))
    pdf = imputed.toPandas()
    for r in profiling.iqr_outliers(imputed, approximate=True).collect():
        values = np.sort(pdf[r["feature"]].to_numpy())
        n = len(values)
        for q, target in ((r["q1"], 0.25 * n), (r["q3"], 0.75 * n)):
            ranks = np.nonzero(values == q)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= 0.001 * n + 1


def test_profile_report_has_every_section(spark, sf0001):
    report = profiling.profile_report(transactions(spark, sf0001))
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections == {"missing", "missing_patterns", "little_mcar", "iqr_outliers", "target_correlation",
                        "underage", "imputation", "class_balance"}
    gaps = report.where("section = 'imputation'").collect()[0]["value"]
    assert gaps == 0.0
    shares = report.where("section = 'class_balance' AND metric = 'share'").groupBy().sum("value").collect()[0][0]
    assert shares == pytest.approx(1.0)
