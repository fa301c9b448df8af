"""Classifier quality over (label, score, decision) pairs.

Ranking metrics reduce the pairs to distinct scores first (a map-side
combined aggregate), then take running totals with a distributed ordered
scan, so neither step needs one task to see every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.scan import running_totals


def scored_pairs(transactions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every prediction whose transaction exists, with its label: (label, score, flag, model_version)."""
    labels = transactions.select(F.col("id").alias("transaction_id"), F.col("is_fraud").alias("label"))
    return predictions.join(labels, "transaction_id").select(
        "transaction_id",
        "label",
        F.col("fraud_probability").alias("score"),
        F.col("predicted_fraud").cast("int").alias("predicted"),
        "model_version",
    )


def ranking_metrics(pairs: DataFrame, by: list[str] | None = None, totals: dict[str, Column] | None = None) -> DataFrame:
    """Exact ROC-AUC (ties count one half) and step-wise average precision per group.

    Columns: ``by``..., n_pairs, roc_auc, average_precision, then ``totals``: counts
    or sums over the pairs of a group, taken in the same pass.
    """
    by, totals = by or [], totals or {}
    per_score = pairs.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
        F.count(F.lit(1)).alias("cnt"),
        *[total.alias(name) for name, total in totals.items()],
    )
    cum = running_totals(per_score, by, "score", {"tp": "pos", "fp": "neg"}, descending=True)
    agg = cum.groupBy(*by).agg(
        F.sum("cnt").alias("n_pairs"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc"),
        F.sum(F.col("pos") * F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))).alias("_ap"),
        *[F.sum(name).alias(name) for name in totals],
    )
    return agg.select(
        *by,
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
        *totals,
    )


def roc_auc(pairs: DataFrame) -> DataFrame:
    return ranking_metrics(pairs).select("n_pairs", "roc_auc")


def average_precision(pairs: DataFrame) -> DataFrame:
    return ranking_metrics(pairs).select("n_pairs", "average_precision")


def _prf(tp, fp, fn):
    precision = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return precision, recall, f1


def precision_recall_f1(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Positive-class precision, recall and F1 (0 where a denominator is 0)."""
    by = by or []
    counts = pairs.groupBy(*by).agg(
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 0)).alias("fn"),
    )
    if not by:
        spark = pairs.sparkSession
        zero = spark.createDataFrame([(0, 0, 0)], "tp long, fp long, fn long")
        counts = zero.unionByName(counts).agg(
            F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")
        )
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.select(*by, p.alias("precision"), r.alias("recall"), f.alias("f1"))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Four rows (actual, predicted) in {0,1}^2 with their pair counts, zeros filled."""
    spark = pairs.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = pairs.groupBy(F.col("label").alias("actual"), F.col("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_pairs")
    )


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per-class rows '0' and '1', then 'accuracy', 'macro avg' and 'weighted avg'."""
    cm = confusion_matrix(pairs).agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n_pairs"))).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    c00, c01, c10, c11 = (F.col(n) for n in ("c00", "c01", "c10", "c11"))
    total = c00 + c01 + c10 + c11
    # Class 1: tp=c11, fp=c01, fn=c10. Class 0: tp=c00, fp=c10, fn=c01.
    p1, r1, f1 = _prf(c11, c01, c10)
    p0, r0, f0 = _prf(c00, c10, c01)
    s0, s1 = c00 + c01, c10 + c11

    def w(a, b):
        return F.coalesce(F.try_divide(a * s0 + b * s1, total.cast("double")), F.lit(0.0))

    def row(label, precision, recall, f1_score, support):
        return F.struct(
            F.lit(label).alias("label"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1_score.alias("f1_score"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row(
            "accuracy",
            F.lit(None).cast("double"),
            F.lit(None).cast("double"),
            F.coalesce(F.try_divide((c00 + c11).cast("double"), total.cast("double")), F.lit(0.0)),
            total,
        ),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total),
    )
    return cm.select(F.explode(rows).alias("r")).select(
        "r.label", "r.precision", "r.recall", "r.f1_score", F.col("r.support").cast("long").alias("support")
    )


def production_model_quality(pairs: DataFrame) -> DataFrame:
    """Per model version: pair count, label and flag rates, ranking and decision metrics."""
    label, flag = F.col("label"), F.col("predicted")
    totals = {
        "hits": F.count_if((label == 1) & (flag == 1)),
        "false_alarms": F.count_if((label == 0) & (flag == 1)),
        "missed": F.count_if((label == 1) & (flag == 0)),
        "labelled": F.count(label), "fraud": F.sum(label),
        "decided": F.count(flag), "flagged": F.sum(flag),
    }
    precision, recall, f1 = _prf(F.col("hits"), F.col("false_alarms"), F.col("missed"))
    return ranking_metrics(pairs, ["model_version"], totals).select(
        "model_version", "n_pairs",
        F.try_divide(F.col("fraud").cast("double"), F.col("labelled")).alias("fraud_rate"),
        F.try_divide(F.col("flagged").cast("double"), F.col("decided")).alias("flagged_rate"),
        "roc_auc", "average_precision",
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


# Decision thresholds examined by the sweep: 0.05 to 0.95 in steps of 0.05.
SWEEP_THRESHOLDS = [round(0.05 * k, 2) for k in range(1, 20)]


def threshold_sweep(pairs: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Precision, recall and F1 of ``score >= t`` for each threshold, in one pass.

    Helps choose the decision threshold: each row says how many pairs would be
    flagged and how good those flags are (precision 0 when nothing is flagged).
    """
    thresholds = thresholds or SWEEP_THRESHOLDS
    s, y = F.col("score"), F.col("label")
    aggs = [F.count_if(y == 1).alias("pos")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(s >= F.lit(t)).alias(f"f{i}"), F.count_if((s >= F.lit(t)) & (y == 1)).alias(f"t{i}")]
    row = pairs.agg(*aggs)
    entries = []
    for i, t in enumerate(thresholds):
        flagged, tp = F.col(f"f{i}"), F.col(f"t{i}")
        p, r, f = _prf(tp, flagged - tp, F.col("pos") - tp)
        entries.append(
            F.struct(F.lit(float(t)).alias("threshold"), flagged.cast("long").alias("n_flagged"),
                     p.alias("precision"), r.alias("recall"), f.alias("f1"))
        )
    return row.select(F.inline(F.array(*entries)))


_PAIRS = """pairs AS (SELECT t.is_fraud AS label, p.fraud_probability AS score,
  CAST(p.predicted_fraud AS INT) AS predicted, p.model_version
  FROM predictions p JOIN transactions t ON t.id = p.transaction_id)"""

_RANKING = _PAIRS + """,
d AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
  count(*) FILTER (WHERE label = 0) AS neg, count(*) AS cnt FROM pairs GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM d
  WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
r AS (SELECT model_version, sum(cnt) AS n_pairs, sum(pos) AS P, sum(neg) AS N,
  sum(neg * (tp - pos / 2.0)) AS a, sum(pos * tp / (tp + fp)) AS ap FROM c GROUP BY ALL)"""

_RANKING_ALL = _PAIRS + """,
d AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
  count(*) FILTER (WHERE label = 0) AS neg, count(*) AS cnt FROM pairs GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM d
  WINDOW w AS (ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
r AS (SELECT sum(cnt) AS n_pairs, sum(pos) AS P, sum(neg) AS N,
  sum(neg * (tp - pos / 2.0)) AS a, sum(pos * tp / (tp + fp)) AS ap FROM c)"""

ROC_AUC_SQL = f"""WITH {_RANKING_ALL}
SELECT n_pairs, CASE WHEN P > 0 AND N > 0 THEN a / (P * N) END AS roc_auc FROM r"""

AVERAGE_PRECISION_SQL = f"""WITH {_RANKING_ALL}
SELECT n_pairs, CASE WHEN P > 0 THEN ap / P END AS average_precision FROM r"""

_COUNTS = """k AS (SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn FROM pairs)"""

PRECISION_RECALL_F1_SQL = f"""WITH {_PAIRS}, {_COUNTS},
m AS (SELECT coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM k)
SELECT precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m"""

CONFUSION_MATRIX_SQL = f"""WITH {_PAIRS},
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT c.actual, c.predicted, count(p.label) AS n_pairs
FROM cells c LEFT JOIN pairs p ON p.label = c.actual AND p.predicted = c.predicted
GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_PAIRS},
k AS (SELECT count(*) FILTER (WHERE label = 0 AND predicted = 0) AS c00,
  count(*) FILTER (WHERE label = 0 AND predicted = 1) AS c01,
  count(*) FILTER (WHERE label = 1 AND predicted = 0) AS c10,
  count(*) FILTER (WHERE label = 1 AND predicted = 1) AS c11 FROM pairs),
m AS (SELECT *, c00 + c01 + c10 + c11 AS n, c00 + c01 AS s0, c10 + c11 AS s1,
  coalesce(c00 / nullif(c00 + c10, 0), 0) AS p0, coalesce(c00 / nullif(c00 + c01, 0), 0) AS r0,
  coalesce(c11 / nullif(c11 + c01, 0), 0) AS p1, coalesce(c11 / nullif(c11 + c10, 0), 0) AS r1 FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
  CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((c00 + c11) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f"""

PRODUCTION_MODEL_QUALITY_SQL = f"""WITH {_RANKING},
k AS (SELECT model_version, avg(label) AS fraud_rate, avg(predicted) AS flagged_rate,
  count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn FROM pairs GROUP BY ALL),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM k)
SELECT r.model_version, r.n_pairs, m.fraud_rate, m.flagged_rate,
  CASE WHEN P > 0 AND N > 0 THEN a / (P * N) END AS roc_auc,
  CASE WHEN P > 0 THEN ap / P END AS average_precision, m.precision, m.recall,
  CASE WHEN m.precision + m.recall = 0 THEN 0
       ELSE 2 * m.precision * m.recall / (m.precision + m.recall) END AS f1
FROM r JOIN m USING (model_version)"""

THRESHOLD_SWEEP_SQL = f"""WITH {_PAIRS},
t AS (SELECT round(0.05 * k, 2) AS threshold FROM range(1, 20) r(k)),
k AS (SELECT t.threshold, count(p.label) FILTER (WHERE p.score >= t.threshold) AS n_flagged,
  count(p.label) FILTER (WHERE p.score >= t.threshold AND p.label = 1) AS tp,
  (SELECT count(*) FROM pairs WHERE label = 1) AS pos
  FROM t CROSS JOIN pairs p GROUP BY t.threshold),
m AS (SELECT *, coalesce(tp / nullif(n_flagged, 0), 0) AS precision, coalesce(tp / nullif(pos, 0), 0) AS recall FROM k)
SELECT threshold, n_flagged, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m"""
