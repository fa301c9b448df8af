"""Feature projection, gap filling (median / mode), scaling and derived features.

Fill values are learned with distributed aggregates: exact medians by closing in on
their ranks, modes through value counts, and approximate medians with one
``percentile_approx`` pass. Learned fills are 12 numbers; they are applied as literals,
so scoring needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.functions.columns import clean_double, derived_features, missing
from cardsentry.functions.scan import column_quantiles, modes


class MissingFeatureError(ValueError):
    """A feature has no value in any fit row, so no fill can be learned."""


def feature_projection(transactions: DataFrame) -> DataFrame:
    """id, the 12 features in model order as doubles (NaN as NULL), and the label."""
    return transactions.select(
        "id", *[clean_double(c).alias(c) for c in schema.RAW_FEATURES], schema.LABEL
    )


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` into (feature, value) with values as clean doubles."""
    return df.select(*[clean_double(c).alias(c) for c in cols]).unpivot(
        [], cols, "feature", "value"
    )


def _missing_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    row = df.agg(*[F.count_if(missing(c)).alias(c) for c in cols])
    return row.unpivot([], cols, "feature", "n_missing")


def _with_all_features(spark, cols: list[str], fills: DataFrame, counts: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(fills, "feature", "left").join(counts, "feature", "left")


def median_fills(fit_rows: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(feature, fill, n_missing): exact interpolated median of each continuous feature."""
    cols = cols or schema.CONTINUOUS
    clean = fit_rows.select(*[clean_double(c).alias(c) for c in cols])
    q = column_quantiles(clean, cols, [0.5])
    spark = fit_rows.sparkSession
    fills = spark.createDataFrame([(c, q[(c, 0.5)]) for c in cols], "feature string, fill double")
    return _with_all_features(spark, cols, fills, _missing_counts(fit_rows, cols))


def approx_median_fills(
    fit_rows: DataFrame, cols: list[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """(feature, fill, n_missing) with approximate medians from one sketch pass.

    The fill is a present value whose rank is within ``m / accuracy`` of the
    middle rank.
    """
    cols = cols or schema.CONTINUOUS
    row = fit_rows.agg(
        *[F.percentile_approx(clean_double(c), 0.5, accuracy).alias(c) for c in cols],
    )
    fills = row.unpivot([], cols, "feature", "fill")
    return _with_all_features(fit_rows.sparkSession, cols, fills, _missing_counts(fit_rows, cols))


def mode_fills(fit_rows: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(feature, fill, n_missing): most frequent value, ties to the smallest; booleans as 0/1."""
    cols = cols or schema.CATEGORICAL
    m = modes(long_values(fit_rows, cols), "feature", "value")
    fills = m.select("feature", F.col("mode").alias("fill"))
    return _with_all_features(fit_rows.sparkSession, cols, fills, _missing_counts(fit_rows, cols))


def learn_fills(
    fit_rows: DataFrame,
    median_cols: list[str] | None = None,
    mode_cols: list[str] | None = None,
) -> dict[str, float]:
    """Learn the 12 fill values (a small aggregate brought to the Spark driver).

    Raises ``MissingFeatureError`` naming the columns that have no value.
    """
    median_cols = schema.CONTINUOUS if median_cols is None else median_cols
    mode_cols = schema.CATEGORICAL if mode_cols is None else mode_cols
    fills: dict[str, float] = {}
    if median_cols:
        clean = fit_rows.select(*[clean_double(c).alias(c) for c in median_cols])
        q = column_quantiles(clean, median_cols, [0.5])
        fills.update({c: q[(c, 0.5)] for c in median_cols})
    if mode_cols:
        found = {r["feature"]: r["mode"] for r in modes(long_values(fit_rows, mode_cols), "feature", "value").collect()}
        fills.update({c: found.get(c) for c in mode_cols})
    empty = sorted(c for c, v in fills.items() if v is None)
    if empty:
        raise MissingFeatureError(f"no value to learn a fill from in column(s): {', '.join(empty)}")
    return fills


def apply_fills(df: DataFrame, fills: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """The 12 features as doubles with each missing value replaced by its fill."""
    keep = keep or []
    return df.select(
        *keep,
        *[F.coalesce(clean_double(c), F.lit(float(fills[c]))).alias(c) for c in schema.RAW_FEATURES],
    )


def preprocess_features(transactions: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Fill every gap with fills learned on ``fit_rows`` (default: all rows)."""
    fills = learn_fills(transactions if fit_rows is None else fit_rows)
    return apply_fills(transactions, fills, keep=["id"])


def standard_scale(imputed: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Z-scores with the population deviation (a constant column is divided by 1)."""
    cols = cols or schema.CONTINUOUS
    stats = imputed.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
    )
    joined = imputed.crossJoin(F.broadcast(stats))
    return joined.select(
        "id",
        *[
            ((F.col(c) - F.col(f"m_{c}"))
             / F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}"))).alias(c)
            for c in cols
        ],
    )


def model_features(transactions: DataFrame, fills: dict[str, float] | None = None) -> DataFrame:
    """The 16 model inputs (12 imputed plus 4 derived) with the label, one row per id."""
    fills = fills or learn_fills(transactions)
    imputed = apply_fills(transactions, fills, keep=["id", schema.LABEL])
    out = derived_features(imputed)
    return out.select("id", *schema.MODEL_FEATURES, schema.LABEL)


def _clean_sql(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


FEATURE_PROJECTION_SQL = (
    "SELECT id, "
    + ", ".join(f"{_clean_sql(c)} AS {c}" for c in schema.RAW_FEATURES)
    + ", is_fraud FROM transactions"
)

IMPUTE_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, quantile_cont({_clean_sql(c)}, 0.5) AS fill, "
    f"count(*) FILTER (WHERE {_clean_sql(c)} IS NULL) AS n_missing FROM transactions"
    for c in schema.CONTINUOUS
)

IMPUTE_MODE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature,
  (SELECT v FROM (SELECT {_clean_sql(c)} AS v, count(*) AS n FROM transactions
     WHERE {_clean_sql(c)} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS fill,
  (SELECT count(*) FROM transactions WHERE {_clean_sql(c)} IS NULL) AS n_missing"""
    for c in schema.CATEGORICAL
)

_FILLS_CTE = (
    "fills AS (SELECT "
    + ", ".join(
        f"(SELECT quantile_cont({_clean_sql(c)}, 0.5) FROM transactions) AS f_{c}" for c in schema.CONTINUOUS
    )
    + ", "
    + ", ".join(
        f"(SELECT v FROM (SELECT {_clean_sql(c)} AS v, count(*) AS n FROM transactions "
        f"WHERE {_clean_sql(c)} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS f_{c}"
        for c in schema.CATEGORICAL
    )
    + ")"
)

PREPROCESS_FEATURES_SQL = (
    f"WITH {_FILLS_CTE} SELECT id, "
    + ", ".join(f"coalesce({_clean_sql(c)}, f_{c}) AS {c}" for c in schema.RAW_FEATURES)
    + " FROM transactions, fills"
)

MODEL_FEATURES_SQL = f"""
WITH p AS (WITH {_FILLS_CTE} SELECT id, is_fraud, """ + ", ".join(
    f"coalesce({_clean_sql(c)}, f_{c}) AS {c}" for c in schema.RAW_FEATURES
) + """ FROM transactions, fills)
SELECT id, """ + ", ".join(schema.RAW_FEATURES) + """,
  CASE WHEN num_items + 1 = 0 THEN NULL ELSE transaction_amount / (num_items + 1) END AS amount_per_item,
  CASE WHEN transaction_amount > 200 THEN 1 ELSE 0 END AS high_amount,
  CASE WHEN velocity_score + 1 = 0 THEN NULL ELSE distance_from_home / (velocity_score + 1) END
    AS distance_velocity_ratio,
  CASE WHEN customer_age < 25 THEN 1 ELSE 0 END AS is_young,
  is_fraud
FROM p
"""

STANDARD_SCALE_SQL = """
WITH p AS (""" + PREPROCESS_FEATURES_SQL + """),
s AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in schema.CONTINUOUS
) + """ FROM p)
SELECT id, """ + ", ".join(
    f"({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS {c}" for c in schema.CONTINUOUS
) + " FROM p, s"
