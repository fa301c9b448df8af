"""Exploratory profile of the transaction table: gaps, patterns, Little's MCAR test,
interquartile outliers and Pearson correlations.

Wide statistics are computed in one aggregate pass each; only the final
aggregates (a few hundred numbers) ever reach the Spark driver, where Little's
test does its p-by-p matrix algebra.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry import schema
from cardsentry.functions.columns import clean_double, missing
from cardsentry.functions.distributions import chi2_upper
from cardsentry.functions.scan import column_quantiles
from cardsentry.operators.features import apply_fills, learn_fills, model_features

_TYPE_NAMES = {
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
    T.StringType: "string",
    T.FloatType: "float",
    T.ShortType: "smallint",
    T.TimestampType: "timestamp",
    T.DateType: "date",
}


def _type_name(dtype: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dtype), dtype.simpleString())


def underage_count(transactions: DataFrame) -> DataFrame:
    """Transactions with ``customer_age <= 17`` (missing ages do not count)."""
    return transactions.agg(
        F.count_if(clean_double("customer_age") <= 17).alias("underage")
    )


def missing_indicators(transactions: DataFrame) -> DataFrame:
    """id and one 0/1 missing indicator per feature."""
    return transactions.select("id", *[missing(c).cast("int").alias(c) for c in schema.TABLE_FEATURES])


def _missing_long(transactions: DataFrame) -> DataFrame:
    cols = [f.name for f in transactions.schema.fields]
    counts = transactions.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(missing(c)).alias(c) for c in cols]
    )
    return counts.unpivot(["_n"], cols, "column_name", "n_missing").select(
        "column_name",
        F.col("n_missing").cast("long").alias("n_missing"),
        F.coalesce(F.try_divide(F.col("n_missing") * 100.0, F.col("_n")), F.lit(0.0)).alias("pct_missing"),
    )


def missing_profile(transactions: DataFrame) -> DataFrame:
    """Missing count and percentage of each column that has any gap."""
    return _missing_long(transactions).where(F.col("n_missing") > 0)


def missing_ranking(transactions: DataFrame) -> DataFrame:
    """Every column ranked by missing share (descending), ties by name."""
    # 14 rows: a single-partition window is bounded by the column count.
    w = Window.orderBy(F.desc("pct_missing"), F.asc("column_name"))
    return _missing_long(transactions).select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name", "n_missing", "pct_missing"
    )


def table_profile(transactions: DataFrame) -> DataFrame:
    """Position, type name, row count and non-missing count of each column."""
    fields = transactions.schema.fields
    counts = transactions.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(~missing(f.name)).alias(f.name) for f in fields]
    )
    meta = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(_type_name(f.dataType)).alias("data_type"),
                F.col(f.name).cast("long").alias("n_present"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(meta).alias("m"), "_n").select(
        "m.position", "m.column_name", "m.data_type", F.col("_n").cast("long").alias("n_rows"), "m.n_present"
    )


_MOMENTS = ["n", "x", "y", "xx", "yy", "xy"]


def _partial_moments(cols: list[str]):
    """Per partition and pair (i <= j): rows, means, centred sums and extremes where both are present."""
    k = len(cols)

    def run(batches):
        n, mean, squares, products = (np.zeros((k, k)) for _ in range(4))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            both, x = present[:, :, None] & present[:, None, :], np.where(present, x, 0.0)[:, :, None]
            count = both.sum(axis=0)
            own = np.where(both, x, 0.0).sum(axis=0) / np.maximum(count, 1)
            off = np.where(both, x - own, 0.0)
            # Two sets of rows add up by the distance of their means.
            total, apart = np.maximum(n + count, 1), own - mean
            squares += (off * off).sum(axis=0) + apart**2 * n * count / total
            products += (off * off.transpose(0, 2, 1)).sum(axis=0) + apart * apart.T * n * count / total
            mean, n = mean + apart * count / total, n + count
            low, high = np.minimum(low, np.where(both, x, np.inf).min(axis=0, initial=np.inf)), np.maximum(high, np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        i, j = np.triu_indices(k)
        yield pd.DataFrame({
            "i": i.astype("int32"), "j": j.astype("int32"), "n": n[i, j], "x": mean[i, j], "y": mean[j, i],
            "xx": squares[i, j], "yy": squares[j, i], "xy": products[i, j],
            "low_x": low[i, j], "high_x": high[i, j], "low_y": low[j, i], "high_y": high[j, i],
        })

    return run


def pairwise_moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """Centred moments per unordered pair (i <= j) of ``cols``, over rows where both are present.

    Columns: i, j, n, the sums ``xx``, ``yy`` and ``xy`` of products of distances from the
    means, and whether each side ``varies``. Nothing large is subtracted from something
    large, so columns far from zero keep their small differences.
    """
    columns = [*_MOMENTS, "low_x", "high_x", "low_y", "high_y"]
    parts = df.mapInPandas(_partial_moments(cols), "i int, j int, " + ", ".join(f"{c} double" for c in columns)).where("n > 0")
    pair = Window.partitionBy("i", "j")  # one row for each task
    apart = {c: F.col(c) - F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair) for c in ("x", "y")}
    return parts.withColumns({f"apart_{c}": a for c, a in apart.items()}).groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.expr(f"{a}{b} + n * apart_{a} * apart_{b}")).alias(a + b) for a, b in ("xx", "yy", "xy")],
        *[(F.max(f"high_{c}") > F.min(f"low_{c}")).alias(f"{c}_varies") for c in ("x", "y")],
    )


def pairwise_correlation(df: DataFrame, cols: list[str], names: tuple[str, str] = ("feature_a", "feature_b")) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Each partition forms its moments with NumPy and emits one row per pair, so the
    shuffle carries ``pairs x partitions`` rows. NULL when either side has a single value
    on the pair's rows.
    """
    sums = pairwise_moments(df, cols)
    defined = F.col("x_varies") & F.col("y_varies")
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy")))
    corr = F.when(defined, F.when(F.col("i") == F.col("j"), 1.0).otherwise(value))
    name = F.array(*[F.lit(c) for c in cols])
    one_way = sums.select("i", "j", corr.alias("corr"))
    other_way = one_way.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "corr")
    return one_way.unionByName(other_way).select(
        F.element_at(name, F.col("i") + 1).alias(names[0]),
        F.element_at(name, F.col("j") + 1).alias(names[1]),
        "corr",
    )


def missingness_correlation(transactions: DataFrame) -> DataFrame:
    """Pearson matrix (144 rows) of the 12 missing indicators."""
    ind = missing_indicators(transactions).select(
        *[F.col(c).cast("double").alias(c) for c in schema.TABLE_FEATURES]
    )
    return pairwise_correlation(ind, schema.TABLE_FEATURES)


def feature_correlation(features: DataFrame) -> DataFrame:
    """Pearson matrix (256 rows) of the 16 model features, pairwise-complete."""
    cast = features.select(*[F.col(c).cast("double").alias(c) for c in schema.MODEL_FEATURES])
    return pairwise_correlation(cast, schema.MODEL_FEATURES)


def target_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of each model feature with the label (16 rows)."""
    cols = schema.MODEL_FEATURES + [schema.LABEL]
    matrix = pairwise_correlation(features, cols)
    return matrix.where(
        (F.col("feature_b") == schema.LABEL) & (F.col("feature_a") != schema.LABEL)
    ).select(F.col("feature_a").alias("feature"), "corr")


def top_correlations(features: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` features with the largest signed label correlation."""
    # 16 rows at most: ranking them in one partition is bounded by the feature count.
    tc = target_correlation(features).where(F.col("corr").isNotNull())
    w = Window.orderBy(F.desc("corr"), F.asc("feature"))
    return tc.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "corr").where(
        F.col("rank") <= k
    )


def _pattern(cols: list[str]) -> Column:
    return F.concat(*[missing(c).cast("int").cast("string") for c in cols])


def missing_patterns(transactions: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows grouped by missingness pattern: size and observed means per pattern."""
    cols = cols or schema.NUMERIC_FEATURES
    grouped = transactions.groupBy(_pattern(cols).alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(clean_double(c)).alias(c) for c in cols]
    )
    means = F.map_from_entries(
        F.filter(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in cols]),
            lambda e: e["v"].isNotNull(),
        )
    )
    return grouped.select("pattern", "n_rows", means.alias("means"))


def little_mcar_test(transactions: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Little's MCAR chi-square test (simplified, without an EM step).

    The per-pattern means come from one grouped aggregate, the mean vector
    from one aggregate and the pairwise-complete covariance from the
    per-partition co-moment sums; the matrix algebra then runs on those few
    hundred numbers.
    """
    cols = cols or schema.NUMERIC_FEATURES
    p = len(cols)
    spark = transactions.sparkSession
    clean = transactions.select(*[clean_double(c).alias(c) for c in cols])
    means = clean.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    mu = np.array([means[c] if means[c] is not None else np.nan for c in cols])
    S = np.full((p, p), np.nan)
    for r in pairwise_moments(clean, cols).collect():
        n = r["n"]
        if n >= 2:
            S[r["i"], r["j"]] = S[r["j"], r["i"]] = r["xy"] / (n - 1)
    # Sum over patterns of n (m - mu)' S^-1 (m - mu), each over its observed columns.
    patterns = [row for row in missing_patterns(transactions, cols).collect() if "0" in row["pattern"]]
    seen = np.array([[flag == "0" for flag in row["pattern"]] for row in patterns]).reshape(-1, p)
    found = np.array([[row["means"].get(c) or 0.0 for c in cols] for row in patterns]).reshape(-1, p)
    gaps = np.where(seen, found - np.nan_to_num(mu), 0.0)
    covariances = np.where(seen[:, :, None] & seen[:, None, :], np.nan_to_num(S), 0.0)
    rows = np.array([row["n_rows"] for row in patterns], float)
    chi = np.einsum("k,ki,kij,kj->", rows, gaps, np.linalg.pinv(covariances), gaps) if patterns else 0.0
    dof_sum = int(seen.sum())
    dof = max(dof_sum - p, 1)
    pval = chi2_upper(chi, dof)
    return spark.createDataFrame(
        [(float(chi), int(dof), float(pval), bool(pval < 0.05))],
        "chi_square double, degrees_of_freedom int, p_value double, mcar_rejected boolean",
    )


def iqr_outliers(imputed: DataFrame, cols: list[str] | None = None, approximate: bool = False,
                 accuracy: int = 10000) -> DataFrame:
    """Per feature: quartiles, 1.5 IQR fences and the count strictly outside them."""
    cols = cols or schema.CONTINUOUS
    if approximate:
        row = imputed.agg(
            *[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(c) for c in cols]
        ).first()
        quartiles = {c: row[c] or [None, None] for c in cols}
    else:
        qs = column_quantiles(imputed.select(*cols), cols, [0.25, 0.75])
        quartiles = {c: [qs[(c, 0.25)], qs[(c, 0.75)]] for c in cols}
    fences = {
        c: (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) if q1 is not None else (None, None)
        for c, (q1, q3) in quartiles.items()
    }
    # One aggregate counts all features; a column without values has no outliers.
    counts = imputed.agg(
        *[F.count_if((F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high))).alias(c) for c, (low, high) in fences.items()]
    ).first()
    return imputed.sparkSession.createDataFrame(
        [(c, *quartiles[c], *fences[c], counts[c]) for c in cols],
        "feature string, q1 double, q3 double, lower double, upper double, n_outliers bigint",
    )


def profile_report(transactions: DataFrame) -> DataFrame:
    """One long report: (section, item, metric, value) across every profile statistic."""
    fills = learn_fills(transactions)
    imputed = apply_fills(transactions, fills, keep=["id"])
    feats = model_features(transactions, fills)
    n = transactions.count()

    def rows(df, section, item_col, metrics):
        return df.select(
            F.lit(section).alias("section"),
            F.col(item_col).cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("kv"),
        ).select("section", "item", "kv.metric", "kv.value")

    parts = [
        rows(missing_ranking(transactions), "missing", "column_name", ["n_missing", "pct_missing"]),
        rows(missing_patterns(transactions).select("pattern", "n_rows"), "missing_patterns", "pattern", ["n_rows"]),
        rows(little_mcar_test(transactions).withColumn("item", F.lit("numeric_features")), "little_mcar", "item",
             ["chi_square", "degrees_of_freedom", "p_value"]),
        rows(iqr_outliers(imputed), "iqr_outliers", "feature", ["q1", "q3", "lower", "upper", "n_outliers"]),
        rows(target_correlation(feats), "target_correlation", "feature", ["corr"]),
        rows(underage_count(transactions).withColumn("item", F.lit("customer_age")), "underage", "item", ["underage"]),
        rows(imputed.agg(sum(F.count_if(missing(c)) for c in schema.RAW_FEATURES).alias("gaps_after_fill"))
             .withColumn("item", F.lit("model_features")), "imputation", "item", ["gaps_after_fill"]),
        rows(transactions.groupBy(F.col("is_fraud").alias("item")).agg((F.count(F.lit(1)) / F.lit(n)).alias("share"),
                                                                      F.count(F.lit(1)).alias("n_rows")),
             "class_balance", "item", ["n_rows", "share"]),
    ]
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


def _m(c: str) -> str:
    return f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


UNDERAGE_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {_clean('customer_age')} <= 17) AS underage FROM transactions"

MISSING_INDICATORS_SQL = "SELECT id, " + ", ".join(
    f"CAST({_m(c)} AS INT) AS {c}" for c in schema.TABLE_FEATURES
) + " FROM transactions"

_ALL_COLS = schema.TRANSACTION_COLUMNS
_MISSING_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_m(c)}) AS n_missing, "
    f"100.0 * count(*) FILTER (WHERE {_m(c)}) / count(*) AS pct_missing FROM transactions"
    for c in _ALL_COLS
)

MISSING_PROFILE_SQL = f"SELECT * FROM ({_MISSING_LONG}) WHERE n_missing > 0"

MISSING_RANKING_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY pct_missing DESC, column_name) AS INT) AS rank, "
    f"column_name, n_missing, pct_missing FROM ({_MISSING_LONG})"
)

MISSING_PATTERNS_SQL = (
    "SELECT " + " || ".join(f"CAST(CAST({_m(c)} AS INT) AS VARCHAR)" for c in schema.NUMERIC_FEATURES)
    + " AS pattern, count(*) AS n_rows, map_from_entries(list_filter(["
    + ", ".join(f"{{'k': '{c}', 'v': avg({_clean(c)})}}" for c in schema.NUMERIC_FEATURES)
    + "], lambda e: e.v IS NOT NULL)) AS means FROM transactions GROUP BY 1"
)

MISSINGNESS_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + (
        f"CASE WHEN stddev_samp(CAST({_m(a)} AS DOUBLE)) > 0 THEN 1.0 END"
        if a == b
        else f"CASE WHEN stddev_samp(CAST({_m(a)} AS DOUBLE)) > 0 AND stddev_samp(CAST({_m(b)} AS DOUBLE)) > 0 "
        f"THEN covar_samp(CAST({_m(a)} AS DOUBLE), CAST({_m(b)} AS DOUBLE)) / "
        f"(stddev_samp(CAST({_m(a)} AS DOUBLE)) * stddev_samp(CAST({_m(b)} AS DOUBLE))) END"
    )
    + " AS corr FROM transactions"
    for a in schema.TABLE_FEATURES
    for b in schema.TABLE_FEATURES
)
