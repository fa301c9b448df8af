"""Scalar column expressions: missing values, feature casts, derived features, rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry import schema


def missing(name: str) -> Column:
    """True when a value is NULL or, for floating columns, NaN."""
    c = F.col(name)
    return c.isNull() | F.isnan(c.cast("double"))


def clean_double(name: str) -> Column:
    """The column as a double with NaN turned into NULL (booleans become 1.0 / 0.0)."""
    c = F.col(name).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def feature_matrix(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 12 raw features in model order as doubles, NaN as NULL, plus ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, *[clean_double(c).alias(c) for c in schema.RAW_FEATURES])


def derived_features(df: DataFrame) -> DataFrame:
    """Append the four derived model features to imputed features.

    A ratio whose divisor is zero is NULL (never infinite, never an error).
    """
    return df.withColumns(
        {
            "amount_per_item": F.try_divide(
                F.col("transaction_amount"), F.col("num_items") + F.lit(1.0)
            ),
            "high_amount": F.when(F.col("transaction_amount") > 200, 1).otherwise(0),
            "distance_velocity_ratio": F.try_divide(
                F.col("distance_from_home"), F.col("velocity_score") + F.lit(1.0)
            ),
            "is_young": F.when(F.col("customer_age") < 25, 1).otherwise(0),
        }
    )


def round_half_even(c: Column, places: int = 4) -> Column:
    """Round like NumPy: scale, round half to even on the binary value, unscale."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def sorted_errors(flags: dict[str, Column]) -> Column:
    """Sorted array of the names whose flag is true (empty when none)."""
    names = sorted(flags)
    return F.array_compact(
        F.array(*[F.when(flags[n], F.lit(n)) for n in names])
    )
