"""Seeded, exactly stratified splits and folds that do not depend on partitioning.

Each row gets a pseudo-random key from ``xxhash64(seed, id)``; rows are ranked
by that key within their class, in hash-prefix buckets with broadcast offsets
(no single-task window, no sampling), and the class quota is cut on the rank.
Membership depends only on the seed and the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.scan import hashed_rank

DEFAULT_SEED = 42


def _class_ranks(rows: DataFrame, seed: int, salt: str) -> DataFrame:
    key = F.xxhash64(F.lit(seed), F.lit(salt), F.col("id"))
    keyed = rows.select("id", "is_fraud", key.alias("_key"))
    ranked = hashed_rank(keyed, ["is_fraud"], "_key", "id", name="_rank")
    sizes = rows.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("_n_class"))
    return ranked.join(F.broadcast(sizes), "is_fraud", "left")


def stratified_split(
    transactions: DataFrame, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(id, split) with exactly ``ceil(test_size * n_c)`` 'test' rows per class."""
    ranked = _class_ranks(transactions, seed, "holdout")
    quota = F.ceil(F.lit(test_size) * F.col("_n_class"))
    return ranked.select(
        "id", F.when(F.col("_rank") <= quota, "test").otherwise("train").alias("split")
    )


def three_way_split(
    transactions: DataFrame, holdout: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(id, split): train / validation / test 70/15/15 per class, exact quotas."""
    ranked = _class_ranks(transactions, seed, "three_way")
    leave = F.ceil(F.lit(holdout) * F.col("_n_class"))
    n_test = F.ceil(leave * 0.5)
    split = (
        F.when(F.col("_rank") <= n_test, "test")
        .when(F.col("_rank") <= leave, "validation")
        .otherwise("train")
    )
    return ranked.select("id", split.alias("split"))


def stratified_folds(train_rows: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """(id, fold): class-balanced shuffled folds 0..k-1 over the given rows."""
    ranked = _class_ranks(train_rows, seed, "folds")
    return ranked.select("id", ((F.col("_rank") - 1) % k).cast("int").alias("fold"))


def training_rows(transactions: DataFrame, split: DataFrame) -> DataFrame:
    return transactions.join(split.where(F.col("split") == "train").select("id"), "id", "left_semi")


def union_splits(transactions: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train and validation rows of the three-way split together, duplicates kept."""
    split = three_way_split(transactions, seed=seed).where(F.col("split") != "test")
    return split.join(transactions.select("id", "is_fraud"), "id").select("id", "split", "is_fraud")


def class_weight(transactions: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """(n_negative, n_positive, scale_pos_weight) over the training rows."""
    split = split if split is not None else stratified_split(transactions)
    train = training_rows(transactions, split)
    return train.agg(
        F.count_if(F.col("is_fraud") == 0).alias("n_negative"),
        F.count_if(F.col("is_fraud") == 1).alias("n_positive"),
    ).withColumn(
        "scale_pos_weight",
        F.try_divide(F.col("n_negative").cast("double"), F.col("n_positive").cast("double")),
    )


def split_balance(transactions: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Row count and fraud rate per three-way split."""
    split = three_way_split(transactions, seed=seed)
    return (
        split.join(transactions.select("id", "is_fraud"), "id")
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("is_fraud").alias("fraud_rate"))
    )
