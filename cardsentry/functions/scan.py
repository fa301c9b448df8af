"""Ordered scans that stay distributed.

Ranks, running totals and exact quantiles over an ordering are usually written
as a window over the whole table, which runs in one task. Here the rows are
range-partitioned on the ordering instead: each partition computes its local
ranks or sums, a tiny per-partition summary gives each partition its offset,
and the offsets are broadcast back. The summary has one row per (partition,
group), so its size is bounded by the shuffle width plus the group count.

The range-partitioned rows are read twice (local pass and summary), and range
bounds come from sampling, so the partitioned frame is checkpointed once to
the shared checkpoint folder: both reads then see the same partitions, and a
lost executor recovers them from the checkpoint instead of re-sampling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.session import reliable_checkpoint

_POS_MASK = (1 << 33) - 1


def _width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_cols(items) -> list[Column]:
    return [F.col(i) if isinstance(i, str) else i for i in items]


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (reliably, to the shared checkpoint folder) and read it back."""
    return reliable_checkpoint(df)


def ordered_rank(df: DataFrame, by: list[str], order: list, name: str = "rank") -> DataFrame:
    """Append a 1-based row position within each ``by`` group under ``order``.

    ``order`` should make rows unique within a group for a repeatable result.
    """
    by_cols = _as_cols(by)
    keys = by_cols + _as_cols(order)
    ranged = _materialize(
        df.repartitionByRange(_width(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK)))
    )
    stats = ranged.groupBy("_pid", *by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_pid", *by, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off")
    )
    out = ranged.join(F.broadcast(offsets), ["_pid", *by]).withColumn(
        name, (F.col("_pos") - F.col("_first") + F.col("_off") + 1).cast("long")
    )
    return out.drop("_mid", "_pid", "_pos", "_first", "_off")


def running_totals(
    df: DataFrame,
    by: list[str],
    order_col: str,
    sums: dict[str, str],
    descending: bool = False,
    next_value: str | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sums`` (output name -> input column) within ``by``.

    Rows should be distinct in (``by``, ``order_col``); aggregate first. With
    ``next_value`` set, also add the next larger (or smaller, when descending)
    ``order_col`` value of the group, NULL on its last row.
    """
    o = F.col(order_col)
    sort_key = o.desc() if descending else o.asc()
    ranged = _materialize(
        df.repartitionByRange(_width(df), *_as_cols(by), sort_key).withColumn(
            "_pid", F.spark_partition_id()
        )
    )
    local_w = (
        Window.partitionBy("_pid", *by)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        "*", *[F.sum(src).over(local_w).alias(f"_loc_{out}") for out, src in sums.items()]
    )
    part_aggs = [F.sum(src).alias(f"_tot_{out}") for out, src in sums.items()]
    if next_value:
        first = F.max(o) if descending else F.min(o)
        part_aggs.append(first.alias("_first_val"))
        local = local.withColumn(
            "_lead", F.lead(o).over(Window.partitionBy("_pid", *by).orderBy(sort_key))
        )
    parts = ranged.groupBy("_pid", *by).agg(*part_aggs)
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}")
        for out in sums
    ]
    if next_value:
        offset_cols.append(
            F.lead("_first_val").over(Window.partitionBy(*by).orderBy("_pid")).alias("_next_part")
        )
    offsets = parts.select("_pid", *by, *offset_cols)
    out = local.join(F.broadcast(offsets), ["_pid", *by])
    out = out.withColumns({o_: F.col(f"_loc_{o_}") + F.col(f"_off_{o_}") for o_ in sums})
    if next_value:
        out = out.withColumn(next_value, F.coalesce(F.col("_lead"), F.col("_next_part")))
    drop = ["_pid", "_lead", "_next_part"] + [
        f"_{k}_{o_}" for o_ in sums for k in ("loc", "off")
    ]
    return out.drop(*drop)


def value_counts(long_df: DataFrame, group: str, value: str) -> DataFrame:
    """Counts per (group, value), NULL values left out; map-side combined."""
    return (
        long_df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def modes(long_df: DataFrame, group: str, value: str) -> DataFrame:
    """Most frequent non-NULL value per group, ties to the smallest: (group, mode)."""
    counts = value_counts(long_df, group, value)
    return counts.groupBy(group).agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias("mode")
    )


_SIGN_BIT = -(1 << 63)


def hash_bucket_bits(df: DataFrame) -> int:
    """Bucket bits for ``hashed_rank``: 16 buckets per shuffle partition, 2^10 to 2^20."""
    return max(10, min(20, math.ceil(math.log2(max(1, _width(df)))) + 4))


def hashed_rank(df: DataFrame, by: list[str], hash_col: str, tiebreak: str, bits: int | None = None,
                name: str = "rank") -> DataFrame:
    """1-based rank within ``by`` ordered by (``hash_col``, ``tiebreak``), for a uniform 64-bit hash.

    The top ``bits`` bits of the hash (read as unsigned) are an order-preserving
    bucket, so no sampling is needed: rows are ranked inside (group, bucket)
    and shifted by the sizes of the earlier buckets of their group, taken
    from a broadcast table of at most ``groups * 2^bits`` rows. The result is
    a pure function of the rows, whatever the partitioning.
    """
    bits = bits or hash_bucket_bits(df)
    bucket = F.shiftrightunsigned(F.col(hash_col).bitwiseXOR(F.lit(_SIGN_BIT)), 64 - bits)
    keyed = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*by, "_bucket").orderBy(hash_col, tiebreak)
    local = keyed.withColumn("_local", F.row_number().over(local_w))
    sizes = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(F.broadcast(offsets), [*by, "_bucket"])
        .withColumn(name, (F.col("_local") + F.col("_off")).cast("long"))
        .drop("_bucket", "_local", "_off")
    )


ACCURACY = 10_000  # a guess lies within this share of the rows from the wanted rank


def _values_at(df: DataFrame, places: set[tuple[str, int]], sizes: dict[str, int]) -> dict[tuple[str, int], float]:
    """The values at these 0-based ranks of columns.

    Each round guesses a value a little before, at and after every rank still open, and counts
    the rows up to each guess. A rank is either met or shut in between two guesses, so a few
    rounds do for any number of rows.
    """
    found, spans = {}, {(c, rank): (None, None, 0, sizes[c]) for c, rank in places}
    while spans:
        asked = list(spans.items())
        guesses = []
        for (c, rank), (low, high, below, inside) in asked:
            open_ = F.lit(True) if low is None else F.col(c) > low
            open_ = open_ if high is None else open_ & (F.col(c) < high)
            place, slack = (rank - below + 0.5) / inside, 2 / ACCURACY
            shares = [min(1.0, max(0.0, place + step)) for step in (-slack, 0.0, slack)]
            guesses.append(F.percentile_approx(F.when(open_, F.col(c)), shares, ACCURACY))
        values = df.agg(*[g.alias(str(i)) for i, g in enumerate(guesses)]).first()
        counts = df.agg(*[
            F.array(*[F.count_if(test) for x in values[i] for test in (F.col(c) < x, F.col(c) <= x)]).alias(str(i))
            for i, ((c, _), _) in enumerate(asked)
        ]).first()
        for i, (place, (low, high, below, inside)) in enumerate(asked):
            above = below + inside
            for x, less, upto in zip(values[i], counts[i][::2], counts[i][1::2]):
                if less <= place[1] < upto:
                    found[place] = x
                elif upto <= place[1] and (low is None or x > low):
                    low, below = x, upto
                elif less > place[1] and (high is None or x < high):
                    high, above = x, less
            spans[place] = (low, high, below, above - below)
        spans = {place: span for place, span in spans.items() if place not in found}
    return found


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[tuple[str, float], float | None]:
    """Exact linear-interpolation quantiles of numeric columns: {(column, prob): value}.

    Position ``q * (n - 1)`` between order statistics, as NumPy's default. NULLs are
    ignored; a column without values gives None. No task holds a column's values.
    """
    sizes = df.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    at = {(c, p): p * (sizes[c] - 1) for c in cols for p in probs if sizes[c]}
    values = _values_at(df, {(c, f(x)) for (c, _), x in at.items() for f in (math.floor, math.ceil)}, sizes)
    out: dict[tuple[str, float], float | None] = {(c, p): None for c in cols for p in probs}
    for (c, p), x in at.items():
        low, high = values[c, math.floor(x)], values[c, math.ceil(x)]
        out[c, p] = low + (high - low) * (x - math.floor(x))
    return out
