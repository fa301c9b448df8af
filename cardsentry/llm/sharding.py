"""Contiguous shards of equal texts with the smallest possible largest shard.

Documents are ordered by a hash of their text, so equal texts stand together and
go to one shard. The smallest capacity that a given number of contiguous shards
can do with is found by binary search; a greedy pass checks each candidate. The
search sees only sums over ranges of the hash. Ranges in which a cut may fall are
split further until each cut lies between two texts, so what reaches the Spark
driver does not grow with the table.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.session import run_folder

STEP_BITS = 10
SLOT_BUCKETS = 1024


@dataclass(frozen=True)
class Range:
    """Hashes whose leading bits are ``prefix``; ``whole`` if they hold one text."""

    prefix: int
    shift: int
    size: int
    whole: bool


def _ends(ranges: list[Range], sums: list[int], capacity: int, shards: int, divisible: bool) -> list[int]:
    """Running size at the end of each greedily filled shard.

    With ``divisible``, ranges of several texts may be cut anywhere, which no real
    cut can beat; otherwise only between ranges, which real cuts can always match.
    """
    ends, end = [], 0
    for _ in range(shards):
        limit = min(end + capacity, sums[-1])
        at = bisect_right(sums, limit) - 1
        inside = divisible and at < len(ranges) and not ranges[at].whole
        end = limit if inside else sums[at]
        ends.append(end)
    return ends


def _smallest(ranges: list[Range], sums: list[int], shards: int, divisible: bool) -> int:
    """Smallest capacity for which greedy filling needs at most ``shards`` shards."""
    low, high = -(-sums[-1] // shards), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if _ends(ranges, sums, middle, shards, divisible)[-1] == sums[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def find_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """First ``position`` of each shard but the first.

    ``sizes`` has a 64-bit ``position`` and a ``size`` per row; rows of one
    position stay together. Shards that nothing is left for have no cut.
    """

    def summed(rows: DataFrame, shift: int) -> list[Range]:
        found = (
            rows.groupBy(F.shiftright("position", shift).alias("prefix"))
            .agg(F.sum("size").alias("size"), (F.min("position") == F.max("position")).alias("whole"))
            .collect()
        )
        return [Range(r["prefix"], shift, r["size"], r["whole"]) for r in found]

    def first(part: Range) -> int:
        return part.prefix << part.shift

    ranges = sorted(summed(sizes, 64 - STEP_BITS), key=first)
    while True:
        sums = [0, *accumulate(part.size for part in ranges)]
        # Every cut of the best division lies between these bounds.
        capacity = _smallest(ranges, sums, shards, False)
        earliest = _ends(ranges, sums, _smallest(ranges, sums, shards, True), shards, False)
        latest = _ends(ranges, sums, capacity, shards, True)
        bounds = list(zip(earliest, latest))
        split = [
            part
            for part, start, end in zip(ranges, sums, sums[1:])
            if not part.whole and any(start < b and end > a for a, b in bounds)
        ]
        if not split:
            break
        finer = []
        for shift in {part.shift for part in split}:
            prefixes = [part.prefix for part in split if part.shift == shift]
            rows = sizes.where(F.shiftright("position", shift).isin(prefixes))
            finer += summed(rows, max(0, shift - STEP_BITS))
        ranges = sorted({*ranges} - {*split} | {*finer}, key=first)
    ends = {*_ends(ranges, sums, capacity, shards, False)}
    return [first(part) for part, start in zip(ranges, sums) if start and start in ends]


def near_equal_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """The cuts of :func:`find_cuts`, spread anew where a large text leaves shards empty.

    Shards that hold a single text stay. The texts between them share all other shards in
    proportion to their size, so none stays empty as long as there are texts for it, and
    none gets larger.
    """
    cuts = find_cuts(sizes, shards)
    if len(cuts) + 1 == shards:
        return cuts
    part = sum(((F.col("position") >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    # One row for each shard.
    parts = sizes.groupBy(part.alias("part")).agg(
        F.sum("size").alias("size"), (F.min("position") < F.max("position")).alias("divisible")
    ).orderBy("part").collect()
    stretches = [list(group) for divisible, group in groupby(parts, lambda r: r["divisible"]) if divisible]
    if not stretches:
        return cuts
    totals, shares = [sum(r["size"] for r in stretch) for stretch in stretches], [len(stretch) for stretch in stretches]
    for _ in range(shards - len(parts)):
        shares[max(range(len(totals)), key=lambda i: totals[i] / shares[i])] += 1
    spread = {*cuts}
    for stretch, share in zip(stretches, shares):
        first, last = stretch[0]["part"], stretch[-1]["part"]
        spread -= {*cuts[first:last]}  # those inside the stretch
        spread |= {*find_cuts(sizes.where(part.between(first, last)), share)}
    return sorted(spread)


def assign(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every row: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1. Null texts count as empty ones.
    Equal texts share a shard; a text that alone exceeds an equal share sets the
    capacity, and the others spread over the remaining shards. ``slot`` counts the rows of
    a shard from 0 without gaps; rows that repeat are counted each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    path = run_folder(docs.sparkSession, "shard-sizes")
    docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("position"),
    ).write.parquet(path)
    sizes = docs.sparkSession.read.parquet(path)
    shard = F.lit(0)
    for cut in near_equal_cuts(sizes, shards):
        shard = shard + (F.col("position") >= F.lit(cut)).cast("int")
    placed = sizes.withColumn("shard", shard).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).cast("int")
    )
    # One row for each shard and bucket: bounded, whatever the table's size.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id"))
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(offsets), ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"))
    )
