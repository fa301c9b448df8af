"""What each text filter removes, alone and after the others, in every order of application.

Each document gets a bit for every filter that it fails. Four filters look at its text;
the fifth, for exact copies, needs the whole table. A counting Bloom filter comes first:
each task counts the texts it reads in two cells each, and the merged counts show which
texts are certainly unique, as one of their cells holds no other text. Only the rest is
shuffled to find the smallest id with the same text. What a filter removes then follows
from the number of documents with each set of bits, so an order of filters costs no
further pass.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import run_folder

# Filters in the order of their bits, with what fails them.
FILTERS = {
    "A": "under 50 words",
    "B": "under 65 distinct words in 100",
    "C": "over 5 capitals A-Z in 100 characters",
    "D": "one of the symbols #$%&*|",
    "E": "the text of a document with a smaller id",
}
COPY = 1 << list(FILTERS).index("E")
CELLS_PER_TEXT = 8
MOST_CELLS = 1 << 29  # one bit each, so 64 MB reach the tasks at most
SLICES = 64  # parts in which counts are merged
TEXTS_AT_ONCE = 1 << 20
_CAPITALS, _SYMBOLS = string.ascii_uppercase.encode(), b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes that begin no character


def text_failures(text: bytes) -> int:
    """Bits of the filters that a text fails by itself; words are runs without ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * capitals > 5 * len(text.translate(None, _CONTINUED))) << 2
        | (len(text) > len(text.translate(None, _SYMBOLS))) << 3
    )


def _measured(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part``, ``failures`` of the text alone and its SHA-256 ``digest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(map(text_failures, texts), pa.int32()),
                    pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                ],
                ["doc_id", "part", "failures", "digest"],
            )

    columns = F.col("doc_id").cast("bigint"), F.coalesce(F.col(part).cast("string"), F.lit("")), F.col("text").cast("binary")
    return docs.select(*columns).mapInArrow(run, "doc_id bigint, part string, failures int, digest binary")


def _cells(digests: pa.Array, size: int) -> np.ndarray:
    """Two cells for each digest."""
    numbers = np.frombuffer(b"".join(digests.to_pylist()), "<u4").reshape(-1, 8)
    return numbers[:, :2] & np.uint32(size - 1)


def crowded_cells(digests: DataFrame, size: int) -> bytes:
    """One bit for each of ``size`` cells: whether two texts or more were counted in it."""
    width = size // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def flush() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(parts), return_counts=True)
            bounds = np.searchsorted(cells, np.arange(SLICES + 1, dtype=np.int64) * width)
            # A count of two says as much as any higher one.
            cells, more = (cells % width).astype("<u4"), counts > 1
            ranges = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
            return pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), *(pa.array([cells[r][more[r] == m].tobytes() for r in ranges], pa.binary()) for m in (False, True))],
                ["slice", "once", "more"],
            )

        for batch in batches:
            parts.append(_cells(batch.column(0), size).ravel())
            held += batch.num_rows
            if held >= TEXTS_AT_ONCE:
                yield flush()
                parts, held = [], 0
        if parts:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None

        def merged() -> pa.RecordBatch:
            bits = np.packbits(counts > 1, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([bits], pa.binary())], ["slice", "bits"])

        for batch in batches:
            for number, once, more in zip(*(column.to_pylist() for column in batch.columns)):
                if number != current:
                    if current is not None:
                        yield merged()
                    current, counts = number, np.zeros(width, np.uint8)
                cells = np.frombuffer(once, "<u4")
                counts[cells] = np.minimum(counts[cells] + 1, 2)
                counts[np.frombuffer(more, "<u4")] = 2
        if current is not None:
            yield merged()

    counted = digests.select("digest").mapInArrow(count, "slice int, once binary, more binary")
    slices = counted.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, bits binary").collect()
    return b"".join(bytes(r["bits"]) for r in sorted(slices, key=lambda r: r["slice"]))


def possible_repeats(measured: DataFrame, count: int) -> DataFrame:
    """The rows whose text may occur again; every row whose text does is among them."""
    size = min(MOST_CELLS, max(SLICES * 8, 1 << (CELLS_PER_TEXT * count).bit_length()))
    sent = measured.sparkSession.sparkContext.broadcast(crowded_cells(measured, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowded = np.frombuffer(sent.value, np.uint8)
        for batch in batches:
            cells = _cells(batch.column("digest"), size)
            found = (crowded[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).all(axis=1)
            yield batch.filter(pa.array(found))

    return measured.mapInArrow(run, measured.schema)


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by part and set of failed filters: ``part``, ``failures``, ``n``, ``good``, ``toxic``.

    ``labels`` has ``doc_id`` and the booleans ``good`` and ``toxic`` for some documents. Null
    texts count as empty, null parts as an empty name. Rows that repeat an id are counted
    each, and have no smaller id than each other. Rows without an id repeat nothing.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "filter-audit")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    measured = stored(_measured(docs, part), "measured")
    known = measured.where("doc_id is not null")
    possible = stored(possible_repeats(known, measured.count()), "possible")
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = stored(possible.join(first, ["digest", "doc_id"], "left_anti").select("doc_id", "part", "failures"), "copies")
    # Each copy moves from the documents without the last bit to those with it.
    flagged = measured.select("doc_id", "part", "failures", F.lit(1).alias("n")).unionByName(
        copies.selectExpr("doc_id", "part", f"inline(array(struct(failures, -1 AS n), struct(failures + {COPY} AS failures, 1 AS n)))")
    )
    once = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(c), F.lit(False)).cast("int").alias(c) for c in ("good", "toxic")])
    labelled = flagged.join(once.where("good + toxic > 0"), "doc_id")
    by = ["part", "failures"]
    all_rows = flagged.groupBy(*by).agg(F.sum("n").alias("n"), F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    some = labelled.groupBy(*by).agg(F.lit(0).alias("n"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic"))
    return all_rows.union(some).groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def _steps() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every order and step, and for each result how often a set of failures counts in it."""
    names, sets = list(FILTERS), np.arange(1 << len(FILTERS))
    failed = np.array([int(s).bit_count() for s in sets])
    orders = ["".join(order) for order in permutations(names)]
    steps = [(order, step) for order in orders for step in range(1, len(names) + 1)]
    own = np.array([1 << names.index(order[step - 1]) for order, step in steps])[:, None]
    before = np.array([sum(1 << names.index(f) for f in order[: step - 1]) for order, step in steps])[:, None]
    fails, gone = sets & own != 0, sets & before != 0
    return steps, {
        "kept": ~fails & ~gone,
        "removed": fails & ~gone,
        "redundant": fails & gone,
        "unique_fails": sets == own,
        # Each of a document's failures comes first in an equal share of the orders.
        "shapley": fails * (len(orders) // np.maximum(failed, 1)),
    }


_LONGS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for every part of :func:`failure_counts`.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that
    fail the filter but were gone, ``unique_fails`` those that fail no other. ``good_lost`` and
    ``toxic_lost`` are labelled documents among the removed. ``shapley`` sums what the filter
    removes over all orders. An empty table has no parts and gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, weights = _steps()
        orders, numbers = zip(*steps)
        for batch in batches:
            for part, sets in zip(*(column.to_pylist() for column in batch.columns)):
                n, good, toxic = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for s in sets:
                    n[s["failures"]], good[s["failures"]], toxic[s["failures"]] = s["n"], s["good"], s["toxic"]
                found = {name: weight @ n for name, weight in weights.items()}
                found |= {"good_lost": weights["removed"] @ good, "toxic_lost": weights["removed"] @ toxic}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps)), pa.array(orders), pa.array(numbers, pa.int32()), *(pa.array(found[c], pa.int64()) for c in _LONGS)],
                    ["part", "filter_order", "step", *_LONGS],
                )

    # One row for each part, with as many sets as the filters allow.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failures", "n", "good", "toxic")).alias("sets"))
    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _LONGS))
