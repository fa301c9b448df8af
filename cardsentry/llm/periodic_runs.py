"""Runs of repeating words: stretches in which words a fixed distance apart are equal.

A run of period ``q`` from word ``i`` on shows in the suffixes that start at ``i`` and at
``i + q``: their common prefix is as long as the run less one period. So suffixes are
united into classes by decreasing length of their common prefixes, as Kruskal's algorithm
unites the nodes of a graph, and each class keeps its positions in order. Positions that
become neighbours in a class, at a distance within that length, begin a run, unless the
word before continues it.

A run that counts has at least six words in common with itself one period later, so only
positions whose six words occur again are sorted. Most texts have none.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_WORDS = 12  # of a run; it also holds its period twice
LEAST_COMMON = LEAST_WORDS // 2
_FACTOR = np.int64(0x1E3779B97F4A7C15)


def _ranks(values: np.ndarray) -> np.ndarray:
    """Equal values get equal numbers, in their order, from 0."""
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(np.diff(values[order]) != 0)])
    return ranks


def _repeated_places(words: np.ndarray) -> np.ndarray:
    """Positions whose next ``LEAST_COMMON`` words occur elsewhere too.

    Words are compared by a hash, so a few other positions may be among them.
    """
    count = len(words) - LEAST_COMMON + 1
    if count < 2:
        return np.zeros(0, np.int64)
    grams = np.zeros(count, np.int64)
    for i in range(LEAST_COMMON):
        grams = grams * _FACTOR + words[i : i + count]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    repeated = np.zeros(count, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return np.flatnonzero(repeated)


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the next one."""
    size, width = len(words), 1
    levels = [_ranks(words)]
    while levels[-1].max() < size - 1:
        after = np.zeros(size, np.int64)
        after[: max(0, size - width)] = levels[-1][width:] + 1
        levels.append(_ranks(levels[-1] * (size + 1) + after))
        width *= 2
    order = np.argsort(levels[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size - 1, np.int64)
    # Equal ranks of one level mean that as many words agree; take the widest first.
    for level, ranks in reversed(list(enumerate(levels))):
        inside = np.maximum(a, b) + (1 << level) <= size
        same = inside & (ranks[np.where(inside, a, 0)] == ranks[np.where(inside, b, 0)])
        step = same.astype(np.int64) << level
        common, a, b = common + step, a + step, b + step
    return order, common


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period.

    ``words`` holds a number below their count for each word, equal for equal words. A run has
    its smallest period ``q``, at least ``LEAST_WORDS`` words and ``2 * q``, and no
    neighbouring word extends it.
    """
    places = _repeated_places(words)
    if not len(places):
        return []
    # Stretches that hold the repeated places, each closed by a word of its own.
    breaks = np.flatnonzero(np.diff(places) > 1) + 1
    firsts = places[np.concatenate([[0], breaks])]
    lasts = places[np.concatenate([breaks - 1, [len(places) - 1]])] + LEAST_COMMON
    sizes = lasts - firsts + 1
    ends = np.cumsum(sizes)
    origin = np.repeat(firsts - ends + sizes, sizes) + np.arange(ends[-1])
    text = words[np.minimum(origin, len(words) - 1)].copy()
    text[ends - 1] = len(words) + np.arange(len(ends))
    order, common = _sorted_suffixes(text)

    classes: dict[int, list[int]] = {}
    parent = list(range(len(text)))

    def top(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    runs, at, source = [], words.tolist(), origin.tolist()
    edges = np.flatnonzero(common >= LEAST_COMMON)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    for i, j, shared in zip(order[edges].tolist(), order[edges + 1].tolist(), common[edges].tolist()):
        a, b = top(i), top(j)
        large, small = classes.pop(a, None) or [source[i]], classes.pop(b, None) or [source[j]]
        if len(large) < len(small):
            large, small, a, b = small, large, b, a
        parent[b] = a
        classes[a] = large
        met = []
        for number, place in enumerate(small):
            k = bisect_left(large, place)
            if k and (not number or large[k - 1] != small[number - 1]):
                met.append((large[k - 1], place))
            if k < len(large) and (number + 1 == len(small) or small[number + 1] > large[k]):
                met.append((place, large[k]))
            large.insert(k, place)
        for first, second in met:
            period = second - first
            if period <= shared and period + shared >= LEAST_WORDS and not (first and at[first - 1] == at[second - 1]):
                runs.append((first, period + shared, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [word for word, gone in zip(words, np.cumsum(dropped).tolist()) if not gone]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def detect(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    Words are runs without ASCII white space, numbered from 0. ``runs`` lists ``start``,
    ``length`` and ``period`` by start, then period. ``collapsed`` is the text that is left when
    each run keeps its first period only, with one space between words. Null and blank texts have
    no runs and collapse to an empty text. Repeated rows are reported each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1).to_pylist():
                words, numbers = (text or b"").split(), {}
                runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(collapse(words, runs) if runs else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(_RUN)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    result = T.StructType.fromDDL("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, T.StructType([docs.schema["doc_id"], *result]))


def summarise(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest one, and digests of the runs and of what is left.

    Of equally long runs the one that starts first counts, then the one with the shorter
    period; without a run its columns are null. ``exponent_milli`` says how often the period
    fits, in thousandths.
    """
    order = lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_min(F.transform("runs", order))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
