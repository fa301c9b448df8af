"""Near duplicates by HyperMinHash sketches with an exact check.

A document is its set of word shingles. Each shingle is hashed once; the leading
bits pick a bucket and the smallest rest of each bucket is kept in 16 bits, as its
count of leading zeros and the bits that follow. Buckets without a shingle borrow
from others in a fixed order. Groups of eight registers form bands, and documents
that agree on a band are compared: first by the share of equal registers, corrected
for chance collisions, then on their full sets.

Documents with the same set stand as one. Within a band, all documents are compared
with one hub first, which joins most of a large group of copies. Those still apart
get further hubs as long as that helps. The rest is checked against whole blocks of
its band mates at once, through an index of their shingles, so no pair is written out
unless it is a link.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.graph import components
from cardsentry.llm.rolling import mix, running_sums, substring_hash
from cardsentry.session import run_folder

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
BAND = 8
MANTISSA_BITS = 10
ESTIMATE_SLACK = 0.12  # over six standard deviations of the estimate near 0.8
HUB_LOAD = 2_000  # comparisons with one hub that a task takes at once
FEW_PAIRS = 2  # pairs for each document of a shared band, up to which another hub is no help
BLOCK_SHINGLES = 1_000_000  # shingles that a block's index holds
CHUNK_BYTES = 1 << 21
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``size`` words.

    A-Z are lower-cased; words are runs without ASCII white space. A text with fewer
    words is one shingle, a text without words has none.
    """
    raw = [text.encode().lower() if text else b"" for text in texts]
    flat = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    gap = np.concatenate([[True], _SPACES[flat]])
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    words = substring_hash(running_sums(flat), starts, ends)
    sums = running_sums(words)
    places = np.arange(max(0, len(words) - size + 1))
    shingles = substring_hash(sums, places, places + size)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= size:
            sets.append(np.unique(shingles[first : last - size + 1]))
        else:
            one = np.arange(first, first + (last > first))
            sets.append(mix(substring_hash(sums, one, one + (last - first)) + np.uint64(last - first)))
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers for each nonempty set."""
    registers = np.zeros((len(sets), BUCKETS), np.uint16)
    for row, hashes in enumerate(sets):
        buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        # Sorted hashes: the first of each bucket has the smallest rest.
        first = np.flatnonzero(np.diff(buckets, prepend=-1))
        rest = (hashes[first] << np.uint64(BUCKET_BITS)) >> np.uint64(12)
        # A float holds the place of the leading one and the bits after it.
        bits = (rest | np.uint64(1)).astype(np.float64).view(np.uint64)
        zeros = np.uint64(1023 + 52) - (bits >> np.uint64(52))
        mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
        registers[row, buckets[first]] = (zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS) | mantissa
    rows, empty = np.nonzero(registers == 0)
    filled, turn = registers.copy(), 0
    while len(rows):
        turn += 1
        stride, shift = int(mix(np.array([turn], np.uint64))[0]) | 1, turn * 0x9E37
        lent = registers[rows, (empty * (stride % BUCKETS) + shift) % BUCKETS]
        filled[rows, empty] = lent
        rows, empty = rows[lent == 0], empty[lent == 0]
    return filled


def estimate(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity from two sketches, less the registers that agree by chance."""
    chance = 2.0**-MANTISSA_BITS / 3
    return (float((a == b).mean()) - chance) / (1 - chance)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of batches with about ``CHUNK_BYTES`` of text each, one row at least."""
    for batch in batches:
        sizes = [len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column("text")]
        start = held = 0
        for row, size in enumerate(sizes):
            held += size
            if held >= CHUNK_BYTES:
                yield batch.slice(start, row + 1 - start)
                start, held = row + 1, 0
        if start < len(sizes):
            yield batch.slice(start)


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            sets = shingle_sets(batch.column(1).to_pylist(), size)
            bands = sketch([s for s in sets if len(s)]).view(np.uint64).reshape(-1, BUCKETS // BAND, 2)
            numbers = np.arange(BUCKETS // BAND, dtype=np.uint64)
            keys = iter(mix(mix(bands[:, :, 0] + numbers) + bands[:, :, 1]).view(np.int64))
            digest = [[int(mix(s + np.uint64(i)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(d, pa.int64()) for d in digest),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def _verified(docs: DataFrame, pairs: DataFrame, size: int, threshold: int) -> DataFrame:
    """Those (id, hub) pairs whose sets are similar enough.

    Texts travel to their hubs. A hub with many partners is sent to several tasks,
    and each task holds one hub's set at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = hub_set = hub_sketch = None
        for batch in _chunks(batches):
            hubs, ids = batch.column("hub").to_pylist(), batch.column("id").to_pylist()
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            sketches, found = sketch(sets), []
            for row, (h, i) in enumerate(zip(hubs, ids)):
                if h == i:
                    hub, hub_set, hub_sketch = h, sets[row], sketches[row].copy()
                    continue
                if h != hub:
                    raise RuntimeError(f"hub {h} does not precede its partners")
                smaller, larger = sorted((len(sets[row]), len(hub_set)))
                if 100 * smaller < threshold * larger:
                    continue
                if estimate(sketches[row], hub_sketch) < threshold / 100 - ESTIMATE_SLACK:
                    continue
                both = len(np.intersect1d(sets[row], hub_set, assume_unique=True))
                if 100 * both >= threshold * (smaller + larger - both):
                    found.append((i, h))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    loads = pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_LOAD).cast("int").alias("parts"))
    members = pairs.join(loads, "hub").select(
        "id", "hub", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    )
    hubs = loads.select(F.col("hub").alias("id"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    path = run_folder(docs.sparkSession, "comparisons")
    members.union(hubs).write.parquet(path)
    # The condition always holds; it lets Spark filter the texts before their shuffle.
    sent = docs.sparkSession.read.parquet(path).where("part >= 0")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    ordered = sent.join(texts, "id").repartition("hub", "part").sortWithinPartitions(
        "hub", "part", F.col("id") != F.col("hub")
    )
    return ordered.select("hub", "id", "text").mapInArrow(run, "a bigint, b bigint")


def _linked_in_blocks(docs: DataFrame, apart: DataFrame, size: int, threshold: int) -> DataFrame:
    """Links between documents of different components that share a band.

    ``apart`` has ``id``, its ``component`` and ``n_shingles``, and the band's ``main``
    component. Documents outside the main component ask, all documents of the band
    answer. Answers are dealt into blocks of bounded size, and every question visits
    each block. A question gets one link for each component that it is linked with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sets, ids, parts, index = None, [], [], [], None
        for batch in _chunks(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("main", "block", "asks", "id", "component")))
            found = []
            for (main, number, asks, doc, component), own in zip(rows, shingle_sets(batch.column("text").to_pylist(), size)):
                if (main, number) != block:
                    block, sets, ids, parts, index = (main, number), [], [], [], None
                if not asks:
                    sets.append(own)
                    ids.append(doc)
                    parts.append(component)
                    continue
                if not sets:
                    continue
                if index is None:
                    sizes = np.array([len(s) for s in sets])
                    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                    order = np.argsort(shingles, kind="stable")
                    index, owners = shingles[order], owners[order]
                first, last = np.searchsorted(index, own), np.searchsorted(index, own, "right")
                counts = last - first
                at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                both = np.bincount(owners[at], minlength=len(sets))
                near = np.flatnonzero(100 * both >= threshold * (sizes + len(own) - both))
                partners = {parts[i]: ids[i] for i in near if parts[i] != component}
                found += [(doc, partner) for partner in partners.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    members = apart.select("id", "component", "n_shingles", F.col("main.component").alias("main")).distinct()
    blocks = members.groupBy("main").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    numbered = members.join(blocks, "main")
    answers = numbered.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    questions = numbered.where("component <> main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["id", "component", "main", "block"]
    path = run_folder(docs.sparkSession, "comparisons")
    answers.select(*columns, F.lit(False).alias("asks")).union(questions.select(*columns, F.lit(True))).write.parquet(path)
    # The condition always holds; it lets Spark filter the texts before their shuffle.
    sent = docs.sparkSession.read.parquet(path).where("block >= 0")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    ordered = sent.join(texts, "id").repartition("main", "block").sortWithinPartitions("main", "block", "asks")
    return ordered.select(*columns, "asks", "text").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_size: int = 5, threshold: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``threshold`` percent; ``component_id`` is the smallest ``doc_id`` that links
    lead to. Texts without words are linked with nothing. ``doc_id`` must identify a
    row; rows that repeat one are reported each and share its component. A row without
    an id is a group of its own: it is linked with nothing and its component is null.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(_sketched(docs, shingle_size), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")
    )
    sets = stored(sets, "sets")
    keys = sets.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    # Documents that agree with another on some band, with the band's first one as hub.
    met = stored(keys.join(shared.select("band", "hub"), "band"), "met")
    pairs = met.where("id <> hub").select("id", "hub").distinct()
    links = stored(_verified(docs, pairs, shingle_size, threshold), "links-0")
    found, crossing, last = stored(components(links), "components-0"), float("inf"), False
    for turn in itertools.count(1):
        placed = met.select("band", "id", "n_shingles").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        parts = placed.groupBy("band", "component").agg(
            F.count("*").alias("n"), F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("hub")
        )
        bands = parts.groupBy("band").agg(
            F.sum("n").alias("n"),
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
            F.max_by(F.struct("component", "hub"), F.struct("n", "component")).alias("main"),
        )
        apart = stored(placed.join(bands.where("pairs > 0"), "band"), f"apart-{turn}")
        left = apart.groupBy("band").agg(F.first("pairs").alias("pairs"), F.first("n").alias("n")).agg(F.sum("pairs"), F.sum("n")).first()
        if not left[0]:
            break
        # Another hub for those outside the largest component, while that halves the pairs.
        last = left[0] <= FEW_PAIRS * left[1] or left[0] > crossing / 2
        crossing = left[0]
        if last:
            new = _linked_in_blocks(docs, apart, shingle_size, threshold)
        else:
            pairs = apart.where("component <> main.component").select("id", F.col("main.hub").alias("hub")).distinct()
            new = _verified(docs, pairs, shingle_size, threshold)
        new = stored(new, f"links-{turn}")
        if not new.isEmpty():
            links = links.union(new)
            found = stored(components(links), f"components-{turn}")
        if last:
            break
    groups = sets.select(*same, "id").join(found, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id")
    )
    return sketches.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
