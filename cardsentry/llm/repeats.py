"""Removal of long byte strings that already occurred earlier in the corpus.

A string of ``LENGTH`` bytes counts as repeated if it also starts earlier, in a
document with a smaller id or before in the same document. Its bytes are removed,
wherever they lie; the first occurrence stays.

Comparing every such window of the corpus would shuffle one row for each byte.
Instead, neighbouring windows are taken together: each window is known by the
smallest hash among its 37-byte pieces, and a run of windows with one smallest piece
is one suffix entry, keyed by that hash. Equal windows have equal keys, and a
passage that repeats gives equal runs except at its ends. Each batch of documents
sorts its own entries and settles what repeats within it. The batches' arrays are
then merged by key. A run that is found whole earlier is repeated. Other runs of one
key can only have equal windows if they agree on the 32 bytes before the smallest
piece or on the 32 bytes after it; the windows that reach so far are then compared.

Rows that share an id are told apart by a number, ``copy``, which stands in the upper
half of every ``start``: the bytes of such rows follow each other in that order. Rows
without an id have no place in the order; their text stays whole and is not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.rolling import running_sums, substring_hash
from cardsentry.session import run_folder

LENGTH = 100
PIECES = 64  # pieces in a window, a power of two
PIECE = LENGTH - PIECES + 1
SIDE = PIECES // 2  # a window reaches at least so far beyond its smallest piece on one side
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 1 << 26
COPY_BITS = 32  # where the number of a copy begins in a start
# A run that repeats; one whose windows must be compared; and, before the merge, a run
# with one smallest piece, and one in which that piece occurs again.
WHOLE, LOOK, PLAIN, LOOPING = range(4)


def _smallest_in_windows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimum of each ``PIECES`` neighbours, and whether it occurs twice among them.

    The lowest six bits, which hold a place, do not tell values apart.
    """
    twice, width = np.zeros(len(values), bool), 1
    while width < PIECES:
        a, b, ta, tb = values[:-width], values[width:], twice[:-width], twice[width:]
        twice = ((a ^ b) < PIECES) | np.where(a < b, ta, tb)
        values, width = np.minimum(a, b), 2 * width
    return values, twice


def _runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All runs in order: text number, start, windows, windows that reach ``SIDE`` bytes before
    their smallest piece, key, content, both sides and whether the run loops."""
    flat = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    if len(flat) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(9))
    sums = running_sums(flat)
    pieces = substring_hash(sums, slice(0, len(flat) - PIECE + 1), slice(PIECE, len(flat) + 1))
    low = np.uint64(PIECES - 1)
    places = np.arange(len(pieces), dtype=np.uint64) & low
    smallest, twice = _smallest_in_windows(pieces & ~low | places)
    inside = np.zeros(len(smallest) + 1, bool)  # windows that lie in one text
    for start, end in zip(bounds[:-1], bounds[1:]):
        inside[start : max(start, end - LENGTH + 1)] = True
    inside = inside[:-1]
    joined = inside[1:] & inside[:-1] & ((smallest[1:] ^ smallest[:-1]) < PIECES)
    first = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
    last = np.flatnonzero(inside & ~np.concatenate([joined, [False]]))
    count = last - first + 1
    repeats = np.concatenate([[0], np.cumsum(twice)])
    loops = (repeats[last + 1] > repeats[first]) | (count > PIECES)
    text = np.searchsorted(bounds, first, "right") - 1
    content = substring_hash(sums, first, last + LENGTH) + count.astype(np.uint64)
    piece = first + ((smallest[first] - first.astype(np.uint64)) & low).astype(np.int64)

    def side(start: np.ndarray) -> np.ndarray:
        """Hash of the piece with one side; where the text ends before, the run's own content."""
        whole = (start >= bounds[text]) & (start + PIECE + SIDE <= bounds[text + 1])
        at = np.where(whole, start, 0)
        return _short(np.where(whole, substring_hash(sums, at, at + (PIECE + SIDE) * whole), content))

    return (
        text, first - bounds[text], count, np.clip(piece - SIDE + 1 - first, 0, count), _short(smallest[first]), (content >> np.uint64(16)).view(np.int64),
        side(piece - SIDE), side(piece), loops,
    )


def _short(hashes: np.ndarray) -> np.ndarray:
    """The leading 32 bits."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _texts(batches: Iterator[pa.RecordBatch], limit: int, rows: list) -> Iterator[list[bytes]]:
    """Groups of texts of about ``limit`` bytes; ``rows`` gets the other columns of a group."""
    texts, held = [], 0
    for batch in batches:
        for *rest, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or b""
            rows.append(rest)
            texts.append(text)
            held += len(text)
            if held >= limit:
                yield texts
                texts, held = [], 0
                rows.clear()
    if texts:
        yield texts
        rows.clear()


# Keys and sides only bring runs together, so 32 bits do; 48 bits of content tell runs apart.
ENTRY = "key int, content bigint, before int, after int, doc_id bigint, start bigint, n int, n_before int, kind int"
_ENTRY_NAMES = ["key", "content", "before", "after", "doc_id", "start", "n", "n_before", "kind"]


def ids_repeat(docs: DataFrame) -> bool:
    """Whether several rows share a ``doc_id``; null is none."""
    return not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()


def number_copies(docs: DataFrame) -> DataFrame:
    """The rows with ``copy``, which counts those of one ``doc_id`` in the order of their texts."""
    # Rows without an id need no number; their texts only spread them.
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy("text")
    return docs.withColumn("copy", F.row_number().over(same).cast("bigint") - 1)


def _row_key(docs: DataFrame) -> list[str]:
    return ["doc_id", "copy"] if "copy" in docs.columns else ["doc_id"]


def sorted_entries(docs: DataFrame) -> DataFrame:
    """Each batch's suffix entries, with runs that repeat within the batch marked as such.

    Those have keys that spread them evenly.
    """

    def settle(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc, start, n, n_before, key, content, before, after, loops = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((start, doc, content, key))
        doc, start, n, n_before, key, content, before, after, loops = (
            c[order] for c in (doc, start, n.astype(np.int32), n_before.astype(np.int32), key, content, before, after, loops)
        )
        seen = np.concatenate([[False], (key[1:] == key[:-1]) & (content[1:] == content[:-1])])[: len(key)]
        kind = np.where(seen, WHOLE, np.where(loops, LOOPING, PLAIN)).astype(np.int32)
        key = np.where(seen, content ^ doc * 31 ^ start, key).astype(np.int32)
        return pa.RecordBatch.from_arrays([*map(pa.array, (key, content, before, after, doc, start, n, n_before, kind))], _ENTRY_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parts, held = [], [], 0
        for texts in _texts(batches, CHUNK_BYTES, rows):
            text, *columns = _runs(texts)
            ids, copies = np.array(rows, np.int64).T
            start, *columns = columns
            parts.append((ids[text], start + (copies[text] << COPY_BITS), *columns))
            held += sum(map(len, texts))
            if held >= BATCH_BYTES:
                yield settle(parts)
                parts, held = [], 0
        if parts:
            yield settle(parts)

    copy = F.col("copy") if "copy" in docs.columns else F.lit(0).alias("copy")
    texts = docs.where("doc_id is not null").select("doc_id", copy, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, ENTRY)


def _merged(entries: DataFrame) -> DataFrame:
    """Rows ``doc_id, start, n, kind``: runs found whole earlier, and runs to look into."""

    def differ(side: str) -> Column:
        runs = Window.partitionBy("key", side)
        return F.min("content").over(runs) != F.max("content").over(runs)

    place = F.row_number().over(Window.partitionBy("key", "content").orderBy("doc_id", "start"))
    marked = (
        entries.withColumn("place", place)
        .withColumn("loops", F.max("kind").over(Window.partitionBy("key")) == LOOPING)
        .withColumn("differ_before", differ("before"))
        .withColumn("differ_after", differ("after"))
    )
    all_of = F.struct("start", F.col("n").cast("bigint").alias("n"), F.lit(WHOLE).alias("kind"))
    look = lambda start, n: F.struct(start.alias("start"), n.cast("bigint").alias("n"), F.lit(LOOK).alias("kind"))
    start, n, n_before = F.col("start"), F.col("n"), F.col("n_before")
    found = (
        F.when((F.col("kind") == WHOLE) | (F.col("place") > 1), F.array(all_of))
        .when(F.col("loops") | (F.col("differ_before") & F.col("differ_after")), F.array(look(start, n)))
        .when(F.col("differ_before"), F.array(look(start, n_before)))
        .when(F.col("differ_after"), F.array(look(start + n_before, n - n_before)))
    )
    return marked.select("doc_id", F.inline(found)).where("n > 0")


def _by_document(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per document with its places as an array; a document's own size bounds it."""
    numbered = rows.withColumn("copy", F.shiftright("start", COPY_BITS))
    return numbered.groupBy(*key).agg(F.collect_list(F.struct("start", "n")).alias("places"))


def _windows(docs: DataFrame, looks: DataFrame) -> DataFrame:
    """The windows in these runs: ``hash``, ``doc_id``, ``start``, ``n`` and ``seen``.

    Windows that repeat within a batch are seen, and neighbours among them share a row.
    """

    def settle(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, doc, start = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((start, doc, hashes))
        again = np.concatenate([[False], hashes[order[1:]] == hashes[order[:-1]]])[: len(order)]
        seen = np.empty(len(order), bool)
        seen[order] = again
        # Rows of a document stand together, by start.
        follows = seen[1:] & seen[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1)
        first = np.flatnonzero(~np.concatenate([[False], follows])[: len(order)])
        n = np.diff(first, append=len(order))
        hashes, doc, start, seen = (c[first] for c in (hashes, doc, start, seen))
        hashes = np.where(seen, hashes ^ doc * 31 ^ start, hashes)
        return pa.RecordBatch.from_arrays([*map(pa.array, (hashes, doc, start, n, seen))], ["hash", "doc_id", "start", "n", "seen"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for doc_id, places, text in zip(*(c.to_pylist() for c in batch.columns)):
                if places is None:
                    continue
                sums = running_sums(np.frombuffer(text, np.uint8))
                copy = places[0]["start"] >> COPY_BITS << COPY_BITS
                first = np.array([p["start"] - copy for p in places])
                count = np.array([p["n"] for p in places])
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                at = np.unique(at)
                hashes = substring_hash(sums, at, at + LENGTH).view(np.int64)
                parts.append((hashes, np.full(len(at), doc_id, np.int64), at + copy))
                held += len(at)
                if held >= BATCH_BYTES // 16:
                    yield settle(parts)
                    parts, held = [], 0
        if parts:
            yield settle(parts)

    key = _row_key(docs)
    texts = docs.select(*key, F.col("text").cast("binary").alias("text"))
    # An outer join filters no ids, so it can share its shuffle of the texts with the one that cuts them.
    found = texts.join(_by_document(looks, key), key, "left")
    wanted = found.select("doc_id", "places", F.when(F.col("places").isNotNull(), F.col("text")).alias("text"))
    return wanted.mapInArrow(run, "hash bigint, doc_id bigint, start bigint, n bigint, seen boolean")


def find_repeats(docs: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``start`` and ``n``: in each row, ``n`` windows from ``start`` on are repeated.

    ``doc_id`` is an integer that identifies a row, together with ``copy`` where
    :func:`number_copies` added it. Rows without an id are left out. Texts are taken as UTF-8.
    ``entries`` are the documents' :func:`sorted_entries`, where they are stored already.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    _merged(sorted_entries(docs) if entries is None else entries).write.parquet(f"{folder}/runs")
    runs = spark.read.schema("doc_id bigint, start bigint, n bigint, kind int").parquet(f"{folder}/runs")
    windows = _windows(docs, runs.where(F.col("kind") == LOOK))
    earlier = F.lag("hash").over(Window.partitionBy("hash").orderBy("seen", "doc_id", "start"))
    again = windows.select("doc_id", "start", "n", (F.col("seen") | earlier.isNotNull()).alias("again")).where("again")
    whole = runs.where(F.col("kind") == WHOLE).select("doc_id", "start", "n")
    return whole.union(again.select("doc_id", "start", "n"))


def _spans(places: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the repeated windows cover."""
    spans: list[tuple[int, int]] = []
    for start, n in sorted((p["start"] % (1 << COPY_BITS), p["n"]) for p in places or ()):
        end = start + n - 1 + LENGTH
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def remove_repeats(docs: DataFrame, keep: list[str | Column] | None = None) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes`` and ``spans`` of every document.

    ``spans`` lists the removed (start, end) byte ranges of the original text. Null
    texts count as empty. What is left may begin or end inside a character. Of rows that
    repeat a ``doc_id``, the first one keeps the text that they share; rows without an
    id keep all their text. Columns in ``keep`` are returned as the fields of ``row``.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"),
        *([F.struct(*keep).alias("row")] if keep else []),
    )
    if ids_repeat(docs):
        folder = run_folder(docs.sparkSession, "copies")
        number_copies(texts).write.parquet(folder)
        texts = docs.sparkSession.read.parquet(folder)
    return cut_places(texts, find_repeats(texts))


def cut_places(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """The result of :func:`remove_repeats` for repeats that :func:`find_repeats` found.

    ``docs`` has ``doc_id``, ``text`` as bytes and, where wanted, ``copy`` and ``row``.
    """
    row = [field for field in docs.schema if field.name == "row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans, sizes = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                text, found = text or b"", _spans(places)
                ends = [0, *(end for _, end in found)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in found), len(text)])))
                spans.append([{"start": a, "end": b} for a, b in found])
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, _SPANS),
                    *(batch.column(field.name) for field in row),
                ],
                ["doc_id", "kept", "n_bytes", "spans", *(field.name for field in row)],
            )

    key = _row_key(docs)
    schema = T.StructType.fromDDL("doc_id bigint, kept binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>")
    found = docs.join(_by_document(repeats, key), key, "left").select("doc_id", "text", "places", *(field.name for field in row))
    return found.mapInArrow(run, T.StructType([*schema, *row]))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
