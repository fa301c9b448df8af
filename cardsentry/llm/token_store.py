"""Token ids in directly addressable codes, stored as blocks that Spark writes.

Each id is cut into bytes, lowest first, and each byte goes to its own level. A
bitmap on every level says which ids continue on the next one, and a rank
directory counts the set bits before each group of 512. The bytes of any single
id are found by rank, without decoding its block.

A stored table has one row for each block: the documents' ids, their first
tokens (within the part), their lengths and the codes. Blocks follow each other
in ascending ``doc_id`` order, first by ``part``, then by ``block``.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from cardsentry.llm.units import UnitCache, unit_encoder

BLOCK_TOKENS = 1 << 20
GROUP = 512  # ids for each entry of a rank directory
BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<bigint>, starts array<bigint>,"
    " lengths array<bigint>, codes binary"
)


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    rest, levels = np.asarray(ids, np.uint32), []
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), GROUP), dtype=np.uint32) if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(counts)]).astype("<u4")
        levels.append((len(rest), (rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = struct.pack("<B", len(levels)) + b"".join(struct.pack("<I", n) for n, *_ in levels)
    return head + b"".join(low + bits + ranks for _, low, bits, ranks in levels)


def _levels(codes: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, bitmap and rank directory of each level, as views on the codes."""
    count = codes[0]
    at = 1 + 4 * count
    for n in struct.unpack_from(f"<{count}I", codes, 1):
        low = np.frombuffer(codes, np.uint8, n, at)
        bits = np.frombuffer(codes, np.uint8, (n + 7) // 8, at := at + n)
        ranks = np.frombuffer(codes, "<u4", (n + GROUP - 1) // GROUP + 1, at := at + len(bits))
        at += 4 * len(ranks)
        yield low, bits, ranks


def unpack(codes: bytes) -> np.ndarray:
    """All ids of a block."""
    levels = list(_levels(codes))
    ids = np.zeros(0, np.uint32)
    for low, bits, _ in reversed(levels):
        level = low.astype(np.uint32)
        more = np.unpackbits(bits, count=len(low), bitorder="little").view(bool)
        level[more] |= ids << 8
        ids = level
    return ids


def token_at(codes: bytes, index: int) -> int:
    """The id at one position, without decoding the others."""
    value = 0
    for depth, (low, bits, ranks) in enumerate(_levels(codes)):
        value |= int(low[index]) << (8 * depth)
        if not bits[index // 8] >> (index % 8) & 1:
            return value
        group = index // GROUP
        before = np.unpackbits(bits[group * GROUP // 8 : index // 8 + 1], bitorder="little")
        index = int(ranks[group]) + int(before[: index - group * GROUP].sum())
    raise ValueError("codes end before the id does")


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> UnitCache:
    from tokenizers import Tokenizer

    # Special tokens are no part of the merges, so their strings in a text are ordinary text.
    tokenizer = Tokenizer.from_str(definition)
    split, tokenize = regex.compile(SPLIT_PATTERN).findall, tokenizer.model.tokenize
    characters = byte_characters()

    def encode_word(word: str) -> bytes:
        ids = [token.id for token in tokenize(word.encode().decode("latin-1").translate(characters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    return unit_encoder(encode_word, split)


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write(docs: DataFrame, path: str, definition: str, end_id: int = 2) -> None:
    """Encode whole texts and write them to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document. Null and empty texts hold that id alone.
    Repeated rows are stored each, rows without a ``doc_id`` come first, and an
    empty table gives an empty store. The tokenizer must be a byte-level BPE without a
    normaliser that splits text by ``SPLIT_PATTERN``.
    """
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        block = start = held = 0
        doc_ids, lengths, parts = [], [], []

        def flush() -> pa.RecordBatch:
            starts = (start - held + np.cumsum([0, *lengths[:-1]])).tolist()
            codes = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = {"part": part, "block": block, "doc_ids": doc_ids, "starts": starts, "lengths": lengths, "codes": codes}
            return pa.RecordBatch.from_pylist([row], STORED)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode_text(text.as_py()) + end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                start, held = start + len(ids) // 4, held + len(ids) // 4
                if held >= BLOCK_TOKENS:
                    yield flush()
                    block, held = block + 1, 0
                    doc_ids, lengths, parts = [], [], []
        if doc_ids:
            yield flush()

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


STORED = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("codes", pa.binary()),
    ]
)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start``, ``n_tokens``, ``token_ids``.

    ``start`` counts the ids of all documents before. ``token_ids`` is binary,
    little-endian unsigned 32-bit, with the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["codes"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                texts = [ids[e - n : e].tobytes() for e, n in zip(ends, row["lengths"])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(texts), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["starts"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "token_ids"],
                )

    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each part: as many as the writing stage had tasks.
    totals = stored.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    docs = stored.mapInArrow(
        run, "part int, doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "token_ids"
    )
