"""Byte-level BPE through a sentencepiece model built from a rank vocabulary.

A rank file lists byte strings in merge order. Each becomes one sentencepiece
piece: its bytes are mapped to 256 printable characters and its score is the
negative rank, so sentencepiece merges in the order of the ranks. The model's
normalisation is the identity. Texts are cut by the vocabulary's split pattern
first, and each piece of text is encoded on its own.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from cardsentry.llm.units import UnitCache, unit_encoder

# Split pattern that belongs to the rank vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Piece types and the model type in sentencepiece's model format.
NORMAL, UNKNOWN, BPE = 1, 2, 2


def byte_characters() -> str:
    """One printable character for each byte, in byte order.

    Bytes that print in Latin-1 stand for themselves, the others follow from
    code point 256, as byte-level vocabularies write them.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file, in rank order."""
    with open(path, "rb") as lines:
        ranked = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
    ranked.sort()
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0 to {len(ranked) - 1}")
    return [token for _, token in ranked]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the tokens' ranks.

    The unknown piece that the format demands follows the last rank.
    """
    characters = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        score_field = _varint(2 << 3 | 5) + struct.pack("<f", score)
        return _block(1, _block(1, text.encode()) + score_field + _number(3, kind))

    pieces = [
        piece(token.decode("latin-1").translate(characters), -rank, NORMAL)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(piece("<unk>", 0.0, UNKNOWN))
    trainer = _number(3, BPE) + _number(40, len(tokens))
    # Identity: no dummy prefix, white space neither removed nor escaped.
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> UnitCache:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pattern, characters = regex.compile(SPLIT_PATTERN), byte_characters()

    def encode_word(word: str) -> bytes:
        mapped = word.encode().decode("latin-1").translate(characters)
        ids = processor.encode(mapped)
        return struct.pack(f"<{len(ids)}I", *ids)

    return unit_encoder(encode_word, pattern.findall)


@functools.lru_cache(maxsize=2)
def _token_bytes(model: bytes) -> list[bytes]:
    """Bytes of each piece, read back from the model; the unknown piece has none."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    value = {c: b for b, c in enumerate(byte_characters())}
    size = processor.get_piece_size()
    return [bytes(value[c] for c in processor.id_to_piece(i)) for i in range(size - 1)] + [b""]


def load_model(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Serialised model of a rank file; the folder defaults to ``TOKENIZER_DIR``."""
    return serialise_model(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``token_ids``.

    ``token_ids`` is binary, little-endian unsigned 32-bit. Null and empty texts
    have no ids. Repeated rows are encoded each, other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            ids = [encoder.encode_text(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "token_ids"]
            )

    slim = docs.select("doc_id", "text")
    return slim.mapInArrow(run, f"doc_id {_type(docs)}, token_ids binary")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The bytes that each row's ``token_ids`` stand for, as ``decoded``.

    Keeps ``doc_id`` and ``token_ids``. Rows without ids decode to no bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(model).__getitem__
        for batch in batches:
            texts = [
                b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))
                for ids in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary())],
                ["doc_id", "token_ids", "decoded"],
            )

    schema = f"doc_id {_type(encoded)}, token_ids binary, decoded binary"
    return encoded.select("doc_id", "token_ids").mapInArrow(run, schema)


def _type(frame: DataFrame) -> str:
    return frame.schema["doc_id"].dataType.simpleString()
