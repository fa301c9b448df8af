"""Licence scan by digests of canonical texts.

Texts that differ only in case, punctuation, line breaks, copyright lines or
British and American spelling have one canonical form. Its digest is looked up
among the digests of known licence texts, for the document as a whole and for
each of its lines, so that a page which is a licence and a page that ends in a
licence notice are both found. A licence is never matched in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.license_texts import known_texts

MAX_KNOWN = 20_000  # digests that are broadcast
# A line that names an owner; "copyright notice" at the start of a wrapped line is none.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n©(]*"
    r"(?:copyright\b(?=[^\n]*(?:\d{4}|\(c\)|©))|\(c\)\s*(?:copyright|\d{4})|©|all rights reserved)[^\n]*$"
)
# Spellings that count as equal: pattern and common form, on lower-case text.
SPELLINGS = [
    (r"licence", "license"),
    (r"is(?=e[ds]?\b|ing\b|ation)", "iz"),
    (r"our(?=s?\b|able)", "or"),
    (r"ll(?=ed\b|ing\b)", "l"),
    (r"judgement|acknowledgement", "judgment"),
    (r"acknowledgment", "judgment"),
]


def canonical_lines(text: Column) -> Column:
    """Canonical text with its line breaks; '' for null."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    for pattern, common in SPELLINGS:
        out = F.regexp_replace(out, pattern, common)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def _digest(text: Column) -> Column:
    """SHA-256 of the text without surplus white space; null if nothing is left."""
    words = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.when(words != "", F.sha2(words, 256))


def known_digests(licenses: DataFrame) -> DataFrame:
    """``digest`` and ``license_id`` of (license_id, text) rows, ties to the first identifier."""
    digests = licenses.select("license_id", _digest(canonical_lines(F.col("text"))).alias("digest"))
    return digests.where("digest is not null").groupBy("digest").agg(F.min("license_id").alias("license_id"))


def scan(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text_digest``, ``license_id``, ``notices``.

    ``license_id`` is set where the whole text is a known licence. ``notices``
    lists, in order, the licences that single lines name. Null, empty and
    punctuation-only texts have a null digest and match nothing. Rows without an id and rows
    that repeat one are told apart by their place in the table, which must be the same when a
    lost task is repeated, as it is for files. ``licenses`` (license_id, text) replaces the
    built-in texts.
    """
    spark = docs.sparkSession
    if licenses is None:
        licenses = spark.createDataFrame(known_texts(), "license_id string, text string")
    known = known_digests(licenses)
    if known.limit(MAX_KNOWN + 1).count() <= MAX_KNOWN:
        known = F.broadcast(known)
    lines = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), canonical_lines(F.col("text")).alias("lines"))
    units = lines.select(
        "row", "doc_id",
        F.posexplode(F.concat(F.array("lines"), F.split("lines", "\n"))).alias("unit", "content"),
    ).select("row", "doc_id", (F.col("unit") == 0).alias("whole"), _digest(F.col("content")).alias("digest"))
    found = units.join(known, "digest", "left")
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
        F.max(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"),
    ).drop("row")
