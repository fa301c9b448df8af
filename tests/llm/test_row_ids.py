"""Rows that repeat an id, or have none, lose no text that stands nowhere else."""

import collections
import hashlib
import os
import tempfile

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from cardsentry.llm import license_scan, queries, repeats, sharding
from cardsentry.llm.license_texts import LICENSE_TEXTS
from cardsentry.llm.repeat_index import RepeatIndex
from tests.llm.odd_texts import frame

# Made up for the tests; each is longer than the shortest passage that counts as repeated.
A, B, C = (" ".join(f"{name}{i}" for i in range(40)) for name in ("river", "stone", "amber"))
ROWS = [(1, A), (2, B), (2, B), (2, B), (3, C + " " + B), (4, None), (4, None)]


def texts(rows):
    return sorted((r["doc_id"], r["text"]) for r in rows.where("text is not null").collect())


def kept(found):
    return collections.Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in found.collect())


def test_the_first_of_repeated_rows_keeps_its_text(spark):
    docs = frame(spark, ROWS)
    want = collections.Counter([(1, A), (2, B), (2, ""), (2, ""), (3, C + " "), (4, ""), (4, "")])
    assert kept(repeats.remove_repeats(docs)) == want
    assert kept(RepeatIndex(spark, tempfile.mkdtemp() + "/index").add(docs)) == want


def test_stages_keep_a_repeated_row_once(spark):
    docs = frame(spark, ROWS).withColumn("n_chars", F.length("text"))
    want = [(1, A), (2, B), (3, C + " ")]
    assert texts(corpus_pipeline.cut_repeated_passages(spark, docs, "")) == want
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert texts(once) == [(1, A), (2, B), (3, C + " " + B)]
    cut = corpus_pipeline.cut_repeated_passages(spark, once, "")
    assert texts(cut) == want and cut.where("n_chars <> length(text)").isEmpty()


NO_ID = [(1, A), (None, A), (None, A), (None, B), (2, B), (3, B), (None, None)]


@pytest.fixture(scope="module")
def folder(spark):
    """Documents of which some have no id, with labels for the others."""
    path = tempfile.mkdtemp()
    frame(spark, NO_ID).withColumn("n_chars", F.length("text")).write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 0, 0)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_rows_without_an_id_are_groups_of_their_own(spark, folder):
    groups = queries.group_near_duplicates(spark, folder).select("doc_id", "component_id", "kept").collect()
    assert collections.Counter(map(tuple, groups)) == {(None, None, True): 4, (1, 1, True): 1, (2, 2, True): 1, (3, 2, False): 1}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    cut = queries.cut_repeats(spark, folder).select("doc_id", "kept_sha256").collect()
    want = [(1, A), (None, A), (None, A), (None, B), (2, B), (3, ""), (None, "")]
    assert collections.Counter(map(tuple, cut)) == collections.Counter((i, digest(t)) for i, t in want)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_pass_rows_without_an_id_on(spark, folder, name, stage):
    if name == "token ids" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = stage(spark, queries.documents(spark, folder), folder).where("doc_id is null")
    if name == "token ids":
        assert rows.count() == 4
    else:
        assert collections.Counter(r["text"] for r in rows.collect()) == {A: 2, B: 1, None: 1}


def test_every_row_has_its_own_license_result(spark):
    mit = dict(LICENSE_TEXTS[:5])["MIT"]
    rows = [(None, mit), (None, "plain"), (None, None), (5, mit), (5, "under the mit license"), (5, mit)]
    got = license_scan.scan(frame(spark, rows)).collect()
    assert collections.Counter((r["doc_id"], r["license_id"]) for r in got) == {
        (None, "MIT"): 1, (None, None): 2, (5, "MIT"): 2, (5, None): 1
    }
    assert license_scan.scan(frame(spark, rows).where("doc_id < 0")).count() == 0


def test_a_dominant_text_leaves_no_shard_empty(spark):
    # Hashes decide the order, so the large text stands somewhere among the small ones.
    rows = [(i, f"{i:04d}" * 250) for i in range(200)] + [(1000, "x" * 100_000)]
    load = collections.Counter()
    for r in sharding.assign(frame(spark, rows)).collect():
        load[r["shard"]] += r["size"]
    small = sorted(load.values())[:-1]
    assert len(load) == 8 and max(load.values()) == 100_001 and max(small) <= 2 * min(small)
