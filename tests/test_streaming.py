"""The stream scorer and running statistics on a copy of the smallest tables."""

import shutil

import pytest
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.operators import model as model_ops
from cardsentry.sources import messages
from cardsentry.sources.tables import TableStore, read_table, stream_source
from cardsentry.streaming import publisher, scorer


@pytest.fixture(scope="module")
def setup(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("transactions", "predictions", "txn_messages"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    tx = read_table(spark, folder, "transactions")
    model, _ = model_ops.fit(tx, {"n_estimators": 3, "max_depth": 3})
    return folder, model


def run(spark, folder, model, store, checkpoint):
    source = stream_source(spark, folder, "txn_messages", schema.MESSAGES)
    scorer.start_scorer(source, store, model, "test", checkpoint).awaitTermination()


def test_stream_scores_each_new_transaction_once_across_restarts(spark, setup, tmp_path):
    folder, model = setup
    store = TableStore(spark, folder, str(tmp_path / "store"))
    run(spark, folder, model, store, str(tmp_path / "ck1"))
    first = scorer.stream_output(store, "predictions", "scorer").count()
    run(spark, folder, model, store, str(tmp_path / "ck1"))
    run(spark, folder, model, store, str(tmp_path / "ck2"))
    out = scorer.stream_output(store, "predictions", "scorer")
    assert out.count() == first
    assert out.select("transaction_id").distinct().count() == first

    decoded = messages.decode_messages(read_table(spark, folder, "txn_messages"))
    valid = decoded.where("error IS NULL AND NOT coalesce(velocity_score = -1, false)").select("id").distinct()
    scored_before = read_table(spark, folder, "predictions").select(F.col("transaction_id").alias("id"))
    expected = valid.join(scored_before, "id", "left_anti")
    assert sorted(r["id"] for r in expected.collect()) == sorted(r["transaction_id"] for r in out.collect())
    assert 9000000001 not in {r["transaction_id"] for r in out.collect()}

    dead = store.side(scorer.DEAD_LETTERS)
    assert dead.count() == dead.select("topic_partition", "msg_offset").distinct().count()
    alerts = store.side(scorer.ALERTS)
    assert alerts.count() == out.where("predicted_fraud").count()


def test_stream_prediction_ids_are_new_and_distinct(spark, setup, tmp_path):
    folder, model = setup
    store = TableStore(spark, folder, str(tmp_path / "store"))
    run(spark, folder, model, store, str(tmp_path / "ck"))
    out = store.side("predictions").where(F.col("part").startswith("scorer"))
    before = read_table(spark, folder, "predictions").agg(F.max("id")).collect()[0][0]
    ids = [r["id"] for r in out.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > before


def test_bounded_batches_score_the_same_rows(spark, setup, tmp_path):
    folder, model = setup
    msgs = read_table(spark, folder, "txn_messages")
    src = str(tmp_path / "src")
    msgs.repartition(4).write.parquet(f"{src}/txn_messages.parquet")
    store = TableStore(spark, folder, str(tmp_path / "store"))
    source = stream_source(spark, src, "txn_messages", schema.MESSAGES, max_files_per_trigger=1)
    scorer.start_scorer(source, store, model, "test", str(tmp_path / "ck")).awaitTermination()
    out = scorer.stream_output(store, "predictions", "scorer")
    ids = [r["transaction_id"] for r in out.collect()]
    assert len(ids) == len(set(ids))
    one_batch = TableStore(spark, folder, str(tmp_path / "store1"))
    run(spark, folder, model, one_batch, str(tmp_path / "ck1"))
    assert sorted(ids) == sorted(r["transaction_id"] for r in scorer.stream_output(one_batch, "predictions", "scorer").collect())
    assert store.side("predictions").select("part").distinct().count() >= 2


def test_each_poll_sends_what_is_unscored_by_then(spark, setup, tmp_path):
    folder, _ = setup
    store = TableStore(spark, None, str(tmp_path))
    rows = read_table(spark, folder, "transactions").orderBy("id").limit(3)
    first, second, third = [r["id"] for r in rows.collect()]
    store.append("transactions", rows)

    def score(transaction_id):
        one = read_table(spark, folder, "predictions").limit(1)
        store.append("predictions", one.withColumn("transaction_id", F.lit(transaction_id)))

    score(first)
    publisher.publish_unscored(store, 0)
    score(second)
    publisher.publish_unscored(store, 1)
    sent = store.side("outbox").select("part", "transaction_id").collect()
    assert sorted(map(tuple, sent)) == [
        ("publisher-0000000000", second), ("publisher-0000000000", third), ("publisher-0000000001", third)
    ]
