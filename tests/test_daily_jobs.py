"""A day's jobs that build on each other, on a copy of the smallest tables."""

import shutil

import pytest
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.operators import model as model_ops
from cardsentry.plans import jobs, reports, runs
from cardsentry.sources.messages import decode_messages, decode_payload
from cardsentry.sources.tables import TableStore, read_table
from cardsentry.streaming import scorer


@pytest.fixture(scope="module")
def day(spark, sf0001, tmp_path_factory):
    """The tables and a registry with a small model in service."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("transactions", "predictions", "txn_messages", "csv_landing", "training_runs"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    model, _ = model_ops.fit(read_table(spark, folder, "transactions"), {"n_estimators": 2, "max_depth": 2})
    return folder, model


def test_backlog_and_stream_write_one_log_without_shared_ids(spark, day, tmp_path):
    folder, model = day
    store = TableStore(spark, folder, str(tmp_path / "store"))
    messages = read_table(spark, folder, "txn_messages")
    batch = lambda part: decode_payload(messages.where(F.pmod("msg_offset", F.lit(2)) == part))
    scorer.handle_batch(batch(0), 0, store, model, "stream", 0.5, "scorer")
    jobs.score_backlog(spark, store, model, "backlog", limit=30)
    scorer.handle_batch(batch(1), 1, store, model, "stream", 0.5, "scorer")
    jobs.score_backlog(spark, store, model, "backlog")
    log = store.read("predictions")
    assert log.groupBy("id").count().where("count > 1").count() == 0
    added = store.side("predictions")
    assert added.groupBy("transaction_id").count().where("count > 1").count() == 0
    assert {r["model_version"] for r in added.select("model_version").distinct().collect()} == {"stream", "backlog"}


def test_day_scores_stored_and_loaded_rows_once(spark, day, tmp_path):
    folder, model = day
    store = TableStore(spark, folder, str(tmp_path / "store"))
    registry = model_ops.ModelRegistry(spark, str(tmp_path / "models"))
    landing = read_table(spark, folder, "csv_landing")
    out = jobs.daily_cycle(spark, store, registry, landing, model, "v").persist()
    waiting = read_table(spark, folder, "transactions").join(
        read_table(spark, folder, "predictions").selectExpr("transaction_id AS id"), "id", "left_anti")
    scorable = "not coalesce(velocity_score = -1, false)"
    assert out.where("source_file is null").count() == waiting.where(scorable).count()
    loaded = store.side("transactions").where(scorable).select("source_file", "line_no")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, out.where("line_no is not null").select("source_file", "line_no").collect()))
    assert jobs.daily_cycle(spark, store, registry, landing, model, "v").count() == 0


def test_only_a_better_model_is_promoted(spark, day, tmp_path):
    folder, model = day
    store = TableStore(spark, folder, str(tmp_path / "store"))
    registry = model_ops.ModelRegistry(spark, str(tmp_path / "models"))
    registry.save(model, jobs.MODEL_NAME, "old", {})
    registry.promote(jobs.MODEL_NAME, "old")
    for params in ({"n_estimators": 1, "max_depth": 1, "learning_rate": 0.0}, {"n_estimators": 30, "max_depth": 3}):
        before = registry.version_of(jobs.MODEL_NAME)
        rows = {r["role"]: r for r in jobs.promote_model(spark, store, registry, params).collect()}
        better = rows["candidate"]["roc_auc"] > rows["current"]["roc_auc"]
        assert rows["current"]["model_version"] == before and rows["candidate"]["in_service"] == better != rows["current"]["in_service"]
        assert registry.version_of(jobs.MODEL_NAME) == rows["candidate" if better else "current"]["model_version"]
    history = runs.training_runs_history(spark, folder, str(tmp_path / "store"))
    assert history.count() == read_table(spark, folder, "training_runs").count() + 2
    assert [r["roc_auc"] for r in history.limit(1).collect()] == [rows["candidate"]["roc_auc"]]


def test_unscored_transactions_have_a_reason(spark, day):
    folder, _ = day
    transactions, sent = read_table(spark, folder, "transactions"), read_table(spark, folder, "txn_messages")
    by_id = {}
    for r in decode_messages(sent).collect():
        if r["id"] is not None:
            by_id.setdefault(r["id"], []).append((r["produced_at"], r["error"] is None and r["velocity_score"] != -1))
    scored = {r[0] for r in read_table(spark, folder, "predictions").select("transaction_id").collect()}
    want = {}
    for (i,) in transactions.select("id").collect():
        if i not in scored:
            times, fine = zip(*by_id[i]) if i in by_id else ((), ())
            state = "waiting" if any(fine) else "rejected" if fine else "never_sent"
            want[i] = (len(times), min(times, default=None), max(times, default=None), state)
    got = reports.missed_by_stream(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
