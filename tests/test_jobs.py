"""Jobs on a copy of the smallest tables: reruns add nothing, empty inputs write nothing."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import model as model_ops
from cardsentry.plans import jobs, runs
from cardsentry.sources.tables import TableStore, read_table


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("transactions", "predictions", "csv_landing", "score_requests"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    model, _ = model_ops.fit(read_table(spark, folder, "transactions"), {"n_estimators": 3, "max_depth": 3})
    return folder, model


def test_backlog_rerun_adds_nothing(spark, tables, tmp_path):
    folder, model = tables
    store = TableStore(spark, folder, str(tmp_path / "store"))
    first = jobs.score_backlog(spark, store, model, "v-test").count()
    unscored = read_table(spark, folder, "transactions").join(
        read_table(spark, folder, "predictions").select(F.col("transaction_id").alias("id")), "id", "left_anti")
    rejected = unscored.where("velocity_score = -1").count()
    assert first == unscored.count() - rejected
    before = store.read("predictions").count()
    assert jobs.score_backlog(spark, store, model, "v-test").count() == 0
    assert store.read("predictions").count() == before
    ids = [r["id"] for r in store.read("predictions").select("id").collect()]
    assert len(ids) == len(set(ids))


def test_csv_reload_loads_no_line_twice(spark, tables, tmp_path):
    folder, _ = tables
    store = TableStore(spark, folder, str(tmp_path / "store"))
    landing = read_table(spark, folder, "csv_landing")
    first = jobs.ingest_transactions_csv(spark, store, landing)
    n_first = first.count()
    assert n_first > 0
    assert first.select("source_file", "line_no").distinct().count() == n_first
    max_before = read_table(spark, folder, "transactions").agg(F.max("id")).collect()[0][0]
    assert first.agg(F.min("id")).collect()[0][0] > max_before
    total = store.read("transactions").count()
    assert jobs.ingest_transactions_csv(spark, store, landing).count() == 0
    assert store.read("transactions").count() == total
    assert store.side("quarantine").count() > 0


def test_empty_drift_window_writes_nothing(spark, tables, tmp_path):
    folder, _ = tables
    store = TableStore(spark, folder, str(tmp_path / "store"))
    out = jobs.monitor_drift(spark, store, as_of=dt.datetime(2030, 1, 1))
    assert out.count() == 0
    assert store.read("drift_reports").count() == 0


def test_request_table_scores_only_valid_rows(spark, tables):
    folder, model = tables
    out = jobs.score_request_table(read_table(spark, folder, "score_requests"), model).collect()
    assert len(out) == read_table(spark, folder, "score_requests").count()
    for r in out:
        assert r["accepted"] == (r["errors"] == [])
        assert (r["fraud_probability"] is None) == (not r["accepted"])
        assert r["threshold"] == 0.5


def test_validation_routes_rows(spark, tables, tmp_path):
    folder, _ = tables
    store = TableStore(spark, folder, str(tmp_path / "store"))
    tx = read_table(spark, folder, "transactions")
    checked = jobs.validate_and_route(store, tx)
    n_valid = checked.where("valid").count()
    assert store.side("valid_transactions").count() == n_valid
    assert store.side("rejected_transactions").count() == tx.count() - n_valid
    assert store.side("rejected_transactions").where("size(errors) = 0").count() == 0


def test_append_batch_gives_new_ids_and_skips_empty(spark, tables, tmp_path):
    folder, _ = tables
    store = TableStore(spark, folder, str(tmp_path / "store"))
    log = read_table(spark, folder, "predictions")
    out = jobs.append_prediction_batch(store, log.drop("id").limit(20))
    ids = [r["id"] for r in out.collect()]
    assert len(ids) == 20 == len(set(ids)) and min(ids) > log.agg(F.max("id")).collect()[0][0]
    assert out.where("predicted_at IS NULL").count() == 0
    empty = jobs.append_prediction_batch(store, log.drop("id").limit(0))
    assert empty.count() == 0 and store.read("predictions").count() == log.count() + 20


def test_jobs_with_one_state_build_on_each_other(spark, tables, tmp_path):
    folder, _ = tables
    state = str(tmp_path / "state")
    space = {"n_estimators": (2, 2, "int"), "max_depth": (2, 3, "int")}
    tuned = runs.tune_hyperparameters(spark, folder, 2, space, state=state).where("is_best").first()["params"]
    version = runs.train_fraud_model(spark, folder, state=state).first()["model_version"]
    registry = runs.registry_for(spark, folder, state)
    used = registry.meta(jobs.MODEL_NAME, version)["params"]
    assert {name: used[name] for name in tuned} == tuned
    scored = runs.score_backlog(spark, folder, state=state)
    assert {r["model_version"] for r in scored.collect()} == {version}
    rejects = TableStore(spark, folder, state).side("scoring_rejects").count()
    assert runs.score_backlog(spark, folder, state=state).count() == 0
    assert TableStore(spark, folder, state).side("scoring_rejects").count() == rejects
    better = runs.train_fraud_model(spark, folder, {"n_estimators": 2}, state=state).first()["model_version"]
    assert runs.production_model(spark, folder, state=state)[1] == better


def test_csv_files_load_once_into_a_state(spark, tables, tmp_path):
    folder, _ = tables
    # A made-up upload with its columns out of order.
    (tmp_path / "up.csv").write_text("is_fraud,transaction_amount\n1,12.5\n0,3\n")
    load = lambda: runs.ingest_transactions_csv(spark, folder, str(tmp_path / "up.csv"), str(tmp_path / "state"))
    assert sorted(r["transaction_amount"] for r in load().collect()) == [3.0, 12.5]
    assert load().count() == 0
