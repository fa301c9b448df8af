"""Streaming scorer over the transaction topic.

Each micro-batch is decoded with native expressions, split into scorable
messages and dead letters, deduplicated against everything already stored
(predictions by transaction id, dead letters by partition and offset), scored
with the loaded model and written as one part per batch id. A retried batch
overwrites its own part, and the stores themselves are the deduplication
state, so restarts from the checkpoint neither lose nor repeat rows.
"""

from __future__ import annotations

import logging
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry import schema
from cardsentry.functions.columns import clean_double
from cardsentry.operators import model as model_ops
from cardsentry.operators.prediction_stats import dense_ids
from cardsentry.sources import messages
from cardsentry.sources.tables import TableStore

log = logging.getLogger(__name__)

DEAD_LETTERS = "dead_letters"
ALERTS = "fraud_alerts"


def with_retry(action, attempts: int = 3, backoff: float = 1.0):
    """Run ``action`` up to ``attempts`` times with growing pauses."""
    for i in range(attempts):
        try:
            return action()
        except Exception:  # retried, then re-raised
            if i == attempts - 1:
                raise
            log.warning("write failed, retrying (%d/%d)", i + 1, attempts)
            time.sleep(backoff * (i + 1))


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: the decode error, or 'undefined_feature' for velocity -1."""
    undefined = F.coalesce(clean_double("velocity_score") == -1.0, F.lit(False))
    return decoded.withColumn(
        "reason",
        F.when(F.col("error").isNotNull(), F.col("error")).when(undefined, F.lit(messages.UNDEFINED_FEATURE)),
    )


def unscored_reasons(unscored: DataFrame, sent: DataFrame) -> DataFrame:
    """What became of the messages of each ``transaction_id``.

    ``state`` is 'never_sent', 'rejected' if every message is a dead letter, else 'waiting'.
    Deliveries of one offset count once; messages without a readable id belong to no transaction.
    """
    decoded = classify(messages.decode_messages(sent)).where("id is not null")
    found = decoded.groupBy(F.col("id").alias("transaction_id")).agg(
        F.count("*").alias("n_messages"), F.min("produced_at").alias("first_sent_at"), F.max("produced_at").alias("last_sent_at"),
        F.count_if(F.col("reason").isNull()).alias("scorable"),
    )
    state = F.when(F.col("n_messages").isNull(), "never_sent").when(F.col("scorable") == 0, "rejected").otherwise("waiting")
    return unscored.join(found, "transaction_id", "left").select(
        "transaction_id", F.coalesce("n_messages", F.lit(0)).alias("n_messages"), "first_sent_at", "last_sent_at", state.alias("state")
    )


def handle_batch(
    batch: DataFrame,
    batch_id: int,
    store: TableStore,
    model: PipelineModel,
    model_version: str,
    threshold: float,
    stream_name: str,
) -> None:
    part = f"{stream_name}-{batch_id:010d}"
    rows = classify(batch.dropDuplicates(["topic_partition", "msg_offset"])).persist()
    try:
        dead = rows.where(F.col("reason").isNotNull()).select(
            "topic_partition", "msg_offset", "produced_at", "payload", "reason"
        )
        if store.has(DEAD_LETTERS):
            keys = ["topic_partition", "msg_offset"]
            seen = store.side(DEAD_LETTERS, exclude_part=part).select(*keys).join(dead.select(*keys), keys, "left_semi")
            dead = dead.join(seen, keys, "left_anti")
        with_retry(lambda: store.write_side(DEAD_LETTERS, dead, part=part))

        valid = rows.where(F.col("reason").isNull()).dropDuplicates(["id"])
        stored = _predictions_without(store, part)
        # Look up only this batch's ids in the log: the semi join's right side is
        # the micro-batch (bounded by the trigger size), so adaptive execution can
        # broadcast it instead of shuffling the whole log every batch.
        batch_ids = valid.select("id")
        seen = stored.select(F.col("transaction_id").alias("id")).join(batch_ids, "id", "left_semi")
        fresh = valid.join(seen.distinct(), "id", "left_anti")
        records, _ = model_ops.score_records(model, fresh, threshold, model_version, None)
        records = records.persist()
        ids = store.claim_ids("predictions", records.count())
        appended = dense_ids(records, ids).select(*schema.PREDICTION_COLUMNS)
        with_retry(lambda: store.append("predictions", appended, part=part))
        alerts = records.where("predicted_fraud").select("transaction_id", "fraud_probability")
        with_retry(lambda: store.write_side(ALERTS, alerts, part=part))
        records.unpersist()
    finally:
        rows.unpersist()


def _predictions_without(store: TableStore, part: str) -> DataFrame:
    """Stored predictions (snapshot plus appended parts) except the given part."""
    full = store.read("predictions")
    if not store.has("predictions"):
        return full
    mine = store.side("predictions").where(F.col("part") == F.lit(part)).select("id")
    return full.join(mine, "id", "left_anti")


def start_scorer(
    messages_stream: DataFrame,
    store: TableStore,
    model: PipelineModel,
    model_version: str,
    checkpoint: str,
    threshold: float = 0.5,
    trigger: dict | None = None,
    stream_name: str = "scorer",
) -> StreamingQuery:
    """Start the scorer; ``trigger`` defaults to one pass over what is available.

    Each batch claims its own range of prediction ids, so other jobs may append to the
    log while the scorer runs.
    """
    decoded = messages.decode_payload(messages_stream)
    writer = decoded.writeStream.foreachBatch(
        lambda b, i: handle_batch(b, i, store, model, model_version, threshold, stream_name)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_output(store: TableStore, table: str, prefix: str) -> DataFrame:
    """Rows a stream named ``prefix`` wrote to ``table``."""
    if not store.has(table):
        return None
    return store.side(table).where(F.col("part").startswith(prefix)).drop("part")
