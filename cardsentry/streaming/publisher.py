"""Publish unscored transactions to the transaction topic as JSON messages.

A stream sets the times of the polls. Each poll reads both tables anew and sends
every transaction that has no score yet, also those sent before: rows scored in
between are left out. Messages are JSON with every key kept, and go to Kafka (no
message key) or to a message folder, one part per poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators.windows import unscored_transactions
from cardsentry.sources import messages
from cardsentry.sources.tables import TableStore

TOPIC = "transactions"


def publish_unscored(store: TableStore, poll: int, kafka: dict | None = None, name: str = "publisher") -> None:
    """Send all transactions that have no score at this moment."""
    pending = unscored_transactions(store.read("transactions"), store.read("predictions"))
    encoded = messages.encode_rows(pending, key="transaction_id")
    if kafka:
        (
            encoded.selectExpr("payload AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka["bootstrap_servers"])
            .option("kafka.acks", "all")
            .option("kafka.retries", "3")
            .option("topic", kafka.get("topic", TOPIC))
            .save()
        )
    else:
        store.write_side("outbox", encoded, part=f"{name}-{poll:010d}")


def start_publisher(
    store: TableStore,
    checkpoint: str,
    trigger: dict | None = None,
    kafka: dict | None = None,
    name: str = "publisher",
    polls: DataFrame | None = None,
) -> StreamingQuery:
    """Start publishing; ``trigger`` defaults to polling every 10 seconds.

    ``polls`` is a stream whose micro-batches start the polls, by default a clock.
    """
    polls = polls if polls is not None else store.spark.readStream.format("rate").load()
    writer = polls.writeStream.foreachBatch(
        lambda _, poll: publish_unscored(store, poll, kafka, name)
    ).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
