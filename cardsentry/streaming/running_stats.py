"""Running prediction statistics over the prediction log read as a stream.

Both are stateful streaming aggregations (the state store is checkpointed),
emitted in complete mode; each micro-batch publishes its full snapshot as
``<out>/batch=<id>`` and readers take the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators import prediction_stats as pred_ops


def _snapshot_writer(shaped: DataFrame, out_path: str, checkpoint: str, trigger: dict | None, post=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        frame = post(batch) if post else batch
        # A retried batch replaces only its own snapshot folder.
        frame.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id:010d}")

    writer = shaped.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_prediction_counts(predictions_stream: DataFrame, out_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Running count of predictions per outcome."""
    return _snapshot_writer(pred_ops.prediction_counts(predictions_stream), out_path, checkpoint, trigger)


def start_probability_histogram(predictions_stream: DataFrame, out_path: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Running cumulative score histogram (bucket counts, sum and count)."""
    totals = pred_ops.histogram_totals(predictions_stream)
    return _snapshot_writer(totals, out_path, checkpoint, trigger, post=pred_ops.histogram_rows)


def latest_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest published snapshot (all snapshots are a few rows each)."""
    snaps = spark.read.parquet(out_path)
    newest = snaps.agg(F.max("batch")).collect()[0][0]
    return snaps.where(F.col("batch") == F.lit(newest)).drop("batch")
