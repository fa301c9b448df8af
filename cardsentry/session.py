"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# handling, Arrow for the few Python stages, and Bloom filters of fixed size that
# keep rows without a partner out of a join's shuffle.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "32MB",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1GB",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (UTC, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables, model artifacts and stream checkpoints under it so
    that lost executors and restarted drivers find them again.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jsc_dir.get() if jsc_dir.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas and Arrow stages).

    The package is zipped in a temporary folder of the Spark driver, from where
    Spark serves it to every executor. Once per session.
    """
    if spark.conf.get("spark.cardsentry.shipped", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cardsentry-"), "cardsentry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.cardsentry.shipped", "true")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly into the shared checkpoint folder and read it back.

    Used where one evaluation must feed several reads (sampled range bounds,
    row numbering); a lost executor then recovers the rows from the folder.
    """
    spark = df.sparkSession
    jsc = spark.sparkContext._jsc.sc()
    if jsc.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
