"""Parquet tables, read by name from a folder, and an append-only table store."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry import schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def conform(df: DataFrame, struct: T.StructType) -> DataFrame:
    """Select and cast to a fixed schema, by column name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, none if it is not there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return [name for name in names if not name.startswith((".", "_"))]


def _create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it is there already. Of several callers one succeeds."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getUri().getScheme() == "file":  # here Hadoop looks first and creates then
        files.mkdirs(at.getParent())
        return jvm.java.io.File(at.toUri().getPath()).createNewFile()
    try:
        files.create(at, False).close()
    except Py4JJavaError:
        if not files.exists(at):
            raise
        return False
    return True


def stream_source(
    spark: SparkSession, folder: str, name: str, struct: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file-stream reader over one table of the folder, with an explicit schema.

    The table is ``<folder>/<name>.parquet``: a folder of Parquet files (new
    files are picked up as they land) or a single file. ``max_files_per_trigger``
    bounds each micro-batch.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


ID_RANGE = 1 << 32  # ids that a writer claims at once


class TableStore:
    """Append-only tables: a read-only seed snapshot plus rows appended by jobs.

    ``seed`` is the folder holding the snapshot Parquet files (``<name>.parquet``);
    ``root`` is a writable folder where appended rows land as ``<root>/<name>/``.
    Reading a table unions both, so jobs never rewrite the snapshot.
    """

    SCHEMAS = {
        "transactions": schema.TRANSACTIONS,
        "predictions": schema.PREDICTIONS,
        "drift_reports": schema.DRIFT_REPORTS,
        "training_runs": schema.TRAINING_RUNS,
    }

    def __init__(self, spark: SparkSession, seed: str | None, root: str):
        self.spark = spark
        self.seed = seed
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def read(self, name: str) -> DataFrame:
        struct = self.SCHEMAS.get(name)
        parts = []
        if self.seed and self._exists(table_path(self.seed, name)):
            parts.append(read_table(self.spark, self.seed, name))
        appended = self.path(name)
        if self._exists(appended):
            parts.append(self.spark.read.parquet(appended))
        if not parts:
            if struct is None:
                raise FileNotFoundError(name)
            return self.spark.createDataFrame([], struct)
        if struct is not None:
            parts = [conform(p, struct) for p in parts]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, name: str, df: DataFrame, part: str | None = None) -> str:
        """Append ``df`` as the part ``part`` of table ``name``.

        Each part is its own folder written in overwrite mode, so re-running
        the same part (a retried stream batch) replaces it instead of adding
        rows twice. Without ``part`` a fresh token is used.
        """
        struct = self.SCHEMAS.get(name)
        if struct is not None:
            df = conform(df, struct)
        part = part or new_part()
        df.write.mode("overwrite").parquet(f"{self.path(name)}/part={part}")
        return part

    def write_side(self, name: str, df: DataFrame, part: str | None = None) -> None:
        """Append to a side table (quarantine, rejects, alerts) under the store."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/part={part or new_part()}")

    def side(self, name: str, exclude_part: str | None = None) -> DataFrame:
        """A side table with its ``part`` column; rows of ``exclude_part`` left out."""
        df = self.spark.read.parquet(self.path(name))
        if exclude_part is not None:
            df = df.where(F.col("part") != F.lit(exclude_part))
        return df

    def has(self, name: str) -> bool:
        return self._exists(self.path(name))

    def claim_ids(self, name: str, count: int) -> int:
        """A number after which the next ``count`` ids of the table are the caller's alone.

        Every writer claims ranges of ids, each by creating a file that no other writer can
        create as well. Stream and batch jobs can therefore append at the same time. The
        ranges lie above the ids of the snapshot, which never change; unused ids are left out.
        """
        first = 0
        if self.seed and self._exists(table_path(self.seed, name)):
            key = self.SCHEMAS[name].fieldNames()[0]
            first = (read_table(self.spark, self.seed, name).agg(F.max(key)).first()[0] or 0) // ID_RANGE + 1
        folder = f"{self.root}/_claimed_ids/{name}"
        start = end = max([first, *(int(number) + 1 for number in _file_names(self.spark, folder))])
        while (end - start) * ID_RANGE < max(1, count):
            end += 1
            if not _create_new(self.spark, f"{folder}/{end - 1}"):
                start = end  # another writer was faster; go on behind its range
        return start * ID_RANGE


def new_part() -> str:
    return "run-" + uuid.uuid4().hex[:12]


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table in parallel ranges of ``partition_column``.

    The bounds come from one ``min``/``max`` query; each of ``num_partitions``
    tasks then reads its own id range, so the scan is not a single connection.
    Needs the database's JDBC driver on the classpath.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
        properties=props,
    ).collect()[0]
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
        properties=props,
    )


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "transactions",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = 100_000,
) -> DataFrame:
    """The transaction topic as a stream with the message-table columns.

    ``maxOffsetsPerTrigger`` bounds each micro-batch, which keeps the
    scorer's per-batch lookups small. Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("produced_at"),
        F.col("value").cast("string").alias("payload"),
    )
