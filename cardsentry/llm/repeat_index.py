"""Removal of repeated text from batches of documents that arrive one after another.

Each batch gets its own sorted array of suffix entries, which is merge-scanned against
the arrays of earlier batches. Those lie in levels: a level of order ``k`` holds
``2**k`` batches, and two levels of one order are merged into one of the next. With
``n`` batches there are at most ``log2(n) + 1`` levels, and an entry is rewritten as
often at most.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.repeats import ENTRY, WHOLE, cut_places, find_repeats, number_copies, sorted_entries
from cardsentry.sources.tables import path_exists


class RepeatIndex:
    """The levels under ``root``, a folder that every executor can reach.

    A record for each added batch names the levels that hold after it, so a run that
    breaks off leaves the index as it was. Merged levels are not deleted. Batches must
    be added one at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def levels(self) -> tuple[int, list[tuple[int, str]]]:
        """How many batches were added, and order and folder name of each level."""
        if not path_exists(self.spark, f"{self.root}/records"):
            return 0, []
        records = self.spark.read.schema("batches int, levels array<struct<order: int, name: string>>")
        last = records.json(f"{self.root}/records/*").orderBy(F.desc("batches")).first()
        return (last["batches"], [(level["order"], level["name"]) for level in last["levels"]]) if last else (0, [])

    def _entries(self, name: str) -> DataFrame:
        return self.spark.read.schema(ENTRY).parquet(f"{self.root}/levels/{name}")

    def _write(self, entries: DataFrame) -> str:
        name = uuid.uuid4().hex
        entries.repartitionByRange("key", "content").sortWithinPartitions("key", "content").write.parquet(
            f"{self.root}/levels/{name}"
        )
        return name

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch; returns what :func:`repeats.remove_repeats` does, for its documents.

        Text that occurs in an earlier batch, or earlier in this one, is removed. Ids must
        be larger than those of earlier batches. An empty batch gives no rows.
        """
        batches, levels = self.levels()
        texts = f"{self.root}/texts"
        rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        number_copies(rows).write.parquet(f"{texts}/{(name := uuid.uuid4().hex)}")
        batch = self.spark.read.parquet(f"{texts}/{name}")
        new = self._write(sorted_entries(batch))
        entries = self._entries(new)
        # Only entries that share a key with the batch can match it.
        keys = entries.select("key").distinct()
        known = [self._entries(level).where(F.col("kind") != WHOLE).join(keys, "key", "left_semi") for _, level in levels]
        everything = self.spark.read.schema(batch.schema).parquet(f"{texts}/*")
        found = find_repeats(everything, reduce(DataFrame.unionByName, known, entries))
        self._record(batches + 1, [*levels, (0, new)])
        return cut_places(batch, found)

    def _record(self, batches: int, levels: list[tuple[int, str]]) -> None:
        """Merge levels of one order, smallest first, and note which levels hold."""
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (order, a), (_, b) = levels[-2:]
            merged = self._entries(a).unionByName(self._entries(b)).where(F.col("kind") != WHOLE)
            levels = [*levels[:-2], (order + 1, self._write(merged))]
        row = self.spark.createDataFrame([(batches, levels)], "batches int, levels array<struct<order: int, name: string>>")
        row.coalesce(1).write.json(f"{self.root}/records/{batches:08d}")
