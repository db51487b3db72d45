"""A table that grows with every micro-batch, kept as what each batch adds.

Batch ``n`` reads the table as batch ``n - 1`` left it, and writes its own additions to a folder named by its id. Every
``every`` batches, all additions so far are merged into one version, so that a read touches one merged version and a few
additions, however old the stream. A retried batch reads what it read before and replaces what it wrote before; a
restarted stream finds its place by the batch id alone.

What a merged version holds is removed once the next batch has started, since no batch needs it any more. Only
folders that this run has written are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 20


class GrowingTable:
    """Additions by batch under ``root``; ``merge`` combines additions and must be associative."""

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 start: DataFrame | None = None, every: int = MERGE_EVERY) -> None:
        self.spark, self.root, self.schema, self.merge, self.start, self.every = spark, root, schema, merge, start, every
        self.written: dict[str, int] = {}  # folders of this run, with their batch

    def before(self, batch_id: int) -> DataFrame:
        """The table before a batch."""
        merged = batch_id // self.every * self.every - 1  # the last batch with a merged version
        paths = [f"{self.root}/added/batch_id={i}" for i in range(merged + 1, batch_id)]
        if merged >= 0:
            paths.append(f"{self.root}/merged/batch_id={merged}")
        stored = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        if merged < 0 and self.start is not None:
            stored = stored.unionByName(self.start)
        return self.merge(stored)

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Store what a batch adds."""
        self._write(batch_id, rows, f"{self.root}/added/batch_id={batch_id}")
        if (batch_id + 1) % self.every == 0:
            added = self.spark.read.schema(self.schema).parquet(f"{self.root}/added/batch_id={batch_id}")
            self._write(batch_id, self.merge(self.before(batch_id).unionByName(added)), f"{self.root}/merged/batch_id={batch_id}")
        elif batch_id % self.every == 0:
            current = f"{self.root}/merged/batch_id={batch_id - 1}"
            self._remove([path for path, i in self.written.items() if i < batch_id and path != current])

    def _write(self, batch_id: int, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        self.written[path] = batch_id

    def _remove(self, paths: list[str]) -> None:
        context = self.spark.sparkContext
        for path in paths:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
            del self.written[path]
