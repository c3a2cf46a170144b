"""A table kept by a stream, whose batches are merged as they add up.

Folder n holds what the batches after n - (lowest bit of n) up to n have brought: folder 4 holds
the batches 1 to 4, folder 6 the batches 5 and 6.  So n batches are read from
at most log2(n) folders, and a row is rewritten as seldom.  Only finished
folders are read and none is changed, so a reader sees whole batches whatever is being written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PREFIX = "upto-"


def located(spark: SparkSession, path: str):
    """``path`` and its file system as Spark sees them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


class MergedBatches:
    """``merge`` turns the rows of several batches into the rows of one, in any order and grouping."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.merge = spark, path, merge
        self._written: set[int] = set()
        self._replaced: list[int] = []

    def _folder(self, n: int) -> str:
        return f"{self.path}/{PREFIX}{n}"

    def _finished(self, n: int) -> bool:
        found, files = located(self.spark, f"{self._folder(n)}/_SUCCESS")
        return files.exists(found)

    @staticmethod
    def _folders(n: int, after: int = 0) -> list[int]:
        """The folders that hold the batches after ``after`` up to ``n``."""
        found = []
        while n > after:
            found.append(n)
            n -= n & -n
        return found

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Adds a batch once: one that is repeated after a stop changes nothing.

        Its rows are merged here, together with the earlier ones that they join.
        """
        n = batch_id + 1
        if self._finished(n):
            return
        earlier = self._folders(n - 1, n - (n & -n))
        if earlier:
            batch = batch.unionByName(self.spark.read.schema(batch.schema).parquet(*map(self._folder, earlier)))
        self.merge(batch).write.mode("overwrite").parquet(self._folder(n))
        self._written.add(n)
        # who began to read before this batch may still need what it replaces, but not what the one before replaced
        for old in self._replaced:
            found, files = located(self.spark, self._folder(old))
            files.delete(found, True)
        self._replaced = [m for m in earlier if m in self._written]

    def read(self) -> DataFrame:
        """The merged rows of all finished batches."""
        found, files = located(self.spark, self.path)
        names = [f.getPath().getName() for f in files.listStatus(found)]
        numbers = sorted((int(n.removeprefix(PREFIX)) for n in names if n.startswith(PREFIX)), reverse=True)
        newest = next(n for n in numbers if self._finished(n))
        folders = self._folders(newest)
        rows = self.spark.read.parquet(*map(self._folder, folders))
        return self.merge(rows) if len(folders) > 1 else rows  # a folder's rows are merged already
