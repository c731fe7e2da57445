"""A keyed result table that stays compact while a stream writes it and others read it.

``<table>/epochs/<n>`` holds the rows that batch ``n`` changed, and ``<table>/merged/<n>-<id>`` the current
rows of all batches up to ``n``. Readers take the newest finished merge and the batches after it, and of each
key the latest row, so they find every total once before, during and after a merge. A merge only reads batches
that are committed and writes a folder of its own. If it is cut off, the folder is not marked as finished and
nobody reads it.

A folder that a merge has replaced is deleted after the next merge, so readers that began before have time to
finish, and only by the run that made it. Folders of earlier runs stay and are not read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches after which their results are merged.
MERGE_EVERY = 10


class MergedTable:
    """The table in a folder, with its key columns and a DDL ``schema`` of keys and values."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str, merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.keys, self.schema, self.merge_every = spark, path, list(keys), schema, merge_every
        self._pool = ThreadPoolExecutor(1)
        self._merging: Future | None = None
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        """Store the changed rows of a batch; a batch that is repeated after a failure replaces its own.
        Now and then this starts a merge of the batches before it, which runs beside the stream."""
        target = f"{self.path}/epochs/{epoch}"
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(target)
        self._made.add(target)
        if self._merging is None or self._merging.done():
            self.wait()
            if epoch - self._newest_merge()[0] > self.merge_every:
                self._merging = self._pool.submit(self.merge, epoch - 1)

    def merge(self, upto: int) -> None:
        """Write the current rows of all batches up to ``upto``, which must be committed."""
        sources = self._sources(upto)
        target = f"{self.path}/merged/{upto}-{uuid4().hex}"
        self._latest(sources).write.parquet(target)
        self._made.add(target)
        for folder in self._replaced:
            path, files = self._files(folder)
            files.delete(path, True)
        self._replaced = [folder for folder in sources if folder in self._made]
        self._made -= set(self._replaced)

    def wait(self) -> None:
        """Wait for a running merge, and raise its error if it failed."""
        if self._merging is not None:
            self._merging.result()

    def read(self) -> DataFrame:
        """The current rows."""
        return self._latest(self._sources()).drop("epoch")

    def _latest(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, epoch long"
        if not folders:
            return self.spark.createDataFrame([], schema)
        versions = self.spark.read.schema(schema).parquet(*folders)
        values = [c for c in versions.columns if c not in self.keys]
        return (versions.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "epoch").alias("row"))
                .select(*self.keys, "row.*"))

    def _sources(self, upto: int | None = None) -> list[str]:
        """The folders that hold all current rows, up to a batch or to the last."""
        merged, folder = self._newest_merge()
        epochs = sorted(int(name) for name in self._finished("epochs"))
        later = [f"{self.path}/epochs/{n}" for n in epochs if n > merged and (upto is None or n <= upto)]
        return ([folder] if folder else []) + later

    def _newest_merge(self) -> tuple[int, str | None]:
        found = [(int(re.match(r"\d+", name)[0]), f"{self.path}/merged/{name}") for name in self._finished("merged")]
        return max(found, default=(-1, None))

    def _files(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _finished(self, kind: str) -> list[str]:
        """Names of the folders whose writing came to its end."""
        path, files = self._files(f"{self.path}/{kind}")
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return [name for name in names if files.exists(self._files(f"{self.path}/{kind}/{name}/_SUCCESS")[0])]
