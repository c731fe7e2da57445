"""A keyed result table maintained by upserts from a streaming query.

Each micro-batch writes its changed rows to ``<table>/epoch=<id>``. The write
replaces that folder, so a batch that is replayed after a failure rewrites the same
rows instead of adding them twice. Readers take, for every key, the row of the
latest epoch. This is a merge-on-read table: writes never touch earlier batches,
and a reader's work grows with the number of changed rows, not with the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


def upsert_batch(batch: DataFrame, epoch_id: int, table: str) -> None:
    """Store one micro-batch of changed rows as the table's epoch ``epoch_id``."""
    batch.write.mode("overwrite").parquet(f"{table}/{EPOCH}={epoch_id}")


def read_upserts(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current rows of an upsert table: the latest version of every key.

    ``schema`` (a DDL string of keys and values) is used when nothing has been
    written yet, so an empty stream gives an empty table rather than an error.
    """
    try:
        versions = spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    values = [c for c in versions.columns if c not in set(keys) | {EPOCH}]
    latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row")
    return versions.groupBy(*keys).agg(latest).select(*keys, "_row.*")
