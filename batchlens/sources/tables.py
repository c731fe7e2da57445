"""A folder holding one Parquet table per name, and materialized intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.session import work_dir


class TableFolder:
    """Tables stored as ``<root>/<name>.parquet``.

    Reads are lazy, so each job's column pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def flights(self) -> DataFrame:
        return self.table("airline_ontime")

    def flows(self) -> DataFrame:
        return self.table("tcp_flows")

    def corpus(self) -> DataFrame:
        return self.table("corpus_lines")

    def stop_list(self) -> DataFrame:
        return self.table("stop_list")

    def edges(self) -> DataFrame:
        return self.table("follow_edges")


class Rounds:
    """Tables of an iteration. Storing a round's table deletes the one it replaces, so an
    iteration takes the space of two rounds however long it runs."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._base = work_dir(spark, purpose)
        self._stored = 0

    def store(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        table = materialize(df, f"{self._base}/{self._stored}")
        if self._stored:
            old = spark._jvm.org.apache.hadoop.fs.Path(f"{self._base}/{self._stored - 1}")
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        self._stored += 1
        return table


def materialize(df: DataFrame, path: str | None = None, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a shared folder and return the table read back.

    This ends the lineage at the written table: later jobs read the files instead of
    recomputing the plan, and a lost executor costs only the re-read of its files.
    """
    spark = df.sparkSession
    target = path or work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
