"""Helpers shared by the jobs: where outputs go and how results are stored once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from batchlens.session import work_dir
from batchlens.sources.sinks import write_tsv
from batchlens.sources.tables import TableFolder, materialize


def tables(spark: SparkSession, data_dir: str) -> TableFolder:
    return TableFolder(spark, data_dir)


class OutputExistsError(AnalysisException, FileExistsError):
    """A job's output folder exists. Spark's own writers report that as an ``AnalysisException``."""


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Where a job writes: ``out_dir``, which must not exist yet, or a fresh work folder."""
    if not out_dir:
        return work_dir(spark, job)
    path = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise OutputExistsError(f"the output folder {out_dir} already exists")
    return out_dir.rstrip("/")


def store(result: DataFrame, base: str,
          reports: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
          writer: Callable[[DataFrame, str], None] = write_tsv) -> DataFrame:
    """Compute ``result`` once into ``<base>/_result`` (Parquet), write each report
    from that stored table into ``<base>/<name>``, and return the stored table.

    With no ``reports`` the whole result is written to ``<base>/report``.
    """
    table = materialize(result, f"{base}/_result")
    for name, transform in (reports or {"report": lambda df: df}).items():
        writer(transform(table), f"{base}/{name}")
    return table
