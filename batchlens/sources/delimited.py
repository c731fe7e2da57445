"""Typed scans of the delimited record formats.

Schemas are declared, never inferred. A field that cannot be read as its declared
type becomes null, short lines are padded with nulls and extra fields are dropped.
Quoting is off: a double quote is an ordinary character. ``NA`` is not a null
marker, so the text ``NA`` survives in string columns while it reads as null in
numeric ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.schemas import EDGE_FIELDS, FLIGHT_SCHEMA, FLOW_SCHEMA


def _paths(paths: str | Sequence[str]) -> str | list[str]:
    return paths if isinstance(paths, str) else list(paths)


def _read_csv(spark: SparkSession, paths, schema, sep: str, header: bool) -> DataFrame:
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", header)
            .option("quote", "")
            .option("escape", "")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(_paths(paths)))


def read_flights(spark: SparkSession, paths: str | Sequence[str], header: bool = False) -> DataFrame:
    """Comma-separated on-time records with the 29-field flight schema.

    ``paths`` may be one path, a list of yearly files or a glob such as
    ``/data/{2005,2006,2007,2008}.csv``; several files read as one table. A header
    line loads as a row (its numeric fields are null) unless ``header=True``.
    """
    return _read_csv(spark, paths, FLIGHT_SCHEMA, ",", header)


def read_flows(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Space-separated TCP flow log lines with the 113-field flow schema."""
    return _read_csv(spark, paths, FLOW_SCHEMA, " ", False)


def read_edges(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Tab-separated follow edges ``id, fr`` (user ``fr`` follows user ``id``).

    Read as text and split by hand, because the CSV reader skips blank lines and
    lines holding only a tab; those are edges with both ends missing and must be
    kept so that they can be rejected.
    """
    parts = F.split(F.col("value"), "\t")
    cols = [F.expr(f"try_cast(get(parts, {i}) AS {kind})").alias(name)
            for i, (name, kind) in enumerate(EDGE_FIELDS)]
    return spark.read.text(_paths(paths)).select(parts.alias("parts")).select(*cols)
