"""A stored flight table that yearly files are loaded into, one part for each year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from batchlens.sources.delimited import read_flights
from batchlens.sources.schemas import FLIGHT_SCHEMA


def flight_date() -> Column:
    """The date that ``year``, ``month`` and ``day`` name, or null where there is none."""
    year, month, day = (F.col(c) for c in ("year", "month", "day"))
    first = F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def load_flights(flights: DataFrame, table_dir: str, load: str) -> DataFrame:
    """Load flight rows into the table in ``table_dir`` and return the table.

    Rows without a real date go to the quarantine as they are. Rows that agree in all fields are one flight.
    Every year found in the rows is replaced by them and all other years keep their files, so load the
    files of a year together. ``load`` names the part of the quarantine that this load replaces; without
    rejected rows the part stays as it was.
    """
    dated = flights.select(flight_date().alias("flight_date"), *FLIGHT_SCHEMA.fieldNames())
    # Rebalancing gives each year files of a good size, however many rows it has.
    _replace(dated.filter("flight_date is not null").distinct().hint("rebalance", "year"), f"{table_dir}/flights", "year")
    _replace(dated.filter("flight_date is null").drop("flight_date").withColumn("load", F.lit(load)),
             f"{table_dir}/quarantine", "load")
    return flight_table(flights.sparkSession, table_dir)


def load_flight_files(spark: SparkSession, paths, table_dir: str, load: str) -> DataFrame:
    """Load comma-separated flight files. Their empty fields are nulls."""
    return load_flights(read_flights(spark, paths), table_dir, load)


def flight_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored flights. A filter on ``year`` reads only that year's files."""
    schema = StructType([StructField("flight_date", DateType()), *FLIGHT_SCHEMA.fields])
    return spark.read.schema(schema).parquet(f"{table_dir}/flights").select(*schema.fieldNames())


def quarantined_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected rows with the ``load`` that they came with."""
    schema = StructType([*FLIGHT_SCHEMA.fields, StructField("load", StringType())])
    return spark.read.schema(schema).parquet(f"{table_dir}/quarantine").select(*schema.fieldNames())


def _replace(rows: DataFrame, path: str, part: str) -> None:
    """Write rows in place of the parts of a table that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
