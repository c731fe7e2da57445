"""Sinks for delimited text reports.

Reports are headerless, unquoted, tab-separated text with null written as the empty
field. Values are rendered with Spark's string cast and joined explicitly, so nothing
is quoted, escaped or trimmed. The format cannot tell null from the empty string, or
carry tabs and newlines inside a value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def render_tsv_line(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """One text line per row: fields cast to string, null as empty, joined by tabs.

    Map fields are rendered as ``{k=v, k=v}`` ordered by key.
    """
    from batchlens.functions.columns import render_map

    names = list(columns or df.columns)
    fields = []
    for name in names:
        kind = df.schema[name].dataType
        value = render_map(name) if isinstance(kind, MapType) else F.col(name).cast("string")
        fields.append(F.coalesce(value, F.lit("")))
    return F.concat_ws("\t", *fields).alias("line")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as plain text files, one row per line."""
    lines.write.mode(mode).text(path)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists",
              num_files: int | None = None, key: Sequence[str] | None = None) -> None:
    """Write ``df`` as tab-separated text, one file per output partition.

    ``num_files`` sets the number of output files (the reducer count); rows are then
    hash-placed by ``key`` (all columns when omitted), so every row of a key lands in
    one file. The default mode refuses a folder that already exists.
    """
    if num_files is not None:
        df = df.repartition(num_files, *(key or df.columns))
    write_lines(df.select(render_tsv_line(df)), path, mode)


def write_partitioned_sorted(df: DataFrame, path: str, num_files: int,
                             partition_by: Sequence[str], sort_by: Sequence[str],
                             mode: str = "errorifexists") -> None:
    """Lay out ``df`` in at most ``num_files`` files placed by a hash of
    ``partition_by``, each file sorted by ``sort_by``. Empty partitions write no file.
    """
    laid = df.repartition(num_files, *partition_by).sortWithinPartitions(*sort_by)
    write_lines(laid.select(render_tsv_line(laid)), path, mode)


def write_reports(df: DataFrame, reports: Mapping[str, Callable[[DataFrame], DataFrame]],
                  mode: str = "errorifexists") -> None:
    """Write several reports derived from one input, one tab-separated folder each.

    The input is usually a small, already materialized table (see
    ``batchlens.sources.materialize``), so each report reads it rather than
    recomputing the full job.
    """
    for path, transform in reports.items():
        write_tsv(transform(df), path, mode)
