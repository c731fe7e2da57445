"""Readers and writers: typed scans of delimited text, the table folder, and sinks."""

from batchlens.sources.delimited import read_edges, read_flights, read_flows
from batchlens.sources.sinks import (
    render_tsv_line,
    write_lines,
    write_partitioned_sorted,
    write_reports,
    write_tsv,
)
from batchlens.sources.tables import TableFolder, materialize
from batchlens.sources.text import read_lines, read_word_list

__all__ = [
    "TableFolder", "materialize", "read_edges", "read_flights", "read_flows",
    "read_lines", "read_word_list", "render_tsv_line", "write_lines",
    "write_partitioned_sorted", "write_reports", "write_tsv",
]
