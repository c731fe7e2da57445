"""batchlens: batch analytics over text corpora, flight records, TCP flow logs and
follower graphs, written as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into scans and plans partial
aggregation before each shuffle. Readers and writers for the delimited text formats
the jobs consume live in ``batchlens.sources``; named end-to-end jobs over a folder of
tables live in ``batchlens.plans``; incremental versions live in
``batchlens.streaming``.
"""

__version__ = "0.1.0"
