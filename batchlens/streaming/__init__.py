"""Incremental versions of the counting jobs on Structured Streaming.

Each job reads a table as a stream of appended files, keeps its counts in Spark's
checkpointed state store, and after every micro-batch upserts the changed rows into
a keyed result table (``batchlens.streaming.upsert``). Re-running a job with the same
output folder resumes from its checkpoint: rows already counted are not counted
again and rows not yet counted are not lost.
"""

from batchlens.streaming.jobs import (
    run_airport_traffic, run_client_connections, run_follower_counts, run_word_count,
    streaming_airport_traffic, streaming_client_connections, streaming_follower_counts,
    streaming_word_count,
)
from batchlens.streaming.upsert import read_upserts, upsert_batch

__all__ = [
    "read_upserts", "run_airport_traffic", "run_client_connections", "run_follower_counts",
    "run_word_count", "streaming_airport_traffic", "streaming_client_connections",
    "streaming_follower_counts", "streaming_word_count", "upsert_batch",
]
