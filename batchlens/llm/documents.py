"""What the text operators share on the Spark side: document keys and lower-casing.

A document is identified by its id together with its text. Two rows that agree in both
are the same document listed twice and always get the same result; rows that share only
an id are different documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A value to group and join documents by. Nulls compare equal inside it."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))


def lower_ascii(column: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(column, UPPER, UPPER.lower())


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``; null ids fall in bucket 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(0))
