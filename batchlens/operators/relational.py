"""Generic relational building blocks: deterministic top-k, top-k per group,
size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side input, in rows, that a job broadcasts to every task after counting it.
BROADCAST_MAX_ROWS = 1_000_000


def order_desc_then_keys(measure: str | Sequence[str], keys: Sequence[str]) -> list[Column]:
    """Sort order: measure(s) descending with nulls last, then keys ascending with
    nulls last. Strings compare in binary (code point) order, so ties are settled the
    same way on every run."""
    measures = [measure] if isinstance(measure, str) else list(measure)
    return [F.desc_nulls_last(m) for m in measures] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, measure: str | Sequence[str], keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest measure, ties broken by the keys.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k`` and only
    those cross the network.
    """
    return df.orderBy(*order_desc_then_keys(measure, keys)).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str | Sequence[str],
                    tie_break: Sequence[str], k: int, rank_col: str | None = None) -> DataFrame:
    """The ``k`` best rows of every group, flattened back to rows.

    ``row_number() <= k`` lets Spark insert ``WindowGroupLimit`` before the shuffle,
    so a group with millions of rows sends at most ``k`` rows per task. With
    ``rank_col`` the 1-based rank is kept as an int column.
    """
    w = Window.partitionBy(*group).orderBy(*order_desc_then_keys(measure, tie_break))
    rn = rank_col or "_rank"
    ranked = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= k)
    if rank_col:
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    return ranked.drop(rn)


def estimated_distinct(column: str) -> Column:
    """Estimated number of distinct non-null values of a group, as a double. The sketch lists few
    values as they are and stays within a few percent beyond, so small groups stay small."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(14))).cast("double")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Runs one count. Beyond the bound the frame is returned unmarked, so the join
    falls back to a shuffle join (which adaptive execution may still broadcast when
    its measured size is small).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
