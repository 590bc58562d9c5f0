"""Ordered series per key: position in the series and the previous row.

``with_previous`` numbers the rows of each key by an ordering and attaches
the previous row's values.  It is the one place where per-key order is
resolved, so every series operator (snapshot deltas, kept snapshots,
trends) shares its partitioning: one shuffle by key, sorted within the
partition by the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence, columns: Sequence[str],
                  seq_col: str = "seq", prefix: str = "prev_") -> DataFrame:
    """Add ``seq`` (1-based) and ``prev_<col>`` for each of ``columns``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(seq_col, F.row_number().over(w).cast("int"))
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    return out
