"""Generic table operators: latest row per key, first-write-wins inserts,
last-write-wins upserts and per-key top-n.

"Latest per key" is an aggregate (``max_by`` of a struct), not a window:
Spark pre-aggregates it in every map task, so a key that holds a third of
the rows still reaches the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, earliest: bool = False) -> DataFrame:
    """The row with the greatest ``order`` (a tuple of columns) per key.

    Ties must be broken by the caller's ``order``; include a unique column
    last.  With ``earliest`` the smallest order wins instead.
    """
    values = [c for c in df.columns if c not in keys]
    pick = F.min_by if earliest else F.max_by
    best = df.groupBy(*keys).agg(pick(F.struct(*values), F.struct(*_cols(order))).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _same_key(a: str, b: str, keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys])


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``target`` (first write wins); null keys equal each other."""
    return incoming.alias("i").join(target.select(*keys).alias("t"), _same_key("i", "t", keys), "left_anti")


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str], newest: str | None = None,
           keep: Sequence[str] = ()) -> DataFrame:
    """``target`` after taking in ``incoming``, which holds each key at most once.

    An incoming row replaces the stored one, unless the stored one is later by
    the column ``newest``.  The columns in ``keep`` never change once stored.
    """
    cols = list(target.columns)
    both = (target.withColumn("_run", F.lit(0))
            .unionByName(incoming.select(*cols).withColumn("_run", F.lit(1))))
    order = F.struct(newest, "_run") if newest else F.col("_run")
    last = [c for c in cols if c not in keys and c not in keep]
    merged = both.groupBy(*keys).agg(F.max_by(F.struct(*last), order).alias("_last"),
                                     *[F.min_by(F.struct(*keep), "_run").alias("_first")] * bool(keep))
    return merged.select(*[F.col(c if c in keys else f"_first.{c}" if c in keep else f"_last.{c}").alias(c) for c in cols])


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  position: str = "position") -> DataFrame:
    """The first ``n`` rows per key by ``order`` with a 1-based position.

    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so each map task forwards at most ``n`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= n))


def history_slice(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int,
                  newest: bool = True, position: str = "position") -> DataFrame:
    """Per key, the ``n`` newest (or oldest) rows by ``order`` with a 1-based position.

    A partial limit runs before the shuffle, so a key holding a large share
    of the rows forwards at most ``n`` rows from each map task.
    """
    cols = [F.desc(c) if newest else F.asc(c) for c in order]
    return top_n_per_key(df, keys, cols, n, position)


def prefer_source(df: DataFrame, keys: Sequence[str], priority: str) -> DataFrame:
    """Per key, only the rows of the most preferred source present (lowest ``priority``).

    Use on inputs already reduced to a bounded number of rows per key (for
    example one payload per source); the window then sees few rows per key.
    """
    best = F.min(priority).over(Window.partitionBy(*keys))
    return df.withColumn("_best", best).where(F.col(priority) == F.col("_best")).drop("_best")
