"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teebox.staging import staged


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal columns where two nulls count as equal; keeps one copy of each key."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``, null included, for tables in which few values are repeated.

    Only rows whose value is repeated are shuffled. The repeated values are written
    first, so that the planner knows how few they are.
    """
    repeated = staged(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key), "repeated")
    again = null_safe_join(df, repeated, [key], "left_semi").dropDuplicates([key])
    return null_safe_join(df, repeated, [key], "left_anti").unionByName(again)


def place_by_counts(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "position", stage=None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows of the same ``keys`` that sort strictly before.

    Rows equal on every ``order`` expression share a place (1, 1, 3). Instead of
    a rank window over a whole pool (one task per pool, however large), rows are
    first counted per distinct order value with partial aggregation; the running
    sum runs over that small table and is joined back. ``stage`` (optional) materializes
    the small table, so that rows meet it without being shuffled.
    """
    names = [f"_o{i}" for i in range(len(order))]
    with_keys = df.select("*", *[o.alias(n) for o, n in zip(order, names)])
    counts = with_keys.groupBy(*keys, *names).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(*[F.col(n).asc_nulls_last() for n in names]).rowsBetween(
        Window.unboundedPreceding, -1)
    places = counts.select(*keys, *names, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("bigint").alias(out))
    if stage is not None:
        places = stage(places)
    return null_safe_join(with_keys, places, [*keys, *names]).drop(*names)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row with the largest ``order`` tuple (last arrival wins).

    Written as ``max`` over a struct whose leading fields are the order columns,
    so the reduction combines map-side and never holds a key's rows together.
    """
    values = [c for c in (value_cols or df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    return df.groupBy(*keys).agg(F.max(packed).alias("_latest")).select(*keys, "_latest.*")
