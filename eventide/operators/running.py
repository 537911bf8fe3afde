"""Running (prefix) aggregates per key, in a given order, that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
and an unkeyed ``Window.orderBy(seq)`` sends the whole table to one task. Here the order
range is cut into buckets of about equal numbers of rows and the work is done in two levels:

1. totals per ``(key, bucket)`` with a partial (map-side) aggregation;
2. per key, the combined totals of all earlier buckets (the *carry*), over that small
   table of bucket totals;
3. one carry row per ``(key, bucket)`` is unioned in front of the bucket's rows and a
   window partitioned by ``(key, bucket)`` finishes the prefix.

A task then holds at most one bucket of one key, however hot the key, and the carry
travels in the same exchange as the data, so there is no join back.

Supported kinds are ``sum``, ``max`` and ``min`` of any orderable expression. A "first
value" is ``min(struct(order, value))``; "maximum with the earliest winning ties" is
``max(struct(value, -order, ...))``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

# Rows per bucket aimed for; a bucket is what one window task holds for one key.
MAX_BUCKET_ROWS = 1 << 21


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``expr`` over the rows before (and, unless
    ``exclusive``, including) the current row of its key."""

    kind: str
    expr: Column
    exclusive: bool = False

    def over_all(self) -> Column:
        """The same aggregate over a whole group."""
        return _AGG[self.kind](self.expr)


def running_sum(expr: Column, exclusive: bool = False) -> Running:
    return Running("sum", expr, exclusive)


def running_max(expr: Column, exclusive: bool = False) -> Running:
    return Running("max", expr, exclusive)


def running_min(expr: Column, exclusive: bool = False) -> Running:
    return Running("min", expr, exclusive)


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


#: Shares of the rows at which the order range is cut into stretches. A few times far from all others, or a
#: quiet night, change the width of buckets in their own stretch only; the outer ones hold few rows.
CUTS = [0.001, *(i / 24 for i in range(1, 24)), 0.999]

#: First order value and bucket width of each stretch of the order range.
Stretches = list[tuple[int, int]]


def even_buckets(df: DataFrame, order_col: str, *, min_buckets: int | None = None,
                 max_bucket_rows: int = MAX_BUCKET_ROWS) -> Stretches:
    """Pick buckets of order values that hold about ``max_bucket_rows`` rows each, at least ``min_buckets`` in all.

    One aggregate job reads the order column; the driver receives three numbers and a value
    for each of :data:`CUTS` from a quantile sketch. (Expressed as scalar subqueries instead, the bounds
    were recomputed for every branch of the plan that buckets rows, so one eager job is cheaper.)
    """
    if min_buckets is None:
        min_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism
    order = F.col(order_col).cast("long")
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(order, CUTS).alias("cuts")).first()
    if row is None or row["lo"] is None:
        return [(0, 1)]
    each = -(-max(min_buckets, -(-row["n"] // max_bucket_rows)) // len(CUTS))
    starts = sorted({row["lo"], *row["cuts"]})
    return [(low, max(1, -(-(end - low) // each))) for low, end in zip(starts, [*starts[1:], row["hi"] + 1])]


def bucket_of(order: Column, stretches: Stretches) -> Column:
    """The first order value of the bucket that holds ``order``, which ranks buckets like a number; null for null."""
    if len(stretches) > 1:
        middle = len(stretches) // 2
        return F.when(order < stretches[middle][0], bucket_of(order, stretches[:middle])).otherwise(bucket_of(order, stretches[middle:]))
    low, width = stretches[0]
    return order - F.pmod(order - F.lit(low), F.lit(width))


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], aggs: dict[str, Running], *,
                      bucket_by: tuple[int, int] | None = None, materialize_input: bool = False) -> DataFrame:
    """Add one column per entry of ``aggs``: its running value per ``keys`` in ``order``.

    ``order`` must be a total order within each key (ties give an arbitrary but
    consistent split of equal rows); its first column must be integral and is the one
    cut into buckets. ``bucket_by`` fixes ``(low, width)`` instead of deriving them
    from the data.
    Null keys form their own group.

    The input is read three times (bucket bounds, bucket totals, rows); pass
    ``materialize_input`` when it is expensive to recompute (it holds a shuffle or an
    explode), so it is computed once and written to the checkpoint folder.
    """
    if materialize_input:
        df = materialize(df, "running_input")
    stretches = [bucket_by] if bucket_by is not None else even_buckets(df, order[0])
    bucket = bucket_of(F.col(order[0]).cast("long"), stretches)
    names = list(aggs)
    vals = {f"_v_{i}": aggs[n].expr for i, n in enumerate(names)}

    data = df.withColumns({"_bucket": bucket, "_is_data": F.lit(1), **vals})

    # Level 1: totals per (key, bucket); partial aggregation before the exchange.
    totals = data.groupBy(*keys, "_bucket").agg(
        *[_AGG[aggs[n].kind](f"_v_{i}").alias(f"_v_{i}") for i, n in enumerate(names)])
    # Level 2: per key, the totals of all earlier buckets. The table has one row per
    # non-empty (key, bucket), so a hot key contributes one row per bucket.
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_bucket", *[
        _AGG[aggs[n].kind](f"_v_{i}").over(earlier).alias(f"_v_{i}") for i, n in enumerate(names)])

    other = [c for c in df.columns if c not in keys]
    carry_rows = carry.select(*keys, "_bucket", F.lit(0).alias("_is_data"),
                              *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in other],
                              *[F.col(f"_v_{i}") for i in range(len(names))])
    merged = data.unionByName(carry_rows)

    # Level 3: the carry row sorts first in its (key, bucket); the window finishes the prefix.
    within = Window.partitionBy(*keys, "_bucket").orderBy("_is_data", *order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    outs = {}
    for i, n in enumerate(names):
        frame = before if aggs[n].exclusive else upto
        outs[n] = _AGG[aggs[n].kind](f"_v_{i}").over(frame)
    result = merged.withColumns(outs).where(F.col("_is_data") == 1)
    return result.select(*df.columns, *names)


def global_running_aggregate(df: DataFrame, order: list[str], aggs: dict[str, Running], *,
                             bucket_by: tuple[int, int] | None = None, materialize_input: bool = False) -> DataFrame:
    """Running aggregates over the whole table in ``order``, without one-task windows."""
    return running_aggregate(df, [], order, aggs, bucket_by=bucket_by, materialize_input=materialize_input)
