"""Matching two feeds on a key: a plain equi-join, and consume-once pairing.

Consume-once pairing walks each key's records in order: a record meets a waiting record
of the other side and both are used up; otherwise it waits, replacing any waiting
record of its own side. At most one record waits per key, which gives a plan with no
Python and no per-key task:

1. number the key's records (``idx``) and find each record's predecessor;
2. a *run* starts at the first record and wherever a record's side equals its
   predecessor's side; the run start is the latest such ``idx`` so far;
3. the 2nd, 4th, ... records of a run pair with their predecessor.

Both scans are two-level running aggregates, so a hot key is split over buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.running import running_aggregate, running_max, running_sum


def match_once(tagged: DataFrame, key: str, order: list[str], side: str, payload: list[str]) -> DataFrame:
    """Consume-once pairs of a two-sided feed.

    ``tagged`` holds both sides; ``side`` is 0 or 1; ``order`` is a total order within a
    key whose first column is integral. Returns ``key``, then ``a_<col>`` and
    ``b_<col>`` for every ``order`` and ``payload`` column, ``a`` being the side-0 record.
    """
    carried = list(dict.fromkeys([*order, side, *payload]))
    step1 = running_aggregate(tagged.select(key, *carried), [key], order, materialize_input=True, aggs={
        "_idx": running_sum(F.lit(1)),
        "_prev": running_max(F.struct(*[F.col(c) for c in carried]), exclusive=True),
    })
    starts = step1.withColumn("_run_start", F.when(
        F.col("_prev").isNull() | (F.col(f"_prev.{side}") == F.col(side)), F.col("_idx")))
    step2 = running_aggregate(starts, [key], order, {"_start": running_max(F.col("_run_start"))},
                              materialize_input=True)
    pairs = step2.where((F.col("_idx") - F.col("_start")) % 2 == 1)

    def pick(c: str, want_side: int) -> tuple:
        mine = F.col(c)
        theirs = F.col(f"_prev.{c}")
        is_mine = F.col(side) == want_side
        return F.when(is_mine, mine).otherwise(theirs)

    cols = [F.col(key)]
    for c in carried:
        if c == side:
            continue
        cols.append(pick(c, 0).alias(f"a_{c}"))
        cols.append(pick(c, 1).alias(f"b_{c}"))
    return pairs.select(*cols)
