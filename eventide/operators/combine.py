"""Combining feeds: union of same-shaped feeds, and a per-feed map into one stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*feeds: DataFrame) -> DataFrame:
    """Every row of every feed, duplicates kept; columns are matched by name."""
    if not feeds:
        raise ValueError("union_all needs at least one feed")
    return reduce(lambda a, b: a.unionByName(b), feeds)


def co_map(first: DataFrame, second: DataFrame, map1: Callable[[DataFrame], DataFrame],
           map2: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently shaped feeds, each with its own function, into one feed.

    Both functions must return the same columns; the results are unioned by name.
    """
    return map1(first).unionByName(map2(second))


def prefixed(prefix: str, text: Column) -> Column:
    """``prefix`` followed by ``text``."""
    return F.concat(F.lit(prefix), text)
