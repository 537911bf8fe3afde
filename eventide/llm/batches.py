"""Helpers for steps that walk Arrow batches or sorted groups inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """A column name that df does not have, whatever columns its owner added."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def set_aside(df: DataFrame, *own: str) -> DataFrame:
    """The named columns of df, with all others in one struct ``rest``, where they cannot clash with new ones."""
    others = [F.col(f"`{name}`") for name in df.columns if name not in own]
    return df.select(*own, F.struct(F.lit(0), *others).alias("rest"))


def put_back(df: DataFrame, columns: list[str], *own: str) -> DataFrame:
    """The given columns again, after set_aside with the same own ones."""
    return df.select(*[name if name in own else F.col(f"rest.`{name}`") for name in columns])


def sorted_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Runs of equal key values in rows sorted by key, also where a run spans several batches."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        changes = (frame[key] != frame[key].shift()).to_numpy()
        changes[0] = bool(held) and held[-1][key].iloc[-1] != frame[key].iloc[0]
        cuts = [0, *changes.nonzero()[0].tolist(), len(frame)]
        for start, end in zip(cuts, cuts[1:]):
            if changes[start] and held:
                yield pd.concat(held, ignore_index=True)
                held = []
            if end > start:
                held.append(frame.iloc[start:end])
    if held:
        yield pd.concat(held, ignore_index=True)
