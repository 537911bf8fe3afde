"""Per-key streaming state with ``applyInPandasWithState``.

Each function gets one group's rows of a micro-batch, possibly in several chunks and in
no particular order, so it concatenates and sorts them by arrival order first. Where
keys are many (words, transaction ids), keys are hashed into a fixed number of state
groups, because PySpark's per-group call cost would otherwise dominate. Across
micro-batches, arrival order is the order of the stream. State lives in the query's
checkpointed state store and survives restarts; none of it expires.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from eventide.session import ship_package


#: Groups that keys are hashed into. Saved state belongs to its group, so the number must not follow
#: the size of the cluster: a restart from a checkpoint needs the number it was made with.
STATE_GROUPS = 64


def _columns(chunks: Iterator[pd.DataFrame], names: list[str]) -> dict[str, np.ndarray] | None:
    """The key's rows of this micro-batch as one numpy array per column (None if empty)."""
    frames = [c for c in chunks if len(c)]
    if not frames:
        return None
    if len(frames) == 1:
        return {n: frames[0][n].to_numpy() for n in names}
    return {n: np.concatenate([f[n].to_numpy() for f in frames]) for n in names}


# --- running count per key ---------------------------------------------------------

RUNNING_COUNT_OUT = "log_offset long, position int, word string, n long"
# State of one bucket of words: the words seen so far and their totals, as parallel arrays.
RUNNING_COUNT_STATE = "words array<string>, totals array<long>"


def _running_count(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    cols = _columns(chunks, ["log_offset", "position", "word"])
    if cols is None:
        return
    rows = pd.DataFrame(cols).sort_values(["log_offset", "position"], kind="stable")
    totals = dict(zip(*state.get)) if state.exists else {}
    within = rows.groupby("word", sort=False).cumcount().to_numpy() + 1
    before = rows["word"].map(totals).fillna(0).astype("int64").to_numpy()
    rows["n"] = before + within
    last = rows.drop_duplicates("word", keep="last")
    totals.update(zip(last["word"].tolist(), last["n"].tolist()))
    state.update((list(totals.keys()), list(totals.values())))
    yield rows[["log_offset", "position", "word", "n"]]


def keyed_running_count(tokens: DataFrame, buckets: int = STATE_GROUPS) -> DataFrame:
    """Stream of tokens ``(log_offset, position, word)`` → each token with its word's
    updated total, from per-word state.

    Words are hashed into ``buckets`` state groups (a number that a checkpoint keeps); each group keeps its words' totals and handles a micro-batch's tokens
    with vectorised pandas, so the per-call cost is paid per bucket, not per word.
    """
    spark = tokens.sparkSession
    ship_package(spark)
    return (tokens.withColumn("_bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
            .groupBy("_bucket")
            .applyInPandasWithState(_running_count, RUNNING_COUNT_OUT, RUNNING_COUNT_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


# --- running maximum per sensor ----------------------------------------------------

RUNNING_MAX_OUT = "log_offset long, id string, ts long, vc int"
# State of one bucket of sensors: each sensor's first ts and highest level so far.
RUNNING_MAX_STATE = "ids array<string>, first_ts array<long>, max_vc array<int>"


def _running_max(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    cols = _columns(chunks, ["log_offset", "id", "ts", "vc"])
    if cols is None:
        return
    rows = pd.DataFrame(cols).sort_values(["id", "log_offset"], kind="stable")
    known = {i: (t, v) for i, t, v in zip(*state.get)} if state.exists else {}
    ids = rows["id"].tolist()
    first_here = rows.groupby("id", sort=False)["ts"].transform("first").tolist()
    best_here = rows.groupby("id", sort=False)["vc"].cummax().tolist()
    rows["first"] = [known[i][0] if i in known else ts for i, ts in zip(ids, first_here)]
    rows["best"] = [max(known[i][1], vc) if i in known else vc for i, vc in zip(ids, best_here)]
    last = rows.drop_duplicates("id", keep="last")
    known.update({i: (int(t), int(v)) for i, t, v in zip(last["id"], last["first"], last["best"])})
    state.update((list(known), [t for t, _ in known.values()], [v for _, v in known.values()]))
    yield pd.DataFrame({"log_offset": rows["log_offset"], "id": rows["id"], "ts": rows["first"],
                        "vc": rows["best"].astype("int32")})


def keyed_running_max(readings: DataFrame, buckets: int = STATE_GROUPS) -> DataFrame:
    """Stream of readings → per reading, the sensor's maximum level so far with the
    sensor's first ``ts``. Sensors are hashed into ``buckets`` state groups (a number that
    a checkpoint keeps), each handling its sensors' rows with vectorised pandas."""
    spark = readings.sparkSession
    ship_package(spark)
    return (readings.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
            .groupBy("_bucket")
            .applyInPandasWithState(_running_max, RUNNING_MAX_OUT, RUNNING_MAX_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


# --- consume-once pairing ----------------------------------------------------------

PAIR_OUT = ("order_offset long, receipt_offset long, order_id long, tx_id string, pay_time long, "
            "receipt_time long, pay_channel string")
# State of one bucket of transaction ids: the record waiting for each id, as parallel arrays.
PAIR_STATE = ("tx array<string>, side array<int>, off array<long>, t array<long>, order_id array<long>, "
              "pay_channel array<string>")
PAIR_COLUMNS = ["order_offset", "receipt_offset", "order_id", "tx_id", "pay_time", "receipt_time", "pay_channel"]


def _pair_once(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    cols = _columns(chunks, ["tx_id", "side", "off", "t", "order_id", "pay_channel"])
    if cols is None:
        return
    waiting = {}
    if state.exists:
        for tx, *rec in zip(*state.get):
            waiting[tx] = tuple(rec)
    order = np.lexsort((cols["off"], cols["side"], cols["t"])).tolist()
    tx_ids, side, off, t = cols["tx_id"].tolist(), cols["side"].tolist(), cols["off"].tolist(), cols["t"].tolist()
    oid, chan = cols["order_id"].tolist(), cols["pay_channel"].tolist()
    out = []
    for i in order:
        tx = tx_ids[i]
        rec = (side[i], off[i], t[i], _int_or_none(oid[i]), _str_or_none(chan[i]))
        held = waiting.get(tx)
        if held is not None and held[0] != rec[0]:
            pay, rcpt = (held, rec) if held[0] == 0 else (rec, held)
            out.append((pay[1], rcpt[1], pay[3], tx, pay[2], rcpt[2], rcpt[4]))
            del waiting[tx]
        else:
            waiting[tx] = rec
    if waiting:
        state.update((list(waiting.keys()), *[list(x) for x in zip(*waiting.values())]))
    else:
        state.remove()
    if out:
        yield pd.DataFrame(out, columns=PAIR_COLUMNS)


def _int_or_none(v):
    return None if v is None or v != v else int(v)


def _str_or_none(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def keyed_pair_once(tagged: DataFrame, buckets: int = STATE_GROUPS) -> DataFrame:
    """Stream of ``(tx_id, side, off, t, order_id, pay_channel)`` records → consume-once
    pairs; at most one record waits per transaction id.

    Ids are hashed into ``buckets`` state groups (a number that a checkpoint keeps);
    a group keeps the waiting records of its ids and walks a micro-batch's records in
    order, so the per-call cost is paid per bucket, not per id.
    """
    spark = tagged.sparkSession
    ship_package(spark)
    return (tagged.withColumn("_bucket", F.pmod(F.xxhash64("tx_id"), F.lit(buckets)))
            .groupBy("_bucket")
            .applyInPandasWithState(_pair_once, PAIR_OUT, PAIR_STATE, "append", GroupStateTimeout.NoTimeout))


# --- running maximum-holder and reduce per sensor ------------------------------------

# State of one bucket of sensors: per sensor, the reading holding the maximum so far.
RUNNING_HOLDER_STATE = "ids array<string>, best_vc array<int>, best_ts array<long>"


def _running_holder(mode: str):
    """State function for ``mode`` ``"first"`` / ``"last"`` (the whole reading holding the
    maximum, earliest or latest winning ties) or ``"reduce"`` (current ts, maximum vc)."""

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cols = _columns(chunks, ["log_offset", "id", "ts", "vc"])
        if cols is None:
            return
        rows = pd.DataFrame(cols).sort_values(["id", "log_offset"], kind="stable").reset_index(drop=True)
        known = {i: (v, t) for i, v, t in zip(*state.get)} if state.exists else {}
        out_ts, out_vc, best = [], [], dict(known)
        for i, ts, vc in zip(rows["id"].tolist(), rows["ts"].tolist(), rows["vc"].tolist()):
            held = best.get(i)
            if held is None or vc > held[0] or vc == held[0] and mode == "last":
                held = best[i] = (vc, ts)
            out_vc.append(held[0])
            out_ts.append(ts if mode == "reduce" else held[1])
        rows["out_ts"], rows["out_vc"] = out_ts, out_vc
        last = rows.drop_duplicates("id", keep="last")
        for i, v, t in zip(last["id"], last["out_vc"], last["out_ts"]):
            known[i] = (int(v), int(t) if mode != "reduce" else 0)
        state.update((list(known), [v for v, _ in known.values()], [t for _, t in known.values()]))
        yield pd.DataFrame({"log_offset": rows["log_offset"], "id": rows["id"], "ts": rows["out_ts"],
                            "vc": rows["out_vc"].astype("int32")})

    return step


def keyed_running_holder(readings: DataFrame, mode: str, buckets: int = STATE_GROUPS) -> DataFrame:
    """Stream of readings → per reading, by ``mode``: ``"first"`` / ``"last"``: the
    reading holding the sensor's maximum level so far (earliest / latest winning ties);
    ``"reduce"``: the reading's own ts with the maximum level so far. Sensors are hashed
    into ``buckets`` state groups handled with vectorised pandas."""
    if mode not in ("first", "last", "reduce"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = readings.sparkSession
    ship_package(spark)
    return (readings.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
            .groupBy("_bucket")
            .applyInPandasWithState(_running_holder(mode), RUNNING_MAX_OUT, RUNNING_HOLDER_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


# --- running totals per arbitrary key columns -----------------------------------------

# State of one bucket of keys: each key (as JSON text of its values) and its total so far.
RUNNING_TOTAL_STATE = "keys array<string>, totals array<long>"


def keyed_running_total(stream: DataFrame, keys: list[str], order: list[str], value: str | None = None,
                        name: str = "n", buckets: int = STATE_GROUPS) -> DataFrame:
    """Stream of rows → each row (its ``order`` and ``keys`` columns) with the running
    total of ``value`` (1 per row by default) of its key, held in bucketed state.

    Keys may be null; a null is a key value of its own. Rows of a micro-batch are taken
    in ``order``; later micro-batches continue from the saved totals.
    """
    spark = stream.sparkSession
    ship_package(spark)
    cols = list(dict.fromkeys([*order, *keys]))
    out_schema = StructType([*[stream.schema[c] for c in cols], StructField(name, LongType())])
    val = F.col(value).cast("long") if value else F.lit(1).cast("long")

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        got = _columns(chunks, [*cols, "_v"])
        if got is None:
            return
        rows = pd.DataFrame(got).sort_values(order, kind="stable").reset_index(drop=True)
        ids = [json.dumps([None if pd.isna(x) else (x.item() if hasattr(x, "item") else x) for x in t])
               for t in zip(*[rows[k] for k in keys])]
        totals = dict(zip(*state.get)) if state.exists else {}
        rows["_id"] = ids
        running = rows.groupby("_id", sort=False)["_v"].cumsum().astype("int64")
        rows[name] = running + rows["_id"].map(lambda i: totals.get(i, 0)).astype("int64")
        last = rows.drop_duplicates("_id", keep="last")
        totals.update(zip(last["_id"].tolist(), last[name].tolist()))
        state.update((list(totals.keys()), [int(t) for t in totals.values()]))
        yield rows[[*cols, name]]

    hashed = F.xxhash64(*[F.col(k) for k in keys])
    return (stream.select(*cols, val.alias("_v"))
            .withColumn("_bucket", F.pmod(hashed, F.lit(buckets)))
            .groupBy("_bucket")
            .applyInPandasWithState(step, out_schema, RUNNING_TOTAL_STATE, "append", GroupStateTimeout.NoTimeout))
