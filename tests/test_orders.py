"""Reconciliation join, consume-once pairing and JSON payloads."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.plans import orders
from eventide.sources.tables import read_log
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reconcile_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(orders.reconcile_orders(spark, folder), folder, orders.RECONCILE_ORDERS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_json_records_match_sql_and_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    got = orders.json_records(spark, folder)
    assert_same(got, folder, orders.JSON_RECORDS_SQL)
    src = {r["log_offset"]: r for r in read_log(spark, folder, "order_log").collect()}
    for r in got.collect():
        back = json.loads(r["value"])
        row = src[r["log_offset"]]
        assert back == {k: row[k] for k in ("order_id", "event_type", "tx_id", "event_time") if row[k] is not None}


def sequential_pairs(records):
    """Reference walk of the consume-once rules over ``(key, t, side, off, ...)`` records."""
    by_key = {}
    for rec in records:
        by_key.setdefault(rec[0], []).append(rec)
    out = []
    for key, recs in by_key.items():
        waiting = None
        for rec in sorted(recs, key=lambda r: (r[1], r[2], r[3])):
            if waiting is not None and waiting[2] != rec[2]:
                pay, rcpt = (waiting, rec) if waiting[2] == 0 else (rec, waiting)
                out.append((pay[3], rcpt[3]))
                waiting = None
            else:
                waiting = rec
    return sorted(out)


def _pair_once_rows(spark, records):
    order_rows = [(off, 100 + off, "pay", key, t) for key, t, side, off in records if side == 0]
    receipt_rows = [(off, key, "card", t) for key, t, side, off in records if side == 1]
    o = spark.createDataFrame(order_rows, "log_offset long, order_id long, event_type string, tx_id string, event_time long")
    r = spark.createDataFrame(receipt_rows, "log_offset long, tx_id string, pay_channel string, event_time long")
    return sorted((x["order_offset"], x["receipt_offset"]) for x in orders.pair_once(o, r).collect())


@pytest.mark.parametrize("seq,want", [
    ("RP", [("P1", "R1")]),
    ("PPR", [("P2", "R1")]),
    ("PRRP", [("P1", "R1"), ("P2", "R2")]),
    ("PRR", [("P1", "R1")]),
    ("PPRR", [("P2", "R1")]),
])
def test_examples(spark, seq, want):
    records, names, counts = [], {}, {"P": 0, "R": 0}
    for i, c in enumerate(seq):
        counts[c] += 1
        off = (0 if c == "P" else 1000) + i
        names[off] = f"{c}{counts[c]}"
        records.append(("tx", i, 0 if c == "P" else 1, off))
    got = [(names[a], names[b]) for a, b in _pair_once_rows(spark, records)]
    assert sorted(got) == sorted(want)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6), st.integers(0, 1)),
                min_size=1, max_size=25))
def test_matches_sequential_walk(spark, recs):
    records = [(k, t, s, (0 if s == 0 else 10_000) + i) for i, (k, t, s) in enumerate(recs)]
    assert _pair_once_rows(spark, records) == sequential_pairs(records)


def test_match_once_on_tables(spark, odd):
    o = read_log(spark, odd, "order_log").collect()
    r = {x["log_offset"]: x for x in read_log(spark, odd, "receipt_log").collect()}.values()
    records = [(x["tx_id"], x["event_time"], 0, x["log_offset"]) for x in o
               if x["event_type"] == "pay" and x["tx_id"] != ""]
    records += [(x["tx_id"], x["event_time"], 1, x["log_offset"]) for x in r]
    got = sorted((x["order_offset"], x["receipt_offset"]) for x in orders.match_once_orders(spark, odd).collect())
    assert got == sequential_pairs(records)
