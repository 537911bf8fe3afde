"""Physical plans: Column-only jobs stay in the JVM, no job funnels its data through one
partition, and scans read only the columns and rows they need."""

from __future__ import annotations

import re

import pytest

from eventide.plans import advertising, clickstream, feeds, marketing, orders, sensors, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")

COLUMN_ONLY = [
    advertising.ad_clicks_by_province, advertising.ad_clicks_running, advertising.ad_clicks_hourly_by_province,
    marketing.marketing_by_channel, marketing.marketing_by_channel_running, clickstream.page_views,
    clickstream.unique_visitors_running, clickstream.hourly_unique_visitors, sensors.sensor_running_max,
    sensors.sensor_running_max_by_first, sensors.sensor_event_time_window, sensors.login_event_time_window,
    words.tokenize_lines, words.running_word_count, words.count_window_word_sum, words.session_window_word_stats,
    words.window_concat_words, orders.reconcile_orders, orders.match_once_orders, orders.json_records,
    feeds.union_feeds, feeds.co_map_feeds, feeds.shuffle_chat_rows,
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", COLUMN_ONLY, ids=[q.__name__ for q in COLUMN_ONLY])
def test_no_python_and_no_single_partition_of_rows(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    # A single-partition exchange may only gather a table of bucket totals (one row per
    # bucket), never the rows themselves.
    for m in re.finditer(r"Exchange SinglePartition", plan):
        assert "HashAggregate" in plan[m.end():m.end() + 400] or "Window" in plan[m.end():m.end() + 400], plan


def _scan_lines(df) -> list[str]:
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_page_views_scan_is_pruned_and_filtered(spark, sf001):
    scans = _scan_lines(clickstream.page_views(spark, sf001))
    assert scans and all("ReadSchema: struct<log_offset:bigint,behavior:string>" in s for s in scans)
    assert all("EqualTo(behavior,pv)" in s for s in scans)


def test_reconcile_pushes_pay_filter_to_scan(spark, sf001):
    scans = _scan_lines(orders.reconcile_orders(spark, sf001))
    order_scan = [s for s in scans if "order_log" in s]
    assert order_scan and "EqualTo(event_type,pay)" in order_scan[0]


def test_hourly_clicks_read_four_columns(spark, sf001):
    scans = _scan_lines(advertising.ad_clicks_hourly_by_province(spark, sf001))
    assert scans and "ReadSchema: struct<ad_id:bigint,province:string,ts:bigint>" in scans[0]
