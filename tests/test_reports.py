"""Reports over the logs equal their SQL statements."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.operators import distinct
from eventide.plans import advertising, clickstream, orders, users
from tests.oracle import assert_same

CASES = [
    (advertising.ad_purchase_attribution, advertising.AD_PURCHASE_ATTRIBUTION_SQL),
    (clickstream.top_items_by_page_views_hourly, clickstream.TOP_ITEMS_BY_PAGE_VIEWS_HOURLY_SQL),
    (clickstream.item_purchase_funnel, clickstream.ITEM_PURCHASE_FUNNEL_SQL),
    (clickstream.user_sessions, clickstream.USER_SESSIONS_SQL),
    (orders.order_payment_delay_stats, orders.ORDER_PAYMENT_DELAY_STATS_SQL),
    (orders.unmatched_payments_report, orders.UNMATCHED_PAYMENTS_REPORT_SQL),
    (orders.unpaid_orders_report, orders.UNPAID_ORDERS_REPORT_SQL),
    (users.login_failures_by_user_window, users.LOGIN_FAILURES_BY_USER_WINDOW_SQL),
    (users.user_activity_profile, users.USER_ACTIVITY_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def test_longer_logs_get_more_tasks_instead_of_larger_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 200)
    # A made-up clickstream: half of all views are of item 0, and every tenth row comes twice.
    rows = [(i, i % 7, i % 60 * (i % 2), 1, "pv", 1800 * (i % 5)) for i in range(4000)]
    clicks = spark.createDataFrame(rows + rows[::10], "log_offset long, user_id long, item_id long, category_id int, behavior string, ts long")
    clicks.write.parquet(os.path.join(scratch, "user_behavior.parquet"))

    held = distinct.distinct_events(clicks).groupBy(F.spark_partition_id()).count().collect()
    assert sum(x["count"] for x in held) == 4000 and max(x["count"] for x in held) < 2 * 200

    top = clickstream.top_items_by_page_views_hourly(spark, scratch, k=3)
    assert top._jdf.queryExecution().executedPlan().toString().count(", 22), REPARTITION_BY_NUM") == 2
    views = Counter((ts // 3600, item) for _, _, item, _, _, ts in rows)
    want = {(hour, rank, item, n) for hour in range(3) for rank, (item, n) in enumerate(sorted(
        ((item, n) for (h, item), n in views.items() if h == hour), key=lambda x: (-x[1], x[0]))[:3], 1)}
    got = top.select(F.unix_timestamp("window_start") / 3600, "rank", "item_id", "n").collect()
    assert {tuple(x) for x in got} == want and len(got) == len(want)
