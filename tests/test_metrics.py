"""Batch metrics against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from eventide.plans import advertising, clickstream, marketing
from tests.oracle import assert_same

CASES = [
    (clickstream.page_views, clickstream.PAGE_VIEWS_SQL),
    (clickstream.unique_visitors, clickstream.UNIQUE_VISITORS_SQL),
    (clickstream.extract_visitors, clickstream.EXTRACT_VISITORS_SQL),
    (clickstream.hourly_page_views, clickstream.HOURLY_PAGE_VIEWS_SQL),
    (clickstream.hourly_unique_visitors, clickstream.HOURLY_UNIQUE_VISITORS_SQL),
    (clickstream.daily_unique_visitors, clickstream.DAILY_UNIQUE_VISITORS_SQL),
    (clickstream.page_views_running, clickstream.PAGE_VIEWS_RUNNING_SQL),
    (clickstream.unique_visitors_running, clickstream.UNIQUE_VISITORS_RUNNING_SQL),
    (advertising.ad_clicks_by_province, advertising.AD_CLICKS_BY_PROVINCE_SQL),
    (advertising.ad_clicks_hourly_by_province, advertising.AD_CLICKS_HOURLY_BY_PROVINCE_SQL),
    (advertising.ad_clicks_running, advertising.AD_CLICKS_RUNNING_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_by_behavior, marketing.MARKETING_BY_BEHAVIOR_SQL),
    (marketing.marketing_by_channel_running, marketing.MARKETING_BY_CHANNEL_RUNNING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def test_approx_visitors_within_bound(spark, sf001):
    exact = clickstream.unique_visitors(spark, sf001).first()["n"]
    est = clickstream.approx_unique_visitors(spark, sf001).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact
    hourly = {r["window_start"]: r["n"] for r in clickstream.hourly_unique_visitors(spark, sf001).collect()}
    approx = {r["window_start"]: r["estimate"]
              for r in clickstream.approx_unique_visitors_hourly(spark, sf001).collect()}
    assert hourly.keys() == approx.keys()
    for k, n in hourly.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_running_views_and_visitors_small_case(spark, scratch):
    import os
    # Made-up clickstream: (user 1, pv), (user 2, buy), (user 1, pv), (user 3, pv), plus a replayed copy.
    rows = [(1, 1, 10, 5, "pv", 100), (2, 2, 10, 5, "buy", 101), (3, 1, 11, 5, "pv", 102),
            (4, 3, 12, 5, "pv", 103), (3, 1, 11, 5, "pv", 102)]
    df = spark.createDataFrame(rows, "log_offset long, user_id long, item_id long, category_id int, "
                                     "behavior string, ts long")
    df.repartition(3).write.parquet(os.path.join(scratch, "user_behavior.parquet"))
    views = {r["log_offset"]: r["n"] for r in clickstream.page_views_running(spark, scratch).collect()}
    visitors = {r["log_offset"]: r["n"] for r in clickstream.unique_visitors_running(spark, scratch).collect()}
    assert views == {1: 1, 3: 2, 4: 3}
    assert visitors == {1: 1, 3: 1, 4: 2}
