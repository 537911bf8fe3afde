"""User code with keyed state over streams: the alerts on accounts, and what a restart must keep."""

from __future__ import annotations

import pandas as pd
import pytest

from eventide.sources.tables import stream_log
from eventide.streaming.alerts import ACCOUNT_LOCKOUT_ALERTS_SQL, account_lockout_alerts, failures_in_a_row, keep_alerts, read_alerts
from eventide.streaming.processes import state_store, stateful_process
from eventide.streaming.runner import append_to_files
from tests.oracle import assert_same
from tests.test_streaming import _two_runs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alerts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(account_lockout_alerts(spark, folder), folder, ACCOUNT_LOCKOUT_ALERTS_SQL)


def test_alerts_survive_restart_and_late_attempts(spark, odd, scratch):
    out = _two_runs(spark, scratch, odd, "login_log", lambda s, o, c: keep_alerts(s, failures_in_a_row(), o, c))
    assert_same(read_alerts(spark, out), odd, ACCOUNT_LOCKOUT_ALERTS_SQL)


def test_any_rule_can_replace_the_series(spark, odd):
    def any_failure(attempts):
        failed = [x for x in attempts if x[2]]
        return [(failed[0][1], failed[0][0], failed[-1][0], len(failed), 0, None)] if failed else []

    assert_same(account_lockout_alerts(spark, odd, any_failure), odd, """
        SELECT first(log_offset ORDER BY ts, log_offset) AS first_offset, user_id, min(ts) AS first_ts, max(ts) AS last_ts,
               count(*) AS failures, 0 AS addresses, NULL AS success_ts
        FROM login_log WHERE status = 'fail' GROUP BY user_id""")


def test_state_of_null_and_composite_keys_large_numbers_and_forgotten_keys(spark, odd, scratch):
    large = 2**53 + 1

    def step(key, state, rows):
        total = (state[0] if state else large) + len(rows)
        return pd.DataFrame({"province": [key[0]], "n": [total]}), None if key[0] is None else (total,)

    def build(clicks, out, checkpoint):
        clicks = clicks.selectExpr("if(ad_id % 2 = 0, null, province) AS province", "1 AS one", "log_offset")
        with state_store(spark):
            append_to_files(stateful_process(clicks, ["province", "one"], ["log_offset"], step, "province string, n long", "n long", groups=5), out, checkpoint)

    found = spark.read.parquet(_two_runs(spark, scratch, odd, "ad_click_log", build))
    clicks = spark.read.parquet(f"{odd}/ad_click_log.parquet")
    kept = {x.province: x.n - large for x in found.where("province IS NOT NULL").groupBy("province").agg({"n": "max"}).toDF("province", "n").collect()}
    assert kept == {x.province: x["count"] for x in clicks.where("ad_id % 2 <> 0 AND province IS NOT NULL").groupBy("province").count().collect()}
    forgotten = [x.n - large for x in found.where("province IS NULL").collect()]
    assert sum(forgotten) == clicks.where("ad_id % 2 = 0 OR province IS NULL").count() and len(forgotten) > 1
