"""Alerts on accounts from the streaming login log, by a rule that the caller can replace."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_run_dir
from eventide.sources.tables import stream_log
from eventide.streaming.processes import state_store, stateful_process
from eventide.streaming.runner import read_latest, upsert_levels

#: One login attempt: time, log offset, whether it failed, and address.
Attempt = tuple[int, int, bool, str | None]
#: Turns all attempts of a user, in order of time, into alerts: values for the columns ALERT.
Rule = Callable[[list[Attempt]], list[tuple]]

ALERT = ["first_offset", "first_ts", "last_ts", "failures", "addresses", "success_ts"]
ALERTS = f"user_id long, alerts array<struct<{', '.join(f'{name}: long' for name in ALERT)}>>"
ATTEMPTS = "ts array<long>, log_offset array<long>, failed array<boolean>, ip array<string>"


def failures_in_a_row(limit: int = 3) -> Rule:
    """An alert for each series of at least ``limit`` failed attempts without a successful one between them."""

    def rule(attempts: list[Attempt]) -> list[tuple]:
        found, series = [], []
        for ts, offset, failed, ip in [*attempts, (None, None, False, None)]:
            if failed:
                series.append((ts, offset, ip))
                continue
            if len(series) >= limit:
                addresses = {ip for _, _, ip in series} - {None}
                found.append((series[0][1], series[0][0], series[-1][0], len(series), len(addresses), ts))
            series = []
        return found

    return rule


def user_alerts(logins: DataFrame, rule: Rule) -> DataFrame:
    """For every user with new attempts in a micro-batch, all alerts that its attempts give so far.

    An attempt that arrives late takes its place by time and may change earlier alerts, so the attempts of a user are its
    state. Of equal times the smaller offset comes first.
    """

    def step(user: tuple, state: tuple | None, rows: pd.DataFrame) -> tuple[pd.DataFrame, tuple]:
        new = zip(rows["ts"].tolist(), rows["log_offset"].tolist(), rows["failed"].tolist(), [x if isinstance(x, str) else None for x in rows["ip"]])
        attempts = sorted([*(zip(*state) if state else []), *new], key=lambda x: x[:2])
        alerts = [dict(zip(ALERT, alert)) for alert in rule(attempts)]
        return pd.DataFrame({"user_id": user, "alerts": [alerts]}), tuple(map(list, zip(*attempts)))

    attempts = logins.where("status IN ('fail', 'success')").select("user_id", "ts", "log_offset", (F.col("status") == "fail").alias("failed"), "ip")
    return stateful_process(attempts, ["user_id"], ["ts", "log_offset"], step, ALERTS, ATTEMPTS)


def keep_alerts(logins: DataFrame, rule: Rule, out: str, checkpoint: str, **kw):
    """Keep the alerts of every user in a table of levels at ``out``."""
    with state_store(logins.sparkSession):
        return upsert_levels(user_alerts(logins, rule), ["user_id"], out, checkpoint, mode="append", **kw)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand now, one row for each."""
    alerts = read_latest(spark, out, ["user_id"], ALERTS).select("user_id", F.explode("alerts").alias("alert"))
    return alerts.select("alert.first_offset", "user_id", *[f"alert.{name}" for name in ALERT[1:]])


def account_lockout_alerts(spark: SparkSession, folder: str, rule: Rule = failures_in_a_row()) -> DataFrame:
    """Series of failed logins of every user while the login log streams in."""
    run = new_run_dir(spark, "account_lockout_alerts")
    keep_alerts(stream_log(spark, folder, "login_log"), rule, f"{run}/result", f"{run}/checkpoint")
    return read_alerts(spark, f"{run}/result")


ACCOUNT_LOCKOUT_ALERTS_SQL = """
WITH a AS (
  SELECT *, count(*) FILTER (status = 'success') OVER (PARTITION BY user_id ORDER BY ts, log_offset) AS successes
  FROM login_log WHERE status IN ('fail', 'success')),
s AS (
  SELECT first(log_offset ORDER BY ts, log_offset) AS first_offset, user_id, min(ts) AS first_ts, max(ts) AS last_ts,
         count(*) AS failures, count(DISTINCT ip) AS addresses, successes
  FROM a WHERE status = 'fail' GROUP BY user_id, successes HAVING count(*) >= 3)
SELECT first_offset, s.user_id, first_ts, last_ts, failures, addresses, a.ts AS success_ts
FROM s LEFT JOIN a ON a.user_id = s.user_id AND a.successes = s.successes + 1 AND a.status = 'success'
"""
