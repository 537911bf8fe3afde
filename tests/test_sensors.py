"""Sensor parsing, running maxima and event-time windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.parsing import readings, strict_readings, with_reading
from eventide.operators.windows import event_time_window_counts
from eventide.plans import sensors
from tests.oracle import assert_same

CASES = [
    (sensors.parse_sensor_lines, sensors.PARSE_SENSOR_LINES_SQL),
    (sensors.odd_water_levels, sensors.ODD_WATER_LEVELS_SQL),
    (sensors.sensor_running_max, sensors.SENSOR_RUNNING_MAX_SQL),
    (sensors.sensor_running_max_by_first, sensors.SENSOR_RUNNING_MAX_BY_FIRST_SQL),
    (sensors.sensor_running_max_by_last, sensors.SENSOR_RUNNING_MAX_BY_LAST_SQL),
    (sensors.sensor_running_reduce, sensors.SENSOR_RUNNING_REDUCE_SQL),
    (sensors.sensor_event_time_window, sensors.SENSOR_EVENT_TIME_WINDOW_SQL),
    (sensors.login_event_time_window, sensors.LOGIN_EVENT_TIME_WINDOW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


LINES = [
    ("s1 5 3 x", True), ("s1 5", False), ("s1 x 3", False), ("s1  5 3", False), (" s1 5 3", False),
    ("s1\t5\t3", False), ("", False), ("s1 5 +3", True), ("s1 5 3   ", True), ("s1 5 3.5", False),
    ("s1 99999999999999999999 3", False), ("s1 5 2147483648", False), ("s1 -5 -2147483648", True),
    ("s1 ５ 3", False),
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "log_offset long, line string")
    got = {r["log_offset"]: r["valid"] for r in with_reading(df).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(LINES)}
    rows = {r["log_offset"]: (r["id"], r["ts"], r["vc"]) for r in readings(df).collect()}
    assert rows[7] == ("s1", 5, 3) and rows[12] == ("s1", -5, -2147483648)


def test_strict_mode_fails(spark):
    df = spark.createDataFrame([(1, "s1 5 3"), (2, "s1 x 3")], "log_offset long, line string")
    with pytest.raises(Exception, match="malformed"):
        strict_readings(df).collect()
    assert strict_readings(df.where("log_offset = 1")).count() == 1


def test_quarantine_and_readings_partition_the_feed(spark, sf001):
    out = sensors.new_run_dir(spark, "test_land")
    sensors.land_parsed_feed(sensors.read_log(spark, sf001, "sensor_feed"), out)
    good = sensors.read_landed_readings(spark, out)
    bad = sensors.read_quarantine(spark, out)
    feed = sensors.read_log(spark, sf001, "sensor_feed")
    assert good.count() + bad.count() == feed.count()
    assert bad.join(good, "log_offset").count() == 0
    assert bad.join(feed, ["log_offset", "line"]).count() == bad.count()


def _seq(spark, pairs):
    return spark.createDataFrame([(i + 1, "s1", ts, vc) for i, (ts, vc) in enumerate(pairs)],
                                 "log_offset long, id string, ts long, vc int")


@pytest.mark.parametrize("pairs,mx,first,last,red", [
    ([(1, 3), (2, 4), (4, 5)], (1, 5), (4, 5), (4, 5), (4, 5)),
    ([(2, 3), (3, 3), (4, 3)], (2, 3), (2, 3), (4, 3), (4, 3)),
    ([(1, 3), (2, 5), (3, 5), (4, 2)], (1, 5), (2, 5), (3, 5), (4, 5)),
])
def test_running_maxima_tie_rules(spark, pairs, mx, first, last, red):
    rd = _seq(spark, pairs)

    def last_row(df):
        r = df.orderBy(F.desc("log_offset")).first()
        return r["ts"], r["vc"]
    assert last_row(sensors.running_max_first_fields(rd)) == mx
    assert last_row(sensors.running_max_by(rd, "first")) == first
    assert last_row(sensors.running_max_by(rd, "last")) == last
    assert last_row(sensors.running_reduce(rd)) == red


def test_odd_filter_truncates(spark):
    rd = _seq(spark, [(1, -3), (2, 0), (3, 1), (4, 2), (5, 3)])
    assert sorted(r["vc"] for r in sensors.odd_levels(rd).collect()) == [1, 3]


def test_late_reading_dropped(spark):
    rd = _seq(spark, [(1, 0), (6, 0), (2, 0), (11, 0)])
    got = sorted((r["window_start"].timestamp(), r["n"])
                 for r in event_time_window_counts(rd, "id", "ts", "log_offset", 5).collect())
    assert got == [(0, 1), (5, 1), (10, 1)]


def test_hot_sensor_spread_over_buckets(spark):
    # One sensor holds every row; the running maximum must still match a sequential scan.
    n = 5000
    rows = [(i, "hot", i, (i * 7919) % 1000) for i in range(n)]
    rd = spark.createDataFrame(rows, "log_offset long, id string, ts long, vc int")
    got = {r["log_offset"]: r["vc"] for r in sensors.running_reduce(rd).collect()}
    best = -1
    for i, _, _, v in rows:
        best = max(best, v)
        assert got[i] == best


def test_record_parser_for_each_log_format(spark):
    from eventide import schemas
    from eventide.functions.parsing import parse_records
    # Made-up log lines in the raw comma-delimited formats, with malformed ones.
    lines = spark.createDataFrame([
        (1, "543462,1715,1464116,pv,1511658000"), (2, "543462,1715,x,pv,1511658000"),
        (3, "543462,1715,1464116,pv"), (4, "543462,1715,1464116,pv,1511658000,extra"),
        (5, "34729,create,,1558430842"), (6, "34730,pay,sd76f87d6,1558430844,"),
    ], "log_offset long, line string")
    ub = {r["log_offset"]: tuple(r)[1:] for r in
          parse_records(lines.where("log_offset <= 4"), schemas.USER_BEHAVIOR_RECORD, keep=("log_offset",)).collect()}
    assert ub == {1: (543462, 1715, 1464116, "pv", 1511658000), 4: (543462, 1715, 1464116, "pv", 1511658000)}
    orders = {r["log_offset"]: tuple(r)[1:] for r in
              parse_records(lines.where("log_offset >= 5"), schemas.ORDER_RECORD, keep=("log_offset",)).collect()}
    assert orders == {5: (34729, "create", "", 1558430842), 6: (34730, "pay", "sd76f87d6", 1558430844)}
    with pytest.raises(Exception, match="malformed record"):
        parse_records(lines, schemas.USER_BEHAVIOR_RECORD, strict=True).collect()


def test_record_parser_agrees_with_sensor_rule(spark, odd):
    from eventide import schemas
    from eventide.functions.parsing import parse_records
    feed = sensors.read_log(spark, odd, "sensor_feed")
    got = parse_records(feed, schemas.SENSOR_RECORD, delimiter=" ", keep=("log_offset",))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, readings(feed).collect()))


def test_line_break_after_a_number_is_no_digit(spark):
    lines = spark.createDataFrame([("s1 5 3",), ("s1 5 3\r",), ("s1 5\n 3",), ("s1 5 3\n",)], "line string")
    assert [r.valid for r in with_reading(lines).collect()] == [True, False, False, False]


def test_time_beyond_timestamps_keeps_the_reading(spark):
    rows = [(1, "s1", 7), (2, "s1", 1_777_000_000_000_000), (3, "s1", (1 << 63) - 1), (4, "s1", 8)]
    counts = event_time_window_counts(spark.createDataFrame(rows, "log_offset long, id string, ts long"), "id", "ts", "log_offset", 5)
    found = {r.window_start and int(r.window_start.timestamp()): r.n for r in counts.collect()}
    assert found[5] == 1 and sum(found.values()) == 3
