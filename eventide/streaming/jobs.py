"""Streaming jobs: landing raw logs, continuously updated metrics, per-key emitters,
stream-stream reconciliation and windowed counts.

Each job is a function of input stream(s), an output folder and a checkpoint folder, so
it can be pointed at any source. Every job resumes from its checkpoint after a stop:
sources remember what they read, stateful operators keep their state, and sinks commit
each micro-batch once. The ``*_stream`` / ``ingest_*`` functions of ``(spark, folder)``
run a job over a log table until everything available is processed and return the
result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.parsing import readings, tokens, with_reading
from eventide.functions.time import millis_to_ts, seconds_to_ts, with_event_time
from eventide.operators.running import running_max, running_sum
from eventide.plans.advertising import KEYS, count_clicks
from eventide.plans.clickstream import page_view_rows
from eventide.plans.orders import MATCH_COLUMNS, payments, receipts
from eventide.plans.words import tokenize, word_totals
from eventide.session import new_run_dir
from eventide.sources.tables import stream_log
from eventide.streaming.carried import Step, append_carried, running_step, session_step
from eventide.streaming.runner import append_to_files, drain, read_files, read_latest, upsert_levels
from eventide.streaming.seen import append_distinct
from eventide.streaming.stateful import (PAIR_OUT, RUNNING_COUNT_OUT, RUNNING_MAX_OUT, keyed_pair_once,
                                         keyed_running_count, keyed_running_max)
from eventide.streaming.windows import COUNT_WINDOW_OUT, count_window_stream, timed_tokens, window_counts

# Event-time column added when each log is landed: (new column, source column, unit).
EVENT_TIME = {
    "user_behavior": ("event_time", "ts", "s"),
    "ad_click_log": ("event_time", "ts", "s"),
    "marketing_events": ("event_time", "ts_ms", "ms"),
    "order_log": ("event_ts", "event_time", "s"),
    "receipt_log": ("event_ts", "event_time", "s"),
    "login_log": ("event_time", "ts", "s"),
}


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/result", f"{run}/checkpoint"


# --- landing raw logs ----------------------------------------------------------------

def typed_events(df: DataFrame, name: str) -> DataFrame:
    """One row per ``log_offset`` with the log's event-time column added.

    Batch or stream. On a stream, every offset seen is remembered, so a copy is dropped and
    a first delivery is kept however late it comes.
    """
    new_col, src, unit = EVENT_TIME[name]
    stamped = df.withColumn(new_col, millis_to_ts(F.col(src)) if unit == "ms" else seconds_to_ts(F.col(src)))
    return stamped.dropDuplicates(["log_offset"])


def land_log(stream: DataFrame, name: str, out: str, checkpoint: str, **kw):
    """Append a raw log stream to a typed table at ``out``, one row per event."""
    return append_to_files(typed_events(stream, name), out, checkpoint, **kw)


def _ingest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    out, ckpt = _paths(spark, f"ingest_{name}")
    typed = typed_events(stream_log(spark, folder, name), name)
    append_to_files(typed, out, ckpt)
    return read_files(spark, out, typed.schema.simpleString()).select(*typed.columns)


def ingest_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Land the clickstream as a typed table, once per event, with ``event_time``."""
    return _ingest(spark, folder, "user_behavior")


def ingest_ad_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land the ad click log as a typed table, once per logged row, with ``event_time``."""
    return _ingest(spark, folder, "ad_click_log")


def ingest_marketing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land app-store events, once per event, with millisecond times as ``event_time``."""
    return _ingest(spark, folder, "marketing_events")


def ingest_order_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land the order lifecycle log, once per logged row, with ``event_ts``."""
    return _ingest(spark, folder, "order_log")


def ingest_receipt_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land payment receipts, replayed copies dropped, with ``event_ts``."""
    return _ingest(spark, folder, "receipt_log")


def ingest_login_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land login attempts, once per attempt, with ``event_time``."""
    return _ingest(spark, folder, "login_log")


READING_TABLE = "log_offset long, id string, ts long, vc int, event_time timestamp, received_at timestamp"
QUARANTINE_TABLE = "log_offset long, received_at timestamp, line string"


def land_sensor_feed(stream: DataFrame, out: str, checkpoint: str, **kw):
    """Parse the raw sensor feed continuously: valid readings to ``out/readings``,
    malformed lines unchanged to ``out/quarantine``.

    Each micro-batch is parsed once and written to both tables under its batch id with
    overwrite, so a re-executed batch replaces its own output: nothing lost or doubled.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = with_reading(batch).persist()
        try:
            (parsed.where(F.col("valid"))
             .select("log_offset", "id", "ts", "vc", seconds_to_ts(F.col("ts")).alias("event_time"), "received_at")
             .write.mode("overwrite").parquet(f"{out}/readings/batch_id={batch_id}"))
            (parsed.where(~F.col("valid")).select("log_offset", "received_at", "line")
             .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        finally:
            parsed.unpersist()

    return drain(stream.writeStream.foreachBatch(write), checkpoint, **kw)


def read_landed_sensor_feed(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The landed readings and quarantined lines (without their batch folders' ids)."""
    readings_table = read_files(spark, f"{out}/readings", READING_TABLE)
    quarantine = read_files(spark, f"{out}/quarantine", QUARANTINE_TABLE)
    return (readings_table.select("log_offset", "id", "ts", "vc", "event_time", "received_at"),
            quarantine.select("log_offset", "received_at", "line"))


def ingest_sensor_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously parse the sensor feed; returns the readings table (quarantine beside it)."""
    out, ckpt = _paths(spark, "ingest_sensor_feed")
    land_sensor_feed(stream_log(spark, folder, "sensor_feed"), out, ckpt)
    return read_landed_sensor_feed(spark, out)[0]


def stamp_ingest_time(stream: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``ingest_time``: the time the job took the row in (one value per micro-batch),
    or ``clock`` when a test injects one."""
    return stream.withColumn("ingest_time", clock if clock is not None else F.current_timestamp())


def stamp_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sensor lines as ingested, each stamped with its ingest time."""
    out, ckpt = _paths(spark, "stamp_ingest_time")
    append_to_files(stamp_ingest_time(stream_log(spark, folder, "sensor_feed")), out, ckpt)
    return read_files(spark, out, "log_offset long, received_at timestamp, line string, ingest_time timestamp")


# --- continuously updated metrics ----------------------------------------------------

def click_counts_stream(clicks: DataFrame, out: str, checkpoint: str, **kw):
    """Clicks per province and ad, updated per micro-batch in a table of levels."""
    return upsert_levels(count_clicks(clicks), KEYS, out, checkpoint, **kw)


def ad_clicks_by_province_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province and ad, kept up to date while the click log streams in."""
    out, ckpt = _paths(spark, "ad_clicks_by_province_stream")
    click_counts_stream(stream_log(spark, folder, "ad_click_log"), out, ckpt)
    return read_latest(spark, out, ["province", "ad_id"], "province string, ad_id long, n long")


def marketing_counts(events: DataFrame) -> DataFrame:
    """Distinct events per channel and behavior; replays arriving later count once."""
    return (events.dropDuplicates(["log_offset"]).groupBy("channel", "behavior")
            .agg(F.count(F.lit(1)).alias("n")))


def marketing_by_channel_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct app-store events per channel and behavior, kept up to date from the streaming log."""
    out, ckpt = _paths(spark, "marketing_by_channel_stream")
    upsert_levels(marketing_counts(stream_log(spark, folder, "marketing_events")), ["channel", "behavior"], out, ckpt)
    return read_latest(spark, out, ["channel", "behavior"], "channel string, behavior string, n long")


def page_view_total(clicks: DataFrame) -> DataFrame:
    """One row ``('pv', n)``: distinct page-view events so far."""
    views = clicks.where(F.col("behavior") == "pv").select("log_offset")
    return (views.dropDuplicates(["log_offset"])
            .groupBy(F.lit("pv").alias("metric")).agg(F.count(F.lit(1)).alias("n")))


def page_views_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Total distinct page-view events, kept up to date from the streaming clickstream."""
    out, ckpt = _paths(spark, "page_views_stream")
    upsert_levels(page_view_total(stream_log(spark, folder, "user_behavior")), ["metric"], out, ckpt)
    return read_latest(spark, out, ["metric"], "metric string, n long")


def visitor_total(clicks: DataFrame) -> DataFrame:
    """One row ``('uv', n)``: distinct page-viewing users so far, remembered forever."""
    return (clicks.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
            .groupBy(F.lit("uv").alias("metric")).agg(F.count(F.lit(1)).alias("n")))


def unique_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-viewing users, kept up to date from the streaming clickstream."""
    out, ckpt = _paths(spark, "unique_visitors_stream")
    upsert_levels(visitor_total(stream_log(spark, folder, "user_behavior")), ["metric"], out, ckpt)
    return read_latest(spark, out, ["metric"], "metric string, n long")


def word_count_stream(lines: DataFrame, out: str, checkpoint: str, **kw):
    """Keep per-token totals of a line stream, upserted per micro-batch into ``out``."""
    return upsert_levels(word_totals(lines), ["word"], out, checkpoint, **kw)


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-token totals kept up to date while the chat feed streams in."""
    out, ckpt = _paths(spark, "stream_word_count")
    word_count_stream(stream_log(spark, folder, "text_lines"), out, ckpt)
    return read_latest(spark, out, ["word"], "word string, n long")


def processing_time_counts(lines: DataFrame, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Tokens per word in tumbling (or, with ``slide``, sliding) windows of the wall clock
    at ingestion.

    The clock has one value per micro-batch, so windows are no finer than the trigger;
    a zero-delay watermark on it lets closed windows leave the state store.
    """
    stamped = lines.withColumn("ptime", F.current_timestamp()).withWatermark("ptime", "0 seconds")
    toks = stamped.select("ptime", F.explode(tokens(F.col("line"))).alias("word"))
    win = F.window("ptime", size, slide) if slide else F.window("ptime", size)
    return (toks.groupBy("word", win.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def processing_time_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live word counts in five-second wall-clock windows while the chat feed streams in."""
    out, ckpt = _paths(spark, "processing_time_window_stream")
    upsert_levels(processing_time_counts(stream_log(spark, folder, "text_lines")), ["word", "window_start"], out, ckpt)
    return read_latest(spark, out, ["word", "window_start"],
                       "word string, window_start timestamp, window_end timestamp, n long")


# --- per-key emitters ---------------------------------------------------------------

def keyed_state_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed token with its word's updated total, from per-word state."""
    out, ckpt = _paths(spark, "keyed_state_word_count")
    lines = stream_log(spark, folder, "text_lines")
    toks = lines.select("log_offset", F.posexplode(tokens(F.col("line"))).alias("position", "word"))
    append_to_files(keyed_running_count(toks), out, ckpt)
    return read_files(spark, out, RUNNING_COUNT_OUT)


def sensor_running_max_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed reading with its sensor's maximum level so far and first ``ts``."""
    out, ckpt = _paths(spark, "sensor_running_max_stream")
    append_to_files(keyed_running_max(readings(stream_log(spark, folder, "sensor_feed"))), out, ckpt)
    return read_files(spark, out, RUNNING_MAX_OUT)


# --- one row per event with the value so far ------------------------------------------

def _carried(spark: SparkSession, job: str, stream: DataFrame, step: Step, schema: str) -> DataFrame:
    out, ckpt = _paths(spark, job)
    append_carried(stream, step, out, ckpt)
    return read_files(spark, out, schema).drop("batch_id")


def click_totals(clicks: DataFrame) -> tuple[DataFrame, Step]:
    """Every click with the clicks of its province and ad so far."""
    return clicks.select("log_offset", *KEYS), running_step(KEYS, ["log_offset"], {"n": running_sum(F.lit(1))})


def ad_clicks_running_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The click total of its province and ad on every click while the click log streams in."""
    return _carried(spark, "ad_clicks_running_stream", *click_totals(stream_log(spark, folder, "ad_click_log")),
                    "log_offset long, province string, ad_id long, n long")


def page_view_counter(clicks: DataFrame) -> tuple[DataFrame, Step]:
    """Every page view with the number of page views so far; one delivered again counts and appears once."""
    return (page_view_rows(clicks).select("log_offset").dropDuplicates(["log_offset"]),
            running_step([], ["log_offset"], {"n": running_sum(F.lit(1))}))


def page_views_running_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The page-view counter on every page view while the clickstream streams in."""
    return _carried(spark, "page_views_running_stream", *page_view_counter(stream_log(spark, folder, "user_behavior")),
                    "log_offset long, n long")


def visitor_counter(clicks: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Every page view with the number of distinct visitors so far, remembered for the whole stream."""
    views = page_view_rows(clicks).select("log_offset", "user_id").dropDuplicates(["log_offset"])
    return append_distinct(views, "user_id", "log_offset", out, checkpoint, **kw)


def unique_visitors_running_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct visitors on every page view while the clickstream streams in."""
    out, ckpt = _paths(spark, "unique_visitors_running_stream")
    visitor_counter(stream_log(spark, folder, "user_behavior"), out, ckpt)
    return read_files(spark, out, "log_offset long, user_id long, n long").select("log_offset", "user_id", "n")


def highest_levels(rd: DataFrame) -> tuple[DataFrame, Step]:
    """Every reading with its sensor's highest level so far as ``first`` and ``last``: the readings that
    reached it first and last."""

    def holder(tie: Column) -> Column:
        return F.struct("vc", tie.alias("tie"), "ts")

    return rd, running_step(["id"], ["log_offset"], {"first": running_max(holder(-F.col("log_offset"))),
                                                     "last": running_max(holder(F.col("log_offset")))})


def sensor_running_max_by_stream(spark: SparkSession, folder: str) -> DataFrame:
    """On every streamed reading its sensor's highest level so far, and when it was first and last reached."""
    level = "struct<vc: int, tie: long, ts: long>"
    found = _carried(spark, "sensor_running_max_by_stream", *highest_levels(readings(stream_log(spark, folder, "sensor_feed"))),
                     f"log_offset long, id string, first {level}, last {level}")
    return found.select("log_offset", "id", "first.vc", F.col("first.ts").alias("first_ts"), F.col("last.ts").alias("last_ts"))


def folded_readings(rd: DataFrame) -> tuple[DataFrame, Step]:
    """Every reading with its sensor's highest level so far as ``highest``."""
    return rd, running_step(["id"], ["log_offset"], {"highest": running_max(F.col("vc"))})


def sensor_running_reduce_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed reading folded into its sensor's last result: its own time, the highest level so far."""
    found = _carried(spark, "sensor_running_reduce_stream", *folded_readings(readings(stream_log(spark, folder, "sensor_feed"))),
                     "log_offset long, id string, ts long, highest int")
    return found.select("log_offset", "id", "ts", F.col("highest").alias("vc"))


# --- windows over the chat feed ---------------------------------------------------------

def count_window_word_sum_stream(spark: SparkSession, folder: str) -> DataFrame:
    """On every second occurrence of a word in the streaming chat feed, the sum over its last five."""
    out, ckpt = _paths(spark, "count_window_word_sum_stream")
    append_to_files(count_window_stream(tokenize(stream_log(spark, folder, "text_lines"))), out, ckpt)
    return read_files(spark, out, COUNT_WINDOW_OUT)


def tumbling_window_word_sum_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word in five-second windows of the streaming chat feed, once a window has closed."""
    out, ckpt = _paths(spark, "tumbling_window_word_sum_stream")
    toks = timed_tokens(stream_log(spark, folder, "text_lines"))
    append_to_files(window_counts(toks, "received_at", "5 seconds"), out, ckpt)
    return read_files(spark, out, "word string, window_start timestamp, window_end timestamp, n long")


def word_sessions(lines: DataFrame, gap_us: int = 3_000_000) -> tuple[DataFrame, Step]:
    """Sessions of each word that end after ``gap_us`` without it."""
    return lines.select("received_at", F.explode_outer(tokens(F.col("line"))).alias("word")), session_step(gap_us)


def session_window_word_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each word, closed by three seconds without it, while the chat feed streams in."""
    return _carried(spark, "session_window_word_stats_stream", *word_sessions(stream_log(spark, folder, "text_lines")),
                    "word string, session_start timestamp, session_end timestamp, n long")


# --- reconciliation -------------------------------------------------------------------

def reconcile_stream(orders: DataFrame, notices: DataFrame) -> DataFrame:
    """Stream-stream inner join on ``tx_id``; both sides wait in state indefinitely and a
    replayed receipt is dropped before it can match again."""
    return payments(orders).join(receipts(notices), "tx_id", "inner").select(*MATCH_COLUMNS)


def reconcile_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Payments matched to receipts continuously as both logs stream in, each match once."""
    out, ckpt = _paths(spark, "reconcile_orders_stream")
    joined = reconcile_stream(stream_log(spark, folder, "order_log"), stream_log(spark, folder, "receipt_log"))
    append_to_files(joined, out, ckpt)
    return read_files(spark, out, PAIR_OUT)


def pair_once_stream(orders: DataFrame, notices: DataFrame) -> DataFrame:
    """Consume-once pairing over two streams, one waiting record per ``tx_id`` in state."""
    pays = payments(orders).select(
        "tx_id", F.lit(0).alias("side"), F.col("order_offset").alias("off"), F.col("pay_time").alias("t"),
        "order_id", F.lit(None).cast("string").alias("pay_channel"))
    recs = receipts(notices).select(
        "tx_id", F.lit(1).alias("side"), F.col("receipt_offset").alias("off"), F.col("receipt_time").alias("t"),
        F.lit(0).cast("long").alias("order_id"), "pay_channel")  # a null beside them would round large ids
    return keyed_pair_once(pays.unionByName(recs))


def match_once_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume-once payment/receipt pairing over both streaming logs."""
    out, ckpt = _paths(spark, "match_once_stream")
    pairs = pair_once_stream(stream_log(spark, folder, "order_log"), stream_log(spark, folder, "receipt_log"))
    append_to_files(pairs, out, ckpt)
    return read_files(spark, out, PAIR_OUT)


# --- event-time windows -----------------------------------------------------------------

def event_time_window_stream(readings: DataFrame, key: str, size: str = "5 seconds",
                             delay: str = "0 seconds") -> DataFrame:
    """Rows per key in tumbling event-time windows, emitted once the watermark (the
    largest event time seen minus ``delay``) passes the window end; later rows for a
    closed window are dropped."""
    timed = with_event_time(readings, "ts", "s", delay)
    win = F.window("event_time", size)
    return (timed.groupBy(key, win.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def sensor_event_time_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Five-second event-time window counts per sensor, emitted as windows close."""
    out, ckpt = _paths(spark, "sensor_event_time_window_stream")
    counts = event_time_window_stream(readings(stream_log(spark, folder, "sensor_feed")), "id")
    append_to_files(counts, out, ckpt)
    return read_files(spark, out, "id string, window_start timestamp, window_end timestamp, n long")


# The landed logs as SQL: distinct rows plus the event-time column.
INGEST_USER_BEHAVIOR_SQL = "SELECT DISTINCT *, make_timestamp(ts * 1000000) AS event_time FROM user_behavior"
INGEST_AD_CLICK_LOG_SQL = "SELECT DISTINCT *, make_timestamp(ts * 1000000) AS event_time FROM ad_click_log"
INGEST_MARKETING_EVENTS_SQL = "SELECT DISTINCT *, make_timestamp(ts_ms * 1000) AS event_time FROM marketing_events"
INGEST_ORDER_LOG_SQL = "SELECT DISTINCT *, make_timestamp(event_time * 1000000) AS event_ts FROM order_log"
INGEST_RECEIPT_LOG_SQL = "SELECT DISTINCT *, make_timestamp(event_time * 1000000) AS event_ts FROM receipt_log"
INGEST_LOGIN_LOG_SQL = "SELECT DISTINCT *, make_timestamp(ts * 1000000) AS event_time FROM login_log"

INGEST_SENSOR_FEED_SQL = """
WITH p AS (SELECT log_offset, received_at, string_split(rtrim(line, ' '), ' ') AS f FROM sensor_feed)
SELECT log_offset, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc,
       make_timestamp(TRY_CAST(f[2] AS BIGINT) * 1000000) AS event_time, received_at
FROM p
WHERE len(f) >= 3
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""
