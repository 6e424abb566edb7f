"""Ready-to-run jobs: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Batch
jobs return lazy DataFrames.  Jobs that write (file sinks, streams) run
their write first, into a fresh folder under the session's checkpoint root,
and return what reads back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.decode import decode
from tallyflow.operators import (events, forecast, live, metrics, reconcile, requests,
                                 routing, runs, topic_health, windows)
from tallyflow.plans import aggregate_job as agg_job
from tallyflow.plans import route_job as rjob
from tallyflow.session import fresh_dir
from tallyflow.sources import bridge
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.sources.topic import DEFAULT_TOPIC, messages, start_offsets_filter
from tallyflow.streaming import aggregate as sagg
from tallyflow.streaming import replay
from tallyflow.streaming import routing as sroute
from tallyflow.streaming import status as sstatus


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _accepted(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return events.accepted_events(_topic(spark, data_dir), topic)


# ---- message topic: scan and decode -------------------------------------------------

def kafka_scan(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic as text messages."""
    return messages(_topic(spark, data_dir), topic)


def safe_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its decode outcome."""
    return events.safe_json_decode(_topic(spark, data_dir))


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the messages that decode."""
    return events.drop_invalid(_topic(spark, data_dir))


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the messages that fail to decode, with the reason."""
    return events.decode_rejects(_topic(spark, data_dir))


def project_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events as user and total."""
    return events.project_total(_topic(spark, data_dir))


def event_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events in their display form."""
    return events.event_display(_topic(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode outcomes per hour."""
    return events.reject_reason_counts(_topic(spark, data_dir))


def reject_rate_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode failure rate per partition."""
    return events.reject_rate_by_partition(_topic(spark, data_dir))


def decode_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lenient coercions were applied."""
    return events.decode_coercion_report(_topic(spark, data_dir))


def invalid_utf8_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose bytes are not valid UTF-8."""
    return topic_health.invalid_utf8(_topic(spark, data_dir))


def oversized_messages(spark: SparkSession, data_dir: str, limit_bytes: int = 1024) -> DataFrame:
    """Messages above a size limit."""
    return topic_health.oversized_messages(_topic(spark, data_dir), limit_bytes)


# ---- message topic: sums ---------------------------------------------------------------

def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over the whole topic."""
    return windows.keyed_sum(_accepted(spark, data_dir))


def tumbling_window_sum(spark: SparkSession, data_dir: str, length_seconds: int = 5) -> DataFrame:
    """Per user and window."""
    return windows.window_sum(_accepted(spark, data_dir), length_seconds)


def int32_wrap_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals with 32-bit wrap-around addition."""
    return windows.wrapped_window_sum(_accepted(spark, data_dir))


def counter_overflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals that overflow 32 bits."""
    return windows.overflowing_windows(_accepted(spark, data_dir))


def json_line_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each window total's JSON line to a text sink, then return the
    rendered rows read back from a Parquet copy written beside it."""
    root = fresh_dir(spark, "json-lines")
    rendered = windows.json_lines(windows.window_sum(_accepted(spark, data_dir)))
    rendered.write.parquet(f"{root}/rendered")
    written = spark.read.parquet(f"{root}/rendered")
    agg_job.write_json_lines(written, f"{root}/lines")
    return written


def user_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day."""
    return windows.daily_totals(_accepted(spark, data_dir))


def user_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's cumulative total across windows."""
    return windows.running_totals(_accepted(spark, data_dir))


def top_users_per_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top users of each hour."""
    return windows.top_users_per_hour(_accepted(spark, data_dir), k)


def hot_key_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users whose share could skew per-user processing."""
    return windows.user_shares(_accepted(spark, data_dir), min_share)


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users sending at least a given share of messages."""
    return windows.heavy_hitters(_accepted(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ count of users per hour."""
    return windows.distinct_users_per_hour(_accepted(spark, data_dir))


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of counters per hour."""
    return windows.counter_quantiles_per_hour(_accepted(spark, data_dir))


def near_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User names differing only in case or white space."""
    return windows.near_duplicate_users(_accepted(spark, data_dir))


def aggregate_from_latest(spark: SparkSession, data_dir: str,
                          start_offsets: dict[int, int] | None = None) -> DataFrame:
    """Window totals of rows at or after each partition's start offset."""
    records = start_offsets_filter(_topic(spark, data_dir), start_offsets or {})
    return (windows.window_sum(events.accepted_events(records, DEFAULT_TOPIC))
            .select("window_start", "user", "total"))


def live_window_sum(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per user and trigger of the live job, by the offsets that the trigger read."""
    return live.live_totals(_accepted(spark, data_dir, topic), read_table(spark, data_dir, "trigger_log"))


def skipped_message_backfill(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Window totals of the messages that the live job skipped when it was redeployed."""
    gaps = live.offset_gaps(read_table(spark, data_dir, "trigger_log").where(F.col("topic") == topic))
    return live.skipped_totals(_accepted(spark, data_dir, topic), gaps)


def dead_letter_replay(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Window totals of messages that were rejected only for their unknown fields."""
    root = fresh_dir(spark, "replay")
    replay.replay_dead_letters(_topic(spark, data_dir), f"{root}/totals", f"{root}/dead-letters",
                               f"{root}/ledger", topic)
    return sagg.read_merged_totals(spark, f"{root}/totals")


# ---- message topic: health -------------------------------------------------------------

def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retries stored right after an identical message."""
    return topic_health.duplicate_messages(_topic(spark, data_dir))


def deduplicated_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals with producer retries removed."""
    records = _topic(spark, data_dir).where(F.col("topic") == DEFAULT_TOPIC)
    kept = topic_health.flag_retries(records).where(~F.col("is_retry"))
    return (windows.window_sum(events.accepted_events(kept, DEFAULT_TOPIC))
            .select("window_start", "user", "total", "messages"))


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each partition's offsets."""
    return topic_health.offset_gaps(_topic(spark, data_dir))


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per partition and hour."""
    return topic_health.partition_throughput(_topic(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose producer time lags far behind."""
    return topic_health.late_records(_topic(spark, data_dir))


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message keys found in more than one partition of a topic."""
    return topic_health.key_partition_spread(_topic(spark, data_dir))


def message_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected messages for the coming hours."""
    return forecast.volume_forecast(_topic(spark, data_dir))


# ---- producer requests -----------------------------------------------------------------

def envelope_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per record of each request body."""
    return bridge.unpack(read_table(spark, data_dir, "bridge_posts"))


def envelope_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that yield no message, with the reason."""
    return bridge.rejects(read_table(spark, data_dir, "bridge_posts"))


def envelope_to_window_sum(spark: SparkSession, data_dir: str,
                           topic: str = DEFAULT_TOPIC, length_seconds: int = 5) -> DataFrame:
    """Window totals computed from the requests."""
    posts = read_table(spark, data_dir, "bridge_posts").where(F.col("topic") == topic)
    decoded = decode(bridge.as_messages(bridge.unpack(posts)), "raw")
    accepted = decoded.where(F.col("reject_reason").isNull())
    return windows.window_sum(accepted, length_seconds).select("window_start", "user", "total")


def duplicate_post_report(spark: SparkSession, data_dir: str,
                          max_gap_seconds: float = 60.0) -> DataFrame:
    """Client retries of an identical request."""
    return requests.duplicate_posts(read_table(spark, data_dir, "bridge_posts"), max_gap_seconds)


# ---- line router -----------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_lines")


def bounded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input lines as stored."""
    return _lines(spark, data_dir).select("run_id", "seq", "value")


def validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's route, data or errors."""
    return routing.validate_and_route(_lines(spark, data_dir))


def outcome_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text written for each line."""
    return routing.outcome_lines(_lines(spark, data_dir))


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's log entry."""
    return routing.row_audit(_lines(spark, data_dir))


def outcome_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success and error counts per run."""
    return routing.outcome_counters(_lines(spark, data_dir))


def route_outcome_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per hour and route."""
    return routing.outcome_by_hour(_lines(spark, data_dir))


def route_error_rate_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's error share and final state."""
    return routing.error_rate_per_run(_lines(spark, data_dir),
                                      read_table(spark, data_dir, "job_status"))


def counter_samples_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the router's counters to a metrics table, then return them as read back."""
    table = f"{fresh_dir(spark, 'metrics')}/metric_samples"
    routing.append_metric_samples(routing.counter_samples(_lines(spark, data_dir)), table)
    metric = F.when(F.col("metric") == routing.COUNTER_METRICS["success_counter"],
                    F.lit("success_counter")).otherwise(F.lit("error_counter"))
    return spark.read.parquet(table).select(
        "sample_ts", F.col("job_id").alias("run_id"), metric.alias("counter"), "value")


def error_rate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose error share departs from the usual."""
    return forecast.error_share_anomalies(_lines(spark, data_dir), _samples(spark, data_dir))


def _run_router(spark: SparkSession, data_dir: str) -> rjob.RouteRun:
    root = fresh_dir(spark, "route-job")
    run = rjob.run_route_job(_lines(spark, data_dir), f"{root}/out", f"{root}/counters",
                             metrics_table=f"{root}/metric_samples")
    if run.state != "FINISHED":
        raise RuntimeError(f"route job failed: {run.error}")
    return run


def route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router (both folders and per-run counters written), then return
    the routed rows as it recorded them."""
    return rjob.read_routed(spark, _run_router(spark, data_dir))


def route_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the input lines as a stream, restart it on the same checkpoint, and
    return the routed rows recorded with the written lines."""
    root = fresh_dir(spark, "route-stream")
    for _ in range(2):  # the restart finds nothing new and writes nothing
        q = sroute.start_route_stream(stream_table(spark, data_dir, "route_lines"),
                                      f"{root}/out", f"{root}/checkpoint")
        q.awaitTermination()
    return sroute.read_routed_rows(spark, f"{root}/out")


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's published counters against the lines it read."""
    return reconcile.counter_reconciliation(_lines(spark, data_dir),
                                            read_table(spark, data_dir, "metric_samples"))


def output_landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the router should have written per folder, against the committed lines found
    there."""
    return reconcile.output_landing_check(_lines(spark, data_dir),
                                          read_table(spark, data_dir, "bucket_objects"))


# ---- output bucket ---------------------------------------------------------------------

def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects")


# ---- metrics ---------------------------------------------------------------------------

def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.series_values(_samples(spark, data_dir))


def error_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' value at every step."""
    return _series(spark, data_dir)


def error_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error counter values above zero."""
    return metrics.error_filter(_series(spark, data_dir))


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and success counters summed per step."""
    return metrics.counter_totals(_series(spark, data_dir))


def running_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running-jobs gauge summed per step."""
    return metrics.running_jobs(_series(spark, data_dir))


def error_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last failing value and its colour."""
    return metrics.error_indicator(metrics.error_filter(_series(spark, data_dir)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-step panel of one refresh; ``metrics.refresh`` gives all panels."""
    return metrics.refresh(_samples(spark, data_dir)).steps


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refresh of the dashboard, each over the 5 minutes before it."""
    return metrics.live_refreshes(_samples(spark, data_dir))


def error_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with the error total above a threshold."""
    return metrics.alert_episodes(metrics.counter_totals(_series(spark, data_dir)))


def error_share_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failing fraction of lines per step."""
    return metrics.error_share(metrics.counter_totals(_series(spark, data_dir)))


def run_counter_finals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's last published counters."""
    return metrics.counter_finals(_samples(spark, data_dir))


def stale_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each series last reported and went stale."""
    return metrics.stale_series(_samples(spark, data_dir))


def scrape_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed scrapes."""
    return metrics.scrape_gaps(_samples(spark, data_dir))


def replica_dedup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two scrapers' samples merged into one stream."""
    return metrics.merge_replicas(_samples(spark, data_dir))


# ---- job status ------------------------------------------------------------------------

def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_status")


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest resource's current snapshot."""
    return runs.latest_run_status(_status(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each finished run ran."""
    return runs.run_durations(_status(spark, data_dir))


def run_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The states each resource went through."""
    return runs.state_history(_status(spark, data_dir))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose final state is failure."""
    return runs.failed_runs(_status(spark, data_dir))


def missed_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled minutes with no run created."""
    return runs.missed_schedules(spark, _status(spark, data_dir))


def concurrent_runs_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most runs running at once, per hour."""
    return runs.peak_running_per_hour(spark, _status(spark, data_dir))


def running_jobs_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running jobs per minute, counted from status."""
    return runs.running_per_step(spark, _status(spark, data_dir))


def run_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the status snapshots as a stream into a versioned current-status table."""
    root = fresh_dir(spark, "run-status")
    q = sstatus.start_status_upserts(stream_table(spark, data_dir, "job_status"),
                                     f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return runs.current_status(sstatus.read_current(spark, f"{root}/table"))


# ---- streaming aggregate ---------------------------------------------------------------

def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records")


def aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming aggregate over the topic table, emitting each window's
    JSON line once it closes, and return the final totals with their lines."""
    root = fresh_dir(spark, "aggregate-job")
    q = sagg.start_closing_totals(_topic_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    # The replay is finite: windows still open at its end close now.
    sagg.flush_open_windows(spark, f"{root}/out")
    return sagg.read_emitted_totals(spark, f"{root}/out")


def resumable_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream, stop, restart on the same checkpoint; return the final totals."""
    root = fresh_dir(spark, "resumable")
    for _ in range(2):
        q = sagg.start_window_totals(_topic_stream(spark, data_dir), f"{root}/out",
                                     f"{root}/checkpoint")
        q.awaitTermination()
    return sagg.read_window_totals(spark, f"{root}/out").select("window_start", "user", "total")


def aggregate_with_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals and hourly dead letters from one read."""
    root = fresh_dir(spark, "dead-letter")
    q = sagg.start_with_dead_letter(_topic_stream(spark, data_dir), f"{root}/out",
                                    f"{root}/checkpoint")
    q.awaitTermination()
    sagg.flush_open_windows(spark, f"{root}/out/totals")
    return sagg.read_dead_letters(spark, f"{root}/out")


def window_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch partial sums merged by key."""
    root = fresh_dir(spark, "merge")
    q = sagg.start_merged_totals(_topic_stream(spark, data_dir), f"{root}/target",
                                 f"{root}/checkpoint")
    q.awaitTermination()
    return sagg.read_merged_totals(spark, f"{root}/target")


def watermarked_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time windows whose watermark drops late rows."""
    root = fresh_dir(spark, "watermarked")
    q = sagg.start_watermarked_totals(_topic_stream(spark, data_dir), f"{root}/out",
                                      f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")
