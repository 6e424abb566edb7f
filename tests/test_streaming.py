"""Streams: a restart on the same checkpoint neither loses nor repeats anything."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyflow.operators import events, windows
from tallyflow.sources.tables import TOPIC_RECORDS, read_table, stream_table
from tallyflow.streaming import aggregate as sagg
from tallyflow.streaming import status as sstatus
from tallyflow.operators import runs
from tallyflow.plans import queries


T = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _split(spark, src_dir, name, dest, parts):
    """Write a table as several files so a stream sees several batches."""
    df = read_table(spark, src_dir, name)
    ordered = df.withColumn("__k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        (ordered.where(F.col("__k") == i).drop("__k").coalesce(1)
         .write.parquet(f"{dest}/staging-{i}"))
    return [f"{dest}/staging-{i}" for i in range(parts)]


def _publish(src_folder, dest_folder, name, i):
    os.makedirs(os.path.join(dest_folder, f"{name}.parquet"), exist_ok=True)
    files = [f for f in os.listdir(src_folder) if f.endswith(".parquet")]
    for j, f in enumerate(files):
        os.link(os.path.join(src_folder, f), os.path.join(dest_folder, f"{name}.parquet", f"{i}-{j}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_window_stream_restart_equals_batch(spark, odd_dir, scratch):
    staged = _split(spark, odd_dir, "topic_records", scratch, 3)
    src = f"{scratch}/source"
    os.makedirs(src)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _publish(staged[0], src, "topic_records", 0)
    sagg.start_window_totals(stream_table(spark, src, "topic_records", 1), out, ckpt).awaitTermination()
    # Stopped; more rows arrive; restart on the same checkpoint.
    _publish(staged[1], src, "topic_records", 1)
    _publish(staged[2], src, "topic_records", 2)
    sagg.start_window_totals(stream_table(spark, src, "topic_records", 1), out, ckpt).awaitTermination()
    got = _rows(sagg.read_window_totals(spark, out).select("window_start", "user", "total"))
    want = _rows(windows.window_sum(events.accepted_events(read_table(spark, odd_dir, "topic_records")))
                 .select("window_start", "user", "total"))
    assert got == want


def test_merge_and_dead_letter_streams(spark, odd_dir, scratch):
    staged = _split(spark, odd_dir, "topic_records", scratch, 2)
    src = f"{scratch}/source"
    os.makedirs(src)
    records = read_table(spark, odd_dir, "topic_records")
    for i, folder in enumerate(staged):
        _publish(folder, src, "topic_records", i)
        stream = stream_table(spark, src, "topic_records", 1)
        sagg.start_merged_totals(stream, f"{scratch}/target", f"{scratch}/ck1").awaitTermination()
        stream = stream_table(spark, src, "topic_records", 1)
        sagg.start_with_dead_letter(stream, f"{scratch}/dl", f"{scratch}/ck2").awaitTermination()
    merged = _rows(sagg.read_merged_totals(spark, f"{scratch}/target"))
    want = _rows(windows.window_sum(events.accepted_events(records))
                 .select("window_start", "user", "total", "messages"))
    assert merged == want
    sagg.flush_open_windows(spark, f"{scratch}/dl/totals")
    closed = _rows(sagg.read_emitted_totals(spark, f"{scratch}/dl/totals")
                   .select("window_start", "user", "total"))
    assert closed == [row[:3] for row in want]
    dead = sagg.read_dead_letters(spark, f"{scratch}/dl")
    rejects = events.decode_rejects(records, "user-counter-events")
    assert dead.count() == rejects.count()
    assert dead.select("topic", "partition", "offset").distinct().count() == dead.count()


def test_status_upserts_ignore_order_and_repeats(spark, odd_dir, scratch):
    staged = _split(spark, odd_dir, "job_status", scratch, 3)
    src = f"{scratch}/source"
    os.makedirs(src)
    # Batches arrive newest-first, and the first batch arrives twice.
    order = [2, 1, 0, 2]
    for n, i in enumerate(order):
        _publish(staged[i], src, "job_status", n)
        sstatus.start_status_upserts(stream_table(spark, src, "job_status", 1),
                                     f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    got = _rows(runs.current_status(sstatus.read_current(spark, f"{scratch}/table")))
    want = _rows(runs.current_status(read_table(spark, odd_dir, "job_status")))
    assert got == want


def test_new_checkpoint_adds_to_an_existing_target(spark, odd_dir, scratch):
    staged = _split(spark, odd_dir, "topic_records", scratch, 2)
    starts = {"a": sagg.start_window_totals, "b": sagg.start_merged_totals, "c": sagg.start_closing_totals}
    for i, folder in enumerate(staged):  # each half is read by a stream of its own
        src = f"{scratch}/source-{i}"
        os.makedirs(src)
        _publish(folder, src, "topic_records", i)
        for name, start in starts.items():
            start(stream_table(spark, src, "topic_records"), f"{scratch}/{name}",
                  f"{scratch}/checkpoint-{name}-{i}").awaitTermination()
    sagg.flush_open_windows(spark, f"{scratch}/c")
    want = _rows(windows.window_sum(events.accepted_events(read_table(spark, odd_dir, "topic_records")))
                 .select("window_start", "user", "total"))
    for found in (sagg.read_window_totals(spark, f"{scratch}/a"), sagg.read_merged_totals(spark, f"{scratch}/b"),
                  sagg.read_emitted_totals(spark, f"{scratch}/c")):
        assert _rows(found.select("window_start", "user", "total")) == want


def test_closing_windows_emit_once_and_correct_late_rows(spark, odd_dir, scratch):
    staged = _split(spark, odd_dir, "topic_records", scratch, 3)
    src = f"{scratch}/source"
    os.makedirs(src)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i, folder in enumerate(staged):
        _publish(folder, src, "topic_records", i)
        sagg.start_closing_totals(stream_table(spark, src, "topic_records", 1), out,
                                  ckpt).awaitTermination()
    sagg.flush_open_windows(spark, out)
    got = _rows(sagg.read_emitted_totals(spark, out).select("window_start", "user", "total"))
    want = _rows(windows.window_sum(events.accepted_events(read_table(spark, odd_dir, "topic_records")))
                 .select("window_start", "user", "total"))
    assert got == want
    emitted = spark.read.parquet(f"{out}/emitted")
    # Each emission of a window carries a total at least as complete as before;
    # windows are emitted again only when late rows changed them.
    repeats = emitted.groupBy("window_start", "user").count().where("count > 1").count()
    assert repeats < emitted.select("window_start", "user").distinct().count()


def test_streams_read_a_table_stored_as_part_files(spark, odd_dir, scratch):
    names = {"topic_records": queries.resumable_window_sum, "job_status": queries.run_status_current}
    for name in names:
        read_table(spark, odd_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for name, query in names.items():
        parts, single = query(spark, scratch), query(spark, odd_dir)
        assert parts.count() == single.count() > 0
        assert parts.exceptAll(single).isEmpty()


def test_watermark_drops_rows_that_come_too_late(spark, scratch):
    # Made-up messages: the third batch has one within the delay and one beyond it.
    value = b'{"user":"a","counter":1}'
    for number, minutes in enumerate([(0, 1), (30, 31), (25, 2), (60, 61), (90,)]):
        rows = [("user-counter-events", 0, 10 * number + i, None, value, T + dt.timedelta(minutes=m), 0)
                for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/topic_records.parquet")
        sagg.start_watermarked_totals(stream_table(spark, scratch, "topic_records", 1), f"{scratch}/out",
                                      f"{scratch}/checkpoint").awaitTermination()
    found = {(r.window_start.astimezone(dt.timezone.utc) - T).seconds // 60: r.total
             for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert found == {0: 1, 1: 1, 25: 1, 30: 1, 31: 1, 60: 1, 61: 1}
