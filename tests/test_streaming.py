"""Stream jobs over files taken one per micro-batch: per-batch results, empty
batches, restarts from the checkpoint and retried batches."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from clickpulse.sources.messages import read_envelope_stream, with_parsed_fields
from clickpulse.streaming import dedup, jobs, live_series, store_job, windows
from clickpulse.streaming.batches import batch_folder, read_batches, write_batch
from clickpulse.streaming.sources import copy_topic, counts_stream_source, event_stream_source
from tests.fixtures import golden_batches
from tests.streams import event_messages, write_batch_file

T0 = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)


def _golden_topic(folder):
    offset = 0
    for b, events in golden_batches().items():
        write_batch_file(folder, b, event_messages(events, offset, T0 + dt.timedelta(seconds=10 * b)))
        offset += len(events)


def test_store_job_per_batch_outputs(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    _golden_topic(topic)
    store_job.run_store_job(spark, topic, out, max_files_per_trigger=1, show=False)
    messages = {r.batch_id: json.loads(r.value) for r in store_job.read_counts_topic(spark, out).collect()}
    assert messages == {0: {"cart": 1, "view": 3}, 2: {"cart": 1, "purchase": 2, "view": 2}, 3: {"remove_from_cart": 1}}
    history = store_job.read_history(spark, out)
    assert history.select("batch_id").distinct().count() == 3
    assert {(r.batch_id, r.qualifier, r.value) for r in history.collect()} >= {(0, "view", "3"), (3, "remove_from_cart", "1")}
    assert all(r.row_key.endswith(" ms") for r in history.collect())
    totals = {tuple(r) for r in store_job.total_type_counts(history).collect()}
    assert totals == {("view", 5), ("cart", 2), ("purchase", 2), ("remove_from_cart", 1)}


def test_store_job_resumes_and_retries_without_duplicates(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    _golden_topic(topic)
    store_job.run_store_job(spark, topic, out, max_files_per_trigger=1, show=False)
    before = store_job.read_history(spark, out).count()
    # A restart with nothing new adds nothing; a new file adds one batch.
    store_job.run_store_job(spark, topic, out, max_files_per_trigger=1, show=False)
    assert store_job.read_history(spark, out).count() == before
    write_batch_file(topic, 9, event_messages([{"event_type": "view"}], 100, T0 + dt.timedelta(hours=1)))
    store_job.run_store_job(spark, topic, out, max_files_per_trigger=1, show=False)
    history = store_job.read_history(spark, out)
    assert history.count() == before + 1
    # A retried batch finds its output written and leaves it as it is.
    handler = store_job.make_handler(store_job.StoreSinks(out), show=False)
    batch = with_parsed_fields(spark.read.parquet(f"{topic}/000000.parquet")).withColumn("batch_ts", F.current_timestamp())
    handler(batch, 0)
    assert store_job.read_history(spark, out).count() == history.count()


def test_store_job_keeps_texts_of_rejected_messages_only(spark, scratch):
    write_batch_file(scratch, 0, event_messages([{"event_type": "view", "brand": "b"}, {"brand": "b"}], 0, T0))
    batch = with_parsed_fields(spark.read.parquet(scratch)).withColumn("batch_ts", F.current_timestamp())
    kept = store_job.needed_fields(batch)
    assert "fields" not in kept.columns
    rows = {r.problem: (r.value is None, r.event_type) for r in kept.collect()}
    assert rows == {None: (True, "view"), "no_event_type": (False, None)}


def test_reset_history_keeps_only_later_batches(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    store_job.reset_history(spark, out)  # nothing is stored yet
    _golden_topic(topic)
    store_job.run_store_job(spark, topic, out, max_files_per_trigger=1, show=False)
    for _ in range(2):
        store_job.reset_history(spark, out)
        assert store_job.read_history(spark, out).count() == 0
    write_batch_file(topic, 9, event_messages([{"event_type": "view"}], 100, T0 + dt.timedelta(hours=1)))
    store_job.run_store_job(spark, topic, out, max_files_per_trigger=1, show=False)
    assert [(r.qualifier, r.value) for r in store_job.read_history(spark, out).collect()] == [("view", "1")]


def test_rejects_go_to_quarantine(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    # Made-up malformed message values.
    rows = [{"partition": 0, "offset": i, "timestamp": T0, "key": None, "value": v}
            for i, v in enumerate(['{"event_type": "view"}', "{bad", None, '{"event_type": null}', "[1]"])]
    write_batch_file(topic, 0, rows)
    store_job.run_store_job(spark, topic, out, show=False)
    rejects = {(r.offset, r.reason) for r in store_job.read_rejects(spark, out).collect()}
    assert rejects == {(1, "malformed"), (2, "malformed"), (3, "no_event_type"), (4, "malformed")}


def test_live_series_keeps_latest_keyed_points(spark, scratch):
    topic = f"{scratch}/counts"
    rows = [{"partition": 0, "offset": i, "timestamp": T0 + dt.timedelta(seconds=2 * i), "key": "event_type_agg",
             "value": json.dumps({"view": i, "cart": 1})} for i in range(20)]
    rows.append({"partition": 0, "offset": 20, "timestamp": T0, "key": None, "value": '{"view": 99}'})
    rows.append({"partition": 0, "offset": 21, "timestamp": T0, "key": "event_type_agg", "value": "[3]"})
    write_batch_file(topic, 0, rows)
    stream = read_envelope_stream(spark, topic)
    live_series.run_series_table(stream, f"{scratch}/points", f"{scratch}/ck")
    got = [(r.seq, r.views, r.carts, r.purchases) for r in live_series.read_live_series(spark, f"{scratch}/points").orderBy("seq").collect()]
    assert got == [(i, i, 1, 0) for i in range(5, 20)]


def test_window_partials_do_not_depend_on_batching(spark, scratch):
    events = [{"event_time": f"2023-10-01 00:0{i // 10}:{i % 10:02d} UTC", "event_type": "view" if i % 3 else "cart",
               "category_code": "a.b", "user_session": "s"} for i in range(40)]
    for n_files in (1, 4):
        topic = f"{scratch}/topic{n_files}"
        per = len(events) // n_files
        for k in range(n_files):
            write_batch_file(topic, k, event_messages(events[k * per:(k + 1) * per], k * per, T0))
        root = f"{scratch}/w{n_files}"
        windows.run_partial_counts(spark, topic, root, windows.tumbling_partials, max_files_per_trigger=1)
        totals = {tuple(r) for r in windows.tumbling_totals(windows.read_partials(spark, root, windows.tumbling_partials)).collect()}
        if n_files == 1:
            first = totals
    assert totals == first
    assert sum(r[3] for r in first) == 40


def test_watermark_drops_late_messages(spark, scratch):
    topic = f"{scratch}/topic"
    late_far = {"event_time": "2023-10-01 00:00:00 UTC", "event_type": "view"}
    late_near = {"event_time": "2023-10-01 00:55:00 UTC", "event_type": "view"}
    write_batch_file(topic, 0, event_messages([{"event_time": "2023-10-01 01:00:00 UTC", "event_type": "view"}], 0, T0))
    write_batch_file(topic, 1, event_messages([{"event_time": "2023-10-01 01:30:00 UTC", "event_type": "cart"}], 1, T0))
    write_batch_file(topic, 2, event_messages([late_far, late_near], 2, T0))
    write_batch_file(topic, 3, event_messages([{"event_time": "2023-10-01 03:00:00 UTC", "event_type": "view"}], 4, T0))
    windows.run_late_drop_counts(spark, topic, f"{scratch}/out", delay="10 minutes", max_files_per_trigger=1)
    got = {(r.window_start.strftime("%H:%M:%S"), r.event_type, r.event_count) for r in spark.read.parquet(f"{scratch}/out/windows").collect()}
    # Late rows are filtered with the watermark of the batch before: batch 2
    # filters at 00:50 (set by batch 0's 01:00), so the 00:00 message is dropped
    # and the 00:55 one counts; windows are emitted once the watermark passes them.
    assert got == {("00:55:00", "view", 1), ("01:00:00", "view", 1), ("01:30:00", "cart", 1)}


def test_dedup_writes_each_value_once(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    a, b = {"event_type": "view", "brand": "a"}, {"event_type": "view", "brand": "b"}
    write_batch_file(topic, 0, event_messages([a, a, b], 0, T0))
    write_batch_file(topic, 1, event_messages([a, b], 3, T0 + dt.timedelta(minutes=1)))
    before = spark.conf.get(dedup.PROVIDER_SETTING, None)
    dedup.run_dedup(spark, topic, out, max_files_per_trigger=1)
    assert spark.conf.get(dedup.PROVIDER_SETTING, None) == before
    assert dedup.read_distinct_table(spark, out).count() == 2
    got = {(json.loads(r.value)["brand"], r.deliveries) for r in dedup.read_deduplicated(spark, out).collect()}
    assert got == {("a", 3), ("b", 2)}


def test_uncommitted_attempt_is_invisible(spark, scratch):
    root = f"{scratch}/out"
    rows = spark.createDataFrame([(1,)], "x int")
    # An attempt that stopped before its commit marker.
    rows.write.parquet(f"{batch_folder(root, 0)}/attempt=broken")
    os.remove(f"{batch_folder(root, 0)}/attempt=broken/_SUCCESS")
    assert read_batches(spark, root, "x int").count() == 0
    assert write_batch(rows, root, 0)
    assert not write_batch(rows, root, 0)
    assert [r.x for r in read_batches(spark, root, "x int").collect()] == [1]
    assert os.path.isdir(f"{batch_folder(root, 0)}/attempt=broken")


def test_subscription_resumes_without_repeats(spark, scratch):
    topic, out, ck = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ck"
    write_batch_file(topic, 0, event_messages([{"event_type": "view"}] * 3, 0, T0))
    copy_topic(read_envelope_stream(spark, topic), out, ck)
    write_batch_file(topic, 1, event_messages([{"event_type": "cart"}] * 2, 3, T0))
    copy_topic(read_envelope_stream(spark, topic), out, ck)
    offsets = sorted(r.offset for r in spark.read.parquet(out).collect())
    assert offsets == [0, 1, 2, 3, 4]


def test_topic_tables_of_several_files_are_read_whole(spark, scratch):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.UTC)
    for i in range(3):
        write_batch_file(f"{scratch}/event_messages.parquet", i, event_messages([{"event_type": "view", "product_id": 7}], i, at))
        write_batch_file(f"{scratch}/count_messages.parquet", i, event_messages([{"view": 1}], i, at))
    assert sorted(r.offset for r in event_stream_source(spark, scratch).collect()) == [0, 1, 2]
    assert sorted(r.offset for r in counts_stream_source(spark, scratch).collect()) == [0, 1, 2]
    assert [r.event_count for r in jobs.store_stream_job(spark, scratch).collect()] == [3]


def test_bursts_split_at_thirty_idle_minutes(spark):
    times = ["00:00:00", "00:29:59", "00:59:58", "01:29:58", "02:10:00"]
    rows = [("s", f"2023-10-01 {t}", "purchase" if t == "01:29:58" else "view") for t in times]
    rows += [("", "2023-10-01 00:00:00", "view"), (None, "2023-10-01 00:00:00", "view")]
    events = spark.createDataFrame(rows, "user_session string, t string, event_type string").select(
        "user_session", "event_type", F.to_timestamp("t").alias("event_ts")
    )
    got = [
        (r.burst_start.strftime("%H:%M:%S"), r.burst_end.strftime("%H:%M:%S"), r.events, r.purchases)
        for r in windows.bursts(windows.burst_partials(events)).orderBy("burst_start").collect()
    ]
    # 00:29:59 -> 00:59:58 is 29:59 apart (same burst); 00:59:58 -> 01:29:58 is exactly
    # 30 minutes (a new burst); 01:29:58 -> 02:10:00 is over 30 minutes.
    assert got == [("00:00:00", "01:29:58", 3, 0), ("01:29:58", "01:59:58", 1, 1), ("02:10:00", "02:40:00", 1, 0)]
