"""Stream outputs in few folders, fresh starts of the count history, and the live series."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from clickpulse.sources.messages import read_envelope_stream
from clickpulse.streaming import batches, live_series, store_job
from tests.streams import event_messages, write_batch_file

T0 = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)


def _rows_in(spark, folders):
    return spark.read.parquet(*folders).count() if folders else 0


def test_many_batches_are_read_through_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "MERGED", 3)
    one = spark.range(1).select(F.lit("a").alias("brand"), F.lit(2).cast("long").alias("n")).coalesce(1)
    add = lambda rows: rows.groupBy("brand").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))
    for batch_id in range(30):
        assert batches.write_batch(one, f"{scratch}/kept", batch_id)
        assert batches.write_batch(one, f"{scratch}/added", batch_id, fold=add)
        most = 2 * (1 + math.log(batch_id + 1, 3))
        assert len(batches.data_folders(spark, f"{scratch}/kept")) <= most
    assert not batches.write_batch(one, f"{scratch}/kept", 29)
    kept = batches.read_batches(spark, f"{scratch}/kept", "brand string, n long, batch_id long")
    assert sorted(r.batch_id for r in kept.collect()) == list(range(30))
    added = batches.read_batches(spark, f"{scratch}/added", "brand string, n long")
    assert added.count() <= most and added.agg(F.sum("n")).first()[0] == 60


def test_large_folders_are_not_rewritten(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "MERGED", 2)
    monkeypatch.setattr(batches, "LARGE_BYTES", 10)
    for batch_id in range(5):
        batches.write_batch(spark.range(3), scratch, batch_id)
    assert len(batches.data_folders(spark, scratch)) == 5


def test_another_writer_is_noticed(spark, scratch):
    batches.write_batch(spark.range(1), scratch, 0)
    number, snapshot = batches._snapshot(spark, scratch)
    with pytest.raises(RuntimeError, match="another job"):
        batches._commit(spark, scratch, number, snapshot)


def test_compaction_keeps_batches_stored_meanwhile(spark, scratch):
    for batch_id in range(4):
        batches.write_batch(spark.range(3), scratch, batch_id)
    schema, calls = "id long, batch_id long", []

    def fold(rows):
        calls.append(1)
        if len(calls) == 1:  # a batch arrives while the folders are being rewritten
            batches.write_batch(spark.range(10, 12), scratch, 4)
        if len(calls) == 2:  # and here all are cleared before the new folder is in place
            batches.clear_batches(spark, scratch)
        return rows.groupBy("id").agg(F.max("batch_id").alias("batch_id"))

    batches.compact_batches(spark, scratch, schema, fold)
    got = batches.read_batches(spark, scratch, schema)
    assert sorted(map(tuple, got.collect())) == [(0, 3), (1, 3), (2, 3), (10, 4), (11, 4)]
    assert len(batches.data_folders(spark, scratch)) == 2
    batches.compact_batches(spark, scratch, schema, fold)
    assert not batches.data_folders(spark, scratch)


def test_history_is_counted_again_with_a_fresh_checkpoint(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    for k in range(3):
        write_batch_file(topic, k, event_messages([{"event_type": "view"}] * 5, 5 * k, T0))
    run = lambda: store_job.run_store_job(spark, topic, out, max_files_per_trigger=1, show=False)
    run()
    store_job.reset_history(spark, out)
    run()  # the stream goes on where it stopped, and there is nothing new
    assert store_job.read_history(spark, out).count() == 0
    (spark.sparkContext._jvm.java.io.File(f"{out}/checkpoint")).renameTo(spark.sparkContext._jvm.java.io.File(f"{out}/old"))
    run()
    assert {tuple(r) for r in store_job.total_type_counts(store_job.read_history(spark, out)).collect()} == {("view", 15)}


def test_rebuilt_history_joins_batches_that_the_replay_cuts(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    for k in range(3):
        # Made-up malformed messages next to the good ones.
        rows = event_messages([{"event_type": t} for t in ("view", "view", "", " View")], 10 * k, T0)
        rows += [{"partition": 1, "offset": k, "timestamp": T0, "key": None, "value": "{bad"}]
        write_batch_file(topic, k, rows)
    old = spark.createDataFrame([("odd key", "meta", "view", "n/a", T0)], "row_key string, family string, qualifier string, value string, cell_ts timestamp")
    store_job.import_history(spark, out, old)
    assert store_job.read_history(spark, out).count() == 1
    want = {("1000 ms", "view", "4"), ("1000 ms", "", "2"), ("1000 ms", " View", "2"), ("3000 ms", "view", "2"), ("3000 ms", "", "1"), ("3000 ms", " View", "1")}
    for _ in range(2):
        stream = read_envelope_stream(spark, topic, max_files_per_trigger=1)
        recorded = F.timestamp_millis(F.when(F.col("offset") < 20, 1000).otherwise(3000))
        store_job.rebuild_history(spark, stream.withColumn("batch_ts", recorded), out)
        assert {(r.row_key, r.qualifier, r.value) for r in store_job.read_history(spark, out).collect()} == want


def test_live_series_stores_fifteen_points_however_long_it_runs(spark, scratch):
    topic, table = f"{scratch}/counts", f"{scratch}/points"
    for k in range(4):
        rows = [{"partition": 0, "offset": 10 * k + i, "timestamp": T0, "key": "event_type_agg", "value": json.dumps({"view": i})} for i in range(10)]
        write_batch_file(topic, k, rows)
    live_series.run_series_table(read_envelope_stream(spark, topic, max_files_per_trigger=1), table, f"{scratch}/ck")
    assert [r.seq for r in live_series.read_live_series(spark, table).collect()] == list(range(25, 40))
    assert _rows_in(spark, batches.data_folders(spark, table)) == 15
