"""Inputs that strict parsing, storing and solving must get right."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.functions import csv, json, times, values
from clickpulse.operators.graph import coview_rank
from clickpulse.plans import stores
from clickpulse.plans.exports import publish_events, read_topic
from clickpulse.schema import EVENT_SCHEMA
from clickpulse.sources.messages import with_decoded_counts, with_parsed_fields
from clickpulse.streaming import store_job, windows
from clickpulse.streaming.batches import batch_folder, write_batch
from clickpulse.streaming.live_series import latest_points
from tests.fixtures import golden_events


def test_only_real_json_is_accepted(spark):
    # Made-up messages; only the first is one JSON object.
    bad = ["{'event_type':'view'}", '{"event_type":"view"} more', '{"event_type":"view"},{"event_type":"cart"}', '{"event_type":NaN}', "NaN"]
    df = spark.createDataFrame([(v,) for v in ['{"event_type":"view","view":1}', *bad]], "value string")
    problem = json.message_problem("value", json.parse_message_fields("value"))
    assert [r[0] for r in df.select(problem).collect()] == [None] + ["malformed"] * len(bad)
    counts = [r[0] for r in df.select(json.decode_counts_json("value")[0]).collect()]
    assert counts[0] == 1 and counts[2] is None and counts[3] is None


def test_a_message_ends_where_its_text_ends(spark):
    # Made-up messages that close the brackets around them, or go on after their end.
    good = '{"event_type":"view","view":1}'
    bad = [good + more for more in ("] trailing", "]", "],[", "]]", "}", ",", f",{good}", f"] {good}", ',{"#end":""}]', " x", "\n]\n")]
    df = spark.createDataFrame([(v,) for v in [good, f" {good}\n", *bad]], "value string")
    parsed = with_parsed_fields(df).collect()
    assert [r.problem for r in parsed] == [None] * 2 + ["malformed"] * len(bad)
    assert [r.views for r in with_decoded_counts(df).collect()] == [1] * 2 + [None] * len(bad)


def test_numbers_keep_their_text(spark):
    # A made-up message with unquoted numbers, also in a nested value and in texts that look like one.
    value = (
        '{"event_type":1.10, "price" : 1e3,"product_id":-0,"user_id":123456789012345678901234567890,'
        '"brand":"a\\"b\\\\","category_code":"\\",\\"x\\":7,","event_time":{"a":[1.50,"2.0"]},"user_session":"9.90"}'
    )
    bad = ['{"event_type":01}', '{"event_type":1.}', '{"event_type":+1}', '{"event_type":1 2}', '{"event_type":.5}']
    first, *others = with_parsed_fields(spark.createDataFrame([(v,) for v in [value, *bad]], "value string")).collect()
    f = first.fields
    assert (f.event_type, f.price, f.product_id, f.user_id) == ("1.10", "1e3", "-0", "123456789012345678901234567890")
    assert (f.brand, f.category_code, f.event_time, f.user_session) == ('a"b\\', '","x":7,', '{"a":[1.50,"2.0"]}', "9.90")
    assert [r.problem for r in others] == ["malformed"] * len(bad)


def test_numbers_keys_and_times_end_where_they_end(spark):
    df = spark.createDataFrame([("123\n", "1.5\n", "1000 ms\n", "2023-10-01 01:12:1. UTC")], "a string, b string, c string, d string")
    row = df.select(values.to_long_exact("a"), values.to_decimal_number("b"), times.row_key_millis("c"), times.parse_event_time("d")).first()
    assert list(row) == [None] * 4


def test_very_long_quoted_lines_are_split(spark):
    line = ",".join(f'"a,{i} ""q"""' for i in range(20_000))
    fields = spark.createDataFrame([(line,)], "line string").select(csv.split_csv_line("line")).first()[0]
    assert len(fields) == 20_000 and fields[7] == 'a,7 "q"'


def test_rank_of_one_session_with_two_products(spark):
    rows = [("2023-10-01 00:00:00 UTC", "view", p, 1, "a", "b", 1.0, 1, "s") for p in (1, 2)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert [r["rank"] for r in coview_rank(spark, events).collect()] == pytest.approx([0.5, 0.5])


def test_unsolved_rank_is_an_error(spark):
    sessions = [(0, 1, 2), (2, 3), (3, 4, 5, 0), (5, 6)]
    rows = [("2023-10-01 00:00:00 UTC", "view", p, 1, "a", "b", 1.0, 1, f"s{s}") for s, ps in enumerate(sessions) for p in ps]
    with pytest.raises(RuntimeError, match="residual"):
        coview_rank(spark, spark.createDataFrame(rows, EVENT_SCHEMA), max_iterations=1)


def test_an_uncommitted_attempt_changes_no_count(spark, scratch):
    events = golden_events(spark).withColumn("event_ts", times.parse_event_time("event_time"))
    partial = windows.tumbling_partials(events)
    write_batch(partial, f"{scratch}/partials", 0)
    before = windows.read_partials(spark, scratch, windows.tumbling_partials).count()
    writer = partial.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{batch_folder(f'{scratch}/partials', 0)}/attempt=broken")
    assert windows.read_partials(spark, scratch, windows.tumbling_partials).count() == before


def test_quick_batches_have_history_rows_of_their_own(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(at + dt.timedelta(milliseconds=100 * i), "view", 1) for i in range(6)]
    cells = store_job.history_cells(spark.createDataFrame(rows, "batch_ts timestamp, event_type string, n long"))
    series = stores.decode_history_cells(cells)
    assert (series.count(), series.agg(F.sum("views")).first()[0]) == (6, 6)


def test_upsert_starts_from_the_latest_cells(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    cells = [("acme", "report", "cart_count", "9", at), ("acme", "report", "cart_count", "5", at + dt.timedelta(days=1))]
    spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, cell_ts timestamp").write.parquet(f"{scratch}/report_cells.parquet")
    golden_events(spark).write.parquet(f"{scratch}/shop_events.parquet")
    assert {r.brand: r.cart_count for r in stores.upsert_view_counts(spark, scratch).collect()}["acme"] == 5


def test_latest_points_come_oldest_first(spark):
    points = spark.range(40).select(F.col("id").alias("seq"))
    assert [r.seq for r in latest_points(points, 5).collect()] == [35, 36, 37, 38, 39]


def test_publishing_again_goes_on_counting(spark, scratch):
    messages = spark.createDataFrame([("a",), ("b",)], "value string")
    for _ in range(2):
        publish_events(messages, f"{scratch}/topic")
    assert read_topic(spark, f"{scratch}/topic").select("partition", "offset").distinct().count() == 4
