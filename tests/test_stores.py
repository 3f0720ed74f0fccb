"""The cell store: reset, writes, column upserts and the history store; CSV export
files read as events, as text and replayed to the topic."""

import json
import os

from pyspark.sql import functions as F

from clickpulse.operators.reports import count_per_brand, merge_brand_report
from clickpulse.plans.brand_report import run_brand_report_job
from clickpulse.plans.exports import replay_files_to_topic
from clickpulse.plans.stores import upsert_report_column
from clickpulse.schema import CELL_SCHEMA, METRIC_OF_TYPE, REPORT_TYPES
from clickpulse.sources import cell_store
from clickpulse.sources.cells import decode_history_cells
from clickpulse.sources.csv_files import read_event_csv_text
from clickpulse.sources.messages import parse_event_messages
from tests.fixtures import golden_events


def test_upsert_keeps_other_columns_and_is_repeatable(spark, scratch):
    root = f"{scratch}/report"
    cells = spark.createDataFrame(
        [("a", "report", "view_count", "5"), ("a", "report", "cart_count", "2"), ("b", "report", "purchase_count", "n/a")],
        "row_key string, family string, qualifier string, value string",
    )
    cell_store.replace_cells(spark, root, cells)
    counts = spark.createDataFrame([("a", 7), ("c", 1)], "brand string, view_count bigint")
    first = {tuple(r) for r in upsert_report_column(spark, root, counts, "view_count").collect()}
    assert first == {("a", 7, 2, None), ("b", None, None, None), ("c", 1, None, None)}
    second = {tuple(r) for r in upsert_report_column(spark, root, counts, "view_count").collect()}
    assert second == first


def test_reset_starts_empty_generation(spark, scratch):
    root = f"{scratch}/store"
    cells = spark.createDataFrame([("a", "report", "view_count", "1")], "row_key string, family string, qualifier string, value string")
    cell_store.write_cells(spark, root, cells)
    assert cell_store.read_cells(spark, root).count() == 1
    cell_store.reset_table(spark, root)
    assert cell_store.read_cells(spark, root).count() == 0
    cell_store.write_cells(spark, root, cells)
    assert cell_store.read_cells(spark, root).count() == 1


def test_history_latest_version_and_bad_cells(spark):
    ts = F.to_timestamp
    rows = [
        ("1000 ms", "events", "view", "5", "2024-01-01 00:00:00"),
        ("1000 ms", "events", "view", "9", "2024-01-01 00:00:01"),
        ("1000 ms", "events", "cart", "abc", "2024-01-01 00:00:00"),
        ("1000 ms", "events", "remove_from_cart", "4", "2024-01-01 00:00:00"),
        ("3000 ms", "events", "remove_from_cart", "1", "2024-01-01 00:00:00"),
        ("ms", "events", "view", "1", "2024-01-01 00:00:00"),
        ("2000 ms", "meta", "view", "1", "2024-01-01 00:00:00"),
    ]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, t string").select(
        "row_key", "family", "qualifier", "value", ts("t").alias("cell_ts")
    )
    got = {(r.batch_end.isoformat(), r.views, r.carts, r.purchases) for r in decode_history_cells(cells).collect()}
    assert got == {("1970-01-01T00:00:01", 9, 0, 0), ("1970-01-01T00:00:03", 0, 0, 0)}


def test_batch_job_over_csv_files(spark, scratch):
    csv_dir = f"{scratch}/csv"
    os.makedirs(csv_dir)
    # Made-up export files: a renamed header, a quoted brand, a short row, a CR line end.
    with open(f"{csv_dir}/a.csv", "w") as f:
        f.write("time,type,product,category,code,maker,amount,user,session\n")
        f.write('2023-10-01 00:00:00 UTC,view,1,2,a.b,"acme, inc",1.5,3,s\n')
        f.write("2023-10-01 00:00:01 UTC,view,x,2,,acme,2,3\r\n")
        f.write("\n")
        f.write("2023-10-01 00:00:02 UTC,cart,1,2,a,zeta,1,3,s,extra\n")
    report = run_brand_report_job(spark, csv_dir, f"{scratch}/report", show=False)
    assert {tuple(r) for r in report.collect()} == {("acme, inc", 1, None, None), ("acme", 1, None, None), ("zeta", None, 1, None)}
    assert cell_store.read_cells(spark, f"{scratch}/report").schema == CELL_SCHEMA


def test_three_column_upserts_equal_the_merged_report(spark, scratch):
    events = golden_events(spark)
    root = f"{scratch}/report"
    for t in REPORT_TYPES:
        counts = count_per_brand(events, t, METRIC_OF_TYPE[t]).where(F.col("brand").isNotNull())
        report = upsert_report_column(spark, root, counts, METRIC_OF_TYPE[t])
    assert {tuple(r) for r in report.collect()} == {tuple(r) for r in merge_brand_report(events).collect()}


def test_csv_files_as_text(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    # Made-up export file: a quoted brand, a short row, spaces kept.
    with open(f"{scratch}/csv/a.csv", "w") as f:
        f.write("time,type,product,category,code,maker,amount,user,session\n")
        f.write('2023-10-01 00:00:00 UTC, view,1,2,,"acme, inc",1.5,3,s\n')
        f.write("2023-10-01 00:00:01 UTC,cart,x\n")
    rows = [tuple(r) for r in read_event_csv_text(spark, f"{scratch}/csv").collect()]
    assert rows == [
        ("2023-10-01 00:00:00 UTC", " view", "1", "2", "", "acme, inc", "1.5", "3", "s"),
        ("2023-10-01 00:00:01 UTC", "cart", "x", "", "", "", "", "", ""),
    ]


def test_replay_files_to_topic(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    # Made-up export file with an empty category and a quoted brand.
    with open(f"{scratch}/csv/a.csv", "w") as f:
        f.write("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n")
        f.write('2023-10-01 00:00:00 UTC,view,1,1515915625471820789,,"acme, inc",1.5,3,s\n')
    replay_files_to_topic(spark, f"{scratch}/csv", f"{scratch}/topic")
    messages = spark.read.parquet(f"{scratch}/topic")
    value = json.loads(messages.first().value)
    assert value["category_code"] == "" and value["brand"] == "acme, inc" and messages.first().key is None
    typed = parse_event_messages(messages).first()
    assert typed.category_id == 1515915625471820789 and typed.price == 1.5
