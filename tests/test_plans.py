"""Physical plan properties: pruned reads, one scan for the brand report, no Python."""

import math

import pytest

from clickpulse.operators import quality
from clickpulse.operators.quality import count_occurrences
from clickpulse.operators.reports import ranking_previews
from clickpulse.plans import event_reports as er
from clickpulse.plans import exports, stores, topics
from clickpulse.schema import EVENT_FIELDS, EVENT_SCHEMA
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    er.views_per_brand, er.merge_brand_report, er.brand_funnel_rates, er.brand_daily_report, er.distinct_users_per_brand,
    er.approx_distinct_users_per_brand, er.session_summary, er.most_active_users, er.category_hierarchy_counts,
    er.top_categories_per_hour, er.event_quality_report, er.brand_category_cube, er.approx_price_quantiles_per_category,
    exports.csv_scan_typed, exports.csv_file_audit, exports.encode_event_json, topics.parse_event_json,
    topics.reject_bad_messages, topics.decode_counts_json, stores.lookup_brand_report, stores.history_series,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_brand_report_reads_the_log_once_and_prunes_columns(spark):
    plan = _plan(er.merge_brand_report(spark, tables("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<event_type:string,brand:string>" in plan
    assert "PushedFilters: [In(event_type, [cart,purchase,view]), IsNotNull(brand)]" in plan


def test_ranking_previews_read_the_log_once(spark):
    events = spark.read.parquet(f"{tables('sf0.001')}/shop_events.parquet")
    assert _plan(ranking_previews(events)).count("FileScan parquet") == 1


def test_ranking_positions_do_not_use_a_single_partition_window(spark):
    ranked = er.views_per_brand(spark, tables("sf0.001"))
    rows_side = _plan(ranked).split("BroadcastExchange")[0]
    assert "SinglePartition" not in rows_side
    positions = sorted(r.position for r in ranked.collect())
    assert positions == list(range(1, len(positions) + 1))


def test_filters_reach_the_scan(spark):
    plan = _plan(er.filter_event_type_purchase(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan


MESSAGE_JOBS = [topics.parse_event_json, topics.reject_bad_messages, topics.project_event_fields, topics.late_arrival_report]


@pytest.mark.parametrize("job", MESSAGE_JOBS, ids=lambda j: j.__name__)
def test_each_message_is_parsed_once(spark, job):
    assert _plan(job(spark, tables("sf0.001"))).count("from_json") == 1


def test_each_counts_message_is_parsed_once(spark):
    assert _plan(topics.decode_counts_json(spark, tables("sf0.001"))).count("parseJson") == 1


def test_rows_are_dealt_out_before_repeats_are_counted(spark):
    # Counting first would keep nearly all rows of a large file in the memory of the task that reads it.
    plan = _plan(count_occurrences(spark.read.parquet(f"{tables('sf0.001')}/shop_events.parquet")))
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_quality_report_deals_rows_out_before_repeats_are_counted(spark):
    plan = _plan(er.event_quality_report(spark, tables("sf0.001")))
    assert "REPARTITION_BY_NUM" in plan


def test_tasks_that_count_repeats_grow_in_number_with_the_log(spark, monkeypatch):
    # Spark may merge partitions whose number it chose itself, and a task would then hold more rows of a longer log.
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    events = spark.read.parquet(f"{tables('sf0.001')}/shop_events.parquet")
    assert count_occurrences(events).rdd.getNumPartitions() == math.ceil(events.count() / 100)


def test_prices_of_zero_with_either_sign_are_repeats(spark):
    row = {name: None for name in EVENT_FIELDS}
    events = spark.createDataFrame([row | {"price": price} for price in (0.0, -0.0, 1.0)], EVENT_SCHEMA)
    assert sorted(r.occurrences for r in count_occurrences(events).collect()) == [1, 2]
