"""Every job with reference SQL, compared with DuckDB over the same tables."""

import pytest

from clickpulse.plans import event_reports as er
from clickpulse.plans import exports, stores, topics
from clickpulse.streaming import jobs as sj
from clickpulse.streaming import sources as ss
from tests.compare import assert_same, duck
from tests.conftest import tables

CASES = {
    "views_per_brand": (er.views_per_brand, er.VIEWS_PER_BRAND_SQL),
    "carts_per_brand": (er.carts_per_brand, er.CARTS_PER_BRAND_SQL),
    "purchases_per_brand": (er.purchases_per_brand, er.PURCHASES_PER_BRAND_SQL),
    "console_preview": (er.console_preview, er.CONSOLE_PREVIEW_SQL),
    "merge_brand_report": (er.merge_brand_report, er.MERGE_BRAND_REPORT_SQL),
    "brand_funnel_rates": (er.brand_funnel_rates, er.BRAND_FUNNEL_RATES_SQL),
    "brand_daily_report": (er.brand_daily_report, er.BRAND_DAILY_REPORT_SQL),
    "revenue_per_brand": (er.revenue_per_brand, er.REVENUE_PER_BRAND_SQL),
    "distinct_users_per_brand": (er.distinct_users_per_brand, er.DISTINCT_USERS_PER_BRAND_SQL),
    "cart_abandonment_by_brand": (er.cart_abandonment_by_brand, er.CART_ABANDONMENT_BY_BRAND_SQL),
    "event_type_counts": (er.event_type_counts, er.EVENT_TYPE_COUNTS_SQL),
    "hourly_event_type_counts": (er.hourly_event_type_counts, er.HOURLY_EVENT_TYPE_COUNTS_SQL),
    "encode_counts_json": (er.encode_counts_json, er.ENCODE_COUNTS_JSON_SQL),
    "daily_active_users": (er.daily_active_users, er.DAILY_ACTIVE_USERS_SQL),
    "session_summary": (er.session_summary, er.SESSION_SUMMARY_SQL),
    "most_active_users": (er.most_active_users, er.MOST_ACTIVE_USERS_SQL),
    "product_view_topk": (er.product_view_topk, er.PRODUCT_VIEW_TOPK_SQL),
    "category_view_counts": (er.category_view_counts, er.CATEGORY_VIEW_COUNTS_SQL),
    "category_hierarchy_counts": (er.category_hierarchy_counts, er.CATEGORY_HIERARCHY_COUNTS_SQL),
    "top_level_category": (er.top_level_category, er.TOP_LEVEL_CATEGORY_SQL),
    "top_categories_per_hour": (er.top_categories_per_hour, er.TOP_CATEGORIES_PER_HOUR_SQL),
    "event_quality_report": (er.event_quality_report, er.EVENT_QUALITY_REPORT_SQL),
    "brand_category_cube": (er.brand_category_cube, er.BRAND_CATEGORY_CUBE_SQL),
    "filter_event_type": (er.filter_event_type_purchase, er.FILTER_EVENT_TYPE_SQL),
    "filter_nonblank_category": (er.filter_nonblank_category, er.FILTER_NONBLANK_CATEGORY_SQL),
    "filter_brands": (er.filter_listed_brands, er.FILTER_BRANDS_SQL),
    "dedupe_event_log": (er.dedupe_event_log, er.DEDUPE_EVENT_LOG_SQL),
    "csv_scan_typed": (exports.csv_scan_typed, exports.CSV_SCAN_TYPED_SQL),
    "csv_scan_text": (exports.csv_scan_text, exports.CSV_SCAN_TEXT_SQL),
    "csv_file_audit": (exports.csv_file_audit, exports.CSV_FILE_AUDIT_SQL),
    "encode_event_json": (exports.encode_event_json, exports.ENCODE_EVENT_JSON_SQL),
    "replay_events_to_topic": (exports.replay_events_to_topic, exports.REPLAY_EVENTS_TO_TOPIC_SQL),
    "events_csv_ingest": (exports.events_csv_ingest, exports.EVENTS_CSV_INGEST_SQL),
    "parse_event_json": (topics.parse_event_json, topics.PARSE_EVENT_JSON_SQL),
    "reject_bad_messages": (topics.reject_bad_messages, topics.REJECT_BAD_MESSAGES_SQL),
    "project_event_fields": (topics.project_event_fields, topics.PROJECT_EVENT_FIELDS_SQL),
    "decode_counts_json": (topics.decode_counts_json, topics.DECODE_COUNTS_JSON_SQL),
    "batch_row_key": (topics.batch_row_key, topics.BATCH_ROW_KEY_SQL),
    "route_by_message_key": (topics.route_by_message_key, topics.ROUTE_BY_MESSAGE_KEY_SQL),
    "late_arrival_report": (topics.late_arrival_report, topics.LATE_ARRIVAL_REPORT_SQL),
    "decode_cells": (stores.decode_cells, stores.DECODE_CELLS_SQL),
    "lookup_brand_report": (stores.lookup_brand_report, stores.LOOKUP_BRAND_REPORT_SQL),
    "brand_metric_series": (stores.brand_metric_series, stores.BRAND_METRIC_SERIES_SQL),
    "encode_cells": (stores.encode_cells, stores.ENCODE_CELLS_SQL),
    "upsert_report_column": (stores.upsert_view_counts, stores.UPSERT_REPORT_COLUMN_SQL),
    "history_series": (stores.history_series, stores.HISTORY_SERIES_SQL),
    "history_hourly_rollup": (stores.history_hourly_rollup, stores.HISTORY_HOURLY_ROLLUP_SQL),
    "event_stream_source": (ss.event_stream_source, sj.EVENT_STREAM_SOURCE_SQL),
    "counts_stream_source": (ss.counts_stream_source, sj.COUNTS_STREAM_SOURCE_SQL),
    "store_stream_job": (sj.store_stream_job, sj.STORE_STREAM_JOB_SQL),
    "message_ingest_to_table": (sj.message_ingest_to_table, sj.MESSAGE_INGEST_TO_TABLE_SQL),
    "incremental_brand_report_stream": (sj.incremental_brand_report_stream, sj.INCREMENTAL_BRAND_REPORT_STREAM_SQL),
    "tumbling_window_counts": (sj.tumbling_window_counts, sj.TUMBLING_WINDOW_COUNTS_SQL),
    "sliding_window_type_counts": (sj.sliding_window_type_counts, sj.SLIDING_WINDOW_TYPE_COUNTS_SQL),
    "category_views_by_window": (sj.category_views_by_window, sj.CATEGORY_VIEWS_BY_WINDOW_SQL),
    "session_window_activity": (sj.session_window_activity, sj.SESSION_WINDOW_ACTIVITY_SQL),
    "dedup_event_stream": (sj.dedup_event_stream, sj.DEDUP_EVENT_STREAM_SQL),
    "live_series": (sj.live_series, sj.LIVE_SERIES_SQL),
    "micro_batch_counts": (sj.micro_batch_counts, sj.MICRO_BATCH_COUNTS_SQL),
    "sql_over_view": (er.sql_over_view, er.SQL_OVER_VIEW_SQL),
    "order_by_count": (er.order_by_count, er.ORDER_BY_COUNT_SQL),
    "publish_events": (exports.publish_shop_events, exports.PUBLISH_EVENTS_SQL),
    "reset_table": (stores.reset_and_rewrite, stores.RESET_TABLE_SQL),
    "latest_points": (stores.latest_history_points, stores.LATEST_POINTS_SQL),
    "related_products": (er.related_products, er.RELATED_PRODUCTS_SQL),
    "user_retention_cohorts": (er.user_retention_cohorts, er.USER_RETENTION_COHORTS_SQL),
    "customer_rfm_scores": (er.customer_rfm_scores, er.CUSTOMER_RFM_SCORES_SQL),
    "product_catalog": (er.product_catalog, er.PRODUCT_CATALOG_SQL),
    "brand_report_audit": (stores.brand_report_audit, stores.BRAND_REPORT_AUDIT_SQL),
    "merge_event_sources": (exports.merge_event_sources, exports.MERGE_EVENT_SOURCES_SQL),
    "rebuild_count_history": (sj.rebuild_count_history, sj.REBUILD_COUNT_HISTORY_SQL),
    "compact_count_history": (sj.compact_count_history, sj.COMPACT_COUNT_HISTORY_SQL),
    "publish_counts": (sj.publish_counts, sj.PUBLISH_COUNTS_SQL),
}

_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(tables(folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, tables(folder)), _con(folder), sql)
