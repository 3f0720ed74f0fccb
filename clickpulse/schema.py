"""Schemas, column names and the fixed vocabularies of the shop's data."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine event fields, in the order of the CSV export and of the JSON messages.
EVENT_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

ID_FIELDS = ("product_id", "category_id", "user_id")

# Message envelope shared by the event topic and the counts topic.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Cells of the history and report stores.
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cell_ts", T.TimestampType()),
    ]
)

# The three event types the reports count, and the report metric for each.
VIEW, CART, PURCHASE = "view", "cart", "purchase"
REPORT_TYPES = (VIEW, CART, PURCHASE)
METRIC_OF_TYPE = {VIEW: "view_count", CART: "cart_count", PURCHASE: "purchase_count"}
REPORT_METRICS = tuple(METRIC_OF_TYPE[t] for t in REPORT_TYPES)

REPORT_FAMILY = "report"
HISTORY_FAMILY = "events"

# Key of the per-batch counts messages on the counts topic.
COUNTS_KEY = "event_type_agg"

# Header line of a well-formed CSV export file.
CSV_HEADER = ",".join(EVENT_FIELDS)

# Length of a micro-batch of the stream job, and of the live chart series.
BATCH_SECONDS = 2
LIVE_POINTS = 15
