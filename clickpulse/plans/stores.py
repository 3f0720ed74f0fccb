"""Jobs over the report store (``report_cells``, ``brand_list``) and the count
history store (``history_cells``), and the report's cell encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.times import floor_to_seconds
from clickpulse.operators.ordering import top_n
from clickpulse.operators.reports import audit_report, count_per_brand, merge_brand_report
from clickpulse.plans.sql_text import cell_count
from clickpulse.schema import METRIC_OF_TYPE, REPORT_METRICS, VIEW
from clickpulse.session import new_work_dir
from clickpulse.sources import cell_store
from clickpulse.sources.cells import decode_history_cells, decode_report_cells, encode_report_cells, latest_cells, put_column
from clickpulse.sources.tables import read_table


def _latest_report_sql(zero_for_bad: bool) -> str:
    value = f"coalesce({cell_count('value')}, 0)" if zero_for_bad else cell_count("value")
    return f"""
SELECT row_key AS brand, qualifier, arg_max({value}, cell_ts) AS n
FROM report_cells WHERE family = 'report' AND qualifier IN ('view_count', 'cart_count', 'purchase_count')
GROUP BY ALL"""


DECODE_CELLS_SQL = f"""
WITH latest AS ({_latest_report_sql(False)})
SELECT brand, max(n) FILTER (WHERE qualifier = 'view_count') AS view_count,
       max(n) FILTER (WHERE qualifier = 'cart_count') AS cart_count,
       max(n) FILTER (WHERE qualifier = 'purchase_count') AS purchase_count
FROM latest GROUP BY brand
"""


def decode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored brand report read back from its cells."""
    return decode_report_cells(read_table(spark, tables_dir, "report_cells"))


def lookup_report(cells: DataFrame, brand_list: DataFrame) -> DataFrame:
    """``position, brand`` and the three counts for every listed brand, 0 when missing.

    Cells are cut down to the listed brands (a semi join on the list) before
    they are decoded; the list is then left-joined to the small decoded result.
    """
    keys = brand_list.select("position", "brand")
    wanted = cells.join(keys.select(F.col("brand").alias("row_key")), "row_key", "left_semi")
    report = decode_report_cells(wanted)
    joined = keys.join(report, "brand", "left")
    return joined.select("position", "brand", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in REPORT_METRICS]).orderBy("position")


LOOKUP_BRAND_REPORT_SQL = f"""
WITH latest AS ({_latest_report_sql(True)})
SELECT b.position, b.brand,
       coalesce(max(n) FILTER (WHERE qualifier = 'view_count'), 0) AS view_count,
       coalesce(max(n) FILTER (WHERE qualifier = 'cart_count'), 0) AS cart_count,
       coalesce(max(n) FILTER (WHERE qualifier = 'purchase_count'), 0) AS purchase_count
FROM brand_list b LEFT JOIN latest l ON l.brand = b.brand GROUP BY b.position, b.brand
"""


def lookup_brand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report of the listed brands, in display order, missing counts 0."""
    return lookup_report(read_table(spark, tables_dir, "report_cells"), read_table(spark, tables_dir, "brand_list"))


def melt_report(report: DataFrame) -> DataFrame:
    """Report rows to one row per brand and metric: the grouped bar chart's data."""
    return report.unpivot(["position", "brand"], list(REPORT_METRICS), "metric", "value").select(
        "position", "brand", "metric", F.col("value").cast("bigint").alias("value")
    )


BRAND_METRIC_SERIES_SQL = f"""
WITH r AS ({LOOKUP_BRAND_REPORT_SQL})
SELECT position, brand, metric, value FROM r UNPIVOT (value FOR metric IN (view_count, cart_count, purchase_count))
"""


def brand_metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed brands' stored report, one row per brand and metric."""
    return melt_report(lookup_brand_report(spark, tables_dir))


ENCODE_CELLS_SQL = """
SELECT brand AS row_key, 'report' AS family, qualifier, CAST(n AS VARCHAR) AS value
FROM (SELECT brand,
             count(*) FILTER (WHERE event_type = 'view') AS view_count,
             count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
      FROM shop_events WHERE brand IS NOT NULL GROUP BY brand)
UNPIVOT (n FOR qualifier IN (view_count, cart_count, purchase_count))
WHERE n > 0
"""


def encode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand report as report-store cells, one per brand and non-zero metric."""
    return encode_report_cells(merge_brand_report(read_table(spark, tables_dir, "shop_events")))


def upsert_report_column(spark: SparkSession, store_root: str, counts: DataFrame, metric: str) -> DataFrame:
    """Write fresh counts of one metric into the report store; returns the new report.

    The store's current cells with the fresh metric cells put over them become
    a new generation, current only once complete, so readers never see half a
    write; other metrics and brands keep their cells, and an identical second
    write leaves the report as it was.
    """
    cells = put_column(cell_store.read_cells(spark, store_root), counts, metric)
    cell_store.replace_cells(spark, store_root, cells)
    return decode_report_cells(cell_store.read_cells(spark, store_root))


UPSERT_REPORT_COLUMN_SQL = f"""
WITH old AS ({DECODE_CELLS_SQL}),
     fresh AS (SELECT brand, count(*) AS n FROM shop_events WHERE event_type = 'view' AND brand IS NOT NULL GROUP BY brand)
SELECT coalesce(old.brand, fresh.brand) AS brand, coalesce(fresh.n, old.view_count) AS view_count,
       old.cart_count, old.purchase_count
FROM old FULL JOIN fresh ON old.brand = fresh.brand
"""


def upsert_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh view counts written into the stored report, other metrics kept.

    A report store in the shared work folder starts from the cells of
    ``report_cells``; the view counts of ``shop_events`` are put over them and
    the new current report is read back.
    """
    root = new_work_dir(spark, "report-store")
    cell_store.replace_cells(spark, root, latest_cells(read_table(spark, tables_dir, "report_cells")))
    counts = count_per_brand(read_table(spark, tables_dir, "shop_events"), VIEW, METRIC_OF_TYPE[VIEW])
    return upsert_report_column(spark, root, counts, METRIC_OF_TYPE[VIEW])


HISTORY_SERIES_SQL = f"""
WITH cells AS (
  SELECT CAST(regexp_extract(row_key, '^([0-9]+) ms$', 1) AS BIGINT) AS millis, qualifier,
         coalesce({cell_count('value')}, 0) AS n, cell_ts
  FROM history_cells
  WHERE family = 'events' AND regexp_full_match(row_key, '[0-9]+ ms')),
latest AS (SELECT millis, qualifier, max(struct_pack(ts := cell_ts, n := n)).n AS n FROM cells GROUP BY ALL)
SELECT make_timestamp(millis * 1000) AS batch_end,
       coalesce(max(n) FILTER (WHERE qualifier = 'view'), 0) AS views,
       coalesce(max(n) FILTER (WHERE qualifier = 'cart'), 0) AS carts,
       coalesce(max(n) FILTER (WHERE qualifier = 'purchase'), 0) AS purchases
FROM latest GROUP BY millis
"""


def history_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored count history as a series: per batch end, views, carts, purchases."""
    return decode_history_cells(read_table(spark, tables_dir, "history_cells"))


def hourly_rollup(series: DataFrame) -> DataFrame:
    """A batch series rolled up to UTC hours: batches and summed counts per hour."""
    return series.groupBy(floor_to_seconds("batch_end", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("views").alias("views"),
        F.sum("carts").alias("carts"),
        F.sum("purchases").alias("purchases"),
    )


def history_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored count history rolled up to hours."""
    return hourly_rollup(history_series(spark, tables_dir))


HISTORY_HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', batch_end) AS hour_start, count(*) AS batches,
       sum(views)::BIGINT AS views, sum(carts)::BIGINT AS carts, sum(purchases)::BIGINT AS purchases
FROM ({HISTORY_SERIES_SQL}) GROUP BY ALL
"""


def reset_and_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the full brand report to a store, resets the store, writes only the view
    counts, and reads the store back: only the second write remains."""
    root = new_work_dir(spark, "report-reset")
    events = read_table(spark, tables_dir, "shop_events")
    cell_store.write_cells(spark, root, encode_report_cells(merge_brand_report(events)))
    cell_store.reset_table(spark, root)
    views = count_per_brand(events, VIEW, METRIC_OF_TYPE[VIEW]).where(F.col("brand").isNotNull())
    cell_store.write_cells(spark, root, encode_report_cells(views, metrics=(METRIC_OF_TYPE[VIEW],)))
    return cell_store.read_cells(spark, root).select("row_key", "family", "qualifier", "value")


RESET_TABLE_SQL = """
SELECT brand AS row_key, 'report' AS family, 'view_count' AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM shop_events WHERE event_type = 'view' AND brand IS NOT NULL GROUP BY brand
"""


def latest_history_points(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The newest ``n`` points of the stored count history, oldest first by ``seq``
    (the batch end in epoch milliseconds)."""
    series = history_series(spark, tables_dir).withColumn("seq", F.unix_millis("batch_end"))
    newest = top_n(series, n, [F.col("seq").desc()]).select("seq", "batch_end", "views", "carts", "purchases")
    return newest.orderBy("seq")


LATEST_POINTS_SQL = f"""
SELECT epoch_ms(batch_end) AS seq, batch_end, views, carts, purchases
FROM ({HISTORY_SERIES_SQL}) ORDER BY batch_end DESC LIMIT 15
"""


BRAND_REPORT_AUDIT_SQL = f"""
WITH s AS (SELECT row_key AS brand, qualifier AS metric, arg_max(value, cell_ts) AS value
           FROM report_cells WHERE family = 'report' AND qualifier IN ('view_count', 'cart_count', 'purchase_count') GROUP BY ALL),
a AS (SELECT brand, event_type || '_count' AS metric, count(*) AS actual
      FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') AND brand IS NOT NULL GROUP BY ALL)
SELECT brand, metric, {cell_count('s.value')} AS stored, coalesce(actual, 0) AS actual,
       CASE WHEN s.value IS NULL THEN 'missing' WHEN {cell_count('s.value')} IS NULL THEN 'unreadable'
            WHEN {cell_count('s.value')} = coalesce(actual, 0) THEN 'equal' ELSE 'different' END AS status
FROM s FULL JOIN a USING (brand, metric)
"""


def brand_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored brand report agrees with the event log, and where not."""
    return audit_report(read_table(spark, tables_dir, "report_cells"), read_table(spark, tables_dir, "shop_events"))
