"""Reports over the whole event log (``shop_events``): brand rankings and report,
funnel, revenue, users, sessions, products, categories, quality and the cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import activity, categories, graph, quality, related, reports, shoppers
from clickpulse.operators import filters
from clickpulse.operators.ordering import with_positions
from clickpulse.plans.sql_text import event_ts, has_text, top_level
from clickpulse.schema import CART, EVENT_FIELDS, PURCHASE, VIEW
from clickpulse.session import ensure_rdd_checkpoint_dir, new_work_dir
from clickpulse.sources.tables import read_table


def shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_events")


def _ranking_sql(event_type: str, count_name: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {count_name} DESC, brand ASC NULLS FIRST) AS INTEGER) AS position,
       brand, {count_name}
FROM (SELECT brand, count(*) AS {count_name} FROM shop_events WHERE event_type = '{event_type}' GROUP BY brand)
"""


VIEWS_PER_BRAND_SQL = _ranking_sql("view", "view_count")
CARTS_PER_BRAND_SQL = _ranking_sql("cart", "cart_count")
PURCHASES_PER_BRAND_SQL = _ranking_sql("purchase", "purchase_count")


def views_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by views, largest first; the null brand is a group of its own."""
    return reports.brand_ranking(shop_events(spark, tables_dir), VIEW)


def carts_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by cart additions, largest first."""
    return reports.brand_ranking(shop_events(spark, tables_dir), CART)


def purchases_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by purchases, largest first."""
    return reports.brand_ranking(shop_events(spark, tables_dir), PURCHASE)


CONSOLE_PREVIEW_SQL = """
SELECT metric, CAST(position AS INTEGER) AS position, brand, count FROM (
  SELECT metric, brand, count,
         row_number() OVER (PARTITION BY metric ORDER BY count DESC, brand ASC NULLS FIRST) AS position
  FROM (SELECT CASE event_type WHEN 'view' THEN 'view_count' WHEN 'cart' THEN 'cart_count' ELSE 'purchase_count' END AS metric,
               brand, count(*) AS count
        FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY ALL))
WHERE position <= 20
"""


def console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows of each brand ranking (``metric, position, brand, count``),
    printed to standard output with the event schema and returned."""
    events = shop_events(spark, tables_dir)
    ensure_rdd_checkpoint_dir(spark)
    # Printed and returned: the few rows are kept, so the log is read once.
    previews = reports.ranking_previews(events, 20).checkpoint()
    reports.print_ranking_previews(events, previews, 20)
    return previews


MERGE_BRAND_REPORT_SQL = """
SELECT brand,
       nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS view_count,
       nullif(count(*) FILTER (WHERE event_type = 'cart'), 0) AS cart_count,
       nullif(count(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_count
FROM shop_events WHERE brand IS NOT NULL AND event_type IN ('view', 'cart', 'purchase') GROUP BY brand
"""


def merge_brand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per brand with the three counts, null where a brand has none."""
    return reports.merge_brand_report(shop_events(spark, tables_dir))


BRAND_FUNNEL_RATES_SQL = """
SELECT brand, views, carts, purchases,
       carts / nullif(views, 0) AS cart_rate, purchases / nullif(carts, 0) AS purchase_rate
FROM (SELECT brand,
             count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM shop_events WHERE brand IS NOT NULL AND event_type IN ('view', 'cart', 'purchase') GROUP BY brand)
"""


def brand_funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, carts, purchases and the two conversion rates per brand."""
    return reports.brand_funnel_rates(shop_events(spark, tables_dir))


BRAND_DAILY_REPORT_SQL = f"""
SELECT CAST({event_ts()} AS DATE) AS day, brand,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events
WHERE brand IS NOT NULL AND event_type IN ('view', 'cart', 'purchase') AND {event_ts()} IS NOT NULL
GROUP BY ALL
"""


def brand_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand report per UTC day."""
    return reports.brand_daily_report(shop_events(spark, tables_dir))


REVENUE_PER_BRAND_SQL = """
SELECT brand, count(*) AS purchases, count(price) AS priced, sum(price) AS revenue
FROM shop_events WHERE event_type = 'purchase' AND brand IS NOT NULL GROUP BY brand
"""


def revenue_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, priced purchases and revenue per brand."""
    return reports.revenue_per_brand(shop_events(spark, tables_dir))


DISTINCT_USERS_PER_BRAND_SQL = """
SELECT brand, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
FROM shop_events WHERE brand IS NOT NULL AND user_id IS NOT NULL GROUP BY brand
"""


def distinct_users_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per brand, overall and per report type."""
    return reports.distinct_users_per_brand(shop_events(spark, tables_dir))


def approx_distinct_users_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct users per brand (1% standard error; small brands exact)."""
    return reports.approx_distinct_users_per_brand(shop_events(spark, tables_dir))


CART_ABANDONMENT_BY_BRAND_SQL = """
SELECT brand, count(*) AS carted, count(*) FILTER (WHERE NOT bought) AS abandoned,
       count(*) FILTER (WHERE NOT bought) / count(*) AS abandon_rate
FROM (SELECT brand, user_session, bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS bought
      FROM shop_events WHERE brand IS NOT NULL AND user_session IS NOT NULL GROUP BY ALL)
WHERE carted GROUP BY brand
"""


def cart_abandonment_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that carted a brand and how many bought nothing of it."""
    return reports.cart_abandonment_by_brand(shop_events(spark, tables_dir))


EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS event_count FROM shop_events GROUP BY event_type"


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per type, every type seen."""
    return activity.event_type_counts(shop_events(spark, tables_dir))


HOURLY_EVENT_TYPE_COUNTS_SQL = f"""
SELECT date_trunc('hour', {event_ts()}) AS hour_start, event_type, count(*) AS event_count
FROM shop_events WHERE event_type IS NOT NULL AND {event_ts()} IS NOT NULL GROUP BY ALL
"""


def hourly_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour and type."""
    return activity.hourly_event_type_counts(shop_events(spark, tables_dir))


ENCODE_COUNTS_JSON_SQL = f"""
SELECT hour_start, CAST(to_json(map_from_entries(list((event_type, n) ORDER BY event_type))) AS VARCHAR) AS value
FROM (SELECT date_trunc('hour', {event_ts()}) AS hour_start, event_type, count(*) AS n
      FROM shop_events WHERE event_type IS NOT NULL AND {event_ts()} IS NOT NULL GROUP BY ALL)
GROUP BY hour_start
"""


def encode_counts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's counts by type as one counts-topic JSON object."""
    return activity.hourly_counts_json(shop_events(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({event_ts()} AS DATE) AS day, count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions, count(*) AS events
FROM shop_events WHERE {event_ts()} IS NOT NULL GROUP BY ALL
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, sessions and events per UTC day."""
    return activity.daily_active_users(shop_events(spark, tables_dir))


SESSION_SUMMARY_SQL = f"""
SELECT user_session, min(user_id) AS user_id, min({event_ts()}) AS first_ts, max({event_ts()}) AS last_ts,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'purchase') > 0 AS purchased
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per session."""
    return activity.session_summary(shop_events(spark, tables_dir))


MOST_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS position, user_id, events, sessions
FROM (SELECT user_id, count(*) AS events, count(DISTINCT user_session) AS sessions
      FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY events DESC, user_id LIMIT 10
"""


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with most events."""
    return activity.most_active_users(shop_events(spark, tables_dir), 10)


PRODUCT_VIEW_TOPK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS position, product_id, views
FROM (SELECT product_id, count(*) AS views FROM shop_events
      WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY product_id)
ORDER BY views DESC, product_id LIMIT 20
"""


def product_view_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most viewed products."""
    return activity.product_view_topk(shop_events(spark, tables_dir), 20)


CATEGORY_VIEW_COUNTS_SQL = f"""
SELECT {top_level()} AS category, count(*) AS view_count
FROM shop_events WHERE event_type = 'view' AND {has_text('category_code')} GROUP BY ALL
"""


def category_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per top-level category, blank categories skipped."""
    return categories.category_view_counts(shop_events(spark, tables_dir))


CATEGORY_HIERARCHY_COUNTS_SQL = f"""
WITH codes AS (SELECT category_code, string_split(category_code, '.') AS parts, count(*) AS n
               FROM shop_events WHERE event_type = 'view' AND {has_text('category_code')} GROUP BY category_code)
SELECT array_to_string(parts[1:k], '.') AS path_prefix, CAST(k AS INTEGER) AS level, sum(n)::BIGINT AS views
FROM codes, LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS k) GROUP BY ALL
"""


def category_hierarchy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views at every level of the dotted category path."""
    return categories.category_hierarchy_counts(shop_events(spark, tables_dir))


TOP_LEVEL_CATEGORY_SQL = f"""
SELECT category_code, {top_level()} AS top_level, NOT {has_text('category_code')} AS is_blank
FROM (SELECT DISTINCT category_code FROM shop_events WHERE category_code IS NOT NULL)
"""


def top_level_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct category code with its top level and whether it is blank."""
    return categories.top_level_categories(shop_events(spark, tables_dir))


TOP_CATEGORIES_PER_HOUR_SQL = f"""
SELECT hour_start, CAST(rank AS INTEGER) AS rank, category, views FROM (
  SELECT hour_start, category, views,
         row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, category) AS rank
  FROM (SELECT date_trunc('hour', {event_ts()}) AS hour_start, {top_level()} AS category, count(*) AS views
        FROM shop_events
        WHERE event_type = 'view' AND {has_text('category_code')} AND {event_ts()} IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""


def top_categories_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most viewed top-level categories of every UTC hour."""
    return categories.top_categories_per_hour(shop_events(spark, tables_dir), 3)


def approx_price_quantiles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile purchase price per top-level category."""
    return categories.approx_price_quantiles(shop_events(spark, tables_dir))


EVENT_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT
  count(*) AS "rows",
  count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
  count(*) FILTER (WHERE event_time IS NOT NULL AND {event_ts()} IS NULL) AS bad_event_time,
  count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase')) AS unknown_event_type,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
  count(*) FILTER (WHERE category_id IS NULL) AS null_category_id,
  count(*) FILTER (WHERE brand IS NULL) AS null_brand,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
  count(*) FILTER (WHERE user_session IS NULL) AS null_user_session,
  count(*) FILTER (WHERE NOT {has_text('category_code')}) AS blank_category,
  count(*) FILTER (WHERE price IS NULL OR isnan(price) OR price < 0) AS bad_price,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS repeated_rows
  FROM shop_events)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows FROM c UNPIVOT (failing_rows FOR "check" IN (COLUMNS(*)))
"""


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each basic data-quality check."""
    return quality.event_quality_report(shop_events(spark, tables_dir))


BRAND_CATEGORY_CUBE_SQL = f"""
SELECT brand, category, event_type,
       grouping(brand) = 1 AS all_brands, grouping(category) = 1 AS all_categories, grouping(event_type) = 1 AS all_types,
       count(*) AS events
FROM (SELECT brand, {top_level()} AS category, event_type FROM shop_events)
GROUP BY CUBE (brand, category, event_type)
"""


def brand_category_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts for every combination of brand, top-level category and type."""
    return quality.brand_category_cube(shop_events(spark, tables_dir))


_NINE = ", ".join(EVENT_FIELDS)
FILTER_EVENT_TYPE_SQL = f"SELECT {_NINE} FROM shop_events WHERE event_type = 'purchase'"


def filter_event_type_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase events, matched exactly."""
    return filters.filter_event_type(shop_events(spark, tables_dir), PURCHASE)


FILTER_NONBLANK_CATEGORY_SQL = f"SELECT {_NINE} FROM shop_events WHERE {has_text('category_code')}"


def filter_nonblank_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a usable category code."""
    return filters.filter_nonblank_category(shop_events(spark, tables_dir))


FILTER_BRANDS_SQL = f"SELECT {_NINE} FROM shop_events WHERE brand IN (SELECT brand FROM brand_list)"


def filter_listed_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the brands on the report chart's list."""
    return filters.filter_brands(shop_events(spark, tables_dir), read_table(spark, tables_dir, "brand_list"))


DEDUPE_EVENT_LOG_SQL = f"SELECT {_NINE}, count(*) AS occurrences FROM shop_events GROUP BY ALL"


def write_deduplicated_log(events: DataFrame, table_dir: str) -> None:
    """Store the distinct rows of the log with their occurrence counts as a new parquet
    table at ``table_dir``, which must not exist yet."""
    quality.count_occurrences(events).write.mode("errorifexists").parquet(table_dir)


def dedupe_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the deduplicated event log as a table and reads it back."""
    out = new_work_dir(spark, "deduplicated-log")
    write_deduplicated_log(shop_events(spark, tables_dir), out)
    return spark.read.parquet(out)


EVENTS_VIEW = "shop_events"
COUNT_PER_BRAND_SQL = f"""
SELECT brand, count(event_type) AS event_count
FROM {EVENTS_VIEW}
WHERE event_type = :event_type
GROUP BY brand
"""


def count_per_brand_sql(spark: SparkSession, events: DataFrame, event_type: str) -> DataFrame:
    """Counts per brand of one event type, in SQL over the events registered as a view;
    the type is a bound parameter, not spliced into the text."""
    events.createOrReplaceTempView(EVENTS_VIEW)
    return spark.sql(COUNT_PER_BRAND_SQL, args={"event_type": event_type})


SQL_OVER_VIEW_SQL = "SELECT brand, count(*) AS event_count FROM shop_events WHERE event_type = 'view' GROUP BY brand"


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per brand computed by SQL over the event log registered as a view."""
    return count_per_brand_sql(spark, shop_events(spark, tables_dir), VIEW)


ORDER_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, event_type ASC NULLS FIRST) AS INTEGER) AS position,
       event_type, event_count
FROM (SELECT event_type, count(*) AS event_count FROM shop_events GROUP BY event_type)
"""


def order_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event type counts in ranking order: largest first, ties by type, with positions."""
    counts = activity.event_type_counts(shop_events(spark, tables_dir))
    return with_positions(counts, [F.col("event_count").desc(), F.col("event_type").asc_nulls_first()]).select(
        "position", "event_type", "event_count"
    )


def product_coview_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by PageRank in the graph of products viewed in the same session."""
    return graph.coview_rank(spark, shop_events(spark, tables_dir))


RELATED_PRODUCTS_SQL = """
WITH v AS (SELECT DISTINCT user_session, product_id FROM shop_events
           WHERE event_type = 'view' AND product_id IS NOT NULL AND user_session IS NOT NULL),
p AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_sessions
      FROM v a JOIN v b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, related_product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_sessions DESC, related_product_id) AS INTEGER) AS position,
       shared_sessions
FROM p QUALIFY position <= 5
"""


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the five others most often viewed in the same sessions."""
    return related.related_products(shop_events(spark, tables_dir))


USER_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', {event_ts()}) AS month FROM shop_events
           WHERE user_id IS NOT NULL AND {event_ts()} IS NOT NULL),
c AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
n AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS active_users FROM c GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, months_later, active_users,
       first_value(active_users) OVER w AS cohort_users, active_users / first_value(active_users) OVER w AS retention
FROM n WINDOW w AS (PARTITION BY cohort ORDER BY months_later)
"""


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which share of each month's new users is active in every later month."""
    return activity.retention_cohorts(shop_events(spark, tables_dir))


CUSTOMER_RFM_SCORES_SQL = f"""
WITH b AS (SELECT user_id, max({event_ts()}) AS last_purchase, count(*) AS purchases,
                  coalesce(CAST(round(sum(CAST(price AS DECIMAL(28, 8))) FILTER (NOT isnan(price)), 2) AS DOUBLE), 0) AS spent
           FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND {event_ts()} IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM b
"""


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they bought."""
    return shoppers.customer_rfm_scores(shop_events(spark, tables_dir))


def _current_sql(column: str, given: str) -> str:
    return f"(max({{'t': ts, 'v': {column}}}) FILTER ({given})).v AS {column}"


PRODUCT_CATALOG_SQL = f"""
SELECT product_id, {_current_sql("category_id", "category_id IS NOT NULL")},
       {_current_sql("category_code", has_text("category_code"))},
       {_current_sql("brand", "brand IS NOT NULL")},
       {_current_sql("price", "price IS NOT NULL AND NOT isnan(price)")},
       min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT *, {event_ts()} AS ts FROM shop_events) WHERE product_id IS NOT NULL AND ts IS NOT NULL GROUP BY product_id
"""


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's product table, written below the shared work folder and read back."""
    path = f"{new_work_dir(spark, 'product-catalog')}/products"
    shoppers.product_catalog(shop_events(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)
