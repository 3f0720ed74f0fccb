"""Resolution of not-modified revisits in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without a body. Each is
resolved to the latest earlier full response of the same canonical URL: the validators
must agree, and the headers that a 304 may renew replace the stored ones.

The as-of join sorts all records by URL and time over range partitions. What a URL's
records of one partition leave open is answered by the last response of an earlier
partition, so a URL with any number of captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import ensure_rdd_checkpoint_dir

# Headers by which a 304 response renews the stored response (HTTP caching, RFC 9111 and 9110).
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

RESOLVED, UNCHECKED, CHANGED, MISSING = "resolved", "unchecked", "changed", "missing"


def canonical_url(url: Column) -> Column:
    """A key that captures of one resource share.

    Scheme, a leading ``www.``, default ports, the fragment, ``utm_`` parameters and a
    closing slash are dropped, the host is lower-cased and the parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?s)#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"(?s)^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"(?s)^[^/?]*([^?]*)", 1), r"/+$", "")
    parameters = F.split(F.regexp_extract(bare, r"(?s)^[^?]*\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(parameters, lambda p: (p != "") & ~p.startswith("utm_")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _tag(headers: Column) -> Column:
    """The entity tag for a weak comparison."""
    return F.regexp_replace(headers["etag"], r"^W/", "")


def _outcome(found: Column, own: Column) -> Column:
    """Entity tags decide if both have one, else the dates of last modification."""
    same = F.coalesce(_tag(found["headers"]) == _tag(own), found["headers"]["last-modified"] == own["last-modified"])
    return F.when(found.isNull(), MISSING).when(same.isNull(), UNCHECKED).when(same, RESOLVED).otherwise(CHANGED)


def _merged(stored: Column, fresh: Column) -> Column:
    renewed = F.map_filter(fresh, lambda k, v: k.isin(*RENEWED) & v.isNotNull())
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(renewed, k)), renewed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Finds for each revisit the response that it stands for.

    ``records`` has ``record_id, url, captured_at, status, headers``, with header names in
    lower case. Status 200 is a full response, 304 a revisit; others are left out.
    Returns per revisit ``record_id, canonical_url, captured_at, outcome, refers_to,
    headers``. The outcome is ``resolved``; ``unchecked`` if the two have no validator in
    common; ``changed`` if their validators differ; or ``missing`` without an earlier
    response. ``refers_to`` and the merged headers are null for the last two.

    Of responses at one time the greatest ``record_id`` counts, and one at the revisit's
    own time is not earlier. A revisit without URL or time is ``missing``. Null headers
    count as none. Repeated rows get an answer each. Other columns are not read.
    """
    ensure_rdd_checkpoint_dir(records.sparkSession)
    headers = F.coalesce("headers", F.create_map().cast("map<string, string>"))
    response = F.struct(F.col("record_id").alias("id"), headers.alias("headers"))
    rows = records.where("status IN (200, 304)").select(
        "record_id",
        canonical_url(F.col("url")).alias("key"),
        "captured_at",
        headers.alias("own"),
        # Revisits sort before responses of the same time.
        (F.col("status") == 200).alias("full"),
        F.when(F.col("status") == 200, response).alias("response"),
    )
    datable = rows.where("key IS NOT NULL AND captured_at IS NOT NULL")
    order = ["captured_at", "full", "record_id"]
    # Written once, so that rows stay in their partition if one is computed anew.
    placed = datable.repartitionByRange("key", *order).withColumn("part", F.spark_partition_id()).checkpoint()

    here = Window.partitionBy("key", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = placed.withColumn("found", F.last("response", ignorenulls=True).over(here)).where("NOT full")
    # A URL has a row here for each partition that it reaches into; all but a few reach into one.
    ends = placed.groupBy("key", "part").agg(
        F.max(F.when(F.col("full"), F.struct("captured_at", "record_id", F.map_entries("response.headers").alias("entries")))).alias("end")
    )
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("end", F.last("end", ignorenulls=True).over(earlier)).where("end IS NOT NULL")
    carried = carried.select("key", "part", F.struct(F.col("end.record_id").alias("id"), F.map_from_entries("end.entries").alias("headers")).alias("carried"))
    found = seen.join(carried, ["key", "part"], "left").withColumn("found", F.coalesce("found", "carried"))

    undatable = rows.where("NOT full AND (key IS NULL OR captured_at IS NULL)").withColumn("found", F.col("response"))
    columns = ["record_id", "key", "captured_at", "own", "found"]
    judged = found.select(*columns).unionByName(undatable.select(*columns)).withColumn("outcome", _outcome(F.col("found"), F.col("own")))
    answered = F.col("outcome").isin(RESOLVED, UNCHECKED)
    return judged.select(
        "record_id",
        F.col("key").alias("canonical_url"),
        "captured_at",
        "outcome",
        F.when(answered, F.col("found.id")).alias("refers_to"),
        F.when(answered, _merged(F.col("found.headers"), F.col("own"))).alias("headers"),
    )
