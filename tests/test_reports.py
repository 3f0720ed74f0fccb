"""Brand report, rankings and positions on hand-made rows."""

from pyspark.sql import functions as F

from clickpulse.operators import reports
from clickpulse.operators.ordering import top_n, with_positions
from clickpulse.plans.stores import lookup_report, melt_report
from clickpulse.schema import CART, VIEW
from clickpulse.sources.cells import decode_report_cells, encode_report_cells
from tests.fixtures import golden_events


def test_golden_brand_report(spark):
    got = {tuple(r) for r in reports.merge_brand_report(golden_events(spark)).collect()}
    assert got == {
        ("asus", 1, 1, 1),
        ("hp", 1, None, None),
        ("msi", 1, None, None),
        ("samsung", 2, 1, None),
        ("sony", None, None, 1),
    }


def test_report_cells_round_trip_and_lookup(spark):
    report = reports.merge_brand_report(golden_events(spark))
    cells = encode_report_cells(report).withColumn("cell_ts", F.current_timestamp())
    assert cells.count() == 8
    back = {tuple(r) for r in decode_report_cells(cells).collect()}
    assert back == {tuple(r) for r in report.collect()}
    brands = spark.createDataFrame([(1, "samsung"), (2, "dell"), (3, "asus")], "position int, brand string")
    looked = [tuple(r) for r in lookup_report(cells, brands).orderBy("position").collect()]
    assert looked == [(1, "samsung", 2, 1, 0), (2, "dell", 0, 0, 0), (3, "asus", 1, 1, 1)]
    melted = melt_report(lookup_report(cells, brands))
    assert melted.count() == 9


def test_null_brand_ranks_first_among_ties(spark):
    rows = [("view", None), ("view", "b"), ("view", "a"), ("view", "a"), ("cart", "z"), ("View", "q")]
    events = spark.createDataFrame(rows, "event_type string, brand string")
    got = [tuple(r) for r in reports.brand_ranking(events, VIEW).orderBy("position").collect()]
    assert got == [(1, "a", 2), (2, None, 1), (3, "b", 1)]
    assert [tuple(r) for r in reports.brand_ranking(events, CART).collect()] == [(1, "z", 1)]


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("k"), F.col("id").alias("v")).repartition(7)
    ranked = with_positions(df, [F.col("k").desc(), F.col("v").asc()])
    rows = ranked.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    keys = [(-r.k, r.v) for r in rows]
    assert keys == sorted(keys)


def test_top_n(spark):
    df = spark.range(0, 1000).select((F.col("id") % 10).alias("k"), F.col("id").alias("v")).repartition(5)
    got = [tuple(r) for r in top_n(df, 3, [F.col("v").desc()]).orderBy("position").collect()]
    assert got == [(9, 999, 1), (8, 998, 2), (7, 997, 3)]
