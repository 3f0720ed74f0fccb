"""Column functions on small hand-made rows, odd values included."""

import json

from pyspark.sql import functions as F

from clickpulse.functions import csv, json as codecs, text, times, values
from clickpulse.schema import EVENT_FIELDS


def _one(spark, col, rows, schema="x string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(col).collect()]


def test_blank_categories(spark):
    rows = [None, "", " ", "\t", "\u2003", "\u00a0", "\u2007", "\u202f", "a", " \n\u3000", ".", ".audio"]
    got = _one(spark, text.is_blank("x"), rows)
    assert got == [True, True, True, True, True, False, False, False, False, True, False, False]
    assert _one(spark, text.has_text("x"), rows) == [not g for g in got]


def test_top_level_category(spark):
    rows = ["a.b.c", "a", "a.", " a.b", ".a", ".", None, "A.B"]
    assert _one(spark, text.top_level_category("x"), rows) == ["a", "a", "a", " a", "", "", None, "A"]


def test_category_prefixes(spark):
    got = _one(spark, text.category_prefixes("x"), ["a.b.c", "a."])
    assert [[(p.path_prefix, p.level) for p in g] for g in got] == [
        [("a", 1), ("a.b", 2), ("a.b.c", 3)],
        [("a", 1), ("a.", 2)],
    ]


def test_event_time_parsing(spark):
    rows = [
        "2023-10-01 01:12:11 UTC",
        "2023-13-01 01:12:11 UTC",
        "2023-02-30 01:12:11 UTC",
        "2024-02-29 23:59:59 UTC",
        "2023-10-01T01:12:11Z",
        "2023-10-01 01:12:11",
        "",
        None,
    ]
    got = _one(spark, F.unix_seconds(times.parse_event_time("x")), rows)
    assert got == [1696122731, None, None, 1709251199, None, None, None, None]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = _one(spark, F.unix_seconds(times.parse_event_time("x")), ["2023-10-01 01:12:11 UTC"])
        hour = _one(spark, F.unix_seconds(times.floor_to_seconds(times.parse_event_time("x"), 3600)), ["2023-10-01 01:12:11 UTC"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1696122731]
    assert hour == [1696122000]


def test_strict_numbers(spark):
    ids = ["1700000000000000071", "x", "", " 12", "12.0", "-3", "99999999999999999999", "+5", None]
    assert _one(spark, values.to_long_exact("x"), ids) == [1700000000000000071, None, None, None, None, -3, None, None, None]
    prices = ["115.08", "1,299.00", "", "12", ".5", "-1", "1e3", "abc", None]
    assert _one(spark, values.to_decimal_number("x"), prices) == [115.08, None, None, 12.0, 0.5, -1.0, 1000.0, None, None]
    cells = ["21", " 12", "", "abc", "1.0", "-3", "99999999999999999999", "n/a", "12 "]
    assert _one(spark, values.cell_count("x"), cells) == [21, 12, None, None, None, -3, None, None, 12]


def test_batch_row_key(spark):
    df = spark.createDataFrame([("2023-10-05 11:27:42.099",), ("2023-10-05 11:27:44.000",)], "s string")
    got = [r[0] for r in df.select(times.batch_row_key(F.to_timestamp("s"))).collect()]
    assert got == ["1696505264000 ms", "1696505266000 ms"]
    keys = ["1696505264000 ms", "ms", "1696505264000", "1696505264000 ms ", ""]
    assert _one(spark, times.row_key_millis("x"), keys) == [1696505264000, None, None, None, None]


def test_csv_split(spark):
    rows = [
        "a,,b",
        "a,",
        ",",
        'x,"lofylo, inc",3',
        '"a""b",c',
        "a,b\r",
        "1,2,3,4,5,6,7,8,9,extra",
    ]
    got = _one(spark, csv.split_csv_line("x"), rows)
    assert got == [
        ["a", "", "b"],
        ["a", ""],
        ["", ""],
        ["x", "lofylo, inc", "3"],
        ['a"b', "c"],
        ["a", "b"],
        ["1", "2", "3", "4", "5", "6", "7", "8", "9", "extra"],
    ]


def test_message_acceptance(spark):
    # Made-up message values covering every rejection reason.
    rows = [
        '{"event_type": "view", "category_code": ""}',
        '{"event_type": ""}',
        "{bad",
        "",
        None,
        "[1]",
        "{}",
        '{"event_type": null}',
        '{"category_code": "kids.toys"}',
        '{"event_type": "view", "brand": "norvik"',
        '"text"',
        '{"event_type": 5}',
    ]
    df = spark.createDataFrame([(r,) for r in rows], "value string").withColumn("f", codecs.parse_message_fields("value"))
    got = [r[0] for r in df.select(codecs.message_problem("value", "f")).collect()]
    assert got == [
        None,
        None,
        "malformed",
        "malformed",
        "malformed",
        "malformed",
        "no_event_type",
        "no_event_type",
        "no_event_type",
        "malformed",
        "malformed",
        None,
    ]


def test_typed_message_fields(spark):
    # A made-up message with quoted numbers, an unquoted id and an empty price.
    value = (
        '{"event_time": "2023-11-05 08:30:07 UTC", "event_type": "cart", "product_id": 71, '
        '"category_id": "2190000000000000071", "category_code": null, "brand": "made-up", "price": "", '
        '"user_id": "1700000000000000071", "user_session": "s", "extra": {"a": [1, 2]}}'
    )
    df = spark.createDataFrame([(value,)], "value string").select(codecs.parse_message_fields("value").alias("f"))
    row = df.select(codecs.typed_event_columns("f")).first()
    assert row.event_type == "cart"
    assert row.product_id == 71
    assert row.category_id == 2190000000000000071
    assert row.user_id == 1700000000000000071
    assert row.price is None
    assert row.category_code is None
    assert row.event_ts is not None


def test_event_json_round_trip(spark):
    rows = [
        ("2023-10-01 01:12:11 UTC", "view", 1, 2190000000030000107, None, "acme, inc", 12.5, 1700000000000001890, "s"),
        (None, " View", None, None, "kids.toys", "élan", 0.1 + 0.2, None, None),
    ]
    df = spark.createDataFrame(rows, "event_time string, event_type string, product_id bigint, category_id bigint, "
                               "category_code string, brand string, price double, user_id bigint, user_session string")
    encoded = [json.loads(r[0]) for r in df.select(codecs.encode_event_json()).collect()]
    assert list(encoded[0]) == EVENT_FIELDS
    assert all(isinstance(v, str) for e in encoded for v in e.values())
    assert encoded[0]["category_code"] == "" and encoded[0]["category_id"] == "2190000000030000107"
    assert float(encoded[1]["price"]) == 0.1 + 0.2
    back = spark.createDataFrame([(json.dumps(e),) for e in encoded], "value string").select(
        codecs.parse_message_fields("value").alias("f")
    )
    typed = back.select(codecs.typed_event_columns("f")).collect()
    assert typed[0].category_id == 2190000000030000107 and typed[0].price == 12.5
    assert typed[1].brand == "élan" and typed[1].product_id is None


def test_counts_json_fold_and_decode(spark):
    df = spark.createDataFrame(
        [(0, "view", 3), (0, "cart", 1), (2, "view", 2), (2, "purchase", 2), (2, "cart", 1), (3, "remove_from_cart", 1)],
        "b int, t string, n bigint",
    )
    folded = {r.b: r.v for r in df.groupBy("b").agg(codecs.counts_json_agg("t", "n").alias("v")).collect()}
    assert folded == {
        0: '{"cart":1,"view":3}',
        2: '{"cart":1,"purchase":2,"view":2}',
        3: '{"remove_from_cart":1}',
    }
    # Made-up counts message values, malformed ones included.
    rows = ['{"cart":1,"view":3}', '{"view":7,"cart":null}', '{"view":"12"}', "[3]", "", None, "{bad", "{}"]
    dec = spark.createDataFrame([(r,) for r in rows], "value string").select(*codecs.decode_counts_json("value"))
    assert [tuple(r) for r in dec.collect()] == [
        (3, 1, 0), (7, 0, 0), (0, 0, 0), (None, None, None), (None, None, None), (None, None, None),
        (None, None, None), (0, 0, 0),
    ]
