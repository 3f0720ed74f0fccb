"""Loading export lines: validation, quarantine, new files only, invisible partial loads."""

from clickpulse.plans import csv_ingest
from clickpulse.sources.csv_files import audit_files

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_loads_valid_rows_and_quarantines_the_rest(spark, scratch):
    # Made-up export lines: one good, one with a bad id, one short, one with a bad time.
    lines = _lines(
        spark,
        {
            "a.csv": [
                HEADER,
                "2023-10-01 00:00:00 UTC,view,1,2,a.b,acme,1.5,3,s",
                "2023-10-01 00:00:00 UTC,view,x,2,a.b,acme,1.5,3,s",
                "2023-10-01 00:00:00 UTC,view,1,2",
                "",
                "2023-13-01 00:00:00 UTC,view,1,2,a.b,acme,1.5,3,s\r",
            ]
        },
    )
    assert csv_ingest.load_new_files(spark, lines, scratch) is not None
    events = csv_ingest.read_loaded_events(spark, scratch).collect()
    assert [(r.line_no, r.product_id, str(r.event_date)) for r in events] == [(2, 1, "2023-10-01")]
    reasons = {(r.line_no, r.reason) for r in csv_ingest.read_quarantine(spark, scratch).collect()}
    assert reasons == {(3, "id"), (4, "field_count"), (6, "event_time")}


def test_second_run_loads_only_new_files(spark, scratch):
    good = "2023-10-01 00:00:00 UTC,view,1,2,a.b,acme,1.5,3,s"
    first = _lines(spark, {"a.csv": [HEADER, good]})
    assert csv_ingest.load_new_files(spark, first, scratch) is not None
    assert csv_ingest.load_new_files(spark, first, scratch) is None
    both = _lines(spark, {"a.csv": [HEADER, good], "b.csv": [HEADER, good, good]})
    assert csv_ingest.load_new_files(spark, both, scratch) is not None
    rows = csv_ingest.read_loaded_events(spark, scratch).collect()
    assert sorted((r.file_name, r.line_no) for r in rows) == [("a.csv", 2), ("b.csv", 2), ("b.csv", 3)]


def test_uncommitted_load_is_invisible(spark, scratch):
    good = "2023-10-01 00:00:00 UTC,view,1,2,a.b,acme,1.5,3,s"
    lines = _lines(spark, {"a.csv": [HEADER, good]})
    # A load that stopped after its rows but before its ledger entry.
    checked = csv_ingest.validated_lines(lines)
    csv_ingest.valid_rows(checked).write.partitionBy("event_date").parquet(f"{scratch}/events/load=broken")
    assert csv_ingest.read_loaded_events(spark, scratch).count() == 0
    csv_ingest.load_new_files(spark, lines, scratch)
    assert csv_ingest.read_loaded_events(spark, scratch).count() == 1


def test_file_audit(spark):
    # Made-up export files: a renamed header, blank lines, a CR line end, a quoted
    # brand with a comma, a price with a thousands separator and an id of 'x'.
    lines = _lines(
        spark,
        {
            "a.csv": [
                HEADER,
                '2023-10-01 00:00:00 UTC,view,1,2,a.b,"acme, inc",1.5,3,s',
                "2023-10-01 00:00:00 UTC,view,1,2,a.b,acme,1,299.00,3,s",
                "\r",
                "",
                "2023-10-01 00:00:00 UTC,view,x,2,a.b,acme,1.5,3,s\r",
            ],
            "b.csv": ["time,type,product,category,code,maker,amount,user,session", "1,2,3"],
            "c.csv": [HEADER],
        },
    )
    got = {tuple(r) for r in audit_files(lines).collect()}
    assert got == {("a.csv", True, 3, 2), ("b.csv", False, 1, 1), ("c.csv", True, 0, 0)}
