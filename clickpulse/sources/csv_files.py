"""The event log as CSV export files.

Two inputs are supported: CSV files on storage, read with Spark's CSV reader
and the fixed schema, and a line table ``(file_name, line_no, line)`` holding
the same files one text line per row.  Both bind fields by position and skip
line 1 of every file whatever it says.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.csv import is_blank_line, split_csv_line
from clickpulse.functions.times import parse_event_time
from clickpulse.functions.values import to_decimal_number, to_long_exact
from clickpulse.schema import CSV_HEADER, EVENT_FIELDS, EVENT_SCHEMA, ID_FIELDS


def read_event_csv(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """CSV export files as typed events with the fixed nine-column schema.

    The header line of each file is skipped without checking its names;
    empty or unparsable fields become null; short and long rows are kept
    (missing fields null, extra fields dropped); text keeps its spaces.
    With ``recursive`` every file below ``path`` is read and folder names are
    not taken as partition columns.
    """
    return (
        spark.read.option("header", True)
        .option("recursiveFileLookup", recursive)
        .option("escape", '"')
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(EVENT_SCHEMA)
        .csv(path)
    )


def read_event_csv_text(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """CSV export files as nine text columns bound by position, as the topic replayer
    sends them: header line skipped, empty or missing fields as ``''``, spaces kept."""
    text_schema = ", ".join(f"{name} string" for name in EVENT_FIELDS)
    rows = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("recursiveFileLookup", recursive)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema)
        .csv(path)
    )
    return rows.na.fill("")


def split_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Data lines of a line table with their fields: ``file_name, line_no, fields``
    (and the raw ``line`` with ``keep_line``).

    Line 1 of each file (the header) and blank lines give no row.
    """
    extra = ["line"] if keep_line else []
    return lines.where((F.col("line_no") > 1) & ~is_blank_line("line")).select(
        "file_name", "line_no", split_csv_line("line").alias("fields"), *extra
    )


def _field(i: int):
    # Fields bind by position; a missing trailing field is null.
    return F.get(F.col("fields"), i)


def typed_field_columns() -> list[F.Column]:
    """The nine typed event columns of a split line (column ``fields``): empty fields
    null, ids null unless 64-bit integers, price null unless a number."""
    cols = []
    for i, name in enumerate(EVENT_FIELDS):
        text = F.nullif(_field(i), F.lit(""))
        if name in ID_FIELDS:
            cols.append(to_long_exact(text).alias(name))
        elif name == "price":
            cols.append(to_decimal_number(text).alias(name))
        else:
            cols.append(text.alias(name))
    return cols


def typed_events_from_lines(lines: DataFrame) -> DataFrame:
    """Typed events of a line table, as the CSV reader with the fixed schema gives them."""
    return split_lines(lines).select("file_name", "line_no", *typed_field_columns())


def text_events_from_lines(lines: DataFrame) -> DataFrame:
    """Events of a line table as nine text columns; empty or missing fields are ``''``."""
    cols = [F.coalesce(_field(i), F.lit("")).alias(name) for i, name in enumerate(EVENT_FIELDS)]
    return split_lines(lines).select("file_name", "line_no", *cols)


def line_problem() -> F.Column:
    """Why a split data line is invalid for loading, or null when it is valid.

    Valid: exactly nine fields, a real ``yyyy-MM-dd HH:mm:ss UTC`` time, a
    non-empty event type, ids empty or 64-bit integers and price empty or a number.
    """
    f = F.col("fields")
    ids = [F.get(f, EVENT_FIELDS.index(name)) for name in ID_FIELDS]
    bad_id = functools.reduce(lambda a, b: a | b, [(t != "") & to_long_exact(t).isNull() for t in ids])
    price = F.get(f, EVENT_FIELDS.index("price"))
    return (
        F.when(F.size(f) != len(EVENT_FIELDS), F.lit("field_count"))
        .when(parse_event_time(F.get(f, 0)).isNull(), F.lit("event_time"))
        .when(F.get(f, 1) == "", F.lit("event_type"))
        .when(bad_id, F.lit("id"))
        .when((price != "") & to_decimal_number(price).isNull(), F.lit("price"))
    )


def malformed_field() -> F.Column:
    """A data line that does not have nine fields, or has a bad id or price."""
    f = F.col("fields")
    bad = F.size(f) != len(EVENT_FIELDS)
    for i, name in enumerate(EVENT_FIELDS):
        text = F.coalesce(F.get(f, i), F.lit(""))
        if name in ID_FIELDS:
            bad = bad | ((text != "") & to_long_exact(text).isNull())
        elif name == "price":
            bad = bad | ((text != "") & to_decimal_number(text).isNull())
    return bad


def audit_files(lines: DataFrame) -> DataFrame:
    """Per file: whether line 1 is the expected header, data lines and malformed lines.

    One aggregation keyed by file; a file's lines may be spread over any
    number of partitions and are combined map-side first.
    """
    split = lines.select(
        "file_name",
        "line_no",
        "line",
        F.when((F.col("line_no") > 1) & ~is_blank_line("line"), split_csv_line("line")).alias("fields"),
    )
    return split.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(CSV_HEADER))), F.lit(False)).alias(
            "header_ok"
        ),
        F.count("fields").alias("data_lines"),
        F.count(F.when(F.col("fields").isNotNull() & malformed_field(), 1)).alias("bad_lines"),
    )
