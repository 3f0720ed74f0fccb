"""Round trips on generated rows: CSV lines from a standard writer, and event rows
through the topic's JSON encoding."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpulse.functions import json as codecs
from clickpulse.functions.csv import split_csv_line
from clickpulse.schema import EVENT_SCHEMA

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é.x')), max_size=6)
ROWS = st.lists(st.lists(FIELD, min_size=1, max_size=10), min_size=1, max_size=40)


def _line(fields):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_split_inverts_a_standard_writer(spark, rows):
    lines = [(i, _line(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_csv_line("line").alias("f")).collect()}
    for i, fields in enumerate(rows):
        assert got[i] == fields, (lines[i][1], fields, got[i])


TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab "\\\\/é .,{}:')), max_size=8))
IDS = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
PRICES = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
EVENTS = st.lists(st.tuples(TEXT, TEXT, IDS, IDS, TEXT, TEXT, PRICES, IDS, TEXT), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENTS)
def test_event_json_round_trips(spark, rows):
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    messages = events.select(codecs.encode_event_json().alias("value"))
    typed = messages.select(codecs.typed_event_columns(codecs.parse_message_fields("value"))).drop("event_ts")
    back = [tuple(r) for r in typed.collect()]
    # Empty text comes back as the empty string, as the topic carries no nulls.
    want = [tuple("" if (v is None and i in (0, 1, 4, 5, 8)) else v for i, v in enumerate(r)) for r in rows]
    assert sorted(back, key=repr) == sorted(want, key=repr)
