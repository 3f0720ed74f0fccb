"""The stream job's stored outputs over the stored event topic: history cells and
the per-batch line-up of counts message, history row and rejects."""

import json

from clickpulse.streaming import jobs as sj
from tests.compare import duck
from tests.conftest import tables


def _accepted_counts(folder):
    return dict(duck(tables(folder)).execute(sj.STORE_STREAM_JOB_SQL).fetchall())


def _rejected(folder):
    return duck(tables(folder)).execute(
        "SELECT count(*) FROM event_messages WHERE NOT coalesce(CASE WHEN coalesce(CASE WHEN json_valid(value) "
        "THEN json_type(value) = 'OBJECT' END, false) THEN coalesce(json_type(value, '$.event_type'), 'NULL') <> 'NULL' END, false)"
    ).fetchone()[0]


def test_history_cells_round_trip(spark):
    cells = sj.write_count_history(spark, tables("sf0.001")).collect()
    assert all(c.family == "events" and c.row_key.endswith(" ms") for c in cells)
    assert {c.qualifier: int(c.value) for c in cells} == _accepted_counts("sf0.001")


def test_outputs_line_up_per_batch(spark):
    rows = sj.outputs_per_batch(spark, tables("odd")).collect()
    assert len(rows) == 1
    row = rows[0]
    counts = json.loads(row.counts_message)
    assert counts == _accepted_counts("odd")
    assert list(counts) == sorted(counts)
    assert row.history_cells == len(counts)
    assert row.rejected == _rejected("odd")
