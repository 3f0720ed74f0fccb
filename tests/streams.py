"""Writing envelope files that a file-transport stream takes one per micro-batch."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

ENVELOPE = pa.schema(
    [
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("key", pa.string()),
        ("value", pa.string()),
    ]
)


def write_batch_file(folder: str, index: int, rows: list[dict]) -> str:
    """One parquet envelope file; file times follow ``index`` so files are taken in order."""
    os.makedirs(folder, exist_ok=True)
    cols = {name: [r.get(name) for r in rows] for name in ENVELOPE.names}
    path = os.path.join(folder, f"{index:06d}.parquet")
    pq.write_table(pa.table(cols, schema=ENVELOPE), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))
    return path


def event_messages(events: list[dict], first_offset: int, at: dt.datetime) -> list[dict]:
    return [
        {"partition": 0, "offset": first_offset + i, "timestamp": at + dt.timedelta(milliseconds=i), "key": None,
         "value": json.dumps(e)}
        for i, e in enumerate(events)
    ]
