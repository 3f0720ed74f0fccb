"""Exactly-once outputs of micro-batches, kept in few files, and the run helpers of the stream jobs.

An output is a folder with numbered snapshots. A snapshot is a small file that names the
current data folders and the last batch of each run of a stream. A batch writes a data folder of its own
and then the next snapshot, which commits it: a half-written folder is named nowhere, and a
retried batch finds itself done. Readers open the newest snapshot only.

Whenever ``MERGED`` neighbouring folders of the same level are there, they are rewritten as one of
the next level, unless it would grow beyond ``LARGE_BYTES``. So the list stays short, and a row is
rewritten only a few times. Superseded folders stay for readers at work; nothing is deleted here.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MERGED = 16
LARGE_BYTES = 1 << 30

# Newest snapshot seen per output, where the search for the newest one begins.
_seen: dict[str, int] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _snapshot_path(root: str, number: int) -> str:
    return f"{root}/snapshots/{number:012d}.json"


def _newest(spark: SparkSession, root: str) -> int:
    """Number of the newest snapshot, 0 if there is none; numbers have no gaps, so few are looked up."""

    def exists(number: int) -> bool:
        fs, hpath = _fs(spark, _snapshot_path(root, number))
        return fs.exists(hpath)

    at, step = _seen.get(root, 0), 1
    if at and not exists(at):
        at = 0
    while exists(at + step):
        at, step = at + step, step * 2
    while step > 1:
        step //= 2
        if exists(at + step):
            at += step
    _seen[root] = at
    return at


def _snapshot(spark: SparkSession, root: str) -> tuple[int, dict]:
    number = _newest(spark, root)
    return number, json.loads(_read_text(spark, _snapshot_path(root, number))) if number else {"done": {}, "folders": []}


class AnotherWriter(RuntimeError):
    """Another job wrote a snapshot first."""


def _commit(spark: SparkSession, root: str, number: int, snapshot: dict) -> None:
    fs, draft = _fs(spark, f"{root}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(snapshot).encode()))
    out.close()
    _, final = _fs(spark, _snapshot_path(root, number))
    fs.mkdirs(final.getParent())
    if fs.exists(final) or not fs.rename(draft, final):
        raise AnotherWriter(f"another job writes to {root}")


def _update(spark: SparkSession, root: str, change: Callable[[dict], dict | None]) -> tuple[int, dict] | None:
    """Commits what ``change`` makes of the newest snapshot, again if another job was first; null ends it."""
    while True:
        number, old = _snapshot(spark, root)
        if (new := change(old)) is None:
            return None
        try:
            _commit(spark, root, number + 1, new)
            return number + 1, new
        except AnotherWriter:
            continue


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def _folder(spark: SparkSession, path: str, level: int) -> dict:
    fs, hpath = _fs(spark, path)
    return {"path": path, "level": level, "bytes": fs.getContentSummary(hpath).getLength()}


def write_batch(
    df: DataFrame,
    root: str,
    batch_id: int,
    *,
    run: str = "",
    fold: Callable[[DataFrame], DataFrame] | None = None,
    replace: bool = False,
) -> bool:
    """Write one micro-batch's output once; returns whether anything was written.

    A batch's input is fixed in the checkpoint of its ``run``, and batches come in order. So a batch
    up to the last one done is a retry, and its output stays as it is. ``fold`` combines rows, including
    ``batch_id``, into fewer with the same columns whenever folders are merged. With ``replace`` the
    output holds only this batch from now on.
    """
    spark = df.sparkSession
    if batch_id <= _snapshot(spark, root)[1]["done"].get(run, -1):
        return False
    path = f"{batch_folder(root, batch_id)}/attempt={uuid.uuid4().hex[:16]}"
    df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    df.write.parquet(path)
    own = _folder(spark, path, 0)

    def with_batch(old: dict) -> dict | None:
        if batch_id <= old["done"].get(run, -1):
            return None
        return {"done": old["done"] | {run: batch_id}, "folders": ([] if replace else old["folders"]) + [own]}

    if (committed := _update(spark, root, with_batch)) is None:
        return False
    _merge(spark, root, *committed, df.schema, fold or (lambda rows: rows))
    return True


def _merge(spark: SparkSession, root: str, number: int, snapshot: dict, schema, fold) -> None:
    folders = snapshot["folders"]
    while len(folders) >= MERGED:
        last = folders[-MERGED:]
        if len({f["level"] for f in last}) > 1 or sum(f["bytes"] for f in last) > LARGE_BYTES:
            return
        path = f"{root}/merged/{uuid.uuid4().hex}"
        fold(spark.read.schema(schema).parquet(*(f["path"] for f in last))).select(*schema.names).write.parquet(path)
        folders = folders[:-MERGED] + [_folder(spark, path, last[0]["level"] + 1)]
        number += 1
        try:
            _commit(spark, root, number, snapshot | {"folders": folders})
        except AnotherWriter:
            return  # the folders stay as they are until a later batch merges them


def clear_batches(spark: SparkSession, root: str) -> None:
    """Empties an output; batches done so far stay done, and later ones are stored as ever."""
    _update(spark, root, lambda old: old | {"folders": []})


def compact_batches(spark: SparkSession, root: str, schema, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Replaces all current data folders of an output by one that holds their rows after ``fold``.

    Readers see the old folders or the new one. Batches stored meanwhile stay beside it; if the
    old folders were merged or cleared meanwhile, the work begins again with the current ones.
    """
    while old := _snapshot(spark, root)[1]["folders"]:
        path = f"{root}/merged/{uuid.uuid4().hex}"
        rows = spark.read.schema(schema).parquet(*(f["path"] for f in old))
        fold(rows).select(*rows.columns).write.parquet(path)
        compacted = _folder(spark, path, max(f["level"] for f in old))

        def replaced(now: dict) -> dict | None:
            same = now["folders"][: len(old)] == old
            return now | {"folders": [compacted, *now["folders"][len(old) :]]} if same else None

        if _update(spark, root, replaced):
            return


def data_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders that hold the current rows of an output."""
    return [f["path"] for f in _snapshot(spark, root)[1]["folders"]]


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """The rows of all batches, each once; ``batch_id`` if the schema names it."""
    folders = data_folders(spark, root)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def checkpoint_run(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream with this checkpoint; a fresh checkpoint begins another run."""
    return json.loads(_read_text(spark, f"{checkpoint}/metadata"))["id"]


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handler`` as its ``foreachBatch``; with ``available_now``
    it runs until the input present at start is consumed and then stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_to_files(
    stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by=(), *, available_now: bool = True
) -> StreamingQuery:
    """Run ``stream`` into a file sink until the available input is consumed, or
    every two seconds without end.

    The file sink records committed files in its own log, so readers of
    ``path`` see every row exactly once, also after a restart.
    """
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if not available_now:
        return writer.trigger(processingTime="2 seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
