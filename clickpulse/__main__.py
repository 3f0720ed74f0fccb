"""Command line: ``python -m clickpulse <job> ...``, or ``spark-submit clickpulse/__main__.py <job> ...``.

Jobs:

* ``brand-report INPUT STORE``: the batch job over CSV export files at INPUT;
  prints the schema and the three brand rankings, resets the report store at
  STORE and writes the report cells.
* ``stream-job SOURCE SINK``: the stream job from the earliest message of the
  event topic; per micro-batch publishes the counts, stores the history and
  prints category views. SINK holds history, counts topic, rejects and the
  checkpoint.
* ``reset-history SINK``: empties the history that the stream job stored at SINK.
* ``replay INPUT TOPIC``: publishes every data line of the CSV export files at
  INPUT as one keyless JSON message on the event topic (``--kafka SERVERS``
  for a Kafka topic named TOPIC, else a folder of parquet envelope files).
* ``ingest-csv LINES TABLE``: loads the CSV export line table (parquet) at
  LINES into the typed event table at TABLE, new files only.
* ``ingest-messages SOURCE TABLE``: streams the event topic into the typed
  event table at TABLE, rejects quarantined.
* ``report-stream SOURCE STORE``: keeps the brand report at STORE current from
  the event topic.

Stream jobs take ``--kafka SERVERS`` to read a Kafka topic named SOURCE, else
SOURCE is a folder of parquet envelope files; ``--continuous`` keeps them
running on a two-second trigger instead of draining what is there.
"""

from __future__ import annotations

import argparse

from clickpulse.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickpulse", description="Clickstream analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    batch = sub.add_parser("brand-report", help="CSV export files to the stored brand report")
    batch.add_argument("input")
    batch.add_argument("store")
    reset = sub.add_parser("reset-history", help="empty the stream job's stored history")
    reset.add_argument("sink")
    replay = sub.add_parser("replay", help="CSV export files to the event topic")
    replay.add_argument("input")
    replay.add_argument("topic")
    replay.add_argument("--kafka", metavar="SERVERS", help="publish to the Kafka topic TOPIC on these brokers")
    ingest = sub.add_parser("ingest-csv", help="load new CSV export files into the event table")
    ingest.add_argument("lines")
    ingest.add_argument("table")
    for name, help_text in (
        ("stream-job", "per-batch counts, counts topic and history"),
        ("ingest-messages", "event topic into the typed event table"),
        ("report-stream", "keep the brand report current from the topic"),
        ("live-series", "counts topic into the live chart's table of points"),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("source")
        p.add_argument("sink")
        p.add_argument("--kafka", metavar="SERVERS", help="read the Kafka topic SOURCE from these brokers")
        p.add_argument("--counts-topic", help="Kafka topic for the counts messages (stream-job)")
        p.add_argument("--continuous", action="store_true", help="run on a two-second trigger until stopped")
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "stream-job" and args.kafka and not args.counts_topic:
        parser.error("stream-job with --kafka needs --counts-topic")
    spark = build_session()
    if args.job == "brand-report":
        from clickpulse.plans.brand_report import run_brand_report_job

        run_brand_report_job(spark, args.input, args.store)
        return
    if args.job == "reset-history":
        from clickpulse.streaming.store_job import reset_history

        reset_history(spark, args.sink)
        return
    if args.job == "replay":
        from clickpulse.plans.exports import replay_files_to_topic

        kafka = {"transport": "kafka", "kafka_servers": args.kafka} if args.kafka else {}
        replay_files_to_topic(spark, args.input, args.topic, **kafka)
        return
    if args.job == "ingest-csv":
        from clickpulse.plans.csv_ingest import load_new_files

        load = load_new_files(spark, spark.read.parquet(args.lines), args.table)
        print(f"load {load}" if load else "no new files")
        return
    source = {"transport": "kafka", "kafka_servers": args.kafka} if args.kafka else {}
    available_now = not args.continuous
    if args.job == "stream-job":
        from clickpulse.streaming.store_job import run_store_job

        query = run_store_job(
            spark, args.source, args.sink, counts_topic=args.counts_topic, available_now=available_now, **source
        )
    elif args.job == "ingest-messages":
        from clickpulse.streaming.ingest import run_message_ingest

        query = run_message_ingest(spark, args.source, args.sink, available_now=available_now, **source)
    elif args.job == "live-series":
        from clickpulse.sources.messages import read_envelope_stream
        from clickpulse.streaming.live_series import run_series_table

        stream = read_envelope_stream(spark, args.source, **source)
        query = run_series_table(stream, f"{args.sink}/points", f"{args.sink}/checkpoint", available_now=available_now)
    else:
        from clickpulse.streaming.report_stream import run_report_stream

        query = run_report_stream(spark, args.source, args.sink, available_now=available_now, **source)
    if args.continuous:
        query.awaitTermination()


if __name__ == "__main__":
    main()
