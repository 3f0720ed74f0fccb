"""One event log from the two places that events are kept in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.schema import EVENT_FIELDS
from clickpulse.sources.csv_files import text_events_from_lines
from clickpulse.sources.messages import message_event_fields


def merge_event_sources(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Every distinct event of the export files and the event topic, with how often each has it.

    ``lines`` is a line table of CSV files and ``messages`` the topic. Events are equal if all nine
    fields are, as text, a missing field being ``''``. Returns the fields, ``file_lines`` and
    ``deliveries``. Both sources are aggregated together, so equal events meet in one shuffle,
    after each task has counted its own.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    from_files = text_events_from_lines(lines).select(*EVENT_FIELDS, one.alias("file_lines"), none.alias("deliveries"))
    sent = message_event_fields(messages, tuple(EVENT_FIELDS)).na.fill("")
    from_topic = sent.select(*EVENT_FIELDS, none.alias("file_lines"), one.alias("deliveries"))
    both = from_files.unionByName(from_topic).groupBy(*EVENT_FIELDS)
    return both.agg(F.sum("file_lines").alias("file_lines"), F.sum("deliveries").alias("deliveries"))
