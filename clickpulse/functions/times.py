"""Event-time parsing and the time keys of the history store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.schema import BATCH_SECONDS

# An event time with every digit as 0; the cast below checks the calendar.
_EVENT_TIME_SHAPE = "0000-00-00 00:00:00 UTC"
_ROW_KEY = r"^[0-9]+ ms\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss UTC`` as a timestamp; null unless it is a real date and time.

    The zone is read from the text itself, so the result does not depend on the
    session time zone; impossible dates such as month 13 or February 30 give null.
    A test of the shape and a cast keep this free of regular expressions.
    """
    text = _col(text)
    return F.when(F.translate(text, "123456789", "000000000") == _EVENT_TIME_SHAPE, text.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that contains ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def batch_end_millis(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """End of the epoch-aligned batch interval holding ``ts``, in epoch milliseconds."""
    millis = F.unix_millis(_col(ts))
    step = seconds * 1000
    return millis - F.pmod(millis, F.lit(step)) + F.lit(step)


def row_key_of_millis(millis: Column | str) -> Column:
    """History row key: decimal epoch milliseconds, a space and ``ms``."""
    return F.concat(_col(millis).cast("string"), F.lit(" ms"))


def batch_row_key(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """History row key of the batch that contains ``ts``: its end time, ``<millis> ms``."""
    return row_key_of_millis(batch_end_millis(ts, seconds))


def row_key_millis(row_key: Column | str) -> Column:
    """Epoch milliseconds of a well-formed history row key, else null."""
    row_key = _col(row_key)
    return F.when(row_key.rlike(_ROW_KEY), F.substring_index(row_key, " ", 1).try_cast("bigint"))
