"""Row filters over the event log and the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import has_text


def filter_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Events of one type, matched exactly (``PURCHASE`` and ``' purchase'`` do not match)."""
    return events.where(F.col("event_type") == event_type)


def filter_nonblank_category(events: DataFrame) -> DataFrame:
    """Events whose category code has a character that is not white space."""
    return events.where(has_text("category_code"))


def filter_brands(events: DataFrame, brands: DataFrame | list[str], column: str = "brand") -> DataFrame:
    """Events whose brand equals one of the listed brands exactly.

    A list is matched with ``isin``; a DataFrame of brands with a left semi
    join, which keeps each event once however often a brand is listed.  Spark
    broadcasts the list side only when its measured size is under the
    broadcast threshold and shuffles both sides otherwise.
    """
    if isinstance(brands, list):
        return events.where(F.col("brand").isin(*brands))
    keys = brands.select(F.col(column).alias("brand")).where(F.col("brand").isNotNull())
    return events.join(keys, "brand", "left_semi").select(*events.columns)


def route_by_message_key(messages: DataFrame, key: str) -> DataFrame:
    """Messages whose key equals ``key`` exactly; null and other keys are dropped."""
    return messages.where(F.col("key") == key)
