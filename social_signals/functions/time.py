"""Event-time conversions. Every instant is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_epoch_millis(c: Column) -> Column:
    """Epoch milliseconds (integral or double) as a timestamp, keeping micros."""
    return F.timestamp_micros(F.round(c.cast("double") * F.lit(1000.0)).cast("long"))


def from_epoch_micros(c: Column) -> Column:
    return F.timestamp_micros(c.cast("long"))


def from_iso(c: Column) -> Column:
    """ISO-8601 text with an offset or 'Z' as a UTC instant (null if malformed)."""
    return F.try_to_timestamp(c)


def from_iso_seconds(c: Column) -> Column:
    """ISO text with its fraction of a second cut off."""
    return F.date_trunc("second", F.try_to_timestamp(c))
