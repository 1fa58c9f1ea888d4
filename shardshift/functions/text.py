"""Value-to-text rendering used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00", "Etc/GMT", "UCT"}


def utc_text(col: Column, fmt: str, session_tz: str) -> Column:
    """Render a timestamp in UTC whatever the session time zone is."""
    if session_tz in UTC_NAMES:
        return F.date_format(col, fmt)
    return F.date_format(F.to_utc_timestamp(col, session_tz), fmt)


def value_text(col: Column, dtype: T.DataType, session_tz: str) -> Column:
    """Plain text of a scalar: decimals with their scale, timestamps with microseconds."""
    if isinstance(dtype, T.TimestampType):
        return utc_text(col, "yyyy-MM-dd HH:mm:ss.SSSSSS", session_tz)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")
