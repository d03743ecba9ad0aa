"""Arithmetic on timezone-naive UTC timestamps.

`date_trunc` and `timestamp_diff` use the session time zone and shift timestamps that fall into
a daylight saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECOND = 1
HOUR = 3600


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def snapshot_id_at(dt: datetime) -> str:
    """Return the snapshot ID for a load at `dt`: its UTC month as `YYYYMM`."""
    return f"{as_utc(dt):%Y%m}"


def time_literal(dt: datetime) -> Column:
    """Return `dt` as a `TIMESTAMP_NTZ` literal column, matching the table schemas."""
    return expr(time_sql(dt))


def time_sql(dt: datetime) -> str:
    """Return `dt` as a `TIMESTAMP_NTZ` SQL literal."""
    return f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'"


def count_time_boundaries(start: str, end: str, unit_seconds: int) -> Column:
    """Count the second or hour boundaries between two timestamps: 01:59 to 04:00 is 3 hours."""

    def to_units_sql(timestamp: str) -> str:
        return f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01' AS BIGINT) DIV {unit_seconds}"

    return expr(f"{to_units_sql(end)} - {to_units_sql(start)}")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))"
    return expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def minute_start(timestamp: str) -> Column:
    """Truncate a timestamp to the minute."""
    return expr(
        f"{timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}))"
    )


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits unless the fraction is zero."""
    iso_sql = f"replace(string({timestamp}), ' ', 'T')"
    return expr(f"if(contains({iso_sql}, '.'), rpad({iso_sql}, 26, '0'), {iso_sql})")
