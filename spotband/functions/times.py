"""Timestamp parsing, interval arithmetic and calendar features.

All expressions are independent of the session time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    extract,
    hour,
    lit,
    make_dt_interval,
    minute,
    replace,
    rint,
    sin,
    trunc,
    when,
)

from spotband.functions.values import ColumnLike, as_column

INTERVAL_MINUTES = 5
MINUTES_PER_DAY = 1440
SATURDAY = 5

# Patterns for yyyy-MM-dd HH:mm:ss or yyyy/MM/dd HH:mm:ss, and for optional fractional seconds.
TIME_PATTERN = r"(?!0000)\d{4}([-/])\d{2}\1\d{2} \d{2}:\d{2}:\d{2}"
FRACTION_PATTERN = r"(?:\.\d{1,9})?"


def parse_timestamp(text: ColumnLike, allow_fractions: bool = False) -> Column:
    """Parse a timestamp in either extract format, returning null for other formats and invalid dates."""
    text = as_column(text)
    pattern = TIME_PATTERN + (FRACTION_PATTERN if allow_fractions else "")
    normalized = replace(text, lit("/"), lit("-"))
    return when(text.rlike(rf"\A{pattern}\z"), normalized.try_cast("timestamp_ntz"))


def interval_length(num_intervals: int = 1) -> Column:
    """Return the duration of ``num_intervals`` dispatch intervals."""
    return make_dt_interval(mins=lit(num_intervals * INTERVAL_MINUTES))


def is_off_grid(timestamp: ColumnLike) -> Column:
    """Return true if the timestamp is not on a five-minute boundary, at microsecond precision."""
    return (minute(timestamp) % INTERVAL_MINUTES != 0) | (
        extract(lit("second"), timestamp) != 0
    )


def day_of(timestamp: ColumnLike) -> Column:
    """Cast the timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnLike) -> Column:
    """Truncate the timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def cyclical_time(timestamp: ColumnLike) -> list[Column]:
    """Encode the minute of the day as sine and cosine, so that 23:55 is close to 00:00."""
    angle = (hour(timestamp) * 60 + minute(timestamp)) * (2 * math.pi) / MINUTES_PER_DAY
    return [
        _round_feature(sin(angle)).alias("time_sin"),
        _round_feature(cos(angle)).alias("time_cos"),
    ]


def weekday_flags(timestamp: ColumnLike) -> list[Column]:
    """Return the day of the week (Monday is 0) and a 0/1 weekend flag."""
    weekday = F.weekday(day_of(timestamp))
    return [
        weekday.alias("weekday"),
        (weekday >= SATURDAY).cast("int").alias("isweekend"),
    ]


def calendar_features(timestamp: ColumnLike) -> list[Column]:
    """Return the four calendar features, which are known in advance for any interval."""
    return [*cyclical_time(timestamp), *weekday_flags(timestamp)]


def _round_feature(value: Column) -> Column:
    """Round to 12 decimals, avoiding the decimal arithmetic of ``round``. Adding 0.0 normalizes -0.0."""
    return rint(value * 1e12) / 1e12 + 0.0
