"""Date expressions: the run's reference time and completed years of service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stewardry.functions import presets


def resolve_as_of(spark: SparkSession | None = None, as_of: str | None = None) -> str:
    """One reference time per run: the argument, else the session setting, else the preset."""
    if as_of:
        return as_of
    if spark is not None:
        value = spark.conf.get(presets.AS_OF_CONF, None)
        if value:
            return value
    return presets.DEFAULT_AS_OF


def _normalized(as_of: str) -> str:
    return datetime.fromisoformat(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")


def as_of_timestamp(as_of: str) -> Column:
    """The reference time as an instant, read as UTC whatever the session time zone."""
    return F.lit(_normalized(as_of) + "Z").cast("timestamp")


def as_of_wallclock(as_of: str) -> Column:
    """The reference time as a zone-less timestamp, for comparison with dates."""
    return F.lit(_normalized(as_of)).cast("timestamp_ntz")


def completed_years(hire_date: str | Column, as_of: str) -> Column:
    """Whole years completed between the hire date and ``as_of``.

    The calendar-year difference, less one when the anniversary in that many years is later
    than ``as_of``; a 29 February hire has its anniversary on 28 February in other years.
    Future hires give negative values. NULL for a NULL date.
    """
    d = F.col(hire_date) if isinstance(hire_date, str) else hire_date
    ref = as_of_wallclock(as_of)
    n = F.year(ref) - F.year(d)
    anniversary = F.add_months(d, n * 12).cast("timestamp_ntz")
    return (n - F.when(anniversary > ref, 1).otherwise(0)).cast("int")
