"""Numeric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions import presets


def round2(c: Column) -> Column:
    """Round to two places, halves away from zero."""
    return F.round(c, 2)


def share_percent(num: Column, den: Column) -> Column:
    """``num / den * 100`` in that order; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num, den) * F.lit(100.0)


def sq_mi_to_sq_km(c: Column, factor: float = presets.SQ_MI_TO_SQ_KM) -> Column:
    return c * F.lit(factor)


def in_smallint(c: Column) -> Column:
    return c.between(presets.SMALLINT_MIN, presets.SMALLINT_MAX)


def checked_smallint(c: Column, name: str, allow_null: bool = True) -> Column:
    """Narrow to SMALLINT, failing the job on overflow (and on NULL unless allowed)."""
    bad = ~in_smallint(c)
    if not allow_null:
        bad = c.isNull() | bad
    return F.when(
        bad, F.raise_error(F.concat(F.lit(f"{name} cannot become a non-null smallint: "), F.coalesce(c.cast("string"), F.lit("NULL"))))
    ).otherwise(c).cast("smallint")
