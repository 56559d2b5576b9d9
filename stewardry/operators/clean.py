"""Cleaning operators. Each keeps every row and changes only the columns it names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.functions import presets, text
from stewardry.functions.dates import completed_years as completed_years_expr
from stewardry.functions.numeric import checked_smallint, sq_mi_to_sq_km


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = presets.FILL_DEFAULTS) -> DataFrame:
    """Replace NULL in each named column by its default; blanks and other values stay."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def completed_years(
    df: DataFrame,
    as_of: str,
    date_col: str = "hire_date",
    out: str = "experience_years",
) -> DataFrame:
    """Overwrite ``out`` with whole years completed from ``date_col`` to ``as_of``.

    A NULL date keeps the existing value of ``out``.
    """
    years = completed_years_expr(date_col, as_of)
    return df.withColumn(out, F.when(F.col(date_col).isNull(), F.col(out)).otherwise(years))


def cast_checked(df: DataFrame, col: str, nullable: bool = False) -> DataFrame:
    """Narrow ``col`` to SMALLINT; the job fails on overflow, and on NULL unless ``nullable``."""
    return df.withColumn(col, checked_smallint(F.col(col), col, allow_null=nullable))


def strip_honorifics(df: DataFrame, col: str = "full_name", strict: bool = True) -> DataFrame:
    """Remove one leading honorific (see :func:`stewardry.functions.text.strip_honorific`)."""
    return df.withColumn(col, text.strip_honorific(col, strict))


def strip_suffixes(df: DataFrame, col: str = "full_name", strict: bool = True) -> DataFrame:
    """Remove one trailing suffix (see :func:`stewardry.functions.text.strip_suffix`)."""
    return df.withColumn(col, text.strip_suffix(col, strict))


def strip_honorifics_fixpoint(df: DataFrame, col: str = "full_name", removed: str = "removed") -> DataFrame:
    """Remove leading honorifics until none is left, counting how many went."""
    name, count = text.strip_all_honorifics(col)
    return df.withColumns({col: name, removed: count})


def normalize_text(
    df: DataFrame,
    trim_cols: Sequence[str] = presets.TRIM_ONLY_COLUMNS,
    lower_cols: Sequence[str] = presets.TRIM_LOWER_COLUMNS,
) -> DataFrame:
    """Trim spaces from ``trim_cols``; trim and lower-case ``lower_cols``."""
    updates = {c: text.trim_spaces(c) for c in trim_cols}
    updates.update({c: F.lower(text.trim_spaces(c)) for c in lower_cols})
    return df.withColumns(updates)


def convert_units(
    df: DataFrame,
    src: str = "total_area_sq_mi",
    out: str = "total_area_sqkm",
    factor: float = presets.SQ_MI_TO_SQ_KM,
) -> DataFrame:
    """Add ``out = src * factor``; NULL stays NULL."""
    return df.withColumn(out, sq_mi_to_sq_km(F.col(src), factor))


def recompute_experience(df: DataFrame, as_of: str) -> DataFrame:
    """Steps one and two of staging: default fills, then completed years of experience."""
    return completed_years(fill_defaults(df), as_of)


def stage_employees(df: DataFrame, as_of: str, checked: bool = True) -> DataFrame:
    """The fixed cleaning sequence applied to every raw employee row.

    Fill defaults, recompute experience, narrow it to a non-null SMALLINT (failing the job
    otherwise), strip one honorific and one suffix, then trim and lower-case the categorical
    text. One projection: no shuffle, and the whole sequence runs in one codegen stage. Unless
    ``checked``, experience stays as it is, for callers that quarantine what doesn't fit.
    """
    staged = recompute_experience(df, as_of)
    if checked:
        staged = cast_checked(staged, "experience_years", nullable=False)
    staged = strip_suffixes(strip_honorifics(staged))
    return normalize_text(staged, trim_cols=[], lower_cols=presets.TRIM_LOWER_COLUMNS)
