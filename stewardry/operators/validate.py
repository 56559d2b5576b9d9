"""Validation reports. None changes its input; each lists the rows that break one rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import presets
from stewardry.functions.dates import as_of_wallclock
from stewardry.functions.numeric import in_smallint, round2
from stewardry.functions.text import contains_any, fold_key
from stewardry.operators.keys import split_by_key
from stewardry.sources.publish import materialize


def find_missing(df: DataFrame, col: str) -> DataFrame:
    """Whole rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def find_duplicate_keys(df: DataFrame, key: str = "employee_id", out: str = "occurrences") -> DataFrame:
    """Keys that occur more than once, with how often.

    Keys compare case-insensitively ignoring trailing spaces and are labelled by their smallest spelling;
    NULL keys form one group. Nearly all keys are unique, so they are only counted, which needs no sort,
    and spellings are looked up for the repeated ones alone.
    """
    folded = df.select(key, fold_key(key).alias("__k"))
    repeated = materialize(folded.groupBy("__k").agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1))
    labels = folded.join(repeated.select("__k"), "__k").groupBy("__k").agg(F.min(key).alias(key))
    return repeated.join(labels, "__k", "left").select(key, out)


def find_future_dates(
    df: DataFrame, as_of: str, col: str = "hire_date", cols: Sequence[str] = ("employee_id", "full_name", "hire_date")
) -> DataFrame:
    """Rows whose date, taken at midnight, is strictly after ``as_of``."""
    return df.where(F.col(col).cast("timestamp_ntz") > as_of_wallclock(as_of)).select(*cols)


def find_year_mismatch(
    df: DataFrame,
    date_col: str = "hire_date",
    year_col: str = "year",
    cols: Sequence[str] = ("employee_id", "hire_date", "year"),
) -> DataFrame:
    """Rows whose stored year differs from the year of the date; NULL on either side is skipped."""
    return df.where(F.year(date_col) != F.col(year_col)).select(*cols)


def find_shared_values(df: DataFrame, col: str = "full_name", out: str = "counts") -> DataFrame:
    """Every row whose ``col`` value (case-insensitive, trailing spaces ignored) occurs more than once.

    A grouped count over the key, joined back to the rows. NULL never matches. The count side is
    one row per key and is stored first, so Spark knows its size and can split a hot name. Few rows
    with a name of their own are moved for the join, and none are sorted.
    """
    keyed = df.withColumn("__k", fold_key(col))
    counts = keyed.where(F.col("__k").isNotNull()).groupBy("__k").agg(F.count(F.lit(1)).alias(out))
    counts = materialize(counts.where(F.col(out) > 1))
    return split_by_key(keyed, counts, "__k")[0].join(counts.hint("shuffle_hash"), "__k").drop("__k")


def find_impossible_experience(
    df: DataFrame,
    age: str = "age",
    years: str = "experience_years",
    min_age: int = presets.MIN_WORKING_AGE,
    cols: Sequence[str] = ("employee_id", "full_name", "age", "experience_years"),
) -> DataFrame:
    """Rows where experience exceeds age minus ``min_age``, age is below it, or experience is negative."""
    cond = (
        (F.col(years) > F.col(age) - F.lit(min_age))
        | (F.col(age) < F.lit(min_age))
        | (F.col(years) < F.lit(0))
    )
    return df.where(F.coalesce(cond, F.lit(False))).select(*cols)


def keyword_conflict(
    level_col: str = "job_level",
    level: str = presets.JUNIOR_LEVEL,
    text_col: str = "job_title",
    keywords: Sequence[str] = presets.EXECUTIVE_KEYWORDS,
) -> Column:
    """True for rows at ``level`` (case-insensitive, trailing spaces ignored) whose text names a keyword."""
    return (fold_key(level_col) == F.lit(level.lower())) & contains_any(text_col, keywords)


def find_keyword_conflicts(
    df: DataFrame,
    level_col: str = "job_level",
    level: str = presets.JUNIOR_LEVEL,
    text_col: str = "job_title",
    keywords: Sequence[str] = presets.EXECUTIVE_KEYWORDS,
    cols: Sequence[str] = ("employee_id", "full_name", "job_title", "job_level", "salary"),
) -> DataFrame:
    """Junior staff whose title contains an executive word, as a substring ('MVP Coach' counts)."""
    cond = keyword_conflict(level_col, level, text_col, keywords)
    return df.where(F.coalesce(cond, F.lit(False))).select(*cols)


def _group_stats(df: DataFrame, value: str, key: str) -> DataFrame:
    # One row per level group; callers store it before they join it back.
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.avg(F.col(value).cast("double")).alias("mean_sal"),
        F.stddev_samp(F.col(value).cast("double")).alias("__sd"),
    )


def _zscore(value: str) -> Column:
    return F.try_divide(F.abs(F.col(value).cast("double") - F.col("mean_sal")), F.col("__sd"))


def find_zscore_outliers(
    df: DataFrame,
    value: str = "salary",
    by: str = "job_level",
    threshold: float = presets.ZSCORE_THRESHOLD,
    cols: Sequence[str] = ("employee_id", "full_name", "job_level", "salary"),
) -> DataFrame:
    """Rows more than ``threshold`` sample deviations from the mean of their group.

    Groups compare ``by`` case-insensitively ignoring trailing spaces; NULL groups, constant
    groups and single-row groups yield nothing. ``z_score`` is rounded to 2 places; the filter
    uses the unrounded score.
    """
    keyed = df.withColumn("__k", fold_key(by)).where(F.col("__k").isNotNull())
    stats = _group_stats(keyed, value, "__k")
    z = _zscore(value)
    return (
        keyed.join(materialize(stats), "__k")
        .where(F.coalesce(z > F.lit(threshold), F.lit(False)))
        .select(*cols, "mean_sal", round2(z).alias("z_score"))
    )


def find_outliers_iterative(
    df: DataFrame,
    value: str = "salary",
    by: str = "job_level",
    threshold: float = presets.ZSCORE_THRESHOLD,
    cols: Sequence[str] = ("employee_id", "full_name", "job_level", "salary"),
) -> DataFrame:
    """Flag outliers pass by pass, recomputing each group's statistics over unflagged rows.

    Rows of a group with the same value are flagged together, so the passes run over one row per
    (group, value) with its count. They stop when one flags nothing; the pass of each value is then
    joined back to the rows. Output: ``cols`` plus ``pass``, the pass that flagged the row.
    """
    rows = df.withColumn("__k", fold_key(by)).where(F.col("__k").isNotNull() & F.col(value).isNotNull())
    x, n = F.col("__x").cast("double"), F.col("__n")
    values = rows.groupBy("__k", F.col(value).alias("__x")).agg(F.count(F.lit(1)).alias("__n"))
    values = materialize(values.withColumn("pass", F.lit(None).cast("int")))
    number = 0
    while True:
        number += 1
        left = values.where(F.col("pass").isNull())
        means = left.groupBy("__k").agg((F.sum(x * n) / F.sum(n)).alias("__mean"))
        spread = F.sqrt(F.try_divide(F.sum(n * (x - F.col("__mean")) ** 2), F.sum(n) - F.lit(1)))
        stats = left.join(means, "__k").groupBy("__k", "__mean").agg(spread.alias("__sd"))
        hit = F.col("pass").isNull() & (F.try_divide(F.abs(x - F.col("__mean")), F.col("__sd")) > F.lit(threshold))
        flagged = F.when(F.coalesce(hit, F.lit(False)), F.lit(number)).otherwise(F.col("pass"))
        values = materialize(values.join(materialize(stats), "__k", "left").select("__k", "__x", "__n", flagged.alias("pass")))
        if values.where(F.col("pass") == number).isEmpty():
            break
    found = materialize(values.where(F.col("pass").isNotNull()).select(F.col("__k").alias("__g"), "__x", "pass"))
    return rows.join(found, (F.col("__k") == F.col("__g")) & (F.col(value) == F.col("__x"))).select(*cols, "pass")


def find_smallint_overflow(
    df: DataFrame,
    col: str = "experience_years",
    cols: Sequence[str] = ("employee_id", "full_name", "hire_date"),
) -> DataFrame:
    """Rows whose ``col`` is NULL or outside SMALLINT: the ones that would stop a load."""
    return df.where(F.col(col).isNull() | ~in_smallint(F.col(col))).select(*cols, col)


def find_long_values(
    df: DataFrame,
    key: str = "employee_id",
    text_cols: Sequence[str] = ("employee_id", "full_name") + tuple(presets.TRIM_LOWER_COLUMNS),
    name_col: str = "full_name",
) -> DataFrame:
    """One row per row and text column too long for a published table, with the limit broken.

    Every text column is held to the general limit (the quarantine limit for names); a name that is
    also over the clean table's longer limit is reported with that one. Characters are counted, not bytes.
    """

    def entry(c: str) -> Column:
        length, limit = F.length(F.col(c)).cast("int"), F.lit(presets.TEXT_LIMIT)
        if c == name_col:
            longer = F.lit(presets.NAME_LIMIT_CLEAN)
            limit = F.when(length > longer, longer).otherwise(F.lit(presets.NAME_LIMIT_QUARANTINE))
        return F.struct(F.lit(c).alias("column_name"), length.alias("value_length"), limit.cast("int").alias("limit_chars"))

    exploded = df.select(F.col(key), F.inline(F.array(*map(entry, text_cols))))
    return exploded.where(F.col("value_length") > F.col("limit_chars")).select(key, "column_name", "value_length", "limit_chars")
