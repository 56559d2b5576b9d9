"""Profiling reports over a raw table. Each is one scan with one aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stewardry.functions import presets
from stewardry.functions.numeric import round2
from stewardry.functions.text import fold_key
from stewardry.sources.publish import materialize

_PRECISION = {"int": (10, 0), "bigint": (19, 0), "double": (53, None)}


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: declared type facts from the schema plus observed facts from the data.

    The observed part, longest text and whether NULLs occur, is one aggregate over one scan;
    the declared part is a literal table built from ``df.schema``.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f.name)
        length = F.max(F.length(c)) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")
        aggs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                length.cast("int").alias("observed_max_length"),
                F.bool_or(c.isNull()).alias("has_nulls"),
            )
        )
    observed = df.agg(F.array(*aggs).alias("cols")).select(F.inline("cols"))
    declared_rows = []
    for pos, f in enumerate(fields, start=1):
        name = f.dataType.simpleString()
        precision, scale = _PRECISION.get(name, (None, None))
        declared_rows.append((pos, f.name, name, precision, scale, "YES" if f.nullable else "NO"))
    declared = spark.createDataFrame(
        declared_rows,
        "ordinal_position int, column_name string, data_type string, numeric_precision int, "
        "numeric_scale int, is_nullable string",
    )
    # One row per column on each side: a tiny, bounded join.
    return (
        declared.join(F.broadcast(observed), "column_name")
        .select(
            "ordinal_position",
            "column_name",
            "data_type",
            "numeric_precision",
            "numeric_scale",
            "is_nullable",
            "observed_max_length",
            F.coalesce("has_nulls", F.lit(False)).alias("has_nulls"),
        )
        .orderBy("ordinal_position")
    )


def profile_shape(
    df: DataFrame,
    id_col: str = "employee_id",
    date_col: str = "hire_date",
    country_col: str = "country",
    department_col: str = "department",
) -> DataFrame:
    """Rows, distinct ids, date range, distinct countries and departments, in one row.

    Distinct counts compare values after lower-casing and removing trailing spaces.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(fold_key(id_col)).alias("unique_employees"),
        F.min(date_col).alias("earliest_hire"),
        F.max(date_col).alias("latest_hire"),
        F.count_distinct(fold_key(country_col)).alias("countries"),
        F.count_distinct(fold_key(department_col)).alias("departments"),
    )


def profile_shape_approx(
    df: DataFrame,
    id_col: str = "employee_id",
    date_col: str = "hire_date",
    country_col: str = "country",
    department_col: str = "department",
    rsd: float = 0.01,
) -> DataFrame:
    """Like :func:`profile_shape` with HyperLogLog++ distinct estimates.

    No ``Expand`` and no distinct shuffle: every partial aggregate is a fixed-size sketch, so
    the cost stays one scan however many distinct ids the feed holds.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct(fold_key(id_col), rsd).cast("double").alias("unique_employees_est"),
        F.min(date_col).alias("earliest_hire"),
        F.max(date_col).alias("latest_hire"),
        F.approx_count_distinct(fold_key(country_col), rsd).cast("double").alias("countries_est"),
        F.approx_count_distinct(fold_key(department_col), rsd).cast("double").alias("departments_est"),
    )


def profile_null_rates(
    df: DataFrame,
    columns: Sequence[tuple[str, str]] = presets.NULL_RATE_NAMES,
    zero_if_none: bool = False,
) -> DataFrame:
    """Percentage of NULLs per column in one row, unrounded.

    A column without any NULL gives NULL unless ``zero_if_none``.
    """
    total = F.count(F.lit(1))
    out = []
    for col, alias in columns:
        nulls = F.sum(F.when(F.col(col).isNull(), 1).otherwise(0 if zero_if_none else None))
        out.append((F.lit(100.0) * nulls / total).cast("double").alias(alias))
    return df.agg(*out)


def profile_value_counts(df: DataFrame, cols: Sequence[str] = presets.VALUE_COUNT_COLUMNS) -> DataFrame:
    """Row count per value of each column, as one long table ``column_name, value, n``.

    Values equal after lower-casing and removing trailing spaces form one group labelled by
    its smallest spelling; NULL is its own group. One scan: the columns are unpivoted into
    rows, whose exact values a hash aggregate counts; only these counts are then grouped by spelling.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("column_name", fold_key("value").alias("value_key"))
        .agg(F.min("value").alias("value"), F.sum("rows").alias("n"))
        .select("column_name", "value", "n")
    )


def profile_numeric(
    df: DataFrame,
    salary: str = "salary",
    age: str = "age",
    experience: str = "experience_years",
) -> DataFrame:
    """Salary range, mean (2 places) and exact interpolated median; age and experience ranges.

    No row for an empty input. The exact median aggregates a map of distinct salaries: whole
    currency amounts, so its size is bounded by the pay range, not by the row count.
    """
    return (
        df.agg(
            F.count(F.lit(1)).alias("__rows"),
            F.min(salary).alias("min_salary"),
            F.max(salary).alias("max_salary"),
            round2(F.avg(F.col(salary).cast("double"))).alias("avg_salary"),
            F.percentile(F.col(salary), F.lit(0.5)).cast("double").alias("median_salary"),
            F.min(age).alias("min_age"),
            F.max(age).alias("max_age"),
            F.min(experience).alias("min_exp"),
            F.max(experience).alias("max_exp"),
        )
        .where(F.col("__rows") > 0)
        .drop("__rows")
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
    count_name: str = "n",
) -> DataFrame:
    """Quantile estimates per group, each an input value within ``1/accuracy`` rank error.

    Uses Greenwald-Khanna sketches merged across partitions, so memory per group is bounded
    by ``accuracy`` rather than by the group size. Rows with a NULL value are ignored; groups
    with no value give no row.
    """
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    agg = [F.count(F.col(value)).alias(count_name), q.alias("__q")]
    grouped = df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    return grouped.where(F.col(count_name) > 0).select(
        *by,
        count_name,
        *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)],
    )


def weekly_drift(df: DataFrame, time_col: str, text: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """How far each column's values moved from one week to the next: ``week_start, column_name, null_percent, drift``.

    Weeks run from Monday to Sunday (UTC) and are compared with the latest earlier one that has rows. ``drift`` goes
    from 0 (alike) to 1 (nothing in common) and is NULL for the first week. For text it is the total variation
    distance, with spellings grouped as in :func:`profile_value_counts` and NULL as a value of its own. For numbers it
    is the Kolmogorov-Smirnov distance between the values that aren't NULL, itself NULL if a week has none.

    The table is read once and reduced to counts per week and distinct value; all else works on these. The distinct
    numbers of two weeks are sorted in one task per column, which suits whole amounts and years, not measurements.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / 86400).cast("int"))
    entry = lambda name, label, number: F.struct(F.lit(name).alias("column_name"), label.cast("string").alias("label"), number.cast("double").alias("number"))
    entries = [entry(c, fold_key(c), F.lit(None)) for c in text] + [entry(c, F.lit(None), F.col(c)) for c in numbers]
    values = df.select(F.date_sub(day, F.weekday(day)).alias("week"), F.explode(F.array(*entries)).alias("entry")).select("week", "entry.*")
    counts = materialize(values.groupBy("week", "column_name", "label", "number").agg(F.count("*").alias("n")))

    # Each count belongs to its own week and, as what was there before, to the next one. There is one row per week to sort.
    weeks = counts.select("week").distinct().withColumn("next", F.lead("week").over(Window.orderBy("week")))
    part = lambda week, now, before: F.struct(F.col(week).alias("week_start"), now.alias("now"), before.alias("before"))
    parts = F.explode(F.array(part("week", F.col("n"), F.lit(0)), part("next", F.lit(0), F.col("n"))))
    pairs = counts.join(weeks, "week").select("column_name", "label", "number", parts.alias("part")).select("column_name", "label", "number", "part.*")
    pairs = pairs.where("week_start is not null").groupBy("week_start", "column_name", "label", "number").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    is_text, filled = F.col("column_name").isin(*text), F.col("number").isNotNull()
    column = Window.partitionBy("week_start", "column_name")
    counted = is_text | filled
    running = column.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda side: F.try_divide(
        F.when(is_text, F.col(side)).when(filled, F.sum(F.when(filled, F.col(side))).over(running)), F.sum(F.when(counted, F.col(side))).over(column)
    )
    moved = pairs.withColumn("moved", F.abs(share("now") - share("before")))
    nothing = F.col("label").isNull() & F.col("number").isNull()
    return moved.groupBy("week_start", "column_name").agg(
        (F.sum(F.when(nothing, F.col("now")).otherwise(0)) * 100.0 / F.sum("now")).alias("null_percent"),
        F.when(is_text, F.sum("moved") / 2).otherwise(F.max("moved")).alias("drift"),
    )
