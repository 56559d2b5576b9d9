"""Declared input schemas and checked reads.

A table is read by its declared schema: the Parquet footer is checked first (no rows are
read), a missing column or a stored type that cannot hold its values exactly fails the job,
and undeclared extra columns are dropped so they never reach the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HR_RAW = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("performance_rating", T.StringType()),
        T.StructField("experience_years", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("work_mode", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job_level", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

FOREST_AREA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("forest_area_sqkm", T.DoubleType()),
    ]
)

LAND_AREA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total_area_sq_mi", T.DoubleType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income_group", T.StringType()),
    ]
)

FOREST_REVISIONS = T.StructType([T.StructField("revision_id", T.LongType()), *FOREST_AREA.fields])
LAND_REVISIONS = T.StructType([T.StructField("revision_id", T.LongType()), *LAND_AREA.fields])

DECLARED = {
    "hr_raw": HR_RAW,
    "forest_area": FOREST_AREA,
    "land_area": LAND_AREA,
    "regions": REGIONS,
    "forest_revisions": FOREST_REVISIONS,
    "land_revisions": LAND_REVISIONS,
}

# Stored types each declared type can take without losing values.
_EXACT_INTO = {
    T.StringType: (T.StringType,),
    T.IntegerType: (T.ByteType, T.ShortType, T.IntegerType),
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    T.ShortType: (T.ByteType, T.ShortType),
    T.DoubleType: (T.FloatType, T.DoubleType, T.ByteType, T.ShortType, T.IntegerType),
    T.DateType: (T.DateType,),
    T.TimestampType: (T.TimestampType,),
}


class SchemaMismatch(ValueError):
    """A stored table does not satisfy its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Fail when a declared column is missing or its stored type cannot hold it exactly."""
    by_name = {f.name.lower(): f for f in stored.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
            continue
        allowed = _EXACT_INTO.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(got.dataType, allowed):
            problems.append(
                f"{field.name}: stored {got.dataType.simpleString()} cannot be read exactly "
                f"as {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """Read ``path`` as ``schema``: checked against the footer, declared columns only, declared order."""
    raw = spark.read.parquet(path)
    check_schema(raw.schema, schema, name)
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the declared input tables from ``base_dir``."""
    return read_declared(spark, table_path(base_dir, name), DECLARED[name], name)


def hr_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hr_raw")


def forest_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forest_area")


def land_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "land_area")


def regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "regions")
