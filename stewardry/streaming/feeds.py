"""Structured Streaming jobs over the employee feed and the forest panel.

Every job reads its table folder as a file stream (new files are new data), keeps its state in
a checkpoint, and writes each micro-batch to a log of keyed updates: a folder per batch id,
overwritten if Spark replays that batch after a failure, so no batch is applied twice. The
current table is the newest update of every key (merge on read). Aggregates are counts, sums,
minima and ``max_by``, which do not depend on arrival order, so late and re-sent records are
counted whenever they arrive and never dropped; no watermark is needed because nothing is
windowed by event time. A stopped job restarts from its checkpoint and resumes after the last
committed batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stewardry.functions import presets
from stewardry.functions.dates import as_of_timestamp, resolve_as_of
from stewardry.functions.numeric import checked_smallint
from stewardry.functions.text import fold_key
from stewardry.operators import clean, load
from stewardry.operators.latest import latest_per_key
from stewardry.operators.ordering import dense_ids
from stewardry.sources import tables
from stewardry.sources.publish import is_missing, output_root

BATCH = "__batch_id"


def stream_dir(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Folder of one streaming job over one source: its checkpoint and its update logs.

    The source path is part of the name, so a job never resumes another source's state.
    """
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{output_root(spark, root)}/streams/{re.sub(r'[^0-9A-Za-z_-]', '', job)}-{digest}"


def read_stream(
    spark: SparkSession, folder: str, pattern: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table of ``folder``, one file or a folder of part files, as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if not set(pattern) & set("*?[{"):
        # Spark streams a plain path only if it is a folder; a pattern may name either.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def _log_writer(base: str, logs: dict[str, Callable[[DataFrame], DataFrame]]):
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, derive in logs.items():
            derive(batch).write.mode("overwrite").parquet(f"{base}/{name}/{BATCH}={batch_id}")

    return write


def run_to_end(stream: DataFrame, base: str, logs: dict[str, Callable[[DataFrame], DataFrame]], mode: str) -> None:
    """Process everything available now in micro-batches, then stop; resumable from ``base``."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(_log_writer(base, logs))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """Every update written to a log, with its batch id; empty if nothing was written."""
    try:
        return spark.read.parquet(f"{base}/{name}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(BATCH, T.IntegerType())]))


def latest_state(updates: DataFrame, key: list[str]) -> DataFrame:
    """The newest update of every key: the current keyed table."""
    cols = [c for c in updates.columns if c != BATCH]
    value_cols = [c for c in cols if c not in key]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("__v"))
    return latest.select(*key, *[F.col("__v")[c].alias(c) for c in value_cols])


# --- employee feed ---------------------------------------------------------------------------


def _hr_stream(spark: SparkSession, base_dir: str, pattern: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, base_dir, pattern, tables.HR_RAW, max_files)


def hr_feed_stream_value_counts(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "hr_raw.parquet",
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running value counts of the categorical columns, grouped as in the batch profile."""
    base = stream_dir(spark, "hr_value_counts", f"{base_dir}/{pattern}", root)
    cols = presets.VALUE_COUNT_COLUMNS
    long = _hr_stream(spark, base_dir, pattern, max_files_per_trigger).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = long.groupBy("column_name", fold_key("value").alias("value_key")).agg(
        F.min("value").alias("value"), F.count(F.lit(1)).alias("n")
    )
    run_to_end(counts, base, {"counts": lambda b: b}, "update")
    schema = T.StructType(
        [T.StructField(n, t) for n, t in [("column_name", T.StringType()), ("value_key", T.StringType()), ("value", T.StringType()), ("n", T.LongType())]]
    )
    state = latest_state(read_log(spark, base, "counts", schema), ["column_name", "value_key"])
    return state.select("column_name", "value", "n")


def hr_feed_stream_duplicate_ids(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "hr_raw.parquet",
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ids seen more than once so far, grouped as in the batch duplicate report."""
    base = stream_dir(spark, "hr_duplicate_ids", f"{base_dir}/{pattern}", root)
    counts = (
        _hr_stream(spark, base_dir, pattern, max_files_per_trigger)
        .groupBy(fold_key("employee_id").alias("id_key"))
        .agg(F.min("employee_id").alias("employee_id"), F.count(F.lit(1)).alias("occurrences"))
    )
    run_to_end(counts, base, {"counts": lambda b: b}, "update")
    schema = T.StructType(
        [T.StructField("id_key", T.StringType()), T.StructField("employee_id", T.StringType()), T.StructField("occurrences", T.LongType())]
    )
    state = latest_state(read_log(spark, base, "counts", schema), ["id_key"])
    return state.where(F.col("occurrences") > 1).select("employee_id", "occurrences")


def hr_feed_stream_latest(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "hr_raw.parquet",
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The latest record of every id, upserted as records arrive; late records never win.

    Each micro-batch logs its own latest record and number of records per id, and reading merges those of all
    batches. So no task holds the records of all ids in memory, as the state of a running aggregate would.
    """
    base = stream_dir(spark, "hr_latest_by_batch", f"{base_dir}/{pattern}", root)
    cols = [f.name for f in tables.HR_RAW.fields]
    rows = _hr_stream(spark, base_dir, pattern, max_files_per_trigger)
    run_to_end(rows, base, {"latest": lambda b: latest_per_key(b, "employee_id", "extracted_at", count_col="records")}, "append")
    log = read_log(spark, base, "latest", T.StructType([*tables.HR_RAW.fields, T.StructField("records", T.LongType())]))
    merged = log.groupBy("employee_id").agg(
        F.max_by(F.struct(*cols), F.col("extracted_at")).alias("row"), F.sum("records").alias("records")
    )
    return merged.select(*[F.col("row")[c].alias(c) for c in cols], "records")


def hr_feed_stream_load(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "hr_raw.parquet",
    as_of: str | None = None,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Quarantine and clean load run continuously; returns the accepted rows after the stream.

    Each micro-batch is staged and split: rejected rows go to the quarantine log, the others to
    the candidate log. The clean table is the candidates whose id was never quarantined, so a
    later rejected row removes earlier accepted rows of its id. Quarantine ids are assigned
    over the whole quarantine when it is read, in the same order as the batch load.
    """
    as_of = resolve_as_of(spark, as_of)
    base = stream_dir(spark, f"hr_load-{as_of}", f"{base_dir}/{pattern}", root)
    staged = clean.stage_employees(_hr_stream(spark, base_dir, pattern, max_files_per_trigger), as_of)
    staged = staged.withColumn("__bad", load.rejected())
    logs = {
        "quarantine": lambda b: b.where(F.col("__bad")).select(
            "employee_id", "full_name", load.error_reason().alias("error_reason")
        ),
        # Every staged row is a candidate; the anti-join on quarantined ids decides, exactly as
        # in the batch load (rows with a NULL id are never excluded).
        "candidates": lambda b: b.select(*load.CLEAN_COLUMNS),
    }
    run_to_end(staged, base, logs, "append")
    return stream_clean_table(spark, base)


def hr_feed_stream_quarantine(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "hr_raw.parquet",
    as_of: str | None = None,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The quarantine a streamed load ends with, numbered exactly as the batch quarantine."""
    as_of = resolve_as_of(spark, as_of)
    hr_feed_stream_load(spark, base_dir, pattern, as_of, root, max_files_per_trigger)
    base = stream_dir(spark, f"hr_load-{as_of}", f"{base_dir}/{pattern}", root)
    return stream_quarantine_table(spark, base, as_of)


def _stream_logs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    q_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ("employee_id", "full_name", "error_reason")]
    )
    staged_schema = clean.stage_employees(
        spark.createDataFrame([], tables.HR_RAW), presets.DEFAULT_AS_OF
    ).select(*load.CLEAN_COLUMNS).schema
    return read_log(spark, base, "quarantine", q_schema), read_log(spark, base, "candidates", staged_schema)


def stream_clean_table(spark: SparkSession, base: str) -> DataFrame:
    """Accepted rows of a streamed load: candidates minus every quarantined id."""
    quarantine, candidates = _stream_logs(spark, base)
    kept = load.exclude_quarantined(candidates.drop(BATCH), quarantine.drop(BATCH)).select(*load.CLEAN_COLUMNS)
    return kept.withColumns(
        {"year": checked_smallint(F.col("year"), "year"), "age": checked_smallint(F.col("age"), "age")}
    )


def stream_quarantine_table(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """The quarantine of a streamed load, numbered as the batch load numbers it."""
    quarantine, _ = _stream_logs(spark, base)
    rows = quarantine.drop(BATCH).withColumn("failed_at", as_of_timestamp(as_of))
    return dense_ids(rows, ["employee_id", "full_name", "error_reason"], "quarantine_id", split_copies=True)


# --- forest panel ----------------------------------------------------------------------------


def forest_stream_region_totals(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "forest_area.parquet",
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Forest totals per region and year, kept current as forest rows stream in.

    Each streamed row joins the fixed regions lookup by code (a stream-static equi-join; the
    lookup is not forced to broadcast, so it may grow with the number of territories).
    """
    base = stream_dir(spark, "forest_region_totals", f"{base_dir}/{pattern}", root)
    lookup = regions if regions is not None else tables.regions(spark, base_dir)
    rows = read_stream(spark, base_dir, pattern, tables.FOREST_AREA, max_files_per_trigger)
    totals = (
        rows.join(lookup.select("country_code", "region"), "country_code")
        .where(F.col("region") != F.lit(presets.WORLD_REGION))
        .groupBy("region", "year")
        .agg(F.sum("forest_area_sqkm").alias("forest_sqkm"), F.count(F.lit(1)).alias("rows"))
    )
    run_to_end(totals, base, {"totals": lambda b: b}, "update")
    schema = T.StructType(
        [
            T.StructField("region", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("forest_sqkm", T.DoubleType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    return latest_state(read_log(spark, base, "totals", schema), ["region", "year"])
