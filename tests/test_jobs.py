"""Whole jobs on the sample tables: publishing, reruns, laws between reports, stream restarts."""

import os
import shutil

import pytest
from conftest import data_root
from pyspark.sql import Window
from pyspark.sql import functions as F

from stewardry.plans import forest_jobs, hr_jobs
from stewardry.sources import tables
from stewardry.streaming import feeds


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


def _bag(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_star_schema_rerun_publishes_one_consistent_set(spark, small, out_dir):
    first = {r["table_name"]: r["row_count"] for r in hr_jobs.hr_star_schema_rerun(spark, small, root=out_dir).collect()}
    second = {r["table_name"]: r["row_count"] for r in hr_jobs.hr_star_schema_rerun(spark, small, root=out_dir).collect()}
    assert first == second
    assert set(first) == {"quarantine", "clean", "department", "location", "employee", "employee_snapshot"}
    assert first["quarantine"] > 0


def test_value_counts_sum_to_rows(spark, small):
    counts = hr_jobs.hr_value_counts(spark, small).groupBy("column_name").agg(F.sum("n").alias("n")).collect()
    total = tables.hr_raw(spark, small).count()
    assert all(r["n"] == total for r in counts) and len(counts) == 6


def test_quarantine_reasons_sum_to_quarantine(spark, small, out_dir):
    reasons = hr_jobs.hr_quarantine_reason_counts(spark, small).agg(F.sum("rows")).first()[0]
    assert reasons == hr_jobs.hr_quarantine_load(spark, small, root=out_dir).count()


def test_validation_summary_counts_each_report(spark, small):
    got = {r["rule"]: r["violations"] for r in hr_jobs.hr_validation_summary(spark, small).collect()}
    assert got["future_hires"] == hr_jobs.hr_future_hires(spark, small).count()
    assert got["shared_names"] == hr_jobs.hr_shared_names(spark, small).count()
    assert got["salary_outlier"] == hr_jobs.hr_salary_zscore_outliers(spark, small).count()
    assert got["duplicate_ids"] == hr_jobs.hr_duplicate_ids(spark, small).agg(F.sum("occurrences")).first()[0]


def test_report_build_publishes_every_section(spark, small, out_dir):
    counts = {r["table_name"]: r["row_count"] for r in forest_jobs.forestation_report_build(spark, small, root=out_dir).collect()}
    assert counts["region_forest_share"] == forest_jobs.region_forest_share(spark, small).count()
    assert counts["country_forest_gain_rank"] == forest_jobs.country_forest_gain_rank(spark, small).count()
    assert len(counts) == 11


def test_ingest_rejects_a_wrong_schema(spark, tmp_path):
    bad = tmp_path / "bad"
    spark.createDataFrame([(1, "x")], "employee_id long, full_name string").write.parquet(str(bad / "hr_raw.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        hr_jobs.hr_raw_ingest(spark, str(bad), root=str(tmp_path / "out"))


def _split_feed(spark, source_file, folder, parts):
    """Copy of a table cut into ``parts`` files, in stored order, for streaming."""
    df = spark.read.parquet(source_file).withColumn("__i", F.monotonically_increasing_id())
    rows = df.count()
    step = rows // parts + 1
    ordered = df.withColumn("__part", F.floor(F.row_number().over(Window.orderBy("__i")) / step))
    files = []
    for p in range(parts):
        out = f"{folder}/staging-{p}"
        ordered.where(F.col("__part") == p).drop("__i", "__part").coalesce(1).write.parquet(out)
        files.append(out)
    return files


def _move_in(staging, folder, name):
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    shutil.copy(f"{staging}/{part}", f"{folder}/{name}")


def test_streams_restart_without_loss_or_double_counting(spark, small, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    stage = tmp_path / "stage"
    parts = _split_feed(spark, tables.table_path(small, "hr_raw"), str(stage), 3)
    root = str(tmp_path / "out")
    _move_in(parts[0], str(feed), "hr_raw-0.parquet")
    _move_in(parts[1], str(feed), "hr_raw-1.parquet")
    feeds.hr_feed_stream_value_counts(spark, str(feed), "hr_raw-*.parquet", root, max_files_per_trigger=1).collect()
    feeds.hr_feed_stream_latest(spark, str(feed), "hr_raw-*.parquet", root, max_files_per_trigger=1).collect()
    feeds.hr_feed_stream_load(spark, str(feed), "hr_raw-*.parquet", root=root, max_files_per_trigger=1).collect()
    _move_in(parts[2], str(feed), "hr_raw-2.parquet")
    for _ in range(2):  # the second pass finds nothing new and must change nothing
        counts = feeds.hr_feed_stream_value_counts(spark, str(feed), "hr_raw-*.parquet", root, max_files_per_trigger=1)
        latest = feeds.hr_feed_stream_latest(spark, str(feed), "hr_raw-*.parquet", root, max_files_per_trigger=1)
        dups = feeds.hr_feed_stream_duplicate_ids(spark, str(feed), "hr_raw-*.parquet", root)
        loaded = feeds.hr_feed_stream_load(spark, str(feed), "hr_raw-*.parquet", root=root, max_files_per_trigger=1)
        assert _bag(counts) == _bag(hr_jobs.hr_value_counts(spark, small))
        assert _bag(latest) == _bag(hr_jobs.hr_latest_record_per_employee(spark, small))
        assert _bag(dups) == _bag(hr_jobs.hr_duplicate_ids(spark, small))
        assert _bag(loaded) == _bag(hr_jobs.hr_clean_employees_load(spark, small, root=root))
        quarantined = feeds.hr_feed_stream_quarantine(spark, str(feed), "hr_raw-*.parquet", root=root)
        assert _bag(quarantined) == _bag(hr_jobs.hr_quarantine_load(spark, small, root=root))


def test_forest_stream_totals_match_batch(spark, small, tmp_path):
    got = feeds.forest_stream_region_totals(spark, small, root=str(tmp_path / "out"))
    forest, regions = tables.forest_area(spark, small), tables.regions(spark, small)
    want = (
        forest.join(regions.select("country_code", "region"), "country_code")
        .where(F.col("region") != "World")
        .groupBy("region", "year")
        .agg(F.sum("forest_area_sqkm").alias("forest_sqkm"), F.count(F.lit(1)).alias("rows"))
    )
    assert _bag(got) == _bag(want)
