"""The clean table keyed by employee id: which record wins, reruns, later dates and the quarantine."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from stewardry.plans import hr_jobs
from stewardry.sources import tables
from stewardry.sources.publish import latest_run, read_published


def _feed(spark, folder, rows):
    """Store a feed of (id, hire date, salary, day of extraction); all other values are made up for the test."""
    fixed = {"full_name": "Ann Lee", "performance_rating": "Good", "experience_years": 1, "age": 40, "year": 2020}
    full = [
        tuple({**fixed, "employee_id": i, "hire_date": hired, "salary": pay, "extracted_at": datetime(2026, 1, day)}.get(c) for c in tables.HR_RAW.names)
        for i, hired, pay, day in rows
    ]
    spark.createDataFrame(full, tables.HR_RAW).coalesce(1).write.mode("append").parquet(tables.table_path(folder, "hr_raw"))


def _salaries(df):
    return {r["employee_id"]: r["salary"] for r in df.collect()}


def _quarantined(spark, root, folder_count=1):
    sets = sorted(name for name in os.listdir(root) if name.startswith(hr_jobs.UPSERT_SET))
    assert len(sets) == folder_count and all(latest_run(spark, s, root) for s in sets)
    return [read_published(spark, s, "quarantine", root).count() for s in sets]


OLD, FUTURE = date(2015, 5, 1), date(2027, 3, 1)


def test_newest_valid_record_wins_and_reruns_change_nothing(spark, tmp_path, out_dir):
    feed = str(tmp_path / "feed")
    _feed(spark, feed, [("a", OLD, 10, 5), ("a", OLD, 20, 7), ("a", OLD, 0, 9), ("b", OLD, -1, 1), ("b", OLD, -1, 1), (None, OLD, 5, 1)])
    for _ in range(2):
        assert _salaries(hr_jobs.hr_clean_upsert(spark, feed, root=out_dir)) == {"a": 20}
        assert _quarantined(spark, out_dir) == [3]
    _feed(spark, feed, [("a", OLD, 15, 6), ("b", OLD, 30, 2), ("b", OLD, -1, 1)])  # one late, one new, one rejected again
    assert _salaries(hr_jobs.hr_clean_upsert(spark, feed, root=out_dir)) == {"a": 20, "b": 30}
    assert _quarantined(spark, out_dir) == [4]


def test_a_later_reference_time_judges_carried_records_anew(spark, tmp_path, out_dir):
    feed = str(tmp_path / "feed")
    _feed(spark, feed, [("a", OLD, 10, 5), ("a", FUTURE, 20, 7)])
    assert _salaries(hr_jobs.hr_clean_upsert(spark, feed, "2026-07-01 00:00:00", out_dir)) == {"a": 10}
    later = hr_jobs.hr_clean_upsert(spark, feed, "2029-07-01 00:00:00", out_dir)
    fresh = hr_jobs.hr_clean_upsert(spark, feed, "2029-07-01 00:00:00", str(tmp_path / "fresh"))
    assert _salaries(later) == {"a": 20}
    assert later.collect() == fresh.collect()


def test_sources_do_not_mix(spark, tmp_path, out_dir):
    for name in ("one", "two"):
        _feed(spark, str(tmp_path / name), [(name, OLD, 10, 1)])
        assert _salaries(hr_jobs.hr_clean_upsert(spark, str(tmp_path / name), root=out_dir)) == {name: 10}
    assert _quarantined(spark, out_dir, 2) == [0, 0]
    assert hr_jobs.hr_clean_upsert(spark, str(tmp_path / "one"), root=out_dir).where(F.col("employee_id") == "two").isEmpty()
