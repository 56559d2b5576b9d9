"""Merging revisions into the forest panels, completing the series, and change over periods, by hand."""

import pytest
from pyspark.sql import functions as F

from stewardry.operators.series import change_by_period, complete_series
from stewardry.plans import forest_jobs
from stewardry.sources import tables

DECLARED = {"forest_revisions": tables.FOREST_REVISIONS, "land_revisions": tables.LAND_REVISIONS}


def deliver(spark, folder, forest=(), land=()):
    """Add made-up deliveries of (revision, code, year, value) to a folder's tables of revisions."""
    for name, rows in (("forest_revisions", forest), ("land_revisions", land)):
        full = [(number, code, code.title(), year, value) for number, code, year, value in rows]
        spark.createDataFrame(full, DECLARED[name]).coalesce(1).write.mode("append").parquet(tables.table_path(str(folder), name))
    return str(folder)


def panel(df):
    return {(r["country_code"], r["year"]): (r["forest_area_sqkm"], r["total_area_sq_mi"]) for r in df.collect()}


def test_deliveries_merge_and_sources_stay_apart(spark, tmp_path, out_dir):
    one = deliver(spark, tmp_path / "one", [(1, "AAA", 1990, 5.0), (4, "AAA", 1991, 6.0)], [(1, "AAA", 1990, 9.0)])
    want = {("AAA", 1990): (5.0, 9.0), ("AAA", 1991): (6.0, None)}
    for _ in range(2):
        assert panel(forest_jobs.forest_panel_upsert(spark, one, root=out_dir)) == want
    other = deliver(spark, tmp_path / "two", [(1, "ZZZ", 1990, 1.0)])
    assert panel(forest_jobs.forest_panel_upsert(spark, other, root=out_dir)) == {("ZZZ", 1990): (1.0, None)}

    # The next delivery repeats nothing of the first; it brings a new territory, a withdrawn value, and one
    # revision that is older than what is merged already.
    next_ = tmp_path / "next"
    deliver(spark, next_, [(7, "BBB", 1990, 2.0), (8, "AAA", 1990, None), (3, "AAA", 1991, 1.0)])
    (tmp_path / "one").rename(tmp_path / "first")
    next_.rename(tmp_path / "one")
    want = {("AAA", 1990): (None, 9.0), ("AAA", 1991): (6.0, None), ("BBB", 1990): (2.0, None)}
    assert panel(forest_jobs.forest_panel_upsert(spark, one, root=out_dir)) == want


def test_sample_panels_hold_the_last_revision_of_each_value(spark, small, out_dir):
    merged = forest_jobs.forest_panel_upsert(spark, small, root=out_dir)
    last = {}
    for r in tables.read_table(spark, small, "forest_revisions").orderBy("revision_id").collect():
        last[r["country_code"], r["year"]] = r["forest_area_sqkm"]
    assert {key: forest for key, (forest, _) in panel(merged).items() if key in last} == last


def test_series_are_completed(spark):
    # Reports with gaps inside, before and after, a zero, a withdrawn value, and a territory without any.
    rows = [("A", 1992, 10.0), ("A", 1995, 40.0), ("A", 1996, None), ("A", 1997, 0.0), ("B", 1990, None), ("B", 1998, None), ("C", 1994, 7.0)]
    frame = spark.createDataFrame(rows, "code string, year int, area double").repartition(3)
    found = {(r["code"], r["year"]): (r["area"], r["method"][0]) for r in complete_series(frame, "code", "year", "area").collect()}
    years = range(1990, 1999)
    a = [(10, "c"), (10, "c"), (10, "r"), (20, "i"), (30, "i"), (40, "r"), (20, "i"), (0, "r"), (0, "c")]
    want = {("A", y): v for y, v in zip(years, a)} | {("B", y): (None, "n") for y in years} | {("C", y): (7, "r" if y == 1994 else "c") for y in years}
    assert found == want
    assert complete_series(frame.limit(0), "code", "year", "area").collect() == []


def test_change_over_overlapping_periods(spark):
    rows = [("r", "A", 1, 10.0), ("r", "A", 2, 4.0), ("r", "A", 3, 5.0), ("r", "B", 1, 6.0), ("r", "B", 2, 8.0), ("r", "B", 3, 11.0), ("s", "C", 1, 0.0), ("s", "C", 3, 1.0)]
    frame = spark.createDataFrame(rows, "region string, code string, year int, area double")
    found = change_by_period(frame, "region", "code", "year", "area", [(1, 2), (1, 3), (2, 3), (1, 2), (3, 9)])
    rows = sorted(found.select("region", "start_year", "end_year", "start_value", "end_value", "net_change", "gross_loss", "gross_gain", "annual_change_percent").collect())
    assert [tuple(r)[:8] for r in rows] == [
        ("r", 1, 2, 16, 12, -4, 6, 2), ("r", 1, 3, 16, 16, 0, 5, 5), ("r", 2, 3, 12, 16, 4, 0, 4), ("s", 1, 3, 0, 1, 1, 0, 1),
    ]
    assert [r[8] for r in rows[:3]] == pytest.approx([-25, 0, 100 / 3]) and rows[3][8] is None


def test_forest_change_of_the_sample(spark, small, out_dir):
    found = forest_jobs.forest_change_by_period(spark, small, root=out_dir)
    law = F.abs(F.col("net_change_sqkm") - F.col("gross_gain_sqkm") + F.col("gross_loss_sqkm")) < 1e-3
    assert found.count() == found.where(law & (F.col("region") != "World")).count() > 0
