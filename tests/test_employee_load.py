"""The employee load and its reports over one small feed of made-up people, with answers worked out by hand."""

import pytest
from people import feed, rows

from stewardry.operators import profile
from stewardry.plans import forest_jobs, hr_jobs
from stewardry.sources import tables
from stewardry.sources.publish import read_published


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return feed(
        spark, tmp_path_factory.mktemp("load"),
        ("a", (1, 1), {}), ("b", (1, 1), {"salary": 300, "status": "Resigned"}), ("c", (1, 1), {"department": "IT ", "city": "Abo", "salary": 50, "work_mode": "Hybrid"}),
        ("d", (1, 1), {"salary": 0}), ("d", (1, 1), {}), ("e", (1, 1), {"salary": -1, "performance_rating": "UNKNOWN "}), (None, (1, 1), {"salary": 0}),
    )


def test_accepted_and_quarantined_rows(spark, base, out_dir):
    accepted = hr_jobs.hr_clean_employees_load(spark, base, root=out_dir)
    assert {(r["employee_id"], r["salary"], r["experience_years"]) for r in accepted.collect()} == {("a", 100, 6), ("b", 300, 6), ("c", 50, 6), (None, 0, 6)}
    both = "invalid_salary; invalid_performance_rating; "
    quarantined = hr_jobs.hr_quarantine_load(spark, base, root=out_dir)
    assert rows(quarantined, "quarantine_id", "employee_id", "error_reason") == [(1, None, "invalid_salary; "), (2, "d", "invalid_salary; "), (3, "e", both)]
    assert rows(hr_jobs.hr_quarantine_reason_counts(spark, base), "error_reason", "rows", "employees") == [("invalid_salary; ", 2, 1), (both, 1, 1)]


def test_dimensions_and_fact(spark, base):
    assert rows(hr_jobs.department_dimension(spark, base), "department_id", "department") == [(1, "it"), (2, "sales")]
    assert rows(hr_jobs.location_dimension(spark, base), "location_id", "country", "city") == [(1, "fermo", "abo"), (2, "fermo", "unsan")]
    assert {r["employee_id"] for r in hr_jobs.employee_dimension(spark, base).collect()} == {"a", "b", "c", None}
    fact = {r["employee_id"]: (r["department_id"], r["location_id"], r["salary"], r["hire_year"]) for r in hr_jobs.employee_snapshot_fact(spark, base).collect()}
    assert fact == {"a": (2, 2, 100, 2020), "b": (2, 2, 300, 2020), "c": (1, 1, 50, 2020), None: (2, 2, 0, 2020)}
    star = hr_jobs.hr_star_schema_load(spark, base)
    assert {(r["employee_id"], r["department"], r["city"]) for r in star.collect()} == {("a", "sales", "unsan"), ("b", "sales", "unsan"), ("c", "it", "abo"), (None, "sales", "unsan")}


def test_contract_reports(spark, base):
    found = lambda report: {tuple(r) for r in report.where("violations > 0").collect()}
    assert found(hr_jobs.hr_clean_contract_check(spark, base)) == {("not_null", "employee_id", 1), ("primary_key", "employee_id", 1)}
    broken = {(table, rule, "employee_id", 1) for table in ("employee", "employee_snapshot") for rule in ("not_null", "primary_key")}
    assert found(hr_jobs.star_schema_contract_check(spark, base)) == broken | {("quarantine", "not_null", "employee_id", 1)}


def test_reports_on_pay_and_staff(spark, base):
    pay = hr_jobs.salary_by_department_level(spark, base)
    assert rows(pay, "department", "employees", "min_salary", "max_salary", "avg_salary", "median_salary") == [("it", 1, 50, 50, 50, 50), ("sales", 3, 0, 300, 133.33, 100)]
    assert rows(hr_jobs.headcount_by_location_mode(spark, base), "city", "work_mode", "headcount", "active") == [("abo", "hybrid", 1, 1), ("unsan", "remote", 3, 2)]
    left = hr_jobs.hr_attrition_by_department(spark, base)
    assert rows(left, "department", "headcount", "leavers", "attrition_percent") == [("it", 1, 0, 0), ("sales", 3, 1, 33.33)]


def test_raw_feed_is_stored_unchanged(spark, base, out_dir):
    stored = hr_jobs.hr_raw_ingest(spark, base, root=out_dir)
    raw = tables.hr_raw(spark, base)
    assert stored.schema == raw.schema and stored.exceptAll(raw).isEmpty() and stored.count() == raw.count()


# --- the forest panel --------------------------------------------------------------------------


@pytest.fixture(scope="module")
def forest(spark, tmp_path_factory):
    """Two territories with 30 and 80 percent forest in 2016, 10 and 80 in 1990, and the world."""
    folder = str(tmp_path_factory.mktemp("forest"))
    names = {"A": "Ada", "B": "Bor", "WLD": "World"}
    areas = {("A", 1990): 10.0, ("A", 2016): 30.0, ("B", 1990): 80.0, ("B", 2016): 80.0, ("WLD", 1990): 1.0, ("WLD", 2016): 1.0}
    data = {
        "forest_area": [(c, names[c], year, area) for (c, year), area in areas.items()],
        "land_area": [(c, names[c], year, 100 / 2.59) for c, year in areas],
        "regions": [("A", "Ada", "North", "High income"), ("B", "Bor", "North", None), ("WLD", "World", "World", None)],
    }
    for name, values in data.items():
        spark.createDataFrame(values, tables.DECLARED[name]).write.parquet(tables.table_path(folder, name))
    return folder


def test_panel_tables_are_stored_unchanged(spark, forest, out_dir):
    counts = forest_jobs.forest_panel_ingest(spark, forest, root=out_dir)
    assert rows(counts, "table_name", "row_count") == [("forest_area", 6), ("land_area", 6), ("regions", 3)]
    stored = read_published(spark, forest_jobs.STAGING_SET, "forest_area", out_dir)
    assert stored.exceptAll(tables.forest_area(spark, forest)).isEmpty()


def test_shares_by_income_band_and_level(spark, forest):
    groups = forest_jobs.income_group_forest_share(spark, forest)
    assert {tuple(r) for r in groups.collect()} == {("High income", 10, 30), (None, 80, 80)}
    assert rows(forest_jobs.forest_share_quartile_counts(spark, forest), "quartile", "country_count") == [("Quartile 1", 1), ("Quartile 2", 1), ("Quartile 4", 1)]
    assert rows(forest_jobs.high_forest_countries(spark, forest), "country_name", "region", "forestation") == [("Bor", "North", 80)]
    levels = forest_jobs.forestation_level_counts(spark, forest)
    assert rows(levels, *levels.columns) == [("High", 1, 1), ("Low", 1, 0), ("Medium", 0, 1)]


def test_column_facts(spark):
    frame = spark.createDataFrame([("ab", 1, None, 1.5), (None, 2, None, 2.5), ("éàü", 3, None, 0.5)], "name string, n int, none string, x double")
    found = [tuple(r) for r in profile.profile_schema(frame).collect()]
    assert found == [
        (1, "name", "string", None, None, "YES", 3, True), (2, "n", "int", 10, 0, "YES", None, False),
        (3, "none", "string", None, None, "YES", None, True), (4, "x", "double", 53, None, "YES", None, False),
    ]
