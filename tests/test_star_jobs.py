"""Stars of conforming records and what is built on them. All people and places are made up for the tests."""

import datetime as dt

import pytest
from people import feed, rows

from stewardry.functions import presets
from stewardry.plans import hr_jobs
from stewardry.sources.publish import PinnedSet, publish_set, run_manifest

@pytest.fixture()
def dirty(spark, tmp_path):
    return feed(
        spark, tmp_path / "feed",
        ("a", (1, 5), {}), ("a", (2, 5), {"salary": 200}), ("a", (2, 5), {"salary": 150}), ("a", (3, 5), {"salary": 0}),
        ("b", (1, 9), {"department": "IT ", "city": None}), ("c", (1, 9), {"department": " it", "job_title": "x" * 51, "salary": -1}),
        ("d", (2, 1), {"department": "Art", "full_name": "Dr. Bo Ray MBA"}), ("d", (2, 1), {"department": "Art", "full_name": "Dr. Bo Ray MBA"}),
        (presets.PLACEHOLDER_ID, (1, 1), {}), (None, (1, 1), {"hire_date": None, "experience_years": None}),
    )


def test_contracts_decide_what_the_employee_load_publishes(spark, tmp_path, out_dir):
    valid = feed(spark, tmp_path / "valid", ("a", (1, 5), {}), ("b", (1, 5), {"department": "IT"}))
    counts = rows(hr_jobs.hr_star_schema_rerun(spark, valid, root=out_dir), "table_name", "row_count")
    assert counts == [("clean", 2), ("department", 2), ("employee", 2), ("employee_snapshot", 2), ("location", 1), ("quarantine", 0)]
    feed(spark, tmp_path / "valid", ("c", (1, 5), {"city": None}), ("d", (1, 5), {"salary": 0}))
    run = hr_jobs.publish_employee_star(hr_jobs.plan_employee_load(spark, valid), out_dir)
    assert rows(run_manifest(spark, hr_jobs.STAR_SET, run, out_dir).where("written"), "table_name", "row_count") == [("quarantine", 1)]


def test_an_employee_load_stores_few_copies(spark, small, out_dir, monkeypatch):
    from stewardry.operators import load, ordering

    stored = []
    for module in (load, ordering, hr_jobs):
        copy = module.materialize
        monkeypatch.setattr(module, "materialize", lambda df, copy=copy: (stored.append(1), copy(df))[1])
    hr_jobs.hr_star_schema_load(spark, small, root=out_dir).collect()
    assert len(stored) <= 8


def test_rejected_rows_without_an_id_count_twice(spark, tmp_path):
    base = feed(spark, tmp_path / "f", (None, (1, 1), {"salary": 0}), (None, (1, 1), {}), ("a", (1, 1), {"salary": 0}), ("a", (1, 1), {}), ("b", (1, 1), {}))
    found = hr_jobs.hr_load_reconciliation(spark, base).first()
    assert tuple(found) == (5, 2, 3, 1, 1, 2, 0)
    assert found["raw_rows"] == found["quarantined_rows"] + found["accepted_rows"] + found["excluded_valid_rows"] - found["null_id_quarantined"]


# --- months ----------------------------------------------------------------------------------


# --- readers, histories, people, hires ---------------------------------------------------------


def test_a_reader_keeps_its_run(spark, out_dir):
    publish_set(spark, "demo", {"a": spark.range(1), "b": spark.range(1)}, out_dir)
    reader = PinnedSet(spark, "demo", out_dir)
    publish_set(spark, "demo", {"a": spark.range(2), "b": spark.range(2)}, out_dir)
    assert (reader.table("b").count(), PinnedSet(spark, "demo", out_dir).table("b").count()) == (1, 2)
    with pytest.raises(LookupError):
        reader.table("c")
    with pytest.raises(LookupError):
        PinnedSet(spark, "never", out_dir)
