"""Finding one record per key moves only the records whose key has several. All people here are made up."""

import datetime as dt

import pytest
from people import feed, rows

from stewardry.operators import load, panel
from stewardry.plans import hr_jobs
from stewardry.sources.publish import materialize
from stewardry.streaming import feeds


@pytest.fixture()
def staff(spark, tmp_path):
    """200 people with one record each, and one with a record in January, two in March and one in May."""
    single = [(f"e{k:03d}", (1 + k % 5, 3), {}) for k in range(200)]
    return feed(spark, tmp_path / "feed", *single, ("x", (1, 31), {"salary": 1}), ("x", (3, 1), {"salary": 2}), ("x", (3, 31), {"salary": 3}), ("x", (5, 1), {"salary": 4}))


def _count_input(monkeypatch, module, name):
    """Note how many rows each call of a function gets."""
    found, call = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda df, *args, **named: (found.append(df.count()), call(df, *args, **named))[1])
    return found


def test_the_clean_upsert_compares_only_repeated_ids(spark, staff, out_dir, monkeypatch):
    compared = _count_input(monkeypatch, hr_jobs, "latest_per_key")
    merged = hr_jobs.hr_clean_upsert(spark, staff, root=out_dir)
    assert merged.count() == 201 and rows(merged.where("employee_id = 'x'"), "salary") == [(4,)]
    assert max(compared) < 100


def test_the_streamed_latest_records_need_no_running_state(spark, staff, tmp_path):
    streamed = feeds.hr_feed_stream_latest(spark, staff, root=str(tmp_path / "out"))
    assert rows(streamed.where("employee_id = 'x'"), "salary", "records") == [(4, 4)] and streamed.count() == 201
    assert not list((tmp_path / "out").glob("streams/*/checkpoint/state"))
    feed(spark, staff, ("x", (2, 1), {"salary": 9}), ("e000", (6, 1), {"salary": 5}))  # one late, one new
    again = feeds.hr_feed_stream_latest(spark, staff, root=str(tmp_path / "out"))
    assert rows(again.where("records > 1"), "employee_id", "salary", "records") == [("e000", 5, 2), ("x", 4, 5)]


def test_whole_panels_are_not_broadcast(spark):
    forest = spark.createDataFrame([("A", "a", 2000, 1.0)], "country_code string, country_name string, year int, forest_area_sqkm double")
    land = spark.createDataFrame([("a", 2000, 1.0)], "country_name string, year int, total_area_sq_mi double")
    paired = panel.share_panel(forest, land)
    assert "Broadcast" not in paired._jdf.queryExecution().executedPlan().toString()
    assert rows(paired, "country_code", "forest_percentage") == [("A", 38.61)]


def test_contract_checks_move_only_keys_and_their_numbers_of_rows(spark):
    frame = spark.createDataFrame([("a", "x", 1), ("a", None, 2), (None, "long", 3)], "k string, name string, v int")
    people = load.Contract("people", not_null=["k", "name"], max_length={"name": 3}, primary_key="k")
    pay = load.Contract("pay", not_null=["k", "v"], primary_key="k")
    one = load.check_contract(frame, people)
    both = load.check_contracts_by_key(frame, [load.KeyedView(people), load.KeyedView(pay)])
    found = [("people", "not_null", "k", 1), ("people", "not_null", "name", 1), ("people", "max_length", "name", 1), ("people", "primary_key", "k", 3)]
    assert [tuple(r) for r in one.collect()] == found
    assert [tuple(r) for r in both.collect()] == [*found, ("pay", "not_null", "k", 1), ("pay", "not_null", "v", 0), ("pay", "primary_key", "k", 3)]
    for report, counts in ((one, 1), (both, 2)):
        keyed = [line for line in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [k#" in line]
        assert keyed and all(line.count("count(") <= counts for line in keyed)
