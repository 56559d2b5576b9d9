"""Drift of the feed, what became of rejected records, and the extract without names. All people are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from people import feed, rows

from stewardry.functions import presets
from stewardry.operators.anonymize import hide_small_groups
from stewardry.plans import hr_jobs
from stewardry.sources import tables


def plain_drift(records, text, numbers):
    """Drift by its definition, over records as dictionaries."""
    weeks = {}
    for r in records:
        day = r["extracted_at"].date()
        weeks.setdefault(day - dt.timedelta(day.weekday()), []).append(r)
    found, before = {}, None
    for week in sorted(weeks):
        now = weeks[week]
        for c in [*text, *numbers]:
            sides = [[r[c] for r in side] for side in (now, before or [])]
            drift = None
            if c in text and before:
                a, b = (Counter(v and v.rstrip(" ").lower() for v in side) for side in sides)
                drift = sum(abs(a[v] / len(now) - b[v] / len(before)) for v in a.keys() | b.keys()) / 2
            elif c in numbers:
                a, b = ([v for v in side if v is not None] for side in sides)
                if a and b:
                    drift = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
            found[week, c] = (100 * sides[0].count(None) / len(now), drift)
        before = now
    return found


def drift(df):
    return {(r["week_start"], r["column_name"]): (r["null_percent"], r["drift"]) for r in df.collect()}


NUMBERS = ["salary", "age", "experience_years"]


def assert_drift(spark, base):
    records = [r.asDict() for r in tables.hr_raw(spark, base).collect()]
    want, found = plain_drift(records, presets.VALUE_COUNT_COLUMNS, NUMBERS), drift(hr_jobs.hr_feed_drift(spark, base))
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values), key
    return found


def test_drift_matches_its_definition(spark, tmp_path, small):
    base = feed(
        spark, tmp_path / "feed",
        ("a", (1, 4), {"salary": None}), ("b", (1, 5), {"department": "IT"}), ("b", (1, 11), {"department": "it  ", "salary": 5}),
        # A week without records lies between.
        ("c", (1, 19), {"department": None, "salary": 7}), ("c", (1, 25), {"salary": 5, "age": None}), ("d", (1, 26), {"age": None}),
    )
    found = assert_drift(spark, base)
    assert found[dt.date(2026, 1, 19), "department"] == (50.0, 1.0)
    assert found[dt.date(2025, 12, 29), "salary"] == (100.0, None)
    assert_drift(spark, small)
    empty = spark.createDataFrame([], tables.HR_RAW)
    empty.write.parquet(tables.table_path(str(tmp_path / "empty"), "hr_raw"))
    assert hr_jobs.hr_feed_drift(spark, str(tmp_path / "empty")).collect() == []


def test_small_groups_lose_details_in_turn(spark):
    values = [("x", "N", "a")] * 3 + [("x", "N", "b")] * 2 + [("x", "N", "c"), ("x", "S", "d"), ("x", None, "e"), ("x", None, "e"), ("y", "N", "a")]
    frame = spark.createDataFrame(values, "kind string, land string, town string").repartition(4)
    found = Counter(tuple(r) for r in hide_small_groups(frame, ["kind"], ["town", "land"], 3).collect())
    assert found == {("x", "N", "a", 0): 3, ("x", "N", None, 1): 3, ("x", None, None, 2): 3, ("y", None, None, 3): 1}
