"""Trends of forest series, the effect of revisions, and the forest star. All territories and values are made up for the tests."""

import itertools
import math
import statistics

import pytest
from test_forest_revisions import deliver

from stewardry.functions import presets
from stewardry.operators.series import trend_test
from stewardry.plans import forest_jobs
from stewardry.sources import tables
from stewardry.sources.publish import PinnedSet


def regions(spark, folder, *rows):
    spark.createDataFrame(rows, tables.REGIONS).coalesce(1).write.parquet(tables.table_path(str(folder), "regions"))


def plain_trend(series):
    """The test by its definition, over a list of (year, value)."""
    pairs = list(itertools.combinations(sorted(series), 2))
    score = sum((b[1] > a[1]) - (b[1] < a[1]) for a, b in pairs)
    values = [v for _, v in series]
    ties = sum(t * (t - 1) * (2 * t + 5) for t in (values.count(v) for v in set(values)))
    n = len(series)
    z = 0.0 if score == 0 else (score - math.copysign(1, score)) / math.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18)
    return n, score, z, statistics.median((b[1] - a[1]) / (b[0] - a[0]) for a, b in pairs)


def test_trends_match_their_definition(spark):
    series = {
        "up": [(1990 + i, 5.0 * i) for i in range(9)],
        "down with gaps": [(1990, 9.0), (1993, 7.5), (1994, 7.0), (2001, 7.0), (2002, 1.0), (2010, 0.0)],
        "flat": [(1990, 2.0), (1991, 2.0), (1995, 2.0)],
        "ties": [(1990, 1.0), (1991, 3.0), (1992, 3.0), (1993, 1.0), (1994, 3.0), (1995, 4.0)],
        "two": [(1990, 1.0), (1999, 4.0)],
        "long": [(1990 + i, float((i * 7) % 11 + i // 3)) for i in range(31)],
    }
    rows = [(k, y, v) for k, found in series.items() for y, v in found] + [("one", 1990, 1.0), ("one", 1991, None), ("none", 1990, None)]
    frame = spark.createDataFrame(rows, "code string, year int, area double").repartition(5)
    found = {r["code"]: tuple(r)[1:] for r in trend_test(frame, "code", "year", "area").select("code", "years", "score", "z", "slope").collect()}
    assert found.keys() == series.keys()
    for code, values in series.items():
        assert found[code] == pytest.approx(plain_trend(values)), code
    assert trend_test(frame.limit(0), "code", "year", "area").collect() == []


def test_trends_are_named_from_the_current_figures(spark, tmp_path, out_dir):
    steady = [(i + 1, "AAA", 1990 + i, 100.0 - i) for i in range(8)]
    base = deliver(spark, tmp_path / "in", [*steady, (50, "BBB", 1990, 1.0), (51, "BBB", 1991, 2.0), (52, "BBB", 1991, None), (60, "WLD", 1990, 1.0), (61, "WLD", 1991, 2.0)])
    found = {r["country_code"]: (r["years"], r["slope_sqkm"], r["trend"]) for r in forest_jobs.forest_trend_test(spark, base, root=out_dir).collect()}
    assert found == {"AAA": (8, -1.0, "loss"), "WLD": (2, 1.0, "none")}


def test_revisions_move_shares(spark, tmp_path):
    base = deliver(
        spark, tmp_path / "in",
        # AAA is revised twice, out of order; BBB is withdrawn; CCC repeats its value; DDD has no land; the world doesn't count.
        [(9, "AAA", 1990, 50.0), (1, "AAA", 1990, 10.0), (5, "AAA", 1990, 999.0), (2, "BBB", 1990, 30.0), (6, "BBB", 1990, None),
         (3, "CCC", 1991, 5.0), (7, "CCC", 1991, 5.0), (4, "DDD", 1992, 5.0), (8, "WLD", 1990, 1.0)],
        [(1, "AAA", 1990, 100.0), (2, "BBB", 1990, 100.0), (3, "CCC", 1991, 0.0), (4, "WLD", 1990, 1.0)],
    )
    regions(spark, tmp_path / "in", *[(c, c, "North", None) for c in ("AAA", "BBB", "CCC", "DDD")], ("WLD", "World", presets.WORLD_REGION, None))
    found = {r["year"]: tuple(r) for r in forest_jobs.forest_revision_impact(spark, base).collect()}
    land = 200 * 2.59
    assert found == {
        1990: ("North", 1990, pytest.approx(4000 / land), pytest.approx(5000 / land), pytest.approx(1000 / land), 2),
        1991: ("North", 1991, None, None, 0.0, 0),
    }


def test_forest_star_separates_rows(spark, tmp_path, out_dir):
    codes = ["CCC", "AAA", "NEG", "BIG", "NUL", "ZER", "UNK", "WLD"]
    forest = dict(zip(codes, [1.0, 2.0, -1.0, 900.0, None, 0.0, 1.0, 5.0]))
    land = dict(zip(codes, [10.0, 10.0, 10.0, 10.0, None, 0.0, 10.0, 10.0]))
    base = deliver(
        spark, tmp_path / "in",
        [(i, c, 1990, forest[c]) for i, c in enumerate(codes)] + [(20, "AAA", 1991, 3.0)],
        [(i, c, 1990, land[c]) for i, c in enumerate(codes)] + [(20, "AAA", 1991, 10.0)],
    )
    regions(spark, tmp_path / "in", *[(c, f"{c} land", "North", None) for c in codes if c != "UNK"])
    for _ in range(2):  # a second load replaces the first
        star = forest_jobs.forest_star_load(spark, base, root=out_dir)
        assert sorted((r["territory_id"], r["country_name"], r["year"], r["forest_area_sqkm"]) for r in star.collect()) == [
            (1, "AAA land", 1990, 2.0), (1, "AAA land", 1991, 3.0), (2, "CCC land", 1990, 1.0),
        ]
    published = PinnedSet(spark, forest_jobs.STAR_SET, out_dir)
    assert {r["country_code"]: set(r["broken"]) for r in published.table("quarantine").collect()} == {
        "NEG": {"forest area negative"}, "BIG": {"forest area above land area"}, "NUL": {"forest area missing", "land area missing"},
        "ZER": {"land area not positive"}, "UNK": {"territory unknown"},
    }
    assert tuple(published.table("load_report").first()) == (9, 1, 5, 3)
    assert published.table("world").count() == 1


def test_sample_panel_publishes_a_whole_star(spark, small, out_dir):
    star = forest_jobs.forest_star_load(spark, small, root=out_dir)
    report = PinnedSet(spark, forest_jobs.STAR_SET, out_dir).table("load_report").first()
    assert star.count() == star.select("country_code", "year").distinct().count() == report["published"] > 100
    assert report["read"] == report["world"] + report["quarantined"] + report["published"]
