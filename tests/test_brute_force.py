"""Jobs whose result SQL cannot state simply, checked against brute force on the samples."""

import re

import numpy as np
import pandas as pd
import pytest
from conftest import data_root

from stewardry.functions import presets
from stewardry.functions.text import honorific_pattern
from stewardry.operators import validate
from stewardry.plans import forest_jobs, hr_jobs
from stewardry.sources import tables


@pytest.fixture(scope="module")
def base():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="module")
def raw(base):
    return pd.read_parquet(f"{base}/hr_raw.parquet")


def _fold(s: pd.Series) -> pd.Series:
    return s.str.rstrip(" ").str.lower()


def test_iterative_outliers_match_a_plain_loop(spark, base, raw):
    df = raw.assign(k=_fold(raw["job_level"])).dropna(subset=["k", "salary"]).reset_index(drop=True)
    flagged = pd.Series(0, index=df.index)
    n = 0
    while True:
        n += 1
        live = df[flagged == 0]
        stats = live.groupby("k")["salary"].agg(["mean", "std"])
        joined = live.join(stats, on="k")
        z = (joined["salary"] - joined["mean"]).abs() / joined["std"].replace(0, np.nan)
        hit = z[z > presets.ZSCORE_THRESHOLD].index
        if len(hit) == 0:
            break
        flagged[hit] = n
    want = sorted(zip(df.loc[flagged > 0, "employee_id"].fillna(""), df.loc[flagged > 0, "salary"], flagged[flagged > 0]))
    got = sorted((r["employee_id"] or "", r["salary"], r["pass"]) for r in hr_jobs.hr_salary_outliers_iterative(spark, base).collect())
    assert got == want and got


def test_fixpoint_matches_repeated_single_strips(spark, base, raw):
    pattern = re.compile(honorific_pattern())

    def strip_until_fixed(name):
        if name is None:
            return None, 0
        removed = 0
        while True:
            after = pattern.sub("", name.strip(" "), count=1).strip(" ")
            if after == name:
                return name, removed
            name, removed = after, removed + 1

    want = []
    for i, n in zip(raw["employee_id"], raw["full_name"]):
        name, removed = strip_until_fixed(n if isinstance(n, str) else None)
        want.append((i or "", name or "", removed))
    want.sort()
    got = sorted((r["employee_id"] or "", r["full_name"] or "", r["removed"]) for r in hr_jobs.hr_strip_honorifics_fixpoint(spark, base).collect())
    assert got == want


def _rank_ok(values: np.ndarray, estimate: float, q: float, tol: float = 0.01) -> bool:
    values = np.sort(values)
    n = len(values)
    target = q * (n - 1)
    positions = np.nonzero(values == estimate)[0]
    return positions.size > 0 and np.min(np.abs(positions - target)) <= tol * n + 1


def test_median_estimate_within_rank_error(spark, base, raw):
    row = hr_jobs.hr_salary_median_approx(spark, base).first()
    salaries = raw["salary"].dropna().to_numpy()
    assert row["salaries"] == len(salaries)
    assert _rank_ok(salaries, row["median_salary_est"], 0.5)


def test_level_quantiles_within_rank_error(spark, base, raw):
    df = raw.assign(level=raw["job_level"].str.strip(" ").str.lower()).dropna(subset=["level", "salary"])
    rows = hr_jobs.salary_quantiles_by_level_approx(spark, base).collect()
    assert {r["job_level"] for r in rows} == set(df["level"])
    for r in rows:
        values = df.loc[df["level"] == r["job_level"], "salary"].to_numpy()
        assert r["n"] == len(values)
        for name, q in [("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            assert _rank_ok(values, r[name], q), (r["job_level"], name)


def test_share_quartiles_within_rank_error(spark, base):
    forest = pd.read_parquet(f"{base}/forest_area.parquet")
    land = pd.read_parquet(f"{base}/land_area.parquet")
    pairs = forest[forest.year == 2016].merge(land[land.year == 2016], on=["country_name", "year"])
    pairs = pairs.dropna(subset=["forest_area_sqkm", "total_area_sq_mi"])
    pairs = pairs[pairs.total_area_sq_mi != 0]
    shares = (pairs.forest_area_sqkm / (pairs.total_area_sq_mi * 2.59) * 100).to_numpy()
    row = forest_jobs.forest_share_quantiles_approx(spark, base).first()
    assert row["pairs"] == len(shares)
    for name, q in [("q25_est", 0.25), ("q50_est", 0.5), ("q75_est", 0.75)]:
        assert np.min(np.abs(np.sort(shares) - row[name])) < 1e-9
        assert _rank_ok(shares, shares[np.argmin(np.abs(shares - row[name]))], q)


def test_distinct_estimates_within_five_percent(spark, base):
    exact = hr_jobs.hr_shape_profile(spark, base).first()
    approx = hr_jobs.hr_shape_profile_approx(spark, base).first()
    assert approx["total_rows"] == exact["total_rows"]
    for e, a in [("unique_employees", "unique_employees_est"), ("countries", "countries_est"), ("departments", "departments_est")]:
        assert abs(approx[a] - exact[e]) <= 0.05 * exact[e]
