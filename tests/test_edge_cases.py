"""Small hand-built inputs with hand-derived answers for the tricky rules.

All names, ids and values below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stewardry.operators import clean, load, panel, profile, validate
from stewardry.sources.tables import FOREST_AREA, HR_RAW, LAND_AREA, REGIONS

AS_OF = "2026-07-01 00:00:00"


def hr_rows(spark, rows):
    """Raw employee rows from dicts; unspecified columns are NULL, extracted_at is fixed."""
    names = [f.name for f in HR_RAW.fields]
    base = {"extracted_at": dt.datetime(2026, 1, 5)}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], HR_RAW)


def valid_employee(**kw):
    row = dict(
        employee_id="EMP0000000001",
        full_name="Ann Lee",
        department="Sales",
        job_title="Analyst",
        hire_date=dt.date(2020, 1, 1),
        performance_rating="Meets",
        experience_years=3,
        status="Active",
        work_mode="Remote",
        salary=50000,
        year=2020,
        country="Fermo",
        city="Selhaje",
        age=30,
        job_level="Mid",
    )
    row.update(kw)
    return row


def test_null_rates_keep_null_for_complete_columns(spark):
    df = spark.createDataFrame([(None, 1), (1, 1), (2, 1), (3, 1)], "a int, b int")
    row = profile.profile_null_rates(df, [("a", "pa"), ("b", "pb")]).first()
    assert row["pa"] == 25.0 and row["pb"] is None
    row0 = profile.profile_null_rates(df, [("b", "pb")], zero_if_none=True).first()
    assert row0["pb"] == 0.0


def test_value_counts_fold_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("IT",), ("it ",), (" IT",), (None,)], "department string")
    got = {(r["value"], r["n"]) for r in profile.profile_value_counts(df, ["department"]).collect()}
    assert got == {("IT", 2), (" IT", 1), (None, 1)}


def test_numeric_profile_mean_and_interpolated_median(spark):
    df = spark.createDataFrame([(1, 30, 2), (2, 40, 3), (None, None, None)], "salary int, age int, experience_years int")
    row = profile.profile_numeric(df).first()
    assert row["avg_salary"] == 1.5 and row["median_salary"] == 1.5
    empty = spark.createDataFrame([], "salary int, age int, experience_years int")
    assert profile.profile_numeric(empty).count() == 0


def test_null_ids_are_duplicates_but_null_names_are_not_shared(spark):
    df = hr_rows(spark, [{"employee_id": None, "full_name": None}, {"employee_id": None, "full_name": None}])
    dups = validate.find_duplicate_keys(df).collect()
    assert [(r["employee_id"], r["occurrences"]) for r in dups] == [(None, 2)]
    assert validate.find_shared_values(df).count() == 0


def test_impossible_experience_three_valued(spark):
    df = hr_rows(
        spark,
        [
            {"employee_id": "a", "age": 30, "experience_years": 12},
            {"employee_id": "b", "age": 30, "experience_years": 13},
            {"employee_id": "c", "age": 17, "experience_years": None},
            {"employee_id": "d", "age": None, "experience_years": 5},
        ],
    )
    assert sorted(r["employee_id"] for r in validate.find_impossible_experience(df).collect()) == ["b", "c"]


def test_keyword_conflict_matches_substrings(spark):
    df = hr_rows(spark, [{"employee_id": "a", "job_level": "junior", "job_title": "MVP Coach"}])
    assert validate.find_keyword_conflicts(df).count() == 1


def test_zscore_needs_enough_rows(spark):
    ten = [{"employee_id": f"e{i}", "job_level": "Mid", "salary": 100} for i in range(10)]
    df = hr_rows(spark, ten + [{"employee_id": "big", "job_level": "Mid", "salary": 1200}])
    rows = validate.find_zscore_outliers(df).collect()
    assert [(r["employee_id"], r["mean_sal"], r["z_score"]) for r in rows] == [("big", 200.0, 3.02)]
    nine = hr_rows(spark, ten[:9] + [{"employee_id": "big", "job_level": "Mid", "salary": 1200}])
    assert validate.find_zscore_outliers(nine).count() == 0
    constant = hr_rows(spark, ten)
    assert validate.find_zscore_outliers(constant).count() == 0


def test_iterative_outliers_first_pass_equals_single_pass(spark):
    rows = [{"employee_id": f"e{i}", "job_level": "Mid", "salary": 100 + i} for i in range(30)]
    rows += [{"employee_id": "x1", "job_level": "Mid", "salary": 5000}, {"employee_id": "x2", "job_level": "Mid", "salary": 400}]
    df = hr_rows(spark, rows)
    flagged = validate.find_outliers_iterative(df).collect()
    first = {r["employee_id"] for r in flagged if r["pass"] == 1}
    single = {r["employee_id"] for r in validate.find_zscore_outliers(df).collect()}
    assert first == single == {"x1"}
    assert {r["employee_id"] for r in flagged if r["pass"] == 2} == {"x2"}


def test_completed_years_leap_day_and_future(spark):
    df = hr_rows(
        spark,
        [
            {"employee_id": "a", "hire_date": dt.date(2020, 2, 29)},
            {"employee_id": "b", "hire_date": dt.date(2020, 3, 1)},
            {"employee_id": "c", "hire_date": dt.date(2021, 3, 1)},
            {"employee_id": "d", "hire_date": None, "experience_years": 7},
        ],
    )
    out = {r["employee_id"]: r["experience_years"] for r in clean.completed_years(df, "2021-02-28 00:00:00").collect()}
    assert out == {"a": 1, "b": 0, "c": -1, "d": 7}


@pytest.mark.parametrize("value", [None, 40000])
def test_checked_smallint_fails_the_job(spark, value):
    df = spark.createDataFrame([(value,)], "experience_years int")
    with pytest.raises(Exception):
        clean.cast_checked(df, "experience_years").collect()


NAMES = [
    ("Prof. Dr. Ann Lee", "Dr. Ann Lee", "Dr. Ann Lee", "Ann Lee", 2),
    ("Missy Cole", "Missy Cole", "Cole", "Missy Cole", 0),
    ("Dre Young", "Dre Young", "Young", "Dre Young", 0),
    (" Dr. Ann Lee", "Ann Lee", "Dr. Ann Lee", "Ann Lee", 1),
    ("  Bo Ek ", "Bo Ek", "Bo Ek", "Bo Ek", 1),
    ("Univ.Prof. Bo Ek", "Bo Ek", "Bo Ek", "Bo Ek", 1),
    ("Mrs\tKim", "Kim", "Kim", "Kim", 1),
    ("Dr.", "Dr.", "Dr.", "Dr.", 0),
    (None, None, None, None, 0),
]


@pytest.mark.parametrize("raw,strict,as_written,fixpoint,removed", NAMES)
def test_honorifics(spark, raw, strict, as_written, fixpoint, removed):
    df = spark.createDataFrame([(raw,)], "full_name string")
    assert clean.strip_honorifics(df).first()[0] == strict
    assert clean.strip_honorifics(df, strict=False).first()[0] == as_written
    row = clean.strip_honorifics_fixpoint(df).first()
    assert (row["full_name"], row["removed"]) == (fixpoint, removed)
    again = clean.strip_honorifics(clean.strip_honorifics_fixpoint(df).drop("removed")).first()[0]
    assert again == fixpoint


@pytest.mark.parametrize(
    "raw,strict,as_written",
    [
        ("Ann Lee MBA", "Ann Lee", "Ann Lee MBA"),
        ("Tom JonesII", "Tom JonesII", "Tom Jone"),
        ("Bo Ek III", "Bo Ek", "Bo Ek III"),
        ("Al Sims Jr.", "Al Sims", "Al Sims Jr."),
        ("Cy Bass B.Sc.", "Cy Bass", "Cy Bass B.Sc."),
            ("Di OssB.Sc.", "Di OssB.Sc.", "Di O"),
        ("Ed Fox MBA ", "Ed Fox", "Ed Fox MBA"),
        (None, None, None),
    ],
)
def test_suffixes(spark, raw, strict, as_written):
    df = spark.createDataFrame([(raw,)], "full_name string")
    assert clean.strip_suffixes(df).first()[0] == strict
    assert clean.strip_suffixes(df, strict=False).first()[0] == as_written


def test_normalize_trims_spaces_not_tabs_and_is_idempotent(spark):
    df = hr_rows(spark, [{"full_name": "  Ann  Lee ", "department": "\tRØSÁST  ", "country": " Fermo"}])
    once = clean.normalize_text(df)
    row = once.first()
    assert (row["full_name"], row["department"], row["country"]) == ("Ann  Lee", "\trøsást", "fermo")
    assert clean.normalize_text(once).collect() == once.collect()


def test_fill_defaults_is_idempotent(spark):
    df = hr_rows(spark, [{"salary": None, "performance_rating": None}, {"salary": 5, "performance_rating": " "}])
    once = clean.fill_defaults(df)
    assert [(r["salary"], r["performance_rating"]) for r in once.collect()] == [(0, "Unknown"), (5, " ")]
    assert clean.fill_defaults(once).collect() == once.collect()


def test_reasons_and_exclusion_by_id(spark):
    df = hr_rows(
        spark,
        [
            valid_employee(employee_id="A", job_level="Junior", job_title="CFO"),
            valid_employee(employee_id="B", job_level="Junior", job_title="CFO", salary=None),
            valid_employee(employee_id="C", performance_rating=None),
            valid_employee(employee_id="D"),
            valid_employee(employee_id="D", salary=-1),
            valid_employee(employee_id=None, salary=-1),
        ],
    )
    staged = clean.stage_employees(df, AS_OF)
    quarantine = load.quarantine_rows(staged, AS_OF)
    reasons = {r["employee_id"]: r["error_reason"] for r in quarantine.collect()}
    assert reasons == {
        "B": "invalid_salary; check position and level",
        "C": "invalid_performance_rating; ",
        "D": "invalid_salary; ",
        None: "invalid_salary; ",
    }
    assert sorted(r["quarantine_id"] for r in quarantine.collect()) == [1, 2, 3, 4]
    accepted = load.accepted_rows(staged, quarantine)
    assert sorted((r["employee_id"] or "") for r in accepted.collect()) == ["", "A"]


def test_repeated_valid_ids_break_the_key(spark):
    df = hr_rows(spark, [valid_employee(), valid_employee()])
    staged = clean.stage_employees(df, AS_OF)
    accepted = load.exclude_quarantined(staged, load.quarantine_rows(staged, AS_OF)).select(*load.CLEAN_COLUMNS)
    report = {(r["rule"], r["column_name"]): r["violations"] for r in load.check_contract(accepted, load.CLEAN_CONTRACT).collect()}
    assert report[("primary_key", "employee_id")] == 2
    assert not load.contract_holds(load.check_contract(accepted, load.CLEAN_CONTRACT))


def test_location_ids_follow_sort_order(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "y"), ("a", "x"), ("a", "x")], "country string, city string")
    got = [tuple(r) for r in load.build_location_dimension(df).orderBy("location_id").collect()]
    assert got == [(1, "a", "x"), (2, "a", "y"), (3, "b", "x")]


def _panel(spark, forest, land, regions=()):
    return (
        spark.createDataFrame(forest, FOREST_AREA),
        spark.createDataFrame(land, LAND_AREA),
        spark.createDataFrame(list(regions), REGIONS),
    )


def test_world_loss_and_nearest_land_below(spark):
    forest, land, _ = _panel(
        spark,
        [("WLD", "World", 1990, 1000.0), ("WLD", "World", 2016, 900.0)],
        [("A", "Aa", 2016, 30.0), ("B", "Bb", 2016, 38.0), ("C", "Cc", 2016, 40.0), ("D", "Dd", 2016, 30.0)],
    )
    loss = panel.period_loss(forest, 1990, 2016).first()
    assert (loss["total_loss"], loss["percent_loss"]) == (100.0, 10.0)
    near = panel.nearest_below_loss(forest, land, 1990, 2016).collect()
    assert [r["country_code"] for r in near] == ["B"]


def test_region_share_is_a_ratio_of_sums(spark):
    km = 100 / 2.59
    forest, land, regions = _panel(
        spark,
        [("A", "Aa", 2016, 50.0), ("B", "Bb", 2016, None), ("A", "Aa", 1990, 50.0)],
        [("A", "Aa", 2016, km), ("B", "Bb", 2016, km), ("A", "Aa", 1990, km)],
        [("A", "Aa", "North", "High income"), ("B", "Bb", "North", None), ("WLD", "World", "World", None)],
    )
    row = panel.group_share(forest, land, regions).first()
    assert (row["region"], row["forest_percent_1990"], row["forest_percent_2016"]) == ("North", 50.0, 25.0)


def test_gain_rank_ties_and_nulls(spark):
    forest, _, _ = _panel(
        spark,
        [
            ("A", "Aa", 1990, 0.0), ("A", "Aa", 2016, 10.0),
            ("B", "Bb", 1990, 0.0), ("B", "Bb", 2016, 10.0),
            ("C", "Cc", 1990, 10.0), ("C", "Cc", 2016, 5.0),
            ("D", "Dd", 1990, None), ("D", "Dd", 2016, 5.0),
        ],
        [],
    )
    got = {r["country_name"]: r["forest_rank"] for r in panel.rank_absolute_gain(forest).collect()}
    assert got == {"Aa": 1, "Bb": 1, "Cc": 3, "Dd": 4}


def test_loss_rank_drops_unmatched_and_zero_start(spark):
    forest, _, regions = _panel(
        spark,
        [
            ("A", "Aa", 1990, 100.0), ("A", "Aa", 2016, 10.0),
            ("B", "Bb", 1990, 100.0), ("B", "Bb", 2016, 50.0),
            ("C", "Cc", 1990, 0.0), ("C", "Cc", 2016, 5.0),
        ],
        [],
        [("B", "Bb", "North", None), ("C", "Cc", "North", None)],
    )
    got = {r["country_name"]: r["forest_rank"] for r in panel.rank_absolute_loss(forest, regions).collect()}
    assert got == {"Bb": 1, "Cc": 2}
    pct = {r["country_name"] for r in panel.rank_percent_loss(forest, regions).collect()}
    assert pct == {"Bb"}


def test_bands_use_rounded_share_and_count_world(spark):
    forest, land, _ = _panel(
        spark,
        [("A", "Aa", 2016, 25.004 * 25.9), ("B", "Bb", 2016, 25.006 * 25.9), ("C", "Cc", 2016, 75 * 25.9),
         ("D", "Dd", 2016, 120 * 25.9), ("WLD", "World", 2016, 31 * 25.9)],
        [(c, n, 2016, 1000.0) for c, n in [("A", "Aa"), ("B", "Bb"), ("C", "Cc"), ("D", "Dd"), ("WLD", "World")]],
    )
    got = {r["quartile"]: r["country_count"] for r in panel.band_counts(forest, land).collect()}
    assert got == {"Quartile 1": 1, "Quartile 2": 2, "Quartile 3": 1, "Quartile 4": 1}


def test_levels_use_unrounded_share_and_inclusive_medium(spark):
    shares = [19.999, 20, 50, 50.001]
    names = ["Aa", "Bb", "Cc", "Dd"]
    forest, land, _ = _panel(
        spark,
        [(n, n, 2016, s * 25.9) for n, s in zip(names, shares)],
        [(n, n, 2016, 1000.0) for n in names],
    )
    got = {r["forestation_level"]: (r["country_count_1990"], r["country_count_2016"]) for r in panel.band_crosstab(forest, land).collect()}
    assert got == {"Low": (0, 1), "Medium": (0, 2), "High": (0, 1)}


def test_top_per_group_keeps_ties(spark):
    forest, _, regions = _panel(
        spark,
        [("A", "Aa", 2016, 9.0), ("B", "Bb", 2016, 9.0), ("C", "Cc", 2016, 3.0)],
        [],
        [("A", "Aa", "North", None), ("B", "Bb", "North", None), ("C", "Cc", "North", None)],
    )
    got = sorted(r["country_name"] for r in panel.top_per_group(forest, regions, [2016]).collect())
    assert got == ["Aa", "Bb"]


def test_keyed_contract_check_equals_one_check_per_table(spark):
    # Repeated, NULL and over-long keys; a view that holds only some rows.
    rows = [
        ("a", "x" * 60, 1, None),
        ("a", "ok", 2, 5),
        (None, "ok", 3, 5),
        (None, None, None, 7),
        ("b", "ok", 40000, 1),
        ("c", "ok", 4, None),
        ("d" * 51, "ok", 5, 2),
    ]
    frame = spark.createDataFrame(rows, "k string, name string, n int, g int")
    wide = load.Contract(table="wide", not_null=["k", "name", "n"], max_length={"k": 50, "name": 50}, smallint=["n"], primary_key="k")
    part = load.Contract(table="part", not_null=["k", "grp"], max_length={"k": 50}, primary_key="k")
    fused = load.check_contracts_by_key(
        frame,
        [
            load.KeyedView(wide),
            load.KeyedView(part, rows=F.col("g").isNotNull(), columns={"grp": F.col("g") * 2}),
        ],
    )
    separate = load.check_contract(frame, wide).unionByName(
        load.check_contract(frame.where(F.col("g").isNotNull()).withColumn("grp", F.col("g") * 2), part)
    )
    assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, separate.collect()))
    by_rule = {(r["table_name"], r["rule"]): r["violations"] for r in fused.collect() if r["column_name"] == "k"}
    assert by_rule[("wide", "primary_key")] == 4 and by_rule[("part", "primary_key")] == 2
