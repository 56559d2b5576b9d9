"""Rows are set apart by key without moving the others, and what builds on that keeps its results."""

from pyspark.sql import functions as F

from stewardry.operators import load, validate
from stewardry.operators.keys import exclude_keys, split_by_key
from stewardry.operators.links import components
from stewardry.sources.publish import materialize


def test_only_rows_that_may_hold_a_key_are_set_apart(spark):
    rows = materialize(spark.range(20000).select(F.when(F.col("id") > 0, F.concat(F.lit("key "), "id")).alias("key"), "id"))
    keys = materialize(rows.where("id % 100 = 1").select("key"))
    held, clear = split_by_key(rows, keys, "key")
    assert held.count() + clear.count() == 20000
    assert 200 <= held.count() < 2500
    assert clear.where("id % 100 = 1").isEmpty() and clear.where("key is null").count() == 1
    assert {r["id"] for r in exclude_keys(rows, keys, "key").collect()} == {i for i in range(20000) if i % 100 != 1}


def test_no_keys_exclude_nothing(spark):
    rows = spark.range(10).select(F.col("id").cast("string").alias("key"))
    assert exclude_keys(rows, materialize(rows.where("key = 'none'")), "key").count() == 10


def test_a_rejected_row_takes_its_twins_along_but_not_rows_without_an_id(spark):
    rows = [("a", 0), ("a", 5), ("b", 5), ("b", 5), ("c", 0), (None, 0), (None, 5)]
    raw = spark.createDataFrame(rows, "employee_id string, salary int").withColumns(
        {"performance_rating": F.lit("good"), "experience_years": F.lit(1), "job_title": F.lit("buyer"), "job_level": F.lit("mid")}
    )
    kept = load.accept_staged(raw, lambda staged: staged, materialize(raw.where(load.rejected())))
    assert sorted((r["employee_id"] or "", r["salary"]) for r in kept.collect()) == [("", 0), ("", 5), ("b", 5), ("b", 5)]


def test_ids_of_rejected_rows_are_looked_up_among_few_others(spark):
    raw = materialize(spark.range(5000).selectExpr(
        "concat('e', id div 2) employee_id", "if(id = 7, 0, 5) salary", "'good' performance_rating", "1 experience_years", "'buyer' job_title", "'mid' job_level"
    ))
    staged = []
    kept = load.accept_staged(raw, lambda rows: (staged.append(rows.count()), rows)[1], materialize(raw.where(load.rejected())))
    assert kept.count() == 4998 and kept.where("employee_id = 'e3'").isEmpty()
    assert min(staged) < 1000


def test_shared_names_move_few_rows_with_a_name_of_their_own(spark):
    """The join on the name reads the marks of shared names first."""
    names = ["Ann", "ann ", "Bo", None, None, *(f"own {i}" for i in range(50))]
    rows = materialize(spark.createDataFrame([(n,) for n in names], "full_name string"))
    found = validate.find_shared_values(rows)
    assert sorted(tuple(r) for r in found.collect()) == [("Ann", 2), ("ann ", 2)]
    assert "__words" in found._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_without_other_links_are_components(spark):
    links = [("a", "z"), ("b", "c"), ("c", "d"), ("e", "d"), ("g", "f"), ("h", "h")]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {"a": "a", "z": "a", "b": "b", "c": "b", "d": "b", "e": "b", "f": "f", "g": "f"}
