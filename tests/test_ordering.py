"""The global rank and row number over key ranges equal a plain window, whatever the ranges."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stewardry.operators.ordering import RANGE, Key, add_order_index, dense_ids, store_in_order


def _data(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = None if rnd.random() < 0.05 else rnd.choice(["x", "y", "z", "Ä", "a b"])
        b = None if rnd.random() < 0.05 else round(rnd.uniform(-5, 5), 1)
        rows.append((i, a, b))
    return spark.createDataFrame(rows, "id int, a string, b double")


ORDERS = [
    [Key("b")],
    [Key("b", descending=True, nulls_first=False)],
    [Key("a"), Key("b", descending=True)],
    [Key("a", nulls_first=False), Key("b", nulls_first=False)],
]


@pytest.mark.parametrize("order", ORDERS)
def test_rank_equals_plain_window(spark, order):
    df = _data(spark)
    plain = df.withColumn("r", F.rank().over(Window.orderBy(*[k.sort_expr() for k in order])))
    ranged = add_order_index(df, order, "r", "rank", ranges=15)
    want = {r["id"]: r["r"] for r in plain.collect()}
    got = {r["id"]: r["r"] for r in ranged.collect()}
    assert got == want


def test_dense_ids_are_one_to_n_in_order(spark):
    df = _data(spark).select("a", "b").distinct()
    ids = dense_ids(df, ["a", "b"], "k", ranges=12)
    rows = ids.orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(1, len(rows) + 1))
    plain = [tuple(r) for r in df.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()).collect()]
    assert [(r["a"], r["b"]) for r in rows] == plain


def test_result_does_not_depend_on_partitioning(spark):
    df = _data(spark)
    one = add_order_index(df.repartition(1), [Key("b")], "r", "rank")
    many = add_order_index(df.repartition(13, "a"), [Key("b")], "r", "rank")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_number_of_ranges_does_not_change_the_rank(spark):
    df = _data(spark)
    one, many, too_many = (
        {r["id"]: r["r"] for r in add_order_index(df, [Key("b")], "r", "rank", ranges=n).collect()} for n in (1, 7, 300)
    )
    assert one == many == too_many


def test_no_single_partition_window_in_plan(spark):
    df = _data(spark)
    for method in ("rank", "row_number"):
        plan = add_order_index(df, [Key("b")], "r", method)._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_copies_are_spread_over_ranges_and_numbered_once(spark):
    hot = [("hot", 1.0)] * 2000
    rest = [(f"k{i:03d}", float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(hot + rest, "a string, b double").repartition(5)
    keys = [Key("a"), Key("b")]
    ids = dense_ids(df, keys, "k", ranges=25, split_copies=True)
    rows = ids.orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(r["a"], r["b"]) for r in rows] == sorted(hot + rest)
    tagged = df.withColumn("copy", F.monotonically_increasing_id())
    stored = store_in_order(tagged, [*keys, Key("copy")], ranges=25)
    assert stored.where("a = 'hot'").select(RANGE).distinct().count() >= 10


def test_order_index_of_no_rows(spark):
    none = _data(spark).where("id < 0")
    assert add_order_index(none, [Key("b")], "r", "rank").collect() == []
    assert dense_ids(none, ["b"], "k").collect() == []


def test_split_copies_refuses_rank(spark):
    with pytest.raises(ValueError):
        add_order_index(_data(spark), [Key("b")], "r", "rank", split_copies=True)


def test_rank_with_a_hot_key_equals_plain_window(spark):
    rnd = random.Random(11)
    rows = [(i, None if i % 3 == 0 else (7.0 if i % 3 == 1 else round(rnd.uniform(-5, 5), 1))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, b double")
    for order in ([Key("b")], [Key("b", descending=True, nulls_first=False)]):
        plain = df.withColumn("r", F.rank().over(Window.orderBy(*[k.sort_expr() for k in order])))
        ranged = add_order_index(df, order, "r", "rank", ranges=40)
        assert {r["id"]: r["r"] for r in ranged.collect()} == {r["id"]: r["r"] for r in plain.collect()}
