"""Finding rows that share a key, and the groups that links between ids form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.operators.keys import split_by_key
from stewardry.sources.publish import materialize


def sharing_a_key(rows: DataFrame, key: str = "key") -> DataFrame:
    """The rows whose key occurs more than once, with ``sharers``, the number of its rows.

    Keys are counted first, so that only the shared ones meet their rows again, and few of the other rows
    are moved for it. The counts are stored before the join, so that Spark knows their size and can split
    a hot key.
    """
    shared = materialize(rows.groupBy(key).agg(F.count("*").alias("sharers")).where("sharers > 1"))
    return split_by_key(rows, shared, key)[0].join(shared, key)


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); a component is named by its smallest id.

    Each step points every id and its larger neighbours to the smallest id they know of, which
    shortens paths by more than half; it ends when a step changes nothing. Links are only ever
    aggregated and joined, so an id may have any number of them. Links whose two ids have no other are
    components already and take no part in the steps.
    """
    every = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    ends = every.select(F.col("a").alias("id")).union(every.select("b"))
    busy = materialize(ends.groupBy("id").count().where("count > 1").select("id"))
    held, single = split_by_key(every, busy.withColumnRenamed("id", "a"), "a")
    also, single = split_by_key(single, busy.withColumnRenamed("id", "b"), "b")
    links, single = materialize(held.union(also)), materialize(single)
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.first("a")).alias("to"))
        larger = links.select(F.col("b").alias("at"), F.col("a").alias("id")).join(least, "at").select("id", "to")
        own = least.select(F.col("at").alias("id"), "to")
        stars = larger.union(own).where("id > to").distinct()
        smallest = stars.groupBy(F.col("id").alias("at")).agg(F.min("to").alias("least"))
        moved = stars.join(smallest, stars["id"] == smallest["at"])
        links = materialize(
            moved.select(F.col("id").alias("a"), F.col("least").alias("b"))
            .union(moved.select(F.col("to").alias("a"), F.col("least").alias("b")).where("a > b"))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(links.select("b", "b").distinct())
    return found.union(single).union(single.select("b", "b"))
