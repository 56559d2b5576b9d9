"""Histories of keyed records: dated versions, and flows between neighbouring snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.operators.latest import newest_record, split_repeated


def distinct_records(records: DataFrame, key: str, time_col: str) -> DataFrame:
    """One record per key and time: the smallest, comparing columns in their order, NULL first."""
    first = records.groupBy(F.col(key).alias("__key"), F.col(time_col).alias("__time")).agg(F.min(F.struct(*records.columns)).alias("__row"))
    return first.select("__row.*")


def newest_by_month(stored: DataFrame, key: str, time_col: str) -> DataFrame:
    """The newest record of each key and month, with ``from_month``, its month, and ``to_month``, when another replaces it.

    Both are first days of months (UTC); the latter is NULL for the key's last record. So the newest records at the
    end of a month are those from that month or before, and to a later one. Ties are as in :func:`newest_record`.
    ``stored`` is a stored table; only records whose key has several are moved.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / F.lit(86400)).cast("int"))
    several, single = (rows.withColumn("from_month", F.trunc(day, "month")) for rows in split_repeated(stored, key))
    newest = newest_record(several.withColumn("__of", F.struct(key, "from_month")), "__of", time_col).drop("__of")
    following = F.lead("from_month").over(Window.partitionBy(key).orderBy("from_month"))
    return single.withColumn("to_month", F.lit(None).cast("date")).unionByName(newest.withColumn("to_month", following))


def dated_versions(records: DataFrame, key: str, time_col: str, tracked: Sequence[str]) -> DataFrame:
    """``version``, ``valid_from`` and ``valid_to`` of every stretch of records with the same ``tracked`` values.

    ``records`` has one row per key and time. A record opens a version if it is the first of its key or
    differs from the one before; NULL equals NULL. The last version has no end. One window by key serves
    all of it, so the records of a key have to fit into one task.
    """
    by_time = Window.partitionBy(key).orderBy(time_col)
    values = F.struct(*tracked)
    opens = records.withColumn("__before", F.lag(values).over(by_time)).where(~values.eqNullSafe(F.col("__before")))
    return opens.select(
        key,
        F.row_number().over(by_time).alias("version"),
        *tracked,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(by_time).alias("valid_to"),
    )


def group_movements(snapshots: DataFrame, key: str, time_col: str, group: str, counted: Column, amount: str) -> DataFrame:
    """Members of each group per snapshot: opening, joined, moved in, left, moved out, closing, and their total ``amount``.

    A row counts as a member if ``counted`` holds. Every key must have a row in each snapshot from its
    first one on. Each row tells what it adds to its own group and to the one it was in before, and one
    aggregate sums that up; so closing is always opening plus joined and moved in, less left and moved out.
    """
    by_time = Window.partitionBy(key).orderBy(time_col)
    rows = snapshots.select(key, time_col, group, F.coalesce(counted, F.lit(False)).alias("now"), F.col(amount).alias("__amount"))
    rows = rows.withColumns({"was": F.coalesce(F.lag("now").over(by_time), F.lit(False)), "before": F.lag(group).over(by_time)})
    now, was = F.col("now"), F.col("was")
    moved = now & was & ~F.col(group).eqNullSafe(F.col("before"))
    names = ["opening", "joined", "moved_in", "left_staff", "moved_out", "closing"]

    def part(where: str, here: Column, amount: Column, **counts: Column) -> Column:
        flags = [counts.get(name, F.lit(False)).cast("bigint").alias(name) for name in names]
        return F.when(here, F.struct(F.col(where).alias(group), *flags, amount.cast("bigint").alias("__amount")))

    own = part(group, now, F.col("__amount"), joined=now & ~was, moved_in=moved, closing=now)
    earlier = part("before", was, F.lit(0), opening=was, left_staff=was & ~now, moved_out=moved)
    parts = rows.select(time_col, F.explode(F.array(own, earlier)).alias("part")).where("part is not null").select(time_col, "part.*")
    return parts.groupBy(time_col, group).agg(*[F.sum(name).alias(name) for name in names], F.coalesce(F.sum("__amount"), F.lit(0)).alias("total"))


def follow_up(records: DataFrame, key: str, time_col: str, good: Column) -> DataFrame:
    """What became of each record that isn't ``good``: ``rejected_at``, ``corrected_at`` and ``published_at``.

    These are its own time, that of the key's next good record, and that of the last good one before it;
    the latter two are NULL where there is none. Records of one key and time count once, as rejected if
    any of them is. Each direction is one running window, so the times of a key have to fit into one task.
    """
    times = records.groupBy(key, time_col).agg(F.bool_or(good).alias("__good"), F.bool_and(good).alias("__all_good"))
    at = F.when(F.col("__good"), F.col(time_col))
    before = Window.partitionBy(key).orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(F.desc(time_col)).rowsBetween(Window.unboundedPreceding, -1)
    seen = times.withColumns({"published_at": F.max(at).over(before), "corrected_at": F.min(at).over(after)})
    return seen.where(~F.col("__all_good")).select(key, F.col(time_col).alias("rejected_at"), "corrected_at", "published_at")
