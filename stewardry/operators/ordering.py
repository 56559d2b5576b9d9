"""Global ranks and dense ids without a single-partition window.

A window with no partition runs in one task. Here the rows are divided by range of their sort key,
sorted within each range and stored together with their place in it. A running total over the sizes
of the ranges, one row each, turns these places into global positions. There are as many ranges as
the session has shuffle partitions, so the work of each task doesn't grow with the data as long as
that setting follows it.

Ranks are taken over the distinct keys with their row counts, so a key shared by a large share of
the rows never lands in one task; row numbers can likewise spread a large group of equal keys over
several ranges (``split_copies``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.sources.publish import materialize

RANGE, PLACE = "__range", "__place"
_COPY_ID = "__copy_id"
_PLACE_BITS = 33  # how many low bits of a monotonically increasing id count the rows of a partition


@dataclass(frozen=True)
class Key:
    """One sort key: column name, direction and NULL placement."""

    name: str
    descending: bool = False
    nulls_first: bool | None = None  # default: NULLs first ascending, last descending

    @property
    def nulls_before(self) -> bool:
        if self.nulls_first is None:
            return not self.descending
        return self.nulls_first

    def sort_expr(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_before else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_before else c.asc_nulls_last()


def keys_of(order: Sequence[str | Key]) -> list[Key]:
    return [k if isinstance(k, Key) else Key(k) for k in order]


def store_in_order(df: DataFrame, keys: Sequence[Key], ranges: int | None = None) -> DataFrame:
    """The stored rows with ``__range``, which ascends with the key, and ``__place``, from 0 within it.

    Rows with equal keys share a range. They are stored before anything reads their places, as
    another run of the same division could cut the ranges elsewhere.
    """
    order = [k.sort_expr() for k in keys]
    divided = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    stored = materialize(divided.sortWithinPartitions(*order).withColumn(PLACE, F.monotonically_increasing_id()))
    return stored.withColumns(
        {RANGE: F.shiftright(PLACE, _PLACE_BITS), PLACE: F.col(PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))}
    )


def _add_offsets(rows: DataFrame, out: str, size: Column) -> DataFrame:
    """Add the total ``size`` of all earlier ranges to ``out``."""
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(RANGE).agg(size.alias("__size"))
    offsets = offsets.select(RANGE, F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"))
    # One row per shuffle partition, so the broadcast is small at any scale.
    placed = rows.join(F.broadcast(offsets), RANGE)
    return placed.withColumn(out, (F.col(out) + F.col("__offset")).cast("long")).drop(RANGE, PLACE, "__offset")


def add_order_index(
    df: DataFrame,
    order: Sequence[str | Key],
    out: str,
    method: str = "row_number",
    ranges: int | None = None,
    split_copies: bool = False,
) -> DataFrame:
    """Add ``out``: a global ``row_number`` (1..n) or ``rank`` (ties share, gaps follow).

    Equivalent to ``F.row_number()`` / ``F.rank()`` over ``Window.orderBy(order)`` without
    collapsing the data into one partition. ``row_number`` is deterministic when the order
    keys are unique; rows with equal keys may be numbered in either order.

    ``rank`` is computed over the distinct keys, each weighted by its row count (combined
    map-side, so a key held by a third of the rows is one row there): a key's rank is one more
    than the rows before it. The ranks join back to the rows on the keys, NULL matching NULL;
    the join is a broadcast when the distinct keys are few, and otherwise a shuffle join whose
    hot keys adaptive execution splits.

    With ``split_copies`` (``row_number`` only), a row id taken from the input partitions is the
    last sort key, so a large group of rows with equal keys is cut into several ranges instead
    of being sorted by one task. The id is a pure function of the input's partitioning, so the
    input must be a narrow derivation of a file scan (no shuffle before this call); a lost task
    then recomputes the same ids.

    ``ranges`` is the number of tasks to divide the keys over, by default that of shuffle partitions.
    """
    keys = keys_of(order)
    if method == "rank":
        if split_copies:
            raise ValueError("split_copies applies to row_number only: ties of a rank must share it")
        names = [k.name for k in keys]
        df = materialize(df)  # ranks join back on their keys, so a key must not be computed twice
        counted = store_in_order(df.groupBy(*names).agg(F.count(F.lit(1)).alias("__key_rows")), keys, ranges)
        before = Window.partitionBy(RANGE).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
        counted = counted.withColumn(out, F.coalesce(F.sum("__key_rows").over(before), F.lit(0)) + 1)
        ranks = _add_offsets(counted, out, F.sum("__key_rows"))
        ranks = materialize(ranks.select(*[F.col(c).alias(f"__key{i}") for i, c in enumerate(names)], out))
        cond = [F.col(c).eqNullSafe(F.col(f"__key{i}")) for i, c in enumerate(names)]
        return df.join(ranks, cond, "inner").drop(*[f"__key{i}" for i in range(len(names))])
    if method != "row_number":
        raise ValueError(f"unknown method {method!r}")
    if split_copies:
        df = df.withColumn(_COPY_ID, F.monotonically_increasing_id())
        keys = [*keys, Key(_COPY_ID)]
    placed = store_in_order(df, keys, ranges).withColumn(out, F.col(PLACE) + 1)
    return _add_offsets(placed, out, F.count(F.lit(1))).drop(_COPY_ID)


def dense_ids(
    df: DataFrame, order: Sequence[str | Key], out: str, ranges: int | None = None, split_copies: bool = False
) -> DataFrame:
    """Ids 1..n in the given order, for surrogate keys; ``out`` comes first.

    ``split_copies`` spreads rows with equal keys over ranges (see :func:`add_order_index`).
    """
    return add_order_index(df, order, out, ranges=ranges, split_copies=split_copies).select(out, *df.columns)
