"""Hiding rows in groups that are large enough for nobody to stand out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardry.sources.publish import materialize


def hide_small_groups(rows: DataFrame, kept: Sequence[str], given_up: Sequence[str], k: int) -> DataFrame:
    """``rows`` without the details that fewer than ``k`` of them share, and ``lost``, how many details each one lost.

    Rows whose values in all the columns are shared by fewer than ``k`` lose the first column of ``given_up`` (it
    becomes NULL); those that are still fewer than ``k`` among themselves lose the next one too, and so on. Rows that are
    too few even then have ``lost = len(given_up) + 1``: leave them out. NULL equals NULL.

    Only the sizes of the groups are compared, one row each, so a group may hold any share of the rows.
    """
    columns = [*kept, *given_up]
    groups = rows.groupBy(*columns).agg(F.count("*").alias("__size")).withColumn("lost", F.lit(0))
    for step in range(len(given_up) + 1):
        here = F.col("lost") == step
        alike = F.sum(F.when(here, F.col("__size"))).over(Window.partitionBy(*kept, *given_up[step:]))
        groups = groups.withColumn("lost", F.when(here & (alike < k), step + 1).otherwise(F.col("lost")))
    groups = materialize(groups.select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(columns)], "lost"))
    found = rows.join(groups, [F.col(c).eqNullSafe(F.col(f"__{i}")) for i, c in enumerate(columns)])
    hidden = {c: F.when(F.col("lost") <= i, F.col(c)) for i, c in enumerate(given_up)}
    return found.withColumns(hidden).drop(*[f"__{i}" for i in range(len(columns))])
