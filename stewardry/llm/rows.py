"""Carrying whole rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A column by its literal name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def pack(docs: DataFrame, **named: Column | str) -> DataFrame:
    """The named columns beside ``row``, a struct of everything else that ``docs`` has.

    Operators work on the names they chose themselves, so that a column of the input can't clash
    with one of theirs. Columns that are named here by a string aren't kept in ``row`` as well.
    """
    taken = {c for c in named.values() if isinstance(c, str)}
    rest = [column(c) for c in docs.columns if c not in taken]
    chosen = [(column(c) if isinstance(c, str) else c).alias(name) for name, c in named.items()]
    return docs.select(*chosen, F.struct(F.lit(True).alias("_"), *rest).alias("row"))


def unpack(packed: DataFrame, like: list[str], back: dict[str, Column], **added: Column) -> DataFrame:
    """Columns in the order of ``like``, those in ``back`` replaced, then the added ones.

    An added column takes the place of an input column of the same name, in either letter case.
    """
    new = {name.lower() for name in added}
    old = [back[c].alias(c) if c in back else F.col("row").getField(c).alias(c) for c in like if c.lower() not in new]
    return packed.select(*old, *(c.alias(name) for name, c in added.items()))


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(column(text_col)))).first()[0] or 0


def parts_for(spark: SparkSession, total: int, most_bytes: int = 64 << 20) -> int:
    """How many parts to divide work on so many bytes of text into: the shuffle partitions, or more if these were too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // most_bytes))
