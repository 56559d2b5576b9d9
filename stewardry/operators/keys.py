"""Setting apart the rows that hold one of many keys, without moving the others.

A join on a key that is too large to broadcast moves every row, even if few rows have a partner. One bit
for the hash of each key takes little room, so it can be broadcast; rows without it stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key; one in so many of the other rows is taken for a holder.
_BITS = 16
#: Bits that are broadcast, at most (32 MB). Beyond that more rows are taken for holders.
_MOST_BITS = 1 << 28
#: Words of 64 bits that travel as one row.
_WORDS = 64


def split_by_key(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys``, and those whose key surely isn't, such as NULL.

    ``keys`` is a stored table. Each of the two reads ``rows`` anew, so these should be a cheap derivation
    of a file scan; what is costly for a row is better done with the result.
    """
    size = max(min(keys.count() * _BITS, _MOST_BITS), 1)
    place = F.pmod(F.xxhash64(key), F.lit(size))
    bit = F.expr("shiftleft(1L, cast(__place & 63 as int))")
    block, word = F.shiftright("__place", 12).alias("__block"), F.shiftright("__place", 6).bitwiseAND(F.lit(_WORDS - 1)).cast("int")
    words = keys.select(place.alias("__place")).groupBy(block, word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    found = words.groupBy("__block").agg(F.map_from_entries(F.collect_list(F.struct("__word", "__bits"))).alias("__found"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(_WORDS - 1)), lambda i: F.coalesce(F.try_element_at("__found", i), F.lit(0).cast("bigint")))
    blocks = found.select("__block", dense.alias("__words"))
    marked = rows.withColumn("__place", place).withColumn("__block", block).join(F.broadcast(blocks), "__block", "left")
    held = F.col(key).isNotNull() & F.coalesce(F.col("__words")[word].bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(held).select(*rows.columns), marked.where(~held).select(*rows.columns)


def exclude_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` isn't among the stored ``keys``; NULL never is."""
    held, clear = split_by_key(rows, keys, key)
    return clear.unionByName(held.join(keys, key, "left_anti"))
