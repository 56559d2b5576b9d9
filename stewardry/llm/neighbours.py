"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard rotations with random signs turn each unit vector, and the signed axis it is then nearest
to names its bucket; each table has two rotations, so a pair of axes. A query looks into the buckets of
the pairs it is nearest to, and what it finds there is ranked by the exact cosine. How many these are
doesn't depend on the table, so a vector that is found stays found when others are added, unless nearer ones
take its place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stewardry.llm.rows import column
from stewardry.sources.publish import materialize

#: Axes of a rotation that name buckets, at most.
_AXES = 64
#: Pairs of vectors whose product is taken at once.
_PAIRS = 1 << 17
_CELLS = pa.list_(pa.struct([("cell", pa.int32()), ("seconds", pa.list_(pa.int16()))]))


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, in the next power of two dimensions."""
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(table)
    for _ in range(3):
        out *= random.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def signed_axes(vectors: np.ndarray, turn: int) -> np.ndarray:
    """How near each vector is to every signed axis; of long vectors, the first axes stand for all."""
    turned = rotate(vectors, turn)[:, :_AXES]
    return np.concatenate([turned, -turned], axis=1)


def nearest_pairs(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Codes of the ``probes`` pairs of signed axes that each vector is nearest to, in ascending order."""
    one, two = signed_axes(vectors, 2 * table), signed_axes(vectors, 2 * table + 1)
    if probes == 1:
        return (one.argmax(axis=1) * one.shape[1] + two.argmax(axis=1))[:, None]
    near = (one[:, :, None] + two[:, None, :]).reshape(len(one), -1)
    return np.sort(np.argpartition(-near, probes - 1, axis=1)[:, :probes], axis=1)


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, tables: int = 10, effort: float = 0.04, block: int = 4096
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found of all other vectors, by cosine, ties to the smaller id.

    Vectors that are null, all zero, or hold null or non-finite components take no part, nor do rows
    without an id. Rows that repeat an id count as one vector, the nearest of them. All vectors must have the
    same length. ``effort`` is the share of buckets that a query looks into. Buckets are
    compared in blocks of about ``block`` queries and ``block`` vectors, so a bucket may hold any number of either. A query that finds fewer than ``k`` others is compared with all.
    """

    def usable(frame: DataFrame) -> DataFrame:
        vector = column(vector_col)
        if frame.select(vector).schema[0].dataType != T.ArrayType(T.FloatType()):
            vector = vector.cast("array<double>")
        good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return frame.select(column(id_col).cast("bigint").alias("id"), vector.alias("vector")).where(good & F.col("id").isNotNull())

    def hashed(frame: DataFrame, effort: float | None) -> DataFrame:
        """Rows by ``cell``, a table's first axis, with the second axes of their buckets there; one bucket if no effort is given."""

        @F.arrow_udf("array<struct<cell:int,seconds:array<smallint>>>")
        def buckets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in columns:
                out = [pa.array([], _CELLS)]
                for at in range(0, len(rows), 64):
                    flat = np.stack(rows[at : at + 64].to_numpy(zero_copy_only=False)).astype(float)
                    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
                    axes = 2 * min(_AXES, 1 << max(flat.shape[1] - 1, 1).bit_length())
                    probes = math.ceil(min(effort, 1) * axes**2) if effort else 1
                    codes = np.concatenate([nearest_pairs(flat, t, probes) + t * axes**2 for t in range(tables)], axis=1)
                    cell = codes // axes
                    new = np.ones(cell.shape, bool)
                    new[:, 1:] = cell[:, 1:] != cell[:, :-1]
                    first = np.append(np.flatnonzero(new), codes.size).astype(np.int32)
                    seconds = pa.ListArray.from_arrays(pa.array(first), pa.array((codes % axes).ravel().astype(np.int16)))
                    fields = pa.StructArray.from_arrays([pa.array(cell[new].astype(np.int32)), seconds], names=["cell", "seconds"])
                    out.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(new.sum(axis=1))), pa.int32()), fields))
                yield pa.concat_arrays(out)

        # Stored, as the cells are counted before they are dealt out.
        stored = materialize(frame.withColumn("cells", buckets("vector")))
        return stored.select("id", "vector", F.inline("cells")).withColumnRenamed("cell", "bucket")

    def unit(rows: pa.Table) -> np.ndarray:
        flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
        flat = flat / np.abs(flat).max(axis=1, keepdims=True)
        return flat / np.linalg.norm(flat, axis=1, keepdims=True)

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        """The nearest ``k`` of each query in ``a`` among the vectors in ``b`` that share a bucket with it."""
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(a) and len(b):
            second = b["seconds"].combine_chunks().flatten().to_numpy()
            b, second = b.take(np.argsort(second, kind="stable")), np.sort(second)
            own, ids, asked, there = a["id"].to_numpy(), b["id"].to_numpy(), unit(a), unit(b)
            wanted = a["seconds"].combine_chunks()
            probe, asker = wanted.flatten().to_numpy(), np.repeat(np.arange(len(a)), wanted.value_lengths().to_numpy())
            first, found = np.searchsorted(second, probe), np.searchsorted(second, probe, "right")
            found -= first
            upto = np.searchsorted(asker, np.arange(len(a) + 1))
            pairs = np.concatenate([[0], np.cumsum(found)])[upto]
            at = 0
            while at < len(a):
                stop = max(at + 1, int(np.searchsorted(pairs, pairs[at] + _PAIRS, "right")) - 1)
                part = slice(upto[at], upto[stop])
                count = found[part]
                query = np.repeat(asker[part], count)
                place = np.arange(len(query)) + np.repeat(first[part] - np.cumsum(count) + count, count)
                other = own[query] != ids[place]
                query, place = query[other], place[other]
                # Rounded, so that equal vectors have equal scores.
                score = np.einsum("ij,ij->i", asked[query], there[place]).round(14)
                order = np.lexsort((ids[place], -score, query))
                query, place, score = query[order], place[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                out.append((own[query[best]], ids[place[best]], score[best]))
                at = stop
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    def ranked(left: DataFrame, right: DataFrame) -> DataFrame:
        """The nearest ``k`` of each query in each block of each bucket, queries dealt into blocks as well."""

        def blocks(frame: DataFrame, name: str) -> DataFrame:
            return frame.groupBy("bucket").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias(name))

        def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
            """Each row in one block of its own side, beside every block of the other."""
            placed = frame.join(counts, "bucket").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
            return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select(*keys, "id", "vector", "seconds")

        keys = ("bucket", "query_block", "vector_block")
        counts = materialize(blocks(left, "query_block").join(blocks(right, "vector_block"), "bucket"))
        asked, there = dealt(left, "query_block", "vector_block"), dealt(right, "vector_block", "query_block")
        return asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(compare, "query_id bigint, id bigint, score double")

    base, asked = usable(vectors), usable(queries)
    found = materialize(ranked(hashed(asked, effort), hashed(base, None)))
    enough = found.groupBy("query_id").agg(F.count_distinct("id").alias("others")).where(F.col("others") >= k)
    everything = {"bucket": F.lit(0), "seconds": F.array(F.lit(0).cast("smallint"))}
    rest = materialize(asked.join(enough, F.col("id") == F.col("query_id"), "left_anti").withColumns(everything))
    if not rest.isEmpty():
        found = found.union(ranked(rest, base.withColumns(everything)))
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
