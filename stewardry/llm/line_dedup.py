"""Dropping lines that many documents share.

Two Bloom filters hold the hashes of lines seen once and seen again. They are filled from hashes
alone, one segment of the hash space per task; the second filter then tells which lines of each
document may be repeats. Only those are shuffled again, to be counted exactly and to choose the
document that keeps the line. Segments and filters follow the size of the corpus, the filters up to a
bound: over a corpus that overfills them, more unique lines are counted in vain, and the result stays
the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.llm import spans
from stewardry.llm.rows import pack, parts_for, text_bytes, unpack
from stewardry.sources.publish import materialize

_PROBES = 4
#: Bytes of text for each byte of a filter; most lines are several times longer.
_TEXT_FOR_BYTE = 32


class BloomFilter:
    """A Bloom filter over 64-bit hashes, one byte for eight bits."""

    def __init__(self, size: int, data: bytes | None = None):
        self.bits = np.frombuffer(data, np.uint8) if data else np.zeros(size, np.uint8)

    def _places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        step = spans.mix(hashes) | np.uint64(1)
        for k in range(_PROBES):
            yield (hashes + np.uint64(k) * step) % np.uint64(8 * len(self.bits))

    def add(self, hashes: np.ndarray) -> None:
        for place in self._places(hashes):
            np.bitwise_or.at(self.bits, place >> np.uint64(3), np.left_shift(1, place & np.uint64(7)).astype(np.uint8))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for place in self._places(hashes):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) % 2 == 1
        return found


def _lines(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of all lines, and the index of each document's first line."""
    breaks = np.flatnonzero(texts.data == 10)
    order = np.searchsorted(breaks, texts.offsets[1:])
    ends = np.insert(breaks, order, texts.offsets[1:])
    first = np.concatenate([[0], order + np.arange(1, len(order) + 1)])
    starts = np.zeros_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first[:-1]] = texts.offsets[:-1]
    return starts, ends, first


def _keys(texts: spans.Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Long enough lines of the documents: line index, and two hashes of the stripped lower-case line."""
    starts, ends, _ = _lines(texts)
    data = spans.LOWER[texts.data]
    solid = np.flatnonzero(~spans.SPACE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    line = np.flatnonzero(b > a)
    starts, ends = solid[a[line]], solid[b[line] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    enough = chars[ends] - chars[starts] >= min_chars
    line, starts, ends = line[enough], starts[enough], ends[enough]
    return line, spans.hash_spans(data, starts, ends), spans.hash_spans(data, starts, ends, seed=1)


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    """Which of the equal ranges of the hash space each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int32)


def _repeat_filter(texts: DataFrame, min_chars: int, filter_bytes: int, segments: int) -> list[bytes]:
    """The filter of lines seen again, by segment of the hash space; together ``filter_bytes``."""
    each = max(filter_bytes // segments, 1)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in spans.text_slices(batch.column(0)):
                line, key, _ = _keys(texts, min_chars)
                document = np.searchsorted(_lines(texts)[2], line, "right")
                order = np.lexsort((document, key))
                key, document = key[order], document[order]
                new = np.ones(len(key), dtype=bool)
                new[1:] = (key[1:] != key[:-1]) | (document[1:] != document[:-1])
                found.append(key[new])
            key = np.sort(np.concatenate([*found, np.zeros(0, np.uint64)]))
            third = np.zeros(len(key), dtype=bool)
            third[2:] = key[2:] == key[:-2]
            key = key[~third]
            cuts = np.searchsorted(_segment(key, segments), np.arange(segments + 1))
            rows = [(s, key[a:b].tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                names=["segment", "hashes"],
            )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[BloomFilter, BloomFilter]] = {}
        for batch in batches:
            for segment, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                once, again = filters.setdefault(segment, (BloomFilter(each), BloomFilter(each)))
                key, times = np.unique(np.frombuffer(data, np.uint64), return_counts=True)
                again.add(key[(times > 1) | once.has(key)])
                once.add(key)
        for segment, (_, again) in filters.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([again.bits.tobytes()], pa.binary())], names=["segment", "bits"]
            )

    hashes = texts.mapInArrow(scatter, "segment int, hashes binary")
    parts = hashes.repartitionById(segments, F.col("segment")).mapInArrow(fill, "segment int, bits binary").collect()
    found = {row["segment"]: bytes(row["bits"]) for row in parts}
    return [found.get(s, b"") for s in range(segments)]


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    most_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove lines found in ``min_docs`` documents or more from all but the one with the largest id.

    Lines are compared without outer white space and with ASCII letters in lower case; those under
    ``min_chars`` characters always stay. The result has the columns of ``docs`` with the text cut,
    and ``n_lines`` (before) and ``n_dropped``; columns of those names are replaced.

    Each row counts as a document. Rows that repeat an id keep or lose a line together. A null id
    ranks below all others. A null text is one empty line and becomes empty. ``most_filter_bytes``
    bounds what is broadcast.
    """
    spark, frame = docs.sparkSession, pack(docs, id=id_col, text=text_col)
    total = text_bytes(frame)
    segments, filter_bytes = parts_for(spark, total), min(max(total // _TEXT_FOR_BYTE, 1 << 16), most_filter_bytes)
    filters = spark.sparkContext.broadcast(_repeat_filter(frame.select("text"), min_chars, filter_bytes, segments))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def suspects(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        again = [BloomFilter(0, bits) if bits else None for bits in filters.value]
        for column in columns:
            counts, first, second = [], [], []
            for texts in spans.text_slices(column):
                line, a, b = _keys(texts, min_chars)
                segment = _segment(a, segments)
                maybe = np.zeros(len(a), dtype=bool)
                for s in np.unique(segment):
                    if again[s] is not None:
                        own = np.flatnonzero(segment == s)
                        maybe[own] = again[s].has(a[own])
                line, a, b = line[maybe], a[maybe], b[maybe]
                counts.append(np.diff(np.searchsorted(line, _lines(texts)[2])))
                first.append(a.view(np.int64))
                second.append(b.view(np.int64))
            yield _lists(counts, [first, second], ["a", "b"])

    lines = frame.select("id", F.explode(F.array_distinct(suspects("text"))).alias("key"))
    lines = materialize(lines.select("id", "key.a", "key.b"))
    shared = materialize(
        lines.groupBy("a", "b").agg(F.count("*").alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= min_docs)
    )
    losing = (
        lines.join(shared, ["a", "b"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("losing_id"))
        .agg(F.collect_set("a").alias("losing_keys"))
    )

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, losing_keys in columns:
            kept, lines_before, dropped = [], [], []
            for texts in spans.text_slices(column):
                starts, ends, first = _lines(texts)
                line, a, _ = _keys(texts, min_chars)
                a = a.view(np.int64)
                cuts = np.searchsorted(line, first)
                raw = texts.data.tobytes()
                for k in range(len(first) - 1):
                    whole = raw[texts.offsets[k] : texts.offsets[k + 1]]
                    keys = losing_keys[texts.first_row + k].values
                    gone = 0
                    if keys is not None and len(keys):
                        out = np.zeros(first[k + 1] - first[k], dtype=bool)
                        own = slice(cuts[k], cuts[k + 1])
                        out[line[own][np.isin(a[own], keys.to_numpy(zero_copy_only=False))] - first[k]] = True
                        gone = int(out.sum())
                        whole = b"\n".join(raw[starts[j] : ends[j]] for j in np.flatnonzero(~out) + first[k])
                    kept.append(whole)
                    lines_before.append(int(first[k + 1] - first[k]))
                    dropped.append(gone)
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines_before, pa.int64()), pa.array(dropped, pa.int64())],
                names=["text", "n_lines", "n_dropped"],
            )

    joined = frame.join(losing.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("losing_id")), "left")
    done = joined.withColumn("done", cut("text", "losing_keys"))
    back = {id_col: F.col("id"), text_col: F.col("done.text")}
    return unpack(done, docs.columns, back, n_lines=F.col("done.n_lines"), n_dropped=F.col("done.n_dropped"))


def _lists(counts: list[np.ndarray], columns: list[list[np.ndarray]], names: list[str]) -> pa.Array:
    """A list column of structs from the number of entries of each row and the joined fields."""
    ends = np.concatenate([[0], np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))])
    fields = [pa.array(np.concatenate([*parts, np.zeros(0, np.int64)])) for parts in columns]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, names=names))
