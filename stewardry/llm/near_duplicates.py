"""Groups of documents whose word n-grams overlap: an exact Jaccard join on parity sketches.

The n-grams of a document are XOR-hashed into the pieces of a sketch. Two documents that differ in d
n-grams differ in at most d pieces, so with more pieces than the threshold allows differences, at
least one piece of a similar pair is the same. The number of pieces follows the size band of a
document, and documents near the top of a band also join the next one. What shares a piece is
compared by a short sketch, whose Hamming distance can't exceed the true difference, by a longer one,
as the short one tells little about long texts, and then by the n-grams themselves.

Documents with the same n-grams are joined as one. Others that share a piece are first compared
with one of them, the best connected, which gives most groups their links without pairing them all;
only documents that are still apart are then compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm import spans
from stewardry.operators.keys import exclude_keys, split_by_key
from stewardry.operators.links import components, sharing_a_key
from stewardry.llm.rows import column, pack, unpack
from stewardry.sources.publish import materialize

#: Longs of a short and of a long sketch, powers of two.
_SKETCH_WORDS = 16
_LONG_SKETCH_WORDS = 256
#: Piece keys keep 48 bits, as most of what is stored and moved are keys. A chance match only adds a pair to compare.
_KEY_SHIFT = np.uint64(16)


def shingles(texts: spans.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of the distinct word n-grams, sorted; a text of fewer words is one n-gram."""
    data = spans.LOWER[texts.data]
    words = spans.find_words(texts, data, spans.PLAIN_WORD)
    hashes = spans.hash_spans(data, words.starts, words.ends)
    at, document = spans.windows_of(words.first, width)
    grams = spans.window_hashes(hashes, width)[at]
    counts = np.diff(words.first)
    for own in range(1, width):
        short = np.flatnonzero(counts == own)
        document = np.concatenate([document, short])
        grams = np.concatenate([grams, spans.window_hashes(hashes, own)[words.first[short]] if len(short) else short.astype(np.uint64)])
    order = np.lexsort((grams, document))
    document, grams = document[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    return document[new], grams[new]


def _xor_by(slot: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """XOR of the values in each of ``size`` slots."""
    out = np.zeros(size, np.uint64)
    if len(slot):
        order = np.argsort(slot, kind="stable")
        slot = slot[order]
        first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        out[slot[first]] = np.bitwise_xor.reduceat(values[order], first)
    return out


@lru_cache
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(smallest size, pieces, spare pieces) of each band; similar sizes lie in one band or in neighbouring ones.

    There is one piece more than a similar pair of the band can differ in, not counting the spare
    ones. These allow for pieces that stay empty, as many as the smallest documents are likely to have.
    """
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * max(160, -(-10000 // percent)) // 100)))
    edges = np.array(edges)
    needed = 2 * (edges[1:] - 1) * (100 - percent) // (100 + percent) + 1
    spare = np.zeros_like(needed)
    for _ in range(50):
        empty = (needed + spare) * np.exp(-np.maximum(percent * edges[:-1] / 100, 1) / (needed + spare))
        spare = np.where(edges[:-1] >= 20, np.floor(empty + np.sqrt(empty)), 0).astype(np.int64)
    return edges, needed + spare, spare


def piece_keys(document: np.ndarray, grams: np.ndarray, documents: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, key) such that any two documents of the given similarity have a key in common."""
    sizes = np.bincount(document, minlength=documents)
    edges, pieces_of, spare_of = size_bands(percent)
    band = np.searchsorted(edges, sizes, "right") - 1
    found = []
    for up in (0, 1):
        table = band + up
        joins = (sizes > 0) & ((up == 0) | (100 * sizes >= percent * edges[table]))
        spare, pieces = spare_of[table], np.where(joins, pieces_of[table], 0)
        seed = 0
        while pieces.any():
            first = np.concatenate([[0], np.cumsum(pieces)])
            own = pieces[document] > 0
            where, gram = document[own], grams[own]
            spread = spans.mix(gram + np.uint64((seed * 2 + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
            slot = first[where] + ((spread >> np.uint64(32)) * pieces[where].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            sketch = _xor_by(slot, spread, first[-1])
            filled = np.zeros(first[-1], bool)
            filled[slot] = True
            holder = np.repeat(np.arange(documents), pieces)
            found.append((holder[filled], spans.mix(sketch + table[holder].astype(np.uint64))[filled] >> _KEY_SHIFT))
            # With more empty pieces than spare ones, the one a pair shares may be empty: deal the n-grams anew.
            empty = np.bincount(holder[~filled], minlength=documents)
            pieces = np.where(empty > spare, pieces, 0)
            seed += 1
    return np.concatenate([f[0] for f in found] + [np.zeros(0, np.int64)]), np.concatenate([f[1] for f in found] + [np.zeros(0, np.uint64)])


def _longs(document: np.ndarray, values: np.ndarray, documents: int) -> pa.Array:
    order = np.argsort(document, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=documents))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[order].view(np.int64)))


def _summaries(width: int, words: int = _SKETCH_WORDS) -> Column:
    """Size, two hashes of the whole set and a parity sketch of ``words`` longs of each text's n-grams."""
    bits = (64 * words).bit_length() - 1

    @F.arrow_udf("struct<n:bigint,sum:bigint,parity:bigint,sketch:array<bigint>>")
    def summarise(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column_ in columns:
            out = []
            for texts in spans.text_slices(column_):
                documents = len(texts.offsets) - 1
                document, grams = shingles(texts, width)
                sums = np.zeros(documents, np.uint64)
                np.add.at(sums, document, grams)
                bit = grams >> np.uint64(64 - bits)
                slot = document * words + (bit >> np.uint64(6)).astype(np.int64)
                sketch = _xor_by(slot, np.uint64(1) << (bit & np.uint64(63)), documents * words)
                parity = _xor_by(document, spans.mix(grams), documents)
                ends = np.arange(documents + 1) * words
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sketch.view(np.int64)))
                sizes = np.bincount(document, minlength=documents)
                out.append(pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums.view(np.int64)), pa.array(parity.view(np.int64)), lists], names=["n", "sum", "parity", "sketch"]))
            yield pa.concat_arrays(out) if out else pa.array([], _SUMMARY)

    return summarise(F.col("text"))


_SUMMARY = pa.struct([("n", pa.int64()), ("sum", pa.int64()), ("parity", pa.int64()), ("sketch", pa.list_(pa.int64()))])


def _piece_keys(width: int, percent: int) -> Column:
    """The piece keys of each text's n-grams."""

    @F.arrow_udf("array<bigint>")
    def list_out(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column_ in columns:
            out = []
            for texts in spans.text_slices(column_):
                documents = len(texts.offsets) - 1
                out.append(_longs(*piece_keys(*shingles(texts, width), documents, percent), documents))
            yield pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return list_out(F.col("text"))


def _similar(width: int, percent: int) -> Column:
    """Whether the n-grams of ``text_a`` and ``text_b`` have the given share of their union in common."""

    @F.arrow_udf("boolean")
    def compare(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column_a, column_b in columns:
            out = [np.zeros(0, bool)]
            for texts in spans.text_slices(column_a):
                pairs = len(texts.offsets) - 1
                (others,) = spans.text_slices(column_b.slice(texts.first_row, pairs), most=1 << 60)
                sides = shingles(texts, width), shingles(others, width)
                pair, grams = (np.concatenate(both) for both in zip(*sides))
                order = np.lexsort((grams, pair))
                pair, grams = pair[order], grams[order]
                twice = (pair[1:] == pair[:-1]) & (grams[1:] == grams[:-1])
                common = np.bincount(pair[1:][twice], minlength=pairs)
                out.append(100 * common >= percent * (np.bincount(pair, minlength=pairs) - common))
            yield pa.array(np.concatenate(out))

    return compare(F.col("text_a"), F.col("text_b"))


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id) of every row: its n-grams, and the smallest id that links lead to.

    Two documents are linked if their sets of ``width``-word n-grams, ASCII letters in lower case,
    have at least ``percent`` % of their union in common. A text of fewer words is a single n-gram;
    null texts and texts without words have none and are linked with nothing, as are rows without an
    id. Rows that repeat an id count as one document: what is linked with either is linked with both.
    ``percent`` is 80 or more; below that the sketches would need more pieces than there are n-grams.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must be from 80 to 100, not {percent}")
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    heads = materialize(texts.withColumn("of", _summaries(width)).select("id", "of.*"))
    linked = heads.where("n > 0 and id is not null")
    sets = materialize(linked.groupBy("n", "sum", "parity").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")))

    # Documents of each piece that several different sets have.
    keys = texts.where("id is not null").select("id", F.explode(_piece_keys(width, percent)).alias("key"))
    # Stored before the join, which would otherwise be done with all texts instead.
    sharing = materialize(sharing_a_key(keys).select("key", "id"))
    sharing = materialize(sharing.join(sets.select("id").distinct(), "id", "left_semi").distinct())
    members = materialize(sharing_a_key(sharing))
    reach = members.groupBy("id").agg(F.sum("sharers").alias("reach"))
    hubs = materialize(members.join(reach, "id").groupBy("key").agg(F.max(F.struct("reach", "id"))["id"].alias("hub")))

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose sizes and sketches don't rule out the similarity."""
        a = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
        b = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
        return pairs.join(a, "a").join(b, "b").where(_may_link("n_a", "n_b", "sketch_a", "sketch_b", percent)).select("a", "b").distinct()

    to_hub = members.join(hubs, "key").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).where("a < b")
    first = materialize(likely(to_hub.distinct()))
    apart = members.where("sharers > 2").select("key", "id")

    def texts_of(pairs: DataFrame) -> DataFrame:
        ends = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        return split_by_key(texts, ends, "id")[0].join(ends, "id", "left_semi")

    def linking(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar.

        Texts travel for each pair, as they take less room than hashes of their n-grams, but only where long
        sketches don't rule out the similarity.
        """
        summaries = texts_of(pairs).withColumn("of", _summaries(width, _LONG_SKETCH_WORDS))
        pairs = materialize(close_pairs(pairs, materialize(summaries.select("id", "of.n", "of.sketch")), percent))
        own = texts_of(pairs)
        a, b = (own.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        return pairs.join(a, "a").join(b, "b").where(_similar(width, percent)).select("a", "b")

    links = materialize(linking(first))
    groups = materialize(components(links))

    # Members of a piece whose groups differ, those outside the hub's group against all.
    group_of = groups.withColumnRenamed("id", "at")
    grouped = apart.join(group_of, F.col("id") == F.col("at"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    of_hub = hubs.join(group_of, F.col("hub") == F.col("at"), "left").select("key", F.coalesce("component", "hub").alias("hubs"))
    grouped = materialize(grouped.join(of_hub, "key"))
    open_keys = materialize(grouped.where("component != hubs").select("key").distinct())
    described = grouped.join(open_keys, "key").join(sets.select("id", "n", "sketch"), "id")
    strays = described.where("component != hubs").select("key", *(F.col(c).alias(f"{c}_a") for c in ("id", "component", "n", "sketch")))
    others = described.select("key", "id", "component", "n", "sketch", "hubs")
    still = strays.join(others, "key").where(
        (F.col("component") != F.col("component_a"))
        & ((F.col("component") == F.col("hubs")) | (F.col("id") > F.col("id_a")))
        & _may_link("n_a", "n", "sketch_a", "sketch", percent)
    )
    late = linking(materialize(still.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()))
    groups = components(links.union(late))

    lead = linked.select("id", "n", "sum", "parity").join(sets.select("n", "sum", "parity", F.col("id").alias("lead")), ["n", "sum", "parity"])
    found = lead.join(groups.withColumnRenamed("id", "at"), F.col("lead") == F.col("at"), "left")
    alone = heads.where("n = 0 or id is null")
    return found.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "lead").alias("component_id")).union(
        alone.select("id", "n", "id")
    )


def close_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches (id, n, sketch), of any length, don't rule out the similarity."""
    a, b = (sketches.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    differing = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    distance = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
    near = (100 + percent) * distance <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(a, "a").join(b, "b").where(near).select("a", "b").distinct()


def _may_link(n_a: str, n_b: str, sketch_a: str, sketch_b: str, percent: int) -> Column:
    """False if the sizes or the Hamming distance of the sketches rule out the similarity."""
    a, b = F.col(n_a), F.col(n_b)
    distance = sum((F.bit_count(F.col(sketch_a)[i].bitwiseXOR(F.col(sketch_b)[i])) for i in range(_SKETCH_WORDS)), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * distance <= (100 - percent) * (a + b))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat an id stay or go together; rows without an id, or without words, stay.
    """
    groups = group_near_duplicates(docs, id_col, text_col, width, percent)
    losing = materialize(groups.where("component_id < id").select("id").distinct())
    packed = pack(docs, id=column(id_col))
    return unpack(exclude_keys(packed, losing, "id"), docs.columns, {})
