"""Packing tokenised documents into sequences of a fixed length with little padding.

Documents are cut into pieces no longer than a sequence. The packing is worked out on the histogram of
piece lengths alone: from the longest length to the shortest, pieces go into the shortest packs that
have room for them, and all packs that look alike are one pattern with a count. The patterns then meet
the pieces again by rank among those of equal length. Packs that stay rather empty are laid end to end
and cut anew, the last rest into powers of two.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import unicodedata
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stewardry.llm.rows import column
from stewardry.sources.publish import materialize

#: Control characters that Python takes for white space and tokenizers don't.
_SEPARATORS = re.compile(r"[\x1C-\x1F]")
_CHUNK = re.compile(r"[^\x20\x09-\x0D]+")
_MARKS = ".,;:!?"
_PIECE = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
#: About how many chunks of text a Python worker remembers the ids of, and the length up to which it does.
_REMEMBERED, _SHORT = 1 << 19, 48
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
#: How byte-level tokenizers write bytes: visible ones as themselves, the others as characters from 256 on.
_BYTES = {b: 0x100 + k for k, b in enumerate(sorted(set(range(0x100)) - _VISIBLE))}


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Ids of texts as bytes, four for each.

    If the tokenizer never joins characters across white space, as those with word ends, chunks between
    white space are encoded once and remembered. If it also ignores case and parts letters, single digits and
    marks, these go straight to its model. Both are tried out first.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.by_chunk = self._encode(["one\n two\xa0three\u3000four\x85five"])[0] == b"".join(self._encode(["one", "two", "three", "four", "five"]))
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        probe, words = "Mill, río?! straße: R2d22#$x_.", ["mill", ",", "río", "?!", "straße", ":", "r", "2", "d", "2", "2", "#$", "x", "_."]
        self.by_word = self.by_chunk and self._encode([probe])[0] == b"".join(map(self._word, words))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [_pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """Ids of lower-case letters, or of marks."""
        ids = self.known.get(word)
        if ids is None:
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
            ids = self.known[word] = _pack([token.id for token in self.model.tokenize(shown)])
        return ids

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        if len(self.known) > _REMEMBERED:
            # Frequent chunks come early, so the first half is worth more than the rest.
            self.known = dict(islice(self.known.items(), _REMEMBERED // 2))
        own, rest = {}, []
        for chunk in chunks:
            if self.by_word and len(chunk) <= _SHORT and chunk.isalpha() and chunk.isascii():
                own[chunk] = self._word(chunk.lower())
                continue
            word = chunk.rstrip(_MARKS)
            if not self.by_word or len(chunk) > _SHORT or "'" in chunk:  # apostrophes may belong to a word's end
                rest.append(chunk)
            elif chunk.isascii() and chunk.isprintable():
                own[chunk] = b"".join(map(self._word, _PIECE.findall(chunk.lower())))
            elif word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
                own[chunk] = self._word(word) + (self._word(chunk[len(word) :]) if len(word) < len(chunk) else b"")
            else:  # beyond ASCII, other rules for capitals and composed letters may hold
                rest.append(chunk)
        own.update(zip(rest, self._encode(rest)))
        self.known.update((chunk, ids) for chunk, ids in own.items() if len(chunk) <= _SHORT)
        return own

    def encode(self, text: str) -> bytes:
        if not self.by_chunk or any(token in text for token in self.special):
            return self._encode([text])[0]
        chunks = _CHUNK.findall(text) if _SEPARATORS.search(text) else text.split()
        found = list(map(self.known.get, chunks))
        if None in found:
            own = self._learn({chunk for chunk, ids in zip(chunks, found) if ids is None})
            found = [own[chunk] if ids is None else ids for chunk, ids in zip(chunks, found)]
        return b"".join(found)


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


class Pattern(NamedTuple):
    """Packs that look alike: how many there are, their length, and (length, copies) of their pieces in order."""

    count: int
    length: int
    pieces: tuple[tuple[int, int], ...]


def pack_lengths(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every piece of a histogram of lengths, the shortest packs filled first.

    The number of patterns follows the number of different lengths, not that of the pieces.
    """
    packs: list[tuple[int, int, Pattern]] = []  # a heap, the shortest first; the second entry breaks ties
    full, made = [], 0

    def add(pattern: Pattern) -> None:
        nonlocal made
        made += 1
        heapq.heappush(packs, (pattern.length, made, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not packs or packs[0][0] + length > capacity:
                fit = capacity // length
                for count, copies in ((left // fit, fit), (1, left % fit)):
                    if count and copies:
                        add(Pattern(count, copies * length, ((length, copies),)))
                break
            shortest = heapq.heappop(packs)[2]
            # As many copies as it takes to reach the next longer packs.
            level = min(packs[0][0] if packs else capacity, capacity - length)
            copies = min(max(1, (level - shortest.length) // length), (capacity - shortest.length) // length)
            count = min(shortest.count, left // copies)
            if not count:
                count, copies = 1, left
            if count < shortest.count:
                add(shortest._replace(count=shortest.count - count))
            grown = Pattern(count, shortest.length + copies * length, (*shortest.pieces, (length, copies)))
            full.append(grown) if grown.length == capacity else add(grown)
            left -= count * copies
    return full + [pattern for *_, pattern in sorted(packs, reverse=True)]


class Slots(NamedTuple):
    """Where the pieces of each length go: runs of ranks, by length and first rank (``key``).

    A pack of the run takes ``copies`` pieces in a row. ``begin`` is where the first of them starts in
    the line of all packs, and ``step`` the distance between packs.
    """

    key: np.ndarray
    copies: np.ndarray
    begin: np.ndarray
    step: np.ndarray


_RANK_BITS = 40


def lay_out(patterns: list[Pattern], capacity: int, most_padding: int) -> tuple[Slots, int, int]:
    """The slots of all pieces, the number of sequences that are packs, and the length of what lies end to end.

    Packs whose padding is within ``most_padding`` each take a whole sequence of the line; the pieces
    of the others follow without gaps.
    """
    fits = lambda p: capacity - p.length <= most_padding
    rows, used, at = [], {}, 0
    closed = sum(p.count for p in patterns if fits(p))
    for pattern in sorted(patterns, key=fits, reverse=True):
        step, begin = capacity if fits(pattern) else pattern.length, at
        for length, copies in pattern.pieces:
            rank = used.get(length, 0)
            rows.append(((length << _RANK_BITS) + rank, copies, begin, step))
            used[length] = rank + pattern.count * copies
            begin += length * copies
        at += pattern.count * step
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Slots(*table.T), closed, at - closed * capacity


def cuts_of(rest: int, capacity: int) -> list[int]:
    """Powers of two, largest first, that add up to what whole sequences leave of a line of tokens."""
    return [1 << k for k in reversed(range(max(capacity - 1, 0).bit_length())) if rest % capacity >> k & 1]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = 2,
    capacity: int = 4096,
    most_padding: int = 16,
) -> DataFrame:
    """(id, start, length, ids, doc_tokens, sequence_id, offset): the pieces of all documents in their sequences.

    A document's tokens are the ids of its text and ``end_id``; a null text is empty. ``start`` counts its
    tokens before the piece, ``ids`` holds those of the piece as little-endian unsigned 32-bit numbers, and
    ``offset`` is the place in the sequence. Each token lies in one piece. A sequence lacks at most
    ``most_padding`` tokens of ``capacity``; the few that end the corpus are powers of two long.

    Rows are documents of their own, also if they repeat an id or have none. ``tokenizer`` is a file of the
    tokenizers library, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.select(column(id_col).alias("id")).schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        own, seen, chunk = encoder(path), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = []
                for k in range(first, min(first + 256, len(batch))):
                    ids = own.encode(batch.column(1)[k].as_py() or "") + end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        rows.append((k, at // 4, len(piece) // 4, piece, len(ids) // 4, int(seen[len(piece) // 4])))
                        seen[len(piece) // 4] += 1
                row, *fields = zip(*rows)
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                arrays = [batch.column(0).take(pa.array(row)), *map(pa.array, fields, kinds), pa.array([chunk] * len(row), pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "start", "length", "ids", "doc_tokens", "nth", "chunk"])

    schema = f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, nth bigint, chunk bigint"
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    cut = materialize(texts.mapInArrow(pieces, schema))

    # Ranks among the pieces of a length: those of earlier chunks come first.
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(cut.groupBy("length", "chunk").agg(F.count("*").alias("n")))
    before = materialize(counts.select("length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, closed, rest = lay_out(pack_lengths(histogram, capacity), capacity, most_padding)
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    @F.arrow_udf("bigint")
    def place(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        key, copies, begin, step = shared.value
        for length, rank in columns:
            length, rank = length.to_numpy(), rank.to_numpy()
            slot = np.searchsorted(key, (length << _RANK_BITS) + rank, "right") - 1
            pack, nth = np.divmod(rank - (key[slot] & ((1 << _RANK_BITS) - 1)), copies[slot])
            yield pa.array(begin[slot] + pack * step[slot] + nth * length)

    # The line of all packs is cut where sequences end; a piece there falls into two or more.
    whole = closed + rest // capacity
    tail, at = [], whole * capacity
    for size in cuts_of(rest, capacity):
        tail.append((at, at + size))
        at += size
    placed = cut.join(before, ["length", "chunk"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    at, stop = F.col("at"), F.col("at") + F.col("length")
    ends = [F.struct(F.greatest(at, F.lit(a)).alias("a"), F.least(stop, F.lit(b)).alias("b"), F.lit(whole + i).alias("sequence_id"), F.lit(a).alias("zero")) for i, (a, b) in enumerate(tail)]
    first = F.floor(at / capacity)
    full = F.transform(
        F.sequence(first, F.floor((stop - 1) / capacity)),
        lambda s: F.struct(F.greatest(at, s * capacity).alias("a"), F.least(stop, (s + 1) * capacity, F.lit(whole * capacity)).alias("b"), s.alias("sequence_id"), (s * capacity).alias("zero")),
    )
    split = placed.withColumn("part", F.explode(F.filter(F.concat(full, F.array(*ends)) if ends else full, lambda p: p["a"] < p["b"])))
    a, length = F.col("part.a") - at, F.col("part.b") - F.col("part.a")
    return split.select(
        "id",
        (F.col("start") + a).alias("start"),
        length.alias("length"),
        F.substring("ids", (4 * a + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
        "doc_tokens",
        F.col("part.sequence_id").alias("sequence_id"),
        (F.col("part.a") - F.col("part.zero")).alias("offset"),
    )
