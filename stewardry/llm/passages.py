"""Removing passages that the corpus has earlier already.

Every window of a fixed number of words gets a Rabin-Karp hash. Equal windows meet in one part of
the hash space, where all but the earliest turn out to be repeats; repeats merge into the longest
intervals to remove, and these return to their documents.

Windows travel in runs: neighbours whose smallest hash of the shorter word runs inside, their anchor,
stands at the same place. Equal windows have equal anchors, so the anchor names the part to go to, and
a few bytes beside it tell the windows of a run apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stewardry.llm import spans
from stewardry.llm.rows import column, parts_for, text_bytes
from stewardry.operators.ordering import Key, add_order_index
from stewardry.sources.publish import materialize

_RUN = np.dtype([("anchor", "u8"), ("place", "i8"), ("start", "i4"), ("windows", "u1")])
_CUT = np.dtype([("place", "i8"), ("start", "i4"), ("end", "i4")])
#: Windows that a part of the hash space gathers, at least, before it looks for repeats among them.
_PENDING = 1 << 20


def windows(texts: spans.Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, hash, anchor, place of the anchor) of each window, starts counted in the document's words."""
    words = spans.find_words(texts, texts.data, spans.PLAIN_WORD)
    hashes = spans.hash_spans(texts.data, words.starts, words.ends)
    at, document = spans.windows_of(words.first, width)
    run = (width + 1) // 2
    runs = spans.window_hashes(hashes, run)
    anchor, place = runs[at] if len(at) else np.zeros(0, np.uint64), at.copy()
    for k in range(1, width - run + 1):
        smaller = runs[at + k] < anchor
        anchor, place = np.where(smaller, runs[at + k], anchor), np.where(smaller, at + k, place)
    return document, at - words.first[document], spans.window_hashes(hashes, width)[at], anchor, place


def repeats(key: np.ndarray, place: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have an equal one before them, by document and then by start."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(key) else order
    shared = shared[np.lexsort((start[shared], place[shared], key[shared]))]
    again = np.zeros(len(key), dtype=bool)
    again[shared[1:][key[shared[1:]] == key[shared[:-1]]]] = True
    return again


def intervals(place: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The fewest intervals that cover the given ones, by document."""
    order = np.lexsort((start, place))
    place, start, end = place[order], start[order], end[order].astype(np.int64)
    new = np.ones(len(place), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    # Shifted apart by document, so that one running maximum serves them all.
    shift = np.cumsum(new) * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + shift)
    new[1:] |= start[1:] + shift[1:] > reach[:-1]
    first = np.flatnonzero(new)
    out = np.empty(len(first), _CUT)
    out["place"], out["start"] = place[first], start[first]
    out["end"] = (reach - shift)[np.append(first[1:], len(place)) - 1] if len(first) else 0
    return out


def _unique_places(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(place, id, text), where ``place`` orders the documents by id, null last, and never repeats."""
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    if isinstance(texts.schema["id"].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        if texts.groupBy("id").count().where("count > 1 or id is null").isEmpty():
            return texts.select(F.col("id").cast("bigint").alias("place"), "id", "text")
    numbered = add_order_index(materialize(texts), [Key("id", nulls_first=False)], "place", split_copies=True)
    return materialize(numbered.select("place", "id", "text"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """(id, n_words, n_removed, text) without the words of windows that start earlier in the corpus.

    Earlier is a smaller id, or an earlier start in the same document. Rows that repeat an id are
    documents of their own, in any order, and rows without an id come last. Windows are judged on
    the input, not on what is left. Words are divided by ASCII white space; the kept ones are joined
    by one space. A null text has no words.

    A passage that very many documents hold is thinned out twice: each slice of texts sends only its
    first occurrence on, and each part of the hash space keeps only the first one it has met.
    """
    texts = _unique_places(docs, id_col, text_col)
    parts = parts_for(docs.sparkSession, text_bytes(texts))

    def runs_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            for texts in spans.text_slices(batch.column(1)):
                document, start, hashes, anchor, at = windows(texts, width)
                place = places[texts.first_row + document]
                again = repeats(hashes, place, start)
                cut = intervals(place[again], start[again], start[again] + width)
                keep = ~again
                place, start, hashes, anchor, at = (x[keep] for x in (place, start, hashes, anchor, at))
                new = np.ones(len(at), dtype=bool)
                new[1:] = (at[1:] != at[:-1]) | (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)
                first = np.flatnonzero(new)
                runs = np.empty(len(first), _RUN)
                runs["anchor"], runs["place"], runs["start"] = anchor[first], place[first], start[first]
                runs["windows"] = np.diff(np.append(first, len(at)))
                part = (runs["anchor"] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                rest = (hashes >> np.uint64(32)).astype(np.uint32)[np.argsort(np.repeat(part, runs["windows"]), kind="stable")]
                runs, part = runs[order], part[order]
                cuts = np.searchsorted(part, np.arange(parts + 1))
                total = np.concatenate([[0], np.cumsum(runs["windows"], dtype=np.int64)])
                rows = [(p, runs[a:b].tobytes(), rest[total[a] : total[b]].tobytes(), b"") for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                rows.append((int(texts.offsets[-1]) % parts, b"", b"", cut.tobytes()))
                yield _batch(rows, ("part", "runs", "rest", "cut"))

    def by_documents(cut: np.ndarray) -> pa.RecordBatch:
        """Intervals dealt out to the parts that gather those of a document."""
        part = (spans.mix(cut["place"].view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cut, cuts = cut[order], np.searchsorted(part[order], np.arange(parts + 1))
        return _batch([(p, cut[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], ("part", "cut"))

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
        settled = pending = 0

        def settle() -> pa.RecordBatch:
            """Keep the first of all equal windows met so far and give away the others."""
            nonlocal known, settled, pending
            key, place, start = map(np.concatenate, zip(*known))
            again = repeats(key, place, start)
            known, pending = [(key[~again], place[~again], start[~again])], 0
            settled = len(known[0][0])
            return by_documents(intervals(place[again], start[again], start[again] + width))

        for batch in batches:
            for _, runs, rest, cut in zip(*(c.to_pylist() for c in batch.columns)):
                if cut:
                    yield by_documents(np.frombuffer(cut, _CUT))
                    continue
                runs, rest = np.frombuffer(runs, _RUN), np.frombuffer(rest, np.uint32)
                count = runs["windows"].astype(np.int64)
                inside = np.arange(len(rest)) - np.repeat(np.cumsum(count) - count, count)
                key = spans.mix(np.repeat(runs["anchor"], count)) + rest
                known.append((key, np.repeat(runs["place"], count), (np.repeat(runs["start"], count) + inside).astype(np.int32)))
                pending += len(rest)
            if pending > max(_PENDING, settled):
                yield settle()
        yield settle()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.frombuffer(data, _CUT) for batch in batches for data in batch.column(1).to_pylist()]
        cut = np.concatenate([np.zeros(0, _CUT), *found])
        cut = intervals(cut["place"], cut["start"], cut["end"])
        first = np.flatnonzero(np.append(True, cut["place"][1:] != cut["place"][:-1])[: len(cut)])
        ends = pa.array(np.append(first, len(cut)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(cut[name])) for name in ("start", "end")]
        yield pa.RecordBatch.from_arrays([pa.array(cut["place"][first]), *lists], names=["at", "starts", "ends"])

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def without(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column_, starts, ends in columns:
            rows = []
            for texts in spans.text_slices(column_):
                words = spans.find_words(texts, texts.data, spans.PLAIN_WORD)
                for k, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    gone, row = np.zeros(b - a, bool), texts.first_row + k
                    if starts[row].is_valid:
                        gone = spans.covered(*(x[row].values.to_numpy(zero_copy_only=False) for x in (starts, ends)), b - a)
                    kept = np.flatnonzero(~gone) + a
                    text = b" ".join(texts.data[i:j].tobytes() for i, j in zip(words.starts[kept], words.ends[kept]))
                    rows.append((b - a, int(gone.sum()), text))
            fields = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.StructArray.from_arrays([*fields[:2], fields[2].cast(pa.string())], names=["n_words", "n_removed", "text"])

    runs = texts.select("place", "text").mapInArrow(runs_by_part, "part int, runs binary, rest binary, cut binary")
    found = runs.repartitionById(parts, F.col("part")).mapInArrow(find_repeats, "part int, cut binary")
    found = found.repartitionById(parts, F.col("part")).mapInArrow(gather, "at bigint, starts array<int>, ends array<int>")
    whole = texts.join(found.hint("shuffle_hash"), F.col("place") == F.col("at"), "left")
    return whole.select("id", without("text", "starts", "ends").alias("cut")).select("id", "cut.*")


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=list(names))
