"""Finding benchmark texts inside training documents.

The n-grams of the benchmark are normalised, hashed and broadcast. Each document is scanned once:
its token windows are looked up by hash, and every hit is verified word by word. A benchmark too
large to broadcast is split into blocks, which pass over the documents one after the other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stewardry.llm import spans
from stewardry.llm.rows import column, pack, unpack
from stewardry.sources.publish import materialize

_STATE = "struct<n_words:bigint,n_hit:bigint,starts:array<int>,ends:array<int>,items:array<string>>"


class Ngrams:
    """The word windows of benchmark items: sorted hashes by width, and the words they stand for.

    It takes about 30 bytes for each word of the items.
    """

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.names = [name for name, _ in items]
        pieces, lengths, found, before = [], [np.zeros(0, np.int64)], defaultdict(list), 0
        for texts in spans.text_slices(pa.array([text for _, text in items], pa.string())):
            data = spans.LOWER[texts.data]
            words = spans.find_words(texts, data, spans.LETTER_WORD)
            hashes, counts = spans.hash_spans(data, words.starts, words.ends), np.diff(words.first)
            for own in {width, *counts[(counts > 0) & (counts < width)].tolist()}:
                at, item = spans.windows_of(words.first, own)
                whole = (counts[item] == own) | (own == width)  # shorter windows are whole items
                at, item = at[whole], item[whole]
                found[own].append((spans.window_hashes(hashes, own)[at], at + before, item + texts.first_row))
            pieces.append(joined(data, words, 0, len(words.starts)))
            lengths.append(words.ends - words.starts + 1)
            before += len(words.starts)
        self.text = b" ".join(piece for piece in pieces if piece)
        self.starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        self.windows = {}
        for own, parts in found.items():
            known, at, item = map(np.concatenate, zip(*parts))
            order = np.lexsort((item, known))
            known, at, item = known[order], at[order], item[order]
            new = np.ones(len(known), dtype=bool)
            new[1:] = (known[1:] != known[:-1]) | (item[1:] != item[:-1])
            if len(known):
                self.windows[own] = known[new], at[new].astype(np.int32), item[new].astype(np.int32)

    def found(self, data: np.ndarray, words: spans.Words) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """(document, first word, width, items) of every window that is also in the benchmark, word by word."""
        hashes = spans.hash_spans(data, words.starts, words.ends)
        for width, (known, word, item) in self.windows.items():
            at, document = spans.windows_of(words.first, width)
            own = spans.window_hashes(hashes, width)[at]
            slot = np.searchsorted(known, own)
            for k in np.flatnonzero(known[np.minimum(slot, len(known) - 1)] == own).tolist():
                text, names, i = joined(data, words, at[k], width), set(), slot[k]
                while i < len(known) and known[i] == own[k]:
                    if self.text[self.starts[word[i]] : self.starts[word[i] + width] - 1] == text:
                        names.add(self.names[item[i]])
                    i += 1
                if names:
                    yield document[k], at[k], width, names


def joined(data: np.ndarray, words: spans.Words, at: int, width: int) -> bytes:
    return b" ".join(data[words.starts[i] : words.ends[i]].tobytes() for i in range(at, at + width))


def _scan(docs: DataFrame, ngrams: Ngrams, state: str | None) -> DataFrame:
    """Add the hits of one block of the benchmark to ``state``."""
    shared = docs.sparkSession.sparkContext.broadcast(ngrams)

    @F.arrow_udf(_STATE)
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, before in columns:
            out = []
            for texts in spans.text_slices(text):
                data = spans.LOWER[texts.data]
                words = spans.find_words(texts, data, spans.LETTER_WORD)
                hits, items = defaultdict(list), defaultdict(set)
                for document, at, width, named in shared.value.found(data, words):
                    hits[document].append((at - words.first[document], width))
                    items[document] |= named
                for k, n in enumerate(np.diff(words.first).tolist()):
                    earlier = before[texts.first_row + k].as_py() if state else None
                    if earlier:
                        hits[k] += [(a, b - a) for a, b in zip(earlier["starts"], earlier["ends"])]
                        items[k] |= set(earlier["items"])
                    if k not in hits or not hits[k]:
                        out.append((n, 0, [], [], []))
                        continue
                    at, width = np.array(hits[k]).T
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], spans.covered(at, at + width, n), [0]]).astype(np.int8)))
                    starts, ends = edges[::2], edges[1::2]
                    out.append((n, int((ends - starts).sum()), starts.tolist(), ends.tolist(), sorted(items[k], key=lambda name: (name is None, name))))
            yield pa.StructArray.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, (_, kind) in enumerate(_FIELDS)], names=[name for name, _ in _FIELDS]
            )

    return docs.withColumn("state", scan(F.col("text"), F.col("state") if state else F.lit(None).cast("string")))


_FIELDS = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]


@F.arrow_udf(T.StringType())
def _without_spans(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Texts without the words in the given intervals, from the first word's start to the last one's end."""
    for text, starts, ends in columns:
        out = []
        for texts in spans.text_slices(text):
            words = spans.find_words(texts, spans.LOWER[texts.data], spans.LETTER_WORD)
            for k in range(len(texts.offsets) - 1):
                row, at, pieces = texts.first_row + k, texts.offsets[k], []
                for a, b in zip(starts[row].as_py() or [], ends[row].as_py() or []):
                    pieces.append(texts.data[at : words.starts[words.first[k] + a]].tobytes())
                    at = words.ends[words.first[k] + b - 1]
                pieces.append(texts.data[at : texts.offsets[k + 1]].tobytes())
                out.append(b"".join(pieces) if text[row].is_valid else None)
        yield pa.array(out, pa.binary()).cast(pa.string())


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
    remove: str | None = None,
    most_bytes: int = 32 << 20,
) -> DataFrame:
    """Mark or remove what documents share with benchmark items: ``width`` consecutive words, or a shorter item whole.

    Words are runs of digits, ASCII letters in any case and all characters beyond ASCII. Adds
    ``n_words``, ``n_hit`` (words inside a shared window), ``items`` (ids of the items as text,
    sorted) and ``contaminated``; input columns of those names are replaced. With ``remove``
    "spans" the shared words are cut from the text; with "documents" contaminated rows go.

    At most about ``most_bytes`` of benchmark text are broadcast at once; more takes several passes.
    Null texts have no words, and items without words match nothing. Items without an id appear as one null
    at the end of ``items``.
    """
    if remove not in (None, "spans", "documents"):
        raise ValueError(f"remove must be None, 'spans' or 'documents', not {remove!r}")
    items = benchmark.select(column(item_id_col).cast("string").alias("item"), column(item_text_col).alias("text")).dropna(subset=["text"])
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / most_bytes))
    frame = pack(docs, text=text_col)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect() if total else []
        frame = _scan(materialize(frame) if block else frame, Ngrams([(r["item"], r["text"]) for r in own], width), "state" if block else None)
    state = F.col("state")
    text = _without_spans(F.col("text"), state["starts"], state["ends"]) if remove == "spans" else F.col("text")
    if remove == "documents":
        frame = frame.where(state["n_hit"] == 0)
    return unpack(
        frame, docs.columns, {text_col: text}, n_words=state["n_words"], n_hit=state["n_hit"], items=state["items"], contaminated=state["n_hit"] > 0
    )
