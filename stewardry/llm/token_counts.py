"""Counting tokens per section of a document from one encoding of the whole text.

Encoding sections apart gives other tokens at their edges. Here each document is encoded once; the
character spans of its tokens are then joined with the spans of its sections, and a token that
crosses a border goes where the rule says.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.llm.rows import column

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = list(map(len, table))
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def section_tokens(text: str, ranks: bytes, rule: str, spans: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, tokens) of each span of the text, in code points; without ``spans``, of each line with its line break."""
    encoding, lengths = _encoding(ranks)
    data = np.frombuffer(text.encode(), np.uint8)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    if spans is None:
        edges = chars[np.concatenate([[0], np.flatnonzero(data == 10) + 1, [len(data)]])]
        start, end = edges[:-1], edges[1:]
    else:
        start, end = np.clip(spans, 0, chars[-1]).reshape(-1, 2).T
        end = np.maximum(start, end)
    ends = np.cumsum(lengths[encoding.encode_ordinary(text)]) if text else np.zeros(0, np.int64)
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    # The character that holds the deciding byte of each token; these ascend.
    at = chars[(starts if rule == "first" else ends - 1) + 1] - 1
    return start, end, np.searchsorted(at, end) - np.searchsorted(at, start)


def count_section_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_file: str | None = None,
    rule: str = "first",
    spans_col: str | None = None,
) -> DataFrame:
    """(id, section, start, end, n_tokens) of each section of each text.

    Sections are the spans in ``spans_col``, an array of structs with ``start`` and ``end`` (code
    points, exclusive), such as the turns of a chat, the parts below headings, or fields that were
    joined to one text. They may nest, overlap or leave gaps, and are cut to the text; a span with
    a null is empty, and a text without spans has no rows. By default the sections are the lines,
    whose counts add up to the document's. A token that crosses a border belongs to the section of its ``first`` or ``last`` byte. The rank
    file is read on Spark's driver; by default it is ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    Null and empty texts have one empty line without tokens.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be 'first' or 'last', not {rule!r}")
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<struct<start:bigint,end:bigint,n_tokens:bigint>>")
    def count(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, sections in columns:
            own = (np.array(s.as_py() or [], np.int64) if spans_col else None for s in sections)
            rows = [section_tokens(text.as_py() or "", ranks.value, rule, spans) for text, spans in zip(texts, own)]
            ends = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows], dtype=np.int64)])
            fields = [pa.array(np.concatenate([np.zeros(0, np.int64), *(r[k] for r in rows)]).astype(np.int64)) for k in range(3)]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, names=["start", "end", "n_tokens"]))

    # Starts and ends in turn.
    whole = lambda s: s["start"].isNotNull() & s["end"].isNotNull()
    flat = lambda s: F.when(whole(s), F.array(s["start"].cast("bigint"), s["end"].cast("bigint"))).otherwise(F.array(F.lit(0).cast("bigint"), F.lit(0).cast("bigint")))
    spans = F.flatten(F.transform(column(spans_col), flat)) if spans_col else F.lit(None).cast("array<bigint>")
    counted = docs.select(column(id_col).alias("id"), count(column(text_col), spans).alias("sections"))
    return counted.select("id", F.posexplode("sections").alias("section", "found")).select("id", "section", "found.*")
