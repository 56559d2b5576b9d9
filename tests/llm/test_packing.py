"""Packing: every token once, gapless sequences, and little padding."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stewardry.llm.packing import pack_documents, pack_lengths


@pytest.mark.parametrize("lengths", [[], [3000] * 3, [1] * 9000, [2049] * 50 + [2040] * 7, [4096, 4095, 1, 1], [1 + k * k % 4096 for k in range(5000)]])
def test_patterns_hold_every_length(lengths):
    patterns = pack_lengths(Counter(lengths), 4096)
    held = Counter()
    for pattern in patterns:
        assert pattern.length == sum(length * copies for length, copies in pattern.pieces) <= 4096
        for length, copies in pattern.pieces:
            held[length] += copies * pattern.count
    assert held == Counter(lengths)


def test_many_lengths_leave_little_room():
    rng = random.Random(1)
    lengths = [min(4096, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(50_000)]
    packs = sum(p.count for p in pack_lengths(Counter(lengths), 4096))
    assert sum(lengths) / (4096 * packs) > 0.999


def _rows():
    """Made-up documents: null, empty, repeated, without an id, without white space, in several scripts, and very long."""
    rng = random.Random(4)
    words = ["mill", "River's", "It'll", "ÉTÉ", "straße", "日本語", "x1y22", "!!?", "é", " ", "\x1c", "ΣΑΣ", "12345", "a_b-3.5%", "<|endoftext|>", "rock'n'roll", "x@y.z"]
    texts = [None, "", " \n\t", "a" * 3000, " ".join(rng.choice(words) for _ in range(6000))]
    texts += [rng.choice([" ", "\n", "  "]).join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*enumerate(texts), (7, "again"), (7, "again"), (None, "no id"), (None, None)]


@pytest.mark.parametrize("capacity", [64, 100, 4096])
def test_documents_lie_whole_in_gapless_sequences(spark, capacity):
    rows = _rows()
    frame = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id bigint, text string, length int").repartition(5)
    found = pack_documents(frame, capacity=capacity, most_padding=capacity // 32).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter((i, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2) for i, text in rows)

    pieces = defaultdict(list)
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["id"], r["doc_tokens"]].append((r["start"], ids))
    single = {key: own for key, own in pieces.items() if sum(len(ids) for _, ids in own) == key[1]}
    whole = Counter()
    for (i, tokens), own in single.items():
        own.sort()
        assert [start for start, _ in own] == np.cumsum([0] + [len(ids) for _, ids in own[:-1]]).tolist()
        whole[i, *[x for _, ids in own for x in ids]] += 1
    alike = {key for key in want if want[key] > 1}
    assert {k: n for k, n in whole.items() if k not in alike} == {k: n for k, n in want.items() if k not in alike}
    assert sum(r["length"] for r in found) == sum((len(key) - 1) * n for key, n in want.items())

    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    padding = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
        padding += 0 if end & (end - 1) == 0 else capacity - end
    assert set(sequences) == set(range(len(sequences)))
    assert padding <= len(sequences) * (capacity // 32)


def test_no_documents_make_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_tokenizers_that_join_across_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "The old mill's  wheel\n turns"
    row = pack_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), tokenizer=path, end_id=50256, capacity=1024).collect()
    ids = [x for r in sorted(row, key=lambda r: r["start"]) for x in np.frombuffer(r["ids"], "<u4").tolist()]
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [50256]
