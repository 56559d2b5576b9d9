"""The keys by which near duplicates find each other."""

import numpy as np

from stewardry.llm.near_duplicates import _summaries, close_pairs, piece_keys


def test_piece_keys_are_short_and_shared_by_similar_documents():
    grams = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    other = np.concatenate([grams[:195], grams[195:] + np.uint64(1)])
    document, keys = piece_keys(np.repeat([0, 1], 200), np.concatenate([grams, other]), 2, 80)
    assert keys.max() < 1 << 48
    assert set(keys[document == 0]) & set(keys[document == 1])


def test_long_sketches_tell_long_texts_apart(spark):
    """Made-up texts of 6000 words: b differs from a in few of them, c has a third of a's."""
    words = [f"w{i}" for i in range(12000)]
    texts = [("a", words[:6000]), ("b", [*words[:5900], *words[6000:6100]]), ("c", [*words[:2000], *words[8000:]])]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in texts], "id string, text string")
    pairs = spark.createDataFrame([("a", "b"), ("a", "c")], "a string, b string")
    for longs, close in ((16, {"b", "c"}), (256, {"b"})):
        sketches = docs.withColumn("of", _summaries(5, longs)).select("id", "of.n", "of.sketch")
        assert {r["b"] for r in close_pairs(pairs, sketches, 80).collect()} == close
