"""What a search finds doesn't depend on how many other vectors the table has."""

import numpy as np

from stewardry.llm.neighbours import find_neighbours


def test_vectors_far_away_change_nothing(spark):
    random = np.random.default_rng(5)
    # Made up for the test: the far vectors are at right angles to all the near ones.
    near = np.concatenate([random.normal(size=(400, 16)), np.zeros((400, 16))], axis=1)
    far = np.concatenate([np.zeros((6000, 16)), random.normal(size=(6000, 16))], axis=1)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([near, far]))]
    every = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    few = every.where("vec_id < 400")
    found = [
        {tuple(r) for r in find_neighbours(vectors, few.where("vec_id % 4 = 0"), tables=2, effort=0.2).select("query_id", "rank", "id").collect()}
        for vectors in (few, every)
    ]
    assert len(found[0]) == 500 and found[0] == found[1]
