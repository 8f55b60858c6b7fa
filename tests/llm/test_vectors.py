"""Embeddings in several tiles: the same links as all cosines give, without shuffling pairs of tiles."""

import numpy as np

from adpulse.llm import vectors


def test_tiles_are_paired_without_a_shuffle(spark, monkeypatch):
    rng, plans = np.random.default_rng(3), {}
    base = rng.normal(size=(40, 16))
    rows = base[rng.integers(0, 40, 300)] + rng.normal(size=(300, 16)) * rng.choice([0, 0.1, 0.25, 0.4], (300, 1))
    keep = vectors.stored

    def stored(spark, rows, name):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return keep(spark, rows, name)

    monkeypatch.setattr(vectors, "stored", stored)
    monkeypatch.setattr(vectors, "TILE_ROWS", 50)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.vector_groups(table).collect()}

    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reached = np.arange(300)
    for _ in range(300):
        reached = np.where(linked, reached, 300).min(1)
    assert found == {i: (linked[i].sum() - 1, reached[i]) for i in range(300)}
    assert "Exchange" not in plans["vector-links"]
