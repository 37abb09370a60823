"""The embedding join against all pairs."""

import numpy as np

from fanforge.llm import embedding_join


def brute_force(rows, least=0.95):
    ok = {k: np.array(v) / np.abs(v).max() for k, v in rows
          if v and None not in v and np.isfinite(v).all() and any(v)}
    ok = {k: v / np.linalg.norm(v) for k, v in ok.items()}
    links = {k: [j for j in ok if j != k and len(ok[j]) == len(ok[k]) and ok[j] @ ok[k] >= least] if k in ok else []
             for k, _ in rows}
    label = {k: k for k in links}
    for _ in links:
        label = {k: min([label[k], *(label[j] for j in links[k])]) for k in links}
    return {k: (len(links[k]), label[k], label[k] == k) for k in links}


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(11)
    rows = []
    for _ in range(25):
        base = rng.normal(size=6)
        rows += [(base + rng.normal(size=6) * rng.choice([0.0, 0.1, 0.25])).tolist() for _ in range(rng.integers(1, 9))]
    rows += [None, [], [0.0] * 6, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [2.0, 4.0],
             [1e300] * 6, [1e-300] * 6]
    rows = list(enumerate(rows + rows[:4]))
    vectors = spark.createDataFrame([(k, v, 1, "clash") for k, v in rows],
                                    "vec_id long, embedding array<double>, weight int, cell string")
    for sizes in ({}, {"cell_vectors": 10, "chunk_vectors": 15}):
        got = {r.vec_id: tuple(r)[1:] for r in embedding_join.near_vectors(vectors, **sizes).collect()}
        assert got == brute_force(rows)


def test_empty_table(spark):
    assert embedding_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
