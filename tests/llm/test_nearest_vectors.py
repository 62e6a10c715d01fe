from __future__ import annotations

import numpy as np

from rebatekit.llm import nearest_vectors


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    vectors = np.vstack((centres[rng.integers(0, 5, 900)] + 0.05 * rng.normal(size=(900, 8)),
                         rng.normal(size=(300, 8)), np.zeros((3, 8)))).round(2)
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [1.0] * 7 + [None]), (2002, [float("nan")] * 8), (None, [9.0] * 8),
           (2003, [float("inf")] * 8), (2004, [1.0, 2.0]), (2005, [])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = nearest_vectors.top_k(data.where("vec_id % 20 = 0 or vec_id = 2004"), data, 10).collect()
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    wanted = set()
    for query in range(0, len(whole), 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(whole)), -scores)) if i != query][:10]
        wanted |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == wanted
    assert nearest_vectors.top_k(data.limit(0), data).collect() == []
