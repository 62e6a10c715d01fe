"""Hard negatives against a brute-force search over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from rebatekit.llm import hard_negatives, vectors


def brute_force(rows, anchor_ids, positives, negatives):
    usable = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64))
              for i, label, v in rows if None not in (i, label, v) and None not in v
              and np.isfinite(np.array(v, float)).all()]
    out = set()
    for anchor, label, vector in usable:
        if anchor not in anchor_ids:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in usable
                        if len(v) == len(vector))
        same = [(s, i) for s, i, other in scored if other == label and i != anchor][:positives]
        for p, positive in same:
            fit = [(-s, i) for s, i, other in scored
                   if other != label and -50 * p <= -100 * s <= -95 * p][:negatives]
            out |= {(anchor, positive, rank + 1, i, -p, s) for rank, (s, i) in enumerate(fit)}
    return out


@pytest.mark.parametrize("block", [1 << 22, 1 << 10])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_NUMBERS", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    made = (centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, 8))).round(1)
    made[40:60] = made[30]  # equal vectors tie
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(made)]
    rows += [(700, None, [1.0] * 8), (701, 1, None), (702, 1, [1.0] * 7 + [None]),
             (703, 1, [float("nan")] * 8), (None, 1, [1.0] * 8), (710, 1, [1.0, 2.0]),
             (711, 1, [2.0, 2.0]), (712, 2, [1.0, 1.0]), (720, 1, []), (730, 9, [1.0] * 8)]
    table = spark.createDataFrame([(*row, 0) for row in rows],
                                  "vec_id long, label int, embedding array<float>, score int")
    found = hard_negatives.mine_hard_negatives(table.where("vec_id % 10 = 0"), table)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and len(got) > 500
    assert set(got) == brute_force(rows, set(range(0, 731, 10)), 5, 3)


def test_empty_tables_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, 1, [1.0]), (1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [0.75])],
                                 "vec_id long, label int, embedding array<double>")
    found = hard_negatives.mine_hard_negatives(rows.where("vec_id = 1"), rows).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 65536, 49152)]
    assert hard_negatives.mine_hard_negatives(rows.limit(0), rows).collect() == []
    assert hard_negatives.mine_hard_negatives(rows, rows.limit(0)).collect() == []
