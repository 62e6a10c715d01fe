"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rebatekit.llm import near_vectors


def all_pairs(made, threshold=0.9):
    """Links of each vector and the smallest index its links reach."""
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    group = np.arange(len(made))
    while True:
        least = np.minimum(group, np.where(linked, group, len(made)).min(axis=1))
        if (least == group).all():
            return linked.sum(axis=1), group
        group = least


def crowd(rng, centres, each, noise, size=16):
    made = np.repeat(rng.normal(size=(centres, size)), each, axis=0)
    return made + noise * rng.normal(size=made.shape)


@pytest.mark.parametrize("cell,limit", [(2048, 8192), (64, 128)])
def test_links_and_groups(spark, monkeypatch, cell, limit):
    monkeypatch.setattr(near_vectors, "CELL", cell)
    monkeypatch.setattr(near_vectors, "CELL_LIMIT", limit)
    rng = np.random.default_rng(4)
    made = np.vstack((crowd(rng, 1, 300, 0.05), crowd(rng, 200, 3, 0.25), crowd(rng, 400, 1, 0)))
    made[500:540] = made[500]
    made[540] = 3 * made[500]
    made = made[rng.permutation(len(made))]
    table = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(made)],
                                  "vec_id long, embedding array<double>, node int")
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    links, group = all_pairs(made)
    found = np.array([got[i].n_links for i in range(len(made))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    right = np.mean([got[i].component_id == group[i] for i in range(len(made))])
    assert right >= 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.1]), (4, [0.0, 0.0]), (5, None),
            (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [1.0]), (9, [5.0]), (None, [1.0, 0.0]),
            (10, []), (11, [1e-200, 0.0]), (12, [float("inf"), 1.0]), (13, [0.0, 1e300])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_duplicate_vectors(table).collect()}
    alone = {i: (0, i, True) for i in (4, 5, 6, 7, 10, 12, 13)}
    assert got == alone | {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 11: (3, 1, False),
                           8: (1, 8, True), 9: (1, 8, False), None: (0, None, True)}
    assert near_vectors.near_duplicate_vectors(table.limit(0)).collect() == []


def test_needed_collisions_keep_the_promised_share():
    rng = np.random.default_rng(0)
    needed = near_vectors.needed_collisions(24, 2.0, 0.999)
    hits = (np.abs(rng.normal(size=(200_000, 24))) <= 2.0).sum(axis=1)
    assert np.mean(hits >= needed) >= 0.998 and np.mean(hits >= needed + 1) < 0.999
