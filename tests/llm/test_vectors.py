"""Hard negatives and clustering of integer vectors, against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from reelcat.llm import centroid_clusters, hard_negatives, vectors

SCHEMA = "vec_id bigint, label int, vector array<bigint>, score string"


def mined(rows, anchors, positives=5, negatives=3, low=50, high=95):
    """The definition, pair by pair."""
    found = set()
    for anchor, label, own in anchors:
        scored = sorted((-int(np.dot(own, v)), i, other) for i, other, v in rows if i != anchor)
        near = [(-s, i) for s, i, other in scored if other == label][:positives]
        for score, positive in near:
            hard = [(-s, i) for s, i, other in scored if other != label and score * low <= -100 * s <= score * high]
            found |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(hard[:negatives], 1)}
    return found


@pytest.mark.parametrize("spread", [2, 40, 3_000_000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    rng = random.Random(spread)
    base = [rng.randint(-spread, spread) for _ in range(6)]
    rows = [(i, rng.randint(0, 3), [b + rng.randint(-spread, spread) for b in base]) for i in range(150)]
    rows += [(200, 1, [0] * 6), (201, 9, rows[0][2]), (202, 8, [-x for x in rows[0][2]]), (203, 1, rows[3][2])]
    odd = [(300, None, rows[0][2], "x"), (301, 1, None, "x"), (None, 1, rows[0][2], "x"), (302, 1, [1, 2], "x"), (*rows[5], "y")]
    frame = spark.createDataFrame([(*row, "x") for row in rows] + odd, SCHEMA)
    monkeypatch.setattr(vectors, "VECTORS", 50)
    monkeypatch.setattr(vectors, "QUERIES", 20)
    result = hard_negatives.mine(frame, frame.where("vec_id % 3 = 0 or vec_id > 199"))
    found = [tuple(row) for row in result.collect()]
    assert len(found) == len(set(found))
    assert set(found) == mined(rows, [row for row in rows if row[0] % 3 == 0 or row[0] > 199])


def test_no_rows_have_no_hard_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, empty).collect() == []


def settled(rows, clusters, rounds):
    """Every vector compared with every centroid in every round."""
    ids = sorted({i for i, _ in rows}, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [min(v for j, v in rows if j == i) for i in ids]
    square = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c, strict=True))
    assign = lambda: [min(range(len(centres)), key=lambda c: (square(v, centres[c]), c)) for _, v in rows]
    for _ in range(rounds):
        places = assign()
        for c in range(len(centres)):
            own = [v for (_, v), place in zip(rows, places, strict=True) if place == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, c, square(v, centres[c]), centres[c]) for (i, v), c in zip(rows, assign(), strict=True))


@pytest.mark.parametrize(("clusters", "rounds", "spread"), [(5, 4, 3), (8, 3, 60), (1, 2, 10), (400, 1, 5), (6, 0, 9)])
def test_clusters_equal_brute_force(spark, clusters, rounds, spread):
    rng = random.Random(clusters)
    rows = [(i, [rng.randint(-spread, spread) + 3 * spread * (i % 4 == 0) for _ in range(3)]) for i in range(250)]
    rows += [rows[0], rows[7], (900, rows[1][1])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, vector array<bigint>, distance int")
    found = centroid_clusters.cluster(frame, clusters, rounds).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == settled(rows, clusters, rounds)
    total = {}
    for r in found:
        total[r.cluster] = total.get(r.cluster, 0) + r.distance
    assert all(r.cluster_inertia == total[r.cluster] and r.inertia == sum(total.values()) for r in found)


def test_only_expired_vectors_are_compared_again(spark, monkeypatch):
    """Vectors at the centre of a far cluster keep their place without being read."""
    rng, compared = random.Random(3), []
    rows = [(i, [10_000 * (i % 2) + rng.randint(0, 50), rng.randint(0, 50)]) for i in range(2_000)]
    keep = centroid_clusters.assign
    monkeypatch.setattr(centroid_clusters, "assign", lambda due, *rest: compared.append(due.count()) or keep(due, *rest))
    centroid_clusters.cluster(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), 2, 3).collect()
    assert compared[0] == 2_000 and sum(compared[-2:]) < 200


def test_no_vectors_have_no_clusters(spark):
    assert centroid_clusters.cluster(spark.createDataFrame([], "vec_id bigint, vector array<bigint>")).collect() == []
