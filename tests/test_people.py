"""Circles of film people, against a plain search.  All names are made up for the tests."""

from __future__ import annotations

import random

from reelcat.operators import graphs, people

SCHEMA = "movie_id string, directors array<string>, writers array<string>, actors array<string>"


def plain_circles(films):
    named = [{n for role in roles if role for n in role} for _, *roles in films]
    counts = {n: sum(n in f for f in named) for f in named for n in f}
    near = {n: set().union(*(f for f in named if n in f)) for n in counts}
    found, left = set(), set(counts)
    while left:
        circle, edge = set(), {next(iter(left))}
        while edge:
            circle |= edge
            edge = set().union(*(near[n] for n in edge)) - circle
        hub = min(circle, key=lambda n: (-counts[n], n))
        steps, edge, far = {}, {hub}, 0
        while edge:
            steps |= dict.fromkeys(edge, far)
            edge, far = set().union(*(near[n] for n in edge)) - steps.keys(), far + 1
        found |= {(n, hub, len(circle), steps[n]) for n in circle}
        left -= circle
    return found


def test_circles_of_a_random_catalogue_and_of_a_long_chain(spark):
    rng = random.Random(4)
    name = lambda: f"p{rng.randint(0, 60)}"
    films = [(f"f{i}", [name()], None if i % 3 else [name()], [name() for _ in range(rng.randint(0, 2))]) for i in range(35)]
    films += [(f"c{i}", [f"chain{i}"], [], [f"chain{i + 1}", f"chain{i}"]) for i in range(12)]
    films += [("alone", ["Alone"], None, ["Alone"]), ("nobody", None, [], None), ("case", ["alone"], None, None)]
    found = people.collaboration_circles(spark.createDataFrame(films, SCHEMA)).collect()
    assert len(found) == len({r.person for r in found}) and {tuple(r) for r in found} == plain_circles(films)


def test_no_films_have_no_circles(spark):
    assert people.collaboration_circles(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in graphs.smallest_reachable(links).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}
