"""Films liked by the same users, against every pair of every user's films."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from reelcat.operators import recommendations


def brute_force(likes, k, least):
    users = Counter(film for _, film in likes)
    shared = Counter()
    for user in {u for u, _ in likes}:
        shared.update(combinations(sorted(f for u, f in likes if u == user), 2))
    near = {}
    for (a, b), n in shared.items():
        if n >= least:
            for own, other in ((a, b), (b, a)):
                near.setdefault(own, []).append((-n / (users[a] + users[b] - n), -n, other))
    return {(own, i, other, -n, -s) for own, found in near.items() for i, (s, n, other) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("block", [4, 1_024])
def test_similar_films_with_a_user_who_likes_nearly_all(spark, block):
    rng = random.Random(block)
    likes = {("all", f"f{i}") for i in range(60)} | {("most", f"f{i}") for i in range(0, 60, 2)} | {("one", "f9"), ("One", "f9")}
    likes |= {(f"u{rng.randint(0, 40)}", f"f{int(70 * rng.random() ** 2)}") for _ in range(400)}
    films = spark.createDataFrame([(f"f{i}", None if i == 3 else f"Film {i}") for i in range(80)], "movie_id string, title_cn string")
    found = recommendations.similar_films(spark.createDataFrame(sorted(likes), "user_name string, movie_id string"), films, block=block).collect()
    assert {(r.movie_id, r.position, r.similar_id, r.shared, r.similarity) for r in found} == brute_force(likes, 10, 2)
    assert all(r.title == (None if r.similar_id == "f3" else f"Film {r.similar_id[1:]}") for r in found)


def test_only_the_nearest_films_leave_a_task(spark):
    """Of 40 films that the same three users like, each has 39 partners."""
    likes = spark.createDataFrame([(f"u{u}", i) for u in range(3) for i in range(40)], "user_name string, number bigint")
    found = recommendations.nearest_films(likes, [(3, 0)], 40, k=4, least=2, block=8).collect()
    assert {tuple(r) for r in found} == {(i, p, [n for n in range(5) if n != i][p - 1], 3, 1.0) for i in range(40) for p in range(1, 5)}
    assert len(found) == 4 * 40


def test_lists_of_users_go_to_few_stripes_however_many_films_there_are(spark):
    likes = spark.createDataFrame([(f"u{u}", i * 1_000) for u in range(2) for i in range(1_000)], "user_name string, number bigint")
    assert recommendations.nearest_films(likes, [(2, 0)], 1_000_000, k=1, least=2).rdd.getNumPartitions() == recommendations.STRIPES


def test_likes_follow_the_latest_rating(spark):
    rows = [
        (1, "f1", "ann", 5), (2, "f1", "ann", 2), (3, "f2", "ann", 1), (4, "f2", "ann", 4), (5, "f2", "ann", 0),
        (6, "f1", None, 5), (7, "gone", "bob", 5), (8, None, "bob", 5), (9, "f1", "Ann", 5), (10, "f1", "bob", 3),
    ]
    comments = spark.createDataFrame(rows, "id bigint, movie_id string, user_name string, rating_stars int")
    films = spark.createDataFrame([("f1",), ("f2",)], "movie_id string")
    assert {tuple(r) for r in recommendations.film_likes(comments, films).collect()} == {("ann", "f2"), ("Ann", "f1")}


def test_no_likes_give_no_films(spark):
    films = spark.createDataFrame([], "movie_id string, title_cn string")
    assert recommendations.similar_films(spark.createDataFrame([], "user_name string, movie_id string"), films).collect() == []


def rated_films(spark, rated, stars):
    rows = [(i, u, f, stars(u, f)) for i, (u, f) in enumerate(sorted(rated))]
    return spark.createDataFrame(rows, "id bigint, user_name string, movie_id string, stars int")


def test_predictions_follow_films_and_reach_every_user(spark):
    """Stars depend on the film alone here."""
    rng = random.Random(2)
    stars = {f"f{i:02}": 1 + i % 5 for i in range(30)}
    rated = {(f"u{rng.randint(0, 80)}", f"f{rng.randint(0, 27):02}") for _ in range(1_500)} | {("all", f) for f in stars} | {("new", "f29")}
    ratings = rated_films(spark, rated, lambda _, f: stars[f])
    kinds = spark.createDataFrame([(f, f"g{f[-1]}") for f in [*stars, "g1", "g2"]], "movie_id string, kind string")
    known, asked = ratings.where("id % 5 != 0"), ratings.where("id % 5 = 0")
    found = recommendations.predict(known, asked, kinds).collect()
    assert len(found) == asked.count() and all(1 <= r.predicted <= 5 for r in found)
    assert sum((r.stars - r.predicted) ** 2 for r in found) / len(found) < 0.1
    assert recommendations.predict(known.limit(0), asked, kinds).collect() == []
    assert recommendations.recommend(known.limit(0), kinds).collect() == []

    offers = {}
    for r in recommendations.recommend(ratings, kinds).collect():
        offers.setdefault(r.user_name, {})[r.position] = r.movie_id
    assert offers.keys() == {u for u, _ in rated} and set(offers["all"].values()) == {"g1", "g2"}
    for user, offered in offers.items():
        free = 32 - sum(u == user for u, _ in rated)
        assert sorted(offered) == list(range(1, min(10, free) + 1)) and not {(user, f) for f in offered.values()} & rated
    assert min(stars[f] for f in offers["new"].values()) >= 4


def test_tastes_for_kinds_of_film(spark):
    """Every user likes one of five kinds and dislikes the rest; recommendations are the best of all predictions."""
    rng = random.Random(5)
    kind = {f"f{i:03}": f"k{i % 5}" if i % 11 else "" for i in range(120)}
    rated = {(f"u{rng.randint(0, 39)}", f"f{int(120 * rng.random() ** 1.5):03}") for _ in range(1_600)} | {("one", "f001")}
    ratings = rated_films(spark, rated, lambda u, f: 5 if kind[f] == f"k{int(u[1:]) % 5 if u != 'one' else 1}" else rng.randint(1, 3))
    kinds = spark.createDataFrame(sorted(kind.items()), "movie_id string, kind string")
    found = recommendations.predict(ratings.where("id % 5 != 0"), ratings.where("id % 5 = 0"), kinds).collect()
    mean = sum(r.stars for r in found) / len(found)
    assert sum((r.stars - r.predicted) ** 2 for r in found) < 0.6 * sum((r.stars - mean) ** 2 for r in found)

    free = [(0, u, f, 0) for u in {u for u, _ in rated} for f in kind if (u, f) not in rated]
    asked = spark.createDataFrame(free, "id bigint, user_name string, movie_id string, stars int")
    best = {}
    for r in recommendations.predict(ratings, asked, kinds).collect():
        best.setdefault(r.user_name, []).append(r.predicted)
    offered = {}
    for r in recommendations.recommend(ratings, kinds, k=4).orderBy("position").collect():
        offered.setdefault(r.user_name, []).append(r.predicted)
    assert offered.keys() == best.keys()
    assert all(offered[u] == pytest.approx(sorted(best[u], reverse=True)[:4]) for u in best)
