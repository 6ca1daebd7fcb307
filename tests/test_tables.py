"""Table jobs on small frames built here: keyed upserts, comment
replacement, statistics on empty and constant inputs, boards."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.operators import clean, rankings, stats, storage


def films(spark, rows):
    """Film rows (movie_id, title_cn, score, votes, seq) in the stored schema."""
    base = spark.createDataFrame(rows, "movie_id string, title_cn string, score double, votes bigint, seq bigint")
    return storage.evolve_schema(base, schemas.FILM_RECORDS)


def test_upsert_last_row_wins_whole_and_is_idempotent(spark):
    old = films(spark, [("1", "旧", 8.0, 10, 1), ("2", "二", 7.0, 5, 2)])
    batch = films(spark, [("1", None, 9.0, 20, 3), ("3", "三", 6.0, 1, 4), ("3", "三", 6.0, 1, 4)])
    merged = storage.upsert_movies(old, batch)
    rows = {r["movie_id"]: r for r in merged.collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["1"]["title_cn"] is None and rows["1"]["votes"] == 20
    again = storage.upsert_movies(merged, batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_replace_comments_per_film_of_the_batch(spark):
    schema = "id bigint, movie_id string, content string"
    old = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "z"), (4, None, "n")], schema)
    batch = spark.createDataFrame([(10, "a", "new"), (11, None, "m")], schema)
    out = storage.replace_comments(old, batch)
    assert sorted(r["id"] for r in out.collect()) == [3, 10, 11]
    assert sorted(r["id"] for r in storage.replace_comments(out, batch).collect()) == [3, 10, 11]


def test_evolve_schema_adds_missing_columns_as_null(spark):
    older = spark.createDataFrame([("1", 5)], "movie_id string, seq bigint")
    out = storage.evolve_schema(older, schemas.FILM_RECORDS)
    assert out.columns == schemas.FILM_RECORDS.names
    assert out.first()["summary"] is None


def test_dedup_keeps_first_arrival(spark):
    df = films(spark, [("1", "后", 1.0, 1, 9), ("1", "先", 2.0, 2, 3), ("2", "二", 3.0, 3, 5)])
    out = {r["movie_id"]: r["title_cn"] for r in clean.first_per_key(df).collect()}
    assert out == {"1": "先", "2": "二"}


def test_all_null_genres_give_an_empty_distribution(spark):
    df = spark.createDataFrame([("1", None), ("2", None)], "movie_id string, genres array<string>")
    assert stats.genre_distribution(df).count() == 0


def test_constant_columns_normalise_to_one(spark):
    valid = rankings.valid_metrics(films(spark, [("1", "a", 8.0, 100, 1), ("2", "b", 8.0, 100, 2)]))
    scores = [r["composite_score"] for r in rankings.composite_score(valid).collect()]
    assert scores == [1.0, 1.0]
    assert stats.score_vote_correlation(valid).first()["r"] is None


def test_histogram_of_a_constant_score_spans_half_a_point(spark):
    df = spark.createDataFrame([("1", 7.0), ("2", 7.0), ("3", None)], "movie_id string, score double")
    rows = stats.score_histogram(df).orderBy("bin").collect()
    assert len(rows) == 15 and sum(r["films"] for r in rows) == 2
    assert rows[0]["lower"] == 6.5 and abs(rows[-1]["upper"] - 7.5) < 1e-12


def test_histogram_counts_add_up_and_the_maximum_is_in_the_last_bin(spark):
    scores = [(str(i), float(i) / 10) for i in range(101)]
    df = spark.createDataFrame(scores, "movie_id string, score double")
    rows = stats.score_histogram(df).orderBy("bin").collect()
    assert sum(r["films"] for r in rows) == 101
    assert rows[-1]["films"] >= 1


def test_quadrants_cover_every_plausible_film(spark):
    rows = [(str(i), f"t{i}", 5.0 + (i % 5), i * 10, i) for i in range(1, 21)] + [("x", "bad", 11.0, 5, 99)]
    valid = rankings.valid_metrics(films(spark, rows))
    quads = rankings.quadrants(valid)
    assert quads.count() == 20
    assert quads.where(F.col("weight") < 12).count() == 0


def test_board_ties_break_by_movie_id(spark):
    valid = rankings.valid_metrics(films(spark, [("b", "x", 9.0, 5, 1), ("a", "y", 9.0, 5, 2), ("c", "z", 1.0, 1, 3)]))
    board = rankings.board_high_score(rankings.composite_score(valid)).orderBy("position").collect()
    assert [r["movie_id"] for r in board] == ["a", "b", "c"]
    assert [r["position"] for r in board] == [1, 2, 3]


def test_histogram_score_on_an_edge_goes_to_the_bin_it_opens(spark):
    """0.7 is the lower edge of bin 4 when 0 to 3.5 is cut in 15; the plain
    quotient (0.7 / (3.5 / 15)) rounds just below 3 and would say bin 3."""
    df = spark.createDataFrame([("1", 0.0), ("2", 0.7), ("3", 3.5)], "movie_id string, score double")
    rows = {r["bin"]: r["films"] for r in stats.score_histogram(df).collect()}
    assert rows[1] == 1 and rows[4] == 1 and rows[15] == 1 and rows[3] == 0


def catalogue(spark):
    """Made-up cleaned films for the search filters."""
    rows = [
        ("1", "天堂之门", None, 8.5, 1000, 1994, ["剧情", "爱情"], "导演: 甲  主演: 乙", 1),
        ("2", "Lion King", "狮子王", 9.0, 2000, 1994, ["动画"], "导演: Roger  主演: X", 2),
        ("3", "无名", "Of Gods", None, 10, 1999, ["剧情之外"], None, 3),
        ("4", "城市之光", None, 7.9, 10, 1931, ["喜剧", "剧情"], "导演: 卓别林", None),
        ("5", "另一部", None, 9.5, 5, 0, None, None, 4),
    ]
    df = spark.createDataFrame(
        rows, "movie_id string, title_cn string, title_foreign string, score double, votes bigint, year int, "
              "genres array<string>, people_info string, rank int")
    return df


def test_faceted_search_filters_combine_with_and(spark):
    from reelcat.operators import catalog

    films = catalogue(spark)

    def ids(df):
        return sorted(r["movie_id"] for r in df.collect())

    assert ids(catalog.faceted_search(films, q="之")) == ["1", "3", "4"]
    assert ids(catalog.faceted_search(films, q=" LION ", genre=" ", decade="")) == ["2"]
    assert ids(catalog.faceted_search(films, genre="剧情")) == ["1", "4"]
    assert ids(catalog.faceted_search(films, min_score=8.0)) == ["1", "2", "5"]
    assert ids(catalog.faceted_search(films, decade="1990s")) == ["1", "2", "3"]
    assert ids(catalog.faceted_search(films, q="之", genre="剧情", min_score=8.0, decade="1990s")) == ["1"]
    assert ids(catalog.faceted_search(films)) == ["1", "2", "3", "4", "5"]


def test_catalog_listing_numbers_in_rank_order_and_table_search(spark):
    from reelcat.operators import catalog

    listing = catalog.catalog_listing(catalogue(spark)).orderBy("ordinal").collect()
    assert [r["movie_id"] for r in listing] == ["1", "2", "3", "5", "4"]
    assert [r["ordinal"] for r in listing] == [1, 2, 3, 4, 5]
    first = listing[0]
    assert first["score_text"] == "8.5" and first["votes_text"] == "1,000" and first["director"] == "甲"
    assert first["complete"] is True and listing[3]["complete"] is False
    found = catalog.table_search(catalog.catalog_listing(catalogue(spark)), "ROGER", 8.5)
    assert [r["movie_id"] for r in found.collect()] == ["2"]


def test_vote_medians_of_even_and_odd_counts(spark):
    big = 5 * 10**15
    for votes, median in ([10, 20, 30, 40, 1000, 7, 7, 7], 15.0), ([3, 9, big], 9.0), ([big, big + 2, 1, big + 4], big + 1.0), ([4], 4.0), ([], None):
        valid = rankings.valid_metrics(films(spark, [(str(i), "t", 5.0, v, i) for i, v in enumerate(votes)]))
        assert spark.range(1).select(rankings.median_votes(valid).alias("m")).first()["m"] == median


def test_density_needs_two_scores_and_some_spread(spark):
    schema = "movie_id string, score double"
    assert stats.score_density(spark.createDataFrame([("1", 8.0)], schema)).count() == 0
    assert stats.score_density(spark.createDataFrame([("1", 8.0), ("2", 8.0)], schema)).count() == 0
    spread = spark.createDataFrame([("1", 7.0), ("2", 8.0), ("3", 9.0)], schema)
    points = stats.score_density(spread).orderBy("k").collect()
    assert len(points) == 200 and points[0]["point"] == 7.0 and abs(points[-1]["point"] - 9.0) < 1e-9
    assert points[100]["value"] > points[0]["value"]


def test_genre_shares_of_the_top_eight_sum_to_one(spark):
    genres = [["剧情", "爱情"], ["剧情"], ["喜剧"], ["动作", "科幻"], ["a"], ["b"], ["c"], ["d"], ["e"], None]
    df = spark.createDataFrame([(str(i), g) for i, g in enumerate(genres)], "movie_id string, genres array<string>")
    shares = stats.genre_share(df).orderBy("position").collect()
    assert len(shares) == 8 and shares[0]["genre"] == "剧情" and shares[0]["films"] == 2
    assert abs(sum(r["share"] for r in shares) - 1.0) < 1e-12
