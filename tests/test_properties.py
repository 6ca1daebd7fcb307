"""Properties that hold on any input: idempotence, independence from how the
input is partitioned, and counts that add up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelcat.functions.text import normalize_text
from reelcat.operators import clean, rankings, stats, storage
from reelcat.sources.tables import read_table

from oracle_check import data_dir, normalise

SPACES = [" ", "\t", "\n", " ", "　", " ", "/"]
PIECES = st.lists(st.sampled_from(SPACES + ["a", "好", "B", ".", "…"]), max_size=12).map("".join)


def rows(df):
    """Rows in a fixed order, NaN made comparable."""
    return normalise([tuple(r) for r in df.collect()])


@settings(max_examples=5, deadline=None)
@given(st.lists(PIECES, min_size=20, max_size=60))
def test_normalize_text_is_idempotent_and_trimmed(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_text("t").alias("n"))
    twice = once.select("n", normalize_text("n").alias("nn")).collect()
    for r in twice:
        assert r["n"] == r["nn"]
        assert not r["n"].startswith((" ", "/")) and not r["n"].endswith((" ", "/"))
        assert "  " not in r["n"]


def test_comment_dedup_is_idempotent(spark, odd_root):
    comments = read_table(spark, odd_root, "film_comments")
    once = clean.dedup_comments(comments)
    assert rows(clean.dedup_comments(once)) == rows(once)


def test_cleaning_does_not_depend_on_input_partitioning(spark, odd_root):
    films = read_table(spark, odd_root, "film_records")
    assert rows(clean.clean_movies(films.repartition(7, "seq"))) == rows(clean.clean_movies(films.coalesce(1)))


def test_upsert_of_real_batches_is_idempotent(spark, odd_root):
    films = read_table(spark, odd_root, "film_records")
    cut = films.select(F.percentile_approx("seq", 0.5)).first()[0]
    existing, batch = films.where(F.col("seq") < cut), films.where(F.col("seq") >= cut)
    once = storage.upsert_movies(existing, batch)
    assert rows(storage.upsert_movies(once, batch)) == rows(once)
    assert once.count() == films.select("movie_id").distinct().count()


def test_histogram_and_quadrant_counts_add_up(spark):
    films = clean.clean_movies(read_table(spark, data_dir("sf0.01"), "film_records"))
    scored = films.where(F.col("score").isNotNull()).count()
    assert stats.score_histogram(films).agg(F.sum("films")).first()[0] == scored
    valid = rankings.valid_metrics(films)
    quads = rankings.quadrants(valid).groupBy("quadrant").count()
    assert quads.agg(F.sum("count")).first()[0] == valid.count()


def test_a_film_with_a_third_of_all_comments(spark):
    """Made-up comments: film 'hot' holds a third of them. Results with skew
    splitting forced on equal a plain count."""
    from reelcat.operators import comments as comment_ops

    rows = [(i, "hot" if i % 3 == 0 else f"f{i % 50}", f"u{i % 97}", "5", f"2024-01-{1 + i % 28:02d} 10:00:00",
             f"text {i % 400}", 5) for i in range(6000)]
    table = spark.createDataFrame(rows, "id bigint, movie_id string, user_name string, rating_text string, "
                                        "comment_time string, content string, rating_stars int")
    films = spark.createDataFrame([("hot", "热门"), ("f1", "一")], "movie_id string, title_cn string")
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        first = comment_ops.first_comments(table).where("movie_id = 'hot'").orderBy("rank").collect()
        titled = comment_ops.comments_with_titles(table, films)
        deduped = clean.dedup_comments(table).count()
        hot_titles = titled.where("movie_id = 'hot'").select("title").distinct().collect()
        titled_count = titled.count()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert [r["id"] for r in first] == list(range(0, 36, 3))
    assert titled_count == 6000 and [r["title"] for r in hot_titles] == ["热门"]
    distinct_keys = len({(r[1], r[2], r[4], r[5]) for r in rows})
    assert deduped == distinct_keys
