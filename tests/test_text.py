"""Text jobs without a SQL statement of their result: the sentiment model is
checked on held-out labelled texts, the trial-crawl limit against a plain
sort of every list item."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelcat.functions.tokens import tokens
from reelcat.operators import sentiment
from reelcat.plans import jobs
from reelcat.sources.tables import read_table

from oracle_check import data_dir


def test_naive_bayes_weights_beat_the_majority_label_on_held_out_texts(spark):
    """Fit on four fifths of the labelled texts, score the rest: the model
    must be right more often than always answering the commoner label."""
    labelled = read_table(spark, data_dir("sf0.1"), "sentiment_train")
    held_out = F.xxhash64("sample_id") % 5 == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    weights, prior = sentiment.fit_token_weights(train)
    as_comments = test.select(F.col("sample_id").alias("id"), F.col("text").alias("content"), "positive")
    scored = sentiment.score_comments(as_comments, weights, prior, carry=("positive",))
    right = ((F.col("score") > 0.5).cast("int") == F.col("positive")).cast("double")
    n, accuracy, positives = scored.agg(F.count(F.lit(1)), F.avg(right), F.avg("positive")).first()
    majority = max(positives, 1 - positives)
    assert n > 300
    assert accuracy > majority + 0.02, (accuracy, majority)


def test_tokens_lower_case_letter_runs_and_han_pairs(spark):
    # Made-up comment text for the tokenizer.
    df = spark.createDataFrame([("Great 电影很好看!! a 好",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["great", "电影", "影很", "很好", "好看", "a", "好"], []]


def test_limit_movies_takes_the_first_items_in_page_order(spark):
    root = data_dir("sf0.01")
    items = jobs.extract_list_items(spark, root).select("page_id", "position", "movie_id").collect()
    expected = sorted(items, key=lambda r: (r["page_id"], r["position"]))[:jobs.TRIAL_LIMIT]
    got = jobs.limit_movies(spark, root).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r["page_id"], r["position"], r["movie_id"]) for r in got] == [tuple(r) for r in expected]
    everything = jobs.limit_movies(spark, root, n=0)
    assert everything.count() == len(items)
