"""Comment sentiment from naive Bayes token weights, and term counts.

Training counts tokens per class with one grouped aggregate; scoring
explodes each comment's tokens, joins the weights and sums per comment.
Token counts combine map-side, so a very frequent token is reduced in each
task before the shuffle.  The weights table is a written table (it is a
model), and it is broadcast only when its row count and size are under limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.tokens import tokens
from reelcat.operators.rankings import top_k

POSITIVE_ABOVE, NEGATIVE_BELOW = 0.6, 0.4
NEUTRAL_SCORE = 0.5
# The token weights are shipped to every task only under both limits.
BROADCAST_WEIGHTS_MAX_ROWS = 2_000_000
BROADCAST_WEIGHTS_MAX_BYTES = 256 * 1024 * 1024
MIN_TERM_LENGTH = 2
SENTIMENT_LABELS = ["positive", "neutral", "negative"]


def fit_token_weights(train: DataFrame, text: str = "text", label: str = "positive") -> tuple[DataFrame, DataFrame]:
    """Add-one naive Bayes log-odds per token, and a one-row prior table.

    w(t) = ln((c1 + 1) / (N1 + V)) - ln((c0 + 1) / (N0 + V)); the prior is
    ln(D1 / D0) over labelled texts.  Returns (weights, prior)."""
    occurrences = train.select(F.col(label).alias("y"), F.explode(tokens(F.col(text))).alias("token"))
    counts = occurrences.groupBy("token").agg(
        F.count_if(F.col("y") == 1).alias("c1"), F.count_if(F.col("y") == 0).alias("c0")
    )
    totals = counts.agg(F.sum("c1").alias("n1"), F.sum("c0").alias("n0"), F.count(F.lit(1)).alias("v"))
    total = totals.select(F.struct("n1", "n0", "v")).scalar()
    n1, n0, v = (total[c] for c in ("n1", "n0", "v"))
    weights = counts.select(
        "token", (F.log((F.col("c1") + 1) / (n1 + v)) - F.log((F.col("c0") + 1) / (n0 + v))).alias("weight")
    )
    prior = train.agg(
        F.log(F.try_divide(F.count_if(F.col(label) == 1).cast("double"), F.count_if(F.col(label) == 0).cast("double")))
        .alias("prior")
    )
    return weights, prior


def score_comments(comments: DataFrame, weights: DataFrame, prior: DataFrame, broadcast: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Probability that each comment is positive; NULL or tokenless text 0.5.

    Unseen tokens weigh 0.  ``broadcast`` ships the weights to every task
    (for a weights table of checked, bounded size).  The token rows of one
    comment sit together in one task, so the per-comment sum is reduced
    before its shuffle; ``carry`` columns of the comment (such as its film)
    ride along and are returned after ``id``."""
    w = F.broadcast(weights) if broadcast else weights
    exploded = comments.select("id", *carry, F.explode_outer(tokens(F.col("content"))).alias("token"))
    summed = exploded.join(w, "token", "left").groupBy("id", *carry).agg(
        F.sum(F.coalesce("weight", F.lit(0.0))).alias("s"), F.count("token").alias("n")
    )
    p = prior.select("prior").scalar()
    score = F.when(F.col("n") > 0, 1 / (1 + F.exp(-(p + F.col("s"))))).otherwise(F.lit(NEUTRAL_SCORE))
    return summed.select("id", *carry, score.alias("score"))


def small_enough_to_broadcast(weights: DataFrame) -> bool:
    """Whether a written weights table is small enough to ship to every task:
    its row count and token bytes (plus a double per row) are both bounded."""
    rows, size = weights.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("token") + 8), F.lit(0))
    ).first()
    return rows <= BROADCAST_WEIGHTS_MAX_ROWS and size <= BROADCAST_WEIGHTS_MAX_BYTES


def sentiment_scores(comments: DataFrame, train: DataFrame, weights_path: str | None = None,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Fit weights on ``train`` and score ``comments``.

    With ``weights_path`` the weights are written there first; their row
    count then decides whether to broadcast them."""
    weights, prior = fit_token_weights(train)
    small = False
    if weights_path is not None:
        weights.write.mode("errorifexists").parquet(weights_path)
        weights = weights.sparkSession.read.parquet(weights_path)
        small = small_enough_to_broadcast(weights)
    return score_comments(comments, weights, prior, broadcast=small, carry=carry)


def sentiment_label(score):
    """positive above 0.6, negative below 0.4, else neutral."""
    return F.when(score > POSITIVE_ABOVE, "positive").when(score < NEGATIVE_BELOW, "negative").otherwise("neutral")


def sentiment_distribution(scores: DataFrame) -> DataFrame:
    """Comments per label with its rate; always three rows."""
    agg = scores.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(sentiment_label(F.col("score")) == lab).alias(lab) for lab in SENTIMENT_LABELS],
    )
    long = agg.unpivot(["total"], SENTIMENT_LABELS, "label", "comments")
    rate = F.coalesce(F.try_divide(F.col("comments").cast("double"), F.col("total").cast("double")), F.lit(0.0))
    return long.select("label", F.col("comments").cast("bigint").alias("comments"), rate.alias("rate"))


def most_positive(scores: DataFrame, k: int = 15) -> DataFrame:
    """Film ids whose comments score most positive on average (no minimum count).

    ``scores`` carries each comment's ``movie_id``.  The per-film mean is a
    map-side combined aggregate, so a film holding many comments is reduced
    in each task."""
    per_film = scores.groupBy("movie_id").agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("comments")
    )
    order = [F.col("mean_score").desc(), F.col("movie_id").asc()]
    return top_k(per_film, order, k)


def sentiment_by_movie(scores: DataFrame, films: DataFrame, k: int = 15) -> DataFrame:
    """``most_positive`` with titles (``title_cn``, else the film id)."""
    return with_titles(most_positive(scores, k), films)


def with_titles(board: DataFrame, films: DataFrame) -> DataFrame:
    """The rows of ``most_positive`` with the titles of their films."""
    titles = films.select("movie_id", F.col("title_cn").alias("_title"))
    return board.join(titles, "movie_id", "left").select(
        "position", "movie_id", F.coalesce("_title", "movie_id").alias("title"), "mean_score", "comments"
    )


def count_terms(comments: DataFrame, stop_words: DataFrame, *per: str) -> DataFrame:
    """Occurrences of every comment token of two or more characters that is not
    a stop word (compared lower-cased), for each value of the ``per`` columns."""
    terms = comments.select(*per, F.explode(tokens(F.col("content"))).alias("token")).where(
        F.char_length("token") >= MIN_TERM_LENGTH
    )
    stops = stop_words.select(F.lower("token").alias("token")).distinct()
    # Counted before stop words go, so a common word is one row when it is joined.
    counts = terms.groupBy(*per, "token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.join(stops, "token", "left_anti")


def term_frequencies(comments: DataFrame, stop_words: DataFrame, k: int = 180) -> DataFrame:
    """The ``k`` most frequent comment terms."""
    order = [F.col("occurrences").desc(), F.col("token").asc()]
    return top_k(count_terms(comments, stop_words), order, k).select("position", "token", "occurrences")


def film_keywords(terms: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms that set each film's comments apart from other films'.

    ``terms`` holds ``movie_id, token, occurrences``.  A term weighs its
    occurrences times ln(films / films that have it); terms of all films go."""
    films = terms.select("movie_id").distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    spread = terms.groupBy("token").agg(F.count(F.lit(1)).alias("films")).where(F.col("films") < films)
    weighed = terms.join(spread, "token").select(
        "movie_id", F.col("token").alias("term"), "occurrences",
        (F.col("occurrences") * F.log(films / F.col("films"))).alias("weight"),
    )
    best = Window.partitionBy("movie_id").orderBy(F.round("weight", 9).desc(), F.col("term").asc())
    ranked = weighed.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("movie_id", "position", "term", "occurrences", "weight")


def cross_validate(train: DataFrame, folds: int = 5) -> DataFrame:
    """Labelled texts per fold, given label and predicted label.

    A text belongs to fold ``sample_id`` modulo ``folds`` and is scored with
    weights fitted on the other folds.  Combinations that no text has count 0."""
    fold = F.pmod("sample_id", F.lit(folds)).cast("int")
    judged = None
    for held_out in range(folds):
        weights, prior = fit_token_weights(train.where(fold != held_out))
        texts = train.where(fold == held_out).select(F.col("sample_id").alias("id"), F.col("text").alias("content"), "positive")
        # Without texts of both labels to learn from there is no prior, and no score.
        score = F.coalesce("score", F.lit(NEUTRAL_SCORE))
        scored = score_comments(texts, weights, prior, carry=("positive",)).select(
            F.lit(held_out).alias("fold"), "positive", sentiment_label(score).alias("predicted")
        )
        judged = scored if judged is None else judged.union(scored)
    counts = judged.groupBy("fold", "positive", "predicted").agg(F.count(F.lit(1)).alias("samples"))
    every = train.sparkSession.range(folds).select(
        F.col("id").cast("int").alias("fold"), F.explode(F.array(F.lit(0), F.lit(1))).alias("positive")
    ).select("*", F.explode(F.array(*map(F.lit, SENTIMENT_LABELS))).alias("predicted"))
    return every.join(counts, ["fold", "positive", "predicted"], "left").select(
        "fold", "positive", "predicted", F.coalesce("samples", F.lit(0)).alias("samples")
    )
