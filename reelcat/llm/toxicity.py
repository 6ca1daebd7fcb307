"""A toxicity classifier that does not hold group names against a text.

The model is a logistic regression on which words a text has, and on how its words
begin, so that an insult is known in all its endings.  It is fitted on a bounded sample
of labelled texts.  Fitting adds counterfactuals: each sampled text that names a group is
scored again with every other group of the same kind in its place, and the squared change
of score is penalised, so naming one group rather than another can't make a text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.texts import keep_rows, map_texts, passing_step, texts

WORD = re.compile(r"[^\W\d_]+")
# Names of groups, by kind; any name of a kind can stand for another.
GROUPS = (
    ("women", "men", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "transgender", "bisexual"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
)


# Letters of a word's beginning.
STEM = 4


def marks(text: str) -> set[str]:
    """The words of a text, and the first letters of its longer ones, marked by a star."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:STEM] + "*" for word in words if len(word) > STEM}


class Model(NamedTuple):
    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        found = self.weights.keys() & marks(text)
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, sorted(found))))))


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int = 20_000) -> DataFrame:
    """(text, toxic) of at most ``limit`` labelled documents, those whose doc_id hashes lowest.

    The sampled labels are small enough for every task, so texts are read but not shuffled.
    Labels other than 0 and 1 are left out; of rows that repeat a doc_id one text counts.
    """
    some = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(some), "doc_id")
    return found.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")


def telling_marks(marked: DataFrame, evidence: float) -> list[str]:
    """Marks whose share of texts differs between the two labels by ``evidence`` standard errors or more."""
    sizes = marked.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(n or 0) + 1 for n in sizes)
    counts = marked.select("toxic", F.explode("marks").alias("mark")).groupBy("mark").agg(F.sum("toxic").alias("t"), F.count("toxic").alias("n"))
    share = F.col("n") / (toxic + clean)
    gap = F.abs(F.col("t") / toxic - (F.col("n") - F.col("t")) / clean)
    error = F.sqrt(share * (1 - F.least(share, F.lit(0.999))) * (1 / toxic + 1 / clean))
    return [row.mark for row in counts.where("n >= 3").where(gap >= evidence * error).orderBy("mark").collect()]


def fit(labelled: DataFrame, evidence: float = 5.0, fairness: float = 10.0, groups: Sequence[Sequence[str]] = GROUPS) -> Model:
    """Fit a model on rows of (text, toxic 0/1), a sample that the driver can hold as lists of telling marks.

    Every word and beginning with enough ``evidence`` gets a weight.  Rows with a null
    label are left out.  Without any rows the model scores every text 0.5.
    """
    labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
    names = [name for kind in groups for name in kind]
    with passing_step(map_texts(labelled.select("toxic", "text"), lambda text: (sorted(marks(text)),), "marks array<string>"), "text_marks") as marked:
        # A beginning that a group's name has too would be weighed behind its back.
        hidden = {name[:STEM] + "*" for name in names}
        chosen = list(dict.fromkeys(names + [mark for mark in telling_marks(marked, evidence) if mark not in hidden]))
        rows = marked.select("toxic", F.array_intersect("marks", F.lit(chosen)).alias("found")).collect()
    if not rows:
        return Model(0.0, {})
    place = {mark: i for i, mark in enumerate(chosen)}
    found = [[place[mark] for mark in row.found] for row in rows]
    swaps = []
    for kind in groups:
        own = [place[name] for name in kind]
        for i, has in enumerate(found):
            named = set(has) & set(own)
            swaps += [(i, a, b) for a in sorted(named) for b in own if b not in named]
    y = np.array([row.toxic for row in rows], np.float64)
    return Model(*_regress(found, y, np.array(swaps, np.int64).reshape(-1, 3), fairness, chosen))


def _regress(found: list[list[int]], y: np.ndarray, swaps: np.ndarray, fairness: float, names: list[str]) -> tuple[float, dict[str, float]]:
    """Bias and weights after penalised gradient descent with adaptive steps; ``found`` has the marks of each text."""
    text, mark = np.repeat(np.arange(len(y)), [len(has) for has in found]), np.array([m for has in found for m in has], np.int64)
    weights, bias = np.zeros(len(names) + 1), len(names)
    weights[bias] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    by_mark = lambda values: np.append(np.bincount(mark, values[text], len(names)), values.sum())
    row, one, other = swaps.T
    for step in range(1, 601):
        logit = np.bincount(text, weights[mark], len(y)) + weights[bias]
        score = 1 / (1 + np.exp(-logit))
        slope = by_mark((score - y) / len(y)) + 2e-4 * np.append(weights[:-1], 0)
        if len(swaps):
            swapped = 1 / (1 + np.exp(-(logit[row] - weights[one] + weights[other])))
            change = 2 * fairness * (score[row] - swapped) / len(swaps)
            at, after = change * score[row] * (1 - score[row]), change * swapped * (1 - swapped)
            slope += by_mark(np.bincount(row, at - after, len(y)))
            slope += np.bincount(one, after, len(slope)) - np.bincount(other, after, len(slope))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return float(weights[bias]), {name: float(w) for name, w in zip(names, weights[:-1], strict=True) if abs(w) > 1e-3}


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every document; a null text scores as an empty one."""
    scored = map_texts(texts(documents), lambda text: (model.score(text),), "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that the model doesn't reject, with all their columns."""
    return keep_rows(documents, "text", lambda text: model.score(text) < 0.5)
