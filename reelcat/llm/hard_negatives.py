"""Hard negatives for contrastive training, from scores cut into slots.

For an anchor and one of its positives, a hard negative is a row of another label
that scores nearly as high as the positive, but not so high that it may be a
positive without the label.  The windows of an anchor's positives overlap.  Their
upper limits cut all scores into disjoint slots, so every row belongs to one slot,
and a task needs to keep only the best few rows of each slot.  The window of a
positive begins at one of the limits: its best rows are the best of that slot and
all lower ones, read off one descending list per anchor.

Scores are inner products of integer vectors, so equal scores are truly equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcat.llm.vectors import compare_blocks, exact, matrix
from reelcat.session import work_root

# Anchors whose scores with a block of rows are held at once.
HELD = 128


def best_of_slots(scores: np.ndarray, allowed: np.ndarray, limits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, slot, row): of each slot the ``k`` allowed rows with the highest scores, ties to the smaller id.

    ``limits`` has the upper limits of an anchor's slots in descending order; a score
    is in the last slot whose limit it doesn't exceed.
    """
    anchor, row = np.nonzero(allowed & (scores <= limits[:, :1]))
    score = scores[anchor, row]
    slot = (limits[anchor] >= score[:, None]).sum(axis=1) - 1
    order = np.lexsort((ids[row], -score, slot, anchor))
    anchor, slot, row = anchor[order], slot[order], row[order]
    group = anchor * limits.shape[1] + slot
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    place = np.arange(len(group)) - np.repeat(begins, np.diff(begins, append=len(group)))
    return anchor[place < k], slot[place < k], row[place < k]


def _best_rows(rows: DataFrame, anchors: DataFrame, k: int, same: bool, low: int, high: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score): per slot the ``k`` best rows, of the anchor's label or of others.

    The slots of an anchor end at ``high`` percent of its ``positives``; rows under
    ``low`` percent of all of them are left out.  Without positives all scores are one slot.
    """

    def compare(asking: pa.Table, data: pa.Table) -> pa.Table:
        ids, labels = data["vec_id"].to_numpy(), data["label"].to_numpy()
        queries, vectors = exact(matrix(asking["vector"]), matrix(data["vector"]))
        names, own = asking["vec_id"].to_numpy(), asking["label"].to_numpy()
        if same:
            limits, least = np.full((len(names), 1), np.inf), np.full(len(names), -np.inf)
        else:
            positives = asking["positives"].to_pylist()
            limits = np.full((len(names), max(map(len, positives))), -np.inf, queries.dtype)
            for i, scores in enumerate(positives):
                limits[i, : len(scores)] = [score * high // 100 for score in scores]
            least = np.array([-(-min(scores) * low // 100) for scores in positives], queries.dtype)
        found = []
        for start in range(0, len(names), HELD):
            part = slice(start, start + HELD)
            scores = queries[part] @ vectors.T
            allowed = (own[part, None] == labels) == same
            allowed &= (names[part, None] != ids) & (scores >= least[part, None])
            anchor, slot, row = best_of_slots(scores, allowed, limits[part], ids, k)
            found.append((names[part][anchor], slot, ids[row], scores[anchor, row].astype(np.int64)))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["anchor_id", "slot", "vec_id", "score"])

    found = compare_blocks(rows, anchors, compare, "anchor_id bigint, slot int, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The hardest negatives of each anchor for each of its positives.

    Both frames have vec_id, label and ``vector``, whose components are integers and
    whose inner products fit a bigint.  An anchor's positives are the ``positives``
    other rows of its label with the highest scores.  Its negatives for one of them are
    the first ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of the positive.  Higher scores come first, then smaller ids; with fewer
    rows all are returned, and a positive without negatives has no row.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Rows with a null in any of the three columns take no part; of rows that repeat a
    vec_id the smallest counts.  Only vectors of the same length are compared.
    """
    work_root(rows.sparkSession)
    single = lambda f: (
        f.where("vec_id is not null and label is not null and vector is not null")
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    )
    rows, anchors = single(rows).checkpoint(), single(anchors).checkpoint()
    near = _best_rows(rows, anchors, positives, True, low, high)
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("near")).checkpoint()
    scores = F.transform("near", lambda p: -p.minus)
    asking = anchors.join(near, anchors.vec_id == near.anchor_id).select("vec_id", "label", "vector", scores.alias("positives"))
    slots = _best_rows(rows, asking, negatives, False, low, high)
    slots = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "slot"))).alias("slots"))
    windows = near.select("anchor_id", F.posexplode("near").alias("slot", "positive")).join(slots, "anchor_id")
    reached = F.slice(F.filter("slots", lambda n: n.slot >= F.col("slot")), 1, negatives)
    chosen = F.filter(reached, lambda n: n.minus * 100 <= F.col("positive.minus") * low)
    return windows.select("anchor_id", "positive", F.posexplode(chosen).alias("rank", "negative")).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("rank") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        (-F.col("positive.minus")).alias("positive_score"), (-F.col("negative.minus")).alias("negative_score"),
    )
