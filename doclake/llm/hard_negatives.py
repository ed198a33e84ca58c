"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

*Angles.*  Every vector stores its angle to a few reference directions.  By the triangle
inequality the angle between two vectors lies between the difference and the sum of their
angles to any reference, which gives an interval for their cosine and, times both norms, for
their inner product.

*Windows.*  Rows of one label that have similar angles form a window.  An anchor is scored
in integers only against windows whose interval can still change its result.

Anchors are asked in blocks of bounded size that go to all tasks; rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from doclake.llm.common import reserve, stored

#: Rows of a window.
WINDOW = 128
#: Radians by which angle intervals are widened: far above what arc cosines lose to rounding.
SLACK = 1e-6


def whole_vectors(rows: DataFrame, vector: str, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``label``, ``vec`` (each component times ``scale``, rounded down) and ``others``.

    Rows without a label or vector, or with a component that is null or not finite, are left out.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vec"),
        *others,
    )


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference; a zero vector has the angle 0 to all."""
    width = max(vectors.shape[1], references.shape[1])
    vectors, references = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, references))
    norms = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    cosines = np.divide(vectors @ references.T, norms, out=np.ones_like(norms), where=norms > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(asked: tuple, low: tuple, high: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each asking vector with the rows of each window.

    ``asked`` holds norms and angles of the vectors; ``low`` and ``high`` the smallest and greatest
    ones in each window.
    """
    shape = len(asked[0]), len(low[0])
    near, far = np.zeros(shape), np.full(shape, np.pi)
    for own, least, most in zip(asked[1].T[:, :, None], low[1].T[:, None], high[1].T[:, None]):
        near = np.maximum(near, np.maximum(least - own, own - most))
        # The sum of two angles, or what it leaves to the full turn if that is less.
        far = np.minimum(far, np.maximum(np.minimum(most + own, np.pi), np.minimum(2 * np.pi - own - least, np.pi)))
    top, bottom = np.cos(np.maximum(near - SLACK, 0)), np.cos(np.minimum(far + SLACK, np.pi))
    norm = asked[0][:, None]
    spare = 1 + 1e-12 * norm * high[0]
    return norm * bottom * np.where(bottom < 0, high[0], low[0]) - spare, norm * top * np.where(top > 0, high[0], low[0]) + spare


class Windows:
    """Rows of one block in windows of one label and similar angles."""

    def __init__(self, rows: pd.DataFrame) -> None:
        turn = np.stack(rows["angles"])
        nearest = turn.argmin(1)
        order = np.lexsort((turn[np.arange(len(rows)), nearest], nearest, rows["label"]))
        turn, self.vectors = turn[order], matrix(rows["vec"])[order]
        self.ids, labels = rows["vec_id"].to_numpy(np.int64)[order], rows["label"].to_numpy()[order]
        changes = [*np.flatnonzero(np.diff(labels, prepend=labels[0] - 1)), len(rows)]
        self.starts = np.concatenate([np.arange(a, b, WINDOW) for a, b in zip(changes, changes[1:])])
        self.ends, self.labels = np.append(self.starts[1:], len(rows)), labels[self.starts]
        norms = np.linalg.norm(self.vectors, axis=1)
        self.low, self.high = (
            (f.reduceat(norms, self.starts), f.reduceat(turn, self.starts)) for f in (np.minimum, np.maximum)
        )
        #: Rows by descending id: a later place wins between equal scores.
        self.by_place = np.argsort(-self.ids, kind="stable")
        self.place = np.argsort(self.by_place)


def search(asked: pd.DataFrame, rows: Windows, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position in ``asked``, ``vec_id`` and score of the best ``k`` rows for each row of ``asked``.

    ``asked`` has ``anchor_id``, ``label``, ``vec``, ``angles`` and the scores ``least`` and ``most`` between
    which, both included, a row's score must lie.  Equal scores go by the smaller id.
    """
    questions, vectors = matrix(asked["vec"]), rows.vectors
    width = max(vectors.shape[1], questions.shape[1])
    vectors, questions = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, questions))
    lengths = np.linalg.norm(questions, axis=1)
    # A row's key is its score with its place behind it, in one number.
    bits = len(rows.ids).bit_length()
    greatest = lengths.max(initial=0) * rows.high[0].max(initial=0)
    kind = np.int64 if greatest < 2.0 ** min(52, 60 - bits) else object  # Python's integers have no limit
    if kind is object:
        vectors, questions = (np.vectorize(int, otypes=[object])(x) for x in (vectors, questions))
    end = int(greatest) + 2
    least, most = (np.array([min(max(int(x), -end), end) for x in asked[c]], dtype=kind) for c in ("least", "most"))
    floor, ceiling = least << bits, most + 1 << bits

    lower, upper = score_bounds((lengths, np.stack(asked["angles"])), rows.low, rows.high)
    fits = ((asked["label"].to_numpy()[:, None] == rows.labels) == same_label) & (lower <= most.astype(float)[:, None])
    upper = np.where(fits, upper, -np.inf)
    own, place = asked["anchor_id"].to_numpy(), rows.place.astype(kind)
    best = np.repeat(floor[:, None] - 1, k, 1)
    for at in np.argsort(-upper.max(0), kind="stable"):
        hot = np.flatnonzero(upper[:, at] >= (best.min(1) >> bits).astype(float))
        if not len(hot):
            continue
        part = slice(rows.starts[at], rows.ends[at])
        keys = ((questions[hot] @ vectors[part].T).astype(kind) << bits) + place[part]
        out = (keys < floor[hot, None]) | (keys >= ceiling[hot, None]) | (own[hot, None] == rows.ids[part])
        keys = np.concatenate([best[hot], np.where(out, floor[hot, None] - 1, keys)], 1)
        best[hot] = (np.sort(keys, 1) if kind is object else np.partition(keys, -k, 1))[:, -k:]
    found = best >= floor[:, None]
    scores = [min(max(int(x), -(2**63)), 2**63 - 1) for x in best[found] >> bits]
    ids = rows.ids[rows.by_place[(best[found] & (1 << bits) - 1).astype(np.int64)]]
    return np.nonzero(found)[0], ids, np.array(scores, np.int64)


def best_rows(asked: DataFrame, rows: DataFrame, same_label: bool, k: int, at_once: int) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``vec_id``, ``score`` and ``rank`` of the best ``k`` rows for each row of ``asked``.

    Each pass over ``rows`` answers about ``at_once`` rows of ``asked``, which are sent to all tasks.
    What a task has found raises the least score that its later rows need.
    """
    spark, folder = rows.sparkSession, reserve(rows.sparkSession, "best-rows")
    schema = "anchor_id long, positive_id long, vec_id long, score long"
    passes = max(1, -(-asked.count() // at_once))
    for turn in range(passes):
        sent = spark.sparkContext.broadcast(asked.where(F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(passes)) == turn).toPandas())

        def run(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            asked = sent.value.copy()
            for batch in batches:
                if not len(batch) or not len(asked):
                    continue
                which, ids, scores = search(asked, Windows(batch), same_label, k)
                out = asked[["anchor_id", "positive_id"]].iloc[which].assign(vec_id=ids, score=scores)
                yield out
                full = pd.Series(scores).groupby(which).agg(["size", "min"]).query("size == @k")["min"]
                asked.loc[full.index, "least"] = np.maximum(asked.loc[full.index, "least"], full)

        rows.mapInPandas(run, schema).write.mode("append").parquet(folder)
        sent.destroy()
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return spark.read.schema(schema).parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    vector: str = "embedding",
    scale: int = 256,
    references: int = 16,
    at_once: int = 20_000,
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of another label within a share of its score.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; ``anchor`` says which rows are anchors.  A score is the
    inner product of the vectors in whole steps of ``1 / scale``.  Positives are the best rows of
    the anchor's label; negatives those of other labels whose score lies between the two
    percentages of the positive's, ends included.  Equal scores go by the smaller id.

    Rows without id, label or vector, or with a component that is null or not finite, take no
    part.  Of rows with equal ids the one with the smallest label and vector counts.  Shorter
    vectors are filled up with zeros, and scores beyond 64 bits come out as the nearest long.
    A positive without negatives gives no row.  Other columns of ``rows`` are ignored.

    The reference directions are ``references`` rows, taken by the hash of their id; they
    change the time that a search takes, not its result.
    """
    first = F.min(F.struct("label", "vec", "is_anchor")).alias("first")
    whole = whole_vectors(rows.withColumn("is_anchor", F.coalesce(anchor, F.lit(False))), vector, scale, "is_anchor")
    whole = stored(whole.groupBy("vec_id").agg(first).select("vec_id", "first.*"), "whole-vectors")
    pivots = whole.where(F.exists("vec", lambda x: x != 0)).orderBy(F.xxhash64("vec_id")).limit(references).toPandas()["vec"]
    directions = matrix(pivots) if len(pivots) else np.ones((1, 1))

    def turned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(angles=[*angles(matrix(batch["vec"]), directions)])

    schema = "vec_id long, label long, vec array<long>, is_anchor boolean, angles array<double>"
    turned_rows = stored(whole.mapInPandas(turned, schema), "angles")
    anchors = turned_rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vec", "angles")
    everything = {"positive_id": F.lit(0).cast("long"), "least": F.lit(-(2**62)), "most": F.lit(2**62)}
    found = best_rows(anchors.withColumns(everything), turned_rows, True, positives, at_once)
    chosen = stored(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole scores between the shares: rounded up at the lower end, down at the upper one.
    score, whole_score = F.col("positive_score"), lambda x: F.expr(x).cast("long")
    asked = chosen.where(score >= 0).withColumns(
        {
            "least": whole_score(f"(cast(positive_score as decimal(20, 0)) * {percent[0]} + 99) div 100"),
            "most": whole_score(f"(cast(positive_score as decimal(20, 0)) * {percent[1]}) div 100"),
        }
    )
    asked = stored(asked.join(anchors, "anchor_id"), "asked")
    found = best_rows(asked, turned_rows, False, negatives, at_once)
    return found.join(chosen, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
