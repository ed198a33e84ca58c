"""Hard negatives against a plain search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from doclake.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>, score string, vec long, angles string"


def plainly(rows, is_anchor, positives, negatives, percent, scale=256):
    whole = {}
    for vec_id, label, vector, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        one = (label, [math.floor(x * scale) for x in vector])
        whole[vec_id] = min(whole.get(vec_id, one), one)
    out = set()
    for anchor, (label, vector) in whole.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, x[1])), i) for i, x in whole.items() if i != anchor)
        for score, positive in [x for x in scored if whole[x[1]][0] == label][:positives]:
            fits = [x for x in scored if whole[x[1]][0] != label and percent[0] * -score <= 100 * -x[0] <= percent[1] * -score]
            out |= {(anchor, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(fits[:negatives], 1)}
    return out


def made_up_rows(size, chance):
    """Clusters, copies, zero vectors, short ones and odd rows."""
    centres = [[chance.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(size):
        kind, centre = chance.random(), chance.choice(centres)
        vector = [x + chance.gauss(0, 0.3) for x in centre]
        if kind < 0.2:
            vector = centres[0]
        elif kind < 0.25:
            vector = [0.0] * 6
        elif kind < 0.3:
            vector = vector[: chance.randrange(7)]
        elif kind < 0.35:
            vector = chance.choice([None, [*vector[:5], None], [*vector[:5], math.nan], [math.inf, *vector[:5]]])
        rows.append((i, chance.choice([0, 1, 2, None]), vector, "x", i, None))
    return rows + rows[:20] + [(None, 1, centres[0], "x", 1, "x")]


@pytest.mark.parametrize(("size", "at_once", "batch"), [(400, 20_000, 10_000), (300, 20, 50)])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, size, at_once, batch):
    monkeypatch.setattr(H, "WINDOW", 16)
    rows = made_up_rows(size, random.Random(size))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, at_once=at_once)
        got = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) > 100
    assert set(got) == plainly(rows, lambda i: i % 5 == 0, 5, 3, (50, 95))


def test_very_long_vectors_are_scored_exactly(spark):
    chance = random.Random(3)
    rows = [(i, i % 2, [chance.uniform(0.5, 1) * 4e5 for _ in range(4)], None, None, None) for i in range(60)]
    got = {tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 9).collect()}
    assert got == plainly(rows, lambda i: i < 9, 5, 3, (50, 95)) and got


def test_an_empty_table_gives_no_negatives(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_score_bounds_hold():
    import numpy as np

    chance = np.random.default_rng(1)
    rows, asked = chance.normal(size=(300, 5)), chance.normal(size=(40, 5))
    rows[100:] = asked[0] * chance.uniform(0.1, 3, 200)[:, None]
    directions = np.concatenate([rows[:3], asked[:1]])
    norms = [np.linalg.norm(x, axis=1) for x in (rows, asked)]
    own = norms[0], H.angles(rows, directions)
    lower, upper = H.score_bounds((norms[1], H.angles(asked, directions)), own, own)
    scores = asked @ rows.T
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper < scores.max(1, keepdims=True)).mean() > 0.2
