"""Toxic passages: maximum-scoring word segments with extreme-value calibration.

Training compares the words of toxic and clean labelled texts: each word gets its
log-odds under a Dirichlet prior that is shaped like the whole sample and as heavy
as the toxic part.  A word counts once for each distinct pair of neighbours, so
that copies of one text don't make all its words look toxic.

Scoring finds every maximal segment of positive total score in one linear scan.
The score that such a segment reaches by chance in a clean text of n words follows
an extreme-value distribution, P(S >= x) = 1 - exp(-n exp(-lambda x)).  Segments count
alone, by how far ``lambda S`` exceeds ``log n``, and together: n words give
``n exp(-lambda x)`` segments of score x or more by chance, and many more of them are
evidence even if each could occur by chance, as in long texts.  A logistic curve fitted to
the labels turns the evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.common import fit_logistic, labelled, logistic, map_texts

WORD = re.compile(r"[^\W\d_]+")
#: What an ordinary word adds to a segment: about ten of them end a passage of one toxic word.
ORDINARY = -0.4


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0  # lambda of the extreme-value distribution
    slope: float = 0.0
    intercept: float = -3.0


def maximal_segments(hits: Iterable[tuple[int, float]], ordinary: float = ORDINARY) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first word, last word, score)`` of a text.

    ``hits`` are the positions and scores of the positive words; every other word
    scores ``ordinary``.  Each hit is pushed and merged at most once, so the scan
    is linear in the number of hits.
    """
    # First word, last word, sum before the segment, sum up to its end, nearest earlier segment that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in hits:
        before = total + ordinary * (at - last - 1)
        first, total, last = at, before + score, at
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, before, total, k))
    return [(first, end, up - low) for first, end, low, up, _ in found]


def evidence(text: str, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """Significance of the text's passages, and the significant ones as word positions.

    It is the sum of what passages show alone, or, if larger, what the ``k`` highest show
    together: the Chernoff bound on the chance of ``k`` passages that high, as -log.
    """
    get = model.weights.get
    words = WORD.findall(text.lower())
    hits = [(i, w) for i, w in enumerate(map(get, words)) if w]
    if not hits:
        return 0.0, []
    chance = math.log(len(words))
    ranked = sorted(maximal_segments(hits), key=lambda x: -x[2])
    alone = [model.scale * s - chance for _, _, s in ranked if model.scale * s > chance]
    strength, count = sum(alone), len(alone)
    for k, (_, _, s) in enumerate(ranked, 1):
        excess = model.scale * s - chance + math.log(k)  # log of k over the number that chance gives
        if excess > 0 and (together := k * (excess - 1 + math.exp(-excess))) > strength:
            strength, count = together, max(count, k)
    return strength, sorted(ranked[:count])


def chance_scale(score: float, rate: float, ordinary: float = ORDINARY) -> float:
    """The positive root lambda of ``rate exp(lambda score) + (1 - rate) exp(lambda ordinary) = 1``."""
    low, high = 1e-6, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        grown = math.log(rate) + mid * score
        low, high = (low, mid) if grown > 0 or math.exp(grown) + (1 - rate) * math.exp(mid * ordinary) > 1 else (mid, high)
    return low


def train(docs: DataFrame, labels: DataFrame, usable, max_labelled: int = 10_000, min_z: float = 3.0) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled texts; ``usable`` is a condition on ``labels``.

    Without toxic labels the model has no toxic words and scores every text alike.
    """
    sample = labelled(docs, labels, "toxic", usable, max_labelled)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    none = F.array(F.lit(""))
    uses = (
        sample.select("label", words.alias("words"))
        .select(
            "label",
            F.explode(
                F.arrays_zip(
                    F.concat(none, "words").alias("before"),
                    F.concat("words", none).alias("word"),
                    F.concat(F.slice("words", 2, 2**31 - 1), none, none).alias("after"),
                )
            ).alias("use"),
        )
        .where(F.col("use.word") != "")
        .distinct()
    )
    counts = uses.groupBy("use.word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    counts = counts.persist()
    n = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    toxic_n, clean_n = float(n["toxic"] or 0), float(n["clean"] or 0)
    if not toxic_n or not clean_n:
        counts.unpersist()
        return ToxicityModel()
    prior = (F.col("toxic") + F.col("clean")) * (toxic_n / (toxic_n + clean_n))
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (2 * toxic_n - in_toxic)) - F.log(in_clean / (clean_n + toxic_n - in_clean))
    kept = (
        counts.withColumn("odds", odds)
        .where((F.col("odds") > 1) & (F.col("odds") / F.sqrt(1 / in_toxic + 1 / in_clean) >= min_z))
        .select("word", "odds", "clean")
        .collect()
    )
    counts.unpersist()
    if not kept:
        return ToxicityModel()
    weights = {row["word"]: float(row["odds"]) for row in kept}
    chance = (sum(row["clean"] for row in kept) + 1) / clean_n
    model = ToxicityModel(weights, chance_scale(sum(weights.values()) / len(weights), min(chance, 0.05)))
    seen = (
        map_texts(sample, lambda text: (evidence(text, model)[0],), "evidence double")
        .join(sample.select("doc_id", "label").distinct(), "doc_id")
        .select("evidence", "label")
        .toPandas()
    )
    slope, intercept = fit_logistic(seen["evidence"].clip(upper=20), seen["label"])
    return ToxicityModel(weights, model.scale, max(slope, 0.0), intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` of every text, in words from 0.

    Null and empty texts have no passage and take the score of a clean text.
    Repeated rows are each scored.
    """

    def of_text(text: str) -> tuple:
        strength, passages = evidence(text, model)
        return logistic(model.slope * min(strength, 20.0) + model.intercept), [
            {"first_word": a, "last_word": b, "score": s} for a, b, s in passages
        ]

    return map_texts(
        docs, of_text, "score double, passages array<struct<first_word:int,last_word:int,score:double>>"
    )
