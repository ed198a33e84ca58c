"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and both neighbours;
transition weights say how likely the two states follow each other.  The forward and
backward passes give each line's probability of being good, and their mean, weighted
by line length, is the document's quality, calibrated against the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.common import fit_logistic, keep_texts, labelled, logistic, map_texts, stored

LETTER, CAPITAL, DIGIT, SPACE, MARK, OTHER = range(6)


def class_of(char: str) -> int:
    """Character class of one character below U+0100."""
    if char.isalpha():
        return CAPITAL if char.isupper() else LETTER
    if char.isdigit():
        return DIGIT
    return SPACE if char.isspace() else MARK if char in ".,;:?'\"()-" else OTHER


CLASSES = np.array([class_of(chr(i)) for i in range(256)], np.uint8)
N_LINE = 12
N_FEATURES = 3 * N_LINE + 3


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # per feature, in favour of good
    moves: np.ndarray  # [2, 2], from state to state
    slope: float
    intercept: float


def class_counts(text: str, bounds: np.ndarray) -> np.ndarray:
    """Characters of each class between successive ``bounds`` of the text.

    Above U+00FF everything counts as a letter but for the blocks of marks and symbols.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = CLASSES[np.minimum(codes, 255)]
    high = codes > 255
    if high.any():
        symbols = ((codes >= 0x2000) & (codes < 0x2C00)) | ((codes >= 0x3000) & (codes < 0x3040)) | (codes >= 0x1F000)
        kinds = np.where(high, np.where(symbols, OTHER, LETTER), kinds)
    sums = np.zeros((len(codes) + 1, 6), np.int32)
    for kind in range(6):
        np.cumsum(kinds == kind, out=sums[1:, kind])
    return np.diff(sums[bounds], axis=0)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows ``[lines, N_FEATURES]`` and lengths of the lines that aren't blank.

    A line's own features are its shares of character classes, the length, variety
    and number of its words, whether it repeats an earlier line and whether it ends
    a sentence.
    """
    lines = text.split("\n")
    full = np.array([not x.isspace() and x != "" for x in lines], bool)
    bounds = np.concatenate([[0], np.cumsum([len(x) + 1 for x in lines])])
    bounds[-1] -= 1
    counts = class_counts(text, bounds)[full]
    lines = [x for x, keep in zip(lines, full, strict=True) if keep]
    n = len(lines)
    sizes = np.array([len(x) for x in lines], float)
    words = [x.split() for x in lines]
    k = np.array([len(x) for x in words], float)
    distinct = np.array([len(set(x)) for x in words], float) / np.maximum(k, 1)
    seen: set[str] = set()
    again = [x in seen or seen.add(x) is not None for x in lines]
    own = np.zeros((n, N_LINE))
    own[:, :6] = counts / np.maximum(sizes, 1)[:, None]
    own[:, OTHER] = np.minimum(own[:, OTHER] * 5, 1)
    own[:, 6] = np.minimum(sizes / np.maximum(k, 1) / 12, 2)
    own[:, 7], own[:, 8], own[:, 9] = distinct, distinct < 0.5, again
    own[:, 10] = np.minimum(np.log1p(k) / 5, 1.5)
    own[:, 11] = [x.rstrip()[-1] in ".!?" for x in lines]
    out = np.zeros((n, N_FEATURES))
    out[:, :N_LINE] = own
    out[1:, N_LINE : 2 * N_LINE] = own[:-1]
    out[:-1, 2 * N_LINE : 3 * N_LINE] = own[1:]
    if n:
        out[0, -3] = out[-1, -2] = 1.0
    out[:, -1] = 1.0
    return out, sizes


def messages(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Share of the good state in each line's own, forward and backward message.

    Messages are normalised at every step, so long documents neither overflow nor vanish.
    """
    (bb, bg), (gb, gg) = np.exp(moves).tolist()
    own = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    emit, forward, backward = own.tolist(), [], []
    now = emit[0]
    forward.append(now)
    for e in emit[1:]:
        good = (now * gg + (1 - now) * bg) * e
        now = good / (good + (now * gb + (1 - now) * bb) * (1 - e))
        forward.append(now)
    now = 0.5
    backward.append(now)
    for e in emit[:0:-1]:
        up, down = e * now, (1 - e) * (1 - now)
        good = gb * down + gg * up
        now = good / (good + bb * down + bg * up)
        backward.append(now)
    return own, np.array(forward), np.array(backward[::-1])


def marginals(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """P(good) of each line, from the lines' ``scores`` in favour of good."""
    _, forward, backward = messages(scores, moves)
    up = forward * backward
    return up / (up + (1 - forward) * (1 - backward))


def expected_moves(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How often the chain is expected to move from each state to each state."""
    own, forward, backward = (np.stack([1 - x, x], 1) for x in messages(scores, moves))
    pairs = forward[:-1, :, None] * np.exp(moves) * (own * backward)[1:, None, :]
    return (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def chain_slope(text: str, label: int, w: np.ndarray) -> np.ndarray:
    """How the likelihood of one text's lines grows with the weights: observed minus expected counts.

    All lines carry the text's label, and texts weigh alike whatever their number of lines.
    """
    x, _ = features(text)
    slope = np.zeros(N_FEATURES + 4)
    if len(x):
        scores, moves = x @ w[:N_FEATURES], w[N_FEATURES:].reshape(2, 2)
        slope[:N_FEATURES] = (label - marginals(scores, moves)) @ x / len(x)
    if len(x) > 1:
        seen = np.zeros((2, 2))
        seen[label, label] = len(x) - 1
        slope[N_FEATURES:] = (seen - expected_moves(scores, moves)).ravel() / len(x)
    return slope


def total_slope(sample: DataFrame, w: np.ndarray) -> np.ndarray:
    """The sum of all texts' ``chain_slope``; every task adds up its own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(w))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                total += chain_slope(text, label, w)
        yield pd.DataFrame({"slope": [total]})

    rows = sample.select("text", "label").mapInPandas(run, "slope array<double>").collect()
    return np.sum([row["slope"] for row in rows], axis=0)


def fit_chain(sample: DataFrame, texts: int, rounds: int = 30, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and moves that maximise the likelihood of the lines' labels, by Adam on the full gradient."""
    w, mean, spread = np.zeros((3, N_FEATURES + 4))
    for turn in range(1, rounds + 1):
        slope = total_slope(sample, w) / texts - decay * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w = w + 0.3 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-6)
    return w[:N_FEATURES], w[N_FEATURES:].reshape(2, 2)


def line_quality(text: str, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """P(good) and length of every line that isn't blank."""
    x, sizes = features(text)
    return (marginals(x @ model.weights, model.moves) if len(x) else np.empty(0)), sizes


def train(docs: DataFrame, labels: DataFrame, usable, max_labelled: int = 1_500) -> QualityModel:
    """Learn from at most ``max_labelled`` labelled texts; ``usable`` is a condition on ``labels``.

    Tasks read the texts anew in every round, so the driver sees sums only, however many
    lines a text has.
    """
    sample = stored(labelled(docs, labels, "quality", usable, max_labelled), "quality-sample")
    sample = sample.where(F.col("text").rlike(r"\S"))
    known = [row["label"] for row in sample.select("label").collect()]
    if len(set(known)) < 2:
        return QualityModel(np.zeros(N_FEATURES), np.zeros((2, 2)), *fit_logistic([], known))
    weights, moves = fit_chain(sample, len(known))
    model = QualityModel(weights, moves, 1.0, 0.0)

    def means(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"mean": [mean_quality(*line_quality(x, model)) for x in batch["text"]], "label": batch["label"]})

    seen = sample.select("text", "label").mapInPandas(means, "mean double, label int").toPandas()
    return QualityModel(weights, moves, *fit_logistic(seen["mean"], seen["label"]))


def mean_quality(p: np.ndarray, sizes: np.ndarray) -> float:
    """Mean of the lines' probabilities, weighted by line length; 0 without lines."""
    return float(p @ sizes / sizes.sum()) if len(p) else 0.0


def quality(text: str, model: QualityModel) -> tuple[float, np.ndarray]:
    """Calibrated quality of one text, and each line's probability of being good."""
    p, sizes = line_quality(text, model)
    return logistic(model.slope * mean_quality(p, sizes) + model.intercept), p


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better) and ``lines`` of every text.

    ``lines`` holds each line's probability of being good, without blank lines.  Null
    and blank texts have none and score as a text of bad lines only.
    """

    def of_text(text: str) -> tuple:
        mean, lines = quality(text, model)
        return mean, lines.astype(np.float32).tolist()

    return map_texts(docs, of_text, "score double, lines array<float>")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    return keep_texts(docs, lambda text: quality(text, model)[0] >= least)
