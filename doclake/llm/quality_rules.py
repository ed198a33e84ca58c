"""Rule-based quality: counts of words, symbols and repeats, and divergence from the languages' norms.

A text written in a known language uses letters, capitals, digits and marks, and the
language's common words, about as often as other texts of that language do.  Both
histograms are compared with every language's reference by Jensen-Shannon divergence;
the nearest language counts.  Tables, shouting, symbol noise and word salad are far
from all of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.common import map_texts
from doclake.llm.quality_crf import class_counts

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
N_CLASSES = 6
#: Kinds of counted rows beside the character classes 0 to 5.
WORD, ALL_WORDS = 6, 7


@dataclass(frozen=True)
class References:
    """Per language: shares of the character classes, and of its common words with the rest last."""

    languages: list[str]
    classes: np.ndarray
    common: list[dict[bytes, int]]
    words: list[np.ndarray]


@dataclass(frozen=True)
class Limits:
    """Largest divergences in bits, and the shortest texts that each is asked of."""

    classes: float = 0.06
    words: float = 0.08
    min_chars: int = 200
    min_words: int = 50


def basic_counts(text: str) -> tuple[list[bytes], int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows.

    Words are runs of anything but ASCII white space.  A line that has a word and equals
    an earlier line is a repeat; every word of a window found twice or more counts once.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    times = Counter(windows)
    if len(times) < len(windows):
        end = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return words, chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon divergence of two histograms that sum to 1, in bits."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        return float(np.nansum(p * np.log2(p / m)) + np.nansum(q * np.log2(q / m))) / 2


def class_shares(text: str) -> np.ndarray:
    counts = class_counts(text, np.array([0, len(text)]))[0].astype(float)
    return counts / max(counts.sum(), 1)


def references(docs: DataFrame, common: float = 3e-3) -> References:
    """Norms of every language in ``lang``, from all its texts.

    A word is common if it makes up at least ``common`` of the language's words, so
    a language has at most ``1 / common`` of them.  Tasks pass on all their counts, so the
    totals don't depend on how the table is partitioned.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: defaultdict[str, Counter] = defaultdict(Counter)
        classes: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros(N_CLASSES, np.int64))

        def rows() -> pd.DataFrame:
            made = [(lang, b"", kind, int(n)) for lang, x in classes.items() for kind, n in enumerate(x)]
            for lang, own in words.items():
                made.append((lang, b"", ALL_WORDS, sum(own.values())))
                made += [(lang, word, WORD, n) for word, n in own.items()]
            words.clear()
            classes.clear()
            return pd.DataFrame(made, columns=["lang", "word", "kind", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words[lang].update(text.encode("utf-8", "surrogatepass").lower().split())
                classes[lang] += class_counts(text, np.array([0, len(text)]))[0]
                if sum(map(len, words.values())) > 500_000:
                    yield rows()
        yield rows()

    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = (
        rows.mapInPandas(count, "lang string, word binary, kind int, n long")
        .groupBy("lang", "word", "kind")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    totals = counts.where(F.col("kind") == ALL_WORDS).select("lang", F.col("n").alias("total"))
    kept = counts.join(totals, "lang").where((F.col("kind") != WORD) | (F.col("n") >= common * F.col("total"))).collect()
    counts.unpersist()
    languages = sorted({row["lang"] for row in kept})
    classes, places, words = [], [], []
    for language in languages:
        own = [row for row in kept if row["lang"] == language]
        shares = np.array([sum(r["n"] for r in own if r["kind"] == kind) for kind in range(N_CLASSES)], float)
        classes.append(shares / max(shares.sum(), 1))
        frequent = sorted((r for r in own if r["kind"] == WORD), key=lambda r: (-r["n"], bytes(r["word"])))
        places.append({bytes(row["word"]): i for i, row in enumerate(frequent)})
        known = np.array([row["n"] / max(row["total"], 1) for row in frequent])
        words.append(np.append(known, max(0.0, 1 - known.sum())))
    return References(languages, np.array(classes), places, words)


def divergences(text: str, words: list[bytes], norms: References) -> tuple[str | None, float, float]:
    """The nearest language and the text's divergence from its classes and common words.

    With fewer words than common words, chance alone parts two histograms, by about
    ``words / (8 n ln 2)`` bits; that much is taken off.
    """
    best: tuple[str | None, float, float] = (None, 1.0, 1.0)
    shares, own = class_shares(text), Counter(x.lower() for x in words)
    for i, language in enumerate(norms.languages):
        places, want = norms.common[i], norms.words[i]
        have = np.zeros(len(want))
        for word in places.keys() & own.keys():
            have[places[word]] = own[word]
        have[-1] = len(words) - have.sum()
        chance = len(want) / (8 * max(len(words), 1) * np.log(2))
        found = (language, divergence(shares, norms.classes[i]), max(0.0, divergence(have / max(len(words), 1), want) - chance))
        if found[1] + found[2] < best[1] + best[2]:
            best = found
    return best


def judge(docs: DataFrame, norms: References, limits: Limits = Limits()) -> DataFrame:
    """Counts and verdict of every text.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    windows.  ``kept`` is false for those and for texts farther from every language
    than ``limits`` allow.  Texts under a minimum length aren't asked for that
    divergence; with no reference only the counts decide.  Null reads as empty.
    """

    def of_text(text: str) -> tuple:
        words, chars, symbols, lines, repeated = basic_counts(text)
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        nearest, by_class, by_word = divergences(text, words, norms) if words and norms.languages else (None, 0.0, 0.0)
        far = (len(text) >= limits.min_chars and by_class > limits.classes) or (
            len(words) >= limits.min_words and by_word > limits.words
        )
        return len(words), chars, symbols, lines, repeated, failed, not failed and not far, nearest, by_class, by_word

    return map_texts(
        docs,
        of_text,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "kept boolean, nearest_lang string, class_divergence double, word_divergence double",
    )
