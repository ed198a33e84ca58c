"""Language identification with n-gram filters that answer for all languages at once.

Each language's common letter n-grams go into a Bloom filter.  The filters of all
languages have the same size and hash functions and are stored bit-sliced: slot i
holds one bit per language.  Looking an n-gram up is the AND of a few slots, which
leaves the bitmask of every language that contains it.  A text's counts per language,
corrected for the share of false positives that the filter's fill implies, decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.common import keep_texts, map_texts, stored

SIZE = 3
PROBES = 2
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
ODD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    slots: np.ndarray  # uint64 [slots, ceil(languages / 64)]
    false_positive: np.ndarray  # per language


def letters(text: str) -> str:
    """Lower-cased words with one space around each; empty if the text has no letter."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    # Word characters include figures such as ² and ½, which alone make no text.
    return f" {words} " if any(map(str.isalpha, words)) else ""


def gram_hashes(text: str) -> np.ndarray:
    """32-bit hashes of all n-grams of ``SIZE`` characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = max(len(codes) - SIZE + 1, 0)
    total = codes[:n].copy()
    for i in range(1, SIZE):
        total *= ODD
        total ^= total >> np.uint32(15)
        total += codes[i : i + n]
    total *= ODD
    total ^= total >> np.uint32(16)
    return total * ODD


def slot_rows(hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """The slots of each hash, one array per probe; ``n_slots`` is a power of two up to 65,536."""
    for i in range(PROBES):
        yield (hashes >> np.uint32(16 * i)) & np.uint32(n_slots - 1)


def build(grams: dict[str, list[str]], bits_per_gram: int = 24) -> LanguageModel:
    """Filters over the listed n-grams of each language."""
    languages = sorted(grams)
    most = max((len(x) for x in grams.values()), default=1)
    n_slots = 1 << min(16, max(10, (bits_per_gram * most - 1).bit_length()))
    slots = np.zeros((n_slots, max(1, -(-len(languages) // 64))), np.uint64)
    for i, language in enumerate(languages):
        for gram in grams[language]:
            for row in slot_rows(gram_hashes(gram), n_slots):
                slots[row, i // 64] |= np.uint64(1 << (i % 64))
    fill = np.array([((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageModel(languages, slots, fill**PROBES)


def shares(text: str, model: LanguageModel) -> np.ndarray:
    """Per language, the share of the text's n-grams that it contains, without false positives."""
    hashes = gram_hashes(text)
    first, second = slot_rows(hashes, len(model.slots))
    masks = model.slots[first] & model.slots[second]
    counts = [np.count_nonzero(masks[:, i // 64] & np.uint64(1 << (i % 64))) for i in range(len(model.languages))]
    share = np.array(counts) / max(len(hashes), 1)
    return np.clip((share - model.false_positive) / (1 - model.false_positive), 0, 1)


def train(docs: DataFrame, usable, per_language: int = 5_000, common: float = 2e-4) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of rows for which ``usable`` holds.

    About ``per_language`` texts of each language are read, chosen by the hash of
    their text.  Its filter takes the n-grams that each make up at least ``common``
    of all its n-grams, so at most ``1 / common`` of them.
    """
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    rates = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("rate"))
    place = (F.xxhash64("text").cast("double") / 2.0**64) + 0.5
    # One row a language, so that no text is shuffled by its language.
    sample = rows.join(F.broadcast(rates), "lang").where(place < F.col("rate")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows_of(counts: Counter) -> pd.DataFrame:
            return pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "gram", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                clean = letters(text)
                grams = Counter(map("".join, zip(clean, clean[1:], clean[2:])))
                counts.update({(lang, gram): n for gram, n in grams.items()})
                if len(counts) > 200_000:
                    yield rows_of(counts)
                    counts.clear()
        yield rows_of(counts)

    counted = sample.mapInPandas(count, "lang string, gram string, n long")
    counts = stored(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = (
        counts.join(F.broadcast(totals), "lang")
        .where(F.col("n") >= common * F.col("total"))
        .groupBy("lang")
        .agg(F.collect_list("gram").alias("grams"))
        .collect()
    )
    return build({row["lang"]: row["grams"] for row in kept})


def predict(text: str, model: LanguageModel) -> tuple[str, float]:
    """Language and score of one text.

    ``und`` with score 0 if the text has no letter, or if nothing was learned.  Ties go to
    the language first in the alphabet.  The score is the share of the text's n-grams that
    are common in the language.
    """
    clean = letters(text)
    if not clean or not model.languages:
        return UNKNOWN, 0.0
    share = shares(clean, model)
    best = int(share.argmax())
    return model.languages[best], float(share[best])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text; a null text reads as empty."""
    return map_texts(docs, lambda text: predict(text, model), "lang_pred string, score double")


def keep_known(docs: DataFrame, model: LanguageModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with a score of at least ``least``."""

    def known(text: str) -> bool:
        language, score = predict(text, model)
        return language != UNKNOWN and score >= least

    return keep_texts(docs, known)
