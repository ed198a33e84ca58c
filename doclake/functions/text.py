"""Text helpers: element text cleaning, tokenising and stop words."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits (Java regex classes).
WORD_PATTERN = r"[\p{L}\p{N}]+"

_EDGE_SPACE = r"^\s+|\s+$"


def clean_text(col: Column) -> Column:
    """Trim white space at both ends; an empty result becomes null."""
    return F.nullif(F.regexp_replace(col, _EDGE_SPACE, ""), F.lit(""))


def clean_text_array(col: Column) -> Column:
    """``clean_text`` on every entry of an array of strings; a null array stays null."""
    return F.transform(col, clean_text)


def join_texts(col: Column) -> Column:
    """Join cleaned array entries with one space, skipping nulls; nothing left gives null."""
    return F.nullif(F.concat_ws(" ", clean_text_array(col)), F.lit(""))


def tokenize(col: Column, pattern: str = WORD_PATTERN) -> Column:
    """Lower-case (full Unicode) and split into words; null text gives a null array."""
    return F.regexp_extract_all(F.lower(col), F.lit(pattern), 0)


@lru_cache(maxsize=4)
def default_stop_words(language: str = "english") -> tuple[str, ...]:
    """The stop list of Spark ML's ``StopWordsRemover`` for a language, lower-cased.

    Loaded from the JVM so that it is exactly the list the remover uses.
    """
    from pyspark.ml.feature import StopWordsRemover

    return tuple(sorted({w.lower() for w in StopWordsRemover.loadDefaultStopWords(language)}))


def remove_stop_words(tokens: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words from a token array, keeping order and repeats.

    ``array_except`` would also drop repeats, so a higher-order ``filter`` is used;
    the long literal list becomes a hash set (``InSet``) in the optimized plan.
    """
    words = list(stop_words if stop_words is not None else default_stop_words())
    return F.filter(tokens, lambda w: ~w.isin(words))


def normalise_space(col: Column) -> Column:
    """Lower-case, collapse white-space runs to one space and trim."""
    return F.regexp_replace(F.regexp_replace(F.lower(col), r"\s+", " "), r"^ | $", "")
