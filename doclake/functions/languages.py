"""Language-tag tests and title selection over arrays of ``_lang``-tagged structs.

``T`` is the invention-title array (``array<struct<_VALUE, _format, _id, _lang>>``)
and ``A`` the abstract array (``array<struct<_lang, p>>``).  Every flag is wrapped
in ``coalesce(..., false)`` because ``exists`` is three-valued.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doclake.functions.text import clean_text, join_texts

MATCH_MODES = ("equal", "contains", "suffix")


def lang_matches(tag: Column, lang: str, mode: str = "equal") -> Column:
    """Case-sensitive tag test: equal, contains or ends with ``lang``."""
    if mode == "equal":
        return tag == F.lit(lang)
    if mode == "contains":
        return tag.contains(lang)
    if mode == "suffix":
        return tag.endswith(lang)
    raise ValueError(f"unknown match mode {mode!r}; expected one of {MATCH_MODES}")


def any_lang(entries: Column, lang: str, mode: str = "equal") -> Column:
    """Some entry's ``_lang`` matches; false (never null) for null arrays and tags."""
    return F.coalesce(F.exists(entries, lambda e: lang_matches(e["_lang"], lang, mode)), F.lit(False))


def entries_of(entries: Column, lang: str, mode: str = "equal") -> Column:
    """The entries whose tag matches, in document order; empty array for null input."""
    return F.coalesce(
        F.filter(entries, lambda e: F.coalesce(lang_matches(e["_lang"], lang, mode), F.lit(False))),
        F.array(),
    )


def title_text(entry: Column) -> Column:
    return clean_text(entry["_VALUE"])


def title_by_language(titles: Column, lang: str, fallback: str = "first") -> Column:
    """Text of the first title tagged ``lang``; else the fallback; null without titles.

    ``fallback`` is ``"first"`` (the first title's text), ``"none"`` (null) or any
    other string, which is returned as a literal.
    """
    matched = F.get(entries_of(titles, lang), 0)
    if fallback == "first":
        other = title_text(F.get(titles, 0))
    elif fallback == "none":
        other = F.lit(None).cast("string")
    else:
        other = F.when(F.coalesce(F.size(titles), F.lit(0)) > 0, F.lit(fallback))
    return F.when(matched.isNotNull(), title_text(matched)).otherwise(other)


def texts_of_language(titles: Column, lang: str) -> Column:
    """Texts of all titles tagged ``lang``, in order; empty titles are null entries."""
    return F.transform(entries_of(titles, lang), title_text)


def first_abstract_text(abstracts: Column, lang: str = "en") -> Column:
    """The paragraphs of the first abstract tagged ``lang``, joined by one space."""
    return join_texts(F.get(entries_of(abstracts, lang), 0)["p"])


def positional_any_en(titles: Column, lang: str = "en") -> Column:
    """Some title tag contains ``lang`` as a substring: the positional rule's test."""
    return any_lang(titles, lang, "contains")


def positional_title(titles: Column, lang: str = "en") -> Column:
    """Second title if any tag contains ``lang``, else the first; null when missing."""
    pick = F.when(positional_any_en(titles, lang), F.get(titles, 1)).otherwise(F.get(titles, 0))
    return title_text(pick)


def positional_marker(titles: Column, lang: str = "en") -> Column:
    """Second title's tag if any tag contains ``lang``, else the first title's *text*."""
    return F.when(positional_any_en(titles, lang), F.get(titles, 1)["_lang"]).otherwise(
        title_text(F.get(titles, 0))
    )


def positional_qualified(abstracts: Column, titles: Column, lang: str = "en") -> Column:
    """An abstract tagged exactly ``lang`` and a marker containing ``lang``; never null."""
    return F.coalesce(
        any_lang(abstracts, lang) & positional_marker(titles, lang).contains(lang), F.lit(False)
    )
