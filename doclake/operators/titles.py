"""Per-document projections of parsed XML: titles, abstracts, dates, formulas, tags.

All take the output of ``documents.documents`` (or ``parse``) and keep only rows
that are documents unless stated otherwise.  They are narrow transformations
(projections and generators): no shuffle beyond the one that made the documents
distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions import languages as L
from doclake.functions.dates import strict_yyyymmdd
from doclake.functions.text import clean_text, join_texts
from doclake.operators import documents as D

KEY = ("file_path", "filename")


def _docs(parsed: DataFrame) -> DataFrame:
    return parsed.where("is_document")


def xml_parse_summary(parsed: DataFrame) -> DataFrame:
    """Per distinct row: corrupt flag and counts of titles, abstracts and grant date."""
    doc = F.col("is_document")
    return parsed.select(
        *KEY,
        (~doc).alias("corrupt"),
        F.when(doc, D.count_of(D.titles())).alias("titles"),
        F.when(doc, D.count_of(D.abstracts())).alias("abstracts"),
        (doc & D.grant_date().isNotNull()).alias("has_grant_date"),
    )


def document_titles(parsed: DataFrame) -> DataFrame:
    """One row per invention title: position, lang, format, title_id, title."""
    exploded = _docs(parsed).select(*KEY, F.posexplode(D.titles()).alias("position", "t"))
    return exploded.select(
        *KEY,
        F.col("position").cast("int").alias("position"),
        F.col("t._lang").alias("lang"),
        F.col("t._format").alias("format"),
        F.col("t._id").alias("title_id"),
        clean_text(F.col("t._VALUE")).alias("title"),
    )


def document_abstracts(parsed: DataFrame) -> DataFrame:
    """One row per abstract: position, lang, paragraph count and joined text."""
    exploded = _docs(parsed).select(*KEY, F.posexplode(D.abstracts()).alias("position", "a"))
    return exploded.select(
        *KEY,
        F.col("position").cast("int").alias("position"),
        F.col("a._lang").alias("lang"),
        D.count_of(F.col("a.p")).alias("paragraphs"),
        join_texts(F.col("a.p")).alias("text"),
    )


def grant_dates(parsed: DataFrame) -> DataFrame:
    """Grant date text, its strict ``yyyyMMdd`` reading and a status."""
    grant = D.grant_date()
    day = strict_yyyymmdd(grant)
    status = F.when(grant.isNull(), "missing").when(day.isNull(), "invalid").otherwise("valid")
    return _docs(parsed).select(*KEY, grant.alias("grant_date"), day.alias("grant_day"), status.alias("status"))


def formula_titles(parsed: DataFrame) -> DataFrame:
    """Formula titles under description/heading/maths/math/title with their positions."""
    per_heading = _docs(parsed).select(*KEY, F.posexplode(D.headings()).alias("heading", "h"))
    maths = F.flatten(
        F.transform(
            F.coalesce(F.col("h.maths"), F.array()),
            lambda m: F.coalesce(m["math"], F.array()),
        )
    )
    per_math = per_heading.select(*KEY, "heading", F.posexplode(maths).alias("math", "m"))
    per_title = per_math.select(*KEY, "heading", "math", F.explode(F.col("m.title")).alias("t"))
    return per_title.select(
        *KEY,
        F.col("heading").cast("int").alias("heading"),
        F.col("math").cast("int").alias("math"),
        clean_text(F.col("t")).alias("formula_title"),
    )


def language_lists(parsed: DataFrame) -> DataFrame:
    """Tags of titles and abstracts in document order; empty arrays when absent."""
    empty = F.array().cast("array<string>")

    def tags(arr):
        return F.coalesce(F.transform(arr, lambda e: e["_lang"]), empty)

    return _docs(parsed).select(
        *KEY, tags(D.titles()).alias("title_langs"), tags(D.abstracts()).alias("abstract_langs")
    )


def title_abstract_language_matrix(parsed: DataFrame) -> DataFrame:
    """Documents per (title tag, abstract tag) pair, each tag counted once per document."""
    lists = language_lists(parsed)
    pairs = lists.select(
        F.explode(F.array_distinct("title_langs")).alias("title_lang"),
        F.col("abstract_langs"),
    ).select("title_lang", F.explode(F.array_distinct("abstract_langs")).alias("abstract_lang"))
    return pairs.groupBy("title_lang", "abstract_lang").agg(F.count(F.lit(1)).alias("documents"))


def title_by_language(parsed: DataFrame, languages=("en", "de", "fr"), fallback: str = "first") -> DataFrame:
    """One row per document and requested language: picked title and whether it matched."""
    t = D.titles()
    picks = [
        F.struct(
            F.lit(lang).alias("lang"),
            L.title_by_language(t, lang, fallback).alias("title"),
            L.any_lang(t, lang).alias("matched"),
        )
        for lang in languages
    ]
    return _docs(parsed).select(*KEY, F.inline(F.array(*picks)))


def titles_filtered(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Texts of the titles tagged ``lang`` exactly, still as an array."""
    return _docs(parsed).select(*KEY, L.texts_of_language(D.titles(), lang).alias(f"{lang}_titles"))


def titles_exploded(parsed: DataFrame, suffix: str = "en") -> DataFrame:
    """One row per title whose tag ends with ``suffix`` (case-sensitive)."""
    exploded = _docs(parsed).select(*KEY, F.posexplode(D.titles()).alias("position", "t"))
    return exploded.where(F.col("t._lang").endswith(suffix)).select(
        *KEY,
        F.col("position").cast("int").alias("position"),
        F.col("t._lang").alias("lang"),
        clean_text(F.col("t._VALUE")).alias("title"),
    )


def title_nth(parsed: DataFrame, n: int = 3) -> DataFrame:
    """Documents with more than ``n`` titles and the title at 0-based position ``n``."""
    t = D.titles()
    entry = F.get(t, n)
    return (
        _docs(parsed)
        .where(D.count_of(t) > n)
        .select(
            *KEY,
            entry["_lang"].alias("lang"),
            entry["_id"].alias("title_id"),
            clean_text(entry["_VALUE"]).alias("title"),
        )
    )


def title_if_abstract(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """First title, only for documents that have an abstract tagged ``lang``."""
    has = L.any_lang(D.abstracts(), lang)
    return _docs(parsed).select(
        *KEY,
        has.alias(f"has_{lang}_abstract"),
        F.when(has, clean_text(F.get(D.titles(), 0)["_VALUE"])).alias("first_title"),
    )


def documents_with_title(parsed: DataFrame) -> DataFrame:
    """Documents with at least one invention title, and how many."""
    n = D.count_of(D.titles())
    return _docs(parsed).where(n > 0).select(*KEY, n.alias("titles"))


def language_match_modes(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Whether some title tag equals, contains or ends with ``lang``."""
    t = D.titles()
    return _docs(parsed).select(
        *KEY,
        L.any_lang(t, lang, "equal").alias("by_equal"),
        L.any_lang(t, lang, "contains").alias("by_contains"),
        L.any_lang(t, lang, "suffix").alias("by_suffix"),
    )
