"""Silver rows: title and abstract selection, publication year, quality flag, rejects.

Default rule (language based): ``title`` is the first title tagged exactly ``en``,
else the first title; ``abstract`` is the first abstract tagged ``en``;
``is_qualified`` needs an ``en`` abstract and an ``en`` title.  The positional rule
(second title when any tag contains the language) is kept beside it in ``positional``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclake.functions import languages as L
from doclake.functions.dates import strict_yyyymmdd
from doclake.operators import documents as D

SILVER_COLUMNS = (
    "file_path",
    "filename",
    "title",
    "abstract",
    "grant_date",
    "publication_year",
    "is_qualified",
    "reject_reason",
)

# Rejection reasons, in the order they are tested.
REASONS = ("archive_error", "undecodable", "corrupt", "no_english_abstract", "no_english_title")
QUALIFIED = "qualified"


def publication_year(date_text: Column) -> Column:
    """Year of a valid ``yyyyMMdd`` date, else null."""
    return F.year(strict_yyyymmdd(date_text)).cast("int")


def reject_reason(has_abstract: Column, has_title: Column) -> Column:
    """First failing test, or null for a qualified row (expects parsed columns)."""
    return (
        F.when((F.col("filename") == "Error") & (F.col("xml_value") == ""), F.lit("archive_error"))
        .when(F.col("xml_value").isNull(), F.lit("undecodable"))
        .when(~F.col("is_document"), F.lit("corrupt"))
        .when(~has_abstract, F.lit("no_english_abstract"))
        .when(~has_title, F.lit("no_english_title"))
    )


def qualify(parsed: DataFrame, abstract_lang: str = "en", title_lang: str = "en",
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed documents -> silver columns (see ``SILVER_COLUMNS``) plus ``keep``."""
    t, a = D.titles(), D.abstracts()
    has_abstract = L.any_lang(a, abstract_lang)
    has_title = L.any_lang(t, title_lang)
    grant = D.grant_date()
    reason = reject_reason(has_abstract, has_title)
    return parsed.select(
        "file_path",
        "filename",
        L.title_by_language(t, title_lang, "first").alias("title"),
        L.first_abstract_text(a, abstract_lang).alias("abstract"),
        grant.alias("grant_date"),
        publication_year(grant).alias("publication_year"),
        (has_abstract & has_title & F.col("is_document")).alias("is_qualified"),
        reason.alias("reject_reason"),
        *keep,
    )


def positional(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """The literal positional rule: ``title_positional, marker, is_qualified_positional``."""
    t, a = D.titles(), D.abstracts()
    return parsed.select(
        "file_path",
        "filename",
        L.positional_title(t, lang).alias("title_positional"),
        L.positional_marker(t, lang).alias("marker"),
        (F.col("is_document") & L.positional_qualified(a, t, lang)).alias("is_qualified_positional"),
    )


def qualify_languages(parsed: DataFrame, pairs=(("en", "en"), ("en", "fr"))) -> DataFrame:
    """One row per document and (abstract_lang, title_lang): tags tested by membership."""
    t, a = D.titles(), D.abstracts()
    flags = [
        F.struct(
            F.lit(al).alias("abstract_lang"),
            F.lit(tl).alias("title_lang"),
            (F.col("is_document") & L.any_lang(a, al) & L.any_lang(t, tl)).alias("is_data_quality"),
        )
        for al, tl in pairs
    ]
    return parsed.select("file_path", "filename", F.inline(F.array(*flags)))


def rejected(silver: DataFrame) -> DataFrame:
    """Rows failing the flag, with their reason."""
    return silver.where(~F.col("is_qualified")).select("file_path", "filename", "reject_reason")


def qualified(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("is_qualified"))


def reason_counts(silver: DataFrame) -> DataFrame:
    """Rows per reject reason; qualified rows form the group ``qualified``."""
    reason = F.coalesce(F.col("reject_reason"), F.lit(QUALIFIED))
    return silver.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def is_document_row(silver: DataFrame) -> Column:
    return ~F.coalesce(F.col("reject_reason").isin("archive_error", "undecodable", "corrupt"), F.lit(False))


def documents_per_year(silver: DataFrame) -> DataFrame:
    """Documents and qualified documents per publication year (null year as a group)."""
    docs = silver.where(is_document_row(silver))
    return docs.groupBy("publication_year").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("is_qualified").alias("qualified")
    )


def region_of(filename: Column) -> Column:
    """Patent office region: first two characters of the name after its last '/'."""
    return F.substring(F.substring_index(filename, "/", -1), 1, 2)


def qualified_rate_by_region_year(silver: DataFrame) -> DataFrame:
    docs = silver.where(is_document_row(silver)).withColumn("region", region_of(F.col("filename")))
    out = docs.groupBy("region", "publication_year").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("is_qualified").alias("qualified")
    )
    return out.withColumn("rate", F.col("qualified").cast("double") / F.col("documents"))


def empty_english_titles_by_week(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Per delivery week of the archive: documents, and those whose titles tagged
    ``lang`` are all empty, with their share -- a feed-quality signal.

    The week is the ``<yyyy>wk<ww>`` part of the archive name (null without one).
    """
    from doclake.functions.dates import delivery_week

    year, week = delivery_week(F.substring_index(F.col("file_path"), "/", -1))
    tagged = L.texts_of_language(D.titles(), lang)
    all_empty = (F.size(tagged) > 0) & F.forall(tagged, lambda t: t.isNull())
    docs = parsed.where("is_document").select(
        year.alias("delivery_year"), week.alias("delivery_week"), all_empty.alias("empty")
    )
    out = docs.groupBy("delivery_year", "delivery_week").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("empty").alias("empty_english_title")
    )
    return out.withColumn("share", F.col("empty_english_title").cast("double") / F.col("documents"))
