"""Bronze rows -> parsed documents.

``documents(bronze)`` is the shared front of every silver job:

1. one row per ``(file_path, filename)``, the greatest ``xml_value`` winning --
   a ``groupBy`` with map-side partial aggregation, so rows appended many times
   collapse before the shuffle even when one key holds a large share of rows;
2. one ``from_xml`` against the narrow declared schema;
3. a ``doc`` struct that is null unless the value is a well-formed document with
   the expected root element.

The parse sits behind a generator (see ``parse``) so it runs once per document
however many derived columns and filters the jobs put on top of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclake.functions import xml as X
from doclake.functions.text import clean_text

KEY = ("file_path", "filename")


def distinct_documents(bronze: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """One row per key with the greatest ``xml_value`` (nulls only when all are null)."""
    return bronze.groupBy(*key).agg(F.max("xml_value").alias("xml_value"))


def parse(rows: DataFrame, root_tag: str = X.ROOT_TAG, schema=X.DOCUMENT_SCHEMA) -> DataFrame:
    """Add ``is_document`` and ``doc`` (the parsed struct, null for non-documents).

    The parse is produced by a one-row ``inline`` generator.  Filters written
    later on derived columns then stop at the generator instead of being pushed
    below it with a copy of ``from_xml`` each (predicate pushdown substitutes
    aliases), so every document is parsed exactly once.  The generator is a
    narrow operator: no shuffle, no materialisation.
    """
    keep = [F.col(c) for c in rows.columns]
    parsed_struct = X.parse_document(F.col("xml_value"), schema).alias("_parsed")
    sound = X.has_root(F.col("xml_value"), root_tag) & X.is_well_formed(F.col("xml_value"))
    parsed = rows.select(F.inline(F.array(F.struct(*keep, parsed_struct, sound.alias("_rooted")))))
    ok = (
        F.col("_rooted")
        & F.col("_parsed").isNotNull()
        & F.col("_parsed")[X.CORRUPT_FIELD].isNull()
    )
    return (
        parsed.withColumn("is_document", F.coalesce(ok, F.lit(False)))
        .withColumn("doc", F.when(F.col("is_document"), F.col("_parsed")))
        .drop("_parsed", "_rooted")
    )


def documents(bronze: DataFrame, **parse_options) -> DataFrame:
    """Distinct bronze rows, parsed: ``file_path, filename, xml_value, is_document, doc``."""
    return parse(distinct_documents(bronze), **parse_options)


# -- field accessors on the parsed ``doc`` struct -------------------------------------

def _doc(doc: Column | None) -> Column:
    return F.col("doc") if doc is None else doc


def titles(doc: Column | None = None) -> Column:
    return _doc(doc)["bibliographic-data"]["invention-title"]


def abstracts(doc: Column | None = None) -> Column:
    return _doc(doc)["abstract"]


def grant_date(doc: Column | None = None) -> Column:
    """Grant date text by the text rule; null when any level is missing."""
    date = _doc(doc)["bibliographic-data"]["dates-of-public-availability"]["publication-of-grant-date"]["date"]
    return clean_text(date)


def applicants(doc: Column | None = None) -> Column:
    """Texts of all applicant names in document order; an empty array without any."""
    parties = _doc(doc)["bibliographic-data"]["parties"]
    applicant = F.flatten(F.flatten(parties["applicants"])["applicant"])
    names = F.transform(F.flatten(applicant["name"]), clean_text)
    return F.coalesce(F.filter(names, lambda name: name.isNotNull()), F.array().cast("array<string>"))


def headings(doc: Column | None = None) -> Column:
    return _doc(doc)["description"]["heading"]


def count_of(arr: Column) -> Column:
    """Number of entries, 0 for a missing array."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")
