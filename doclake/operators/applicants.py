"""Patent portfolios of applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.text import normalise_space


def portfolios(documents: DataFrame) -> DataFrame:
    """One row for each applicant: documents, qualified and joint ones, first and last publication year.

    ``documents`` has one row for each document, with the array ``applicants``, ``is_qualified`` and
    ``publication_year``.  Names that differ in case or white space are one applicant, who counts once in a
    document however often it is named.  A joint document names another applicant too.
    """
    names = F.array_distinct(F.transform("applicants", normalise_space))
    named = documents.select("is_qualified", "publication_year", names.alias("names"))
    each = named.select("*", F.explode("names").alias("applicant"))
    return each.groupBy("applicant").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("is_qualified").alias("qualified"),
        F.count_if(F.size("names") > 1).alias("joint"),
        F.min("publication_year").alias("first_year"),
        F.max("publication_year").alias("last_year"),
    )
