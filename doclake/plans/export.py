"""Search export: one JSON document per qualified document.

Without a search-engine connector the export is a folder of newline-delimited
JSON (the bulk-load format), overwritten on each run.  ``write_export_connector``
writes the same rows through an installed Spark connector instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPORT_FIELDS = ("doc_id", "title", "abstract", "publication_year")


def doc_id(file_path: Column, filename: Column) -> Column:
    return F.concat_ws("#", file_path, filename)


def export_documents(silver: DataFrame, id_column: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, title, abstract, publication_year, json`` (plus ``keep``) for every row.

    ``to_json`` keeps null fields (``ignoreNullFields=false``) so every document
    has all four keys.
    """
    ident = id_column if id_column is not None else doc_id(F.col("file_path"), F.col("filename"))
    rows = silver.select(ident.alias("doc_id"), "title", "abstract", "publication_year", *keep)
    body = F.to_json(F.struct(*EXPORT_FIELDS), {"ignoreNullFields": "false"})
    return rows.withColumn("json", body)


def export_rows(silver: DataFrame, id_column: Column | None = None) -> DataFrame:
    """Export documents of the qualified rows."""
    return export_documents(silver.where("is_qualified"), id_column)


def write_export(rows: DataFrame, folder: str) -> None:
    """Replace the export folder with the JSON lines of ``rows``."""
    rows.select("json").write.mode("overwrite").text(folder)


def write_export_connector(rows: DataFrame, resource: str, options: dict[str, str],
                           fmt: str = "org.elasticsearch.spark.sql") -> None:
    """Overwrite a search index through a Spark connector (needs its jar)."""
    rows.select(*EXPORT_FIELDS).write.format(fmt).options(**options).mode("overwrite").save(resource)


def read_export(spark, folder: str) -> DataFrame:
    """The exported documents, parsed back from the JSON lines."""
    schema = "doc_id string, title string, abstract string, publication_year int"
    text = spark.read.text(folder)
    return text.select(F.from_json("value", schema).alias("d"), F.col("value").alias("json")).select(
        "d.*", "json"
    )
