"""Corrected archives carried through bronze, silver and the search export.

All three layers are partitioned by archive name.  When a newer delivery of a name
arrives, its members replace the name's partition in each layer; other archives
are neither read nor parsed.  What that changes in the search index is kept as
actions: documents to write, and ids to delete because the new delivery no longer
has them or they no longer qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doclake.plans import bronze as B
from doclake.plans import export as E
from doclake.plans import silver as S
from doclake.plans import storage
from doclake.sources.tables import materialize

SILVER_SCHEMA = (
    "archive_name string, file_path string, filename string, title string, abstract string, grant_date string, "
    "publication_year int, is_qualified boolean, reject_reason string"
)
EXPORT_SCHEMA = "archive_name string, file_path string, doc_id string, title string, abstract string, publication_year int, json string"
CHANGE_SCHEMA = "doc_id string, action string, json string, loaded_at timestamp"
UPSERT, DELETE = "upsert", "delete"


def carry_deliveries(spark: SparkSession, archives: DataFrame, location: str) -> None:
    """Load archives that have arrived and bring all layers under ``location`` up to date.

    ``archives`` has ``path``, ``modification_time`` and ``content``.  Archives may arrive in any order and
    repeatedly: of each name the delivery that landed last counts (ties: greater path).

    The delivery is noted as loaded at the end, so a stopped load is done again.  Changes are written
    before the export that they come from is replaced, so a second try can repeat but not lose them.
    """
    newer = B.newer_deliveries(spark, archives, location)
    names = [row["archive_name"] for row in newer.select("archive_name").collect()]
    if not names:
        return
    arrived = F.col("archive_name").isin(names)
    B.load_deliveries(spark, archives, newer, location)
    landed = B.of_deliveries(B.stored_bronze(spark, location).where(arrived), newer)
    silver = materialize(S.silver_rows(landed).withColumn("archive_name", B.archive_name(F.col("file_path"))))
    storage.replace_partitions(silver.repartition("archive_name"), f"{location}/silver", "archive_name")

    doc_id = E.doc_id(F.col("archive_name"), F.col("filename"))
    documents = materialize(E.export_documents(silver.where("is_qualified"), doc_id, keep=("archive_name", "file_path")))
    before = read_export(spark, location).where(arrived).select("doc_id", F.col("json").alias("old"))
    changed = before.join(documents.select("doc_id", "json"), "doc_id", "full").where(~F.col("old").eqNullSafe(F.col("json")))
    action = F.when(F.col("json").isNull(), F.lit(DELETE)).otherwise(F.lit(UPSERT))
    storage.append(changed.select("doc_id", action.alias("action"), "json", F.now().alias("loaded_at")), f"{location}/changes")
    storage.replace_partitions(documents.repartition("archive_name"), f"{location}/export", "archive_name")
    storage.append(newer, f"{location}/deliveries")


def carry_as_landed(spark: SparkSession, archives: DataFrame, location: str) -> None:
    """Carry each of many ``archives`` as if it had arrived alone, in the order in which they landed.

    Archives of different names don't touch each other's rows.  So the first deliveries of all names are
    carried side by side, then the second ones, and so on: as many loads as one name has deliveries.
    """
    landing = Window.partitionBy(B.archive_name(F.col("path"))).orderBy("modification_time", "path")
    turns = materialize(archives.select("path", F.row_number().over(landing).alias("turn")))
    for turn in range(1, (turns.agg(F.max("turn")).first()[0] or 0) + 1):
        arrived = turns.where(F.col("turn") == turn).select("path")
        carry_deliveries(spark, archives.join(arrived, "path", "left_semi"), location)


def read_changes(spark: SparkSession, location: str) -> DataFrame:
    """What to write to and delete from a search index, in the order of ``loaded_at``."""
    return storage.read_or_empty(spark, f"{location}/changes", CHANGE_SCHEMA)


def read_silver(spark: SparkSession, location: str) -> DataFrame:
    """Silver rows, qualified and rejected, of the deliveries that count."""
    return B.of_current_deliveries(spark, storage.read_or_empty(spark, f"{location}/silver", SILVER_SCHEMA), location)


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """The search documents of the deliveries that count."""
    return B.of_current_deliveries(spark, storage.read_or_empty(spark, f"{location}/export", EXPORT_SCHEMA), location)
