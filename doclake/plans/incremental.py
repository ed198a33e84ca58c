"""Silver kept up to date as bronze arrives in batches, without rewriting it.

Every batch appends the rows that replace what has counted so far to a Parquet table, as
one partition with the next version number.  The current row of a key is the one with
the greatest version.  A row replaces another if its delivery is later, then if its path
is greater, then if its XML is; so any order and repetition of batches gives one result.

The search export is kept as a log of actions next to it: a document to index, or one
to delete because it no longer qualifies.  A batch writes its log first and silver last; if it
stops between, running it again writes the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.operators import documents as D
from doclake.operators import quality as Q
from doclake.operators.versions import delivery_rank, readable_members
from doclake.plans import storage
from doclake.plans.export import export_documents
from doclake.sources.tables import materialize

#: One current row for each member name, whichever archive it came in.
BY_NAME = ("filename",)
#: One current row for each member of each archive.
BY_MEMBER = ("file_path", "filename")
ORDER = ("delivery", "file_path")

SILVER_SCHEMA = (
    "file_path string, filename string, title string, abstract string, grant_date string, publication_year int, "
    "is_qualified boolean, reject_reason string, xml_value string, delivery int, digest string, version long"
)
EXPORT_LOG_SCHEMA = "doc_id string, action string, title string, abstract string, publication_year int, json string, version long"

SILVER_OUTPUT = ("filename", "file_path", "title", "abstract", "publication_year", "is_qualified", "reject_reason")
EXPORT_OUTPUT = ("doc_id", "title", "abstract", "publication_year", "json")


def latest(table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The row with the greatest ``version`` of each key."""
    rest = [c for c in table.columns if c not in key]
    best = table.groupBy(*key).agg(F.max_by(F.struct(*rest), "version").alias("w"))
    return best.select(*key, "w.*").select(table.columns)


def stored_silver(spark: SparkSession, location: str) -> DataFrame:
    return storage.read_or_empty(spark, f"{location}/silver", SILVER_SCHEMA)


def best_of_batch(bronze: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The batch's own best row of each key; copies are combined before the shuffle.

    It stays grouped by ``key``, so a join on that doesn't shuffle the XML again.
    """
    rows = bronze.withColumn("delivery", delivery_rank(F.col("file_path")).cast("int"))
    rest = [c for c in (*ORDER, "xml_value") if c not in key]
    best = rows.groupBy(*key).agg(F.max(F.struct(*rest)).alias("w")).select(*key, "w.*")
    return best.withColumn("digest", F.sha2("xml_value", 256))


def replacing(candidates: DataFrame, silver: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The ``candidates`` that replace the current row of their key, or have none.

    ``replaces`` is the version of that row, null if there is none.  Stored XML is read only where
    an archive path comes again with other content.
    """
    held = latest(silver.select(*dict.fromkeys((*key, *ORDER)), "digest", "version"), key)
    held = held.select(*key, F.struct(*ORDER).alias("held"), F.col("digest").alias("held_digest"), "version")
    both = materialize(candidates.withColumn("own", F.struct(*ORDER)).join(held, list(key), "left"))
    newer = both.where(F.col("version").isNull() | (F.col("own") > F.col("held")))
    # Written on their own, so that Spark knows how few they are and needn't shuffle all stored XML to join them.
    tied = materialize(both.where((F.col("own") == F.col("held")) & ~F.col("digest").eqNullSafe(F.col("held_digest"))))
    if not tied.isEmpty():
        values = silver.select(*key, "version", F.col("xml_value").alias("held_value"))
        wins = F.col("held_value").isNull() | (F.col("xml_value") > F.col("held_value"))
        newer = newer.unionByName(tied.join(values, [*key, "version"]).where(F.col("xml_value").isNotNull() & wins).drop("held_value"))
    return newer.select(*candidates.columns, F.col("version").alias("replaces"))


def changed_rows(spark: SparkSession, bronze: DataFrame, location: str, key: tuple[str, ...]) -> DataFrame | None:
    """Silver rows that a bronze batch adds or changes, None if nothing; only these are parsed.

    They have their new ``version`` and, not to be stored, the one that each ``replaces``.
    """
    silver = stored_silver(spark, location)
    winners = materialize(replacing(best_of_batch(bronze, key), silver, key))
    if winners.isEmpty():
        return None
    version = (silver.agg(F.max("version")).first()[0] or 0) + 1
    rows = Q.qualify(D.parse(winners), keep=("xml_value", "delivery", "digest", "replaces"))
    return materialize(rows.withColumn("version", F.lit(version).cast("long")))


def replaced_rows(rows: DataFrame, silver: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The stored rows that ``rows``, from ``changed_rows``, replace."""
    # Written on their own, so that Spark knows how few they are and needn't shuffle all stored texts to join them.
    old = materialize(rows.where(F.col("replaces").isNotNull()).select(*key, F.col("replaces").alias("version")))
    return silver.join(old, [*key, "version"], "left_semi")


def merge_silver_batch(spark: SparkSession, bronze: DataFrame, location: str) -> int | None:
    """Merge one bronze batch by member name; returns the version written, or None when nothing changed."""
    rows = changed_rows(spark, readable_members(bronze), location, BY_NAME)
    if rows is None:
        return None
    action = F.when(F.col("is_qualified"), "index").otherwise("delete").alias("action")
    log = export_documents(rows, F.col("filename"), keep=("is_qualified", "version"))
    storage.replace_partitions(log.select("doc_id", action, *EXPORT_OUTPUT[1:], "version"), f"{location}/export_log", "version")
    storage.replace_partitions(rows.drop("replaces"), f"{location}/silver", "version")
    return rows.first()["version"]


def read_silver(spark: SparkSession, location: str) -> DataFrame:
    """The current silver row of every member name."""
    return latest(stored_silver(spark, location).select(*SILVER_OUTPUT, "version"), BY_NAME).select(*SILVER_OUTPUT)


def read_export_actions(spark: SparkSession, location: str, version: int) -> DataFrame:
    """The actions that one merge produced, to send to a search engine."""
    log = storage.read_or_empty(spark, f"{location}/export_log", EXPORT_LOG_SCHEMA)
    return log.where(F.col("version") == version).drop("version")


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """The export after all actions: the last one of each document counts."""
    log = storage.read_or_empty(spark, f"{location}/export_log", EXPORT_LOG_SCHEMA)
    return latest(log, ("doc_id",)).where(F.col("action") == "index").select(*EXPORT_OUTPUT)


def compact(spark: SparkSession, location: str, to: str) -> None:
    """Write the current rows of silver and of the export log, as one version, to the new folder ``to``.

    Merges go on there, and readers no longer pass over rows that were replaced.
    """
    log = storage.read_or_empty(spark, f"{location}/export_log", EXPORT_LOG_SCHEMA)
    silver = stored_silver(spark, location)
    version = F.lit(silver.agg(F.max("version")).first()[0]).cast("long")
    storage.replace_partitions(latest(silver, BY_NAME).withColumn("version", version), f"{to}/silver", "version")
    storage.replace_partitions(latest(log, ("doc_id",)).withColumn("version", version), f"{to}/export_log", "version")


def archive_batches(bronze: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split bronze into ``n_batches`` batches of whole archive paths (by path hash)."""
    part = F.pmod(F.xxhash64("file_path"), F.lit(n_batches))
    return [bronze.where(part == i) for i in range(n_batches)]
