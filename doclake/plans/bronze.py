"""Bronze loads: plain append, resumable load and redelivery upsert.

Plain append (``ingest``): every run appends, so a rerun
duplicates rows; each row carries the ``load_id`` of its run.

``resumable_ingest`` stores bronze partitioned by archive path and keeps a log of
completed archives.  Archives are processed in chunks; each chunk replaces its
archives' partitions (so a partly written archive is replaced whole) and then
logs them.  A restart skips logged archives.  A stop anywhere leaves every
archive either logged and complete, or unlogged and replaced on the next run.

``upsert_deliveries`` keeps one delivery per archive name: a newer delivery
(landing time, then path) replaces the partition of that name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclake.operators.archives import latest_deliveries
from doclake.plans import storage
from doclake.sources import tables
from doclake.sources.archives import BRONZE_COLUMNS, expand_archives, expand_large_archive, read_archive_files, rewrite_path
from doclake.sources.tables import materialize

BRONZE_TABLE = f"{tables.BRONZE_DB}.raw_data"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)


def ingest(spark: SparkSession, archives: DataFrame, table: str = BRONZE_TABLE, fmt: str = "parquet",
           load_id: str | None = None, buckets: int | None = None, spread: int = 8,
           parts: int | None = None) -> DataFrame:
    """Expand all archives and append them to ``table``; returns this load's rows.

    The table is partitioned by ``load_id``, so reading one load back (or
    dropping a bad one) touches only that load's files.  With ``buckets`` the
    rows are also bucketed by ``(file_path, filename)``: the load pays one
    shuffle, and every later silver build groups by that key without one.  A
    table keeps the bucketing it was created with.  ``parts`` deals the members of
    every archive evenly over so many files, so that the steps that follow don't
    depend on how large the archives were.
    """
    load_id = load_id or uuid.uuid4().hex
    tables.ensure_namespaces(spark, table.split(".")[0])
    rows = expand_archives(archives).withColumn("load_id", F.lit(load_id))
    if buckets:
        key = ("file_path", "filename")
        # Same hash as the bucketed writer (Murmur3, as ``hash``), plus the salt.
        bucket = F.pmod(F.hash(*key), F.lit(buckets))
        location = tables.adopt_table(rows, table, fmt, ("load_id",), (buckets, key))
        salt = F.pmod(F.monotonically_increasing_id(), F.lit(spread))
        (
            rows.repartition(buckets * spread, bucket, salt)
            .write.mode("append")
            .format(fmt)
            .option("path", location)
            .partitionBy("load_id")
            .bucketBy(buckets, *key)
            .saveAsTable(table)
        )
    else:
        rows = tables.rebalance(rows, parts) if parts else rows
        tables.append_table(rows, table, fmt, partition_by=("load_id",))
    return spark.table(table).where(F.col("load_id") == load_id).select(*BRONZE_COLUMNS)


def ingest_folder(spark: SparkSession, folder: str, table: str = BRONZE_TABLE, least_parts: int = 10,
                  part_bytes: int = 64 << 20) -> DataFrame:
    """Expand all archive files of a folder and append their members to ``table``.

    A file's bytes tell its compression, whatever its name.  Every file that cannot be read to
    its end gives an error row, also one without a byte.  Members are written in parts of about
    ``part_bytes`` of packed archive each, at least ``least_parts``.
    """
    files = read_archive_files(spark, folder)
    packed = files.agg(F.sum("length")).first()[0] or 0
    return ingest(spark, files, table, parts=max(least_parts, -(-packed // part_bytes)))


def ingest_large_archive(spark: SparkSession, path: str, table: str = BRONZE_TABLE, part_bytes: int = 128 << 20) -> DataFrame:
    """Append the members of one plain tar file to ``table``, several parts of the file at once.

    Returns the members with their position and size.  They are written once more for that, so that the
    file itself is read only once.
    """
    tables.ensure_namespaces(spark, table.split(".")[0])
    rows = materialize(expand_large_archive(spark, path, part_bytes))
    loaded = rows.select(*BRONZE_COLUMNS, F.lit(uuid.uuid4().hex).alias("load_id"))
    tables.append_table(loaded, table, partition_by=("load_id",))
    return rows


def _chunked(pending: DataFrame, chunk_archives: int) -> tuple[DataFrame, int]:
    """Spread pending archives over chunks of about ``chunk_archives`` by path hash.

    Runs over the file listing only (paths, no bytes); no step gathers the
    listing into one task.
    """
    n = pending.count()
    chunks = max(1, -(-n // chunk_archives))
    return pending.withColumn("chunk", F.pmod(F.xxhash64("path"), F.lit(chunks))), chunks


def resumable_ingest(spark: SparkSession, archives: DataFrame, location: str, chunk_archives: int = 64,
                     stop_after_chunks: int | None = None) -> DataFrame:
    """Load archives into ``<location>/bronze`` exactly once per archive, resumably.

    ``archives`` has ``path`` and ``content``.  Returns the bronze rows of these
    archives.  ``stop_after_chunks`` ends the run early (as an interruption would).
    """
    table = f"{location}/bronze"
    log_path = f"{location}/completed"
    done = storage.read_or_empty(spark, log_path, LOG_SCHEMA).select("path").distinct()
    pending = materialize(archives.select("path").distinct().join(done, "path", "left_anti"))
    numbered, chunks = _chunked(pending, chunk_archives)
    for chunk in range(chunks):
        if stop_after_chunks is not None and chunk >= stop_after_chunks:
            break
        members = numbered.where(F.col("chunk") == chunk).select("path")
        # About ``chunk_archives`` paths, as a filter that the scan can use to skip the others' bytes.
        batch = archives.where(F.col("path").isin([row["path"] for row in members.collect()]))
        rows = expand_archives(batch).withColumn("archive", F.col("file_path"))
        storage.replace_partitions(rows, table, "archive")
        log = members.select("path", F.lit(uuid.uuid4().hex).alias("load_id"), F.current_timestamp().alias("completed_at"))
        storage.append(log, log_path)
    return bronze_of(spark, table, archives)


def bronze_of(spark: SparkSession, table: str, archives: DataFrame) -> DataFrame:
    """Rows of the resumable bronze table that belong to ``archives``."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS] + [T.StructField("archive", T.StringType())]
    )
    stored = storage.read_or_empty(spark, table, schema)
    wanted = archives.select(rewrite_path(F.col("path")).alias("archive")).distinct()
    return stored.join(wanted, "archive", "left_semi").select(*BRONZE_COLUMNS)


DELIVERY_SCHEMA = "archive_name string, path string, modification_time timestamp"


def archive_name(path: Column) -> Column:
    """Last segment of a path: the name under which an archive is delivered again."""
    return F.substring_index(path, "/", -1)


def newer_deliveries(spark: SparkSession, archives: DataFrame, location: str) -> DataFrame:
    """The deliveries among ``archives`` that replace what has counted so far: one for each name.

    A delivery counts if none of its name landed later (ties: greater path).
    """
    current = current_deliveries(spark, location).select("archive_name", F.struct("modification_time", "path").alias("now"))
    inventory = archives.select("path", "modification_time")
    found = latest_deliveries(inventory).join(inventory.distinct(), "path").join(current, "archive_name", "left")
    newer = F.col("now").isNull() | (F.struct("modification_time", "path") > F.col("now"))
    return materialize(found.where(newer).select("archive_name", "path", "modification_time"))


def current_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """The delivery that counts for each archive name, of those that were loaded to ``location``."""
    log = storage.read_or_empty(spark, f"{location}/deliveries", DELIVERY_SCHEMA)
    best = log.groupBy("archive_name").agg(F.max(F.struct("modification_time", "path")).alias("d"))
    return best.select("archive_name", "d.path", "d.modification_time")


def of_current_deliveries(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """The ``rows`` whose ``file_path`` is the delivery that counts.

    A delivery without any rows replaces no partition, so those of the one before can still lie there.
    """
    return of_deliveries(rows, current_deliveries(spark, location))


def of_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The ``rows`` that came with one of the ``deliveries``."""
    paths = deliveries.select("archive_name", rewrite_path(F.col("path")).alias("file_path"))
    return rows.join(paths, ["archive_name", "file_path"], "left_semi")


def load_deliveries(spark: SparkSession, archives: DataFrame, newer: DataFrame, location: str) -> None:
    """Replace the bronze rows of each archive name in ``newer`` by those of its new delivery."""
    # The paths of one load, as a filter with which the scan skips the other archives' bytes.
    paths = [row["path"] for row in newer.select("path").collect()]
    rows = expand_archives(archives.where(F.col("path").isin(paths)).dropDuplicates(["path"]))
    storage.replace_partitions(rows.withColumn("archive_name", archive_name(F.col("file_path"))), f"{location}/bronze", "archive_name")


def upsert_deliveries(spark: SparkSession, archives: DataFrame, location: str) -> None:
    """Load a batch of deliveries; per archive name the newest delivery wins.

    Only names whose delivery changes are expanded and their partitions replaced, so loading any
    batch again, or older deliveries later, changes nothing.  A stopped load is repeated.
    """
    newer = newer_deliveries(spark, archives, location)
    if newer.isEmpty():
        return
    load_deliveries(spark, archives, newer, location)
    storage.append(newer, f"{location}/deliveries")


def stored_bronze(spark: SparkSession, location: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in ("archive_name", *BRONZE_COLUMNS))
    return storage.read_or_empty(spark, f"{location}/bronze", schema).select("archive_name", *BRONZE_COLUMNS)


def delivered_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Bronze rows of the deliveries that count."""
    return of_current_deliveries(spark, stored_bronze(spark, location), location).select("archive_name", *BRONZE_COLUMNS)
