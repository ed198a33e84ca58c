"""Archive files: binary scan, inventory and expansion into bronze rows.

Scale notes
-----------
* A compressed tar stream cannot be split, so one archive is expanded by one
  task.  Archives are spread over tasks by the scan itself; the expansion keeps
  O(one member) of Python memory and flushes Arrow batches by size.
* Input batches to the Python worker are sized by
  ``spark.sql.execution.arrow.maxRecordsPerBatch``; with archives of hundreds of
  MB set it low (e.g. 4) on the cluster so a batch holds a few archives only.
* Paths are rewritten and member bytes validated as UTF-8 in the JVM, after the
  Python step, so Python only un-tars.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doclake.sources import tar_ranges, tar_reader
from doclake.sources.tables import materialize

# Ship the worker modules by value: executors need not have this package installed.
cloudpickle.register_pickle_by_value(tar_reader)
cloudpickle.register_pickle_by_value(tar_ranges)

BRONZE_COLUMNS = ("file_path", "filename", "xml_value", "error")
ARCHIVE_ERROR = "archive_error"
UNDECODABLE = "undecodable"


def read_archive_files(spark: SparkSession, location: str, glob: str | None = None) -> DataFrame:
    """Binary scan of a folder of archives: ``path, modification_time, length, content``.

    ``binaryFile`` skips ``_``-prefixed files and cannot load a single file above 2 GiB.  It
    also skips files without a byte, so these are taken from Spark's own listing of the
    folder, without a ``modification_time``.  The columns have the layout of the archive table.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(location)
    found = files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    hadoop_path, uri = spark._jvm.org.apache.hadoop.fs.Path, spark._jvm.java.net.URI
    listed = [(hadoop_path(uri(file)).toString(),) for file in files.inputFiles()]
    # Path, time and length are read without the bytes.
    empty = spark.createDataFrame(listed, "path string").join(found.select("path"), "path", "left_anti")
    return found.unionByName(
        empty.select(
            "path",
            F.lit(None).cast("timestamp").alias("modification_time"),
            F.lit(0).cast("long").alias("length"),
            F.lit(b"").alias("content"),
        )
    )


def rewrite_path(path: Column, pattern: str = "^dbfs:", replacement: str = "/dbfs") -> Column:
    """Replace a URI scheme prefix with a mount prefix (anchored regular expression)."""
    return F.regexp_replace(path, pattern, replacement)


def file_inventory(archives: DataFrame) -> DataFrame:
    """``path, length, modification_time`` without touching ``content``.

    Dropping ``content`` prunes it from the Parquet or binaryFile scan.
    """
    return archives.select("path", "length", "modification_time")


def first_n_archives(inventory: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` files by path (code-point order), ranked from 1.

    Planned as a TakeOrderedAndProject over the inventory: no bytes are read.
    """
    first = inventory.select("path", "length").orderBy("path").limit(n)
    # The window sees only the n rows kept by the limit.
    return first.select(F.row_number().over(Window.orderBy("path")).cast("int").alias("rank"), "path", "length")


def expand_raw(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """One row per archive record, as produced by the tar reader.

    Columns: ``path, record, filename, content, member_bytes, compression, undecodable`` where
    ``record`` is ``member``, ``error`` or ``summary`` (one per archive).  ``with_data=False``
    leaves ``content`` null and says in ``undecodable`` whether it isn't UTF-8.
    """
    body = tar_reader.expand_batches if with_data else tar_reader.expand_names_batches
    return archives.select("path", "content").mapInArrow(body, tar_reader.RAW_SCHEMA)


def bronze_rows(raw: DataFrame, keep_path: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows from ``expand_raw``: ``file_path, filename, xml_value, error``.

    Member bytes are decoded as strict UTF-8; invalid bytes give a null
    ``xml_value`` and error ``undecodable``.  A failed archive adds the row
    ``(file_path, 'Error', '', 'archive_error')``.  Columns named in ``extra`` are kept.
    """
    is_error = F.col("record") == "error"
    text = F.try_validate_utf8(F.col("content").cast("string"))
    xml_value = F.when(is_error, F.lit("")).otherwise(text)
    error = F.when(is_error, F.lit(ARCHIVE_ERROR)).when(text.isNull(), F.lit(UNDECODABLE))
    cols = [
        rewrite_path(F.col("path")).alias("file_path"),
        F.col("filename"),
        xml_value.alias("xml_value"),
        error.alias("error"),
    ]
    if keep_path:
        cols += [F.col("path").alias("archive_path"), F.col("member_bytes")]
    return raw.where(F.col("record") != "summary").select(*cols, *extra)


def expand_archives(archives: DataFrame) -> DataFrame:
    """Archives ``(path, content)`` -> bronze rows ``file_path, filename, xml_value, error``."""
    return bronze_rows(expand_raw(archives))


def expand_large_archive(spark: SparkSession, path: str, part_bytes: int = 128 << 20) -> DataFrame:
    """Bronze rows of one plain tar file, with ``position`` and ``bytes``, read in parts by many tasks.

    One task lists where the members lie, from their headers alone.  Each part of about
    ``part_bytes`` then has its own task, which holds only a few members at a time, so the file
    may be larger than memory and than the 2 GiB of a binary scan.  ``position`` counts regular
    members from 1; a damaged file ends with an error row.
    """
    file = spark.createDataFrame([(path,)], "path string")
    index = materialize(file.mapInArrow(tar_ranges.index_batches, tar_ranges.INDEX_SCHEMA))
    part = F.coalesce(F.floor(F.col("start") / part_bytes), F.lit(0)).cast("int")
    parts = (index.agg(F.max(part)).first()[0] or 0) + 1
    placed = index.repartitionById(parts, part).sortWithinPartitions("start")
    rows = bronze_rows(placed.mapInArrow(tar_ranges.read_batches, tar_ranges.MEMBER_SCHEMA), extra=("position", "member_bytes"))
    return rows.select("position", "file_path", "filename", F.col("member_bytes").alias("bytes"), "xml_value", "error")


def member_names(archives: DataFrame) -> DataFrame:
    """Names bronze ingest gives for the archives, without transferring member bytes."""
    raw = expand_raw(archives, with_data=False)
    return raw.where(F.col("record") != "summary").select("filename")


# -- DuckDB SQL stating the expected result, over ``patent_archives``, used by the tests.

FILE_INVENTORY_SQL = "SELECT path, length, modification_time FROM patent_archives"

FIRST_N_ARCHIVES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS rank, path, length
FROM patent_archives QUALIFY row_number() OVER (ORDER BY path) <= 2
"""
