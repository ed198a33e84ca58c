"""Continuous bronze ingest of archive files as they land.

The source is a folder that receives archive files.  ``source_format`` is
``binaryFile`` for raw archives, or ``parquet`` for files holding archive rows
(``path, modification_time, length, content``) as a binary scan returns them;
the second form also carries zero-byte archives, which Spark's binary file scan
skips.  Files are taken oldest first; ``maxFileAge`` is set far out so a late
delivery (an old modification time landing after newer files) is still read.

Each micro-batch's rows replace the ``batch_id`` partition of the bronze table:
a batch replayed after a failure rewrites its own partition, so every file is
loaded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from doclake.plans import storage
from doclake.sources.archives import BRONZE_COLUMNS, expand_archives

ARCHIVE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def archive_stream(spark: SparkSession, landing: str, source_format: str = "parquet",
                   max_files_per_trigger: int = 16) -> DataFrame:
    schema = ARCHIVE_ROW_SCHEMA if source_format == "parquet" else BINARY_FILE_SCHEMA
    return (
        spark.readStream.format(source_format)
        .schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(landing)
    )


def _write_batch(bronze_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = expand_archives(batch.select("path", "content")).withColumn("batch_id", F.lit(batch_id))
        storage.replace_partitions(rows, bronze_path, "batch_id")

    return write


def start(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str, source_format: str = "parquet",
          max_files_per_trigger: int = 16, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the folder is drained."""
    writer = (
        archive_stream(spark, landing, source_format, max_files_per_trigger)
        .writeStream.foreachBatch(_write_batch(bronze_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS] + [T.StructField("batch_id", T.LongType())]
    )
    return storage.read_or_empty(spark, bronze_path, schema).select(*BRONZE_COLUMNS)
