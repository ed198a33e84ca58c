"""Continuous silver qualification and running word counts over appended bronze rows.

Each micro-batch appends the documents that it adds or changes to the silver table (see
``plans.incremental``); a row repeated in a later batch changes nothing and isn't parsed.

Word counts grow by what a batch changes: the words of its documents, less those of
the rows that they replace.  The running total is the sum over batches.  Counts are written
before silver under the same version number, so a batch that is replayed after a stop
replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doclake.operators import quality as Q
from doclake.operators import words as W
from doclake.plans import incremental as INC
from doclake.plans import storage

BRONZE_SCHEMA = "file_path string, filename string, xml_value string"
COUNTS_SCHEMA = "word string, count long, version long"


def merge_batch(spark: SparkSession, batch: DataFrame, location: str, count: bool = False) -> None:
    """Add one batch of bronze rows to the silver table, and with ``count`` to the word counts."""
    rows = INC.changed_rows(spark, batch, location, INC.BY_MEMBER)
    if rows is None:
        return
    if count:
        replaced = INC.replaced_rows(rows, INC.stored_silver(spark, location), INC.BY_MEMBER)
        added, gone = (W.count_words(W.content_words(x)) for x in (rows, replaced))
        change = added.unionByName(gone.withColumn("count", -F.col("count"))).groupBy("word").agg(F.sum("count").alias("count"))
        version = F.lit(rows.first()["version"]).alias("version")
        storage.replace_partitions(change.select("word", "count", version), f"{location}/counts", "version")
    storage.replace_partitions(rows.drop("replaces"), f"{location}/silver", "version")


def start(spark: SparkSession, bronze_location: str, location: str, checkpoint: str, count: bool = False,
          max_files_per_trigger: int = 16, available_now: bool = True) -> StreamingQuery:
    """Stream the Parquet files of a bronze table into silver (and word counts) under ``location``."""
    source = (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(bronze_location)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, location, count)

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silver(spark: SparkSession, location: str) -> DataFrame:
    """The current silver row of every member of every archive, qualified or rejected."""
    rows = INC.stored_silver(spark, location).select(*Q.SILVER_COLUMNS, "version")
    return INC.latest(rows, INC.BY_MEMBER).select(*Q.SILVER_COLUMNS)


def read_word_counts(spark: SparkSession, location: str) -> DataFrame:
    table = storage.read_or_empty(spark, f"{location}/counts", COUNTS_SCHEMA)
    return table.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0")
