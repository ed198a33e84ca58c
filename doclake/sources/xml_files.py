"""XML files that hold documents, alone or wrapped in other elements.

Row elements are found at any depth, and given only if the whole file is well-formed.
Partition folders of the form ``name=value`` become columns, as for any file source.  A
file is read by one task, which holds only one of its elements at a time, so it may be larger
than memory.  It must lie on storage that Arrow knows.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclake.functions import xml as X
from doclake.operators.documents import parse
from doclake.sources import tar_ranges, tar_reader, xml_paths

for module in (xml_paths, tar_ranges, tar_reader):
    cloudpickle.register_pickle_by_value(module)

TASKS_PER_CORE = 8

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField(
            "bibliographic-data",
            T.StructType([T.StructField("invention-title", T.ArrayType(X.TITLE_TYPE))]),
        ),
        T.StructField(X.CORRUPT_FIELD, T.StringType()),
    ]
)


def scan_xml_files(spark: SparkSession, folder: str, row_tag: str = X.ROOT_TAG) -> DataFrame:
    """``source_file``, ``position`` (from 1) and ``xml_value`` of every row element under ``folder``.

    A file that isn't well-formed has one row, with position 0 and no value.  An element inside another of
    the same name is part of that one.
    """
    # Spark lists the files without their bytes, and the tasks read them part by part.
    found = spark.read.format("binaryFile").load(folder)
    files = found.withColumn("source_file", F.col("_metadata.file_path")).withColumnRenamed("path", "place")
    files = files.drop("modificationTime", "length", "content")
    # The scan plans a task for every few dozen small files.
    files = files.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.drop("place").schema)
    return files.mapInArrow(xml_paths.row_batches(row_tag), f"{kept}, {xml_paths.ROWS_SCHEMA}")


def read_xml_files(spark: SparkSession, folder: str, row_tag: str = X.ROOT_TAG,
                   schema: T.StructType = SCAN_SCHEMA) -> DataFrame:
    """The parsed row elements of every well-formed file under ``folder``, with ``source_file`` and ``position``."""
    rows = scan_xml_files(spark, folder, row_tag).where("position > 0")
    return parse(rows, row_tag, schema).where("is_document").select("doc.*", *[c for c in rows.columns if c != "xml_value"])


def document_ids(files: DataFrame) -> DataFrame:
    """``doc_id`` (root ``id`` attribute) and the number of invention titles."""
    titles = F.col("bibliographic-data")["invention-title"]
    n = F.when(titles.isNull(), F.lit(0)).otherwise(F.size(titles)).cast("int")
    return files.select("*", F.col("_id").alias("doc_id"), n.alias("titles"))
