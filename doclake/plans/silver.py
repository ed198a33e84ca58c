"""Silver layer: qualify bronze documents and write qualified rows and rejects."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.operators import documents as D
from doclake.operators import quality as Q
from doclake.sources import tables
from doclake.sources.xml_files import scan_xml_files

QUALIFIED_TABLE = f"{tables.SILVER_DB}.qualified_data"
REJECTED_TABLE = f"{tables.SILVER_DB}.rejected_data"
BULK_TABLE = f"{tables.SILVER_DB}.bulk_data"
BROKEN_TABLE = f"{tables.SILVER_DB}.broken_files"


def silver_rows(bronze: DataFrame, **parse_options) -> DataFrame:
    """Bronze -> one silver row per distinct ``(file_path, filename)``."""
    return Q.qualify(D.documents(bronze.select("file_path", "filename", "xml_value"), **parse_options))


def write_silver(spark: SparkSession, bronze: DataFrame, qualified_table: str = QUALIFIED_TABLE,
                 rejected_table: str = REJECTED_TABLE, fmt: str = "parquet") -> DataFrame:
    """Parse once, write the qualified and the rejected table, return all silver rows.

    The parsed rows are checkpointed to the shared working folder so both writes
    read them instead of parsing the XML twice.
    """
    tables.work_root(spark)
    for table in (qualified_table, rejected_table):
        tables.ensure_namespaces(spark, table.split(".")[0])
    rows = silver_rows(bronze).checkpoint(eager=True)
    tables.overwrite_table(rows.where("is_qualified"), qualified_table, fmt)
    tables.overwrite_table(rows.where(~F.col("is_qualified")), rejected_table, fmt)
    for table in (qualified_table, rejected_table):
        tables.record_size(spark, table)
    return spark.table(qualified_table).unionByName(spark.table(rejected_table))


def ingest_xml_files(spark: SparkSession, folder: str, table: str = BULK_TABLE, broken_table: str = BROKEN_TABLE) -> DataFrame:
    """Append the documents of XML files that each wrap many of them to ``table``; returns this load's rows.

    ``filename`` is the file and ``position`` counts its documents from 1.  A file that isn't well-formed gives no
    document; it is appended to ``broken_table``.  Files are read once, and both tables carry the ``load_id``.
    """
    load_id = uuid.uuid4().hex
    tables.ensure_namespaces(spark, table.split(".")[0], broken_table.split(".")[0])
    found = tables.materialize(scan_xml_files(spark, folder).withColumnRenamed("source_file", "filename"))
    found = found if "file_path" in found.columns else found.withColumn("file_path", F.col("filename"))
    rows = Q.qualify(D.parse(found.where("position > 0")), keep=("position",)).withColumn("load_id", F.lit(load_id))
    tables.append_table(rows, table, partition_by=("load_id",))
    broken = found.where("position = 0").select("filename", F.lit(load_id).alias("load_id"))
    tables.append_table(broken, broken_table, partition_by=("load_id",))
    return spark.table(table).where(F.col("load_id") == load_id).drop("load_id")
