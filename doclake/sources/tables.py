"""Layer tables, namespaces, views and the shared working folder.

Tables default to Parquet (``fmt``); pass ``fmt="delta"`` where that connector is
installed.  Working data goes under the folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BRONZE_DB = "l_bronze"
SILVER_DB = "l_silver"
GOLD_DB = "l_gold"

_materialized: list[tuple[SparkSession, str]] = []


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ensure_namespaces(spark: SparkSession, *names: str) -> DataFrame:
    """Create the layer databases if missing; returns the ones that now exist."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return spark.sql("SHOW DATABASES").where(F.col("namespace").isin(list(names)))


def location_of(spark: SparkSession, table: str) -> str:
    """Folder of a layer table: under its database's folder, named like the table."""
    database, name = table.split(".")
    described = spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'")
    return f"{described.first()['info_value'].rstrip('/')}/{name}"


def adopt_table(df: DataFrame, table: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (),
                buckets: tuple[int, tuple[str, ...]] | None = None) -> str:
    """Register the folder of ``table`` if an earlier process wrote it; returns the folder.

    A session catalog may not outlive its process while the table's files do.  ``df``
    gives the columns.  Nothing is written or removed.
    """
    spark = df.sparkSession
    location = location_of(spark, table)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    written = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    if written and not spark.catalog.tableExists(table):
        kinds = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema}
        columns = [kinds[c] for c in df.columns if c not in partition_by] + [kinds[c] for c in partition_by]
        ddl = f"CREATE TABLE {table} ({', '.join(columns)}) USING {fmt}"
        if partition_by:
            ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
        if buckets:
            ddl += f" CLUSTERED BY ({', '.join(buckets[1])}) INTO {buckets[0]} BUCKETS"
        spark.sql(f"{ddl} LOCATION '{location}'")
        if partition_by:
            spark.catalog.recoverPartitions(table)
    return location


def append_table(df: DataFrame, table: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Append rows to a layer table (a rerun appends again), also to one of an earlier process."""
    writer = df.write.mode("append").format(fmt).option("path", adopt_table(df, table, fmt, partition_by))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def overwrite_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).option("path", location_of(df.sparkSession, table)).saveAsTable(table)


def record_size(spark: SparkSession, table: str) -> None:
    """Store the table's size in the catalog (file sizes only, no scan).

    Join planning then sees the real size of the table when deciding whether a
    side is small enough to broadcast.
    """
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Share a DataFrame across sessions of the application as ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.table(f"global_temp.{name}")


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` of one table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions."""
    return df.repartition(n)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition, to check a rebalance."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def work_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse (shared storage on
    a cluster) is used and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared working folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return "/".join([base, *parts])


# DuckDB SQL stating the expected result: shape of the three input tables.
TABLE_SHAPE_SQL = """
SELECT 'patent_archives' AS table_name, count(*) AS n_rows, CAST(4 AS INTEGER) AS n_columns FROM patent_archives
UNION ALL SELECT 'bronze_documents', count(*), CAST(3 AS INTEGER) FROM bronze_documents
UNION ALL SELECT 'manifest_lines', count(*), CAST(3 AS INTEGER) FROM manifest_lines
"""


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared working folder and continue from the written copy.

    Used where one intermediate result feeds several branches of a plan: each
    branch then reads the files instead of recomputing (re-parsing) the input, and
    a lost executor costs a re-read, not a recomputation of the whole lineage.  The
    files are removed when the Python process ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "step")
    _materialized.append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def remove_materialized() -> None:
    """Remove what ``materialize`` wrote in this process."""
    while _materialized:
        spark, path = _materialized.pop()
        try:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        except Exception:  # the session has already ended
            return
