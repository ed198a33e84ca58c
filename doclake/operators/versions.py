"""Repeated and reissued bronze rows: copies, versions and the current version.

Each aggregate first collapses exact copies with a grouped partial aggregation
(map-side), so a row appended thousands of times never becomes a hot shuffle key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclake.functions.dates import delivery_week
from doclake.operators.quality import region_of


def bronze_dedupe(bronze: DataFrame) -> DataFrame:
    """One row per distinct ``(file_path, filename, xml_value)`` with its copy count.

    Values are told apart by digest, so that no whole document is a sort or shuffle key.
    """
    copies = bronze.groupBy("file_path", "filename", F.sha2("xml_value", 256).alias("digest"))
    found = copies.agg(F.any_value("xml_value").alias("xml_value"), F.count(F.lit(1)).alias("copies"))
    return found.drop("digest")


def is_archive_error(filename: Column, xml_value: Column) -> Column:
    """The marker row of a damaged archive: member ``Error`` with empty text (never null)."""
    return F.coalesce((filename == "Error") & (xml_value == ""), F.lit(False))


def delivery_rank(file_path: Column) -> Column:
    """Orderable delivery of an archive path: ISO year*100 + week, -1 without one."""
    year, week = delivery_week(F.substring_index(file_path, "/", -1))
    return F.coalesce(year * 100 + week, F.lit(-1))


def readable_members(bronze: DataFrame) -> DataFrame:
    """Bronze rows without archive error rows and undecodable members."""
    return bronze.where(
        F.col("xml_value").isNotNull() & ~is_archive_error(F.col("filename"), F.col("xml_value"))
    )


def latest_document_version(bronze: DataFrame) -> DataFrame:
    """Winner per filename: latest delivery, then greatest path, then greatest value.

    ``versions`` counts distinct ``xml_value`` of the filename.  Distinct
    ``(filename, xml_value)`` pairs are formed first (copies collapse map-side),
    then one struct ``max`` per filename picks the winner.
    """
    members = readable_members(bronze).select(
        "filename", "xml_value", F.struct(delivery_rank(F.col("file_path")).alias("d"), "file_path").alias("src")
    )
    per_value = members.groupBy("filename", "xml_value").agg(F.max("src").alias("src"))
    ranked = per_value.select(
        "filename", F.struct(F.col("src.d").alias("d"), F.col("src.file_path").alias("file_path"), "xml_value").alias("w")
    )
    winners = ranked.groupBy("filename").agg(F.max("w").alias("w"), F.count(F.lit(1)).alias("versions"))
    return winners.select("filename", "w.file_path", "w.xml_value", "versions")


def delivered_versions(bronze: DataFrame) -> DataFrame:
    """The member that counts for each ``filename`` and ``delivery``: greatest path, then greatest value."""
    members = readable_members(bronze).withColumn("delivery", delivery_rank(F.col("file_path")))
    best = members.groupBy("filename", "delivery").agg(F.max(F.struct("file_path", "xml_value")).alias("w"))
    return best.select("filename", "delivery", "w.file_path", "w.xml_value")


def version_history(silver: DataFrame) -> DataFrame:
    """Versions of each ``filename`` with the deliveries between which they were current.

    ``silver`` has a row for each ``filename`` and ``delivery`` with the ``digest`` of its content.  A delivery
    whose content equals the one before adds nothing; any other starts a version, also
    when it goes back to older content.  Documents themselves aren't sorted, only their digests.
    """
    by_delivery = Window.partitionBy("filename").orderBy("delivery")
    starts = silver.withColumn("before", F.lag("digest").over(by_delivery)).where(~F.col("before").eqNullSafe(F.col("digest")))
    week = F.format_string("%04dwk%02d", F.floor(F.col("delivery") / 100), F.col("delivery") % 100)
    versions = starts.withColumn("from_delivery", F.when(F.col("delivery") >= 0, week))
    return versions.select(
        "filename",
        F.row_number().over(by_delivery).cast("int").alias("version"),
        "from_delivery",
        F.lead("from_delivery").over(by_delivery).alias("to_delivery"),
        F.lead("delivery").over(by_delivery).isNull().alias("is_current"),
        "file_path",
        "title",
        "publication_year",
        "is_qualified",
    )


def duplicate_member_conflicts(bronze: DataFrame) -> DataFrame:
    """Filenames that occur with two or more distinct XML values."""
    rows = bronze.where(F.col("xml_value").isNotNull() & (F.col("filename") != "Error"))
    # Distinct values are counted on a SHA-256 digest: the distinct-aggregate
    # shuffle then moves 32 bytes per row instead of whole documents.
    copies = rows.groupBy("filename", "file_path", F.sha2("xml_value", 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        copies.groupBy("filename")
        .agg(
            F.count_distinct("file_path").alias("archives"),
            F.count_distinct("digest").alias("versions"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("versions") >= 2)
    )


def approx_documents_per_region(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct filenames per region, with exact row counts."""
    rows = bronze.where(F.col("filename").endswith(".xml")).select(
        region_of(F.col("filename")).alias("region"), "filename"
    )
    return rows.groupBy("region").agg(
        F.approx_count_distinct("filename", rsd).cast("bigint").alias("est_documents"),
        F.count(F.lit(1)).alias("rows"),
    )


# -- DuckDB SQL stating the expected result, over ``bronze_documents``, used by the tests.

BRONZE_DEDUPE_SQL = """
SELECT file_path, filename, xml_value, count(*) AS copies
FROM bronze_documents GROUP BY file_path, filename, xml_value
"""

LATEST_VERSION_SQL = r"""
WITH m AS (
  SELECT filename, file_path, xml_value,
         CASE WHEN regexp_matches(regexp_extract(file_path, '[^/]*$'), 'epapat_[0-9]{4}wk[0-9]{2}')
              THEN CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'epapat_([0-9]{4})wk([0-9]{2})', 1) AS INTEGER) * 100
                 + CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'epapat_([0-9]{4})wk([0-9]{2})', 2) AS INTEGER)
              ELSE -1 END AS delivery
  FROM bronze_documents
  WHERE xml_value IS NOT NULL AND NOT (filename = 'Error' AND xml_value = ''))
SELECT filename, file_path, xml_value, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY delivery DESC, file_path DESC, xml_value DESC) AS r,
         count(DISTINCT xml_value) OVER (PARTITION BY filename) AS versions
  FROM m) WHERE r = 1
"""

MEMBER_CONFLICTS_SQL = """
SELECT filename, count(DISTINCT file_path) AS archives, count(DISTINCT xml_value) AS versions, count(*) AS rows
FROM bronze_documents
WHERE xml_value IS NOT NULL AND filename <> 'Error'
GROUP BY filename HAVING count(DISTINCT xml_value) >= 2
"""


# Parts of a member name ``batch<k>/<CC><yyyy><MM><7 digits>.xml``, checked in
# order; the first part that does not match is reported.
NAME_PARTS = (
    ("folder", r"^batch[0-9]+/"),
    ("region", r"^batch[0-9]+/[A-Z]{2}"),
    ("year", r"^batch[0-9]+/[A-Z]{2}[0-9]{4}"),
    ("month", r"^batch[0-9]+/[A-Z]{2}[0-9]{4}(0[1-9]|1[0-2])"),
    ("number", r"^batch[0-9]+/[A-Z]{2}[0-9]{4}(0[1-9]|1[0-2])[0-9]{7}"),
    ("extension", r"^batch[0-9]+/[A-Z]{2}[0-9]{4}(0[1-9]|1[0-2])[0-9]{7}\.xml$"),
)


def member_name_audit(bronze: DataFrame) -> DataFrame:
    """Distinct member names that break the naming scheme, with the first failing part.

    Archive error rows are not members and are skipped.
    """
    names = bronze.where(~is_archive_error(F.col("filename"), F.col("xml_value"))).select(
        "file_path", "filename"
    ).distinct()
    problem = F.lit(None).cast("string")
    for part, pattern in reversed(NAME_PARTS):
        problem = F.when(~F.col("filename").rlike(pattern), F.lit(part)).otherwise(problem)
    return names.select("file_path", "filename", problem.alias("problem")).where(F.col("problem").isNotNull())

MEMBER_NAME_AUDIT_SQL = r"""
SELECT file_path, filename,
       CASE WHEN NOT regexp_matches(filename, '^batch[0-9]+/') THEN 'folder'
            WHEN NOT regexp_matches(filename, '^batch[0-9]+/[A-Z]{2}') THEN 'region'
            WHEN NOT regexp_matches(filename, '^batch[0-9]+/[A-Z]{2}[0-9]{4}') THEN 'year'
            WHEN NOT regexp_matches(filename, '^batch[0-9]+/[A-Z]{2}[0-9]{4}(0[1-9]|1[0-2])') THEN 'month'
            WHEN NOT regexp_matches(filename, '^batch[0-9]+/[A-Z]{2}[0-9]{4}(0[1-9]|1[0-2])[0-9]{7}') THEN 'number'
            WHEN NOT regexp_matches(filename, '^batch[0-9]+/[A-Z]{2}[0-9]{4}(0[1-9]|1[0-2])[0-9]{7}\.xml$') THEN 'extension'
       END AS problem
FROM (SELECT DISTINCT file_path, filename FROM bronze_documents
      WHERE NOT (filename = 'Error' AND coalesce(xml_value = '', false)))
WHERE problem IS NOT NULL
"""
