"""Audits of archive deliveries: members, failures, lateness and pending work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.dates import delivery_week, iso_week_monday
from doclake.sources.archives import expand_raw, rewrite_path

LATE_AFTER_DAYS = 28


def member_profile(archives: DataFrame) -> DataFrame:
    """Per archive: compression, member counts by kind, bytes, undecodable, failed.

    One pass over the bytes, which stay where they are read: the tar reader emits a row
    for each member, without its content, plus one summary row per archive.
    """
    raw = expand_raw(archives, with_data=False)
    member = F.col("record") == "member"
    is_xml = F.lower(F.col("filename")).endswith(".xml")
    stats = raw.groupBy("path").agg(
        F.max(F.when(F.col("record") == "summary", F.col("compression"))).alias("compression"),
        F.count_if(member).alias("members"),
        F.count_if(member & is_xml).alias("xml_members"),
        F.coalesce(F.sum(F.when(member, F.col("member_bytes"))), F.lit(0)).cast("bigint").alias("member_bytes"),
        F.count_if("undecodable").alias("undecodable"),
        F.max(F.col("record") == "error").alias("failed"),
    )
    return stats.select(
        "path",
        "compression",
        "members",
        "xml_members",
        (F.col("members") - F.col("xml_members")).alias("other_members"),
        "member_bytes",
        "undecodable",
        "failed",
    )


def archive_errors(archives: DataFrame) -> DataFrame:
    """Archives that failed part way, with the members kept before the failure."""
    raw = expand_raw(archives, with_data=False).where(F.col("record") != "summary")
    per = raw.groupBy("path").agg(
        F.count_if(F.col("record") == "member").alias("members_read"),
        F.max(F.col("record") == "error").alias("failed"),
    )
    return per.where("failed").select("path", "members_read")


def undecodable_members(bronze_with_sizes: DataFrame) -> DataFrame:
    """Members whose bytes are not valid UTF-8 (expects ``bronze_rows(keep_path=True)``)."""
    return bronze_with_sizes.where(F.col("error") == "undecodable").select(
        "file_path", "filename", F.col("member_bytes").alias("bytes")
    )


def delivery_lag(inventory: DataFrame) -> DataFrame:
    """Days from the Monday of the ISO week named in the file to its landing date."""
    name = F.substring_index(F.col("path"), "/", -1)
    year, week = delivery_week(name)
    week_start = iso_week_monday(year, week)
    # UTC calendar date of the landing instant, whatever the session time zone.
    landed = F.date_from_unix_date(F.floor(F.unix_micros("modification_time") / 86_400_000_000).cast("int"))
    lag = F.datediff(landed, week_start)
    return inventory.select(
        "path",
        week_start.alias("week_start"),
        lag.cast("int").alias("lag_days"),
        F.coalesce(lag > LATE_AFTER_DAYS, F.lit(False)).alias("late"),
    )


def pending_archives(inventory: DataFrame, bronze: DataFrame) -> DataFrame:
    """Archives whose rewritten path is not yet a ``file_path`` of the bronze table."""
    loaded = bronze.select(rewrite_path(F.col("file_path")).alias("key")).distinct()
    keyed = inventory.select("path", "length", rewrite_path(F.col("path")).alias("key"))
    return keyed.join(loaded, "key", "left_anti").select("path", "length")


def latest_deliveries(inventory: DataFrame) -> DataFrame:
    """Per archive name (last path segment): the delivery with the latest landing time.

    Ties go to the greatest path.  A grouped ``max`` over (time, path), combined
    map-side, so a name delivered very many times is still one small group.
    """
    named = inventory.select(
        F.substring_index("path", "/", -1).alias("archive_name"), F.struct("modification_time", "path").alias("d")
    )
    best = named.groupBy("archive_name").agg(F.max("d").alias("d"))
    return best.select("archive_name", F.col("d.path").alias("path"))


def reconcile(archives: DataFrame, bronze: DataFrame, qualified: DataFrame, rejected: DataFrame,
              exported: DataFrame) -> DataFrame:
    """Every archive's members counted in each layer on its own, to show where a load lost or doubled some.

    ``members`` and ``errors`` come from the archive files, all else from what the layers hold.
    ``exported`` has ``doc_id``, which starts with the archive's path and ``#``.  An archive without members
    has zeros; rows of archives that aren't in ``archives`` show up too, without members.  Counts
    are summed before they are shuffled, so an archive with very many members does no harm.
    """
    files = expand_raw(archives, with_data=False).groupBy(rewrite_path(F.col("path")).alias("file_path")).agg(
        F.count_if(F.col("record") == "member").alias("members"), F.count_if(F.col("record") == "error").alias("errors")
    )
    names = bronze.groupBy("file_path", "filename").agg(F.count(F.lit(1)).alias("rows"))
    counted = [
        names.groupBy("file_path").agg(F.sum("rows").alias("bronze_rows"), F.count(F.lit(1)).alias("distinct_names")),
        qualified.groupBy("file_path").agg(F.count(F.lit(1)).alias("qualified")),
        rejected.groupBy("file_path").agg(F.count(F.lit(1)).alias("rejected")),
        exported.groupBy(F.regexp_extract("doc_id", "(?s)^(.*?)#", 1).alias("file_path")).agg(F.count(F.lit(1)).alias("exported")),
    ]
    for layer in counted:
        files = files.join(layer, "file_path", "full")
    balanced = (
        (F.col("bronze_rows") == F.col("members") + F.col("errors"))
        & (F.col("distinct_names") == F.col("qualified") + F.col("rejected"))
        & (F.col("exported") == F.col("qualified"))
    )
    return files.na.fill(0).withColumn("balanced", balanced)


# -- DuckDB SQL stating the expected result, over ``patent_archives`` and ``bronze_documents``.

DELIVERY_LAG_SQL = r"""
WITH n AS (
  SELECT path, modification_time,
         CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), 'epapat_[0-9]{4}wk[0-9]{2}')
              THEN CAST(regexp_extract(regexp_extract(path, '[^/]*$'), 'epapat_([0-9]{4})wk([0-9]{2})', 1) AS INTEGER) END AS y,
         CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), 'epapat_[0-9]{4}wk[0-9]{2}')
              THEN CAST(regexp_extract(regexp_extract(path, '[^/]*$'), 'epapat_([0-9]{4})wk([0-9]{2})', 2) AS INTEGER) END AS w
  FROM patent_archives),
s AS (
  SELECT path, modification_time,
         CASE WHEN w BETWEEN 1 AND week(make_date(y, 12, 28))
              THEN make_date(y, 1, 4) - CAST(isodow(make_date(y, 1, 4)) - 1 AS INTEGER) + CAST((w - 1) * 7 AS INTEGER) END AS week_start
  FROM n)
SELECT path, week_start,
       CAST(date_diff('day', week_start, DATE '1970-01-01' + CAST(floor(epoch_us(modification_time) / 86400000000) AS INTEGER)) AS INTEGER) AS lag_days,
       coalesce(date_diff('day', week_start, DATE '1970-01-01' + CAST(floor(epoch_us(modification_time) / 86400000000) AS INTEGER)) > 28, false) AS late
FROM s
"""

PENDING_ARCHIVES_SQL = """
SELECT path, length FROM patent_archives a
WHERE NOT EXISTS (
  SELECT 1 FROM bronze_documents b
  WHERE regexp_replace(b.file_path, '^dbfs:', '/dbfs') = regexp_replace(a.path, '^dbfs:', '/dbfs'))
"""
