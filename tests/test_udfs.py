"""Python UDF, pandas UDF and UDTF entry points agree with the native operators."""

import collections

from pyspark.sql import functions as F

from doclake import jobs
from doclake.functions import languages as L
from doclake.functions.udfs import ArchiveMembers, title_pandas_udf, title_udf
from doclake.operators import documents as D
from doclake.sources import archives as A


def test_title_udfs_agree_with_native_rule(spark, sf_dir):
    docs = jobs.parsed(spark, sf_dir).where("is_document")
    t = D.titles()
    rows = docs.select(
        L.title_by_language(t, "en").alias("native"),
        title_udf("en")(t).alias("udf"),
        title_pandas_udf("en")(t).alias("pandas"),
    ).collect()
    assert rows and all(r.native == r.udf == r.pandas for r in rows)


def test_archive_udtf_matches_expansion(spark, sf_dir):
    spark.udtf.register("archive_members", ArchiveMembers)
    jobs.archives(spark, sf_dir).createOrReplaceTempView("archive_files")
    via_sql = spark.sql(
        "SELECT a.path, m.filename, m.failed FROM archive_files a, LATERAL archive_members(a.content) m"
    )
    got = collections.Counter(
        (r.path, "Error" if r.failed else r.filename) for r in via_sql.collect()
    )
    raw = A.expand_raw(jobs.archives(spark, sf_dir)).where(F.col("record") != "summary")
    expected = collections.Counter((r.path, r.filename) for r in raw.collect())
    assert got == expected
