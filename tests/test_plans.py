"""Plan shapes that matter at scale: pruning, pushdown and where Python runs."""

import os

from doclake import jobs
from doclake.__main__ import main


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_inventory_jobs_do_not_read_archive_bytes(spark, sf_dir):
    for job in (jobs.file_inventory, jobs.first_n_archives, jobs.archive_delivery_lag):
        plan = executed(job(spark, sf_dir))
        assert "content" not in plan, plan


def test_silver_reads_three_columns_and_runs_in_the_jvm(spark, sf_dir):
    plan = executed(jobs.silver(spark, sf_dir))
    assert "ReadSchema: struct<file_path:string,filename:string,xml_value:string>" in plan
    assert plan.count("from_xml(") == 2
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "PythonUDF"):
        assert python_node not in plan


def test_word_counts_combine_map_side(spark, sf_dir):
    plan = executed(jobs.word_frequencies_by_language(spark, sf_dir))
    assert "partial_count" in plan


def test_month_counts_read_only_the_line_column(spark, sf_dir):
    plan = executed(jobs.manifest_month_counts(spark, sf_dir))
    assert "ReadSchema: struct<line:string>" in plan


def test_command_line_writes_a_job_result(spark, sf_dir, workdir):
    out = os.path.join(workdir, "inventory")
    main(["file_inventory", sf_dir, "--output", out])
    assert spark.read.parquet(out).count() == jobs.file_inventory(spark, sf_dir).count()


def test_bucketed_bronze_needs_no_shuffle_for_silver(spark, sf_dir):
    from doclake.plans import bronze as B
    from doclake.plans.silver import silver_rows
    from doclake.sources.archives import expand_archives

    spark.sql("DROP TABLE IF EXISTS l_bronze.bucketed_check")
    loaded = B.ingest(spark, jobs.archives(spark, sf_dir), table="l_bronze.bucketed_check", buckets=4)
    plan = executed(silver_rows(loaded))
    assert "Exchange" not in plan, plan
    unbucketed = executed(silver_rows(jobs.bronze_ingest(spark, sf_dir)))
    assert "Exchange hashpartitioning(file_path" in unbucketed
    direct = silver_rows(expand_archives(jobs.archives(spark, sf_dir)))
    assert sorted(map(tuple, silver_rows(loaded).collect())) == sorted(map(tuple, direct.collect()))
