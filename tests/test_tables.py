"""Layer namespaces, appends, global views, rebalancing and shared working folders."""

from doclake.sources import tables


def test_namespaces_are_created_once(spark):
    for _ in range(2):
        found = {r.namespace for r in tables.ensure_namespaces(spark, "l_bronze", "l_silver").collect()}
        assert found == {"l_bronze", "l_silver"}


def test_append_twice_duplicates_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    tables.ensure_namespaces(spark, "l_bronze")
    spark.sql("DROP TABLE IF EXISTS l_bronze.append_check")
    for _ in range(2):
        tables.append_table(df, "l_bronze.append_check")
    assert spark.table("l_bronze.append_check").count() == 4
    shape = tables.table_shape("append_check", spark.table("l_bronze.append_check")).collect()[0]
    assert (shape.table_name, shape.n_rows, shape.n_columns) == ("append_check", 4, 2)


def test_global_view_round_trip(spark):
    df = spark.createDataFrame([("x",)], "c string")
    view = tables.publish_view(df, "doclake_view_check")
    assert [r.c for r in view.collect()] == ["x"]
    assert [r.c for r in spark.newSession().table("global_temp.doclake_view_check").collect()] == ["x"]


def test_rebalance_spreads_rows(spark):
    df = spark.range(1000).coalesce(1)
    sizes = [r.rows for r in tables.partition_sizes(tables.rebalance(df, 8)).collect()]
    assert len(sizes) == 8 and sum(sizes) == 1000 and max(sizes) - min(sizes) <= 8


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = tables.work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = tables.new_work_dir(spark, "job"), tables.new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_recorded_size_reaches_the_catalog(spark):
    tables.ensure_namespaces(spark, "l_silver")
    spark.sql("DROP TABLE IF EXISTS l_silver.size_check")
    tables.overwrite_table(spark.range(100), "l_silver.size_check")
    tables.record_size(spark, "l_silver.size_check")
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED l_silver.size_check").collect()}
    assert "bytes" in detail.get("Statistics", "")
