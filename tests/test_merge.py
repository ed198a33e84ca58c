"""Merges that stop half-way, loads from a folder of archives, and tables read by name."""

import contextlib
import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from doclake import jobs
from doclake.plans import incremental, storage
from doclake.sources import tables
from doclake.streaming import silver

DOCUMENT = '<questel-patent-document><bibliographic-data><invention-title lang="en">{}</invention-title></bibliographic-data><abstract lang="en"><p>{}</p></abstract></questel-patent-document>'
BRONZE = "file_path string, filename string, xml_value string"


@pytest.mark.parametrize("table", ["silver", "export_log", "counts"])
def test_a_merge_that_stops_loses_and_doubles_nothing(spark, workdir, monkeypatch, table):
    def batch(title, names):
        path = f"/in/epapat_2019wk0{title}_a.tgz"
        return spark.createDataFrame([(path, name, DOCUMENT.format(title, "laser")) for name in names], BRONZE)

    def merge(rows):
        incremental.merge_silver_batch(spark, rows, f"{workdir}/by_name")
        silver.merge_batch(spark, rows, f"{workdir}/by_member", count=True)

    def stop(rows, path, partition_by):
        if path.endswith(table):
            raise RuntimeError("stopped")
        replace(rows, path, partition_by)

    merge(batch(1, "abc"))
    replace = storage.replace_partitions
    with monkeypatch.context() as patched:
        patched.setattr(storage, "replace_partitions", stop)
        for step in (incremental.merge_silver_batch, lambda *args: silver.merge_batch(*args, count=True)):
            with contextlib.suppress(RuntimeError):
                step(spark, batch(2, "ab"), f"{workdir}/by_name" if step is incremental.merge_silver_batch else f"{workdir}/by_member")
    for _ in range(2):  # the replay, and once more
        merge(batch(2, "ab"))
        exported = {r.doc_id: r.title for r in incremental.read_export(spark, f"{workdir}/by_name").collect()}
        assert exported == {"a": "2", "b": "2", "c": "1"}
        assert [tuple(r) for r in silver.read_word_counts(spark, f"{workdir}/by_member").collect()] == [("laser", 5)]


def test_a_few_conflicts_do_not_shuffle_the_stored_documents(spark, workdir):
    def batch(title, names):
        # Digests, made up for the test, make texts that do not compress.
        text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.sha2(F.concat("filename", i.cast("string")), 256)))
        rows = spark.createDataFrame([("/in/epapat_2019wk01_a.tgz", name) for name in names], "file_path string, filename string")
        return rows.withColumn("xml_value", F.format_string(DOCUMENT.replace("{}", "%s"), F.lit(title), text))

    silver.merge_batch(spark, batch("a", map(str, range(300))), workdir)
    changed = incremental.best_of_batch(batch("b", ["7"]).union(batch("a", map(str, range(100, 400)))), incremental.BY_MEMBER)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        found = incremental.replacing(changed, incremental.stored_silver(spark, workdir), incremental.BY_MEMBER)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert {r.filename for r in found.collect()} == {"7", *map(str, range(300, 400))}


def test_counts_do_not_shuffle_the_stored_abstracts(spark, workdir, monkeypatch):
    def batch(week, word, names):
        return spark.createDataFrame([("/in/a.tgz", str(name), DOCUMENT.format(week, f"laser {word}")) for name in names], BRONZE)

    def keep_plan(rows, path, partition_by):
        if path.endswith("counts"):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(rows, path, partition_by)

    plans, replace = [], storage.replace_partitions
    monkeypatch.setattr(storage, "replace_partitions", keep_plan)
    for rows in (batch(1, "beam", range(200)), batch(2, "lens", range(198, 203)), batch(3, "prism", [0, 199, 202])):
        silver.merge_batch(spark, rows, workdir, count=True)
    assert len(plans) == 3 and all("hashpartitioning(word" in plan and "hashpartitioning(file" not in plan for plan in plans)
    counts = {r.word: r["count"] for r in silver.read_word_counts(spark, workdir).collect()}
    assert counts == {"laser": 203, "beam": 197, "lens": 3, "prism": 3}


@pytest.mark.parametrize("key", [incremental.BY_NAME, incremental.BY_MEMBER])
def test_a_batch_is_shuffled_once(spark, key):
    best = incremental.best_of_batch(spark.createDataFrame([("/in/a.tgz", "a", "<a/>"), ("/in/a.tgz", "a", "<b/>")], BRONZE), key)
    held = best.select(*key, F.col("digest").alias("held"))
    plan = best.join(held.hint("merge"), list(key), "left")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one for each side
    assert [r.xml_value for r in best.collect()] == ["<b/>"]


def test_a_folder_of_archives_lands_in_bronze(spark, workdir):
    for name, mode, members in (("a.tgz", "w:gz", 3), ("b.tar", "w", 40), ("c.tar.xz", "w:xz", 1)):
        with tarfile.open(f"{workdir}/{name}", mode) as archive:
            for i in range(members):
                info = tarfile.TarInfo(f"m{i}.xml")
                info.size = 4
                archive.addfile(info, io.BytesIO(b"<a/>"))
    rows = jobs.archive_folder_ingest(spark, workdir).collect()
    found = {(r.file_path.rsplit("/", 1)[1], r.filename, r.xml_value) for r in rows}
    assert len(rows) == 44 and ("b.tar", "m39.xml", "<a/>") in found and {r.error for r in rows} == {None}


def test_word_counts_and_documents_can_be_read_by_name(spark, sf_dir):
    rows = jobs.word_frequencies(spark, sf_dir)
    assert spark.table("l_gold.word_frequencies").count() == rows.count() > 0
    jobs.shared_documents(spark, sf_dir)
    assert "doc" in spark.newSession().table("global_temp.documents").columns


def test_materialized_steps_are_removed(spark):
    step = tables.materialize(spark.range(3))
    folder = os.path.dirname(step.inputFiles()[0].removeprefix("file://"))
    assert step.count() == 3 and os.path.isdir(folder)
    tables.remove_materialized()
    assert not os.path.exists(folder)
