"""Layer jobs on the stored tables: silver, export, incremental merge, XML profile."""

import collections
import json
import os
import xml.etree.ElementTree as ET

import duckdb
import pytest

from doclake import jobs
from doclake.operators import documents as D
from doclake.operators import quality as Q
from doclake.operators import versions as V
from doclake.plans import export as E
from doclake.plans import incremental as INC

from . import brute


def bronze_tuples(folder):
    return duckdb.sql(f"SELECT file_path, filename, xml_value FROM '{folder}/bronze_documents.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_on_tables_matches_element_tree(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {(r.file_path, r.filename): tuple(r)[2:] for r in jobs.silver(spark, path).collect()}
    assert got == brute.silver(bronze_tuples(path))


def test_silver_qualify_writes_both_tables(spark, sf_dir):
    rows = jobs.silver_qualify(spark, sf_dir)
    qualified = spark.table("l_silver.qualified_data")
    rejected = spark.table("l_silver.rejected_data")
    assert qualified.where("NOT is_qualified").count() == 0
    assert rejected.where("reject_reason IS NULL").count() == 0
    assert rows.count() == qualified.count() + rejected.count() == jobs.silver(spark, sf_dir).count()


def test_export_json_round_trip_and_overwrite(spark, workdir):
    silver = spark.createDataFrame(
        [
            # Made-up texts with quotes, a newline and non-ASCII characters.
            ("/dbfs/a.tgz", "m1.xml", 'Title "quoted"', "line one\nline two ß 日本", 2001, True),
            ("/dbfs/a.tgz", "m2.xml", None, "abstract", None, True),
            ("/dbfs/a.tgz", "m3.xml", "T", "A", 2002, False),
        ],
        "file_path string, filename string, title string, abstract string, publication_year int, is_qualified boolean",
    )
    rows = E.export_rows(silver)
    for _ in range(2):
        E.write_export(rows, f"{workdir}/export")
    back = {r.doc_id: r for r in E.read_export(spark, f"{workdir}/export").collect()}
    assert set(back) == {"/dbfs/a.tgz#m1.xml", "/dbfs/a.tgz#m2.xml"}
    one = json.loads(back["/dbfs/a.tgz#m1.xml"].json)
    assert one == {"doc_id": "/dbfs/a.tgz#m1.xml", "title": 'Title "quoted"', "abstract": "line one\nline two ß 日本", "publication_year": 2001}
    assert json.loads(back["/dbfs/a.tgz#m2.xml"].json) == {"doc_id": "/dbfs/a.tgz#m2.xml", "title": None, "abstract": "abstract", "publication_year": None}


def expected_incremental(spark, bronze):
    latest = V.latest_document_version(bronze)
    silver = Q.qualify(D.parse(latest.select("file_path", "filename", "xml_value")))
    return {tuple(r) for r in silver.select(*INC.SILVER_OUTPUT).collect()}


def test_incremental_merge_is_order_free_and_idempotent(spark, sf_dir, workdir):
    bronze = jobs.bronze(spark, sf_dir)
    batches = INC.archive_batches(bronze, 3)
    want = expected_incremental(spark, bronze)
    for name, order in (("forward", [0, 1, 2]), ("backward_with_repeats", [2, 1, 2, 0, 1])):
        location = f"{workdir}/{name}"
        for i in order:
            INC.merge_silver_batch(spark, batches[i], location)
        got = {tuple(r) for r in INC.read_silver(spark, location).collect()}
        assert got == want
        export = {r.doc_id for r in INC.read_export(spark, location).collect()}
        assert export == {r[0] for r in want if r[5]}


def test_export_deletes_documents_that_stop_qualifying(spark, workdir):
    en = '<questel-patent-document><bibliographic-data><invention-title lang="en">T</invention-title></bibliographic-data><abstract lang="en"><p>x</p></abstract></questel-patent-document>'
    de = '<questel-patent-document><bibliographic-data><invention-title lang="de">T</invention-title></bibliographic-data></questel-patent-document>'
    schema = "file_path string, filename string, xml_value string"
    first = spark.createDataFrame([("/dbfs/epapat_2019wk01_a.tgz", "b/m.xml", en)], schema)
    later = spark.createDataFrame([("/dbfs/epapat_2019wk09_a.tgz", "b/m.xml", de)], schema)
    versions = [INC.merge_silver_batch(spark, batch, workdir) for batch in (first, later)]
    assert INC.read_export(spark, workdir).count() == 0
    assert INC.read_silver(spark, workdir).collect()[0].reject_reason == "no_english_abstract"
    actions = [[tuple(r)[:2] for r in INC.read_export_actions(spark, workdir, v).collect()] for v in versions]
    assert actions == [[("b/m.xml", "index")], [("b/m.xml", "delete")]]
    # The same batch again changes nothing.
    assert INC.merge_silver_batch(spark, later, workdir) is None


def test_same_archive_path_seen_again_with_other_content(spark, workdir):
    schema = "file_path string, filename string, xml_value string"
    doc = '<questel-patent-document><bibliographic-data><invention-title lang="en">{}</invention-title></bibliographic-data><abstract lang="en"><p>x</p></abstract></questel-patent-document>'
    path = "/dbfs/epapat_2019wk01_a.tgz"
    for value in ("B", "A", "C", "B"):
        INC.merge_silver_batch(spark, spark.createDataFrame([(path, "b/m.xml", doc.format(value))], schema), workdir)
    assert [r.title for r in INC.read_silver(spark, workdir).collect()] == ["C"]


def test_path_profile_matches_element_tree(spark, sf_dir):
    docs = collections.Counter()
    occurrences = collections.Counter()
    for value in brute.distinct(bronze_tuples(sf_dir)).values():
        if brute.parse(value) is None:
            continue
        root = ET.fromstring(value)
        seen = collections.Counter()
        stack = [(root, root.tag)]
        while stack:
            elem, path = stack.pop()
            seen[path] += 1
            for a in elem.attrib:
                seen[f"{path}/@{a}"] += 1
            stack.extend((c, f"{path}/{c.tag}") for c in elem)
        for p, n in seen.items():
            docs[p] += 1
            occurrences[p] += n
    got = {r.path: (r.docs, r.occurrences) for r in jobs.xml_path_profile(spark, sf_dir).collect()}
    assert got == {p: (docs[p], occurrences[p]) for p in docs}


def test_schema_discovery_finds_nested_arrays(spark, sf_dir):
    paths = dict(tuple(r) for r in jobs.xml_schema_discovery(spark, sf_dir).collect())
    assert paths["questel-patent-document/bibliographic-data/invention-title"] == "array<struct>"
    assert "questel-patent-document/abstract/p/sub" in paths


def test_compaction_keeps_the_current_state(spark, sf_dir, workdir):
    bronze = jobs.bronze(spark, sf_dir)
    batches = INC.archive_batches(bronze, 3)
    for batch in batches:
        INC.merge_silver_batch(spark, batch, workdir)
    before_silver = {tuple(r) for r in INC.read_silver(spark, workdir).collect()}
    before_export = {tuple(r) for r in INC.read_export(spark, workdir).collect()}
    folded = f"{workdir}/folded"
    INC.compact(spark, workdir, folded)
    assert INC.stored_silver(spark, folded).select("version").distinct().count() == 1
    assert {tuple(r) for r in INC.read_silver(spark, folded).collect()} == before_silver
    assert {tuple(r) for r in INC.read_export(spark, folded).collect()} == before_export
    # Merging after compaction still converges to the batch result.
    assert INC.merge_silver_batch(spark, batches[0], folded) is None
    assert {tuple(r) for r in INC.read_silver(spark, folded).collect()} == expected_incremental(spark, bronze)


def test_empty_inputs_give_empty_outputs(spark, workdir):
    from doclake.plans.silver import silver_rows
    from doclake.sources.archives import expand_archives

    archives = spark.createDataFrame([], "path string, content binary")
    assert expand_archives(archives).count() == 0
    bronze = spark.createDataFrame([], "file_path string, filename string, xml_value string")
    silver = silver_rows(bronze)
    assert silver.count() == 0
    E.write_export(E.export_rows(silver), f"{workdir}/export")
    assert E.read_export(spark, f"{workdir}/export").count() == 0


def test_tables_of_an_earlier_process_are_taken_over(spark):
    from doclake.sources import tables

    tables.ensure_namespaces(spark, "l_again")
    rows = spark.createDataFrame([(1, "a")], "n int, part string")
    for turn in range(2):
        tables.append_table(rows, "l_again.loads", partition_by=("part",))
        tables.overwrite_table(rows, "l_again.latest")
        assert (spark.table("l_again.loads").count(), spark.table("l_again.latest").count()) == (turn + 1, 1)
        # As at the end of a process: the catalog forgets the tables, their files stay.
        spark.sql("DROP TABLE l_again.loads")
        spark.sql("DROP TABLE l_again.latest")
