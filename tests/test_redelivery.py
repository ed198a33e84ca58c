"""Redelivered archives through all layers, counts of every layer, and folders of archives."""

import collections
import datetime
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from doclake import jobs
from doclake.operators import archives as AR
from doclake.plans import bronze as B
from doclake.plans import export as E
from doclake.plans import redelivery
from doclake.plans import silver as S
from doclake.sources import archives as A
from doclake.sources import tables

from .test_archives import make_tar

ARCHIVES = "path string, modification_time timestamp, content binary"


def document(title, abstract="en"):
    return (
        f'<questel-patent-document id="1"><bibliographic-data><invention-title lang="en">{title}</invention-title>'
        f'</bibliographic-data><abstract lang="{abstract}"><p>Text.</p></abstract></questel-patent-document>'
    ).encode()


def deliveries():
    """Two names; the first is delivered again twice: corrected, then as a damaged file."""
    day = lambda n: datetime.datetime(2019, 5, n)
    return [
        ("dbfs:/in/one.tgz", day(1), make_tar([("a.xml", document("A")), ("b.xml", document("B")), ("c.xml", document("C"))], "gz")),
        ("dbfs:/again/one.tgz", day(2), make_tar([("a.xml", document("A2")), ("b.xml", document("B", "de")), ("d.xml", document("D"))], "gz")),
        ("dbfs:/in/two.tgz", day(1), make_tar([("a.xml", document("Other"))], "gz")),
        ("dbfs:/in/three.tgz", day(1), make_tar([("a.xml", document("Gone"))], "gz")),
        ("dbfs:/again/three.tgz", day(3), make_tar([], "gz")),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_any_order_of_arrival_gives_one_export(spark, workdir, monkeypatch, seed):
    rows = deliveries()
    order = [*range(len(rows)), 1, 0, 2]
    random.Random(seed).shuffle(order)
    parsed, silver_rows = [], S.silver_rows
    monkeypatch.setattr(S, "silver_rows", lambda landed: parsed.append({r.archive_name for r in landed.select("archive_name").distinct().collect()}) or silver_rows(landed))
    index = {}
    for i in order:
        redelivery.carry_deliveries(spark, spark.createDataFrame([rows[i]], ARCHIVES), workdir)
        now = {r.doc_id: r.json for r in redelivery.read_export(spark, workdir).collect()}
        changes = redelivery.read_changes(spark, workdir).orderBy("loaded_at").collect()
        index = {}
        for change in changes:
            index.pop(change.doc_id, None)
            index |= {change.doc_id: change.json} if change.action == redelivery.UPSERT else {}
        assert index == now
    assert {doc_id: json.loads(text)["title"] for doc_id, text in now.items()} == {"one.tgz#a.xml": "A2", "one.tgz#d.xml": "D", "two.tgz#a.xml": "Other"}
    assert {r.filename for r in redelivery.read_silver(spark, workdir).where("not is_qualified").collect()} == {"b.xml"}
    assert all(len(names) <= 1 for names in parsed)


def test_many_archives_take_as_many_loads_as_one_name_has_deliveries(spark, workdir, monkeypatch):
    carry, loads = redelivery.carry_deliveries, []
    monkeypatch.setattr(redelivery, "carry_deliveries", lambda *given: loads.append(carry(*given)))
    day = datetime.datetime(2019, 5, 1)
    others = [(f"dbfs:/in/more{i}.tgz", day, make_tar([("a.xml", document(f"M{i}"))], "gz")) for i in range(8)]
    redelivery.carry_as_landed(spark, spark.createDataFrame([*deliveries(), *others], ARCHIVES), workdir)
    assert len(loads) == 2
    titles = {r.doc_id: r.title for r in redelivery.read_export(spark, workdir).collect()}
    assert titles == {"one.tgz#a.xml": "A2", "one.tgz#d.xml": "D", "two.tgz#a.xml": "Other"} | {f"more{i}.tgz#a.xml": f"M{i}" for i in range(8)}
    # What the first deliveries had and the second ones lack was indexed and then deleted.
    gone = redelivery.read_changes(spark, workdir).where("action = 'delete'").collect()
    assert {r.doc_id for r in gone} == {"one.tgz#b.xml", "one.tgz#c.xml", "three.tgz#a.xml"}


def test_redelivery_equals_one_load_of_what_counts(spark, sf_dir):
    delivered = jobs.redelivered_archive_upsert(spark, sf_dir)
    named = delivered.select(F.col("archive_name").alias("file_path"), "filename", "xml_value")
    expected = E.export_rows(S.silver_rows(named))
    assert {tuple(r) for r in jobs.redelivery_to_export(spark, sf_dir).collect()} == {tuple(r) for r in expected.collect()}


def test_layers_balance_until_a_row_is_lost(spark, sf_dir):
    counts = jobs.layer_reconciliation(spark, sf_dir)
    rows = {r.file_path: r for r in counts.collect()}
    archives = jobs.archives(spark, sf_dir)
    assert set(rows) == {r.file_path for r in archives.select(A.rewrite_path(F.col("path")).alias("file_path")).collect()}
    assert all(r.balanced for r in rows.values()) and sum(r.exported for r in rows.values()) > 100
    stored = spark.table(S.QUALIFIED_TABLE)
    lost = stored.orderBy("file_path", "filename").first()
    fewer = stored.where(~((F.col("file_path") == lost.file_path) & (F.col("filename") == lost.filename)))
    exported = E.read_export(spark, tables.warehouse_path(spark, "exports", "search"))
    again = AR.reconcile(archives, A.expand_archives(archives), fewer, spark.table(S.REJECTED_TABLE), exported)
    assert {r.file_path for r in again.where("not balanced").collect()} == {lost.file_path}


def test_archives_without_members_show_up_with_zeros(spark):
    files = spark.createDataFrame([("dbfs:/in/none.tgz", make_tar([], "gz"))], "path string, content binary")
    silver = spark.createDataFrame([], "file_path string, doc_id string")
    assert [tuple(r) for r in AR.reconcile(files, A.expand_archives(files), silver, silver, silver).collect()] == [
        ("/dbfs/in/none.tgz", 0, 0, 0, 0, 0, 0, 0, True)
    ]


def test_folder_ingest_reads_bytes_not_names(spark, workdir):
    members = [(f"m{i}.xml", b"<a/>" * i) for i in range(60)]
    contents = {"a.txt": make_tar(members, "gz"), "no ending %20": make_tar(members, "xz"), "c.tgz": make_tar(members), "empty.tgz": b"", "text.tar": b"no archive"}
    os.makedirs(f"{workdir}/in")
    for name, content in contents.items():
        with open(f"{workdir}/in/{name}", "wb") as file:
            file.write(content)
    loaded = B.ingest_folder(spark, f"{workdir}/in", "l_bronze.folder_data")
    got = collections.defaultdict(list)
    for r in loaded.collect():
        got[r.file_path.rsplit("/", 1)[1]].append((r.filename, r.xml_value, r.error))
    whole = sorted((name, data.decode(), None) for name, data in members)
    failed = [("Error", "", "archive_error")]
    assert {name: sorted(rows) for name, rows in got.items()} == {
        "a.txt": whole, "no ending %20": whole, "c.tgz": whole, "empty.tgz": failed, "text.tar": failed
    }
    written = spark.table("l_bronze.folder_data").where("error is null").select("file_path", F.input_file_name().alias("part"))
    parts = written.distinct().groupBy("file_path").count().collect()
    assert len(parts) == 3 and all(r["count"] >= 5 for r in parts)
