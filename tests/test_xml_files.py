"""XML files read directly: one row per document element of well-formed files."""

import io
import os

from pyspark.sql import functions as F

from doclake.sources.xml_files import document_ids, read_xml_files, scan_xml_files
from doclake.sources.xml_paths import PART_BYTES, row_elements


def test_reads_documents_and_skips_bad_files(spark, workdir):
    files = {
        "ok.xml": '<?xml version="1.0"?><questel-patent-document id="EP1"><bibliographic-data>'
        '<invention-title lang="en">A</invention-title><invention-title lang="de">B</invention-title>'
        "</bibliographic-data></questel-patent-document>",
        "no_titles.xml": '<questel-patent-document id="EP2"/>',
        "doctype.xml": '<!DOCTYPE x SYSTEM "patent-doc.dtd"><questel-patent-document id="EP3">'
        '<bibliographic-data><invention-title lang="en">C</invention-title></bibliographic-data></questel-patent-document>',
        # Made-up damaged files: an undeclared entity, a cut-off document, another root, nothing.
        "entity.xml": '<questel-patent-document id="EP4"><abstract><p>a&nbsp;b</p></abstract></questel-patent-document>',
        "truncated.xml": '<questel-patent-document id="EP5"><bibliographic-data>',
        "other_root.xml": '<patent-document id="EP6"/>',
        "empty.xml": "",
    }
    os.makedirs(f"{workdir}/xml")
    for name, text in files.items():
        with open(f"{workdir}/xml/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = document_ids(read_xml_files(spark, f"{workdir}/xml"))
    got = {r.name: (r.doc_id, r.titles) for r in rows.select(
        F.substring_index("source_file", "/", -1).alias("name"), "doc_id", "titles").collect()}
    assert got == {"ok.xml": ("EP1", 2), "no_titles.xml": ("EP2", 0), "doctype.xml": ("EP3", 1)}


def test_wrapped_documents_are_found_at_any_depth(spark, workdir):
    one = '<questel-patent-document id="EP1"><x><questel-patent-document id="inner"/></x></questel-patent-document>'
    two = '<questel-patent-document id="EP2"/>'
    os.makedirs(f"{workdir}/xml")
    for name, text in {"both.xml": f"<all>\n{one}tail\n<a><b>{two}</b></a>\n</all>", "broken.xml": f"<all>{one}", "none.xml": "<all/>"}.items():
        with open(f"{workdir}/xml/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    rows = document_ids(read_xml_files(spark, f"{workdir}/xml")).collect()
    assert [(r.position, r.doc_id) for r in sorted(rows, key=lambda r: r.position)] == [(1, "EP1"), (2, "EP2")]


def test_bulk_files_land_in_silver_and_broken_ones_are_listed(spark, workdir):
    from doclake.plans.silver import ingest_xml_files

    document = '<questel-patent-document><bibliographic-data><invention-title lang="en">CO<sub>2</sub> &amp; air</invention-title></bibliographic-data><abstract lang="en"><p>A</p></abstract></questel-patent-document>'
    os.makedirs(f"{workdir}/xml")
    for name, text in {"good.xml": f"<all>{document}<a>{document}</a></all>", "broken.xml": f"<all>{document}"}.items():
        with open(f"{workdir}/xml/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    for _ in range(2):
        rows = ingest_xml_files(spark, f"{workdir}/xml", "l_silver.some_bulk", "l_silver.some_broken").collect()
        assert sorted((r.position, r.title, r.is_qualified) for r in rows) == [(1, "CO2 & air", True), (2, "CO2 & air", True)]
    broken = spark.table("l_silver.some_broken").collect()
    assert len(broken) == 2 and all(r.filename.endswith("broken.xml") for r in broken)


def test_elements_come_before_the_file_is_read_to_its_end():
    document = "<doc><p>é &lt; 1</p></doc>"
    file = io.BytesIO(f"<all>{f'<a>{document}text</a>' * (4 * PART_BYTES // len(document))}</all>".encode())
    elements = row_elements(file, "doc")
    assert next(elements) == document and file.tell() <= 2 * PART_BYTES
    assert {document} == set(elements)


def test_many_small_files_share_tasks(spark, workdir):
    os.makedirs(f"{workdir}/xml")
    for i in range(1500):
        with open(f"{workdir}/xml/{i}.xml", "w") as file:
            file.write(f"<doc>{i}</doc>")
    rows = scan_xml_files(spark, f"{workdir}/xml", "doc")
    assert rows.rdd.getNumPartitions() <= 8 * spark.sparkContext.defaultParallelism
    assert {r.xml_value for r in rows.collect()} == {f"<doc>{i}</doc>" for i in range(1500)}
