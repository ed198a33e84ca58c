"""Schemas merged over documents and deliveries, against a plain walk over the elements."""

import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from doclake import jobs
from doclake.operators import xml_profile

from . import brute as R


def plain_type(texts):
    """Of all texts of a path; null without any."""
    texts = [text.strip() for text in texts if text.strip()]
    if not texts:
        return None
    whole = all(re.fullmatch("0|-?[1-9][0-9]*", text) and abs(int(text)) < 2**63 for text in texts)
    return "bigint" if whole else "string"


def walk(elem, path, texts, repeated):
    texts.setdefault(path, []).append((elem.text or "") + "".join(child.tail or "" for child in elem))
    for name, value in elem.attrib.items():
        texts.setdefault(f"{path}/@{name}", []).append(value)
    tags = [child.tag for child in elem]
    repeated |= {f"{path}/{tag}" for tag in tags if tags.count(tag) > 1}
    for child in elem:
        walk(child, f"{path}/{child.tag}", texts, repeated)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb.sql(f"SELECT file_path, filename, xml_value FROM '{path}/bronze_documents.parquet'").fetchall()


def test_schema_has_the_paths_of_the_profile(spark, case):
    path, rows = case
    texts, repeated = {}, set()
    for root, _ in R.documents(rows).values():
        if root is not None:
            walk(root, root.tag, texts, repeated)
    expected = {}
    for name, found in texts.items():
        nested = any(other.startswith(f"{name}/") for other in texts)
        kind = "struct" if nested else plain_type(found) or "string"
        expected[name] = f"array<{kind}>" if name in repeated else kind
    assert dict(map(tuple, jobs.xml_schema_discovery(spark, path).collect())) == expected
    assert {r.path for r in jobs.xml_path_profile(spark, path).collect()} == set(expected)


def test_changes_of_each_delivery(spark, case):
    path, rows = case
    deliveries = {}
    for (file_path, _), (root, _) in R.documents(rows).items():
        if root is not None:
            week = re.search(r"epapat_(\d{4}wk\d{2})", file_path.split("/")[-1])
            walk(root, root.tag, *deliveries.setdefault(week[1] if week else "", ({}, set())))
    order, before, expected = [None, "bigint", "string"], {}, set()
    for week, (texts, repeated) in sorted(deliveries.items()):
        for name, found in texts.items():
            kind, again = order.index(plain_type(found)), name in repeated
            had = before.get(name)
            change = "new" if had is None else "wider" if kind > had[0] or again > had[1] else None
            expected.add((week, name, order[kind], again, change))
            before[name] = max(kind, (had or (0, 0))[0]), max(again, (had or (0, 0))[1])
    got = [tuple(r) for r in jobs.delivery_schema_check(spark, path).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_documents_can_be_read_with_the_nested_schema(spark):
    texts = ['<d id="1"><n>5</n><t lang="en">A</t></d>', '<d id="x"><n>6</n><n>7</n><t>B</t><t>C</t></d>']
    parsed = spark.createDataFrame([(text, True) for text in texts], "xml_value string, is_document boolean")
    schema = xml_profile.nested_schema(xml_profile.merged_paths(parsed))
    assert schema.simpleString() == "struct<_id:string,n:array<bigint>,t:array<struct<_VALUE:string,_lang:string>>>"
    rows = parsed.select(F.from_xml("xml_value", schema).alias("d")).select("d.*").collect()
    assert [(r._id, r.n, [t._VALUE for t in r.t]) for r in rows] == [("1", [5], ["A"]), ("x", [6, 7], ["B", "C"])]


def test_paths_of_many_documents_come_in_small_batches():
    import pyarrow as pa

    from doclake.sources.xml_paths import path_batches

    whole = pa.RecordBatch.from_pydict({"n": [*range(2000)], "xml": ["<a><b/><c/></a>", None] * 1000})
    found = list(path_batches([whole]))
    assert max(batch.num_rows for batch in found) <= 600
    assert [n for batch in found for n in batch.column("n").to_pylist()] == [n for n in range(0, 2000, 2) for _ in range(3)]
