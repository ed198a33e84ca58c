"""Version history, applicants and word trends against plain Python over the stored tables."""

import collections
import os
import re

import duckdb
import pytest

from doclake import jobs
from doclake.functions.text import default_stop_words
from doclake.operators import applicants, versions, words

from . import brute as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb.sql(f"SELECT file_path, filename, xml_value FROM '{path}/bronze_documents.parquet'").fetchall()


def delivery(file_path):
    found = re.search(r"epapat_(\d{4}wk\d{2})", file_path.split("/")[-1])
    return found[1] if found else None


def delivered(rows):
    """{filename: [(delivery, file_path, xml_value), ...]} with one winner for each delivery, in order."""
    best = collections.defaultdict(dict)
    for file_path, filename, value in rows:
        if value is None or (filename == "Error" and value == ""):
            continue
        own = best[filename]
        own[delivery(file_path)] = max(own.get(delivery(file_path), ("", "")), (file_path, value))
    return {name: [(d, *own[d]) for d in sorted(own, key=lambda d: d or "")] for name, own in best.items()}


def silver_of(file_path, filename, value):
    return R.silver([(file_path, filename, value)])[file_path, filename]


def test_version_history(spark, case):
    path, rows = case
    expected = set()
    for filename, winners in delivered(rows).items():
        starts = [w for i, w in enumerate(winners) if i == 0 or winners[i - 1][2] != w[2]]
        for i, (week, file_path, value) in enumerate(starts):
            title, _, _, year, qualified, _ = silver_of(file_path, filename, value)
            following = starts[i + 1][0] if i + 1 < len(starts) else None
            expected.add((filename, i + 1, week, following, i + 1 == len(starts), file_path, title, year, qualified))
    got = [tuple(r) for r in jobs.document_version_history(spark, path).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_a_return_to_older_content_starts_a_version(spark):
    rows = [(f"/in/epapat_2019wk0{week}_back_1_2.tgz", "batch0/a.xml", value) for week, value in enumerate("abba", 1)]
    winners = versions.delivered_versions(spark.createDataFrame(rows * 2, "file_path string, filename string, xml_value string"))
    silver = winners.selectExpr("*", "xml_value as digest", "xml_value as title", "1 as publication_year", "true as is_qualified")
    got = sorted((r.version, r.from_delivery, r.to_delivery, r.title, r.is_current) for r in versions.version_history(silver).collect())
    assert got == [
        (1, "2019wk01", "2019wk02", "a", False),
        (2, "2019wk02", "2019wk04", "b", False),
        (3, "2019wk04", None, "a", True),
    ]


def test_applicant_portfolios(spark, case):
    path, rows = case
    found = collections.defaultdict(list)
    for filename, winners in delivered(rows).items():
        _, file_path, value = winners[-1]
        root = R.parse(value)
        if root is None:
            continue
        names = [R.text(e) for e in root.findall("bibliographic-data/parties/applicants/applicant/name")]
        names = {re.sub(r"\s+", " ", name.lower(), flags=re.ASCII).strip() for name in names if name}
        for name in names:
            found[name].append((silver_of(file_path, filename, value), len(names) > 1))
    expected = set()
    for name, documents in found.items():
        years = [silver[3] for silver, _ in documents if silver[3]]
        qualified, joint = sum(silver[4] for silver, _ in documents), sum(joint for _, joint in documents)
        expected.add((name, len(documents), qualified, joint, min(years, default=None), max(years, default=None)))
    got = [tuple(r) for r in jobs.applicant_portfolios(spark, path).collect()]
    assert set(got) == expected and len(got) == len(expected) > 3


def test_the_shared_view_needs_only_its_name(spark):
    rows = [(True, 2001, ["ACME  Ltd", "acme ltd"]), (False, None, ["Acme Ltd", "Müller"]), (True, 2003, [])]
    spark.createDataFrame(rows, "is_qualified boolean, publication_year int, applicants array<string>").createOrReplaceGlobalTempView("some_documents")
    got = {tuple(r) for r in applicants.portfolios(spark.newSession().table("global_temp.some_documents")).collect()}
    assert got == {("acme ltd", 2, 1, 1, 2001, 2001), ("müller", 1, 0, 1, None, None)}


def trends_of(documents):
    """``documents``: (year, set of words) of each document."""
    sizes = collections.Counter(year for year, _ in documents)
    counts = collections.Counter((year, word) for year, found in documents for word in found)
    first = {}
    for year, word in sorted(counts):
        first.setdefault(word, year)
    out = {}
    for (year, word), n in counts.items():
        before = counts[year - 1, word] / sizes[year - 1] if counts.get((year - 1, word)) else None
        out[year, word] = (n, n / sizes[year], n / sizes[year] / before if before else None, first[word] == year)
    return out


def test_word_trends(spark, case):
    path, rows = case
    stop, documents = set(default_stop_words()), []
    for filename, winners in delivered(rows).items():
        _, abstract, _, year, qualified, _ = silver_of(winners[-1][1], filename, winners[-1][2])
        if qualified and year:
            documents.append((year, set(R.words(abstract)) - stop))
    got = {(r.publication_year, r.word): tuple(r)[2:] for r in jobs.word_trends(spark, path).collect()}
    expected = trends_of(documents)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values), key


def test_a_missing_year_gives_no_growth(spark):
    rows = [("p", str(i), year, True, text) for i, (year, text) in enumerate([(2001, "laser laser"), (2001, None), (2002, "laser"), (2004, "laser optic")])]
    silver = spark.createDataFrame(rows, "file_path string, filename string, publication_year int, is_qualified boolean, abstract string")
    got = {(r.publication_year, r.word): tuple(r)[2:] for r in words.word_trends(silver).collect()}
    assert got == {
        (2001, "laser"): (1, 0.5, None, True),
        (2002, "laser"): (1, 1.0, 2.0, False),
        (2004, "laser"): (1, 1.0, None, False),
        (2004, "optic"): (1, 1.0, None, True),
    }
