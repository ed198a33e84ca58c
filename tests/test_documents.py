"""Parsing and silver rules on built documents, checked against ElementTree."""

import collections

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doclake.operators import documents as D
from doclake.operators import quality as Q
from doclake.operators import titles as TI
from doclake.plans.silver import silver_rows

from . import brute


def doc(titles=(), abstracts=(), date=None, extra="", root="questel-patent-document", prolog=""):
    """A made-up patent document; titles are (lang or None, text), abstracts (lang or None, [paragraphs])."""
    t = "".join(
        f'<invention-title format="original" id="title_{lang}"{"" if lang is None else f" lang={chr(34)}{lang}{chr(34)}"}>{text}</invention-title>'
        for lang, text in titles
    )
    d = (
        f"<dates-of-public-availability><publication-of-grant-date><date>{date}</date>"
        "</publication-of-grant-date></dates-of-public-availability>"
        if date is not None
        else ""
    )
    a = "".join(
        f'<abstract{"" if lang is None else f" lang={chr(34)}{lang}{chr(34)}"}>' + "".join(f"<p>{p}</p>" for p in ps) + "</abstract>"
        for lang, ps in abstracts
    )
    return f'{prolog}<{root} id="X"><bibliographic-data>{t}{d}</bibliographic-data>{a}{extra}</{root}>'


EN = [("en", ["An English abstract."])]

CASES = {
    "de_en_fr": doc([("de", "VERFAHREN"), ("en", "PROCESS"), ("fr", "PROCÉDÉ")], EN, "20000207"),
    "en_only": doc([("en", "Process")], EN, "20190230"),
    "en_de_fr": doc([("en", "Process"), ("de", "Verfahren"), ("fr", "Procédé")], EN),
    "de_verfahren_fr": doc([("de", "Verfahren"), ("fr", "Procédé")], EN, "2019-02-28"),
    "de_upper_fr": doc([("de", "VERFAHREN"), ("fr", "PROCÉDÉ")], EN),
    "no_titles": doc([], EN, "00000000"),
    "two_en": doc([("en", "First"), ("en", "Second")], EN),
    "en_gb_and_EN": doc([("en-GB", "British"), ("EN", "Upper")], EN),
    "no_lang": doc([(None, "Untagged"), ("en", "  ")], EN),
    "inline_sub": doc([("en", "CO<sub>2</sub> trap &amp; more")], [("en", ["H<sub>2</sub>O &lt; 5", "", "  second  "])]),
    "abstract_ja_then_en": doc([("en", "T")], [("ja", ["日本語テキスト"]), ("en", ["one", "two"]), ("en", ["later"])]),
    "abstract_EN_only": doc([("en", "T")], [("EN", ["upper tag"])]),
    "abstract_no_lang": doc([("en", "T")], [(None, ["no tag"])]),
    "empty_abstract": doc([("en", "T")], [("en", ["", " "])]),
    "doctype": doc([("en", "T")], EN, "20200101", prolog='<?xml version="1.0"?><!DOCTYPE x SYSTEM "patent-doc.dtd">'),
    "declaration_newline": doc([("en", "T")], EN, "20200101", prolog='<?xml version="1.0" encoding="UTF-8"?>\n'),
    "wrong_root": doc([("en", "T")], EN, root="patent-document"),
    "nbsp": doc([("en", "a&nbsp;b")], EN),
    "truncated": doc([("en", "T")], EN)[:60],
    "empty_string": "",
    "plain_text": "Delivery notes\nThis archive contains patent documents.\n",
    "self_closing": '<questel-patent-document id="G"/>',
    "trailing_text": doc([("en", "T")], EN) + " trailing <x>",
    "trailing_comment": doc([("en", "T")], EN) + "\n<!-- delivered -->\n",
    "formulas": doc(
        [("en", "T")],
        EN,
        extra="<description><heading><maths><math><title>F (I)</title></math></maths></heading>"
        "<heading><maths><math><title>F (II)</title></math><math><title>F (III)</title></math></maths>"
        "<maths><math><title>F (IV)</title></math></maths></heading></description>",
    ),
}


def bronze_rows():
    rows = [("/dbfs/a.tgz", f"batch0/{name}.xml", xml) for name, xml in CASES.items()]
    rows += [
        ("/dbfs/a.tgz", "Error", ""),
        ("/dbfs/a.tgz", "batch0/undecodable.xml", None),
        # repeated rows and a pair with two values: the greatest value wins
        ("/dbfs/a.tgz", "batch0/de_en_fr.xml", CASES["de_en_fr"]),
        ("/dbfs/b.tgz", "batch0/two_values.xml", doc([("en", "A")], EN)),
        ("/dbfs/b.tgz", "batch0/two_values.xml", doc([("en", "B")], EN)),
        ("/dbfs/b.tgz", "batch0/two_values.xml", None),
    ]
    return rows


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame(bronze_rows(), "file_path string, filename string, xml_value string")


def silver_dict(df):
    return {(r.file_path, r.filename): tuple(r)[2:] for r in df.collect()}


def test_silver_matches_element_tree(bronze):
    assert silver_dict(silver_rows(bronze)) == brute.silver(bronze_rows())


def test_title_truth_table(bronze):
    got = silver_dict(silver_rows(bronze))

    def key(name):
        return ("/dbfs/a.tgz", f"batch0/{name}.xml")

    assert got[key("de_en_fr")][0] == "PROCESS" and got[key("de_en_fr")][4] is True
    assert got[key("en_only")][0] == "Process" and got[key("en_only")][3] is None
    assert got[key("de_verfahren_fr")][0] == "Verfahren" and got[key("de_verfahren_fr")][5] == "no_english_title"
    assert got[key("inline_sub")][0] == "CO2 trap & more"
    assert got[key("inline_sub")][1] == "H2O < 5 second"
    assert got[key("abstract_ja_then_en")][1] == "one two"
    assert got[key("no_lang")][0] is None and got[key("no_lang")][4] is True
    assert got[key("nbsp")][5] == "corrupt"
    assert got[key("wrong_root")][5] == "corrupt"
    assert got[key("doctype")][3] == 2020
    assert got[("/dbfs/a.tgz", "Error")][5] == "archive_error"
    assert got[("/dbfs/a.tgz", "batch0/undecodable.xml")][5] == "undecodable"
    assert got[("/dbfs/b.tgz", "batch0/two_values.xml")][0] == "B"


def test_positional_rule(bronze):
    rows = {r.filename.split("/")[-1].removesuffix(".xml"): (r.title_positional, r.marker, r.is_qualified_positional)
            for r in Q.positional(D.documents(bronze)).collect()}
    assert rows["de_en_fr"] == ("PROCESS", "en", True)
    assert rows["en_only"] == (None, None, False)
    assert rows["en_de_fr"] == ("Verfahren", "de", False)
    assert rows["de_verfahren_fr"] == ("Verfahren", "Verfahren", True)
    assert rows["de_upper_fr"] == ("VERFAHREN", "VERFAHREN", False)
    assert rows["no_titles"] == (None, None, False)
    assert rows["truncated"] == (None, None, False)


def test_document_projections(bronze):
    parsed = D.documents(bronze)
    titles = {(r.filename, r.position): (r.lang, r.title) for r in TI.document_titles(parsed).collect()}
    assert titles[("batch0/en_gb_and_EN.xml", 1)] == ("EN", "Upper")
    assert titles[("batch0/no_lang.xml", 0)] == (None, "Untagged")
    assert ("batch0/nbsp.xml", 0) not in titles
    abstracts = {(r.filename, r.position): (r.lang, r.paragraphs, r.text) for r in TI.document_abstracts(parsed).collect()}
    assert abstracts[("batch0/inline_sub.xml", 0)] == ("en", 3, "H2O < 5 second")
    assert abstracts[("batch0/empty_abstract.xml", 0)] == ("en", 2, None)
    formulas = sorted(tuple(r)[2:] for r in TI.formula_titles(parsed).collect())
    assert formulas == [(0, 0, "F (I)"), (1, 0, "F (II)"), (1, 1, "F (III)"), (1, 2, "F (IV)")]
    dates = {r.filename: (r.grant_date, r.status) for r in TI.grant_dates(parsed).collect()}
    assert dates["batch0/en_only.xml"] == ("20190230", "invalid")
    assert dates["batch0/de_verfahren_fr.xml"] == ("2019-02-28", "invalid")
    assert dates["batch0/en_de_fr.xml"] == (None, "missing")
    assert dates["batch0/de_en_fr.xml"] == ("20000207", "valid")
    modes = {r.filename: tuple(r)[2:] for r in TI.language_match_modes(parsed).collect()}
    assert modes["batch0/en_gb_and_EN.xml"] == (False, True, False)
    summary = {r.filename: tuple(r)[2:] for r in TI.xml_parse_summary(parsed).collect()}
    assert summary["batch0/self_closing.xml"] == (False, 0, 0, False)
    assert summary["batch0/truncated.xml"] == (True, None, None, False)
    assert summary["Error"] == (True, None, None, False)


def test_parse_runs_once_per_document(bronze):
    silver = silver_rows(bronze)
    queries = [
        Q.documents_per_year(silver),
        Q.rejected(silver),
        TI.title_nth(D.documents(bronze)),
    ]
    for df in queries:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_xml(") == 2, plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_title_by_language_ignores_order_of_distinct_tags(spark):
    @settings(max_examples=15, deadline=None)
    @given(st.permutations(["de", "en", "fr", "es"]))
    def check(order):
        xml = doc([(lang, f"title {lang}") for lang in order], EN)
        df = spark.createDataFrame([("p", "f", xml)], "file_path string, filename string, xml_value string")
        got = {r.lang: (r.title, r.matched) for r in TI.title_by_language(D.documents(df)).collect()}
        assert got == {lang: (f"title {lang}", True) for lang in ("en", "de", "fr")}

    check()


def test_qualified_and_rejected_partition_rows(bronze):
    silver = silver_rows(bronze)
    q = {(r.file_path, r.filename) for r in Q.qualified(silver).collect()}
    r = {(x.file_path, x.filename) for x in Q.rejected(silver).collect()}
    assert not q & r
    assert q | r == {(x.file_path, x.filename) for x in silver.collect()}
    counts = collections.Counter({x.reason: x.rows for x in Q.reason_counts(silver).collect()})
    assert sum(counts.values()) == silver.count()


def test_markup_of_any_name_keeps_its_text_and_broken_documents_fail(spark):
    def made(title, tail=""):
        return (
            f'<questel-patent-document><bibliographic-data><invention-title lang="en">{title}</invention-title>'
            f"</bibliographic-data></questel-patent-document>{tail}"
        )

    # Made-up documents and the title each should give; None for text that isn't well-formed.
    cases = {
        made("T <em>x</em> y"): "T x y",
        made("T <!-- note -->y"): "T y",
        made("a <![CDATA[b <c> & d]]>"): "a b <c> & d",
        made("a &lt;b&gt; &amp; c"): "a <b> & c",
        made("a <x><y z='1'>b</y></x>c<br/>d"): "a bcd",
        made("a", "<!-- end -->\n"): "a",
        made("a <sub>b"): None,
        made("a", made("b")): None,
        made("a", "<x/>"): None,
        made("a", "junk"): None,
    }
    rows = spark.createDataFrame([("f", str(i), x) for i, x in enumerate(cases)], "file_path string, filename string, xml_value string")
    got = {r.filename: r for r in D.parse(rows).selectExpr("filename", "is_document", "doc.`bibliographic-data`.`invention-title`[0]._VALUE AS title").collect()}
    assert [got[str(i)].title for i in range(len(cases))] == list(cases.values())
    assert [got[str(i)].is_document for i in range(len(cases))] == [t is not None for t in cases.values()]
