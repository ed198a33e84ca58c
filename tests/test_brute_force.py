"""Every document-level job on the stored tables against ElementTree and plain Python."""

import collections
import os

import duckdb
import pytest

from doclake import jobs
from doclake.functions.text import default_stop_words

from . import brute as R

FOLDERS = ["sf0.01", "odd"]


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    rows = duckdb.sql(f"SELECT file_path, filename, xml_value FROM '{path}/bronze_documents.parquet'").fetchall()
    return path, rows, R.documents(rows), R.silver(rows)


def documents_only(docs):
    return {k: root for k, (root, _) in docs.items() if root is not None}


def test_document_titles(spark, case):
    path, _, docs, _ = case
    expected = bag(
        (fp, fn, i, t.get("lang"), t.get("format"), t.get("id"), R.text(t))
        for (fp, fn), root in documents_only(docs).items()
        for i, t in enumerate(R.titles_of(root))
    )
    assert bag(jobs.document_titles(spark, path).collect()) == expected


def test_document_abstracts(spark, case):
    path, _, docs, _ = case
    expected = bag(
        (fp, fn, i, a.get("lang"), len(a.findall("p")), R.abstract_text(a))
        for (fp, fn), root in documents_only(docs).items()
        for i, a in enumerate(root.findall("abstract"))
    )
    assert bag(jobs.document_abstracts(spark, path).collect()) == expected


def test_grant_dates_and_xml_parse(spark, case):
    path, _, docs, _ = case
    grants = {}
    summary = {}
    for (fp, fn), (root, value) in docs.items():
        if root is None:
            summary[(fp, fn)] = (True, None, None, False)
            continue
        g = R.text(root.find("bibliographic-data/dates-of-public-availability/publication-of-grant-date/date"))
        day = R.strict_day(g)
        grants[(fp, fn)] = (g, day, "missing" if g is None else "invalid" if day is None else "valid")
        summary[(fp, fn)] = (False, len(R.titles_of(root)), len(root.findall("abstract")), g is not None)
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.grant_dates(spark, path).collect()} == grants
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.xml_parse(spark, path).collect()} == summary


def test_formula_titles(spark, case):
    path, _, docs, _ = case
    expected = collections.Counter()
    for (fp, fn), root in documents_only(docs).items():
        for h, heading in enumerate(root.findall("description/heading")):
            maths = [m for ms in heading.findall("maths") for m in ms.findall("math")]
            for m, math in enumerate(maths):
                for t in math.findall("title"):
                    expected[(fp, fn, h, m, R.text(t))] += 1
    assert bag(jobs.formula_titles(spark, path).collect()) == expected


def test_language_projections(spark, case):
    path, _, docs, _ = case
    lists, by_lang, filtered, exploded, nth, if_abs, with_title, modes, quality = ({} for _ in range(9))
    matrix = collections.Counter()
    for (fp, fn), root in documents_only(docs).items():
        k = (fp, fn)
        ts = R.titles_of(root)
        tl = [t.get("lang") for t in ts]
        al = [a.get("lang") for a in root.findall("abstract")]
        lists[k] = (tl, al)
        for t_lang in set(tl):
            for a_lang in set(al):
                matrix[(t_lang, a_lang)] += 1
        for lang in ("en", "de", "fr"):
            hit = [t for t in ts if t.get("lang") == lang]
            by_lang[k + (lang,)] = (R.text(hit[0]) if hit else (R.text(ts[0]) if ts else None), bool(hit))
        filtered[k] = [R.text(t) for t in ts if t.get("lang") == "en"]
        for i, t in enumerate(ts):
            if t.get("lang") is not None and t.get("lang").endswith("en"):
                exploded[k + (i,)] = (t.get("lang"), R.text(t))
        if len(ts) > 3:
            nth[k] = (ts[3].get("lang"), ts[3].get("id"), R.text(ts[3]))
        has = "en" in al
        if_abs[k] = (has, R.text(ts[0]) if has and ts else None)
        if ts:
            with_title[k] = (len(ts),)
        tags = [x for x in tl if x is not None]
        modes[k] = ("en" in tags, any("en" in x for x in tags), any(x.endswith("en") for x in tags))
        for pair in (("en", "en"), ("en", "fr")):
            quality[k + pair] = (pair[0] in al and pair[1] in tl,)
    for (fp, fn), (root, _) in docs.items():
        if root is None:
            for pair in (("en", "en"), ("en", "fr")):
                quality[(fp, fn) + pair] = (False,)

    def keyed(df, n):
        return {tuple(r)[:n]: (tuple(r)[n:] if len(r) - n > 1 else (tuple(r)[n],)) for r in df.collect()}

    got_lists = {(r[0], r[1]): (list(r[2]), list(r[3])) for r in jobs.language_lists(spark, path).collect()}
    assert got_lists == lists
    assert {(r[0], r[1]): r[2] for r in jobs.title_abstract_language_matrix(spark, path).collect()} == dict(matrix)
    assert keyed(jobs.title_by_language(spark, path), 3) == by_lang
    assert {(r[0], r[1]): list(r[2]) for r in jobs.titles_filtered(spark, path).collect()} == filtered
    assert keyed(jobs.titles_exploded(spark, path), 3) == exploded
    assert keyed(jobs.title_nth(spark, path), 2) == nth
    assert keyed(jobs.title_if_abstract(spark, path), 2) == if_abs
    assert keyed(jobs.documents_with_title(spark, path), 2) == with_title
    assert keyed(jobs.language_match_modes(spark, path), 2) == modes
    assert keyed(jobs.qualify_languages(spark, path), 4) == quality


def test_silver_summaries(spark, case):
    path, _, _, silver = case
    reasons = collections.Counter(v[5] or "qualified" for v in silver.values())
    assert {r.reason: r.rows for r in jobs.rejection_reason_counts(spark, path).collect()} == dict(reasons)
    docs = {k: v for k, v in silver.items() if v[5] not in ("archive_error", "undecodable", "corrupt")}
    per_year = collections.defaultdict(lambda: [0, 0])
    per_region = collections.defaultdict(lambda: [0, 0])
    for (fp, fn), v in docs.items():
        per_year[v[3]][0] += 1
        per_year[v[3]][1] += v[4]
        per_region[(R.region(fn), v[3])][0] += 1
        per_region[(R.region(fn), v[3])][1] += v[4]
    assert {r[0]: [r[1], r[2]] for r in jobs.documents_per_year(spark, path).collect()} == dict(per_year)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.qualified_rate_by_region_year(spark, path).collect()}
    assert got == {k: (d, q, q / d) for k, (d, q) in per_region.items()}
    rejected = {k: v[5] for k, v in silver.items() if not v[4]}
    assert {(r[0], r[1]): r[2] for r in jobs.rejected_documents(spark, path).collect()} == rejected


def test_word_jobs(spark, case):
    path, _, docs, silver = case
    stop = set(default_stop_words())
    qualified = {k: v for k, v in silver.items() if v[4]}
    content = {k: [w for w in R.words(v[1]) if w not in stop] for k, v in qualified.items()}
    counts = collections.Counter(w for ws in content.values() for w in ws)
    assert bag(jobs.word_frequencies(spark, path).collect()) == bag(counts.items())
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [tuple(r) for r in jobs.top_words(spark, path).orderBy("rank").collect()] == [
        (i + 1, w, c) for i, (w, c) in enumerate(top)
    ]
    tokens = bag(
        (fp, fn, i, w) for (fp, fn), v in qualified.items() for i, w in enumerate(R.words(v[1]))
    )
    assert bag(jobs.abstract_tokens(spark, path).collect()) == tokens
    assert {(r[0], r[1]): list(r[2]) for r in jobs.content_words(spark, path).collect()} == content
    titles = collections.Counter(w for v in qualified.values() for w in R.words(v[0]) if w not in stop)
    assert bag(jobs.title_word_frequencies(spark, path).collect()) == bag(titles.items())
    by_region = collections.defaultdict(collections.Counter)
    for (fp, fn), ws in content.items():
        by_region[R.region(fn)].update(ws)
    expected_regions = collections.Counter()
    for reg, c in by_region.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]):
            expected_regions[(reg, i + 1, w, n)] += 1
    assert bag(jobs.top_words_by_region(spark, path).collect()) == expected_regions
    by_lang = collections.Counter()
    lengths = collections.defaultdict(list)
    for (fp, fn), (root, _) in docs.items():
        if root is None:
            continue
        for a in root.findall("abstract"):
            t = R.abstract_text(a)
            for w in R.words(t):
                by_lang[(a.get("lang"), w)] += 1
            if t is not None:
                lengths[a.get("lang")].append(len(R.words(t)))
    assert bag(jobs.word_frequencies_by_language(spark, path).collect()) == bag((k + (v,)) for k, v in by_lang.items())
    stats = {r[0]: (r[1], r[2], r[3], r[4]) for r in jobs.abstract_length_stats(spark, path).collect()}
    assert stats.keys() == lengths.keys()
    for lang, ns in lengths.items():
        assert stats[lang][0] == len(ns) and stats[lang][2:] == (min(ns), max(ns))
        assert stats[lang][1] == pytest.approx(sum(ns) / len(ns))


def test_document_frequency_and_tfidf(spark, case):
    import math

    path, _, _, silver = case
    stop = set(default_stop_words())
    qualified = {k: v for k, v in silver.items() if v[4]}
    content = {k: [w for w in R.words(v[1]) if w not in stop] for k, v in qualified.items()}
    n = len(qualified)
    docs = collections.Counter(w for ws in content.values() for w in set(ws))
    got = {r.word: (r.docs, r.idf) for r in jobs.document_frequency(spark, path).collect()}
    assert got.keys() == docs.keys()
    for w, d in docs.items():
        assert got[w][0] == d and got[w][1] == pytest.approx(math.log(n / d))
    expected = {}
    for k, ws in content.items():
        scores = {w: c * math.log(n / docs[w]) for w, c in collections.Counter(ws).items()}
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for i, (w, s) in enumerate(ranked):
            expected[k + (i + 1,)] = (w, s)
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.tfidf_keywords(spark, path).collect()}
    assert got.keys() == expected.keys()
    for k, (w, s) in expected.items():
        assert got[k][1] == pytest.approx(s)


def test_exact_duplicates(spark, case):
    import re

    path, _, _, silver = case
    by_norm = collections.defaultdict(set)
    for (fp, fn), v in silver.items():
        if v[1] is not None:
            by_norm[re.sub(r"\s+", " ", v[1].lower()).strip(" ")].add(fn)
    best = {}
    for names in by_norm.values():
        if len(names) >= 2:
            g = (min(names), len(names))
            for fn in names:
                best[fn] = min(best.get(fn, g), g)
    got = {r[0]: (r[1], r[2]) for r in jobs.exact_duplicate_abstracts(spark, path).collect()}
    assert got == best


def test_search_export(spark, case):
    import json

    path, _, _, silver = case
    expected = {
        f"{fp}#{fn}": {"doc_id": f"{fp}#{fn}", "title": v[0], "abstract": v[1], "publication_year": v[3]}
        for (fp, fn), v in silver.items()
        if v[4]
    }
    got = {r.doc_id: json.loads(r.json) for r in jobs.search_export(spark, path).collect()}
    assert got == expected


def test_approximate_jobs_within_bounds(spark, case):
    path, rows, _, silver = case
    stop = set(default_stop_words())
    qualified = {k: v for k, v in silver.items() if v[4]}
    counts = collections.Counter(w for v in qualified.values() for w in R.words(v[1]) if w not in stop)
    total = sum(counts.values())
    row = jobs.approx_distinct_words(spark, path).collect()[0]
    assert abs(row.distinct_words - len(counts)) <= 0.05 * len(counts) and row.total_words == total
    top = jobs.approx_top_words(spark, path).collect()
    c100 = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    returned = {r.word for r in top}
    for r in top:
        assert counts[r.word] <= r.est_count <= counts[r.word] + 0.001 * total
        assert counts[r.word] >= c100 - 0.001 * total
    assert {w for w, c in counts.items() if c > c100 + 0.001 * total} <= returned
    values = sorted(len(R.words(v[1])) for v in qualified.values())
    for r in jobs.approx_abstract_length_quantiles(spark, path).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.words]
        assert any(abs(rank - r.q * len(values)) <= 0.01 * len(values) + 1 for rank in ranks)
    per_region = collections.defaultdict(set)
    region_rows = collections.Counter()
    for fp, fn, x in rows:
        if fn.endswith(".xml"):
            per_region[R.region(fn)].add(fn)
            region_rows[R.region(fn)] += 1
    for r in jobs.approx_documents_per_region(spark, path).collect():
        exact = len(per_region[r.region])
        assert abs(r.est_documents - exact) <= 0.05 * exact and r.rows == region_rows[r.region]


def test_member_name_audit(spark, case):
    import re

    path, rows, _, _ = case
    parts = [
        ("folder", r"batch[0-9]+/"),
        ("region", r"[A-Z]{2}"),
        ("year", r"[0-9]{4}"),
        ("month", r"(0[1-9]|1[0-2])"),
        ("number", r"[0-9]{7}"),
        ("extension", r"\.xml$"),
    ]
    expected = {}
    for fp, fn, x in set(rows):
        if fn == "Error" and x == "":
            continue
        prefix = "^"
        for part, pattern in parts:
            prefix += pattern
            if not re.search(prefix, fn):
                expected[(fp, fn)] = part
                break
    got = {(r.file_path, r.filename): r.problem for r in jobs.member_name_audit(spark, path).collect()}
    assert got == expected


def test_title_language_quality(spark, case):
    import re

    path, _, docs, _ = case
    expected = collections.defaultdict(lambda: [0, 0])
    for (fp, fn), (root, _) in docs.items():
        if root is None:
            continue
        m = re.search(r"epapat_([0-9]{4})wk([0-9]{2})", fp.split("/")[-1])
        key = (int(m.group(1)), int(m.group(2))) if m else (None, None)
        en = [R.text(t) for t in R.titles_of(root) if t.get("lang") == "en"]
        expected[key][0] += 1
        expected[key][1] += bool(en) and all(t is None for t in en)
    got = {(r.delivery_year, r.delivery_week): (r.documents, r.empty_english_title, r.share)
           for r in jobs.title_language_quality(spark, path).collect()}
    assert got == {k: (d, e, e / d) for k, (d, e) in expected.items()}
