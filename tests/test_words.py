"""Word rules: tokens, stop words, counts, top-k, tf-idf and approximate aggregates."""

import collections
import math

import pytest

from doclake.functions.text import default_stop_words
from doclake.operators import words as W

from . import brute

ABSTRACTS = [
    ("a", "The Säure and the SAURE: CO2, co2; x_y 1.5 %!", True),
    ("b", "日本語テキスト und the the the", True),
    ("c", "only the and of", True),
    ("d", None, True),
    ("e", "not qualified words here", False),
    ("f", "alpha beta beta gamma", True),
    ("g", "Alpha   BETA beta\tgamma ", True),
    ("h", "", True),
]


@pytest.fixture(scope="module")
def silver(spark):
    return spark.createDataFrame(
        [("/dbfs/p.tgz", f, text, text, q, "GB" + f) for f, text, q in ABSTRACTS],
        "file_path string, filename string, abstract string, title string, is_qualified boolean, region string",
    )


def expected_counts():
    stop = set(default_stop_words())
    counts = collections.Counter()
    for _, text, q in ABSTRACTS:
        if q:
            counts.update(w for w in brute.words(text) if w not in stop)
    return counts


def test_stop_list_is_sparks_english_list(spark):
    words = default_stop_words()
    assert len(words) == 181 and "the" in words and "haven't" in words


def test_word_frequencies_against_brute_force(silver):
    got = {r.word: r["count"] for r in W.word_frequencies(silver).collect()}
    assert got == dict(expected_counts())
    assert got["säure"] == 1 and got["saure"] == 1 and got["日本語テキスト"] == 1 and got["co2"] == 2


def test_tokens_positions_and_content_words(silver):
    tokens = [(r.filename, r.position, r.token) for r in W.abstract_tokens(silver).orderBy("filename", "position").collect()]
    assert tokens[:3] == [("a", 0, "the"), ("a", 1, "säure"), ("a", 2, "and")]
    assert not [t for t in tokens if t[0] in ("d", "h", "e")]
    content = {r.filename: r.words for r in W.content_words(silver).collect()}
    assert content["c"] == [] and content["d"] == [] and content["b"] == ["日本語テキスト", "und"]
    exploded = collections.Counter(w for ws in content.values() for w in ws)
    assert exploded == expected_counts()


def test_top_k_breaks_ties_by_word(silver):
    top = [tuple(r) for r in W.top_k(W.word_frequencies(silver), 3).collect()]
    assert top == [(1, "beta", 4), (2, "alpha", 2), (3, "co2", 2)]


def test_document_frequency_and_tfidf(silver):
    df = {r.word: (r.docs, r.idf) for r in W.document_frequency(silver).collect()}
    n = sum(1 for _, _, q in ABSTRACTS if q)
    assert df["beta"] == (2, pytest.approx(math.log(n / 2)))
    top = [(r.filename, r.rank, r.word) for r in W.tfidf_keywords(silver, k=2).collect() if r.filename == "f"]
    assert top == [("f", 1, "beta"), ("f", 2, "alpha")]


def test_exact_duplicates_normalise_case_and_space(silver):
    rows = sorted(tuple(r) for r in W.exact_duplicate_abstracts(silver).collect())
    assert rows == [("f", "f", 2), ("g", "f", 2)]


def test_approximate_aggregates_within_bounds(silver):
    exact = expected_counts()
    row = W.approx_distinct_words(silver).collect()[0]
    assert abs(row.distinct_words - len(exact)) <= 0.05 * len(exact)
    assert row.total_words == sum(exact.values())
    approx = {r.word: r.est_count for r in W.approx_top_words(silver, k=3).collect()}
    for word, est in approx.items():
        assert exact[word] <= est <= exact[word] + 0.001 * sum(exact.values()) + 1e-9
    qs = {r.q: r.words for r in W.approx_length_quantiles(silver).collect()}
    lengths = sorted(len(brute.words(t)) for _, t, q in ABSTRACTS if q)
    assert qs[0.5] in lengths and set(qs) == {0.5, 0.9, 0.99}


def test_word_frequencies_on_tables_sum_law(spark, sf_dir):
    from doclake import jobs

    silver = jobs.silver(spark, sf_dir)
    counts = W.word_frequencies(silver)
    total = counts.agg({"count": "sum"}).collect()[0][0]
    words = W.content_words(silver).selectExpr("sum(size(words))").collect()[0][0]
    assert total == words
