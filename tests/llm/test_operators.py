"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from doclake.llm import (
    bpe,
    components,
    fingerprint,
    language_id,
    packing,
    quality_crf,
    quality_rules,
    queries,
    similarity_join,
    toxicity,
    url_reputation,
    warc,
)
from doclake.llm.common import held_out

DOCS = "doc_id long, text string, lang string, score string, key long"
#: Odd rows: nulls, blanks, repeats, other scripts; ``score`` and ``key`` clash with names used inside.
ODD = [
    (1, None, "en", "x", 1),
    (2, "", None, "x", 1),
    (3, " \n\t ", "en", None, None),
    (4, "one two three", "en", "x", 1),
    (4, "one two three", "en", "x", 1),
    (None, "no id here", None, "x", 1),
    (5, "日本語 текст 🙂\n\nñandú", "xx", "x", 1),
    (6, "word " * 30_000, "en", "x", 1),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def spec():
    return queries.tokenizer_spec()


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int, text string")


def test_segments_match_brute_force():
    """A maximal segment has no better part, and lies in no longer one of that kind."""
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-0.4, -0.4, 1.0, 0.3]) for _ in range(12)]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        sums = [0.0, *itertools.accumulate(scores)]

        def whole(a, b, sums=sums):
            inner = range(a, b + 1)
            return sums[b] > sums[a] and all(sums[a] < sums[i] for i in inner if i > a) and all(sums[i] < sums[b] for i in inner if i < b)

        good = [(a, b) for a in range(12) for b in range(a + 1, 13) if whole(a, b)]
        best = {(a, b - 1) for a, b in good if not any((c, d) != (a, b) and c <= a and b <= d for c, d in good)}
        assert {(a, b) for a, b, _ in toxicity.maximal_segments(hits)} == best


def test_scattered_insults_count_in_long_texts():
    """In 100,000 words chance gives 4.5 passages like these, so each one alone shows nothing."""
    model = toxicity.ToxicityModel({"insult": 5.0}, scale=2.0)
    for insults, toxic in ((4, False), (1000, True)):
        text = ("insult" + " word" * (100_000 // insults - 1) + " ") * insults
        strength, passages = toxicity.evidence(text, model)
        assert (strength > 20, len(passages)) == (toxic, insults if toxic else 0)


def accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return sum(a == b for a, b in rows) / len(rows)


def test_toxicity_and_quality_on_held_out_labels(spark, sf_dir):
    known = spark.read.parquet(f"{sf_dir}/labels.parquet")
    assert accuracy(queries.toxic_documents(spark, sf_dir), known, "toxic") > 0.9
    assert accuracy(queries.document_quality(spark, sf_dir), known, "quality") > 0.95


def test_languages_on_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf_dir).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() / found.count() > 0.98


@pytest.mark.parametrize("text", ["", " \n", "123 456", "² ½ ①", "_ - _", "🙂"])
def test_texts_without_a_letter_have_no_language(text):
    model = language_id.build({"en": [" th", "the"], "de": ["sch"]})
    assert language_id.predict(text, model) == ("und", 0.0)
    assert language_id.predict(f"{text} the", model)[0] == "en"


def test_languages_equal_a_plain_count(spark):
    """A made-up table, whose n-grams are counted in Python; the filter's few false positives don't decide."""
    docs = [(i, text * 20, lang, None, None) for i, (text, lang) in enumerate([("the cat ", "en"), ("die katze ", "de"), ("le chat ", "fr")])]
    model = language_id.train(spark.createDataFrame(docs, DOCS), F.lit(True))
    for _, text, lang, *_ in docs:
        clean = language_id.letters(text)
        known = {other: {t[i : i + 3] for _, t, o, *_ in [(a, language_id.letters(b), c) for a, b, c, *_ in docs] if o == other for i in range(len(t) - 2)} for *_, other, _, _ in docs}
        plain = {other: sum(clean[i : i + 3] in grams for i in range(len(clean) - 2)) for other, grams in known.items()}
        assert language_id.predict(text, model)[0] == lang == max(plain, key=plain.get)


def test_classifiers_take_odd_rows_and_empty_tables(spark, odd, none):
    few = labels(spark, [(4, 1, 0, "x"), (6, 0, 1, "x"), (6, 0, 0, "x"), (None, 1, 1, "x"), (9, None, None, "x")])
    for docs in (odd, none):
        for marks in (few, few.limit(0)):
            for module in (toxicity, quality_crf):
                rows = module.score(docs, module.train(docs, marks, F.lit(True))).collect()
                assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        model = language_id.train(docs, ~held_out("doc_id", 5, 0))
        rows = language_id.identify(docs, model).collect()
        assert len(rows) == docs.count()
        assert all(r.lang_pred == "und" for r in rows if r.doc_id in (1, 2, 3))
        kept = quality_rules.judge(docs, quality_rules.references(docs)).collect()
        assert len(kept) == docs.count() and not any(r.kept for r in kept if r.doc_id != 6)


def test_forward_backward_matches_all_label_sequences():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=5), rng.normal(size=(2, 2))
    total, good, moved = 0.0, np.zeros(5), np.zeros((2, 2))
    for states in itertools.product((0, 1), repeat=5):
        steps = list(zip(states, states[1:]))
        weight = np.exp(sum(s * x for s, x in zip(states, scores)) + sum(moves[a, b] for a, b in steps))
        total, good = total + weight, good + weight * np.array(states)
        for a, b in steps:
            moved[a, b] += weight
    assert np.allclose(quality_crf.marginals(scores, moves), good / total)
    assert np.allclose(quality_crf.expected_moves(scores, moves), moved / total)


def test_lines_are_learnt_from_in_tasks(spark, monkeypatch):
    """The driver walks no lines, so their number doesn't matter to it."""
    monkeypatch.setattr(quality_crf, "messages", None)
    rows = [(i, "A good line of text.\nAnother one.\n" * 9 if i % 2 else "## 00 ##\n$$ 11\n" * 9) for i in range(20)]
    marks = labels(spark, [(i, i % 2, 0, "") for i in range(20)])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = quality_crf.score(docs, quality_crf.train(docs, marks, F.lit(True))).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scored)


def test_basic_counts():
    text = "a b c a b c\n# x\n# x\n\n  \n"
    words, chars, symbols, lines, repeated = quality_rules.basic_counts(text)
    assert (len(words), chars, symbols, lines, repeated) == (10, 10, 2, 1, 6)
    assert quality_rules.divergence(np.array([1.0, 0]), np.array([0, 1.0])) == 1


def test_common_words_are_counted_over_all_partitions(spark):
    """One partition has the word too rarely to matter there."""
    rows = [("en", "word " * 49_998 + "rare " * 2), ("en", "word " * 900 + "rare " * 100 + "rare " * 100)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "lang string, text string")
    norms = quality_rules.references(docs)
    assert norms.words[0][norms.common[0][b"rare"]] == 202 / 51_100


def joined_by_brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        k = min(width, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    root = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root = [root[i] if r == root[j] else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows)))


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 4096), (5, 80, 4), (2, 60, 4096)])
def test_similarity_join_matches_brute_force(spark, width, percent, block):
    """Chains of edited copies, so that groups are longer than single links reach."""
    rng = random.Random(width)
    rows = [(900, None), (901, ""), (902, "Two words"), (903, "two WORDS"), (904, "two")]
    for family in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([9, 40, 150]))]
        for copy in range(8):
            rows.append((family * 10 + copy, " ".join(words)))
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
    found = similarity_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), width, percent, block)
    assert sorted(tuple(r) for r in found.collect()) == joined_by_brute_force(rows, width, percent)


def test_texts_that_quote_one_passage_keep_their_links(spark):
    """All texts share frequent keys, which they give up; copies among them are still found."""
    rng = random.Random(11)
    passage = [f"quoted{i}" for i in range(60)]
    rows = []
    for family in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 60, 120]))]
        for copy in range(3):
            rows.append((family * 10 + copy, " ".join(words[:20] + passage + words[20:])))
            words[rng.randrange(len(words))] = "edited"
    found = similarity_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(tuple(r) for r in found.collect()) == joined_by_brute_force(rows, 4, 85)


def test_similarity_join_takes_odd_rows_and_empty_tables(odd, none):
    rows = similarity_join.similar_groups(odd).collect()
    assert len(rows) == len(ODD) and all(r.component_id == r.doc_id for r in rows)
    assert similarity_join.similar_groups(none).count() == 0


def test_blocks_of_long_texts_are_cut(spark):
    blocks = spark.createDataFrame([(7, i, 1000) for i in range(60)] + [(8, i, 10) for i in range(60, 64)], "component long, set_id long, n_chars long")
    tiles = {}
    for r in similarity_join.cut(blocks, 4096, 20_000).collect():
        tiles.setdefault((r.component, r.one, r.two), set()).add(r.set_id)
    assert max(map(len, tiles.values())) <= 40 and tiles[8, 0, 0] == {60, 61, 62, 63}
    assert {p for t in tiles.values() for p in itertools.combinations(sorted(t), 2)} >= set(itertools.combinations(range(60), 2))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    """Ids that repeat, are null, or stand for two texts."""
    near, far, lone = (" ".join(f"{x}{i}" for i in range(60)) for x in "nfl")
    rows = [(1, near), (1, near), (2, near + " end"), (2, far), (None, far + " end"), (None, far), (None, lone), (None, lone), (None, lone + " end")]
    docs = spark.createDataFrame([(*row, "kept") for row in [*rows, (3, ""), (4, None)]], "doc_id long, text string, row_id string")
    kept = similarity_join.one_of_each(docs)
    found = sorted((r.doc_id or 0, (r.text or "")[:2], r.row_id) for r in kept.collect())
    assert found == [(0, "l0", "kept"), (1, "n0", "kept"), (2, "f0", "kept"), (3, "", "kept"), (4, "", "kept")]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_fingerprints_recover_the_differing_paragraphs(spark):
    long = "\n".join(f"paragraph {i}" for i in range(80))
    pairs = [(long, long.replace("paragraph 7", "changed")), ("a", "a"), ("", ""), ("", "x\ny"), (long, "other"), ("a\nb", "b\na\na")]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    one, two = fingerprint.paragraphs("a", opening=1000), fingerprint.paragraphs("b", opening=1000)
    got = rows.select("i", fingerprint.likeness(one, two).alias("near"), fingerprint.fingerprint(one).alias("f"), fingerprint.fingerprint(two).alias("g")).orderBy("i").collect()

    def share(a, b):
        a, b = set(a.split("\n")) - {""}, set(b.split("\n")) - {""}
        return len(a & b) / len(a | b) if a | b else 1.0

    assert [round(r.near, 9) for r in got] == [round(share(a, b), 9) for a, b in pairs]
    assert got[1].f == got[1].g and got[0].f != got[0].g


def test_words_are_dealt_to_tables_once(spark):
    """Both versions of a text deal a word to the same table, and the last table ends with the last word."""
    docs = spark.createDataFrame([(list(range(500)), list(range(100, 900)), 90), ([], [7], 1)], "a array<long>, b array<long>, n int")
    for row in docs.select("a", "b", "n", *(fingerprint.tables(F.col(c), F.col("n")).alias(f"of_{c}") for c in "ab")).collect():
        assert len(row.of_a) == len(row.of_b) == row.n
        assert sorted(w for t in row.of_a for w in t) == row.a and sorted(w for t in row.of_b for w in t) == row.b
        assert all(set(x) & set(row.b) == set(y) & set(row.a) for x, y in zip(row.of_a, row.of_b))


def test_likeness_is_exact_where_no_table_can_be_peeled(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "TRIES", ((1, 32),))
    rows = spark.createDataFrame([("a\nb\nc\nd", "a\nb\nx\ny")], "a string, b string")
    near = fingerprint.likeness(fingerprint.paragraphs("a"), fingerprint.paragraphs("b"))
    assert rows.select(near).first()[0] == 2 / 6


def test_encoding_and_decoding_equal_the_tokenizer(spark, odd, spec):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdeé's 1!Σİ\n\x1c<|") for _ in range(60)) for _ in range(300)]
    texts += ["a<|endoftext|>b", "x" * 5000, *[r[1] or "" for r in ODD[:7]]]
    coder, quick = bpe.Encoder(spec), bpe.Encoder(spec, by_library=True)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids, text
        assert quick.encode(text) == coder.encode(text), text
        assert coder.decode(coder.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip(odd, spec).where("doc_id < 3").select("n_tokens").distinct().collect() == [(0,)]


def test_packing_is_gapless_and_meets_the_bound(spark, odd, none, spec):
    rng = np.random.default_rng(5)
    for _ in range(20):
        sizes = rng.integers(1, 11, 7)
        bins, _ = packing.best_fit(sizes, 10)
        fewest = next(n for n in range(1, 8) if any(np.bincount(c, sizes, n).max() <= 10 for c in itertools.product(range(n), repeat=7)))
        assert packing.least_sequences(sizes, 10) <= fewest <= bins.max() + 1
    pieces = packing.pack_documents(odd, spec, 64, 1)
    assert pieces.where("doc_id = 1").select("length").collect() == [(1,)]
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(rng.integers(1, 100, 900))], "doc_id long, length long")
    for table in (packing.pack(pieces, 100, group_rows=100), packing.pack(pieces, 100)):
        ends = table.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.expr("offset + length")).alias("end"))
        assert table.count() == 900 and ends.where("n != end OR n > 100").count() == 0
    assert packing.pack_documents(none, spec, 64, 1).count() == 0


def test_url_rules_and_reputation(spark):
    rows = [(i, f"http://BAD.x.example.com/{i}", 1) for i in range(20)]
    rows += [(100 + i, f"http://good.y.example.com/{i}", 0) for i in range(20)]
    rows += [(200, "https://a.b.org/es/1?q", None), (201, None, 1), (202, "no host", None), (203, "http://c.org", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad int")
    rules = [url_reputation.Rule("allow", "org"), url_reputation.Rule("block", "b.org", "/es/")]
    got = {r.page_id: r for r in url_reputation.judge(pages, rules).collect()}
    assert len(got) == len(rows)
    assert (got[0].host, got[0].verdict, got[100].verdict) == ("bad.x.example.com", "block", "allow")
    assert (got[200].path, got[200].rule, got[200].verdict) == ("/es/1", "b.org/es/", "block")
    assert [(got[i].host, got[i].path, got[i].verdict) for i in (201, 202)] == [("", "", "allow")] * 2
    assert got[203].rule is None
    assert url_reputation.judge(pages.limit(0), rules).count() == 0


def test_names_share_the_reputation_of_their_suffix(spark):
    rows = [(f"h{i}.{x}", int(x == "zip")) for i in range(50) for x in ("zip", "com", "co.uk") for _ in range(5)]
    rows += [("new.zip", None), ("new.com", None), ("new.co.uk", None)]
    found = url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int"))
    rates = {r.host: r.rate for r in found.collect()}
    assert len(rates) == 153
    assert rates["new.zip"] > 0.9 and rates["new.com"] < 0.1 and rates["new.co.uk"] < 0.1


def test_archives_come_back_and_records_can_be_read_alone(spark, workdir):
    big = "0123456789abcdef" * (1 << 20) + "x"
    html = [None, "", "é" * 600, "é" * 600, "short", "short", "\r\n\r\nWARC/1.1\r\n" * 99, big, "\x00ÿ"]
    pages = spark.createDataFrame([(i, f"http://x/\n{i}", x) for i, x in enumerate(html)], "page_id long, url string, html string")
    warc.write(pages, f"{workdir}/a", per_file=4)
    index = warc.normalise(spark, f"{workdir}/a", f"{workdir}/b").collect()
    found = {int(r.record_id[10:-1]): r for r in index}
    assert len(index) == len(html)
    for i, x in enumerate(html):
        data = (x or "").encode()
        assert (found[i].payload_digest, found[i].payload_bytes) == (hashlib.sha1(data).hexdigest(), len(data))
        with open(found[i].file.removeprefix("file:"), "rb") as file:
            file.seek(found[i].offset)
            (_, _, record), *_ = warc.members(file.read(found[i].length))
        assert f"<urn:page:{i}>".encode() in record
    assert [(i, r.refers_to) for i, r in sorted(found.items()) if r.record_type == "revisit"] == [(2, "<urn:page:3>")]
    warc.write(pages.limit(0), f"{workdir}/c")
    assert warc.normalise(spark, f"{workdir}/c", f"{workdir}/d").count() == 0


def test_pipeline_keeps_columns_and_one_text_of_each_group(spark, sf_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, sf_dir)
    groups = similarity_join.similar_groups(docs, 5, 80)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("component_id").distinct().count()
