"""Topic classifiers learn a separable topic and score every document."""

import random

from doclake.operators import topics


def corpus(n=200, seed=7):
    """Made-up labelled abstracts: positives talk about batteries, negatives about water."""
    rng = random.Random(seed)
    pos_words = ["battery", "anode", "cathode", "lithium", "electrolyte", "charge"]
    neg_words = ["water", "filter", "membrane", "purification", "sludge", "flow"]
    common = ["method", "device", "system", "comprising", "layer", "process"]
    rows = []
    for i in range(n):
        label = i % 2
        words = pos_words if label else neg_words
        text = " ".join(rng.choice(words + common) for _ in range(25))
        rows.append(("energy", label, f"batch0/EP20190100{i:05d}.xml", f"Title {i}", text))
    return rows


def test_held_out_accuracy_on_a_separable_topic(spark, workdir):
    labelled = spark.createDataFrame(corpus(), "topic string, label int, filename string, title string, abstract string")
    metrics = topics.train(spark, labelled, f"{workdir}/models").collect()
    assert len(metrics) == 1
    m = metrics[0]
    assert m.examples + m.held_out == 200 and m.positives + m.negatives == m.examples
    assert m.held_out > 0 and m.held_out_accuracy >= 0.9

    docs = labelled.selectExpr("'/dbfs/a.tgz' AS file_path", "filename", "title", "abstract", "label")
    scored = topics.score(spark.createDataFrame(metrics), docs.drop("label")).join(docs.select("filename", "label"), "filename")
    rows = scored.collect()
    assert len(rows) == 200
    assert sum(r.predicted == r.label for r in rows) / len(rows) >= 0.9
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
