"""Per-topic document classifiers trained from the positive and negative training lists.

Each training list ``<topic>.<positive|negative>.txt`` names documents; the
labelled rows come from ``manifest_document_join``.  Features are the words of
the abstract and the selected title (the corpus word rules, stop words removed),
hashed into a fixed-width term-count vector; the model is a multinomial naive
Bayes per topic, whose fit is one distributed aggregation pass.  Features are
computed and materialised once for all topics; the loop is over topics only.
A deterministic fifth of each topic's documents (by hash of the name) is held out
to report accuracy.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.functions.text import remove_stop_words, tokenize
from doclake.sources.tables import materialize

NUM_FEATURES = 1 << 18
HOLDOUT_BUCKETS = 5


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``words``: non-stop words of abstract and title (nulls give no words)."""
    empty = F.array().cast("array<string>")
    tokens = F.concat(F.coalesce(tokenize(F.col("abstract")), empty), F.coalesce(tokenize(F.col("title")), empty))
    return docs.withColumn("words", remove_stop_words(tokens))


def is_holdout(name_col: str = "filename"):
    return F.pmod(F.xxhash64(name_col), F.lit(HOLDOUT_BUCKETS)) == 0


def featurize(docs: DataFrame) -> DataFrame:
    """Hashed term counts of the words of abstract and title (no fitting needed)."""
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES)
    return hashing.transform(with_words(docs))


def classifier(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")


def train(spark: SparkSession, labelled: DataFrame, model_dir: str) -> DataFrame:
    """Fit one model per topic; save it under ``model_dir/<topic>``; report metrics.

    ``labelled`` has ``topic, label, filename, title, abstract``.  Returns one row
    per topic: training examples, positives, negatives, held-out examples, and the
    accuracy on the training and the held-out documents, with the model path.
    """
    data = materialize(
        featurize(labelled.withColumn("label", F.col("label").cast("double"))).withColumn("holdout", is_holdout())
    )
    stats = data.groupBy("topic").agg(
        F.count_if(~F.col("holdout")).alias("n"),
        F.sum(F.when(~F.col("holdout"), F.col("label"))).alias("pos"),
        F.count_if("holdout").alias("held_out"),
    )
    rows = []
    for st in stats.orderBy("topic").collect():
        topic, n, pos, held_out = st["topic"], st["n"], int(st["pos"] or 0), st["held_out"]
        path = train_acc = test_acc = None
        if 0 < pos < n:
            rows_t = data.where(F.col("topic") == topic)
            model = classifier().fit(rows_t.where(~F.col("holdout")))
            path = f"{model_dir}/{topic}"
            model.write().save(path)
            hit = (F.col("prediction") == F.col("label")).cast("double")
            acc = {r["holdout"]: r["a"] for r in model.transform(rows_t).groupBy("holdout").agg(F.avg(hit).alias("a")).collect()}
            train_acc, test_acc = acc.get(False), acc.get(True)
        rows.append((topic, n, pos, n - pos, held_out, train_acc, test_acc, path))
    schema = (
        "topic string, examples bigint, positives bigint, negatives bigint, held_out bigint, "
        "train_accuracy double, held_out_accuracy double, model_path string"
    )
    return spark.createDataFrame(rows, schema)


def score(models: DataFrame, documents: DataFrame) -> DataFrame:
    """Probability of each topic for every document, one row per (document, topic).

    ``models`` is the output of ``train``; ``documents`` has ``file_path,
    filename, title, abstract``.
    """
    # Every topic scores the same feature vectors: compute them once.
    featured = materialize(featurize(documents).select("file_path", "filename", "features"))
    out = None
    for row in models.where(F.col("model_path").isNotNull()).collect():
        model = NaiveBayesModel.load(row["model_path"])
        scored = model.transform(featured).select(
            "file_path",
            "filename",
            F.lit(row["topic"]).alias("topic"),
            F.get(vector_to_array(F.col("probability")), 1).alias("probability"),
            F.col("prediction").cast("int").alias("predicted"),
        )
        out = scored if out is None else out.unionByName(scored)
    return out
