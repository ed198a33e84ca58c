"""Each operator applied to the tables of a folder: ``documents``, ``labels`` and ``pages``.

Every function takes ``(spark, tables_dir)`` and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.llm import bpe, language_id, length_buckets, packing, quality_crf, quality_rules, similarity_join, toxicity, url_reputation, warc
from doclake.llm.common import held_out
from doclake.llm.url_reputation import Rule
from doclake.sources.tables import new_work_dir, read_table

#: Scores from which a text counts as toxic, or as good.
THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
BUCKET_END_ID = 2
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def with_verdict(scored: DataFrame, kept_out) -> DataFrame:
    return scored.select(
        "doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, kept_out = read_table(spark, tables_dir, "documents"), held_out("doc_id", 4, 2)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), ~kept_out)
    return with_verdict(toxicity.score(docs, model), kept_out)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similarity_join.similar_groups(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, kept_out = read_table(spark, tables_dir, "documents"), held_out("doc_id", 5, 0)
    model = quality_crf.train(docs, read_table(spark, tables_dir, "labels"), ~kept_out)
    return with_verdict(quality_crf.score(docs, model), kept_out)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the documents with one."""
    docs, kept_out = read_table(spark, tables_dir, "documents"), held_out("doc_id", 5, 0)
    model = language_id.train(docs, ~kept_out)
    return language_id.identify(docs, model).select("doc_id", kept_out.alias("held_out"), "lang_pred", "score")


def page_of(record: str) -> Column:
    """The page number at the end of a record's name."""
    return F.regexp_extract(record, r"(-?\d+)>$", 1).try_cast("long")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, make every record addressable, and read them back."""
    folder = new_work_dir(spark, "archives")
    warc.write(read_table(spark, tables_dir, "pages"), f"{folder}/written")
    index = warc.normalise(spark, f"{folder}/written", f"{folder}/normalised")
    return index.select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
        "file",
        "offset",
        "length",
    )


def tokenizer_spec(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return bpe.read_spec(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), tokenizer_spec(tokenizer_dir))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, each with an end token, packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_spec(tokenizer_dir), CAPACITY, END_ID
    )


def length_bucketed(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, each with an end token, as sequences of power-of-two lengths up to 4096."""
    docs, spec = read_table(spark, tables_dir, "documents"), tokenizer_spec(tokenizer_dir)
    cut = length_buckets.sequences(docs, spec, CAPACITY, BUCKET_END_ID)
    return cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL.

    A page's path ends in the id of the document that it shows.  If that document is
    labelled, the page counts as bad when the label says low quality or toxic.
    """
    labels = read_table(spark, tables_dir, "labels")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labels = labels.groupBy(F.col("doc_id").alias("shown")).agg(F.max(bad).alias("bad"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract(url_reputation.path_of("url"), r"/(\d+)(?:\.html)?/?$", 1).try_cast("long")
    return url_reputation.judge(pages.withColumn("shown", shown).join(labels, "shown", "left"), URL_RULES)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, divergence from the languages' norms, and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.judge(docs, quality_rules.references(docs))
