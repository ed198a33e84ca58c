"""From raw documents to packed training sequences.

Four stages, each a function of ``(spark, docs, tables_dir)``: drop texts in no known
language, drop texts of low quality, keep one text of each group of near duplicates, and
pack the rest into token sequences.  Every stage reads what the one before has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.llm import language_id, packing, quality_crf, similarity_join
from doclake.llm.common import stored
from doclake.llm.queries import CAPACITY, END_ID, THRESHOLD, tokenizer_spec
from doclake.sources.tables import read_table

#: Share of a text's n-grams that its language must know.
KNOWN = 0.35


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without a letter or unlike all languages go."""
    return language_id.keep_known(docs, language_id.train(docs, F.lit(True)), KNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line classifier takes for good."""
    model = quality_crf.train(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return quality_crf.keep_good(docs, model, THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles."""
    return similarity_join.one_of_each(docs, width=5, percent=80)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their sequence and offset."""
    return packing.pack_documents(docs, tokenizer_spec(), CAPACITY, END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
