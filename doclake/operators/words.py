"""Word statistics over abstracts and titles.

Words are lower-cased maximal runs of Unicode letters and digits
(``functions.text.tokenize``); stop words are Spark ML's English list.  Counting
is ``explode`` + ``groupBy``: partial aggregation combines counts map-side, so a
very frequent word costs one small partial row per task, not a hot shuffle key.
Per-group top-k uses a window over the (small) aggregated counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclake.functions.text import normalise_space, remove_stop_words, tokenize
from doclake.operators.quality import region_of
from doclake.sources.tables import materialize

KEY = ("file_path", "filename")


def abstract_tokens(silver: DataFrame, text: str = "abstract") -> DataFrame:
    """One row per word occurrence of qualified abstracts, with its 0-based position."""
    rows = silver.where("is_qualified").select(*KEY, F.posexplode(tokenize(F.col(text))).alias("position", "token"))
    return rows.select(*KEY, F.col("position").cast("int").alias("position"), "token")


def content_words(silver: DataFrame, text: str = "abstract", stop_words=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per qualified row: its words minus stop words, order and repeats kept."""
    tokens = F.coalesce(tokenize(F.col(text)), F.array().cast("array<string>"))
    return silver.where("is_qualified").select(*KEY, *keep, remove_stop_words(tokens, stop_words).alias("words"))


def count_words(words: DataFrame, column: str = "words", by: tuple[str, ...] = ()) -> DataFrame:
    """``(by..., word, count)`` from an array-of-words column."""
    exploded = words.select(*by, F.explode(column).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_frequencies(silver: DataFrame, stop_words=None) -> DataFrame:
    """Occurrences of each non-stop word over the abstracts of qualified rows."""
    return count_words(content_words(silver, stop_words=stop_words))


def top_k(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties broken by word), ranked from 1.

    ``orderBy + limit`` plans as TakeOrderedAndProject: each task keeps its own
    top k and only those reach the final merge.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def top_k_per_group(counts: DataFrame, group: str, k: int = 10, salts: int = 64) -> DataFrame:
    """Top ``k`` words per group, ties broken by word.

    Two ranking passes keep every window partition bounded even when one group
    (a dominant region) holds most of the vocabulary: first per (group, salt)
    with the salt a hash of the word, keeping k rows each, then per group over
    at most ``salts * k`` survivors.  The group's true top k always survives the
    first pass.
    """
    order = (F.col("count").desc(), F.col("word").asc())
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("word"), F.lit(salts)))
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "word", "count")


def top_words_by_region(silver: DataFrame, k: int = 10, stop_words=None) -> DataFrame:
    words = content_words(silver, stop_words=stop_words).withColumn("region", region_of(F.col("filename")))
    return top_k_per_group(count_words(words, by=("region",)), "region", k)


def word_frequencies_by_language(abstracts: DataFrame) -> DataFrame:
    """Word counts per abstract language tag over all abstracts; no stop words removed."""
    words = abstracts.select("lang", tokenize(F.col("text")).alias("words"))
    return count_words(words, by=("lang",))


def word_trends(silver: DataFrame, stop_words=None) -> DataFrame:
    """In what share of each year's qualified abstracts a word occurs, and how that changes.

    ``growth`` compares with the calendar year just before; it is null if the word or any document is missing
    there.  ``is_new`` marks the first year of a word.  Documents without a publication year don't
    count; those without words count among their year's documents.
    """
    dated = silver.where(F.col("is_qualified") & F.col("publication_year").isNotNull())
    words = content_words(dated, stop_words=stop_words, keep=("publication_year",))
    counts = words.select("publication_year", F.explode(F.array_distinct("words")).alias("word"))
    counts = counts.groupBy("publication_year", "word").agg(F.count(F.lit(1)).alias("docs"))
    years = words.groupBy("publication_year").agg(F.count(F.lit(1)).alias("year_docs"))
    shares = materialize(counts.join(years, "publication_year").withColumn("share", F.col("docs") / F.col("year_docs")))
    before = shares.select((F.col("publication_year") + 1).alias("publication_year"), "word", F.col("share").alias("before"))
    first = shares.groupBy("word").agg(F.min("publication_year").alias("first_year"))
    return (
        shares.join(before, ["publication_year", "word"], "left")
        .join(first, "word")
        .select(
            "publication_year",
            "word",
            "docs",
            "share",
            (F.col("share") / F.col("before")).alias("growth"),
            (F.col("publication_year") == F.col("first_year")).alias("is_new"),
        )
    )


def title_word_frequencies(silver: DataFrame, stop_words=None) -> DataFrame:
    """Word counts over the selected titles of qualified rows, stop words removed."""
    return count_words(content_words(silver, text="title", stop_words=stop_words))


def _idf(words: DataFrame) -> DataFrame:
    """``word, docs, idf`` from per-document word arrays (one row per qualified row)."""
    per_doc = words.select(F.explode(F.array_distinct("words")).alias("word"))
    docs = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    n = words.agg(F.count(F.lit(1)).alias("n"))
    # ``n`` is a single-row aggregate: a broadcast of one row, whatever the data size.
    return docs.crossJoin(F.broadcast(n)).select(
        "word", "docs", F.log(F.col("n").cast("double") / F.col("docs")).alias("idf")
    )


def document_frequency(silver: DataFrame, stop_words=None) -> DataFrame:
    """Qualified rows containing each word, and ``idf = ln(N / docs)``.

    The word arrays feed two aggregates (per word and the total), so they are
    materialised once instead of parsing the documents twice.
    """
    return _idf(materialize(content_words(silver, stop_words=stop_words)))


def tfidf_keywords(silver: DataFrame, k: int = 5, stop_words=None) -> DataFrame:
    """The ``k`` highest tf*idf words of each qualified abstract."""
    words = materialize(content_words(silver, stop_words=stop_words))
    tf = words.select(*KEY, F.explode("words").alias("word")).groupBy(*KEY, "word").agg(
        F.count(F.lit(1)).alias("tf")
    )
    idf = _idf(words).select("word", "idf")
    scored = tf.join(idf, "word").select(*KEY, "word", (F.col("tf") * F.col("idf")).alias("score"))
    w = Window.partitionBy(*KEY).orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*KEY, "rank", "word", "score")


def abstract_length_stats(abstracts: DataFrame) -> DataFrame:
    """Abstract length in words per language tag: count, mean, min, max."""
    n = F.size(tokenize(F.col("text"))).cast("bigint")
    lengths = abstracts.where(F.col("text").isNotNull()).select("lang", n.alias("n"))
    return lengths.groupBy("lang").agg(
        F.count(F.lit(1)).alias("abstracts"),
        F.avg("n").alias("mean_words"),
        F.min("n").alias("min_words"),
        F.max("n").alias("max_words"),
    )


def exact_duplicate_abstracts(silver: DataFrame) -> DataFrame:
    """Filenames whose normalised abstract is shared with another filename."""
    norm = silver.where(F.col("abstract").isNotNull()).select(
        "filename", normalise_space(F.col("abstract")).alias("norm")
    )
    # Group on a SHA-256 digest of the normal form: the shuffles and the
    # materialised pairs carry 32 bytes per document instead of the text.
    pairs = materialize(
        norm.select("filename", F.sha2("norm", 256).alias("norm")).dropDuplicates(["filename", "norm"])
    )
    groups = pairs.groupBy("norm").agg(
        F.min("filename").alias("group_id"), F.count(F.lit(1)).alias("size")
    ).where(F.col("size") >= 2)
    # A reissued filename may carry several abstracts; it joins its smallest group.
    joined = pairs.join(groups, "norm").groupBy("filename").agg(
        F.min(F.struct("group_id", "size")).alias("g")
    )
    return joined.select("filename", "g.group_id", "g.size")


# -- approximate aggregates ---------------------------------------------------------

def approx_distinct_words(silver: DataFrame, rsd: float = 0.01, stop_words=None) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-stop words, with the exact total."""
    words = content_words(silver, stop_words=stop_words).select(F.explode("words").alias("word"))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"),
        F.count(F.lit(1)).cast("bigint").alias("total_words"),
    )


def approx_top_words(silver: DataFrame, k: int = 100, max_items: int = 10000, stop_words=None) -> DataFrame:
    """Top-k words from a bounded-memory frequent-items sketch (``approx_top_k``).

    The sketch keeps at most ``max_items`` counters per task and merges them; its
    estimates are upper bounds within about ``3.5 / max_items`` of the word total.
    """
    words = content_words(silver, stop_words=stop_words).select(F.explode("words").alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items)})").alias("top"))
    items = top.select(F.explode("top").alias("item")).select(
        F.col("item.item").alias("word"), F.col("item.count").cast("bigint").alias("est_count")
    )
    # At most k rows: rank them by estimate, ties by word.
    rank = F.row_number().over(Window.orderBy(F.col("est_count").desc(), F.col("word").asc()))
    return items.select(rank.cast("int").alias("rank"), "word", "est_count")


def approx_length_quantiles(silver: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna) of qualified abstract lengths in words."""
    n = F.size(F.coalesce(tokenize(F.col("abstract")), F.array().cast("array<string>"))).cast("bigint")
    lengths = silver.where("is_qualified").select(n.alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("words")))).select(
        F.col("q").cast("double"), F.col("words").cast("bigint")
    )
