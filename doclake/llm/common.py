"""Shared pieces: stored intermediate tables, per-text functions and label samples."""

from __future__ import annotations

import atexit
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.sources.tables import new_work_dir

_stored: list[tuple[SparkSession, str]] = []


def reserve(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the Python process ends."""
    path = new_work_dir(spark, name)
    _stored.append((spark, path))
    return path


def store(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir``; returns the folder."""
    path = reserve(df.sparkSession, name)
    df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written and read back.

    Later branches read the files instead of recomputing them, also after the loss
    of an executor.  The files are removed when the Python process ends.
    """
    return df.sparkSession.read.schema(df.schema).parquet(store(df, name))


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``store`` made, once nothing will read it again."""
    _stored.remove((spark, path))
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _remove_all() -> None:
    for spark, path in [*_stored]:
        try:
            remove_stored(spark, path)
        except Exception:  # the session has already ended
            return


def texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with null texts read as empty; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def map_texts(docs: DataFrame, of_text: Callable[[str], tuple], schema: str) -> DataFrame:
    """``doc_id`` and the columns of ``schema`` that ``of_text`` makes of each whole text."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([of_text(text) for text in batch["text"]], columns=names, index=batch.index, dtype=object)
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return texts(docs).mapInPandas(run, f"doc_id long, {schema}")


def keep_texts(docs: DataFrame, keep: Callable[[str], bool]) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text (null reads as empty) passes ``keep``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [keep(text.as_py() or "") for text in batch.column("text")]
            yield batch.filter(pa.array(passed, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: splits rows alike at every size."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def held_out(doc_id: str, divisor: int, rest: int) -> Column:
    """True for rows kept out of training; a null id counts as a training row."""
    return F.coalesce(remainder(doc_id, divisor) == rest, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``limit`` labelled ids for which ``usable`` holds.

    Ids are taken in the order of their hash, so the sample is spread over the corpus.
    An id labelled twice takes the larger label.  The sample's ids are at most
    ``limit`` rows, which is what makes them safe to broadcast.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return texts(docs).join(F.broadcast(chosen), "doc_id")


def fit_logistic(x, y, weight_decay: float = 1e-5) -> tuple[float, float]:
    """Slope and intercept of P(y = 1 | x) by Newton's method; the base rate if only one class occurs."""
    import numpy as np

    x, y = np.asarray(x, float), np.asarray(y, float)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    w = np.array([0.0, np.log(rate / (1 - rate))])
    if len(set(y.tolist())) < 2 or np.ptp(x) == 0:
        return float(w[0]), float(w[1])
    design, prior = np.stack([x, np.ones_like(x)], 1), np.diag([weight_decay * len(y), 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + prior, design.T @ (y - p) - prior @ w)
        w = w + np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def logistic(x: float) -> float:
    import math

    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))
