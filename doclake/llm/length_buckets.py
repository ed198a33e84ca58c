"""Sequences of power-of-two lengths, each from one document, in buckets of equal length.

A document's token count is a sum of different powers of two and, above ``capacity``, of
full sequences.  Cutting it there gives pieces that need no padding, and every piece is a
sequence of its own, so no attention crosses documents.  A training batch takes its
sequences from one bucket: they are equally long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from doclake.llm.bpe import TaskEncoder
from doclake.llm.common import texts

SEQUENCES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def binary_pieces(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of each piece of ``tokens`` tokens, longest first."""
    start = 0
    while start < tokens:
        length = min(capacity, 1 << ((tokens - start).bit_length() - 1))
        yield start, length
        start += length


def sequences(docs: DataFrame, spec: str, capacity: int, end_id: int) -> DataFrame:
    """The sequences of every text, with their token ids as little-endian unsigned 32-bit integers.

    ``end_id`` follows the ids of each text; null and empty texts consist of it alone.  Rows
    that repeat are cut each, and a null ``doc_id`` stays null.  ``sequence_id`` is unique: the
    exponent of the length stands in front, then the task, then a number that the task gives.  So
    the ids of a bucket form one range.  ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    coder, end = TaskEncoder(spec, by_library=True), end_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, given = TaskContext.get().partitionId() << 32, Counter()
        columns = [column.split()[0] for column in SEQUENCES.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in zip(batch["doc_id"].astype("Int64")[at : at + 500], batch["text"][at : at + 500]):
                    ids = coder.found.encode(text) + end
                    tokens = len(ids) // 4
                    for start, length in binary_pieces(tokens, capacity):
                        number = (length.bit_length() - 1 << 56) + task + given[length]
                        given[length] += 1
                        rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens, number, 0))
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return texts(docs).mapInPandas(run, SEQUENCES)


def write_buckets(cut: DataFrame, folder: str) -> None:
    """Write the result of ``sequences`` with one folder for each length."""
    cut.write.partitionBy("length").parquet(folder)
