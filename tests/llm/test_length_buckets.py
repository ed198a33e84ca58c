"""Power-of-two sequences against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from doclake.llm import length_buckets, queries

#: Odd rows: nulls, blanks, repeats, other scripts, a very long text; ``start`` clashes with a result.
ROWS = [
    (1, None, 5),
    (2, "", None),
    (3, "one two three", 5),
    (3, "one two three", 5),
    (None, "no id here", 5),
    (4, "日本語 текст 🙂\n\nñandú", 5),
    (5, "word " * 30_000, 5),
]


def test_pieces_cover_every_length():
    for capacity in (1, 8):
        for tokens in range(1, 70):
            pieces = list(length_buckets.binary_pieces(tokens, capacity))
            assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
            assert sum(n for _, n in pieces) == tokens
            short = [n for _, n in pieces if n < capacity]
            assert all(n & (n - 1) == 0 and n <= capacity for _, n in pieces) and len(short) == len(set(short))


def test_sequences_hold_every_id_once(spark, workdir):
    spec = queries.tokenizer_spec()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    library.no_truncation()
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, start long").repartition(3)
    cut = length_buckets.sequences(docs, spec, 64, 2)
    length_buckets.write_buckets(cut, f"{workdir}/buckets")
    rows = spark.read.parquet(f"{workdir}/buckets").toPandas()
    assert rows["sequence_id"].is_unique and (rows["offset"] == 0).all()
    ranges = rows.groupby("length")["sequence_id"].agg(["min", "max"]).sort_index()
    assert (ranges["max"].to_numpy()[:-1] < ranges["min"].to_numpy()[1:]).all()
    for doc_id, text, _ in ROWS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = rows[rows["doc_id"].isna() if doc_id is None else rows["doc_id"] == doc_id].sort_values(["start", "sequence_id"])
        own = own.drop_duplicates("start")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert (own["doc_tokens"] == len(ids)).all()
    assert rows[rows["doc_id"] == 3].groupby("start").size().eq(2).all()


def test_empty_table_and_wrong_capacity(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert length_buckets.sequences(docs, queries.tokenizer_spec(), 64, 2).collect() == []
    with pytest.raises(ValueError):
        length_buckets.sequences(docs, "", 100, 2)
