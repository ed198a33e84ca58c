"""Best-fit packing of token pieces into sequences, with a bound that certifies it.

Pieces are dealt to groups of bounded size, and each group packs its own by best-fit
decreasing.  Dual-feasible functions give the least number of sequences that any packing
of the group needs.  A group that reaches this bound is done.  One that misses it
keeps its full sequences; the others go, whole, to new groups with those of other
partitions, are taken apart and packed again, for as long as this saves sequences.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.bpe import encode
from doclake.llm.common import stored

PLACED = "sequence_id long, offset long, open boolean"


def cut(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document's ids with ``end_id`` behind.

    ``encoded`` has ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.  Every
    document has at least the piece with its end token; all its pieces but the last are full.
    """
    size = 4 * capacity
    last = F.floor((F.octet_length("ids") - 1) / size).cast("int")
    return (
        encoded.select("doc_id", F.concat("ids", F.lit(end_id.to_bytes(4, "little"))).alias("ids"))
        .select("doc_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
        .select("doc_id", "piece", F.substring("ids", F.col("piece") * size + 1, F.lit(size)).alias("part"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.octet_length("part") / 4).cast("long").alias("length"),
            F.crc32("part").alias("ids_crc32"),
        )
    )


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    A dual-feasible function maps sizes so that whatever fits together still does; the
    mapped total over the capacity is then a bound.  Two families are tried at every
    threshold up to half of the capacity: long pieces count as whole sequences and short
    ones as nothing, or sizes are rounded to multiples of the threshold, down for
    short pieces and up for long ones.
    """
    sizes, times = np.unique(np.asarray(lengths, np.int64), return_counts=True)
    if not len(sizes):
        return 0
    best = -(-int(sizes @ times) // capacity)
    for least in np.unique(sizes[2 * sizes <= capacity]):
        whole = np.where(sizes > capacity - least, capacity, np.where(sizes < least, 0, sizes))
        best = max(best, -(-int(whole @ times) // capacity))
        units = capacity // least
        steps = np.where(2 * sizes > capacity, 2 * (units - (capacity - sizes) // least), 2 * (sizes // least))
        steps[2 * sizes == capacity] = units
        best = max(best, -(-int(steps @ times) // (2 * units)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: sequence and offset of every length.

    The free places of open sequences are bits of one number, so the tightest place that
    is large enough is one shift away.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    places, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = places >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                places ^= 1 << room
        else:
            room, at, made = capacity, made, made + 1
        bins[i], offsets[i] = at, capacity - room
        if room > size:
            free[room - size].append(at)
            places |= 1 << (room - size)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, group_rows: int = 20_000, rounds: int = 3) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the gapless ``offset`` of each in its sequence.

    ``length`` must lie between 1 and ``capacity``; other columns are carried along.  A
    group takes about ``group_rows`` pieces, whatever the size of the table.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", " + PLACED

    def placing(turn: int):
        def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            order = ["length", *[c for c in columns if c != "length"]]
            rows = rows.drop(columns="group").sort_values(order, ascending=False, ignore_index=True)
            lengths = rows["length"].to_numpy(np.int64)
            bins, offsets = best_fit(lengths, capacity)
            made = int(bins.max()) + 1
            if turn and made >= rows["sequence_id"].nunique():  # nothing saved: leave them as they were
                return rows.assign(open=False)
            gap = made > least_sequences(lengths, capacity)
            ids = (turn << 58) + (int(key[0]) << 24) + bins
            filled = np.bincount(bins, weights=lengths)
            return rows.assign(sequence_id=ids, offset=offsets, open=gap & (filled[bins] < capacity))

        return place

    nothing = {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "open": F.lit(True)}
    done, left = [], pieces.withColumns(nothing)
    count = pieces.count()
    for turn in range(rounds):
        groups = max(1, -(-count // group_rows))
        by = F.xxhash64(*(columns if turn == 0 else ["sequence_id"]))
        dealt = left.withColumn("group", F.pmod(by, F.lit(groups)))
        placed = stored(dealt.groupBy("group").applyInPandas(placing(turn), schema), "packed")
        done.append(placed.where(~F.col("open")))
        left = placed.where("open")
        count = left.count()
        if not count or groups == 1:
            break
    return reduce(DataFrame.unionByName, [*done, left]).drop("open")


def pack_documents(docs: DataFrame, spec: str, capacity: int, end_id: int) -> DataFrame:
    """Encode, cut and pack every text; null and empty ones consist of their end token."""
    return pack(stored(cut(encode(docs, spec, by_library=True), capacity, end_id), "pieces"), capacity)
