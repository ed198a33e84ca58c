"""Exact n-gram Jaccard join: signature trees inside blocks that no linked pair can escape.

*Sets.*  A text is its set of hashed word shingles.  Equal sets are one set from here on.

*Blocks.*  Two linked sets of at most ``m`` shingles differ in at most ``d`` of them.  Cut
the hash range into ``d + 1`` parts: in one part at least, both hold the same shingles.  Each
set therefore announces a key for every part, and sets that share a key are in one
block.  A key stands for several shingles at once, so frequent ones don't draw unrelated
texts together.  Sets with many empty parts, which have no key, also announce the pairs of
their smallest hashes, of which linked sets share one.

*Quoted passages.*  There are more than ``d + 1`` parts, so linked sets share several keys, and
each set can spare some.  It gives up those that most sets announce, which come from passages that
many texts quote.  The rarest key that two linked sets share is never among them.

*Trees.*  In a block, sets are the leaves of a tree whose nodes hold the OR of their
token bitmaps and their range of sizes.  Two nodes are descended into together only if the
overlap that bitmaps and sizes allow could link a pair below them, and only if that
would join two components.

*Texts.*  Trees are first searched with stored bitmaps alone, which are much smaller than
texts.  Only texts that may still have a partner are moved, in the smaller blocks that this
leaves, and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from doclake.llm.common import remove_stored, store, stored, texts
from doclake.llm.components import connected_components

ODD = np.uint64(0x9E3779B97F4A7C15)
FAN = 16
MOST_BITS = 1 << 17
#: Keys that a set can give up, as a share of the shingles in which linked sets may differ.
SPARE = 0.1
#: Rows up to which the wanted texts are sent to all tasks, at about 40 bytes each; more are joined by a shuffle.
SENT_ROWS = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words; a shorter text is one shingle.

    A-Z count as lower case; words are runs of anything but ASCII white space.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(codes):
        return codes
    width = min(width, len(codes))
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total + codes[i : len(codes) - width + 1 + i])
    return np.unique(total)


@lru_cache(maxsize=4096)
def size_class(number: int, percent: int) -> tuple[int, int, int]:
    """Smallest size, number of parts and parts beyond the necessary of a class of set sizes.

    Each class reaches farther than the sizes that can link with one set, so a set's
    partners lie in its own class or the next.
    """
    low = 1 if number == 0 else next_size(size_class(number - 1, percent)[0], percent)
    largest = next_size(low, percent) - 1
    differing = 2 * largest * (100 - percent) // (100 + percent)
    if not differing:
        return low, 0, 0
    # The smallest sets have the most empty parts; more than three deviations above their mean are rare.
    spare = 0
    for _ in range(4):
        expected = (differing + 1 + spare) * exp(-(low * percent / 100) / (differing + 1 + spare))
        spare = round(expected + 3 * expected**0.5 + differing * SPARE)
    return low, differing + 1 + spare, spare


def next_size(low: int, percent: int) -> int:
    return low * 110 // percent + 1


def keys(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """What a set announces: in its own size class, and in the next if partners may lie there.

    The last bit of a key tells the two classes apart.  The numbers at 0 and 1 are how many keys with that
    last bit the set can give up.
    """
    n, number, out, spares = len(hashes), 0, [np.empty(0, np.uint64)], [0, 0]
    while size_class(number + 1, percent)[0] <= n:
        number += 1
    for scheme in (number, number + 1):
        low, parts, spare = size_class(scheme, percent)
        if not parts or n * 100 // percent < low:
            continue
        bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
        starts = np.concatenate([[0], np.searchsorted(hashes, bounds)])
        full = np.flatnonzero(np.diff(np.append(starts, n)))
        sums = np.add.reduceat(mix(hashes + ODD), starts[full])
        salt = np.uint64(scheme << 32)
        own = [mix(mix(sums) + full.astype(np.uint64) + salt)]
        # Linked sets agree in ``spare + 1`` parts or more, of which this set's empty parts have no key.
        spares[scheme % 2] = max(0, spare - (parts - len(full)))
        if parts - len(full) > spare:
            first = hashes[: n - -(-n * percent // 100) + 2]
            one, other = np.triu_indices(len(first), 1)
            own.append(mix(mix(first[one] + salt) + first[other]))
        out += [(x & ~np.uint64(1)) | np.uint64(scheme % 2) for x in own]
    return np.concatenate(out), spares


def bits_for(size: int) -> int:
    """Length of a set's bitmap, a power of two: at least two bits for each shingle, up to a limit."""
    return min(max(256, 1 << int(2 * size - 1).bit_length()), MOST_BITS)


def bitmap(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A bit for the last digits of every hash."""
    row = np.zeros(bits, bool)
    row[(hashes & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(row, bitorder="little").view(np.uint64)


def folded(signs: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows, brought to the length of the shortest by laying their parts over one another."""
    width = min(map(len, signs))
    return np.stack([np.bitwise_or.reduce(sign.reshape(-1, width), axis=0) for sign in signs])


class SignatureTree:
    """Levels of nodes over sets ordered by size; ``levels[0]`` are the sets themselves."""

    def __init__(self, signs: np.ndarray, sizes: np.ndarray) -> None:
        # Shingles that share a bit with another one of their set add to the possible overlap.
        shared = sizes - np.bitwise_count(signs).sum(1)
        self.levels = [(signs, sizes, sizes, shared)]
        while len(self.levels[-1][0]) > 1:
            signs, low, high, shared = self.levels[-1]
            at = np.arange(0, len(signs), FAN)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(signs, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(shared, at),
                )
            )

    def possible(self, level: int, a: slice, b: slice, percent: int) -> np.ndarray:
        """Which pairs of nodes may have a linked pair below them."""
        signs, low, high, shared = self.levels[level]
        common = np.bitwise_count(signs[a, None] & signs[None, b]).sum(2) + np.minimum(shared[a, None], shared[None, b])
        most = np.minimum(common, np.minimum(high[a, None], high[None, b]))
        # |A and B| * 100 >= percent * |A or B|, with the smallest union that the sizes allow.
        union = np.maximum(np.maximum(low[a, None], low[None, b]), low[a, None] + low[None, b] - most)
        return 100 * most >= percent * union


def components(signs: np.ndarray, sizes: np.ndarray, percent: int, linked: Callable[[int, int], bool]) -> np.ndarray:
    """The component of each set, as the position of one of its sets.

    ``linked`` is asked about pairs that bitmaps and sizes allow, but not inside a component that is
    already known.
    """
    order = np.argsort(sizes, kind="stable")
    tree = SignatureTree(signs[order], sizes[order])
    root = np.arange(len(sizes))
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        level, a, b = todo.pop()
        span = FAN**level
        own = root[a * span : (a + 1) * span], root[b * span : (b + 1) * span]
        if level and own[0].min() == own[0].max() == own[1].min() == own[1].max():
            continue
        if level:
            one, other = (slice(x * FAN, min((x + 1) * FAN, len(tree.levels[level - 1][0]))) for x in (a, b))
            found = np.argwhere(tree.possible(level - 1, one, other, percent)) + [one.start, other.start]
            todo += [(level - 1, i, j) for i, j in found.tolist() if i <= j and (level > 1 or i < j)]
        elif root[a] != root[b] and linked(order[a], order[b]):
            root[root == root[b]] = root[a]
    out = np.empty(len(sizes), np.int64)
    out[order] = order[root]
    return out


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set of hashes, compared exactly."""

    def linked(a: int, b: int) -> bool:
        common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        return 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common)

    sizes = np.array([len(x) for x in sets])
    return components(np.stack([bitmap(x, bits_for(sizes.max())) for x in sets]), sizes, percent, linked)


def row_hash() -> Column:
    """64 bits that rows share only if both id and text are equal; ids can repeat or be null."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``row_id``, ``n_chars``, ``n_shingles``, ``set_id``, ``signs``, ``keys`` and ``spares``.

    A task gives the last three of equal sets once.

    ``row_id`` is the ``row_hash``, and ``set_id`` a 64-bit hash of the set, null for an empty one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, rows = batch.iloc[at : at + 200], []
                for text in part["text"]:
                    hashes = shingles(text, width)
                    known = xxh3_64_intdigest(hashes.tobytes()) - 2**63 if len(hashes) else None
                    new = known is not None and known not in seen
                    seen.add(known)
                    own = (None, None, None)
                    if new:
                        announced, spares = keys(hashes, percent)
                        own = bitmap(hashes, bits_for(len(hashes))).tobytes(), announced.view(np.int64), spares
                    rows.append((len(text), len(hashes), known, *own))
                out = pd.DataFrame(rows, columns=["n_chars", "n_shingles", "set_id", "signs", "keys", "spares"], dtype=object)
                out.insert(0, "doc_id", part["doc_id"].astype("Int64").array)
                out.insert(1, "row_id", part["row_id"].array)
                yield out

    rows = texts(docs).withColumn("row_id", row_hash())
    schema = "doc_id long, row_id long, n_chars long, n_shingles long, set_id long, signs binary, keys array<long>, spares array<int>"
    return rows.mapInPandas(run, schema)


def cut(blocks: DataFrame, block_sets: int, block_chars: int) -> DataFrame:
    """The tiles ``component``, ``one``, ``two`` of every row of ``blocks``; any two rows of a block share one.

    A block over ``block_sets`` rows or ``block_chars`` characters (``n_chars``) is dealt into
    chunks of half that on average, and each two chunks make a tile.
    """
    chunks = [
        F.when(F.col(size) > most, F.ceil(2 * F.col(size) / most)).otherwise(1)
        for size, most in (("n", block_sets), ("chars", block_chars))
    ]
    sizes = blocks.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_chars").alias("chars"))
    sizes = sizes.select("component", F.least("n", F.greatest(*chunks)).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda i: (i != chunk) | (F.col("chunks") == 1))
    return (
        blocks.join(sizes, "component")
        .select(*blocks.columns, chunk.alias("chunk"), F.explode(others).alias("other"))
        .select(*blocks.columns, F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"))
    )


def rarest(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``shared`` without the most frequent keys of each set, as many as it can spare.

    ``shared`` has ``set_id``, ``key`` and ``n``, the key's frequency, ``sets`` ``set_id`` and ``spares``.
    All sets order keys alike, and of the keys that linked sets share each gives up all but one at most.
    """
    scheme = F.col("key").bitwiseAND(1).cast("int")
    place = F.row_number().over(Window.partitionBy("set_id", scheme).orderBy(F.desc("n"), "key"))
    ranked = shared.withColumn("place", place).join(sets, "set_id")
    return ranked.where(F.col("place") > F.get("spares", scheme)).drop("place", "spares", "n")


def sized_blocks(shared: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``component``: sets that keys connect through sets of similar size.

    ``shared`` has ``set_id``, ``key`` and ``n_shingles``.  Sizes are cut into bands so wide that linked
    sets lie in the same or in neighbouring ones, and every set takes part in its band and in the next.
    Without bands, a passage that many texts quote would connect most of a corpus.
    """
    band = F.floor(F.log("n_shingles") / (1.001 * log(100 / percent)))
    rows = shared.select("set_id", "key", F.explode(F.array(band, band + 1)).alias("band"))
    rows = stored(rows.withColumn("node", F.xxhash64("set_id", "band")), "bands")
    least = F.min("node").over(Window.partitionBy("key", "band")).alias("least")
    found = connected_components(rows.select("node", least).where("node != least"))
    return rows.select("set_id", "node").distinct().join(found, "node").select("set_id", "component")


def possible_links(blocks: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect at least all sets which may be linked by their bitmaps and sizes.

    ``blocks`` has ``component``, ``set_id``, ``n_shingles`` and ``signs``.
    """
    tile = ["component", "one", "two"]
    tiles = cut(blocks.withColumn("n_chars", F.octet_length("signs")), block_sets, 1 << 26)

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("set_id", ignore_index=True)
        signs = folded([np.frombuffer(x, np.uint64) for x in rows["signs"]])
        roots = components(signs, rows["n_shingles"].to_numpy(np.int64), percent, lambda a, b: True)
        return pd.DataFrame({"a": rows["set_id"], "b": rows["set_id"].to_numpy()[roots]})

    return tiles.groupBy(*tile).applyInPandas(match, "a long, b long").where("a != b")


def similar_rows(
    docs: DataFrame, width: int = 5, percent: int = 80, block_sets: int = 4096, block_chars: int = 1 << 26
) -> DataFrame:
    """``doc_id``, ``row_id``, ``n_shingles``, ``component_id`` and ``chosen`` of every text.

    Two texts link if their shingles overlap by at least ``percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``chosen`` the
    ``row_id`` of a row with it, or of any if all ids are null.  Null and blank texts link
    with nothing.  Rows that repeat, also with one id, are equal texts.  A block of
    more than ``block_sets`` different sets, or with texts of more than ``block_chars``
    characters, is cut into tiles: any two of its sets meet in one of them.
    """
    spark = docs.sparkSession
    described = store(describe(docs, width, percent), "shingle-keys")
    announced = spark.read.parquet(described)
    known = stored(announced.drop("keys", "signs", "spares"), "shingle-sets")
    filled = known.where("n_shingles > 0")
    of_key = Window.partitionBy("key")
    ends = {"least": F.min("set_id").over(of_key), "most": F.max("set_id").over(of_key), "n": F.count("*").over(of_key)}
    keyed = announced.where(F.col("keys").isNotNull()).select("set_id", F.explode("keys").alias("key"))
    shared = keyed.withColumns(ends).where("least != most").select("set_id", "key", "n").distinct()
    sets = announced.where(F.col("signs").isNotNull()).dropDuplicates(["set_id"])
    blocks = sized_blocks(rarest(shared, sets.select("set_id", "n_shingles", "spares")), percent)
    blocks = stored(blocks.join(sets.select("set_id", "n_shingles", "signs"), "set_id"), "bitmaps")
    remove_stored(spark, described)
    blocks = connected_components(possible_links(blocks, percent, block_sets)).withColumnRenamed("node", "set_id")

    # Of the row with the smallest id; the ids of a group can all be null.
    row = F.coalesce(F.min_by("row_id", "doc_id"), F.min("row_id"))
    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), row.alias("row_id"), F.max("n_chars").alias("n_chars"))
    tile = ["component", "one", "two"]
    wanted = stored(cut(blocks.join(first.drop("doc_id"), "set_id"), block_sets, block_chars).select(*tile, "set_id", "row_id"), "tiles")
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_ROWS else wanted
    asked = texts(docs).withColumn("row_id", row_hash()).join(wanted, "row_id")
    asked = asked.select(*tile, "set_id", "text").repartition(*tile).dropDuplicates([*tile, "set_id"])

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("set_id", ignore_index=True)
        roots = link([shingles(text, width) for text in rows["text"]], percent)
        return pd.DataFrame({"a": rows["set_id"], "b": rows["set_id"].to_numpy()[roots]})

    links = asked.groupBy(*tile).applyInPandas(match, "a long, b long").where("a != b")
    groups = connected_components(links)
    grouped = first.join(groups, first["set_id"] == groups["node"], "left").select(
        "set_id", "doc_id", "row_id", F.coalesce("component", "set_id").alias("component")
    )
    grouped = stored(grouped, "sets")
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"), row.alias("chosen"))
    named = grouped.join(least, "component").select("set_id", "component_id", "chosen")
    columns = ["doc_id", "row_id", "n_shingles", "component_id", "chosen"]
    alone = known.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "chosen": F.col("row_id")})
    return filled.join(named, "set_id").select(columns).union(alone.select(columns))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, block_sets: int = 4096) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every text, as in ``similar_rows``."""
    return similar_rows(docs, width, percent, block_sets).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs``, with all columns, of each group of similar texts: one with the smallest id.

    Of rows with equal id and text one stays, also if the text is blank.
    """
    rows = similar_rows(docs, width, percent).groupBy("row_id").agg(F.min("chosen").alias("chosen"), F.count("*").alias("n"))
    repeated = (F.col("row_id") == F.col("chosen")).alias("repeated")
    # Written once, as both joins must see the same choice.
    away = stored(rows.where("row_id != chosen or n > 1").select("row_id", repeated), "copies")
    single = docs.join(away, row_hash() == away["row_id"], "left_anti")
    again = docs.join(away.where("repeated"), row_hash() == away["row_id"], "left_semi")
    return single.union(again.dropDuplicates(["doc_id", "text"]))
