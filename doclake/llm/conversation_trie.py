"""The tree of shared beginnings of conversations that are spliced from stored ones.

A splice says: the first ``head`` turns of ``base_id``, then the own turns of ``conv_id``
behind its first ``head``.  Spliced conversations are never written out.  Every stored
turn knows the fingerprint of what stands before and behind it, and a fingerprint is a
polynomial, so that of two joined runs follows from theirs:

    print(ab) = print(a) + base ** length(a) * print(b)

The beginnings of all splices are then rows of a few numbers.  Equal ones form a node.
Equal fingerprints are trusted only after the stored turns that they refer to were
compared; should two different turns share one, everything is done again with others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from doclake.llm.common import stored

#: Fingerprints are numbers below this prime, one for each base.
PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_664_525, 214_013)
LANES = range(len(BASES))
#: Turns after which the running totals of a conversation are taken on by another group.
STRETCH = 1000


def power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, by squaring; the exponent may be negative."""
    exponent = F.pmod(exponent.cast("long"), F.lit(PRIME - 1))
    return F.aggregate(
        F.sequence(F.lit(30), F.lit(0)),
        F.lit(1).cast("long"),
        lambda made, bit: made * made % PRIME * F.when(F.bit_get(exponent, bit) == 1, base).otherwise(1) % PRIME,
    )


def running_totals(rows: DataFrame, key: str, place: str, columns: dict[str, str]) -> DataFrame:
    """Adds, for each of ``columns``, its total over the rows of ``key`` up to this ``place``.

    Places are counted from 0.  A key is summed in stretches, whose totals are summed in turn,
    so no task gets all rows of a very long one.
    """
    rows = rows.withColumn("stretch", F.floor(F.col(place) / STRETCH))
    inside = Window.partitionBy(key, "stretch").orderBy(place)
    before = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "stretch").agg(*[F.sum(c).alias(f"{c}_before") for c in columns])
    totals = totals.select(key, "stretch", *[F.sum(f"{c}_before").over(before).alias(f"{c}_before") for c in columns])
    own = rows.withColumns({name: F.sum(c).over(inside) for c, name in columns.items()})
    joined = own.join(totals.where("stretch > 0"), [key, "stretch"], "left")
    taken = {name: F.col(name) + F.coalesce(f"{c}_before", F.lit(0)) for c, name in columns.items()}
    return joined.withColumns(taken).drop("stretch", *[f"{c}_before" for c in columns])


def cleaned(turns: DataFrame) -> DataFrame:
    """The turns that belong to a conversation; a null role or text is an empty one."""
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )


def codes(seed: int) -> list[Column]:
    """Numbers below the prime that stand for a turn's role and text."""
    return [F.pmod(F.xxhash64(F.lit(seed + lane), "role", "text"), F.lit(PRIME)).alias(f"code{lane}") for lane in LANES]


def numbered(turns: DataFrame, seed: int) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``bytes`` and codes of every turn.

    Texts move once, to be sorted.  Ranges of rows are dealt out, so a conversation with
    very many turns is spread over tasks.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    row = F.monotonically_increasing_id()  # without gaps in a task, whose number stands above bit 33
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("conv_id", row.alias("row"), F.octet_length("text").cast("long").alias("bytes"), *codes(seed))
    placed = stored(placed.withColumn("task", F.shiftright("row", 33)), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    parts = parts.select("conv_id", "task", shift.alias("shift"))
    return placed.join(parts, ["conv_id", "task"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("place"), "bytes", *[f"code{lane}" for lane in LANES]
    )


def codes_differ(turns: DataFrame, seed: int) -> bool:
    """True if two stored turns have the same codes but another role or text."""
    both = F.struct("role", "text")
    ends = turns.groupBy(*codes(seed)).agg(F.min(both).alias("a"), F.max(both).alias("b"))  # copies meet before the shuffle
    return not ends.where("a != b").isEmpty()


def fingerprinted(turns: DataFrame) -> DataFrame:
    """Adds the fingerprints of each conversation ``before`` and ``after`` every turn, one for each lane."""
    terms = {f"term{lane}": F.col(f"code{lane}") * power(BASES[lane], F.col("place")) % PRIME for lane in LANES}
    turns = running_totals(turns.withColumns(terms), "conv_id", "place", {f"term{lane}": f"after{lane}" for lane in LANES})
    return turns.select(
        "conv_id",
        "place",
        "bytes",
        *[F.pmod(F.col(f"after{lane}") - F.col(f"term{lane}"), F.lit(PRIME)).alias(f"before{lane}") for lane in LANES],
        *[F.pmod(f"after{lane}", F.lit(PRIME)).alias(f"after{lane}") for lane in LANES],
    )


def beginnings(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """Every beginning of every splice: ``conv_id``, ``depth``, ``length`` of the whole, ``bytes`` of its
    last turn, its fingerprint ``p0``... and the one without that turn, ``q0``...
    """
    after, before = ([f"{side}{lane}" for lane in LANES] for side in ("after", "before"))
    stored_turns = turns.withColumnRenamed("conv_id", "stored_id")
    heads = splices.join(stored_turns, (F.col("base_id") == F.col("stored_id")) & (F.col("place") < F.col("head")))
    owns = splices.join(stored_turns, (F.col("conv_id") == F.col("stored_id")) & (F.col("place") >= F.col("head")))

    # Where a splice is joined: what stands in front, and what the own turns had in front of them.
    front = heads.groupBy("conv_id").agg(F.count("*").alias("n_head"), *[F.max_by(c, "place").alias(f"front_{c}") for c in after])
    cut = owns.groupBy("conv_id").agg(F.count("*").alias("n_own"), *[F.min_by(c, "place").alias(f"cut_{c}") for c in before])
    seams = splices.join(front, "conv_id", "left").join(cut, "conv_id", "left").na.fill(0)
    moved = F.col("n_head") - F.col("head")
    seams = seams.withColumns({f"shift{lane}": power(BASES[lane], moved) for lane in LANES} | {"length": F.col("n_head") + F.col("n_own")})
    seams = stored(seams, "seams")

    def behind(side: str, lane: int) -> Column:
        own = F.pmod(F.col(f"{side}{lane}") - F.col(f"cut_before{lane}"), F.lit(PRIME))
        return (F.col(f"front_after{lane}") + own * F.col(f"shift{lane}")) % PRIME

    def rows(found: DataFrame, depth: Column, size: Column, print_of) -> DataFrame:
        prints = [print_of(side, lane).cast("long").alias(f"{name}{lane}") for side, name in (("after", "p"), ("before", "q")) for lane in LANES]
        return found.select("conv_id", depth.cast("long").alias("depth"), "length", size.alias("bytes"), *prints)

    own_turns = stored_turns.join(seams, (F.col("conv_id") == F.col("stored_id")) & (F.col("place") >= F.col("head")))
    head_turns = heads.join(seams.select("conv_id", "length"), "conv_id")
    roots = rows(seams, F.lit(0), F.lit(0).cast("long"), lambda side, lane: F.lit(0))
    return (
        rows(head_turns, F.col("place") + 1, F.col("bytes"), lambda side, lane: F.col(f"{side}{lane}"))
        .union(rows(own_turns, moved + F.col("place") + 1, F.col("bytes"), behind))
        .union(roots)
    )


def id_digests(rows: DataFrame, node: list[str]) -> DataFrame:
    """SHA-256 of the comma-joined ascending ``conv_id`` of each node.

    Tasks first join ranges of ids, and the digest then runs over these pieces in order, so a
    node at which very many conversations end needs no more memory than another.
    """
    schema = ", ".join(f"{c} long" for c in node)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby(node, sort=False)["conv_id"]
            yield groups.agg(first="min", ids=lambda ids: ",".join(map(str, ids))).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state, columns = None, sha256(), [*node, "ends_sha256"]
        for batch in batches:
            done = []
            for *now, _, ids in batch.itertuples(index=False):
                if now == key:
                    state.update(b",")
                else:
                    done += [(*key, state.hexdigest())] if key else []
                    key, state = now, sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=columns)
        if key:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=columns)

    order = [*node, "conv_id"]
    pieces = rows.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInPandas(join, f"{schema}, first long, ids string")
    return pieces.repartition(*node).sortWithinPartitions(*node, "first").mapInPandas(digest, f"{schema}, ends_sha256 string")


def prefix_trie(turns: DataFrame, splices: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (node) of the spliced conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn`` (null first),
    then by role and text, and rows that repeat are turns that repeat.  ``splices`` has
    ``conv_id``, ``base_id`` and ``head``, all not null; without it conversations are taken as they are.
    A base without turns gives none, and a splice may have no turns at all.  Of several splices with one
    ``conv_id`` that of the smallest ``base_id`` and ``head`` counts.  Rows without ``conv_id`` and other columns are ignored;
    without splices there are no nodes.

    Nodes have ``conv_id`` (the smallest of their members), ``depth``, the ``conv_id`` of their parent,
    ``n_convs`` members, ``n_children``, and over their subtree ``n_leaves`` and ``saved_tokens``: the bytes of
    last turns that members share with another one.  ``ends_sha256`` digests the ids that end there.
    """
    turns = cleaned(turns)
    if splices is None:
        splices = turns.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head"))
    one = F.min(F.struct(*[F.col(c).cast("long").alias(c) for c in ("base_id", "head")])).alias("one")
    splices = stored(splices.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(one).select("conv_id", "one.*"), "splices")
    prints, parents = ([f"{name}{lane}" for lane in LANES] for name in "pq")
    node = ["depth", *prints]
    for seed in count(step=len(BASES)):
        if codes_differ(turns, seed):
            continue
        members = stored(beginnings(stored(fingerprinted(numbered(turns, seed)), "prints"), splices), "beginnings")
        nodes = members.groupBy(node).agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.min("bytes").alias("bytes"),
            *[F.min(q).alias(q) for q in parents],
            *[F.max(q).alias(f"{q}_too") for q in parents],
        )
        nodes = stored(nodes, "nodes")
        if nodes.where(" or ".join(f"{q} != {q}_too" for q in parents)).isEmpty():
            break

    up = [(F.col("depth") - 1).alias("depth"), *[F.col(q).alias(p) for p, q in zip(prints, parents)]]
    children = nodes.where("depth > 0").groupBy(up).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, node, "left").na.fill(0, ["n_children"]), "tree")
    # A node's figures go to its smallest member.  Summed from the end of every conversation and then
    # over the members of a node, they give the totals of its subtree, however deep that is.
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    figures = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), saved.alias("saved"))
    carried = members.join(figures, ["conv_id", "depth"], "left").na.fill(0, ["leaf", "saved"])
    carried = carried.withColumn("from_end", F.col("length") - F.col("depth"))
    carried = running_totals(carried, "conv_id", "from_end", {"leaf": "leaves", "saved": "savings"})
    below = carried.groupBy(node).agg(F.sum("leaves").alias("n_leaves"), F.sum("savings").alias("saved_tokens"))
    ends = id_digests(members.where("depth = length"), node)
    above = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(p).alias(q) for p, q in zip(prints, parents)], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, node)
        .join(ends, node, "left")
        .join(above, ["depth", *parents], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )
