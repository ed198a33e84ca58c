"""Document fingerprints whose difference lists the paragraphs that two versions don't share.

A fingerprint is an invertible Bloom lookup table.  Every distinct paragraph is hashed to
a 64-bit word and added to three cells, which keep only the number and the XOR of their
words.  Subtracting two fingerprints cell by cell cancels all common paragraphs.  A cell
with one word left gives it away; taking that word out of its other cells uncovers
more, until none is left.  If the cells are too few for the differences, peeling gets
stuck and is tried again with twice as many; what resists all sizes is compared word by word.

Long texts are spread over several tables by their words' hash, so the work grows with
the length of a text.  Everything is made of column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: At the first try and after each failure: cells in each third of a table, a power of two,
#: and the lowest of the 30 bits that choose them.  The last tries use other bits, as two words
#: that meet in all three cells can't be told apart.
TRIES = ((8, 32), (16, 32), (32, 32), (64, 32), (64, 2), (128, 2))
#: Paragraphs for which there is one table.
PER_TABLE = 6
ROUNDS = 12
LOW = 0xFFFFFFFF


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def word_of(key: Column) -> Column:
    """A word: 32 bits of the paragraph's hash, under 32 bits that only this key has."""
    return F.shiftleft(F.hash(key).cast("long"), 32).bitwiseOR(key)


def paragraphs(text: str | Column, longest: int = 200, opening: int = 12) -> Column:
    """Sorted words of the distinct paragraphs.

    Lines above ``longest`` characters count as several paragraphs, and the first ``opening``
    characters of a text as one, so that versions of a short text have something in common.
    """
    parts = F.regexp_extract_all(text, F.lit(rf"\A[^\n]{{1,{opening}}}|[^\n]{{1,{longest}}}"), F.lit(0))
    keys = F.transform(parts, lambda part: word_of(F.xxhash64(part).bitwiseAND(LOW)))
    return F.array_sort(F.array_distinct(keys))


def hits(word: Column, cell: Column) -> Column:
    """Whether a word belongs to a cell: its bits under the cell's ``mask`` are the cell's ``place``."""
    return word.bitwiseAND(cell["mask"]) == cell["place"]


def sketch(words: Column, third: int, lowest: int) -> Column:
    """The cells of one table: how many words each has, and their XOR.

    A word has one cell in each third, by ten bits each from ``lowest`` on.
    """
    bits = range(lowest, lowest + 30, 10)
    cells = [f"named_struct('mask', {(third - 1) << at}L, 'place', {i << at}L)" for at in bits for i in range(third)]

    def fill(cell: Column) -> Column:
        return let(
            F.filter(words, lambda word: hits(word, cell)),
            lambda found: F.struct(
                F.size(found).alias("n"),
                F.aggregate(found, F.lit(0).cast("long"), lambda x, word: x.bitwiseXOR(word)).alias("x"),
                cell["mask"].alias("mask"),
                cell["place"].alias("place"),
            ),
        )

    return F.transform(F.expr(f"array({', '.join(cells)})"), fill)


def less(cell: Column, other: Column) -> Column:
    """A cell without the words of another."""
    return F.struct(
        (cell["n"] - other["n"]).alias("n"),
        cell["x"].bitwiseXOR(other["x"]).alias("x"),
        cell["mask"].alias("mask"),
        cell["place"].alias("place"),
    )


def peel(difference: Column) -> Column:
    """Words of the first and of the second table only, as ``first`` and ``second``; null if stuck."""
    alone = lambda c: (F.abs(c["n"]) == 1) & (c["x"] == word_of(c["x"].bitwiseAND(LOW)))
    word = lambda c: F.struct(c["n"].alias("n"), c["x"].alias("x"))

    def take_out(state: Column, pure: Column) -> Column:
        rest = F.transform(
            state["cells"], lambda cell: F.aggregate(F.filter(pure, lambda p: hits(p["x"], cell)), cell, less)
        )
        return F.struct(rest.alias("cells"), F.concat(state["found"], pure).alias("found"))

    def step(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.transform(F.filter(state["cells"], alone), word))
        return let(pure, lambda p: F.when(F.size(p) == 0, state).otherwise(take_out(state, p)))

    start = F.struct(difference.alias("cells"), F.array().cast("array<struct<n:int,x:bigint>>").alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    only = lambda found, n: F.transform(F.filter(found, lambda p: p["n"] == n), lambda p: p["x"])
    return let(
        end,
        lambda s: F.when(
            F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)),
            F.struct(only(s["found"], 1).alias("first"), only(s["found"], -1).alias("second")),
        ),
    )


def tables(words: Column, count: Column) -> Column:
    """The words dealt to ``count`` tables by equal ranges of another hash.

    Words are sorted together with a mark for the start of each range and cut at the marks, so
    the work hardly grows faster than the number of words.
    """
    entry = lambda at, mine, word: F.struct(at.alias("at"), mine.alias("mine"), word.alias("word"))
    start = lambda i: F.expr("-2147483648L") + F.floor(i.cast("double") * 2**32 / count)
    marks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: entry(start(i), F.lit(False), F.lit(0).cast("long")))
    dealt = F.transform(words, lambda word: entry(F.hash(word).cast("long"), F.lit(True), word))

    def parts(rows: Column) -> Column:
        places = F.filter(F.transform(rows, lambda row, i: F.when(~row["mine"], i + 1)), lambda i: i.isNotNull())

        def part(places: Column) -> Column:
            end = lambda j: F.coalesce(F.get(places, j + 1), F.size(rows) + 1)
            return F.transform(
                places, lambda at, j: F.transform(F.slice(rows, at + 1, end(j) - at - 1), lambda row: row["word"])
            )

        return let(places, part)

    return let(F.array_sort(F.concat(marks, dealt)), parts)


def table_count(*words: Column) -> Column:
    sizes = [F.size(x) for x in words]
    return F.greatest(F.lit(1), F.ceil((F.greatest(*sizes) if len(sizes) > 1 else sizes[0]) / PER_TABLE)).cast("int")


def fingerprint(words: Column) -> Column:
    """The tables of a text's ``paragraphs`` as text: count and XOR of every cell.

    Equal texts have equal fingerprints; a text without a paragraph has empty cells.
    """
    cell = lambda c: F.concat(c["n"].cast("string"), F.lit(":"), F.hex(c["x"]))
    one = lambda part: F.array_join(F.transform(sketch(part, *TRIES[0]), cell), " ")
    return F.array_join(F.transform(tables(words, table_count(words)), one), "\n")


def differences(first: Column, second: Column) -> Column:
    """For each table of two texts' ``paragraphs``, the words that only one of them has."""

    def tries(a: Column, b: Column) -> Column:
        exact = F.struct(F.array_except(a, b).alias("first"), F.array_except(b, a).alias("second"))
        return F.coalesce(*[peel(F.zip_with(sketch(a, *n), sketch(b, *n), less)) for n in TRIES], exact)

    return let(
        table_count(first, second), lambda count: F.zip_with(tables(first, count), tables(second, count), tries)
    )


def likeness(first: Column, second: Column) -> Column:
    """Common share of two texts' distinct paragraphs, 0 to 1, from their fingerprints' difference.

    1 if neither has any.
    """

    def share(found: Column) -> Column:
        total = lambda side: F.aggregate(found, F.lit(0), lambda n, t: n + F.size(t[side]))
        common = F.size(first) - total("first")
        union = F.size(first) + total("second")
        return F.when(union == 0, 1.0).otherwise(common / union)

    return let(differences(first, second), share)
