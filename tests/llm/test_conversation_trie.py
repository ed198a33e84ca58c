"""The tree of shared beginnings against one that is built from whole texts."""

import hashlib
import random
from collections import defaultdict

import pytest

from doclake.llm import conversation_trie as C

TURNS = "conv_id long, turn long, role string, text string, depth string, p0 long"
SPLICES = "conv_id long, base_id long, head int"


def plainly(turns, splices):
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(role, text) for *_, role, text in sorted(rows)] for c, rows in own.items()}
    whole = {c: own.get(base, [])[:head] + own.get(c, [])[head:] for c, base, head in splices}
    members = defaultdict(list)
    for c, rows in sorted(whole.items()):
        for depth in range(len(rows) + 1):
            members[tuple(rows[:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = set()
    for node in sorted(members, key=len, reverse=True):
        todo, leaves, saved = [node], 0, 0
        while todo:
            now = todo.pop()
            todo += children[now]
            leaves += not children[now]
            saved += (len(members[now]) - 1) * len(now[-1][1].encode()) if now else 0
        ends = ",".join(str(c) for c in members[node] if len(whole[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves, saved, digest))
    return out


def made_up_turns(chance, conversations):
    """Few different texts, so that beginnings repeat; null, equal and missing turns."""
    rows = []
    for c in range(0, 3 * conversations, 3):
        for turn in range(chance.choice([0, 1, 2, 5, 12])):
            role, text = chance.choice(["user", "assistant", None]), chance.choice(["", None, "ä", "no", "yes, sure"])
            rows.append((c, chance.choice([turn, turn, turn, None]), role, text, "x", 1))
    return [*rows, *rows[:9], (None, 1, "user", "nobody's", None, None)]


@pytest.mark.parametrize("stretch", [1000, 3])
def test_tree_equals_one_of_whole_texts(spark, monkeypatch, stretch):
    monkeypatch.setattr(C, "STRETCH", stretch)
    chance = random.Random(stretch)
    turns = made_up_turns(chance, 60)
    splices = [(c, chance.choice([0, 3, 9, 1000, c]), chance.randrange(9)) for c in range(0, 200)]
    found = C.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(splices, SPLICES))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plainly(turns, splices)


def test_conversations_as_they_are(spark):
    turns = made_up_turns(random.Random(5), 40)
    got = {tuple(r) for r in C.prefix_trie(spark.createDataFrame(turns, TURNS)).collect()}
    assert got == plainly(turns, [(c, c, 0) for c in {t[0] for t in turns} if c is not None])
    assert C.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_one_long_conversation_that_others_repeat(spark):
    turns = [(c, i, "user", f"turn {i}", None, None) for c in (1, 2) for i in range(2500)] + [(3, 0, "user", "turn 0", None, None)]
    rows = {r.depth: r for r in C.prefix_trie(spark.createDataFrame(turns, TURNS)).collect()}
    size = sum(len(f"turn {i}") for i in range(2500))
    assert len(rows) == 2501 and rows[0].saved_tokens == size + len("turn 0") and rows[2500].n_convs == 2
    assert rows[2500].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()


def test_turns_that_share_a_code_start_it_again(spark, monkeypatch):
    """With made-up codes that the first seed gives to all texts alike."""
    codes, seeds = C.codes, []

    def alike(seed):
        seeds.append(seed)
        return codes(seed) if seed else [C.F.lit(7).cast("long").alias(f"code{lane}") for lane in C.LANES]

    monkeypatch.setattr(C, "codes", alike)
    turns = [(1, 0, "user", "a", None, None), (2, 0, "user", "b", None, None)]
    got = {tuple(r) for r in C.prefix_trie(spark.createDataFrame(turns, TURNS)).collect()}
    assert got == plainly(turns, [(1, 1, 0), (2, 2, 0)]) and max(seeds) > 0
