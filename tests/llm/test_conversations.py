"""Repaired conversations and prefix tries against brute force, on made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from sheetwise.llm import turn_repair
from sheetwise.llm.conversation_trie import Skeleton, _walk, conversation_trie
from sheetwise.llm.digests import joined_digests
from sheetwise.llm.turn_repair import EDITS, INITIALS, MARKS, repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(marks):
    """Every edit list with up to two turns inserted in each place, by cost and then letters."""
    best = {("", ""): 0}
    for i in range(len(marks) + 1):
        for _ in range(2):
            for (made, edits), cost in list(best.items()):
                for role in "ua":
                    new = (made + role, edits + "I")
                    best[new] = min(best.get(new, 99), cost + 3)
        if i == len(marks):
            break
        role, fault = divmod(MARKS.index(marks[i]), 4)
        ahead = {}
        for (made, edits), cost in best.items():
            options = [("", "D", 4)]
            if fault >= 2:
                extra = 3 if fault == 2 else 0
                options += [("sua-"[role], "K", extra), ("u", "R", 3 + extra), ("a", "R", 3 + extra)]
            for add, edit, more in options:
                if re.fullmatch(r"s?(ua)*u?", made + add):
                    new = (made + add, edits + edit)
                    ahead[new] = min(ahead.get(new, 99), cost + more)
        best = ahead
    return min((cost, edits) for (made, edits), cost in best.items() if SOUND.fullmatch(made))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_cheapest_edits_equal_brute_force(length):
    draw = random.Random(length)
    every = list(product(MARKS, repeat=length))
    for marks in draw.sample(every, min(len(every), 150)):
        cost, edits = turn_repair._plan("".join(marks))
        assert (cost, edits.translate(str.maketrans(EDITS, INITIALS))) == cheapest("".join(marks))


def test_long_conversations_are_repaired_in_pieces(monkeypatch):
    draw = random.Random(7)
    marks = "".join(m * draw.choice([1, 1, 2, 40]) for m in draw.choices(MARKS, k=600))
    whole = turn_repair._plan(marks)
    monkeypatch.setattr(turn_repair, "RUNS_PER_PIECE", 7)
    assert turn_repair._plan(marks) == whole
    assert len(re.findall("[DKRS]", whole[1])) == len(marks)


# Made up for the test: chat turns with gaps, nulls, repeats and faults.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 4, "assistant", "cut"), (2, 5, "assistant", "Two. "),
    (3, None, "user", None), (3, None, None, "Who?"), (4, 7, "assistant", " \n"), (5, None, "tool", "x"),
    (6, -2**63, "user", "a."), (6, 2**63 - 1, "assistant", "b."), (None, 1, "user", "lost"),
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(*t, i, "extra") for i, t in enumerate(TURNS)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, id string")


def test_repaired_conversations(turns):
    found, repaired = repair(turns)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 2, 8, "KDDK"), 3: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 1, 0, 4, "D"), 6: (None, 0, 0, 0, 0, 0, "KK")}
    said = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place, r.step)):
        said[r.conv_id].append((r.role, r.text))
    assert said[1] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert said[2] == [("user", "One?"), ("assistant", "Two. ")]
    assert 4 not in said and 5 not in said
    for rows in said.values():
        assert SOUND.fullmatch("".join(role[0] for role, _ in rows))
    found, repaired = repair(turns.limit(0))
    assert found.count() == repaired.count() == 0


def test_joined_digests(spark):
    rows = [(k, i, f"é{i}") for k in (1, 2) for i in range(50)]
    got = joined_digests(spark.createDataFrame(rows[::-1], "k long, i int, t string"), "k", ["i"], "t", "\n")
    wanted = hashlib.sha256("\n".join(f"é{i}" for i in range(50)).encode()).hexdigest()
    assert {r.k: r.sha256 for r in got.collect()} == {1: wanted, 2: wanted}


def trie(paths):
    """Nodes of ``{id: turns}`` by brute force, as sorted rows."""
    members, words = defaultdict(list), lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        parents = {n[:-1] for n in below if n}
        ends = ",".join(map(str, sorted(c for c in own if paths[c] == node)))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
                    sum(n not in parents for n in below), sum((len(members[n]) - 1) * words(n) for n in below),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_brute_force(spark):
    draw = random.Random(3)
    turn = [("user", "a b c"), ("user", ""), ("assistant", "d e"), ("", "f\tg"), ("assistant", "é")]
    paths = {c: tuple(draw.choices(turn, k=draw.choice([0, 1, 2, 2, 3, 6]))) for c in range(150)}
    paths |= {c: tuple(turn) for c in range(200, 300)}  # many equal ones, over several ranges
    rows = [(c, i if i else None, r or None, t or None, 1) for c, p in paths.items() for i, (r, t) in enumerate(p)]
    rows = [r if r[1:4] != (None, None, None) else (r[0], -1, None, None, 1) for r in rows]
    rows += [(c, None, None, None, 1) for c, p in paths.items() if not p] + [(None, 1, "user", "lost", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int")
    got = conversation_trie(turns)
    assert sorted(map(tuple, got.collect()), key=str) == trie(paths)
    assert conversation_trie(turns.limit(0)).count() == 0


def test_walk_does_not_depend_on_the_skeleton():
    paths = sorted((b"".join(bytes([t]) * 16 for t in p), c) for c, p in enumerate(product(range(3), repeat=3)))
    rows = [(c, path, [1, 2, 3]) for path, c in paths]
    for splitters in ([], [rows[5][1:]], [rows[5][1:], rows[13][1:]]):
        walked = list(_walk(iter(rows), Skeleton(splitters)))
        assert sum(r[0] is None for r in walked) + len(Skeleton(splitters).parent) == 1 + 3 + 9 + 27
