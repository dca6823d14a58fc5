"""Operators on conversations, against plain Python versions. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from orderlens.llm import conversation_repair, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, audit int"


def cheapest_by_trying(turns: str) -> tuple[int, str]:
    """The first complete repair when all partial ones are taken up by cost, then by their edits."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles) in seen:
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, roles))
            if turns[at] != "x":
                extra = 3 if turns[at] in "SUA_" else 0
                heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, roles + turns[at].lower()))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 3 + extra, audit + "R", at + 1, roles + role))


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    assert conversation_repair.cheapest_repair("") == (0, "")
    for _ in range(400):
        turns = "".join(rng.choice("suaSUAx-_") for _ in range(rng.randrange(1, 6)))
        assert conversation_repair.cheapest_repair(turns) == cheapest_by_trying(turns), turns


def test_long_conversations_are_repaired_too():
    cost, audit = conversation_repair.cheapest_repair("ua" * 50_000 + "x" * 1_000 + "u")
    assert (cost, audit[:2], audit[-1001:]) == (4_003, "KK", "D" * 999 + "KI")


def test_repaired_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there!"), (1, 2, "user", "Hello there!"),
            (1, 3, "assistant", " \n"), (1, 5, "assistant", "Hi, how can I"), (2, None, None, None), (2, 1, "user", "A?"),
            (2, 1, "assistant", "B."), (3, 7, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*row, "clash", 9) for row in rows], TURNS).repartition(5)
    report = {r["conv_id"]: r.asDict() for r in conversation_repair.repair_report(turns).collect()}
    assert report[1] == {
        "conv_id": 1, "gaps": 1, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 11, "audit": "KKDDK",
        "repaired_sha256": hashlib.sha256(b"system:Be kind.\nuser:Hello there!\nassistant:Hi, how can I").hexdigest()}
    # Equal turn numbers are ordered by role, so the answer comes first and is preceded by an inserted question.
    assert (report[2]["blank"], report[2]["gaps"], report[2]["audit"]) == (1, 0, "DIKKI")
    assert (report[3]["cost"], report[3]["audit"]) == (3, "IK")
    repaired = defaultdict(list)
    for r in conversation_repair.repair(turns).orderBy("conv_id", "turn").collect():
        repaired[r["conv_id"]].append((r["edit"], r["role"], r["text"]))
    assert repaired[3] == [("I", "user", ""), ("K", "assistant", "Alone.")]
    assert [r for _, r, _ in repaired[2]] == ["user", "assistant", "user", "assistant"]
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0


def plain_tree(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(turns[:-1] for turns in members if turns)
    leaves, saved = Counter(), Counter()
    for turns, inside in members.items():
        for depth in range(len(turns) + 1):
            leaves[turns[:depth]] += children[turns] == 0
            saved[turns[:depth]] += (len(inside) - 1) * len(turns[-1][1]) if turns else 0
    return sorted((min(inside), len(turns), min(members[turns[:-1]]) if turns else -1, len(inside), children[turns],
                   leaves[turns], saved[turns]) for turns, inside in members.items())


@pytest.mark.parametrize("longest", [0, 1, 2, 9, 33])
def test_trie(spark, longest):
    rng = random.Random(longest)
    conversations = {i: tuple((rng.choice(["user", ""]), rng.choice(["yes", "no", "é" * 5])) for _ in range(rng.randrange(longest + 1)))
                     for i in range(60)}
    for i in range(20, 40):  # a third are copies with an end of their own
        conversations[i] = conversations[0] + conversations[i][:1]
    rows = [(c, i or None, role or None, text, "clash", 9) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    named = prefix_trie.sequences(spark.createDataFrame(rows, TURNS), ids)
    found = prefix_trie.prefix_trie(named).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in found) == plain_tree(conversations)


def test_trie_of_an_empty_table(spark):
    assert prefix_trie.prefix_trie(prefix_trie.sequences(spark.createDataFrame([], TURNS))).count() == 0


def test_digests_of_id_lists(spark):
    numbers = random.Random(2).sample(range(-5_000, 50_000), 6_000)
    rows = [(b"a" if i % 3 else b"b", n) for i, n in enumerate(numbers)]
    found = prefix_trie.joined_ids_sha256(spark.createDataFrame(rows, "node binary, id long"), "node", "id")
    assert {bytes(r["node"]): r["sha256"] for r in found.collect()} == {
        key: hashlib.sha256(",".join(map(str, sorted(n for k, n in rows if k == key))).encode()).hexdigest() for key in (b"a", b"b")}
