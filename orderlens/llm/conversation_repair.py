"""Finding and repairing faults in the structure of conversations.

A conversation should be an optional system turn and then pairs of a user and
an assistant turn. Blank turns, turns that repeat an earlier one and texts that
break off are faults, as are roles out of turn. The cheapest repair keeps (K),
deletes (D) and relabels (R) turns and inserts (I) empty ones; among repairs of
equal cost, the one whose edits spell the ASCII-least word wins.

The repair is found by depth-first branch and bound: an explicit stack of
partial repairs, a lower bound of what the remaining turns cost, the best repair
so far, and a table of the least cost at which each (turn, last role) was
reached. The bounds are tight, so a repair takes time in proportion to the
conversation's length.

Turns are put in order by ``turn`` (nulls first), equal ones by role and text.
Null roles and texts count as empty, and a null ``conv_id`` is a conversation of
its own. Repeated rows are repeated turns. Columns other than ``conv_id``,
``turn``, ``role`` and ``text`` are ignored. An empty table has no results.

Each conversation's turns reach a task twice, first without their texts to plan
the repair, then with them to carry it out. So a task holds some bytes per turn
of one conversation and never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
ENDINGS = (".", "!", "?")
DELETE, RELABEL, INSERT, TRUNCATED = 4, 3, 3, 3  # costs

# Which role may follow: nothing, a system, a user or an assistant turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
MAY_KEEP = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
ROLES = {"u": "user", "a": "assistant"}
# Turns as single characters: role initials, in capitals if the text breaks off; x must be deleted.
MUST_DELETE, NO_ROLE = "x", "-"

Edit = tuple[str, str, int, int]  # letter, last role afterwards, cost, turns used


def edits(turn: str | None, last: str) -> list[Edit]:
    """What can be done next after a ``last`` role, by letter; ``turn`` is None at the end."""
    found = [("I", NEXT[last], INSERT, 0)]
    if turn is None:
        return found
    found.insert(0, ("D", last, DELETE, 1))
    if turn != MUST_DELETE:
        role, extra = turn.lower(), TRUNCATED if turn.isupper() or turn == "_" else 0
        if (last, role) in MAY_KEEP:
            found.append(("K", role, extra, 1))
        found.append(("R", NEXT[last], RELABEL + extra, 1))
    return found


@lru_cache(maxsize=None)
def _moves(turn: str | None) -> dict[str, list[Edit]]:
    return {last: edits(turn, last) for last in NEXT}


def suffix_bounds(turns: str) -> list[dict[str, int]]:
    """The least cost from each turn on, by the last role before it."""
    bounds = [{last: 0 if last in ("", "a") else inf for last in NEXT}]
    for turn in chain([None], reversed(turns)):
        after = bounds[-1]
        here = dict(after) if turn is None else {
            last: min(cost + after[role] for _, role, cost, used in moves if used) for last, moves in _moves(turn).items()}
        for _ in range(2):  # two inserted turns are enough to reach any role
            here = {last: min(cost, INSERT + here[NEXT[last]]) for last, cost in here.items()}
        if turn is None:
            bounds[0] = here
        else:
            bounds.append(here)
    return bounds[::-1]


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The cost and the edits of the best repair of a conversation."""
    return _remembered_search(turns) if len(turns) < 50 else _search(turns)


def _search(turns: str) -> tuple[int, str]:
    bounds = suffix_bounds(turns)
    best_cost, best_path = inf, None
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, "", 0, None)]
    while stack:
        at, last, cost, path = stack.pop()
        # Partial repairs of equal promise come off the stack in ASCII order, so later ones must be cheaper.
        if cost + bounds[at][last] >= best_cost or reached.get((at, last), inf) <= cost:
            continue
        reached[at, last] = cost
        if at == len(turns) and last in ("", "a"):
            best_cost, best_path = cost, path
            continue
        moves = [(cost + price + bounds[at + used][role], letter, (at + used, role, cost + price, (letter, path)))
                 for letter, role, price, used in _moves(turns[at] if at < len(turns) else None)[last]]
        stack.extend(move for _, _, move in sorted(moves, key=lambda m: m[:2], reverse=True))
    letters = []
    while best_path:
        letter, best_path = best_path
        letters.append(letter)
    return best_cost, "".join(reversed(letters))


_remembered_search = lru_cache(maxsize=20_000)(_search)


def repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that the repair keeps, relabels or inserts."""
    last = ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[NEXT[last]]
        last = role[0]
        yield letter, role, text


def _examine(turns: Iterable[dict]) -> dict:
    """Counts of faults and the cheapest repair, from turns without their texts."""
    found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    seen, classes, before = set(), [], None
    first = last = None
    distinct = 0
    for turn in turns:
        initial, fault = turn["initial"], turn["fault"]
        if fault != "blank" and turn["digest"] in seen:
            fault = "duplicate"
        seen.add(turn["digest"])
        if fault:
            found[fault] += 1
        role = initial if initial in ("s", "u", "a") else NO_ROLE
        classes.append(MUST_DELETE if fault in ("blank", "duplicate") else
                       role if not fault else "_" if role == NO_ROLE else role.upper())
        if before is not None and before + initial not in ("su", "ua", "au"):
            found["illegal"] += 1
        before = initial
        if turn["turn"] is not None and turn["turn"] != last:
            last = turn["turn"]
            first = last if first is None else first
            distinct += 1
    if distinct:
        found["gaps"] = last - first + 1 - distinct
    found["cost"], found["audit"] = cheapest_repair("".join(classes))
    return found


def _twice(turns: DataFrame) -> DataFrame:
    """Every turn without its text and again with it, all of a conversation together and in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.rtrim(text, F.lit(WHITE))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(24)).alias("start"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.left(role, F.lit(1)).alias("initial"),
        F.when(written == "", "blank").when(~F.right(written, F.lit(1)).isin(*ENDINGS), "truncated").alias("fault"),
        F.explode(F.array(F.lit(None).cast("string"), text)).alias("text"))
    return (rows.withColumn("full", F.col("text").isNotNull()).repartition("conv_id")
            .sortWithinPartitions("conv_id", "full", "turn", "role", "start", "digest"))


def _each_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, dict, Iterator]]:
    """(conv_id, findings, repaired turns) of every conversation; take the turns before going on."""
    rows = (row for batch in batches for piece in range(0, batch.num_rows, 500)
            for row in batch.slice(piece, 500).to_pylist())
    for conv_id, turns in groupby(rows, key=lambda row: row["conv_id"]):
        parts = groupby(turns, key=lambda row: row["full"])
        found = _examine(next(parts)[1])
        full = ((row["role"], row["text"]) for row in next(parts)[1])
        yield conv_id, found, repaired(found["audit"], full)


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: Callable[[dict], int]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most some megabytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += 100 + size(row)
        if total > 4_000_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    don't follow each other. ``repaired_sha256`` is the SHA-256 of the repaired
    turns as ``role:text`` lines.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, found, turns in _each_conversation(batches):
            digest, between = hashlib.sha256(), ""
            for _, role, text in turns:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield {"conv_id": conv_id, **found, "repaired_sha256": digest.hexdigest()}

    return _twice(turns).mapInArrow(
        lambda batches: _in_batches(rows(batches), REPORT, lambda row: len(row["audit"])),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string")


REPAIRED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                      ("edit", pa.string())])


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text and the edit that each turn took."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, _, turns in _each_conversation(batches):
            for turn, (edit, role, text) in enumerate(turns):
                yield {"conv_id": conv_id, "turn": turn, "role": role, "text": text, "edit": edit}

    return _twice(turns).mapInArrow(lambda batches: _in_batches(rows(batches), REPAIRED, lambda row: len(row["text"])),
                                    "conv_id long, turn long, role string, text string, edit string")
