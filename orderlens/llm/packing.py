"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacities: pieces are placed longest first, each into
the open sequence that it fills most tightly. If none has room, a sequence is
opened whose length costs least per token that it can still take up, given the
pieces that remain. The cost of a sequence grows faster than its length, as
attention does, so short sequences hold what fits them and long ones the rest. In
the end each sequence shrinks to the shortest permitted length that holds it.

Every partition is packed on its own, so no row is moved, and only lengths and
ids are held in memory. A document longer than the longest sequence is cut
into pieces of that length and a rest; nothing is dropped. Documents of length
zero or null length take part with length zero. Repeated rows are packed as
often as they occur.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITIES = (2048, 4096, 8192, 16384, 32768)
# Fixed cost of one more sequence, in tokens: its share of batching and padding work.
SEQUENCE_COST = 64
# At this length, attention between tokens costs as much as all other work on them.
ATTENTION_LENGTH = 24_576

PLAN = ("doc_id long, piece int, start long, length long, "
        "sequence_id long, capacity long, position long")
PLAN_COLUMNS = [column.split()[0] for column in PLAN.split(", ")]


def cost(capacity: int) -> float:
    """What training on a sequence of this length costs, in tokens of a very short one."""
    return SEQUENCE_COST + capacity + capacity * capacity / ATTENTION_LENGTH


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
         cost: Callable[[int], float] = cost) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and position of each length, and each sequence's capacity.

    No length may exceed the largest capacity.
    """
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    negative = [-lengths[i] for i in order]
    # Tokens from each place in the order to its end.
    after = list(accumulate(reversed(negative), lambda total, n: total - n, initial=0))[::-1]
    placed, positions = [0] * len(lengths), [0] * len(lengths)
    used: list[int] = []
    rooms: list[int] = []  # distinct free lengths of open sequences, ascending
    by_room: dict[int, list[int]] = {}

    def cost_per_token(capacity: int, at: int) -> float:
        """Of a new sequence for the piece at this place, filled up with later ones that fit beside it."""
        free = capacity + negative[at]
        fitting = after[max(at + 1, bisect_left(negative, -free))]
        return cost(capacity) / max(1, min(free, fitting) - negative[at])

    for turn, item in enumerate(order):
        length = lengths[item]
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            sequence = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room = min((c for c in sizes if c >= length),
                       key=lambda c: (cost_per_token(c, turn), c))
            sequence = len(used)
            used.append(0)
        placed[item], positions[item] = sequence, used[sequence]
        used[sequence] += length
        room -= length
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append(sequence)
    return placed, positions, [sizes[bisect_left(sizes, u)] for u in used]


def pack_documents(docs: DataFrame, length: str = "length",
                   capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Where each piece of each document goes.

    ``length`` names the column with a document's length in tokens. Result
    rows have doc_id, the piece's number, its start and length within the
    document, and its sequence: id, capacity and position in it.
    """
    longest = max(capacities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        table = pa.Table.from_batches(batches, batches[0].schema if batches else schema)
        sizes = np.maximum(table["length"].fill_null(0).to_numpy(), 0)
        pieces = (np.maximum(sizes, 1) + longest - 1) // longest
        row = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * longest
        length = np.minimum(sizes[row] - start, longest)
        placed, positions, sealed = pack(length.tolist(), capacities)
        first = TaskContext.get().partitionId() << 33
        sequence = np.array(placed, dtype=np.int64)
        columns = (piece, start, length, sequence + first, np.array(sealed, dtype=np.int64)[sequence], np.array(positions, dtype=np.int64))
        # Ids stay in Arrow, where nulls don't change the others.
        plan = pa.table([table["doc_id"].take(pa.array(row)), *map(pa.array, columns)], names=PLAN_COLUMNS)
        yield from plan.cast(pa.schema([(c, pa.int32() if c == "piece" else pa.int64()) for c in PLAN_COLUMNS])).to_batches(10_000)

    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.int64())])
    return docs.selectExpr("cast(doc_id as long) as doc_id", f"cast(`{length}` as long) as length").mapInArrow(run, PLAN)
