"""Sequence packing: best-fit decreasing over a segment tree of remaining capacities.

Every document's ids are first cut into full windows; what remains of it is shorter than a
window. The remainders of a task, longest first, each go into the open window whose free
space fits them most tightly. A task packs its own documents in groups of bounded size, so
nothing is shuffled and memory does not grow with the table.
"""

from __future__ import annotations


import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimslake.llm.texts import python_rows, record_batch
from claimslake.llm.word_ids import word_tokenizer

#: Remainders packed together: enough that little space is left over.
REMAINDERS_TOGETHER = 32_768
#: Sequence ids are the task's number times this, plus a count.
SEQUENCES_PER_TASK = 1 << 40

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class OpenWindows:
    """Open windows by free space, with a segment tree over the capacities.

    A leaf per capacity counts the windows that have exactly so much room; an inner node
    holds its leaves' sum, so the smallest sufficient capacity is found in log(size) steps.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest (window, room) with room for ``length``."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(window, offset) for each length, windows numbered from 0; ties keep their order."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    opened, windows = OpenWindows(size), 0
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = opened.take(lengths[item])
        if found is None:
            found, windows = (windows, size), windows + 1
        window, room = found
        places[item] = (window, size - room)
        if room > lengths[item]:
            opened.add(window, room - lengths[item])
    return places


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` ids.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A NULL or empty
    text is just ``end_id``, which follows every document. One row per piece: its document,
    where it starts there, its length, its ids (little-endian unsigned 32-bit), the
    document's id count, its sequence and its offset in it. Repeated rows are packed as
    documents of their own; an empty table gives no piece.
    """
    schema = to_arrow_schema(StructType.fromDDL(PIECES))

    def run(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        remainders: list[tuple] = []

        def packed():
            nonlocal sequence
            places = best_fit_decreasing([piece[2] for piece in remainders], size)
            rows = [(*piece, sequence + window, offset)
                    for piece, (window, offset) in zip(remainders, places)]
            sequence += 1 + max((window for window, _ in places), default=-1)
            remainders.clear()
            return record_batch(rows, schema)

        for rows in python_rows(batches):
            full = []
            for doc_id, text in rows:
                ids = tokenizer.encode(text) + end
                count = len(ids) // 4
                whole = count - count % size
                for start in range(0, whole, size):
                    full.append((doc_id, start, size, ids[4 * start:4 * (start + size)], count,
                                 sequence, 0))
                    sequence += 1
                if whole < count:
                    remainders.append((doc_id, whole, count - whole, ids[4 * whole:], count))
            yield record_batch(full, schema)
            if len(remainders) >= REMAINDERS_TOGETHER:
                yield packed()
        yield packed()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
