"""Pack tokenized documents into training sequences of a fixed capacity with little padding.

Harmonic packing: a piece of more than capacity / (j + 1) and at most capacity / j tokens belongs to
class j, and every sequence of class j takes exactly j pieces. A class never needs to know what
others hold, so every task packs its own documents, without a shuffle.

Sequences of a class fill up only if its pieces are close to capacity / j. So documents are cut into
pieces of such lengths: first full sequences, then the rest in one piece if that wastes at most
1 / SLACK of the capacity, else in two, as equal as possible, or more. When a task ends, at most
j - 1 pieces of each class are left. They are laid end to end and cut into full sequences, and the last
tokens into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.bpe import vocabulary_path
from hirescope.llm.token_ids import word_ids
from hirescope.llm.words import text_slices

CAPACITY = 4096
SLACK = 256
END_ID = 2
TOKENS_AT_ONCE = 1 << 19

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids array<int>"


def piece_lengths(capacity: int = CAPACITY, slack: int = SLACK) -> list[tuple[int, ...]]:
    """For each rest of 0 to capacity - 1 tokens, the lengths of its pieces, longest first.

    Each length r leaves at most capacity / slack tokens free in a sequence of capacity // r pieces.
    """
    lengths = np.arange(1, capacity + 1)
    good = capacity % lengths <= capacity // slack
    fitting = lengths[good]
    cuts: list[tuple[int, ...]] = [()]
    for rest in range(1, capacity):
        if good[rest - 1]:
            cuts.append((rest,))
            continue
        halves = fitting[(fitting < rest) & (2 * fitting >= rest)]
        halves = halves[good[rest - halves - 1]]
        first = int(halves[0]) if len(halves) else int(fitting[fitting < rest][-1])
        cuts.append(tuple(sorted((first, *cuts[rest - first]), reverse=True)))
    return cuts


class Packer:
    """Packs the documents of one task. A piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, first_id: int, capacity: int, cuts: list[tuple[int, ...]]):
        self.next_id, self.capacity, self.cuts = first_id, capacity, cuts
        self.open: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut one document and close every sequence that its pieces complete."""
        start, rest = 0, len(ids) % self.capacity
        for length in (*[self.capacity] * (len(ids) // self.capacity), *self.cuts[rest]):
            pieces = self.open.setdefault(self.capacity // length, [])
            pieces.append((doc_id, start, len(ids), ids[start : start + length].copy()))
            start += length
            if len(pieces) == self.capacity // length:
                self._close(self.open.pop(len(pieces)))

    def finish(self) -> None:
        """Pack what is left of all classes, cutting pieces wherever a sequence is full."""
        left = [piece for _, pieces in sorted(self.open.items()) for piece in pieces]
        total = sum(len(piece[3]) for piece in left)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << bit for bit in reversed(range(self.capacity.bit_length())) if total % self.capacity >> bit & 1]
        self.open, left = {}, left[::-1]
        for size in sizes:
            pieces, room = [], size
            while room:
                doc_id, start, doc_tokens, ids = left.pop()
                if len(ids) > room:
                    left.append((doc_id, start + room, doc_tokens, ids[room:]))
                pieces.append((doc_id, start, doc_tokens, ids[:room]))
                room -= len(pieces[-1][3])
            self._close(pieces)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self.closed.append((doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids))
            offset += len(ids)
        self.next_id += 1
        self.tokens += offset

    def take(self) -> pa.RecordBatch:
        """The closed sequences as rows; they are forgotten here."""
        *columns, ids = zip(*self.closed, strict=True) if self.closed else [()] * 7
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        self.closed, self.tokens = [], 0
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), ids], names)


def pack_documents(
    docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, slack: int = SLACK, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document: where it starts there, its sequence, its offset there and its token ids.

    A document is its text's ids and then end_id, so one without text has one token. Other columns
    are ignored; equal rows are packed one by one, each with all its tokens. sequence_id has the
    task's number in its upper bits. Save the result before using it twice: if the rows come
    from a shuffle, another run may pack them in another order.
    """
    path, cuts = path or vocabulary_path(), piece_lengths(capacity, slack)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 33, capacity, cuts)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, bounds = word_ids(path).encode(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                for row, doc_id in enumerate(batch.column(0)[texts.first : texts.first + len(texts)].to_pylist()):
                    packer.add(doc_id, ids[bounds[row] : bounds[row + 1]])
                    if packer.tokens > TOKENS_AT_ONCE:
                        yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
