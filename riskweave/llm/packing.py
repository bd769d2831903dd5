"""Packs tokenised documents into training sequences with the sum-of-squares rule.

Every task packs its own documents online.  An array counts the partially filled
windows at each fill level; a document goes where the sum of the squared counts
grows least, which keeps windows of many different levels at hand, so later
documents find one that they complete.  What is still open when the task's rows
end is combined by cutting documents, so hardly a token of padding is left.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskweave.llm.token_ids import encoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")
_ROWS_AT_ONCE = 20_000


@dataclass
class Piece:
    """A run of one document's ids, four bytes each."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:4 * at], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[4 * at:], self.doc_tokens))


@dataclass
class SumOfSquaresPacker:
    """Online packing into windows of ``size`` tokens; yields each window's pieces once it is full."""

    size: int
    open_at: list[list[list[Piece]]] = field(init=False)  # windows by fill level
    counts: np.ndarray = field(init=False)

    def __post_init__(self):
        self.open_at = [[] for _ in range(self.size)]
        self.counts = np.zeros(self.size + 1, np.int64)

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) from which adding ``length`` minimises the sum of squared counts.

        Full windows do not count.  Of equally good levels the fullest is taken.
        """
        levels = np.arange(self.size - length + 1)
        before, after = self.counts[levels], self.counts[levels + length]
        growth = 2 * (after - before) + 2
        growth[0] = 2 * after[0] + 1
        growth[-1] = 1 - 2 * before[-1]  # the window is full and leaves the counts
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(len(levels) - 1 - np.argmin(growth[::-1])) if length < self.size else 0

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        while len(document) >= self.size:
            head, document = document.cut(self.size)
            yield [head]
        if not len(document):
            return
        level = self.level_for(len(document))
        window = self.open_at[level].pop() if level else []
        self.counts[level] -= bool(level)
        window.append(document)
        if (level := level + len(document)) == self.size:
            yield window
        else:
            self.open_at[level].append(window)
            self.counts[level] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Fills the fullest open windows from the emptiest; what remains at last is cut at powers of two."""
        windows = deque((level, w) for level, there in enumerate(self.open_at) for w in there)
        while windows:
            level, window = windows.pop()
            while level < self.size and windows:
                there, donor = windows.popleft()
                piece = donor.pop()
                if len(piece) > self.size - level:
                    taken, rest = piece.cut(self.size - level)
                    donor.append(rest)
                else:
                    taken = piece
                window.append(taken)
                level += len(taken)
                if donor:
                    windows.appendleft((there - len(taken), donor))
            if level == self.size:
                yield window
            else:
                yield from _powers_of_two(window)


def _powers_of_two(window: list[Piece]) -> Iterator[list[Piece]]:
    """The window's tokens as sequences whose lengths are powers of two, the longest first."""
    left, rest = sum(map(len, window)), deque(window)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            piece = rest.popleft()
            if len(piece) > room:
                piece, after = piece.cut(room)
                rest.appendleft(after)
            sequence.append(piece)
            room -= len(piece)
        yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Each text's ids (null: none) are followed by ``end_id``.  ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's; ``sequence_tokens`` is
    the sequence's length.  It is ``size``, but for a few sequences per task whose
    length is a smaller power of two, so nothing is padded.  Rows that repeat an id
    are packed as documents of their own.  An empty table gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_path), SumOfSquaresPacker(size)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33

        def full() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                    ids = encode(text.as_py() or "") + end
                    yield from packer.add(Piece(doc_id, 0, ids, len(ids) // 4))
            yield from packer.finish()

        rows = []
        for pieces in full():
            offset, total = 0, sum(map(len, pieces))
            for p in pieces:
                rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset, total))
                offset += len(p)
            sequence += 1
            if len(rows) >= _ROWS_AT_ONCE:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    return docs.select(id_col, text_col).mapInArrow(pack, SCHEMA.replace("doc_id", f"`{id_col}`", 1))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
