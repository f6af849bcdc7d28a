"""Hierarchical packing of tokenized documents into training windows.

Each document is cut into full windows; what is left goes to the smallest tier
that holds it.  A tier packs its waiting pieces into windows of its own size.
Gaps are filled with the longest piece that fits, from the same or a shorter
tier, and a last gap by cutting a waiting piece.  So windows are full, and most
documents of up to one window stay whole.  Windows of one tier are dealt to
step groups of equal token counts.

Every task packs the documents it reads.  It holds a few waiting pieces for each
tier, never the partition, and no token is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credscope.llm.tokens import tokenizer_at

TIERS = (1024, 512, 256)
STEP_TOKENS = 16 * 1024
_WAITING_WINDOWS = 32
_WIDTH = 4
_GROUP = 2000
_PART_BITS = 32


class Piece(NamedTuple):
    """A stretch of one document; ordered by length, then by arrival."""

    length: int
    number: int
    start: int
    doc: tuple
    ids: bytes

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(length=at, ids=self.ids[:at * _WIDTH]),
                self._replace(length=self.length - at, start=self.start + at, ids=self.ids[at * _WIDTH:]))


class Packer:
    """Packs documents one by one; finished windows are lists of pieces in :attr:`windows`."""

    def __init__(self, tiers: tuple[int, ...] = TIERS) -> None:
        self.tiers = tuple(sorted(tiers, reverse=True))
        self.waiting: dict[int, list[Piece]] = {t: [] for t in self.tiers}
        self.tokens = dict.fromkeys(self.tiers, 0)
        self.windows: list[list[Piece]] = []
        self.count = 0

    def add(self, doc: tuple, ids: bytes) -> None:
        self.count += 1
        rest = Piece(len(ids) // _WIDTH, self.count, 0, doc, ids)
        while rest.length >= self.tiers[0]:
            full, rest = rest.cut(self.tiers[0])
            self.windows.append([full])
        self.put(rest)
        for tier in self.tiers:
            if self.tokens[tier] >= _WAITING_WINDOWS * tier:
                while self.tokens[tier] >= _WAITING_WINDOWS * tier // 2:
                    self.pack(tier)

    def put(self, piece: Piece) -> None:
        if piece.length:
            tier = min(t for t in self.tiers if t >= piece.length)
            insort(self.waiting[tier], piece)
            self.tokens[tier] += piece.length

    def take(self, most: int, tier: int) -> Piece | None:
        """The longest waiting piece of at most ``most`` tokens, from this tier or a shorter one."""
        for t in self.tiers[self.tiers.index(tier):]:
            if at := bisect_right(self.waiting[t], (most + 1,)):
                piece = self.waiting[t].pop(at - 1)
                self.tokens[t] -= piece.length
                return piece
        return None

    def pack(self, tier: int) -> None:
        """One window of this tier; its pool must hold at least as many tokens."""
        window, gap = [], tier
        while gap:
            piece = self.take(gap, tier)
            if piece is None:
                piece, rest = self.take(tier, tier).cut(gap)
                self.put(rest)
            window.append(piece)
            gap -= piece.length
        self.windows.append(window)

    def finish(self) -> None:
        """Pack all that waits into the longest windows; the last tokens go to windows of powers of two."""
        rest = [p for t in self.tiers for p in self.waiting[t]]
        left, size = sum(p.length for p in rest), self.tiers[0]
        while rest:
            while size > left:
                size //= 2
            window, gap = [], size
            while gap:
                piece = rest.pop()
                if piece.length > gap:
                    piece, after = piece.cut(gap)
                    rest.append(after)
                window.append(piece)
                gap -= piece.length
            self.windows.append(window)
            left -= size
        self.waiting = {t: [] for t in self.tiers}
        self.tokens = dict.fromkeys(self.tiers, 0)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pack every whole text, followed by ``end_id``, into windows of at most the longest tier.

    ``tokenizer`` is the path of a tokenizer file that all workers can read.
    Returns a row for each piece: the id, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within
    the sequence), ``window`` (tokens of the sequence), ``step`` (sequences with
    one step number have the same window and are trained together) and ``ids``
    (little-endian unsigned 32-bit).  A null text counts as empty and gives the
    end id alone; repeated rows are packed as often as they occur.  Other
    columns are neither read nor returned.
    """
    chosen = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    names = ("start", "length", "doc_tokens", "sequence_id", "offset", "window", "step")
    schema = T.StructType([chosen.schema.fields[0], *[T.StructField(n, T.LongType()) for n in names],
                           T.StructField("ids", T.BinaryType())])
    end = end_id.to_bytes(_WIDTH, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = tokenizer_at(tokenizer), Packer(tiers)
        first = TaskContext.get().partitionId() << _PART_BITS
        done, of_size, kind = 0, {}, None

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal done
            rows: list[tuple] = []
            for window in packer.windows:
                size, offset = sum(p.length for p in window), 0
                nth = of_size[size] = of_size.get(size, -1) + 1
                step = first + (nth // max(1, STEP_TOKENS // size)) * (tiers[0] + 1) + size
                for p in window:
                    rows.append((p.doc[0], p.start, p.length, p.doc[1], first + done, offset, size, step, p.ids))
                    offset += p.length
                done += 1
            packer.windows.clear()
            if rows:
                doc_ids, *numbers, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, kind), *[pa.array(n, pa.int64()) for n in numbers], pa.array(ids, pa.binary())],
                    names=schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, _GROUP):
                part = batch.slice(at, _GROUP)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    packer.add((doc_id, len(ids) // _WIDTH + 1), ids + end)
                yield from finished()
        packer.finish()
        yield from finished()

    return chosen.mapInArrow(pack, schema)
