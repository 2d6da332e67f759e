"""Packs tokenised examples into sequences by vector bin packing.

A sequence has three limits at once: its tokens, the number of examples it
holds (segments), and its tokens that bear loss.  Each task packs the
examples it reads, so nothing is shuffled: stretches as long as a sequence
leave at once, and what remains waits in a window from which each sequence
takes the example whose demands have the largest dot product with the room
that is left.  When no whole example fits, one is cut to fill the sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tessera.llm.rows import cut_by_size
from tessera.llm.tokens import Encoder, share_file
from tessera.session import ship_package

#: Token ids that a task hands over at once, and pieces.
IDS_TOGETHER = 1 << 18
PIECES_TOGETHER = 4096

FIELDS = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long, "
    "ids array<int>"
)


def _id_lists(pieces: tuple[np.ndarray | None, ...]) -> pa.Array:
    """The ids of pieces as an Arrow list array; null where a piece comes without them."""
    if not pieces or pieces[0] is None:
        return pa.nulls(len(pieces), pa.list_(pa.int32()))
    starts = np.concatenate([[0], np.cumsum([len(piece) for piece in pieces])])
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(pieces).astype(np.int32)))


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def as_array(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=np.int64)


@dataclass
class Example:
    """An example's ids from ``start`` on; ids before ``prompt`` bear no loss."""

    doc_id: object
    ids: np.ndarray
    prompt: int
    start: int = 0

    def demand(self) -> tuple[int, int, int]:
        left = len(self.ids) - self.start
        return left, 1, min(left, len(self.ids) - self.prompt)

    def longest(self, room: np.ndarray) -> int:
        """How many of the next ids fit into ``room``."""
        free_of_loss = max(0, self.prompt - self.start)
        return int(min(len(self.ids) - self.start, room[0], free_of_loss + room[2])) if room[1] else 0


class Packer:
    """Packs a stream of examples, holding at most ``window`` of them back."""

    def __init__(self, limits: Limits, emit: Callable[[Example, int, int, int], None], window: int = 1024) -> None:
        self._limits, self._emit = limits.as_array(), emit
        self._waiting: list[Example | None] = [None] * window
        self._demands = np.full((window, 3), np.iinfo(np.int32).max, dtype=np.int64)
        self._free = list(range(window))
        self._sequences = 0

    def add(self, example: Example) -> None:
        while len(example.ids) - example.start >= self._limits[0] or example.demand()[2] > self._limits[2]:
            self._place(example, example.longest(self._limits), 0)
            self._sequences += 1
        if example.start < len(example.ids):
            if not self._free:
                self._fill_sequence()
            slot = self._free.pop()
            self._waiting[slot] = example
            self._demands[slot] = example.demand()

    def finish(self) -> None:
        while len(self._free) < len(self._waiting):
            self._fill_sequence()

    def _place(self, example: Example, length: int, offset: int) -> None:
        self._emit(example, length, self._sequences, offset)
        example.start += length

    def _fill_sequence(self) -> None:
        room, offset = self._limits.copy(), 0
        while room.min() > 0 and len(self._free) < len(self._waiting):
            fits = (self._demands <= room).all(axis=1)
            if fits.any():
                gain = (self._demands / self._limits) @ (room / self._limits)
                slot = int(np.argmax(np.where(fits, gain, -1.0)))
            else:
                slot = int(np.argmax(np.where(self._demands[:, 1] == 1, self._demands[:, 0], -1)))
            example = self._waiting[slot]
            length = example.longest(room)
            before = np.array(example.demand())
            self._place(example, length, offset)
            offset += length
            if example.start == len(example.ids):
                room -= before
                self._waiting[slot] = None
                self._demands[slot] = np.iinfo(np.int32).max
                self._free.append(slot)
            else:
                self._demands[slot] = example.demand()
                break  # the cut filled the sequence
        self._sequences += 1


def pack(
    examples: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """One row per piece of an example, saying where in which sequence it lies.

    ``examples`` has ``doc_id``, ``text`` and optionally ``prompt``, a text
    whose tokens come first and bear no loss.  ``end_id`` ends each example, so
    a null or empty text is one token.  Columns: ``doc_id``; ``start``,
    ``length`` and ``ids_crc32`` of the piece; ``doc_tokens``, the example's
    length; ``sequence_id`` and ``offset`` within the sequence; ``loss_tokens``;
    and ``ids``, null when ``with_ids`` is false.  Null and repeated ids pass
    through as examples of their own; other columns are ignored.
    """
    if min(limits.as_array()) < 1:
        raise ValueError("every limit must be at least 1")
    spark = examples.sparkSession
    ship_package(spark)
    name = share_file(spark, vocabulary)
    id_type = examples.schema["doc_id"].dataType
    schema = StructType([StructField("doc_id", id_type), *_parse_datatype_string(FIELDS).fields])
    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(name)
        first_sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held = 0
        arrow_id = pa.null()

        def emit(e: Example, length: int, sequence: int, offset: int) -> None:
            nonlocal held
            piece = e.ids[e.start : e.start + length]
            loss = min(length, max(0, e.start + length - e.prompt))
            crc, ids = zlib.crc32(piece.tobytes()), piece if with_ids else None
            held += length
            rows.append((e.doc_id, e.start, length, crc, len(e.ids), first_sequence + sequence, offset, loss, ids))

        def taken() -> pa.RecordBatch:
            nonlocal held
            *columns, ids = zip(*rows, strict=True)
            rows.clear()
            held = 0
            types = [arrow_id, *[pa.int64()] * 7]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays([*arrays, _id_lists(ids)], names=schema.names)

        packer = Packer(limits, emit)
        for batch in cut_by_size(batches, 1):
            arrow_id = batch.column(0).type
            for doc_id, text, before in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                head = encoder.encode(before or "")
                ids = np.concatenate([head, encoder.encode(text or ""), np.array([end_id], dtype="<u4")])
                packer.add(Example(doc_id, ids, len(head)))
                if len(rows) >= PIECES_TOGETHER or (with_ids and held >= IDS_TOGETHER):
                    yield taken()
        packer.finish()
        if rows:
            yield taken()

    return examples.select("doc_id", F.col("text").cast("string"), prompt.cast("string")).mapInArrow(run, schema)
