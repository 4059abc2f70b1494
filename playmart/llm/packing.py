"""Pack tokenised documents into training sequences with online, bounded-space bin packing.

Each task keeps a fixed number of bins open and adds each piece to the best-fitting one. If a piece
fits in none, the fullest bin is emitted and a new one is opened. Only the bins still open at the
end of a task are shuffled, to be merged with those of a few other tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    col,
    crc32,
    inline,
    lit,
    rpad,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.encoders import IDS_FORMAT
from playmart.llm.tables import read_documents
from playmart.llm.tokens import (
    CONTEXT_TOKENS,
    ID_TYPE,
    default_tokenizer_path,
    encode_texts,
    broadcast_token_cache,
)
from playmart.sources.scratch import materialize

END_ID = 1
# Number of tasks whose leftover bins are merged together.
TASKS_PER_MERGE = 16

_ID_BYTES = ID_TYPE.itemsize
# Each task has its own sequence id range. The upper half is reserved for merged leftovers.
_IDS_PER_TASK = 1 << 32
_SEQUENCES_PER_BATCH = 64
_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "leftover": pa.bool_(),
    }
)
_REMAINING_CAPACITY_KEY = attrgetter("room")


@dataclass
class Piece:
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        """Return the slice of this piece from ``start`` to ``end`` (exclusive)."""
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


@dataclass
class SequenceBin:
    """A sequence being packed, where ``room`` is the remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece, which must fit in the remaining capacity."""
        self.pieces.append(piece)
        self.room -= len(piece)


@dataclass
class BestFitPacker:
    """A best-fit packer with at most ``max_open`` open bins, sorted from fullest to emptiest."""

    length: int
    max_open: int
    max_padding: int
    open: list[SequenceBin] = field(default_factory=list)

    def pack(self, pieces: Iterable[Piece]) -> Iterator[SequenceBin]:
        """Pack the pieces in order, yielding bins as they are closed."""
        for piece in pieces:
            for start in range(0, len(piece), self.length):
                yield from self._place(piece.part(start, start + self.length))

    def _place(self, piece: Piece) -> Iterator[SequenceBin]:
        if len(self.open) >= self.max_open and len(piece) > self.open[-1].room:
            fullest = self.open.pop(0)
            if (remaining := fullest.room) > self.max_padding:
                fullest.add(piece.part(0, remaining))
                piece = piece.part(remaining, len(piece))
            yield fullest
        best_idx = bisect_left(self.open, len(piece), key=_REMAINING_CAPACITY_KEY)
        seq_bin = (
            self.open.pop(best_idx)
            if best_idx < len(self.open)
            else SequenceBin(self.length)
        )
        seq_bin.add(piece)
        if seq_bin.room:
            insort(self.open, seq_bin, key=_REMAINING_CAPACITY_KEY)
        else:
            yield seq_bin

    def drain(self) -> Iterator[SequenceBin]:
        """Close all bins, repacking the emptiest until at most one exceeds ``max_padding``."""
        while len(self.open) > 1 and self.open[-2].room > self.max_padding:
            emptiest = self.open.pop()
            self.max_open = len(self.open)
            yield from self.pack(emptiest.pieces)
        while self.open:
            yield self.open.pop(0)


def _to_record_batches(
    bins: Iterable[SequenceBin], sequence_ids: Iterator[int], leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    def to_row(seq_bin: SequenceBin) -> dict:
        pieces, offset = [], 0
        for piece in seq_bin.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
            )
            offset += len(piece)
        ids = b"".join(piece.ids for piece in seq_bin.pieces)
        return dict(
            zip(
                _SEQUENCE_SCHEMA.names,
                (next(sequence_ids), offset, ids, pieces, leftover),
            )
        )

    for batch in batched(bins, _SEQUENCES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(map(to_row, batch)), _SEQUENCE_SCHEMA)


def _iter_pieces(sequences: pa.Table) -> Iterator[Piece]:
    for row in sequences.sort_by("sequence_id").to_pylist():
        for piece in row["pieces"]:
            ids = row["token_ids"][piece["offset"] * _ID_BYTES :][
                : piece["length"] * _ID_BYTES
            ]
            yield Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], ids)


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    length: int = CONTEXT_TOKENS,
    open_windows: int = 128,
    max_padding: int = 16,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into training sequences exactly once.

    Each row has a unique ``sequence_id``, ``n_tokens``, ``pieces`` mapping tokens to their source
    documents, and ``token_ids`` as little-endian 32-bit integers. Sequences are padded to ``length``
    unless their token count is a power of two. A document is split only if it exceeds ``length``,
    or to fill a bin that would otherwise close with more than ``max_padding`` padding tokens. One
    sequence per ``TASKS_PER_MERGE`` tasks may exceed that padding limit.

    A null or empty text produces only the end id. Duplicate rows are packed once per occurrence,
    and a null ``doc_id`` stays null. Ties between bins go to the least recently updated one.
    Other columns are ignored, and empty input returns no sequences.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive.")
    get_token_cache = broadcast_token_cache(
        documents, tokenizer_path or default_tokenizer_path(), IDS_FORMAT
    )
    end_bytes, pad_bytes = (
        np.array(token, ID_TYPE).tobytes() for token in (end_id, pad_id)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            encoded = encode_texts(get_token_cache(), batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                yield Piece(doc_id, len(ids) + 1, 0, ids.tobytes() + end_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(length, open_windows, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() * _IDS_PER_TASK)
        yield from _to_record_batches(
            packer.pack(encode_batches(batches)), sequence_ids
        )
        yield from _to_record_batches(packer.open, sequence_ids, leftover=True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        packer = BestFitPacker(length, len(leftovers), max_padding)
        longest_first = sorted(_iter_pieces(leftovers), key=len, reverse=True)
        bins = [*packer.pack(longest_first), *packer.drain()]
        sequence_ids = count(leftovers["first_id"][0].as_py() + _IDS_PER_TASK // 2)
        return pa.Table.from_batches(
            _to_record_batches(bins, sequence_ids), _SEQUENCE_SCHEMA
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = documents.select(col("doc_id").cast("long"), "text")
    packed = materialize(
        texts.mapInArrow(pack_partition, schema), "sequences", ["leftover"]
    )
    first_id = col("sequence_id") - col("sequence_id") % (
        TASKS_PER_MERGE * _IDS_PER_TASK
    )
    leftovers = packed.where("leftover").withColumn("first_id", first_id)
    merged = leftovers.groupBy("first_id").applyInArrow(merge_leftovers, schema)

    padded_ids = rpad("token_ids", length * _ID_BYTES, lit(pad_bytes))
    output_ids = when(bit_count("n_tokens") == 1, col("token_ids")).otherwise(
        padded_ids
    )
    sequences = packed.where(~col("leftover")).unionByName(merged)
    return sequences.select(
        "sequence_id", "n_tokens", output_ids.alias("token_ids"), "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its slice of ``token_ids``."""

    def with_token_ids(piece: Column) -> Column:
        first_byte = piece["offset"] * _ID_BYTES + 1
        n_bytes = piece["length"] * _ID_BYTES
        ids = substring("token_ids", first_byte.cast("int"), n_bytes.cast("int"))
        return piece.withField("token_ids", ids)

    pieces = sequences.select(
        "sequence_id", inline(transform("pieces", with_token_ids))
    )
    return pieces.select(
        "doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = explode_pieces(pack_sequences(read_documents(spark, data_dir)))
    with_checksum = pieces.withColumn("token_ids", crc32("token_ids"))
    return with_checksum.withColumnRenamed("token_ids", "ids_crc32")
