"""Pack tokenised documents into training sequences with bounded-space online best-fit bin packing.

Each piece goes into the open sequence with the tightest fit. The number of open sequences is capped, and the fullest
is closed when the cap is exceeded (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than
First", 2001). This bounds memory usage, and each partition is packed locally without a shuffle.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, islice, pairwise
from os import PathLike
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.batches import readable, slices
from duebook.llm.columns import DOC_ID, TEXT
from duebook.llm.tokenizing import ID_TYPE, TextEncoder

Item = TypeVar("Item")

SEQUENCE_TOKENS = 2_048
MAX_OPEN_SEQUENCES = 1_024

_PIECE_FIELDS = {
    DOC_ID: pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "offset": pa.int64(),
}
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(_PIECE_FIELDS)),
    }
)
_ENCODED_BYTES = 2**20
_SEQUENCES_PER_BATCH = 128


class _Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def pack_best_fit(
    items: Iterable[tuple[int, Item]], capacity: int, most_open: int
) -> Iterator[list[Item]]:
    """Pack (size, item) pairs in input order, and yield each bin as it closes.

    Bit ``n`` of ``free_space_mask`` is set while any open bin has ``n`` units free. The best fit is the lowest set
    bit at or above the item's size, and the fullest bin is the lowest set bit overall. Ties go to the oldest bin.
    """
    bins_by_free_space: defaultdict[int, deque[list[Item]]] = defaultdict(deque)
    free_space_mask = num_open_bins = 0

    def pop_best_fit(min_free_space: int) -> tuple[int, list[Item]]:
        nonlocal free_space_mask, num_open_bins
        candidate_mask = free_space_mask >> min_free_space
        if not candidate_mask:
            return capacity, []
        free_space = (
            min_free_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        num_open_bins -= 1
        if len(bins_by_free_space[free_space]) == 1:
            free_space_mask ^= 1 << free_space
        return free_space, bins_by_free_space[free_space].popleft()

    for size, item in items:
        free_space, bin_items = pop_best_fit(size)
        bin_items.append(item)
        bins_by_free_space[free_space - size].append(bin_items)
        free_space_mask |= 1 << free_space - size
        num_open_bins += 1
        if free_space == size or num_open_bins > most_open:
            yield pop_best_fit(0)[1]
    while num_open_bins:
        yield pop_best_fit(0)[1]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | PathLike,
    capacity: int = SEQUENCE_TOKENS,
    most_open: int = MAX_OPEN_SEQUENCES,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and pack into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id``, ``ids`` as little-endian unsigned 32-bit integers, and ``pieces``.
    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full length.
    A null or empty text produces just ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Rows are sorted by id within each partition, so a retried task produces the same sequences.
    """
    if capacity < 1 or most_open < 1:
        raise ValueError("capacity and most_open must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    sorted_docs = documents.select(
        F.col(DOC_ID).cast("long"), readable(TEXT).alias(TEXT)
    ).sortWithinPartitions(DOC_ID, TEXT)
    pack = partial(
        _pack_partition,
        tokenizer=tokenizer,
        capacity=capacity,
        most_open=most_open,
        end_id=end_id,
    )
    return sorted_docs.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, its document span, its sequence position and its ``ids``."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    start_byte = F.col("offset") * ID_TYPE.itemsize + 1
    num_bytes = F.col("length") * ID_TYPE.itemsize
    return pieces.withColumn(
        "ids", F.substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    capacity: int,
    most_open: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    end_token = np.array([end_id], ID_TYPE).tobytes()
    pieces = _iter_pieces(
        chain([first_batch], batches),
        _get_encoder(tokenizer.value),
        capacity,
        end_token,
    )
    packed_bins = pack_best_fit(
        ((piece.length, piece) for piece in pieces), capacity, most_open
    )
    sequences = enumerate(packed_bins, first_batch["partition"][0].as_py() << 32)
    while rows := [
        _build_sequence(*sequence)
        for sequence in islice(sequences, _SEQUENCES_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
    pa.default_memory_pool().release_unused()


def _get_encoder(tokenizer: dict) -> TextEncoder:
    """Get or create the encoder on the broadcast value, so a Python worker reuses it and its cache across tasks."""
    if "encoder" not in tokenizer:
        tokenizer["encoder"] = TextEncoder(tokenizer["definition"])
    return tokenizer["encoder"]


def _iter_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    capacity: int,
    end_token: bytes,
) -> Iterator[_Piece]:
    id_size = ID_TYPE.itemsize
    for batch in batches:
        for row_slice in slices(batch[TEXT], size=_ENCODED_BYTES):
            for doc_id, ids in zip(
                batch[DOC_ID][row_slice].to_pylist(),
                encoder.encode(batch[TEXT][row_slice]),
            ):
                ids += end_token
                boundaries = [0, *reversed(range(len(ids) // id_size, 0, -capacity))]
                for piece_index, (start, stop) in enumerate(pairwise(boundaries)):
                    yield _Piece(
                        doc_id,
                        piece_index,
                        start,
                        stop - start,
                        ids[start * id_size : stop * id_size],
                    )


def _build_sequence(sequence_id: int, pieces: list[_Piece]) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    metadata = [
        (piece.doc_id, piece.number, piece.start, piece.length, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in pieces),
        "pieces": metadata,
    }
