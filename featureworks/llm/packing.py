"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into groups of bounded size,
and each group is packed independently with first-fit decreasing. A tournament tree over the remaining capacity of the
sequences finds the first fit in logarithmic time (Johnson, "Fast Algorithms for Bin Packing", 1974).
"""

import math
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from featureworks.functions.columns import cols
from featureworks.llm.batches import slice_batches, utf8_bytes
from featureworks.llm.byte_bpe import ByteBpe
from featureworks.llm.rows import count_rows_and_bytes, unwrap_rows, wrap_rows

ID_BYTES = 4
_SLICE_BYTES = 32 << 20
_PIECES_PER_BATCH = 1000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: ByteBpe, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split the ids into pieces of ``capacity``; the last may be shorter.

    Each piece has its ``doc_id``, its token offset in the document (``start``), its ``length``, the document's
    ``doc_tokens`` and its ``ids`` as little-endian uint32 values. A null or empty text yields only the end id.
    Rows are processed independently, so rows with a null or duplicate id each produce their own pieces.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            pieces = []
            for row, ids in enumerate(tokenizer.encode(utf8_bytes(batch["text"]))):
                ids = np.append(ids, end_id).astype("<u4")
                pieces += [
                    (row, start, len(ids), ids[start : start + capacity])
                    for start in range(0, len(ids), capacity)
                ]
                if len(pieces) >= _PIECES_PER_BATCH or row == len(batch) - 1:
                    yield _build_piece_batch(batch["doc_id"], pieces)
                    pieces = []

    texts = docs.select(col("doc_id").alias("doc_id"), col("text").alias("text"))
    piece_fields = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema["doc_id"], *piece_fields])
    )


def _build_piece_batch(
    doc_ids: pa.Array, pieces: list[tuple[int, int, int, np.ndarray]]
) -> pa.RecordBatch:
    rows, starts, doc_tokens, ids = map(list, zip(*pieces))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "length": [len(piece_ids) for piece_ids in ids],
            "doc_tokens": doc_tokens,
            "ids": [piece_ids.tobytes() for piece_ids in ids],
        }
    )


def estimate_group_count(
    docs: DataFrame, docs_per_group: int = 8192, bytes_per_group: int = 16 << 20
) -> int:
    """Estimate how many groups keep each within about ``docs_per_group`` documents and ``bytes_per_group`` of text."""
    row_count, total_bytes = count_rows_and_bytes(docs)
    return max(
        math.ceil(row_count / docs_per_group),
        math.ceil(total_bytes / bytes_per_group),
        1,
    )


def pack_pieces(
    pieces: DataFrame, groups: int, capacity: int = 1024, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Pieces must have a ``length`` from 1 to ``capacity``. All input columns are shuffled, so drop ``ids`` if only the
    layout is needed. A hash of the whole row selects its group and breaks ties on length, so the result is
    deterministic. Sequence ids are unique but not consecutive. Empty input gives empty output. Other columns are
    preserved; existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    row_hash = xxhash64(lit(seed), *cols(pieces.columns))
    hashed = wrap_rows(pieces, col("length").alias("length"), row_hash.alias("draw"))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        order = np.lexsort((group["draw"].to_numpy(), -lengths))
        bin_ids, offsets = np.empty((2, len(order)), np.int64)
        bin_ids[order], offsets[order] = first_fit(lengths[order].tolist(), capacity)
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": bin_ids * groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    schema = StructType(
        [hashed.schema["row"], *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    packed = hashed.groupBy(pmod("draw", lit(groups)).alias("group")).applyInArrow(
        pack_group, schema
    )
    return unwrap_rows(packed, {"sequence_id": "sequence_id", "offset": "offset"})


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    capacity: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces`` and assign the pieces to sequences with ``pack_pieces``."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer, end_id, capacity),
        estimate_group_count(docs),
        capacity,
        seed,
    )


def build_padded_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` as bytes padded to ``capacity`` tokens.

    ``n_tokens`` is the length before padding. ``offsets`` holds the start of each piece, which is needed to mask
    cross-document attention.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def first_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[Sequence[int], Sequence[int]]:
    """Place each item in the first bin with enough capacity and return the bin indices and offsets.

    Uses a tournament tree: each leaf holds a bin's remaining capacity, and each internal node the max of its children.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = array("q"), array("q")
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets
