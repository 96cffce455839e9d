"""Count shingles across a corpus using packed records, and return their global frequencies to each document block.

Each sender emits one request per hash range with its partial counts, and receives the frequency levels of the totals.
A shingle is therefore shuffled once per sender, however frequent it is. There are as many ranges as blocks, so a range
needs no more memory than a block. If every block wrote to every range, the record count would grow quadratically with
the corpus. Above ``FAN_OUT`` ranges, blocks instead write to relays, each of which pre-aggregates one coarse range for
a group of blocks and then acts as a sender itself. Both strategies produce the same levels.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from featureworks.llm.batches import lengths_to_offsets, utf8_bytes

# Maximum number of ranges a block writes to directly. With 8 MB blocks, a record still holds about 300 shingles.
FAN_OUT = 4096

_REQUEST_SCHEMA = "sender bigint, range bigint, tags binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, range bigint, levels binary"


def count_shingles(
    blocks: GroupedData, count: int, hash_fn: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Return packed frequency levels for ``count`` blocks, with ``block`` ids as ``sender``. See ``decode_levels``."""

    def emit_requests(num_ranges: int, tag: type) -> DataFrame:
        def count_block(block: pa.Table) -> pa.Table:
            return _build_requests(
                block["block"],
                *np.unique(hash_fn(block), return_counts=True),
                num_ranges,
                tag,
            )

        return blocks.applyInArrow(count_block, _REQUEST_SCHEMA)

    if count <= FAN_OUT:
        return (
            emit_requests(count, np.uint32)
            .groupBy("range")
            .applyInArrow(_aggregate_range, _RESPONSE_SCHEMA)
        )

    def combine(requests: pa.Table) -> pa.Table:
        hashes, _, totals = _sum_counts_by_tag(requests, np.uint64)
        return _build_requests(requests["relay"], hashes, totals, count, np.uint32)

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            requests,
            decode_levels(responses)[_sum_counts_by_tag(requests, np.uint64)[1]],
        )

    fan_in = math.isqrt(count - 1) + 1
    relays = emit_requests(fan_in, np.uint64).withColumn(
        "relay", expr(f"sender DIV {fan_in} * {fan_in} + range")
    )
    relays = relays.repartition("relay").groupBy("relay")
    totals = (
        relays.applyInArrow(combine, _REQUEST_SCHEMA)
        .groupBy("range")
        .applyInArrow(_aggregate_range, _RESPONSE_SCHEMA)
    )
    return relays.cogroup(totals.groupBy("sender")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def decode_levels(responses: pa.Table) -> np.ndarray:
    """Return ``ceil(log2(total count))`` for each of a sender's distinct hashes, in ascending hash order."""
    return np.frombuffer(
        b"".join(utf8_bytes(responses.sort_by("range")["levels"])), np.uint8
    )


def _build_requests(
    sender: pa.ChunkedArray,
    hashes: np.ndarray,
    counts: np.ndarray,
    num_ranges: int,
    tag: type,
) -> pa.Table:
    """Range-partition hashes by their upper 32 bits, keeping only the low bits that fit the ``tag`` dtype.

    Shingles that collide on both range and tag are counted together. This can only overcount, so no match is lost.
    """
    range_ids = ((hashes >> 32) * num_ranges >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = [*starts, len(hashes)]
    return pa.table(
        {
            "sender": np.full(len(starts), sender[0].as_py()),
            "range": range_ids[starts],
            "tags": _packed(hashes.astype(tag), offsets),
            "counts": _packed(counts.astype(np.uint32), offsets),
        }
    )


def _sum_counts_by_tag(
    records: pa.Table, tag: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tags, each input entry's index into them, and the total count per tag."""
    tags, inverse = np.unique(
        np.frombuffer(b"".join(utf8_bytes(records["tags"])), tag), return_inverse=True
    )
    return (
        tags,
        inverse,
        np.bincount(
            inverse, np.frombuffer(b"".join(utf8_bytes(records["counts"])), np.uint32)
        ),
    )


def _aggregate_range(records: pa.Table) -> pa.Table:
    _, inverse, totals = _sum_counts_by_tag(records, np.uint32)
    return _build_responses(records, np.ceil(np.log2(totals)).astype(np.uint8)[inverse])


def _build_responses(records: pa.Table, levels: np.ndarray) -> pa.Table:
    """Build one response per request, with the levels of its entries in request order."""
    offsets = lengths_to_offsets(
        [len(counts) // 4 for counts in utf8_bytes(records["counts"])]
    )
    return records.select(["sender", "range"]).append_column(
        "levels", _packed(levels, offsets)
    )


def _packed(values: np.ndarray, offsets: list[int] | np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )
