"""Exact substring deduplication: use suffix arrays to remove every long passage that occurs more than once.

A suffix array of the whole corpus would not fit on one machine, so the corpus is sharded by content. A window's anchor
is its minimizer, the short substring with the lowest hash (Roberts et al., "Reducing Storage Requirements for
Biological Sequence Comparison", 2004). Consecutive windows with the same anchor form a fragment. Identical windows have
the same anchor, so partitioning fragments by anchor co-locates them. Fragments with a unique anchor are dropped, and
the rest are deduplicated with an occurrence count. Each shard's suffix array then identifies the repeated windows.

Anchors at the boundary of a very common passage are skewed: they have more distinct fragments than a shard should hold.
These fragments are split into subfragments by distance from the anchor, and repartitioned by a hash of the bytes common
to all windows of a subfragment. Identical windows stay co-located, and subfragments shrink until no skew remains.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from featureworks.llm.batches import slice_batches, lengths_to_offsets, utf8_bytes
from featureworks.llm.expressions import let, null_to_empty
from featureworks.llm.rows import ROW_KEY, row_key, unwrap_rows, wrap_rows
from featureworks.llm.suffix_array import SYMBOL_BYTES, mark_repeated_windows
from featureworks.operators.joins import Lookup, enrich
from featureworks.sources.workspace import Scratch, shuffle_partitions, stored

_FRAGMENT_KEY = ["anchor", "digest"]
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_CHUNK = 1 << 17
_SLICE_BYTES = 2 << 20
_SHARD_BYTES = 1 << 17
# Windows per subfragment in each round of skew splitting. At one window, deduplication removes any remaining skew.
_SUBFRAGMENT_WINDOWS = (16, 4, 1)


def remove_repeated_passages(
    docs: DataFrame, window: int = 200, crowd: int = 512
) -> DataFrame:
    """Add ``spans``, the byte ranges removed from each text, and ``kept_bytes``, the remaining content.

    A byte is removed if it is in a substring of ``window`` UTF-8 bytes that also occurs elsewhere in the input,
    including in the same text or overlapping itself. All occurrences are removed, and matches never cross texts.
    ``spans`` are the maximal removed ranges, from ``start`` (inclusive) to ``end`` (exclusive). A span boundary can
    split a multi-byte character, so ``kept_bytes`` is binary.

    Null text is treated as empty. Each row is a separate text regardless of its id, so duplicate rows match each other.
    Empty input gives empty output. ``crowd`` is the skew threshold, by default about one shard's capacity: an anchor
    with more distinct fragments is split across shards, which never affects the result. Input columns are preserved
    unless an output column has the same name.
    """
    if window < 2 * SYMBOL_BYTES:
        raise ValueError(f"window must be at least {2 * SYMBOL_BYTES} bytes")
    texts = docs.select(*row_key(), col("text").alias("text")).where(
        octet_length("text") >= window
    )
    with Scratch(docs.sparkSession, release_shuffles=True) as scratch:
        locations = _find_shared_anchor_locations(texts, window, scratch)
        fragments = scratch.table(_deduplicate_fragments(locations, texts))
        span_lookup = _find_duplicate_spans(
            fragments, window, crowd, _SUBFRAGMENT_WINDOWS, scratch
        )
        spans = stored(_merge_spans_by_parent(locations, ROW_KEY, span_lookup))
    joined = wrap_rows(docs, *row_key()).join(spans, ROW_KEY, "left")
    joined = joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))
    kept_bytes = let(
        null_to_empty(col("row.text")).cast("binary"),
        lambda data: _remove_spans(data, col("spans")),
    )
    return unwrap_rows(joined, {"spans": "spans", "kept_bytes": kept_bytes})


def _find_shared_anchor_locations(
    texts: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return the location of each fragment whose anchor occurs more than once."""
    schema = "id_hash long, text_hash long, anchor long, digest long, start int, length int, lead int"
    with Scratch(texts.sparkSession) as temp_scratch:
        locations = temp_scratch.table(
            texts.mapInArrow(lambda batches: _fragment_batches(batches, window), schema)
        )
        shared_anchors = temp_scratch.table(
            locations.groupBy("anchor").count().where("count > 1").drop("count")
        )
        return scratch.table(
            enrich(locations, Lookup(shared_anchors, ["anchor"]), how="inner")
        )


def _fragment_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        chunks = [
            (row, _extract_fragments(text, first, window))
            for row, text in enumerate(utf8_bytes(batch["text"]))
            for first in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK)
        ]
        row_indices = np.concatenate(
            [np.full(len(chunk["start"]), row) for row, chunk in chunks]
        )
        fragments = {
            name: np.concatenate([chunk[name] for _, chunk in chunks])
            for name in chunks[0][1]
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in ROW_KEY} | fragments
        )


def _extract_fragments(text: bytes, first: int, window: int) -> dict[str, np.ndarray]:
    """Extract fragments from the chunk starting at ``first``. ``lead`` is the anchor's offset within its fragment."""
    chunk = text[first : first + _WINDOWS_PER_CHUNK + window - 1]
    hashes = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1) * _HASH_MULTIPLIER
    width = 8
    while 2 * width <= window // 3:
        hashes ^= hashes >> 32
        hashes = (
            hashes[:-width] * _HASH_MULTIPLIER + hashes[width:]
        ) * _HASH_MULTIPLIER
        width = 2 * width
    # Pack the position into the low bits so that the sliding minimum picks the leftmost hash on ties.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window - width + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    bounds = np.concatenate(
        [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
    )
    starts = bounds[:-1]
    ends = bounds[1:] + (window - 1)
    anchor_offsets = (minima[starts] & _POSITION_MASK).astype(np.int64)
    digests = [
        xxh3_64_intdigest(chunk[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        "anchor": hashes[anchor_offsets].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "start": (starts + first).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
        "lead": (anchor_offsets - starts).astype(np.int32),
    }


def _deduplicate_fragments(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct fragment, with its occurrence count as ``copies`` and its bytes as ``data``."""
    distinct = locations.groupBy(*_FRAGMENT_KEY, "length", "lead").agg(
        count("*").alias("copies"), F.min(struct(*ROW_KEY, "start")).alias("place")
    )
    metadata = struct(*_FRAGMENT_KEY, "length", "lead", "copies", "start")
    by_text = (
        distinct.select("*", "place.*")
        .groupBy(*ROW_KEY)
        .agg(collect_list(metadata).alias("wanted"))
    )
    with_data = let(
        col("text").cast("binary"),
        lambda data: transform(
            "wanted", lambda x: x.withField("data", data.substr(x.start + 1, x.length))
        ),
    )
    return (
        texts.dropDuplicates(ROW_KEY)
        .join(by_text, ROW_KEY)
        .select(inline(with_data))
        .drop("start")
    )


def _find_duplicate_spans(
    fragments: DataFrame,
    window: int,
    crowd: int,
    strides: Sequence[int],
    scratch: Scratch,
) -> Lookup:
    """Return a lookup of the ``spans`` covered by repeated windows, for each fragment that has any."""
    total_bytes = fragments.agg(F.sum("length")).first()[0] or 1
    anchor_counts = fragments.groupBy("anchor").agg(count("*").alias("crowd"))
    skewed_anchors = scratch.table(
        anchor_counts.where((col("crowd") > crowd) & lit(bool(strides)))
    )
    flagged = enrich(fragments, Lookup(skewed_anchors, ["anchor"]))
    shard_id = pmod(xxhash64("anchor"), lit(math.ceil(total_bytes / _SHARD_BYTES)))
    shards = flagged.where("crowd IS NULL").withColumn("shard", shard_id)
    # Shards are small but compute-heavy, so set the partition count explicitly to prevent AQE from coalescing them.
    shards = shards.repartition(
        shuffle_partitions(fragments.sparkSession), "shard"
    ).groupBy("shard")
    spans = shards.applyInArrow(
        lambda shard: _search_shard(shard, window),
        f"anchor long, digest long, spans {_SPANS_SCHEMA}",
    )
    if not skewed_anchors.isEmpty():
        locations = _find_shared_subfragment_locations(
            flagged.where("crowd IS NOT NULL"), window, strides[0], scratch
        )
        distinct = locations.groupBy(*_FRAGMENT_KEY, "length", "lead", "data").agg(
            F.sum("copies").alias("copies")
        )
        span_lookup = _find_duplicate_spans(
            scratch.table(distinct), window, crowd, strides[1:], scratch
        )
        spans = spans.unionByName(
            _merge_spans_by_parent(locations, ["whole"], span_lookup).select(
                "whole.*", "spans"
            )
        )
    return Lookup(scratch.table(spans, replacing=fragments), _FRAGMENT_KEY)


def _find_shared_subfragment_locations(
    fragments: DataFrame, window: int, stride: int, scratch: Scratch
) -> DataFrame:
    """Split fragments into subfragments of up to ``stride`` windows, each at offset ``start`` in its parent ``whole``.

    A subfragment's anchor is a hash of the parent anchor, the distance from it, and the bytes common to all of its
    windows. As with fragments, a subfragment whose anchor occurs once has no repeated window and is dropped.
    """
    lead = col("lead")
    last_start = col("length") - window
    data = col("data")
    distances = sequence(
        lead - last_start - (lead - last_start) % stride, lead, lit(stride)
    )
    common_start = lead - col("distance")
    start = greatest(common_start - stride + 1, lit(0))
    length = least(common_start, last_start) - start + window
    subfragments = fragments.withColumn("distance", explode(distances)).select(
        struct(*_FRAGMENT_KEY).alias("whole"),
        xxhash64(
            "anchor",
            "distance",
            data.substr(common_start + 1, lit(window - stride + 1)),
        ).alias("anchor"),
        start.alias("start"),
        length.alias("length"),
        (lead - start).alias("lead"),
        data.substr(start + 1, length).alias("data"),
        "copies",
    )
    shared = (
        subfragments.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    locations = enrich(
        subfragments, Lookup(scratch.table(shared), ["anchor"]), how="inner"
    )
    return scratch.table(locations.withColumn("digest", xxhash64("data")))


def _merge_spans_by_parent(
    locations: DataFrame, parent_key: Sequence[str], span_lookup: Lookup
) -> DataFrame:
    """Convert fragment-relative ``spans`` to parent offsets and merge them per parent."""
    joined = enrich(
        locations.select(*parent_key, *_FRAGMENT_KEY, col("start").alias("at")),
        span_lookup,
        how="inner",
    )
    span = _make_span(col("at") + col("start"), col("at") + col("end"))
    exploded = joined.select(*parent_key, "at", inline("spans"))
    return exploded.groupBy(*parent_key).agg(
        _merge_spans(collect_set(span)).alias("spans")
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Concatenate a shard's fragments, aligning each anchor to a symbol boundary, and find the repeated windows."""
    data, starts = bytearray(), []
    for fragment, lead in zip(
        utf8_bytes(shard["data"]), shard["lead"].to_numpy().tolist()
    ):
        data += bytes(-(len(data) + lead) % SYMBOL_BYTES)
        starts.append(len(data))
        data += fragment
    weights = np.zeros(len(data), np.int64)
    for start, length, copies in zip(
        starts, shard["length"].to_numpy().tolist(), shard["copies"].to_numpy()
    ):
        weights[start : start + length - window + 1] = copies

    edges = np.flatnonzero(
        np.diff(
            mark_repeated_windows(bytes(data), weights, window),
            prepend=False,
            append=False,
        )
    )
    span_starts = edges[::2]
    span_ends = edges[1::2] + (window - 1)
    fragment_indices = np.searchsorted(starts, span_starts, "right") - 1
    bases = np.array(starts)[fragment_indices]
    spans = pa.StructArray.from_arrays(
        [np.int32(span_starts - bases), np.int32(span_ends - bases)], ["start", "end"]
    )
    row_indices, counts = np.unique(fragment_indices, return_counts=True)
    spans_by_fragment = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), spans
    )
    return (
        shard.select(_FRAGMENT_KEY)
        .take(row_indices)
        .append_column("spans", spans_by_fragment)
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Spans are never nested, so sorting by start also sorts by end."""

    def merge(ordered: Column) -> Column:
        opening = F.filter(
            ordered, lambda span, i: (i == 0) | (get(ordered, i - 1).end < span.start)
        )
        last = size(ordered) - 1
        closing = F.filter(
            ordered,
            lambda span, i: (i == last) | (span.end < get(ordered, i + 1).start),
        )
        return zip_with(opening["start"], closing["end"], _make_span)

    return let(sort_array(spans), merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    # Only strings can be concatenated in linear time. Binary/string casts neither validate nor modify the bytes.
    return concat_ws("", gaps).cast("binary")
