"""Document frequencies and per-document term weight sums, for vocabularies that grow with the corpus.

With bigrams, most terms are too rare for a broadcast or map-side combine, and one row per term would be many times
larger than the text. Instead, each task splits its documents into tiles and deduplicates the terms of each tile. Terms
are hash-partitioned into buckets, whose number grows with the corpus, and the data for each (tile, bucket) pair is
shuffled as one compressed Arrow table. Terms are compared as full strings, and none is dropped.
"""

import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit

from featureworks.functions.columns import ColumnLike, col, cols, alias_columns
from featureworks.operators.aggregates import aggregate

# These limits bound per-task memory use. Term counts include duplicates.
_TERMS_PER_TILE = 1 << 22
_TERMS_PER_BUCKET = 1 << 22
# Fraction of documents sampled to estimate the bucket count. The bucket count does not affect results.
_SIZING_SAMPLE_FRACTION = 0.02
_BYTE_HASHES = np.random.RandomState(0).randint(1 << 32, size=256, dtype=np.uint32)
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "tile": pa.string(),
        "kind": pa.string(),
        "content": pa.binary(),
    }
)
_SHUFFLE_BLOCK_DDL = "bucket int, tile string, kind string, content binary"


def count_documents(
    documents: DataFrame, terms: ColumnLike, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ``token`` with its document frequency among the documents matching each condition."""
    rows = documents.select(col(terms).alias("_terms"), *alias_columns(conditions))
    names = list(conditions)
    buckets = _bucket_count(documents, terms)

    def count_per_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            tokens, term_ids, doc_ids = _build_postings(tile["_terms"])
            masks = {
                name: tile[name]
                .fill_null(False)
                .to_numpy(zero_copy_only=False)[doc_ids]
                for name in names
            }
            counts = {
                name: np.bincount(term_ids[masks[name]], minlength=len(tokens)).astype(
                    np.int32
                )
                for name in names
            }
            yield _partition_by_token(
                pa.table({"token": tokens, **counts}), buckets, "counts"
            )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        counts = pa.concat_tables(_deserialise_blocks(blocks, "counts")).group_by(
            "token", use_threads=False
        )
        sums = counts.aggregate([(name, "sum") for name in names])
        return _rechunk_table(
            pa.table(
                {
                    "token": sums["token"],
                    **{name: sums[f"{name}_sum"] for name in names},
                }
            )
        )

    schema = rows.select(
        lit(None).cast("string").alias("token"), *_null_columns(names, "bigint")
    ).schema
    blocks = rows.mapInArrow(count_per_tile, _SHUFFLE_BLOCK_DDL)
    return (
        blocks.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_counts, schema)
    )


def sum_term_weights(
    documents: DataFrame, terms: ColumnLike, keep: Sequence[str], weights: DataFrame
) -> DataFrame:
    """Sum each weight over the distinct terms of each document; ``keep`` must include the document id.

    ``weights`` has one row per ``token`` and any number of weight columns. Null weights and unknown terms count as 0.
    If a retried task reads its documents in a different order, the job fails rather than misattribute their sums.
    """
    names = [name for name in weights.columns if name != "token"]
    buckets = _bucket_count(documents, terms, weights.count())

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_index, tile in enumerate(_iter_tiles(batches)):
            keys = _packed(pa.table(tile.drop_columns("_terms")))
            tile_id = (
                f"{TaskContext.get().partitionId()}-{tile_index}-{zlib.crc32(keys)}"
            )
            yield _build_shuffle_blocks(
                [(zlib.crc32(tile_id.encode()) % buckets, tile_id, "keys", keys)]
            )
            tokens, term_ids, doc_ids = _build_postings(tile["_terms"])
            offsets = np.append(
                0, np.bincount(term_ids, minlength=len(tokens)).cumsum()
            ).astype(np.int32)
            postings = pa.ListArray.from_arrays(offsets, doc_ids)
            yield _partition_by_token(
                pa.table({"token": tokens, "holders": postings}),
                buckets,
                "terms",
                tile_id,
            )

    def emit_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, _TERMS_PER_TILE // (1 + len(names))):
            yield _partition_by_token(table, buckets, "weights")

    def join_weights(blocks: pa.Table) -> pa.Table:
        results = []
        vocabulary = _deserialise_blocks(blocks, "weights")
        term_tables = _deserialise_blocks(blocks, "terms")
        if not vocabulary:
            vocabulary = [
                pa.schema(
                    {"token": pa.string(), **dict.fromkeys(names, pa.float64())}
                ).empty_table()
            ]
        if term_tables:
            vocabulary = pa.concat_tables(vocabulary).combine_chunks()
            vocab_indices = pc.index_in(
                pa.concat_tables(term_tables)["token"], vocabulary["token"]
            )
            offset = 0
            for tile_id, tile_terms in zip(
                _filter_by_kind(blocks, "terms")["tile"].to_pylist(), term_tables
            ):
                indices = vocab_indices.slice(offset, len(tile_terms))
                offset = offset + len(tile_terms)
                matched = vocabulary.select(names).take(indices.drop_null())
                matched = matched.append_column(
                    "holders", tile_terms["holders"].filter(indices.is_valid())
                )
                results.append((None, tile_id, "answers", _packed(matched)))
        return pa.concat_tables(
            [
                _filter_by_kind(blocks, "keys").cast(_SHUFFLE_BLOCK_SCHEMA),
                pa.table(_build_shuffle_blocks(results)),
            ]
        )

    def sum_tile_weights(blocks: pa.Table) -> pa.Table:
        if len(blocks) != 1 + buckets:
            raise RuntimeError(
                "a task that was run again found its documents in another order"
            )
        (keys,) = _deserialise_blocks(blocks, "keys")
        sums = np.zeros((len(names), len(keys)))
        for matched in map(
            _deserialise_table, _filter_by_kind(blocks, "answers")["content"]
        ):
            postings = matched["holders"].combine_chunks()
            doc_ids = postings.flatten().to_numpy().astype(np.intp)
            doc_counts = postings.value_lengths().to_numpy()
            for doc_sums, name in zip(sums, names):
                doc_sums += np.bincount(
                    doc_ids, matched[name].to_numpy().repeat(doc_counts), len(keys)
                )
        return pa.table([*keys.columns, *sums], [*keys.column_names, *names])

    weight_cols = {name: coalesce(col(name).cast("double"), lit(0.0)) for name in names}
    blocks = documents.select(*cols(keep), col(terms).alias("_terms")).mapInArrow(
        emit_postings, _SHUFFLE_BLOCK_DDL
    )
    blocks = blocks.union(
        weights.select("token", *alias_columns(weight_cols)).mapInArrow(
            emit_weights, _SHUFFLE_BLOCK_DDL
        )
    )
    joined = (
        blocks.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(join_weights, _SHUFFLE_BLOCK_DDL)
    )
    schema = documents.select(*cols(keep), *_null_columns(names, "double")).schema
    sums = (
        joined.repartition(buckets, "tile")
        .groupBy("tile")
        .applyInArrow(sum_tile_weights, schema)
    )
    return aggregate(sums, keep, {name: F.sum(col(name)) for name in names})


def _bucket_count(documents: DataFrame, terms: ColumnLike, vocabulary: int = 0) -> int:
    n_sampled = (
        documents.sample(_SIZING_SAMPLE_FRACTION, seed=0)
        .agg(F.sum(array_size(col(terms))))
        .first()[0]
        or 0
    )
    min_buckets = (
        int(n_sampled / _SIZING_SAMPLE_FRACTION + vocabulary) // _TERMS_PER_BUCKET + 1
    )
    return max(min_buckets, documents.sparkSession.sparkContext.defaultParallelism)


def _null_columns(names: Sequence[str], kind: str) -> list[Column]:
    return [lit(None).cast(kind).alias(name) for name in names]


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into tiles of whole documents, small enough for a document index to fit in 16 bits."""
    for batch in batches:
        sizes = np.maximum(
            batch["_terms"].value_lengths().fill_null(0).to_numpy(),
            (_TERMS_PER_TILE >> 16) + 1,
        )
        starts = np.flatnonzero(
            np.diff((sizes.cumsum() - sizes) // _TERMS_PER_TILE, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _rechunk_table(table: pa.Table) -> pa.Table:
    """Split the table into record batches small enough for the JVM to read one at a time."""
    return pa.Table.from_batches(table.to_batches(1 << 16), table.schema)


def _build_postings(
    term_lists: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms and the sorted, deduplicated (term index, document index) pairs as parallel arrays."""
    encoded = term_lists.flatten().dictionary_encode()
    doc_ids = np.arange(len(term_lists)).repeat(
        term_lists.value_lengths().fill_null(0).to_numpy()
    )
    pairs = np.sort(
        encoded.indices.fill_null(-1).to_numpy().astype(np.int64) << 16 | doc_ids
    )
    pairs = pairs[(np.diff(pairs, prepend=-1) != 0) & (pairs >= 0)]
    return encoded.dictionary, pairs >> 16, pairs.astype(np.uint16)


def _partition_by_token(
    table: pa.Table, buckets: int, kind: str, tile: str | None = None
) -> pa.RecordBatch:
    """Hash-partition rows by ``token`` into one shuffle block per bucket, including empty buckets."""
    tokens = table["token"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(
        tokens.buffers()[1], np.int64, len(tokens) + 1, 8 * tokens.offset
    )
    hashes = np.append(
        np.uint32(0), _BYTE_HASHES[np.frombuffer(tokens.buffers()[2] or b"", np.uint8)]
    )
    bucket_ids = (np.diff(hashes.cumsum(dtype=np.uint32)[offsets]) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    table, ends = (
        table.take(bucket_ids.argsort(kind="stable")),
        np.bincount(bucket_ids, minlength=buckets).cumsum(),
    )
    return _build_shuffle_blocks(
        [
            (i, tile, kind, _packed(table[start:end]))
            for i, (start, end) in enumerate(pairwise([0, *ends]))
        ]
    )


def _build_shuffle_blocks(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_SHUFFLE_BLOCK_SCHEMA.names, row)) for row in rows],
        _SHUFFLE_BLOCK_SCHEMA,
    )


def _filter_by_kind(blocks: pa.Table, kind: str) -> pa.Table:
    return blocks.filter(pc.equal(blocks["kind"], kind))


def _deserialise_blocks(blocks: pa.Table, kind: str) -> list[pa.Table]:
    return list(map(_deserialise_table, _filter_by_kind(blocks, kind)["content"]))


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table if len(table) else table.schema.empty_table())
    return sink.getvalue().to_pybytes()


def _deserialise_table(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
