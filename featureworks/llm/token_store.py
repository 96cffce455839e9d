"""Parquet storage for token ids with support for selective reads.

Each document is a row with a list of token ids, and the files (shards) are sorted by document id. Row groups and pages
have a configured size, and every column has a page index. Reading a range of documents or tokens therefore decodes only
the required pages, and reading just counts and offsets decodes no token ids at all.

Rows store shard-relative offsets, so all shards can be tokenised and written in parallel in a single pass. A metadata
table with one row per shard maps these to global offsets in the token stream.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from featureworks.functions.columns import all_of, alias_columns
from featureworks.llm.batches import iter_utf8_bytes, slice_batches, lengths_to_offsets
from featureworks.llm.byte_bpe import ByteBpe
from featureworks.llm.rows import count_rows_and_bytes
from featureworks.operators.aggregates import aggregate
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.ordering import OrderedRows
from featureworks.sources import files
from featureworks.sources.workspace import Scratch

_TOKEN_ROW_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, shard_end bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, file string, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint, first_token bigint"
# Bytes of text whose words a task holds in memory at once, in addition to the tokenizer's cache.
_SLICE_BYTES = 8 << 20
_TOKENS_PER_BATCH = 1 << 19
# Per-row overhead in the size estimate, so that a table of empty texts is still sharded.
_ROW_BYTES = 32
# Minimum amount of text that justifies using another core.
_MIN_SHARD_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenLayout:
    """Parquet size and encoding settings. ``shard_bytes`` measures input text; the other sizes measure encoded data.

    Dictionary encoding bit-packs ids according to the row group's cardinality, which works well for text. Delta
    encoding avoids reading a dictionary page first. A page holds at most ``page_rows`` documents and never splits one.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_bytes: int = 64 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 512

    def writer_options(self) -> dict:
        uses_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": "zstd",
            # Parquet v2 delta-encodes all integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": uses_dictionary,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary widely, so check the page size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
            "maxRecordsPerFile": 0,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory fully written by ``write_token_store``.

    ``shards`` lists each ``file`` with its ``first_id``, ``last_id``, ``n_docs``, ``n_tokens`` and ``first_token``.
    """

    shards: DataFrame
    end_id: int
    _rows: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        end_id = files.read_json(spark, f"{path}/store.json")["end_id"]
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"),
            end_id,
            _read_token_rows(spark, path),
        )

    def documents(
        self, first_id: int | None = None, last_id: int | None = None
    ) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

        Bounds are inclusive. If either is given, only the matching pages are read and rows with a null ``doc_id`` are
        excluded. The ``ids`` column is decoded only if it is selected.
        """
        shard_filters, row_filters = [], []
        if first_id is not None:
            shard_filters = [col("last_id") >= first_id]
            row_filters = [col("doc_id") >= first_id]
        if last_id is not None:
            shard_filters = [*shard_filters, col("first_id") <= last_id]
            row_filters = [*row_filters, col("doc_id") <= last_id]
        return self._read(
            all_of([self._in_files_of(all_of(shard_filters)), *row_filters])
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the token range ``[start, end)`` as ``documents`` rows trimmed to that range."""
        first_token = col("first_token")
        overlaps_range = (
            (first_token < end)
            & (first_token + col("n_tokens") > start)
            & lit(start < end)
        )
        shard_offset = struct("shard", first_token)
        first, last = (
            self.shards.where(overlaps_range)
            .agg(F.min(shard_offset), F.max(shard_offset))
            .first()
        )
        if first is None:
            return self._read(lit(False))
        shard = col("shard")
        row_filters = [
            self._in_files_of(overlaps_range) & shard.between(first.shard, last.shard),
            (shard > first.shard) | (col("shard_end") > start - first.first_token),
            (shard < last.shard) | (col("shard_start") < end - last.first_token),
        ]
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return self._read(all_of(row_filters)).select(
            "doc_id",
            *alias_columns({"start": slice_start, "n_tokens": length, "ids": ids}),
        )

    def _in_files_of(self, shard_filter: Column) -> Column:
        """Build a file-pruning predicate that limits the scan to the matching shards."""
        min_file, max_file = (
            self.shards.where(shard_filter).agg(F.min("file"), F.max("file")).first()
        )
        return col("_metadata.file_name").between(lit(min_file), lit(max_file))

    def _read(self, row_filter: Column) -> DataFrame:
        enriched_df = enrich(
            self._rows.where(row_filter),
            Lookup(self.shards.select("shard", "first_token"), ["shard"]),
        )
        shard_start = col("shard_start")
        offsets = {
            "start": col("first_token") + shard_start,
            "n_tokens": col("shard_end") - shard_start,
        }
        return enriched_df.select("doc_id", *alias_columns(offsets), "ids")


def write_token_store(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    path: str,
    layout: TokenLayout = TokenLayout(),
) -> TokenStore:
    """Write each row's token ids, followed by ``end_id``, to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only the end id, and long text is never truncated. Null ids sort first. Rows with the
    same id are ordered by text hash, and duplicate rows are preserved. Other columns are ignored, and empty input
    produces an empty store. The store can be opened only after the write completes.
    """
    spark, (row_count, total_bytes) = docs.sparkSession, count_rows_and_bytes(docs)
    total_bytes += row_count * _ROW_BYTES
    parallelism = min(
        total_bytes // _MIN_SHARD_BYTES, spark.sparkContext.defaultParallelism
    )
    # Salt with the input partition id to spread duplicate rows, which could otherwise produce an oversized shard.
    sort_keys = {
        "doc_id": col("doc_id").cast("bigint"),
        "hash": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    shard_count = max(math.ceil(total_bytes / layout.shard_bytes), parallelism, 1)
    sorted_df = (
        docs.select(*alias_columns(sort_keys), "text")
        .repartitionByRange(shard_count, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts_df = sorted_df.select(
        "doc_id", spark_partition_id().alias("shard"), col("text").alias("text")
    )
    encoded_df = texts_df.mapInArrow(
        lambda batches: _tokenize_batches(batches, tokenizer, end_id), _TOKEN_ROW_SCHEMA
    )
    encoded_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    aggregations = {
        "file": F.max("_metadata.file_name"),
        "first_id": F.min("doc_id"),
        "last_id": F.max("doc_id"),
        "n_docs": count("*"),
        "n_tokens": F.max("shard_end"),
    }
    with Scratch(spark) as scratch:
        shards_df = scratch.table(
            aggregate(_read_token_rows(spark, path), ["shard"], aggregations)
        )
        OrderedRows.of(shards_df, ["shard"]).sum_before(
            {"first_token": "n_tokens"}
        ).rows.write.parquet(f"{path}/shards")
    files.write_json(
        spark, f"{path}/store.json", {"end_id": end_id, "layout": vars(layout)}
    )
    return TokenStore.open(spark, path)


def ids_crc32(ids_col: str) -> Column:
    """Compute the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("bigint")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return checksums(ids_col)


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_ROW_SCHEMA).parquet(f"{path}/tokens")


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe, end_id: int
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    end_token = np.array([end_id], np.int32)
    for batch in slice_batches(batches, _SLICE_BYTES):
        buffer, buffered_tokens = [], 0
        for rows_encoded, ids in enumerate(
            tokenizer.encode(iter_utf8_bytes(batch["text"])), start=1
        ):
            buffer.append(ids)
            buffered_tokens += len(ids) + 1
            if buffered_tokens >= _TOKENS_PER_BATCH or rows_encoded == len(batch):
                rows = batch[rows_encoded - len(buffer) : rows_encoded]
                offsets = lengths_to_offsets([len(tokens) + 1 for tokens in buffer])
                values = np.concatenate(
                    [part for tokens in buffer for part in (tokens, end_token)],
                    dtype=np.int32,
                )
                id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
                offset_cols = {
                    "shard_start": shard_offset + offsets[:-1],
                    "shard_end": shard_offset + offsets[1:],
                }
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": rows["shard"],
                        **offset_cols,
                        "ids": id_lists,
                    }
                )
                buffer, shard_offset, buffered_tokens = (
                    [],
                    shard_offset + buffered_tokens,
                    0,
                )
