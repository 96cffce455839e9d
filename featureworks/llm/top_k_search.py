"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Queries are hash-partitioned into blocks and candidates into shards, and a task processes one block-shard pair. It
builds an inverted index of the shard one segment at a time. Each query accumulates the weighted postings of its terms
into a dense array of candidate scores, and a partial sort selects the top k. The task merges results across segments,
and Spark merges them across shards. Neither side is broadcast or collected, and a task emits only ``k`` scores per
query and shard.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.group import GroupedData
from pyspark.sql.types import IntegralType

from featureworks.functions.columns import finite
from featureworks.llm.batches import highest, lengths_to_offsets
from featureworks.llm.expressions import let
from featureworks.llm.rows import optimizer_barrier
from featureworks.operators.ordering import top_k_per_group
from featureworks.sources.workspace import shuffle_partitions

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]

# Sized so that a segment's postings stay in the CPU cache while all queries in a block are scored.
_SEGMENT_TERMS = 1 << 19


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantised to a sparse vector of non-zero ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    valid_df = embeddings.where(forall("embedding", lambda x: finite(x).isNotNull()))
    quantised = transform("embedding", lambda x: floor(x.cast("double") * scale))
    entries = transform(
        quantised,
        lambda weight, term: struct(term.alias("term"), weight.alias("weight")),
    )
    sparse = let(
        F.filter(entries, lambda entry: entry["weight"] != 0),
        lambda nonzero: struct(
            nonzero["term"].alias("terms"), nonzero["weight"].alias("weights")
        ),
    )
    return valid_df.select("vec_id", optimizer_barrier(sparse))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_terms: int = 1 << 20,
    shard_terms: int = 1 << 22,
    segment_terms: int = _SEGMENT_TERMS,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of up to ``k`` top candidates for each ``query_id``.

    Both inputs have an integer ``vec_id`` and equal-length arrays of distinct integer ``terms`` and their ``weights``.
    If all weights are integers, scores are 64-bit integers and must not overflow; otherwise they are doubles. A
    candidate with no shared terms scores 0 and is still ranked. Ties go to the smaller id. ``skip_own_id`` excludes
    the candidate with the same id as the query.

    Rows containing a null or a non-finite weight are dropped. Rows are deduplicated by id, using a content hash as the
    tie-breaker. If either input is empty, so is the result. A task holds about ``block_terms`` query terms and
    ``shard_terms`` candidate terms. Each row is replicated to every partition of the other side, so set both as high as
    memory allows. To avoid idle tasks, shards can shrink to ``segment_terms``, the number of terms indexed at a time.
    """
    is_integral = all(
        isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    score_type = "bigint" if is_integral else "double"
    queries, candidates = _filter_valid_vectors(
        queries, score_type
    ), _filter_valid_vectors(candidates, score_type)
    block_count = math.ceil(_count_terms(queries) / block_terms)
    candidate_terms = _count_terms(candidates)
    terms_per_task = (
        candidate_terms * block_count / shuffle_partitions(queries.sparkSession)
    )
    partition_counts = {
        "block": block_count,
        "shard": math.ceil(
            candidate_terms / min(max(terms_per_task, segment_terms), shard_terms)
        ),
    }
    cogrouped = _partition_and_replicate(
        queries, "block", "shard", partition_counts
    ).cogroup(_partition_and_replicate(candidates, "shard", "block", partition_counts))
    shard_top_k_df = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own_id, segment_terms),
        f"query_id long, vec_id long, score {score_type}",
    )
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    score_desc = bitwise_not("score") if is_integral else -col("score")
    ranked_df = top_k_per_group(
        shard_top_k_df, ["query_id"], [score_desc, "vec_id"], k, "rank"
    )
    return ranked_df.select(
        "query_id", col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame, score_type: str) -> DataFrame:
    column_types = {
        "vec_id": "bigint",
        "terms": "array<bigint>",
        "weights": f"array<{score_type}>",
    }
    typed_df = vectors.select(
        *[col(name).cast(dtype).alias(name) for name, dtype in column_types.items()]
    )
    has_valid_entries = forall("terms", lambda term: term.isNotNull()) & forall(
        "weights", lambda x: finite(x).isNotNull()
    )
    return typed_df.where(
        col("vec_id").isNotNull()
        & has_valid_entries
        & (size("terms") == size("weights"))
    )


def _count_terms(vectors: DataFrame) -> int:
    """Count terms, adding one per row so that empty vectors contribute to the size estimate."""
    return vectors.agg(F.sum(size("terms") + 1)).first()[0] or 1


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    replica_col: str,
    partition_counts: dict[str, int],
) -> GroupedData:
    """Hash-partition rows by id and replicate each to every partition of the other side."""
    hash_cols = {
        partition_col: pmod(F.hash("vec_id"), lit(partition_counts[partition_col])),
        "content": xxhash64("terms", "weights"),
    }
    replica_ids = explode(sequence(lit(0), lit(partition_counts[replica_col] - 1)))
    return (
        vectors.withColumns(hash_cols)
        .withColumn(replica_col, replica_ids)
        .groupBy("block", "shard")
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, segment_terms: int
) -> pa.Table:
    block, shard = _deduplicate_by_id(block), _deduplicate_by_id(shard)
    starts = lengths_to_offsets(pc.list_value_length(shard["terms"]).to_numpy() + 1)[
        :-1
    ]
    bounds = [0, *(np.flatnonzero(np.diff(starts // segment_terms)) + 1), len(shard)]
    segment_results = (
        _search_segment(block, shard[start:end], k, skip_own_id)
        for start, end in pairwise(bounds)
    )
    return reduce(
        lambda acc, result: _top_k_per_query(pa.concat_tables([acc, result]), k),
        segment_results,
    )


def _top_k_per_query(results: pa.Table, k: int) -> pa.Table:
    ordered = results.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def _search_segment(
    block: pa.Table, segment: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    candidate_ids = segment["vec_id"].to_numpy()
    postings = _build_postings(segment)
    score_type = segment["weights"].type.value_type
    query_ids, top_ids, top_scores = [], [], []
    for query_id, terms, weights in _rows(block):
        scores = np.zeros(len(candidate_ids), score_type.to_pandas_dtype())
        for term, weight in zip(terms, weights):
            if term in postings:
                row_indices, posting_weights = postings[term]
                scores[row_indices] += weight * posting_weights
        top_indices = highest(scores, k + skip_own_id)
        top_indices = (
            top_indices[candidate_ids[top_indices] != query_id][:k]
            if skip_own_id
            else top_indices
        )
        query_ids += [query_id] * len(top_indices)
        top_ids += candidate_ids[top_indices].tolist()
        top_scores += scores[top_indices].tolist()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    return pa.table([query_ids, top_ids, top_scores], schema=schema)


def _deduplicate_by_id(vectors: pa.Table) -> pa.Table:
    """Return the row with the smallest content hash for each id, sorted by id."""
    ordered = vectors.sort_by([("vec_id", "ascending"), ("content", "ascending")])
    return ordered.take(np.unique(ordered["vec_id"].to_numpy(), return_index=True)[1])


def _rows(vectors: pa.Table) -> Iterator[tuple[int, list, list]]:
    for row in zip(vectors["vec_id"], vectors["terms"], vectors["weights"]):
        yield tuple(value.as_py() for value in row)


def _build_postings(segment: pa.Table) -> Postings:
    """Map each term to its row indices and weights. Terms in most rows use a dense array for faster accumulation."""
    terms, weights = (
        pc.list_flatten(segment[name]).to_numpy() for name in ("terms", "weights")
    )
    row_indices = np.repeat(
        np.arange(len(segment)), pc.list_value_length(segment["terms"]).to_numpy()
    )
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, (start, end) in zip(
        unique_terms.tolist(), pairwise([*starts, len(order)])
    ):
        entry_indices = order[start:end]
        if 2 * len(entry_indices) > len(segment):
            dense = np.zeros(len(segment), weights.dtype)
            dense[row_indices[entry_indices]] = weights[entry_indices]
            postings[term] = slice(None), dense
        else:
            postings[term] = row_indices[entry_indices], weights[entry_indices]
    return postings
