"""Find near-duplicate document groups and pairs with an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus to order them by ascending frequency (see ``shingle_counts``).
2. Generate prefix signatures for each document (see ``signatures``) and deduplicate identical shingle sets.
3. Verify the sets in each signature's posting list against a single pivot set. This connects a group of
   near-duplicates in time linear in its size.
4. For posting lists that still span multiple components, prune most pairs with a similarity bound (see ``bunches``)
   and verify the rest, so no link that would merge components is missed. Only ``jaccard_links`` enumerates the pairs
   within a component.
"""

import math
from collections import defaultdict
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from featureworks.llm.batches import utf8_bytes
from featureworks.llm.bunches import (
    find_unresolved_pairs,
    pair_with_centres,
    find_candidate_clusters,
)
from featureworks.llm.components import connected_components, with_component
from featureworks.llm.rows import count_rows_and_bytes, unwrap_rows, wrap_rows
from featureworks.llm.shingle_counts import count_shingles, decode_levels
from featureworks.llm.signatures import overlap_sizes, prefix_signatures, shingle_set
from featureworks.operators.joins import Lookup, enrich
from featureworks.sources.workspace import Scratch, shuffle_partitions, stored

# Each signature's posting list is hash-partitioned to stay roughly within these shingle and posting counts.
_SHINGLES_PER_PARTITION = 500_000
_PART_HOLDERS = 500
_PAIR_COLUMNS = ["left", "right"]


class Links(NamedTuple):
    pairs: DataFrame
    members: DataFrame


def jaccard_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, block_bytes: int = 8 << 20
) -> DataFrame:
    """Group near-duplicates, returning ``n_shingles``, ``component_id`` and ``same_set_as`` for each ``doc_id``.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased; a shorter text
    is a single shingle. Shingles are compared by 64-bit hash. Two documents are linked if their Jaccard similarity is
    at least ``percent`` / 100. ``component_id`` is the minimum id in the connected component, and ``same_set_as`` is
    the minimum id with an identical set. Null, empty and blank texts have empty sets and never match, even each other.

    Ids must be integers. Rows with the same id form one document with the union of their shingles; rows with a null
    id are ignored. Empty input returns no rows. Each task holds ``block_bytes`` of text (or a single longer text) plus
    about twelve times that in arrays. Larger blocks produce fewer, larger shuffle records.
    """
    with Scratch(docs.sparkSession, release_shuffles=True) as scratch:
        sets, members = _deduplicate_sets(docs, width, percent, block_bytes, scratch)
        grouped = with_component(
            members,
            "same_set_as",
            _find_components(sets, percent, scratch),
            "component_id",
        )
        return stored(
            grouped.select("doc_id", "n_shingles", "component_id", "same_set_as")
        )


def jaccard_links(
    docs: DataFrame, width: int = 5, percent: int = 80, block_bytes: int = 8 << 20
) -> Links:
    """Return all links underlying ``jaccard_groups``, for auditing a threshold or applying custom clustering.

    ``members`` has one row per ``doc_id`` with ``n_shingles``, ``same_set_as`` and ``n_links``, the number of other
    documents linked to it, including exact duplicates. ``pairs`` has one row per link between distinct sets, with
    each set's minimum id as ``left`` and ``right`` (``left < right``), plus ``n_shared`` and ``n_union``.

    Edge cases are handled as in ``jaccard_groups``. Identical sets add no join cost, but the number of links is
    quadratic in the number of near-duplicates. Task size stays bounded, but prefer ``jaccard_groups`` if it suffices.
    """
    with Scratch(docs.sparkSession, release_shuffles=True) as scratch:
        sets, members = _deduplicate_sets(docs, width, percent, block_bytes, scratch)
        holders, members = scratch.table(
            _build_postings(sets, percent, scratch)
        ), scratch.table(members)
        candidates = _pair_with_pivots(holders).union(_self_join_postings(holders))
        candidates = scratch.table(
            candidates.groupBy(*_PAIR_COLUMNS).agg(F.min("tile").alias("tile"))
        )
        pairs = stored(_verify_pairs(candidates, sets, percent))
        link_counts = Lookup(
            scratch.table(_count_links(pairs, members, scratch)), ["same_set_as"]
        )
        return Links(pairs, stored(enrich(members, link_counts)))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop near-duplicates, keeping rows with each group's minimum id and rows with a null id unchanged."""
    duplicate_ids = (
        jaccard_groups(docs, width, percent)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return unwrap_rows(
        wrap_rows(docs, col("doc_id")).join(duplicate_ids, "doc_id", "anti"), {}
    )


def _deduplicate_sets(
    docs: DataFrame, width: int, percent: int, block_bytes: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets keyed by minimum id, and each document with that id as ``same_set_as``."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text").dropna(
        subset="doc_id"
    )
    sets = scratch.table(_compute_set_signatures(texts, width, percent, block_bytes))
    canonical_ids = scratch.table(
        sets.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    distinct_sets = scratch.table(
        sets.join(canonical_ids.select(col("first").alias("doc_id")), "doc_id", "semi")
    )
    members = enrich(
        sets.select("doc_id", "n_shingles", "digest"), Lookup(canonical_ids, ["digest"])
    )
    return distinct_sets, members.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("same_set_as")
    )


def _count_links(pairs: DataFrame, members: DataFrame, scratch: Scratch) -> DataFrame:
    """Count the documents with an identical or linked set per ``same_set_as``, excluding the document itself."""
    doc_counts = scratch.table(
        members.groupBy("same_set_as").agg(count("*").alias("copies"))
    )
    edges = (
        pairs.select(*_PAIR_COLUMNS)
        .union(pairs.select(*reversed(_PAIR_COLUMNS)))
        .toDF("same_set_as", "partner")
    )
    neighbour_counts = enrich(
        edges, Lookup(doc_counts.toDF("partner", "copies"), ["partner"])
    ).drop("partner")
    return (
        doc_counts.union(neighbour_counts)
        .groupBy("same_set_as")
        .agg((F.sum("copies") - 1).alias("n_links"))
    )


def _compute_set_signatures(
    texts: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Compute each document's shingle count, plus the set digest and signatures if it could have a match.

    For these candidates, ``shingles`` holds only the shingles that also occur in another document. The texts are
    shuffled once and read twice.
    """
    n_blocks = max(
        math.ceil(count_rows_and_bytes(texts)[1] / block_bytes),
        shuffle_partitions(texts.sparkSession),
    )
    blocks = (
        texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
        .repartition("block")
        .groupBy("block")
    )
    levels = count_shingles(
        blocks,
        n_blocks,
        lambda block: np.concatenate(list(_build_shingle_sets(block, width).values())),
    )
    return blocks.cogroup(levels.groupBy("sender")).applyInArrow(
        lambda block, encoded_levels: _compute_block_signatures(
            block, encoded_levels, width, percent
        ),
        "doc_id long, n_shingles long, digest binary, shingles binary, signatures array<long>, reaches array<int>",
    )


def _build_shingle_sets(block: pa.Table, width: int) -> dict[int, np.ndarray]:
    texts_by_id = defaultdict(list)
    for doc_id, text in zip(block["doc_id"].to_pylist(), utf8_bytes(block["text"])):
        texts_by_id[doc_id].append(text)
    return {doc_id: shingle_set(texts, width) for doc_id, texts in texts_by_id.items()}


def _compute_block_signatures(
    block: pa.Table, encoded_levels: pa.Table, width: int, percent: int
) -> pa.Table:
    sets = _build_shingle_sets(block, width)
    sizes = [len(shingles) for shingles in sets.values()]
    _, inverse_indices = np.unique(
        np.concatenate(list(sets.values())), return_inverse=True
    )
    levels = np.split(decode_levels(encoded_levels)[inverse_indices], np.cumsum(sizes))
    signatures = list(
        map(partial(prefix_signatures, percent=percent), sets.values(), levels)
    )
    digests = [
        xxh3_128_digest(shingles.tobytes()) if sigs else None
        for shingles, sigs in zip(sets.values(), signatures)
    ]
    shared_bytes = (
        shingles[doc_levels > 0].tobytes()
        for shingles, doc_levels in zip(sets.values(), levels)
    )
    return pa.table(
        {
            "doc_id": pa.array(list(sets), pa.int64()),
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(
                [
                    data if sigs else None
                    for data, sigs in zip(shared_bytes, signatures)
                ],
                pa.binary(),
            ),
            "signatures": pa.array(
                [list(sigs) for sigs in signatures], pa.list_(pa.int64())
            ),
            "reaches": pa.array(
                [list(sigs.values()) for sigs in signatures], pa.list_(pa.int32())
            ),
        }
    )


def _find_components(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    holders = scratch.table(_build_postings(sets, percent, scratch))
    pivot_links = _verify_pairs(
        scratch.table(_pair_with_pivots(holders)), sets, percent
    )
    components = connected_components(pivot_links.select(*_PAIR_COLUMNS))
    non_pivots = holders.where("doc_id != pivot_id").drop(
        "pivot_id", "pivot_size", "pivot_slack"
    )
    labelled_postings = scratch.table(
        with_component(non_pivots, "doc_id", components, "component"), replacing=holders
    )
    cross_links = _find_cross_component_links(labelled_postings, sets, percent, scratch)
    return (
        components
        if cross_links.isEmpty()
        else connected_components(components.union(cross_links))
    )


def _find_cross_component_links(
    postings: DataFrame, sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return at least one link for each pair of components that have matching sets in the same posting list."""
    clusters = scratch.table(find_candidate_clusters(postings, scratch))
    if clusters.isEmpty():
        return postings.select("doc_id", "component").toDF(*_PAIR_COLUMNS).limit(0)
    centre_pairs = scratch.table(
        _compared(scratch.table(pair_with_centres(postings, clusters)), sets)
    )
    is_new_link = _meets_threshold(percent) & ~col("is_member")
    links = centre_pairs.where(is_new_link).select(*_PAIR_COLUMNS)
    unresolved_pairs = scratch.table(
        find_unresolved_pairs(
            centre_pairs.where(~is_new_link), percent, _parts(), scratch
        )
    )
    if unresolved_pairs.isEmpty():
        return links
    return scratch.table(
        links.union(
            _verify_pairs(unresolved_pairs, sets, percent).select(*_PAIR_COLUMNS)
        )
    )


def _parts() -> Column:
    """Return an aggregate expression for the number of partitions a group of sets needs, based on ``size``."""
    return ceil(
        greatest(F.sum("size") / _SHINGLES_PER_PARTITION, count("*") / _PART_HOLDERS)
    )


def _build_postings(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Build an inverted index with one row per set and signature that could match, including the signature's pivot.

    ``slack`` is how much larger than the set a match can be if this is their first shared signature. The pivot is the
    set with the largest slack.
    """
    postings = sets.select(
        "doc_id", "n_shingles", inline(arrays_zip("signatures", "reaches"))
    )
    postings = postings.toDF("doc_id", "size", "signature", "reach")
    slack = floor(col("reach").cast("bigint") * (100 + percent) / percent) - 2 * col(
        "size"
    )
    postings = postings.withColumn("slack", slack).drop("reach")
    pivot = F.max(struct("slack", "size", "doc_id")).alias("pivot")
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("holders"), _parts().alias("parts"), pivot
    )
    shared_signatures = signature_stats.where(
        "holders > 1 AND pivot.slack >= 0"
    ).selectExpr(
        "signature",
        "parts",
        "pivot.doc_id AS pivot_id",
        "pivot.size AS pivot_size",
        "pivot.slack AS pivot_slack",
    )
    enriched = enrich(
        postings, Lookup(scratch.table(shared_signatures), ["signature"]), how="inner"
    )
    return enriched.where("slack + pivot_slack >= 0").withColumn(
        "part", pmod(xxhash64("doc_id"), "parts")
    )


def _passes_size_filter(other_size_col: str, other_slack_col: str) -> Column:
    return (col(other_size_col) - col("size")).between(
        -col(other_slack_col), col("slack")
    )


def _pair_with_pivots(holders: DataFrame) -> DataFrame:
    candidates = holders.where(
        (col("doc_id") != col("pivot_id"))
        & _passes_size_filter("pivot_size", "pivot_slack")
    )
    return _assign_tiles(candidates, "pivot_id", ["part"])


def _self_join_postings(holders: DataFrame) -> DataFrame:
    """Self-join the non-pivot postings, replicating each across its signature's partitions to avoid hot keys."""
    holders = holders.where("doc_id != pivot_id")
    posting_columns = ["part", "doc_id", "size", "slack"]
    replicated = holders.withColumn(
        "other_part", explode(sequence(lit(0), col("parts") - 1))
    )
    other_postings = holders.select(
        "signature", *[col(name).alias(f"other_{name}") for name in posting_columns]
    )
    joined = replicated.join(other_postings, ["signature", "other_part"]).where(
        "doc_id < other_doc_id"
    )
    return _assign_tiles(
        joined.where(_passes_size_filter("other_size", "other_slack")),
        "other_doc_id",
        ["part", "other_part"],
    )


def _assign_tiles(
    candidates: DataFrame, other_id_col: str, parts: list[str]
) -> DataFrame:
    """Deduplicate pairs, assigning each the ``tile`` of its minimum signature so a group's pairs span few tiles."""
    pair_keys = [
        least("doc_id", other_id_col).alias("left"),
        greatest("doc_id", other_id_col).alias("right"),
    ]
    return candidates.groupBy(*pair_keys).agg(
        min_by(xxhash64("signature", *parts), "signature").alias("tile")
    )


def _meets_threshold(percent: int) -> Column:
    return 100 * col("n_shared") >= percent * col("n_union")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, with their intersection and union sizes."""
    overlaps = _compared(pairs.withColumn("hull", array().cast("array<bigint>")), sets)
    return overlaps.where(_meets_threshold(percent)).select(
        *_PAIR_COLUMNS, "n_shared", "n_union"
    )


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the overlap metrics ``n_shared``, ``n_union``, ``size``, ``inside`` and ``beyond`` to each pair.

    ``size`` is the size of the left set. ``inside`` and ``beyond`` count its ``shingles`` inside and outside the union
    of the right set and the sets listed in ``hull``. Each set is shuffled once per tile rather than once per pair.
    """
    metric_columns = ["n_shared", "n_union", "size", "inside", "beyond"]

    def compare_tile(tile_pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
        ids = tile_sets["doc_id"].to_pylist()
        sets_by_id = dict(
            zip(
                ids,
                (
                    np.frombuffer(shingles, np.uint64)
                    for shingles in utf8_bytes(tile_sets["shingles"])
                ),
            )
        )
        sizes = dict(zip(ids, tile_sets["n_shingles"].to_pylist()))

        @cache
        def union_sets(*doc_ids: int) -> np.ndarray:
            return np.unique(np.concatenate([sets_by_id[doc_id] for doc_id in doc_ids]))

        def measure_overlap(left: int, right: int, hull: list[int]) -> tuple[int, ...]:
            n_shared = overlap_sizes(sets_by_id[left], sets_by_id[right])[0]
            n_inside = (
                overlap_sizes(sets_by_id[left], union_sets(right, *hull))[0]
                if hull
                else n_shared
            )
            return (
                n_shared,
                sizes[left] + sizes[right] - n_shared,
                sizes[left],
                n_inside,
                len(sets_by_id[left]) - n_inside,
            )

        metrics = np.array(
            list(
                map(
                    measure_overlap,
                    *[
                        tile_pairs[name].to_pylist()
                        for name in (*_PAIR_COLUMNS, "hull")
                    ],
                )
            ),
            np.int64,
        )
        passthrough = tile_pairs.drop_columns("tile")
        return pa.table(
            [*passthrough.columns, *metrics.T],
            [*passthrough.column_names, *metric_columns],
        )

    schema = (
        pairs.drop("tile")
        .withColumns(dict.fromkeys(metric_columns, lit(None).cast("bigint")))
        .schema.toNullable()
    )
    referenced_ids = explode(concat(array(*_PAIR_COLUMNS), "hull"))
    tile_docs = pairs.select(
        col("tile").alias("needed_in"), referenced_ids.alias("doc_id")
    )
    sets_by_tile = (
        tile_docs.distinct()
        .join(sets.select("doc_id", "n_shingles", "shingles"), "doc_id")
        .groupBy("needed_in")
    )
    return (
        pairs.groupBy("tile").cogroup(sets_by_tile).applyInArrow(compare_tile, schema)
    )
