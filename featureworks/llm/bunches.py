"""Generate candidate pairs that may link two components, without cross joining the components.

Documents that share a signature and a component form a *cluster*, with one of them as its *centre*. The cluster's
*hull* is the union of the shingles of the centre and a few sampled members; for near-duplicates it approximates their
template. When clusters share a signature, documents of the smaller one *probe* the larger: like its own members, they
are compared only with its centre and hull. The overlap between a probe and a member is at most the probe's overlap with
the hull, plus the member's shingles outside the hull that also occur in another document. Only pairs whose upper bound
reaches the threshold are generated. Two versions of a template, each with many near-duplicates, therefore cost a few
comparisons per document, with no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from featureworks.operators.joins import Lookup, enrich
from featureworks.sources.workspace import Scratch

_CLUSTER_KEY = ["signature", "component"]
# Number of members sampled by hash to extend the hull. Applies only to clusters more than twice this size.
_HULL_MEMBERS = 4


def find_candidate_clusters(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the clusters of signatures that span multiple components, with size bounds for potential matches."""
    ranges = postings.groupBy("signature").agg(
        F.min("component").alias("first"), F.max("component").alias("last")
    )
    shared_signatures = Lookup(
        scratch.table(ranges.where("first != last").select("signature")), ["signature"]
    )
    centre_hash, *sample_hashes = (
        xxhash64(lit(seed), "doc_id") for seed in range(1 + _HULL_MEMBERS)
    )
    sampled_ids = array(
        *[min_by("doc_id", sample_hash) for sample_hash in sample_hashes]
    )
    grouped = enrich(postings, shared_signatures, how="inner").groupBy(
        *_CLUSTER_KEY, "parts"
    )
    clusters = grouped.agg(
        count("*").alias("members"),
        min_by(struct("doc_id", "part"), centre_hash).alias("centre"),
        when(count("*") > 2 * _HULL_MEMBERS, sampled_ids)
        .otherwise(array())
        .alias("hull"),
        F.min("size").alias("least_size"),
        F.max(col("size") + col("slack")).alias("largest_partner"),
    )
    # Use one hull per centre across all its signatures, so it is compared with each document only once.
    largest_cluster_hull = max_by("hull", struct("members", "signature")).over(
        Window.partitionBy("centre.doc_id")
    )
    return clusters.withColumn("hull", largest_cluster_hull)


def pair_with_centres(postings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pair documents (``left``) with centres (``right``), adding ``hull``, ``tile`` and ``is_member``.

    ``is_member`` is false for probes. Each cluster is replicated across all salts of its signature to avoid hot keys.
    """
    docs = enrich(
        postings.drop("parts"),
        Lookup(clusters.select(*_CLUSTER_KEY, "members"), _CLUSTER_KEY),
        how="inner",
    )
    salted = clusters.withColumn("part", _explode_salts()).withColumn(
        "host", struct("members", "component")
    )
    pairs = docs.join(salted.drop("members", "component"), ["signature", "part"]).where(
        "doc_id != centre.doc_id"
    )
    rank = struct("members", "component")
    size_ok = expr("least_size <= size + slack AND size <= largest_partner")
    pairs = pairs.withColumn("is_member", rank == col("host")).where(
        col("is_member") | (rank < col("host")) & size_ok
    )
    tile = min_by(xxhash64("signature", "part", "centre.part"), "signature").alias(
        "tile"
    )
    pair_cols = [col("doc_id").alias("left"), col("centre.doc_id").alias("right")]
    return pairs.groupBy(*pair_cols, "hull", "is_member").agg(tile)


def find_unresolved_pairs(
    comparisons: DataFrame, percent: int, num_salts: Column, scratch: Scratch
) -> DataFrame:
    """Return the probe-member pairs that the hull bound cannot prune, as ``left``, ``right`` and ``tile``.

    ``comparisons`` is the output of ``pair_with_centres`` plus the ``size`` of ``left`` and its shingle counts
    ``inside`` and ``beyond`` the hull. ``num_salts`` is an aggregate giving the number of tasks to spread a group over.

    The bound splits into a probe's score (``offer``) and a member's required score (``demand``). Members are bucketed
    by distance from the hull (``shelf``), and a probe joins only the buckets whose minimum required score it reaches.
    This stops a few outliers from causing probes to be joined with every other member.
    """
    rows = comparisons.drop("hull").withColumnRenamed("right", "centre")
    required_score = percent * col("size") - (100 + percent) * col("beyond")
    probe_score = (100 + percent) * col("inside") - percent * col("size")
    # The distance doubles every two buckets, so a centre has at most a few dozen buckets.
    bucket = ceil(2 * log2(1 + col("beyond")))
    members = rows.where("is_member").withColumns(
        {"demand": required_score, "shelf": bucket}
    )
    probes = rows.where("NOT is_member").select(
        "centre", "left", "size", probe_score.alias("offer")
    )

    buckets = members.groupBy("centre", "shelf").agg(
        F.min("demand").alias("least_demand"), num_salts.alias("parts")
    )
    lookup = buckets.groupBy("centre").agg(
        collect_list(struct("shelf", "least_demand", "parts")).alias("shelves")
    )
    lookup = lookup.join(
        probes.groupBy("centre").agg(num_salts.alias("visitor_parts")), "centre"
    )
    lookup = Lookup(scratch.table(lookup), ["centre"])
    routed = enrich(probes, lookup, how="inner").select("*", inline("shelves"))
    routed = routed.where("offer >= least_demand").withColumn("part", _explode_salts())
    routed = routed.select(
        "centre",
        "shelf",
        "part",
        "left",
        "offer",
        _salt_for_doc("left", "visitor_parts").alias("own_part"),
    )
    member_bucket = F.filter("shelves", lambda x: x["shelf"] == col("shelf"))[0]
    bucketed = enrich(members, lookup, how="inner").withColumn(
        "part", _salt_for_doc("left", member_bucket["parts"])
    )
    bucketed = bucketed.select(
        "centre", "shelf", "part", col("left").alias("right"), "demand"
    )

    pairs = routed.join(bucketed, ["centre", "shelf", "part"]).where("offer >= demand")
    tile = min_by(xxhash64("centre", "shelf", "part", "own_part"), "centre").alias(
        "tile"
    )
    return pairs.groupBy(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).agg(tile)


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("parts") - 1))


def _salt_for_doc(id_col: str, num_salts: Column | str) -> Column:
    return pmod(xxhash64(id_col), num_salts)
