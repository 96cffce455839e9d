"""A Merkle manifest of a dataset: one root hash that commits to every row, and a short inclusion proof for each.

Each source has a tree over its rows, and a top tree combines the sources. Leaves are ranked across the whole dataset,
and instead of storing pointers, each node is labelled with the rank interval [``lo``, ``hi``) that it covers. The
ancestors of a range of leaves are the nodes whose intervals contain it, found for all levels by a single join on the
level and rank bucket. Its siblings cover the rest of an ancestor's interval on either side of the range. A source of
any size is therefore distributed across all tasks, and no group is larger than the fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from featureworks.functions.columns import (
    ColumnLike,
    col,
    alias_columns,
    comparison_key,
)
from featureworks.operators.aggregates import aggregate, ranked_list
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.ordering import OrderedRows, with_rank
from featureworks.parallel import parallel_map
from featureworks.sources import files
from featureworks.sources.workspace import Scratch, stored

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP_TREE_ID = -1
_NODE_KEY = ["tree", "level", "bucket"]
_TABLES = ["leaves", "sources", "nodes"]


def leaf_hash(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as a hyphen if null."""
    texts = [col(name).cast("string") for name in fields]
    parts = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    ]
    return sha2(concat(*parts), 256)


def compute_root_from_proof(leaf: ColumnLike, proof: ColumnLike) -> Column:
    """Recompute the root from a leaf hash and its inclusion proof, without needing the rest of the manifest."""
    return F.aggregate(
        col(proof),
        col(leaf),
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_sha256(proof: ColumnLike) -> Column:
    """Return the SHA-256 of all sibling hashes in a proof, ordered bottom-up and left to right."""
    return sha2(
        concat_ws(
            "", transform(col(proof), lambda step: concat(step["left"], step["right"]))
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """A complete manifest written by ``write_manifest``. The ``root`` of an empty dataset is ``None``.

    ``leaves`` has each row's ``doc_id``, ``source``, hash (``leaf``) and ``rank``, and its source's ``subroot``.
    ``sources`` has each source's interval and subroot. ``nodes`` has each inner node's interval, hash and ``children``.
    """

    leaves: DataFrame
    sources: DataFrame
    nodes: DataFrame
    root: str | None
    fields: Sequence[str]
    fanout: int
    source_levels: int
    top_levels: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        metadata = files.read_json(spark, f"{path}/manifest.json")
        return cls(
            *[spark.read.parquet(f"{path}/{name}") for name in _TABLES], **metadata
        )

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add a ``proof`` to any subset of ``leaves``: the concatenated ``left`` and ``right`` sibling hashes per level.

        Leaves with the same parent share the rest of their path, so it is computed once per parent. Proofs are much
        larger than the leaves, so they are assembled only after the last shuffle.
        """
        rank = F.col("rank")
        bucket = expr(f"slot div {self.fanout}")
        keyed_leaves = leaves.withColumn("_run", comparison_key(["tree", bucket]))
        parents = self.nodes.where(
            (F.col("level") == 1) & (F.col("tree") != _TOP_TREE_ID)
        )
        parents = parents.select(
            *alias_columns(
                {"_run": comparison_key(["tree", "bucket"]), "_children": "children"}
            )
        )
        leaf_groups = aggregate(
            keyed_leaves, ["_run"], {"own_lo": F.min(rank), "own_hi": F.max(rank) + 1}
        )
        rows = keyed_leaves.join(parents, "_run", "left").join(
            self._upper_paths(leaf_groups), "_run", "left"
        )
        first_step = when(
            F.col("_children").isNotNull(),
            array(_siblings("_children", rank, rank + 1)),
        )
        proof = concat(*[coalesce(steps, array()) for steps in (first_step, "_path")])
        return rows.withColumn("proof", proof).drop("_run", "_children", "_path")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify ``docs`` against the manifest, returning each leaf with ``proof``, ``folded_root`` and ``verified``.

        The root is recomputed from the leaf if ``docs`` contains that exact row. Otherwise it is recomputed from the
        unlisted row with the same ``doc_id`` (the smallest hash if there are several), and is null if there is none.
        Rows are compared as a set, so one copy verifies all duplicates. Use ``unlisted`` to find extra rows.
        """
        actual_leaves = self._distinct_leaves(docs)
        changed_leaves = aggregate(
            self._unlisted(actual_leaves), ["doc_id"], {"changed": F.min("leaf")}
        )
        intact_flags = actual_leaves.select("leaf", lit(True).alias("intact"))
        rows = enrich(
            self.leaves,
            Lookup(intact_flags, ["leaf"]),
            Lookup(stored(changed_leaves), ["doc_id"], null_safe=True),
        )
        actual_hash = expr("if(intact, leaf, changed)")
        root = lit(self.root).cast("string")
        with_roots = self.with_proofs(rows).withColumns(
            {"root": root, "folded_root": compute_root_from_proof(actual_hash, "proof")}
        )
        return with_roots.withColumn(
            "verified", F.col("folded_root").eqNullSafe(root)
        ).drop("intact", "changed")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of each distinct row in ``docs`` that is not in the manifest."""
        return self._unlisted(self._distinct_leaves(docs))

    def _distinct_leaves(self, docs: DataFrame) -> DataFrame:
        return stored(
            docs.select(
                *alias_columns({"doc_id": "doc_id", "leaf": leaf_hash(self.fields)})
            ).distinct()
        )

    def _unlisted(self, actual_leaves: DataFrame) -> DataFrame:
        return actual_leaves.join(
            self.leaves.select("leaf").distinct(), "leaf", "anti"
        ).select("doc_id", "leaf")

    def _upper_paths(self, leaf_groups: DataFrame) -> DataFrame:
        """Return the proof steps above each leaf group's parent, up to the root."""

        def build_node_key(
            tree: Column, level: int, slot: str, levels_above: int
        ) -> Column:
            parts = [
                tree.cast("bigint"),
                lit(level),
                expr(f"{slot} div {self.fanout**levels_above}"),
            ]
            return struct(*alias_columns(dict(zip(_NODE_KEY, parts))))

        ancestor_keys = [
            build_node_key(F.col("_run.c0"), n, "_run.c1", n - 1)
            for n in range(2, self.source_levels + 1)
        ]
        ancestor_keys += [
            build_node_key(lit(_TOP_TREE_ID), n, "_run.c0", n)
            for n in range(1, self.top_levels + 1)
        ]
        exploded = leaf_groups.select(
            "*", posexplode(array(*ancestor_keys)).alias("height", "address")
        )
        upper_nodes = self.nodes.where(
            (F.col("level") > 1) | (F.col("tree") == _TOP_TREE_ID)
        )
        candidates = enrich(
            exploded.select("*", "address.*"),
            Lookup(upper_nodes, _NODE_KEY),
            how="inner",
        )
        group_lo = F.col("own_lo")
        group_hi = F.col("own_hi")
        ancestors = candidates.where(
            (F.col("lo") <= group_lo) & (group_hi <= F.col("hi"))
        )
        return aggregate(
            ancestors,
            ["_run"],
            {
                "_path": ranked_list(
                    _siblings("children", group_lo, group_hi), ["height"]
                )
            },
        )


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fanout: int = 16,
) -> Manifest:
    """Hash the ``fields`` of every row into a leaf, build the Merkle trees, and write the manifest to a new folder.

    Each source's leaves are sorted by ``doc_id``. Every group of ``fanout`` consecutive nodes, including a final
    partial group of one or more, gets a parent whose hash is the SHA-256 of their concatenated hex hashes. This repeats
    until one node remains, the source's subroot. The subroots, sorted by source, produce the root in the same way.

    Null sources and ids sort first. Rows with the same id are sorted by hash, and each duplicate row gets its own leaf.
    Null and empty values hash differently, texts are hashed in full, and other columns are ignored. Empty input has no
    root.
    """
    if fanout < 2:
        raise ValueError("a node must have room for at least two children")
    spark = docs.sparkSession
    # The copy id is only a tie-breaker, so that identical rows do not all have to be ranked by one task.
    leaf_cols = {"leaf": leaf_hash(fields), "copy": monotonically_increasing_id()}
    with Scratch(spark, release_shuffles=True) as scratch:
        hashed = scratch.table(
            docs.select("doc_id", "source", *alias_columns(leaf_cols))
        )
        source_sizes = scratch.table(
            aggregate(hashed, ["source"], {"size": count("*")})
        )
        sources = scratch.table(
            OrderedRows.of(source_sizes, ["source"])
            .sum_before({"tree": lit(1), "lo": "size"})
            .rows
        )
        source_count, max_source_size = sources.agg(count("*"), F.max("size")).first()
        with_tree_ids = enrich(hashed, Lookup(sources, ["source"], null_safe=True))
        ranked = with_rank(
            scratch.table(with_tree_ids, replacing=hashed),
            "slot",
            ["doc_id", "leaf", "copy"],
            by=["tree"],
        )
        leaves = scratch.table(
            ranked.withColumn("rank", F.col("lo") + F.col("slot")).drop("copy", "lo")
        )

        node_cols = {
            "lo": F.col("rank"),
            "hi": F.col("rank") + 1,
            "hash": F.col("leaf"),
        }
        source_levels, subroots = _grown(
            leaves.withColumns(node_cols), max_source_size or 0, fanout, scratch
        )
        subroots = scratch.table(subroots)
        top_tree_cols = {
            "slot": F.col("tree"),
            "tree": lit(_TOP_TREE_ID).cast("bigint"),
            "size": lit(source_count),
        }
        top_levels, roots = _grown(
            subroots.withColumns(top_tree_cols), source_count, fanout, scratch
        )

        subroots = subroots.select("tree", "hi", F.col("hash").alias("subroot"))
        tables = [
            enrich(leaves.drop("size"), Lookup(subroots.drop("hi"), ["tree"])),
            sources.join(subroots, "tree").select(
                "source", "tree", "lo", "hi", "subroot"
            ),
            reduce(DataFrame.unionByName, [*source_levels, *top_levels])
            .withColumnRenamed("slot", "bucket")
            .drop("size"),
        ]
        parallel_map(
            lambda i: tables[i].write.parquet(f"{path}/{_TABLES[i]}"),
            range(len(tables)),
        )
        metadata = {
            "fields": list(fields),
            "fanout": fanout,
            "source_levels": len(source_levels),
            "top_levels": len(top_levels),
        }
        files.write_json(
            spark,
            f"{path}/manifest.json",
            {"root": roots.agg(F.max("hash")).first()[0], **metadata},
        )
    return Manifest.open(spark, path)


def _grown(
    leaf_nodes: DataFrame, max_leaf_count: int, fanout: int, scratch: Scratch
) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees bottom-up, returning the levels above ``leaf_nodes`` and the root of each tree.

    Each node has its ``tree``, its index ``slot`` among the ``size`` nodes on its level, its interval and its ``hash``.
    """
    levels = [leaf_nodes]
    while len(levels) == 1 or max_leaf_count > fanout ** (len(levels) - 1):
        parent_keys = {
            "slot": expr(f"slot div {fanout}"),
            "size": expr(f"(size - 1) div {fanout} + 1"),
        }
        children = sort_array(collect_list(struct("lo", "hi", "hash")))
        aggregations = {"lo": F.min("lo"), "hi": F.max("hi"), "children": children}
        parents = aggregate(
            levels[-1].where("size > 1"),
            ["tree", *alias_columns(parent_keys)],
            aggregations,
        )
        parent_cols = {
            "level": lit(len(levels)),
            "hash": sha2(array_join("children.hash", ""), 256),
        }
        levels.append(scratch.table(parents.withColumns(parent_cols)))
    roots = (
        level.where("size = 1").select("tree", "lo", "hi", "hash") for level in levels
    )
    return levels[1:], reduce(DataFrame.union, roots)


def _siblings(children_col: str, lo: Column, hi: Column) -> Column:
    """Return the concatenated hashes of the children entirely to the ``left`` and to the ``right`` of an interval."""
    predicates = {
        "left": lambda child: child["hi"] <= lo,
        "right": lambda child: child["lo"] >= hi,
    }
    return struct(
        *alias_columns(
            {
                side: concat_ws("", F.filter(children_col, predicate)["hash"])
                for side, predicate in predicates.items()
            }
        )
    )
