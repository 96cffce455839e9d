"""Skew-aware joins of dimension tables and fitted statistics to a fact table."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any, Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

from featureworks.functions.columns import col, cols
from featureworks.functions.draws import uniform
from featureworks.sources import files
from featureworks.sources.workspace import (
    estimated_bytes,
    is_broadcastable,
    measured,
    shuffle_partitions,
    create_small_dataframe,
)

# A key is salted when its row count exceeds this fraction of an average shuffle partition.
_PARTITION_SHARE_PER_KEY = 0.25
_SAMPLE_BYTES = 4 << 20
_MIN_SAMPLE_FRACTION = 0.01
# Maximum Bloom filter size in 64-bit words (16 MB).
_BLOOM_WORDS = 1 << 21


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, whose key column names match the fact table's.

    ``defaults`` fill the nulls in unmatched rows. Null keys never match unless ``null_safe`` is set.
    A lookup without keys has a single row, which applies to every fact row.
    """

    table: DataFrame
    keys: Sequence[str]
    defaults: Mapping[str, Any] = field(default_factory=dict)
    null_safe: bool = False

    @property
    def values(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.keys]

    def repeated_keys(self) -> DataFrame:
        """Return duplicate join keys, which would fan out fact rows, with their ``count``."""
        return self.table.groupBy(*cols(self.keys)).count().where(F.col("count") > 1)

    def save(self, path: str) -> None:
        self.table.write.parquet(f"{path}/table")
        settings = {
            "keys": list(self.keys),
            "defaults": dict(self.defaults),
            "null_safe": self.null_safe,
        }
        metadata = {"schema": self.table.schema.jsonValue(), "settings": settings}
        files.write_json(self.table.sparkSession, f"{path}/lookup.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lookup":
        metadata = files.read_json(spark, f"{path}/lookup.json")
        table = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/table"
        )
        return cls(table, **metadata["settings"])


def enrich(
    fact: DataFrame,
    *lookups: Lookup,
    how: Literal["left", "inner"] = "left",
    suffix: str = "_y",
    shared_sample: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup's value columns to ``fact``, appending ``suffix`` to conflicting column names.

    Lookups within the session's broadcast threshold are broadcast. Larger ones are joined first, while the
    rows are still narrow, and those with the same join keys share a shuffle. A scan of the fact table's keys
    detects hot keys that would overload a task, and only those are salted.

    Given a ``shared_sample`` of the fact table, a single scan of it detects the hot keys for all lookups. All
    joins then use the same salting, so a table joined on several different keys is shuffled only once.
    """
    columns, defaults = fact.columns, {}
    broadcast_lookups = []
    shuffle_lookups_by_keys = defaultdict(list)
    for lookup in lookups:
        output_names = {
            name: name + suffix if name in columns else name for name in lookup.values
        }
        columns = [*columns, *output_names.values()]
        defaults |= {
            output_names[name]: lit(value) for name, value in lookup.defaults.items()
        }
        renamed = replace(lookup, table=lookup.table.withColumnsRenamed(output_names))
        can_broadcast = not lookup.keys or is_broadcastable(renamed.table)
        (
            broadcast_lookups
            if can_broadcast
            else shuffle_lookups_by_keys[tuple(lookup.keys)]
        ).append(renamed)

    joined = fact
    for keys, hot_keys in _find_hot_keys_per_join(
        fact, list(shuffle_lookups_by_keys), shared_sample
    ).items():
        joined = _shuffle_join(
            joined, fact, keys, shuffle_lookups_by_keys[keys], how, hot_keys
        )
    for lookup in broadcast_lookups:
        joined = _broadcast_join(joined, lookup, how)
    filled = {
        name: coalesce(col(name), value).alias(name) for name, value in defaults.items()
    }
    return joined.select(*[filled.get(name, col(name)) for name in columns])


def _join(df: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    aliases = {key: f"_lookup_key{i}" for i, key in enumerate(lookup.keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) if lookup.null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return df.join(lookup.table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _broadcast_join(df: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    if lookup.keys:
        return _join(df, replace(lookup, table=broadcast(lookup.table)), how)
    scalar_row = lookup.table.select(struct("*")).scalar()
    return df.withColumn("_row", scalar_row).select("*", "_row.*").drop("_row")


def _shuffle_join(
    df: DataFrame,
    fact: DataFrame,
    keys: Sequence[str],
    lookups: Sequence[Lookup],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Join ``lookups`` to ``df``, salting any hot keys. ``df`` is ``fact`` with earlier lookups already joined."""
    if hot_keys is not None:
        salt = pmod(_salt_hash(fact, keys), "_salts").cast("int")
        df = (
            _with_salt_counts(df, cols(keys), hot_keys)
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        typed_keys = [col(key).try_cast(fact.schema[key].dataType) for key in keys]
        lookups = [
            _replicate_per_salt(lookup, typed_keys, hot_keys) for lookup in lookups
        ]
    for lookup in lookups:
        df = _join(df, lookup, how)
    return df


def _replicate_per_salt(
    lookup: Lookup, keys: list[Column], hot_keys: DataFrame
) -> Lookup:
    salt_values = explode(sequence(lit(0), F.col("_salts") - 1))
    table = (
        _with_salt_counts(lookup.table, keys, hot_keys)
        .withColumn("_salt", salt_values)
        .drop("_salts")
    )
    return replace(lookup, table=table, keys=[*lookup.keys, "_salt"])


def _find_hot_keys_per_join(
    fact: DataFrame, key_sets: list[tuple[str, ...]], shared_sample: DataFrame | None
) -> dict[tuple[str, ...], DataFrame | None]:
    if not key_sets or is_broadcastable(fact):
        return dict.fromkeys(key_sets)
    if shared_sample is not None:
        return dict.fromkeys(key_sets, _find_hot_keys(shared_sample, *key_sets))
    fraction = min(
        max(_SAMPLE_BYTES / max(estimated_bytes(fact), 1), _MIN_SAMPLE_FRACTION), 1.0
    )
    return {
        keys: _find_hot_keys(fact.sample(fraction, seed=0), keys) for keys in key_sets
    }


def _find_hot_keys(sample: DataFrame, *key_sets: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys.

    With the fact table divided into equal-sized buckets, a key is hot if it fills more than one, so there are
    fewer hot keys than buckets. A sample is sufficient because salting only balances the join and cannot
    change its result.
    """
    num_buckets = math.ceil(
        shuffle_partitions(sample.sparkSession) / _PARTITION_SHARE_PER_KEY
    ) * len(key_sets)
    hashes = sample.select(
        explode(array(*[xxhash64(*cols(keys)) for keys in key_sets])).alias("_hot_hash")
    )
    counts = hashes.groupBy("_hot_hash").count()
    num_salts = ceil(F.col("count") * num_buckets / counts.agg(F.sum("count")).scalar())
    hot_keys = [
        row.asDict()
        for row in counts.withColumn("_salts", num_salts).where("_salts > 1").collect()
    ]
    return (
        create_small_dataframe(
            sample.sparkSession, hot_keys, "_hot_hash bigint, _salts int"
        )
        if hot_keys
        else None
    )


def _guess_id_column(fact: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the first non-key column of an atomic type, if any. This is usually an ID."""
    return [
        column.name
        for column in fact.drop(*keys).schema
        if isinstance(column.dataType, AtomicType)
    ][:1]


def _salt_hash(fact: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash that varies across a key's rows and is deterministic across task retries.

    Including the input partition ID distributes even identical rows across salts.
    """
    return xxhash64(spark_partition_id(), *cols(_guess_id_column(fact, keys)))


def _with_salt_counts(
    df: DataFrame, keys: list[Column], hot_keys: DataFrame
) -> DataFrame:
    joined = df.join(broadcast(hot_keys), xxhash64(*keys) == F.col("_hot_hash"), "left")
    return joined.drop("_hot_hash").withColumn("_salts", coalesce("_salts", lit(1)))


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``, without duplicating them."""
    distinct_keys = measured(other.select(*cols(keys)).distinct())
    return enrich(df, Lookup(distinct_keys, keys, null_safe=null_safe), how="inner")


def bloom_might_contain(other: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate that is true for every key in ``other``.

    False positives are rare up to about ten million keys. Use it at scan time to filter out most of the
    wide rows that a later join on the key would drop. The key must have the same type on both sides.
    """
    num_words = min(other.count() // 2 + 1, _BLOOM_WORDS)
    hashed = xxhash64(col(key))
    word_index = pmod(shiftright(hashed, 18), lit(num_words)).cast("int")
    bits = [
        call_function(
            "shiftleft", lit(1).cast("bigint"), shiftright(hashed, 6 * n) % 64
        )
        for n in range(3)
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    word_masks = (
        other.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    masks = create_small_dataframe(
        other.sparkSession, [{"masks": bitset}], "masks array<bigint>"
    ).scalar()
    return get(masks, word_index).bitwiseAND(mask) == mask


def join_edge_endpoints(
    edges: DataFrame, nodes: DataFrame, node_id: str, endpoints: Mapping[str, str]
) -> DataFrame:
    """Join node attributes to each edge endpoint; ``endpoints`` maps an edge column to its attribute suffix.

    Edges with an endpoint missing from ``nodes`` are dropped.
    """
    attributes = [name for name in nodes.columns if name != node_id]
    lookups = [
        Lookup(
            nodes.withColumnsRenamed(
                {node_id: endpoint} | {name: name + suffix for name in attributes}
            ),
            [endpoint],
        )
        for endpoint, suffix in endpoints.items()
    ]
    # Unlike ``DataFrame.sample``, a hash-based filter is pushed down below any shuffle that produces the edges.
    sample_hash = uniform(
        [*_guess_id_column(edges, list(endpoints)), *endpoints], "hot nodes"
    )
    return enrich(
        edges,
        *lookups,
        how="inner",
        shared_sample=edges.where(sample_hash < _MIN_SAMPLE_FRACTION),
    )


def union_splits(splits: Mapping[str, DataFrame], tag: str = "split") -> DataFrame:
    """Union DataFrames by column name, tagging each row with its split name. Missing columns are null."""
    tagged = (df.withColumn(tag, lit(name)) for name, df in splits.items())
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
