"""A persistent table with exactly-once batch writes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by
from pyspark.sql.types import StructType

from featureworks.functions.columns import col, cols
from featureworks.operators.aggregates import aggregate
from featureworks.operators.joins import Lookup, enrich
from featureworks.sources import files
from featureworks.sources.workspace import Scratch, create_small_dataframe

# Batch IDs must be strictly increasing. Lists are compared lexicographically.
BatchId = int | list[int | str]

_VERSION, _PARTITION = "_version", "part"


def hash_partition_expr(key: str, num_partitions: int) -> str:
    return f"pmod(hash({key}), {num_partitions})"


def week_partition_expr(date_col: str) -> str:
    return f"unix_date({date_col}) div 7"


class BatchTable:
    """A Parquet table with a commit log that tracks its active data directories.

    Each batch writes only its own rows and is committed once its log entry exists. A failure before the commit leaves
    the table unchanged, and replayed batches are skipped. Without ``keys``, rows are appended. With ``keys``, rows are
    upserted: the latest row per key replaces older ones, unless ``merge`` provides aggregates to combine them.

    ``partition`` is a numeric SQL expression that depends only on the keys, so key lookups can prune partitions. When a
    level reaches ``folders_per_level`` directories, they are compacted into one at the next level. This limits write
    amplification and keeps log entries small as batches accumulate. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str] = (),
        merge: Mapping[str, Column] | None = None,
        partition: str = "0",
        folders_per_level: int = 10,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._partition = expr(partition).alias(_PARTITION)
        self._folders_per_level = folders_per_level
        self._schema = StructType.fromDDL(ddl)
        self._stored_ddl = f"{ddl}, {_VERSION} bigint"
        self._merge = merge or {
            name: max_by(col(name), _VERSION)
            for name in self._schema.names
            if name not in keys
        }
        self._made: list[files.ManagedDirectory] = []
        layout = {
            "columns": self._schema.simpleString(),
            "keys": self._keys,
            "partition": partition,
        }
        self._log = {"version": 0, "batch": None, "layout": layout, "folders": {}}
        if log_files := files.list_directory(spark, f"{path}/log"):
            self._log = files.read_json(spark, f"{path}/log/{log_files[-1]}")
        if self._log.get("layout") != layout:
            raise ValueError(
                f"{path} holds a table with another layout: {self._log.get('layout')}"
            )

    def has(self, batch_id: BatchId) -> bool:
        return self._log["batch"] is not None and batch_id <= self._log["batch"]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``.

        ``matching`` must include the key columns used by the ``partition`` expression.
        """
        directories = list(self._log["folders"])
        if matching is None:
            df = self._rows_in(directories)
        else:
            partitions = {
                f"{_PARTITION}={value}"
                for (value,) in matching.select(self._partition).distinct().collect()
            }
            key_lookup = Lookup(matching.distinct(), matching.columns, null_safe=True)
            df = enrich(self._rows_in(directories, partitions), key_lookup, how="inner")
        if self._keys and len(directories) > 1:
            df = aggregate(df, self._keys, self._merge)
        return df.select(*cols(self._schema.names))

    def write(self, batch_id: BatchId, df: DataFrame) -> None:
        """Write a batch unless it is already committed. ``df`` must have at most one row per key."""
        if not self.has(batch_id):
            self._remove_replaced_folders()
            self._commit(batch_id, df, level=0)
            self._compact()

    def accumulate(
        self, batch_id: BatchId, updates: DataFrame, aggs: Mapping[str, Column]
    ) -> None:
        """Aggregate ``updates`` with the existing rows for the same keys using ``aggs``, and upsert the result."""
        if self.has(batch_id):
            return
        with Scratch(self._spark) as scratch:
            if self._log["folders"]:
                updates = scratch.table(updates)
                updates = updates.unionByName(
                    self.read(matching=updates.select(*cols(self._keys)))
                )
            self.write(batch_id, aggregate(updates, self._keys, aggs))

    def _rows_in(
        self, directories: Sequence[str], partitions: set[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{self._path}/{directory}/{name}"
            for directory in directories
            for name in files.list_directory(self._spark, f"{self._path}/{directory}")
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self._stored_ddl)
        return self._spark.read.schema(self._stored_ddl).parquet(*paths)

    def _commit(self, batch_id: BatchId, df: DataFrame, level: int) -> None:
        """Write and commit a data directory. Above level 0, it replaces all directories at the level below."""
        version = self._log["version"] + 1
        directory = files.ManagedDirectory(self._spark, self._path, "rows")
        typed_df = df.select(
            *[
                col(field.name).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
        )
        versioned_df = typed_df.select(
            "*", lit(version).cast("bigint").alias(_VERSION), self._partition
        )
        versioned_df.write.partitionBy(_PARTITION).parquet(directory.path)
        retained_dirs = {
            name: dir_level
            for name, dir_level in self._log["folders"].items()
            if dir_level != level - 1
        }
        log_entry = self._log | {
            "version": version,
            "batch": batch_id,
            "folders": retained_dirs | {directory.name: level},
        }
        files.write_json(
            self._spark, f"{self._path}/log/{version:012d}.json", log_entry
        )
        self._log = log_entry
        self._made.append(directory)

    def _compact(self) -> None:
        """Compact full levels, starting from the lowest.

        The lowest level holds the latest rows, so its compacted directory can safely take the latest version.
        """
        while True:
            level = min(self._log["folders"].values())
            level_dirs = [
                name
                for name, dir_level in self._log["folders"].items()
                if dir_level == level
            ]
            if len(level_dirs) < max(self._folders_per_level, 2):
                return
            df = self._rows_in(level_dirs)
            merged_df = aggregate(df, self._keys, self._merge) if self._keys else df
            self._commit(self._log["batch"], merged_df, level + 1)

    def _remove_replaced_folders(self) -> None:
        """Delete directories replaced by compaction. Deletion lags by one batch so in-flight reads can finish."""
        for directory in [
            created_dir
            for created_dir in self._made
            if created_dir.name not in self._log["folders"]
        ]:
            directory.remove()
            self._made.remove(directory)
