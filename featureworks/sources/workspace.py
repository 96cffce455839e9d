"""Persist intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureworks.sources.files import ManagedDirectory, list_directory

_TARGET_BYTES_PER_CORE = 16 << 20
_MIN_BYTES_TO_MATERIALIZE = 1 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_REFCOUNT_KEY = "spark.featureworks.internal.cleaningBlocks"
_checkpoint_dir_lock = threading.Lock()
_cleanup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="featureworks-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM ``SQLConf``, which resolves units and fallback values."""
    return spark._jsparkSession.sessionState().conf()


def shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is derived from the input files, so it scales with the data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by multiple consumers.

    Potentially large results are written to Parquet, which provides compression, column pruning and
    accurate size statistics. Results known to be tiny are checkpointed, which is faster.
    """
    return (
        checkpoint(df)
        if estimated_bytes(df) < _MIN_BYTES_TO_MATERIALIZE
        else stored(df)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Keep ``df`` in Spark's columnar cache until the block exits, preserving its partitioning and row order.

    By contrast, a checkpoint is deserialized row by row on every scan, however few columns are needed. A DataFrame
    that is already cached stays cached.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield
        return
    try:
        df.persist().count()
        yield
    finally:
        df.unpersist()


def measured(df: DataFrame) -> DataFrame:
    """Materialize an aggregate to get accurate size statistics for join planning, unless it is already broadcastable.

    The optimizer estimates an aggregate to be about as large as its input. Writing it out reveals its
    actual size, which often enables a broadcast join and avoids shuffling the other side.
    """
    return df if is_broadcastable(df) else stored(df)


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *unique_key)
        if estimated_bytes(df) < num_cores * _TARGET_BYTES_PER_CORE
        else df
    )


def create_small_dataframe(
    spark: SparkSession, records: list[dict], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as trial results, that can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {name: [record[name] for record in records] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet under the checkpoint directory. The table is deleted on application exit."""
    scratch_dir = ManagedDirectory(
        df.sparkSession, get_checkpoint_dir(df.sparkSession), "scratch"
    )
    materialized_df = write_table(df, scratch_dir.path)
    scratch_dir.remove_at_exit()
    return materialized_df


def materialize_partitions(
    df: DataFrame, partition_col: str, partition_values: Sequence[int]
) -> list[DataFrame]:
    """Materialize ``df`` in one pass, like ``stored``, and return a separate DataFrame for each partition value."""
    spark = df.sparkSession
    scratch_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), "scratch")
    df.write.partitionBy(partition_col).parquet(scratch_dir.path)
    scratch_dir.remove_at_exit()
    written_dirs = list_directory(spark, scratch_dir.path)
    data_df = df.drop(partition_col)
    reader = spark.read.schema(data_df.schema)
    dirs = (f"{partition_col}={value}" for value in partition_values)
    return [
        (
            reader.parquet(f"{scratch_dir.path}/{name}")
            if name in written_dirs
            else data_df.limit(0)
        )
        for name in dirs
    ]


def _update_cleanup_refcount(spark: SparkSession, delta: int) -> bool:
    """Add ``delta`` to the count of open blocks, keeping shuffle cleanup enabled while it is nonzero.

    Returns False and changes nothing if the session has configured shuffle cleanup explicitly.
    """
    with _cleanup_lock:
        refcount = int(spark.conf.get(_CLEANUP_REFCOUNT_KEY, "0"))
        if not refcount and spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
            return False
        spark.conf.set(_CLEANUP_REFCOUNT_KEY, str(refcount + delta))
        if refcount + delta:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        else:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
        return True


class Scratch:
    """Scratch space in the checkpoint directory for temporary tables that are deleted when the ``with`` block exits.

    With ``release_shuffles``, every query in the session has its shuffle files deleted on completion while the block is
    open, so peak disk usage is that of the largest step rather than the sum of all steps. Blocks in different threads
    may overlap. An explicit ``spark.sql.classic.shuffleDependency.fileCleanup.enabled`` setting is left unchanged.
    """

    def __init__(self, spark: SparkSession, release_shuffles: bool = False):
        self._spark = spark
        self._switches_cleanup = release_shuffles
        self._folder = ManagedDirectory(spark, get_checkpoint_dir(spark), "scratch")
        self._tables: dict[DataFrame, ManagedDirectory] = {}
        self._releases = ExitStack()

    def __enter__(self) -> "Scratch":
        self._switches_cleanup = self._switches_cleanup and _update_cleanup_refcount(
            self._spark, 1
        )
        return self

    def __exit__(self, *_) -> None:
        if self._switches_cleanup:
            _update_cleanup_refcount(self._spark, -1)
        self._folder.remove()
        self._releases.close()

    def on_exit(self, callback: Callable[[], None]) -> None:
        """Register a callback that frees an external resource on block exit, such as rows cached on the executors."""
        self._releases.callback(callback)

    def new_path(self) -> str:
        return ManagedDirectory(self._spark, self._folder.path, "table").path

    def table(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``df`` to a temporary table and read it back, then release the table passed as ``replacing``."""
        table_dir = ManagedDirectory(self._spark, self._folder.path, "table")
        materialized_df = write_table(df, table_dir.path)
        self._tables[materialized_df] = table_dir
        self.release(replacing)
        return materialized_df

    def release(self, *tables: DataFrame | None) -> None:
        """Delete temporary tables before the block exits. DataFrames not returned by ``table`` are ignored."""
        for table in tables:
            if table_dir := self._tables.pop(table, None):
                table_dir.remove()
