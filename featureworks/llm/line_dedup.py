"""Incremental line deduplication: remove lines that already occur in an earlier document, batch by batch.

The hashes of all lines seen so far are stored in sorted runs: Parquet tables bucketed and sorted by hash. Each batch
is reduced to its distinct hashes and anti-joined against each run without shuffling the run, and its new hashes are
written as a level-0 run. Whenever a level has enough runs they are compacted into one run of the next level, so the
number of runs and the write amplification grow only logarithmically with the number of batches.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from featureworks.llm.expressions import WHITESPACE, ascii_lower, let, split_lines
from featureworks.llm.rows import optimizer_barrier, unwrap_rows, wrap_rows
from featureworks.sources import files
from featureworks.sources.workspace import Scratch, shuffle_partitions, stored

_RUN_SCHEMA = "line_hash binary, doc_id bigint"
_TEXT_KEY = ["doc_id", "text_hash"]


class Run(NamedTuple):
    name: str
    level: int


class LineStore:
    """A folder of sorted runs, with a state file listing them after each batch. Supports one writer at a time.

    A batch is committed only once its state file is written, so a failed batch has no effect, and replaying the latest
    batch is idempotent. ``buckets`` (the session's shuffle partitions by default) is fixed by the first batch; choose
    it for the store's eventual size. Compaction merges ``runs_per_level`` runs into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        initial_state = self._state(0)
        self._buckets = (
            initial_state["buckets"]
            if initial_state
            else buckets or shuffle_partitions(spark)
        )
        self._written: dict[str, files.ManagedDirectory] = {}

    def dedup_batch(
        self, docs: DataFrame, batch_id: int, min_chars: int = 10
    ) -> DataFrame:
        """Deduplicate a batch like ``dedup_lines``, also dropping lines of earlier batches. Batch ids start at 0."""
        with Scratch(self._spark, release_shuffles=True) as scratch:
            lines = scratch.table(_hash_lines(docs, min_chars))
            dropped_positions = stored(
                _collect_dropped_positions(self.repeated_lines(lines, batch_id))
            )
        self._remove_compacted_runs(batch_id)
        return _remove_lines(docs, dropped_positions)

    def runs(self, batch_id: int) -> list[Run]:
        """Return the active runs after a batch, oldest first."""
        if batch_id < 0:
            return []
        if not (state := self._state(batch_id)):
            raise ValueError(f"batch {batch_id} has not been added")
        return [Run(*run) for run in state["runs"]]

    def unseen(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return each ``line_hash`` not seen before ``batch_id``, with the smallest ``doc_id`` that contains it."""
        new_hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        new_hashes = new_hashes.repartition(self._buckets, "line_hash")
        for run in self.runs(batch_id - 1):
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), "line_hash", "anti"
            )
        return new_hashes

    def repeated_lines(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch of ``line_hash`` and ``doc_id`` rows, and return those first seen in another document."""
        if self._state(batch_id + 1):
            raise ValueError(
                f"batch {batch_id} cannot be given again after a later one"
            )
        batch_run = self._write(self.unseen(lines, batch_id), level=0)
        if not self._state(batch_id):
            runs = self._compacted([*self.runs(batch_id - 1), batch_run])
            files.write_json(
                self._spark,
                self._state_path(batch_id),
                {"buckets": self._buckets, "runs": runs},
            )
        return lines.join(self._read(batch_run), ["line_hash", "doc_id"], "anti")

    def _compacted(self, runs: list[Run]) -> list[Run]:
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._runs_per_level
        ):
            # Read as plain files: a union of bucketed tables would be written with a file per run and bucket.
            hashes = self._spark.read.schema(_RUN_SCHEMA).parquet(
                *[f"{self._folder}/{run.name}" for run in level_runs]
            )
            merged = hashes.repartition(self._buckets, "line_hash")
            runs = [*runs[: -len(level_runs)], self._write(merged, runs[-1].level + 1)]
        return runs

    def _remove_compacted_runs(self, batch_id: int) -> None:
        """Delete obsolete runs written by this instance only, keeping any that a replay of the batch would read."""
        live_runs = {run.name for run in self.runs(batch_id - 1) + self.runs(batch_id)}
        for name in self._written.keys() - live_runs:
            self._written.pop(name).remove()

    def _write(self, hashes: DataFrame, level: int) -> Run:
        folder = files.ManagedDirectory(self._spark, self._folder, "run")
        with self._table_name() as table:
            writer = hashes.write.bucketBy(self._buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=folder.path)
        self._written[folder.name] = folder
        return Run(folder.name, level)

    def _read(self, run: Run) -> DataFrame:
        location = f"{self._folder}/{run.name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _state_path(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id:08d}.json"

    def _state(self, batch_id: int) -> dict | None:
        path = self._state_path(batch_id)
        return (
            files.read_json(self._spark, path)
            if files.exists(self._spark, path)
            else None
        )


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, adding the original line count ``n_lines`` and ``n_dropped``.

    Lines are compared by a 128-bit hash after trimming whitespace and lower-casing ASCII letters. A trimmed line of at
    least ``min_chars`` code points is kept only in the document with the smallest integer ``doc_id`` that contains it,
    including any repeats there. The input is fed to a temporary ``LineStore`` in ``batches`` of ascending ids; the
    number of batches does not affect the result.

    A null or empty text counts as one line and is unchanged. Rows with the same id are treated as one document and are
    not deduplicated against each other. Rows with a null id are excluded from deduplication. Empty input gives empty
    output. Other columns are preserved, unless an output column has the same name and replaces them.
    """
    spark = docs.sparkSession
    boundaries = sorted(
        set(
            docs.approxQuantile("doc_id", [i / batches for i in range(batches)], 0.01)[
                1:
            ]
        )
    )
    batch_id = size(
        F.filter(
            lit(boundaries).cast("array<double>"),
            lambda boundary: boundary < col("doc_id"),
        )
    )
    hashed = _hash_lines(docs, min_chars).withColumn("batch", batch_id)
    with Scratch(spark, release_shuffles=True) as scratch:
        path = scratch.new_path()
        store = LineStore(spark, scratch.new_path())
        hashed.write.partitionBy("batch").parquet(path)
        lines = spark.read.schema(hashed.schema).parquet(path)
        duplicates = [
            store.repeated_lines(lines.where(col("batch") == n), n)
            for n in range(len(boundaries) + 1)
        ]
        dropped_positions = stored(
            _collect_dropped_positions(reduce(DataFrame.union, duplicates))
        )
    return _remove_lines(docs, dropped_positions)


def _text_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.select(*_text_key_columns(), "text").dropna(subset="doc_id")
    lines = texts.select(
        *_TEXT_KEY, posexplode(split_lines(col("text"))).alias("place", "line")
    )
    trimmed = btrim("line", lit(WHITESPACE))
    line_hash = unhex(substring(sha2(ascii_lower(trimmed), 256), 1, 32))
    return lines.where(length(trimmed) >= min_chars).select(
        *_TEXT_KEY, "place", line_hash.alias("line_hash")
    )


def _collect_dropped_positions(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_TEXT_KEY).agg(collect_set("place").alias("dropped"))


def _remove_lines(docs: DataFrame, dropped_positions: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        text = array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )
        return struct(
            coalesce(text, "row.text").alias("text"),
            size(lines).cast("bigint").alias("n_lines"),
        )

    rows = wrap_rows(docs, *_text_key_columns()).join(
        dropped_positions, _TEXT_KEY, "left"
    )
    rows = rows.select(
        "*", optimizer_barrier(let(split_lines(col("row.text")), rebuild_text))
    )
    n_dropped = coalesce(array_size("dropped"), lit(0)).cast("bigint")
    return unwrap_rows(
        rows, {"text": "text", "n_lines": "n_lines", "n_dropped": n_dropped}
    )
