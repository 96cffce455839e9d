"""Rows that executors keep as blocks of NumPy arrays, for fits that pass over them hundreds of times.

A pass then needs neither a query plan nor a conversion of each row. Blocks that do not fit in memory go to disk, and
lost ones are packed again from their rows.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby, islice
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from featureworks.kernels.blocks import Block, concat_blocks

_BATCHES_PER_BLOCK = 6
# Starting a task takes longer than a pass over fewer rows than this. The upper bound keeps cached partitions small.
_ROWS_WORTH_A_TASK = 1 << 19
_MOST_ROWS_PER_TASK = 1 << 21
# The driver receives no more partial sums per table than this; more are added up on the executors.
_FAN_IN = 16
_table_id_counter = count()


def estimate_task_count(rows: int) -> int:
    return max(math.ceil(rows / _ROWS_WORTH_A_TASK), 1)


class Blocks:
    """The ``rows`` of a DataFrame, as ``pack`` turns its batches into blocks, until the ``with`` block ends.

    The table shares the cores with others, ``peers`` in all. ``effort`` says how many times a pass works on each row.
    """

    def __init__(
        self,
        df: DataFrame,
        pack: Callable[[pa.RecordBatch], Block],
        rows: int,
        peers: int = 1,
        effort: int = 1,
    ):
        self.rows = rows
        self.work = rows * effort
        self.number = next(_table_id_counter)
        number, size = self.number, _BATCHES_PER_BLOCK

        def pickled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packed = map(pack, batches)
            while some := list(islice(packed, size)):
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(concat_blocks(some), pickle.HIGHEST_PROTOCOL)
                        ]
                    }
                )

        cores = math.ceil(df.sparkSession.sparkContext.defaultParallelism / peers)
        tasks = max(
            min(estimate_task_count(self.work), cores),
            math.ceil(rows / _MOST_ROWS_PER_TASK),
        )
        self._kept: list[RDD] = []
        self._united: tuple[list[RDD], RDD, int] | None = None
        stored = df.mapInArrow(pickled, "block binary").rdd.coalesce(tasks)
        self._keep(stored.map(lambda row: (number, pickle.loads(row.block))))

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self.release()

    @property
    def numbered(self) -> RDD:
        """Each block after the table's number."""
        return self._kept[-1]

    def united_with(self, others: Sequence["Blocks"]) -> tuple[RDD, int]:
        """The blocks of all these tables for one job, and the number of their partitions. Passes in a row share it."""
        parts = [table.numbered for table in [self, *others]]
        if not self._united or self._united[0] != parts:
            blocks = parts[0].context.union(parts) if others else parts[0]
            tasks = blocks.getNumPartitions()
            worthwhile = estimate_task_count(sum(own.work for own in [self, *others]))
            self._united = (
                parts,
                blocks.coalesce(worthwhile) if 2 * worthwhile <= tasks else blocks,
                tasks,
            )
        return self._united[1:]

    def update(self, change: Callable[[Block], Block]) -> None:
        """Have the next pass change each block and keep the result in its place."""
        self._keep(self.numbered.mapValues(change))

    def release(self, but_latest: bool = False) -> None:
        while len(self._kept) > but_latest:
            self._kept.pop(0).unpersist()

    def _keep(self, blocks: RDD) -> None:
        self._kept.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))


def aggregate_blocks(
    tables: Sequence[Blocks],
    measures: Sequence[Callable[[Iterable[Block]], Any]],
    add: Callable[[Any, Any], Any] = operator.add,
) -> list[Any]:
    """For each table, the sum over its tasks of what its measure finds in their blocks. All share one job."""
    measure_of = {
        table.number: measure for table, measure in zip(tables, measures, strict=True)
    }

    def measured(numbered: Iterable[tuple[int, Block]]) -> Iterator[tuple[int, Any]]:
        for number, own in groupby(numbered, operator.itemgetter(0)):
            yield number, measure_of[number](block for _, block in own)

    blocks, tasks = tables[0].united_with(tables[1:])
    partial = blocks.mapPartitions(measured)
    if tasks > _FAN_IN * len(tables):
        partial = partial.reduceByKey(add, len(tables))
    sums = {}
    for number, own in partial.collect():
        sums[number] = add(sums[number], own) if number in sums else own
    for table in tables:
        table.release(but_latest=True)
    return [
        sums[number] if number in sums else measure([])
        for number, measure in measure_of.items()
    ]
