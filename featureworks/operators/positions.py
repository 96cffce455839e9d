"""Row selection by position in a global sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from featureworks.functions.columns import cols
from featureworks.operators.aggregates import aggregate
from featureworks.operators.joins import semi_join
from featureworks.operators.ordering import OrderedRows
from featureworks.sources.workspace import materialize


def slice_rows(
    df: DataFrame, order_by: Sequence[str], start: int, stop: int
) -> DataFrame:
    """Return the rows at 0-based positions ``[start, stop)`` when sorted by ``order_by``.

    Rows with equal sort keys get consecutive numbers and are collapsed into one, with ``first_row_no``,
    ``last_row_no`` and the count ``n_rows`` clipped to the slice. Prefiltering on the leading sort column
    removes most other rows, so little more than the slice itself is sorted.
    """
    leading_runs = materialize(_numbered_runs(df, order_by[:1], 0, start, stop))
    offset = leading_runs.agg(F.min("first_row_no")).first()[0] or 0
    candidates = semi_join(df, leading_runs, order_by[:1], null_safe=True)
    first = greatest("first_row_no", lit(start))
    last = least("last_row_no", lit(stop - 1))
    return _numbered_runs(candidates, order_by, offset, start, stop).select(
        *cols(order_by),
        first.alias("first_row_no"),
        last.alias("last_row_no"),
        (last - first + 1).alias("n_rows"),
    )


def _numbered_runs(
    df: DataFrame, order_by: Sequence[str], offset: int, start: int, stop: int
) -> DataFrame:
    """Return the runs of equal sort keys that overlap ``[start, stop)``, numbering rows from ``offset``."""
    runs = materialize(aggregate(df, order_by, {"_rows": count("*")}))
    first = col("_before") + offset
    last = first + col("_rows") - 1
    numbered = OrderedRows.of(runs, order_by).sum_before({"_before": "_rows"}).rows
    overlapping = numbered.where(
        greatest(first, lit(start)) <= least(last, lit(stop - 1))
    )
    return overlapping.select(
        *cols(order_by), first.alias("first_row_no"), last.alias("last_row_no")
    )
