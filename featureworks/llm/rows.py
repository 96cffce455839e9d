"""Helpers for passing input rows through an operator without name collisions with its intermediate columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    octet_length,
    struct,
    xxhash64,
)

from featureworks.functions.columns import ColumnLike, cols, alias_columns

ROW_KEY = ["id_hash", "text_hash"]


def wrap_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and select it alongside ``extra_cols``."""
    return df.select(struct(*cols(df.columns)).alias("row"), *extra_cols)


def unwrap_rows(df: DataFrame, results: Mapping[str, ColumnLike]) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``, replacing columns of the same name in place."""
    names = df.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in names
    }
    return df.select(*alias_columns(input_cols | dict(results)))


def optimizer_barrier(struct_col: Column) -> Column:
    """Expand a struct into columns while preventing the optimizer from inlining them into downstream filters."""
    return inline(array(struct_col))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, used to join per-text results back to their source rows.

    The key is never null, distinguishes texts that share an id, and spreads duplicate texts across tasks to avoid skew.
    """
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def count_rows_and_bytes(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and total text size in bytes, for sizing partitions."""
    row_count, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return row_count, total_bytes or 0
