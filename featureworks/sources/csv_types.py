"""Infer the column types of a CSV table from all of its values in a single aggregation.

Unlike Spark's built-in inference, this uses a few strict rules, so padded numbers, ``1d`` and dates remain strings.
The same pass also computes statistics for each column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    length,
    lit,
    posexplode,
    when,
)

from featureworks.functions.columns import col, cols, finite
from featureworks.operators.aggregates import aggregate
from featureworks.sources.csv_files import (
    detect_csv_layout,
    read_csv_as_strings,
    read_csv_lines_as_strings,
)

# Inferred type to Spark type, ordered from narrowest to widest.
_SPARK_TYPES = {"integer": "bigint", "double": "double", "string": "string"}
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity|[Ii]nf)\z"
# A free-text table almost always has a multiline field within this many lines.
_SAMPLE_LINES = 10_000


@dataclass(frozen=True)
class InferredColumn:
    """A column's inferred type and statistics.

    ``lowest`` and ``highest`` are the finite minimum and maximum of a numeric column. ``text_length`` is the total
    character count of a string column.
    """

    column_name: str
    column_no: int
    inferred_type: str = "string"
    n_rows: int = 0
    n_missing: int = 0
    lowest: float | None = None
    highest: float | None = None
    text_length: int | None = None

    @property
    def typed(self) -> Column:
        """The column cast to its inferred type, with missing values as null."""
        return (
            _null_if_missing(col(self.column_name))
            .cast(_SPARK_TYPES[self.inferred_type])
            .alias(self.column_name)
        )


def read_and_infer_columns(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[InferredColumn]]:
    """Read CSV files as strings and infer each column's type and statistics from all rows.

    Unless the sampled lines contain a multiline field, the inference scan also validates that every line is a record,
    which avoids a separate scan for layout detection. If validation fails, the layout and types are inferred again.
    """
    layout = detect_csv_layout(spark, path, _SAMPLE_LINES)
    raw_df = read_csv_as_strings(spark, path, **layout)
    if not raw_df.columns:
        return raw_df, []
    if not layout["free_text"]:
        *columns, malformed_stats = infer_columns(
            read_csv_lines_as_strings(spark, path, raw_df.columns)
        )
        if malformed_stats.n_missing == malformed_stats.n_rows:
            return raw_df, columns
        raw_df = read_csv_as_strings(spark, path, **detect_csv_layout(spark, path))
    return raw_df, infer_columns(raw_df)


def infer_columns(raw_df: DataFrame) -> list[InferredColumn]:
    """Infer the type and statistics of each string column. Null, empty and ``NaN`` values count as missing.

    A column is ``integer`` if all values are optionally signed digits that fit in 64 bits, otherwise ``double`` if all
    are decimal numbers or infinities. Any other column, including an all-missing one, is ``string``. Values are not
    trimmed.
    """
    value = F.col("value")
    is_integer = value.rlike(_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    type_rank = (
        when(is_integer, 0)
        .when(value.rlike(_NUMBER_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )
    numeric_value = finite(when(F.col("width") < 2, value.cast("double")))
    long_df = raw_df.select(
        posexplode(array(*map(_null_if_missing, cols(raw_df.columns)))).alias(
            "place", "value"
        )
    )
    agg_exprs = {
        "width": coalesce(F.max("width"), lit(2)),
        "n_rows": count("*"),
        "n_missing": count_if(value.isNull()),
        "lowest": F.min("number"),
        "highest": F.max("number"),
        "text_length": F.sum(length(value)),
    }
    classified_df = long_df.withColumn("width", type_rank).withColumn(
        "number", numeric_value
    )
    stats_by_index = {
        row.place: row
        for row in aggregate(classified_df, ["place"], agg_exprs).collect()
    }

    def describe_column(index: int, name: str) -> InferredColumn:
        if not (row := stats_by_index.get(index)):
            return InferredColumn(name, index + 1)
        dtype = list(_SPARK_TYPES)[row.width]
        fields = ["text_length"] if dtype == "string" else ["lowest", "highest"]
        return InferredColumn(
            name,
            index + 1,
            dtype,
            row.n_rows,
            row.n_missing,
            **{key: row[key] for key in fields},
        )

    return [describe_column(index, name) for index, name in enumerate(raw_df.columns)]


def _null_if_missing(cell: Column) -> Column:
    return when(~cell.isin("", "NaN"), cell)
