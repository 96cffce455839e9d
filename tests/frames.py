"""Test helpers for creating and collecting small DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureworks.sources.workspace import create_small_dataframe


def make_df(ddl: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars if the schema has a single column."""
    column_names = StructType.fromDDL(ddl).names
    records = [
        dict(zip(column_names, row if len(column_names) > 1 else [row])) for row in rows
    ]
    return create_small_dataframe(SparkSession.active(), records, ddl)


def values(df: DataFrame, column: Column | str) -> list:
    return [row[0] for row in df.select(column).collect()]


def collect_by_key(df: DataFrame, key: str, *columns: Column | str) -> dict:
    """Collect ``columns`` into a dict by unique ``key``. Values are tuples, or scalars for a single column."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
