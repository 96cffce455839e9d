"""Read and write CSV files with headers, RFC 4180 quoting and nested values serialised as JSON."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_csv,
    from_json,
    lit,
    octet_length,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from featureworks.functions.columns import col, cols

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unlike the file reader, ``from_csv`` strips a leading byte order mark and treats U+FFFF as end of input.
_BYTE_ORDER_MARK = "\ufeff"
_END_OF_INPUT = "\uffff"
# The parser fails above this column limit. A line from within a long multiline field can appear to exceed it.
_MAX_COLUMNS = 20_480


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]


def write_csv(
    df: DataFrame, path: str, order_by: Sequence[str] = (), sep: str = ","
) -> None:
    """Write CSV files to a new directory. With ``order_by``, rows are globally sorted across files in name order."""
    if order_by:
        df = df.orderBy(*cols(order_by))
    serialised_df = df.withColumns(
        {field.name: to_json(col(field.name)) for field in _nested_fields(df.schema)}
    )
    serialised_df.write.options(**_CSV_OPTIONS, sep=sep, lineSep="\n").csv(path)


def _count_occurrences(line: Column, character: str) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(character)))


def _has_unclosed_quote(line: Column) -> Column:
    return _count_occurrences(line, '"') % 2 == 1


def detect_csv_layout(
    spark: SparkSession, path: str, max_lines: int | None = None
) -> dict:
    """Detect the ``free_text`` and ``line_end`` read options with a single parallel scan.

    A line has an odd number of quotes only if a field spans multiple lines. Files without such fields are splittable.
    ``max_lines`` limits the scan, for callers that later validate every line with ``read_csv_lines_as_strings``.
    """
    lines = spark.read.text(path)
    if max_lines:
        lines = lines.coalesce(1).limit(max_lines)
    if lines.where(_has_unclosed_quote(F.col("value"))).isEmpty():
        return {"free_text": False}
    header = spark.read.text(path, lineSep="\n").first().value
    return {"free_text": True, "line_end": "\r\n" if header.endswith("\r") else "\n"}


def _csv_reader(
    spark: SparkSession, sep: str, free_text: bool, line_end: str
) -> DataFrameReader:
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=sep, mode="FAILFAST", enforceSchema=False
    )
    return reader.options(multiLine=True, lineSep=line_end) if free_text else reader


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ",",
    free_text: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Like ``read_csv``, but read every column in the header as a string. Empty fields become null."""
    return _csv_reader(spark, sep, free_text, line_end).csv(path)


def read_csv_lines_as_strings(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Like ``read_csv_as_strings``, but parse ``columns`` line by line from files that may have multiline records.

    An extra trailing column flags lines that cannot be parsed on their own and is null otherwise. All data columns
    are null for flagged lines.
    """
    # Lines never contain a carriage return, so this reader keeps them intact and only skips headers and blank lines.
    reader = spark.read.options(**_CSV_OPTIONS, sep="\r", quote="\r")
    line_schema = StructType().add(",".join(columns), StringType())
    lines = reader.schema(line_schema).csv(path).toDF("line")
    line = F.col("line")
    has_unsupported_char = line.startswith(_BYTE_ORDER_MARK) | line.contains(
        _END_OF_INPUT
    )
    is_unparseable = (
        _has_unclosed_quote(line)
        | has_unsupported_char
        | (_count_occurrences(line, ",") >= _MAX_COLUMNS)
    )
    flagged_df = lines.withColumn("mark", when(is_unparseable, "unfit"))
    ddl = ", ".join(f"c{index} string" for index in range(len(columns)))
    parsed_df = flagged_df.withColumn(
        "cells", from_csv(when(F.col("mark").isNull(), line), ddl, _CSV_OPTIONS)
    )
    return parsed_df.select("cells.*", "mark").toDF(*columns, uuid.uuid4().hex)


def read_csv(
    spark: SparkSession,
    path: str,
    ddl: str | None = None,
    *,
    sep: str = ",",
    free_text: bool = False,
    line_end: str = "\n",
    keep_empty_text: bool = False,
    misfits: str | None = None,
) -> DataFrame:
    """Read CSV files with the schema ``ddl``, or infer the schema in an extra pass if it is omitted.

    ``free_text`` allows multiline quoted fields and preserves their line breaks exactly; records must then end with
    ``line_end``. Multiline files are not splittable, so each is read by a single task; use ``detect_csv_layout`` to
    check whether this is needed. ``keep_empty_text`` distinguishes quoted empty strings from missing values. A record
    that does not match the schema fails the read, unless ``misfits`` names a corrupt record column for its raw text.
    """
    reader = _csv_reader(spark, sep, free_text, line_end)
    if keep_empty_text:
        # The parser fills missing fields with this sentinel, and only fields equal to it become null.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    if ddl is None:
        return reader.csv(path, inferSchema=True)

    schema = StructType.fromDDL(ddl)
    nested_fields = _nested_fields(schema)
    read_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested_fields else field
            for field in schema
        ]
    )
    if misfits:
        reader = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=misfits)
        read_schema.add(misfits, StringType())
    raw_df = reader.schema(read_schema).csv(path)
    return raw_df.withColumns(
        {
            field.name: from_json(col(field.name), field.dataType)
            for field in nested_fields
        }
    )
