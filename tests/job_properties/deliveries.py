import math

import pyarrow as pa
import pyarrow.parquet as pq

from tests.job_properties.outcome import Outcome
from tests.odd_rows import CSV_TABLES


def _known(column: pa.ChunkedArray) -> list:
    return [
        value
        for value in column.to_pylist()
        if value == value and value not in (None, "", "NaN")
    ]


def inferred_csv_ingest(outcome: Outcome) -> None:
    """Check that schema inference recovers the source types, as every string column has a non-numeric value."""
    expected = set()
    for name in CSV_TABLES:
        table = outcome.source(name)
        stored = pq.read_table(outcome.run / "tables" / name) if outcome.run else table
        for position, (field, column) in enumerate(
            zip(table.schema, table.columns), start=1
        ):
            values = _known(column)
            assert sorted(_known(stored[field.name])) == sorted(values) and len(
                stored
            ) == len(table)
            if pa.types.is_string(field.type):
                data_type = "string"
                stats = (None, None, sum(map(len, values)))
            else:
                finite = list(filter(math.isfinite, values))
                data_type = "integer" if pa.types.is_integer(field.type) else "double"
                stats = (min(finite), max(finite), None)
            expected.add(
                (
                    name,
                    field.name,
                    position,
                    data_type,
                    len(table),
                    len(table) - len(values),
                    *stats,
                )
            )
    assert {tuple(row.values()) for row in outcome.table.to_pylist()} == expected
