"""Shared assertions and metrics for checking a job's output against its input tables."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.job_files import read_report
from tests.sql_check import assert_tables_equal, connect


class Outcome:
    def __init__(self, result: pa.Table, input_dir: str, run: Path | None):
        self.table = result
        self.rows = result.to_pandas()
        self.run = run
        self.figures: dict[str, float] = {}
        self._database = connect(input_dir)
        self._database.register("result", result)
        self._database.execute("CREATE MACRO finite(x) AS if(isfinite(x), x, NULL)")
        self._database.execute(
            "CREATE MACRO has_label(x) AS coalesce(x IN (0, 1), false)"
        )

    def query(self, sql: str) -> pd.DataFrame:
        return self._database.sql(sql).to_arrow_table().to_pandas()

    def source(self, table_name: str) -> pa.Table:
        return self._database.view(table_name).to_arrow_table()

    def report(self, name: str) -> list | dict:
        return read_report(self.run, name)

    def value(self, sql: str):
        return self._database.sql(sql).fetchall()[0][0]

    def has_columns(self, sql: str) -> None:
        """Assert that the result matches the rows returned by ``sql`` on the columns it selects."""
        expected = self._database.sql(sql).to_arrow_table()
        assert_tables_equal(self.table.select(expected.column_names), expected)

    def always(self, condition: str, source: str = "result") -> None:
        violations = self.query(
            f"SELECT * FROM {source} WHERE ({condition}) IS NOT TRUE LIMIT 3"
        )
        assert violations.empty, f"{condition}\n{violations}"

    def has_holdout(self, fraction: float, labelled: str = "labelled") -> None:
        """Assert that unlabelled rows are in the ``test`` split and about ``fraction`` of the rest are in ``valid``."""
        self.always(f"if({labelled}, split IN ('train', 'valid'), split = 'test')")
        assert_proportion(
            self.rows.split[self.rows.split != "test"] == "valid", fraction
        )

    def has_searched(self, settings: int, folds: int) -> None:
        """Assert that the ``tuning`` report has ``settings`` trials with distinct results, each covering every fold."""
        tuning = self.report("tuning")
        results = {tuple(trial["results"]) for trial in tuning["trials"]}
        assert (
            len(tuning["trials"]) == len(results) == settings
            and tuning["best"] in tuning["trials"]
        )
        assert all(
            len(fold_scores) == folds and None not in fold_scores
            for fold_scores in results
        )

    def exceeds(
        self, name: str, metric: float, threshold: float, has_enough_rows: bool
    ) -> None:
        self.figures[name] = round(float(metric), 3)
        assert has_enough_rows, f"too few rows to judge {name}"
        assert metric > threshold, f"{name} is {metric}, not above {threshold}"


def assert_proportion(mask: pd.Series, fraction: float) -> None:
    size = len(mask)
    assert (
        abs(mask.sum() - size * fraction)
        <= 4 * math.sqrt(size * fraction * (1 - fraction)) + 1
    )


def auc(label: pd.Series, score: pd.Series) -> float:
    ranks, positive = score.rank(), label == 1
    if positive.all() or not positive.any():
        return math.nan
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def r2(actual: pd.Series, predicted: pd.Series) -> float:
    return (
        1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)
        if actual.nunique() > 1
        else math.nan
    )


def to_matrix(arrays: pd.Series, width: int) -> np.ndarray:
    return np.array(arrays.tolist(), dtype=float).reshape(-1, width)
