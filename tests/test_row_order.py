"""Tests that random sampling is independent of input row order and file layout."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from featureworks.plans.images.preparation import (
    image_augmentation,
    image_colour_jitter,
)
from featureworks.plans.loans.features import repeated_holdouts
from featureworks.sources.tables import table_path
from tests.sql_check import assert_tables_equal


@pytest.fixture(scope="module")
def reordered_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with the input rows randomly reordered and split into three files per table."""
    output_dir = str(tmp_path_factory.mktemp("reordered"))
    for name in ["chat_pairs", "chat_users", "image_files", "loans"]:
        table = pq.read_table(table_path(small_dir, name))
        table_dir = Path(table_path(output_dir, name))
        table_dir.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
        ):
            pq.write_table(table.take(row_indices), table_dir / f"{file_index}.parquet")
    return output_dir


@pytest.mark.parametrize(
    "job",
    [
        image_augmentation,
        image_colour_jitter,
        repeated_holdouts,
    ],
)
def test_random_output_is_independent_of_input_order(
    spark, small_dir, reordered_dir, job
):
    assert_tables_equal(
        job(spark, reordered_dir).toArrow(), job(spark, small_dir).toArrow()
    )
