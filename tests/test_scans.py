"""Tests for the number of input table scans per job with broadcast joins disabled."""

from collections import defaultdict

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.sampling import shuffle_classes
from featureworks.plans.ads import inputs
from featureworks.plans.ads.scoring import ad_click_scoring
from featureworks.sources.tables import read_table


@pytest.fixture
def rows_read(spark, monkeypatch) -> dict[str, Accumulator]:
    """Return accumulators counting the rows read by the ad jobs, keyed by table name."""
    accumulators = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def read_table_with_counter(
        session: SparkSession, input_dir: str, name: str
    ) -> DataFrame:
        df = read_table(session, input_dir, name)
        accumulator = accumulators[name]

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(inputs, "read_table", read_table_with_counter)
    return accumulators


def test_click_scoring_scans_logs_once_and_impressions_only_to_stratify(
    spark, small_dir, rows_read, no_broadcasts
):
    scored_df = ad_click_scoring(spark, small_dir)
    row_counts = {
        name: read_table(spark, small_dir, name).count() for name in rows_read
    }
    valid_df = scored_df.where("IF(n_models = 0, score IS NULL, score BETWEEN 0 AND 1)")
    assert (
        valid_df.select("session_id").distinct().count()
        == scored_df.count()
        == row_counts["ad_impressions"]
    )
    assert rows_read["user_logs"].value == row_counts["user_logs"]

    job_rows_read = rows_read.pop("ad_impressions").value
    shuffle_classes(
        inputs.read_impressions(spark, small_dir), inputs.IDS, "click"
    ).collect()
    assert (
        job_rows_read
        == rows_read["ad_impressions"].value
        <= 7 * row_counts["ad_impressions"]
    )
