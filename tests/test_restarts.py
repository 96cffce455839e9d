"""Tests for stateful jobs: incremental input, failure recovery and idempotent reruns."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from featureworks.plans import equivalent_sql
from featureworks.plans.images.preparation import image_routing
from featureworks.plans.policies.ensembles import submission_fill
from featureworks.sources import files
from featureworks.sources.tables import table_path
from featureworks.streaming.impressions import (
    encoding_table_upsert,
    stream_impression_scoring,
)
from featureworks.streaming.log_counts import (
    stream_product_interest,
    stream_user_history,
)
from tests.job_properties import check_properties
from tests.sql_check import assert_matches_sql


@pytest.fixture
def stop_at_second_commit(monkeypatch):
    """Inject one failure just after the second table commit, before the batch is acknowledged anywhere else."""
    write_json, commits = files.write_json, []

    def write_then_fail(spark, path, content):
        write_json(spark, path, content)
        if "/log/" in path:
            commits.append(path)
            if len(commits) == 2:
                raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(files, "write_json", write_then_fail)


@pytest.mark.parametrize(
    "job",
    [
        stream_product_interest,
        stream_user_history,
        encoding_table_upsert,
        submission_fill,
    ],
)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, small_dir, tmp_path, stop_at_second_commit, job
):
    with pytest.raises(
        (StreamingQueryException, InterruptedError), match="stopped on purpose"
    ):
        job(spark, small_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, small_dir, str(tmp_path)).toArrow(), equivalent_sql(job), small_dir
    )


def test_restarted_stream_scores_each_row_exactly_once(
    spark, odd_dir, tmp_path, stop_at_second_commit
):
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        stream_impression_scoring(spark, odd_dir, str(tmp_path))
    result = stream_impression_scoring(spark, odd_dir, str(tmp_path))
    check_properties("stream_impression_scoring", result.toArrow(), odd_dir)
    assert len(list((tmp_path / "state" / "click_model").glob("attempt-*"))) == 1


@pytest.mark.parametrize(
    ("job", "name"),
    [(stream_product_interest, "user_logs"), (encoding_table_upsert, "ad_impressions")],
)
def test_rerun_ingests_late_arriving_files_regardless_of_mtime(
    spark, small_dir, tmp_path, job, name
):
    rows = pq.read_table(table_path(small_dir, name))
    landing_dir = Path(table_path(str(tmp_path), name))
    landing_dir.mkdir()
    pq.write_table(rows[1::2], landing_dir / "recent.parquet")
    job(spark, str(tmp_path), str(tmp_path / "out"))
    pq.write_table(rows[::2], landing_dir / "late.parquet")
    os.utime(landing_dir / "late.parquet", (1e9, 1e9))
    assert_matches_sql(
        job(spark, str(tmp_path), str(tmp_path / "out")).toArrow(),
        equivalent_sql(job),
        str(tmp_path),
    )


def test_single_file_source_allows_appends_and_rejects_truncation(
    spark, small_dir, tmp_path
):
    user_logs = pq.read_table(table_path(small_dir, "user_logs"))
    input_dir = str(tmp_path)
    for rows in (user_logs[:3000], user_logs, user_logs):
        pq.write_table(rows, table_path(input_dir, "user_logs"))
        result = stream_product_interest(spark, input_dir, str(tmp_path / "out"))
        assert_matches_sql(
            result.toArrow(), equivalent_sql(stream_product_interest), input_dir
        )
    pq.write_table(user_logs[1:], table_path(input_dir, "user_logs"))
    with pytest.raises(ValueError, match="lost rows"):
        stream_product_interest(spark, input_dir, str(tmp_path / "out"))


def test_image_routing_is_idempotent(spark, small_dir, tmp_path):
    image_routing(spark, small_dir, str(tmp_path))
    first_run_files = set(tmp_path.rglob("*.parquet"))
    result = image_routing(spark, small_dir, str(tmp_path))
    assert_matches_sql(result.toArrow(), equivalent_sql(image_routing), small_dir)
    assert set(tmp_path.rglob("*.parquet")) == first_run_files
