"""Test the jobs on the smallest input tables against equivalent SQL or a reference implementation."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from featureworks.llm import jobs
from featureworks.plans import equivalent_sql
from featureworks.sources.tables import table_path
from tests.frames import collect_by_key
from tests.llm.test_quality import COUNT_COLUMNS, counted_by_hand
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_url_filters import reference_url_verdict
from tests.sql_check import assert_matches_sql


def read_column_by_id(input_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(table_path(input_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return read_column_by_id(small_dir, "documents", "text")


@pytest.mark.parametrize(
    "job",
    [jobs.near_duplicate_groups, jobs.nearest_embeddings, jobs.repeated_line_removal],
)
def test_job_matches_equivalent_sql(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir).toArrow(), equivalent_sql(job), small_dir)


def test_quality_verdicts_match_reference_counts_and_keep_high_quality_documents(
    spark, small_dir, texts
):
    actual = collect_by_key(
        jobs.quality_verdicts(spark, small_dir), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert {n: row[:-1] for n, row in actual.items()} == {
        n: counted_by_hand(text) for n, text in texts.items()
    }
    high_quality_ids = [
        n
        for n, quality in read_column_by_id(small_dir, "labels", "quality").items()
        if quality
    ]
    assert all(
        is_kept != failed for *_, failed, is_kept in map(actual.get, high_quality_ids)
    )


def test_repeated_passage_removal_matches_brute_force(spark, small_dir, texts):
    expected = {
        n: (
            len(texts[n].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for n, (spans, deduped) in zip(
            texts, reference_substring_dedup(list(texts.values()), 200)
        )
    }
    actual_df = jobs.repeated_passage_removal(spark, small_dir)
    assert (
        collect_by_key(
            actual_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_sequence_layout_matches_first_fit_decreasing_packing(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")
    )
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
            for start, chunk in chunks.items()
        ]
    actual = jobs.sequence_layout(spark, small_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sequence_lengths = [0] * len(expected)
    placements = []
    for length in sorted((row[2] for row in expected), reverse=True):
        sequence_id = next(
            i for i, used in enumerate(sequence_lengths) if used + length <= 1024
        )
        placements.append((sequence_id, sequence_lengths[sequence_id], length))
        sequence_lengths[sequence_id] += length
    assert sorted(
        (row.sequence_id, row.offset, row.length) for row in actual
    ) == sorted(placements)


def test_best_segmentations_are_lossless(spark, small_dir, texts):
    rows = jobs.best_segmentations(spark, small_dir).drop("ids").collect()
    assert all(row.lossless for row in rows) and sorted(
        row.doc_id for row in rows if row.rank == 1
    ) == sorted(texts)


def test_pii_surrogates_replace_pii_and_secrets_and_preserve_plain_text(
    spark, small_dir, texts
):
    actual = collect_by_key(jobs.pii_surrogates(spark, small_dir), "doc_id", "text")
    pii_pattern = r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|555-\d{4}|AKIA\w+|[0-9a-f]{18,}"
    before, after = (
        set(re.findall(pii_pattern, "\n".join(corpus.values())))
        for corpus in (texts, actual)
    )
    assert before and not before & after
    assert all(
        actual[n] == text
        for n, text in texts.items()
        if not re.search(r"\d|AKIA", text)
    )


def test_url_verdicts_match_reference(spark, small_dir):
    urls = read_column_by_id(small_dir, "pages", "url")
    actual = collect_by_key(
        jobs.url_verdicts(spark, small_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == {
        n: reference_url_verdict(url, jobs.URL_RULES) for n, url in urls.items()
    }


def test_stored_token_ids_match_tokenizer_in_document_order(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")
    )
    expected, start = {}, 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected[doc_id], start = (
            start,
            len(ids),
            zlib.crc32(ids.tobytes()),
        ), start + len(ids)
    assert (
        collect_by_key(
            jobs.stored_token_ids(spark, small_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
