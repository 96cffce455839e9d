import pickle
import random
import tracemalloc
from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from featureworks.llm import byte_bpe
from featureworks.llm.jobs import load_packing_tokenizer, resolve_tokenizer_path
from featureworks.llm.token_store import (
    TokenLayout,
    TokenStore,
    _tokenize_batches,
    write_token_store,
)
from tests.frames import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

END_ID = 0
SIZE_OPTIONS = {
    "shard_bytes": 300_000,
    "row_group_bytes": 40_000,
    "page_bytes": 2000,
    "page_rows": 20,
}


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None, tuple[int, ...]]]:
    rng = random.Random(0)
    rows = [(n, random_text(rng, rng.randrange(120))) for n in range(1500)]
    rows += [
        (-n, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, "<|endoftext|>", random_text(rng, 20_000)], start=1
        )
    ]
    rows += [(None, "no id"), (None, None), (7, "the same id"), rows[9], rows[9]]
    rng.shuffle(rows)
    hf_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")
    )
    return [
        (
            n,
            text,
            (*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID),
        )
        for n, text in rows
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def folder(request, spark, corpus, tmp_path_factory):
    path = tmp_path_factory.mktemp("stores") / request.param
    docs = with_conflicting_columns(documents(row[:2] for row in corpus))
    write_token_store(
        docs,
        load_packing_tokenizer(spark),
        END_ID,
        str(path),
        TokenLayout(request.param, **SIZE_OPTIONS),
    )
    return path


@pytest.fixture
def watched(spark) -> byte_bpe.ByteBpe:
    """Return a fresh tokenizer with a spy on the underlying Hugging Face tokenizer."""
    tokenizer = load_packing_tokenizer(spark)
    hf_tokenizer, token_bytes = tokenizer._load()
    tokenizer._loaded = Mock(wraps=hf_tokenizer), token_bytes
    return tokenizer


def get_tokenizer_input(tokenizer_spy: byte_bpe.ByteBpe) -> str:
    return "".join(
        text
        for call in tokenizer_spy._load()[0].encode_batch_fast.call_args_list
        for text in call.args[0]
    )


def assert_matches_whole_text_encoding(
    tokenizer: byte_bpe.ByteBpe, text_batches: list[list[str | None]]
) -> None:
    hf_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")
    )
    batches = [
        pa.record_batch(
            {
                "doc_id": range(len(texts)),
                "shard": [0] * len(texts),
                "text": pa.array(texts, pa.string()),
            }
        )
        for texts in text_batches
    ]
    assert [
        ids
        for batch in _tokenize_batches(batches, tokenizer, END_ID)
        for ids in batch["ids"].to_pylist()
    ] == [
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for texts in text_batches
        for text in texts
    ]


def get_scan_metrics(df) -> dict[str, int]:
    """Return the number of files and rows read by the token scan when ``df`` was collected."""
    leaves = (
        df._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    )
    (scan,) = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan")
    ]
    return {
        name: scan.metrics().apply(name).value()
        for name in ("numFiles", "numOutputRows")
    }


def test_round_trips_all_rows_in_doc_id_order(spark, corpus, folder):
    rows = sorted(
        TokenStore.open(spark, str(folder)).documents().collect(),
        key=lambda row: row.start,
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == Counter(
        (n, ids) for n, _, ids in corpus
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(n for n, *_ in corpus if n is not None),
    ]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )
    in_file_order = pa.concat_tables(
        map(pq.read_table, sorted(folder.glob("tokens/*.parquet")))
    )
    assert in_file_order["ids"].to_pylist() == [row.ids for row in rows]


def test_parquet_files_use_configured_encoding_row_groups_and_page_indexes(folder):
    footers = [pq.read_metadata(path) for path in folder.glob("tokens/*.parquet")]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert len(footers) > 2 and len(row_groups) > 2 * len(footers)
    encoding = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        folder.name
    ]
    for group in row_groups:
        *offsets, ids = columns = [group.column(n) for n in range(group.num_columns)]
        assert encoding in ids.encodings and all(
            "DELTA_BINARY_PACKED" in column.encodings for column in offsets
        )
        assert all(
            column.has_column_index and column.has_offset_index for column in columns
        )
    # Documents are never split, so only the row group with the very long document may be oversized.
    assert (
        sum(
            group.column(4).total_compressed_size
            > 1.2 * SIZE_OPTIONS["row_group_bytes"]
            for group in row_groups
        )
        <= 1
    )


def test_doc_id_range_read_prunes_files_and_pages(spark, corpus, folder):
    store = TokenStore.open(spark, str(folder))
    range_df = store.documents(1400, 1404)
    assert {row.doc_id: tuple(row.ids) for row in range_df.collect()} == {
        n: ids for n, _, ids in corpus if n in range(1400, 1405)
    }
    assert (
        get_scan_metrics(range_df)["numFiles"] == 1
        and get_scan_metrics(range_df)["numOutputRows"] <= 2 * SIZE_OPTIONS["page_rows"]
    )
    assert (
        "ids:" not in get_executed_plan(store.documents().select("doc_id", "start"))
        and store.documents(5000).isEmpty()
    )


def test_reads_arbitrary_token_ranges(spark, folder):
    store = TokenStore.open(spark, str(folder))
    stream = [
        token
        for row in store.documents().orderBy("start").collect()
        for token in row.ids
    ]
    boundary = max(row.first_token for row in store.shards.collect())
    size = len(stream)
    for start, end in [
        (0, 1),
        (boundary - 900, boundary + 900),
        (5, 5),
        (size, size + 9),
        (size - 300, size + 9),
    ]:
        range_df = store.tokens(start, end)
        rows = sorted(range_df.collect(), key=lambda row: row.start)
        assert [token for row in rows for token in row.ids] == stream[start:end]
        assert all(
            row.ids == stream[row.start : row.start + row.n_tokens] != []
            for row in rows
        )
    assert get_scan_metrics(range_df)["numOutputRows"] <= 2 * SIZE_OPTIONS["page_rows"]


def test_duplicate_rows_from_multiple_partitions_are_distributed_across_shards(
    spark, tmp_path
):
    docs = spark.range(4000, numPartitions=8).selectExpr(
        "1 AS doc_id", "'the same row again' AS text"
    )
    store = write_token_store(
        docs,
        load_packing_tokenizer(spark),
        END_ID,
        str(tmp_path),
        TokenLayout(shard_bytes=50_000),
    )
    assert max(row.n_docs for row in store.shards.collect()) <= 2000
    assert sorted(row.start for row in store.documents().collect()) == list(
        range(0, 20_000, 5)
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = write_token_store(
        documents([]), load_packing_tokenizer(spark), END_ID, str(tmp_path)
    )
    assert store.documents().isEmpty() and store.tokens(0, 10).isEmpty()


def test_tokenization_peak_memory_is_below_twice_the_batch_size(spark):
    tokenizer = load_packing_tokenizer(spark)
    text = random_text(random.Random(0), 5000)
    (ids,), num_rows = tokenizer.encode([text.encode()]), (30 << 20) // len(text)
    batch = pa.record_batch(
        {"doc_id": range(num_rows), "shard": [0] * num_rows, "text": [text] * num_rows}
    )
    tracemalloc.start()
    try:
        end_offsets = [
            encoded["shard_end"][-1].as_py()
            for encoded in _tokenize_batches([batch], tokenizer, END_ID)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        end_offsets[-1] == num_rows * (len(ids) + 1) and peak_bytes < 2 * batch.nbytes
    )


def test_each_word_is_tokenized_once_per_task(watched):
    rng = random.Random(0)
    text_batches = [
        [" " + random_text(rng, 700) for _ in range(num_rows)]
        for num_rows in (1, 100, 3, 3)
    ]
    assert_matches_whole_text_encoding(watched, [*text_batches, [None, ""]])
    words = {word for texts in text_batches for text in texts for word in text.split()}
    assert sorted(get_tokenizer_input(watched).split()) == sorted(words)


def test_words_sharing_last_byte_with_multibyte_whitespace_are_tokenized_once(watched):
    words = ["café", "voilà", "groß", "мир", "нет"]
    assert_matches_whole_text_encoding(
        watched, [[" " + " ".join(random.Random(0).choices(words, k=1000))]]
    )
    assert sorted(get_tokenizer_input(watched).split()) == sorted(words)


def test_distinguishes_whitespace_from_characters_with_similar_bytes(spark):
    texts = [
        f"{char}  a{char}\n\n{char} {char}"
        for char in map(chr, [*range(0x3100), 0x22000, 0x23000])
    ]
    assert_matches_whole_text_encoding(
        load_packing_tokenizer(spark), [texts, EDGE_CASE_TEXTS, ["\xa0 "], ["à "]]
    )


def test_word_cache_is_bounded_and_not_serialized(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_KNOWN_BYTES", 20_000)
    tokenizer = load_packing_tokenizer(spark)
    rng = random.Random(0)
    cache_sizes = []
    for _ in range(8):
        assert_matches_whole_text_encoding(
            tokenizer, [[random_text(rng, 150, vocabulary=1000)]]
        )
        assert len(pickle.loads(pickle.dumps(tokenizer))._known) == 0
        cache_sizes.append(tokenizer._known.nbytes)
    assert 10_000 < max(cache_sizes) <= 20_000 and cache_sizes != sorted(cache_sizes)
