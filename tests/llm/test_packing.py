import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featureworks.llm.byte_bpe import load_byte_bpe
from featureworks.llm.jobs import load_packing_tokenizer, resolve_tokenizer_path
from featureworks.llm.packing import (
    first_fit,
    pack_documents,
    pack_pieces,
    build_padded_sequences,
    tokenize_into_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\u3000",
    "\x1c",
    "\u180e",
    "\ufeff",
    "\0",
]
FRAGMENTS += [
    "a",
    "the",
    "'s",
    "'",
    "é",
    "à",
    "😀",
    "12",
    ".",
    ",",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_packing_tokenizer(spark)


@pytest.fixture(scope="module")
def library_ids():
    hf_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")
    )
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids, texts):
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_bpe(spark, resolve_tokenizer_path("word_bpe_49k.json"))


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        first_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((first_bin, bin_loads[first_bin]))
        bin_loads[first_bin] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packed_sequences_round_trip_documents_with_low_padding(tokenizer, library_ids):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, random_text(rng, 5000)]
    texts += [random_text(rng, rng.randrange(40)) for _ in range(1200)]
    pieces_df = tokenize_into_pieces(
        documents(enumerate(texts)), tokenizer, end_id=0, capacity=64
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), groups=3, capacity=64)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 70_000, 64).collect()
    }
    assert_conflicting_columns_preserved(rows)

    restored = defaultdict(list)
    used_positions = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert (
            row.start == len(restored[row.doc_id])
            and row.doc_tokens >= row.start + row.length
        )
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
        used_positions[row.sequence_id] += range(row.offset, row.offset + row.length)
    assert restored == {n: library_ids(text) + [0] for n, text in enumerate(texts)}
    for sequence_id, sequence in sequences.items():
        assert sorted(used_positions[sequence_id]) == list(range(sequence.n_tokens))
        assert np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist() == [
            70_000
        ] * (64 - sequence.n_tokens)
    assert sum(row.length for row in rows) > 0.98 * 64 * len(sequences)

    repacked_df = pack_pieces(
        with_conflicting_columns(pieces_df.repartition(5)), groups=3, capacity=64
    )
    assert sorted(repacked_df.collect()) == sorted(rows)


def test_handles_null_ids_duplicate_ids_and_empty_input(tokenizer):
    packed_df = pack_documents(
        with_conflicting_columns(documents([(None, "a"), (1, None), (1, None)])),
        tokenizer,
        0,
    )
    assert Counter((row.doc_id, row.length) for row in packed_df.collect()) == {
        (None, 2): 1,
        (1, 1): 2,
    }
    assert pack_documents(documents([]), tokenizer, 0).collect() == []
