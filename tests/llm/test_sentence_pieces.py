import math
import random
import struct
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from featureworks.llm.jobs import resolve_tokenizer_path
from featureworks.llm.sentence_pieces import (
    PieceModel,
    decoded,
    encode_n_best,
    load_piece_model,
)
from tests.frames import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

# Synthetic test vocabulary with many tied scores.
SCORES = {" ": -2, "  ": -3, "a": -1, "b": -2, " a": -3, "aa": -2}
SCORES |= {"ab": -2.5, "ba": -4, " ab": -3.25, "aba": -3, "cb": -5}
PIECES = {piece: (256 + n, score) for n, (piece, score) in enumerate(SCORES.items())}
TINY_MODEL = PieceModel(PIECES, range(256))


def enumerate_segmentations(text: str):
    if not text:
        yield 0, ()
        return
    prefixes = [
        (len(piece), score, (token_id,))
        for piece, (token_id, score) in PIECES.items()
        if text.startswith(piece)
    ]
    if text[0] not in SCORES:
        prefixes.append((1, min(SCORES.values()) - 10, tuple(text[0].encode())))
    for length, score, ids in prefixes:
        for suffix_score, suffix_ids in enumerate_segmentations(text[length:]):
            yield score + suffix_score, ids + suffix_ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aab cé", max_size=11), min_size=1, max_size=3), st.integers(1, 12)
)
def test_n_best_matches_exhaustive_search(texts, n):
    for text, n_best in zip(
        texts, TINY_MODEL.segment([text.encode() for text in texts], n), strict=True
    ):
        score_by_ids = {
            ids: score for score, ids in enumerate_segmentations(text and " " + text)
        }
        assert [score for score, _ in n_best] == sorted(
            score_by_ids.values(), reverse=True
        )[:n]
        assert len({tuple(ids) for _, ids in n_best}) == len(n_best)
        assert all(
            score_by_ids[tuple(ids)] == score
            and TINY_MODEL.decode(ids) == text.encode()
            for score, ids in n_best
        )


def test_batched_forward_pass_matches_per_word_search():
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aabcé😀", k=length))
        for length in [0, 1, 2, 5, 9, 128, 129, 300] * 5
    ]
    best = TINY_MODEL.lattice.best_of_each(words)
    for word, score, margin, ids in zip(
        words, best.scores, best.margins, np.split(best.ids, best.lengths.cumsum())
    ):
        top_score, second_score, *_ = [
            path_score
            for path_score, _ in islice(TINY_MODEL.lattice.best_paths([word]), 2)
        ] + [-math.inf]
        assert (score, margin, TINY_MODEL.decode(ids)) == (
            top_score,
            top_score - second_score,
            word.encode(),
        )


def test_long_word_with_many_ties_avoids_combinatorial_search():
    (n_best,) = TINY_MODEL.segment([b"a" * 50_000], 3)
    assert [score for score, _ in n_best] == [-50_002] * 3


def serialize_unigram_model(byte_fallback: bool, squeezes_spaces: bool) -> bytes:
    """Serialize the test vocabulary as a SentencePiece protobuf model, jittering scores to break ties."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(
            encode_piece(f"<0x{byte:02X}>", 0, 6)
            for byte in range(256)
            if byte_fallback
        ),
    ]
    pieces += [
        encode_piece(text.replace(" ", "▁"), score - rng.random(), 1)
        for text, score in SCORES.items()
    ]
    trainer_spec = bytes([0x98, 0x02, byte_fallback])
    normalizer_spec = encode_field(1, b"identity") + bytes([0x20, squeezes_spaces])
    return (
        b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@pytest.mark.parametrize(("byte_fallback", "normalise"), [(True, False), (False, True)])
def test_unigram_n_best_matches_sentencepiece_library(
    spark, tmp_path, byte_fallback, normalise
):
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(byte_fallback, squeezes_spaces=normalise))
    model = load_piece_model(spark, str(path), normalise)
    reference = SentencePieceProcessor(model_file=str(path))
    texts = ["aba  b é", " abéécb ", "ab"]
    decoded_df = encode_n_best(documents(enumerate(texts)), model, 6).withColumn(
        "text", decoded(col("ids"), model)
    )
    actual = [
        (row.doc_id, row.ids, row.text, row.lossless)
        for row in decoded_df.orderBy("doc_id", "rank").collect()
    ]
    expected_ids = [
        (n, ids)
        for n, text in enumerate(texts)
        for ids in reference.nbest_encode_as_ids(text, 6)
    ]
    assert actual == [
        (n, ids, reference.decode(ids), reference.decode(ids) == texts[n])
        for n, ids in expected_ids
    ]


def test_every_segmentation_round_trips_edge_case_and_long_texts(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    model = load_piece_model(spark, path)
    reference = SentencePieceProcessor(model_file=path.removeprefix("file://"))
    texts = [
        *EDGE_CASE_TEXTS,
        "  Hello,  wörld!\n<s>",
        "梦" * 3000,
        random_text(random.Random(1), 40_000),
    ]
    encoded_df = encode_n_best(
        with_conflicting_columns(documents(enumerate(texts))), model, 4
    )
    rows = encoded_df.withColumn("text", decoded(col("ids"), model)).collect()
    assert all(
        row.lossless
        and row.text == (texts[row.doc_id] or "") == reference.decode(row.ids)
        for row in rows
    )
    assert [(row.rank, row.ids) for row in rows if row.doc_id < 2] == [(1, []), (1, [])]
    longest_doc_rows = [row for row in rows if row.doc_id == len(texts) - 1]
    assert [
        row.rank
        for row in sorted(longest_doc_rows, key=lambda row: -row.log_probability)
    ] == [1, 2, 3, 4]


def test_handles_null_ids_duplicate_ids_unknown_tokens_and_empty_input():
    assert values(
        encode_n_best(documents([(None, "b"), (1, "b"), (1, "b")]), TINY_MODEL, 2),
        "doc_id",
    ) == [None, 1, 1]
    assert encode_n_best(documents([]), TINY_MODEL, 2).count() == 0
    ids_df = make_df("ids array<int>", [None, [], [260, None, -1, 9999, 259], [0xC3]])
    assert values(ids_df, decoded(col("ids"), TINY_MODEL)) == [None, "", "ab", "\ufffd"]
