import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm import substring_dedup
from featureworks.llm.substring_dedup import remove_repeated_passages
from featureworks.llm.suffix_array import build_suffix_array
from tests.frames import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 5)),
        max_size=10,
    )
)
def test_suffix_array_matches_naive_sort(runs):
    symbols = [symbol for pattern, repeats in runs for symbol in pattern * repeats]
    assert build_suffix_array(symbols) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_long_periodic_strings_take_linear_time():
    assert build_suffix_array([0] * 200_000) == list(reversed(range(200_000)))
    assert build_suffix_array([0] * 200_000 + [1]) == list(range(200_001))


def reference_substring_dedup(texts: list[str | None], window: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], kept_bytes)
        )
    return results


@pytest.mark.parametrize(("window", "crowd"), [(200, 4096), (200, 3), (21, 5)])
def test_substring_dedup_matches_brute_force_reference(window, crowd, no_broadcasts):
    rng = random.Random(window + crowd)
    passage = random_text(rng, 80)
    original = random_text(rng, 300)
    long_text = random_text(rng, 18_000, 10**6)
    letters = "".join(rng.choices("abcdefgh", k=4 * window))
    full_window = letters[:window]
    too_short = letters[window : 2 * window - 1]
    split_window = letters[2 * window : 3 * window]
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        long_text,
        long_text[115_000:135_000],
    ]
    texts += [
        f"1{full_window}2",
        f"3{full_window}4",
        f"5{too_short}6",
        f"7{too_short}8",
        split_window,
        split_window[:9],
        split_window[9:],
    ]
    texts += [
        "x" * window,
        "y" * (window + 1),
        "\0" * 3 * window,
        "é😀" * window,
        "\0" * (window - 1),
    ]
    texts += [
        f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
        for _ in range(25)
    ]
    texts += [
        apply_random_edits(rng, original, rng.randrange(1, 20)) for _ in range(15)
    ]
    texts += [
        "".join(
            rng.choice(["ab", "a", "abc"]) * rng.randrange(window) for _ in range(5)
        )
        for _ in range(15)
    ]
    deduped_df = remove_repeated_passages(documents(enumerate(texts)), window, crowd)
    actual = collect_by_key(deduped_df, "doc_id", "spans", "kept_bytes")
    assert [actual[n] for n in range(len(texts))] == reference_substring_dedup(
        texts, window
    )


def test_finds_frequent_passage_boundaries_without_hot_anchors_in_shards(monkeypatch):
    max_anchor_count = 20
    original_search = substring_dedup._search_shard

    def search_with_skew_check(shard, window):
        if max(Counter(shard["anchor"].to_pylist()).values()) > max_anchor_count:
            raise ValueError("a crowded anchor has reached a shard")
        return original_search(shard, window)

    monkeypatch.setattr(substring_dedup, "_search_shard", search_with_skew_check)
    rng = random.Random(2)
    passage = random_text(rng, 70)
    texts = [
        f"{rng.randbytes(40).hex()}{passage}{rng.randbytes(40).hex()}"
        for _ in range(600)
    ]
    deduped_df = remove_repeated_passages(
        documents(enumerate(texts)), crowd=max_anchor_count
    )
    actual = collect_by_key(deduped_df, "doc_id", "spans", "kept_bytes")
    assert [actual[n] for n in range(len(texts))] == reference_substring_dedup(
        texts, 200
    )


def test_treats_each_row_as_separate_document_regardless_of_id():
    rng = random.Random(1)
    duplicate, first, second, null_id_text = (random_text(rng, 60) for _ in range(4))
    rows = [
        (1, duplicate),
        (1, duplicate),
        (2, first),
        (2, second),
        (None, null_id_text),
        (None, null_id_text),
    ]
    actual = remove_repeated_passages(
        with_conflicting_columns(documents(rows))
    ).collect()
    assert Counter(row.kept_bytes for row in actual) == {
        b"": 4,
        first.encode(): 1,
        second.encode(): 1,
    }
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows():
    assert remove_repeated_passages(documents([])).collect() == []
