import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm import jaccard_join, shingle_counts
from featureworks.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)
from featureworks.llm.signatures import overlap_sizes, prefix_signatures
from featureworks.sources.workspace import Scratch
from tests.frames import collect_by_key, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    lower_ascii,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_components import reference_connected_components


def reference_shingles_and_edges(
    texts: dict[int, str | None], width: int, percent: int
) -> tuple[dict, list]:
    sets = {}
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text or ""))
        sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return sets, edges


def reference_jaccard_clusters(
    texts: dict[int, str | None], width: int, percent: int
) -> dict:
    sets, edges = reference_shingles_and_edges(texts, width, percent)
    roots = reference_connected_components(edges)
    return {
        doc_id: (len(shingles), roots.get(doc_id, doc_id))
        for doc_id, shingles in sets.items()
    }


@settings(max_examples=600, deadline=None)
@given(
    st.integers(1, 300),
    st.integers(20, 100),
    st.sets(st.sampled_from([1, 3, 7, 14]), min_size=1),
    st.integers(0),
)
def test_sets_at_threshold_share_signature_with_valid_overlap_bound(
    overlap, percent, levels, seed
):
    rng = np.random.default_rng(seed)
    diff_size = 100 * overlap // percent - overlap
    tokens = rng.integers(0, 1 << 64, overlap + diff_size, np.uint64)
    token_levels = np.append(
        rng.choice(list(levels), overlap), rng.choice([0, *levels], diff_size)
    )
    side = np.append(
        np.zeros(overlap), rng.choice([1, 2], diff_size, p=rng.dirichlet([0.5, 0.5]))
    )
    left, right = (
        prefix_signatures(tokens[side != other], token_levels[side != other], percent)
        for other in (1, 2)
    )
    assert overlap_sizes(np.sort(tokens[side != 1]), np.sort(tokens[side != 2])) == (
        overlap,
        overlap + diff_size,
    )
    assert (
        max(
            min(left[signature], right[signature])
            for signature in left.keys() & right.keys()
        )
        >= overlap
    )


def test_single_shared_shingle_generates_candidates_only_when_rare():
    rng = np.random.default_rng(0)
    left, right = (
        np.append(np.uint64(1), rng.integers(2, 1 << 64, 200, np.uint64))
        for _ in range(2)
    )

    def has_shared_signature(level: int) -> bool:
        levels = np.full(201, level)
        return bool(
            prefix_signatures(left, levels, 80).keys()
            & prefix_signatures(right, levels, 80).keys()
        )

    assert (
        has_shared_signature(2)
        and not has_shared_signature(8)
        and not has_shared_signature(12)
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_clusters_match_brute_force(width, percent, no_broadcasts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PART_HOLDERS", 7)
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "É b",
        "é b",
        "a b c d",
        "a b c d a b c d",
    ]
    long_text = random_text(rng, 30_000)
    passage = random_text(rng, 60)
    texts += [long_text, apply_random_edits(rng, long_text, 100)]
    texts += [f"{passage} {random_text(rng, rng.randrange(1, 14))}" for _ in range(50)]
    # Add edited copies but omit the original, so no single document is similar to all the others.
    for size in (40, 120, 300):
        original = random_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1, 2 + size // 40))
            for _ in range(45)
        ]
    edited_text = random_text(rng, 100)
    texts += [edited_text := apply_random_edits(rng, edited_text, 1) for _ in range(20)]
    texts += [random_text(rng, rng.randrange(1, 12), vocabulary=3) for _ in range(60)]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual_df = jaccard_groups(
        documents(texts_by_id.items()), width, percent, block_bytes=30_000
    )
    assert collect_by_key(
        actual_df, "doc_id", "n_shingles", "component_id"
    ) == reference_jaccard_clusters(texts_by_id, width, percent)


def test_edges_and_edge_counts_match_brute_force(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PART_HOLDERS", 7)
    rng = random.Random(7)
    original = random_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *[apply_random_edits(rng, original, rng.randrange(4)) for _ in range(50)],
    ]
    texts += [random_text(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)]
    texts_by_id = dict(enumerate(texts + texts[::2]))
    sets, edges = reference_shingles_and_edges(texts_by_id, width=3, percent=75)
    canonical_ids = {
        doc_id: min(other for other in sets if sets[other] == shingles)
        for doc_id, shingles in sets.items()
        if shingles
    }
    canonical_edges = [
        (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    expected_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in canonical_edges
    ]
    degrees = Counter(chain.from_iterable(edges))

    docs_df = with_conflicting_columns(
        documents([*texts_by_id.items(), (20, texts_by_id[20]), (None, original)])
    )
    pairs_df, members_df = jaccard_links(docs_df, width=3, percent=75)
    assert (
        sorted(map(tuple, pairs_df.collect())) == sorted(expected_pairs)
        and len(expected_pairs) > 100
    )
    assert collect_by_key(members_df, "doc_id", "same_set_as", "n_links") == {
        n: (canonical_ids.get(n, n), degrees[n]) for n in sets
    }


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of shingle set pairs compared in each step."""
    counts, compare = [], jaccard_join._compared

    def compare_spy(pairs, sets):
        counts.append(pairs.count())
        return compare(pairs, sets)

    monkeypatch.setattr(jaccard_join, "_compared", compare_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(comparisons):
    rng = random.Random(5)
    original = random_text(rng, 200)
    texts = [original] * 500 + [
        apply_random_edits(rng, original, 1) for _ in range(1500)
    ]
    assert set(
        collect_by_key(
            jaccard_groups(documents(enumerate(texts))), "doc_id", "component_id"
        ).values()
    ) == {0}
    assert sum(comparisons) < 3 * len(texts)


def make_variant(template: str, positions: range, prefix: str) -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(template.split())
    )


def test_similar_disconnected_clusters_need_few_comparisons_per_document(comparisons):
    rng = random.Random(8)
    first = random_text(rng, 400)
    # Changing nine words puts the similarity of the two versions just below the threshold.
    second = make_variant(first, range(20, 380, 40), "second")
    texts = [
        apply_random_edits(rng, version, 1)
        for version in (first, second)
        for _ in range(1000)
    ]
    # Concatenate both versions so their distinguishing shingles are as frequent as their shared ones.
    texts += [f"{first} {second} {random_text(rng, 50)}" for _ in range(100)]
    actual = collect_by_key(
        jaccard_groups(documents(enumerate(texts))), "doc_id", "component_id"
    )
    assert [actual[n] for n in range(2000)] == [0] * 1000 + [1000] * 1000
    assert len(comparisons) > 1 and sum(comparisons) < 10 * len(texts)


def test_bound_pruning_preserves_cross_component_edges(comparisons, spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PART_HOLDERS", 3)
    rng, sets, components = random.Random(9), [], []
    for component_id in range(30):
        base_set = set(range(100)) ^ set(rng.sample(range(80, 120), 9))
        for _ in range(rng.choice([1, 4, 25])):
            sets.append(
                base_set ^ set(rng.sample(range(80, 120), rng.choice([1, 1, 6])))
            )
            components.append(component_id)
    cross_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if components[a] != components[b]
    ]
    cross_edges = [
        (a, b)
        for a, b in cross_pairs
        if 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])
    ]
    set_rows = [
        (n, len(shingles), np.array(sorted(shingles), np.uint64).tobytes())
        for n, shingles in enumerate(sets)
    ]
    postings = [
        (0, n, len(shingles), 100, 2, n % 2, components[n])
        for n, shingles in enumerate(sets)
    ]
    columns = ["signature", "doc_id", "size", "slack", "parts", "part", "component"]
    postings_df = make_df(", ".join(f"{name} bigint" for name in columns), postings)
    with Scratch(spark) as scratch:
        sets_df = make_df("doc_id bigint, n_shingles bigint, shingles binary", set_rows)
        actual = {
            tuple(sorted(edge))
            for edge in jaccard_join._find_cross_component_links(
                postings_df, sets_df, 90, scratch
            ).collect()
        }
    expected = {(components[a], components[b]) for a, b in cross_edges}
    assert (
        actual <= set(cross_edges)
        and {(components[a], components[b]) for a, b in actual} == expected
    )
    assert len(expected) > 20 and 0 < comparisons[1] < len(cross_pairs)


def test_multi_stage_counting_produces_same_signatures_as_direct_counting(monkeypatch):
    rng = random.Random(10)
    original = random_text(rng, 150)
    docs_df = documents(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[
                    apply_random_edits(rng, original, rng.randrange(6))
                    for _ in range(120)
                ],
            ]
        )
    )

    def collect_signatures() -> dict:
        sets_df = jaccard_join._compute_set_signatures(
            docs_df.select("doc_id", "text"), width=3, percent=70, block_bytes=3000
        )
        return collect_by_key(sets_df, "doc_id", "shingles", "signatures", "reaches")

    expected = collect_signatures()
    monkeypatch.setattr(shingle_counts, "FAN_OUT", 4)
    assert collect_signatures() == expected and any(
        signatures for _, signatures, _ in expected.values()
    )


def test_dedup_keeps_all_rows_with_lowest_id_per_cluster_and_null_ids():
    text = random_text(random.Random(6), 50)
    rows = [
        (4, text),
        (2, text),
        (2, text),
        (None, text),
        (5, None),
        (6, None),
        (7, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(rows))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 2, 2, 5, 6, 7]
    assert_conflicting_columns_preserved(deduplicated)


def test_handles_empty_input_and_blank_documents():
    assert jaccard_groups(documents([])).count() == 0
    assert all(df.isEmpty() for df in jaccard_links(documents([])))
    assert collect_by_key(
        jaccard_groups(documents([(1, None), (2, " ")])), "doc_id", "component_id"
    ) == {1: 1, 2: 2}
