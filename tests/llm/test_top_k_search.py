import math
import random

import pytest

from featureworks.llm.top_k_search import quantise_embeddings, top_k_inner_products
from tests.frames import make_df, get_executed_plan
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_top_k(
    queries: dict, candidates: dict, k: int, skip_own_id: bool
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        eligible = {
            n: vector
            for n, vector in candidates.items()
            if n != query_id or not skip_own_id
        }
        scores = {
            n: sum(x * vector.get(term, 0) for term, x in query.items())
            for n, vector in eligible.items()
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        rows += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    ("kind", "unit", "skip_own_id"), [("int", 1, True), ("double", 0.25, False)]
)
def test_search_across_blocks_and_shards_matches_brute_force(kind, unit, skip_own_id):
    rng = random.Random(0)

    def make_sparse_vector() -> dict:
        terms = {
            *rng.sample(range(3), rng.randrange(4)),
            *rng.sample(range(3, 60), rng.randrange(4)),
        }
        return {term: rng.randint(-2, 2) * unit for term in terms}

    vectors = {n: make_sparse_vector() for n in rng.sample(range(-400, 400), 300)}
    rows = [(n, list(vector), list(vector.values())) for n, vector in vectors.items()]
    invalid_rows = [
        (None, [1], [unit]),
        (900, None, None),
        (910, [1], [None]),
        (920, [None], [unit]),
        (930, [1, 2], [unit]),
    ]
    df = with_conflicting_columns(
        make_df(
            f"vec_id int, terms array<int>, weights array<{kind}>",
            rows + rows[:90] + invalid_rows,
        )
    )
    size_options = {"block_terms": 60, "shard_terms": 200, "segment_terms": 40}
    result_df = top_k_inner_products(
        df.where("vec_id % 10 = 0"), df, 5, skip_own_id, **size_options
    )
    queries = {n: vector for n, vector in vectors.items() if n % 10 == 0}
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        queries, vectors, 5, skip_own_id
    )
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_quantise_embeddings_rounds_down_and_excludes_invalid_vectors():
    invalid_embeddings = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]]
    df = make_df(
        EMBEDDINGS_SCHEMA,
        enumerate([[0.5, -0.001], [0.001, 1.0, 3.0], [], [1.0], *invalid_embeddings]),
    )
    vectors = quantise_embeddings(with_conflicting_columns(df), scale=256)
    result_df = top_k_inner_products(
        vectors.where("vec_id IN (0, 5)"), vectors, 5, skip_own_id=True
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 3, 128 * 256),
        (0, 2, 2, 0),
        (0, 3, 1, -256),
    ]


def test_returns_no_rows_for_empty_input_or_self_match_only():
    single_row_df, empty_df = (
        quantise_embeddings(make_df(EMBEDDINGS_SCHEMA, rows), 256)
        for rows in ([(1, [1.0])], [])
    )
    for queries, candidates in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert (
            top_k_inner_products(queries, candidates, 3, skip_own_id=True).collect()
            == []
        )
