import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from featureworks.operators import term_tiles
from featureworks.operators.term_tiles import count_documents, sum_term_weights
from tests.frames import collect_by_key, make_df

SCHEMA = "id int, terms array<string>, y int"


@pytest.fixture
def rows(monkeypatch) -> list[tuple]:
    """Return documents with duplicate, null and empty terms and null and duplicate IDs; use more buckets than cores."""
    monkeypatch.setattr(term_tiles, "_bucket_count", lambda *_: 19)
    rng = random.Random(0)
    terms = ["the", "", None, "ab", "ba", "größe", *(f"term {n}" for n in range(40))]
    random_rows = [
        (n, rng.choices(terms, k=rng.randrange(30)), n % 2) for n in range(100)
    ]
    return [
        *random_rows,
        random_rows[3],
        (None, ["the"], None),
        (100, None, 1),
        (101, [], 0),
    ]


def test_counts_each_document_once_per_distinct_term(rows):
    counts_df = count_documents(
        make_df(SCHEMA, rows), "terms", {"all": lit(True), "positive": col("y") == 1}
    )
    term_labels = [
        (term, y) for _, terms, y in rows for term in set(terms or []) - {None}
    ]
    expected = {
        term: (n, term_labels.count((term, 1)))
        for term, n in Counter(term for term, _ in term_labels).items()
    }
    assert collect_by_key(counts_df, "token", "all", "positive") == expected
    assert count_documents(
        make_df(SCHEMA, rows[-2:]), "terms", {"all": lit(True)}
    ).isEmpty()


@pytest.mark.parametrize(
    "known",
    [{"the": 1.0, "": 0.5, "ab": 8.0, "größe": 64.0, "term 1": None, "other": 2.0}, {}],
)
def test_sums_distinct_term_weights_for_every_document(rows, known):
    weights_df = make_df("token string, w double", list(known.items()))
    expected = Counter()
    for doc_id, terms, _ in rows:
        expected[doc_id] += sum(known.get(term) or 0.0 for term in set(terms or []))
    assert collect_by_key(
        sum_term_weights(make_df(SCHEMA, rows), "terms", ["id"], weights_df), "id", "w"
    ) == dict(expected)
