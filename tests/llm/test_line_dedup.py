import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from featureworks.llm.line_dedup import LineStore, dedup_lines
from tests.frames import collect_by_key, make_df, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    random_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["text", "n_lines", "n_dropped"]


def reference_line_dedup(texts: dict[int, str | None]) -> dict[int, tuple]:
    first_doc_ids, results = {}, {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        keys = [lower_ascii(line.strip(" \t\x0b\x0c\r")) for line in lines]
        retained = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results[doc_id] = (
            text and "\n".join(retained),
            len(lines),
            len(lines) - len(retained),
        )
    return results


def random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    lines = [random_text(rng, rng.randrange(4)) for _ in range(4 * count)]
    lines += [
        "123456789",
        "1234567890",
        "😀" * 9,
        "😀" * 10,
        "Écoles fermées",
        "\u00a0écoles fermées",
    ] * 8
    transforms = [
        str,
        str,
        str.upper,
        lambda line: f" \t{line}\r",
        lambda line: f"\x0b{line}\x0c",
    ]
    return [
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(lines, k=6))
        for _ in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_each_line_in_lowest_doc_id_for_any_batch_count(batches, no_broadcasts):
    many_lines = [f"line number {n}" for n in range(60_000)]
    texts = [
        *random_texts(0, 150),
        *EDGE_CASE_TEXTS,
        "\n".join(many_lines),
        "\n".join(many_lines[::2] * 2),
    ]
    texts_by_id = dict(
        zip(random.Random(1).sample(range(-300, 300), len(texts)), texts)
    )
    deduped_df = dedup_lines(documents(texts_by_id.items()), batches=batches)
    assert collect_by_key(
        deduped_df, "doc_id", *RESULT_COLUMNS
    ) == reference_line_dedup(dict(sorted(texts_by_id.items())))


def test_line_store_compacts_sorted_runs_and_handles_restarts_and_replays(
    spark, tmp_path
):
    texts = dict(zip(range(80, 0, -1), random_texts(2, 80)))
    batches = [
        dict(sorted(list(texts.items())[start : start + 20]))
        for start in range(0, 80, 20)
    ]
    expected = reference_line_dedup(
        {doc_id: text for batch in batches for doc_id, text in batch.items()}
    )
    store, levels = LineStore(spark, str(tmp_path), buckets=3, runs_per_level=2), []
    for batch_id in [0, 1, 1, 2, 3]:
        store = (
            LineStore(spark, str(tmp_path), runs_per_level=2)
            if batch_id == 3
            else store
        )
        actual = collect_by_key(
            store.dedup_batch(documents(batches[batch_id].items()), batch_id),
            "doc_id",
            *RESULT_COLUMNS,
        )
        assert actual == {doc_id: expected[doc_id] for doc_id in batches[batch_id]}
        levels.append([run.level for run in store.runs(batch_id)])
    assert levels == [[0], [1], [1], [1, 0], [2]]
    assert not (tmp_path / store.runs(0)[0].name).exists()
    compacted_dir = tmp_path / store.runs(3)[0].name
    buckets = [
        pq.read_table(path)["line_hash"].to_pylist()
        for path in compacted_dir.glob("part*")
    ]
    assert len(buckets) == 3 and all(
        hashes == sorted(set(hashes)) for hashes in buckets
    )

    plan = get_executed_plan(
        store.unseen(make_df("line_hash binary, doc_id bigint", [(b"x", 1)]), 3)
    )
    assert (
        plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
        and plan.count("Exchange") <= 2
    )
    with pytest.raises(ValueError, match="after a later one"):
        store.dedup_batch(documents([]), 1)
    with pytest.raises(ValueError, match="has not been added"):
        store.dedup_batch(documents([]), 7)


def test_treats_duplicate_ids_as_one_document_and_passes_null_ids_through():
    line = "a line that repeats"
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, f"{line}\nx"),
        (2, f"y\n{line}"),
        (2, f"y\n{line}"),
    ]
    actual = dedup_lines(with_conflicting_columns(documents(rows)), batches=1).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == {
        (None, line): 1,
        (1, line): 2,
        (2, "x"): 1,
        (2, "y"): 2,
    }
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows():
    assert dedup_lines(documents([])).collect() == []
