import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from featureworks.llm.merkle import (
    Manifest,
    compute_root_from_proof,
    proof_sha256,
    write_manifest,
)
from tests.frames import collect_by_key, make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def make_documents_df(rows):
    return make_df(
        "doc_id bigint, source string, lang string, n_chars bigint, text string", rows
    )


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(
    hashes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and the inclusion proof (sibling hashes up to the root) for each leaf."""
    if len(hashes) == 1:
        return hashes[0], [[]]
    groups = [hashes[start : start + fanout] for start in range(0, len(hashes), fanout)]
    root, parent_proofs = reference_merkle_tree(
        [digest(*group) for group in groups], fanout
    )
    steps = [
        [("".join(group[:n]), "".join(group[n + 1 :])) for n in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *proof]
        for group_steps, proof in zip(steps, parent_proofs)
        for step in group_steps
    ]


def reference_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each row, in leaf order."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row)))
    rows.sort(key=lambda row: (row[1] is not None, (row[1] or "").encode()))
    source_groups = [
        list(source_rows) for _, source_rows in groupby(rows, lambda row: row[1])
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, source_rows)), fanout)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def make_edge_case_corpus() -> list[tuple]:
    sizes = {
        "hot": 700,
        None: 17,
        "": 16,
        "lone": 1,
        "é": 2,
        "😀": 257,
        "\uffff": 3,
    } | {f"s{n}": 1 for n in range(26)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(0).shuffle(sources)
    rows = [(n - 20, source, "en", n, f"Text {n}") for n, source in enumerate(sources)]
    texts = [*EDGE_CASE_TEXTS, "-", "x" * 10**6]
    rows += [
        (None if n % 2 else 5000, "hot", None, None, text)
        for n, text in enumerate(texts)
    ]
    return rows + [(6000, "hot", "", -1, "A copy")] * 40


@pytest.mark.parametrize("fanout", [16, 3])
def test_hashes_and_proofs_match_reference_tree(tmp_path, fanout, request):
    if fanout == 3:
        request.getfixturevalue("no_broadcasts")
    rows = make_edge_case_corpus()
    docs = with_conflicting_columns(make_documents_df(rows)).withColumns(
        {"leaf": lit(1), "rank": lit(2)}
    )
    verification_df = write_manifest(docs, str(tmp_path), fanout=fanout).verify(docs)
    actual = (
        verification_df.withColumn("digest", proof_sha256("proof"))
        .orderBy("rank")
        .collect()
    )
    assert [
        (row.doc_id, row.leaf, row.subroot, row.root, row.proof) for row in actual
    ] == reference_manifest(rows, fanout)
    assert [row.rank for row in actual] == list(range(len(rows)))
    assert all(
        row.verified
        and row.digest == digest(*[left + right for left, right in row.proof])
        for row in actual
    )


def test_detects_modified_moved_missing_and_added_rows(spark, tmp_path):
    rows = [
        (n, f"s{n % 2}", "en", 1, None if n == 2 else f"Text {n}") for n in range(60)
    ]
    write_manifest(make_documents_df(rows), str(tmp_path))
    manifest = Manifest.open(spark, str(tmp_path))
    # Simulate tampering: change a letter, replace a null with "", change a source, drop row 0 and add row 99.
    altered = [
        (1, "s1", "en", 1, "text 1"),
        (2, "s0", "en", 1, ""),
        (3, "s0", *rows[3][2:]),
        (99, *rows[4][1:]),
    ]
    tampered_df = make_documents_df(altered + rows[4:])
    actual = collect_by_key(
        manifest.verify(tampered_df), "doc_id", "verified", "folded_root"
    )
    assert {n for n, (verified, _) in actual.items() if not verified} == {
        0,
        1,
        2,
        3,
    } and len(actual) == 60
    (proof,), computed_hash = [
        entry[-1] for entry in reference_manifest(rows) if entry[0] == 1
    ], leaf_of(altered[0])
    for left, right in proof:
        computed_hash = digest(left, computed_hash, right)
    assert (actual[0], actual[1]) == ((False, None), (False, computed_hash))
    assert sorted(values(manifest.unlisted(tampered_df), "doc_id")) == [1, 2, 3, 99]
    proof_df = manifest.with_proofs(manifest.leaves.where("doc_id = 41"))
    assert values(proof_df, compute_root_from_proof("leaf", "proof")) == [manifest.root]
    intervals = Counter((row.lo, row.hi) for row in manifest.nodes.collect())
    assert intervals == Counter(
        [(0, 16), (16, 30), (30, 46), (46, 60), (0, 30), (30, 60), (0, 60)]
    )


def test_single_row_root_equals_leaf_hash(tmp_path):
    docs = make_documents_df([row := (None, None, None, None, None)])
    (actual,) = write_manifest(docs, str(tmp_path)).verify(docs).collect()
    assert (
        actual.leaf,
        actual.subroot,
        actual.root,
        actual.proof,
        actual.verified,
    ) == (*[leaf_of(row)] * 3, [], True)


def test_empty_input_has_no_root(tmp_path):
    manifest = write_manifest(make_documents_df([]), str(tmp_path))
    assert manifest.root is None and manifest.verify(make_documents_df([])).isEmpty()
