import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest

from featureworks.llm import conversation_repair
from featureworks.llm.conversation_repair import repair_conversations
from featureworks.llm.turn_lattice import FINAL_COSTS, START, TurnLattice
from tests.frames import collect_by_key, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

# All chat turns in this module are synthetic test data.
REPORT_COLUMNS = [
    "gaps",
    "blank",
    "duplicate",
    "truncated",
    "illegal",
    "cost",
    "audit",
    "repaired_sha256",
]


def make_turns_df(rows):
    return make_df("conv_id bigint, turn bigint, role string, text string", rows)


def find_min_cost_repair(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Find the minimum-cost repair by forward search over edit sequences, keeping the best prefix per state."""

    def prune(candidates: list) -> list:
        by_state = defaultdict(list)
        for candidate in candidates:
            if re.fullmatch(
                "s?(ua)*u?",
                initials := "".join(role[:1] or "?" for role, _ in candidate[2]),
            ):
                by_state[initials[-1:]].append(candidate)
        return [min(group) for group in by_state.values()]

    def with_insertions(candidates: list) -> list:
        insertions = [
            roles
            for count in range(3)
            for roles in product(["user", "assistant"], repeat=count)
        ]
        return [
            (
                cost + 5 * len(roles),
                audit + "I" * len(roles),
                (*turns, *[(role, "") for role in roles]),
            )
            for cost, audit, turns in candidates
            for roles in insertions
        ]

    best = [(0, "", ())]
    for role, text, defect in rows:
        edits = (
            []
            if defect in ("blank", "duplicate")
            else [("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")]
        )
        expanded = []
        for cost, audit, turns in with_insertions(best):
            expanded.append((cost + 2, audit + "D", turns))
            expanded += [
                (
                    cost + op_cost + 5 * bool(defect),
                    audit + op,
                    (*turns, (new_role, text)),
                )
                for op, op_cost, new_role in edits
            ]
        best = prune(expanded)
    valid_pattern = "(s?(ua)+)?"
    return min(
        path
        for path in with_insertions(best)
        if re.fullmatch(valid_pattern, "".join(role[0] for role, _ in path[2]))
    )


def reference_repair(rows) -> dict:
    """Return the expected report values followed by the repaired turns, keyed by conversation ID."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (
                turn is not None,
                turn,
                *[" " if value is None else value for value in (role, text)],
            )
        )
    for conv_id, conv_rows in conversations.items():
        classified, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            flags = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            classified.append((role, text, next(filter(flags.get, flags), None)))
            seen.add((role, text))
        turn_numbers = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = [
            [row[2] for row in classified].count(defect)
            for defect in REPORT_COLUMNS[1:4]
        ]
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in pairwise(classified)
        )
        cost, audit, turns = find_min_cost_repair(classified)
        digest = sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest()
        results[conv_id] = (
            gaps,
            *defect_counts,
            illegal_transitions,
            cost,
            audit,
            digest,
            turns,
        )
    return results


def assert_repair_matches_reference(rows, df, **options) -> None:
    repair = repair_conversations(df, **options)
    expected = reference_repair(rows)
    assert collect_by_key(repair.report(df), "conv_id", *REPORT_COLUMNS) == {
        conv_id: result[:-1] for conv_id, result in expected.items()
    }
    turns = defaultdict(tuple)
    for row in sorted(repair.turns.collect(), key=lambda row: row.step):
        turns[row.conv_id] += ((row.role, row.text),)
    assert turns == {
        conv_id: result[-1] for conv_id, result in expected.items() if result[-1]
    }


def test_short_conversations_get_min_cost_audit_with_lexicographic_tie_break():
    lattice = TurnLattice()
    defects = {"x": "blank", "S": "truncated", "U": "truncated", "A": "truncated"}
    for symbols in (
        sequence
        for length in range(5)
        for sequence in product("suaoSUAx", repeat=length)
    ):
        _, audit, _ = find_min_cost_repair(
            [(symbol.lower(), "", defects.get(symbol)) for symbol in symbols]
        )
        assert (
            "".join(
                op
                for _, op, _ in lattice.trace(
                    "".join(symbols), FINAL_COSTS, START, True
                )
            )
            == audit
        )


def test_random_and_edge_case_conversations_match_reference_with_small_chunks(
    no_broadcasts,
):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 6 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        " ",
        None,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Again.",
        "cut. off",
        "Done! \n",
        "no ",
        "why? ",
        "long " * 20_000 + "end.",
    ]
    rows = []
    for conv_id in [None, -1, *range(150)]:
        for turn in range(rng.choice([1, 2, 3, 4, 8, 9, 30])):
            text = rng.choice(texts) if rng.random() < 0.3 else f"Turn {rng.random()}."
            row = (
                conv_id,
                rng.choice([turn, turn, 2 * turn, None]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    assert_repair_matches_reference(
        rows, with_conflicting_columns(make_turns_df(rows)), chunk_rows=4
    )


@pytest.fixture
def fix_up_passes(monkeypatch) -> list:
    passes = []
    with_neighbour = conversation_repair._with_neighbour

    def with_neighbour_spy(chunks, value, distance):
        passes.extend([value] if isinstance(value, str) else [])
        return with_neighbour(chunks, value, distance)

    monkeypatch.setattr(conversation_repair, "_with_neighbour", with_neighbour_spy)
    return passes


def test_long_conversation_with_many_duplicates_converges_in_one_pass(fix_up_passes):
    rows = [
        (1, n, ["user", "assistant"][n % 2], f"Turn {n}" + "." * (n % 17 > 0))
        for n in range(700)
        if n % 41
    ]
    rows += [rows[300]] * 400
    assert_repair_matches_reference(rows, make_turns_df(rows), chunk_rows=32)
    assert len(fix_up_passes) == 1


def test_non_converging_runs_do_not_require_one_pass_per_chunk(fix_up_passes):
    rows = [(1, n, "user", f"Turn {n}.") for n in range(61)]
    rows += [
        (2, -1, "user", "Well?"),
        *[(2, n, "tool", f"cut {n}") for n in range(60)],
        (2, 60, "assistant", "Yes."),
    ]
    rows += [
        (3, -1, "system", "Hi."),
        *[(3, n, "user", "") for n in range(60)],
        (3, 60, "u", "A."),
        (3, 61, "", "B."),
    ]
    assert_repair_matches_reference(rows, make_turns_df(rows), chunk_rows=3)
    assert len(fix_up_passes) == 4


def test_empty_conversation_is_reported_as_valid():
    repair = repair_conversations(make_turns_df([]))
    assert repair.turns.isEmpty()
    report_df = repair.report(make_df("conv_id bigint", [7, 7]))
    assert collect_by_key(report_df, "conv_id", *REPORT_COLUMNS) == {
        7: (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    }
