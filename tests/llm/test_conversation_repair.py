"""Tests for conversation repair against exhaustive and sequential reference searches. All chat turns are synthetic."""

import itertools
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from leafline.llm.conversation_repair import (
    COUNTS,
    FAULTS,
    repair_conversations,
    repair_report,
    repaired_turns,
)
from tests.llm.corpus import make_df, random_prose

SPEAKERS = ("user", "assistant")


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in turns:
        stripped = text.rstrip(" \t\n\x0b\x0c\r")
        fault_flags = (
            not stripped,
            (role, text) in seen,
            not stripped.endswith((".", "!", "?")),
        )
        faults.append(next(itertools.compress(FAULTS, fault_flags), None))
        seen.add((role, text))
    return faults


def candidate_edits(role: str, text: str, fault: str | None) -> list[tuple]:
    """Return every possible edit of a turn as (cost, audit code, output turns)."""
    if fault in ("blank", "duplicate"):
        return [(4, "D", ())]
    penalty = 3 * (fault == "truncated")
    return [
        (4, "D", ()),
        (penalty, "K", ((role, text),)),
        *((3 + penalty, "R", ((new_role, text),)) for new_role in SPEAKERS),
    ]


INSERTIONS = [
    (3 * n, "I" * n, tuple((role, "") for role in roles))
    for n in range(3)
    for roles in itertools.permutations(SPEAKERS, n)
]


def enumerate_edit_choices(turns: list[tuple]) -> list[list[tuple]]:
    choices = [INSERTIONS]
    for (_, role, text), fault in zip(turns, find_turn_faults(turns)):
        choices += [candidate_edits(role, text, fault), INSERTIONS]
    return choices


def role_initials(repaired) -> str:
    return "".join(role[:1] or "-" for role, _ in repaired)


def exhaustive_repair(turns: list[tuple]) -> tuple:
    edit_scripts = (
        zip(*script) for script in itertools.product(*enumerate_edit_choices(turns))
    )
    candidates = (
        (sum(costs), "".join(audit), sum(output_turns, ()))
        for costs, audit, output_turns in edit_scripts
    )
    return min(
        candidate
        for candidate in candidates
        if re.fullmatch("(s?(ua)+)?", role_initials(candidate[2]))
    )


def sequential_repair(turns: list[tuple]) -> tuple:
    """Find the minimum-cost repair by backward dynamic programming, keeping the best suffix for each preceding role."""
    best = {"": (0, "", ()), "a": (0, "", ())}
    for edits in reversed(enumerate_edit_choices(turns)):
        candidates = defaultdict(list)
        for prev_role, (cost, audit, output_turns) in itertools.product(
            ("", "s", "u", "a"), edits
        ):
            roles = prev_role + role_initials(output_turns)
            if re.fullmatch("s?(ua)*u?", "u" * (prev_role == "a") + roles) and (
                suffix := best.get(roles[-1:])
            ):
                candidates[prev_role].append(
                    (cost + suffix[0], audit + suffix[1], output_turns + suffix[2])
                )
        best = {prev_role: min(repairs) for prev_role, repairs in candidates.items()}
    return best[""]


def reference_repairs(rows, repair_fn=sequential_repair) -> dict:
    """Return the expected counts, audit string and repaired (role, text) turns for each conversation."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda row: (row[0] is not None, row))
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        faults = find_turn_faults(turns)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(turns)
        )
        results[conv_id] = (
            gaps,
            *map(faults.count, FAULTS),
            illegal_transitions,
            *repair_fn(turns),
        )
    return results


def table(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def aggregate_chunks(chunks_df) -> dict:
    conversations = defaultdict(list)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.chunk):
        conversations[chunk.conv_id].append(chunk)
    return {
        conv_id: (
            *(sum(row[name] for row in chunk_rows) for name in COUNTS),
            "".join(row.audit for row in chunk_rows),
            tuple(
                (turn.role, turn.text) for row in chunk_rows for turn in row.repaired
            ),
        )
        for conv_id, chunk_rows in conversations.items()
    }


def random_rows(seed: int, lengths) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for turn in range(length):
            role = rng.choice(
                [SPEAKERS[turn % 2]] * 4
                + [*SPEAKERS, "system", "tool", "unknown", "", None]
            )
            text = rng.choice(
                [f"Line {turn}."] * 5
                + [f"Line {turn}", "Again!\n\x0b", "Again?\xa0", " \t", None]
            )
            rows.append(
                (
                    conv_id or None,
                    rng.choice([turn] * 9 + [turn - 1, turn + 5, None]),
                    role,
                    text,
                )
            )
    return rows


def test_short_conversation_repairs_match_exhaustive_search(spark):
    rows = random_rows(0, [1] * 20 + [2] * 80 + [3] * 12)
    expected = reference_repairs(rows, exhaustive_repair)
    assert (
        aggregate_chunks(repair_conversations(table(spark, rows)))
        == expected
        == reference_repairs(rows)
    )


@pytest.mark.parametrize("chunk_rows", [1, 7, 256])
def test_repair_is_independent_of_chunk_size(spark, chunk_rows):
    rows = random_rows(1, [30, 300, *range(1, 40)])
    rows += [(99, 0, "user", random_prose(1, 170_000)), *rows[40:60]]
    conflicting_columns_df = table(spark, rows).withColumns(
        dict.fromkeys(("key", "chunk", "count", "seen", "cost"), lit("x"))
    )
    assert aggregate_chunks(
        repair_conversations(conflicting_columns_df, chunk_rows)
    ) == reference_repairs(rows)


def test_merges_non_converging_chunks(spark):
    user_only_rows = [
        (length, turn, "user", f"Line {turn}.")
        for length in (400, 401)
        for turn in range(length)
    ]
    duplicate_turn_rows = [
        (1, 0, "system", "Be brief."),
        *[(1, 1, "user", "Hello?")] * 600,
        (1, 2, "assistant", "Yes."),
    ]
    result = repair_conversations(
        table(spark, user_only_rows + duplicate_turn_rows), 6
    ).cache()
    assert aggregate_chunks(result) == reference_repairs(
        user_only_rows + duplicate_turn_rows
    )
    assert result.selectExpr("max(length(replace(audit, 'I')))").first()[0] == 6
    assert repair_report(result).filter("conv_id = 1").first() == (
        1,
        0,
        0,
        599,
        0,
        599,
        4 * 599,
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "What is"),
        (1, 4, "user", "A leaf."),
        (1, 5, "user", "A leaf."),
        (2, -(2**63), "user", "First."),
        (2, 2**63 - 1, "assistant", "Last."),
    ]
    chunks_df = repair_conversations(table(spark, rows))
    assert sorted(chunks_df.select("conv_id", *COUNTS, "audit").collect()) == [
        (1, 1, 0, 1, 1, 3, 13, "KIKKRD"),
        (2, None, 0, 0, 0, 0, 0, "KK"),
    ]
    turns = (
        repaired_turns(chunks_df)
        .filter("conv_id = 1")
        .orderBy("chunk", "position")
        .select("turn", "role", "text")
    )
    assert turns.collect() == [
        (0, "system", "Be kind."),
        (None, "user", ""),
        (2, "assistant", "Hello."),
        (3, "user", "What is"),
        (4, "assistant", "A leaf."),
    ]


def test_empty_input_returns_no_rows(spark):
    assert repair_conversations(table(spark, [])).collect() == []
