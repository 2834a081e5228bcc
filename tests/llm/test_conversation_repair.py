import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import conversation_repair, frames, queries, role_edits
from footfall.llm.conversation_repair import repair_conversations, summarize_repairs
from footfall.llm.role_edits import (
    EditCosts,
    audit,
    cheapest_edits,
    crossings,
    find_boundary_states,
)
from tests.llm import prose

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_SEQUENCE = regex.compile("(s?(ua)+)?")


def find_min_cost_repair(rows, faults, costs):
    """Find the cheapest edits that yield a valid conversation by uniform-cost search, breaking ties lexicographically."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edits, position, messages = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in messages)
        if (
            position,
            initials,
            edits[-1:],
            len(edits),
        ) in visited or not VALID_ROLE_SEQUENCE.fullmatch(initials, partial=True):
            continue
        visited.add((position, initials, edits[-1:], len(edits)))
        if position == len(rows) and VALID_ROLE_SEQUENCE.fullmatch(initials):
            return cost, edits, messages
        transitions = [
            (costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        if position < len(rows):
            transitions.append((costs.delete, "D", 1, []))
        if position < len(rows) and faults[position] not in ("blank", "duplicate"):
            (role, text), penalty = rows[position], costs.truncated * (
                faults[position] == "truncated"
            )
            transitions.append((penalty, "K", 1, [(role, text)]))
            transitions += [
                (penalty + costs.rerole, "R", 1, [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        for edit_cost, edit, rows_consumed, new_messages in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edits + edit,
                    position + rows_consumed,
                    (*messages, *new_messages),
                ),
            )


def brute_force_summary(turns, costs=EditCosts()):
    """Compute the expected repair summary for one conversation's (turn, role, text) rows."""
    turns = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in turns
    )
    turn_numbers = {turn for has_number, turn, *_ in turns if has_number}
    rows = [row[2:] for row in turns]
    faults = []
    for i, (_, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_truncated = non_whitespace and non_whitespace[-1] not in ".!?"
        fault_flags = {
            "blank": not non_whitespace,
            "duplicate": rows[i] in rows[:i],
            "truncated": is_truncated,
        }
        faults.append(
            next((name for name, is_set in fault_flags.items() if is_set), None)
        )
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    counts = Counter(faults)
    invalid_transitions = sum(
        prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (prev_role, _), (next_role, _) in pairwise(rows)
    )
    cost, edits, messages = find_min_cost_repair(rows, faults, costs)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in messages).encode()
    ).hexdigest()
    return (
        gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        invalid_transitions,
        cost,
        edits,
        digest,
    )


def generate_turns(num_conversations):
    """Generate synthetic turns covering every fault type, tied turn numbers and nulls."""
    rng, rows = random.Random(0), []
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    edge_case_texts = [
        None,
        "",
        " \t\x0b\n",
        "Again.",
        "Again.",
        "cut sho",
        "Why?\r\n ",
        "\xa0",
        "é!",
    ]
    for conv_id in range(num_conversations):
        for turn in range(rng.randint(1, 9)):
            text = (
                rng.choice(edge_case_texts)
                if rng.random() < 0.4
                else f"Sentence {rng.random()}."
            )
            row = (
                conv_id,
                rng.choice([turn, turn, 2 * turn, None]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def expected_summaries(rows, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return {
        conv_id: brute_force_summary(turns, costs)
        for conv_id, turns in conversations.items()
    }


def summaries(repaired_df):
    return {row[0]: row[1:] for row in summarize_repairs(repaired_df).collect()}


SYMBOL_STRATEGY = st.lists(
    st.tuples(st.sampled_from("suaoSUAO-"), st.integers(1, 4)), max_size=4
).map(lambda runs: "".join(symbol * length for symbol, length in runs))
COSTS_STRATEGY = st.just(EditCosts()) | st.builds(
    EditCosts,
    st.integers(0, 4),
    st.integers(0, 4),
    st.integers(1, 3),
    st.integers(0, 3),
)


@settings(max_examples=300)
@given(SYMBOL_STRATEGY, COSTS_STRATEGY)
def test_cheapest_edits_match_brute_force_search(symbols, costs):
    faults = [
        "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    ]
    cost, edits = cheapest_edits(costs, symbols + "$")
    assert (cost, audit(edits)) == find_min_cost_repair(
        [(symbol.lower(), "") for symbol in symbols], faults, costs
    )[:2]


@given(st.lists(SYMBOL_STRATEGY.filter(len), min_size=1, max_size=5), COSTS_STRATEGY)
def test_per_part_edits_match_unsplit_edits(parts, costs):
    parts[-1] += "$"
    states = find_boundary_states([crossings(costs, part) for part in parts])
    part_costs, edits = zip(
        *(
            cheapest_edits(costs, part, *boundary_states)
            for part, boundary_states in zip(parts, pairwise(states))
        )
    )
    assert (sum(part_costs), "".join(edits)) == cheapest_edits(costs, "".join(parts))


def test_long_run_is_backtracked_in_logarithmic_steps():
    role_edits._backtrack_run.cache_clear()
    cost, edits = cheapest_edits(EditCosts(), "u" * 1_000_001 + "$")
    assert (cost, audit(edits)) == (500_002, "D" + "KR" * 500_000)
    assert role_edits._backtrack_run.cache_info().misses < 200


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *generate_turns(300),
        (300, 0, "user", "long " * 400_000 + "?"),
        (300, 7, "user", "Yes."),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "user", "No conversation.")], TURN_SCHEMA
    )
    turns_df = prose.with_extra_columns(
        turns_df, "part", "rows", "seen", "size", "cost", "audit"
    )
    assert summaries(repair_conversations(turns_df)) == expected_summaries(rows)


def test_split_conversations_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(conversation_repair, "_BYTES_PER_TASK", 300)
    rows = generate_turns(150)
    costs = EditCosts(rerole=2, delete=2, insert=1, truncated=1)
    repaired_df = repair_conversations(
        spark.createDataFrame(rows, TURN_SCHEMA), costs, part_bytes=200
    )
    assert summaries(repaired_df) == expected_summaries(rows, costs)


def test_splits_large_conversation_across_rows(spark):
    text_col = F.format_string("Made-up line %d.", F.col("id") % 30_000)
    turns_df = (
        spark.range(30_002)
        .select(F.lit("c"), "id", F.lit("user"), text_col)
        .toDF("conv_id", "turn", "role", "text")
    )
    parts = repair_conversations(turns_df, part_bytes=100_000).orderBy("part").collect()
    assert [part.part for part in parts] == list(range(len(parts)))
    assert max(len(part.messages) for part in parts) < 1500
    assert "".join(part.audit for part in parts) == "KR" * 15_000 + "DD"


def test_preserves_turn_numbers_and_leaves_them_null_for_inserted_messages(spark):
    # Synthetic test turns.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "agent", "Hello."),
        (1, 3, "user", " "),
        (1, 4, "user", "Bye."),
    ]
    (actual,) = repair_conversations(
        spark.createDataFrame(rows, TURN_SCHEMA), EditCosts(9, 9, 1)
    ).collect()
    assert (actual.audit, actual.cost, actual.gaps) == ("KIKDKI", 11, 1)
    inserted = [(None, role, "") for role in ("user", "assistant")]
    assert actual.messages == [
        rows[0][1:],
        inserted[0],
        rows[1][1:],
        rows[3][1:],
        inserted[1],
    ]


def test_sample_conversations_match_brute_force(spark, sample_dir, sample_rows):
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in sample_rows("conversations")
    ]
    assert summaries(
        queries.repaired_conversations(spark, sample_dir)
    ) == expected_summaries(rows)


def test_empty_input_summarizes_only_expected_conversations(spark):
    repaired_df = repair_conversations(spark.createDataFrame([], TURN_SCHEMA))
    assert repaired_df.collect() == []
    expected_ids_df = spark.createDataFrame([(4,), (4,)], "conv_id long")
    assert summarize_repairs(repaired_df, expected_ids_df).collect() == [
        (4, *brute_force_summary([]))
    ]


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="free"):
        EditCosts(insert=0)
