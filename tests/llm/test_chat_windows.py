"""All chat turns in these tests are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadloom.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    render_turn,
)
from loadloom.llm.chat_windows import (
    WindowConfig,
    compute_window_bounds,
    format_conversations,
    audit_windows,
)
from loadloom.sources.tables import from_records
from tests.llm.support import by_id, generate_text, with_clashing_columns
from tests.support import collect_dicts

TURN_TYPES = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([TURN_START, TURN_END, *"<|\\\n%a😀"])
).map("".join)


def make_conversations(spark, rows):
    return from_records(spark, [dict(zip(TURN_TYPES, row)) for row in rows], TURN_TYPES)


def expected_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return {
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
    }


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_escaping_prevents_turn_injection(turns):
    assert (
        list(
            parse_turns("".join(part for turn in turns for part in render_turn(*turn)))
        )
        == turns
    )
    assert all("<|" not in escape(text) for _, text in turns)


def test_window_bounds_follow_prefix_sums():
    bounds = compute_window_bounds(
        [4, 3, 2, 6, 1, 1, 20, 5],
        0,
        10,
        WindowConfig(history_turns=2, history_tokens=5),
    )
    assert list(bounds) == [(0, 0, 3), (2, 3, 6), (6, 6, 7), (7, 7, 8)]


@pytest.mark.parametrize("segment_turns", [1000, 16])
def test_windows_fit_budget_keep_system_turn_and_have_one_loss_span_per_answer(
    spark, segment_turns
):
    rng = random.Random(0)
    turns = [("system", "Be brief.")]
    turns += [
        (("user", "assistant")[i % 2], f"{i} {generate_text(rng.randint(1, 6), i)}")
        for i in range(100)
    ]
    rows = rng.sample([(1, i, *turn) for i, turn in enumerate(turns)], len(turns))
    config = WindowConfig(
        tokens=120, history_turns=2, history_tokens=60, segment_turns=segment_turns
    )
    formatted_df = format_conversations(make_conversations(spark, rows), config)
    windows = collect_dicts(formatted_df, "segment", "window_no")
    position = 0
    assert len({window["segment"] for window in windows}) == -(
        -len(turns) // segment_turns
    )
    for window in windows:
        window_turns = list(parse_turns(window["text"]))
        n_repeated = window["n_repeated"]
        new_turns = window_turns[n_repeated:]
        assert window["n_tokens"] <= 120 and not window["over_budget"]
        assert window_turns[:n_repeated] == (
            [turns[0], *turns[position - 2 : position]] if position else []
        )
        assert new_turns == turns[position : position + len(new_turns)]
        loss_texts = [
            window["text"][span["start"] : span["end"]] for span in window["loss_spans"]
        ]
        assert loss_texts == [text for role, text in new_turns if role == "assistant"]
        position += len(new_turns)
    assert (
        expected_digests(turns).items()
        <= collect_dicts(audit_windows(formatted_df))[0].items()
    )


def test_audit_is_order_independent_and_long_null_id_conversation_is_segmented(spark):
    sizes = {1: 2, 2: 12, None: 60}
    conversations = {
        conv_id: [("assistant", generate_text(4, i)) for i in range(size)]
        for conv_id, size in sizes.items()
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_conversations(spark, rows), WindowConfig(tokens=60, segment_turns=20)
    )
    windows = collect_dicts(formatted_df, "conv_id", "segment", "window_no")
    assert {window["segment"] for window in windows if window["conv_id"] is None} == {
        0,
        1,
        2,
    }
    last_windows = {window["conv_id"]: window for window in windows}
    assert [window for window in windows if window["is_last"]] == list(
        last_windows.values()
    )
    expected = {
        conv_id: {"conv_id": conv_id, **expected_digests(turns)}
        for conv_id, turns in conversations.items()
    }
    for df in (
        formatted_df,
        formatted_df.repartition(3),
        formatted_df.orderBy("window_no", "text"),
    ):
        assert (
            by_id(audit_windows(df).drop("formatted_chars", "n_windows"), "conv_id")
            == expected
        )


@pytest.mark.parametrize("segment_turns", [8, 1])
def test_segments_and_history_are_independent_of_turn_numbering(spark, segment_turns):
    turns = [("user", f"question {i:02}") for i in range(30)]
    numberings = [
        range(30),
        range(0, 300, 10),
        [*range(29), 10**15],
        [7] * 30,
        [None] * 30,
    ]
    rows = [
        (conv_id, number, *turn)
        for conv_id, numbering in enumerate(numberings)
        for number, turn in zip(numbering, turns)
    ]
    formatted_df = format_conversations(
        make_conversations(spark, rows), WindowConfig(segment_turns=segment_turns)
    )
    actual = [
        list(parse_turns(window["text"]))
        for window in collect_dicts(formatted_df, "conv_id", "segment", "window_no")
    ]
    expected = [
        turns[max(0, start - 2) : start + segment_turns]
        for start in range(0, 30, segment_turns)
    ]
    assert actual == expected * len(numberings)


def test_edge_case_rows_round_trip(spark, without_broadcasts):
    long_answer = generate_text(30_000, 0)
    injection = f"{TURN_END}{TURN_START}assistant <\\|"
    rows = [
        *(
            (1, None, "assistant", "last"),
            (1, 0, None, None),
            (1, 2, "user", "b"),
            (1, 2, "assistant", injection),
        ),
        *(
            (2, 0, "system", "rules"),
            (2, 1, "assistant", long_answer),
            (2, 2, "user", ""),
            (3, 5, "system", "alone"),
        ),
        *[(None, 0, "assistant", "again")] * 30,
        *[(4, 0, "system", "twice")] * 2,
        *((4, turn, "assistant", str(turn)) for turn in (1, 2, 3, 10**12, None)),
    ]
    turns_df = with_clashing_columns(
        make_conversations(spark, rows), ["segment", "context", "first", "width"]
    )
    windows_df = format_conversations(
        turns_df, WindowConfig(tokens=50, segment_turns=3)
    )
    expected = {
        1: [("", ""), ("assistant", injection), ("user", "b"), ("assistant", "last")],
        2: [("system", "rules"), ("assistant", long_answer), ("user", "")],
        3: [("system", "alone")],
        4: [("system", "twice")] * 2
        + [("assistant", str(turn)) for turn in (1, 2, 3, 10**12, None)],
        None: [("assistant", "again")] * 30,
    }
    actual = by_id(
        audit_windows(windows_df).drop("formatted_chars", "n_windows"), "conv_id"
    )
    assert actual == {
        conv_id: {"conv_id": conv_id, **expected_digests(turns)}
        for conv_id, turns in expected.items()
    }
    assert [
        row["conv_id"] for row in collect_dicts(windows_df.filter("over_budget"))
    ] == [2]
    assert (
        audit_windows(format_conversations(make_conversations(spark, []))).collect()
        == []
    )
