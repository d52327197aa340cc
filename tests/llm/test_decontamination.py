import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import decontamination, queries, queries_sql
from loadloom.llm.decontamination import (
    DecontaminationConfig,
    find_contamination,
    remove_contamination,
)
from loadloom.llm.suffix_automaton import SuffixAutomaton
from loadloom.llm.window_filter import WindowFilter
from loadloom.sources.scratch import materialize
from loadloom.sources.tables import from_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_dicts, run_sql

QUESTION = "Which of these twelve made up words comes last in this question?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "Écho, écho!"),
    (9, "red fox"),
    (None, "blue-whale"),
    (3, None),
    (4, "?!"),
    (10, QUESTION),
]
PARAMETRIZE_SHARD_LIMITS = pytest.mark.parametrize(
    "limits",
    [DecontaminationConfig(), DecontaminationConfig(shard_bytes=70)],
    ids=["whole", "in parts"],
)


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return from_records(spark, rows, {"item_id": "int", "text": "string"})


@settings(max_examples=500)
@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 5)), max_size=6),
    st.text("abcd", max_size=40),
)
def test_suffix_automaton_matches_brute_force_search(items, text):
    expected_positions, expected_items = set(), set()
    for item_id, (item, min_length) in enumerate(items):
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in item:
                expected_positions |= set(range(start, start + min_length))
                expected_items.add(item_id)
    automaton = SuffixAutomaton(
        [(item_id, *item) for item_id, item in enumerate(items)]
    )
    matches = automaton.match(text)
    assert [position for span in matches.spans for position in range(*span)] == sorted(
        expected_positions
    )
    assert matches.items == expected_items
    assert len(automaton.steps) <= 1 + 2 * sum(len(item) for item, _ in items)


@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 5)), max_size=6),
    st.lists(st.text("abcd", max_size=12), max_size=5),
)
def test_window_filter_agrees_with_suffix_automaton(items, texts):
    window_filter = WindowFilter(1 << 16)
    for item, min_length in items:
        window_filter.add([list(map(str.encode, item))], min_length)
    automaton = SuffixAutomaton(
        [(item_id, *item) for item_id, item in enumerate(items)]
    )
    passed = window_filter.passes([list(map(str.encode, text)) for text in texts])
    assert passed.tolist() == [bool(automaton.match(text).spans) for text in texts]


def test_saturated_filter_has_false_positives_but_no_false_negatives():
    texts = [[b"%d" % i, b"and", b"%d" % j] for i in range(100) for j in range(200)]
    for size, false_positive_rate in ((60_000, 0), (1, 1)):
        window_filter = WindowFilter(size)
        window_filter.add(texts[::2], 3)
        assert window_filter.passes(texts[::2]).all()
        assert window_filter.passes(texts[1::2]).mean() == pytest.approx(
            false_positive_rate, abs=0.01
        )


def test_benchmark_contamination_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.BENCHMARK_CONTAMINATION)
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).toArrow(), expected
    )


@PARAMETRIZE_SHARD_LIMITS
def test_finds_long_and_short_items_and_handles_edge_case_rows(spark, limits):
    texts = [
        f"so {QUESTION.upper()} Red; fox. Blue whale",
        QUESTION.split(" ", 3)[3],
        "Écho écho, écho",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, texts)
    rows = collect_dicts(
        find_contamination(
            with_clashing_columns(docs.union(docs)), make_benchmark(spark), limits
        ),
        "doc_id",
    )
    assert rows[::2] == rows[1::2]
    assert [tuple(row.values())[1:] for row in rows[::2]] == [
        (17, 16, ["", "10", "9"], 12),
        (9, 0, [], 0),
        (3, 2, ["9"], 2),
        *((n_words, 0, [], 0) for n_words in (0, 0, 0, 1, 2, 5, 1)),
    ]


def test_lower_min_coverage_detects_partial_match_of_short_item(spark):
    docs = make_documents(
        spark, ["made up words comes last in", "up words comes last in"]
    )
    rows = collect_dicts(
        find_contamination(
            docs, make_benchmark(spark), DecontaminationConfig(min_coverage=0.5)
        ),
        "doc_id",
    )
    assert [row["n_hit"] for row in rows] == [6, 0]


@PARAMETRIZE_SHARD_LIMITS
def test_removes_contaminated_passages_until_none_remain(spark, limits):
    prefix = generate_text(100_000, 0)
    suffix = generate_text(20, 1)
    texts = [
        f"{prefix} {QUESTION} {suffix}",
        f"é blue red {QUESTION} fox whale {suffix}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*texts, f"{QUESTION} That one."])
    )
    expected_df = with_clashing_columns(
        make_documents(
            spark, [f"{prefix} ? {suffix}", f"é  {suffix}", *EDGE_CASE_TEXTS]
        )
    )
    assert collect_dicts(
        remove_contamination(docs, make_benchmark(spark), limits), "doc_id"
    ) == collect_dicts(expected_df, "doc_id")


@pytest.mark.parametrize("search", [find_contamination, remove_contamination])
def test_benchmark_shards_scan_only_candidate_documents(spark, monkeypatch, search):
    rows_read = spark.sparkContext.accumulator(0)
    materialized_counts = []

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    docs = make_documents(
        spark,
        [
            f"{generate_text(20, 0)} red fox",
            *(generate_text(20, seed) for seed in range(99)),
        ],
    )
    result_df = search(
        docs.mapInArrow(count_rows_read, docs.schema),
        make_benchmark(spark),
        DecontaminationConfig(shard_bytes=40),
    )
    assert len(collect_dicts(result_df)) == 100
    assert rows_read.value == 200
    assert max(materialized_counts) == len(BENCHMARK_ITEMS)


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        collect_dicts(
            find_contamination(
                make_documents(spark, ["red fox"]), make_benchmark(spark, [])
            )
        )[0]["n_hit"]
        == 0
    )
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
