import math
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from loadloom.llm import queries
from loadloom.llm.batches import iter_chunks
from loadloom.llm.token_counts import (
    BYTE_FALLBACK_PENALTY,
    UnigramModel,
    count_pieces,
    count_tokens,
    get_piece_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_tuples


def viterbi_count(text, scores):
    """Count tokens with a reference Viterbi pass over the whole text, without pre-tokenization or a trie."""
    scores_by_bytes = {
        bytes([byte]): min(scores.values()) - BYTE_FALLBACK_PENALTY
        for byte in range(256)
    }
    scores_by_bytes |= {piece.encode(): score for piece, score in scores.items()}
    data, best = text.encode(), [(0.0, 0)]
    for stop in range(1, len(data) + 1):
        candidates = [
            (
                best[start][0] + scores_by_bytes.get(data[start:stop], -math.inf),
                best[start][1] + 1,
            )
            for start in reversed(range(stop))
        ]
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé ü", max_size=25), max_size=8),
    st.sampled_from([1, 3, 1000]),
)
def test_prefix_sharing_preserves_counts_even_with_tied_scores(
    scores, texts, branch_threshold
):
    with mock.patch("loadloom.llm.token_counts.FEW_BRANCHES", branch_threshold):
        counts = count_pieces(
            pa.array(texts, pa.string()), UnigramModel.from_scores(scores)
        )
    assert counts.tolist() == [viterbi_count(text, scores) for text in texts]


def test_long_text_without_safe_split_point_is_segmented_whole():
    model = UnigramModel.from_scores({"a": -2.0, "aaa": -1.0})
    lengths = [*range(100), 300_000, 300_002]
    counts = count_pieces(pa.array(["a" * length for length in lengths]), model)
    assert counts.tolist() == [sum(divmod(length, 3)) for length in lengths]


def test_prefers_most_probable_segmentation_over_shortest():
    model = UnigramModel.from_scores({"a": -1.0, "b": -1.0, "ab": -5.0, "ba": -1.5})
    assert count_pieces(pa.array(["ab", "ba", "aba"]), model).tolist() == [2, 1, 2]


def test_counts_match_independent_unigram_tokenizer(spark, data_dir, tokenizer):
    scores = get_piece_scores(tokenizer)
    byte_pieces = [(f"<0x{byte:02X}>", -100.0) for byte in range(256)]
    unigram = Unigram(
        [("<unk>", -100.0), *byte_pieces, *scores.items()], unk_id=0, byte_fallback=True
    )
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }
    actual = {
        doc_id: row["n_tokens"]
        for doc_id, row in by_id(queries.token_counts(spark, data_dir)).items()
    }
    assert actual == {
        doc_id: len(unigram.tokenize(tokenizer.normalize(text)))
        for doc_id, text in texts.items()
    }
    bpe_token_count = sum(map(len, tokenizer.encode(list(texts.values()))))
    assert sum(actual.values()) == pytest.approx(bpe_token_count, rel=0.03)


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "one " * 400_000])
    counts_df = count_tokens(with_clashing_columns(docs.union(docs)))
    assert "Exchange" not in physical_plan(counts_df)
    rows = collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens")
    assert rows[::2] == rows[1::2]
    assert rows[::2][:2] == [(0, 0, 0), (1, 0, 0)]
    assert rows[-1] == (len(EDGE_CASE_TEXTS), 1_600_000, 400_001)
    assert count_tokens(make_documents(spark, [])).collect() == []


def test_chunks_are_bounded_and_preserve_all_texts():
    texts = pa.array(["abc", None, "", "d" * 20, "ef", "gh", "ijkl"])
    chunks = [chunk.to_pylist() for chunk in iter_chunks(texts, 5)]
    assert chunks == [["abc", None, "", "d" * 20], ["ef"], ["gh", "ijkl"]]
