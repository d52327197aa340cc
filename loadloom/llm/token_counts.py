"""Count tokens under a unigram model by running the Viterbi algorithm over a trie of pre-tokens.

A text's tokens are its most probable segmentation into vocabulary pieces. Texts are split into pre-tokens
wherever no piece can span two adjacent bytes, so each pre-token can be segmented independently. The
distinct pre-tokens in a few megabytes of text are inserted into a trie. A prefix's best score does not depend
on what follows, so it is computed once per trie node, and each pre-token's terminal node holds its token count.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from loadloom.llm.batches import (
    binary_array,
    bytes_and_offsets,
    map_chunks,
    segment_sums,
)
from loadloom.llm.documents import valid_utf8_text
from loadloom.llm.tokenizer import Tokenizer, read_tokenizer

BYTES_PER_TRIE = 4 << 20
# Below this many active branches, vectorisation is not worth the overhead, so the rest are processed one at a time.
FEW_BRANCHES = 32
BYTE_FALLBACK_PENALTY = 10.0
_NO_PIECE, _START = 0, 1


@dataclass(frozen=True)
class UnigramModel:
    """Vocabulary pieces and their log probabilities, stored as a byte-level finite-state machine.

    ``edges`` holds the sorted transition keys ``256 * state + byte``, and ``targets`` their destination states.
    ``scores`` is negative infinity for non-accepting states. ``joins[256 * a + b]`` indicates whether
    byte ``b`` can follow byte ``a`` within a piece.
    """

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    joins: np.ndarray

    @classmethod
    def from_scores(cls, log_probabilities: Mapping[str, float]) -> "UnigramModel":
        """Build a model from piece log probabilities. Out-of-vocabulary text falls back to one token per byte."""
        fallback_score = (
            min(log_probabilities.values(), default=0.0) - BYTE_FALLBACK_PENALTY
        )
        piece_scores = {bytes([byte]): fallback_score for byte in range(256)}
        piece_scores |= {
            piece.encode(): score for piece, score in log_probabilities.items()
        }
        transitions = {}
        scores = [-np.inf, -np.inf]
        can_follow = np.zeros((256, 256), bool)
        for piece, score in piece_scores.items():
            state = _START
            for byte in piece:
                state = transitions.setdefault(256 * state + byte, len(scores))
                if state == len(scores):
                    scores.append(-np.inf)
            scores[state] = score
            can_follow[list(piece[:-1]), list(piece[1:])] = True
        edges, targets = np.array(sorted(transitions.items()), np.int64).T.copy()
        return cls(edges, targets, np.array(scores), can_follow.ravel())

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the next states after each row of ``states`` consumes its byte from ``next_bytes``."""
        is_active = states != _NO_PIECE
        edge_keys = (256 * states + next_bytes[:, None])[is_active]
        edge_idx = np.searchsorted(self.edges[:-1], edge_keys)
        next_states = np.full_like(states, _NO_PIECE)
        next_states[is_active] = np.where(
            self.edges[edge_idx] == edge_keys, self.targets[edge_idx], _NO_PIECE
        )
        return next_states

    @cached_property
    def _as_plain_values(self) -> tuple[dict[int, int], list[float]]:
        return (
            dict(zip(self.edges.tolist(), self.targets.tolist())),
            self.scores.tolist(),
        )

    def count_after(self, paths: list[tuple[int, float, int]], suffix: bytes) -> int:
        """Extend a trie node's ``(state, score, count)`` paths over ``suffix`` and return the final token count."""
        transitions, scores = self._as_plain_values
        for byte in suffix:
            paths = [
                (target, score, count)
                for state, score, count in paths
                if (target := transitions.get(256 * state + byte))
            ]
            state, score, count = max(paths, key=lambda path: path[1] + scores[path[0]])
            paths.insert(0, (_START, score + scores[state], count + 1))
        return paths[0][2]


def get_piece_scores(tokenizer: Tokenizer) -> dict[str, float]:
    """Return the log probability of each non-special piece in the tokenizer's vocabulary.

    Unigram models store these directly. BPE models only rank their pieces with integer scores,
    so probabilities are derived from the ranks using Zipf's law.
    """
    special_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_byte,
        tokenizer.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(tokenizer))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([tokenizer.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return dict(zip(map(tokenizer.id_to_piece, ids), scores.tolist()))


def pre_tokenize(texts: pa.Array, model: UnigramModel) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts in order, and the offsets that delimit each text's pre-tokens."""
    data, text_offsets = bytes_and_offsets(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joins[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def viterbi_piece_counts(pre_tokens: pa.Array, model: UnigramModel) -> np.ndarray:
    """Count the pieces in the best segmentation of each distinct pre-token. Ties go to the shorter last piece.

    The trie is built one level at a time. Column ``j`` of a node describes the candidate piece that started
    ``j + 1`` bytes earlier: its model state, and the forward score and token count of the ancestor where it started.
    """
    active = pc.sort_indices(pre_tokens).to_numpy().astype(np.int64)
    data, offsets = bytes_and_offsets(pre_tokens)
    counts = np.zeros(len(pre_tokens), np.int64)
    position = offsets[active]
    node = np.zeros(len(active), np.int64)
    states = np.full((1, 1), _START)
    prefix_scores = np.zeros((1, 1))
    prefix_counts = np.zeros((1, 1), np.int64)
    while len(active) >= FEW_BRANCHES:
        edge = 256 * node + data[position]
        is_new = np.concatenate([[True], edge[1:] != edge[:-1]])
        parent, byte = np.divmod(edge[is_new], 256)
        node = np.cumsum(is_new) - 1

        states = model.advance(states[parent], byte)
        width = np.flatnonzero(states.any(axis=0))[-1] + 1
        states = states[:, :width]
        prefix_scores = prefix_scores[parent, :width]
        prefix_counts = prefix_counts[parent, :width]
        candidate_scores = prefix_scores + model.scores[states]
        best = np.arange(len(parent)), candidate_scores.argmax(axis=1)
        score = candidate_scores[best]
        count = prefix_counts[best] + 1
        states = np.column_stack([np.full(len(parent), _START), states])
        prefix_scores = np.column_stack([score, prefix_scores])
        prefix_counts = np.column_stack([count, prefix_counts])

        is_terminal = position + 1 == offsets[active + 1]
        counts[active[is_terminal]] = count[node[is_terminal]]
        active = active[~is_terminal]
        node = node[~is_terminal]
        position = position[~is_terminal] + 1
    for pre_token_idx, node_idx, start in zip(active, node, position):
        paths = list(
            zip(
                states[node_idx].tolist(),
                prefix_scores[node_idx].tolist(),
                prefix_counts[node_idx].tolist(),
            )
        )
        counts[pre_token_idx] = model.count_after(
            paths, data[start : offsets[pre_token_idx + 1]].tobytes()
        )
    return counts


def count_pieces(texts: pa.Array, model: UnigramModel) -> np.ndarray:
    """Count the tokens in each text. Texts must already be normalised to match the vocabulary pieces."""
    pre_tokens, offsets = pre_tokenize(texts, model)
    encoded = pre_tokens.dictionary_encode()
    return segment_sums(
        viterbi_piece_counts(encoded.dictionary, model)[encoded.indices.to_numpy()],
        offsets,
    )


def token_count(text: Column, tokenizer: Tokenizer) -> Column:
    """Return the token count of a text column after applying the tokenizer's normalisation. Nulls count as 0."""
    model = UnigramModel.from_scores(get_piece_scores(tokenizer))

    def normalize_and_count(texts: pa.Array) -> np.ndarray:
        return count_pieces(
            pa.array(
                map(tokenizer.normalize, texts.fill_null("").to_pylist()), pa.string()
            ),
            model,
        )

    return map_chunks(text, normalize_and_count, "bigint", BYTES_PER_TRIE)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates and null ids.

    Null and empty texts have zero tokens, and BOS/EOS tokens are not counted. Counts are exact for texts and
    pre-tokens of any length. Ties between segmentations go to the shorter last piece. Other columns are ignored,
    and empty input gives empty output. No shuffle is required.
    """
    return docs.select(
        "doc_id",
        octet_length(valid_utf8_text()).cast("long").alias("n_bytes"),
        token_count(valid_utf8_text(), tokenizer or read_tokenizer()).alias("n_tokens"),
    )
