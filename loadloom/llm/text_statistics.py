"""Document-level text quality features for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.batches import bytes_and_offsets

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_five_word_runs",
    "mean_line_length",
    "repeated_lines",
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _TextSegments:
    """The non-empty words or lines in a batch, each with its text index, byte length and dictionary-encoded value."""

    def __init__(self, segment_lists: pa.ListArray):
        segments = segment_lists.flatten()
        lengths = pc.binary_length(segments).to_numpy()
        non_empty = lengths > 0
        self.texts = pc.list_parent_indices(segment_lists).to_numpy()[non_empty]
        self.lengths = lengths[non_empty]
        self.values = (
            segments.dictionary_encode().indices.to_numpy()[non_empty].astype(np.uint64)
        )
        self.counts = np.bincount(self.texts, minlength=len(segment_lists))

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Return the fraction of each text's segments that start an n-gram seen earlier in the same text."""
        n_windows = max(len(self.values) - ngram_size + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(ngram_size):
            hashes = (
                hashes + self.values[offset : offset + n_windows]
            ) * _HASH_MULTIPLIER
        text_bits = max(len(self.counts).bit_length(), 1)
        keys = (self.texts[:n_windows].astype(np.uint64) << (64 - text_bits)) | (
            hashes >> text_bits
        )
        keys = np.sort(keys[self.texts[:n_windows] == self.texts[ngram_size - 1 :]])
        duplicate_text_idx = (
            keys[1:][keys[1:] == keys[:-1]] >> (64 - text_bits)
        ).astype(np.int64)
        return np.bincount(duplicate_text_idx, minlength=len(self.counts)) / np.maximum(
            self.counts, 1
        )


def _byte_statistics(text: np.ndarray, membership: np.ndarray) -> list[float]:
    """Return the fraction of one text's bytes in each byte class, followed by its byte entropy."""
    counts = np.bincount(text, minlength=256)
    probs = counts[counts > 0] / max(len(text), 1)
    return [*(membership @ counts / max(len(text), 1)), -(probs * np.log2(probs)).sum()]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text. Empty texts get all zeros."""
    data, offsets = bytes_and_offsets(texts)
    membership = np.array(
        [np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES.values()],
        float,
    )
    byte_stats = [
        _byte_statistics(data[start:stop], membership)
        for start, stop in zip(offsets, offsets[1:])
    ]
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    return np.column_stack(
        [
            np.reshape(byte_stats, (len(texts), len(BYTE_CLASSES) + 1)),
            words.counts,
            words.mean(words.lengths),
            words.mean(words.lengths <= SHORT_WORD_BYTES),
            words.mean(words.lengths > LONG_WORD_BYTES),
            words.repeated(1),
            words.repeated(2),
            words.repeated(5),
            lines.mean(lines.lengths),
            lines.repeated(1),
        ]
    )
