"""Detect and remove benchmark contamination in training documents.

Documents and benchmark items are normalised to words: runs of letters, digits and non-ASCII characters, with A-Z
lowercased. A passage matches if it has at least ``min_words`` consecutive words of an item, or covers at least
``min_coverage`` of the item's words.

Items are indexed in a broadcast suffix automaton that each task matches its documents against, so no text is shuffled.
A benchmark larger than ``shard_bytes`` is sharded across several automata. A Bloom filter of its word n-grams then
selects candidate documents, and only those are scanned once per shard; the full corpus is scanned twice.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from loadloom.llm.batches import map_chunks, broadcast_with_code
from loadloom.llm.documents import valid_utf8_text, text_or_empty, with_text
from loadloom.llm.spans import covered_length
from loadloom.llm.suffix_automaton import SuffixAutomaton
from loadloom.llm.window_filter import WindowFilter
from loadloom.operators.joins import lookup_join
from loadloom.operators.projection import make_unique_column_name, with_column_once
from loadloom.sources.scratch import materialize

MAX_CONTAMINATED_SHARE = 0.5
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_MATCH_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>, longest_match bigint"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and shard size. Each automaton needs about 100 times ``shard_bytes`` of memory."""

    min_words: int = 10
    min_coverage: float = 1.0
    shard_bytes: int = 2 << 20

    def words_needed(self, n_item_words: int) -> int:
        """Return the minimum number of consecutive words needed to match an item of the given length."""
        return max(1, min(self.min_words, math.ceil(self.min_coverage * n_item_words)))


def normal_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into normalised words."""
    return text.translate(_NORMALISATION_TABLE).split()


def remove_passages(text: bytes, automaton: SuffixAutomaton) -> tuple[bytes, int, int]:
    """Remove matching passages and return the cleaned text with the removed and remaining word counts.

    The words on either side of a removed passage can form a new match, so removal repeats until none remain.
    """
    n_removed = 0
    while spans := automaton.match(words := normal_words(text)).spans:
        word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
        boundaries = [
            0,
            *(
                offset
                for start, stop in spans
                for offset in (word_offsets[start][0], word_offsets[stop - 1][1])
            ),
            len(text),
        ]
        text = b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        n_removed += sum(stop - start for start, stop in spans)
    return text, n_removed, len(words)


def _build_benchmark_index(
    benchmark: DataFrame, limits: DecontaminationConfig
) -> tuple[list[Broadcast], WindowFilter]:
    """Build one broadcast automaton per benchmark shard and a Bloom filter of all minimum-length passages.

    The benchmark size is computed first, and shards are then built one at a time.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = materialize(benchmark.select(item_id, text_or_empty().alias("text")))
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("item_id") + 1)).first()[
            0
        ]
        or 1
    )
    n_shards = math.ceil(total_bytes / limits.shard_bytes)
    automata = []
    bloom_filter = WindowFilter(total_bytes)
    for shard in range(n_shards):
        rows = (
            items_df.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard)
            .distinct()
            .collect()
        )
        normalised_items = [
            (row.item_id, normal_words(row.text.encode())) for row in sorted(rows)
        ]
        index_entries = [
            (item, words, limits.words_needed(len(words)))
            for item, words in normalised_items
        ]
        automata.append(
            broadcast_with_code(benchmark.sparkSession, SuffixAutomaton(index_entries))
        )
        texts_by_min_words = defaultdict(list)
        for _, words, min_words in index_entries:
            texts_by_min_words[min_words].append(words)
        for min_words, texts in texts_by_min_words.items():
            bloom_filter.add(texts, min_words)
    return automata, bloom_filter


def _may_contain_passage(
    docs: DataFrame, text: Column, bloom_filter: WindowFilter
) -> Column:
    broadcast_filter = broadcast_with_code(docs.sparkSession, bloom_filter)

    def probe_filter(texts: pa.Array) -> np.ndarray:
        return broadcast_filter.value.passes(list(map(normal_words, texts.to_pylist())))

    return map_chunks(text.cast("binary"), probe_filter, "boolean")


def _find_matches(automaton: Broadcast) -> Column:
    def match_text(text: bytes) -> tuple:
        matches = automaton.value.match(words := normal_words(text))
        return len(words), matches.spans, sorted(matches.items), matches.longest

    return map_chunks(
        text_or_empty().cast("binary"),
        lambda texts: list(map(match_text, texts.to_pylist())),
        _MATCH_SCHEMA,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Report each document's overlap with a ``benchmark`` DataFrame of ``item_id`` and ``text``.

    Returns ``doc_id``; ``n_words``; ``n_hit``, the number of words in matching passages; ``item_ids``, the distinct ids
    of matched items as sorted strings; and ``longest_match``, the longest run of words that a passage shares with a
    single item. Null texts on either side have no words, and items without words never match. A null item id is
    treated as an empty string. Every document row gets a result, including duplicates and rows with a null id. Words
    in overlapping passages count once. Texts are never truncated, and other columns are ignored. An empty benchmark
    matches nothing, and empty ``docs`` produces empty output.
    """
    (first_automaton, *other_automata), bloom_filter = _build_benchmark_index(
        benchmark, limits
    )
    row_key = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )
    results_df = with_column_once(
        docs.select("doc_id", row_key, "text"),
        "found",
        array(_find_matches(first_automaton)),
    ).drop("text")
    if other_automata:
        candidates_df = materialize(
            docs.select(row_key, "text").filter(
                _may_contain_passage(docs, text_or_empty(), bloom_filter)
            )
        )
        shard_match_dfs = (
            with_column_once(candidates_df, "found", _find_matches(automaton)).filter(
                "size(found.spans) > 0"
            )
            for automaton in other_automata
        )
        other_matches_df = reduce(
            DataFrame.union, (materialize(df.drop("text")) for df in shard_match_dfs)
        )
        other_matches_df = other_matches_df.groupBy("row_key").agg(
            collect_set("found").alias("further")
        )
        results_df = lookup_join(results_df, other_matches_df, ["row_key"], how="left")
        results_df = results_df.withColumn(
            "found", coalesce(concat("found", "further"), "found")
        )
    return results_df.select(
        "doc_id",
        col("found.n_words")[0].alias("n_words"),
        covered_length(sort_array(flatten("found.spans"))).alias("n_hit"),
        sort_array(array_distinct(flatten("found.item_ids"))).alias("item_ids"),
        array_max("found.longest_match").alias("longest_match"),
    )


def _remove_passages_column(automaton: Broadcast) -> Column:
    """Apply :func:`remove_passages` to each row. Unchanged text is returned as null to avoid sending it back."""

    def clean_batch(texts: pa.Array) -> list[tuple]:
        results = (remove_passages(text, automaton.value) for text in texts.to_pylist())
        return [
            (text if n_removed else None, n_removed, n_remaining)
            for text, n_removed, n_remaining in results
        ]

    return map_chunks(
        valid_utf8_text().cast("binary"),
        clean_batch,
        "text string, n_cut bigint, n_left bigint",
    )


def _remove_contamination(
    docs: DataFrame, automata: list[Broadcast], max_share: float
) -> DataFrame:
    result_col, n_removed_col, n_remaining_col = (
        make_unique_column_name(name, docs) for name in ("outcome", "n_cut", "n_left")
    )
    cleaned_df = docs.withColumn(n_removed_col, lit(0))
    total_removed = 0
    n_converged_shards = 0
    iteration = 0
    while n_converged_shards < len(automata):
        cleaned_df = with_column_once(
            cleaned_df,
            result_col,
            _remove_passages_column(automata[iteration % len(automata)]),
        )
        counts = {
            n_removed_col: col(n_removed_col) + col(result_col)["n_cut"],
            n_remaining_col: col(result_col)["n_left"],
        }
        cleaned_df = (
            with_text(cleaned_df, coalesce(col(result_col)["text"], "text"))
            .withColumns(counts)
            .drop(result_col)
        )
        n_converged_shards = n_converged_shards + 1
        iteration = iteration + 1
        if len(automata) > 1:
            # Removing a passage can create a match in another shard, so all other shards must be rechecked.
            cleaned_df = materialize(cleaned_df)
            if (
                new_total_removed := cleaned_df.agg(F.sum(n_removed_col)).first()[0]
                or 0
            ) > total_removed:
                total_removed = new_total_removed
                n_converged_shards = 1
    return cleaned_df.filter(
        col(n_removed_col) <= max_share * (col(n_removed_col) + col(n_remaining_col))
    ).drop(n_removed_col, n_remaining_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: DecontaminationConfig = DecontaminationConfig(),
    max_share: float = MAX_CONTAMINATED_SHARE,
) -> DataFrame:
    """Remove all benchmark passages from each document's ``text``, keeping the other columns.

    Documents that lose more than ``max_share`` of their words are dropped. Rows without a match are
    unchanged, including null, empty and duplicate rows. The result contains no matching passages, even
    ones created by an earlier removal.
    """
    automata, bloom_filter = _build_benchmark_index(benchmark, limits)
    if len(automata) == 1:
        return _remove_contamination(docs, automata, max_share)
    is_candidate = _may_contain_passage(docs, valid_utf8_text(), bloom_filter)
    return docs.filter(~is_candidate).union(
        _remove_contamination(docs.filter(is_candidate), automata, max_share)
    )
