"""Count the words in a corpus and encode documents as subword ids with unigram statistics.

Text is split on ASCII whitespace, and only A-Z is lowercased. Each text ends with one end-of-sequence
(EOS) token, represented by the empty string so that it cannot collide with a real word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from loadloom.llm.batches import (
    binary_array,
    iter_chunks,
    map_chunks,
    broadcast_with_code,
    segment_sums,
)
from loadloom.llm.documents import text_or_empty
from loadloom.llm.tokenizer import Tokenizer
from loadloom.operators.joins import salted_join
from loadloom.sources.scratch import materialize

SMOOTHING = 0.1
MAX_COMMON_WORDS = 1_000_000
MAX_COMMON_WORD_BYTES = 32
MAX_BUFFERED_WORDS_PER_TASK = 1_500_000
COUNTING_CHUNK_BYTES = 4 << 20
ENCODING_CHUNK_BYTES = 8 << 20
SUBWORD_DTYPE = np.uint16
_ENCODED_SCHEMA = "n_tokens bigint, n_common bigint, common_log_sum double, other_words array<string>, subwords binary"


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by the EOS token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` and its ``count`` across all documents, pre-aggregating per task before the shuffle."""

    def merge_counts(chunk_counts: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(chunk_counts).flatten()
        encoded_words = words.dictionary_encode()
        totals = np.bincount(
            encoded_words.indices.to_numpy(), counts.to_numpy()
        ).astype(np.int64)
        return pa.record_batch({"word": encoded_words.dictionary, "count": totals})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch["text"], COUNTING_CHUNK_BYTES)
        ):
            buffer.append(split_words(texts).flatten().value_counts())
            if sum(map(len, buffer)) > MAX_BUFFERED_WORDS_PER_TASK:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word string, count bigint"
    )
    # Repartition first to avoid a redundant map-side aggregation: the counts are already combined within each task.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _tokenize_words(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Return the subword ids of each word."""
    words, eos_ids = words.cast(pa.binary()).to_pylist(), [tokenizer.eos_id()]
    subword_ids = tokenizer.encode(words, num_threads=1)
    return pa.array(
        [ids if word else eos_ids for word, ids in zip(words, subword_ids)],
        pa.list_(pa.int32()),
    )


@dataclass(frozen=True)
class Lexicon:
    """A corpus vocabulary: all ``words`` with their ``count`` and ``subwords``, plus corpus totals.

    ``common`` holds the most frequent words, limited in number and length to fit in each task's memory.
    This avoids a shuffle for most words; the rest are looked up with a join, which gives the same result.
    """

    tokenizer: Tokenizer
    words: DataFrame
    common: pa.Table
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        tokenizer: Tokenizer,
        max_common_words: int = MAX_COMMON_WORDS,
    ) -> "Lexicon":
        """Build a lexicon from the word counts of ``docs``."""
        if len(tokenizer) > np.iinfo(SUBWORD_DTYPE).max + 1:
            raise ValueError("The tokenizer's ids must fit 16 bits")
        subwords = map_chunks(
            col("word"), lambda words: _tokenize_words(words, tokenizer), "array<int>"
        )
        words = materialize(count_words(docs).withColumn("subwords", subwords))
        frequency_bucket = floor(8 * log2("count"))
        histogram = words.groupBy(frequency_bucket.alias("band")).agg(
            count("*").alias("words"), F.sum("count").alias("tokens")
        )
        histogram = sorted(histogram.collect(), reverse=True)
        cumulative_words = np.cumsum([row.words for row in histogram])
        min_bucket = min(
            (
                row.band
                for row, total in zip(histogram, cumulative_words)
                if total <= max_common_words
            ),
            default=math.inf,
        )
        common = words.filter(
            (frequency_bucket >= min_bucket)
            & (octet_length("word") <= MAX_COMMON_WORD_BYTES)
        ).toArrow()
        return cls(
            tokenizer,
            words,
            common,
            sum(row.tokens for row in histogram),
            sum(row.words for row in histogram),
        )

    def subword_counts(self) -> np.ndarray:
        """Return the corpus frequency of each tokenizer id."""
        occurrences = self.words.select(explode("subwords").alias("id"), "count")
        totals = occurrences.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
        counts = np.zeros(len(self.tokenizer), np.int64)
        counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
        return counts

    def encode(self, docs: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
        """Encode each row as packed ``subwords`` with word statistics, a unique ``row_no`` and ``passthrough_columns``."""
        tokenizer = self.tokenizer
        common_broadcast = broadcast_with_code(
            docs.sparkSession,
            [column.combine_chunks() for column in self.common.columns],
        )
        encoded = map_chunks(
            text_or_empty(),
            lambda texts: _encode(texts, *common_broadcast.value, tokenizer),
            _ENCODED_SCHEMA,
            ENCODING_CHUNK_BYTES,
        )
        encoded_docs = (
            docs.select(*passthrough_columns, encoded.alias("encoded"))
            .select("*", "encoded.*")
            .drop("encoded")
        )
        return materialize(
            encoded_docs.withColumn("row_no", monotonically_increasing_id())
        )

    def unigram_scores(self, encoded: DataFrame) -> DataFrame:
        """Return ``row_no``, ``n_tokens``, ``n_known`` and ``base_score``, the smoothed unigram log10 probability."""
        uncommon_words = encoded.select("row_no", explode("other_words").alias("word"))
        uncommon_counts = salted_join(
            uncommon_words,
            self.words.select("word", "count"),
            ["word"],
            spread_by="row_no",
        )
        partial_scores = encoded.select(
            "row_no", "n_tokens", "n_common", "common_log_sum"
        ).union(
            uncommon_counts.select(
                "row_no", lit(0), lit(1), log10(col("count") + SMOOTHING)
            )
        )
        totals = partial_scores.groupBy("row_no").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_common").alias("n_known"),
            F.sum("common_log_sum").alias("of_known"),
        )
        unknown_log_sum = (col("n_tokens") - col("n_known")) * math.log10(SMOOTHING)
        normaliser = col("n_tokens") * math.log10(
            self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        )
        return totals.withColumn(
            "base_score", col("of_known") + unknown_log_sum - normaliser
        ).drop("of_known")


def _encode(
    texts: pa.Array,
    common_words: pa.Array,
    common_counts: pa.Array,
    common_subwords: pa.ListArray,
    tokenizer: Tokenizer,
) -> pa.StructArray:
    """Encode each text as an :data:`_ENCODED_SCHEMA` struct. Only words missing from ``common_words`` are tokenized."""
    word_lists = split_words(texts)
    words = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    distinct_words = words.dictionary
    word_indices = words.indices.to_numpy()
    common_to_distinct = (
        pc.index_in(common_words, distinct_words)
        .fill_null(len(distinct_words))
        .to_numpy()
    )
    distinct_to_common = np.full(len(distinct_words) + 1, -1)
    distinct_to_common[common_to_distinct] = np.arange(len(common_words))
    distinct_to_common, is_uncommon = (
        distinct_to_common[:-1],
        distinct_to_common[:-1] < 0,
    )

    log_counts = np.zeros(len(distinct_words))
    log_counts[~is_uncommon] = np.log10(
        common_counts.to_numpy()[distinct_to_common[~is_uncommon]] + SMOOTHING
    )
    subword_arrays = [
        common_subwords.take(distinct_to_common[~is_uncommon]),
        _tokenize_words(distinct_words.filter(is_uncommon), tokenizer).cast(
            common_subwords.type
        ),
    ]
    tokenized = (
        pa.concat_arrays(subword_arrays)
        .take(np.argsort(np.argsort(is_uncommon, kind="stable")))
        .take(word_indices)
    )
    n_uncommon = segment_sums(is_uncommon[word_indices], offsets)
    uncommon_words = distinct_words.take(word_indices[is_uncommon[word_indices]])
    ids = tokenized.flatten().to_numpy().astype(SUBWORD_DTYPE)
    fields = {
        "n_tokens": np.diff(offsets).astype(np.int64),
        "n_common": np.diff(offsets) - n_uncommon,
        "common_log_sum": np.add.reduceat(log_counts[word_indices], offsets[:-1]),
        "other_words": pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(n_uncommon)]), uncommon_words
        ),
        "subwords": binary_array(ids, tokenized.offsets.to_numpy()[offsets]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
