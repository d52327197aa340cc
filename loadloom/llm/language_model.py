"""Score documents with a self-attention language model trained on the corpus itself.

Training runs for one epoch. Documents are hash-partitioned into shards of bounded size. Each round
trains one replica of the current model per shard on a subset of the shards, then averages the weights.
Early rounds use few shards, while the model is changing quickly; the final round uses the most.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from loadloom.llm.attention import Architecture, AttentionModel
from loadloom.llm.batches import bytes_and_offsets, iter_chunks, map_chunks
from loadloom.llm.lexicon import MAX_COMMON_WORDS, SUBWORD_DTYPE, Lexicon
from loadloom.llm.subword_classes import DENSE_CELLS, SubwordClasses
from loadloom.llm.tokenizer import Tokenizer, read_tokenizer

# Replica weights are summed as integer multiples of this unit, so their mean is independent of summation order.
WEIGHT_UNIT = 2.0**-24
_COUNTING_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``learning_rate`` is the initial rate and is halved after each round."""

    shard_subwords: int = 4_000_000
    rounds: int = 3
    learning_rate: float = 0.2
    seed: int = 0


def _unpack_subwords(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytes_and_offsets(packed)
    return data.view(SUBWORD_DTYPE), offsets // np.dtype(SUBWORD_DTYPE).itemsize


def _train_and_average_shards(
    shards: DataFrame, model: AttentionModel, learning_rate: float, seed: int
) -> AttentionModel:
    """Train a replica of ``model`` on each shard and return a model with the averaged weights."""

    def train_replica(shard: pa.Table) -> pa.Table:
        packed = shard.sort_by("draw")["subwords"].combine_chunks()
        weights = model.trained_on(
            *_unpack_subwords(packed), learning_rate, seed
        ).weights
        return pa.table(
            {
                "position": np.arange(len(weights)),
                "units": np.rint(weights / WEIGHT_UNIT).astype(np.int64),
            }
        )

    replica_weights = shards.groupBy("shard").applyInArrow(
        train_replica, "position bigint, units bigint"
    )
    mean_weights = (
        replica_weights.groupBy("position")
        .agg((F.sum("units") / count("*") * WEIGHT_UNIT).alias("weight"))
        .toArrow()
    )
    if not len(mean_weights):
        return model
    return replace(
        model,
        weights=mean_weights.sort_by("position")["weight"]
        .to_numpy()
        .astype(np.float32),
    )


def _with_pair_counts(
    encoded: DataFrame, subword_classes: SubwordClasses
) -> SubwordClasses:
    """Return ``subword_classes`` with bigram counts, stored as one entry per observed pair of adjacent subwords."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense_counts = np.zeros(
            min(math.prod(subword_classes.shape), DENSE_CELLS), np.int64
        )
        for ids, _ in (
            _unpack_subwords(chunk)
            for batch in batches
            for chunk in iter_chunks(batch["subwords"], _COUNTING_CHUNK_BYTES)
        ):
            cells = subword_classes.cells(np.roll(ids, 1), ids)
            is_dense = cells < len(dense_counts)
            np.add.at(dense_counts, cells[is_dense], 1)
            if not is_dense.all():
                yield pa.record_batch(
                    list(np.unique(cells[~is_dense], return_counts=True)),
                    names=["cell", "count"],
                )
        cells = np.flatnonzero(dense_counts)
        yield pa.record_batch({"cell": cells, "count": dense_counts[cells]})

    counts = (
        encoded.select("subwords")
        .mapInArrow(count_pairs, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    return subword_classes.with_pair_counts(
        *(column.to_numpy() for column in counts.toArrow().columns)
    )


def train(
    encoded: DataFrame,
    subword_counts: np.ndarray,
    architecture: Architecture,
    training: TrainingConfig,
) -> AttentionModel:
    """Train on all rows from :meth:`Lexicon.encode`. The result is independent of row order and partitioning."""
    model = AttentionModel.untrained(subword_counts, architecture, training.seed)
    n_shards = max(1, math.ceil(subword_counts.sum() / training.shard_subwords))
    row_hash = xxhash64("doc_id", "subwords", lit(training.seed))
    sharded = encoded.select(
        "subwords",
        row_hash.alias("draw"),
        pmod(row_hash, lit(n_shards)).cast("int").alias("shard"),
    )
    bounds = sorted(
        {
            0,
            n_shards,
            *np.geomspace(1, n_shards, training.rounds)[:-1]
            .round()
            .astype(int)
            .tolist(),
        }
    )
    for round_index, (start, stop) in enumerate(pairwise(bounds)):
        shards = sharded.filter(col("shard").between(start, stop - 1)).repartitionById(
            stop - start, "shard"
        )
        model = _train_and_average_shards(
            shards,
            model,
            training.learning_rate / 2**round_index,
            training.seed + round_index,
        )
    return replace(model, subwords=_with_pair_counts(encoded, model.subwords))


def log10_probability(subwords: Column, model: AttentionModel) -> Column:
    """Return the model's log10 probability for each value of a packed ``subwords`` column."""
    return map_chunks(
        subwords,
        lambda packed: model.log10_probabilities(*_unpack_subwords(packed)),
        "double",
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer: Tokenizer | None = None,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score the full text of every document.

    Returns one row per input row, with ``doc_id`` and:

    - ``held_out``: the value of the condition, or false where it is null.
    - ``n_tokens``: the number of words plus one end-of-sequence (EOS) token.
    - ``n_known``: how many of those tokens occur in the training corpus.
    - ``train_tokens``: the number of tokens in the training corpus.
    - ``base_score``: the log10 probability under a smoothed unigram model.
    - ``score``: the log10 probability under the attention model.
    - ``n_subwords``: the number of subwords. Divide ``score`` by this to compare texts of different lengths.

    A null or empty text is encoded as just the EOS token. Rows are not deduplicated for training or scoring.
    With no training documents, the subword distribution is roughly uniform. Texts of any length are scored
    in windows. Other columns are ignored, and empty input produces empty output.
    """
    held_out = coalesce(held_out, lit(False))
    lexicon = Lexicon.of(
        docs.filter(~held_out), tokenizer or read_tokenizer(), common_words
    )
    encoded = lexicon.encode(docs, "doc_id", held_out.alias("held_out"))
    model = train(
        encoded.filter(~col("held_out")),
        lexicon.subword_counts(),
        architecture,
        training,
    )
    scored = encoded.select(
        "row_no",
        "doc_id",
        "held_out",
        log10_probability(col("subwords"), model).alias("score"),
        (octet_length("subwords") / np.dtype(SUBWORD_DTYPE).itemsize)
        .cast("long")
        .alias("n_subwords"),
    )
    train_tokens = lit(lexicon.n_tokens).cast("long").alias("train_tokens")
    return scored.join(lexicon.unigram_scores(encoded), "row_no").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )
