"""Near-duplicate document detection using SimHash and a self-join of binary tries.

The join traverses pairs of trie nodes top-down, counts their mismatched bits and prunes a pair once
it exceeds the maximum Hamming distance. To distribute the join, the bits are split into
``max_distance + 1`` blocks, and one trie is built with each block as its prefix. Any pair within the
distance matches exactly on at least one prefix, so the subtries below the prefixes can be joined
independently. A subtrie that is too large for one task is split recursively in the same way.
"""

import math
from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    struct,
)

from loadloom.llm.batches import map_chunks
from loadloom.llm.components import LocalComponents, with_components
from loadloom.llm.documents import text_or_empty
from loadloom.operators.joins import lookup_join, salted_join
from loadloom.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_SUBTRIE_LEAVES = 20_000
LEAVES_PER_TASK = 50_000
PAIRS_PER_STEP = 1 << 15
SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the word-shingle hashes.

    A text shorter than a shingle is treated as one shingle, and a text without words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(
            np.array(hashes, np.uint64).astype(">u8").view(np.uint8)
        ).reshape(-1, FINGERPRINT_BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a column with the :func:`simhash` of each document's full ``text``."""

    def hash_batch(texts: pa.Array) -> list[int]:
        return [simhash(text, shingle_words) for text in texts.to_pylist()]

    return map_chunks(text_or_empty().cast("binary"), hash_batch, "bigint")


def _build_trie_levels(roots: np.ndarray, fingerprints: np.ndarray) -> list[np.ndarray]:
    """Build one array per level that maps ``2 * node + bit`` to the child node, or -1 if there is none.

    Leaves must be sorted by root, then fingerprint.
    """
    levels, node = [], roots
    for shift in reversed(range(FINGERPRINT_BITS)):
        slot = 2 * node + ((fingerprints >> shift) & 1).astype(np.int64)
        children = np.full(2 * node[-1] + 2, -1, np.int32)
        node = np.concatenate([[0], np.cumsum(slot[1:] != slot[:-1])])
        children[slot] = node
        levels.append(children)
    return levels


def trie_self_join(
    roots: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all fingerprint pairs that share a root and differ in at most ``max_distance`` bits.

    ``roots`` holds zero-based trie ids, and fingerprints must be unique within a trie. Node pairs are
    expanded depth first in batches, so memory use is bounded regardless of the number of pairs.
    """
    order = np.lexsort((fingerprints.view(np.uint64), roots))
    levels = _build_trie_levels(roots[order], fingerprints.view(np.uint64)[order])
    candidate_roots = np.flatnonzero(np.bincount(roots) > 1)
    left_bits, right_bits = np.array([[0, 0, 1, 1], [0, 1, 0, 1]], np.int8)[:, :, None]
    stack = [
        (0, candidate_roots, candidate_roots, np.zeros(len(candidate_roots), np.int8))
    ]
    while stack:
        level, left, right, distances = stack.pop()
        if level == FINGERPRINT_BITS:
            yield order[left[left < right]], order[right[left < right]]
            continue
        left = levels[level][2 * left + left_bits]
        right = levels[level][2 * right + right_bits]
        distances = distances + (left_bits ^ right_bits)
        keep_mask = (left >= 0) & (left <= right) & (distances <= max_distance)
        left = left[keep_mask]
        right = right[keep_mask]
        distances = distances[keep_mask]
        for start in range(0, len(left), PAIRS_PER_STEP):
            batch = slice(start, start + PAIRS_PER_STEP)
            stack.append((level + 1, left[batch], right[batch], distances[batch]))


def _extend_prefix_masks(
    leaves: DataFrame, masks: list[int], n_blocks: int
) -> DataFrame:
    """Replicate each leaf once per block of the bits outside its prefix mask ``top``, adding that block to the mask."""

    def extend_mask(mask: int) -> Column:
        unset_bits = [
            bit for bit in np.int64(1) << np.arange(FINGERPRINT_BITS) if not mask & bit
        ]
        return lit(
            np.array(
                [
                    mask | np.bitwise_or.reduce(block)
                    for block in np.array_split(unset_bits, n_blocks)
                ]
            )
        )

    extended_masks = map_from_arrays(
        lit(np.array(masks)), array(*map(extend_mask, masks))
    )
    exploded = leaves.select(
        "node", "fingerprint", explode(extended_masks[col("top")]).alias("top")
    )
    return exploded.withColumn("path", col("top").bitwiseAND(col("fingerprint")))


def _partition_into_subtries(
    distinct_fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> tuple[DataFrame, int]:
    """Partition fingerprints into subtries keyed by ``top`` and ``path``, and return the leaves and their count.

    Every pair within ``max_distance`` shares at least one subtrie.
    """
    n_blocks = max_distance + 1
    leaves = _extend_prefix_masks(
        distinct_fingerprints.withColumn("top", lit(0).cast("long")), [0], n_blocks
    )
    final_leaves = leaves.limit(0)
    n_leaves = n_blocks * distinct_fingerprints.count()
    while True:
        sizes = leaves.groupBy("top", "path").count()
        oversized = sizes.filter(
            (col("count") > max_leaves)
            & (FINGERPRINT_BITS - bit_count("top") >= n_blocks)
        )
        counts_by_mask = dict(oversized.groupBy("top").sum("count").collect())
        if not counts_by_mask:
            return final_leaves.unionByName(leaves), n_leaves
        joined = materialize(
            lookup_join(
                leaves, oversized, ["top", "path"], spread_by="fingerprint", how="left"
            )
        )
        final_leaves = final_leaves.unionByName(
            joined.filter(col("count").isNull()).drop("count")
        )
        leaves = _extend_prefix_masks(
            joined.filter(col("count").isNotNull()), list(counts_by_mask), n_blocks
        ).distinct()
        n_leaves += max_distance * sum(counts_by_mask.values())


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_leaves: int = MAX_SUBTRIE_LEAVES,
) -> DataFrame:
    """Add ``component_id`` to a table of ``doc_id`` and ``fingerprint``. The search is exact for any limits."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")

    def join_subtries(partition: pa.Table) -> pa.Table:
        leaves = partition.group_by(
            ["top", "path", "fingerprint", "node"], use_threads=False
        ).aggregate([])
        subtrie_keys = np.column_stack(
            [leaves["top"].to_numpy(), leaves["path"].to_numpy()]
        )
        roots = np.unique(subtrie_keys, axis=0, return_inverse=True)[1].ravel()
        nodes = leaves["node"].to_numpy()
        local_components = LocalComponents(nodes)
        for pairs in trie_self_join(
            roots, leaves["fingerprint"].to_numpy(), max_distance
        ):
            local_components.link(*pairs)
        return pa.table({"node": nodes, "root": local_components.roots()}).filter(
            nodes != local_components.roots()
        )

    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    rows_with_id = fingerprints.filter(col("doc_id").isNotNull())
    distinct_fingerprints = materialize(
        rows_with_id.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("node")
        )
    )
    leaves, n_leaves = _partition_into_subtries(
        distinct_fingerprints, max_distance, max_subtrie_leaves
    )
    n_tasks = max(
        math.ceil(n_leaves / LEAVES_PER_TASK),
        leaves.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = leaves.withColumn(
        "task", pmod(F.hash("top", "path"), lit(n_tasks))
    ).repartitionById(n_tasks, "task")
    edges = partitioned.groupBy("task").applyInArrow(
        join_subtries, "node bigint, root bigint"
    )
    components = with_components(distinct_fingerprints, edges).drop("node")
    return salted_join(
        fingerprints, components, ["fingerprint"], spread_by="doc_id", how="left"
    ).select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Only fingerprints are shuffled, and they are deduplicated before the search. Null texts and texts without words
    have fingerprint 0 and are matched like any other. A row with a null id adds no edges: it gets the component of
    an identical fingerprint if there is one, and null otherwise. Tied bits are 0, long texts are not truncated,
    and duplicate rows each get a result. Other columns are ignored; empty input produces empty output.
    """
    return link_fingerprints(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    If several rows share that id, one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    duplicate_ids = materialize(id_stats.filter(~col("stays") | (col("rows") > 1)))
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, duplicate_ids.select("doc_id"), ["doc_id"], how="left_anti"
    )
    tied_ids = duplicate_ids.filter("stays").select("doc_id")
    if tied_ids.count():
        first_row = min_by("row", coalesce("row.text", lit("")))
        deduplicated = deduplicated.union(
            lookup_join(rows, tied_ids, ["doc_id"]).groupBy("doc_id").agg(first_row)
        )
    return deduplicated.select("row.*")
