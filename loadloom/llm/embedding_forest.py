"""Find near-duplicate embeddings using a random projection forest.

Vectors in each leaf are compared exactly, and the links from all leaves are unioned. Three optimisations keep a large
duplicate cluster from causing quadratic work in a single task. Identical vectors are deduplicated first. Near
duplicates within half the threshold angle of a shared centre form a clique: they are all linked, so pairwise
comparison is skipped. Forks that are still oversized are split into blocks, and each pair of blocks forms a tile
that can run in a separate task.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from loadloom.functions.numbers import is_finite
from loadloom.llm.components import LocalComponents, with_components
from loadloom.llm.projection_forest import Forest, Routing, Visits
from loadloom.operators.joins import lookup_join, salted_join
from loadloom.sources.scratch import materialize

COSINE_THRESHOLD = 0.9
# Approximate number of vector elements per fork. A block holds at most twice as many.
FORK_COMPONENTS = 1 << 20
PAIRS_PER_STEP = 1 << 19
LARGE_LEAF_THRESHOLD = 1024
MAX_CLIQUES = 1024
ROUTING_BATCH_ROWS = 2048
NO_CLIQUE = -1


def _to_scaled_matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a float64 matrix and row norms, scaled by powers of two so squares cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _iter_normalised_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of equal-length embeddings, each paired with its L2-normalised vectors."""
    for chunk in (
        batch.slice(offset, ROUTING_BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), ROUTING_BATCH_ROWS)
    ):
        lengths = pc.list_value_length(chunk["embedding"])
        for length in lengths.unique():
            same_length_batch = chunk.filter(pc.equal(lengths, length))
            vectors, norms = _to_scaled_matrix(same_length_batch["embedding"])
            yield same_length_batch, vectors / norms[:, None]


def _route_vectors(
    vectors: DataFrame,
    forest: Forest,
    route: Callable[[Routing], Iterable[Visits]],
    *passthrough_columns: str,
) -> DataFrame:
    """Emit each vector's ``passthrough_columns`` once per tree node that ``route`` visits, with the node as ``place``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_normalised_batches(batches):
            for rows, nodes in route(forest.for_vectors(unit_vectors)):
                yield batch.select(list(passthrough_columns)).take(rows).append_column(
                    "place", pa.array(nodes)
                )

    schema = vectors.select(
        *passthrough_columns, lit(None).cast("long").alias("place")
    ).schema
    return vectors.select(
        *dict.fromkeys([*passthrough_columns, "embedding"])
    ).mapInArrow(route_batches, schema)


def _route_to_first_leaves(routing: Routing) -> Iterable[Visits]:
    return [routing.leaves(0, *routing.forks(0))]


def _route_to_all_forks(routing: Routing) -> Iterable[Visits]:
    return map(routing.forks, range(routing.forest.trunks))


def _with_cliques(
    vectors: DataFrame, forest: Forest, threshold: float, block_size: int
) -> DataFrame:
    """Add ``clique``, the id of the first centre within half the threshold angle, or :data:`NO_CLIQUE`.

    One centre is sampled from each of the first tree's largest leaves. Centres only reduce the number of
    comparisons: a cluster without one falls back to full pairwise comparison.
    """
    centre_ids_df = (
        _route_vectors(vectors, forest, _route_to_first_leaves, "vector_no", "node")
        .groupBy("place")
        .agg(
            F.count("*").alias("size"),
            min_by("vector_no", xxhash64("node", "place")).alias("vector_no"),
        )
        .filter(col("size") > min(block_size, LARGE_LEAF_THRESHOLD))
        .orderBy(desc("size"), "place")
        .limit(MAX_CLIQUES)
    )
    centres_table = (
        vectors.join(broadcast(centre_ids_df), "vector_no")
        .orderBy(desc("size"), "place")
        .toArrow()
    )
    centres_by_length = {
        unit_vectors.shape[1]: unit_vectors
        for _, unit_vectors in _iter_normalised_batches(
            centres_table.combine_chunks().to_batches()
        )
    }
    if not centres_by_length:
        return vectors.withColumn("clique", lit(NO_CLIQUE).cast("long"))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_normalised_batches(batches):
            length = unit_vectors.shape[1]
            is_near_centre = (
                unit_vectors @ centres_by_length.get(length, np.zeros((1, length))).T
                >= half_angle_cosine
            )
            cliques = np.where(
                is_near_centre.any(axis=1),
                length * MAX_CLIQUES + is_near_centre.argmax(axis=1),
                NO_CLIQUE,
            )
            yield batch.append_column("clique", pa.array(cliques))

    return materialize(
        vectors.mapInArrow(
            assign_cliques, vectors.withColumn("clique", lit(None).cast("long")).schema
        )
    )


def _links_in_cliques(vectors: DataFrame) -> DataFrame:
    """Return each clique member with the clique's smallest node and its number of links to the other members."""
    members_df = vectors.filter(col("clique") != NO_CLIQUE)
    # Safe to broadcast: at most MAX_CLIQUES rows.
    cliques_df = members_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    joined_df = members_df.join(broadcast(cliques_df), "clique")
    return joined_df.selectExpr("vector_no", "node", "root", "size - copies AS n_links")


def fork_tiles(vectors: DataFrame, forest: Forest, block_size: int) -> DataFrame:
    """Assign vectors to tiles. An oversized fork's largest clique gets its own blocks, never paired with each other."""
    count, clique = col("count"), col("clique")
    largest_clique = F.max(when(clique != NO_CLIQUE, struct(count, clique)))
    largest_clique_size = coalesce(largest_clique["count"], lit(0))
    oversized_forks_df = (
        _route_vectors(vectors, forest, _route_to_all_forks, "clique")
        .groupBy("place", "clique")
        .count()
        .groupBy("place")
        .agg(
            (
                (F.sum(count) > block_size)
                | (largest_clique_size > LARGE_LEAF_THRESHOLD)
            ).alias("is_crowded"),
            largest_clique["clique"].alias("core"),
            ceil(largest_clique_size / block_size).alias("core_blocks"),
            ceil((F.sum(count) - largest_clique_size) / block_size).alias(
                "other_blocks"
            ),
        )
        .filter("is_crowded")
    )
    routed_df = _route_vectors(vectors, forest, _route_to_all_forks, *vectors.columns)
    # Blocks of the largest clique (the core) have negative ids; all other blocks are numbered from 0.
    in_core = clique == col("core")
    vector_hash = xxhash64("vector_no")
    core_blocks = coalesce("core_blocks", lit(0))
    other_blocks = coalesce("other_blocks", lit(1))
    return (
        lookup_join(
            routed_df, oversized_forks_df, ["place"], spread_by="vector_no", how="left"
        )
        .filter(other_blocks > 0)
        .withColumn(
            "block",
            when(in_core, -1 - pmod(vector_hash, core_blocks)).otherwise(
                pmod(vector_hash, other_blocks)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(when(in_core, 0).otherwise(-core_blocks), other_blocks - 1)
            ),
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(
            *routed_df.columns,
            size("embedding").alias("dimensions"),
            "block",
            "low_block",
            "high_block",
        )
    )


def _find_similar_pairs(
    vectors: np.ndarray,
    norms: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (left, right) row pairs whose cosine similarity is at least ``threshold``."""
    if not len(right_rows):
        return
    batch_size = max(1, PAIRS_PER_STEP // len(right_rows))
    right_matrix = vectors[right_rows].T
    for left_batch in (
        left_rows[start : start + batch_size]
        for start in range(0, len(left_rows), batch_size)
    ):
        similarities = vectors[left_batch] @ right_matrix
        similarities /= np.outer(norms[left_batch], norms[right_rows])
        left, right = np.divmod(
            np.flatnonzero(similarities >= threshold), len(right_rows)
        )
        yield left_batch[left], right_rows[right]


def _find_tile_links(
    tile: pa.Table,
    fork: int,
    low_block: int,
    high_block: int,
    forest: Forest,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs first linked in this tile, searching the leaves of every subtree under its fork."""
    vectors, norms = _to_scaled_matrix(tile["embedding"].combine_chunks())
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    routing = forest.for_vectors(vectors / norms[:, None])
    pair_buffer = []
    n_buffered = 0
    for leaf, rows in routing.leaves_of_fork(fork):
        block_rows = rows[blocks[rows] == low_block], rows[blocks[rows] == high_block]
        for left, right in _find_similar_pairs(vectors, norms, *block_rows, threshold):
            dedup_mask = (left < right) | (low_block != high_block)
            dedup_mask &= (cliques[left] != cliques[right]) | (
                cliques[left] == NO_CLIQUE
            )
            pair_buffer.append(
                np.stack([left, right, np.full(len(left), leaf)])[:, dedup_mask]
            )
            if (n_buffered := n_buffered + dedup_mask.sum()) >= PAIRS_PER_STEP:
                yield routing.first_meetings(*np.hstack(pair_buffer))
                pair_buffer, n_buffered = [], 0
    if n_buffered:
        yield routing.first_meetings(*np.hstack(pair_buffer))


def _compare_tiles(tiles_df: DataFrame, forest: Forest, threshold: float) -> DataFrame:
    """Return each linked vector's link count and local component root per tile, using only links first found there."""

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, *tile_key = (part.as_py() for part in key)
        copies = tile["copies"].to_numpy()
        components = LocalComponents(tile["node"].to_numpy())
        n_links = np.zeros(len(tile), np.int64)
        for left, right in _find_tile_links(tile, *tile_key, forest, threshold):
            components.link(left, right)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
        result_columns = {
            "vector_no": tile["vector_no"],
            "node": tile["node"],
            "root": components.roots(),
            "n_links": n_links,
        }
        return pa.table(result_columns).filter(n_links > 0)

    grouped = tiles_df.groupBy("dimensions", "place", "low_block", "high_block")
    return grouped.applyInArrow(
        compare_tile, "vector_no bigint, node bigint, root bigint, n_links bigint"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, is_finite) & exists(vector, lambda x: x != 0)


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    forest: Forest | None = None,
    fork_size: int | None = None,
) -> DataFrame:
    """Link rows of a ``vec_id`` and ``embedding`` DataFrame whose cosine similarity is at least ``threshold``.

    For each input row, returns ``vec_id``; ``n_links``, the number of directly linked rows; ``component_id``, the
    smallest id in its connected component; and ``kept``, whether that id is its own. Every link is verified in double
    precision, and the default forest finds each with at least 99% probability. Individual pairs are never emitted.

    Identical vectors, including duplicate rows, are deduplicated before the search and are always linked. Vectors that
    are null, empty or zero, contain a null or non-finite element, or have a null id are never linked, nor are vectors
    of different lengths. The threshold is inclusive. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding"))
    cleaned_df = embeddings_df.select(
        "vec_id", when(is_valid, col("embedding")).alias("embedding")
    )
    distinct_df = materialize(
        cleaned_df.filter(col("embedding").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))
        .withColumn("vector_no", monotonically_increasing_id())
    )
    n_vectors, dimensions = distinct_df.agg(
        F.count("*"), F.max(size("embedding"))
    ).first()
    fork_size = fork_size or max(
        LARGE_LEAF_THRESHOLD, FORK_COMPONENTS // (dimensions or 1)
    )
    forest = forest or Forest.sized_for(n_vectors, fork_size, threshold)
    block_size = 2 * fork_size
    vectors = _with_cliques(distinct_df, forest, threshold, block_size)
    tile_links_df = _compare_tiles(
        fork_tiles(vectors, forest, block_size), forest, threshold
    )
    links_df = materialize(tile_links_df.union(_links_in_cliques(vectors)))

    link_counts_df = links_df.groupBy("vector_no").agg(
        F.sum("n_links").alias("to_others")
    )
    embedding_hash = when(
        col("embedding").isNotNull(),
        array(*(xxhash64(lit(seed), "embedding") for seed in (0, 1))),
    )
    components_df = with_components(
        distinct_df.withColumn("embedding", embedding_hash), links_df
    ).join(link_counts_df, "vector_no", "left")
    joined_df = salted_join(
        cleaned_df.withColumn("embedding", embedding_hash),
        components_df,
        ["embedding"],
        spread_by="vec_id",
        how="left",
    )
    component_id = coalesce("component_id", "vec_id")
    return joined_df.select(
        "vec_id",
        (coalesce("copies", lit(1)) - 1 + coalesce("to_others", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
