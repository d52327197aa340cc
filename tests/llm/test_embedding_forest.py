import math
from itertools import product

import numpy as np
import pytest

from loadloom.llm import embedding_forest, queries, queries_sql
from loadloom.llm.embedding_forest import find_near_duplicate_vectors
from loadloom.llm.projection_forest import Forest
from loadloom.sources.tables import from_records
from tests.llm.support import reference_connected_components, with_clashing_columns
from tests.support import assert_same_rows, collect_dicts, run_sql, collect_tuples


def make_embeddings(spark, vectors, ids=None):
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in zip(ids or range(len(vectors)), vectors)
    ]
    return from_records(spark, rows, {"vec_id": "bigint", "embedding": "array<double>"})


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine, count, seed):
    """Return two matrices whose corresponding rows have the given cosine similarity."""
    base, orthogonal = np.random.default_rng(seed).normal(size=(2, count, 64))
    base = units(base)
    orthogonal = units(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def test_embedding_groups_match_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.EMBEDDING_GROUPS)
    assert_same_rows(queries.embedding_groups(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_forest_has_high_recall_at_threshold_for_any_dataset_size(n_vectors):
    forest = Forest.sized_for(n_vectors, 16_384, 0.9)
    recalled_pairs = set()
    sides = [forest.for_vectors(side) for side in make_pairs_with_cosine(0.9, 400, 0)]
    for trunk, crown in product(range(forest.trunks), range(forest.crowns)):
        left, right = (
            set(zip(*side.leaves(crown, *side.forks(trunk)))) for side in sides
        )
        recalled_pairs |= {row for row, _ in left & right}
    assert len(recalled_pairs) / 400 > 0.97


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.9001, 1000, 1),
            *make_pairs_with_cosine(0.8999, 1000, 2),
        ]
    )
    result_df = find_near_duplicate_vectors(make_embeddings(spark, vectors))
    link_counts = [row["n_links"] for row in collect_dicts(result_df, "vec_id")]
    assert set(link_counts[:2000]) <= {0, 1} and sum(link_counts[:2000]) > 0.98 * 2000
    assert not any(link_counts[2000:])


def test_dense_cluster_links_are_counted_once_across_trees_and_tiles(
    spark, without_broadcasts
):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=16) + rng.choice([0.02, 0.3], (300, 1)) * rng.normal(
        size=(300, 16)
    )
    vectors = np.vstack(
        [cluster, rng.normal(size=(100, 16)), cluster[:5], np.tile(cluster[7], (40, 1))]
    )
    adjacency = (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, vectors),
        forest=Forest(8, 1, 3, 2, spill=0.3),
        fork_size=32,
    )
    assert collect_tuples(result_df, "vec_id", "n_links", "component_id", "kept") == [
        (vec_id, adjacency[vec_id].sum(), component, component == vec_id)
        for vec_id, component in components.items()
    ]


def test_large_near_duplicate_group_is_not_tiled_against_itself(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tile_row_counts = []
    original_fork_tiles = embedding_forest.fork_tiles

    def fork_tiles_spy(*args):
        tile_row_counts.append(original_fork_tiles(*args).count())
        return original_fork_tiles(*args)

    monkeypatch.setattr(embedding_forest, "fork_tiles", fork_tiles_spy)
    vectors = np.vstack(
        [
            rng.normal(size=32) + 0.03 * rng.normal(size=(4000, 32)),
            rng.normal(size=(300, 32)),
        ]
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, vectors),
        forest=Forest(4, 3, 2, 1, spill=0.0),
        fork_size=50,
    )
    assert collect_tuples(result_df.groupBy("n_links").count(), "n_links", "count") == [
        (0, 300),
        (3999, 4000),
    ]
    # Each trunk emits the group once and replicates the fork's single block of other vectors for each group block.
    assert tile_row_counts[0] <= 4 * 2 * len(vectors)


def test_degenerate_vectors_have_no_links(spark):
    degenerate = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    near_duplicates = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e290], [1e-300, 0.0]]
    df = make_embeddings(
        spark,
        [*near_duplicates, [1.0, 0.0, 0.0], [1.0, 0.0], *degenerate],
        [3, 3, 1, 2, 4, None, *range(10, 22)],
    )
    rows = collect_dicts(
        find_near_duplicate_vectors(
            with_clashing_columns(df, ["node", "copies", "leaf", "kept"])
        ),
        "vec_id",
    )
    assert [tuple(row.values()) for row in rows] == [
        (None, 0, None, True),
        *((vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 3)),
        *((vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 22))),
    ]
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).collect() == []
