import random

import numpy as np
import pytest
import xxhash

from loadloom.llm import queries, simhash
from loadloom.llm.components import with_components
from loadloom.sources.tables import from_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    reference_connected_components,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_dicts, collect_tuples


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_pairs_within_distance(fingerprints, max_distance):
    unsigned = np.asarray(fingerprints).view(np.uint64)
    within_distance = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    return list(
        zip(*(indices.tolist() for indices in np.nonzero(np.triu(within_distance, 1))))
    )


def make_clustered_fingerprints(count, n_centres, seed):
    """Generate fingerprints a few bit flips from random centres, so many pairs are near the distance threshold."""
    rng = np.random.default_rng(seed)
    flip_masks = (
        np.packbits(rng.random((count, 64)) < 0.04, axis=1).view(np.int64).ravel()
    )
    return rng.choice(rng.integers(-(2**63), 2**63, n_centres), count) ^ flip_masks


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", generate_text(40_000, 0)],
    ids=range(len(EDGE_CASE_TEXTS) + 2),
)
def test_fingerprints_match_reference_majority_vote(text):
    assert simhash.simhash((text or "").encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_self_join_finds_each_close_pair_with_same_root_once(
    monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "PAIRS_PER_STEP", 500)
    fingerprints = np.random.default_rng(0).permutation(
        np.unique(make_clustered_fingerprints(600, 5, seed=1))
    )
    roots = np.arange(len(fingerprints)) % 2
    batches = simhash.trie_self_join(roots, fingerprints, max_distance)
    actual = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    assert sorted(actual) == [
        pair
        for pair in find_pairs_within_distance(fingerprints, max_distance)
        if sum(pair) % 2 == 0
    ]


def test_splitting_oversized_subtries_preserves_links(spark, without_broadcasts):
    fingerprints = make_clustered_fingerprints(900, 3, seed=2)
    rows = [
        {"doc_id": doc_id, "fingerprint": value}
        for doc_id, value in enumerate(fingerprints.tolist())
    ]
    df = from_records(spark, rows, {"doc_id": "bigint", "fingerprint": "bigint"})
    actual = dict(
        collect_tuples(
            simhash.link_fingerprints(df, max_subtrie_leaves=80),
            "doc_id",
            "component_id",
        )
    )
    assert actual == reference_connected_components(
        range(900), find_pairs_within_distance(fingerprints, 3)
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(-10, 50), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 999) for leaf in range(100, 600)),
        (7, 7),
        (None, 3),
    ]
    edges_df = from_records(
        spark,
        [{"node": a, "root": b} for a, b in edges],
        {"node": "bigint", "root": "bigint"},
    )
    actual = dict(
        collect_tuples(
            with_components(spark.range(-10, 1000).toDF("node"), edges_df),
            "node",
            "component_id",
        )
    )
    assert actual == reference_connected_components(range(-10, 1000), edges[:-1])


def test_simhash_groups_match_all_pairs_comparison(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    pairs = find_pairs_within_distance(np.array(fingerprints, np.uint64), 3)
    components = reference_connected_components(
        ids, [(ids[left], ids[right]) for left, right in pairs]
    )
    assert by_id(queries.simhash_groups(spark, data_dir)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": components[doc_id],
        }
        for doc_id, fingerprint in zip(ids, fingerprints)
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_text(3000, 1)
    other = generate_text(50, 2)
    texts = [
        original.upper(),
        original + " more",
        original,
        other,
        other,
        None,
        "",
        "lone",
        "lone",
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, doc_id=[5, 3, 4, 7, 7, 8, 9, 10, None])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_dicts(deduplicated_df, "doc_id")
    ] == [
        (None, "lone"),
        (3, original + " more"),
        (7, other),
        (8, None),
        (10, "lone"),
    ]
