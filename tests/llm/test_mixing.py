import math
import random
from collections import defaultdict

import pytest

from loadloom.llm import queries
from loadloom.llm.mixing import Mix, MixConfig, document_sizes
from loadloom.sources.tables import from_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_dicts, collect_tuples


def weights(spark, weights_by_source):
    rows = [
        {"source": source, "weight": weight}
        for source, weight in weights_by_source.items()
    ]
    return from_records(spark, rows, {"source": "string", "weight": "double"})


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["source"]].append(row)
    return grouped


def expected_source_targets(sizes):
    """Allocate 150% of the total size by weights 3, 1, 2, capping one over-allocated source per iteration."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        targets[over_cap[0]] = 2 * sizes[over_cap[0]]
        del uncapped_weights[over_cap[0]]


def assert_standard_mix(rows):
    groups = group_by_source(rows)
    targets = expected_source_targets(
        {source: sum(row["size"] for row in group) for source, group in groups.items()}
    )
    for source, group in groups.items():
        assert {row["source_size"] for row in group} == {
            sum(row["size"] for row in group)
        }
        assert [row["target"] for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        assert {row["copies"] for row in group} <= {0, 1, 2}
        sampled_size = sum(row["copies"] * row["size"] for row in group)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in group) / 2 + 1e-6
        )


def test_source_mix_meets_targets_without_python_workers(
    spark, data_dir, without_python_workers
):
    rows = collect_dicts(queries.source_mix(spark, data_dir))
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows(data_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert all(row["taken"] == row["copies"] * row["size"] for row in rows)
    assert_standard_mix(rows)


def test_rates_are_exponential_in_size_and_meet_targets_regardless_of_partitioning(
    spark, without_broadcasts
):
    rng = random.Random(0)
    docs = make_documents(
        spark,
        ["w " * rng.randint(1, 60) for _ in range(300)],
        source=["up", "down", "unweighted"] * 100,
    )
    results = []
    for df in (docs, docs.repartition(7)):
        sizes = document_sizes(df)
        mix = Mix.solve(
            sizes,
            weights(spark, {"up": 3.0, "down": 1.0, "absent": 5.0}),
            MixConfig(0.8, max_copies=2),
        )
        results.append(collect_dicts(mix.copies(sizes), "doc_id"))
    assert [row["copies"] for row in results[0]] == [
        row["copies"] for row in results[1]
    ]

    groups = group_by_source(results[0])
    total = sum(row["size"] for row in results[0])
    assert {row["copies"] for row in groups.pop("unweighted")} == {0}
    for group, share in ((groups["up"], 0.6), (groups["down"], 0.2)):
        assert sum(row["rate"] * row["size"] for row in group) == pytest.approx(
            share * total, rel=1e-6
        )
        shortest = min(group, key=lambda row: row["size"])
        tilt = math.log(shortest["rate"]) / shortest["size"]
        assert [row["rate"] for row in group] == pytest.approx(
            [min(2, math.exp(tilt * row["size"])) for row in group]
        )


def test_handles_null_and_empty_sources_and_huge_document(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 200_000, "a b c", "d"]
    sources = ["blank", "blank", None, None, "É", "Z", "a", "Z", "😀", "￿"]
    docs = make_documents(spark, texts, source=sources, doc_id=[*range(9), None])
    sizes = document_sizes(with_clashing_columns(docs))
    rows = collect_dicts(queries.build_standard_mix(sizes).copies(sizes))
    assert len(rows) == len(texts)
    assert_standard_mix(rows)


def test_newton_method_converges_for_varied_size_distributions(spark):
    rng, rows, targets = random.Random(1), [], {}
    for source in map(str, range(300)):
        sizes = [
            int(10 ** rng.uniform(0, rng.choice([0, 2, 7])))
            for _ in range(rng.choice([1, 2, 30]))
        ]
        rows += [
            {"doc_id": len(rows) + i, "source": source, "size": size}
            for i, size in enumerate(sizes)
        ]
        targets[source] = sum(sizes) * rng.choice(
            [1e-9, 0.01, 0.999999, 1.0, 1.000001, 1.5, 1.999999]
        )
    sizes = from_records(
        spark, rows, {"doc_id": "bigint", "source": "string", "size": "bigint"}
    )
    config = MixConfig(budget=sum(targets.values()) / sum(row["size"] for row in rows))
    groups = group_by_source(
        collect_dicts(Mix.solve(sizes, weights(spark, targets), config).copies(sizes))
    )
    expected_words = {
        source: sum(row["rate"] * row["size"] for row in group)
        for source, group in groups.items()
    }
    assert expected_words == pytest.approx(targets, rel=1e-6)


def test_apply_replicates_rows_with_all_columns(spark):
    docs = with_clashing_columns(
        make_documents(
            spark, ["a b", "a b", "c d e f"], doc_id=[1, 1, 2], source=["x", "x", "y"]
        )
    )
    mixed_df = Mix.solve(
        document_sizes(docs), weights(spark, {"x": 1.0, "y": None})
    ).apply(docs)
    assert mixed_df.columns == [*docs.columns, "_copy_no"]
    assert (
        collect_tuples(mixed_df, "doc_id", "copy_no", "_copy_no")
        == [(1, "mine", 0)] * 2 + [(1, "mine", 1)] * 2
    )
