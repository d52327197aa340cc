"""Test exact deduplication with bounded partition sizes."""

import math
import re

import pytest
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from loadloom.operators import audit, cleaning, distributions, repeats
from loadloom.queries import exploration
from tests.support import (
    physical_plan,
    random_sessions,
    make_sessions_df,
    collect_tuples,
)

SESSIONS = random_sessions(800)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 100)


@pytest.fixture
def twice(spark, tmp_path):
    """Write two copies of each session to the session table in ``tmp_path`` and read it back."""
    path = str(tmp_path / "charge_sessions.parquet")
    make_sessions_df(spark, SESSIONS * 2).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def assert_unique_rows_in_bounded_partitions(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(SESSIONS)
    assert max(partition_sizes) <= repeats.ROWS_PER_TASK


def test_deduplication_uses_bounded_partitions(twice):
    assert_unique_rows_in_bounded_partitions(repeats.deduplicate_rows(twice))


def test_deduplication_matches_spark_distinct(spark):
    rows = [
        (number, text)
        for number in (0.0, -0.0, math.nan, None)
        for text in ("a", "A", "", None)
    ]
    df = spark.createDataFrame(rows * 2, "`kWh.total` double, count string")
    assert sorted(map(repr, repeats.deduplicate_rows(df).collect())) == sorted(
        map(repr, df.distinct().collect())
    )
    assert repeats.deduplicate_rows(df.limit(0)).collect() == []


def test_only_skewed_keys_are_preaggregated_before_shuffle(spark):
    df = spark.range(3000).selectExpr(
        "greatest(id, 1999) AS value", "map('a', 1) AS details"
    )
    counts_df = repeats.aggregate_by_columns(df, df.columns, count("*").alias("copies"))
    assert collect_tuples(counts_df, "value", "copies") == [
        (1999, 2000),
        *((value, 1) for value in range(2000, 3000)),
    ]
    assert repeats._find_skewed_hashes(df.withColumnRenamed("value", "_row_hash")) == [
        1999
    ]


def test_audit_avoids_aggregation_in_scan_stage(twice):
    report = audit.repair_audit(twice)
    assert "Aggregate" not in physical_plan(report).rpartition("Exchange")[2]
    assert collect_tuples(report, "n_rows", "n_repeats") == [
        (2 * len(SESSIONS), len(SESSIONS))
    ]


@pytest.fixture
def rows_given_to(spark, tmp_path, twice, monkeypatch):
    """Return a helper that runs a query on duplicated sessions and captures an operator's first input DataFrame."""

    def capture_input(operator, query):
        original = getattr(distributions, operator)
        captured_dfs = []

        def spy(df, *args, **kwargs):
            captured_dfs.append(df)
            return original(df, *args, **kwargs)

        monkeypatch.setattr(distributions, operator, spy)
        query(spark, str(tmp_path))
        return captured_dfs[0]

    return capture_input


def test_approx_box_plots_deduplicate_in_bounded_partitions(rows_given_to):
    assert_unique_rows_in_bounded_partitions(
        rows_given_to("box_stats", exploration.approx_box_stats)
    )


def test_exact_box_plots_deduplicate_in_bounded_partitions(rows_given_to):
    assert_unique_rows_in_bounded_partitions(
        rows_given_to("box_stats", exploration.box_stats)
    )


def test_skewness_deduplicates_in_bounded_partitions(rows_given_to):
    assert_unique_rows_in_bounded_partitions(
        rows_given_to("log_skewness", exploration.log_energy_skew)
    )


def test_session_cleaning_deduplicates_in_bounded_partitions(twice):
    assert_unique_rows_in_bounded_partitions(
        cleaning.clean_and_deduplicate_sessions(twice)
    )


def test_category_counts_deduplicate_in_bounded_partitions(rows_given_to):
    assert_unique_rows_in_bounded_partitions(
        rows_given_to("category_counts", exploration.category_counts)
    )


@pytest.mark.parametrize(
    ("operator", "query"),
    [
        ("histograms", exploration.session_histograms),
        ("bin_columns", exploration.bivariate_density),
        ("pairwise_density", exploration.pairwise_density),
    ],
)
def test_histograms_and_densities_deduplicate_in_bounded_partitions(
    rows_given_to, operator, query
):
    assert_unique_rows_in_bounded_partitions(rows_given_to(operator, query))


@pytest.fixture
def many_sessions(tmp_path, twice):
    """Grow the session table to ``240 * ROWS_PER_TASK`` rows and return the distinct row count."""
    copies_df = twice.withColumn("copy_no", explode(sequence(lit(1), lit(14))))
    rekeyed_df = copies_df.withColumn(
        "session_id", expr("session_id + copy_no * 1000000")
    ).drop("copy_no")
    rekeyed_df.write.parquet(str(tmp_path / "charge_sessions.parquet"), mode="append")
    return 15 * len(SESSIONS)


def assert_repartitioned_without_sort(df):
    """Assert that the shuffle uses 200 partitions; with more, each map task would buffer and sort all its rows."""
    assert set(
        re.findall(r"hashpartitioning\(_row_hash#\w+, (\d+)\)", physical_plan(df))
    ) == {"200"}


def test_category_counts_avoid_shuffle_sort_on_large_input(
    rows_given_to, many_sessions
):
    df = rows_given_to("category_counts", exploration.category_counts)
    assert_repartitioned_without_sort(df)
    assert df.count() == many_sessions


def test_partition_count_is_capped_until_size_limit_is_exceeded(spark):
    row_counts = (20_000, 20_001, 320_000, 320_001)
    assert [
        repeats._choose_partition_count(spark.sparkContext, n_rows)
        for n_rows in row_counts
    ] == [200, 200, 200, 3201]


def test_box_plots_avoid_shuffle_sort_on_large_input(rows_given_to, many_sessions):
    df = rows_given_to("box_stats", exploration.box_stats)
    assert_repartitioned_without_sort(df)
    assert df.count() == many_sessions


def test_skewness_avoids_shuffle_sort_on_large_input(rows_given_to, many_sessions):
    df = rows_given_to("log_skewness", exploration.log_energy_skew)
    assert_repartitioned_without_sort(df)
    assert df.count() == many_sessions
