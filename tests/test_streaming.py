"""Test that streams match batch results regardless of micro-batch boundaries and resume cleanly on restart."""

import json
import math
from datetime import timedelta
from pathlib import Path

import pytest

from loadloom.operators import monitoring as call_metrics
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.plans.incremental import hourly_table
from loadloom.schema import CALL_TYPES
from loadloom.sources.tables import from_records
from loadloom.streaming import monitoring, sessions
from tests.support import (
    MONDAY,
    at_hour,
    collect_dicts,
    make_sessions_df,
    collect_tuples,
    write_parquet_file,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "raw"


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    for checksum in commits_dir.glob(f"*{last_commit.name}.crc*"):
        checksum.unlink()


def make_call(call_id, offset_seconds, latency=0.02, **overrides):
    defaults = {
        "route": "/predict",
        "http_method": "POST",
        "status_code": 200,
        "model_name": "m",
    }
    fields = {
        "call_id": call_id,
        "called_at": MONDAY + timedelta(seconds=offset_seconds),
        "latency_seconds": latency,
    }
    return fields | defaults | overrides


def test_histogram_is_all_zeros_without_valid_prediction_calls(spark, inbox, layout):
    write_parquet_file(
        spark,
        inbox / "calls.parquet",
        [make_call(1, 0, route="/health"), make_call(2, 0, math.nan)],
        CALL_TYPES,
    )
    monitoring.track_latency(
        spark, str(inbox), layout.published, layout.checkpoints
    ).awaitTermination()
    buckets = monitoring.histogram_table(spark, layout.published).read()
    assert collect_tuples(buckets, "bucket_no", "n_calls", "total_seconds") == [
        (bucket_no, 0, 0) for bucket_no in range(1, 16)
    ]


def test_latency_bucket_upper_bound_is_inclusive(spark):
    latencies = [-1.0, 0.005, 0.0051, 10.0, 99.0, None]
    calls = from_records(
        spark,
        [make_call(n, n, latency) for n, latency in enumerate(latencies)],
        CALL_TYPES,
    )
    assert [
        row["n_calls"]
        for row in collect_dicts(call_metrics.build_latency_histogram(calls))
    ] == [2] + [3] * 12 + [4, 5]
    (hourly_row,) = collect_dicts(call_metrics.compute_hourly_latency_quantiles(calls))
    assert list(hourly_row.values()) == [MONDAY, 5, 0.01, 10, 10]


def test_sliding_window_end_is_exclusive(spark):
    calls = from_records(
        spark, [make_call(1, 20, route=None, status_code=404)], CALL_TYPES
    )
    windows = call_metrics.compute_request_rates(calls, step_seconds=20)
    rates = collect_tuples(windows, "window_end", "route", "status_class", "per_second")
    assert rates == [
        (MONDAY + timedelta(seconds=end), "none", "4xx", 1 / 60) for end in (40, 60, 80)
    ]
