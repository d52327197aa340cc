"""Test partitioned writes with one directory per partition value."""

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem

from loadloom.sources import small_folders
from tests.support import collect_dicts, setting, collect_tuples


@pytest.fixture
def table(spark):
    return spark.range(50, numPartitions=1).selectExpr(
        "id",
        "concat('n-', id % 3) AS upload",
        "if(id % 2 = 0, NULL, id / 4) AS `kWh.total`",
        "timestamp_seconds(id * 86400 * 9) AS instant",
        "timestamp_ntz'2024-03-31 02:30:00' AS wall_clock",
        "cast(id / 8 AS decimal(9, 3)) AS price",
        "named_struct('tags', array('å', NULL), 'sizes', map('a', id), 'on', date'2024-01-01') AS details",
    )


def test_arrow_writes_one_file_per_partition_value_across_batches(
    spark, tmp_path, table
):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        written_df = small_folders.write_and_read_folders(
            table, str(tmp_path / "på tur/run=1"), "upload"
        )
    assert collect_dicts(written_df, "id") == collect_dicts(table.drop("upload"), "id")
    paths = sorted(path for path in tmp_path.rglob("*") if path.is_file())
    assert [path.parent.name for path in paths] == [
        "upload=n-0",
        "upload=n-1",
        "upload=n-2",
    ]
    assert [pq.read_metadata(path).num_rows for path in paths] == [17, 17, 16]
    assert all("arrow" in pq.read_metadata(path).created_by for path in paths)


def test_task_retries_and_reruns_do_not_duplicate_rows(spark, tmp_path, table):
    output_path = str(tmp_path / "out")
    for _ in range(2):
        small_folders._write_in_tasks(table, "upload", LocalFileSystem(), output_path)
    assert spark.read.parquet(output_path).count() == 50
    assert collect_tuples(
        small_folders.write_and_read_folders(
            table.filter("id = 4"), output_path, "upload"
        ),
        "id",
    ) == [(4,)]


def test_falls_back_to_spark_when_arrow_does_not_support_filesystem(
    tmp_path, table, monkeypatch
):
    monkeypatch.setattr(
        small_folders, "arrow_uri", lambda spark, location: f"unknown://{location}"
    )
    written_df = small_folders.write_and_read_folders(
        table, str(tmp_path / "out"), "upload"
    )
    assert collect_dicts(written_df, "id") == collect_dicts(table.drop("upload"), "id")
