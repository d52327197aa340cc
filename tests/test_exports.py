"""Tests for ingesting and merging CSV exports. All malformed lines and headers are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id

from loadloom.errors import JobError
from loadloom.operators import exports, joins
from loadloom.operators.features import build_features
from loadloom.plans import incremental, prepare
from loadloom.sources import files
from loadloom.sources.exports import (
    classify_export_lines,
    describe_splits,
    read_export_text,
)
from loadloom.sources.layout import Layout
from loadloom.sources.period_table import PeriodTable
from loadloom.sources.tables import from_records, write_table
from tests.support import (
    assert_same_rows,
    at_hour,
    physical_plan,
    collect_dicts,
    setting,
    collect_tuples,
    write_export,
)

HEADER = "Session_ID;Start_plugin;End_plugout;El_kWh"


def make_export_line(session_id, hour, energy):
    return f"{session_id};{at_hour(hour):%d.%m.%Y %H:%M};NA;{energy}"


def read_classified_lines(spark, folder):
    return classify_export_lines(read_export_text(spark, str(folder)), str(folder))


def collect_numbered_lines(spark, folder):
    return collect_tuples(
        read_classified_lines(spark, folder), "file_name", "line_no", "line_text"
    )


@pytest.fixture
def export_folder(tmp_path):
    folder = tmp_path / "exports"
    write_export(
        folder / "a.csv",
        HEADER,
        "1;02.01.2024 10:00;02.01.2024 11:30:15;4,5",
        "",
        "2;31.02.2024 10:00",
        "3,5;null;soon;much",
        "4;;;1;extra",
        '5;"never closed;;1',
    )
    nonstandard_header = '\ufeffREMARK;End Plugout;Tariff;"Start Plugin";session id\r'
    write_export(folder / "b på+1%.csv", nonstandard_header, '" a;""b"" ";;x;;6\r')
    write_export(
        folder / "no_end.csv", "Session_ID;Start_plugin", "7;02.01.2024 10:00", ""
    )
    write_export(folder / "twice.csv", HEADER + ";EL KWH", "8;;;1;2")
    write_export(folder / "header_only.csv", HEADER)
    return folder


@pytest.mark.parametrize(
    "broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1], ids=["broadcast", "salted"]
)
def test_every_line_is_loaded_skipped_or_quarantined(
    spark, export_folder, layout, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    ingested_df = prepare.ingest_exports(
        spark, str(export_folder), layout.ingest, layout.quarantine, layout.published
    )
    assert collect_tuples(
        ingested_df,
        "file_name",
        "session_id",
        "start_plugin",
        "end_plugout",
        "el_kwh",
        "remark",
    ) == [
        ("a.csv", None, None, None, None, None),
        (
            "a.csv",
            1,
            datetime(2024, 1, 2, 10),
            datetime(2024, 1, 2, 11, 30, 15),
            4.5,
            None,
        ),
        ("a.csv", 2, None, None, None, None),
        ("b på+1%.csv", 6, None, None, None, ' a;"b" '),
    ]
    assert collect_tuples(
        spark.read.parquet(layout.quarantine), "file_name", "line_no", "reason"
    ) == [
        ("a.csv", 6, "too_many_fields"),
        ("a.csv", 7, "unclosed_quote"),
        ("no_end.csv", 2, "bad_header"),
        ("twice.csv", 2, "bad_header"),
    ]
    assert all("/parquets/" in path for path in ingested_df.inputFiles())
    assert_same_rows(spark.read.parquet(layout.ingest).toArrow(), ingested_df.toArrow())


def test_audit_accounts_for_every_line(spark, export_folder):
    audit_df = exports.audit_files(read_classified_lines(spark, export_folder))
    assert collect_tuples(audit_df, *audit_df.columns) == [
        ("a.csv", 6, 1, 2, 3, 1, 2, 2),
        ("b på+1%.csv", 1, 0, 0, 1, 0, 0, 0),
        ("header_only.csv", 0, 0, 0, 0, 0, 0, 0),
        ("no_end.csv", 2, 1, 1, 0, 0, 0, 0),
        ("twice.csv", 1, 0, 1, 0, 0, 0, 0),
    ]


def test_ingest_avoids_sort_and_shuffle_and_splits_each_line_once(spark, export_folder):
    text_df = read_export_text(spark, str(export_folder)).withColumn(
        "position", monotonically_increasing_id()
    )
    assert "SortAggregate" not in physical_plan(describe_splits(text_df, 0))
    lines_df = read_classified_lines(spark, export_folder)
    loaded_plan = physical_plan(exports.parse_loaded_sessions(lines_df))
    rejected_plan = physical_plan(exports.get_rejected_lines(lines_df))
    assert "Sort" not in loaded_plan and "hashpartitioning" not in loaded_plan
    assert (
        sum("split(line_text" in operator for operator in loaded_plan.splitlines()) == 1
    )
    assert "split(" not in rejected_plan


def test_only_first_line_is_header_and_hidden_files_are_logged(spark, tmp_path, caplog):
    write_export(
        tmp_path / "again.csv", HEADER, make_export_line(1, 0, 1), HEADER, "2;;;plugout"
    )
    write_export(tmp_path / "late.csv", "", HEADER, make_export_line(3, 0, 1))
    write_export(tmp_path / "_draft.csv", HEADER)
    statuses = [
        status
        for *_, status in collect_tuples(
            read_classified_lines(spark, tmp_path), "file_name", "line_no", "status"
        )
    ]
    assert statuses == [
        "header",
        "loaded",
        "loaded",
        "loaded",
        "header",
        "bad_header",
        "bad_header",
    ]
    assert "_draft.csv is not read" in caplog.text
    assert collect_numbered_lines(spark, tmp_path / "late.csv")[0] == (
        "late.csv",
        1,
        "",
    )


@pytest.mark.parametrize(
    "stopped_table", ["quarantine", "ingest", "clean", "features", "features.parquet"]
)
def test_pipeline_rerun_recovers_from_partial_write_in_any_stage(
    spark, tmp_path, monkeypatch, stopped_table
):
    folder = str(tmp_path / "exports")
    layout = Layout.under(str(tmp_path))
    write_export(
        tmp_path / "exports/a.csv",
        HEADER,
        *(make_export_line(hour, hour, hour % 7) for hour in range(200)),
        ";;;;",
    )

    def fail_after_partial_write(df, location):
        written_df = write_table(
            df.limit(1) if location.endswith(f"/{stopped_table}") else df, location
        )
        if location.endswith(f"/{stopped_table}"):
            raise InterruptedError
        return written_df

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(prepare, "write_table", fail_after_partial_write)
        prepare.exports_to_features(spark, folder, layout)
    published_df = prepare.exports_to_features(spark, folder, layout)
    assert collect_tuples(published_df, "hour", "total_kwh", "lag_1") == [
        (at_hour(n), n % 7, (n - 1) % 7) for n in range(168, 200)
    ]
    output_locations = (layout.quarantine, layout.ingest, layout.clean, layout.features)
    assert [spark.read.parquet(location).count() for location in output_locations] == [
        1,
        200,
        200,
        32,
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    row_counts = {"big.csv": 900, "s.csv": 3}
    contents = {
        name: [HEADER, *(make_export_line(n, n, 1) for n in range(count))]
        for name, count in row_counts.items()
    }
    for name, lines in contents.items():
        write_export(tmp_path / name, *lines)
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "3000"),
        setting(spark, "spark.sql.files.openCostInBytes", "0"),
    ):
        assert read_export_text(spark, str(tmp_path)).rdd.getNumPartitions() > 5
        actual = collect_numbered_lines(spark, tmp_path)
    assert actual == [
        (name, line_no, text)
        for name, lines in contents.items()
        for line_no, text in enumerate(lines, 1)
    ]


def test_multipart_export_is_read_as_single_file(spark, tmp_path):
    write_export(
        tmp_path / "export=%C3%A5+b.csv/lines_before=0/first.csv",
        HEADER,
        "two",
        "three",
    )
    write_export(
        tmp_path / "export=%C3%A5+b.csv/lines_before=2/second.csv", HEADER, "four"
    )
    expected = [
        ("å b.csv", line_no, text)
        for line_no, text in enumerate([HEADER, "two", "three", "four"], 1)
    ]
    assert sorted(set(collect_numbered_lines(spark, tmp_path))) == expected


def test_merge_keeps_latest_record_regardless_of_delivery_order(
    spark, tmp_path, layout
):
    older = write_export(
        tmp_path / "01.csv",
        HEADER,
        make_export_line(1, 0, 1),
        make_export_line(2, 1, 2),
        make_export_line(2, 1, 3),
        make_export_line("x", 2, 4),
    )
    newer = write_export(
        tmp_path / "02.csv",
        HEADER,
        make_export_line(1, 1000, "NA"),
        "3;;;5",
        "too;many;fields;in;here",
    )
    for index, deliveries in enumerate([(older, newer, older), (newer, older)]):
        table_path = f"{layout.sessions}{index}"
        for delivery in deliveries:
            merged_df = incremental.merge_delivery(
                spark, str(tmp_path), [delivery], table_path, layout.quarantine
            )
        assert collect_tuples(
            merged_df, "session_id", "start_plugin", "el_kwh", "file_name", "line_no"
        ) == [
            (1, at_hour(1000), None, "02.csv", 2),
            (2, at_hour(1), 3, "01.csv", 4),
            (3, None, 5, "02.csv", 3),
        ]
    quarantined = collect_tuples(
        spark.read.parquet(layout.quarantine), "file_name", "line_no", "reason"
    )
    assert quarantined == [
        ("01.csv", 5, "no_session_id"),
        ("02.csv", 4, "too_many_fields"),
    ]


def test_merge_works_with_broadcast_joins_disabled(
    spark, tmp_path, layout, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    oldest = write_export(tmp_path / "01.csv", HEADER, make_export_line(1, 0, 1))
    middle = write_export(
        tmp_path / "02.csv",
        HEADER,
        make_export_line(1, 0, 2),
        make_export_line(2, 0, 2),
    )
    newest = write_export(
        tmp_path / "03.csv",
        HEADER,
        make_export_line(2, 0, 3),
        make_export_line(3, 0, 3),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for delivery in ([middle], [oldest, newest]):
            merged_df = incremental.merge_delivery(
                spark, str(tmp_path), delivery, layout.sessions, layout.quarantine
            )
    assert collect_tuples(merged_df, "session_id", "el_kwh") == [(1, 2), (2, 3), (3, 3)]


def test_delivery_without_valid_sessions_leaves_session_table_unchanged(
    spark, tmp_path, layout
):
    deliveries = [
        write_export(tmp_path / "01.csv"),
        write_export(tmp_path / "02.csv", HEADER, make_export_line("x", 0, 1)),
    ]
    for delivery in deliveries:
        assert incremental.refresh_features(
            spark, str(tmp_path), [delivery], layout
        ).isEmpty()
    assert incremental.session_table(spark, layout.sessions).versions() == {}


def test_same_named_files_in_different_folders_are_distinct_exports(
    spark, tmp_path, layout
):
    for year, energy in ((2023, 1), (2024, 2)):
        delivery = write_export(
            tmp_path / f"in/{year}/jan.csv",
            HEADER,
            make_export_line(1, 0, energy),
            make_export_line("x", 0, year),
        )
        merged_df = incremental.merge_delivery(
            spark, f"{tmp_path}/in", [delivery], layout.sessions, layout.quarantine
        )
    assert collect_tuples(merged_df, "el_kwh", "file_name") == [(2, "2024/jan.csv")]
    assert collect_tuples(spark.read.parquet(layout.quarantine), "file_name") == [
        ("2023/jan.csv",),
        ("2024/jan.csv",),
    ]
    with pytest.raises(JobError, match="not inside"):
        incremental.merge_delivery(
            spark, f"{tmp_path}/in/20", [delivery], layout.sessions, layout.quarantine
        )


def test_late_correction_rewrites_only_affected_partition(spark, tmp_path, layout):
    initial = write_export(
        tmp_path / "01.csv",
        HEADER,
        *(make_export_line(day, 24 * day, 1) for day in range(5)),
    )
    correction = write_export(tmp_path / "02.csv", HEADER, make_export_line(1, 24, 7))
    files_per_merge = [
        set(
            incremental.merge_delivery(
                spark, str(tmp_path), [path], layout.sessions, layout.quarantine
            ).inputFiles()
        )
        for path in (initial, correction, correction)
    ]
    (rewritten_file,) = files_per_merge[1] - files_per_merge[0]
    assert "/period=2024-01-02/" in rewritten_file
    assert files_per_merge[1] == files_per_merge[2]


def test_id_range_filter_excludes_gap_between_old_and_recent_ids(spark):
    delivered_df = (
        spark.range(99_990, 100_000).union(spark.range(7, 8)).toDF("session_id")
    )
    assert (
        spark.range(100_000)
        .toDF("session_id")
        .filter(incremental.build_id_range_filter(delivered_df))
        .count()
        == 11
    )


@pytest.mark.parametrize("stopped_table", ["sessions", "hourly"])
def test_rerun_completes_interrupted_refresh(
    spark, tmp_path, layout, monkeypatch, stopped_table
):
    baseline_lines = [
        make_export_line(hour, hour, hour % 7) for hour in range(230) if hour != 100
    ]
    initial = write_export(
        tmp_path / "01.csv", HEADER, *baseline_lines, make_export_line(900, 1500, 1)
    )
    correction = write_export(
        tmp_path / "02.csv",
        HEADER,
        make_export_line(900, 100, 8),
        make_export_line(200, 201, 9),
    )
    incremental.refresh_features(spark, str(tmp_path), [initial], layout)
    hourly = incremental.hourly_table(spark, layout.hourly)
    rows_before = collect_dicts(hourly.read(), "hour")
    original_write_text = files.write_text

    def fail_before_commit(session, location, text):
        if f"/{stopped_table}/" in location:
            raise InterruptedError
        original_write_text(session, location, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail_before_commit)
        incremental.refresh_features(spark, str(tmp_path), [correction], layout)
    assert collect_dicts(hourly.read(), "hour") == rows_before

    refreshed_df = incremental.refresh_features(
        spark, str(tmp_path), [correction], layout
    )
    assert collect_tuples(hourly.read(), "hour") == [
        (at_hour(hour),) for hour in range(230) if hour != 200
    ]
    full_rebuild_df = build_features(
        incremental.session_table(spark, layout.sessions).read()
    )
    assert_same_rows(refreshed_df.toArrow(), full_rebuild_df.toArrow())


def test_period_partition_can_be_cleared_and_repopulated(spark, tmp_path):
    types = {"day": "string", "key": "int", "value": "int"}
    table = PeriodTable(spark, str(tmp_path / "table"), types, col("day"))

    def make_df(*rows):
        return from_records(spark, [dict(zip(types, row)) for row in rows], types)

    assert table.read().isEmpty()
    table.upsert(make_df(("a", 1, 1), ("a", 2, 1), ("b", 3, 1)), ["key"])
    table.upsert(make_df(("a", 2, 2)), ["key"])
    table.upsert(make_df(), ["key"])
    assert collect_tuples(table.read(), *types) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 3, 1),
    ]
    table.replace(make_df(), ["a"])
    assert collect_tuples(table.read(), *types) == [("b", 3, 1)]
    table.upsert(make_df(("a", 4, 4)), ["key"])
    assert collect_tuples(table.read(), *types) == [("a", 4, 4), ("b", 3, 1)]
