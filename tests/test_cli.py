import pytest

from loadloom import cli
from loadloom.plans.incremental import hourly_table
from loadloom.schema import SESSION_TYPES
from loadloom.sources.layout import Layout
from loadloom.sources.registry import load_production_model
from tests.support import random_sessions, write_parquet_file


@pytest.fixture
def sessions(spark, tmp_path):
    return write_parquet_file(
        spark, tmp_path / "sessions.parquet", random_sessions(300), SESSION_TYPES
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_batch_job_runs_with_typed_options(spark, tmp_path, sessions, capsys):
    cli.main(
        f"train-and-promote --raw-table {sessions} --layout {tmp_path} --families lr --holdout-size 20".split()
    )
    layout = Layout.under(str(tmp_path))
    assert load_production_model(spark, layout.registry, layout.models).name.startswith(
        "lr_model_"
    )
    assert "promoted" in capsys.readouterr().out


def test_streaming_job_processes_all_available_data(spark, layout, sessions):
    options = f"--session-folder {sessions} --table {layout.hourly} --checkpoint {layout.checkpoints}"
    cli.main(["track-hourly-demand", *options.split(), "--state-partitions", "2"])
    assert hourly_table(spark, layout.hourly).read().count() > 250


def test_query_reads_arguments_from_file_and_saves_result(spark, tmp_path, data_dir):
    args_file = tmp_path / "sample.args"
    args_file.write_text(
        f"query sample-sessions  # a comment\n--data-dir '{data_dir}'\n--size 30\n"
    )
    cli.main([f"@{args_file}", "--save-to", str(tmp_path / "sample")])
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 30
