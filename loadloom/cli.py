"""Run a job from the command line: ``python -m loadloom <job> --option value ...``.

Each job's options are generated from its function signature, and its help text from the docstring.
``@<file>`` reads additional arguments from a file, and ``query <name>`` runs a predefined query.
"""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadloom.plans import (
    evaluate,
    incremental,
    lifecycle,
    prepare,
    score,
    train,
    upload_events,
)
from loadloom.queries.catalog import QUERIES
from loadloom.session import build_session
from loadloom.sources.layout import Layout
from loadloom.sources.tables import write_table
from loadloom.streaming import monitoring, scoring, sessions
from loadloom.streaming.runner import Pace

JOBS = (
    prepare.ingest_exports,
    prepare.clean_table,
    prepare.feature_table,
    prepare.sessions_to_features,
    prepare.exports_to_features,
    prepare.publish_processed,
    prepare.publish_by_month,
    prepare.export_holdout,
    prepare.export_series_holdouts,
    incremental.merge_delivery,
    incremental.refresh_features,
    train.train_model,
    train.train_pooled_model,
    train.train_station_models,
    train.train_and_promote,
    evaluate.evaluate_latest_models,
    evaluate.evaluate_models,
    evaluate.write_plot_tables,
    evaluate.rank_models,
    evaluate.promote_best_model,
    evaluate.evaluate_and_promote,
    score.score_uploads,
    upload_events.score_upload_events,
    lifecycle.promote_arrivals,
    lifecycle.replay_promotions,
    lifecycle.retrain_on_degradation,
    lifecycle.served_forecast_errors,
    score.validate_requests,
    score.score_requests,
    score.forecast_next_hour,
    score.forecast_hours_ahead,
    sessions.ingest_arriving_exports,
    sessions.track_hourly_demand,
    scoring.answer_arriving_requests,
    scoring.score_arriving_uploads,
    monitoring.track_prediction_counts,
    monitoring.track_latency,
    monitoring.track_request_rates,
    monitoring.track_route_traffic,
)

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Layout: {"type": Layout.under, "metavar": "PROJECT_ROOT"},
}


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        """Split a line of an argument file using shell syntax."""
        return shlex.split(arg_line, comments=True)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one per predefined query under ``query``."""
    parser = _Parser(
        "loadloom",
        description="Jobs for charging sessions and their demand.",
        fromfile_prefix_chars="@",
    )
    job_subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        _add_command(job_subparsers.add_parser, job)
    query_parser = job_subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for query in QUERIES.values():
        _add_command(query_subparsers.add_parser, query).add_argument(
            "--save-to", help="write the whole result as Parquet"
        )
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], job: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(job)
    command = add_parser(
        job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
    )
    command.set_defaults(job=job)
    _spark, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.annotation is Pace:
            command.add_argument(
                "--interval",
                help="keep running, such as '30 seconds'; default: stop when caught up",
            )
            command.add_argument("--files-per-batch", type=int)
            command.add_argument("--state-partitions", type=int)
            continue
        required = parameter.default is parameter.empty
        kwargs = (
            {"required": True}
            if required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        command.add_argument(
            "--" + parameter.name.replace("_", "-"),
            **kwargs,
            **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )
    return command


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result. Any failure exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to", None)
    if "interval" in options:
        options["pace"] = Pace(
            *(
                options.pop(name)
                for name in ("interval", "files_per_batch", "state_partitions")
            )
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadloom").setLevel(logging.INFO)

    result = job(build_session(f"loadloom {job.__name__}"), **options)

    for output in (
        result if isinstance(result, tuple | score.ScoredUploads) else [result]
    ):
        if isinstance(output, StreamingQuery):
            output.awaitTermination()
        elif isinstance(output, DataFrame):
            (write_table(output, save_to) if save_to else output).show()
