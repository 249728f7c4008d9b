"""Command-line interface: list jobs, run a job, or run the production pipeline on a delivery directory."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from tastegrid.models.factorization import SVDPP, Factorization
from tastegrid.operators.split import TRAIN_SHARE
from tastegrid.plans import all_jobs, stages
from tastegrid.session import build_session
from tastegrid.sources.delivery import Delivery
from tastegrid.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastegrid", description="Rating analytics and recommendation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name every job and its purpose").set_defaults(
        command=_list
    )

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--work-dir",
        help="keep the job's outputs here, and its result under results/<job>",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        dest="settings",
    )
    run.set_defaults(command=_run)

    process = subparsers.add_parser(
        "process", help="go from a folder tree of CSV files to a model and its metrics"
    )
    process.add_argument("delivery_dir")
    process.add_argument("work_dir")
    process.add_argument(
        "--stage",
        choices=stages.STAGES,
        help="run only this stage, on what earlier ones stored",
    )
    process.add_argument("--train-share", type=float, default=TRAIN_SHARE)
    process.add_argument("--n-factors", type=int, default=SVDPP.n_factors)
    process.add_argument("--learning-rate", type=float, default=SVDPP.learning_rate)
    process.set_defaults(command=_run_stages)
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:<30} {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    settings = dict(arguments.settings)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(settings.keys() - set(job_params)):
        raise argparse.ArgumentTypeError(
            f"{arguments.job} takes the settings {job_params}, not {unknown}"
        )
    if "work_dir" in job_params:
        settings.setdefault("work_dir", arguments.work_dir)

    spark = build_session()
    result = job(spark, arguments.data_dir, **settings)
    if arguments.work_dir:
        result = (Workspace(spark, arguments.work_dir) / "results").store(
            arguments.job, result
        )
    result.show(truncate=40)


def _run_stages(arguments: argparse.Namespace) -> None:
    spark = build_session()
    delivery = Delivery(spark, arguments.delivery_dir)
    workspace = Workspace(spark, arguments.work_dir)
    settings = stages.RunSettings(
        arguments.train_share,
        Factorization(arguments.n_factors, arguments.learning_rate),
    )
    if arguments.stage:
        stages.STAGES[arguments.stage](delivery, workspace, settings)
    else:
        stages.run_all(delivery, workspace, settings).show()
