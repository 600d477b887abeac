"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from jointstats.catalog import all_jobs
from jointstats.plans.agreement import TRAINING, Cohort
from jointstats.plans.parties import Locations
from jointstats.plans.registry import SECRETS
from jointstats.session import build_session
from jointstats.sharing.egress import export
from jointstats.sharing.policy import PolicyViolation
from jointstats.sources.dataset import Dataset
from jointstats.sources.formats import FILE_FORMATS

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Cohort: Cohort.parse,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show or save its result."""
    jobs = all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = _keyword_parameters(job)
    options = {name: value for name, value in vars(args).items() if name in parameters}
    if getattr(args, "secrets", None):
        secrets = tomllib.loads(args.secrets.read_text("utf-8"))
        required_secrets = [name for name in SECRETS if name in parameters]
        if missing := [name for name in required_secrets if name not in secrets]:
            parser.error(f"{args.secrets} must define {', '.join(missing)}")
        options |= {name: secrets[name] for name in required_secrets}

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"jointstats {args.job}")
    try:
        result = job(spark, _locations_from_args(args), **options)
        if args.save_to:
            dataset = Dataset(spark, args.save_to)
            export(result, dataset, args.job, args.format)
            print(dataset.location(args.job))
        else:
            result.show(args.show, truncate=60)
    except PolicyViolation as violation:
        raise SystemExit(f"refused: {violation}") from violation


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jointstats", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        _add_location_options(command)
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--save-to", metavar="DIR", help="save the result, if its rules allow"
        )
        command.add_argument("--format", choices=list(FILE_FORMATS), default="parquet")
        _add_job_options(command, job)
    return parser


def _add_location_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("data_dir", help="folder of the tables, or catalog:<database>")
    command.add_argument("--merchant-tables", metavar="DIR", help="if not in data_dir")
    command.add_argument("--provider-tables", metavar="DIR", help="if not in data_dir")
    command.add_argument(
        "--listings", metavar="DIR", help="exchange whose rules govern the views"
    )
    command.add_argument(
        "--read-cohort", type=Cohort.parse, default=TRAINING, metavar="NAME"
    )


def _locations_from_args(args: argparse.Namespace) -> Locations:
    party_dirs = (
        path or args.data_dir for path in (args.merchant_tables, args.provider_tables)
    )
    return Locations(*party_dirs, args.data_dir, args.listings, args.read_cohort)


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = _keyword_parameters(job)
    hints = typing.get_type_hints(job)
    if required_secrets := [name for name in SECRETS if name in parameters]:
        # Never accept secrets as CLI arguments: they are visible to other users and end up in logs.
        help_text = f"TOML file with {', '.join(required_secrets)}; default: the JOINTSTATS_ variables"
        command.add_argument("--secrets", type=Path, help=help_text)
    for name, parameter in parameters.items():
        if name in SECRETS:
            continue
        flag = f"--{name.replace('_', '-')}"
        hint = hints[name]
        is_list = typing.get_origin(hint) is Sequence
        default_text = (
            " ".join(map(str, parameter.default)) if is_list else parameter.default
        )
        kwargs = {"default": parameter.default, "help": f"default: {default_text}"}
        item_type = next(iter(typing.get_args(hint)), hint)
        if item_type is bool:
            command.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif item_type in _CONVERTERS:
            nargs = "+" if is_list else None
            command.add_argument(
                flag, type=_CONVERTERS[item_type], nargs=nargs, **kwargs
            )


def _keyword_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters.items()
    return {
        name: param for name, param in parameters if param.kind is param.KEYWORD_ONLY
    }
