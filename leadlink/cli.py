"""CLI entry point: ``python -m leadlink <job> <data_dir> [options]``. Options map to the job's keyword arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from leadlink.plans import (
    audits,
    candidates,
    crm_index,
    diagnostics,
    evaluation,
    inputs,
    locations,
    model_versions,
    names,
    prediction,
    profiling,
    publishing,
    releases,
    retraining,
    runs,
    similarity,
    stored_runs,
    text,
    training,
    triage,
)
from leadlink.session import build_session
from leadlink.settings import CandidateRules
from leadlink.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOB_MODULES = (
    runs,
    stored_runs,
    retraining,
    model_versions,
    releases,
    crm_index,
    triage,
    inputs,
    candidates,
    prediction,
    publishing,
    names,
    audits,
    locations,
    diagnostics,
    evaluation,
    training,
    text,
    similarity,
    profiling,
    streaming,
)
# Wrapper jobs forward their options to the module's general job, except for the options they set themselves.
_GENERAL_JOBS = {
    runs: (runs.match_run, {"run_type"}),
    inputs: (inputs.build_input, {"side", "delta"}),
    candidates: (candidates.generate_candidates, {"stages"}),
    prediction: (prediction.predict_matches, {"model_version"}),
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``JOB_MODULES`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadlink", description="Match outside leads to CRM records."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="else print this many rows",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, data_dir, save_path, num_rows = (
        options.pop(name) for name in ("job", "data_dir", "save", "show")
    )
    if (
        "output_dir" in options
        and "run_date" in _get_job_options(job)
        and "run_date" not in options
    ):
        parser.error(
            "--output-dir needs --run-date here, since a run with an earlier run's date counts as its repeat"
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("leadlink").setLevel(logging.INFO)
    result_df = job(build_session(), data_dir, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    excluded = set()
    if "options" in inspect.signature(job).parameters:
        job, excluded = _GENERAL_JOBS[inspect.getmodule(job)]
    parameters = inspect.signature(job, eval_str=True).parameters.items()
    return {
        name: param
        for name, param in parameters
        if param.kind is param.KEYWORD_ONLY and name not in excluded
    }


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, param in _get_job_options(job).items():
        required = param.default is param.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or param.default is None
                else f"default: {param.default}"
            ),
            **_argparse_kwargs(param.annotation),
        )


def _argparse_kwargs(type_hint) -> dict:
    """Return the ``add_argument`` kwargs that parse a command-line value as the annotated type."""
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if origin in (types.UnionType, typing.Union):
        return _argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", "type": type_args[0]}
    if origin is Mapping:
        return {
            "metavar": "KEY=VALUE,...",
            "type": lambda given: _parse_key_value_pairs(given, type_args[1]),
        }
    if type_hint is CandidateRules:
        return {
            "metavar": "KEY=VALUE,...",
            "type": lambda given: CandidateRules(
                **_parse_key_value_pairs(given, float)
            ),
        }
    if type_hint is date:
        return {"metavar": "YYYY-MM-DD", "type": date.fromisoformat}
    return {"action": "store_true"} if type_hint is bool else {"type": type_hint}


def _parse_key_value_pairs(given: str, value_type: type) -> dict:
    """Parse ``KEY=VALUE,...`` into a dict. Only commas before ``KEY=`` are delimiters, so values may contain commas."""
    pairs = (pair.split("=", 1) for pair in re.split(r",(?=[\w-]+=)", given))
    return {key: value_type(value) for key, value in pairs}
