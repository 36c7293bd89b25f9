"""Command-line interface: `python -m gustline JOB --data DIR [--out DIR] [--settings FILE]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from gustline.catalog import discover_jobs
from gustline.errors import GustlineError
from gustline.plans.policy import log
from gustline.plans.workflow import STAGES
from gustline.session import build_session
from gustline.settings import DEFAULTS, load_settings
from gustline.sources.store import Output


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gustline", description="Wind-farm data jobs on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        command.add_argument(
            "--out", help="folder for tables, reports and the job's result"
        )
        command.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        if "settings" in job_params:
            command.add_argument("--settings", help="JSON or YAML file with settings")
            command.add_argument(
                "--strict", action="store_true", help="fail on bad data"
            )
        if "until" in job_params:
            stage_names = [stage.name for stage in STAGES]
            command.add_argument(
                "--until", choices=stage_names, help="last stage to run"
            )
        if "version_no" in job_params:
            command.add_argument("--version-no", type=int, help="version to serve")
    return parser


def run(args: dict) -> None:
    job = discover_jobs()[args["job"]]
    settings = load_settings(args["settings"]) if args.get("settings") else DEFAULTS
    if args.get("strict"):
        settings = replace(settings, strict=True)
    options = args | {"out_dir": args["out"], "settings": settings}
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: options[name] for name in job_params if options.get(name) is not None
    }

    spark = build_session(args["master"])
    result = job(spark, args["data"], **job_kwargs)
    if args["out"]:
        result = Output(spark, args["out"]).publish(f"results/{args['job']}", result)
    result.show(args["show"])


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if its settings or data are invalid."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        run(vars(build_parser().parse_args(argv)))
    except GustlineError as error:
        log.error("%s", error)
        return 1
    return 0
