"""Command-line interface: `python -m tallyforge DOMAIN JOB --data-dir FOLDER`.

Each job's options are generated from its function signature, and its help text from the function's docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallyforge import streaming
from tallyforge.plans import contact, credit, intake, people, sales, waste
from tallyforge.session import build_session

DOMAINS = {
    "intake": intake,
    "sales": sales,
    "credit": credit,
    "people": people,
    "contact": contact,
    "waste": waste,
    "streaming": streaming,
}
MAX_DISPLAY_ROWS = 20


def get_domain_jobs(domain: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a domain's jobs, keyed by CLI command name."""
    return {name.replace("_", "-"): getattr(domain, name) for name in domain.__all__}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help="required" if required else f"default: {parameter.default}",
    )


def build_parser(
    domains: Mapping[str, ModuleType] = DOMAINS,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each domain and job."""
    parser = argparse.ArgumentParser(
        prog="tallyforge", description="Run one job on Spark."
    )
    domain_parsers = parser.add_subparsers(required=True, metavar="DOMAIN")
    for domain_name, domain in domains.items():
        jobs = domain_parsers.add_parser(
            domain_name, help=domain.__doc__
        ).add_subparsers(required=True, metavar="JOB")
        for name, job in get_domain_jobs(domain).items():
            description = inspect.getdoc(job)
            summary = description.partition("\n")[0].replace("%", "%%")
            job_parser = jobs.add_parser(name, help=summary, description=description)
            job_parser.set_defaults(job=job)
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                _add_option(job_parser, parameter)
            job_parser.add_argument(
                "--output",
                help="a new folder for the result as Parquet; default: show its start",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, domains: Mapping[str, ModuleType] = DOMAINS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(domains).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS)
