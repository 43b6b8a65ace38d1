"""Run one job from the command line or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from waystation.plans import get_jobs
from waystation.session import cluster_session, local_session

# Maps a job parameter's type annotation to its argparse options.
_OPTION_TYPES = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "list[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "*", "type": int},
    "bool": {"action": "store_true"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="waystation", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables as <name>.parquet"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        _add_parameters(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, then save its result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = get_jobs()[options.pop("job")]
    cores = options.pop("local")
    output_path = options.pop("save")
    result = job(local_session(cores) if cores else cluster_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=f"default: {parameter.default}",
            **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
        )


if __name__ == "__main__":
    main()
