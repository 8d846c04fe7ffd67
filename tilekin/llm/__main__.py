"""Run one corpus job on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from tilekin.llm import jobs
from tilekin.session import build_session
from tilekin.sources.outputs import publish

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its output to the `result` table."""
    parser = argparse.ArgumentParser(prog="python -m tilekin.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("data", help="the data folder")
        subparser.add_argument(
            "output", help="the folder for the job's tables and its result"
        )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    options = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    result = job(build_session(f"tilekin {args.job}", args.data), args.data, **options)
    print(
        f"wrote {publish(result, f'{args.output}/result').count()} rows to {args.output}/result"
    )


if __name__ == "__main__":
    main()
