"""Command-line interface for running individual corpus jobs. See ``python -m jamhouse.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from jamhouse.llm import jobs
from jamhouse.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="jamhouse.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
