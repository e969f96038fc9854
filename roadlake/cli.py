"""The command line: list the jobs, run one, or prepare raw tables for them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from roadlake.feeds import FEEDS
from roadlake.operators.columns import ensure_columns
from roadlake.registry import get_all_jobs
from roadlake.session import build_session
from roadlake.sources.csv_tables import read_in_order
from roadlake.sources.lake import FILE_FORMATS
from roadlake.sources.synthetic import generate_traffic, generate_weather

_JOB_OPTION_NAMES = ("root", "file_format", "seed", "sql", "name")
_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadlake").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_command
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="new folder for the result, as Parquet; else it is shown"
    )
    run_parser.add_argument("--root", help="folder for the tables that the job stores")
    run_parser.add_argument(
        "--file-format", choices=FILE_FORMATS, help="format of the lake's tables"
    )
    run_parser.add_argument(
        "--seed", type=int, help="seed of a job that draws at random"
    )
    run_parser.add_argument(
        "--sql", help="query on {traffic} and {weather}, for jobs that run one"
    )
    run_parser.add_argument(
        "--name", help="name of the gold table that takes the query's result"
    )
    run_parser.set_defaults(command=_run_command)

    import_parser = subparsers.add_parser(
        "import", help="turn CSV files into the raw table of a feed"
    )
    import_parser.add_argument("feed", choices=_FEEDS_BY_NAME)
    import_parser.add_argument(
        "csv_path", help="a file, or a folder of files with one common header"
    )
    import_parser.add_argument("data_dir")
    import_parser.add_argument(
        "--multi-line", action="store_true", help="values may hold line feeds"
    )
    import_parser.set_defaults(command=_import_command)

    generate_parser = subparsers.add_parser(
        "generate", help="write dirty test feeds into a folder"
    )
    generate_parser.add_argument("data_dir")
    generate_parser.add_argument("--rows", type=int, default=5000, help="rows per feed")
    generate_parser.add_argument("--city", default="London")
    generate_parser.add_argument("--seed", type=int, default=0)
    generate_parser.set_defaults(command=_generate_command)
    return parser


def _list_command(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in get_all_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:30}{summary}\n" for name, summary in summaries.items())
    )


def _run_command(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    job_kwargs = {
        name: value
        for name in _JOB_OPTION_NAMES
        if (value := getattr(options, name)) is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} does not take --{min(unsupported).replace('_', '-')}"
        )
    result_df = job(build_session(), options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _import_command(options: argparse.Namespace) -> None:
    feed = _FEEDS_BY_NAME[options.feed]
    raw_df = read_in_order(build_session(), options.csv_path, options.multi_line)
    # Keep values as strings: cleaning validates ids and detects duplicates on the raw values.
    ensure_columns(raw_df, feed.schema).write.parquet(
        f"{options.data_dir}/{feed.raw_table}.parquet"
    )


def _generate_command(options: argparse.Namespace) -> None:
    spark = build_session()
    for table, generate in (
        ("raw_traffic", generate_traffic),
        ("raw_weather", generate_weather),
    ):
        df = generate(spark, options.rows, options.city, options.seed)
        df.write.parquet(f"{options.data_dir}/{table}.parquet")
