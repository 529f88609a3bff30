"""Run one of the corpus reports from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from staycast.llm import reports
from staycast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staycast.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(reports, inspect.isfunction):
        if report.__module__ == reports.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(report))
            subparser.set_defaults(report=report)
            subparser.add_argument(
                "--data", required=True, help="the folder of the input tables"
            )
            subparser.add_argument(
                "--result",
                help="a new folder for the result as Parquet; default: print some rows",
            )
    args = parser.parse_args(argv)
    result_df = args.report(
        build_session(f"staycast-{args.report.__name__}", args.master), args.data
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
