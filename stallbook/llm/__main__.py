"""Run one of the corpus reports over a folder of tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from stallbook.llm.queries import REPORTS
from stallbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the report as Parquet, or show its first rows."""
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(prog="python -m stallbook.llm", description=__doc__)
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of %(choices)s"
    )
    parser.add_argument(
        "tables", help="folder of the documents, the benchmark and the labels"
    )
    parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    args = parser.parse_args(argv)
    result_df = reports[args.report](build_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
