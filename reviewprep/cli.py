"""Command-line interface for the missing-value report and preprocessing jobs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reviewprep.plans.folder_jobs import run_folder
from reviewprep.plans.steps import DEFAULTS, Settings
from reviewprep.schemas import SPLIT, SPLITS
from reviewprep.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewprep", description=__doc__)
    add = parser.add_argument
    add("--path-to-data", required=True, help="folder of CSV shards and JSON lookups")
    add(
        "--missing-val-report",
        action="store_true",
        help="print each split's missing values",
    )
    add("--preprocess", action="store_true", help="write each split's features as CSV")
    add(
        "--output",
        default="preprocessing_output",
        help="folder to replace (%(default)s)",
    )
    add(
        "--infer-schema",
        action="store_true",
        help="infer types, and cover every column",
    )
    add(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    add(
        "--cap-fraction",
        type=float,
        default=DEFAULTS.cap_fraction,
        help="percentile for lengths",
    )
    add("--max-symbol-runs", type=int, help="runs of symbols to delete per text (all)")
    add("--verbosity", action="store_true", help="log each step as it starts")
    return parser


def _print_report(report: DataFrame) -> None:
    keys = [
        name
        for name in ("kind", "column_name", "inferred_type")
        if name in report.columns
    ]
    pivoted_df = report.groupBy(keys).pivot(SPLIT, list(SPLITS)).sum("n_missing")
    print("Missing values")
    pivoted_df.orderBy(keys).show(report.count(), truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the jobs selected by the CLI flags. Exit with a one-line error on invalid input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.missing_val_report or args.preprocess):
        print("Nothing to do: pass --missing-val-report, --preprocess or both.")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewprep").setLevel(
        logging.INFO if args.verbosity else logging.WARNING
    )
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR")
    try:
        result = run_folder(
            spark,
            args.path_to_data,
            args.output,
            report=args.missing_val_report,
            preprocess=args.preprocess,
            deliver_report=_print_report,
            infer_schema=args.infer_schema,
            multi_line=args.multi_line,
            settings=Settings(args.cap_fraction, args.max_symbol_runs),
        )
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.preprocess:
        print(f"Features written to {args.output}")
    if args.preprocess and args.missing_val_report:
        result.reconcile().orderBy(SPLIT).show()
