"""Command-line job: the subtotal report from delivered CSV files.

    python -m ledgerloom.cli --invoices IN/invoices/ --tiers IN/tiers/ \\
        --output OUT/ [--levels all|requested|subtotals|by_tier|cube]
        [--single-file] [--no-zero-fill] [--strict-lookup] [--drop-null-keys]

or, on a cluster, ``spark-submit --py-files ledgerloom.zip ledgerloom/cli.py``
with the same arguments.

Input folders (or globs) hold CSV files with a header line naming the
columns in any order. Rejected records go to OUT/quarantine, the report (six
columns, header line, part files) to OUT/report; with --single-file it is one
ordered file, OUT/report/report.csv.
"""

from __future__ import annotations

import argparse
import logging

from ledgerloom.operators.subtotals import PRESETS, resolve_levels
from ledgerloom.plans.landing_jobs import run_file_report
from ledgerloom.session import build_session


def _levels(text: str):
    """A preset name, or comma-separated level ids (bitmask of rolled-up keys)."""
    if text in PRESETS:
        return text
    try:
        return resolve_levels(int(part) for part in text.split(","))
    except ValueError as err:
        raise argparse.ArgumentTypeError(f"not a preset or a list of level ids 0-7: {text}") from err


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--invoices", required=True, help="folder or glob of invoice CSV files")
    parser.add_argument("--tiers", required=True, help="folder or glob of tier CSV files")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument(
        "--levels",
        default="all",
        type=_levels,
        help=f"a preset ({', '.join(sorted(PRESETS))}) or level ids such as 0,3,7",
    )
    parser.add_argument("--single-file", action="store_true", help="write the report as one file in presentation order")
    parser.add_argument("--no-zero-fill", action="store_true", help="leave a sum with no contributing row empty")
    parser.add_argument("--strict-lookup", action="store_true", help="fail when a counterparty lacks a single tier")
    parser.add_argument("--drop-null-keys", action="store_true", help="leave out rows without entity or counterparty")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    run_file_report(
        spark,
        args.invoices,
        args.tiers,
        args.output,
        args.levels,
        args.single_file,
        fill=not args.no_zero_fill,
        strict_lookup=args.strict_lookup,
        drop_null_keys=args.drop_null_keys,
    )
    logging.getLogger(__name__).info("wrote %s/report", args.output)


if __name__ == "__main__":
    main()
