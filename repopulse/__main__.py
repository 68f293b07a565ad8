"""Command line: refresh the selected histories and write their reports.

    python -m repopulse --landing DIR --out DIR [-F] [-m] [-v] [-c] [-r] [-g] [-l]

With ``-F`` the selected histories are refreshed from the landed runs under
``--landing``; without it the reports are built from the histories already stored under
``<out>/histories``, or with ``--csv DIR`` from CSV histories in that folder. ``--tidy`` first
moves the stored histories to the repositories' current names. Each run writes its reports as JSON rows into a new folder
``<out>/reports/<UTC time stamp>``, so earlier reports are never replaced.
"""

from __future__ import annotations

import argparse
import datetime as dt

from repopulse.plans.exports import read_history_csv
from repopulse.plans.reporting import build_reports, refresh_histories, stored_histories, summary, write_reports
from repopulse.plans.tidying import tidy_stored_histories
from repopulse.schemas import HISTORY_FILES
from repopulse.session import build_session
from repopulse.sources import Landing

FLAGS = [
    ("commits", "-m", "commit history and distribution report"),
    ("views", "-v", "daily views"),
    ("clones", "-c", "cumulative clones"),
    ("referrers", "-r", "top traffic sources"),
    ("general", "-g", "issues, stars and pull requests (no report)"),
    ("labels", "-l", "issue labels and their treemap"),
]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="repopulse", description="Repository activity histories and reports")
    parser.add_argument("--landing", required=True, help="folder of landed tables (<name>.parquet)")
    parser.add_argument("--out", required=True, help="folder for histories and reports")
    parser.add_argument("--format", default="parquet", help="format of the landed tables: parquet or json")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--mode", default="bar", help="commit report: bar (stacked) or area (shares)")
    parser.add_argument("--fetch", "-F", action="store_true", help="refresh histories from the landed runs")
    parser.add_argument("--tidy", action="store_true", help="follow renames in the stored histories and archive repositories no longer selected")
    parser.add_argument("--csv", default=None, help="report from the CSV histories in this folder")
    for metric, short, text in FLAGS:
        parser.add_argument(f"--{metric}", short, action="store_true", help=text)
    args = parser.parse_args(argv)
    if args.csv and (args.fetch or args.tidy):
        parser.error("--csv only reports; it can't be used with --fetch or --tidy")

    metrics = [m for m, _, _ in FLAGS if getattr(args, m)]
    spark = build_session(args.master)
    root = args.out.rstrip("/")
    land = Landing(spark, args.landing, fmt=args.format)
    if args.fetch:
        refresh_histories(spark, land, f"{root}/histories", metrics)
    if args.tidy:
        tidy_stored_histories(spark, land, f"{root}/histories")
    if args.csv:
        histories = {m: read_history_csv(spark, f"{args.csv.rstrip('/')}/{HISTORY_FILES[m]}", m) for m in metrics}
    else:
        histories = stored_histories(spark, f"{root}/histories", metrics)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    written = write_reports(spark, build_reports(histories, args.mode), f"{root}/reports/{stamp}")
    summary(spark, written, "report").show(truncate=False)


if __name__ == "__main__":
    main()
