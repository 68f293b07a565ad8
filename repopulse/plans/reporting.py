"""Whole runs: refresh every history, then build and write the reports.

The reports feed the dashboard charts: commit distribution (stacked bars, or
relative shares in area mode), daily views, cumulative clones, top traffic sources and
the issue-label treemap. The general history has no report.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import audit, reports
from repopulse.operators.selection import select_repos
from repopulse.plans.exports import export_csv, read_history_csv, write_report
from repopulse.plans.histories import batches, refresh_dated, refresh_labels
from repopulse.plans.legacy import COUNT_METRICS, legacy_rows, parsed_histories
from repopulse.plans.store import DatedHistory, LabelsHistory, set_aside
from repopulse.schemas import METRIC_ORDER
from repopulse.session import job_dir, shared_dir, stored
from repopulse.sources import Landing, accepted_lines, history_rejects, parse_lines
from repopulse.sources.legacy_csv import COUNT_FIELDS

# Report name per history, and the columns each report needs.
REPORT_NAMES = {
    "commits": "commit_distribution",
    "views": "views",
    "clones": "clones",
    "referrers": "referrers",
    "labels": "labels_treemap",
}
REPORT_COLUMNS = {
    "commits": {"date", "repo", "commits"},
    "views": {"date", "repo", "views"},
    "clones": {"date", "repo", "clones"},
    "referrers": {"site", "views"},
    "labels": {"repo", "label"},
}

# Per report, the columns that give the item and the value of its long form.
REPORT_VALUES = {
    "commit_distribution": (None, "commits"),
    "views": (None, "views"),
    "clones": (None, "cum_clones"),
    "referrers": ("site", "views"),
    "labels_treemap": ("id", "count"),
}
REPORT_ROWS = "report STRING, date DATE, repo STRING, item STRING, value BIGINT"
HISTORY_ROWS = "history STRING, date DATE, repo STRING, item STRING, value BIGINT"

SUMMARY_SCHEMA = "item STRING, kind STRING, rows BIGINT"


def refresh_histories(
    spark: SparkSession,
    land: Landing,
    root: str,
    metrics: Iterable[str] = METRIC_ORDER,
    parallel: int = 3,
    fetched: dict[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Refresh the selected histories under ``root``; returns each one read back.

    The histories are independent, so up to ``parallel`` of them are refreshed at once:
    Spark runs jobs submitted from several threads side by side, which keeps the cluster
    busy while one job waits on a small stage. ``fetched`` has each metric's batch rows, if
    they are at hand.
    """

    def refresh(metric: str) -> DataFrame:
        rows = fetched[metric] if fetched else None
        if metric == "labels":
            return refresh_labels(spark, land, f"{root}/labels", rows).read()
        return refresh_dated(spark, land, metric, f"{root}/{metric}", fetched=rows).read()

    selected = list(metrics)
    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(refresh, selected))
    return dict(zip(selected, results))


def history_store(spark: SparkSession, root: str, metric: str) -> DatedHistory | LabelsHistory:
    """The store of one history under ``root``."""
    return LabelsHistory(spark, f"{root}/labels") if metric == "labels" else DatedHistory(spark, f"{root}/{metric}", metric)


def stored_histories(spark: SparkSession, root: str, metrics: Iterable[str] = METRIC_ORDER) -> dict[str, DataFrame]:
    """Read stored histories; a missing one is an empty typed table."""
    return {metric: history_store(spark, root, metric).read() for metric in metrics}


def build_reports(histories: dict[str, DataFrame], mode: str = "bar") -> dict[str, DataFrame]:
    """One report per history that has the columns its chart needs.

    ``mode="bar"`` gives stacked daily commit bars; any other mode gives each
    repository's percentage of the day, as the area chart does.
    """
    out = {}
    for metric, history in histories.items():
        if metric not in REPORT_NAMES or not REPORT_COLUMNS[metric].issubset(history.columns):
            continue
        if metric == "commits":
            totals = history.groupBy("date", "repo").agg(F.coalesce(F.sum("commits"), F.lit(0)).cast("bigint").alias("commits"))
            report = reports.commit_stack(totals) if mode == "bar" else reports.commit_share(totals)
        elif metric == "views":
            report = reports.views_series(history)
        elif metric == "clones":
            report = reports.cumulative_clones(history)
        elif metric == "referrers":
            report = reports.top_sites(reports.site_totals(history).fillna(0, "views"))
        else:
            report = reports.label_hierarchy(reports.label_counts(history))
        out[REPORT_NAMES[metric]] = report
    return out


def write_reports(spark: SparkSession, built: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each non-empty report as JSON under its name; returns those written, read back."""
    written = {}
    for name, report in built.items():
        if not report.isEmpty():
            write_report(report, f"{out_dir}/{name}")
            written[name] = spark.read.schema(report.schema).json(f"{out_dir}/{name}")
    return written


def _long_rows(table: DataFrame, kind: str, name: str, item: str | None, value: str) -> DataFrame:
    def column(wanted: str | None, ddl_type: str, alias: str) -> Column:
        found = F.col(wanted) if wanted in table.columns else F.lit(None)
        return found.cast(ddl_type).alias(alias)

    return table.select(
        F.lit(name).alias(kind),
        column("date", "date", "date"),
        column("repo", "string", "repo"),
        column(item, "string", "item"),
        column(value, "bigint", "value"),
    )


def report_rows(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table: ``report, date, repo, item, value``.

    The item is a site or a node of the label treemap, else null; clones are running totals.
    """
    out = spark.createDataFrame([], REPORT_ROWS)
    for name, report in written.items():
        out = out.unionByName(_long_rows(report, "report", name, *REPORT_VALUES[name]))
    return out


def history_rows(spark: SparkSession, histories: dict[str, DataFrame]) -> DataFrame:
    """All histories in one table: ``history, date, repo, item, value``.

    The item is a referring site, a label (its value is the issue's number) or the name of a
    general measure, which has a row each; commits, views and clones have none.
    """
    out = spark.createDataFrame([], HISTORY_ROWS)
    for metric, history in histories.items():
        item, value = {"referrers": ("site", "views"), "labels": ("label", "issue_nr")}.get(metric, (None, metric))
        if metric == "general":
            item, value = "item", "value"
            history = history.unpivot(["date", "repo"], COUNT_FIELDS["general"], item, value)
        out = out.unionByName(_long_rows(history, "history", metric, item, value))
    return out


def _union(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    out = spark.createDataFrame([], SUMMARY_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


def summary(spark: SparkSession, tables: dict[str, DataFrame], kind: str) -> DataFrame:
    """``item, kind, rows`` for each of the tables."""
    counts = [t.agg(F.count("*").alias("rows")).select(F.lit(n).alias("item"), F.lit(kind).alias("kind"), "rows") for n, t in tables.items()]
    return _union(spark, counts)


def refresh_all(spark: SparkSession, land: Landing, root: str, fetched: dict[str, DataFrame] | None = None) -> DataFrame:
    """Refresh all six histories under ``root``, set rejected payloads aside there, and
    return every history row in one table."""
    histories = refresh_histories(spark, land, root, fetched=fetched)
    audit.payload_rejects(
        land.commit_payloads, land.view_traffic, land.clone_traffic, land.referrer_responses
    ).write.mode("errorifexists").parquet(f"{root}/rejected_payloads")
    return history_rows(spark, histories)


def refresh_all_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh all six histories from every landed run; returns all their rows."""
    return refresh_all(spark, Landing(spark, base_dir), job_dir(spark, "histories"))


def histories_without_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All histories as they are without the runs' exclusion lists; ``hidden`` marks the rows
    that the lists keep out of the usual histories. Forks stay out.

    What a run fetched of a repository doesn't depend on the lists, so it is extracted once. Its
    rows are marked while they still lie by run and repository, which saves a shuffle.
    """
    land = Landing(spark, base_dir)
    everyone = land.with_tables(frames={"fetch_runs": land.fetch_runs.withColumn("excluded", F.lit(None).cast("array<string>"))})
    listed = select_repos(land.fetch_runs, land.repo_listings)
    listed = listed.select(F.col("run_id").alias("_run_id"), "repo", F.lit(True).alias("_listed"))
    fetched = {
        metric: stored(batches(everyone, metric).join(listed, ["_run_id", "repo"], "left"), f"fetched_{metric}")
        for metric in METRIC_ORDER
    }
    full = refresh_all(spark, everyone, job_dir(spark, "histories_unexcluded"), fetched)
    usual = refresh_all(spark, land, job_dir(spark, "histories"), {metric: rows.where("_listed") for metric, rows in fetched.items()})
    # Grouping takes two nulls as equal, which a join would not.
    both = full.withColumn("_usual", F.lit(False)).unionByName(usual.withColumn("_usual", F.lit(True)))
    found = both.groupBy(*full.columns).agg(F.bool_or("_usual").alias("_known"), F.bool_and("_usual").alias("_only_usual"))
    return found.where("not _only_usual").select(*full.columns, (~F.col("_known")).alias("hidden"))


def backfill_all_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start all six histories from the legacy CSV files, then fold every landed run on top.

    A run's row replaces the legacy row of its key. Legacy rows that no run touches stay.
    """
    land, root = Landing(spark, base_dir), job_dir(spark, "backfill")
    parsed = stored(parse_lines(land.history_csv_lines), "legacy_lines")
    for metric in METRIC_ORDER:
        rows = legacy_rows(parsed, metric)
        if metric in COUNT_METRICS:
            rows = rows.where(F.col(metric).isNotNull())
        history_store(spark, root, metric).write(rows)
    set_aside(history_rejects(parsed), f"{root}/legacy")
    return refresh_all(spark, land, root)


def report_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the histories into a store, then build every report from the stored
    tables; an empty history or one lacking its columns is skipped."""
    root = job_dir(spark, "histories")
    refresh_histories(spark, Landing(spark, base_dir), root)
    built = build_reports(stored_histories(spark, root))
    return report_rows(spark, write_reports(spark, built, f"{root}/reports"))


def report_csv_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build every report straight from legacy CSV histories, without a refresh.

    Repeated lines count as often as they stand there. Files and lines that can't be read are
    left out, and the others still give their reports.
    """
    parsed = parsed_histories(spark, base_dir, list(REPORT_NAMES))
    built = build_reports({metric: accepted_lines(parsed, metric) for metric in REPORT_NAMES})
    return report_rows(spark, write_reports(spark, built, f"{job_dir(spark, 'csv_histories')}/reports"))


def refresh_and_report(
    spark: SparkSession, base_dir: str, metrics: Iterable[str] = METRIC_ORDER, mode: str = "bar"
) -> DataFrame:
    """Refresh the selected histories, then report from the refreshed tables; returns the
    number of rows of each."""
    root = job_dir(spark, "histories")
    histories = refresh_histories(spark, Landing(spark, base_dir), root, metrics)
    written = write_reports(spark, build_reports(histories, mode), f"{root}/reports")
    return summary(spark, histories, "history").unionByName(summary(spark, written, "report"))


def history_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the labels history as CSV and read it back with the declared schema."""
    root = job_dir(spark, "labels_csv")
    labels = refresh_labels(spark, Landing(spark, base_dir), f"{root}/labels").read()
    export_csv(labels, f"{root}/hist_labels.csv", "labels")
    return read_history_csv(spark, f"{root}/hist_labels.csv", "labels")
