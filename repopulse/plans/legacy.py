"""Import of legacy CSV histories into typed history tables.

Legacy files predate the collector. Their rows carry no fetch run, so imported rows
sort below every run's rows when runs are folded on top of them. Each import keeps the files
and lines that it can't use beside its table, under ``<table>_rejects``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.upsert import keep_last
from repopulse.plans.histories import commits_batches, fold
from repopulse.plans.store import DatedHistory, LabelsHistory, set_aside
from repopulse.schemas import METRIC_ORDER
from repopulse.session import job_dir, stored
from repopulse.sources import Landing, accepted_lines, history_rejects, parse_lines
from repopulse.sources.legacy_csv import lines_of

COUNT_METRICS = ("commits", "views", "clones")


def parsed_histories(spark: SparkSession, base_dir: str, metrics: Sequence[str] = METRIC_ORDER) -> DataFrame:
    """The parsed lines of some metrics' legacy files, written once for all that is made of them."""
    return stored(parse_lines(lines_of(Landing(spark, base_dir).history_csv_lines, metrics)), "legacy_lines")


def legacy_rows(parsed: DataFrame, metric: str) -> DataFrame:
    """Accepted typed rows of one metric; a key repeated in a file keeps its last line."""
    rows = accepted_lines(parsed, metric)
    if metric == "labels":
        return rows.select("repo", "label", "issue_nr").distinct()
    return keep_last(rows, ["file", "date", "repo"], ["line_no"]).drop("file", "line_no")


def import_history(parsed: DataFrame, store: DatedHistory | LabelsHistory) -> DataFrame:
    """Write one metric's accepted rows to ``store`` and its rejects beside it; return the rows."""
    store.write(legacy_rows(parsed, store.metric))
    set_aside(history_rejects(lines_of(parsed, [store.metric])), store.path)
    return store.read()


def import_counts(spark: SparkSession, parsed: DataFrame, root: str) -> DataFrame:
    """Write the commits, views and clones tables under ``root``; return all rows as
    ``metric, date, repo, value``."""
    out = None
    for metric in COUNT_METRICS:
        rows = import_history(parsed, DatedHistory(spark, f"{root}/{metric}", metric))
        part = rows.select(F.lit(metric).alias("metric"), "date", "repo", F.col(metric).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def import_legacy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy commit, view and clone histories as ``metric, date, repo, value``."""
    return import_counts(spark, parsed_histories(spark, base_dir, COUNT_METRICS), job_dir(spark, "legacy_counts"))


def import_legacy_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy referrer histories on the key ``date, repo`` (the last line wins)."""
    return import_history(parsed_histories(spark, base_dir, ["referrers"]), DatedHistory(spark, job_dir(spark, "legacy_referrers"), "referrers"))


def import_legacy_general(spark: SparkSession, base_dir: str) -> DataFrame:
    return import_history(parsed_histories(spark, base_dir, ["general"]), DatedHistory(spark, job_dir(spark, "legacy_general"), "general"))


def import_legacy_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct legacy issue-label rows; every label text stays a string."""
    return import_history(parsed_histories(spark, base_dir, ["labels"]), LabelsHistory(spark, job_dir(spark, "legacy_labels")))


def legacy_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy files (``line_no`` null) and lines that cannot be imported."""
    return history_rejects(parse_lines(Landing(spark, base_dir).history_csv_lines))


def commit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits per date and repository summed over legacy lines as they stand.

    Repeated keys are added, not deduplicated; null counts add nothing.
    """
    rows = accepted_lines(parse_lines(lines_of(Landing(spark, base_dir).history_csv_lines, ["commits"])), "commits")
    return rows.groupBy("date", "repo").agg(F.coalesce(F.sum("commits"), F.lit(0)).cast("bigint").alias("commits"))


def backfill_commits_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed the commits history from legacy files, then fold every landed run on top."""
    land = Landing(spark, base_dir)
    store = DatedHistory(spark, job_dir(spark, "backfill_commits"), "commits")
    seed = legacy_rows(parse_lines(lines_of(land.history_csv_lines, ["commits"])), "commits").where(F.col("commits").isNotNull())
    store.write(seed)
    store.upsert(fold(commits_batches(land), "commits"), batch_wins=False)
    return store.read()
