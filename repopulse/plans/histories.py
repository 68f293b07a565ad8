"""Building and maintaining the six histories from landed fetch runs.

A run's batch of a metric holds what that run fetched for its selected repositories.
Folding all batches "in run order with last-write-wins" equals keeping, per key, the row
of the latest run (by ``started_at``, then ``run_id``) whose batch holds the key, so a
full refresh is one keyed aggregation instead of a loop over runs. The labels history
is the distinct union of every run's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators.extract import (
    daily_commits,
    daily_traffic,
    general_snapshot,
    issue_labels,
    referrer_snapshot,
)
from repopulse.operators.selection import runs_fetching
from repopulse.operators.upsert import keep_last
from repopulse.plans.store import RUN_ORDER, DatedHistory, LabelsHistory, set_aside, with_precedence
from repopulse.schemas import HISTORY_KEYS
from repopulse.sources import Landing, accepted_responses
from repopulse.sources.referrers import rejected_responses

LOOKBACK_DAYS = 14
DATED = ("commits", "views", "clones", "referrers", "general")


def commits_batches(land: Landing, days: int = LOOKBACK_DAYS, align_to_day: bool = False) -> DataFrame:
    """Every run's commits batch: per UTC date, distinct shas within its look-back."""
    runs = land.fetch_runs
    batch = daily_commits(runs, land.repo_listings, land.commit_payloads, days, align_to_day, metric="commits")
    return with_precedence(batch, runs)


def traffic_batches(land: Landing, kind: str) -> DataFrame:
    """Every run's views or clones batch, from runs that fetched that metric."""
    runs = land.fetch_runs
    table = land.view_traffic if kind == "views" else land.clone_traffic
    batch = daily_traffic(runs, land.repo_listings, table, kind)
    batch = batch.join(runs_fetching(runs, kind).select("run_id"), "run_id", "left_semi")
    return with_precedence(batch, runs)


def referrer_batches(land: Landing) -> DataFrame:
    """Every run's referrer snapshot rows, with their list position."""
    runs = land.fetch_runs
    snap = referrer_snapshot(runs, land.repo_listings, accepted_responses(land.referrer_responses))
    snap = snap.join(runs_fetching(runs, "referrers").select("run_id"), "run_id", "left_semi")
    return with_precedence(snap, runs, pos="pos")


def general_batches(land: Landing) -> DataFrame:
    runs = land.fetch_runs
    snap = general_snapshot(runs, land.repo_listings, land.pull_payloads, land.commit_payloads, land.fetch_errors)
    return with_precedence(snap, runs)


def label_batches(land: Landing) -> DataFrame:
    """Every run's open issue-label rows."""
    return issue_labels(land.fetch_runs, land.repo_listings, land.issue_payloads).withColumnRenamed("run_id", "_run_id")


def label_rows(land: Landing) -> DataFrame:
    """Every run's open issue-label rows, without the run."""
    return label_batches(land).select("repo", "label", "issue_nr")


def batches(land: Landing, metric: str) -> DataFrame:
    """Batch rows of all runs for a metric; those of dated ones have precedence columns."""
    if metric == "labels":
        return label_batches(land)
    if metric == "commits":
        return commits_batches(land)
    if metric in ("views", "clones"):
        return traffic_batches(land, metric)
    if metric in ("referrers", "referrers_by_site"):
        return referrer_batches(land)
    if metric == "general":
        return general_batches(land)
    raise ValueError(f"unknown metric {metric!r}")


def fold(batch_rows: DataFrame, metric: str, by_site: bool = False) -> DataFrame:
    """Last-write-wins over all runs: the latest run's row per key."""
    keys = ["date", "repo", "site"] if by_site else list(HISTORY_KEYS[metric])
    return keep_last(batch_rows, keys, list(RUN_ORDER))


def refresh_dated(
    spark: SparkSession, land: Landing, metric: str, path: str, by_site: bool = False, fetched: DataFrame | None = None
) -> DatedHistory:
    """Fold every landed run's batch of ``metric`` into the history at ``path``.

    Existing stored rows take part by their own run precedence, so a re-run over the
    same input rewrites the same rows (idempotent), and a rerun after more runs landed
    only changes the keys those runs touch. Referrer responses that cannot be used are set
    aside under ``<path>_rejects``, with their ids and the reason. ``fetched`` has the rows of
    `batches`, if they are at hand.
    """
    base = "referrers" if metric == "referrers_by_site" else metric
    store = DatedHistory(spark, path, base)
    if by_site:
        store.keys = ["date", "repo", "site"]
    folded = fold(batches(land, metric) if fetched is None else fetched, base, by_site)
    if store.exists():
        store.upsert(folded, batch_wins=False)
    else:
        # A new table: the fold already holds one row per key.
        store.write(folded)
    if base == "referrers":
        set_aside(rejected_responses(land.referrer_responses), path)
    return store


def refresh_labels(spark: SparkSession, land: Landing, path: str, fetched: DataFrame | None = None) -> LabelsHistory:
    """Union every run's open issue-label rows into the labels history at ``path``."""
    store = LabelsHistory(spark, path)
    rows = label_rows(land) if fetched is None else fetched.select("repo", "label", "issue_nr")
    store.upsert(rows.distinct())
    return store


def upsert_batch(store: DatedHistory | LabelsHistory, batch: DataFrame) -> None:
    """Upsert one new batch into a stored history: a batch row replaces the stored row
    of its key; within the batch a later run (then a later list position) wins.
    Labels take the distinct union. An empty batch leaves the table as it is."""
    if isinstance(store, LabelsHistory):
        store.upsert(batch)
    else:
        store.upsert(batch, batch_wins=True)
