"""Brings stored histories in line with today's repositories.

A history keeps the name that a repository had when each row was fetched. After a rename its
charts would break in two, and deleted or newly excluded repositories would stay in them for good.
Tidying moves the rows of renamed repositories to their current name and takes those of
repositories that are no longer selected out into an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.identity import name_successions
from repopulse.operators.upsert import keep_last
from repopulse.plans.reference_sql import ALL_CTES
from repopulse.plans.reporting import history_rows, history_store, refresh_histories, stored_histories
from repopulse.plans.store import DatedHistory, LabelsHistory
from repopulse.schemas import METRIC_ORDER
from repopulse.session import job_dir, stored
from repopulse.sources import Landing


def tidy_history(store: DatedHistory | LabelsHistory, archive: DatedHistory | LabelsHistory, names: DataFrame) -> None:
    """Move the rows of renamed repositories and archive those of repositories without a current name.

    ``names`` is the result of `name_successions`; names that it lacks count as no longer current.
    Where several names of a repository have rows for one date, those of the name listed last stay;
    labels keep all rows. Only the dates or buckets with such rows are rewritten. The archive is
    written first, so a run that stops in between loses nothing and can be repeated.
    """
    if not store.exists():
        return
    rows = store.read_stored()
    found = rows.join(names.withColumnRenamed("name", "repo"), "repo", "left")
    gone = found.where(F.col("current_name").isNull()).select(rows.columns)
    if not gone.isEmpty():
        archive.upsert(gone)
    renamed = found.where("current_name <> repo")
    # Both the parts that rows leave and those that they go to.
    touched = gone.unionByName(renamed.select(rows.columns)).unionByName(_moved(renamed).select(rows.columns))
    kept = _moved(found.where(F.col("current_name").isNotNull()))
    if isinstance(store, DatedHistory):
        kept = keep_last(kept, store.keys, ["listed_at", "listed_in", F.col("_name") == F.col("repo"), "_name"])
    store.rewrite(kept.select(rows.columns), touched)


def _moved(found: DataFrame) -> DataFrame:
    return found.withColumn("_name", F.col("repo")).withColumn("repo", F.col("current_name"))


def tidy_stored_histories(spark: SparkSession, land: Landing, root: str) -> DataFrame:
    """Tidy all six histories under ``root``, with their archives under ``<root>/archived``.

    Returns ``history, date, repo, item, value, archived``: every row of both. A second run changes
    nothing.
    """
    names = stored(name_successions(land.fetch_runs, land.repo_listings), "names")
    for metric in METRIC_ORDER:
        tidy_history(history_store(spark, root, metric), history_store(spark, f"{root}/archived", metric), names)
    current = history_rows(spark, stored_histories(spark, root)).withColumn("archived", F.lit(False))
    archived = history_rows(spark, stored_histories(spark, f"{root}/archived")).withColumn("archived", F.lit(True))
    return current.unionByName(archived)


def tidy_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh all six histories from every landed run, then tidy them; returns all their rows."""
    land, root = Landing(spark, base_dir), job_dir(spark, "tidied")
    refresh_histories(spark, land, root)
    return tidy_stored_histories(spark, land, root)


TIDY_HISTORIES_SQL = ALL_CTES + """
    , listed AS (
        SELECT l.full_name, l.repo_id, l.name, l.fork, r.account, r.started_at, r.run_id, r.excluded
        FROM repo_listings l JOIN fetch_runs r USING (run_id) WHERE r.status <> 'failed'
    ), names AS (
        SELECT * FROM listed
        QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY started_at DESC, run_id DESC, repo_id) = 1
    ), latest AS (
        SELECT run_id FROM fetch_runs WHERE status <> 'failed'
        QUALIFY row_number() OVER (PARTITION BY account ORDER BY started_at DESC, run_id DESC) = 1
    ), today AS (
        SELECT repo_id, full_name AS now FROM listed SEMI JOIN latest USING (run_id)
        WHERE NOT fork AND NOT coalesce(list_contains(excluded, name), FALSE)
        QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY started_at DESC, run_id DESC, full_name) = 1
    ), histories AS (
        SELECT 'commits' AS history, date, repo, NULL AS item, commits AS value FROM refresh_commits
        UNION ALL SELECT 'views', date, repo, NULL, views FROM refresh_views
        UNION ALL SELECT 'clones', date, repo, NULL, clones FROM refresh_clones
        UNION ALL SELECT 'referrers', date, repo, site, views FROM refresh_referrers
        UNION ALL SELECT 'labels', NULL, repo, label, issue_nr FROM refresh_labels
        UNION ALL SELECT 'general', date, repo, unnest(['open_issues', 'stars', 'open_prs', 'closed_prs', 'recent_activity']),
            unnest([open_issues, stars, open_prs, closed_prs, recent_activity]) FROM refresh_general
    ), moved AS (
        SELECT h.*, t.now, rank() OVER (
            PARTITION BY history, date, t.now ORDER BY n.started_at DESC, n.run_id DESC, t.now = h.repo DESC, h.repo DESC
        ) AS place
        FROM histories h LEFT JOIN names n ON h.repo = n.full_name LEFT JOIN today t USING (repo_id)
    )
    SELECT DISTINCT history, date, coalesce(now, repo) AS repo, item, value, now IS NULL AS archived
    FROM moved WHERE now IS NULL OR history = 'labels' OR place = 1
"""
