"""Per-run metric batches extracted from the landed payloads.

Each function takes landed tables as DataFrames and returns one row per run and metric
key. Dates are UTC calendar dates. Payload rows delivered twice collapse, because every
count is a count of distinct identities (commit shas, pull numbers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import label_names, packed_sha, utc_date, within_lookback
from repopulse.operators.selection import (
    only_selected,
    runs_fetching,
    select_repos,
    selected_listings,
    usable_runs,
)
from repopulse.operators.upsert import keep_last


def commit_dates(commits: DataFrame) -> DataFrame:
    """``run_id, repo, sha, committed_at`` of commits with a committer date.

    Uses the committer time, not the author time; only that nested field is read.
    """
    return commits.select(
        "run_id", "repo", "sha", F.col("commit.committer.date").alias("committed_at")
    ).where(F.col("committed_at").isNotNull())


def run_commits(
    runs: DataFrame,
    listings: DataFrame,
    commits: DataFrame,
    days: int | None = None,
    align_to_day: bool = False,
    metric: str | None = None,
) -> DataFrame:
    """Distinct ``run_id, repo, sha, date`` of selected repositories' commits.

    With ``days``, only commits whose committer time lies in the run's look-back
    ``[started_at - days * 24h, started_at]`` count. With ``metric``, only runs
    listing that metric deliver.
    """
    selected = select_repos(runs, listings)
    rows = only_selected(commit_dates(commits), selected)
    if days is not None or metric is not None:
        run_cols = (runs_fetching(runs, metric) if metric else usable_runs(runs)).select("run_id", "started_at")
        rows = rows.join(run_cols, "run_id")
        if days is not None:
            rows = rows.where(within_lookback("committed_at", "started_at", days, align_to_day))
    return rows.select("run_id", "repo", "sha", utc_date("committed_at").alias("date")).distinct()


def daily_commits(
    runs: DataFrame,
    listings: DataFrame,
    commits: DataFrame,
    days: int | None = None,
    align_to_day: bool = False,
    metric: str | None = None,
) -> DataFrame:
    """Commits per run, UTC date and repository: ``run_id, date, repo, commits``.

    Only the number of distinct shas matters, so they are shuffled in packed form.
    """
    packed = commits.withColumn("sha", packed_sha("sha"))
    return (
        run_commits(runs, listings, packed, days, align_to_day, metric)
        .groupBy("run_id", "date", "repo")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def issue_labels(runs: DataFrame, listings: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per run, repository, lower-cased label and open issue.

    Pull requests returned by the issue list are kept. An issue with no named label
    gives one ``unlabeled`` row. Re-delivered rows and labels equal after lower-casing
    collapse.
    """
    selected = select_repos(runs, listings)
    label_runs = runs_fetching(runs, "labels").select("run_id")
    open_issues = issues.where(F.col("state") == "open").join(label_runs, "run_id", "left_semi")
    return (
        only_selected(open_issues, selected)
        .select("run_id", "repo", F.explode(label_names("labels")).alias("label"), F.col("number").alias("issue_nr"))
        .distinct()
    )


def daily_traffic(runs: DataFrame, listings: DataFrame, traffic: DataFrame, kind: str) -> DataFrame:
    """Flatten a views or clones traffic list: ``run_id, date, repo, <kind>``.

    Only each day's ``count`` is used. A null list gives nothing; if a date repeats in
    one list, the later element wins.
    """
    selected = select_repos(runs, listings)
    days = only_selected(traffic.where(F.col(kind).isNotNull()), selected).select(
        "run_id", "repo", F.posexplode(kind).alias("pos", "day")
    )
    days = days.select(
        "run_id", "repo", "pos", utc_date(F.col("day.timestamp")).alias("date"), F.col("day.count").alias(kind)
    ).where(F.col("date").isNotNull())
    return keep_last(days, ["run_id", "date", "repo"], ["pos"]).select("run_id", "date", "repo", kind)


def referrer_snapshot(runs: DataFrame, listings: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per listed site of a run's accepted top-referrer response.

    Columns: ``run_id, date, repo, site, views, pos``; ``date`` is the run's UTC date
    and ``pos`` the 0-based list position. When a run has several accepted responses
    for a repository (re-deliveries), the one with the highest ``response_id`` is used.
    """
    selected = select_repos(runs, listings)
    run_dates = usable_runs(runs).select("run_id", utc_date("started_at").alias("date"))
    chosen = keep_last(only_selected(accepted, selected), ["run_id", "repo"], ["response_id"])
    return chosen.join(run_dates, "run_id").select(
        "run_id",
        "date",
        "repo",
        F.posexplode("referrers").alias("pos", "ref"),
    ).select(
        "run_id",
        "date",
        "repo",
        F.col("ref.referrer").alias("site"),
        F.col("ref.count").alias("views"),
        F.col("pos").cast("int").alias("pos"),
    )


def general_snapshot(
    runs: DataFrame,
    listings: DataFrame,
    pulls: DataFrame,
    commits: DataFrame,
    errors: DataFrame,
    days: int = 14,
) -> DataFrame:
    """One general row per run listing ``general`` and selected repository.

    A repository with any fetch error in the run is skipped (general is fetched last).
    ``open_issues`` and ``stars`` are copied from the listing; pull counts are distinct
    numbers by state, ignoring case; ``recent_activity`` is distinct commits in the
    look-back. Absent pulls or commits give 0.
    """
    general_runs = runs_fetching(runs, "general").select("run_id", "started_at")
    failed_repos = errors.where(F.col("repo").isNotNull()).select("run_id", "repo").distinct()
    targets = (
        selected_listings(runs, listings)
        .join(general_runs, "run_id")
        .join(failed_repos, ["run_id", "repo"], "left_anti")
    )
    state = F.lower(F.col("state"))
    pull_counts = (
        only_selected(pulls.select("run_id", "repo", "number", state.alias("state")), targets)
        .where(F.col("state").isin("open", "closed"))
        .distinct()
        .groupBy("run_id", "repo")
        .agg(
            F.count_if(F.col("state") == "open").alias("open_prs"),
            F.count_if(F.col("state") == "closed").alias("closed_prs"),
        )
    )
    # Most runs don't fetch general rows; theirs are dropped before the shuffle.
    fetched = commit_dates(commits.withColumn("sha", packed_sha("sha"))).join(general_runs, "run_id", "left_semi")
    recent = (
        only_selected(fetched, targets)
        .join(general_runs, "run_id")
        .where(within_lookback("committed_at", "started_at", days))
        .select("run_id", "repo", "sha")
        .distinct()
        .groupBy("run_id", "repo")
        .agg(F.count(F.lit(1)).alias("recent_activity"))
    )
    return (
        targets.join(pull_counts, ["run_id", "repo"], "left")
        .join(recent, ["run_id", "repo"], "left")
        .select(
            "run_id",
            "repo",
            F.col("open_issues_count").alias("open_issues"),
            F.col("stargazers_count").alias("stars"),
            F.coalesce("open_prs", F.lit(0)).cast("bigint").alias("open_prs"),
            F.coalesce("closed_prs", F.lit(0)).cast("bigint").alias("closed_prs"),
            F.coalesce("recent_activity", F.lit(0)).cast("bigint").alias("recent_activity"),
            utc_date("started_at").alias("date"),
        )
    )
