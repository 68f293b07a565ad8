"""Jobs that show how repositories change over time, over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import utc_date
from repopulse.operators import trends
from repopulse.operators.selection import listed_repos, only_selected, runs_fetching, select_repos
from repopulse.operators.upsert import keep_last
from repopulse.plans.jobs import history_rows
from repopulse.session import stored
from repopulse.sources import Landing


def _listed(land: Landing) -> DataFrame:
    """Selected listings with an id, and their run's start."""
    started = land.fetch_runs.select("run_id", "started_at", "account")
    return listed_repos(land.fetch_runs, land.repo_listings).where("repo_id is not null").join(started, "run_id")


def _owners(listed: DataFrame) -> DataFrame:
    """The one id that a run's rows under a name belong to."""
    return listed.groupBy("run_id", "repo").agg(F.min("repo_id").alias("repo_id"))


def open_pulls_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pull requests opened, merged, dropped and open per repository and day, by their own timestamps.

    Each repository's latest complete fetch of them counts, so days before and between fetches are
    covered too.
    """
    land = Landing(spark, base_dir)
    listed = _listed(land)
    runs = runs_fetching(land.fetch_runs, "general").select("run_id")
    whole = listed.join(runs, "run_id", "left_semi").join(land.fetch_errors.select("run_id", "repo"), ["run_id", "repo"], "left_anti")
    latest = keep_last(whole, ["repo_id"], ["started_at", "run_id", "repo"]).select("run_id", "repo", "repo_id")
    latest = latest.join(_owners(listed), ["run_id", "repo", "repo_id"], "left_semi")
    return trends.open_pulls(land.pull_payloads.dropDuplicates(["run_id", "repo", "number"]).join(latest, ["run_id", "repo"]))


def issue_age_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile age of open issues, in days: per month for each repository, for
    each account (null ``repo``) and overall (null ``account``), from the month's last complete fetch."""
    land = Landing(spark, base_dir)
    runs = runs_fetching(land.fetch_runs, "labels").where("status = 'succeeded'")
    runs = runs.select("run_id", "account", "started_at", F.trunc(utc_date("started_at"), "month").alias("month"))
    fetches = select_repos(land.fetch_runs, land.repo_listings).join(runs, "run_id")
    latest = keep_last(fetches, ["month", "account", "repo"], ["started_at", "run_id"]).drop("repo_id")
    issues = land.issue_payloads.where("state = 'open' and not is_pull_request").dropDuplicates(["run_id", "repo", "number"])
    seconds = F.unix_micros("started_at") - F.unix_micros("created_at")
    age = F.floor(seconds / F.lit(86_400_000_000)).cast("bigint").alias("age")
    return trends.age_percentiles(issues.join(latest, ["run_id", "repo"]).select("month", "account", "repo", age))


def shared_commit_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of repositories that delivered common commits: copies, unmarked forks and renames."""
    land = Landing(spark, base_dir)
    listed = listed_repos(land.fetch_runs, land.repo_listings)
    # Read three times below.
    delivered = stored(only_selected(land.commit_payloads, listed).select("repo", "sha").distinct(), "delivered_commits")
    return trends.shared_commits(delivered, listed.select("repo_id", "repo").where("repo_id is not null").distinct())


def traffic_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of days without views or clones, and how many of those days no fetch covered."""
    land = Landing(spark, base_dir)
    found = []
    for metric, table in (("views", land.view_traffic), ("clones", land.clone_traffic)):
        runs = runs_fetching(land.fetch_runs, metric).select("run_id", utc_date("started_at").alias("day"))
        lists = only_selected(table.where(F.col(metric).isNotNull()), select_repos(land.fetch_runs, land.repo_listings))
        gaps = trends.missing_days(history_rows(spark, base_dir, metric), lists.join(runs, "run_id").select("repo", "day"))
        found.append(gaps.select(F.lit(metric).alias("metric"), "*"))
    return found[0].unionByName(found[1])


def traffic_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with far more views than usual, with the referring site that rose most around them."""
    days = stored(trends.unusual_views(history_rows(spark, base_dir, "views")), "unusual_views")
    return trends.with_rising_site(days, history_rows(spark, base_dir, "referrers_by_site"))


def contributor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly commits with active, new and core contributors per repository, across renames.

    A contributor is an author's email address, whatever its case.
    """
    land = Landing(spark, base_dir)
    listed = _listed(land)
    started = listed.select("run_id", "started_at").distinct()
    commits = land.commit_payloads.select(
        "run_id", "repo", "sha", F.col("commit.committer.date").alias("committed_at"), F.lower("commit.author.email").alias("person")
    )
    commits = commits.join(_owners(listed), ["run_id", "repo"]).join(started, "run_id")
    commits = keep_last(commits, ["repo_id", "sha"], ["started_at", "run_id", "committed_at", "person"])
    commits = commits.where("committed_at is not null and person is not null")
    report = trends.contributors(commits.select(F.trunc(utc_date("committed_at"), "month").alias("month"), "repo_id", "person"))
    names = trends.latest_names(listed)
    return report.join(names, "repo_id").select(
        "month", "repo_id", "repo", "commits", "contributors", "new_contributors", "core_contributors"
    )
