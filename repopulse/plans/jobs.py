"""Jobs over a folder of landed tables.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds the landed
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that maintain a history
write it under a fresh folder in the session's shared checkpoint folder and return the
table read back, so the result is what a later run would read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators import audit, extract, identity, reports
from repopulse.functions import utc_date
from repopulse.operators.selection import listed_repos, runs_fetching, select_repos as _select_repos, selected_listings
from repopulse.operators.upsert import keep_last
from repopulse.plans.histories import LOOKBACK_DAYS, batches, fold, label_rows, refresh_dated, refresh_labels
from repopulse.plans.store import RUN_ORDER, DatedHistory
from repopulse.schemas import HISTORY_COLUMNS, column_names
from repopulse.session import job_dir, shared_dir
from repopulse.sources import Landing, accepted_responses, rejected_responses


def _land(spark: SparkSession, base_dir: str) -> Landing:
    return Landing(spark, base_dir)


# ---------------------------------------------------------------- per-run batches


def select_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch run, the repositories whose activity is used."""
    land = _land(spark, base_dir)
    return _select_repos(land.fetch_runs, land.repo_listings)


def daily_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, commits per UTC date and repository, with no look-back filter."""
    land = _land(spark, base_dir)
    return extract.daily_commits(land.fetch_runs, land.repo_listings, land.commit_payloads)


def daily_commits_lookback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, commits per date and repository within the 14 days before the run."""
    land = _land(spark, base_dir)
    return extract.daily_commits(land.fetch_runs, land.repo_listings, land.commit_payloads, days=LOOKBACK_DAYS)


def daily_commits_aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the look-back batch, with the cut-off floored to midnight UTC."""
    land = _land(spark, base_dir)
    return extract.daily_commits(
        land.fetch_runs, land.repo_listings, land.commit_payloads, days=LOOKBACK_DAYS, align_to_day=True
    )


def issue_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, one row per open issue and lower-cased label."""
    land = _land(spark, base_dir)
    return extract.issue_labels(land.fetch_runs, land.repo_listings, land.issue_payloads)


def daily_views(spark: SparkSession, base_dir: str) -> DataFrame:
    land = _land(spark, base_dir)
    return extract.daily_traffic(land.fetch_runs, land.repo_listings, land.view_traffic, "views")


def daily_clones(spark: SparkSession, base_dir: str) -> DataFrame:
    land = _land(spark, base_dir)
    return extract.daily_traffic(land.fetch_runs, land.repo_listings, land.clone_traffic, "clones")


def referrer_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, one row per listed site, stamped with the run's date and position."""
    land = _land(spark, base_dir)
    return extract.referrer_snapshot(land.fetch_runs, land.repo_listings, accepted_responses(land.referrer_responses))


def referrer_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referrer responses that cannot be used, with the reason."""
    return rejected_responses(_land(spark, base_dir).referrer_responses)


def general_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, one general row per selected repository."""
    land = _land(spark, base_dir)
    return extract.general_snapshot(
        land.fetch_runs, land.repo_listings, land.pull_payloads, land.commit_payloads, land.fetch_errors
    )


# ---------------------------------------------------------------- audits


def payload_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    land = _land(spark, base_dir)
    return audit.payload_rejects(land.commit_payloads, land.view_traffic, land.clone_traffic, land.referrer_responses)


def distinct_daily_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    land = _land(spark, base_dir)
    return audit.distinct_daily_commits(land.fetch_runs, land.repo_listings, land.commit_payloads)


def approx_distinct_daily_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    land = _land(spark, base_dir)
    return audit.approx_distinct_daily_commits(land.fetch_runs, land.repo_listings, land.commit_payloads)


def fetch_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    land = _land(spark, base_dir)
    return audit.fetch_error_summary(land.fetch_runs, land.fetch_errors)


def fetch_run_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    land = _land(spark, base_dir)
    return audit.fetch_run_coverage(
        land.fetch_runs, land.repo_listings, land.view_traffic, land.clone_traffic, land.referrer_responses, land.fetch_errors
    )


def repo_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    land = _land(spark, base_dir)
    return identity.repo_identity_groups(land.fetch_runs, land.repo_listings)


# ---------------------------------------------------------------- histories


def _dated(spark: SparkSession, base_dir: str, metric: str, by_site: bool = False) -> DatedHistory:
    name = "referrers_by_site" if by_site else metric
    return refresh_dated(spark, _land(spark, base_dir), name, job_dir(spark, f"{name}_history"), by_site)


def refresh_commits_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold every run's look-back commit counts into the commits history."""
    return _dated(spark, base_dir, "commits").read()


def refresh_views_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dated(spark, base_dir, "views").read()


def refresh_clones_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dated(spark, base_dir, "clones").read()


def refresh_referrers_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referrer history on the key ``date, repo``: the last listed site of the latest run."""
    return _dated(spark, base_dir, "referrers").read()


def refresh_referrers_by_site_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referrer history on the key ``date, repo, site``, keeping every listed site."""
    return _dated(spark, base_dir, "referrers", by_site=True).read()


def refresh_general_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dated(spark, base_dir, "general").read()


def refresh_labels_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every open issue-label pair ever fetched; nothing is removed."""
    land = _land(spark, base_dir)
    return refresh_labels(spark, land, job_dir(spark, "labels_history")).read()


def history_rows(spark: SparkSession, base_dir: str, metric: str) -> DataFrame:
    """The rows a refresh of ``metric`` stores, computed without writing them.

    Reports over the landed runs use this plan directly; ``refresh_*`` jobs write the
    same rows as the stored history.
    """
    land = _land(spark, base_dir)
    if metric == "labels":
        return label_rows(land).distinct()
    by_site = metric == "referrers_by_site"
    base = "referrers" if by_site else metric
    return fold(batches(land, metric), base, by_site).select(*column_names(HISTORY_COLUMNS[base]))


def reused_history(spark: SparkSession, base_dir: str, metric: str) -> DataFrame:
    """``history_rows`` computed once and checkpointed, for reports that read it twice.

    The history is an aggregate, far smaller than the payloads it comes from, so writing
    it to the session's shared checkpoint folder is cheap and saves scanning the
    payloads again for each branch of the report.
    """
    shared_dir(spark)
    return history_rows(spark, base_dir, metric).checkpoint(eager=True)


def commit_erosion_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose stored commit count is below the distinct commits the batches saw.

    The history stores the count of the last run that saw the day. That run's commits are those
    last seen in it, so one pass over the commits gives both counts.
    """
    land = _land(spark, base_dir)
    runs = land.fetch_runs
    batches = extract.run_commits(runs, land.repo_listings, land.commit_payloads, days=LOOKBACK_DAYS, metric="commits")
    last_seen = F.max(F.struct("started_at", "run_id")).alias("last_seen")
    return (
        batches.join(runs.select("run_id", "started_at"), "run_id")
        .groupBy("date", "repo", "sha")
        .agg(last_seen)
        .groupBy("date", "repo", "last_seen")
        .agg(F.count(F.lit(1)).alias("commits"))
        .groupBy("date", "repo")
        .agg(F.max_by("commits", "last_seen").alias("history_commits"), F.sum("commits").alias("seen_commits"))
        .where(F.col("history_commits") < F.col("seen_commits"))
        .withColumn("lost", F.col("seen_commits") - F.col("history_commits"))
    )


def current_label_runs(land: Landing) -> DataFrame:
    """Per repository, its latest complete labels fetch: ``run_id, repo``.

    Complete means the run succeeded, listed ``labels`` and selected the repository.
    """
    runs = land.fetch_runs
    complete = runs_fetching(runs, "labels").where(F.col("status") == "succeeded").select("run_id", "started_at")
    return keep_last(
        _select_repos(runs, land.repo_listings).join(complete, "run_id"), ["repo"], ["started_at", "run_id"]
    ).select("run_id", "repo")


def current_open_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of currently open issues: per repository, its latest complete labels fetch."""
    land = _land(spark, base_dir)
    issues = land.issue_payloads.join(current_label_runs(land), ["run_id", "repo"], "left_semi")
    return extract.issue_labels(land.fetch_runs, land.repo_listings, issues).select("repo", "label", "issue_nr")


def issue_pr_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open issues and open pull requests per repository, as its latest complete labels
    fetch returned them: ``repo, open_issues, open_pulls``.

    The issue list also returns pull requests; they are told apart by their flag and
    counted by distinct number. A repository whose latest fetch returned nothing gets
    zeros.
    """
    land = _land(spark, base_dir)
    current = current_label_runs(land)
    issues = (
        land.issue_payloads.where(F.col("state") == "open")
        .join(current, ["run_id", "repo"], "left_semi")
        .select("repo", "number", "is_pull_request")
        .distinct()
        .groupBy("repo")
        .agg(
            F.count_if(~F.col("is_pull_request")).alias("open_issues"),
            F.count_if(F.col("is_pull_request")).alias("open_pulls"),
        )
    )
    return current.select("repo").join(issues, "repo", "left").select(
        "repo",
        F.coalesce("open_issues", F.lit(0)).cast("bigint").alias("open_issues"),
        F.coalesce("open_pulls", F.lit(0)).cast("bigint").alias("open_pulls"),
    )


def issue_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues and pull requests opened and closed between fetches, per repository and day.

    Columns: ``date, repo, is_pull_request, open_items, opened, closed``. Only complete labels
    fetches count, and of several on one day the latest. An item counts as opened if the
    repository's previous fetch did not list it as open, and as closed if only that one did;
    both are null in the first fetch.
    """
    land = _land(spark, base_dir)
    complete = runs_fetching(land.fetch_runs, "labels").where(F.col("status") == "succeeded")
    fetches = _select_repos(land.fetch_runs, land.repo_listings).join(
        complete.select("run_id", "started_at", utc_date("started_at").alias("date")), "run_id"
    )
    # A repository has one fetch per day, so this window stays small.
    previous = F.lag("date").over(Window.partitionBy("repo").orderBy("date"))
    fetches = keep_last(fetches, ["date", "repo"], ["started_at", "run_id"]).select(
        "run_id", "repo", "date", previous.alias("previous")
    )
    items = land.issue_payloads.where((F.col("state") == "open") & F.col("number").isNotNull())
    items = items.select("run_id", "repo", "number", "is_pull_request").distinct().join(fetches, ["run_id", "repo"])
    last_open = F.lag("date").over(Window.partitionBy("repo", "is_pull_request", "number").orderBy("date"))
    counts = (
        items.withColumn("stayed", F.coalesce(last_open == F.col("previous"), F.lit(False)))
        .groupBy("date", "repo", "is_pull_request")
        .agg(F.count("*").alias("open_items"), F.count_if("stayed").alias("stayed"))
    )
    grid = fetches.select("date", "repo", "previous", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_pull_request"))
    flow = grid.join(counts, ["date", "repo", "is_pull_request"], "left").fillna(0, ["open_items", "stayed"])
    before = F.lag("open_items").over(Window.partitionBy("repo", "is_pull_request").orderBy("date"))
    return flow.select(
        "date",
        "repo",
        "is_pull_request",
        "open_items",
        F.when(F.col("previous").isNotNull(), F.col("open_items") - F.col("stayed")).alias("opened"),
        (before - F.col("stayed")).alias("closed"),
    )


def current_label_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.label_hierarchy(reports.label_counts(current_open_labels(spark, base_dir)))


def star_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stars and open issues per repository and day, from every usable run's listing.

    Columns: ``date, repo, stars, open_issues, star_change``. When a day has several
    runs, the latest run (by ``started_at``, then ``run_id``) wins. ``star_change`` is
    the difference to the repository's previous recorded day, null on its first day.
    Every run lists its repositories, so this covers days the general history lacks.
    """
    land = _land(spark, base_dir)
    runs = land.fetch_runs.select("run_id", "started_at")
    rows = (
        selected_listings(land.fetch_runs, land.repo_listings)
        .join(runs, "run_id")
        .select(
            utc_date("started_at").alias("date"),
            "repo",
            F.col("stargazers_count").alias("stars"),
            F.col("open_issues_count").alias("open_issues"),
            "started_at",
            "run_id",
        )
    )
    daily = keep_last(rows, ["date", "repo"], ["started_at", "run_id"])
    # A repository has one row per recorded day, so this window stays small.
    previous = F.lag("stars").over(Window.partitionBy("repo").orderBy("date"))
    return daily.select("date", "repo", "stars", "open_issues", (F.col("stars") - previous).alias("star_change"))


def monthly_repo_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits, views, clones, stars and open issues per repository and month, across renames.

    Columns: ``month, repo_id, repo, commits, views, clones, stars, open_issues, stars_gained``.
    Activity counts for the id that its run lists under the name, so a day or a commit reported
    under two names counts once. ``repo`` is the newest name, stars and open issues come from
    the month's latest listing, and ``stars_gained`` compares with the last month that has one.
    """
    land = _land(spark, base_dir)
    started = land.fetch_runs.select("run_id", "started_at")
    listed = listed_repos(land.fetch_runs, land.repo_listings).where("repo_id is not null").join(started, "run_id")
    owners = listed.groupBy("run_id", "repo").agg(F.min("repo_id").alias("repo_id"))

    def month(day: str | Column) -> Column:
        return F.trunc(day, "month").alias("month")

    commits = extract.commit_dates(land.commit_payloads).join(owners, ["run_id", "repo"])
    commits = commits.select(utc_date("committed_at").alias("date"), "repo_id", "sha").select(month("date"), "repo_id", "sha")
    parts = commits.distinct().groupBy("month", "repo_id").agg(F.count("sha").alias("commits"))
    for kind in ("views", "clones"):
        days = batches(land, kind).join(owners.withColumnRenamed("run_id", "_run_id"), ["_run_id", "repo"])
        days = keep_last(days, ["date", "repo_id"], [*RUN_ORDER, "repo"])
        part = days.groupBy(month("date"), "repo_id").agg(F.sum(kind).alias(kind))
        parts = parts.unionByName(part, allowMissingColumns=True)
    order = ["started_at", "run_id", "repo"]
    listed = listed.withColumn("month", month(utc_date("started_at")))
    latest = keep_last(listed, ["month", "repo_id"], order).select(
        "month", "repo_id", F.col("stargazers_count").alias("stars"), F.col("open_issues_count").alias("open_issues")
    )
    rows = parts.unionByName(latest, allowMissingColumns=True).where("month is not null").groupBy("month", "repo_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("commits", "views", "clones")],
        *[F.max(c).alias(c) for c in ("stars", "open_issues")],
    )
    earlier = Window.partitionBy("repo_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    gained = F.col("stars") - F.last("stars", ignorenulls=True).over(earlier)
    names = keep_last(listed, ["repo_id"], order).select("repo_id", "repo")
    return rows.withColumn("stars_gained", gained).join(names, "repo_id").select(
        "month", "repo_id", "repo", "commits", "views", "clones", "stars", "open_issues", "stars_gained"
    )


# ---------------------------------------------------------------- reports over histories


def commit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.commit_share(reused_history(spark, base_dir, "commits"))


def commit_share_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.commit_share_dense(reused_history(spark, base_dir, "commits"))


def commit_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.commit_stack(reused_history(spark, base_dir, "commits"))


def views_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.views_series(history_rows(spark, base_dir, "views"))


def cumulative_clones(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cumulative_clones(history_rows(spark, base_dir, "clones"))


def top_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten sites by views summed over the whole referrer history."""
    return reports.top_sites(reports.site_totals(history_rows(spark, base_dir, "referrers")))


def top_referrers_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten sites over each repository's newest snapshot only."""
    rows = reports.latest_snapshot_rows(history_rows(spark, base_dir, "referrers"))
    return reports.top_sites(reports.site_totals(rows))


def approx_top_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten sites with views and shares as floating-point estimates."""
    top = reports.top_sites(reports.approx_site_totals(history_rows(spark, base_dir, "referrers")))
    return top.select("site", F.col("views").cast("double").alias("views"), "share_pct", "rank")


def referrer_site_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.site_totals(history_rows(spark, base_dir, "referrers"))


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.label_counts(history_rows(spark, base_dir, "labels"))


def label_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.label_hierarchy(reports.label_counts(history_rows(spark, base_dir, "labels")))


def label_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.label_colors(history_rows(spark, base_dir, "labels"))


def general_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.general_latest(history_rows(spark, base_dir, "general"))


__all__ = [n for n in dir() if not n.startswith("_")]
