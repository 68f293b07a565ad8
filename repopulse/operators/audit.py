"""Data-quality views over the landed fetch records: coverage, errors, rejects and
true commit counts to audit the histories against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import utc_date
from repopulse.operators.extract import commit_dates
from repopulse.operators.selection import only_selected, select_repos, usable_runs
from repopulse.sources.referrers import parse_responses, rejected_responses


def selected_commit_shas(runs: DataFrame, listings: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct ``date, repo, sha`` over all usable runs, with no look-back window."""
    rows = only_selected(commit_dates(commits), select_repos(runs, listings))
    return rows.select(utc_date("committed_at").alias("date"), "repo", "sha").distinct()


def distinct_daily_commits(runs: DataFrame, listings: DataFrame, commits: DataFrame) -> DataFrame:
    """True commits per UTC date and repository: each sha counts once over all runs.

    Deduplicating on ``(date, repo, sha)`` first spreads a very busy repository's day
    over many tasks; the count after it is combined map-side.
    """
    return (
        selected_commit_shas(runs, listings, commits)
        .groupBy("date", "repo")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def approx_distinct_daily_commits(
    runs: DataFrame, listings: DataFrame, commits: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct commits per UTC date and repository.

    Each task builds a small HyperLogLog sketch per group and only sketches are
    shuffled, never the shas. Sketches start as exact coupon lists, so small counts come
    out exact; large ones carry a relative standard error near ``1.04 / 2**(k/2)``
    (about 0.8% at the default ``k = 14``).
    """
    rows = only_selected(commit_dates(commits), select_repos(runs, listings))
    return (
        rows.select(utc_date("committed_at").alias("date"), "repo", "sha")
        .groupBy("date", "repo")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sha", lg_config_k)).cast("double").alias("commits"))
    )


def fetch_error_summary(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """Errors per account, stage and HTTP status, with the repositories and runs hit."""
    return (
        errors.join(runs.select("run_id", "account"), "run_id")
        .groupBy("account", "stage", "http_status")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.count_distinct("repo").alias("repos"),
            F.count_distinct("run_id").alias("runs"),
            F.max("raised_at").alias("last_raised_at"),
        )
    )


def fetch_run_coverage(
    runs: DataFrame,
    listings: DataFrame,
    views: DataFrame,
    clones: DataFrame,
    responses: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    """Per usable run, how many selected repositories delivered each payload."""
    selected = select_repos(runs, listings).select("run_id", "repo")

    def delivered(table: DataFrame, name: str) -> DataFrame:
        return table.select("run_id", "repo").distinct().withColumn(name, F.lit(1))

    parsed = parse_responses(responses).select(
        "run_id", "repo", F.col("reject_reason").isNull().cast("int").alias("ok")
    )
    referrer_flags = parsed.groupBy("run_id", "repo").agg(
        F.max("ok").alias("_ref_ok"), F.lit(1).alias("_ref_any")
    )
    flags = (
        selected.join(delivered(views, "_views"), ["run_id", "repo"], "left")
        .join(delivered(clones, "_clones"), ["run_id", "repo"], "left")
        .join(referrer_flags, ["run_id", "repo"], "left")
        .join(delivered(errors.where(F.col("repo").isNotNull()), "_err"), ["run_id", "repo"], "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("selected"),
            F.count("_views").alias("views_rows"),
            F.count("_clones").alias("clones_rows"),
            F.count_if(F.col("_ref_ok") == 1).alias("referrers_ok"),
            F.count_if((F.col("_ref_any") == 1) & (F.col("_ref_ok") == 0)).alias("referrers_rejected"),
            F.count("_err").alias("errored"),
        )
    )
    counts = ["selected", "views_rows", "clones_rows", "referrers_ok", "referrers_rejected", "errored"]
    return (
        usable_runs(runs)
        .select("run_id", "account", "status")
        .join(flags, "run_id", "left")
        .select("run_id", "account", "status", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def payload_rejects(
    commits: DataFrame, views: DataFrame, clones: DataFrame, responses: DataFrame
) -> DataFrame:
    """Landed payload rows that fail validation: ``kind, run_id, repo, ref, reason``."""
    bad_commits = (
        commits.where(F.col("commit.committer").isNull() | F.col("commit.committer.date").isNull())
        .select(
            F.lit("commits").alias("kind"),
            "run_id",
            "repo",
            F.col("sha").alias("ref"),
            F.when(F.col("commit.committer").isNull(), F.lit("commit has no committer"))
            .otherwise(F.lit("committer has no date"))
            .alias("reason"),
        )
        .distinct()
    )

    def bad_traffic(table: DataFrame, kind: str) -> DataFrame:
        return (
            table.where(F.col(kind).isNull())
            .select(
                F.lit(kind).alias("kind"),
                "run_id",
                "repo",
                F.lit(None).cast("string").alias("ref"),
                F.lit(f"{kind} list is null").alias("reason"),
            )
            .distinct()
        )

    bad_refs = rejected_responses(responses).select(
        F.lit("referrers").alias("kind"),
        "run_id",
        "repo",
        F.col("response_id").cast("string").alias("ref"),
        "reason",
    )
    return bad_commits.unionByName(bad_traffic(views, "views")).unionByName(bad_traffic(clones, "clones")).unionByName(bad_refs)
