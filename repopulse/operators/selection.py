"""Which runs and repositories count.

A run counts unless it failed. In a run, a listed repository is used unless it is a
fork or its bare name is on the run's exclusion list (exact, case-sensitive). Payload
rows name repositories by ``owner/name``, which is the listing's ``full_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") != "failed")


def runs_fetching(runs: DataFrame, metric: str) -> DataFrame:
    """Usable runs that list ``metric`` among the metrics they fetched."""
    return usable_runs(runs).where(F.array_contains("metrics", metric))


def listed_repos(runs: DataFrame, listings: DataFrame, exclude: bool = True) -> DataFrame:
    """Every listing row of selected repositories, with the columns of `selected_listings`.

    A run may list a name more than once, even with different ids.
    """
    run_cols = usable_runs(runs).select("run_id", "excluded")
    return (
        listings.where(~F.col("fork"))
        .join(run_cols, "run_id")
        .where(~F.coalesce(F.array_contains("excluded", F.col("name")), F.lit(False)) | F.lit(not exclude))
        .select(
            "run_id",
            F.col("full_name").alias("repo"),
            "repo_id",
            "open_issues_count",
            "stargazers_count",
        )
    )


def selected_listings(runs: DataFrame, listings: DataFrame, exclude: bool = True) -> DataFrame:
    """Listing rows of selected repositories, one per run and repository.

    Without ``exclude`` the runs' exclusion lists are ignored; forks stay out either way.
    Columns: ``run_id, repo, repo_id, open_issues_count, stargazers_count``.
    """
    return listed_repos(runs, listings, exclude).dropDuplicates(["run_id", "repo"])


def select_repos(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per run, the repositories whose activity is used: ``run_id, repo, repo_id``."""
    return selected_listings(runs, listings).select("run_id", "repo", "repo_id")


def only_selected(payload: DataFrame, selected: DataFrame) -> DataFrame:
    """Payload rows of selected repositories (a semi join on ``run_id, repo``).

    Spark broadcasts the selection if it is small, else both sides are shuffled and adaptive
    execution splits the partition of a very busy run and repository.
    """
    return payload.join(selected.select("run_id", "repo"), ["run_id", "repo"], "left_semi")
