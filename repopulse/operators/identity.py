"""Repository identity across renames.

A renamed repository keeps its ``repo_id`` under a new ``full_name``. Linking ids and
names gives a bipartite graph whose connected components are the repositories; each
component is labelled with its smallest ``repo_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.components import connected_components
from repopulse.operators.selection import listed_repos, usable_runs
from repopulse.operators.upsert import keep_last


def identity_edges(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct ``repo_id, full_name`` links from listings of usable runs."""
    return listings.join(usable_runs(runs).select("run_id"), "run_id", "left_semi").select("repo_id", "full_name").distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """``repo_id, full_name, group_id`` with the smallest ``repo_id`` of each component."""
    nodes = edges.withColumn("by_id", F.concat(F.lit("id "), "repo_id")).withColumn("by_name", F.concat(F.lit("name "), "full_name"))
    found = connected_components(nodes, "by_id", "by_name").withColumnRenamed("node", "by_id")
    grouped = nodes.join(found, "by_id")
    least = grouped.groupBy("component").agg(F.min("repo_id").alias("group_id"))
    return grouped.join(least, "component").select("repo_id", "full_name", "group_id")


def repo_identity_groups(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """``repo_id, full_name, group_id, names``: names is the component's distinct names."""
    groups = connected_groups(identity_edges(runs, listings))
    names = groups.groupBy("group_id").agg(F.count_distinct("full_name").alias("names"))
    return groups.join(names, "group_id").select("repo_id", "full_name", "group_id", "names")


def name_successions(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Every name ever listed, and the one that its repository has today.

    Columns: ``name, current_name, listed_at, listed_in``. A name stands for the repository last
    listed under it, of several in that run for the lowest ``repo_id``. ``current_name`` is null
    if no account's latest usable run selects that repository. ``listed_at`` and ``listed_in`` are
    the start and the id of the last run that lists the name. If the latest run lists a repository
    under several names, the first by code points is its current one.
    """
    run_cols = usable_runs(runs).select("run_id", "account", "started_at")
    listed = listings.select("run_id", "repo_id", F.col("full_name").alias("name")).join(run_cols, "run_id")
    owners = keep_last(listed, ["name"], ["started_at", "run_id", -F.col("repo_id")])
    latest = keep_last(run_cols, ["account"], ["started_at", "run_id"])
    # Sorted upwards, so that the first name comes first.
    newest = F.min(F.struct(-F.unix_micros("started_at"), -F.col("run_id"), "repo"))
    selected = listed_repos(runs, listings).join(latest, "run_id")
    current = selected.groupBy("repo_id").agg(newest["repo"].alias("current_name"))
    return owners.join(current, "repo_id", "left").select(
        "name", "current_name", F.col("started_at").alias("listed_at"), F.col("run_id").alias("listed_in")
    )
