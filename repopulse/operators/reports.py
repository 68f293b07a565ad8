"""Chart-ready reports computed from the histories.

Each report returns the numbers a chart draws (shares, stacks, running totals, top
sites, a label hierarchy) as a DataFrame, so any plotting tool can render them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import label_color
from repopulse.operators.running import totals_before
from repopulse.operators.upsert import keep_last

ROOT = "Repositories"
MIXED = "(?)"


def _daily_totals(history: DataFrame) -> DataFrame:
    # One row per calendar date: its size is bounded by the history's date span, not by
    # the number of repositories, so broadcasting it is safe at any scale.
    return F.broadcast(history.groupBy("date").agg(F.sum("commits").alias("_day_total")))


def commit_share(history: DataFrame) -> DataFrame:
    """``date, repo, commits, share_pct``: each repository's percentage of its day.

    The day's total comes from a pre-aggregated, broadcast table of daily sums rather
    than a window over the whole day, so no task has to hold all of a day's rows.
    """
    return history.join(_daily_totals(history), "date").select(
        "date",
        "repo",
        "commits",
        F.try_divide(F.col("commits") * F.lit(100.0), F.col("_day_total")).alias("share_pct"),
    )


def commit_share_dense(history: DataFrame) -> DataFrame:
    """Commit shares on the full grid of history dates and repositories.

    A repository idle on a date where others committed gets a zero row; dates with no
    commits at all stay absent. The date list is bounded by the calendar span of the
    history, so it is expanded per repository as a literal array.
    """
    dates = sorted(r[0] for r in history.select("date").distinct().collect())
    if not dates:
        return commit_share(history)
    grid = history.select("repo").distinct().select(
        F.explode(F.array(*[F.lit(d) for d in dates])).alias("date"), "repo"
    )
    dense = grid.join(history, ["date", "repo"], "left").select(
        "date", "repo", F.coalesce("commits", F.lit(0)).cast("bigint").alias("commits")
    )
    return commit_share(dense)


def commit_stack(history: DataFrame) -> DataFrame:
    """Stacked daily bars: ``date, repo, commits, stack_base, stack_top``.

    Repositories stack in order of first appearance, ``(first date, repo)``; a
    segment's base is the sum of the segments below it on the same date. A date with very
    many repositories is spread over many tasks.
    """
    # A repository's rows span at most the history's dates, so this window stays small.
    rows = history.withColumn("_first_date", F.min("date").over(Window.partitionBy("repo")))
    stacked = totals_before(rows, ["date"], ["_first_date", "repo"], {"_below": "commits"})
    base = F.col("_below").cast("bigint")
    return stacked.select("date", "repo", "commits", base.alias("stack_base"), (base + F.col("commits")).alias("stack_top"))


def views_series(history: DataFrame) -> DataFrame:
    """Per-repository daily views, as stored, sorted by repository then date."""
    return history.select("date", "repo", "views").orderBy("repo", "date")


def cumulative_clones(history: DataFrame) -> DataFrame:
    """``date, repo, clones, cum_clones``: running clone total per repository.

    Rows with ``line_no`` are lines of a file and may repeat a date; they count in that order.
    A row without a count has no total.
    """
    order = [c for c in ("date", "line_no") if c in history.columns]
    w = Window.partitionBy("repo").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.when(F.col("clones").isNotNull(), F.sum("clones").over(w)).cast("bigint")
    return history.select("date", "repo", "clones", total.alias("cum_clones"))


def site_totals(history: DataFrame) -> DataFrame:
    """``site, views``: summed views per exact site text over all rows."""
    return history.groupBy("site").agg(F.sum("views").cast("bigint").alias("views"))


def top_sites(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most views: ``site, views, share_pct, rank``.

    Ties break by site in binary order. ``share_pct`` is each site's share of the
    kept sites' views, not of all traffic. The two windows run on at most ``k`` rows.
    """
    order = [F.col("views").desc(), F.col("site").asc()]
    top = totals.where(F.col("site").isNotNull()).orderBy(*order).limit(k)
    everything = Window.partitionBy()
    return top.select(
        "site",
        "views",
        F.try_divide(F.col("views") * F.lit(100.0), F.sum("views").over(everything)).alias("share_pct"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def latest_snapshot_rows(history: DataFrame) -> DataFrame:
    """Rows of each repository's newest date in a referrer history."""
    w = Window.partitionBy("repo")
    return history.withColumn("_latest", F.max("date").over(w)).where(F.col("date") == F.col("_latest")).drop("_latest")


def label_counts(history: DataFrame) -> DataFrame:
    """``repo, label, count``: issue-label pairs per repository and label."""
    return history.groupBy("repo", "label").agg(F.count(F.lit(1)).alias("count"))


def label_colors(history: DataFrame) -> DataFrame:
    """``label, color`` for every distinct label; unmapped labels get null."""
    return history.select("label").distinct().select("label", label_color("label").alias("color"))


def label_hierarchy(counts: DataFrame) -> DataFrame:
    """Treemap nodes ``id, parent, name, depth, count, color_label, color``.

    Three levels from one ``rollup``: the root, one node per repository and one per
    repository and label. A parent's count is the sum of its leaves; its colour label is
    the one label all its leaves share, else ``(?)``. Empty input gives no rows.
    """
    agg = counts.rollup("repo", "label").agg(
        F.sum("count").cast("bigint").alias("count"),
        F.min("label").alias("_lo"),
        F.max("label").alias("_hi"),
        F.grouping_id().alias("_gid"),
    )
    depth = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    repo_id = F.concat(F.lit(ROOT + "/"), F.col("repo"))
    node_id = (
        F.when(F.col("_gid") == 0, F.concat(repo_id, F.lit("/"), F.col("label")))
        .when(F.col("_gid") == 1, repo_id)
        .otherwise(F.lit(ROOT))
    )
    parent = F.when(F.col("_gid") == 0, repo_id).when(F.col("_gid") == 1, F.lit(ROOT)).otherwise(F.lit(""))
    name = F.when(F.col("_gid") == 0, F.col("label")).when(F.col("_gid") == 1, F.col("repo")).otherwise(F.lit(ROOT))
    color_label = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.lit(MIXED))
    return agg.where(F.col("_gid").isin(0, 1, 3)).select(
        node_id.alias("id"),
        parent.alias("parent"),
        name.alias("name"),
        depth.cast("int").alias("depth"),
        "count",
        color_label.alias("color_label"),
        label_color(color_label).alias("color"),
    )


def general_latest(history: DataFrame) -> DataFrame:
    """Each repository's newest general row, columns unchanged."""
    return keep_last(history, ["repo"], ["date"]).select(
        "repo", "open_issues", "stars", "open_prs", "closed_prs", "recent_activity", "date"
    )


def approx_site_totals(history: DataFrame) -> DataFrame:
    """``site, views`` as floating-point totals, for the approximate top-sites report.

    Per-site sums are combined map-side, so the shuffle carries one partial sum per
    site and task; that is already cheaper than any sketch, and the totals are exact.
    """
    return history.groupBy("site").agg(F.sum("views").cast("double").alias("views"))
