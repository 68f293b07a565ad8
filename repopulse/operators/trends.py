"""What changed in repositories over time, from landed rows and histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import utc_date
from repopulse.operators.upsert import keep_last

# Size of the age sketches: rank errors stay below half a percent.
SKETCH = 800
# A traffic list reports the run's day and so many days before it.
REPORTED_DAYS = 14


def open_pulls(pulls: DataFrame) -> DataFrame:
    """``date, repo_id, repo, opened, merged, dropped, open_pulls`` by a sweep over opening and closing days.

    ``pulls`` has ``repo_id, repo, state, created_at, closed_at, merged``, one row for each pull
    request. Those closed before they were created, or closed at an unknown time, are skipped.
    A day without an opening or closing has no row.
    """
    known = ~((F.lower("state") == "closed") & F.col("closed_at").isNull()) & (
        F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at"))
    )
    merged = F.coalesce("merged", F.lit(False))
    events = F.expr(
        "array(struct(opened as date, 'opened' as kind), struct(closed as date, if(was_merged, 'merged', 'dropped') as kind))"
    )
    rows = pulls.where(known).select("repo_id", "repo", utc_date("created_at").alias("opened"), utc_date("closed_at").alias("closed"), merged.alias("was_merged"))
    days = rows.select("repo_id", "repo", F.inline(events)).where("date is not null")
    kinds = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("opened", "merged", "dropped")]
    # A repository has one row for each day, so the window stays small.
    so_far = Window.partitionBy("repo_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("opened") - F.col("merged") - F.col("dropped")).over(so_far)
    return days.groupBy("date", "repo_id", "repo").agg(*kinds).withColumn("open_pulls", total)


def age_percentiles(issues: DataFrame) -> DataFrame:
    """``month, account, repo, issues, p50_days, p90_days`` of each repository, account and month.

    ``issues`` has ``month, account, repo, age``. Ages are sketched once for each repository, and
    the sketches are merged for its account and for all accounts (null ``repo``, null ``account``).
    """
    each = issues.groupBy("month", "account", "repo").agg(
        F.count("*").alias("issues"), F.kll_sketch_agg_bigint("age", F.lit(SKETCH)).alias("ages")
    )

    def merged(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.sum("issues").alias("issues"), F.kll_merge_agg_bigint("ages", F.lit(SKETCH)).alias("ages"))

    accounts = merged(each, "month", "account")
    every = each.unionByName(accounts, allowMissingColumns=True).unionByName(merged(accounts, "month"), allowMissingColumns=True)
    ages = [F.kll_sketch_get_quantile_bigint("ages", F.lit(p)).cast("double").alias(name) for p, name in ((0.5, "p50_days"), (0.9, "p90_days"))]
    return every.select("month", "account", "repo", "issues", *ages)


def shared_commits(delivered: DataFrame, names: DataFrame) -> DataFrame:
    """``repo_a, repo_b, shared_commits, commits_a, commits_b, renamed`` for repositories with common commits.

    ``delivered`` has ``repo, sha`` and ``names`` has ``repo_id, repo``, in distinct rows. Commits that
    the same repositories share are counted together before those repositories are paired, so a
    copy costs one pair for each set of sharers, not one for each commit.
    """
    totals = delivered.groupBy("repo").agg(F.count("*").alias("commits"))
    sharers = delivered.groupBy("sha").agg(F.array_sort(F.collect_set("repo")).alias("repos")).where(F.size("repos") > 1)
    sets = sharers.groupBy("repos").agg(F.count("*").alias("shared"))
    firsts = sets.select("repos", "shared", F.posexplode("repos").alias("at", "repo_a"))
    pairs = firsts.select("repo_a", F.explode(F.expr("slice(repos, at + 2, size(repos))")).alias("repo_b"), "shared")
    pairs = pairs.groupBy("repo_a", "repo_b").agg(F.sum("shared").alias("shared_commits"))
    # An id has few names.
    same = names.select("repo_id", F.col("repo").alias("repo_a")).join(names.select("repo_id", F.col("repo").alias("repo_b")), "repo_id")
    same = same.where("repo_a < repo_b").select("repo_a", "repo_b", F.lit(True).alias("renamed")).distinct()
    return (
        pairs.join(totals.withColumnsRenamed({"repo": "repo_a", "commits": "commits_a"}), "repo_a")
        .join(totals.withColumnsRenamed({"repo": "repo_b", "commits": "commits_b"}), "repo_b")
        .join(same, ["repo_a", "repo_b"], "left")
        .select("repo_a", "repo_b", "shared_commits", "commits_a", "commits_b", F.coalesce("renamed", F.lit(False)).alias("renamed"))
    )


def missing_days(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """``repo, start_date, end_date, days, lost_days``: stretches without a row between a repository's dates.

    ``history`` has ``repo, date``. ``fetched`` has ``repo, day``, a row for each day whose fetch
    reported on it and the days before. Missing days that no fetch reported on are lost; the
    others were quiet.
    """
    by_date = Window.partitionBy("repo").orderBy("date")
    gaps = history.where("date is not null").select("repo", "date", F.date_add(F.lag("date").over(by_date), 1).alias("start"))
    gaps = gaps.where("start < date").select("repo", "start", F.date_sub("date", 1).alias("end"))

    # Reported days in stretches that don't overlap. Up to a date, they add up to those that begin
    # before it, less what the last one has after it.
    days = fetched.distinct()
    new = F.greatest(F.date_sub("day", REPORTED_DAYS), F.date_add(F.lag("day").over(Window.partitionBy("repo").orderBy("day")), 1))
    stretches = days.select("repo", new.alias("at"), F.lit(0).alias("kind"), F.col("day").alias("until"))
    bounds = gaps.select("repo", "start", "end", F.inline(F.expr("array(struct(date_sub(start, 1) as at, 1 as kind), struct(end as at, 2 as kind))")))
    earlier = Window.partitionBy("repo").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    reported = F.coalesce(F.sum(F.date_diff("until", "at") + 1).over(earlier), F.lit(0))
    over = F.coalesce(F.greatest(F.date_diff(F.max("until").over(earlier), "at"), F.lit(0)), F.lit(0))
    both = stretches.unionByName(bounds, allowMissingColumns=True).withColumn("reported", reported - over).where("kind > 0")
    found = both.groupBy("repo", "start", "end").agg(F.sum(F.when(F.col("kind") == 2, F.col("reported")).otherwise(-F.col("reported"))).alias("quiet"))
    length = F.date_diff("end", "start") + 1
    return found.select(
        "repo",
        F.col("start").alias("start_date"),
        F.col("end").alias("end_date"),
        length.cast("bigint").alias("days"),
        (length - F.col("quiet")).cast("bigint").alias("lost_days"),
    )


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def unusual_views(views: DataFrame, days: int = 28, least: int = 7, factor: float = 6.0) -> DataFrame:
    """``date, repo, views, usual_views``: days with far more views than the ``days`` before them.

    ``views`` has ``date, repo, views``. A day counts if at least ``least`` earlier days have views
    and it exceeds their median by more than ``factor`` times their median distance from it (1 at
    least). Missing days don't stretch the window.
    """
    known = views.where("date is not null and views is not null")
    # At most one value for each day of the window.
    before = Window.partitionBy("repo").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    rows = known.withColumn("earlier", F.collect_list("views").over(before)).where(F.size("earlier") >= least)
    rows = rows.withColumn("usual_views", _median(F.col("earlier")))
    spread = _median(F.transform("earlier", lambda v: F.abs(v - F.col("usual_views"))))
    return rows.where(F.col("views") > F.col("usual_views") + factor * F.greatest(spread, F.lit(1.0))).select("date", "repo", "views", "usual_views")


def with_rising_site(days: DataFrame, referrers: DataFrame) -> DataFrame:
    """``days`` (``date, repo``) with the site that sent more visitors after the day than before it.

    ``referrers`` has ``date, repo, site, views``. The repository's last snapshot up to the day is
    compared with its first one after it. ``site`` and ``site_rise`` are null if one is missing or no
    site rose.
    """
    by_date = Window.partitionBy("repo").orderBy("snapshot")
    snapshots = referrers.select("repo", F.col("date").alias("snapshot")).distinct().withColumn("next", F.lead("snapshot").over(by_date))
    around = days.select("date", "repo").join(snapshots, "repo").where("snapshot <= date and next > date")
    sides = around.select("repo", "date", F.inline(F.expr("array(struct(snapshot, -1 as side), struct(next as snapshot, 1 as side))")))
    sites = sides.join(referrers.withColumnRenamed("date", "snapshot"), ["repo", "snapshot"])
    rises = sites.groupBy("repo", "date", "site").agg(F.sum(F.col("side") * F.col("views")).alias("site_rise")).where("site_rise > 0")
    best = rises.groupBy("repo", "date").agg(F.min(F.struct(-F.col("site_rise"), "site", "site_rise")).alias("best"))
    return days.join(best, ["repo", "date"], "left").select(*days.columns, "best.site", "best.site_rise")


def contributors(commits: DataFrame) -> DataFrame:
    """``month, repo_id, commits, contributors, new_contributors, core_contributors``.

    ``commits`` has ``month, repo_id, person``, a row for each commit. Core contributors are the fewest
    who made at least half of the month's commits. They are found from how many people made how
    many commits, so a month with very many contributors doesn't meet in one task.
    """
    people = commits.groupBy("month", "repo_id", "person").agg(F.count("*").alias("made"))
    first = people.groupBy("repo_id", "person").agg(F.min("month").alias("month"))
    new = first.groupBy("month", "repo_id").agg(F.count("*").alias("new_contributors"))
    group = ["month", "repo_id"]
    levels = people.groupBy(*group, "made").agg(F.count("*").alias("people"))
    above = Window.partitionBy(*group).orderBy(F.col("made").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        *group,
        "made",
        "people",
        F.sum(F.col("made") * F.col("people")).over(Window.partitionBy(*group)).alias("all"),
        F.coalesce(F.sum(F.col("made") * F.col("people")).over(above), F.lit(0)).alias("above"),
    )
    # Of each level, as many people as half of the commits still needs.
    needed = F.ceil((F.col("all") / 2 - F.col("above")) / F.col("made"))
    core = F.sum(F.greatest(F.least("people", needed), F.lit(0)))
    totals = levels.groupBy(*group).agg(
        F.first("all").alias("commits"), F.sum("people").alias("contributors"), core.cast("bigint").alias("core_contributors")
    )
    return totals.join(new, group, "left").select(
        *group, "commits", "contributors", F.coalesce("new_contributors", F.lit(0)).alias("new_contributors"), "core_contributors"
    )


def latest_names(listed: DataFrame) -> DataFrame:
    """``repo_id, repo``: each id's name in its latest listing (``started_at, run_id, repo_id, repo``)."""
    return keep_last(listed, ["repo_id"], ["started_at", "run_id", "repo"]).select("repo_id", "repo")
