"""Legacy CSV import rules, identity groups, approximate counts and plan shapes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sample_data import data_dir
from landed import listing, run, write_landed
from repopulse.plans import jobs, legacy

# Made-up legacy history files, one line per row, with the dirt old exports carry.
LINES = [
    ("acme/hist_commits.csv", ["date,repo,commits", "2025-07-03,x,3", "2025-07-03,y,3.0", "2025-07-04,x,",
                               "2025-07-03,x,5", "2025-7-5,x,1", "2025-07-06,x,2.5", "2025-07-07,x", "",
                               '2025-07-08,"q,r",1', "2025-02-30,x,1"]),
    ("acme/hist_views.csv", ["date,repo,views,extra", "2025-07-03,2048,4,zz", ""]),
    ("acme/hist_clones.csv", ["date,repo,clones"]),
    ("acme/hist_general.csv", ["\x00\x1f\x8b garbled", "PK\x03\x04 ;;; ,,,"]),
    ("acme/hist_labels.csv", ["repo,label,issue_nr", 'x,"say ""hi"", ok",1', "x, bug,2", "x,null,3", "x,n/a,",
                              "x,null,3", "x,a/b,4.0"]),
    ("acme/hist_refs.csv", ["date,repo,site,views", "2025-07-03,x,Search.Example/,7", "2025-07-03,x,b.example,1",
                            "2025-07-04,x,c.example,"]),
]


@pytest.fixture(scope="module")
def legacy_dir(spark):
    rows, n = [], 0
    for file, lines in LINES:
        for i, line in enumerate(lines, start=1):
            n += 1
            rows.append((n, file, i, line))
    return write_landed(spark, {"history_csv_lines": rows})


def test_counts_import(spark, legacy_dir):
    got = sorted(tuple(r) for r in legacy.import_legacy_counts(spark, legacy_dir).collect())
    assert got == [
        ("commits", dt.date(2025, 7, 3), "acme/x", 5),
        ("commits", dt.date(2025, 7, 3), "acme/y", 3),
        ("commits", dt.date(2025, 7, 4), "acme/x", None),
        ("commits", dt.date(2025, 7, 8), "acme/q,r", 1),
        ("views", dt.date(2025, 7, 3), "acme/2048", 4),
    ]


def test_commit_totals_add_repeated_keys(spark, legacy_dir):
    got = {(r.date.isoformat(), r.repo): r.commits for r in legacy.commit_totals(spark, legacy_dir).collect()}
    assert got[("2025-07-03", "acme/x")] == 8
    assert got[("2025-07-04", "acme/x")] == 0


def test_rejects(spark, legacy_dir):
    got = sorted((r.file, r.line_no) for r in legacy.legacy_csv_rejects(spark, legacy_dir).collect())
    assert got == sorted([
        ("acme/hist_commits.csv", 6), ("acme/hist_commits.csv", 7), ("acme/hist_commits.csv", 8),
        ("acme/hist_commits.csv", 11), ("acme/hist_general.csv", None), ("acme/hist_labels.csv", 5),
    ], key=lambda t: (t[0], t[1] or 0))


def test_labels_keep_text(spark, legacy_dir):
    got = sorted((r.label, r.issue_nr) for r in legacy.import_legacy_labels(spark, legacy_dir).collect())
    assert got == [(" bug", 2), ("a/b", 4), ("null", 3), ('say "hi", ok', 1)]


def test_referrers_last_line_wins(spark, legacy_dir):
    got = sorted(tuple(r) for r in legacy.import_legacy_referrers(spark, legacy_dir).collect())
    assert got == [(dt.date(2025, 7, 3), "acme/x", "b.example", 1), (dt.date(2025, 7, 4), "acme/x", "c.example", None)]


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for rid, name in pairs:
        parent[find(("n", name))] = find(("i", rid))
    groups = {}
    for rid, name in pairs:
        groups.setdefault(find(("i", rid)), []).append((rid, name))
    out = {}
    for members in groups.values():
        gid, names = min(r for r, _ in members), len({n for _, n in members})
        for rid, name in members:
            out[(rid, name)] = (gid, names)
    return out


def test_identity_groups_match_union_find(spark):
    # Made-up renames: 1 -> a/x then a/y; 2 takes over a/x; 3 is unrelated; 4 only in a failed run.
    base = write_landed(spark, {
        "fetch_runs": [run(1), run(2), run(3, status="failed")],
        "repo_listings": [listing(1, "x", repo_id=1), listing(2, "y", repo_id=1), listing(2, "x", repo_id=2),
                          listing(1, "z", repo_id=3), listing(3, "w", repo_id=4)],
    })
    got = {(r.repo_id, r.full_name): (r.group_id, r.names) for r in jobs.repo_identity_groups(spark, base).collect()}
    assert got == _components([(1, "acme/x"), (1, "acme/y"), (2, "acme/x"), (3, "acme/z")])


def test_identity_groups_on_dirty_tables(spark):
    base = data_dir("odd")
    got = {(r.repo_id, r.full_name): (r.group_id, r.names) for r in jobs.repo_identity_groups(spark, base).collect()}
    runs = spark.read.parquet(f"{base}/fetch_runs.parquet").where("status <> 'failed'").select("run_id")
    pairs = spark.read.parquet(f"{base}/repo_listings.parquet").join(runs, "run_id").select("repo_id", "full_name").distinct()
    assert got == _components([tuple(r) for r in pairs.collect()])


def test_approx_distinct_commits_within_bounds(spark):
    base = data_dir("sf0.01")
    exact = {(r.date, r.repo): r.commits for r in jobs.distinct_daily_commits(spark, base).collect()}
    approx = {(r.date, r.repo): r.commits for r in jobs.approx_distinct_daily_commits(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 20:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_approx_top_referrers_within_bounds(spark):
    base = data_dir("sf0.01")
    exact = {r.site: r for r in jobs.top_referrers(spark, base).collect()}
    approx = {r.site: r for r in jobs.approx_top_referrers(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for site, r in approx.items():
        assert abs(r.views - exact[site].views) <= 0.01 * exact[site].views
        assert abs(r.share_pct - exact[site].share_pct) <= 0.01 * exact[site].share_pct


PLAN_JOBS = ["daily_commits", "refresh_commits_history", "commit_share", "general_snapshot", "referrer_snapshot",
             "label_hierarchy", "distinct_daily_commits", "fetch_run_coverage"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_commit_scan_prunes_nested_columns(spark):
    df = jobs.daily_commits(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "commit_payloads" in line and "ReadSchema" in line]
    assert scan and "message" not in scan[0] and "author" not in scan[0]


def test_shares_sum_to_100_on_every_date(spark):
    share = jobs.commit_share(spark, data_dir("odd"))
    bad = share.groupBy("date").agg(F.sum("share_pct").alias("s")).where(F.abs(F.col("s") - 100) > 1e-6)
    assert bad.count() == 0


def test_hierarchy_parents_equal_sum_of_children(spark):
    nodes = jobs.label_hierarchy(spark, data_dir("odd"))
    kids = nodes.where("depth > 0").groupBy(F.col("parent").alias("id")).agg(F.sum("count").alias("kids"))
    joined = nodes.join(kids, "id").where(F.col("count") != F.col("kids"))
    assert joined.count() == 0


@pytest.mark.parametrize("name", ["daily_commits", "general_snapshot", "referrer_snapshot", "issue_labels"])
def test_join_without_broadcast_gives_same_rows(spark, name):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    base = data_dir("odd")
    broadcast_rows = sorted(getattr(jobs, name)(spark, base).collect())
    spark.conf.set(setting, "-1")
    try:
        df = getattr(jobs, name)(spark, base)
        assert "BroadcastHashJoin LeftSemi" not in df._jdf.queryExecution().executedPlan().toString()
        assert sorted(df.collect()) == broadcast_rows
    finally:
        spark.conf.unset(setting)


SINGLE_PARTITION_ALLOWED = {"top_referrers", "top_referrers_latest", "approx_top_referrers"}
ALL_PLAN_JOBS = [
    "select_repos", "daily_commits", "daily_commits_lookback", "issue_labels", "daily_views", "daily_clones",
    "referrer_snapshot", "referrer_rejects", "general_snapshot", "payload_rejects", "distinct_daily_commits",
    "approx_distinct_daily_commits", "commit_erosion_audit", "fetch_error_summary", "fetch_run_coverage",
    "current_open_labels", "current_label_hierarchy", "issue_pr_distribution", "star_history", "commit_share",
    "commit_share_dense", "commit_stack", "views_series", "cumulative_clones", "top_referrers",
    "top_referrers_latest", "approx_top_referrers", "referrer_site_totals", "label_counts", "label_hierarchy",
    "label_colors", "general_latest",
]


@pytest.mark.parametrize("name", ALL_PLAN_JOBS)
def test_no_single_partition_except_top_ten(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    if name not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
