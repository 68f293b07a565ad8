"""Properties: folding runs one at a time equals the keyed fold; results do not depend
on how the input is partitioned."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from sample_data import data_dir
from repopulse.operators.upsert import keep_last
from repopulse.plans import jobs


def _run_order(spark, base):
    runs = spark.read.parquet(f"{base}/fetch_runs.parquet").collect()
    return {r.run_id: (r.started_at, r.run_id, list(r.metrics or [])) for r in runs if r.status != "failed"}


def test_commits_history_equals_sequential_upserts(spark):
    base = data_dir("sf0.01")
    runs = _run_order(spark, base)
    batches = {}
    for r in jobs.daily_commits_lookback(spark, base).collect():
        batches.setdefault(r.run_id, []).append(r)
    history = {}
    for run_id in sorted(batches, key=lambda k: runs[k][:2]):
        if "commits" not in runs[run_id][2]:
            continue
        for r in batches[run_id]:
            history[(r.date, r.repo)] = r.commits
    got = {(r.date, r.repo): r.commits for r in jobs.refresh_commits_history(spark, base).collect()}
    assert got == history


def test_referrers_history_equals_sequential_upserts(spark):
    base = data_dir("odd")
    runs = _run_order(spark, base)
    batches = {}
    for r in jobs.referrer_snapshot(spark, base).collect():
        batches.setdefault(r.run_id, []).append(r)
    by_key, by_site = {}, {}
    for run_id in sorted(batches, key=lambda k: runs[k][:2]):
        if "referrers" not in runs[run_id][2]:
            continue
        for r in sorted(batches[run_id], key=lambda x: (x.repo, x.pos)):
            by_key[(r.date, r.repo)] = (r.site, r.views)
            by_site[(r.date, r.repo, r.site)] = r.views
    got = {(r.date, r.repo): (r.site, r.views) for r in jobs.refresh_referrers_history(spark, base).collect()}
    assert got == by_key
    got_site = {(r.date, r.repo, r.site): r.views for r in jobs.refresh_referrers_by_site_history(spark, base).collect()}
    assert got_site == by_site


rows_strategy = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["a/x", "a/y", "b/z"]), st.integers(0, 9), st.integers(-5, 50)),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 7))
def test_keep_last_ignores_partitioning(spark, rows, parts):
    d0 = dt.date(2025, 11, 1)
    data = [(d0 + dt.timedelta(days=d), repo, run, v) for d, repo, run, v in rows]
    df = spark.createDataFrame(data, "date DATE, repo STRING, run BIGINT, v BIGINT")
    expected = {}
    for d, repo, run, v in sorted(data, key=lambda t: (t[2], t[3])):
        expected[(d, repo)] = (run, v)
    got = keep_last(df.repartition(parts), ["date", "repo"], ["run", "v"]).collect()
    assert {(r.date, r.repo): (r.run, r.v) for r in got} == expected


def test_backfill_is_refresh_over_legacy_seed(spark):
    from repopulse.plans import legacy

    for dataset in ("sf0.01", "odd"):
        base = data_dir(dataset)
        seed = {(r.date, r.repo): r.value for r in legacy.import_legacy_counts(spark, base).collect()
                if r.metric == "commits" and r.value is not None}
        runs = {(r.date, r.repo): r.commits for r in jobs.refresh_commits_history(spark, base).collect()}
        expected = {**seed, **runs}
        got = {(r.date, r.repo): r.commits for r in legacy.backfill_commits_history(spark, base).collect()}
        assert got == expected
