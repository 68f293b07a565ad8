"""HistoryStream: arrival order, split runs, replays and restarts do not change the result."""

import tempfile

from landed import commit, listing, run, write_landed
from repopulse.plans import jobs
from repopulse.schemas import LANDED
from repopulse.sources import Landing
from repopulse.streaming import SOURCES, HistoryStream


def _history(df):
    return sorted((r.date, r.repo, r.commits) for r in df.collect())


def test_commit_stream_matches_refresh_whatever_the_arrival(spark):
    # Made-up runs: run 2 is newer but lands first; run 1's commits arrive in two files.
    base = write_landed(spark, {
        "fetch_runs": [run(1, started="2025-11-03T06:00:00"), run(2, started="2025-11-04T06:00:00")],
        "repo_listings": [listing(1, "x"), listing(2, "x")],
        "commit_payloads": [commit(1, "acme/x", f"{i:040d}", "2025-11-02T10:00:00") for i in range(4)]
        + [commit(2, "acme/x", f"{i:040d}", "2025-11-02T10:00:00") for i in range(2)]
        + [commit(1, "acme/x", "e" * 40, "2025-11-01T10:00:00")],
    })
    land = Landing(spark, base)
    rows = land.commit_payloads
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{root}/landing"
    parts = [
        rows.where("run_id = 2"),
        rows.where("run_id = 1 AND sha < '0000000000000000000000000000000000000002'"),
        rows.where("run_id = 1 AND sha >= '0000000000000000000000000000000000000002'"),
    ]
    stream = None
    for part in parts:  # one file per phase, processed and stopped each time
        part.coalesce(1).write.mode("append").parquet(folder)
        stream = HistoryStream(spark, "commits", {"commit_payloads": folder}, land,
                               f"{root}/history", f"{root}/checkpoint", max_files_per_trigger=1)
        stream.run(available_now=True)
    expected = _history(jobs.refresh_commits_history(spark, base))
    assert _history(stream.store().read()) == expected
    # Replaying a micro-batch (as after a failure) rewrites the same rows.
    stream.apply(spark.read.schema(LANDED["commit_payloads"]).parquet(folder))
    assert _history(stream.store().read()) == expected
    # Run 2 is the newest run holding 2025-11-02, so its count of 2 replaces run 1's 4;
    # 2025-11-01 is only in run 1's batch.
    assert [(d.isoformat(), n) for d, _, n in expected] == [("2025-11-01", 1), ("2025-11-02", 2)]


def test_runs_of_a_micro_batch_are_written_once(spark):
    # Made-up run and commits. The runs' size must be known, or payloads are shuffled to find theirs.
    base = write_landed(spark, {"fetch_runs": [run(1)], "repo_listings": [listing(1, "x")],
                                "commit_payloads": [commit(1, "acme/x", "a" * 40, "2025-10-31T10:00:00")]})
    folders = {t: f"{base}/{t}.parquet" for t in SOURCES["commits"]}
    stream = HistoryStream(spark, "commits", folders, Landing(spark, base), f"{base}/history", f"{base}/checkpoint")
    touched = Landing(spark, base).commit_payloads.repartition(3).select("run_id")
    landed = stream.landed(touched).commit_payloads
    assert landed.count() == 1
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "RoundRobin" not in plan
