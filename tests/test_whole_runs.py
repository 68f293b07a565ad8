"""Jobs over all histories and reports, on landed rows made up for the tests."""

import datetime as dt

import pytest

from landed import commit, listing, run, ts, write_landed
from repopulse.plans import histories, jobs, reporting

DAY, NEXT = dt.date(2025, 11, 1), dt.date(2025, 11, 2)


def issue(run_id, repo, number, pull=False, state="open"):
    return (run_id, repo, number, state, pull, "title", [("Bug",)], None)


@pytest.fixture(scope="module")
def landed_dir(spark):
    lines = {
        "acme/hist_commits.csv": ["date,repo,commits", "2025-10-01,a,4", "2025-10-01,a,", "2025-11-01,a,90", "2025-10-02,a,"],
        "acme/hist_clones.csv": ["date,repo,clones", "2025-10-02,a,3", "2025-10-01,a,1", "2025-10-02,a,", "2025-10-02,a,5"],
        "acme/hist_refs.csv": ["date,repo,site,views", "2025-10-01,a,x.example,2", "2025-10-03,a,x.example,3", "2025-10-01,a,y.example,"],
        "acme/hist_labels.csv": ["repo,label,issue_nr", "a,bug,1", "a,bug,1"],
        "acme/hist_views.csv": ["unfit"],
    }
    return write_landed(spark, {
        "fetch_runs": [run(1, excluded=["secret"]), run(2, started="2025-11-02T06:00:00", excluded=["secret"])],
        "repo_listings": [listing(r, n, repo_id=i, fork=n == "fork") for r in (1, 2) for i, n in enumerate(["a", "secret", "fork"])],
        "commit_payloads": [commit(1, f"acme/{n}", f"{n}1", "2025-11-01T01:00:00") for n in ("a", "secret", "fork")],
        "issue_payloads": [issue(1, "acme/a", 1), issue(1, "acme/a", 2), issue(1, "acme/a", 2), issue(2, "acme/a", 2),
                           issue(2, "acme/a", 3), issue(2, "acme/a", 4), issue(2, "acme/a", 5, pull=True), issue(2, "acme/a", 1, state="closed")],
        "history_csv_lines": [(0, f, i, line) for f, ls in lines.items() for i, line in enumerate(ls, 1)],
    })


def rows(df, **wanted):
    return sorted((tuple(r) for r in df.collect() if all(r[k] == v for k, v in wanted.items())), key=str)


def test_issue_flow(spark, landed_dir):
    assert rows(jobs.issue_flow(spark, landed_dir)) == sorted([
        (DAY, "acme/a", False, 2, None, None), (DAY, "acme/a", True, 0, None, None),
        (NEXT, "acme/a", False, 3, 2, 1), (NEXT, "acme/a", True, 1, 1, 0),
    ], key=str)


def test_histories_without_exclusions(spark, landed_dir):
    found = reporting.histories_without_exclusions(spark, landed_dir).cache()
    assert rows(found, history="commits") == [
        ("commits", DAY, "acme/a", None, 1, False), ("commits", DAY, "acme/secret", None, 1, True)
    ]
    assert {r.hidden == (r.repo == "acme/secret") for r in found.collect()} == {True}
    assert len(rows(found, history="general")) == 2 * 2 * 5


def test_exclusions_off_and_on_share_one_extraction(spark, landed_dir, monkeypatch):
    extracted = []
    commits_batches = histories.commits_batches
    monkeypatch.setattr(histories, "commits_batches", lambda land: extracted.append(land) or commits_batches(land))
    reporting.histories_without_exclusions(spark, landed_dir)
    assert len(extracted) == 1


def test_backfill_keeps_untouched_legacy_rows(spark, landed_dir):
    found = reporting.backfill_all_histories(spark, landed_dir).cache()
    # The later legacy line of 1 October has no count, so that day has no row.
    assert rows(found, history="commits") == [("commits", DAY, "acme/a", None, 1)]
    assert rows(found, history="clones") == [
        ("clones", dt.date(2025, 10, 1), "acme/a", None, 1), ("clones", dt.date(2025, 10, 2), "acme/a", None, 5)
    ]
    assert len(rows(found, history="labels")) == 5
    assert len(rows(found, history="referrers")) == 2


def test_reports_from_csv_histories(spark, landed_dir):
    found = reporting.report_csv_histories(spark, landed_dir).cache()
    first, second = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
    assert rows(found) == sorted([
        ("commit_distribution", first, "acme/a", None, 4), ("commit_distribution", second, "acme/a", None, 0),
        ("commit_distribution", DAY, "acme/a", None, 90),
        ("clones", first, "acme/a", None, 1), ("clones", second, "acme/a", None, 4),
        ("clones", second, "acme/a", None, None), ("clones", second, "acme/a", None, 9),
        ("referrers", None, None, "x.example", 5), ("referrers", None, None, "y.example", 0),
        ("labels_treemap", None, None, "Repositories", 2), ("labels_treemap", None, None, "Repositories/acme/a", 2),
        ("labels_treemap", None, None, "Repositories/acme/a/bug", 2),
    ], key=str)


def test_reports_after_a_refresh(spark, landed_dir):
    found = reporting.report_all(spark, landed_dir).cache()
    assert rows(found, report="commit_distribution") == [("commit_distribution", DAY, "acme/a", None, 1)]
    assert {r.report for r in found.collect()} == {"commit_distribution", "labels_treemap"}


def test_monthly_report_follows_renames(spark):
    def traffic(run_id, name, *days):
        return (run_id, f"acme/{name}", 0, 0, [(ts(f"{day}T00:00:00"), count, 0) for day, count in days])

    base = write_landed(spark, {
        "fetch_runs": [run(1), run(2, started="2025-12-02T06:00:00"), run(3, started="2025-12-03T06:00:00", status="failed")],
        "repo_listings": [listing(1, "old", repo_id=7, stars=5, issues=2), listing(2, "new", repo_id=7, stars=9, issues=1),
                          listing(2, "new", repo_id=8, stars=1), listing(3, "new", repo_id=7, stars=99)],
        "commit_payloads": [commit(1, "acme/old", "s1", "2025-10-31T23:00:00"), commit(2, "acme/new", "s1", "2025-10-31T23:00:00"),
                            commit(2, "acme/new", "s2", "2025-12-01T00:00:00"), commit(2, "acme/new", "s3", None)],
        "view_traffic": [traffic(1, "old", ("2025-11-01", 4), ("2025-10-30", 1)), traffic(2, "new", ("2025-11-01", 6), ("2025-11-02", None))],
    })
    october, november, december = (dt.date(2025, m, 1) for m in (10, 11, 12))
    assert rows(jobs.monthly_repo_report(spark, base)) == [
        (october, 7, "acme/new", 1, 1, 0, None, None, None),
        (november, 7, "acme/new", 0, 6, 0, 5, 2, None),
        (december, 7, "acme/new", 1, 0, 0, 9, 1, 4),
        (december, 8, "acme/new", 0, 0, 0, 1, 0, None),
    ]
