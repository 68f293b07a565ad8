"""Jobs with expected rows written by hand, on landed rows made up for the tests.

Repositories ``a`` and ``b`` are selected, ``f`` is a fork and the third run failed, so nothing
of the latter two may show up.
"""

import datetime as dt
import json

import pytest

from landed import commit, listing, run, ts, write_landed
from repopulse.plans import jobs, legacy, reporting

A, B, F = "acme/a", "acme/b", "acme/f"
OCT19, OCT31, NOV1, NOV2 = dt.date(2025, 10, 19), dt.date(2025, 10, 31), dt.date(2025, 11, 1), dt.date(2025, 11, 2)


def traffic(run_id, repo, *days):
    # The totals of the whole list are wrong on purpose: only its days count.
    return (run_id, repo, 77, 7, [(ts(f"{day}T00:00:00"), count, 1) for day, count in days])


def issue(run_id, repo, number, labels, pull=False, state="open"):
    return (run_id, repo, number, state, pull, "title", labels and [(name,) for name in labels], None)


def pull(run_id, repo, number, state):
    return (run_id, repo, number, state, ts("2025-10-20T00:00:00"), None, None, False)


def sites(*found):
    return json.dumps([{"referrer": site, "count": count, "uniques": 1} for site, count in found])


@pytest.fixture(scope="module")
def landed_dir(spark):
    return write_landed(spark, {
        "fetch_runs": [run(1), run(2, started="2025-11-02T06:00:00"), run(3, started="2025-11-03T06:00:00", status="failed")],
        "repo_listings": [
            listing(1, "a", repo_id=1, issues=4, stars=5), listing(1, "b", repo_id=2, stars=2), listing(1, "f", repo_id=3, fork=True),
            listing(2, "a", repo_id=1, issues=3, stars=7), listing(2, "b", repo_id=2, stars=1), listing(3, "a", repo_id=1, stars=99),
        ],
        "view_traffic": [
            traffic(1, A, ("2025-10-31", 10), ("2025-11-01", 2)), (1, B, 0, 0, None), traffic(1, F, ("2025-10-31", 99)),
            traffic(2, A, ("2025-10-31", 11), ("2025-11-01", 8), ("2025-11-02", 1), ("2025-11-02", 3)), traffic(3, A, ("2025-10-31", 99)),
        ],
        "clone_traffic": [traffic(1, A, ("2025-10-31", 1)), traffic(2, A, ("2025-11-02", 4)), traffic(2, B, ("2025-11-02", 0))],
        "referrer_responses": [
            (1, 1, A, 200, sites(("x.example", 5), ("y.example", 3))), (2, 2, A, 200, sites(("x.example", 4))),
            (3, 1, B, 200, sites(("x.example", 2))), (4, 2, B, 500, "error"), (5, 1, F, 200, sites(("z.example", 99))),
        ],
        "issue_payloads": [
            issue(1, A, 1, ["Bug"]), issue(1, A, 2, []), issue(1, B, 7, ["x/y"]), issue(1, F, 8, ["Bug"]),
            issue(2, A, 1, ["Bug", "bug", "Help wanted"]), issue(2, A, 5, None, pull=True), issue(2, A, 2, [], state="closed"),
        ],
        "pull_payloads": [
            pull(1, A, 5, "open"), pull(1, A, 6, "closed"), pull(2, A, 5, "OPEN"), pull(2, A, 6, "closed"), pull(2, A, 8, "closed"),
        ],
        # The second run's look-back begins at 06:00 on 19 October, between two commits.
        "commit_payloads": [
            commit(r, A, sha, at) for r, sha, at in [
                (1, "s1", "2025-10-31T01:00:00"), (1, "s8", "2025-10-19T01:00:00"), (1, "s9", "2025-10-19T10:00:00"),
                (2, "s1", "2025-10-31T01:00:00"), (2, "s2", "2025-11-01T10:00:00"), (2, "s8", "2025-10-19T01:00:00"),
                (2, "s9", "2025-10-19T10:00:00"),
            ]
        ],
        "fetch_errors": [
            (1, 3, None, "listing", 502, "bad gateway", ts("2025-11-03T06:01:00")),
            (2, 2, B, "referrers", 500, "server error", ts("2025-11-02T06:03:00")),
            (3, 2, B, "referrers", 500, "server error", ts("2025-11-02T06:02:00")),
        ],
        "history_csv_lines": [
            (i, "acme/hist_general.csv", i, line) for i, line in enumerate([
                "repo,open_issues,stars,open_prs,closed_prs,recent_activity,date",
                "a,1,2.0,3,4,5,2025-08-01", "a,6,7,8,9,,2025-08-01", "b,1,2,3,4,5,never",
            ], 1)
        ],
    })


VIEWS = [(OCT31, A, 11), (NOV1, A, 8), (NOV2, A, 3)]
LATEST = [(A, 3, 7, 1, 2, 3, NOV2), (B, 0, 2, 0, 0, 0, NOV1)]
TOP = "Repositories"
EXPECTED = {
    jobs.daily_views: [(1, OCT31, A, 10), (1, NOV1, A, 2), (2, OCT31, A, 11), (2, NOV1, A, 8), (2, NOV2, A, 3)],
    jobs.daily_clones: [(1, OCT31, A, 1), (2, NOV2, A, 4), (2, NOV2, B, 0)],
    jobs.refresh_views_history: VIEWS,
    jobs.views_series: VIEWS,
    jobs.refresh_clones_history: [(OCT31, A, 1), (NOV2, A, 4), (NOV2, B, 0)],
    jobs.refresh_general_history: [(A, 4, 5, 1, 1, 3, NOV1), *LATEST],
    jobs.general_latest: LATEST,
    jobs.commit_erosion_audit: [(OCT19, A, 1, 2, 1)],
    jobs.current_open_labels: [(A, "bug", 1), (A, "help wanted", 1), (A, "unlabeled", 5)],
    jobs.current_label_hierarchy: [
        (TOP, "", TOP, 0, 3, "(?)", None), (f"{TOP}/{A}", TOP, A, 1, 3, "(?)", None),
        (f"{TOP}/{A}/bug", f"{TOP}/{A}", "bug", 2, 1, "bug", "#d62728"),
        (f"{TOP}/{A}/help wanted", f"{TOP}/{A}", "help wanted", 2, 1, "help wanted", "#068B0D"),
        (f"{TOP}/{A}/unlabeled", f"{TOP}/{A}", "unlabeled", 2, 1, "unlabeled", "#000000"),
    ],
    jobs.issue_pr_distribution: [(A, 1, 1), (B, 0, 0)],
    jobs.label_counts: [(A, "bug", 1), (A, "help wanted", 1), (A, "unlabeled", 2), (B, "x/y", 1)],
    jobs.label_colors: [("bug", "#d62728"), ("help wanted", "#068B0D"), ("unlabeled", "#000000"), ("x/y", None)],
    jobs.star_history: [(NOV1, A, 5, 4, None), (NOV1, B, 2, 0, None), (NOV2, A, 7, 3, 2), (NOV2, B, 1, 0, -1)],
    # One site a day and repository is kept: the last one listed.
    jobs.referrer_site_totals: [("x.example", 6), ("y.example", 3)],
    jobs.top_referrers_latest: [("x.example", 6, 100.0, 1)],
    jobs.fetch_run_coverage: [(1, "acme", "succeeded", 2, 2, 1, 2, 0, 0), (2, "acme", "succeeded", 2, 1, 2, 1, 1, 1)],
    reporting.history_csv_roundtrip: [(A, "bug", 1), (A, "help wanted", 1), (A, "unlabeled", 2), (A, "unlabeled", 5), (B, "x/y", 7)],
    # A later line of the same day replaces the earlier one, also by an empty count.
    legacy.import_legacy_general: [(A, 6, 7, 8, 9, None, dt.date(2025, 8, 1))],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_expected_rows(spark, landed_dir, job):
    found = [tuple(row) for row in job(spark, landed_dir).collect()]
    assert sorted(found, key=str) == sorted(EXPECTED[job], key=str)


def test_error_summary(spark, landed_dir):
    found = jobs.fetch_error_summary(spark, landed_dir)
    found = found.withColumn("last_raised_at", found.last_raised_at.cast("string"))
    assert sorted(tuple(row) for row in found.collect()) == [
        ("acme", "listing", 502, 1, 0, 1, "2025-11-03 06:01:00"), ("acme", "referrers", 500, 2, 1, 1, "2025-11-02 06:03:00")
    ]
