"""Tidied histories: reference SQL, a second run, and a few repositories made up here."""

import pytest

from compare import assert_same
from landed import commit, listing, run, write_landed
from repopulse.plans.reporting import refresh_histories
from repopulse.plans.tidying import TIDY_HISTORIES_SQL, tidy_histories, tidy_stored_histories
from repopulse.session import job_dir
from repopulse.sources import Landing
from sample_data import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, dataset):
    base = data_dir(dataset)
    assert_same(tidy_histories(spark, base), base, TIDY_HISTORIES_SQL)


def test_renamed_deleted_and_excluded_repositories(spark):
    day = "2025-10-30T12:00:00"
    base = write_landed(
        spark,
        {
            "fetch_runs": [run(1), run(2, started="2025-11-03T06:00:00", excluded=["secret"]), run(3, started="2025-11-09T06:00:00", status="failed")],
            "repo_listings": [
                listing(1, "old", repo_id=1), listing(1, "gone", repo_id=2), listing(1, "secret", repo_id=3), listing(1, "same", repo_id=4),
                listing(2, "new", repo_id=1), listing(2, "secret", repo_id=3), listing(2, "same", repo_id=4),
                listing(3, "failed", repo_id=4),
            ],
            "commit_payloads": [
                # Both names have this day; the first also has one of its own.
                commit(1, "acme/old", "a", day), commit(1, "acme/old", "b", day), commit(1, "acme/old", "c", "2025-10-20T12:00:00"),
                commit(2, "acme/new", "a", day),
                *(commit(1, f"acme/{name}", "d", day) for name in ("gone", "secret", "same")),
            ],
            "issue_payloads": [
                (1, "acme/old", 7, "open", False, "t", [("bug",)], None), (2, "acme/new", 8, "open", False, "t", [("bug",)], None),
                (1, "acme/gone", 9, "open", False, "t", [("bug",)], None),
            ],
        },
    )
    land, root = Landing(spark, base), job_dir(spark, "tidying-test")
    refresh_histories(spark, land, root)
    wanted = {
        ("commits", "2025-10-20", "acme/new", None, 1, False),
        ("commits", "2025-10-30", "acme/new", None, 1, False),
        ("commits", "2025-10-30", "acme/same", None, 1, False),
        ("commits", "2025-10-30", "acme/gone", None, 1, True),
        ("commits", "2025-10-30", "acme/secret", None, 1, True),
        ("labels", "None", "acme/new", "bug", 7, False),
        ("labels", "None", "acme/new", "bug", 8, False),
        ("labels", "None", "acme/gone", "bug", 9, True),
    }
    for _ in range(2):
        rows = tidy_stored_histories(spark, land, root).where("history in ('commits', 'labels')").collect()
        assert len(rows) == len(wanted)
        assert {(r.history, str(r.date), r.repo, r.item, r.value, r.archived) for r in rows} == wanted
