"""The command line on a few commits made up here."""

import json
import tempfile
from pathlib import Path

import pytest

from landed import commit, listing, run, write_landed
from repopulse.__main__ import main

DAY = "2025-10-30T12:00:00"


def reported(out):
    """Repository and commits of each bar in the newest report."""
    newest = max(Path(out, "reports").iterdir())
    lines = [line for file in newest.glob("commit_distribution/*.json") for line in file.read_text().splitlines()]
    return sorted((row["repo"], row["commits"]) for row in map(json.loads, lines))


def test_refresh_tidy_and_csv_reports(spark):
    base = write_landed(
        spark,
        {
            "fetch_runs": [run(1), run(2, started="2025-11-20T06:00:00")],
            "repo_listings": [listing(1, "old", repo_id=1), listing(1, "gone", repo_id=2), listing(2, "new", repo_id=1)],
            "commit_payloads": [commit(1, "acme/old", "a", DAY), commit(1, "acme/old", "b", DAY), commit(1, "acme/gone", "c", DAY)],
        },
    )
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["--landing", base, "--out", out, "-F", "-m"])
    assert reported(out) == [("acme/gone", 1), ("acme/old", 2)]
    main(["--landing", base, "--out", out, "--tidy", "-m"])
    assert reported(out) == [("acme/new", 2)]
    Path(out, "hist_commits.csv").write_text("date,repo,commits\n2025-10-30,acme/csv,7\n")
    main(["--landing", base, "--out", out, "--csv", out, "-m"])
    assert reported(out) == [("acme/csv", 7)]
    with pytest.raises(SystemExit):
        main(["--landing", base, "--out", out, "--csv", out, "-F", "-m"])
