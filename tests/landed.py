"""Hand-built landed tables for small tests.

All rows are made up for the tests: repository names, label texts and payload bodies
imitate what the fetch collector lands, including the awkward cases.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from repopulse.schemas import LANDED

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_landed(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as landed tables (others empty); returns the folder."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, ddl in LANDED.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def run(run_id, account="acme", started="2025-11-01T06:00:00", status="succeeded",
        metrics=("labels", "commits", "views", "clones", "referrers", "general"), excluded=()):
    start = ts(started)
    return (run_id, account, start, start + dt.timedelta(minutes=5), start + dt.timedelta(minutes=9),
            status, list(metrics), list(excluded))


def listing(run_id, name, owner="acme", repo_id=None, fork=False, issues=0, stars=0):
    return (run_id, repo_id if repo_id is not None else abs(hash(name)) % 10_000, owner, name,
            f"{owner}/{name}", fork, False, None, issues, stars)


def commit(run_id, repo, sha, committed: str | None):
    who = ("dev", "dev@example.invalid", ts(committed)) if committed else None
    author = ("dev", "dev@example.invalid", ts(committed or "2025-01-01T00:00:00"))
    return (run_id, repo, sha, (author, who, "message"))
