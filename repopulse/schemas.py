"""Declared schemas of the landed fetch records and of the six metric histories.

Every scan uses one of these schemas, so no job depends on type inference and an
empty table still carries its columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed records, one table per entity the collector fetches.
LANDED: dict[str, str] = {
    "fetch_runs": (
        "run_id BIGINT, account STRING, started_at TIMESTAMP, finished_at TIMESTAMP, "
        "landed_at TIMESTAMP, status STRING, metrics ARRAY<STRING>, excluded ARRAY<STRING>"
    ),
    "repo_listings": (
        "run_id BIGINT, repo_id BIGINT, owner STRING, name STRING, full_name STRING, "
        "fork BOOLEAN, archived BOOLEAN, language STRING, open_issues_count BIGINT, "
        "stargazers_count BIGINT"
    ),
    "issue_payloads": (
        "run_id BIGINT, repo STRING, number BIGINT, state STRING, is_pull_request BOOLEAN, "
        "title STRING, labels ARRAY<STRUCT<name: STRING>>, created_at TIMESTAMP"
    ),
    "pull_payloads": (
        "run_id BIGINT, repo STRING, number BIGINT, state STRING, created_at TIMESTAMP, "
        "closed_at TIMESTAMP, merged BOOLEAN, draft BOOLEAN"
    ),
    "commit_payloads": (
        "run_id BIGINT, repo STRING, sha STRING, commit STRUCT<"
        "author: STRUCT<name: STRING, email: STRING, date: TIMESTAMP>, "
        "committer: STRUCT<name: STRING, email: STRING, date: TIMESTAMP>, message: STRING>"
    ),
    "view_traffic": (
        "run_id BIGINT, repo STRING, count BIGINT, uniques BIGINT, "
        "views ARRAY<STRUCT<timestamp: TIMESTAMP, count: BIGINT, uniques: BIGINT>>"
    ),
    "clone_traffic": (
        "run_id BIGINT, repo STRING, count BIGINT, uniques BIGINT, "
        "clones ARRAY<STRUCT<timestamp: TIMESTAMP, count: BIGINT, uniques: BIGINT>>"
    ),
    "referrer_responses": (
        "response_id BIGINT, run_id BIGINT, repo STRING, http_status INT, body STRING"
    ),
    "fetch_errors": (
        "error_id BIGINT, run_id BIGINT, repo STRING, stage STRING, http_status INT, "
        "message STRING, raised_at TIMESTAMP"
    ),
    "history_csv_lines": "line_id BIGINT, file STRING, line_no INT, line STRING",
}

# Metrics a fetch run may list, in the order the collector fetches them.
METRIC_ORDER = ("labels", "commits", "views", "clones", "referrers", "general")

# The six histories: their own columns in order, and the upsert key.
HISTORY_COLUMNS: dict[str, str] = {
    "commits": "date DATE, repo STRING, commits BIGINT",
    "views": "date DATE, repo STRING, views BIGINT",
    "clones": "date DATE, repo STRING, clones BIGINT",
    "referrers": "date DATE, repo STRING, site STRING, views BIGINT",
    "general": (
        "repo STRING, open_issues BIGINT, stars BIGINT, open_prs BIGINT, closed_prs BIGINT, "
        "recent_activity BIGINT, date DATE"
    ),
    "labels": "repo STRING, label STRING, issue_nr BIGINT",
}

HISTORY_KEYS: dict[str, tuple[str, ...]] = {
    "commits": ("date", "repo"),
    "views": ("date", "repo"),
    "clones": ("date", "repo"),
    "referrers": ("date", "repo"),
    "general": ("date", "repo"),
    "labels": ("repo", "label", "issue_nr"),
}

# File names of the legacy CSV histories, per metric.
HISTORY_FILES: dict[str, str] = {
    "commits": "hist_commits.csv",
    "views": "hist_views.csv",
    "clones": "hist_clones.csv",
    "referrers": "hist_refs.csv",
    "general": "hist_general.csv",
    "labels": "hist_labels.csv",
}

# Columns stored beside a dated history's own columns. They record which fetch run
# wrote a row, so later upserts and streams order by run, never by arrival.
PRECEDENCE_COLUMNS = "_run_started_at TIMESTAMP, _run_id BIGINT, _pos INT"
PRECEDENCE_NAMES = ("_run_started_at", "_run_id", "_pos")


def struct_of(ddl: str) -> T.StructType:
    """Parse a column list such as ``"date DATE, repo STRING"`` into a StructType."""
    return T._parse_datatype_string(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]


def stored_schema(metric: str) -> T.StructType:
    """Schema of a stored dated history: own columns plus the precedence columns."""
    return struct_of(HISTORY_COLUMNS[metric] + ", " + PRECEDENCE_COLUMNS)
