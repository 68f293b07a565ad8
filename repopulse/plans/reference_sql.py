"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated exactly.

Each constant computes the same table as the job of the same name, written
independently as plain SQL over the landed tables registered as views under their
own names. Tests run both and compare the results as multisets.
"""

from __future__ import annotations

from repopulse.functions import LABEL_COLORS

DAY_US = 86_400_000_000


def _utc_date(expr: str) -> str:
    return f"CAST(({expr}) AT TIME ZONE 'UTC' AS DATE)"


COMMITTER_DATE = "struct_extract(struct_extract(c.\"commit\", 'committer'), 'date')"

# Usable runs and selected repositories. RUN_FILTER narrows the runs seen, e.g. to
# replay the histories as they stood at some date.
RUN_FILTER = "{run_filter}"
BASE_CTES = f"""
runs AS (SELECT * FROM fetch_runs WHERE status <> 'failed' AND ({RUN_FILTER})),
sel_l AS (
  SELECT l.run_id, l.full_name AS repo, any_value(l.repo_id) AS repo_id,
         any_value(l.open_issues_count) AS open_issues_count,
         any_value(l.stargazers_count) AS stargazers_count
  FROM repo_listings l JOIN runs r USING (run_id)
  WHERE NOT l.fork AND NOT coalesce(list_contains(r.excluded, l.name), false)
  GROUP BY l.run_id, l.full_name
),
commit_rows AS (
  SELECT c.run_id, c.repo, c.sha, {COMMITTER_DATE} AS committed_at
  FROM commit_payloads c JOIN sel_l s USING (run_id, repo)
  WHERE {COMMITTER_DATE} IS NOT NULL
),
lookback AS (
  SELECT DISTINCT c.run_id, c.repo, c.sha, {_utc_date('c.committed_at')} AS date
  FROM commit_rows c JOIN runs r USING (run_id)
  WHERE epoch_us(c.committed_at) BETWEEN epoch_us(r.started_at) - 14 * {DAY_US} AND epoch_us(r.started_at)
),
refresh_commits AS (
  SELECT date, repo, commits FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.date, b.repo ORDER BY r.started_at DESC, b.run_id DESC) AS rn
    FROM (SELECT run_id, date, repo, count(*) AS commits FROM lookback GROUP BY ALL) b
    JOIN runs r USING (run_id)
    WHERE list_contains(r.metrics, 'commits')
  ) WHERE rn = 1
)"""


def _traffic_ctes(kind: str, table: str) -> str:
    return f"""
{kind}_days AS (
  SELECT run_id, repo, date, {kind} FROM (
    SELECT t.run_id, t.repo, {_utc_date('t.e.timestamp')} AS date, t.e.count AS {kind},
           row_number() OVER (PARTITION BY t.run_id, t.repo, {_utc_date('t.e.timestamp')} ORDER BY t.pos DESC) AS rn
    FROM (SELECT v.run_id, v.repo, unnest(v.{kind}) AS e, generate_subscripts(v.{kind}, 1) AS pos
          FROM {table} v JOIN sel_l s USING (run_id, repo) WHERE v.{kind} IS NOT NULL) t
  ) WHERE rn = 1
),
refresh_{kind} AS (
  SELECT date, repo, {kind} FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.date, d.repo ORDER BY r.started_at DESC, d.run_id DESC) AS rn
    FROM {kind}_days d JOIN runs r USING (run_id) WHERE list_contains(r.metrics, '{kind}')
  ) WHERE rn = 1
)"""


REFERRER_CTES = """
parsed AS (
  SELECT p.*, json_extract(p.body, '$[*]') AS elems FROM referrer_responses p
  WHERE p.http_status = 200 AND json_valid(p.body) AND json_type(p.body) = 'ARRAY'
),
accepted AS (
  SELECT * FROM parsed
  WHERE coalesce(list_bool_and(list_transform(elems, lambda e:
          coalesce(json_type(e, '$.referrer') = 'VARCHAR', false)
          AND coalesce(json_type(e, '$.count') IN ('BIGINT', 'UBIGINT'), false))), true)
),
chosen AS (
  SELECT a.* FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.run_id, a.repo ORDER BY a.response_id DESC) AS rn
    FROM accepted a JOIN sel_l s USING (run_id, repo)
  ) a WHERE rn = 1
),
snapshot AS (
  SELECT x.run_id, CAST(r.started_at AT TIME ZONE 'UTC' AS DATE) AS date, x.repo,
         json_extract_string(x.e, '$.referrer') AS site, CAST(json_extract(x.e, '$.count') AS BIGINT) AS views,
         CAST(x.pos - 1 AS INTEGER) AS pos, r.started_at, r.metrics
  FROM (SELECT run_id, repo, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM chosen) x
  JOIN runs r USING (run_id)
),
refresh_referrers AS (
  SELECT date, repo, site, views FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.date, s.repo ORDER BY s.started_at DESC, s.run_id DESC, s.pos DESC) AS rn
    FROM snapshot s WHERE list_contains(s.metrics, 'referrers')
  ) WHERE rn = 1
),
refresh_referrers_by_site AS (
  SELECT date, repo, site, views FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.date, s.repo, s.site ORDER BY s.started_at DESC, s.run_id DESC, s.pos DESC) AS rn
    FROM snapshot s WHERE list_contains(s.metrics, 'referrers')
  ) WHERE rn = 1
)"""

GENERAL_CTES = f"""
general_runs AS (SELECT run_id, started_at FROM runs WHERE list_contains(metrics, 'general')),
targets AS (
  SELECT s.*, g.started_at FROM sel_l s JOIN general_runs g USING (run_id)
  WHERE NOT EXISTS (SELECT 1 FROM fetch_errors e WHERE e.run_id = s.run_id AND e.repo = s.repo)
),
pull_counts AS (
  SELECT run_id, repo,
         count(DISTINCT CASE WHEN lower(state) = 'open' THEN number END) AS open_prs,
         count(DISTINCT CASE WHEN lower(state) = 'closed' THEN number END) AS closed_prs
  FROM pull_payloads GROUP BY ALL
),
recent AS (
  SELECT c.run_id, c.repo, count(DISTINCT c.sha) AS n
  FROM commit_payloads c JOIN general_runs g USING (run_id)
  WHERE epoch_us({COMMITTER_DATE}) BETWEEN epoch_us(g.started_at) - 14 * {DAY_US} AND epoch_us(g.started_at)
  GROUP BY ALL
),
general_snapshot AS (
  SELECT t.run_id, t.repo, t.open_issues_count AS open_issues, t.stargazers_count AS stars,
         CAST(coalesce(p.open_prs, 0) AS BIGINT) AS open_prs, CAST(coalesce(p.closed_prs, 0) AS BIGINT) AS closed_prs,
         CAST(coalesce(c.n, 0) AS BIGINT) AS recent_activity, {_utc_date('t.started_at')} AS date, t.started_at
  FROM targets t LEFT JOIN pull_counts p USING (run_id, repo) LEFT JOIN recent c USING (run_id, repo)
),
refresh_general AS (
  SELECT repo, open_issues, stars, open_prs, closed_prs, recent_activity, date FROM (
    SELECT g.*, row_number() OVER (PARTITION BY g.date, g.repo ORDER BY g.started_at DESC, g.run_id DESC) AS rn
    FROM general_snapshot g
  ) WHERE rn = 1
)"""

LABEL_CTES = """
issue_labels AS (
  SELECT DISTINCT i.run_id, i.repo, t.label, i.number AS issue_nr
  FROM issue_payloads i JOIN sel_l s USING (run_id, repo) JOIN runs r USING (run_id)
  CROSS JOIN unnest(CASE
      WHEN len(list_filter(i.labels, lambda x: x.name IS NOT NULL)) > 0
      THEN list_transform(list_filter(i.labels, lambda x: x.name IS NOT NULL), lambda x: lower(x.name))
      ELSE ['unlabeled'] END) AS t(label)
  WHERE i.state = 'open' AND list_contains(r.metrics, 'labels')
),
refresh_labels AS (SELECT DISTINCT repo, label, issue_nr FROM issue_labels)"""

CTES_TEMPLATE = (
    "WITH " + BASE_CTES.strip() + ","
    + _traffic_ctes("views", "view_traffic") + ","
    + _traffic_ctes("clones", "clone_traffic") + ","
    + REFERRER_CTES + "," + GENERAL_CTES + "," + LABEL_CTES + "\n"
)


def ctes(run_filter: str = "TRUE") -> str:
    """The shared CTEs, seeing only runs that meet ``run_filter`` (a SQL predicate)."""
    return CTES_TEMPLATE.replace("{run_filter}", run_filter)


ALL_CTES = ctes()

COLOR_CASE = "CASE {col} " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in LABEL_COLORS.items()) + " END"


def _hierarchy(counts: str) -> str:
    color = COLOR_CASE.format(col="color_label")
    return f"""
, counts AS ({counts}),
nodes AS (
  SELECT 'Repositories/' || repo || '/' || label AS id, 'Repositories/' || repo AS parent, label AS name,
         2 AS depth, count, label AS color_label FROM counts
  UNION ALL
  SELECT 'Repositories/' || repo, 'Repositories', repo, 1, sum(count),
         CASE WHEN min(label) = max(label) THEN min(label) ELSE '(?)' END FROM counts GROUP BY repo
  UNION ALL
  SELECT 'Repositories', '', 'Repositories', 0, sum(count),
         CASE WHEN min(label) = max(label) THEN min(label) ELSE '(?)' END FROM counts HAVING count(*) > 0
)
SELECT id, parent, name, CAST(depth AS INTEGER) AS depth, CAST(count AS BIGINT) AS count, color_label,
       {color} AS color FROM nodes"""


def _top(rows: str) -> str:
    return f"""
, totals AS (SELECT site, CAST(sum(views) AS BIGINT) AS views FROM ({rows}) GROUP BY site),
top AS (SELECT * FROM totals WHERE site IS NOT NULL ORDER BY views DESC, site ASC LIMIT 10)
SELECT site, views, 100.0 * views / sum(views) OVER () AS share_pct,
       CAST(row_number() OVER (ORDER BY views DESC, site ASC) AS INTEGER) AS rank FROM top"""


CURRENT_OPEN_LABELS_CTE = """
, complete AS (
  SELECT s.run_id, s.repo, row_number() OVER (PARTITION BY s.repo ORDER BY r.started_at DESC, r.run_id DESC) AS rn
  FROM sel_l s JOIN runs r USING (run_id)
  WHERE r.status = 'succeeded' AND list_contains(r.metrics, 'labels')
),
current_labels AS (
  SELECT l.repo, l.label, l.issue_nr FROM issue_labels l JOIN complete c USING (run_id, repo) WHERE c.rn = 1
)"""

SELECT_REPOS_SQL = ALL_CTES + "SELECT run_id, repo, repo_id FROM sel_l"

DAILY_COMMITS_SQL = ALL_CTES + f"""
SELECT run_id, date, repo, count(*) AS commits FROM (
  SELECT DISTINCT run_id, repo, sha, {_utc_date('committed_at')} AS date FROM commit_rows
) GROUP BY ALL"""

DAILY_COMMITS_LOOKBACK_SQL = ALL_CTES + "SELECT run_id, date, repo, count(*) AS commits FROM lookback GROUP BY ALL"

DAILY_COMMITS_ALIGNED_SQL = ALL_CTES + f"""
SELECT run_id, date, repo, count(*) AS commits FROM (
  SELECT DISTINCT c.run_id, c.repo, c.sha, {_utc_date('c.committed_at')} AS date
  FROM commit_rows c JOIN runs r USING (run_id)
  WHERE epoch_us(c.committed_at) BETWEEN
        (epoch_us(r.started_at) - 14 * {DAY_US}) // {DAY_US} * {DAY_US} AND epoch_us(r.started_at)
) GROUP BY ALL"""

ISSUE_LABELS_SQL = ALL_CTES + "SELECT run_id, repo, label, issue_nr FROM issue_labels"
DAILY_VIEWS_SQL = ALL_CTES + "SELECT run_id, date, repo, views FROM views_days"
DAILY_CLONES_SQL = ALL_CTES + "SELECT run_id, date, repo, clones FROM clones_days"
REFERRER_SNAPSHOT_SQL = ALL_CTES + "SELECT run_id, date, repo, site, views, pos FROM snapshot"
GENERAL_SNAPSHOT_SQL = ALL_CTES + (
    "SELECT run_id, repo, open_issues, stars, open_prs, closed_prs, recent_activity, date FROM general_snapshot"
)

DISTINCT_DAILY_COMMITS_SQL = ALL_CTES + f"""
SELECT date, repo, count(*) AS commits FROM (
  SELECT DISTINCT {_utc_date('committed_at')} AS date, repo, sha FROM commit_rows
) GROUP BY ALL"""

COMMIT_EROSION_AUDIT_SQL = ALL_CTES + """
, seen AS (SELECT date, repo, count(DISTINCT sha) AS seen_commits FROM lookback l JOIN runs r USING (run_id)
           WHERE list_contains(r.metrics, 'commits') GROUP BY ALL)
SELECT h.date, h.repo, h.commits AS history_commits, s.seen_commits, s.seen_commits - h.commits AS lost
FROM refresh_commits h JOIN seen s USING (date, repo) WHERE h.commits < s.seen_commits"""

REFRESH_COMMITS_HISTORY_SQL = ALL_CTES + "SELECT date, repo, commits FROM refresh_commits"
REFRESH_VIEWS_HISTORY_SQL = ALL_CTES + "SELECT date, repo, views FROM refresh_views"
REFRESH_CLONES_HISTORY_SQL = ALL_CTES + "SELECT date, repo, clones FROM refresh_clones"
REFRESH_REFERRERS_HISTORY_SQL = ALL_CTES + "SELECT date, repo, site, views FROM refresh_referrers"
REFRESH_REFERRERS_BY_SITE_HISTORY_SQL = ALL_CTES + "SELECT date, repo, site, views FROM refresh_referrers_by_site"
REFRESH_GENERAL_HISTORY_SQL = ALL_CTES + (
    "SELECT repo, open_issues, stars, open_prs, closed_prs, recent_activity, date FROM refresh_general"
)
REFRESH_LABELS_HISTORY_SQL = ALL_CTES + "SELECT repo, label, issue_nr FROM refresh_labels"

ISSUE_PR_DISTRIBUTION_SQL = ALL_CTES + CURRENT_OPEN_LABELS_CTE + """
, open_rows AS (
  SELECT DISTINCT i.repo, i.number, i.is_pull_request FROM issue_payloads i
  JOIN complete c ON c.run_id = i.run_id AND c.repo = i.repo AND c.rn = 1
  WHERE i.state = 'open'
)
SELECT c.repo,
       CAST(count(o.number) FILTER (WHERE NOT o.is_pull_request) AS BIGINT) AS open_issues,
       CAST(count(o.number) FILTER (WHERE o.is_pull_request) AS BIGINT) AS open_pulls
FROM complete c LEFT JOIN open_rows o USING (repo) WHERE c.rn = 1 GROUP BY c.repo"""

STAR_HISTORY_SQL = ALL_CTES + """
, daily AS (
  SELECT * FROM (
    SELECT CAST(r.started_at AT TIME ZONE 'UTC' AS DATE) AS date, s.repo, s.stargazers_count AS stars,
           s.open_issues_count AS open_issues,
           row_number() OVER (PARTITION BY CAST(r.started_at AT TIME ZONE 'UTC' AS DATE), s.repo
                              ORDER BY r.started_at DESC, r.run_id DESC) AS rn
    FROM sel_l s JOIN runs r USING (run_id)
  ) WHERE rn = 1
)
SELECT date, repo, stars, open_issues, stars - lag(stars) OVER (PARTITION BY repo ORDER BY date) AS star_change
FROM daily"""

CURRENT_OPEN_LABELS_SQL = ALL_CTES + CURRENT_OPEN_LABELS_CTE + "SELECT repo, label, issue_nr FROM current_labels"
CURRENT_LABEL_HIERARCHY_SQL = ALL_CTES + CURRENT_OPEN_LABELS_CTE + _hierarchy(
    "SELECT repo, label, count(*) AS count FROM current_labels GROUP BY ALL"
)

COMMIT_SHARE_SQL = ALL_CTES + """
SELECT date, repo, commits, 100.0 * commits / nullif(sum(commits) OVER (PARTITION BY date), 0) AS share_pct
FROM refresh_commits"""

COMMIT_SHARE_DENSE_SQL = ALL_CTES + """
, grid AS (SELECT d.date, r.repo FROM (SELECT DISTINCT date FROM refresh_commits) d,
                                      (SELECT DISTINCT repo FROM refresh_commits) r),
dense AS (SELECT g.date, g.repo, CAST(coalesce(h.commits, 0) AS BIGINT) AS commits
          FROM grid g LEFT JOIN refresh_commits h USING (date, repo))
SELECT date, repo, commits, 100.0 * commits / nullif(sum(commits) OVER (PARTITION BY date), 0) AS share_pct FROM dense"""

COMMIT_STACK_SQL = ALL_CTES + """
, firsts AS (SELECT repo, min(date) AS first_date FROM refresh_commits GROUP BY repo),
stacked AS (
  SELECT h.date, h.repo, h.commits,
         CAST(coalesce(sum(h.commits) OVER (PARTITION BY h.date ORDER BY f.first_date, h.repo
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS stack_base
  FROM refresh_commits h JOIN firsts f USING (repo)
)
SELECT date, repo, commits, stack_base, stack_base + commits AS stack_top FROM stacked"""

VIEWS_SERIES_SQL = ALL_CTES + "SELECT date, repo, views FROM refresh_views ORDER BY repo, date"

CUMULATIVE_CLONES_SQL = ALL_CTES + """
SELECT date, repo, clones, CAST(sum(clones) OVER (PARTITION BY repo ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_clones FROM refresh_clones"""

TOP_REFERRERS_SQL = ALL_CTES + _top("SELECT site, views FROM refresh_referrers")
TOP_REFERRERS_LATEST_SQL = ALL_CTES + _top(
    "SELECT site, views FROM (SELECT *, max(date) OVER (PARTITION BY repo) AS latest FROM refresh_referrers) "
    "WHERE date = latest"
)
REFERRER_SITE_TOTALS_SQL = ALL_CTES + (
    "SELECT site, CAST(sum(views) AS BIGINT) AS views FROM refresh_referrers GROUP BY site"
)

LABEL_COUNTS_SQL = ALL_CTES + "SELECT repo, label, count(*) AS count FROM refresh_labels GROUP BY ALL"
LABEL_HIERARCHY_SQL = ALL_CTES + _hierarchy("SELECT repo, label, count(*) AS count FROM refresh_labels GROUP BY ALL")
LABEL_COLORS_SQL = ALL_CTES + (
    "SELECT label, " + COLOR_CASE.format(col="label") + " AS color FROM (SELECT DISTINCT label FROM refresh_labels)"
)

GENERAL_LATEST_SQL = ALL_CTES + """
SELECT repo, open_issues, stars, open_prs, closed_prs, recent_activity, date FROM (
  SELECT *, row_number() OVER (PARTITION BY repo ORDER BY date DESC) AS rn FROM refresh_general
) WHERE rn = 1"""

FETCH_ERROR_SUMMARY_SQL = """
SELECT r.account, e.stage, e.http_status, count(*) AS errors, count(DISTINCT e.repo) AS repos,
       count(DISTINCT e.run_id) AS runs, max(e.raised_at) AS last_raised_at
FROM fetch_errors e JOIN fetch_runs r USING (run_id) GROUP BY ALL"""

FETCH_RUN_COVERAGE_SQL = ALL_CTES + """
, ref_flags AS (
  SELECT p.run_id, p.repo, bool_or(a.response_id IS NOT NULL) AS ok
  FROM referrer_responses p LEFT JOIN accepted a USING (response_id) GROUP BY ALL
),
flags AS (
  SELECT s.run_id,
         count(*) AS selected,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM view_traffic v WHERE v.run_id = s.run_id AND v.repo = s.repo)) AS views_rows,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clone_traffic v WHERE v.run_id = s.run_id AND v.repo = s.repo)) AS clones_rows,
         count(*) FILTER (WHERE f.ok) AS referrers_ok,
         count(*) FILTER (WHERE f.ok = false) AS referrers_rejected,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fetch_errors e WHERE e.run_id = s.run_id AND e.repo = s.repo)) AS errored
  FROM sel_l s LEFT JOIN ref_flags f USING (run_id, repo) GROUP BY s.run_id
)
SELECT r.run_id, r.account, r.status,
       CAST(coalesce(f.selected, 0) AS BIGINT) AS selected, CAST(coalesce(f.views_rows, 0) AS BIGINT) AS views_rows,
       CAST(coalesce(f.clones_rows, 0) AS BIGINT) AS clones_rows, CAST(coalesce(f.referrers_ok, 0) AS BIGINT) AS referrers_ok,
       CAST(coalesce(f.referrers_rejected, 0) AS BIGINT) AS referrers_rejected, CAST(coalesce(f.errored, 0) AS BIGINT) AS errored
FROM runs r LEFT JOIN flags f USING (run_id)"""


def all_sql() -> dict[str, str]:
    """Reference SQL per job name. Streams must end equal to their batch refresh."""
    out = {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
    for metric in ("commits", "views", "clones", "referrers", "general", "labels"):
        out[f"stream_{metric}_history"] = out[f"refresh_{metric}_history"]
    return out
