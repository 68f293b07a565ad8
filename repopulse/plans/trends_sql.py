"""Reference SQL (DuckDB dialect) for the trend jobs, written independently of them."""

from __future__ import annotations

from repopulse.plans.reference_sql import ALL_CTES, COMMITTER_DATE

LISTED = """
, listed AS (
  SELECT l.run_id, l.full_name AS repo, l.repo_id, r.started_at, r.status, r.metrics
  FROM repo_listings l JOIN runs r USING (run_id)
  WHERE NOT l.fork AND NOT coalesce(list_contains(r.excluded, l.name), false) AND l.repo_id IS NOT NULL
), owners AS (SELECT run_id, repo, min(repo_id) AS repo_id FROM listed GROUP BY ALL)"""

OPEN_PULLS_BY_DAY_SQL = f"""{ALL_CTES}{LISTED},
latest AS (
  SELECT run_id, repo, repo_id FROM listed l
  WHERE list_contains(metrics, 'general')
    AND NOT EXISTS (SELECT 1 FROM fetch_errors e WHERE e.run_id = l.run_id AND e.repo = l.repo)
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY started_at DESC, run_id DESC, repo DESC) = 1
),
pulls AS (
  SELECT DISTINCT repo_id, repo, p.number, CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS o,
         CAST(p.closed_at AT TIME ZONE 'UTC' AS DATE) AS c, coalesce(p.merged, false) AS m
  FROM pull_payloads p JOIN latest USING (run_id, repo) JOIN owners USING (run_id, repo, repo_id)
  WHERE coalesce(p.closed_at >= p.created_at, lower(p.state) <> 'closed')
),
days AS (SELECT repo_id, repo, o AS date FROM pulls UNION SELECT repo_id, repo, c FROM pulls WHERE c IS NOT NULL)
SELECT d.date, d.repo_id, d.repo, count(*) FILTER (WHERE o = d.date) AS opened,
       count(*) FILTER (WHERE c = d.date AND m) AS merged, count(*) FILTER (WHERE c = d.date AND NOT m) AS dropped,
       count(*) FILTER (WHERE o <= d.date AND (c IS NULL OR c > d.date)) AS open_pulls
FROM days d JOIN pulls p USING (repo_id) GROUP BY ALL"""

SHARED_COMMIT_REPOS_SQL = f"""{ALL_CTES}{LISTED},
shas AS (SELECT DISTINCT repo, sha FROM commit_payloads JOIN sel_l USING (run_id, repo)),
totals AS (SELECT repo, count(*) AS n FROM shas GROUP BY repo)
SELECT a.repo AS repo_a, b.repo AS repo_b, count(*) AS shared_commits, any_value(x.n) AS commits_a, any_value(y.n) AS commits_b,
       EXISTS (SELECT 1 FROM listed l JOIN listed k USING (repo_id) WHERE l.repo = a.repo AND k.repo = b.repo) AS renamed
FROM shas a JOIN shas b ON a.sha = b.sha AND a.repo < b.repo JOIN totals x ON x.repo = a.repo JOIN totals y ON y.repo = b.repo
GROUP BY a.repo, b.repo"""


def _gaps(metric: str, table: str) -> str:
    return f"""
SELECT '{metric}' AS metric, g.repo, s AS start_date, e AS end_date, CAST(e - s + 1 AS BIGINT) AS days,
       (SELECT count(*) FROM generate_series(0, e - s) t(i) WHERE NOT EXISTS (
          SELECT 1 FROM {table} v JOIN sel_l USING (run_id, repo) JOIN runs r USING (run_id)
          WHERE v.repo = g.repo AND v.{metric} IS NOT NULL AND list_contains(r.metrics, '{metric}')
            AND CAST(r.started_at AT TIME ZONE 'UTC' AS DATE) BETWEEN s + CAST(i AS INT) AND s + CAST(i AS INT) + 14)) AS lost_days
FROM (SELECT repo, lag(date) OVER (PARTITION BY repo ORDER BY date) + 1 AS s, date - 1 AS e
      FROM refresh_{metric} WHERE date IS NOT NULL) g WHERE s <= e"""


TRAFFIC_GAPS_SQL = f"{ALL_CTES}{_gaps('views', 'view_traffic')} UNION ALL {_gaps('clones', 'clone_traffic')}"

TRAFFIC_OUTLIERS_SQL = f"""{ALL_CTES},
pairs AS (
  SELECT a.date, a.repo, a.views, b.views AS before, median(b.views) OVER (PARTITION BY a.repo, a.date) AS usual
  FROM refresh_views a JOIN refresh_views b ON a.repo = b.repo AND b.date BETWEEN a.date - 28 AND a.date - 1
),
found AS (
  SELECT date, repo, any_value(views) AS views, CAST(any_value(usual) AS DOUBLE) AS usual_views FROM pairs
  WHERE views IS NOT NULL AND before IS NOT NULL
  GROUP BY date, repo HAVING count(*) >= 7 AND any_value(views) > any_value(usual) + 6 * greatest(median(abs(before - usual)), 1)
),
around AS (
  SELECT f.date, f.repo, max(s.date) FILTER (WHERE s.date <= f.date) AS d1, min(s.date) FILTER (WHERE s.date > f.date) AS d2
  FROM found f JOIN refresh_referrers_by_site s USING (repo) GROUP BY ALL
),
rises AS (
  SELECT a.date, a.repo, s.site, coalesce(sum(s.views) FILTER (WHERE s.date = d2), 0) - coalesce(sum(s.views) FILTER (WHERE s.date = d1), 0) AS rise
  FROM around a JOIN refresh_referrers_by_site s ON s.repo = a.repo AND s.date IN (d1, d2)
  WHERE d1 IS NOT NULL AND d2 IS NOT NULL GROUP BY ALL
),
best AS (SELECT * FROM rises WHERE rise > 0 QUALIFY row_number() OVER (PARTITION BY repo, date ORDER BY rise DESC, site) = 1)
SELECT f.date, f.repo, f.views, f.usual_views, b.site, CAST(b.rise AS BIGINT) AS site_rise
FROM found f LEFT JOIN best b ON b.repo = f.repo AND b.date = f.date"""

CONTRIBUTOR_REPORT_SQL = f"""{ALL_CTES}{LISTED},
delivered AS (
  SELECT o.repo_id, c.sha, {COMMITTER_DATE} AS committed_at, lower(struct_extract(struct_extract(c."commit", 'author'), 'email')) AS person
  FROM commit_payloads c JOIN owners o USING (run_id, repo) JOIN runs r USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY o.repo_id, c.sha ORDER BY r.started_at DESC, c.run_id DESC) = 1
),
made AS (
  SELECT CAST(date_trunc('month', committed_at AT TIME ZONE 'UTC') AS DATE) AS month, repo_id, person, count(*) AS n
  FROM delivered WHERE committed_at IS NOT NULL AND person IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY month, repo_id) AS total, min(month) OVER (PARTITION BY repo_id, person) AS first_month,
         sum(n) OVER (PARTITION BY month, repo_id ORDER BY n DESC, person ROWS UNBOUNDED PRECEDING) - n AS above
  FROM made
),
names AS (SELECT repo_id, repo FROM listed QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY started_at DESC, run_id DESC, repo DESC) = 1)
SELECT month, repo_id, any_value(repo) AS repo, CAST(sum(n) AS BIGINT) AS commits, count(*) AS contributors,
       count(*) FILTER (WHERE first_month = month) AS new_contributors, count(*) FILTER (WHERE 2 * above < total) AS core_contributors
FROM ranked JOIN names USING (repo_id) GROUP BY month, repo_id"""


def all_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {name.removesuffix("_SQL").lower(): value for name, value in globals().items() if name.endswith("_SQL")}
