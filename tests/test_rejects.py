"""Reject lists name exactly the rows that fail validation (reasons are free text)."""

import pytest

from compare import duckdb_rows
from sample_data import data_dir
from repopulse.plans import jobs
from repopulse.plans.reference_sql import REFERRER_CTES

REFERRER_REJECT_KEYS = "WITH " + REFERRER_CTES.split(",\nchosen AS")[0].strip() + """
SELECT response_id FROM referrer_responses WHERE response_id NOT IN (SELECT response_id FROM accepted)"""

PAYLOAD_REJECT_KEYS = """
SELECT DISTINCT 'commits' AS kind, run_id, repo, sha AS ref FROM commit_payloads
WHERE struct_extract("commit", 'committer') IS NULL
   OR struct_extract(struct_extract("commit", 'committer'), 'date') IS NULL
UNION ALL SELECT DISTINCT 'views', run_id, repo, NULL FROM view_traffic WHERE views IS NULL
UNION ALL SELECT DISTINCT 'clones', run_id, repo, NULL FROM clone_traffic WHERE clones IS NULL
UNION ALL SELECT 'referrers', run_id, repo, CAST(response_id AS VARCHAR) FROM referrer_responses
WHERE response_id IN (""" + REFERRER_REJECT_KEYS + ")"


def _key(v):
    return tuple((x is None, x) for x in v)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_referrer_rejects_keys(spark, dataset):
    base = data_dir(dataset)
    got = sorted(r.response_id for r in jobs.referrer_rejects(spark, base).collect())
    _, want = duckdb_rows(base, REFERRER_REJECT_KEYS)
    assert got == sorted(r[0] for r in want)
    assert got


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_payload_rejects_keys(spark, dataset):
    base = data_dir(dataset)
    df = jobs.payload_rejects(spark, base)
    got = sorted((r.kind, r.run_id, r.repo, r.ref) for r in df.collect())
    assert df.where("reason IS NULL").count() == 0
    assert len(set(got)) == len(got)
    _, want = duckdb_rows(base, PAYLOAD_REJECT_KEYS)
    assert sorted(got, key=_key) == sorted((tuple(r) for r in want), key=_key)
