"""Dates are UTC calendar dates whatever the session time zone is."""

import pytest

from compare import assert_same
from sample_data import data_dir
from repopulse.plans import jobs
from repopulse.plans.reference_sql import all_sql

DATE_JOBS = ["daily_commits_lookback", "daily_views", "referrer_snapshot", "general_snapshot",
             "refresh_commits_history"]


@pytest.mark.parametrize("name", DATE_JOBS)
def test_dates_do_not_follow_session_zone(spark, name):
    base = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        df = getattr(jobs, name)(spark, base)
        assert_same(df, base, all_sql()[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
