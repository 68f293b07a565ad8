"""Trend jobs against reference SQL, and rows made up here with results worked out by hand."""

import datetime as dt

import pytest

from compare import assert_same
from sample_data import data_dir
from repopulse.operators.trends import age_percentiles, contributors, missing_days, open_pulls, shared_commits, unusual_views, with_rising_site
from repopulse.plans import trends
from repopulse.plans.trends_sql import all_sql

D = dt.date(2025, 9, 1)


def day(n):
    return D + dt.timedelta(days=n)


def at(n, hour=12):
    return dt.datetime(2025, 9, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(all_sql()))
def test_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    assert_same(getattr(trends, name)(spark, base), base, all_sql()[name])


def test_open_pulls(spark):
    pulls = [
        ("open", at(0), None, None), ("OPEN", at(3), None, None), ("closed", at(0), at(2), True), ("closed", at(2), at(2), False),
        ("closed", at(1), None, None), ("closed", at(5), at(4), True),  # skipped
    ]
    table = spark.createDataFrame([(7, "o/a", *p) for p in pulls], "repo_id long, repo string, state string, created_at timestamp, closed_at timestamp, merged boolean")
    assert rows(open_pulls(table)) == [(day(0), 7, "o/a", 2, 0, 0, 2), (day(2), 7, "o/a", 1, 1, 1, 1), (day(3), 7, "o/a", 1, 0, 0, 2)]


def test_ages_keep_their_rank_error(spark):
    ages = {("x", "x/a"): [(i * 7919) % 20_000 for i in range(20_000)], ("x", "x/b"): [-1, 5, 9], ("y", "y/a"): [3] * 50}
    table = spark.createDataFrame([(D, *k, v) for k, values in ages.items() for v in values], "month date, account string, repo string, age long")
    found = {(r.account, r.repo): r for r in age_percentiles(table).collect()}
    groups = {**ages, ("x", None): ages["x", "x/a"] + ages["x", "x/b"], ("y", None): ages["y", "y/a"], (None, None): sum(ages.values(), [])}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        n = len(values)
        assert found[key].issues == n
        for p, value in ((0.5, found[key].p50_days), (0.9, found[key].p90_days)):
            assert sum(v < value for v in values) <= (p + 0.01) * n and sum(v <= value for v in values) >= (p - 0.01) * n


def test_shared_commits(spark):
    shas = {"a": "123", "b": "234", "c": "34", "d": "9", "é": "4"}
    delivered = spark.createDataFrame([(repo, sha) for repo, s in shas.items() for sha in s], "repo string, sha string")
    names = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "c"), (3, "d")], "repo_id long, repo string")
    assert rows(shared_commits(delivered, names)) == [
        ("a", "b", 2, 3, 3, True), ("a", "c", 1, 3, 2, False), ("b", "c", 2, 3, 2, False), ("b", "é", 1, 3, 1, False), ("c", "é", 1, 2, 1, False)
    ]


def test_missing_days(spark):
    history = spark.createDataFrame([("a", day(n)) for n in (0, 1, 5, 50, 51)] + [("b", day(3)), ("a", None)], "repo string, date date")
    fetched = spark.createDataFrame([("a", day(4)), ("a", day(20)), ("a", day(22)), ("a", day(22)), ("b", day(4))], "repo string, day date")
    # Days 6 to 22 are reported by the fetches of day 20 and 22.
    assert rows(missing_days(history, fetched)) == [("a", day(2), day(4), 3, 0), ("a", day(6), day(49), 44, 27)]
    assert {r.lost_days for r in missing_days(history, fetched.where("false")).collect()} == {3, 44}


def test_outliers_and_their_sites(spark):
    usual = [(day(2 * n), "a", 10 + n % 3) for n in range(10)]
    views = spark.createDataFrame([*usual, (day(20), "a", 17), (day(21), "a", 18), (day(22), "a", None), (day(90), "a", 500)], "date date, repo string, views long")
    days = unusual_views(views)
    assert rows(days) == [(day(21), "a", 18, 11.0)]
    sites = [(day(19), "a", "x", 5), (day(19), "a", "y", 1), (day(23), "a", "y", 4), (day(23), "a", "z", 3), (day(23), "a", "w", 3), (day(30), "a", "x", 99)]
    referrers = spark.createDataFrame(sites, "date date, repo string, site string, views long")
    # Sites w, y and z rose by 3 each.
    assert rows(with_rising_site(days, referrers)) == [(day(21), "a", 18, 11.0, "w", 3)]
    assert rows(with_rising_site(days, referrers.where("date < '2025-09-22'"))) == [(day(21), "a", 18, 11.0, None, None)]


def test_contributors(spark):
    later = dt.date(2025, 10, 1)
    commits = [(D, 1, "a")] * 4 + [(D, 1, p) for p in "bbccd"] + [(later, 1, "a"), (later, 1, "e")]
    found = rows(contributors(spark.createDataFrame(commits, "month date, repo_id long, person string")))
    # 9 commits: a has 4, so one more person is needed for half of them.
    assert sorted(found) == [(D, 1, 9, 4, 4, 2), (later, 1, 2, 2, 1, 1)]
