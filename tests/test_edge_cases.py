"""Edge cases of the extraction, upsert and report rules, on hand-written rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from landed import commit, listing, run, ts, write_landed
from repopulse.operators import reports
from repopulse.operators.upsert import keep_last, upsert
from repopulse.plans import jobs
from repopulse.plans.exports import export_csv, read_history_csv
from repopulse.plans.reporting import build_reports
from repopulse.plans.store import DatedHistory, LabelsHistory
from repopulse.sources import parse_responses

D = dt.date(2025, 11, 1)


def tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_replaces_not_adds(spark):
    store = DatedHistory(spark, tmp() + "/commits", "commits")
    store.write(spark.createDataFrame([(D, "a/x", 5)], "date DATE, repo STRING, commits BIGINT"))
    store.upsert(spark.createDataFrame([(D, "a/x", 2)], "date DATE, repo STRING, commits BIGINT"))
    assert rows(store.read(), "date", "repo", "commits") == [(D, "a/x", 2)]


def test_empty_batch_leaves_table_untouched(spark):
    store = DatedHistory(spark, tmp() + "/commits", "commits")
    dup = spark.createDataFrame([(D, "a/x", 5), (D, "a/x", 6)], "date DATE, repo STRING, commits BIGINT")
    store.write(dup)
    store.upsert(spark.createDataFrame([], "date DATE, repo STRING, commits BIGINT"))
    assert rows(store.read(), "commits") == [(5,), (6,)]


def test_upsert_twice_equals_once(spark):
    store = DatedHistory(spark, tmp() + "/commits", "commits")
    store.write(spark.createDataFrame([(D, "a/x", 5), (D, "a/y", 1)], "date DATE, repo STRING, commits BIGINT"))
    batch = spark.createDataFrame([(D, "a/x", 2), (D + dt.timedelta(days=1), "a/x", 4)], "date DATE, repo STRING, commits BIGINT")
    store.upsert(batch)
    once = rows(store.read(), "date", "repo", "commits")
    store.upsert(batch)
    assert rows(store.read(), "date", "repo", "commits") == once
    assert once == [(D, "a/x", 2), (D, "a/y", 1), (D + dt.timedelta(days=1), "a/x", 4)]


def test_missing_history_is_empty_and_typed(spark):
    store = DatedHistory(spark, tmp() + "/nothing", "views")
    assert store.read().count() == 0
    assert store.read().columns == ["date", "repo", "views"]
    assert LabelsHistory(spark, tmp() + "/nothing").read().count() == 0
    assert read_history_csv(spark, tmp() + "/nothing.csv", "labels").count() == 0


def test_corrupt_history_csv_raises(spark):
    path = tmp() + "/bad"
    spark.createDataFrame([("garbage;;;",)], "value STRING").write.text(path)
    with pytest.raises(Exception):
        read_history_csv(spark, path, "labels").collect()


def test_added_column_is_null_in_old_rows(spark):
    old = spark.createDataFrame([(D, "a/x", 5)], "date DATE, repo STRING, commits BIGINT")
    new = spark.createDataFrame([(D, "a/y", 2, "n")], "date DATE, repo STRING, commits BIGINT, note STRING")
    out = upsert(old, new, ["date", "repo"])
    assert rows(out, "repo", "note") == [("a/x", None), ("a/y", "n")]


def test_absent_key_column_is_ignored(spark):
    df = spark.createDataFrame([("a/x", 1, 0), ("a/x", 2, 1)], "repo STRING, v INT, pos INT")
    assert rows(keep_last(df, ["date", "repo"], ["pos"]), "repo", "v") == [("a/x", 2)]


# Made-up fetch records: one account, two runs, bodies with one good and one bad response.
def _referrer_land(spark):
    return write_landed(spark, {
        "fetch_runs": [run(1, started="2025-11-01T06:00:00"), run(2, started="2025-11-02T06:00:00")],
        "repo_listings": [listing(1, "x"), listing(2, "x")],
        "referrer_responses": [
            (10, 1, "acme/x", 200, '[{"referrer": "s.example", "count": 9}, {"referrer": "t.example", "count": 1}]'),
            (11, 2, "acme/x", 200, '[{"referrer": "s.example", "count": "3"}]'),
        ],
    })


def test_only_last_listed_referrer_survives_on_date_repo_key(spark):
    base = _referrer_land(spark)
    assert rows(jobs.refresh_referrers_history(spark, base), "site", "views") == [("t.example", 1)]
    assert rows(jobs.refresh_referrers_by_site_history(spark, base), "site", "views") == [("s.example", 9), ("t.example", 1)]
    assert rows(jobs.referrer_rejects(spark, base), "response_id") == [(11,)]


def test_referrer_body_validation(spark):
    # Made-up response bodies covering each rejection rule.
    bodies = [
        (1, 200, '[{"referrer": "a", "count": 3, "uniques": 1}]', True),
        (2, 200, "[]", True),
        (3, 200, '[\n  {\n    "referrer": "a",\n    "count": 2\n  }\n]', True),
        (4, 200, '[{"referrer": "a", "count": "3"}]', False),
        (5, 200, '[{"referrer": "a", "count": null}]', False),
        (6, 200, '[{"referrer": "a", "cou', False),
        (7, 200, '{"message": "x"}', False),
        (8, 200, '[{"referrer": 5, "count": 3}]', False),
        (9, 200, '[{"referrer": "a", "count": 3.5}]', False),
        (10, 403, '{"message": "Must have push access"}', False),
        (11, 502, "<html><body>502 Bad Gateway</body></html>", False),
        (12, 200, "[1, 2]", False),
    ]
    df = spark.createDataFrame([(i, 1, "acme/x", s, b) for i, s, b, _ in bodies],
                               "response_id BIGINT, run_id BIGINT, repo STRING, http_status INT, body STRING")
    got = {r["response_id"]: r["reject_reason"] is None for r in parse_responses(df).collect()}
    assert got == {i: ok for i, _, _, ok in bodies}


def test_lookback_boundary_day(spark):
    # As of 2025-11-15 12:00 the cut-off is 2025-11-01 12:00: the 09:00 commit is out.
    base = write_landed(spark, {
        "fetch_runs": [run(1, started="2025-11-15T12:00:00")],
        "repo_listings": [listing(1, "x")],
        "commit_payloads": [
            commit(1, "acme/x", "a" * 40, "2025-11-01T09:00:00"),
            commit(1, "acme/x", "b" * 40, "2025-11-01T15:00:00"),
            commit(1, "acme/x", "b" * 40, "2025-11-01T15:00:00"),
            commit(1, "acme/x", "c" * 40, None),
        ],
    })
    assert rows(jobs.daily_commits_lookback(spark, base), "date", "commits") == [(D, 1)]
    assert rows(jobs.daily_commits_aligned(spark, base), "date", "commits") == [(D, 2)]
    assert rows(jobs.daily_commits(spark, base), "date", "commits") == [(D, 2)]


def test_labels_flattening_rules(spark):
    base = write_landed(spark, {
        "fetch_runs": [run(1)],
        "repo_listings": [listing(1, "x"), listing(1, "fork", fork=True)],
        "issue_payloads": [
            (1, "acme/x", 1, "open", False, "t", None, ts("2025-10-01T00:00:00")),
            (1, "acme/x", 2, "open", False, "t", [], ts("2025-10-01T00:00:00")),
            (1, "acme/x", 3, "open", True, "t", [("Bug",), ("bug",), (" bug",)], ts("2025-10-01T00:00:00")),
            (1, "acme/x", 4, "closed", False, "t", [("bug",)], ts("2025-10-01T00:00:00")),
            (1, "acme/x", 5, "open", False, "t", [(None,)], ts("2025-10-01T00:00:00")),
            (1, "acme/fork", 6, "open", False, "t", [("bug",)], ts("2025-10-01T00:00:00")),
        ],
    })
    assert rows(jobs.refresh_labels_history(spark, base), "issue_nr", "label") == [
        (1, "unlabeled"), (2, "unlabeled"), (3, " bug"), (3, "bug"), (5, "unlabeled")
    ]


def test_forks_and_excluded_names(spark):
    base = write_landed(spark, {
        "fetch_runs": [run(1, excluded=["skip"]), run(2, status="failed")],
        "repo_listings": [listing(1, "x"), listing(1, "f", fork=True), listing(1, "skip"), listing(1, "Skip"),
                          listing(1, "x"), listing(2, "x")],
    })
    assert rows(jobs.select_repos(spark, base), "run_id", "repo") == [(1, "acme/Skip"), (1, "acme/x")]


def test_idle_repository_gets_zero_general_row(spark):
    base = write_landed(spark, {
        "fetch_runs": [run(1)],
        "repo_listings": [listing(1, "idle", issues=3, stars=7), listing(1, "broken")],
        "fetch_errors": [(1, 1, "acme/broken", "views", 403, "no", ts("2025-11-01T06:01:00"))],
    })
    got = jobs.general_snapshot(spark, base).collect()
    assert [(r.repo, r.open_issues, r.stars, r.open_prs, r.closed_prs, r.recent_activity) for r in got] == [
        ("acme/idle", 3, 7, 0, 0, 0)
    ]


def test_running_clone_total(spark):
    h = spark.createDataFrame(
        [(D + dt.timedelta(days=3), "a/x", 4), (D, "a/x", 3), (D + dt.timedelta(days=1), "a/x", 0)],
        "date DATE, repo STRING, clones BIGINT",
    )
    assert rows(reports.cumulative_clones(h), "date", "cum_clones") == [
        (D, 3), (D + dt.timedelta(days=1), 3), (D + dt.timedelta(days=3), 7)
    ]


def test_top_ten_tie_keeps_lower_site_name(spark):
    sites = [(f"s{i:02d}", 100 - i) for i in range(9)] + [("b-tie", 50), ("a-tie", 50), ("z", 1)]
    h = spark.createDataFrame([(D, "a/x", s, v) for s, v in sites], "date DATE, repo STRING, site STRING, views BIGINT")
    top = reports.top_sites(reports.site_totals(h)).collect()
    assert [r.site for r in sorted(top, key=lambda r: r["rank"])][-1] == "a-tie"
    assert abs(sum(r.share_pct for r in top) - 100.0) < 1e-9


def test_parent_colour(spark):
    counts = spark.createDataFrame([("a/one", "bug", 2), ("a/two", "bug", 1), ("a/two", "question", 1)],
                                   "repo STRING, label STRING, count BIGINT")
    nodes = {r.id: r for r in reports.label_hierarchy(counts).collect()}
    assert nodes["Repositories/a/one"].color_label == "bug"
    assert nodes["Repositories/a/one"].color == "#d62728"
    assert nodes["Repositories/a/two"].color_label == "(?)"
    assert nodes["Repositories"]["count"] == 4
    assert nodes["Repositories"].parent == ""
    assert reports.label_hierarchy(counts.limit(0)).count() == 0


def test_awkward_text_survives_csv_round_trip(spark):
    # Made-up label texts that break naive CSV handling.
    labels = ["n/a", "a/b", 'say "hi", ok', " bug", "bug ", "null", "", "🐛 bug", "Ärger", "line\nbreak"]
    df = spark.createDataFrame([("acme/2048", t, i) for i, t in enumerate(labels)], "repo STRING, label STRING, issue_nr BIGINT")
    path = tmp() + "/labels.csv"
    export_csv(df, path, "labels")
    back = read_history_csv(spark, path, "labels")
    assert rows(back, "repo", "label", "issue_nr") == rows(df, "repo", "label", "issue_nr")


def test_report_skipped_when_column_missing(spark):
    views = spark.createDataFrame([(D, "a/x", 1)], "date DATE, repo STRING, visits BIGINT")
    assert "views" not in build_reports({"views": views})


def test_share_sums_to_100_and_stack_tops(spark):
    base = write_landed(spark, {
        "fetch_runs": [run(1, started="2025-11-03T06:00:00")],
        "repo_listings": [listing(1, "x"), listing(1, "y")],
        "commit_payloads": [commit(1, "acme/x", f"{i:040d}", "2025-11-02T10:00:00") for i in range(3)]
        + [commit(1, "acme/y", f"{i + 9:040d}", "2025-11-02T11:00:00") for i in range(1)]
        + [commit(1, "acme/y", "f" * 40, "2025-11-01T11:00:00")],
    })
    share = jobs.commit_share(spark, base)
    sums = share.groupBy("date").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-9 for r in sums)
    stack = rows(jobs.commit_stack(spark, base), "date", "repo", "stack_base", "stack_top")
    # acme/y appears first (2025-11-01), so it stacks below acme/x on 2025-11-02.
    assert stack == [(D, "acme/y", 0, 1), (D + dt.timedelta(days=1), "acme/x", 1, 4), (D + dt.timedelta(days=1), "acme/y", 0, 1)]
    dense = jobs.commit_share_dense(spark, base)
    assert dense.count() == 4


@pytest.mark.parametrize("parts", [1, 5])
def test_stack_order_independent_of_partitioning(spark, parts):
    # Made-up repositories whose names share prefixes of different lengths.
    names = ["a/x", "a/xy", "a/y", "ab/x", "b", "ä/z", "A/q"]
    first = [D + dt.timedelta(days=i % 3) for i in range(len(names))]
    data = [(f + dt.timedelta(days=k), n, i + k + 1) for i, (n, f) in enumerate(zip(names, first)) for k in range(3)]
    h = spark.createDataFrame(data, "date DATE, repo STRING, commits BIGINT")
    got = {(r.date, r.repo): (r.stack_base, r.stack_top) for r in reports.commit_stack(h.repartition(parts)).collect()}
    firsts = {n: min(d for d, m, _ in data if m == n) for n in names}
    for d, n, c in data:
        below = sum(c2 for d2, n2, c2 in data
                    if d2 == d and (firsts[n2], n2.encode()) < (firsts[n], n.encode()))
        assert got[(d, n)] == (below, below + c)


def test_json_landing_gives_same_results(spark):
    from repopulse.plans.histories import fold, batches
    from repopulse.schemas import LANDED
    from repopulse.sources import Landing

    src = jobs._land(spark, write_landed(spark, {
        "fetch_runs": [run(1, started="2025-11-03T06:00:00")],
        "repo_listings": [listing(1, "x")],
        "commit_payloads": [commit(1, "acme/x", f"{i:040d}", "2025-11-02T10:00:00") for i in range(3)],
        "referrer_responses": [(5, 1, "acme/x", 200, '[{"referrer": "s.example", "count": 4}]')],
    }))
    out = tmp()
    for name in LANDED:
        src.table(name).write.json(f"{out}/{name}.json")
    as_json = Landing(spark, out, fmt="json")
    for metric in ("commits", "referrers"):
        a = fold(batches(src, metric), metric).drop("_run_started_at").collect()
        b = fold(batches(as_json, metric), metric).drop("_run_started_at").collect()
        assert sorted(a) == sorted(b) and a


def test_refresh_rerun_is_idempotent(spark):
    import os

    from repopulse.plans.histories import refresh_dated
    from repopulse.sources import Landing

    from sample_data import data_dir

    land = Landing(spark, data_dir("sf0.01"))
    path = tmp() + "/commits"
    first = sorted(refresh_dated(spark, land, "commits", path).read().collect())
    files_before = sorted(os.listdir(path))
    second = sorted(refresh_dated(spark, land, "commits", path).read().collect())
    assert first == second
    assert sorted(os.listdir(path)) == files_before


def test_upsert_rewrites_only_touched_dates(spark):
    store = DatedHistory(spark, tmp() + "/commits", "commits")
    days = [D + dt.timedelta(days=i) for i in range(5)]
    store.write(spark.createDataFrame([(d, "a/x", 1) for d in days], "date DATE, repo STRING, commits BIGINT"))

    def files():
        return {r[0]: r[1] for r in store.read_stored().select("date", F.input_file_name()).collect()}

    before = files()
    store.upsert(spark.createDataFrame([(days[2], "a/x", 7)], "date DATE, repo STRING, commits BIGINT"))
    after = files()
    assert [d for d in days if before[d] != after[d]] == [days[2]]
    assert rows(store.read(), "date", "commits") == [(d, 7 if d == days[2] else 1) for d in days]


def test_packed_ids_differ_where_the_ids_do(spark):
    from repopulse.functions import packed_sha

    # Made-up ids: digits in both cases, a line end, and a text whose own bytes are those of a packed id.
    ids = ["a" * 40, "A" * 40, "a" * 40 + "\n", "a" * 39, "61" * 20, "a" * 20, "", None]
    packed = [row[0] for row in spark.createDataFrame([(i,) for i in ids], "sha string").select(packed_sha("sha")).collect()]
    assert len(set(packed)) == len(ids)
    assert len(packed[0]) == 20 and packed[-1] is None
