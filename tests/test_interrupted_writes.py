"""Histories after interrupted writes and emptied dates."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from repopulse.plans.legacy import import_history
from repopulse.plans.store import DatedHistory, LabelsHistory
from repopulse.sources import parse_lines
from repopulse.sources.legacy_csv import split_fields
from repopulse.sources.referrers import parse_responses


LABELS = "repo string, label string, issue_nr long"
COMMITS = "date date, repo string, commits long"
DAYS = [dt.date(2025, 9, 1) + dt.timedelta(days=i) for i in range(4)]


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def content(store):
    return sorted(map(tuple, store.read().collect()), key=str)


@pytest.mark.parametrize("step", ["_put", "_use", "half a list"])
def test_stopped_write_leaves_the_old_content(spark, tmp_path, monkeypatch, step):
    commits, labels = DatedHistory(spark, str(tmp_path / "commits"), "commits"), LabelsHistory(spark, str(tmp_path / "labels"))
    old_commits = [(day, f"o/{r}", 4) for day in DAYS[:3] for r in "ab"]
    old_labels = [(f"o/{i}", "bug", i) for i in range(40)]
    new_commits = spark.createDataFrame([(day, "o/a", 9) for day in DAYS[1:]], COMMITS)
    new_labels = spark.createDataFrame([(f"o/{i}", "new", i) for i in range(0, 60, 3)], LABELS)
    commits.write(spark.createDataFrame(old_commits, COMMITS))
    labels.write(spark.createDataFrame(old_labels, LABELS))
    for store, old, batch in ((commits, old_commits, new_commits), (labels, old_labels, new_labels)):
        for _ in range(2):
            if step == "half a list":
                Path(store.path, "in_use", "0").mkdir(exist_ok=True)
                Path(store.path, "in_use", "0", "part-0.json").write_text('{"number":2,"buck')
            else:
                with monkeypatch.context() as patch, pytest.raises(Stopped):
                    patch.setattr(store, step, stop)
                    store.upsert(batch)
            assert content(store) == sorted(old, key=str)
        store.upsert(batch)
        changed = set(map(tuple, batch.collect()))
        kept = [r for r in old if store is labels or r[:2] not in {c[:2] for c in changed}]
        assert content(store) == sorted([*kept, *changed], key=str)


def test_new_labels_rewrite_only_their_buckets(spark, tmp_path):
    store = LabelsHistory(spark, str(tmp_path / "labels"))
    rows = [(f"o/{i % 50}", None if i % 9 == 0 else f"l{i}", i) for i in range(300)] + [(None, "x", 1)]
    store.upsert(spark.createDataFrame(rows, LABELS))

    def files():
        return set(store._rows(store._in_use()).select(F.input_file_name()).distinct().toPandas().iloc[:, 0])

    before = files()
    # Known rows change nothing, and a new one rewrites one bucket.
    store.upsert(spark.createDataFrame([*rows[:90], rows[0]], LABELS))
    assert files() == before
    store.upsert(spark.createDataFrame([*rows[:90], ("o/7", "new", 1)], LABELS))
    assert len(files() - before) == 1
    assert content(store) == sorted([*rows, ("o/7", "new", 1)], key=str)
    for i in range(6):
        store.upsert(spark.createDataFrame([("o/7", "again", i)], LABELS))
    assert len(list(Path(store.path, "rows").glob("slot=*/bucket=*"))) <= 2 * store.buckets
    assert content(store) == sorted([*rows, ("o/7", "new", 1), *[("o/7", "again", i) for i in range(6)]], key=str)


def test_import_keeps_rejected_lines_beside_the_history(spark, tmp_path):
    text = ["date,repo,commits", "2025-09-01,a,4", "yesterday,a,4"]
    lines = spark.createDataFrame([("o/hist_commits.csv", i + 1, t) for i, t in enumerate(text)], "file string, line_no int, line string")
    rows = import_history(parse_lines(lines), DatedHistory(spark, str(tmp_path / "commits"), "commits"))
    assert [tuple(r) for r in rows.select("repo", "commits").collect()] == [("o/a", 4)]
    rejects = spark.read.parquet(str(tmp_path / "commits_rejects"))
    assert [tuple(r) for r in rejects.select("file", "line_no").collect()] == [("o/hist_commits.csv", 3)]


def test_recomputed_date_without_rows_is_emptied(spark, tmp_path):
    store = DatedHistory(spark, str(tmp_path / "commits"), "commits")
    days = [dt.date(2025, 9, 1), dt.date(2025, 9, 2)]
    rows = spark.createDataFrame([(day, "o/a", 4) for day in days], "date date, repo string, commits long")
    store.write(rows)
    store.replace_dates(rows.where("false"), days[:1])
    assert [tuple(r) for r in store.read().select("date", "repo", "commits").collect()] == [(days[1], "o/a", 4)]


def test_text_after_a_json_body_is_rejected(spark):
    good = '[{"referrer": "a", "count": 1, "uniques": 1}]'
    bodies = [good, f"{good}]", f"{good} x]", f"{good}[]", f" {good} "]
    rows = parse_responses(spark.createDataFrame([(200, b) for b in bodies], "http_status int, body string")).collect()
    assert [r.reject_reason is None for r in rows] == [True, False, False, False, True]


def test_empty_first_csv_field_is_kept(spark):
    lines = spark.createDataFrame([(",date,repo",), ('"a,""b",,c',), ("",)], "line string")
    assert [r[0] for r in lines.select(split_fields(lines.line)).collect()] == [["", "date", "repo"], ['a,"b', "", "c"], [""]]
