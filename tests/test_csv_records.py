"""Legacy CSV records that span lines, against Python's csv module, on texts made up here."""

import csv
import io
import random

from repopulse.plans.legacy import legacy_rows
from repopulse.sources import accepted_lines, history_rejects, parse_lines
from repopulse.sources.legacy_csv import csv_records, split_fields

SCHEMA = "file string, line_no int, line string"


def as_lines(file, text):
    return [(file, i + 1, line) for i, line in enumerate(text.split("\n"))]


def test_records_equal_the_csv_module(spark):
    rng = random.Random(3)
    pieces = ["a", '"', ",", "\n", "\n\n", " ", '""', "é", "x,y"]
    rows, expected = [], {}
    for n in range(6):
        records = [["".join(rng.choices(pieces, k=rng.choice([0, 1, 3, 9]))) for _ in range(3)] for _ in range(1 if n == 0 else 400)]
        records = [[f"r{i}", *record] for i, record in enumerate(records)]
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows(records)
        text = out.getvalue().rstrip("\n") if n % 2 else out.getvalue()
        expected[f"f{n}"] = list(csv.reader(io.StringIO(text, newline="")))
        rows += as_lines(f"f{n}", text)
    rng.shuffle(rows)
    found = csv_records(spark.createDataFrame(rows, SCHEMA)).where("text != ''")
    records = {}
    for r in sorted(found.select("file", "line_no", "closed", split_fields(found.text).alias("fields")).collect(), key=lambda r: r.line_no):
        assert r.closed
        records.setdefault(r.file, []).append(r.fields)
    assert records == expected


def test_long_and_broken_fields_are_imported(spark):
    long = 'say ""hi"", ' * 80_000
    text = f'repo,label,issue_nr\r\na,"two\r\nlines",1\r\nb,"{long}",2\r\nc,5" disk,3\r\nd,"a,b",4\r\n'
    lines = spark.createDataFrame(as_lines("o/hist_labels.csv", text), SCHEMA)
    parsed = parse_lines(lines)
    rows = sorted(map(tuple, legacy_rows(parsed, "labels").collect()))
    assert rows == [("o/a", "two\r\nlines", 1), ("o/b", long.replace('""', '"'), 2), ("o/c", '5" disk', 3), ("o/d", "a,b", 4)]
    assert history_rejects(parsed).count() == 0


def test_a_field_that_never_ends_is_one_reject(spark):
    text = 'date,repo,commits\n2025-09-01,a,1\n2025-09-02,"b,2\n2025-09-03,c,3\n2025-09-04,d,4'
    parsed = parse_lines(spark.createDataFrame(as_lines("o/hist_commits.csv", text), SCHEMA))
    assert [r.repo for r in accepted_lines(parsed, "commits").collect()] == ["o/a"]
    assert [(r.line_no, r.reason) for r in history_rejects(parsed).collect()] == [(3, "a quoted field never ends")]
