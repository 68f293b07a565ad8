"""Import of legacy CSV history files, landed one row per line.

Each file ``<account>/hist_<metric>.csv`` starts with a header and holds comma-separated
rows with ISO dates and bare repository names. A quoted field may hold line breaks, so lines are
first joined to records. Fields are split with one regular expression (a double-quoted field
with doubled quotes inside, or bare text up to the next comma), mapped by header name, validated
and typed, all inside Spark. Files and records that cannot be imported are returned as rejects
with a reason, never dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import parse_count
from repopulse.operators.running import dealt_in_ranges, totals_before

# File name stem -> metric, and the columns each metric needs from its header.
FILE_METRICS = {
    "commits": "commits",
    "views": "views",
    "clones": "clones",
    "refs": "referrers",
    "general": "general",
    "labels": "labels",
}
NEEDED: dict[str, list[str]] = {
    "commits": ["date", "repo", "commits"],
    "views": ["date", "repo", "views"],
    "clones": ["date", "repo", "clones"],
    "referrers": ["date", "repo", "site", "views"],
    "general": ["repo", "open_issues", "stars", "open_prs", "closed_prs", "recent_activity", "date"],
    "labels": ["repo", "label", "issue_nr"],
}
COUNT_FIELDS: dict[str, list[str]] = {
    "commits": ["commits"],
    "views": ["views"],
    "clones": ["clones"],
    "referrers": ["views"],
    "general": ["open_issues", "stars", "open_prs", "closed_prs", "recent_activity"],
    "labels": ["issue_nr"],
}
# Fields that may not be empty even though they follow the count rule.
REQUIRED_COUNTS: dict[str, list[str]] = {"labels": ["issue_nr"]}

# Each field with the comma before it; a comma is put before the first one too. Repeats never give
# back what they have matched, so a field may have any length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# A line whose last field is quoted and doesn't end with the line.
OPEN_LINE = r'^(?:"(?:[^"]++|"")*+"[^,]*+,|[^",][^,]*+,|,)*+"(?:[^"]++|"")*+\z'
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """Split one CSV record into its unquoted fields; empty fields stay empty strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _in_quotes(rows: DataFrame, keys: Sequence[str], order: str, start: str) -> DataFrame:
    """``rows`` with ``inside``: 1 where a row begins inside a quoted field, else 0.

    A row may set what holds after it (``reset``), turn it round (``flip``) or leave it. ``start`` is
    what holds before the first row.
    """
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_flips", F.coalesce(F.sum("flip").over(earlier), F.lit(0)))
    since = F.last(F.col("reset") + F.col("_flips"), ignorenulls=True).over(earlier)
    return rows.withColumn("inside", (F.coalesce(since, F.col(start)) + F.col("_flips")) % 2)


def csv_records(lines: DataFrame) -> DataFrame:
    """CSV records of each file: ``file, line_no, text, closed``.

    ``line_no`` is the record's first line. Lines of files without line breaks in fields are
    records as they stand. In other files, each range of lines is summed up once, as what it does to
    a quoted field that is open before it, so a large file is spread over many tasks. If a field
    never ends, its record is the rest of the file; only its first line is kept, not ``closed``.
    """
    line = F.col("line")
    lines = lines.select("file", "line_no", "line")
    files = lines.where(line.rlike(OPEN_LINE)).select("file").distinct()
    text = F.regexp_replace("line", r"\r\z", "").alias("text")
    if files.isEmpty():
        return lines.select("file", "line_no", text, F.lit(True).alias("closed"))

    after_closed, after_open = line.rlike(OPEN_LINE).cast("int"), F.concat(F.lit('"'), line).rlike(OPEN_LINE).cast("int")
    broken = lines.join(files, "file", "left_semi").withColumns({"after_closed": after_closed, "after_open": after_open})
    flip, reset = F.col("after_closed") > F.col("after_open"), F.when(F.col("after_closed") == F.col("after_open"), F.col("after_open"))
    dealt = dealt_in_ranges(broken.withColumns({"flip": flip.cast("int"), "reset": reset, "zero": F.lit(0)}), ["file"], ["line_no"])
    place = ["file", "_range"]
    # What a range does to an open field, as if it were one line.
    ends = _in_quotes(dealt, place, "line_no", "zero").groupBy(*place).agg(
        F.max_by(F.when(F.col("inside") == 0, F.col("after_closed")).otherwise(F.col("after_open")), "line_no").alias("end"),
        F.count("reset").alias("resets"),
    )
    ranges = ends.select(*place, F.when(F.col("resets") > 0, 0).otherwise(F.col("end")).alias("flip"), F.when(F.col("resets") > 0, F.col("end")).alias("reset"), F.lit(0).alias("zero"))
    starts = _in_quotes(ranges, ["file"], "_range", "zero").select(*place, F.col("inside").alias("start"))
    known = _in_quotes(dealt.join(starts, place), place, "line_no", "start")
    after = F.when(F.col("inside") == 0, F.col("after_closed")).otherwise(F.col("after_open"))
    known = known.select("file", "line_no", "line", after.alias("after"), (1 - F.col("inside")).alias("first"))
    numbered = totals_before(known, ["file"], ["line_no"], {"record": "first"}).withColumn("record", F.col("record") + F.col("first"))
    last = numbered.groupBy("file").agg(F.max_by(F.struct("record", "after"), "line_no").alias("last"))
    numbered = numbered.join(last, "file").withColumn("closed", (F.col("last.after") == 0) | (F.col("record") != F.col("last.record")))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = numbered.where("closed or first = 1").groupBy("file", "record", "closed").agg(
        F.min("line_no").alias("line_no"), F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line")
    )
    plain = lines.join(files, "file", "left_anti").withColumn("closed", F.lit(True))
    return plain.unionByName(joined.drop("record")).select("file", "line_no", text, "closed")


def _field(name: str | Column) -> Column:
    """Value of the named header column on a data line; null when the line lacks it."""
    name_col = F.lit(name) if isinstance(name, str) else name
    idx = F.array_position(F.col("header"), name_col).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx))


def lines_of(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """The lines of some metrics' files."""
    stems = "|".join(stem for stem, metric in FILE_METRICS.items() if metric in metrics)
    return lines.where(F.col("file").rlike(rf"/hist_({stems})\.csv$"))


def _metric_map(values: dict[str, list[str]]) -> Column:
    pairs = []
    for metric, names in values.items():
        pairs += [F.lit(metric), F.array(*[F.lit(n) for n in names])]
    return F.create_map(*pairs)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every record with its file's metric, header and fields, and why it is rejected.

    Columns: ``file, account, metric, header, file_reason, line_no, fields, line_reason``. Each
    file has one row without ``line_no`` and one for each record but its header and empty lines.
    """
    parsed = csv_records(lines).select(
        "file",
        "line_no",
        "text",
        "closed",
        F.regexp_extract("file", r"^([^/]+)/", 1).alias("account"),
        F.try_element_at(
            F.create_map(*[x for k, v in FILE_METRICS.items() for x in (F.lit(k), F.lit(v))]),
            F.regexp_extract("file", r"/hist_([A-Za-z]+)\.csv$", 1),
        ).alias("metric"),
    )
    headers = parsed.where(F.col("line_no") == 1).select("file", split_fields(F.col("text")).alias("header"))
    files = parsed.select("file", "account", "metric").distinct().join(headers, "file", "left")
    needed = F.try_element_at(_metric_map(NEEDED), F.col("metric"))
    missing = F.filter(needed, lambda n: ~F.array_contains(F.col("header"), n))
    file_reason = (
        F.when(F.col("metric").isNull(), F.lit("not a known history file"))
        .when(F.col("header").isNull(), F.lit("no header line"))
        .when(F.size(missing) > 0, F.concat(F.lit("header lacks "), F.array_join(missing, ",")))
    )
    files = files.withColumn("file_reason", file_reason)

    data = (
        parsed.where((F.col("line_no") > 1) & (F.col("text") != ""))
        .select("file", "line_no", "closed", split_fields(F.col("text")).alias("fields"))
        .join(files, "file")
    )
    counts = F.try_element_at(_metric_map(COUNT_FIELDS), F.col("metric"))
    required = F.coalesce(F.try_element_at(_metric_map(REQUIRED_COUNTS), F.col("metric")), F.array().cast("array<string>"))
    date_text = _field("date")
    line_reason = (
        F.when(~F.col("closed"), F.lit("a quoted field never ends"))
        .when(F.exists(needed, lambda n: _field(n).isNull()), F.lit("too few fields"))
        .when(
            F.array_contains(needed, "date")
            & (~date_text.rlike(ISO_DATE) | F.try_to_date(date_text, "yyyy-MM-dd").isNull()),
            F.lit("date is not ISO yyyy-MM-dd"),
        )
        .when(F.exists(counts, lambda n: ~parse_count(_field(n))[1]), F.lit("count is not integral"))
        .when(F.exists(required, lambda n: _field(n) == F.lit("")), F.lit("required count is empty"))
    )
    data = data.withColumn("line_reason", F.when(F.col("file_reason").isNull(), line_reason)).drop("closed")
    return files.unionByName(data, allowMissingColumns=True)


def history_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected files (``line_no`` null) and rejected records of accepted files."""
    reason = F.when(F.col("line_no").isNull(), F.col("file_reason")).otherwise(F.col("line_reason"))
    return parsed.select("file", "line_no", reason.alias("reason")).where("reason is not null")


def accepted_lines(parsed: DataFrame, metric: str) -> DataFrame:
    """Accepted records of one metric's files, with ``file, line_no`` and a typed column
    per needed field (``repo`` prefixed with the file's account)."""
    ok = parsed.where((F.col("metric") == metric) & F.col("line_no").isNotNull() & F.col("file_reason").isNull() & F.col("line_reason").isNull())
    cols = [F.col("file"), F.col("line_no")]
    for name in NEEDED[metric]:
        if name == "date":
            cols.append(F.to_date(_field("date"), "yyyy-MM-dd").alias("date"))
        elif name == "repo":
            cols.append(F.concat(F.col("account"), F.lit("/"), _field("repo")).alias("repo"))
        elif name in COUNT_FIELDS[metric]:
            cols.append(parse_count(_field(name))[0].alias(name))
        else:
            cols.append(_field(name).alias(name))
    return ok.select(*cols)
