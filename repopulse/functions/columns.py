"""Scalar column expressions. All are built-in Spark functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Colour of each issue label in the label treemap; any other label has no colour.
LABEL_COLORS: dict[str, str] = {
    "bug": "#d62728",
    "documentation": "#1f77b4",
    "enhancement": "#b3f0ff",
    "help wanted": "#068B0D",
    "good first issue": "#863DC2",
    "question": "#e377c2",
    "wontfix": "#ffffff",
    "duplicate": "#7f7f7f",
    "unlabeled": "#000000",
}

UNLABELED = "unlabeled"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def within_lookback(
    ts: Column | str, as_of: Column | str, days: int = 14, align_to_day: bool = False
) -> Column:
    """True when ``ts`` lies in ``[as_of - days * 24h, as_of]``, both ends inclusive.

    The cut-off is an instant, so the oldest day is usually counted in part. With
    ``align_to_day`` the cut-off is floored to midnight UTC and that day counts whole.
    """
    t = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    now = F.unix_micros(F.col(as_of) if isinstance(as_of, str) else as_of)
    lower = now - F.lit(days * MICROS_PER_DAY)
    if align_to_day:
        lower = F.floor(lower / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    return (t >= lower) & (t <= now)


def packed_sha(sha: Column | str) -> Column:
    """Bytes that differ exactly where the commit ids differ; 40 lower-case hex digits take 20.

    Ids are the bulk of what counting distinct commits shuffles. Any other text keeps its own
    bytes and is made longer than 20, so it never equals a packed one.
    """
    text = F.col(sha) if isinstance(sha, str) else sha
    return F.when(text.rlike(r"\A[0-9a-f]{40}\z"), F.unhex(text)).otherwise(F.concat(text.cast("binary"), F.lit(bytes(21))))


def label_names(labels: Column | str) -> Column:
    """Lower-cased names of an issue's labels, or ``["unlabeled"]`` when it has none.

    Elements without a name are ignored; a null or empty list counts as unlabeled.
    Names are lower-cased but not trimmed, so ``" bug"`` and ``"bug"`` stay apart.
    """
    arr = F.col(labels) if isinstance(labels, str) else labels
    named = F.transform(F.filter(arr, lambda x: x["name"].isNotNull()), lambda x: F.lower(x["name"]))
    return F.when(F.coalesce(F.size(named), F.lit(0)) > 0, named).otherwise(
        F.array(F.lit(UNLABELED))
    )


def label_color(label: Column | str) -> Column:
    """Palette colour of a label by exact match; null for any other label."""
    pairs = []
    for name, color in LABEL_COLORS.items():
        pairs += [F.lit(name), F.lit(color)]
    col = F.col(label) if isinstance(label, str) else label
    return F.try_element_at(F.create_map(*pairs), col)


def parse_count(text: Column | str) -> tuple[Column, Column]:
    """Parse a legacy count field.

    Returns ``(value, ok)``: an integer or a number with a zero fraction such as
    ``3.0`` gives its value; an empty field gives null and is still ok; anything else
    is not ok.
    """
    s = F.col(text) if isinstance(text, str) else text
    integral = s.rlike(r"^[+-]?[0-9]+(\.0*)?$")
    digits = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    value = F.when(integral, digits.try_cast("bigint"))
    ok = (s == F.lit("")) | (integral & value.isNotNull())
    return value, ok
