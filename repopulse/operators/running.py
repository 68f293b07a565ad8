"""Running totals over groups of any size.

A window over a whole group puts the group in one task. Here the rows are dealt by range
instead, so a large group spans many tasks. Each range is summed once; what comes before a row
is then the total of the ranges before its own, plus the rows before it in its range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import stored


def dealt_in_ranges(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with the number ``_range`` of the range that each lies in; ranges ascend in ``order``.

    The rows are written to the shared folder, so that their ranges stay the same if a task is run
    again. Rows that are equal in ``order`` go to one task.
    """
    dealt = rows.repartitionByRange(*[F.col(c) for c in (*group, *order)])
    return stored(dealt.withColumn("_range", F.spark_partition_id()), "ranges")


def totals_before(rows: DataFrame, group: Sequence[str], order: Sequence[str], values: dict[str, str]) -> DataFrame:
    """``rows`` with the total of each value over the rows that come before, in its group.

    ``values`` maps each new column to the one it sums. Nulls add nothing, sort first, and as a
    group are one. Rows that are equal in ``order`` go to one task and count in any order, so
    ``order`` should tell rows apart. Without ``group`` all rows are one.
    """
    dealt = dealt_in_ranges(rows, group, order)
    keys = [*group, "_range"]
    sums = dealt.groupBy(*keys).agg(*[F.sum(v).alias(f"_sum_{n}") for n, v in values.items()])
    # A group has one row for each range that it spans, so this window is small.
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_offset_{n}") for n in values],
    )
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.join(offsets, same).select(
        *rows.columns,
        *[(F.col(f"_offset_{n}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(n) for n, v in values.items()],
    )
