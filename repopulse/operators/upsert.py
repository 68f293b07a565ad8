"""Keyed last-write-wins: the core of every history.

The newest row of a key replaces the stored one whole; values are never added and no
key is ever deleted. "Newest" is always an explicit ordering (batch, then fetch run,
then list position), never the physical order of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one that sorts last by ``order``.

    Key columns missing from ``df`` are ignored, as when a table lacks ``date``. The
    filter on ``row_number() == 1`` lets Spark apply a per-partition group limit before
    the shuffle, so each key ships at most one row per input partition.
    """
    present = [k for k in keys if k in df.columns]
    w = Window.partitionBy(*present).orderBy(*[c.desc_nulls_last() for c in _cols(order)])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Combine ``old`` and ``new`` on ``keys``; a new row beats an old one.

    Within ``new`` (and within ``old``), ``order`` decides. Columns present on only one
    side become null on the other. The history store skips the call for an empty
    ``new``, so a stored table is then left exactly as it is.
    """
    tagged = old.withColumn("_batch", F.lit(0)).unionByName(
        new.withColumn("_batch", F.lit(1)), allowMissingColumns=True
    )
    return keep_last(tagged, keys, ["_batch", *order]).drop("_batch")


def distinct_union(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert on all columns: the distinct union of both tables."""
    return old.unionByName(new, allowMissingColumns=True).distinct()
