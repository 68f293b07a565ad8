"""Extendible hashing: shards that split on one more hash bit until each fits a byte limit.

A row's address is 64 bits: 32 of its key's hash, then 32 of the whole row's, so that rows of
one very frequent key can be split too. A shard holds the addresses with a common prefix.
Only prefixes whose rows exceed the limit are split. Sizes are summed once for short address
ranges (cells), and the splits are decided on those sums; cells that are too large
themselves are cut into smaller ones in a further pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.session import stored

ADDRESS_BITS = 64
# Bits by which an oversized cell is cut further in one pass.
FURTHER_BITS = 6


def _prefix(address: str, bits: int) -> Column:
    return F.shiftrightunsigned(address, ADDRESS_BITS - bits) if bits else F.lit(0).cast("long")


def _directory(cells: DataFrame, bits: int, known_bits: int, limit: int) -> DataFrame:
    """``cell, depth`` for cells of ``bits`` bits: the shortest prefix that fits, null if none.

    No prefix is shorter than ``known_bits``, at which all cells are known to need a split.
    """
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(known_bits), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    sums = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("all")).where(F.col("all") <= limit)
    fits = levels.join(sums, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
    return cells.select("cell").join(fits, "cell", "left")


def shard(rows: DataFrame, key: str, size: Column, limit: int = 64 << 20) -> DataFrame:
    """``rows`` with their shard: ``shard_depth`` and ``shard_prefix`` name it.

    ``size`` gives a row's bytes (null counts as 0). Every shard's rows add up to at most
    ``limit`` bytes, except where they can't be told apart: a single row above the limit, or
    rows that are equal in all columns, share a shard of full depth. Null keys are one key.
    Columns of ``rows`` that have the names of the new ones are replaced.
    """
    rows = rows.drop("shard_depth", "shard_prefix")
    names = [F.col(f"`{name}`") for name in rows.columns]
    address = F.shiftleft(F.xxhash64(key), 32).bitwiseOR(F.xxhash64(*names).bitwiseAND(0xFFFFFFFF))
    addressed = rows.select(F.struct(*names).alias("row"), address.alias("address"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"))
    total = addressed.agg(F.sum("bytes")).first()[0] or 0

    # About eight cells for a full shard, so that few cells need a further pass.
    bits, known_bits = min(ADDRESS_BITS, max(0, math.ceil(math.log2(total / limit + 1))) + 3), 0
    open_rows, levels = addressed, []
    while True:
        cells = stored(open_rows.groupBy(_prefix("address", bits).alias("cell")).agg(F.sum("bytes").alias("bytes")), "shard-cells")
        directory = stored(_directory(cells, bits, known_bits, limit), "shard-directory")
        levels.append((bits, directory))
        large = directory.where("depth is null").select("cell")
        if bits == ADDRESS_BITS or not large.take(1):
            break
        open_rows = open_rows.join(large, _prefix("address", bits) == F.col("cell"), "left_semi")
        known_bits, bits = bits + 1, min(ADDRESS_BITS, bits + FURTHER_BITS)

    found, depth = addressed, F.lit(None).cast("int")
    for number, (bits, directory) in enumerate(levels):
        named = directory.select(F.col("cell").alias(f"_cell_{number}"), F.col("depth").alias(f"_depth_{number}"))
        found = found.join(named, _prefix("address", bits) == F.col(f"_cell_{number}"), "left")
        depth = F.coalesce(depth, f"_depth_{number}")
    found = found.select("row", "address", F.coalesce(depth, F.lit(ADDRESS_BITS)).alias("shard_depth"))
    prefix = F.when(F.col("shard_depth") == 0, 0).otherwise(F.expr(f"shiftrightunsigned(address, {ADDRESS_BITS} - shard_depth)"))
    return found.select("row.*", "shard_depth", prefix.cast("long").alias("shard_prefix"))
