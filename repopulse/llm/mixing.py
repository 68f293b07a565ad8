"""Mixing sources to target sizes by Pareto order sampling.

Each source gets a target size. If it is larger than the source, every document is taken whole
as often as that is certain. The rest is drawn: a document's rank is its random odds divided by
its inclusion odds, and documents are taken by rank until the rest is filled. The draw has a
fixed size in words, whatever the documents' lengths, and random odds come from a checksum of
the document, so another run takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.operators.running import totals_before
from repopulse.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], most_copies: float) -> DataFrame:
    """``source, source_size, target`` for each row of ``sizes`` (``source, source_size``).

    The sources share ``share`` times the total size. By code point, nulls last, they weigh
    ``weights``, which repeat. A target is ``most_copies`` times the source's size at most; what is
    above it goes to the others by weight.
    """
    last = F.col("source").isNull()
    ranked = totals_before(sizes.withColumn("_last", last).withColumn("_one", F.lit(1)), [], ["_last", "source"], {"_place": "_one"})
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_copies))
    rows = stored(ranked.select("source", "source_size", weight.alias("weight"), cap.alias("cap")), "mixed-sources")
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("cap")
        total, used, open_weight = rows.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        higher = (share * float(total) - (used or 0.0)) / open_weight
        if higher <= level:
            break
        level = higher
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """How many words a mix takes of each document, for a total of ``share`` times all words.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns a row for
    each of its rows: ``doc_id, source, size, source_size, target, copies, taken``. Sizes are
    numbers of words; ``target`` is the source's and ``taken`` is ``copies`` times ``size``, with
    ``most_copies`` at most. A null source is a source. Null and empty texts have size 0 and take
    nothing. ``importance`` raises a document's chance beside others of its source; null and
    negative values give the least chance.

    A source's taken words differ from its target by less than the document that closes the gap
    best. Rows that are equal in all columns count as documents of their own.
    """
    if not 0 < share or most_copies < 1 or min(weights) <= 0:
        raise ValueError("share and weights must be above 0, and most_copies at least 1")
    wish = F.lit(1.0) if importance is None else F.greatest(F.coalesce(importance.cast("double"), F.lit(0.0)), F.lit(0.0))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), wish.alias("wish")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "mixed-sizes",
    )
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("wish")).alias("wishes"))
    sums = stored(sums, "mixed-sums")
    targets = source_targets(sums.select("source", "source_size"), share, weights, most_copies)
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = targets.join(sums.select(F.col("source").alias("_source"), "wishes"), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.floor(copies).alias("certain"),
        ((copies - F.floor(copies)) * F.col("source_size")).alias("rest"),
        "wishes",
    )

    # Chances add up to the rest in words; a document with a chance of 1 or more comes first.
    chance = F.least(F.coalesce(F.try_divide(F.col("rest") * F.col("wish"), "wishes"), F.lit(0.0)), F.lit(1.0))
    random = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = F.coalesce(F.try_divide(random / (1 - random) * (1 - chance), chance), F.lit(float("inf")))
    ranked = rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("odds", odds)
    ranked = ranked.drop("_source", "wishes", "wish")
    drawn = totals_before(ranked, ["source"], ["odds", "doc_id", "row"], {"before": "size"})
    drawn = stored(drawn.withColumn("drawn", (F.col("size") > 0) & (F.col("before") + F.col("size") <= F.col("rest"))), "mixed-draw")

    gaps = drawn.groupBy("source").agg((F.first("rest") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    gaps = gaps.withColumnRenamed("source", "_source")
    off = F.abs(F.col("gap") - F.col("size"))
    left = drawn.where("not drawn").join(gaps, F.col("source").eqNullSafe(F.col("_source"))).where(off < F.col("gap"))
    closing = left.groupBy("source").agg(F.min_by("row", F.struct(off, "odds", "doc_id", "row")).alias("closing"))
    closing = closing.withColumnRenamed("source", "_source")
    extra = (F.col("drawn") | F.coalesce(F.col("row") == F.col("closing"), F.lit(False))).cast("long")
    return (
        drawn.join(closing, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", F.col("certain") + extra)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
