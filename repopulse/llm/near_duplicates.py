"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document is its set of word shingles. The sketch hashes the whole set into its bins, round
after round, until each bin holds a value: early rounds place every shingle in a random bin,
and if bins are still empty after as many rounds as there are bins, each further round fills
one of them for certain. A bin keeps the smallest hash of the first round that reached it. Two
sets agree in a bin with a probability equal to their Jaccard similarity, with the
concentration of independent draws, but large sets are hashed only once or twice.

Documents with equal sets are one class and go on as one. Classes that agree in all bins of
a band are candidates. Each band's bucket first compares its classes with its centre, the one
that meets most others, which joins large groups of near copies without forming their pairs.
Where a bucket still holds several components, the classes outside the centre's component go
through an exact prefix filter against the rest. Each compared pair is verified on the full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import mix, sequence_hashes, spaced_words, text_bytes, word_hashes
from repopulse.operators.components import connected_components
from repopulse.session import stored

# 36 bands of 5 bins miss a pair of similarity 0.75 with a probability of 6 in 100,000.
BANDS, ROWS = 36, 5
# Counters that tell common shingles from rare ones; shingles share them by their hash.
CELLS = 1 << 20
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND_SHIFT = np.uint64(52)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a shorter text is one shingle."""
    hashes = word_hashes(spaced_words(text))
    return np.unique(sequence_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def sketch(items: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """The set's value in each bin; ``items`` are distinct hashes, at least one."""
    filled = np.full(bins, _EMPTY)
    enough = bins * (np.log(bins) + 2)
    done = 0
    while done < bins and (filled == _EMPTY).any():
        rounds = np.arange(done, min(bins, done + max(1, int(enough / len(items)))), dtype=np.uint64)[:, None]
        hashed = mix(items[None, :], rounds)
        place = (hashed % np.uint64(bins)).astype(np.int64)
        np.minimum.at(filled, place.ravel(), ((rounds << _ROUND_SHIFT) | (mix(hashed) >> np.uint64(12))).ravel())
        done += len(rounds)
    for i in np.flatnonzero(filled == _EMPTY):
        turn = np.uint64(bins + i)
        filled[i] = (turn << _ROUND_SHIFT) | (mix(items, turn).min() >> np.uint64(12))
    return filled


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch."""
    rows, keys = values.reshape(BANDS, ROWS), np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys ^ rows[:, i], i + 1)
    return keys.view(np.int64)


def _similar_enough(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands``; the last two are null without a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bands = [], [], []
            for text in text_bytes(batch.column(1)):
                items = shingle_set(text, width)
                sizes.append(len(items))
                ids.append(_set_id(items) if len(items) else None)
                bands.append(band_keys(sketch(items)) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_id binary, bands array<long>")


def _set_id(items: np.ndarray) -> bytes:
    """128 bits that name a set: equal for equal sets."""
    with np.errstate(over="ignore"):
        return mix(items, 101).sum().tobytes() + mix(items, 102).sum().tobytes()


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those distinct pairs ``a, b`` of documents whose full shingle sets are similar enough."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-duplicates-wanted")
    texts = stored(docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(), "near-duplicates-texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("first")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("second")), "b"
    )

    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for first, second in batches:
            known: dict[bytes, np.ndarray] = {}
            found = []
            for texts in zip(text_bytes(first), text_bytes(second), strict=True):
                sets = []
                for text in texts:
                    if text not in known:
                        if len(known) >= 64:
                            known.clear()
                        known[text] = shingle_set(text, width)
                    sets.append(known[text])
                found.append(_similar_enough(*sets, percent))
            yield pa.array(found, pa.bool_())

    return both.where(F.arrow_udf(similar, "boolean")("first", "second")).select("a", "b").distinct()


def _prefix_pairs(some: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that may be similar enough; one is apart.

    ``some`` has ``doc_id, component, is_apart``. Shingles are put in one order for all
    documents, the rare ones first. Two similar sets then share a shingle among the first few of
    each, and from its places follows how much they can share at most.
    """
    texts = stored(docs.select("doc_id", "text").join(some, "doc_id").dropDuplicates(), "near-duplicates-apart-texts")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                counts[(shingle_set(text, width) % np.uint64(CELLS)).astype(np.int64)] += 1
        # Only cells that repeat tell common shingles from rare ones.
        cells = np.flatnonzero(counts > 1)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    often = np.zeros(CELLS, np.int64)
    table = texts.select("text").mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    often[table["cell"].to_numpy()] = table["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(often)

    def prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        often = shared.value
        for batch in batches:
            rows = []
            for text in text_bytes(batch):
                items = shingle_set(text, width)
                items = items[np.argsort(often[(items % np.uint64(CELLS)).astype(np.int64)], kind="stable")]
                first = items[: len(items) - -(-percent * len(items) // 100) + 1]
                rows.append({"size": len(items), "first": first.view(np.int64)})
            yield pa.array(rows, pa.struct([("size", pa.int64()), ("first", pa.list_(pa.int64()))]))

    prefix = F.arrow_udf(prefixes, "size long, first array<long>")("text")
    cut = texts.select("doc_id", "component", "is_apart", prefix.alias("p")).select("doc_id", "component", "is_apart", "p.size", F.posexplode("p.first").alias("place", "shingle"))
    cut = stored(cut.withColumn("left", F.col("size") - F.col("place")).drop("place"), "near-duplicates-prefixes")
    x, y = cut.where("is_apart").alias("x"), cut.alias("y")
    possible = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & ((100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.size") + F.col("y.size")))
    )
    return x.join(y, possible).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row for each
    of its rows: ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the smallest
    id reachable by links, ``kept`` marks the document that has it. Words are split at ASCII
    white space, with A-Z in lower case. Null, empty and blank texts have no shingle
    and are linked with nothing, nor are rows without an id (no component, kept). Rows that
    share an id are one document.
    """
    rows = stored(_sketched(docs, width), "near-duplicates-sketches")
    usable = rows.where("doc_id is not null and set_id is not null")
    classes = usable.groupBy("set_id").agg(F.min("doc_id").alias("least"))
    # A set's rows have equal bands, so any of them can stand for the class.
    leaders = usable.join(classes.select(F.col("least").alias("doc_id"), "set_id"), ["doc_id", "set_id"]).dropDuplicates(["doc_id", "set_id"])

    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("_least"), F.max("doc_id").alias("_most"), F.count("*").alias("size"))
    members = stored(banded.join(buckets.where("_least < _most").select("band", "size"), "band"), "near-duplicates-buckets")
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "doc_id").groupBy("band").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("centre"))
    members = stored(members.join(centres, "band").select("band", "doc_id", "centre"), "near-duplicates-members")

    stars = members.where("doc_id != centre").select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b"))
    near = stored(_verified(stored(stars.distinct(), "near-duplicates-stars"), docs, width, percent), "near-duplicates-links")
    found = connected_components(near, "a", "b")
    named = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    of_centre = found.select(F.col("node").alias("centre"), F.col("component").alias("_centre_component"))
    named = named.join(of_centre, "centre", "left").withColumn("is_apart", F.col("component") != F.coalesce("_centre_component", "centre"))
    mixed = named.groupBy("band").agg(F.max("is_apart").alias("_mixed")).where("_mixed").select("band")
    mixed = named.join(mixed, "band").groupBy("doc_id", "component").agg(F.max("is_apart").alias("is_apart"))
    left_over = _prefix_pairs(stored(mixed, "near-duplicates-apart"), docs, width, percent)
    links = near.unionByName(_verified(stored(left_over, "near-duplicates-rest"), docs, width, percent))

    # Copies follow their class; only an id with several texts adds links, between its classes.
    several = usable.groupBy("doc_id").agg(F.min("set_id").alias("_first"), F.max("set_id").alias("_last")).where("_first < _last")
    ties = usable.join(several.select("doc_id"), "doc_id").join(classes, "set_id").select(F.col("least").alias("a"), F.col("doc_id").alias("b"))
    component = connected_components(links.unionByName(ties), "a", "b").withColumnRenamed("node", "least")
    named = classes.join(component, "least", "left").select("set_id", F.coalesce("component", "least").alias("component_id"))
    moved = usable.join(named, "set_id").where("doc_id != component_id").select("doc_id", "component_id").distinct()
    return (
        rows.select("doc_id", "n_shingles")
        .join(moved, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
