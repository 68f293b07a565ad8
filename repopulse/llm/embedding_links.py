"""Near-duplicate vectors: int8 tile products with error bounds, then exact cosines.

Equal vectors of a label are one class. The classes of a label are dealt into blocks by their
direction, and each pair of blocks is a tile that one task multiplies. The angles to a few
pivots show which tiles, and which vectors of the others, can hold no link: by the triangle
inequality two vectors are at least as far apart as their angles to any pivot differ. Only
these are left out, so no link is lost. In a tile every vector is scaled to
length 1 and rounded to 8-bit codes. The product of two code vectors differs from the true
cosine by no more than the lengths of the two rounding errors allow, which are known for each
vector. Pairs that are above or below the threshold even so are decided; the others
are recomputed in double precision. A tile returns counts and components, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType

from repopulse.operators.components import connected_components
from repopulse.session import stored

# Classes in a block, about; a tile holds two blocks, and STRIP rows of products at once.
BLOCK, STRIP = 4096, 512
# Pivots of each vector length at most, and the different vectors that they are fitted on.
PIVOTS, SAMPLE = 32, 1024
# Rings of equal angle around a pivot; a label has at most PIVOTS * RINGS cells.
RINGS = 32
# More than single precision can add to the difference of two angles.
ANGLE_SLACK = 1e-5
# Codes of so many dimensions at most have products that 32-bit floats hold exactly.
EXACT_WIDTH = 1024
# More than double precision can add to the bounds themselves.
SLACK = 1e-9


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors by powers of two that keep their squares within double precision."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = _scaled(vectors)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def fit_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` directions around which the sample's vectors gather."""
    units = _units(sample)
    pivots = units[:PIVOTS].copy()
    for _ in range(8):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (units @ pivots.T).argmax(axis=1), units)
        lengths = np.linalg.norm(sums, axis=1)
        used = lengths > SLACK
        pivots[used] = sums[used] / lengths[used, None]
    return pivots


def _placed(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's angles to the pivots (0 for missing ones) and the cell it lies in."""
    for batch in batches:
        widths = batch["width"].to_numpy()
        angles, cell = np.zeros((len(widths), PIVOTS), np.float32), np.zeros(len(widths), np.int32)
        for width in set(widths.tolist()) & set(pivots):
            rows = np.flatnonzero(widths == width)
            flat = batch["vector"].take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float)
            found = np.arccos(np.clip(_units(flat.reshape(-1, width)) @ pivots[width].T, -1, 1))
            angles[rows, : found.shape[1]] = found
            ring = np.minimum(found.min(axis=1) / math.pi * RINGS, RINGS - 1).astype(np.int32)
            cell[rows] = found.argmin(axis=1) * RINGS + ring
        offsets = pa.array(np.arange(len(widths) + 1, dtype=np.int32) * PIVOTS)
        columns = [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(angles.ravel())), pa.array(cell)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "angles", "cell"])


def _near(low: Column, high: Column, other_low: Column, other_high: Column, angle: float) -> Column:
    """Whether no pivot's ranges of angles lie further apart than ``angle``."""
    gaps = [F.array_max(F.zip_with(a, b, lambda x, y: x - y)) for a, b in ((low, other_high), (other_low, high))]
    return (gaps[0] <= angle) & (gaps[1] <= angle)


def deal_tiles(classes: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """Each vector once for every tile in which it may have a link.

    ``classes`` has ``label, vec_id, copies, vector``. Blocks follow the cells' order, so that a
    block holds neighbouring directions; a cell with many vectors is spread over several blocks.
    """
    group = ["label", "width"]
    sized = classes.select("label", F.size("vector").alias("width"), "vec_id", "copies", "vector")
    drawn = sized.select("width", "vector", F.xxhash64("vector").alias("draw")).orderBy("draw").limit(SAMPLE).collect()
    sample: dict[int, list] = {}
    for row in drawn:
        sample.setdefault(row["width"], []).append(row["vector"])
    pivots = {width: fit_pivots(np.array(vectors, dtype=float)) for width, vectors in sample.items()}
    schema = StructType([*sized.schema, StructField("angles", ArrayType(FloatType())), StructField("cell", IntegerType())])
    placed = stored(sized.mapInArrow(lambda batches: _placed(batches, pivots), schema), "embedding-places")

    earlier = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy(*group, "cell").agg(F.count("*").alias("members"))
    cells = cells.withColumn("before", F.coalesce(F.sum("members").over(earlier), F.lit(0)))
    place = F.col("before") + F.pmod(F.xxhash64("vector"), "members")
    dealt = placed.join(cells, [*group, "cell"]).withColumn("block", F.floor(place / block).cast("int"))

    ranges = [F.array(*(f(F.get("angles", F.lit(i))) for i in range(PIVOTS))) for f in (F.min, F.max)]
    blocks = stored(dealt.groupBy(*group, "block").agg(ranges[0].alias("low"), ranges[1].alias("high")), "embedding-blocks")
    last = blocks.groupBy(*group).agg(F.max("block").alias("last"))
    others = blocks.select(*group, F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    angle = math.acos(threshold) + ANGLE_SLACK
    bounds = F.col("other_low"), F.col("other_high"), angle
    pairs = blocks.join(last, group).withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).join(others, [*group, "other"])
    pairs = pairs.where(_near(F.col("low"), F.col("high"), *bounds)).drop("low", "high", "last")
    return (
        dealt.join(pairs, [*group, "block"])
        .where(_near(F.col("angles"), F.col("angles"), *bounds))
        .select(*group, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "vec_id", "copies", "vector")
    )


class _Quantised:
    def __init__(self, vectors: np.ndarray):
        vectors = _scaled(vectors)
        self.vectors = vectors
        self.lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        unit = vectors / self.lengths[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.error = np.linalg.norm(unit - rounded, axis=1)
        self.reach = np.linalg.norm(rounded, axis=1)


def linked(left: _Quantised, right: _Quantised, rows: slice, threshold: float) -> np.ndarray:
    """Which of the left ``rows`` and the right vectors have a cosine of ``threshold`` or more."""
    codes = left.codes[rows].astype(np.float32)
    product = np.zeros((len(codes), len(right.codes)))
    for k in range(0, codes.shape[1], EXACT_WIDTH):
        product += codes[:, k : k + EXACT_WIDTH] @ right.codes[:, k : k + EXACT_WIDTH].astype(np.float32).T
    product *= left.scale[rows][:, None] * right.scale
    bound = left.error[rows][:, None] * right.reach + right.error + SLACK
    found = product - bound >= threshold
    i, j = np.nonzero((product + bound >= threshold) & ~found)
    for k in range(0, len(i), 1 << 14):
        a, b = i[k : k + (1 << 14)], j[k : k + (1 << 14)]
        x, y = rows.start + a, b
        cosine = np.einsum("ij,ij->i", left.vectors[x], right.vectors[y]) / (left.lengths[x] * right.lengths[y])
        found[a, b] = cosine >= threshold
    return found


def _tile(table: pa.Table, threshold: float) -> pa.Table:
    """For each linked class of a tile: its number of links there and its component's least id."""
    ids = table["vec_id"].to_numpy()
    copies = table["copies"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    vectors = flat.reshape(len(ids), -1)
    block = table["block"].to_numpy()
    diagonal = table["first"][0].as_py() == table["second"][0].as_py()
    left = np.flatnonzero(block == table["first"][0].as_py())
    right = left if diagonal else np.flatnonzero(block != table["first"][0].as_py())
    links, name = np.zeros(len(ids), np.int64), np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    name = rank.copy()
    strips = []
    if len(left) and len(right):
        a, b = _Quantised(vectors[left]), _Quantised(vectors[right])
        for start in range(0, len(left), STRIP):
            rows = slice(start, min(start + STRIP, len(left)))
            found = linked(a, b, rows, threshold)
            if diagonal:
                found[np.arange(rows.stop - start), np.arange(start, rows.stop)] = False
            links[left[rows]] += found @ copies[right]
            if not diagonal:
                links[right] += copies[left[rows]] @ found
            used, partners = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
            if len(used):
                strips.append((left[rows][used], right[partners], found[np.ix_(used, partners)]))
    changed = True
    while changed:
        changed = False
        for x, y, found in strips:
            before = name[x].sum() + name[y].sum()
            name[x] = np.minimum(name[x], np.where(found, name[y], len(ids)).min(axis=1))
            name[y] = np.minimum(name[y], np.where(found, name[x][:, None], len(ids)).min(axis=0))
            changed |= bool(name[x].sum() + name[y].sum() != before)
    used = np.flatnonzero(links)
    return pa.table({"vec_id": ids[used], "links": links[used], "least": ids[order[name[used]]]})


def embedding_links(vectors: DataFrame, threshold: float = 0.93, block: int = BLOCK) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id`` (an integer), ``embedding`` (an array of numbers) and ``label``;
    other columns are ignored. Returns one row for each of its rows: ``vec_id, n_links,
    component_id, kept``, where ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable by links and ``kept`` marks the vector that
    has it. A null label, and a vector that is null, empty, zero or holds a null, NaN or
    infinite value, link with nothing; so does a row without an id (no component, kept).
    Vectors of different lengths are never linked. Rows that share an id share a component,
    and the links of their vectors may be counted together. ``block`` is the number of different
    vectors that a block holds; it changes the cost, not the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    kept_type = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kept_type).alias("vector"), "label")
    finite = "forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('infinity')) and exists(vector, v -> v != 0)"
    usable = rows.where(f"vec_id is not null and label is not null and vector is not null and {finite}")
    classes = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies")), "embedding-classes")

    tiles = deal_tiles(classes.withColumnRenamed("least", "vec_id"), threshold, block)
    found = stored(
        tiles.groupBy("label", "width", "first", "second").applyInArrow(lambda table: _tile(table, threshold), "vec_id long, links long, least long"),
        "embedding-links",
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    members = usable.join(classes, ["label", "vector"]).join(links.withColumnRenamed("vec_id", "least"), "least", "left")
    members = stored(members.select("vec_id", "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "embedding-members")
    edges = found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")).unionByName(members.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    component = connected_components(edges, "a", "b").withColumnRenamed("node", "vec_id")
    unused = rows.where(f"not coalesce(vec_id is not null and label is not null and vector is not null and {finite}, false)")
    return (
        members.select("vec_id", "n_links")
        .unionByName(unused.select("vec_id", F.lit(0).cast("long").alias("n_links")))
        .join(component, "vec_id", "left")
        .select("vec_id", "n_links", F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
