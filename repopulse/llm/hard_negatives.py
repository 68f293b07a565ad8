"""Hard negatives for contrastive training, by pruning on vector lengths and coordinates.

The vectors are sorted by label and length and read in buckets of similar length. A bucket holds a
sorted list of values for each coordinate. What a vector must score to matter bounds its cosine
with the anchor, and that bounds its value on each coordinate. So a bucket may be skipped by its
length, and else the feasible ranges on the anchor's largest coordinates leave few candidates;
only those are multiplied. Where the ranges leave many, the bucket is multiplied whole.

Every search runs twice: over a sixteenth of the vectors, which gives each question a score that it
will reach at least, and then over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import stored

# Bytes of anchor vectors that are searched at once.
BLOCK_BYTES = 16 << 20
# The anchor's coordinates that are looked at, and the share of a bucket up to which candidates pay.
FOCUS, FEW = 4, 1 / 16
# Questions that are compared with a whole bucket at once.
STRIP = 128
SAMPLE = 16
# More than rounding can add to a cosine or a coordinate of a vector of length 1.
SLACK = 1e-9
NONE, ANY = -(1 << 62), 1 << 62


class Questions:
    """For each question: an anchor, the scores that count, and whether labels must be equal.

    ``least`` and ``most`` bound the scores. ``number`` tells the questions of an anchor apart.
    """

    def __init__(self, anchors: pa.Table, same: bool, anchor: np.ndarray, number: np.ndarray, least: np.ndarray, most: np.ndarray):
        self.ids = anchors["vec_id"].to_numpy()
        self.labels = anchors["label"].to_numpy()
        self.vectors = anchors["vector"].to_pylist()
        self.widths = np.array(list(map(len, self.vectors)), np.int64)
        self.same, self.anchor, self.number, self.least, self.most = same, anchor, number, least, most


class _Best:
    """The ``k`` best vectors of each question so far."""

    def __init__(self, questions: Questions, k: int):
        self.k, self.least = k, questions.least.copy()
        self.question = self.score = self.found = np.empty(0, np.int64)

    def add(self, question: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        if not len(question):
            return
        old = np.isin(self.question, question)
        q, s, v = (np.concatenate([a[old], b]) for a, b in ((self.question, question), (self.score, score), (self.found, found)))
        order = np.lexsort((v, -s, q))
        q, s, v = q[order], s[order], v[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept, last = place < self.k, place == self.k - 1
        self.least[q[last]] = np.maximum(self.least[q[last]], s[last])
        self.question, self.score, self.found = (np.concatenate([a[~old], b[kept]]) for a, b in ((self.question, q), (self.score, s), (self.found, v)))


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 1 << 53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _search_bucket(questions: Questions, best: _Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Look for the questions' best vectors among those of one bucket, which have one width."""
    q = np.flatnonzero(questions.widths[questions.anchor] == vectors.shape[1])
    if questions.same:
        q = q[np.isin(questions.labels[questions.anchor[q]], labels)]
    if not len(q):
        return
    used, anchor_of = np.unique(questions.anchor[q], return_inverse=True)
    anchors = np.array([questions.vectors[a] for a in used])
    lengths, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors, axis=1)
    least = np.full(len(used), ANY, np.int64)
    np.minimum.at(least, anchor_of, best.least[q])
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(least > 0, least / (reach * lengths.max()), -1.0) - SLACK
        units, directions = vectors / lengths[:, None], anchors / reach[:, None]
    open_anchors = np.flatnonzero(cosine <= 1)
    pruned = open_anchors[cosine[open_anchors] > 0]
    whole = np.ones(len(used), bool)
    whole[cosine > 1] = False

    if len(pruned):
        order = np.argsort(units, axis=0)
        lists = np.take_along_axis(units, order, axis=0)
        focus = np.argsort(-np.abs(directions[pruned]), axis=1)[:, :FOCUS]
        x, t = np.take_along_axis(directions[pruned], focus, axis=1), cosine[pruned][:, None]
        spread = np.sqrt(np.maximum(1 - x * x, 0) * np.maximum(1 - t * t, 0))
        low = np.where(x < -t, -1.0, x * t - spread) - SLACK
        high = np.where(x > t, 1.0, x * t + spread) + SLACK
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for c in np.unique(focus):
            at = focus == c
            first[at], last[at] = np.searchsorted(lists[:, c], low[at]), np.searchsorted(lists[:, c], high[at], "right")
        narrowest = np.argmin(last - first, axis=1)
        for row in np.flatnonzero((last - first).min(axis=1) <= FEW * len(ids)).tolist():
            c, a = narrowest[row], pruned[row]
            whole[a] = False
            near = order[first[row, c] : last[row, c], focus[row, c]]
            values = units[near[:, None], focus[row]]
            near = near[((values >= low[row]) & (values <= high[row])).all(axis=1)]
            if questions.same:
                near = near[labels[near] == questions.labels[used[a]]]
            else:
                near = near[labels[near] != questions.labels[used[a]]]
            near = near[ids[near] != questions.ids[used[a]]]
            scores = _products(anchors[a : a + 1], vectors[near])[0]
            asked = q[anchor_of == a]
            i, j = np.nonzero((scores >= best.least[asked][:, None]) & (scores <= questions.most[asked][:, None]))
            best.add(asked[i], scores[j], ids[near[j]])

    rest = np.flatnonzero(whole[anchor_of])
    for start in range(0, len(rest), STRIP):
        asked = q[rest[start : start + STRIP]]
        rows, which = np.unique(anchor_of[rest[start : start + STRIP]], return_inverse=True)
        scores = _products(anchors[rows], vectors)
        mine = questions.anchor[asked]
        equal = questions.labels[mine][:, None] == labels
        fits = (equal if questions.same else ~equal) & (questions.ids[mine][:, None] != ids)
        scores = scores[which]
        scores[~(fits & (scores >= best.least[asked][:, None]) & (scores <= questions.most[asked][:, None]))] = NONE
        if len(ids) > best.k:
            enough = np.partition(scores, len(ids) - best.k, axis=1)[:, len(ids) - best.k]
        else:
            enough = np.full(len(asked), NONE + 1)
        i, j = np.nonzero(scores >= np.maximum(enough, NONE + 1)[:, None])
        best.add(asked[i], scores[i, j], ids[j])


def _search(questions: Questions, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = _Best(questions, k)
    for batch in batches:
        vectors, widths = batch["vector"], np.asarray(batch["vector"].value_lengths())
        ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            flat = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
            _search_bucket(questions, best, ids[at], labels[at], flat.reshape(len(at), width))
    yield pa.record_batch(
        {"anchor_id": questions.ids[questions.anchor[best.question]], "number": questions.number[best.question], "vec_id": best.found, "score": best.score}
    )


def _answers(vectors: DataFrame, questions: Questions, k: int) -> DataFrame:
    """The ``k`` best vectors of each question: ``anchor_id, number, rank, vec_id, score``."""
    spark = vectors.sparkSession

    def ask(part: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(questions)
        found = part.mapInArrow(lambda batches: _search(shared.value, k, batches), "anchor_id long, number long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "number").orderBy(F.col("score").desc(), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = stored(ranked, "hard-negatives")
        shared.unpersist()
        return ranked

    # At most one row for each question, and questions are bounded as a block of anchors is.
    reached = ask(vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(SAMPLE)) == 0)).where(F.col("rank") == k).collect()
    least = {(row.anchor_id, row.number): row.score for row in reached}
    keys = zip(questions.ids[questions.anchor].tolist(), questions.number.tolist())
    known = np.array([least.get(key, NONE) for key in keys], np.int64)
    questions.least = np.maximum(questions.least, known)
    return ask(vectors)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its positives, other labels' vectors that score nearly as high.

    ``vectors`` has ``vec_id`` and ``label`` (integers) and ``embedding`` (an array of numbers);
    other columns are ignored, but ``is_anchor`` may use them. A component counts as its whole part
    after multiplication by ``scale``, and scores are inner products, which must fit 64 bits. An
    anchor's positives are the ``positives`` other vectors of its label with the highest scores. The
    negatives of a positive are the ``negatives`` highest-scoring vectors of other labels from
    ``least_percent`` to ``most_percent`` of the positive's score. Equal scores are ranked by
    ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id or a label take no part, nor do vectors that are null or empty or hold a
    null, NaN or infinite value. Vectors of different lengths are never compared. Equal rows count
    once. An anchor alone in its label, or without negatives in the range, has no row.
    """
    if min(positives, negatives) < 1 or not least_percent <= most_percent:
        raise ValueError("positives and negatives must be at least 1, and the range must not be empty")
    usable = "vec_id is not null and label is not null and size(embedding) > 0"
    finite = "forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))"
    rows = vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False))).where(f"{usable} and {finite}")
    codes = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), codes.alias("vector"), "_anchor")

    # Of equal vectors of a label, only those with the lowest ids can be among the best.
    same = Window.partitionBy("label", "vector")
    first = rows.select("vec_id", "label", "vector").withColumn("_place", F.dense_rank().over(same.orderBy("vec_id")))
    first = first.where(F.col("_place") <= max(positives + 1, negatives))
    first = first.withColumn("_copy", F.row_number().over(Window.partitionBy("label", "vector", "vec_id").orderBy("_place"))).where("_copy = 1")
    length = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    sorted_rows = first.select("vec_id", "label", "vector", length.alias("length")).repartitionByRange("label", "length", "vec_id")
    buckets = stored(sorted_rows.sortWithinPartitions("label", "length", "vec_id"), "buckets").drop("length")

    anchors = stored(rows.where("_anchor").select("vec_id", "label", "vector").distinct(), "anchors")
    count, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = -(-count * 8 * (width or 0) // BLOCK_BYTES)
    out = vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    for block in range(blocks):
        mine = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        each = np.arange(len(mine))
        ask = Questions(mine, True, each, np.zeros(len(mine), np.int64), np.full(len(mine), NONE), np.full(len(mine), ANY))
        found = _answers(buckets, ask, positives)
        # A few rows for each anchor of the block.
        pairs = found.toArrow()
        places = {i: n for n, i in enumerate(ask.ids.tolist())}
        score = pairs["score"].to_numpy()
        anchor = np.array([places[i] for i in pairs["anchor_id"].to_pylist()], np.int64)
        least, most = -(-score * least_percent // 100), score * most_percent // 100
        ask = Questions(mine, False, anchor, pairs["rank"].to_numpy().astype(np.int64), least, most)
        positive = found.select("anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        negative = _answers(buckets, ask, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        out = out.unionByName(positive.join(negative, ["anchor_id", "number"]).select(out.columns))
    return out
