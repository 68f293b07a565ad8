"""Text quality from compression: which of two dictionaries makes a text smaller?

One zstandard dictionary is built from excerpts of good texts, one from excerpts of bad
texts. A text is compressed with either, and the difference of the two sizes over their sum
says which kind it resembles. The same is done with the text's outline: capitals, digits,
punctuation and spacing without the small letters, with a repeated word replaced by its number
in the run. The whole text tells good from bad in any script, the outline by form alone. A
logistic curve, fitted to labelled texts that are in no dictionary, turns both differences into
the probability that the text is good.

Everything is compressed in short blocks, each against the whole dictionary; long texts thus
count in full and can't outweigh the dictionary with what they hold themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import text_bytes
from repopulse.session import stored

_SPACES = bytes(32 if b in b"\t\n\r\x0b\f" else b for b in range(256))
_CLASSES = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
_SMALL = bytes(b for b in range(256) if 97 <= b <= 122 or b > 127)

BLOCK = 256
EXCERPT = 256
# Characters of a sampled text from which an excerpt of its outline is taken.
EXCERPT_SOURCE = 2048


def outline(text: bytes | None) -> bytes:
    """The text's form: no small letters, ``A`` for capitals, ``0`` for digits, run numbers."""
    text = (text or b"").translate(_SPACES)
    words = text.split(b" ")
    form = text.translate(_CLASSES, _SMALL)
    if not any(map(eq, words, islice(words, 1, None))):
        return form
    parts, run = form.split(b" "), 0
    for i in range(1, len(words)):
        run = run % 99 + 1 if words[i] == words[i - 1] else 0
        if run:
            parts[i] = b"%d" % run
    return b" ".join(parts)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=content, level=3, write_content_size=False, write_checksum=False, write_dict_id=False)


def _difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    blocks = [text[k : k + BLOCK] for k in range(0, len(text), BLOCK)] or [b""]
    a = sum(len(good.compress(b)) for b in blocks)
    b = sum(len(bad.compress(b)) for b in blocks)
    return (b - a) / (a + b)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries (good, bad) of texts and of outlines, and the curve's parameters.

    Without dictionaries, all texts score alike.
    """

    texts: tuple[bytes, bytes] | None
    outlines: tuple[bytes, bytes] | None
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def differences(self, text: Column) -> Column:
        """For the text and its outline, from -1 (like the bad ones) to 1 (like the good ones).

        Both are 0 for null and empty texts.
        """
        dictionaries = (self.texts, self.outlines) if self.texts and self.outlines and all(self.texts) else None

        def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if dictionaries:
                whole, form = ([_compressor(d) for d in pair] for pair in dictionaries)
            for texts in batches:
                found = np.zeros((len(texts), 2))
                for i, text in enumerate(text_bytes(texts) if dictionaries else ()):
                    if text:
                        found[i] = _difference(text, *whole), _difference(outline(text), *form)
                yield pa.StructArray.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["text", "outline"])

        return F.arrow_udf(measure, "text double, outline double")(text)

    def score(self, text: Column) -> Column:
        """The probability (0 to 1) that the text is good."""
        found = self.differences(text)
        return 1 / (1 + F.exp(-(F.lit(self.slopes[0]) * found["text"] + F.lit(self.slopes[1]) * found["outline"] + F.lit(self.intercept))))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a weak pull towards 0. The intercept is last."""
    inputs = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(inputs.shape[1]), 1e-3 * np.eye(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (y - p) - ridge @ weights
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + ridge, slope)
        weights += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_quality_model(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    At most ``texts_per_label`` documents of each label are used, those with the smallest hash
    of ``doc_id``: every fourth for the dictionaries, the rest for the curve. Documents
    with both labels, with other labels or without an id are left out. If one label is missing,
    every text scores the share of good labels, or 0.5 without any label.
    """
    agreed = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("_most"))
        .where("label = _most")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("place"))
    )
    first = [agreed.where(F.col("label") == q).orderBy("place", "doc_id").limit(texts_per_label) for q in (0, 1)]
    chosen = first[0].unionByName(first[1])
    sample = stored(
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("label", "place", "text"),
        "quality-sample",
    )
    start = F.pmod(F.xxhash64("place"), F.greatest(F.length("text") - EXCERPT_SOURCE, F.lit(1))).cast("int") + 1
    for_dictionary = F.pmod("place", F.lit(4)) == 0
    excerpts = sample.where(for_dictionary).select("label", "place", F.substring("text", start, F.lit(EXCERPT_SOURCE)).alias("text"))
    rows = excerpts.orderBy("place", "text").limit(2 * texts_per_label).collect()
    parts = {q: [r.text.encode() for r in rows if r.label == q] for q in (1, 0)}
    texts = tuple(b"\n".join(t[:EXCERPT] for t in parts[q]) for q in (1, 0))
    outlines = tuple(b"\n".join(outline(t)[:EXCERPT] for t in parts[q]) for q in (1, 0))
    # Texts without any form still need a dictionary to be compared with.
    outlines = tuple(o or b" " for o in outlines)
    differences = QualityModel(texts, outlines).differences(F.col("text"))
    measured = sample.where(~for_dictionary).select("label", differences.alias("x")).limit(2 * texts_per_label).collect()
    y = np.array([r.label for r in measured], float)
    if not all(texts) or not 0 < y.sum() < len(y):
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        return QualityModel(None, None, intercept=float(np.log(share / (1 - share))))
    *slopes, intercept = _fit_curve(np.array([tuple(r.x) for r in measured]), y).tolist()
    return QualityModel(texts, outlines, tuple(slopes), intercept)
