"""Text probabilities from a log-frequency Bloom filter of n-gram counts.

The filter holds all words and word pairs of the training texts. An n-gram is entered once for
each step of its count on a logarithmic scale, so a count is read back by probing step after
step until one is missing.

A word's probability mixes how often it follows the word before with how often it occurs
at all. The pair counts more if the pair before it was known too, as in a passage that
the training texts repeat. Word probabilities are those of their step: the step's share of
all tokens dealt equally among its words. One more word stands for all unseen ones.

After any word, the chances of all next words add up to one at most, but for about 1% from pairs
that the filter finds by mistake. To keep to that in a corpus of any size, a pair can raise its
word's own chance only so many times, and the more probes have found the pair, the more.

The filter grows with the corpus and is never held in one place: it is cut into sections of
bounded size by the n-grams' hashes. To count, each task sorts and counts its n-grams, and Spark
brings the parts of each section together. To score, texts are joined to chunks; each chunk asks
every section once for its distinct n-grams, and the answers are brought back to the chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from repopulse.llm.words import mix, spaced_words, text_bytes, word_hashes
from repopulse.session import stored

STEP = math.sqrt(2)
# Probes of the first step, which most n-grams don't pass, and of each later one.
PROBES, BITS_PER_PROBE = (8, 5), 2
# The share of bits that such a filter sets, and so the chance that a probe hits by mistake.
FILLED = 1 - math.exp(-1 / BITS_PER_PROBE)
# The most that pairs found by mistake add to the chances of the next word.
MISTAKEN = 0.01
# The pair's share in the mixture, after an unknown and after a known pair.
PAIR_WEIGHTS = (0.05, 0.8)
# Tokens that are counted or scored at once, and n-grams that a section holds at most.
CHUNK, SECTION = 1 << 20, 1 << 21
# Within a section, 32 bits tell pairs apart far better than the filter does. Words are counted exactly.
KEYS = (np.uint64, np.uint32)

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)


def text_tokens(text: bytes | None) -> np.ndarray:
    """Hashes of the text's words between the start and the end mark."""
    return np.concatenate([[START], word_hashes(spaced_words(text)), [END]])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return mix(tokens[1:] ^ mix(tokens[:-1], 7), 8)


def _chunks(texts: Iterator[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts' tokens, joined up to about CHUNK of them, with each text's length."""
    parts, size = [], 0
    for text in texts:
        parts.append(text_tokens(text))
        size += len(parts[-1])
        if size >= CHUNK:
            yield np.concatenate(parts), np.array([len(p) for p in parts])
            parts, size = [], 0
    if parts:
        yield np.concatenate(parts), np.array([len(p) for p in parts])


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Marks the tokens that stand first in their text."""
    first = np.zeros(lengths.sum(), bool)
    first[np.cumsum(lengths) - lengths] = True
    return first


def _steps_of(counts: np.ndarray) -> np.ndarray:
    """Steps of the logarithmic scale: 0 for 1, 1 for 2, 2 for 3, 3 for 4 and 5, 4 for 6 and 7 ..."""
    steps = np.floor(np.log(counts) / math.log(STEP) + 1e-9).astype(np.int64)
    # No whole number lies between the scale's first step and its third.
    return np.where(steps > 0, steps - 1, 0)


def _least(steps: np.ndarray) -> np.ndarray:
    """The least count of each step; 0 for step -1."""
    return np.where(steps > 0, STEP ** (steps + 1.0), steps + 1.0)


def _most_lift(steps: np.ndarray) -> np.ndarray:
    """How many times its own chance a word may reach after another, by the step of the pair.

    A step that mistakes one pair in n may lift by a share of n; the shares halve from step to step.
    """
    probes = PROBES[0] + PROBES[1] * steps.astype(float)
    return MISTAKEN * FILLED**-probes * 0.5 ** (steps + 1.0)


def _places(hashes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the n-grams' first probe lies, and how far it is to each next one."""
    return mix(hashes, 1000 + 2 * step), mix(hashes, 1001 + 2 * step)


def _section_filter(hashes: np.ndarray, steps: np.ndarray) -> bytes:
    """A Bloom filter with one entry for each n-gram and step up to its own."""
    probes = PROBES[0] * len(steps) + PROBES[1] * int(steps.sum())
    size = 8 * (probes * BITS_PER_PROBE // 8 + 1)
    bits = np.zeros(size, bool)
    for step in range(int(steps.max()) + 1 if len(steps) else 0):
        at, stride = _places(hashes[steps >= step], step)
        for _ in range(PROBES[step > 0]):
            bits[at % np.uint64(size)] = True
            at += stride
    return np.packbits(bits, bitorder="little").tobytes()


def _steps(section: bytes, hashes: np.ndarray) -> np.ndarray:
    """The step of each n-gram's count; -1 if it isn't in the section's filter."""
    bits = np.frombuffer(section, np.uint8)
    found, left, step = np.full(len(hashes), -1, np.int8), np.arange(len(hashes)), 0
    while len(left):
        at, stride = _places(hashes[left], step)
        for _ in range(PROBES[step > 0]):
            place = (at % np.uint64(8 * len(bits))).astype(np.int64)
            hit = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
            left, at, stride = left[hit], at[hit] + stride[hit], stride[hit]
        found[left] = step
        step += 1
    return found


def _binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The values between each two cuts as the bytes of one row."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(b.as_buffer(), kind) for b in column)])


def _by_section(order: int, found: np.ndarray, sections: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Where sorted n-grams are cut into sections, and the columns order, section and ngrams."""
    # The highest bits name the section, so the sections follow one another.
    place = (found >> np.uint64(32)) * np.uint64(sections) >> np.uint64(32)
    cuts = np.searchsorted(place, np.arange(sections + 1, dtype=np.uint64))
    return cuts, [pa.array(np.full(sections, order, np.int32)), pa.array(np.arange(sections, dtype=np.int32)), _binaries(found.astype(KEYS[order]), cuts)]


def _filled(names: list[str], columns: list[pa.Array]) -> pa.RecordBatch:
    """The rows that hold n-grams."""
    batch = pa.RecordBatch.from_arrays(columns, names)
    return batch.filter(pa.compute.greater(pa.compute.binary_length(batch["ngrams"]), 0))


def _packed(tokens: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct tokens by falling frequency, and each token's rank among them, compressed."""
    types, place, times = np.unique(tokens, return_inverse=True, return_counts=True)
    by_times = np.argsort(-times, kind="stable")
    rank = np.empty(len(types), np.uint32)
    rank[by_times] = np.arange(len(types), dtype=np.uint32)
    # Bytes of the same weight compress best side by side.
    planes = rank[place].view(np.uint8).reshape(-1, 4).T.tobytes()
    return types[by_times].tobytes(), zstandard.ZstdCompressor(level=1).compress(planes)


def _unpacked(types: bytes, ranks: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(ranks), np.uint8)
    return np.frombuffer(types, np.uint64)[np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()]


def _ngrams(tokens: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and pairs that end in a counted token."""
    return tokens[inner], _pairs(tokens)[inner[1:]]


class LanguageModel:
    """Counts the words and word pairs of ``docs.text`` and scores texts with them.

    Null texts count as empty ones. The sections are written to the shared folder. ``tokens``
    is the number of training tokens, ends included, ``types`` that of distinct ones.
    """

    def __init__(self, docs: DataFrame):
        texts = docs.select("text")

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([sum(len(spaced_words(t)) + 1 for t in text_bytes(batch.column(0)))])], ["n"])

        self.tokens = texts.mapInArrow(measure, "n long").agg(F.sum("n")).first()[0] or 0
        self.sections = sections = 1 << max(0, math.ceil(math.log2(max(1, self.tokens) / SECTION)))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tokens, lengths in _chunks(t for batch in batches for t in text_bytes(batch.column(0))):
                for order, hashes in enumerate(_ngrams(tokens, ~_starts(lengths))):
                    found, times = np.unique(hashes, return_counts=True)
                    cuts, columns = _by_section(order, found, sections)
                    yield _filled(["order", "section", "ngrams", "times"], [*columns, _binaries(times.astype(np.uint32), cuts)])

        def merge(table: pa.Table) -> pa.Table:
            order = table["order"][0].as_py()
            found, inverse = np.unique(_joined(table["ngrams"], KEYS[order]), return_inverse=True)
            totals = np.bincount(inverse, _joined(table["times"], np.uint32), len(found)).astype(np.int64)
            steps = _steps_of(totals)
            # Of pairs, only the filter is needed.
            shown = slice(None) if order == 0 else slice(0)
            return pa.table(
                {
                    "order": table["order"][:1],
                    "section": table["section"][:1],
                    "filter": pa.array([_section_filter(found.astype(np.uint64), steps)], pa.binary()),
                    "types_by_step": pa.array([np.bincount(steps)[shown]], pa.list_(pa.int64())),
                    "tokens_by_step": pa.array([np.bincount(steps, totals).astype(np.int64)[shown]], pa.list_(pa.int64())),
                    "words": pa.array([found[shown].tobytes()], pa.binary()),
                    "counts": pa.array([totals[shown].tobytes()], pa.binary()),
                }
            )

        self._merged = stored(
            texts.mapInArrow(count, "order int, section int, ngrams binary, times binary")
            .groupBy("order", "section")
            .applyInArrow(merge, "order int, section int, filter binary, types_by_step array<long>, tokens_by_step array<long>, words binary, counts binary"),
            "ngram-sections",
        )
        by_step = self._merged.select(F.posexplode(F.arrays_zip("types_by_step", "tokens_by_step")).alias("step", "n")).groupBy("step")
        types, tokens = np.zeros(128, np.int64), np.zeros(128, np.int64)
        for row in by_step.agg(F.sum("n.types_by_step").alias("types"), F.sum("n.tokens_by_step").alias("tokens")).collect():
            types[row.step], tokens[row.step] = row.types, row.tokens
        self.types = int(types.sum())
        # Each word counts once more, and one more word stands for all that training hasn't seen.
        everything = self.tokens + self.types + 1
        self._by_step = np.log10(np.append(np.where(types > 0, (tokens + types) / np.maximum(types, 1), 1), 1) / everything)

    def _answers(self, chunks: DataFrame) -> DataFrame:
        """What the sections know of each chunk's distinct n-grams, in sorted order."""
        sections = self.sections
        # More text than the model was trained on is dealt over copies of the sections.
        copies = 1 + (chunks.agg(F.sum("size")).first()[0] or 0) // (2 * sections * SECTION)

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, lengths, types, ranks in zip(*batch.columns, strict=True):
                    inner = ~_starts(np.array(lengths.as_py()))
                    for order, hashes in enumerate(_ngrams(_unpacked(types.as_py(), ranks.as_py()), inner)):
                        _, columns = _by_section(order, np.unique(hashes), sections)
                        same = [pa.array(np.full(sections, n)) for n in (chunk.as_py(), chunk.as_py() % copies)]
                        yield _filled(["chunk", "copy", "order", "section", "ngrams"], [*same, *columns])

        def answer(section: pa.Table, asked: pa.Table) -> pa.Table:
            names = ["chunk", "order", "section", "steps", "times"]
            if not len(asked):
                return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())], names)
            order = asked["order"][0].as_py()
            hashes = _joined(asked["ngrams"], KEYS[order]).astype(np.uint64)
            cuts = np.cumsum([0, *pa.compute.binary_length(asked["ngrams"]).to_numpy()]) // np.dtype(KEYS[order]).itemsize
            steps, times = np.full(len(hashes), -1, np.int8), np.zeros(len(hashes) if order == 0 else 0, np.int64)
            if len(section):
                steps = _steps(section["filter"][0].as_py(), hashes)
                if order == 0:
                    words, counts = _joined(section["words"], np.uint64), _joined(section["counts"], np.int64)
                    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                    times = np.where(words[at] == hashes, counts[at], 0)
            return pa.table([asked["chunk"], asked["order"], asked["section"], _binaries(steps, cuts), _binaries(times, cuts if order == 0 else 0 * cuts)], names)

        asked = chunks.select("chunk", "lengths", "types", "ranks").mapInArrow(ask, "chunk long, copy long, order int, section int, ngrams binary")
        known = self._merged.select("order", "section", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"), "filter", "words", "counts")
        keys = ("order", "section", "copy")
        return known.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(answer, "chunk long, order int, section int, steps binary, times binary")

    def score(self, docs: DataFrame, *keep: str) -> DataFrame:
        """One row for each row of ``docs``: the columns ``keep`` and the text's figures.

        ``n_tokens``: words and the end; ``n_known``: those that training has seen;
        ``base_score``: log10 probability by exact word counts with one added to each;
        ``score``: log10 probability by the model. The texts' words are written to the shared
        folder as hashes.
        """
        names = [f"_kept_{i}" for i in range(len(keep))]
        kept = F.struct(F.lit(True).alias("_row"), *[F.col(column).alias(name) for column, name in zip(keep, names, strict=True)])
        texts = docs.select("text", kept.alias("kept"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for tokens, lengths in _chunks(iter(text_bytes(batch.column(0)))):
                    rows = batch.column(1).slice(at, len(lengths))
                    at += len(lengths)
                    whole = np.array([0, len(lengths)], np.int32)
                    columns = [pa.array([len(tokens)]), pa.ListArray.from_arrays(whole, pa.array(lengths, pa.int32())), *(pa.array([b]) for b in _packed(tokens))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(whole, rows)], ["size", "lengths", "types", "ranks", "kept"])

        chunk_type = StructType.fromDDL("size long").add("lengths", ArrayType(IntegerType())).add("types", BinaryType()).add("ranks", BinaryType())
        chunks = stored(texts.mapInArrow(cut, chunk_type.add("kept", ArrayType(texts.schema["kept"].dataType))).withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
        by_step, everything = self._by_step, math.log10(self.tokens + self.types + 1)

        def finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
            answers = answers.sort_by([("order", "ascending"), ("section", "ascending")])
            lengths = np.array(chunk["lengths"][0].as_py())
            tokens, inner = _unpacked(chunk["types"][0].as_py(), chunk["ranks"][0].as_py()), ~_starts(lengths)
            places = [np.unique(hashes, return_inverse=True)[1] for hashes in _ngrams(tokens, inner)]
            steps, times = _joined(answers["steps"], np.int8).astype(np.int64), _joined(answers["times"], np.int64)
            word, pair = np.full(len(tokens), -1), np.full(len(tokens), -1)
            count, weight = np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
            word[inner], pair[inner], count[inner] = steps[places[0]], steps[len(times) :][places[1]], times[places[0]]
            weight[inner] = np.log10(count[inner] + 1.0) - everything
            text = np.repeat(np.arange(len(lengths)), lengths)
            totals = [np.bincount(text, values, len(lengths)) for values in (count > 0, weight, _chances(word, pair, count, inner, by_step))]
            columns = [chunk["kept"].combine_chunks().flatten(), lengths - 1, totals[0].astype(np.int64), *totals[1:]]
            return pa.table(columns, ["kept", "n_tokens", "n_known", "base_score", "score"])

        figures = StructType().add("kept", chunks.schema["kept"].dataType.elementType)
        for field in StructType.fromDDL("n_tokens long, n_known long, base_score double, score double"):
            figures = figures.add(field)
        scored = chunks.groupBy("chunk").cogroup(self._answers(chunks).groupBy("chunk")).applyInArrow(finish, figures)
        return scored.select(*[F.col("kept")[name].alias(column) for column, name in zip(keep, names, strict=True)], *figures.names[1:])


def _chances(word: np.ndarray, pair: np.ndarray, count: np.ndarray, inner: np.ndarray, by_step: np.ndarray) -> np.ndarray:
    """Each token's log10 probability from its word's step, its pair's step and the count of the word before."""
    before = np.concatenate([[0], count[:-1]])
    # The start mark has no count, so nothing is mixed in after it.
    after_known = np.concatenate([[False], pair[:-1] >= 0])
    weight = np.where(before > 0, np.where(after_known, PAIR_WEIGHTS[1], PAIR_WEIGHTS[0]), 0.0)
    alone = 10.0 ** by_step[word]
    follows = np.minimum(np.minimum(_least(pair), before) / np.maximum(before, 1), _most_lift(pair) * alone)
    return np.where(inner, np.log10(weight * follows + (1 - weight) * alone), 0)
