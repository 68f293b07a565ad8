"""Language identification by known words, then by ever shorter character n-grams.

A word that a language's training texts hold counts by its log frequency there. A word
that no language knows is covered from left to right by the longest known character
n-grams, first of four characters, then of three, two and one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.session import stored

UNDETERMINED = "und"
LONGEST_GRAM = 4
# A text's evidence counts as that of so many words at most, so that the score of a long
# text in two languages isn't pushed to 0 or 1.
EVIDENCE_WORDS = 20
REMEMBERED_WORDS = 200_000
# What is added to every count, so that no language rules out a word.
RARE = 0.1
_LETTERS = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class LanguageModel:
    """Known ``words`` and ``grams`` with a row of log probabilities each, one per language."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """``struct<language string, score double>``; ``und`` and 0 for null or no letter."""
        shared = spark.sparkContext.broadcast(self)

        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _Scorer(shared.value)
            for texts in batches:
                found = [scorer.best(text) for text in texts.to_pylist()]
                yield pa.StructArray.from_arrays(
                    [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"]
                )

        return F.arrow_udf(identify, "language string, score double")(text)


class _Scorer(dict):
    """Maps a word to its row in a table of log probabilities; unseen words are added."""

    def __init__(self, model: LanguageModel):
        self.model, self.languages = model, model.languages
        self.grams = dict(zip(model.grams, range(len(model.grams)), strict=True))
        self.known = len(model.words)
        self.table = np.concatenate([model.word_scores, np.zeros((REMEMBERED_WORDS, len(model.languages)))])
        self.forget()

    def forget(self) -> None:
        """Keep the known words only."""
        self.clear()
        self.update(zip(self.model.words, range(self.known), strict=True))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.table[row] = self.model.gram_scores[self.backed_off(word)].sum(axis=0)
        return row

    def backed_off(self, word: str) -> list[int]:
        """The longest known n-grams that cover the word from left to right."""
        padded, at, found = f" {word} ", 0, []
        while at < len(padded):
            for n in range(min(LONGEST_GRAM, len(padded) - at), 0, -1):
                row = self.grams.get(padded[at : at + n])
                if row is not None:
                    found.append(row)
                    break
            at += n
        return found

    def best(self, text: str | None) -> tuple[str, float]:
        words = _LETTERS.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), REMEMBERED_WORDS // 2):
            part = words[start : start + REMEMBERED_WORDS // 2]
            if len(self) + len(part) > len(self.table):
                self.forget()
            total += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0)
        total *= min(1, EVIDENCE_WORDS / len(words))
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(docs: DataFrame, texts_per_language: int = 500) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows without either are left out.

    At most ``texts_per_language`` different texts of each language are used, those with the
    smallest hashes; copies count once. The model keeps all their words and n-grams. If two
    languages are as likely, a text gets the first by name.
    """
    labelled = docs.select("text", "lang", F.xxhash64("text").alias("hash")).where("text is not null and lang is not null")
    chosen = labelled.select("lang", "hash").distinct().withColumn("part", F.pmod("hash", F.lit(16)))
    # The smallest hashes of each part first, so that no task gets all texts of a frequent language.
    for keys in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= texts_per_language)
    chosen = stored(chosen.select("lang", "hash"), "language-sample")
    sample = labelled.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    split = F.split(F.lower("text"), r"[^\p{L}]+")
    words = stored(
        sample.select("lang", F.explode(split).alias("word")).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")),
        "language-words",
    )
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = words.select("lang", "n", padded.alias("word"), F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("size")).where("length(word) >= size")
    grams = grams.select("lang", "n", "size", F.explode(F.expr("transform(sequence(1, length(word) - size + 1), i -> substring(word, i, size))")).alias("gram"))
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    languages = [r.lang for r in chosen.select("lang").distinct().orderBy("lang").collect()]

    def gathered(counts: DataFrame, key: str) -> dict[str, list[int]]:
        by_language = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
        kept = counts.groupBy(key).agg(F.count("*").alias("languages"), *by_language).toArrow()
        columns = [kept[f"n{i}"].to_pylist() for i in range(len(languages))]
        return dict(zip(kept[key].to_pylist(), map(list, zip(*columns, strict=True)), strict=True)) if columns else {}

    known, pieces = gathered(words, "word"), gathered(grams, "gram")
    total = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    word_counts = np.array(list(known.values()), float).reshape(len(known), len(languages))
    gram_counts = np.array(list(pieces.values()), float).reshape(len(pieces), len(languages))
    sizes_of = np.array([len(gram) for gram in pieces], int)
    of_size = np.array([gram_counts[sizes_of == n].sum(axis=0) for n in range(LONGEST_GRAM + 1)])
    return LanguageModel(
        languages,
        list(known),
        np.log((word_counts + RARE) / (np.array([total.get(name, 0) for name in languages]) + RARE * (len(known) + 1))),
        list(pieces),
        np.log((gram_counts + RARE) / (of_size[sizes_of] + RARE * (len(pieces) + 1))),
    )
