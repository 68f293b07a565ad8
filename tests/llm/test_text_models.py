"""Quality, language and probability models on small texts made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import language_model
from repopulse.llm.language import fit_language_model
from repopulse.llm.language_model import LanguageModel
from repopulse.llm.quality import fit_quality_model, outline

WORDS = {"en": "the house and river with stone over bridge that was".split(), "de": "das haus und fluss mit stein auf brücke die war".split()}


def sentence(rng, words, n=60):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


def test_outline_counts_repeated_words():
    assert outline(b"Go go Go Go Go, 12") == b"A  A 1 A, 00"
    assert outline(None) == outline(b"") == b""


def test_quality_of_unseen_texts(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(400):
        good = i % 2
        text = sentence(rng, WORDS["en"])
        docs.append((i, text if good else text.upper().replace(" ", "!! "), "x"))
        if i < 300:
            labels.append((i, good))
    docs += [(400, None, "x"), (401, "", "x"), (None, "The end.", "x"), (1, docs[1][1], "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string")
    model = fit_quality_model(docs, spark.createDataFrame([*labels, (5, 0), (None, 1), (7, None)], "doc_id long, quality int"))
    scored = docs.select("doc_id", model.score(F.col("text")).alias("found")).collect()
    assert len(scored) == 404 and all(0 <= r.found <= 1 for r in scored)
    assert all((r.found > 0.7) == bool(r.doc_id % 2) for r in scored if r.doc_id is not None and 300 <= r.doc_id < 400)


def test_quality_of_texts_without_ascii_letters(spark):
    rng = random.Random(4)
    kinds = ["скидка купи дёшево приз казино клик ставка бонус".split(), "дом река мост камень город поле лес дорога".split()]
    docs = spark.createDataFrame([(i, " ".join(rng.sample(kinds[i % 2], 8) * 4)) for i in range(400)], "doc_id long, text string")
    model = fit_quality_model(docs, spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int"))
    scored = docs.where("doc_id >= 300").select("doc_id", model.score(F.col("text")).alias("found")).collect()
    assert all((r.found > 0.7) == bool(r.doc_id % 2) for r in scored)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(model.score(F.col("text"))).first()[0] == pytest.approx(0.5)


def test_language_of_known_and_unseen_words(spark):
    rng = random.Random(2)
    rows = [(sentence(rng, WORDS[lang]), lang) for lang in WORDS for _ in range(30)] + [(None, "en"), ("nobody knows", None)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    asked = [("The bridge was over", "en"), ("Das Haus war mit", "de"), ("brückenstein", "de"), (None, "und"), ("", "und"), ("12 %", "und"), ("½ ²", "und"), ("the " * 300_000, "en")]
    docs = spark.createDataFrame(asked, "text string, language string")
    found = docs.select("language", model.predict(spark, F.col("text")).alias("found")).collect()
    assert [r.found.language for r in found] == [r.language for r in found]
    assert all(0 <= r.found.score <= 1 for r in found)


def test_language_without_training_texts(spark):
    docs = spark.createDataFrame([("words", "en")], "text string, lang string")
    model = fit_language_model(docs.where("false"))
    assert docs.select(model.predict(spark, F.col("text"))["language"]).first()[0] == "und"


def test_probabilities_match_exact_word_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "Ä ä", *(sentence(rng, WORDS["en"], rng.randrange(1, 90)) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    model = LanguageModel(docs.where("doc_id < 40"))
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for t in tokens[:40] for w in t)
    everything = sum(counts.values()) + len(counts) + 1
    assert (model.tokens, model.types) == (sum(counts.values()), len(counts))
    rows = {r.doc_id: r for r in model.score(docs, "doc_id").collect()}
    assert len(rows) == len(texts)
    for i, words in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / everything) for w in words))
        assert rows[i].score < 0
    repeated = model.score(docs.where("doc_id between 4 and 39"), "doc_id").agg(F.avg("score"), F.avg("base_score")).first()
    assert repeated[0] > repeated[1]


def test_chances_of_all_short_texts_add_up_to_one_at_most(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    # Texts of up to two words, in which a few pairs are frequent.
    texts = [" ".join(words[int(rng.random() ** 3 * 30)] for _ in range(rng.randrange(3))) for _ in range(2000)]
    model = LanguageModel(spark.createDataFrame([(t,) for t in texts], "text string"))
    known = [*words, "unseen"]
    every = ["", *known, *(f"{a} {b}" for a in known for b in known)]
    scores = [r.score for r in model.score(spark.createDataFrame([(t,) for t in every], "text string")).collect()]
    assert 0.5 < sum(10**score for score in scores) < 1.01


def test_next_words_add_up_to_one_with_a_million_known_words():
    numbers = np.random.default_rng(5).integers(0, 1 << 63, 1_200_000).astype(np.uint64)
    pairs, unseen = numbers[:200_000], numbers[200_000:]
    built = language_model._section_filter(pairs, np.arange(200_000) % 3)
    found = np.concatenate([language_model._steps(built, pairs[:1]), language_model._steps(built, unseen)])
    assert found[0] == 0
    # All words are equally frequent and follow a word that occurs once, twice or often.
    by_step = np.log10([1 / len(found), 1 / len(found)])
    for before in (1, 2, 50):
        word, pair = np.zeros(2 * len(found), int), np.full(2 * len(found), -1)
        count, inner = np.full(2 * len(found), before), np.ones(2 * len(found), bool)
        pair[1::2] = found
        assert (10 ** language_model._chances(word, pair, count, inner, by_step)[1::2]).sum() < 1.01


def test_rare_words_and_pairs_count_in_a_large_corpus(spark):
    common = spark.range(36).select(F.repeat(F.lit("a "), 1 << 20).alias("text"))
    rare = spark.createDataFrame([("one quick brown fox jumps",)], "text string")
    model = LanguageModel(common.unionByName(rare))
    asked = spark.createDataFrame([(0, "one quick brown fox jumps"), (1, "jumps fox brown quick one"), (2, "six words never seen before")], "doc_id long, text string")
    found = {r.doc_id: r for r in model.score(asked, "doc_id").collect()}
    assert [found[i].n_known for i in range(3)] == [6, 6, 1]
    assert found[0].score > found[1].score + 1 > found[2].score + 1
