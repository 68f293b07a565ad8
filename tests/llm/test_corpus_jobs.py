"""Corpus jobs and the corpus pipeline on documents made up here, with results worked out plainly."""

import hashlib
import os
import random
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from repopulse.llm import jobs

rng = random.Random(11)


def vocabulary(letters):
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 8))) for _ in range(300)]


VOCABULARIES = {"en": vocabulary("abcdehiortwy"), "de": vocabulary("abcdefghknüäößz")}


def text(lang, words=60):
    return " ".join(rng.choice(VOCABULARIES[lang]) for _ in range(words)).capitalize() + "."


PASSAGE = text("en", 12)
GOOD = {i: text("en" if i % 3 else "de") for i in range(300)}
BAD = {i: text("en").upper().replace(" ", "!! ") for i in range(300, 450)}
COPY, LEAK, SHORT, BOTH = 1000, 1001, 1005, 1006
ODD = {
    COPY: GOOD[1] + " More.",
    LEAK: f"{text('en')} {PASSAGE} {text('en')}",
    1002: None,
    1003: "",
    1004: "12 ½ !!",
    SHORT: f"{text('en')} Yes, {text('en')}",
    BOTH: f"{text('en')} yes {PASSAGE} {text('en')}",
}
TEXTS = GOOD | BAD | ODD


def left_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def digest(value):
    return hashlib.sha256(value.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = [(i, t, ("en" if i % 3 else "de") if i < 450 else None, f"s{i % 2}", len(t or "")) for i, t in TEXTS.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i in GOOD), 0) for i in [*GOOD, *BAD] if i % 5], "doc_id long, quality int, toxic int"),
        "benchmark": ([(7, PASSAGE), (10, "yes"), (11, None)], "item_id long, text string"),
    }
    # Bad texts are all in one language here.
    tables["documents"][0][300:450] = [(i, t, "en", s, n) for i, t, _, s, n in docs[300:450]]
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{base}/{name}.parquet")
    return base


def found(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == TEXTS.keys()
    return rows


def test_quality(spark, corpus):
    rows = found(jobs.document_quality(spark, corpus))
    assert all(r.held_out == left_out(i, 4, 2) and r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for i, r in rows.items())
    assert all(rows[i].predicted == (i in GOOD) for i in [*GOOD, *BAD])


def test_language(spark, corpus):
    rows = found(jobs.document_language(spark, corpus))
    assert all(r.held_out == left_out(i, 3, 1) for i, r in rows.items())
    assert all(rows[i].lang_pred == ("en" if i % 3 else "de") for i in GOOD)
    assert {rows[i].lang_pred for i in (1002, 1003, 1004)} == {"und"}


def test_log_probability(spark, corpus):
    rows = found(jobs.document_log_probability(spark, corpus))
    sizes = {i: len((t or "").split()) + 1 for i, t in TEXTS.items()}
    trained = sum(n for i, n in sizes.items() if not left_out(i, 7, 2))
    assert all((r.held_out, r.n_tokens, r.train_tokens) == (left_out(i, 7, 2), sizes[i], trained) for i, r in rows.items())


def test_benchmark_overlap(spark, corpus):
    rows = found(jobs.benchmark_overlap(spark, corpus))
    hits = {LEAK: (12, 1, digest("7")), SHORT: (1, 1, digest("10")), BOTH: (13, 2, digest("10,7"))}
    for i, r in rows.items():
        assert (r.n_hit, r.n_items, r.items_sha256) == hits.get(i, (0, 0, digest("")))
        assert r.contaminated == (i in hits)
    assert (rows[1002].n_words, rows[LEAK].n_words) == (0, 132)


def test_tokens(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, r in found(jobs.document_tokens(spark, corpus)).items():
        ids = tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
        assert r.decoded_sha256 == digest(tokenizer.decode(ids, skip_special_tokens=False))


def test_each_stage_drops_what_it_is_for(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def dropped(stage, ids):
        some = docs.where(F.col("doc_id").isin(list(ids)))
        kept = stages[stage](spark, some, corpus)
        assert kept.columns == docs.columns
        return set(ids) - {r.doc_id for r in kept.select("doc_id").collect()}

    assert dropped("quality", GOOD | BAD) == set(BAD)
    assert dropped("language", GOOD | ODD) == {1002, 1003, 1004}
    assert dropped("near duplicates", GOOD | ODD) == {COPY}
    # The one-word item doesn't count here.
    assert dropped("benchmark passages", GOOD | ODD) == {LEAK, BOTH}


def test_whole_pipeline(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, corpus).collect()}
    assert rows == {i: tokenizer.encode(TEXTS[i], add_special_tokens=False).ids for i in [*GOOD, SHORT]}
