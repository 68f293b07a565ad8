"""Ranked search, source mixing and hard negatives against plain versions, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from repopulse.llm import search
from repopulse.llm.hard_negatives import hard_negatives
from repopulse.llm.mixing import mix_sources
from repopulse.llm.search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            length = 100 - 75 + 75 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in terms(text)
                if t in c
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def searched(found):
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in found.collect())


def test_ranked_documents_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(5)
    words = ["the", "The", "été", "a1", "x", "日本", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 8, 90])))) for i in range(120)]
    docs += [(200 + i, docs[3][1]) for i in range(15)]  # ties
    docs += [(300, None), (301, ""), (302, "... !"), (None, docs[3][1]), (303, "w1 " * 200_000)]
    items = [(i, " ".join(rng.choices(words, k=12)) + "; the the") for i in range(9)] + [(20, None), (21, ""), (22, "unseen"), (23, docs[3][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in [*items, items[0]]], "item_id long, text string, doc_id int")
    expected = plain_search(docs, items, 10)
    assert searched(ranked_documents(table, asked)) == expected
    monkeypatch.setattr(search, "BLOCK_BYTES", 300)
    assert searched(ranked_documents(table, asked)) == expected


def test_search_of_and_for_nothing(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(docs, items).count() == ranked_documents(docs, some).count() == 0
    assert ranked_documents(some.withColumnRenamed("item_id", "doc_id"), items).count() == 0


def test_sources_meet_their_targets(spark):
    rng = random.Random(6)
    docs = [(i, f"s{i % 5}" if i % 7 else None, "w " * rng.choice([0, 1, 5, 40, 200])) for i in range(1500)]
    docs += [(5000 + i, "big", "a b c") for i in range(4000)] + [(9000, "tiny", "one"), (9001, "empty", None), (9002, "huge", "x\t" * 300_000)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, text string, size int")
    rows = mix_sources(table).collect()
    assert len(rows) == len(docs)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == r.copies * r.size and r.taken <= 2 * r.size
    assert all(r.source_size == sizes[r.source] for r in rows)

    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate([*sorted(s for s in sizes if s is not None), None])}
    capped, total = set(), 1.5 * sum(sizes.values())
    while True:
        level = (total - sum(2 * sizes[s] for s in capped)) / (sum(w for s, w in weights.items() if s not in capped) or 1)
        above = {s for s in sizes if s not in capped and level * weights[s] >= 2 * sizes[s]}
        if not above:
            break
        capped |= above
    for source in sizes:
        assert targets[source] == pytest.approx(2 * sizes[source] if source in capped else level * weights[source])
        largest = max(r.size for r in rows if r.source == source)
        assert abs(taken[source] - targets[source]) <= largest / 2 + 1
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(table.repartition(3)).collect()), key=str)


def test_important_documents_are_drawn_more_often(spark):
    table = spark.range(4000).selectExpr("id as doc_id", "'s' as source", "'a b c' as text", "if(id < 2000, 3, 1) as worth")
    rows = mix_sources(table, share=0.4, importance=table["worth"]).collect()
    first = sum(r.copies for r in rows if r.doc_id < 2000)
    assert sum(r.copies for r in rows) == 1600
    # Chances are 0.6 and 0.2.
    assert 1120 < first < 1280


def test_a_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def plain_negatives(rows, anchors):
    out = []
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, n) for i, n, v in rows if len(v) == len(vector) and i != a)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(a, positive, rank + 1, n[1], -score, -n[0]) for rank, n in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    # Close groups, so that coordinate ranges leave few candidates, and lengths that differ.
    vectors = (np.repeat(centres, 50, axis=0) + rng.normal(scale=0.1, size=(600, 16))) * rng.choice([0.5, 1, 4], size=(600, 1))
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist(), int(rng.integers(3)), "x") for i, v in enumerate(vectors)]
    rows += [(700 + i, [1.0, float(i)], i % 2, "x") for i in range(6)]
    good = [(i, label, np.floor(256 * np.array(v)).astype(np.int64)) for i, v, label, _ in rows]
    odd = [None, [], [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(900 + 10 * i, v, 0, "x") for i, v in enumerate(odd)] + [(960, rows[0][1], None, "x"), (None, rows[0][1], 0, "x"), rows[0], rows[310]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives(table, table["vec_id"] % 10 == 0)
    expected = plain_negatives(good, {i for i, _, _ in good if i % 10 == 0})
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, table["vec_id"] % 10 == 0).count() == 0
