"""Near duplicates and vector links against all pairs, on rows made up for the test."""

import random

import numpy as np

from repopulse.llm.embedding_links import _Quantised, deal_tiles, embedding_links, linked
from repopulse.llm.near_duplicates import BANDS, ROWS, near_duplicates, sketch


def components(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_sketch_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 900).astype(np.uint64)
    left, right = sketch(items[:750]), sketch(items[150:])
    assert abs((left == right).mean() - 600 / 900) < 0.15
    assert len(sketch(items[:1])) == BANDS * ROWS and (sketch(items[:1]) == sketch(items[:1])).all()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    rare = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        base = [rng.choice(rare) for _ in range(rng.choice([3, 30, 120]))]
        texts.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(rare)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "  "), (903, None), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    found = near_duplicates(docs).collect()
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(ids, links)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_rows_that_share_an_id_are_one_document(spark):
    first, second = "one two three four five six", "red blue green pink grey black"
    rows = [(3, first), (5, first), (5, second), (7, second), (7, ""), (8, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [
        (3, 3, True), (5, 3, False), (5, 3, False), (7, 3, False), (7, 3, False), (8, 8, True)
    ]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_quantised_links_are_exact():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 24))
    vectors = np.repeat(base, 5, axis=0) + rng.normal(scale=0.25, size=(200, 24))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = linked(_Quantised(vectors), _Quantised(vectors), slice(0, 200), 0.93)
    assert (found == (units @ units.T >= 0.93)).all()


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(15, 16)), 4, axis=0) + rng.normal(scale=0.2, size=(60, 16))
    vectors[7] = vectors[6]
    rows = [(i, v.tolist(), i % 8 // 4, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(100 + i, v, 0, "x") for i, v in enumerate(odd)] + [(200, rows[0][1], None, "x"), (None, rows[0][1], 0, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, least string")
    found = {r.vec_id: r for r in embedding_links(table).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a in range(60) for b in range(a) if rows[a][2] == rows[b][2] and units[a] @ units[b] >= 0.93]
    assert links
    expected = components([r[0] for r in rows if r[0] is not None], links)
    assert len(found) == len(rows)
    for i, component in expected.items():
        assert (found[i].component_id, found[i].n_links) == (component, sum(i in link for link in links))


def test_tiles_without_links_are_left_out(spark):
    rng = np.random.default_rng(5)
    # Tight groups of directions, a chain between two of them, and stray vectors of any direction.
    vectors = np.repeat(rng.normal(size=(20, 12)), 25, axis=0) + rng.normal(scale=0.12, size=(500, 12))
    steps = np.linspace(0, 1, 12)[:, None]
    vectors = np.vstack([vectors, vectors[:1] * steps + vectors[30:31] * (1 - steps), rng.normal(size=(88, 12))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = units @ units.T >= 0.93
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(close, 1)))]
    expected = components(range(600), links)
    found = {r.vec_id: r for r in embedding_links(table, block=30).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.n_links == close[i].sum() - 1 for i, r in found.items())

    classes = table.selectExpr("label", "vec_id", "1L as copies", "embedding as vector")
    copies = deal_tiles(classes, 0.93, block=30).count()
    assert copies < 600 * 20 / 2


def test_very_long_and_short_vectors_and_empty_tables(spark):
    rows = [(1, [1e200, 1e200], 1), (2, [3e-310, 3e-310], 1), (3, [-1.0, 1.0], 1), (4, [1.0], 1), (5, [2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(table).collect()} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4)
    }
    assert embedding_links(table.where("false")).count() == 0
