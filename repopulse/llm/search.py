"""Ranked lexical search with the roles reversed: documents stream through an index of the queries.

There are far fewer items than documents. An inverted index of the items' terms goes to every
task; each document's term counts are looked up in it and give the document's score for all items
at once. A task keeps a heap of the best documents for each item, and the heaps are merged. No
index of the documents is built, and the documents are never shuffled.

Items are handled in blocks of bounded size, one after the other, so the index fits in a task
however many items there are.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.words import alphanumeric_words, text_bytes
from repopulse.session import stored

# Bytes of item text in a block, by estimate; an index takes about ten times as much memory.
BLOCK_BYTES = 8 << 20
# Rows of the statistics that aren't terms: documents with a term, and all their terms.
DOCUMENTS, TERMS = -1, -2


class ItemIndex:
    """The terms of some items, and for each term the items that hold it and how often."""

    def __init__(self, items: list[tuple[object, bytes]]):
        self.numbers: dict[bytes, int] = {}
        places: dict[object, int] = {}
        terms: list[int] = []
        holders: list[int] = []
        for item, text in items:
            place = places.setdefault(item, len(places))
            for word in alphanumeric_words(text):
                terms.append(self.numbers.setdefault(word, len(self.numbers)))
                holders.append(place)
        self.items = list(places)
        keys, self.repeats = np.unique(np.array(terms, np.int64) * max(len(places), 1) + np.array(holders, np.int64), return_counts=True)
        held, self.holders = np.divmod(keys, max(len(places), 1))
        self.starts = np.searchsorted(held, np.arange(len(self.numbers) + 1))

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the index's terms occur among the words, and how often."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        return np.unique(numbers[numbers >= 0], return_counts=True)

    def scores(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each item, the sum of its terms' values, each as often as the item repeats it."""
        starts, lengths = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
        total = np.zeros(len(self.items), np.int64)
        np.add.at(total, self.holders[at], np.repeat(values, lengths) * self.repeats[at])
        return total


def _count_terms(index: ItemIndex, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term of the index occurs, and the documents' own totals."""
    holding, documents, terms = np.zeros(len(index.numbers), np.int64), 0, 0
    for batch in batches:
        for words in map(alphanumeric_words, text_bytes(batch["text"])):
            documents += bool(words)
            terms += len(words)
            holding[index.find(words)[0]] += 1
    used = np.flatnonzero(holding)
    yield pa.record_batch({"term": np.append(used, [DOCUMENTS, TERMS]), "number": np.append(holding[used], [documents, terms])})


def _best(index: ItemIndex, weights: np.ndarray, documents: int, terms: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(item, doc_id, score)`` of each item's ``k`` best documents among the batches'."""
    heaps: list[list[tuple[int, int]]] = [[] for _ in index.items]
    # The least score that can still enter an item's heap.
    enough = np.ones(len(heaps), np.int64)
    for batch in batches:
        for doc_id, words in zip(batch["doc_id"].to_pylist(), map(alphanumeric_words, text_bytes(batch["text"]))):
            found, times = index.find(words)
            if doc_id is None or not len(found):
                continue
            length = 25 + 75 * len(words) * documents // terms
            scores = index.scores(found, weights[found] * (1_000_000_000 * times // (1000 * times + 8 * length)))
            for item in np.flatnonzero(scores >= enough).tolist():
                heap, entry = heaps[item], (int(scores[item]), -doc_id)
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == k:
                    enough[item] = heap[0][0]
    for item, heap in zip(index.items, heaps):
        for score, negative in heap:
            yield item, -negative, score


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    index = ItemIndex([(row.item_id, bytes(row.text)) for row in items.select("item_id", F.col("text").cast("binary").alias("text")).collect()])
    shared = spark.sparkContext.broadcast(index)
    counts = docs.select("text").mapInArrow(lambda batches: _count_terms(shared.value, batches), "term long, number long")
    # One row for each term of the block, so this is bounded as the block is.
    numbers = {row.term: row.number for row in counts.groupBy("term").agg(F.sum("number").alias("number")).collect()}
    documents, terms = numbers.get(DOCUMENTS, 0), numbers.get(TERMS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * numbers.get(t, 0) + 1))) for t in range(len(index.numbers))], np.int64)

    item_type = items.schema["item_id"].dataType.simpleString()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(_best(shared.value, weights, documents, terms, k, batches))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["item_id", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(best, f"item_id {item_type}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    merged = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "search")
    shared.unpersist()
    return merged.select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Terms are runs of letters, digits and non-ASCII characters, with A-Z
    in lower case. Scores are integers: rare terms weigh more, repeats in a document add less and
    less, and long documents count each term for less. Equal scores are ranked by ``doc_id``, and
    only scores above 0 are listed, so an item may have fewer than ``k`` rows, or none if its
    text is null or has no term.

    Documents with a null or empty text match nothing. Documents without an id count in the
    statistics but can't be listed; documents that share an id are listed as often. Items that
    are equal in id and text count once, and those that share only an id are one item.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    known = stored(items.where("text is not null").select("item_id", "text").distinct(), "search-items")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    out = docs.sparkSession.createDataFrame([], f"item_id {known.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        out = out.unionByName(_search_block(docs, part, k))
    return out
