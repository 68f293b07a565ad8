"""Find benchmark passages in documents: an exact, prefix-filtered join of word windows.

Every benchmark item is cut into windows of consecutive words; an item shorter than a window
is one window. A window is a set of shingles (runs of three words, fewer in a shorter
window). A document that holds the window holds all its shingles, so the rarest one is the
only prefix that has to be joined, and a window with a shingle that no document has is left out.
Shingles are ordered by their frequency in the documents themselves. A joined shingle fixes
where the window would start; if that span lies within the document, its words are compared.

Neither the benchmark nor the documents pass through one place. Tasks know the shingles to look
for by a bit map of fixed size; what it lets through by mistake, the join drops. Documents are
read twice and never shuffled, only their few matching shingles with the words around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from repopulse.llm.words import alphanumeric_words, sequence_hashes, text_bytes, word_hashes
from repopulse.session import stored

SHINGLE = 3
# The bit map has 2^MAP_BITS bits (8 MB) and is put together from segments of 2^SEGMENT_BITS.
MAP_BITS, SEGMENT_BITS = 26, 16
MATCH = "shingle bigint, place int, around string, before int"


def _shingles(words: list[bytes], widths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and width of each shingle of the words."""
    hashes = word_hashes(words)
    found = [sequence_hashes(hashes, width).view(np.int64) for width in widths]
    return (
        np.concatenate([np.empty(0, np.int64), *found]),
        np.concatenate([np.empty(0, np.int64), *(np.arange(len(f)) for f in found)]),
        np.repeat(np.array(widths, np.int64), [len(f) for f in found]),
    )


def _windows(items: DataFrame, window: int, shortest: int) -> DataFrame:
    """``item_id, span, shingles``: each item's windows as text, with the hashes of their shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"], text_bytes(batch["text"])):
                words = alphanumeric_words(text)
                if len(words) < shortest:
                    continue
                spans = [words[k : k + window] for k in range(max(1, len(words) - window + 1))]
                hashes = [_shingles(span, [min(SHINGLE, len(span))])[0] for span in spans]
                columns = [pa.array([item.as_py()] * len(spans), item.type), pa.array([b" ".join(s) for s in spans]).cast(pa.string()), pa.array(hashes, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "span", "shingles"])

    return items.mapInArrow(cut, f"item_id {items.schema['item_id'].dataType.simpleString()}, span string, shingles array<bigint>")


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """A bit for each hash (column ``shingle``) by its lowest bits."""

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << SEGMENT_BITS, bool)
        bits[table["bit"].to_numpy() & ((1 << SEGMENT_BITS) - 1)] = True
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    bits = hashes.select(F.col("shingle").bitwiseAND(F.lit((1 << MAP_BITS) - 1)).alias("bit")).distinct()
    segments = bits.withColumn("segment", F.shiftright("bit", SEGMENT_BITS)).groupBy("segment").applyInArrow(pack, "segment bigint, bits binary")
    whole = np.zeros((1 << (MAP_BITS - SEGMENT_BITS), 1 << (SEGMENT_BITS - 3)), np.uint8)
    for row in segments.collect():
        whole[row.segment] = np.frombuffer(row.bits, np.uint8)
    return whole.ravel()


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & ((1 << MAP_BITS) - 1)
    return np.flatnonzero(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1)


def _frequencies(docs: DataFrame, shingles: DataFrame, widths: list[int]) -> DataFrame:
    """``shingle, times``: how often shingles occur in the documents, those of the map at least."""
    shared = docs.sparkSession.sparkContext.broadcast(_bit_map(shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in text_bytes(batch["text"]):
                hashes = _shingles(alphanumeric_words(text), widths)[0]
                found.append(hashes[_marked(shared.value, hashes)])
            hashes, times = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            yield pa.record_batch({"shingle": hashes, "times": times})

    return docs.select("text").mapInArrow(count, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times"))


def _matches(docs: DataFrame, key: str, prefixes: DataFrame, widths: list[int], window: int) -> DataFrame:
    """``key, n_words, matches`` of each document: its marked shingles with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(_bit_map(prefixes))
    match_type = to_arrow_type(StructType.fromDDL(MATCH))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rows = [], []
            for text in text_bytes(batch["text"]):
                words = alphanumeric_words(text)
                hashes, places, sizes = _shingles(words, widths)
                row = []
                for i in _marked(shared.value, hashes).tolist():
                    place, first = int(places[i]), max(0, int(places[i]) - window + 1)
                    around = b" ".join(words[first : place + int(sizes[i]) + window - 1]).decode()
                    row.append({"shingle": int(hashes[i]), "place": place, "around": around, "before": place - first})
                counts.append(len(words))
                rows.append(row)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(counts, pa.int64()), pa.array(rows, pa.list_(match_type))], ["key", "n_words", "matches"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), "text").mapInArrow(match, f"key {kind}, n_words bigint, matches array<struct<{MATCH.replace(' ', ':').replace(',:', ',')}>>")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", window: int = 10, shortest: int = 1) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``key``, ``text``), for each document.

    Returns the column ``key`` with ``n_words``, ``n_hit`` (words that lie in an item's window),
    ``items`` (ids of the items with a window in the text, sorted) and ``passages`` (the hit word
    ranges: ``start`` included, ``end`` not). Each row of ``docs`` has a row, also if several share
    a key. Null and empty texts have no words. Items without an id, without a word or with fewer than
    ``shortest`` words are never found; repeated items count once.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    owned = stored(_windows(items, window, max(1, shortest)), "benchmark-windows")
    spans = owned.select("span", "shingles").dropDuplicates(["span"])
    widths = sorted(r[0] for r in owned.select(F.least(F.size(F.split("span", " ")), F.lit(SHINGLE))).distinct().collect())
    places = spans.select("span", F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "shingle"))
    counted = places.join(_frequencies(docs, places.select("shingle"), widths), "shingle")
    rarest = counted.groupBy("span", "size").agg(F.count("*").alias("found"), F.min(F.struct("times", "offset", "shingle")).alias("first"))
    prefixes = stored(rarest.where("found = size").select("span", "first.shingle", "first.offset"), "benchmark-prefixes")

    found = stored(_matches(docs, key, prefixes, widths, window).withColumn("row", F.monotonically_increasing_id()), "benchmark-matches")
    matches = found.where(F.size("matches") > 0).select("row", F.inline("matches")).join(prefixes, "shingle").where("before >= offset")
    length = F.size(F.split("span", " "))
    words = F.slice(F.split("around", " "), F.col("before") - F.col("offset") + 1, length)
    hits = matches.where(F.array_join(words, " ") == F.col("span"))
    start = F.col("place") - F.col("offset")
    hits = stored(hits.select("row", "span", start.alias("start"), (start + length).alias("end")), "benchmark-hits")

    owners = hits.select("row", "span").distinct().join(owned.select("span", "item_id").distinct(), "span")
    owners = owners.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    # Hits that touch or overlap are one passage. A document has no more of them than words.
    in_text = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    passages = hits.select("row", "start", "end").distinct().withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    passages = passages.withColumn("passage", F.sum("opens").over(in_text)).groupBy("row", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    span = F.struct(F.col("start").cast("bigint").alias("start"), F.col("end").cast("bigint").alias("end"))
    passages = passages.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(span)).alias("passages"))

    item_type = items.schema["item_id"].dataType.simpleString()
    return found.join(passages.join(owners, "row"), "row", "left").select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items"),
        F.coalesce("passages", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("passages"),
    )
