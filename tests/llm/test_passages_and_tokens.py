"""Benchmark passages, byte pairs, page text, licences and shards on small made-up rows."""

import gc
import os
import random
import time
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repopulse.llm.bpe import BytePairColumns
from repopulse.llm.decontamination import benchmark_passages
from repopulse.llm.html_text import render
from repopulse.llm.licenses import licence_scan
from repopulse.llm.sharding import shard
from repopulse.llm.words import text_bytes


def test_passages_match_a_plain_search(spark):
    rng = random.Random(6)
    common = ["a", "b", "c", "d"]
    items = [(i, " ".join(rng.choice(common) for _ in range(rng.choice([1, 2, 5, 14])))) for i in range(8)]
    items += [(8, "Über 12 Wörter, die so nur hier stehen und sonst nie"), (9, None), (10, "..."), (None, "a b c"), (8, "a b c d a b c d a b a")]
    texts = [" ".join(rng.choice(common) for _ in range(rng.randrange(0, 60))) for _ in range(40)]
    texts += [None, "", "x-über 12 wÖrter", "xx Über-12 Wörter die so nur (hier) stehen und sonst nie. yy"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in low).split(" ")

    for shortest in (1, 5):
        rows = benchmark_passages(docs, benchmark, window=10, shortest=shortest).collect()
        assert len(rows) == len(texts)
        for row in rows:
            have = [w for w in words(texts[row.doc_id]) if w]
            hit, owners = set(), set()
            for item, text in items:
                wanted = [w for w in words(text) if w]
                for k in range(max(1, len(wanted) - 9) if len(wanted) >= shortest and item is not None else 0):
                    span = wanted[k : k + 10]
                    for at in range(len(have) - len(span) + 1):
                        if have[at : at + len(span)] == span:
                            owners.add(item)
                            hit.update(range(at, at + len(span)))
            assert (row.n_words, row.n_hit, row["items"]) == (len(have), len(hit), sorted(owners))
            assert {i for p in row.passages for i in range(p.start, p.end)} == hit
            assert all(a.end < b.start for a, b in zip(row.passages, row.passages[1:]))


def test_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert [(r.n_words, r.n_hit) for r in benchmark_passages(docs, items.where("false")).collect()] == [(3, 0)]
    assert benchmark_passages(docs.where("false"), items).count() == 0


def test_few_texts_of_a_batch_are_python_objects_at_once():
    texts = [None if i % 9 == 0 else f"{i} é " * 200 for i in range(5001)]
    column = pa.chunked_array([pa.array(texts[:1700]), pa.array(texts[1700:])])
    tracemalloc.start()
    try:
        size = sum(len(text or b"") for text in text_bytes(column))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < size / 4
    assert list(text_bytes(column)) == [text and text.encode() for text in texts]


def test_workers_let_go_of_the_vocabulary_after_its_query(spark):
    def encoders(batches):
        for batch in batches:
            gc.collect()
            kept = sum(type(x).__name__ == "BytePairEncoder" for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([kept] * len(batch))], ["kept"])

    texts = spark.range(8, numPartitions=8).select(F.col("id").cast("string").alias("text"))
    assert texts.select(BytePairColumns(spark).encode(F.col("text")).alias("ids")).where("size(ids) > 0").count() == 8
    assert {row.kept for row in texts.mapInArrow(encoders, "kept long").collect()} == {0}


def test_token_ids_stay_with_their_texts_in_large_batches(spark):
    codec = BytePairColumns(spark)
    texts = spark.range(1201, numPartitions=1).select(F.when(F.col("id") % 7 > 0, F.repeat(F.lit("a "), (F.col("id") % 7).cast("int"))).alias("text"))
    sizes = texts.select("text", F.size(codec.encode(F.col("text"))).alias("n")).collect()
    assert len(sizes) == 1201 and all(row.n == (row.text or "").count("a") for row in sizes)


def test_byte_pairs_match_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(7)
    parts = ["in", "the", "ß", "É", "Σ", "12", "!!", "🙂", "中文", " ", " ", "\n", "'s ", "<|endoftext|>", "x" * 90]
    texts = [None, "", " ", *("".join(rng.choice(parts) for _ in range(40)) for _ in range(200))]
    codec = BytePairColumns(spark, path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", codec.encode(F.col("text")).alias("ids")).select("*", codec.decode(F.col("ids")).alias("text"))
    at_once = {r.doc_id: r.both for r in docs.select("doc_id", codec.encode_and_decode(F.col("text")).alias("both")).collect()}
    for row in rows.collect():
        assert (row.ids, row.text) == tuple(at_once[row.doc_id])
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.text) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("<title>T</title><p>One<p>Two &amp; <b>three</b>", "One\n\nTwo & three"),
        ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
        ("<table><tr><th>Name<th>Size<tr><td>a<td>100<tr><td>long name<td>2</table>", "Name       Size\na          100\nlong name  2"),
        ("<table><tr><td><p>One<p>Two<ul><li>a<li>b</ul><td>side</table>", "One\n\nTwo\n\n- a\n- b\n\nside"),
        ("<table><tr><td>1<td>x<tr><td><pre>if a:\n    b\n\n\nc</pre><tr><td>22<td>y</table>", "1   x\n\nif a:\n    b\n\n\nc\n\n22  y"),
        ("<table><tr><td><table><tr><td>a<td>1<tr><td>long<td>2</table></table>", "a     1\nlong  2"),
        ("a<script>if (1 < 2) x()</script><span hidden>b</span><i style='display: none'>c</i>d", "ad"),
        ("<div>a</div><div>b<br>c</div>", "a\nb\nc"),
        ("<pre>x\n  y</pre>z", "x\n  y\n\nz"),
        ("a < b <c", "a < b <c"),
        ("a<!-- > --> b<!-- c > d", "a b"),
        ("a<br>b<!-- c", "a\nb"),
        ("<svg><title>t</title><text>Sales 2024</text><text>x <tspan>y</tspan></text></svg>", "Sales 2024\nx y"),
        ("<p>a<table><tr><td>b<b><div>c</div></b></table>d", "a\n\nb\nc\n\nd"),
    ],
)
def test_page_layout(html, text):
    assert render(html) == text


def test_deeply_nested_page():
    assert render("<div>" * 5000 + "x") == "x"


@pytest.mark.parametrize("page", ["<div>", "<p><table><td><b>", "a <b ", "<div><p></i>", "<!-- ", "</script "])
def test_time_follows_the_length_of_a_page(page):
    def seconds(n):
        start = time.process_time()
        render(page * n)
        return time.process_time() - start

    seconds(100)
    # Eight times the length would take 64 times as long if it grew with the square.
    assert seconds(64_000 // len(page)) < 24 * max(seconds(8_000 // len(page)), 0.005)


def test_licences(spark):
    grant = "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    texts = [None, "", "No licence here.", "a | b |\nReleased under the MIT License.", grant, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licences string")
    found = {r.doc_id: r.licences for r in licence_scan(docs).collect()}
    assert found == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["GPL-3.0-or-later"], 5: ["Apache-2.0", "CC-BY-NC-4.0"]}


def test_standard_licence_notices(spark):
    # The standard texts; the copyright holder is made up.
    mit = """MIT License

Copyright (c) 2020 Jo Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
    isc = """Copyright (c) 2020 Jo Doe
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    gnu = """ * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {}General Public License
 * as published by the Free Software Foundation; either version {}
 * of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    zlib = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""
    epl = "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/"
    expected = [
        (mit, ["MIT"]),
        (isc, ["ISC"]),
        (gnu.format("program", "", "2"), ["GPL-2.0-or-later"]),
        (gnu.format("library", "Lesser ", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu.format("program", "Affero ", "3"), ["AGPL-3.0-or-later"]),
        (epl, ["EPL-2.0"]),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", ["Apache-2.0", "MIT"]),
        ("# SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
        ("MIT or Apache-2.0", []),
        (bsd, ["BSD-3-Clause"]),
        (bsd.partition("3. ")[0], ["BSD-2-Clause"]),
        *[
            (f"                    GNU {kind}GENERAL PUBLIC LICENSE\n                       Version {day}\n\n Copyright (C) the foundation\n\n{notice}", [name])
            for kind, day, notice, name in (
                ("", "3, 29 June 2007", gnu.format("program", "", "3"), "GPL-3.0-only"),
                ("", "2, June 1991", gnu.format("program", "", "2"), "GPL-2.0-only"),
                ("LESSER ", "2.1, February 1999", gnu.format("library", "Lesser ", "2.1"), "LGPL-2.1-only"),
                ("LESSER ", "3, 29 June 2007", "", "LGPL-3.0-only"),
                ("AFFERO ", "3, 19 November 2007", "", "AGPL-3.0-only"),
            )
        ],
        ("                                 Apache License\n                           Version 2.0, January 2004", ["Apache-2.0"]),
        ("Mozilla Public License Version 2.0\n==================================", ["MPL-2.0"]),
        ("Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission", ["BSL-1.0"]),
        (zlib, ["Zlib"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licence_scan(docs).collect()}
    assert [found[i] for i in range(len(expected))] == [licences for _, licences in expected]


def test_shards_fit_their_limit(spark):
    rng = random.Random(8)
    rows = [(1 if rng.random() < 0.4 else i, rng.randrange(1, 90), str(i)) for i in range(3000)] + [(None, None, None), (9, 5, "same"), (9, 5, "same")]
    table = spark.createDataFrame(rows, "key long, size long, shard_depth string")
    found = shard(table.withColumnRenamed("shard_depth", "other"), "key", F.col("size"), limit=1500).collect()
    sizes = {}
    for r in found:
        sizes[r.shard_depth, r.shard_prefix] = sizes.get((r.shard_depth, r.shard_prefix), 0) + (r["size"] or 0)
    assert len(found) == len(rows) and max(sizes.values()) <= 1500 and len(sizes) < 6 * sum(sizes.values()) / 1500
    # No shard's prefix starts with that of another one.
    for depth, prefix in sizes:
        assert not any((d, prefix >> (depth - d)) in sizes for d in range(depth))


def test_shards_of_an_empty_table(spark):
    assert shard(spark.createDataFrame([], "key long, size long"), "key", F.col("size")).count() == 0
