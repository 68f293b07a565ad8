"""Byte-pair encoding by longest matches with backtracking, and decoding by offsets.

A word's merges never have to be replayed. The encoder takes the longest vocabulary token
at each position, as an Aho-Corasick automaton finds it, and keeps it if merging would
also leave a border between it and the token before; else it tries the next shorter token,
and steps back when none is left. A position that was found to lead nowhere is not tried
again, so the work is linear in the word's length. The border test is kept in a
pair-compatibility table.

The vocabulary is a tokenizer file in the JSON format of the ``tokenizers`` library: BPE
with an end-of-word suffix, NFC and lower-case normalisation, and no decoder. Special tokens
written out in a text become their own ids, as that library has it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain
from weakref import WeakKeyDictionary

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import TEXTS_AT_ONCE

# Most words whose tokens a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Words(dict):
    """Maps each word to its tokens; a word that is new is encoded."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        tokens = self.encode(word)
        if len(word) <= 64:
            self[word] = tokens
        return tokens


class BytePairEncoder:
    """Encodes with one vocabulary. ``definition`` is the file's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>" or spec["decoder"] is not None:
            raise ValueError("the tokenizer file must hold BPE with the end-of-word suffix </w> and no decoder")
        self._letters = _byte_letters()
        vocabulary = model["vocab"]
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[int, int] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._merged[pair] = token
            if token not in self._parts:
                self._parts[token], self._rank[token] = pair, rank
        self._compatible: dict[tuple[int, int], bool] = {}
        self._known = _Words(self._encode_word)

        spelled = {self._symbols(text): token for text, token in vocabulary.items()}
        kept = {text: token for text, token in spelled.items() if self._is_stable(token)}
        self._automaton = ahocorasick.Automaton()
        for text, token in kept.items():
            self._automaton.add_word(text, (len(text), token))
        self._automaton.make_automaton()
        self._length = {token: len(text) for text, token in kept.items()}
        self._shorter = {
            token: next((kept[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in kept), None)
            for text, token in kept.items()
        }

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._special_text = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(pattern)

    def _symbols(self, token: str) -> str:
        """A token as one character for each byte; the last byte of a word is 256 higher."""
        ends = token.endswith("</w>")
        codes = [self._letters[c] for c in (token[:-4] if ends else token)]
        return "".join(map(chr, codes[:-1])) + chr(codes[-1] + 256 * ends)

    def _border_holds(self, left: int, right: int, below: float) -> bool:
        """Whether no merge of a rank less than ``below`` joins the two tokens' border.

        The merges that built both tokens are undone from the latest on. At each step the
        tokens at the border must not have a merge that would have come first.
        """
        while True:
            joined = self._merged.get((left, right))
            if joined is not None and self._rank[joined] < below:
                return False
            a, b = self._rank.get(left, -1), self._rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            # Of two merges of one rank, the one further left is made first.
            if a > b:
                below, left = a, self._parts[left][1]
            else:
                below, right = b + 1, self._parts[right][0]

    def _is_stable(self, token: int) -> bool:
        """Whether merging a token's own text gives just that token."""
        todo = [token]
        while todo:
            token = todo.pop()
            if token in self._parts:
                if not self._border_holds(*self._parts[token], self._rank[token]):
                    return False
                todo.extend(self._parts[token])
        return True

    def _fits(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= REMEMBERED_WORDS:
                self._compatible.clear()
            known = self._compatible[pair] = self._border_holds(left, right, float("inf"))
        return known

    def _encode_word(self, word: str) -> list[int]:
        data = word.encode()
        text = data[:-1].decode("latin-1") + chr(data[-1] + 256)
        longest: list[int | None] = [None] * len(text)
        for end, (length, token) in self._automaton.iter(text):
            longest[end - length + 1] = token  # later matches from one start are longer
        tokens: list[int] = []
        dead = bytearray(len(text) + 1)
        at, token = 0, longest[0]
        while at < len(text):
            while token is not None:
                end = at + self._length[token]
                if not dead[end] and (not tokens or self._fits(tokens[-1], token)):
                    break
                token = self._shorter[token]
            if token is not None:
                tokens.append(token)
                at, token = end, longest[end] if end < len(text) else None
            else:
                dead[at] = 1
                last = tokens.pop()
                at -= self._length[last]
                token = self._shorter[last]
        return tokens

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a whole text; none for null."""
        if not text:
            return np.empty(0, np.int32)
        special = self._special
        parts = self._special_text.split(text) if special else [text]
        ids: list = []
        for part in parts:
            if part in special:
                ids.append((special[part],))
            elif part:
                # Capital sigma has one lower-case form here, wherever it stands.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                ids.append(chain.from_iterable(map(self._known.__getitem__, self._words.findall(part))))
        return np.fromiter(chain.from_iterable(ids), np.int32)


class BytePairDecoder:
    """Decodes with one vocabulary, by a table of where each token's written form begins."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        names = {token: text for text, token in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        pieces = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self._offsets = np.cumsum([0, *map(len, pieces)])
        self._pieces = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' written forms with a space between each two, in UTF-8."""
        if not len(ids):
            return b""
        starts = self._offsets[ids]
        lengths = self._offsets[np.asarray(ids) + 1] - starts
        ends = np.cumsum(lengths)
        index = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
        return self._pieces[index[:-1]].tobytes()


# A worker process builds these once for a broadcast vocabulary, whatever the number of tasks that it
# runs. They go with the broadcast, or later work in the same process would lack their memory.
_encoders: WeakKeyDictionary[Broadcast, BytePairEncoder] = WeakKeyDictionary()
_decoders: WeakKeyDictionary[Broadcast, BytePairDecoder] = WeakKeyDictionary()


def _encoder(definition: Broadcast) -> BytePairEncoder:
    if definition not in _encoders:
        _encoders[definition] = BytePairEncoder(definition.value)
    return _encoders[definition]


def _decoder(definition: Broadcast) -> BytePairDecoder:
    if definition not in _decoders:
        _decoders[definition] = BytePairDecoder(definition.value)
    return _decoders[definition]


class BytePairColumns:
    """Column functions that encode texts and decode ids with one vocabulary file.

    The file is read once on the driver and broadcast; it is a few megabytes at most, and
    ``largest`` bytes are the limit.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, largest: int = 64 << 20):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        if os.path.getsize(path) > largest:
            raise ValueError(f"{path} is larger than {largest} bytes")
        with open(path, encoding="utf-8") as file:
            definition = spark.sparkContext.broadcast(file.read())

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _encoder(definition)
            for texts in batches:
                parts = [pa.array([], pa.list_(pa.int32()))]
                for start in range(0, len(texts), TEXTS_AT_ONCE):
                    ids = [codec.encode(text) for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
                    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    parts.append(pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)])))
                yield pa.concat_arrays(parts)

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _decoder(definition)
            for rows in batches:
                yield pa.array([codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in rows], pa.binary()).cast(pa.string())

        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                ids = next(encode(iter([texts])))
                yield pa.StructArray.from_arrays([ids, next(decode(iter([ids])))], ["ids", "text"])

        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "string")
        self._both = F.arrow_udf(both, "ids array<int>, text string")

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids; empty for null and for texts without a word."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The decoded text; null for null, empty for no ids."""
        return self._decode(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """``struct<ids, text>``: both in one pass, for checking or storing what a model will see."""
        return self._both(text)
