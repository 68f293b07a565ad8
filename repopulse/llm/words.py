"""Word splitting and hashing shared by the text operators. Texts are UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# ASCII letters to lower case; every other ASCII character but a digit becomes a space.
_ALPHANUMERIC = bytes((b + 32 if 65 <= b <= 90 else b) if chr(b).isalnum() or b > 127 else 32 for b in range(256))

# Texts of a batch that are turned into Python objects at once.
TEXTS_AT_ONCE = 500

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes | None]:
    """The texts of an Arrow string column, undecoded; few of them are Python objects at once."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield from texts.slice(start, TEXTS_AT_ONCE).cast(kind).to_pylist()


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_ALPHANUMERIC).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values; each seed gives another function."""
    with np.errstate(over="ignore"):
        x = (values ^ (np.asarray(seed, np.uint64) * _GOLDEN + _MIX)) * _MIX
        x ^= x >> _HALF
        x *= _MIX
        x ^= x >> _HALF
        x *= _MIX
        return x ^ (x >> _HALF)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words, in text order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            total = total * _GOLDEN + mix(hashes[i : i + count], i + 1)
    return mix(total, width)
