"""Words of whole Arrow text columns as numbers, for work on many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text: runs of a-z, 0-9 and characters beyond ASCII, in UTF-8."""
    # Only the separators are white space to split(), as UTF-8 has no such byte beyond ASCII.
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every normalised word in text order, and where each text begins among them.

    There is one more entry than texts, for the end of the last. Null texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]].tobytes().translate(PLAIN)
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(plain))
    parts = pc.split_pattern(texts, " ")
    flat = parts.flatten().dictionary_encode()
    words = flat.dictionary.cast(pa.large_binary()).to_pylist()
    numbers = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    full = np.fromiter(map(len, words), np.int64, len(words)) > 0
    codes, bounds = flat.indices.to_numpy(), parts.offsets.to_numpy()
    kept = full[codes]
    before = np.concatenate([[0], np.cumsum(kept)])
    return numbers[codes[kept]], before[bounds - bounds[0]]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run, none if it has no word."""
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    for k in range(size if len(runs) else 0):
        runs = (runs ^ words[k : k + len(runs)]) * factor
        runs ^= runs >> np.uint64(29)
    out = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(words[a:b].tobytes())][: b - a], np.uint64))
    return out
