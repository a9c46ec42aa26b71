"""Words and word n-grams of Arrow text columns as 64-bit hashes, in NumPy.

Texts are handled in runs of a few million bytes, so memory stays bounded
however many rows a batch has.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
_seeds = np.random.default_rng(20240229).integers(1 << 63, size=2048, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES, STEPS = _seeds[:1024], _seeds[1024:]

#: Bytes to hash by: 0 separates words. PLAIN keeps all but white space, LETTERS folds ASCII case and drops ASCII punctuation.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[list(SPACES)] = 0
LETTERS = np.array([ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 0 for b in range(128)] + list(range(128, 256)), dtype=np.uint8)


def slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Begin and length of runs of texts with about ``max_bytes`` together, one text at least."""
    held = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // max_bytes
    begins = np.concatenate([[0], np.flatnonzero(np.diff(held)) + 1, [len(texts)]])
    yield from ((int(a), int(b - a)) for a, b in zip(begins[:-1], begins[1:]) if b > a)


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers live on between tasks, and the next ones need the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last ends. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array, table: np.ndarray = PLAIN, marks_apart: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each word, the number of words before each text (and all), and the byte at which each word begins.

    With ``marks_apart`` every ASCII punctuation mark is a word of its own.
    """
    data, offsets = text_bytes(texts)
    data = table[data]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if marks_apart:
        mark = inside & (LETTERS[data] == 0)
        begins |= mark
        begins[1:] |= mark[:-1] & inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), at
    place = np.arange(at[0], len(data), dtype=np.int64) - np.repeat(at, np.diff(at, append=len(data)))
    values = data[at[0]:] * PLACES[place & 1023]
    return mix(np.add.reduceat(values, at - at[0])), np.searchsorted(at, offsets), at


def ngrams(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, the text of each and its first word.

    A text of fewer words has one run with all of them; one without words has none.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at, end = np.arange(len(words)), offsets[1:][text]
    total = np.zeros(len(words), dtype=np.uint64)
    for j in range(n):
        total[:len(words) - j] += np.where(at[:len(words) - j] + j < end[:len(words) - j], words[j:] * STEPS[j], np.uint64(0))
    keep = (at + n <= end) | (at == offsets[:-1][text])
    return mix(total[keep]), text[keep], at[keep]
