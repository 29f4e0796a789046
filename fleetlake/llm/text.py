"""Texts as Arrow and numpy arrays: words, distinct-word codes and per-text sums.

The operators that run in Python work on whole Arrow columns. Most words of a column repeat,
so a text is handled as codes into the column's distinct words, and per-word work is done once
for each distinct word. A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

# Python workers share an executor's memory: large buffers go back to the system when freed.
pa.set_memory_pool(pa.system_memory_pool())


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Offsets of the texts (no nulls) into `text_bytes`, one more than there are texts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return offsets - offsets[0]


def text_bytes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all texts (no nulls), one after the other."""
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[texts.offset]:offsets[texts.offset + len(texts)]]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` (nulls as empty) in consecutive slices of at most ``max_bytes``, or one longer text."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(np.diff(byte_offsets(texts)), dtype=np.int64) if len(texts) else np.empty(0, np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def sliced(fn: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """``fn`` applied slice by slice, which bounds the memory it needs beside the texts."""
    def over(texts: pa.Array) -> pa.Array:
        parts = [fn(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else fn(pc.fill_null(texts, ""))
    return over


def codes_of(values: np.ndarray) -> np.ndarray:
    """For each value the number of its first equal among the distinct values."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Codes of pairs of non-negative 32-bit codes: equal exactly where both are."""
    return codes_of(first.astype(np.int64) << 32 | second)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each offset and the next."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class Words:
    """The words of some texts: ``distinct[codes]`` in order; text i has those from offsets[i]."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def text_index(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, n: int) -> np.ndarray:
        """Positions of all words that ``n`` words of the same text start at."""
        text = self.text_index
        here = np.arange(max(0, len(text) - n + 1))
        return here[text[here] == text[here + n - 1]]


def split_words(texts: pa.Array) -> Words:
    """The words of ``texts`` (no nulls)."""
    parts = pc.ascii_split_whitespace(texts)
    words, offsets = parts.flatten(), parts.offsets.to_numpy()
    offsets = (offsets - offsets[0]).astype(np.int64)
    present = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not present.all():
        offsets = np.concatenate([[0], np.cumsum(present)])[offsets]
        words = words.filter(pa.array(present))
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def byte_grams(words: pa.Array, n: int, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``n`` bytes in each word with a space on either side, as (word number, 32-bit hash).

    ``letters_only`` leaves out runs with an ASCII digit, sign or capital in them.
    """
    padded = pc.binary_join_element_wise("", words, "", " ")
    data, at = text_bytes(padded), byte_offsets(padded)
    word = np.repeat(np.arange(len(words)), np.diff(at))
    start = np.arange(max(0, len(data) - n + 1))
    inside = word[start] == word[start + n - 1]
    if letters_only:
        odd = np.concatenate([[0], np.cumsum((data != 32) & (data < 128) & ((data < 97) | (data > 122)))])
        inside &= odd[start + n] == odd[start]
    start = start[inside]
    mixed = np.full(len(start), n, np.uint64)
    for i in range(n):
        mixed = (mixed ^ data[start + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return word[start], (mixed >> np.uint64(32)).astype(np.uint32)
