"""Canonical Huffman codes of bounded length, packed and read with numpy.

A block is a bit string with a checkpoint, the bit offset of an id, every `STEP` ids. Decoding
starts at all checkpoints at once and looks each code up in a table of all bit patterns.
"""

from __future__ import annotations

import numpy as np

STEP = 128


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Bits of each id's code in an optimal code of at most ``max_bits``; 0 for ids that don't occur.

    Package-merge: of the ``max_bits`` merged lists, each takes a prefix of the ids in order of
    their counts, and an id's code is as long as the number of prefixes that it lies in.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, is_id = weights, [np.ones(len(order), bool)]
    for _ in range(max_bits - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        together = np.concatenate([weights, packages])
        at = np.argsort(together, kind="stable")
        merged = together[at]
        is_id.append(at < len(order))
    take = 2 * len(order) - 2
    for flags in reversed(is_id):
        ids = int(flags[:take].sum())
        lengths[order[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, equally long ones by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.max_bits = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        span = np.uint64(1) << (np.uint64(self.max_bits) - self.lengths[order])
        first = np.cumsum(span, dtype=np.uint64) - span
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = first >> (np.uint64(self.max_bits) - self.lengths[order])
        # Id and length for every pattern of max_bits bits.
        self.table = np.zeros(1 << self.max_bits, np.uint32)
        entries = np.repeat(order.astype(np.uint32) << 5 | self.lengths[order].astype(np.uint32), span.astype(np.int64))
        self.table[:len(entries)] = entries

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of one block and its checkpoints."""
        size, code = self.lengths[ids], self.codes[ids]
        end = np.cumsum(size, dtype=np.uint64)
        at = end - size
        word, over = (at >> np.uint64(6)).astype(np.int64), (at & np.uint64(63)) + size
        packed = np.zeros(int(end[-1]) // 64 + 1 if len(ids) else 0, np.uint64)
        fits = over <= 64
        high = np.where(fits, code << ((np.uint64(64) - over) & np.uint64(63)), code >> ((over - np.uint64(64)) & np.uint64(63)))
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            packed[word[first]] = np.bitwise_or.reduceat(high, first)
            split = ~fits
            packed[word[split] + 1] |= code[split] << (np.uint64(128) - over[split])
        return packed.astype(">u8").tobytes(), at[::STEP].astype("<u4")

    def decode(self, payloads: list[bytes], checkpoints: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """The ids of several blocks, one after the other; ``counts`` has the number of each."""
        data = np.frombuffer(b"".join(payloads) + bytes(8), np.uint8).astype(np.uint32)
        windows = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        sizes = np.array([len(p) for p in payloads], np.int64)
        lanes = np.array([len(c) for c in checkpoints], np.int64)
        if not lanes.sum():
            return np.empty(0, np.uint32)
        at = np.concatenate(checkpoints).astype(np.int64) + np.repeat(8 * (np.cumsum(sizes) - sizes), lanes)
        left = np.full(len(at), STEP)
        left[np.cumsum(lanes)[lanes > 0] - 1] = (counts[lanes > 0] - 1) % STEP + 1
        found = np.empty((STEP, len(at)), np.uint32)
        last, shift = 8 * (len(windows) - 1), 32 - self.max_bits
        for i in range(STEP):  # lanes with fewer ids read on, and what they read is left out below
            entry = self.table[(windows[at >> 3] >> (shift - (at & 7)).astype(np.uint32)) & np.uint32((1 << self.max_bits) - 1)]
            found[i] = entry >> 5
            at = np.minimum(at + (entry & 31), last)
        return found.T[np.arange(STEP) < left[:, None]]
