"""Near-duplicate groups by SimHash fingerprints that meet at the anchors of a covering code.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes of its word
shingles. Two texts are linked if their fingerprints differ in few bits, and linked texts form
a group.

Linked fingerprints are found without comparing all pairs. The anchors are the words of a code
over 64 bits: the perfect [63, 57] Hamming code with one free bit, so that every 64-bit value
lies within one bit of an anchor. Two fingerprints at distance d have a midpoint within d/2
(rounded up) of both, and the anchor next to it lies within the covering radius plus that many
bits of both. Each distinct fingerprint is copied to all such anchors (33 for two bits) and
compared with the others there. At two bits an anchor can't have more than 2,081 distinct
fingerprints, however large a group of near copies is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.tables import written
from fleetlake.llm.text import slices, split_words

_BITS = np.arange(64, dtype=np.uint64)
# Of the 63 coded bits, numbered from 1, those whose number has bit k set.
_CHECKS = [np.bitwise_or.reduce(np.uint64(1) << _BITS[:63][((_BITS[:63] + np.uint64(1)) >> np.uint64(k)) & np.uint64(1) == 1])
           for k in range(6)]
_HASHES_AT_ONCE = 1 << 18


def fingerprints(texts: pa.Array, words: int) -> pa.Array:
    """The 64-bit fingerprint of each text, as a signed long, from shingles of ``words`` words."""
    parts = [_fingerprints(pc.ascii_lower(part), words) for part in slices(texts)]
    return pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))


def _fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    found = split_words(texts)
    counts = np.diff(found.offsets)
    spelled = found.distinct.cast(pa.binary()).to_pylist()
    in_order = [spelled[c] for c in found.codes]
    joined = b" ".join(in_order)
    ends = np.cumsum([len(w) + 1 for w in in_order], dtype=np.int64) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends

    # A text of fewer words has one shingle, the whole of it.
    per_text = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + found.offsets[text]
    last = np.minimum(at + words, found.offsets[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts[at].tolist(), ends[last].tolist(), strict=True)),
                         np.uint64, len(at))

    ones = np.zeros((len(counts), 64), np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        part, owner = hashes[start:start + _HASHES_AT_ONCE], text[start:start + _HASHES_AT_ONCE]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        ones[owner[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    majority = (2 * ones > per_text[:, None]).astype(np.uint64)
    return np.bitwise_or.reduce(majority << _BITS, axis=1)


def anchors_near(prints: np.ndarray, flips: int) -> tuple[np.ndarray, np.ndarray]:
    """All (anchor, fingerprint) with the anchor next to a value within ``flips`` bits of the fingerprint."""
    masks = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(64), n)]
    points = prints[:, None] ^ np.array(masks, np.uint64)
    wrong = np.zeros(points.shape, np.uint64)
    for k, check in enumerate(_CHECKS):
        wrong |= (np.bitwise_count(points & check) & 1).astype(np.uint64) << np.uint64(k)
    # The check bits spell the number of the one bit to flip; 0 stands for none.
    anchors = np.sort(points ^ np.where(wrong > 0, np.uint64(1) << (np.maximum(wrong, 1) - np.uint64(1)), 0), axis=1)
    new = np.diff(anchors, axis=1, prepend=~anchors[:, :1]) != 0
    return anchors[new], np.repeat(prints, new.sum(axis=1))


def smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` numbers the smallest that it is linked to, directly or by others."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        merged = label.copy()
        np.minimum.at(merged, label[left], low)
        np.minimum.at(merged, label[right], low)
        while (merged != merged[merged]).any():
            merged = merged[merged]
        if (merged == label).all():
            return label
        label = merged


def _links(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close fingerprints of each anchor, at most one per row; rows come by anchor."""
    left, right = [], []
    here, step = np.arange(len(anchor)), 1
    while len(here := here[here + step < len(anchor)]) and len(here := here[anchor[here] == anchor[here + step]]):
        close = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= max_bits]
        left.append(close)
        right.append(close + step)
        step += 1
    if not left:
        return prints[:0], prints[:0]
    first = smallest_linked(len(anchor), np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(first != np.arange(len(anchor)))
    return prints[linked], prints[first[linked]]


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column ``fingerprint`` within ``max_bits`` of each other."""
    def replicate(batches):
        for batch in batches:
            for start in range(0, len(batch), 2048):
                prints = batch["fingerprint"].slice(start, 2048).to_numpy().view(np.uint64)
                anchor, near = anchors_near(prints, (max_bits + 1) // 2)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(near.view(np.int64))],
                                                 ["anchor", "fingerprint"])

    def compare(batches):
        anchor = prints = np.empty(0, np.int64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch["anchor"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            done = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last anchor may go on
            yield linked(anchor[:done], prints[:done])
            anchor, prints = anchor[done:], prints[done:]
        yield linked(anchor, prints)

    def linked(anchor, prints):
        a, b = _links(anchor, prints.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (distinct.select("fingerprint").mapInArrow(replicate, "anchor long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          max_bits: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are compared by shingles of ``words`` words with A-Z lower-cased, and linked if their
    fingerprints differ in at most ``max_bits`` bits. ``component_id`` is the least key of the
    group. Texts without words, null ones included, share the fingerprint zero. Rows with a null
    key get the group of their text, and null if no row of the group has a key.
    """
    take = F.arrow_udf(lambda texts: fingerprints(texts, words), "long").asNondeterministic()
    prints = written(docs.select(F.col(key).alias("key"), take(F.col(text)).alias("fingerprint")), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("key").alias("first_key")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    found = written(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(found, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
