"""Packing documents into training sequences of bounded length, with as few sequences as possible.

Only lengths matter for a packing, and there are no more of them than ids in a sequence. So the
number of documents of each length is counted, the packing is planned on these counts, and every
document finds its place from its length and its number among the documents of that length.

The plan comes from bin completion. The longest document left starts a sequence; the search goes
through the undominated fillings of the space beside it, the fullest first, and repeats a filling
as often as the counts allow, or later on only once. Each complete descent is a best-fit solution;
the best one so far bounds the waste that other branches may have.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import broadcast_if_small, written
from fleetlake.llm.text import byte_offsets, text_bytes
from fleetlake.llm.tokens import binary_rows, encode_rows, id_type

Filling = tuple[int, ...]


def fillings(left: np.ndarray, space: int, most: int = 4) -> list[Filling]:
    """Undominated sets of documents that fit in ``space``: the best fit, then the ``most`` fullest.

    ``left[n]`` documents of length n are left. The best fit takes the longest document that fits,
    again and again. A single document dominates every set that is no fuller than it. Other sets start from two documents, or from three where two leave a gap, and go on with
    the longest that fits. Of equally full sets, those with the longest document come first, which
    leaves short ones for later gaps.
    """
    have = np.flatnonzero(left[:space + 1])
    if not len(have):
        return [()]
    below = np.maximum.accumulate(np.where(left[:space + 1] > 0, np.arange(space + 1), 0))
    longest = int(below[-1])
    if longest == space:
        return [(space,)]

    def pairs(first: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
        first = first[first < room]
        second = below[np.minimum(first, room - first)]
        second = np.where((second == first) & (left[first] < 2), below[first - 1], second)
        return first[second > 0], second[second > 0]

    first, second = pairs(have, space)
    found = [np.stack([first, second, np.zeros_like(first)], axis=1)]
    if not (first + second == space).any():
        for third in have[np.argsort(-left[have], kind="stable")][:2 * most]:
            first, second = pairs(have, space - int(third))
            found.append(np.stack([first, second, np.full_like(first, third)], axis=1))
    sets = np.concatenate(found)
    full = sets.sum(axis=1)
    sets, full = sets[full > longest], full[full > longest]
    chosen = []
    for row in sets[np.lexsort((-sets.max(axis=1), -full))[:4 * most]].tolist():
        filling = _completed([n for n in row if n], left, below)
        if filling not in chosen and all(filling.count(n) <= left[n] for n in filling):
            chosen.append(filling)
    return [_completed([longest], left, below), *chosen[:most]]


def _completed(filling: list[int], left: np.ndarray, below: np.ndarray) -> Filling:
    """``filling`` with the longest document that still fits, again and again; ``below[n]`` is the longest up to n."""
    room = longest = len(below) - 1 - sum(filling)
    while longest := int(below[min(room, longest)]):
        if filling.count(longest) < left[longest]:
            filling.append(longest)
            room -= longest
        else:
            longest -= 1
    return tuple(sorted(filling, reverse=True))


def every_filling(left: np.ndarray, space: int) -> Iterator[Filling | None]:
    """All sets of documents that fit in ``space`` and leave room for none of the others.

    Between them, None is returned for each set that isn't complete, so that the caller can give up."""
    stack: list[tuple[int, Filling]] = [(space, ())]  # the longest document to add next, and those chosen
    while stack:
        longest, chosen = stack.pop()
        rest = left[:space - sum(chosen) + 1].copy()
        for n in chosen:
            if n < len(rest):
                rest[n] -= 1
        fits = np.flatnonzero(rest)
        if not len(fits):
            yield chosen
            continue
        yield None
        fits = fits[fits <= longest]
        if len(fits):  # this set with the longest that fits, and later without any of that length
            n = int(fits[-1])
            stack += [(n - 1, chosen), (n, (*chosen, n))]


def plan_sequences(counts: np.ndarray, capacity: int, max_steps: int = 20_000) -> list[tuple[Filling, int]]:
    """Contents of sequences and how many there are of each, for ``counts[n]`` documents of length n.

    The search ends when no packing can have fewer sequences or all have been ruled out, or after ``max_steps``
    steps, each a filling tried or a document added to one, if a complete packing is known by then.
    """
    left, total = counts.astype(np.int64).copy(), int(counts @ np.arange(len(counts)))
    if not total:
        return []
    least = -(-total // capacity)
    best, best_size, allowed = [], 0, total * capacity
    chosen: list[tuple[Filling, int, int]] = []
    waste = steps = 0

    def options() -> Iterator[tuple[Filling, int]]:
        """Fillings and how often to use each. ``left`` is the same whenever the search comes back here."""
        longest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[longest] -= 1
        tried: dict[Filling, None] = {}
        for rest in chain(fillings(others, capacity - longest), every_filling(others, capacity - longest)):
            filling = rest if rest is None else (longest, *rest)
            if filling is None:
                yield (), 0
            elif filling not in tried:
                tried[filling] = None
                yield filling, uses_of(filling)
        yield from ((filling, 1) for filling in tried if uses_of(filling) > 1)

    def uses_of(filling: Filling) -> int:
        lengths, uses = np.unique(filling, return_counts=True)
        return int((left[lengths] // uses).min())

    branches = [options()]
    while branches and not (best and (steps > max_steps or best_size == least)):
        steps += 1
        filling, times = next(branches[-1], (None, 0))
        if filling == ():  # still looking for the next one
            continue
        if filling is not None:
            lengths, uses = np.unique(filling, return_counts=True)
            lost = (capacity - sum(filling)) * times
            if waste + lost <= allowed:
                left[lengths] -= uses * times
                waste += lost
                chosen.append((filling, times, lost))
                if left.any():
                    branches.append(options())
                    continue
                best, best_size = [(f, n) for f, n, _ in chosen], sum(n for _, n, _ in chosen)
                allowed = (best_size - 1) * capacity - total
            else:
                continue
        else:
            branches.pop()
        if chosen:
            filling, times, lost = chosen.pop()
            np.add.at(left, list(filling), times)
            waste -= lost
    return best


class Places:
    """Where the i-th document of each length goes."""

    def __init__(self, plan: list[tuple[Filling, int]], capacity: int):
        taken = np.zeros(capacity + 1, np.int64)
        rows, sequence = [], 0
        for filling, times in plan:
            offset = 0
            for length in filling:
                rows.append((length << 48 | int(taken[length]), sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        self.first, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents by length and number among their length."""
        wanted = length << 48 | number
        at = np.searchsorted(self.first, wanted, "right") - 1
        return self.sequence[at] + wanted - self.first[at], self.offset[at]


def cut_pieces(docs: DataFrame, tokenizer: str, vocabulary: int, end_id: int, capacity: int, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Tokenized documents; those of more than ``capacity`` ids in pieces of that length and a rest.

    Columns: ``key``, piece, start, length, ids (four little-endian bytes each), and part and number,
    which tell apart the pieces of equal length.
    """
    kind = id_type(vocabulary)

    def cut(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            encoded = encode_rows(batch["text"], tokenizer, end_id)
            total = np.diff(byte_offsets(encoded)).astype(np.int64) // kind.itemsize
            pieces = -(-total // capacity)
            doc = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, total[doc] - piece * capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            number = np.empty(len(doc), np.int64)
            number[order] = np.arange(len(doc)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            ids = text_bytes(encoded).view(kind).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                 pa.array(length), binary_rows(ids, np.concatenate([[0], np.cumsum(length)])),
                 pa.array(np.full(len(doc), part, np.int32)), pa.array(number)],
                [key, "piece", "start", "length", "ids", "part", "number"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"`{key}` {rows.schema['key'].dataType.simpleString()}, piece int, start long, "
                                "length long, ids binary, part int, number long")


def pack_sequences(docs: DataFrame, tokenizer: str, vocabulary: int, end_id: int = 0, capacity: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Sequences have at most ``capacity`` ids and no gaps. Other columns: ``key``, piece, start, length
    and ids, see `cut_pieces`. Null texts are empty and consist of ``end_id`` alone; repeated rows are
    packed each.
    """
    pieces = written(cut_pieces(docs, tokenizer, vocabulary, end_id, capacity, key, text), "pieces")
    per_part = written(pieces.groupBy("part", "length").count(), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most capacity rows
        counts[row.length] = row.n
    places = Places(plan_sequences(counts, capacity), capacity)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(per_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base")),
                    "piece-numbers")

    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        sequence, offset = places.find(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    place = F.arrow_udf(find, "sequence_id long, offset long").asNondeterministic()
    return (pieces.join(broadcast_if_small(bases), ["part", "length"])
            .withColumn("place", place("length", F.col("base") + F.col("number")))
            .select(key, "piece", "start", "length", "ids", "place.*"))
