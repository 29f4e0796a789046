"""Fill-in-the-middle examples: texts cut at two line ends and put together in another order.

The line ends of many texts are one set of positions, kept in containers of 65,536 positions each. A
container is a sorted array, a bitmap or a list of runs, whichever is smallest, and knows how many positions
lie before it. The end of a text's n-th line is found by a search among the containers and a look into one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import byte_offsets, slices, text_bytes

MARKERS = ("<P>", "<S>", "<M>")
_LOW_BITS = 16
_BITMAP_BYTES = (1 << _LOW_BITS) // 8


class ArrayContainer:
    """Few positions, one after the other."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, number: np.ndarray) -> np.ndarray:
        return self.low[number]


class RunContainer:
    """Positions in runs without gaps: where each run starts and how many positions lie before it."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.first, self.before = low[starts].astype(np.uint16), starts.astype(np.uint16)

    def select(self, number: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, number, "right") - 1
        return self.first[run].astype(np.int64) + number - self.before[run]


class BitmapContainer:
    """Many positions: a bit for each possible one, and how many are set before each group of 64."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << _LOW_BITS, np.uint8)
        bits[low] = 1
        self.groups = np.packbits(bits.reshape(-1, 64), axis=1)
        self.before = (np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)) - bits.reshape(-1, 64).sum(axis=1)).astype(np.uint16)

    def select(self, number: np.ndarray) -> np.ndarray:
        group = np.searchsorted(self.before, number, "right") - 1
        counted = np.cumsum(np.unpackbits(self.groups[group], axis=1), axis=1, dtype=np.int64)
        return group * 64 + np.argmax(counted > (number - self.before[group])[:, None], axis=1)


class BoundarySet:
    """A compressed set of positions that finds its n-th member."""

    def __init__(self, positions: np.ndarray):
        """``positions``: distinct and in order."""
        high = positions >> _LOW_BITS
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.high, self.before = high[starts], starts
        self.containers = [self._container(part & ((1 << _LOW_BITS) - 1)) for part in np.split(positions, starts[1:])]

    @staticmethod
    def _container(low: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
        runs = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        if 4 * len(runs) < min(2 * len(low), _BITMAP_BYTES):
            return RunContainer(low, runs)
        return ArrayContainer(low) if 2 * len(low) <= _BITMAP_BYTES else BitmapContainer(low)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The positions with these ``numbers``, counted from 0."""
        where = np.searchsorted(self.before, numbers, "right") - 1
        found = np.empty(len(numbers), np.int64)
        order = np.argsort(where, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(where[order])) + 1) if len(order) else []:
            k = where[mine[0]]
            found[mine] = self.high[k] << _LOW_BITS | self.containers[k].select(numbers[mine] - self.before[k]).astype(np.int64)
        return found


def cut_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """For each text (no nulls) its number of lines, and two cuts at line ends, counted in characters.

    With n lines, the cuts lie after the smaller and the larger of ``first`` and ``second`` modulo n + 1 lines.
    """
    data, at = text_bytes(texts), byte_offsets(texts).astype(np.int64)
    ends = np.union1d(np.flatnonzero(data == ord("\n")) + 1, at)
    number = np.searchsorted(ends, at)  # a text starts and ends at a boundary
    lines = np.diff(number)
    chosen = np.sort([first % (lines + 1), second % (lines + 1)], axis=0)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
    cuts = BoundarySet(ends).select((number[:-1] + chosen).ravel()).reshape(2, -1)
    return [lines, *(characters[cuts] - characters[at[:-1]]).astype(np.int64)]


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    parts, done = [np.empty((3, 0), np.int64)], 0
    for part in slices(texts):
        mine = slice(done, done + len(part))
        parts.append(np.stack(cut_lines(part, first.to_numpy()[mine], second.to_numpy()[mine])))
        done += len(part)
    return pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(parts, axis=1)], ["n", "first", "second"])


def rearranged(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "infilling", seed: int = 7, rate: int = 100,
               suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with a struct column ``into`` of (n, form, prefix_chars, middle_chars, output).

    A text of n lines is cut after two random numbers of lines into prefix, middle and suffix, any of which may
    be empty. ``output`` has them behind their ``markers`` (of prefix, suffix and middle), the middle last: in
    form "psm" the prefix comes first, in form "spm", which has ``suffix_first`` percent of the texts, the suffix.
    All but ``rate`` percent stay as they are (form "plain", lengths null), and so do empty texts, null ones
    included, and those that spell a marker. Cuts and forms depend on ``seed`` and ``key`` alone, so repeated
    rows are treated alike; rows with a null key share one draw. An existing column ``into`` is replaced, others
    are unchanged whatever their names. Markers must each start with a character that is nowhere else in them.
    """
    if any(marker.count(other[:1]) != (marker[:1] == other[:1]) for marker in markers for other in markers) or "" in markers:
        raise ValueError("each marker must start with a character that no marker has elsewhere")
    cut = F.arrow_udf(_cuts, "n long, first long, second long").asNondeterministic()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != into)).alias("doc"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                       F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256).alias("draw"))
    draws = [F.conv(F.substring("draw", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rows = rows.select("doc", "text", *(d.alias(f"draw{i}") for i, d in enumerate(draws)), cut("text", draws[0], draws[1]).alias("cut"))

    plain = (F.col("text") == "") | (F.col("draw2") % 100 >= rate)
    for marker in markers:
        plain |= F.contains("text", F.lit(marker))
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle, suffix = (F.substring("text", start, length) for start, length in
                              ((F.lit(1), first), (first + 1, second - first), (second + 1, F.length("text") - second)))
    p, s, m = map(F.lit, markers)
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .otherwise(F.concat(s, suffix, p, prefix, m, middle)))
    cut_here = F.col("form") != "plain"
    return rows.withColumn("form", form).select("doc.*", F.struct(
        F.col("cut.n").alias("n"), "form", F.when(cut_here, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut_here, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output")).alias(into))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that `rearranged` made ``output`` of."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    p, s, m = markers
    middle = F.substring_index(output, m, -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
            .otherwise(F.concat(between(p, m), middle, between(s, p))))
