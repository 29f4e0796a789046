"""Benchmark decontamination: find test questions in documents, also with other names and numbers.

Texts are read as templates: numbers, names and units of measure become typed slots, all other
words stay. Windows of neighbouring template words are hashed, and those of documents and
benchmark items meet in an equi-join. An item is in a document if enough of its windows are there
and the slots agree: what replaces a value in one place must mostly replace it in the others. If they
don't in the document as a whole, each place is checked where the item may stand, as the document
can have the same template several times with different values.

Items that are mostly names and numbers, or very short, have no such window. They are found by windows
of their literal words instead. An item of fewer words than a window must stand alone there, as a line or
sentence, as its words may well be part of another one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import broadcast_if_small, written
from fleetlake.llm.text import slices, split_words

# Units that stand for a slot after a number.
UNITS = ["mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "oz", "lb", "lbs", "ml", "cl", "l",
         "s", "sec", "min", "h", "hr", "hrs", "kmh", "mph", "kw", "kwh", "w", "v", "usd", "eur", "gbp",
         "inches", "feet", "yards", "miles", "meters", "metres", "kilometers", "kilometres", "centimeters",
         "grams", "kilograms", "pounds", "ounces", "tons", "liters", "litres", "gallons", "seconds", "minutes",
         "hours", "days", "weeks", "months", "years", "dollars", "cents", "euros", "percent", "degrees"]

_SIGNS = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
# What a literal word loses at its ends; signs of arithmetic and currency stay.
_MARKS = r"""^["'“”„‘’«»(\[{]+|["'“”‘’«»)\]}.,;:!?…]+$"""
_LINE_END = "\u2028"
_FILTER_BITS = 22
_TASK_BITS = 40  # positions of one task's words have this many bits


def template_windows(texts: pa.Array, words: int, min_plain: int) -> tuple[np.ndarray, ...]:
    """All windows of ``words`` template words with at least ``min_plain`` plain ones.

    Returns each window's text number, its 64-bit hash, the hashes of its slots' values, 0 for plain
    words, and the number of its first word. Words without a letter or digit are left out.
    """
    found = split_words(texts)
    spelled = found.distinct
    core = pc.replace_substring_regex(spelled, _SIGNS, "")
    lower = pc.utf8_lower(core)

    def each(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)[codes]

    text, codes = found.text_index, found.codes
    kept = each(pc.not_equal(core, ""))
    text, codes = text[kept], codes[kept]
    # Signs between two words belong to the first: they only matter at its end.
    number = each(pc.match_substring_regex(core, r"^\p{N}[\p{N}.,:/]*\p{L}{0,3}$"))
    starts = np.diff(text, prepend=-1) != 0
    after_number, after_stop = (np.concatenate([[False], flags[:-1]]) & ~starts for flags in
                                (number, each(pc.match_substring_regex(spelled, r"[.!?:][^\p{L}\p{N}]*$"))))
    name = each(pc.match_substring_regex(core, r"^\p{Lu}[\p{Ll}'’-]*$")) & ~starts & ~after_stop
    unit = each(pc.is_in(lower, value_set=pa.array(UNITS))) & after_number

    value = np.fromiter((xxhash.xxh64_intdigest(w) for w in lower.cast(pa.binary()).to_pylist()), np.uint64,
                        len(lower))[codes]
    slot = number | name | unit
    template = np.select([number, name, unit], [np.uint64(1), np.uint64(2), np.uint64(3)], value)

    start = np.arange(max(0, len(text) - words + 1))
    start = start[text[start] == text[start + words - 1]]
    start = start[sum(~slot[start + i] for i in range(words)) >= min_plain] if len(start) else start
    mixed = np.zeros(len(start), np.uint64)
    for i in range(words):
        mixed = (mixed ^ template[start + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return text[start], mixed, np.where(slot, value, 0)[start[:, None] + np.arange(words)], start


class LiteralWords:
    """The literal words of some texts, in lower case and without punctuation around them."""

    def __init__(self, texts: pa.Array):
        found = split_words(pc.replace_substring(texts, "\n", f" {_LINE_END} "))
        spelled = pc.replace_substring_regex(pc.utf8_lower(found.distinct), f"{_MARKS}|^{_LINE_END}$", "")
        stops = pc.match_substring_regex(found.distinct, rf"[.!?:…][^\p{{L}}\p{{N}}]*$|^{_LINE_END}$").to_numpy(zero_copy_only=False)[found.codes]
        last = np.diff(found.text_index, append=-1) != 0
        # Whether a sentence or line ends with each word, or directly after it, and whether one starts with it.
        closes = stops | last | np.append(found.distinct.take(pa.array(found.codes[1:])).to_numpy(zero_copy_only=False) == _LINE_END, True)[:len(last)]
        opens = np.concatenate([[True], (stops | last)[:-1]])[:len(last)]
        value = np.fromiter((xxhash.xxh64_intdigest(w) for w in spelled.cast(pa.binary()).to_pylist()), np.uint64, len(spelled))
        kept = pc.not_equal(spelled, "").to_numpy(zero_copy_only=False)[found.codes]
        self.text, self.value = found.text_index[kept], value[found.codes[kept]]
        self.opens, self.closes = opens[kept], closes[kept]
        self.counts = np.bincount(self.text, minlength=len(texts))

    def windows(self, n: int, alone: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All windows of ``n`` words: text number, 64-bit hash and number of the first word.

        With ``alone``, only those that are whole lines or sentences."""
        start = np.arange(max(0, len(self.text) - n + 1))
        start = start[self.text[start] == self.text[start + n - 1]]
        if alone:
            start = start[self.opens[start] & self.closes[start + n - 1]]
        mixed = np.full(len(start), n, np.uint64)
        for i in range(n):
            mixed = (mixed ^ self.value[start + i]) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed ^= mixed >> np.uint64(31)
        return self.text[start], mixed, start


def _with_literal(texts: pa.Array, found: tuple[np.ndarray, ...], words: int, lengths: list[int] | None) -> tuple[np.ndarray, ...]:
    """`template_windows` and literal windows, with each one's literal length or 0.

    Literal windows are those of all ``lengths``, or without ``lengths`` those of texts that have no template
    window: of ``words`` words, or of the whole text if it is shorter.
    """
    parts = [(*found, np.zeros(len(found[0]), np.int64))]
    if lengths is None or lengths:
        literal = LiteralWords(texts)
        wanted = np.minimum(literal.counts, words)
        wanted[found[0]] = 0
        for n in (np.unique(wanted[wanted > 0]).tolist() if lengths is None else lengths):
            owner, mixed, start = literal.windows(n, alone=lengths is not None and n < words)
            if lengths is None:
                mine = wanted[owner] == n
                owner, mixed, start = owner[mine], mixed[mine], start[mine]
            parts.append((owner, mixed, np.zeros((len(owner), words), np.uint64), start, np.full(len(owner), n)))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _window_rows(df: DataFrame, key: str, text: str, words: int, min_plain: int, known: np.ndarray | None = None,
                 lengths: list[int] | None = None) -> DataFrame:
    """One row per window of each text: key, hash, slots, position and literal length (see `_with_literal`).

    With ``known``, only those of hashes in that bitmap.
    """
    def windows(batches):
        before = TaskContext.get().partitionId() << _TASK_BITS
        for batch in batches:
            first = 0
            for part in slices(batch["text"]):
                owner, found, slots, start, literal = _with_literal(
                    part, template_windows(part, words, min_plain), words, lengths)
                position = start + before
                before = int(position.max(initial=before)) + words
                if known is not None:
                    place = found >> np.uint64(64 - _FILTER_BITS)
                    hit = (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    owner, found, slots, position, literal = (a[hit] for a in (owner, found, slots, position, literal))
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(owner + first)), pa.array(found.view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(slots.view(np.int64).ravel()), words).cast(pa.list_(pa.int64())),
                     pa.array(position), pa.array(literal)],
                    ["key", "window", "slots", "position", "literal"])
                first += len(part)

    key_type = df.schema[key].dataType.simpleString()
    return (df.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(windows, f"key {key_type}, window long, slots array<long>, position long, literal long"))


def best_occurrence(item_at: np.ndarray, doc_at: np.ndarray, window: np.ndarray, item_slots: np.ndarray,
                    slots: np.ndarray, size: int, min_share: float) -> tuple[float, float]:
    """Share and agreement where an item of ``size`` distinct windows stands in a document with the best agreement.

    The arrays have an entry for each pair of equal windows. A place is a distance between positions in the
    item and the document. Each window of the item counts once there, at the distance nearest to it; up to
    half the item's size may have been put in or left out. (0, 0) if no place has ``min_share``.
    """
    distance = doc_at - item_at
    order = np.lexsort((item_at, distance))
    distance, item_at, window, item_slots, slots = (a[order] for a in (distance, item_at, window, item_slots, slots))
    places = np.unique(distance)
    first, last = np.searchsorted(distance, places - size // 2), np.searchsorted(distance, places + size // 2, "right")
    best = (0.0, 0.0)
    for k in np.flatnonzero(last - first >= min_share * size):
        near = np.arange(first[k], last[k])
        near = near[np.argsort(np.abs(distance[near] - places[k]), kind="stable")]
        near = near[np.unique(item_at[near], return_index=True)[1]]
        share = len(np.unique(window[near])) / size
        if share >= min_share:
            old, new = item_slots[near].ravel(), slots[near].ravel()
            replaced = set(zip(old[old != 0].tolist(), new[old != 0].tolist(), strict=True))
            agreement = len({value for value, _ in replaced}) / len(replaced) if replaced else 1.0
            best = max(best, (agreement, share))
    return best[1], best[0]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text", words: int = 5, min_plain: int = 3,
                         min_share: float = 0.5, min_agreement: float = 0.5, min_windows: int = 4) -> DataFrame:
    """One row per document and benchmark item in it: ``key``, ``item``, ``share`` and ``agreement``.

    ``share`` is the part of the item's distinct windows that the document has, ``agreement`` that of
    the distinct slot replacements that are the only one for their value. A document needs ``min_share`` of an item's
    windows, and ``min_windows`` of them or all there are, as a single one may be an everyday phrase. Where the document as a whole
    has less than ``min_agreement``, both are those of the place in it that agrees best. Null texts have
    no windows. Items without a window of ``min_plain`` plain words must be there literally, and those of
    fewer than ``words`` words as a line or sentence of their own. Rows of one key count as
    one document, and so do all rows without a key.
    """
    items = written(_window_rows(benchmark, item, item_text, words, min_plain), "benchmark-windows")
    # At most as many lengths as a window has words.
    lengths = [r.literal for r in items.where("literal > 0").select("literal").distinct().orderBy("literal").collect()]
    # A bitmap of fixed size keeps most windows of documents out of the join.
    known = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    place = F.shiftrightunsigned("window", 64 - _FILTER_BITS)
    for row in items.select(place.alias("place")).distinct().toLocalIterator():
        known[row.place >> 3] |= 1 << (row.place & 7)

    windows = _window_rows(docs, key, text, words, min_plain, known, lengths)
    of_item = items.select(F.col("key").alias("item"), "window", F.col("slots").alias("item_slots"),
                           F.col("position").alias("item_position"))
    matches = written(windows.join(broadcast_if_small(of_item), "window"), "benchmark-matches")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    shared = (matches.select("key", "item", "window", F.explode_outer(pairs).alias("slot"))
              .groupBy("key", "item")
              .agg(F.count_distinct("window").alias("n"), F.count_distinct("slot.item_slots").alias("values"),
                   F.count_distinct("slot.item_slots", "slot.slots").alias("replacements")))
    sizes = items.groupBy(F.col("key").alias("item")).agg(F.count_distinct("window").alias("size"))
    agreement = F.when(F.col("replacements") == 0, 1.0).otherwise(F.col("values") / F.col("replacements"))
    whole = written(shared.join(broadcast_if_small(written(sizes, "benchmark-sizes")), "item")
                    .select("key", "item", "size", "n", (F.col("n") / F.col("size")).alias("share"), agreement.alias("agreement"))
                    .where((F.col("share") >= min_share) & (F.col("n") >= F.least(F.col("size"), F.lit(min_windows)))), "benchmark-shares")

    def occurrence(table: pa.Table) -> pa.Table:
        item_slots, slots = (table[c].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
                             for c in ("item_slots", "slots"))
        share, agreement = best_occurrence(*(table[c].to_numpy() for c in ("item_position", "position", "window")),
                                           item_slots, slots, size := table["size"][0].as_py(), max(min_share, min(size, min_windows) / size))
        return table.select(["key", "item"]).slice(0, 1).append_column("share", [[share]]).append_column(
            "agreement", [[agreement]])

    unclear = whole.where(F.col("agreement") < min_agreement).select(
        F.col("key").alias("of_key"), F.col("item").alias("of_item"), "size")
    key_type, item_type = (matches.schema[c].dataType.simpleString() for c in ("key", "item"))
    # By task too, as the rows without a key can be many.
    places = (matches.join(broadcast_if_small(unclear), F.col("key").eqNullSafe(F.col("of_key")) & (F.col("item") == F.col("of_item")))
              .select("key", "item", "size", "window", "item_slots", "slots", "item_position", "position")
              .groupBy("key", "item", F.shiftright("position", _TASK_BITS))
              .applyInArrow(occurrence, f"key {key_type}, item {item_type}, share double, agreement double")
              .where(F.col("agreement") >= min_agreement)
              .groupBy("key", "item").agg(F.max(F.struct("agreement", "share")).alias("best"))
              .select("key", "item", "best.share", "best.agreement"))
    return (whole.where(F.col("agreement") >= min_agreement).drop("size", "n").unionByName(places)
            .select(F.col("key").alias(key), F.col("item").alias(item), "share", "agreement"))
