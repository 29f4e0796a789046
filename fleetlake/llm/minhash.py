"""Near-duplicate groups by MinHash: texts whose word shingles are mostly the same.

Texts are compared as sets of shingles, equal sets being one. The search has three steps:

- Each set's signature is its least shingle under each of many hash functions. Two sets agree in one place with
  a probability equal to their similarity. Sets that agree in a whole band of places meet in a bucket, where
  their signatures are compared.
- Sets linked by similar signatures form clusters. Texts are fetched for these alone, once each, and the links
  within a cluster are settled on the full sets.
- The settled links' connected components are the groups.

No step lists all pairs of a group. Within a bucket or cluster, the set that has most in common with the others
is compared with all of them first. Those it is linked to need no comparison among each other, so a large group
of near copies takes one pass, and one more for each set that stays apart. Large buckets and clusters are
dealt to several tasks in blocks, each pair of which meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.star_components import star_components
from fleetlake.llm.tables import broadcast_if_small, written
from fleetlake.llm.text import slices, split_words

# Sets with a similarity of 0.8 miss all 24 bands of 4 with a probability of 3 in a million.
BANDS, ROWS, MINIMA = 24, 4, 128
BLOCK_SETS = 4096
BLOCK_SHINGLES = 2_000_000
_MULTIPLIERS = (np.random.default_rng(11).integers(0, 1 << 63, MINIMA, np.uint64) << np.uint64(1)) | np.uint64(1)
_ADDED = np.random.default_rng(12).integers(0, 1 << 63, MINIMA, np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text (no nulls) as 64-bit hashes in order, and each text's offset.

    A text of fewer than ``words`` words has one shingle, the whole of it.
    """
    found = split_words(pc.ascii_lower(texts))
    value = np.fromiter(map(xxhash.xxh64_intdigest, found.distinct.cast(pa.binary()).to_pylist()), np.uint64, len(found.distinct))[found.codes]
    counts = np.diff(found.offsets)
    per_text = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    start = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + found.offsets[text]
    length = np.minimum(counts, words)[text]
    mixed = length.astype(np.uint64)
    for i in range(words):
        at = start if i == 0 else np.minimum(start + i, len(value) - 1)
        step = (mixed ^ value[at]) * np.uint64(0x9E3779B97F4A7C15)
        step ^= step >> np.uint64(29)
        mixed = np.where(i < length, step, mixed)
    order = np.lexsort((mixed, text))
    mixed, text = mixed[order], text[order]
    new = (np.diff(mixed, prepend=~mixed[:1]) != 0) | (np.diff(text, prepend=-1) != 0)
    return mixed[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The `MINIMA` least hashes of each set (none empty), one row per set."""
    found = np.empty((len(offsets) - 1, MINIMA), np.uint32)
    for i in range(MINIMA if len(found) else 0):
        hashed = (shingles * _MULTIPLIERS[i] + _ADDED[i]) >> np.uint64(32)
        found[:, i] = np.minimum.reduceat(hashed, offsets[:-1])
    return found


def read_sets(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Each text's set: columns key, text_hash, set_id (null without words), n_shingles and minima."""
    def read(batches):
        for batch in batches:
            first = 0
            for part in slices(batch["text"]):
                shingles, offsets = shingle_sets(part, words)
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                minima = signatures(shingles, np.append(offsets[full], len(shingles)))
                data, ends = shingles.tobytes(), (8 * offsets).tolist()
                ids, rows = [None] * len(part), [None] * len(part)
                for i, row in zip(full.tolist(), minima, strict=True):
                    ids[i], rows[i] = xxhash.xxh3_128_digest(data[ends[i]:ends[i + 1]]), row.tobytes()
                here = batch.slice(first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [here["key"], here["text_hash"], pa.array(ids, pa.binary()), pa.array(size.astype(np.int64)), pa.array(rows, pa.binary())],
                    ["key", "text_hash", "set_id", "n_shingles", "minima"])
                first += len(part)

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("text_hash"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(read, f"key {kind}, text_hash long, set_id binary, n_shingles long, minima binary")


def linked(size: int, weight: np.ndarray, alike: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all similar ones of ``size`` sets; ``alike(i)`` tells which are similar to set i.

    The set of greatest ``weight`` is compared with all others first, and then each set that isn't yet in its group.
    """
    group, order = np.arange(size), np.argsort(-weight, kind="stable").tolist()
    for i in order:
        if i != order[0] and group[i] == group[order[0]]:
            continue
        others = np.unique(group[alike(i)])
        for other in others[others != group[i]].tolist():
            yield i, other
        group[np.isin(group, others)] = group[i]


def _by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each value of ``keys``; rows come in order of them."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]) if kept else table
        if not len(table):
            continue
        changed = np.zeros(len(table) - 1, bool)
        for name in keys:
            changed |= np.diff(table[name].to_numpy()) != 0
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        table = table.combine_chunks()
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            yield table.slice(a, b - a)
        kept = table.slice(starts[-1])
    if kept:
        yield kept


def in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """``members`` (with column ``set``) dealt and ordered by ``group`` and pair of blocks, of which it has ``blocks``.

    Each set is in one block and has a copy for each pair that its block is in.
    """
    own = F.pmod(F.xxhash64("set"), "blocks").cast("int")
    copied = (members.withColumn("blocks", F.greatest(blocks.cast("int"), F.lit(1))).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
              # With several blocks, each is compared with itself in the pairs that it is in anyway.
              .where((F.col("blocks") == 1) | (F.col("low") < F.col("high"))).drop("own", "other", "blocks"))
    return copied.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", "set")


def similar_signatures(sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect the ``sets`` (set, minima) that share a bucket and ``least`` of their minima."""
    def bands(batches):
        for batch in batches:
            minima = np.frombuffer(b"".join(batch["minima"].to_pylist()), np.uint32).reshape(-1, MINIMA)[:, :BANDS * ROWS]
            mixed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(minima), BANDS))
            for i in range(ROWS):
                mixed = (mixed ^ minima[:, i::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            yield pa.RecordBatch.from_arrays(
                [pa.array(mixed.ravel().view(np.int64)), pa.array(np.repeat(batch["set"].to_numpy(), BANDS))], ["bucket", "set"])

    def compare(batches):
        for rows in _by_group(batches, ["bucket", "low", "high"]):
            found = np.frombuffer(b"".join(rows["places"].to_pylist()), np.uint8).reshape(-1, MINIMA)
            typical = np.zeros(len(rows)) if len(rows) == 2 else (found == np.median(found, axis=0)).sum(axis=1)
            ids = rows["set"].to_numpy()
            links = list(linked(len(rows), typical, lambda i, found=found: (found == found[i]).sum(axis=1) >= least * MINIMA))
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    members = written(sets.select("set", "minima").mapInArrow(bands, "bucket long, set long"), "bands")
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(members.join(shared, "bucket"), "shared-buckets")
    # The last byte of each minimum is enough to tell whether two agree.
    places = F.arrow_udf(lambda m: pa.array([np.frombuffer(x, np.uint8)[::4].tobytes() for x in m.to_pylist()], pa.binary()), "binary")
    some = written(sets.join(shared.select("set").distinct(), "set", "left_semi").select("set", places("minima").alias("places")), "places")
    return in_blocks(shared.join(some, "set"), "bucket", F.ceil(F.col("size") / BLOCK_SETS)).mapInArrow(compare, "a long, b long")


def similar_texts(clusters: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each cluster with ``percent`` of their shingles in common.

    ``clusters`` has columns cluster, set, n_shingles, and key and text_hash of a row of ``docs`` with that text.
    """
    def compare(batches):
        for rows in _by_group(batches, ["cluster", "low", "high"]):
            rows = rows.filter(pa.array(np.diff(rows["set"].to_numpy(), prepend=-1) != 0))  # repeated rows of docs
            parts = [shingle_sets(part, words) for part in slices(rows["text"].combine_chunks())]
            sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
            first = np.cumsum(sizes) - sizes
            distinct, codes = np.unique(np.concatenate([shingles for shingles, _ in parts]), return_inverse=True)
            common = np.bincount(codes)
            marked = np.zeros(len(distinct), bool)

            def alike(i: int) -> np.ndarray:
                mine = codes[first[i]:first[i] + sizes[i]]
                marked[mine] = True
                shared = np.add.reduceat(marked[codes], first, dtype=np.int64)
                marked[mine] = False
                return 100 * shared >= percent * (sizes + sizes[i] - shared)

            ids = rows["set"].to_numpy()
            links = list(linked(len(rows), np.add.reduceat(common[codes], first) / sizes, alike))
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    wanted = written(clusters.join(sizes, "cluster"), "clusters")
    texts = docs.select(F.col(f"`{key}`").alias("doc_key"), F.xxhash64(f"`{text}`").alias("doc_hash"), F.col(f"`{text}`").alias("text"))
    found = (texts.join(broadcast_if_small(wanted), F.col("doc_key").eqNullSafe(F.col("key")) & (F.col("doc_hash") == F.col("text_hash")))
             .select("cluster", "set", "parts", "text"))
    return in_blocks(found, "cluster", F.col("parts")).mapInArrow(compare, "a long, b long")


def near_duplicate_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, n_shingles, ``component_id`` and ``kept``.

    Texts are compared by their distinct shingles of ``words`` words with A-Z lower-cased, and linked if at least
    ``percent`` of the shingles in either are in both. ``component_id`` is the least key of the group, and the
    document with that key is ``kept``. Texts without words, null ones included, are linked with nothing. Rows
    with a null key get the group of their text, and are never kept. Repeated rows are in one group, and those
    that share its least key are all kept. Other columns of ``docs`` don't matter.
    """
    rows = written(read_sets(docs, key, text, words), "shingle-sets")
    sets = written(rows.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.min(F.struct(F.col("key").isNull().alias("without"), "key", "text_hash")).alias("of"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("minima").alias("minima"))
        .select(F.monotonically_increasing_id().alias("set"), "set_id", "of.key", "of.text_hash", "n_shingles", "minima"), "distinct-sets")
    share = percent / 100
    least = share - 5 * (share * (1 - share) / MINIMA) ** 0.5  # five standard errors
    near = star_components(similar_signatures(sets, least))
    near = near.union(near.select(F.col("root").alias("node"), "root").distinct())
    clusters = near.join(sets.drop("minima"), F.col("node") == F.col("set")).select(
        F.col("root").alias("cluster"), "set", "n_shingles", "key", "text_hash")
    roots = star_components(similar_texts(clusters, docs, key, text, words, percent))
    rooted = sets.join(roots, F.col("set") == F.col("node"), "left").select("set_id", "key", F.coalesce("root", "set").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    found = written(rooted.join(groups, "root").select("set_id", "component_id"), "set-groups")
    component = F.when(F.col("set_id").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return (rows.drop("minima").join(broadcast_if_small(found), "set_id", "left")
            .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("key") == component, F.lit(False)).alias("kept")))
