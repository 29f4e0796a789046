"""A word trigram language model with interpolated modified Kneser-Ney smoothing.

Texts are indexed once in chunks of some megabytes: their words as numbers into the chunk's distinct
words. Everything else works on distinct words, pairs and triples of a chunk. These travel as sorted
arrays and are merged in shards, which are spread by hash, so a frequent word or pair is one entry of
a chunk and burdens no task more than another.

Words are numbered by how frequent they are, so most numbers that travel are small and compress well.

The model is a folder of arrays. ``words`` has each word's hash, in order, number and count. ``pairs`` has all pairs
in order, ``triples`` the words after each pair and how often they follow it, and ``before`` the number of
different words before each pair. ``neighbours`` sums that up for each word: over the pairs that it
begins, how many of these have one word before them, two and more, and the number of words before it.
Workers memory-map them: the words, which grow slowly with the corpus, as a whole, and the rest one shard
at a time, where the pairs and triples of all texts to be scored are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import map_arrays, save_arrays
from fleetlake.llm.tables import written
from fleetlake.llm.text import slices, split_words, sums
from fleetlake.session import join_path, new_work_dir
from fleetlake.sources.fs import remove_tree

CHUNK_BYTES = 12 << 20
SHARD_CHUNKS = 3  # as many chunks' triples share a shard
TURNS = 2  # the shards are asked in as many turns, which bounds the disk that the questions need at once
_END = 0  # the hash of the end of a text, which is also what its first word follows
_COUNTS = ["once", "twice", "often"]
_NEIGHBOURS = ["total", *_COUNTS, "preceding"]
_TRIPLES = "pairs binary, sizes binary, last binary"


def _packed(values: np.ndarray, width: int = 8) -> bytes:
    """Integers as compressed bytes sorted by significance, a fraction of their size where most are small.

    Compressed here, as the shuffle's own fast codec leaves unevenly frequent bytes as they are.
    """
    planes = values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, width: int = 8) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(f"<i{width}").ravel()


def _packed_sorted(values: np.ndarray) -> bytes:
    return _packed(np.diff(values.view(np.int64), prepend=0))


def _unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data))


def _small(values: np.ndarray) -> np.ndarray:
    """``values`` in the fewest bytes that hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _merged(keys: list[np.ndarray], columns: list[list[np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, and the sums of each column over equal keys."""
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, [np.bincount(where, np.concatenate(c), len(distinct)).astype(np.int64) for c in columns]


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) % shards


@dataclass
class Triples:
    """Distinct pairs of words, and the triples that begin with each."""

    pairs: np.ndarray
    keys: np.ndarray  # in order: the place among ``pairs`` of a triple's first two words, then its last word

    @property
    def last(self) -> np.ndarray:
        return self.keys & 0xFFFFFFFF

    @property
    def sizes(self) -> np.ndarray:
        """The number of triples that begin with each pair."""
        return np.bincount(self.keys >> 32, minlength=len(self.pairs))

    def by_shard(self, shards: int, turns: int = 1, turn: int = 0) -> Iterator[tuple[int, slice, dict]]:
        """For each shard whose turn it is: its number, where its triples are, and these as columns.

        Pairs are in order of shards."""
        sizes, shard = self.sizes, _shard(self.pairs, shards)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        edges = [*np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            some = slice(ends[a], ends[b])
            if shard[a] % turns != turn:
                continue
            yield int(shard[a]), some, {"pairs": [_packed_sorted(self.pairs[a:b])], "sizes": [_packed(sizes[a:b], 4)],
                                        "last": [_packed(self.last[some], 4)]}


def index_texts(docs: DataFrame, key: str, text: str, training: Column) -> DataFrame:
    """``docs`` in chunks: the distinct words' hashes, frequent ones first, and each text's words as their numbers."""
    def index(batches):
        number = 0
        for batch in batches:
            first = 0
            for part in slices(batch["text"], CHUNK_BYTES):
                words = split_words(pc.ascii_lower(part))
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.distinct.cast(pa.binary()).to_pylist()), np.uint64)
                order = np.argsort(-np.bincount(words.codes, minlength=len(hashes)), kind="stable")
                rank = np.empty(len(hashes), np.uint32)
                rank[order] = np.arange(1, len(hashes) + 1)
                counts = np.diff(words.offsets) + 1
                codes = np.zeros(int(counts.sum()), np.uint32)
                inside = np.ones(len(codes), bool)
                inside[np.cumsum(counts) - 1] = False
                codes[inside] = rank[words.codes]
                yield pa.RecordBatch.from_pydict({
                    "chunk": [TaskContext.get().partitionId() << 32 | number],
                    "keys": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), batch["key"].slice(first, len(part))),
                    "counts": [counts], "training": [batch["training"].slice(first, len(part)).to_numpy(zero_copy_only=False)],
                    "hashes": [np.append(np.uint64(_END), hashes[order]).tobytes()], "codes": [_packed(codes, 4)]})
                first, number = first + len(part), number + 1

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInArrow(index, f"chunk long, keys array<{kind}>, counts array<long>, training array<boolean>, "
                                  "hashes binary, codes binary")


class Chunk:
    """One row of `index_texts`, with the words' hashes or, once looked up, their numbers."""

    def __init__(self, row: dict):
        self.counts, self.codes = np.array(row["counts"], np.int64), _unpacked(row["codes"], 4)
        self.hashes = np.frombuffer(row["hashes"], np.uint64) if "hashes" in row else None
        self.ids = _unpacked(row["ids"], 4).astype(np.int64) if "ids" in row else None
        self.training = np.repeat(np.array(row["training"], bool), self.counts)
        self.before = np.concatenate([[0], self.codes[:-1]]) if len(self.codes) else self.codes

    def triples(self, ids: np.ndarray, shards: int, chosen: np.ndarray) -> tuple[Triples, np.ndarray, np.ndarray, np.ndarray]:
        """The pairs and triples that end at the ``chosen`` positions, which are those of whole texts.

        Also the numbers of each position's pair and triple, and how often each triple occurs. ``ids`` has the words'
        numbers. The first two words of a text follow its start, which counts as two ends.
        """
        before, last = self.before[chosen], ids[self.codes[chosen]]
        pairs, number = np.unique(np.append(ids[before] << 32 | last, ids[0] << 32 | ids[0]), return_inverse=True)
        order = np.argsort(_shard(pairs, shards), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        number = place[number]
        context = np.where(before == 0, number[-1], np.roll(number, 1)[:-1])
        keys, where, counts = np.unique(context << 32 | last, return_inverse=True, return_counts=True)
        return Triples(pairs[order], keys), number[:-1], where, counts


def _chunks(batches) -> Iterator[tuple[int, Chunk]]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch[name][i].as_py() for name in batch.schema.names if name not in ("keys",)}
            yield row["chunk"], Chunk(row)


@dataclass
class Model:
    """Where the arrays are, how many words each shard has, and the corpus totals.

    A word's number is its place among the words of its shard, frequent ones first, times the number of these shards,
    plus its shard's own. As words are spread by hash, frequent ones have small numbers in all shards.
    """

    folder: str
    shards: int  # of pairs and triples
    word_sizes: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    tokens: int = 0
    pair_types: int = 0
    discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_rest: float = 1.0  # the share of the words' probability that the discounts free

    @property
    def unknown(self) -> int:
        """The number of all words that the model doesn't know, above those of the others."""
        return int(self.word_sizes.max()) * len(self.word_sizes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words with these ``hashes``."""
        shards, order = len(self.word_sizes), np.argsort(hashes)
        wanted, ids = hashes[order], np.full(len(hashes), self.unknown, np.int64)
        edges = np.searchsorted(_word_shard(wanted, shards), np.arange(shards + 1))
        for i in np.flatnonzero((np.diff(edges) > 0) & (self.word_sizes > 0)):
            arrays, some = map_arrays(join_path(self.folder, "words", str(i))), slice(edges[i], edges[i + 1])
            at, found = _find(arrays["hash"], wanted[some])
            ids[order[some][found]] = arrays["number"][at[found]].astype(np.int64) * shards + i
        return ids

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        """For the words with these numbers their count and `_NEIGHBOURS`, one row each. Zero if unknown."""
        shards, known = len(self.word_sizes), np.flatnonzero(ids < self.unknown)
        known = known[np.argsort(ids[known] % shards, kind="stable")]
        edges = np.searchsorted(ids[known] % shards, np.arange(shards + 1))
        values = np.zeros((1 + len(_NEIGHBOURS), len(ids)), np.int64)
        for i in np.flatnonzero(np.diff(edges)):
            arrays = {name: column for kind in ("words", "neighbours")
                      for name, column in map_arrays(join_path(self.folder, kind, str(i))).items()}
            some = known[edges[i]:edges[i + 1]]
            for k, name in enumerate(["count", *_NEIGHBOURS]):
                values[k, some] = arrays[name][ids[some] // shards]
        return values


def _turn_folder(folder: str, turn: int) -> str:
    return join_path(folder, f"turn-{turn}")


def _place(folder: str, name: str, shard: int) -> str:
    """Where a shard's pairs or triples are: with those of all shards that are asked in the same turn."""
    return join_path(_turn_folder(folder, shard % TURNS), name, str(shard))


def _word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many things were counted once to four times."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / max(1, n[k - 1]), 0.1, k - 0.1) for k in (1, 2, 3))])


def train(chunks: DataFrame) -> Model:
    """Count the training texts of ``chunks`` and write the model's arrays to a new shared folder."""
    size = chunks.count()
    word_shards = max(1, size // 16)
    model = Model(new_work_dir(chunks.sparkSession, "ngram-model"), max(8, size // SHARD_CHUNKS))

    def count_words(batches):
        for _, chunk in _chunks(batches):
            counts = np.bincount(chunk.codes[chunk.training], minlength=len(chunk.hashes))
            seen = np.flatnonzero(counts)
            seen = seen[np.argsort(chunk.hashes[seen])]
            yield from _by_shard(_word_shard(chunk.hashes[seen], word_shards), chunk.hashes[seen], [counts[seen]])

    def merge_words(table: pa.Table) -> pa.Table:
        hashes, (counts,) = _merged([h.view(np.uint64) for h in _column(table, "keys", True)], [_column(table, "v0")])
        order = np.argsort(-counts, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        save_arrays(join_path(model.folder, "words", str(table["shard"][0].as_py())),
                    {"hash": hashes, "number": _small(number), "count": _small(counts[order])})
        return pa.table({"shard": [table["shard"][0].as_py()], "words": [len(hashes)], "tokens": [int(counts.sum())]})

    sizes = written(chunks.mapInArrow(count_words, "shard long, keys binary, v0 binary")
                    .groupBy("shard").applyInArrow(merge_words, "shard long, words long, tokens long"), "word-counts").collect()
    model.word_sizes = np.zeros(word_shards, np.int64)
    for row in sizes:  # one row per shard
        model.word_sizes[row.shard], model.tokens = row.words, model.tokens + row.tokens

    def count_triples(batches):
        for _, chunk in _chunks(batches):
            triples, _, _, counts = chunk.triples(model.numbers(chunk.hashes), model.shards, np.flatnonzero(chunk.training))
            for shard, some, columns in triples.by_shard(model.shards):
                yield pa.RecordBatch.from_pydict({"shard": [shard], **columns, "counts": [_packed(counts[some], 4)]})

    def merge_triples(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        pairs, place = np.unique(np.concatenate(_column(table, "pairs", True)), return_inverse=True)
        keys, (counts,) = _merged([np.repeat(place, _all(table, "sizes", 4)) << 32 | _all(table, "last", 4)],
                                  [[_all(table, "counts", 4)]])
        triples = Triples(pairs, keys)
        save_arrays(_place(model.folder, "pairs", shard), {"pair": pairs, "size": _small(triples.sizes)})
        save_arrays(_place(model.folder, "triples", shard), {"last": _small(triples.last), "count": _small(counts)})
        return pa.table({"n": [_frequencies(counts)]})

    found = written(chunks.mapInArrow(count_triples, f"shard long, {_TRIPLES}, counts binary")
                    .groupBy("shard").applyInArrow(merge_triples, "n array<long>"), "triple-counts")
    model.discounts, _ = _discounts_of(found)

    def words_before(batches):
        for shard in (number for batch in batches for number in batch["id"].to_pylist()):
            known = Shard(model.folder, shard)
            ends = known.pairs["pair"][known.keys >> 32] << 32 | known.keys & 0xFFFFFFFF
            pairs, before = np.unique(ends, return_counts=True)
            yield from _by_shard(_shard(pairs, model.shards), pairs, [before])

    def merge_pairs(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        pairs, (counts,) = _merged(list(_column(table, "keys", True)), [_column(table, "v0")])
        known = map_arrays(_place(model.folder, "pairs", shard))["pair"]
        before = np.zeros(len(known), np.int64)
        before[np.searchsorted(known, pairs)] = counts
        save_arrays(_place(model.folder, "before", shard), {"count": _small(before)})
        none = np.zeros(len(pairs), np.int64)
        ids, columns = _merged([pairs >> 32, pairs & 0xFFFFFFFF], [
            [counts, none], [counts == 1, none], [counts == 2, none], [counts > 2, none], [none, none + 1]])
        rows = list(_by_shard(ids % word_shards, ids, columns, n=[None]))
        rows.append(pa.RecordBatch.from_pydict({"n": [_frequencies(counts)], "shard": [-1], **{
            name: [b""] for name in ("keys", *(f"v{i}" for i in range(len(columns))))}}))
        return pa.Table.from_batches([r.cast(rows[-1].schema) for r in rows])

    shards = chunks.sparkSession.range(0, model.shards, 1, model.shards)
    stats = written(shards.mapInArrow(words_before, "shard long, keys binary, v0 binary").groupBy("shard").applyInArrow(
        merge_pairs, "n array<long>, shard long, keys binary, v0 binary, v1 binary, v2 binary, v3 binary, v4 binary"), "pair-counts")
    model.pair_discounts, model.pair_types = _discounts_of(stats.where("shard = -1"))

    def merge_stats(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        ids, columns = _merged(list(_column(table, "keys", True)), [_column(table, f"v{i}") for i in range(len(_NEIGHBOURS))])
        full = np.zeros((len(_NEIGHBOURS), model.word_sizes[shard]), np.int64)
        full[:, ids // word_shards] = columns
        save_arrays(join_path(model.folder, "neighbours", str(shard)),
                    dict(zip(_NEIGHBOURS, map(_small, full), strict=True)))
        return pa.table({"n": [_frequencies(full[-1][full[-1] > 0])], "once": [int((full[-1] == 1).sum())],
                         "twice": [int((full[-1] == 2).sum())]})

    found = written(stats.where("shard >= 0").groupBy("shard").applyInArrow(
        merge_stats, "n array<long>, once long, twice long"), "word-neighbours")
    model.word_discounts, words = _discounts_of(found)
    if model.pair_types:
        once, twice = found.agg(F.sum("once"), F.sum("twice")).first()
        model.word_rest = float(model.word_discounts[1:] @ [once, twice, words - once - twice]) / model.pair_types
    return model


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """How many ``counts`` (none is zero) are one, two, three, four and more."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def _discounts_of(found: DataFrame) -> tuple[np.ndarray, int]:
    """The discounts and the number of all counts, from each shard's `_frequencies` in ``n``."""
    n = np.array(found.agg(*(F.coalesce(F.sum(F.col("n")[i]), F.lit(0)) for i in range(5))).first(), np.int64)
    return _discounts(n[:4]), int(n.sum())


def _by_shard(shard: np.ndarray, keys: np.ndarray, columns: list[np.ndarray], **more) -> Iterator[pa.RecordBatch]:
    """One row per shard with its keys (which are in order) and columns."""
    order = np.argsort(shard, kind="stable")
    edges = [*np.flatnonzero(np.diff(shard[order], prepend=-1)), len(order)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        some = order[a:b]
        yield pa.RecordBatch.from_pydict({
            **more, "shard": [int(shard[some[0]])], "keys": [_packed_sorted(keys[some])],
            **{f"v{i}": [_packed(c[some])] for i, c in enumerate(columns)}})


def _column(table: pa.Table, name: str, ordered: bool = False) -> list[np.ndarray]:
    return [(_unpacked_sorted if ordered else _unpacked)(v.as_py()) for v in table[name]]


def _all(table: pa.Table, name: str, width: int = 8) -> np.ndarray:
    return np.concatenate([_unpacked(v.as_py(), width) for v in table[name]]).astype(np.int64)


def score(chunks: DataFrame, model: Model, key: str = "doc_id", keep_model: bool = True) -> DataFrame:
    """Every text of ``chunks`` with its probability under the model.

    Columns: ``key``, n_tokens (words and the end), n_known (those seen in training), ``score``, the log10
    probability of the text, and ``base_score``, that under add-one smoothed word counts.
    Unless ``keep_model``, the model's pairs and triples are deleted as soon as they have been looked up.
    """
    def ask(batches, turn):
        for number, chunk in _chunks(batches):
            triples, *_ = chunk.triples(model.numbers(chunk.hashes), model.shards, np.arange(len(chunk.codes)))
            for shard, _, columns in triples.by_shard(model.shards, TURNS, turn):
                yield pa.RecordBatch.from_pydict({"chunk": [number], "shard": [shard], **columns})

    def look_up(table: pa.Table) -> pa.Table:
        known, answers = Shard(model.folder, table["shard"][0].as_py()), []
        for row in table.select(["pairs", "sizes", "last"]).to_pylist():
            found = known.find(_unpacked_sorted(row["pairs"]), _unpacked(row["sizes"], 4), _unpacked(row["last"], 4))
            answers.append([_packed(x.ravel()) for x in found])
        return pa.table({"chunk": table["chunk"], "shard": table["shard"],
                         **dict(zip(("before", "after", "counts"), map(list, zip(*answers, strict=True)), strict=True))})

    def number_words(batches):
        for batch in batches:
            ids = [_packed(model.numbers(np.frombuffer(h.as_py(), np.uint64)), 4) for h in batch["hashes"]]
            yield batch.set_column(batch.schema.get_field_index("hashes"), "ids", pa.array(ids, pa.binary()))

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        (_, chunk), = _chunks(texts.to_batches())
        answers, offsets = answers.sort_by("shard"), np.concatenate([[0], np.cumsum(chunk.counts)])
        count, total, *after, preceding = model.word_counts(chunk.ids)

        # Words by the number of different words before them, the rest of the mass spread evenly.
        spread = int(model.word_sizes.sum()) + 1
        likely = ((preceding - model.word_discounts[np.minimum(preceding, 3)]) / max(1, model.pair_types)
                  + model.word_rest / spread)[chunk.codes]

        # Then pairs by the number of different words before them, and triples by their count. Answers come by shard, in order.
        triples, pair, triple, _ = chunk.triples(chunk.ids, model.shards, np.arange(len(chunk.codes)))
        likely = _interpolated(_all(answers, "before")[pair], model.pair_discounts, total, np.array(after), chunk.before, likely)
        total, *after = np.concatenate([_unpacked(v.as_py()).reshape(4, -1) for v in answers["after"]], axis=1)
        likely = _interpolated(_all(answers, "counts")[triple], model.discounts, total, np.array(after),
                               (triples.keys >> 32)[triple], likely)
        base = np.log10((count + 1) / (model.tokens + spread))
        return pa.table({
            key: texts["keys"].combine_chunks().flatten(), "n_tokens": chunk.counts,
            "n_known": sums(count[chunk.codes] > 0, offsets), "base_score": sums(base[chunk.codes], offsets),
            "score": sums(np.log10(likely), offsets)})

    # Written, so that a turn's shuffle files are gone before the next one's come.
    answers = []
    for turn in range(TURNS):
        asked = chunks.mapInArrow(partial(ask, turn=turn), f"chunk long, shard long, {_TRIPLES}")
        answers.append(written(asked.groupBy("shard").applyInArrow(
            look_up, "chunk long, shard long, before binary, after binary, counts binary"), "ngram-counts"))
        if not keep_model:
            remove_tree(chunks.sparkSession, _turn_folder(model.folder, turn))
    answers = reduce(DataFrame.union, answers)
    kind = chunks.schema["keys"].dataType.elementType.simpleString()
    # The words' numbers take a third of the space of their hashes in the shuffle.
    numbered = chunks.mapInArrow(number_words, chunks.withColumnRenamed("hashes", "ids").schema)
    return numbered.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        add_up, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double")


class Shard:
    """The pairs and triples of one shard, memory-mapped."""

    def __init__(self, folder: str, number: int):
        def arrays(name, columns):
            try:
                return map_arrays(_place(folder, name, number))
            except FileNotFoundError:  # nothing of the training texts fell into this shard
                return {n: np.zeros(0, np.int64) for n in columns}

        self.pairs, triples = arrays("pairs", ["pair", "size"]), arrays("triples", ["last", "count"])
        self.before, self.counts, sizes = arrays("before", ["count"])["count"], triples["count"], self.pairs["size"]
        self.keys = np.repeat(np.arange(len(sizes)) << 32, sizes) | triples["last"].astype(np.int64)

    def find(self, pairs: np.ndarray, sizes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair the number of different words before it; for those that begin a triple asked for, how often any
        word follows, and how many words do once, twice and more; for each triple its count."""
        at, known = _find(self.pairs["pair"], pairs)
        before, after, counts = np.zeros(len(pairs), np.int64), np.zeros((4, len(pairs)), np.int64), np.zeros(len(last), np.int64)
        if len(self.before):
            before[known] = self.before[at[known]]
        begins = known & (sizes > 0)
        after[:, begins] = self.after[:, at[begins]]
        where, found = _find(self.keys, np.repeat(np.where(known, at, -1), sizes) << 32 | last.astype(np.int64))
        counts[found] = self.counts[where[found]]
        return before, after, counts

    @cached_property
    def after(self) -> np.ndarray:
        sizes = self.pairs["size"]
        first, some = np.cumsum(sizes, dtype=np.int64) - sizes, sizes > 0
        after = np.zeros((4, len(sizes)), np.int64)
        if some.any():
            after[:, some] = [np.add.reduceat(x, first[some], dtype=np.int64)
                              for x in (self.counts, self.counts == 1, self.counts == 2, self.counts > 2)]
        return after


def _find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``ordered`` the ``wanted`` values are, and which of them are there."""
    if not len(ordered):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return at, ordered[at] == wanted


def _interpolated(counts: np.ndarray, discounts: np.ndarray, total: np.ndarray, after: np.ndarray,
                  context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities from discounted ``counts``; what that frees in a context goes by the ``shorter`` one's probabilities.

    ``total`` and ``after`` (followers counted once, twice and more) are by context; ``context`` has that of each count.
    """
    rest = np.where(total > 0, discounts[1:] @ after / np.maximum(total, 1), 1.0)
    return (counts - discounts[np.minimum(counts, 3)]) / np.maximum(total, 1)[context] + rest[context] * shorter


def train_and_score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`score` for all ``docs`` of a model of those for which ``training`` holds, and ``train_tokens``.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Null texts are empty:
    only their end is scored. Repeated rows count and are scored each. Without any training text all tokens
    are equally likely.
    """
    chunks = written(index_texts(docs, key, text, training), "text-chunks")
    model = train(chunks)
    return score(chunks, model, key, keep_model=False).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
