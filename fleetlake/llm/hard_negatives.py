"""Hard negatives: rows of other labels that are nearly as close to an anchor as its own kind.

All vectors are packed into an R-tree by sorting and tiling one coordinate after the other. Spark sorts by the
first coordinate and deals the rows to tasks; each task tiles its rows by the other coordinates into leaves of
some hundred neighbours, and writes them, with the box around each leaf, to the shared folder. One more file
holds the boxes around the tasks' rows.

An anchor's inner product with a vector in a box lies between two bounds, which add up coordinate by
coordinate. A search takes boxes from a queue, highest bound first, and leaves out those that lie outside the
wanted scores or below the worst of the results found so far. Every anchor is compared with all rows in this
way, so the results are exact.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import map_arrays, save_arrays
from fleetlake.llm.tables import written
from fleetlake.session import join_path, new_work_dir

LEAF_ROWS = 256
TILE_ROWS = 16_384
_COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def tiled(points: np.ndarray, axes: list[int], leaf: int = LEAF_ROWS) -> list[np.ndarray]:
    """The numbers of ``points`` in tiles of at most ``leaf``: sorted and cut by each of ``axes`` in turn."""
    tiles = []

    def cut(rows: np.ndarray, axes: list[int]) -> None:
        pages = -(-len(rows) // leaf)
        if pages <= 1:
            tiles.append(rows)
            return
        slabs = int(np.ceil(pages ** (1 / len(axes)) - 1e-9))
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        size = leaf * -(-pages // slabs)
        for start in range(0, len(rows), size):
            cut(rows[start:start + size], axes[1:])

    cut(np.arange(len(points)), axes)
    return tiles


def product_bounds(anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of ``anchor`` with any vector in each box."""
    up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
    return low @ up + high @ down, high @ up + low @ down


def index_vectors(rows: DataFrame, size: int) -> str:
    """Write the tree over ``rows`` (id, label, vector of ``size`` integers); returns its folder."""
    folder = new_work_dir(rows.sparkSession, "vector-tree")

    def write_tile(batches):
        parts = [pa.Table.from_batches([b]) for b in batches if len(b)]
        if not parts:
            return
        table, tile = pa.concat_tables(parts).combine_chunks(), TaskContext.get().partitionId()
        points = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.float64)
        leaves = tiled(points, [*range(1, size), 0])
        order, ends = np.concatenate(leaves), np.cumsum([len(leaf) for leaf in leaves])
        low, high = (np.stack([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
        save_arrays(join_path(folder, str(tile), "rows"), {n: table[n].to_numpy()[order] for n in ("id", "label")})
        save_arrays(join_path(folder, str(tile), "vectors"), {"vector": points[order].ravel()})
        save_arrays(join_path(folder, str(tile), "boxes"), {"low": low.ravel(), "high": high.ravel()})
        save_arrays(join_path(folder, str(tile), "leaves"), {"end": ends})
        yield pa.RecordBatch.from_pydict({"tile": [tile], "low": [low.min(axis=0)], "high": [high.max(axis=0)]})

    def write_root(batches):
        tiles = [row for b in batches for row in b.to_pylist()]
        save_arrays(join_path(folder, "tiles"), {"tile": np.array([t["tile"] for t in tiles], np.int64)})
        save_arrays(join_path(folder, "tile-boxes"), {
            side: np.array([t[side] for t in tiles], np.float64).ravel() for side in ("low", "high")})
        yield pa.RecordBatch.from_pydict({"tiles": [len(tiles)]})

    tiles = max(1, -(-rows.count() // TILE_ROWS))
    # By id too, as many rows can have the same vector.
    dealt = rows.repartitionByRange(tiles, F.col("vector")[0], "id")
    boxes = written(dealt.mapInArrow(write_tile, "tile long, low array<double>, high array<double>"), "tree-boxes")
    boxes.repartition(1).mapInArrow(write_root, "tiles long").collect()  # one row
    return folder


class Best:
    """The ``k`` highest scores from ``least`` to ``most``, with the rows' ids; of equal scores the smaller ids."""

    def __init__(self, k: int, least: float = -np.inf, most: float = np.inf):
        self.k, self.least, self.most = k, least, most
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def wants(self, low: float, high: float) -> bool:
        """Whether a score between ``low`` and ``high`` could still be among them."""
        return high >= self.needed and low <= self.most

    @property
    def needed(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else self.least

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed) & (scores <= self.most)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


@lru_cache(maxsize=256)
def _tile(folder: str, tile: int, size: int) -> tuple[np.ndarray, ...]:
    """Ids, labels and vectors of a tile's rows, and ends and boxes of its leaves, memory-mapped."""
    arrays = {n: map_arrays(join_path(folder, str(tile), n)) for n in ("rows", "vectors", "boxes", "leaves")}
    return (arrays["rows"]["id"], arrays["rows"]["label"], arrays["vectors"]["vector"].reshape(-1, size), arrays["leaves"]["end"],
            arrays["boxes"]["low"].reshape(-1, size), arrays["boxes"]["high"].reshape(-1, size))


class VectorTree:
    """Searches the files of `index_vectors`."""

    def __init__(self, folder: str, size: int):
        self.folder, self.size = folder, size
        self.tiles = map_arrays(join_path(folder, "tiles"))["tile"]
        boxes = map_arrays(join_path(folder, "tile-boxes"))
        self.low, self.high = (boxes[side].reshape(-1, size) for side in ("low", "high"))

    def search(self, anchor: np.ndarray, own_id: int, label: int, same_label: bool, wanted: list[Best]) -> None:
        """Fill ``wanted`` with the rows, other than ``own_id``, that have ``label`` or do not."""
        queue: list[tuple[float, float, int, int]] = []

        def put(low: np.ndarray, high: np.ndarray, tile: int | None) -> None:
            for i, (least, most) in enumerate(zip(*(b.tolist() for b in product_bounds(anchor, low, high)), strict=True)):
                if any(w.wants(least, most) for w in wanted):
                    heapq.heappush(queue, (-most, least, int(self.tiles[i]) if tile is None else tile, -1 if tile is None else i))

        put(self.low, self.high, None)
        while queue:
            most, least, tile, leaf = heapq.heappop(queue)
            if not any(w.wants(least, -most) for w in wanted):
                continue
            ids, labels, vectors, ends, low, high = _tile(self.folder, tile, self.size)
            if leaf < 0:
                put(low, high, tile)
                continue
            rows = slice(ends[leaf - 1] if leaf else 0, ends[leaf])
            fits = ((labels[rows] == label) == same_label) & (ids[rows] != own_id)
            scores, ids = (vectors[rows] @ anchor)[fits], ids[rows][fits]
            for w in wanted:
                w.add(scores, ids)


def mine_hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
                        scale: int = 256) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds: one row per anchor, positive and negative.

    Each component x counts as the integer floor(``scale`` * x), and a row's score is its inner product with
    the anchor. Higher scores come first, of equal ones the smaller ``key``. An anchor's positives are its first
    ``positives`` other rows of the same label; for each, its negatives are the first ``negatives`` rows of other
    labels that have ``least_percent`` to ``most_percent`` of the positive's score. A positive without such rows
    has no row in the result.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a
    null key, label or vector, or with a null or non-finite component, take no part, nor do vectors of another
    than the most common length (of equally common ones the greatest). Repeated rows count each; those with an
    anchor's key are never its partners. Scores are exact up to 2 ** 53. Other columns of ``rows`` don't matter.
    """
    values = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = (rows.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
              .select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
                      F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("vector")))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    schema = ", ".join(f"{name} {'int' if name == 'rank' else 'long'}" for name in _COLUMNS)
    if not sizes:
        return rows.sparkSession.createDataFrame([], schema)
    size = sizes[0]["size"]
    # Labels of any type become numbers.
    usable = written(usable.where(F.size("vector") == size).withColumn("label", F.xxhash64("label")), "vectors")
    folder = index_vectors(usable.drop("anchor"), size)

    def search(batches):
        tree = VectorTree(folder, size)
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, size)
            found = []
            for own_id, own_label, anchor in zip(batch["id"].to_pylist(), batch["label"].to_pylist(), vectors, strict=True):
                alike = Best(positives)
                tree.search(anchor, own_id, own_label, True, [alike])
                hard = [Best(negatives, np.ceil(s * least_percent / 100), np.floor(s * most_percent / 100)) for s in alike.scores]
                tree.search(anchor, own_id, own_label, False, hard)
                for positive, score, best in zip(alike.ids, alike.scores, hard, strict=True):
                    n = len(best.ids)
                    found.append([np.full(n, own_id), np.full(n, positive), np.arange(1, n + 1, dtype=np.int32), best.ids,
                                  np.full(n, score, np.int64), best.scores.astype(np.int64)])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], _COLUMNS)

    queries = usable.where("anchor").select("id", "label", "vector")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-queries.count() // 1000))
    return queries.repartition(tasks).mapInArrow(search, schema)
