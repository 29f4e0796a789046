"""Token files: the ids of all documents in order, Huffman-coded in independent blocks.

A token folder holds two Parquet tables. ``code`` has the bits of each id's code, made from the
counts of all ids. ``blocks`` has one row per block: its documents' keys and lengths, the packed
ids, and a bit-offset checkpoint every few ids (see `huffman`). A block holds whole documents, so
any block can be read alone. Spark's writer commits the files, so a lost or repeated task leaves
no part of a block behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.huffman import Code, code_lengths
from fleetlake.llm.tables import broadcast_if_small, written
from fleetlake.llm.text import byte_offsets, text_bytes
from fleetlake.llm.tokens import binary_rows, encode_rows, id_type
from fleetlake.session import join_path

BLOCK_IDS = 1 << 16
MAX_CODE_BITS = 16
_BLOCKS_AT_ONCE = 64


def write_token_files(docs: DataFrame, tokenizer: str, vocabulary: int, end_id: int, folder: str,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``key``.

    ``vocabulary`` is the number of ids. Null texts are empty, null keys come first, and rows of
    equal keys are written each, in any order.
    """
    encode = F.arrow_udf(lambda texts: encode_rows(texts, tokenizer, end_id), "binary")
    rows = written(docs.select(F.col(key), encode(F.col(text)).alias("ids")), "token-rows")
    kind = id_type(vocabulary)

    def count(batches):
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(text_bytes(batch["ids"]).view(kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(vocabulary, np.int64)
    for row in counted.collect():  # one row per id of the vocabulary
        counts[row.id] = row.n
    bits = max(MAX_CODE_BITS, (vocabulary - 1).bit_length())
    lengths = code_lengths(counts, bits)
    spark = docs.sparkSession
    spark.createDataFrame([(lengths.tolist(),)], "bits array<int>").write.parquet(join_path(folder, "code"))

    key_type = rows.schema[key].dataType.simpleString()
    blocks = rows.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(
        lambda batches: _encoded(batches, Code(lengths), kind, key),
        f"part int, start long, keys array<{key_type}>, counts array<long>, checkpoints binary, payload binary")
    blocks.write.option("compression", "none").parquet(join_path(folder, "blocks"))


def _encoded(batches, code: Code, kind: np.dtype, key: str):
    part, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        counts = np.diff(byte_offsets(batch["ids"])).astype(np.int64) // kind.itemsize
        block = (np.cumsum(counts) - counts) // BLOCK_IDS
        edges = [*np.flatnonzero(np.diff(block, prepend=-1)), len(batch)]
        for first, stop in zip(edges[:-1], edges[1:], strict=True):
            ids = text_bytes(batch["ids"].slice(first, stop - first)).view(kind)
            payload, checkpoints = code.encode(ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "start": [start],
                "keys": pa.ListArray.from_arrays(pa.array([0, stop - first], pa.int32()), batch[key].slice(first, stop - first)),
                "counts": [counts[first:stop]],
                "checkpoints": pa.array([checkpoints.tobytes()], pa.binary()), "payload": pa.array([payload], pa.binary())})
            start += len(ids)


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document of a token folder: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` is binary, four little-endian bytes an id.
    """
    lengths = np.array(spark.read.parquet(join_path(folder, "code")).head().bits)
    blocks = spark.read.parquet(join_path(folder, "blocks"))
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches):
        code = Code(lengths)
        for batch in batches:
            for at in range(0, len(batch), _BLOCKS_AT_ONCE):
                some = batch.slice(at, _BLOCKS_AT_ONCE)
                per_block = np.diff(some["counts"].offsets.to_numpy())
                counts = some["counts"].flatten().to_numpy()
                ends = np.cumsum(counts)
                before = np.concatenate([[0], ends])[np.cumsum(per_block) - per_block]
                totals = np.diff(np.append(before, ends[-1] if len(ends) else 0))
                ids = code.decode(some["payload"].to_pylist(),
                                  [np.frombuffer(c, "<u4") for c in some["checkpoints"].to_pylist()], totals)
                start = ends - counts + np.repeat(some["start"].to_numpy() - before, per_block)
                yield pa.RecordBatch.from_arrays(
                    [some["part"].take(pa.array(np.repeat(np.arange(len(some)), per_block))), some["keys"].flatten(),
                     pa.array(start), binary_rows(ids.astype("<u4"), np.concatenate([[0], ends]))],
                    ["part", key, "start", "ids"])

    # One row per task that wrote blocks, in the order of their keys.
    parts = blocks.groupBy("part").agg(F.min(F.get("keys", F.lit(0))).alias("first"),
                                       F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = F.sum("n").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    bases = written(parts.select("part", F.coalesce(before, F.lit(0)).alias("base")), "part-starts")
    return (blocks.mapInArrow(decode, f"part int, `{key}` {key_type}, start long, ids binary")
            .join(broadcast_if_small(bases), "part")
            .select(key, (F.col("base") + F.col("start")).alias("start"), "ids"))
