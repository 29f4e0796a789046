"""From raw documents to packed training sequences, in stages that each write a table.

``python -c "import corpus_pipeline"`` needs only the fleetlake package; `run` does the whole job on
the ``documents`` table of a data folder. A stage takes ``(spark, docs, data_dir)`` and returns what it
keeps, with the columns of ``docs``. The last one returns the packed pieces instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import find_benchmark_items
from fleetlake.llm.language_id import identify_language, learn_trigrams, scored
from fleetlake.llm.packing import pack_sequences
from fleetlake.llm.quality_rules import judge_quality, measured
from fleetlake.llm.simhash import near_duplicate_groups
from fleetlake.llm.tables import broadcast_if_small, read_documents, written
from fleetlake.llm.tokens import tokenizer_path, word_tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    judged = judge_quality(measured(_rows(docs, "text", "lang", "source")))
    return judged.where("quality.kept").select("row.*")


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told, or that is too rare to learn and declared."""
    rows = _rows(docs, "text", "lang", "source")
    model = learn_trigrams(rows)
    return identify_language(scored(rows, model), model.languages).where("language.kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the least id, and of repeated rows one."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows, key="row_key", words=3, max_bits=2)
    return _without(rows, groups.where("row_key <> component_id"))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any item of the ``benchmark`` table."""
    rows = _numbered(docs)
    return _without(rows, find_benchmark_items(rows, read_documents(spark, data_dir, "benchmark"), key="row_key"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2,048."""
    tokenizer = tokenizer_path()
    return pack_sequences(docs, tokenizer, word_tokenizer(tokenizer).size)


def _rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document as a struct ``row``, beside the ``columns`` that operators read, so that no names clash."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """`_rows` with ``text`` and ``row_key``, which starts with the id and tells apart rows of one id or of none.

    The rest of the key is where the row is stored. Documents that are not read from files are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = written(docs, "documents")
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), F.col("doc_id"),
                     F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return docs.select(row.alias("row"), "text", place.alias("row_key"))


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    removed = written(found.select("row_key").distinct(), "removed")
    return rows.join(broadcast_if_small(removed), "row_key", "left_anti").select("row.*")


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` of ``data_dir``; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
