"""Runnable jobs ``job(spark, data_dir) -> DataFrame`` that apply the operators to a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import find_benchmark_items
from fleetlake.llm.infilling import rearranged, restored
from fleetlake.llm.language_id import identify_language, learn_trigrams, scored
from fleetlake.llm.minhash import near_duplicate_sets
from fleetlake.llm.ngram_lm import train_and_score
from fleetlake.llm.packing import pack_sequences
from fleetlake.llm.quality_classifier import learn_quality, score_quality
from fleetlake.llm.quality_rules import judge_quality, measured
from fleetlake.llm.simhash import near_duplicate_groups
from fleetlake.llm.tables import read_documents, written
from fleetlake.llm.token_files import read_token_files, write_token_files
from fleetlake.llm.tokens import tokenizer_path, word_tokenizer
from fleetlake.llm.url_filter import judge_urls
from fleetlake.session import new_work_dir

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL host and path, the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_documents(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "judged.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language with its probability, and whether it is a text of a known language."""
    docs = read_documents(spark, data_dir)
    model = learn_trigrams(docs)
    narrow = written(scored(docs, model).select("doc_id", "lang", "source", "likelihoods"), "language-scores")
    return (identify_language(narrow, model.languages)
            .select("doc_id", F.col("lang").alias("declared"), "language.*"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    docs = read_documents(spark, data_dir)
    narrow = written(measured(docs).select("doc_id", "lang", "source", "measures"), "text-measures")
    return (judge_quality(narrow)
            .select("doc_id", *(f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                          "n_repeat_words")), "quality.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group that it belongs to."""
    return near_duplicate_groups(read_documents(spark, data_dir), words=3, max_bits=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2,048 ids: each piece's place and checksum."""
    tokenizer = tokenizer_path()
    packed = pack_sequences(read_documents(spark, data_dir), tokenizer, word_tokenizer(tokenizer).size)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    tokenizer, folder = tokenizer_path(), new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), tokenizer, word_tokenizer(tokenizer).size, 1, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of high quality, learned from four fifths of the labelled ones.

    The fifth held out, by a checksum of the id, shows how good the scores are.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", held_out, "text")
    labels = read_documents(spark, data_dir, "labels").select("doc_id", held_out, F.col("quality").alias("label"))
    model = learn_quality(docs, labels.where("not held_out"))
    return (score_quality(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a trigram model of six sevenths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return train_and_score(read_documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_infillings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, and checksums of the result and of the
    text rebuilt from it."""
    made = rearranged(read_documents(spark, data_dir).select("doc_id", "text"))
    output, form = F.col("infilling.output"), F.col("infilling.form")
    return made.select("doc_id", "infilling.n", "infilling.form", "infilling.prefix_chars", "infilling.middle_chars",
                       F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))


def document_shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that have four fifths of their four-word shingles in common."""
    return near_duplicate_sets(read_documents(spark, data_dir), words=4, percent=80)
