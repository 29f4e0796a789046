"""Language identification: text, markup and host weighed together by Bayes' rule.

The evidence for each language is

- the likelihood of the text's letter trigrams, learned from texts that declare a language;
- the language that the markup declares, which is right with a given probability;
- how often each language occurs on the host, smoothed by the host's address suffix
  (``.fr``), and that by all texts, all counted by grouped aggregation.

One more outcome, `UNKNOWN`, makes all trigrams equally likely; texts of no known language
fall to it. It also stands for languages with too few texts to learn from: such a text has the
language that it declares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import broadcast_if_small, written
from fleetlake.llm.text import byte_grams, sliced, split_words, sums

UNKNOWN = "und"
_BUCKETS = 1 << 16


class TrigramModel:
    """Log probabilities of hashed letter trigrams for each language, and for `UNKNOWN`."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts``: one row of trigram counts per language."""
        self.languages = [*languages, UNKNOWN]
        smoothed = counts + 0.1
        table = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        self.table = np.vstack([table, np.full(counts.shape[1], -np.log(_BUCKETS))]).T.astype(np.float32)

    def log_likelihoods(self, texts: pa.Array, saturation: int) -> pa.Array:
        words = split_words(pc.utf8_lower(texts))
        word, gram = byte_grams(words.distinct, 3, letters_only=True)
        size = len(words.distinct)
        count = sums(np.bincount(word, minlength=size)[words.codes], words.offsets)
        weight = np.minimum(count, saturation) / np.maximum(count, 1)
        rows = [sums(np.bincount(word, self.table[gram % _BUCKETS, k], size)[words.codes], words.offsets) * weight
                for k in range(len(self.languages))]
        flat = np.stack(rows, axis=1).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(rows)), pa.array(flat))


def _names_language(declared: Column) -> Column:
    return F.coalesce(~declared.isin("", UNKNOWN), F.lit(False))


def learn_trigrams(docs: DataFrame, text: str = "text", declared: str = "lang", min_texts: int = 20,
                   max_texts: int = 1000) -> TrigramModel:
    """Trigram counts of every language that at least ``min_texts`` of ``docs`` declare.

    That many texts of some hundred words have each common trigram of a language several times. How
    many texts other languages have makes no difference. Learned from a random sample of about
    ``max_texts`` texts per language.
    """
    named = docs.where(_names_language(F.col(declared))).groupBy(F.col(declared).alias("lang")).count()
    # One row per language, not per text.
    found = {r.lang: r["count"] for r in named.where(F.col("count") >= min_texts).orderBy("lang").collect()}
    if not found:
        return TrigramModel([], np.zeros((0, _BUCKETS)))
    rates = F.create_map(*(F.lit(x) for k, n in found.items() for x in (k, min(1.0, max_texts / n))))

    def count(batches):
        for batch in batches:
            texts, codes = pc.fill_null(batch["text"], ""), batch["lang"].dictionary_encode()
            words = split_words(pc.utf8_lower(texts))
            word, gram = byte_grams(words.distinct, 3, letters_only=True)
            order = np.argsort(word, kind="stable")
            gram, first = (gram % _BUCKETS)[order], np.searchsorted(word[order], np.arange(len(words.distinct) + 1))
            for k, language in enumerate(codes.dictionary.to_pylist()):
                mine = np.repeat(codes.indices.to_numpy() == k, np.diff(words.offsets))
                weight = np.repeat(np.bincount(words.codes[mine], minlength=len(words.distinct)), np.diff(first))
                totals = np.bincount(gram, weight, _BUCKETS)
                used = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(totals[used])],
                    ["lang", "bucket", "n"])

    sample = (docs.select(F.col(text).alias("text"), F.col(declared).alias("lang"))
              .where(F.rand(7) < F.element_at(rates, F.col("lang"))))
    counted = (sample.mapInArrow(count, "lang string, bucket long, n double")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    languages = list(found)
    counts = np.zeros((len(languages), _BUCKETS))
    counts[[languages.index(x) for x in counted["lang"]], counted["bucket"]] = counted["n"]
    return TrigramModel(languages, counts)


def scored(docs: DataFrame, model: TrigramModel, text: str = "text", into: str = "likelihoods",
           saturation: int = 60) -> DataFrame:
    """``docs`` with the log likelihood of the text in each language of ``model``.

    Neighbouring trigrams are not independent, so a text counts as ``saturation`` trigrams at
    most, all of its own having equal weight. Null texts and those without letters fit all
    languages alike.
    """
    score = F.arrow_udf(sliced(lambda texts: model.log_likelihoods(texts, saturation)), "array<double>")
    return docs.withColumn(into, score.asNondeterministic()(F.col(text)))


def _argmax(values: Column) -> Column:
    return F.array_position(values, F.array_max(values)).cast("int")


def host_priors(docs: DataFrame, languages: list[str], host: str, likelihoods: str, strength: float) -> DataFrame:
    """How likely each language is on each host: columns host and ``priors``, in the order of ``languages``.

    A host's shares are mixed with those of its address suffix as if ``strength`` further texts had
    them, and the suffix's in the same way with the shares of all texts. Texts that fit all languages alike, such
    as empty ones, don't count.
    """
    telling = F.array_max(likelihoods) > F.array_min(likelihoods)
    counts = written(docs.groupBy(F.col(host).alias("host"), _argmax(F.col(likelihoods)).alias("k"))
                     .agg(F.count_if(telling).alias("n")), "host-languages")
    per_host = counts.groupBy("host").agg(
        *(F.sum(F.when(F.col("k") == k + 1, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(languages))))
    per_host = per_host.withColumn("suffix", F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)))

    def totals(alias: str) -> list[Column]:
        return [F.array(*(F.sum(f"n{k}") for k in range(len(languages)))).alias(alias)]

    def mixed(own: Column, parent: Column) -> Column:
        size = F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.zip_with(own, parent, lambda n, p: (n + strength * p) / (size + strength))

    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    suffixes = per_host.groupBy(F.col("suffix").alias("of")).agg(*totals("in_suffix"))
    overall = F.broadcast(per_host.agg(*totals("in_all")))
    return (per_host.join(suffixes, F.col("suffix").eqNullSafe(F.col("of"))).crossJoin(overall)
            .select("host", mixed(F.array(*(f"n{k}" for k in range(len(languages)))),
                                  mixed(F.col("in_suffix"), mixed(F.col("in_all"), even))).alias("priors")))


def identify_language(docs: DataFrame, languages: list[str], declared: str = "lang", host: str = "source",
                      likelihoods: str = "likelihoods", into: str = "language", declared_right: float = 0.9,
                      strength: float = 20.0, min_confidence: float = 0.5) -> DataFrame:
    """`scored` documents with a struct column ``into`` of (lang, confidence, kept).

    ``languages`` are the scoring model's. A document is kept if its language is known and has a
    probability of ``min_confidence`` or more. A declared language that is not in ``languages`` speaks for
    `UNKNOWN`, and is the text's language if that is the likeliest. A null or empty declaration, or one of
    `UNKNOWN` itself, is no evidence; a null host is a host of its own. Repeated rows get equal results. ``docs`` is
    read twice. An existing column ``into`` is replaced; others are unchanged whatever their names.
    """
    priors = written(host_priors(docs, languages, host, likelihoods, strength), "host-priors")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != into)).alias("doc"))
    own = F.col(f"doc.{declared}")
    said = F.array_position(F.array(*(F.lit(x) for x in languages[:-1])).cast("array<string>"), own)
    other = _names_language(own) & (said == 0)
    said = F.when(other, len(languages)).otherwise(said)
    wrong = (1 - declared_right) / max(1, len(languages) - 1)
    evidence = F.zip_with(f"doc.{likelihoods}", "priors", lambda text, prior: text + F.log(prior))
    evidence = F.transform(evidence, lambda x, i: x + F.when(F.coalesce(said, F.lit(0)) == 0, 0.0)
                           .when(said == i + 1, float(np.log(declared_right))).otherwise(float(np.log(wrong))))
    joined = (rows.join(broadcast_if_small(priors), F.col(f"doc.{host}").eqNullSafe(F.col("host")), "left")
              .select("doc", evidence.alias("evidence"), other.alias("other")))
    best = F.array_max("evidence")
    confidence = 1 / F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    found = F.element_at(F.array(*(F.lit(x) for x in languages)), _argmax(F.col("evidence")))
    found = F.when((found == UNKNOWN) & F.col("other"), own).otherwise(found)
    return joined.select("doc.*", F.struct(
        found.alias("lang"), confidence.alias("confidence"),
        ((found != UNKNOWN) & (confidence >= min_confidence)).alias("kept")).alias(into))
