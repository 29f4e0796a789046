"""Supervised subword embeddings: a text's quality from the averaged vectors of its words.

A word's vector is the mean of the vectors of the word and its character n-grams, found by hash.
Every repeat of three words that the text has had before counts as one more word of its own kind. The
average of all goes through a softmax layer. Vectors and layer are trained together by stochastic
gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import Words, byte_grams, pair_codes, sliced, slices, split_words, sums

BUCKETS = 1 << 17
_REPEAT = BUCKETS  # the bucket of repeated word windows


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every feature of each word: the word itself and its n-grams of 3 to 5 bytes."""
    found = [byte_grams(words, n) for n in (3, 4, 5)]
    whole = np.array([hash_word(w) for w in words.cast(pa.binary()).to_pylist()], np.uint32)
    number = np.concatenate([np.arange(len(words)), *(w for w, _ in found)])
    return number, np.concatenate([whole, *(g for _, g in found)]) % BUCKETS


def hash_word(word: bytes) -> int:
    import zlib

    return zlib.crc32(word)


def repeats(words: Words) -> np.ndarray:
    """For each text the number of 3-word windows equal to an earlier one."""
    start = words.windows(3)
    window = pair_codes(pair_codes(words.codes[start], words.codes[start + 1]), words.codes[start + 2])
    text = words.text_index[start]
    distinct = pc.unique(pa.array(text.astype(np.int64) << 32 | window)).to_numpy() >> 32
    size = len(words.offsets) - 1
    return np.bincount(text, minlength=size) - np.bincount(distinct, minlength=size)


class Classifier:
    """Averaged vectors and a softmax layer, kept as one score per bucket and class."""

    def __init__(self, scores: np.ndarray, bias: np.ndarray):
        self.scores, self.bias = scores, bias

    def probability(self, texts: pa.Array) -> pa.Array:
        """How likely each text (no nulls) is of class 1."""
        words = split_words(texts)
        number, bucket = word_features(words.distinct)
        size = len(words.distinct)
        margin = self.scores[:, 1] - self.scores[:, 0]
        per_word = np.bincount(number, margin[bucket], size) / np.maximum(np.bincount(number, minlength=size), 1)
        again = repeats(words)
        total = sums(per_word[words.codes], words.offsets) + again * margin[_REPEAT]
        mean = total / np.maximum(np.diff(words.offsets) + again, 1)
        return pa.array(1 / (1 + np.exp(-(mean + self.bias[1] - self.bias[0]))))


def train(texts: pa.Array, labels: np.ndarray, dimensions: int = 8, epochs: int = 12, rate: float = 0.5,
          seed: int = 1) -> Classifier:
    """Fit the vectors and the layer to ``labels`` (0 or 1) by one text at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS + 1, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    samples = []
    for part in slices(texts):
        words = split_words(part)
        number, bucket = word_features(words.distinct)
        order = np.argsort(number, kind="stable")
        bucket, first = bucket[order], np.searchsorted(number[order], np.arange(len(words.distinct) + 1))
        for i, again in enumerate(repeats(words)):
            used, times = np.unique(words.codes[words.offsets[i]:words.offsets[i + 1]], return_counts=True)
            n = first[used + 1] - first[used]
            at = np.arange(int(n.sum())) + np.repeat(first[used] - (np.cumsum(n) - n), n)
            features, where = np.unique(np.append(bucket[at], _REPEAT), return_inverse=True)
            weight = np.bincount(where, np.append(np.repeat(times / n, n), again))
            samples.append((features, (weight / max(1, times.sum() + again)).astype(np.float32)))
    steps = epochs * len(samples)
    for step in range(steps):
        if step % max(1, len(samples)) == 0:
            order = rng.permutation(len(samples))
        i = order[step % len(samples)]
        features, weight = samples[i]
        mean = weight @ vectors[features]
        odds = mean @ layer + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[labels[i]] -= 1
        error *= rate * (1 - step / steps)
        vectors[features] -= np.outer(weight / max(weight @ weight, 1e-6) * 0.1, layer @ error)
        layer -= np.outer(mean, error)
        bias -= error
    return Classifier(vectors @ layer, bias)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
                  max_texts: int = 2000) -> Classifier:
    """A classifier trained on the texts of a random sample of about ``max_texts`` rows of ``labels``.

    ``labels`` has the columns ``key`` and ``label``. The sample is drawn before any text is fetched, and small
    enough to be sent to where the texts are. Rows with a null label or key are left out, and labels without a text
    don't count; null texts are empty. Repeated rows are drawn and learned each, texts of any length as a whole.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    share = min(1.0, max_texts / max(1, known.count()))
    sample = known.where(F.rand(3) < share).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(sample), "key").select("text", "label").toArrow().combine_chunks()
    column = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return train(column, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: Classifier, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability of class 1 in column ``into``; null texts are scored as empty ones."""
    score = F.arrow_udf(sliced(model.probability), "double").asNondeterministic()
    return docs.withColumn(into, score(F.col(text)))
