"""Quality rules whose thresholds follow the data of each language and source.

Every text is measured: words, symbols, capitals, repeated lines and repeated word windows.
The rates of all texts are summarised in mergeable quantile sketches, one per language and
source. A rate is an outlier where it lies far above its group's median, measured by the
group's own spread, so a source of tables or lyrics is judged by its own kind.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import broadcast_if_small, written
from fleetlake.llm.text import byte_offsets, pair_codes, sliced, split_words, sums, text_bytes

MEASURES = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]

# Each rate: what is counted, per what, and the least excess that makes an outlier where most texts have none.
RATES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "dup_lines": ("n_dup_lines", "n_lines", 0.5),
    "repeats": ("n_repeat_words", "n_words", 0.4),
    "word_length": ("word_chars", "n_words", 4.0),
}

_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_WORD_CHAR = ((_BYTE & 0xC0) != 0x80) & ~_SPACE
_SYMBOL = np.isin(_BYTE, list(b"#*$%&|<>"))
_CAPITAL = (_BYTE >= ord("A")) & (_BYTE <= ord("Z"))


@sliced
def measure_texts(texts: pa.Array) -> pa.StructArray:
    """`MEASURES` of each text.

    word_chars counts the code points in words, n_lines the lines that hold a word, n_dup_lines
    those equal to an earlier one, and n_repeat_words the words in 3-word windows that the text
    has twice or more.
    """
    size, data, at = len(texts), text_bytes(texts), byte_offsets(texts)
    words = split_words(texts)
    text = words.text_index

    start = words.windows(3)
    window = pair_codes(pair_codes(words.codes[start], words.codes[start + 1]), words.codes[start + 2])
    window = pair_codes(window, text[start])
    repeated = start[np.bincount(window)[window] > 1] if len(window) else start
    covered = np.zeros(len(text), bool)
    for i in range(3):
        covered[repeated + i] = True

    split = pc.split_pattern(texts, "\n")
    lines, line_at = split.flatten(), split.offsets.to_numpy()
    filled = pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)
    line_text = np.repeat(np.arange(size), np.diff(line_at))[filled]
    n_lines = np.bincount(line_text, minlength=size)
    line_code = lines.filter(pa.array(filled)).dictionary_encode().indices.to_numpy()
    distinct = pc.unique(pa.array(line_text.astype(np.int64) << 32 | line_code)).to_numpy() >> 32

    values = [np.diff(words.offsets), sums(_WORD_CHAR[data], at), sums(_SYMBOL[data], at), sums(_CAPITAL[data], at),
              n_lines, n_lines - np.bincount(distinct, minlength=size), sums(covered, words.offsets)]
    return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in values], MEASURES)


def measured(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct column of `MEASURES`; null texts are measured as empty ones."""
    measure = F.arrow_udf(measure_texts, ", ".join(f"{m} long" for m in MEASURES)).asNondeterministic()
    return docs.withColumn(into, measure(F.col(text)))


def _rate(name: str, measures: str) -> Column:
    part, whole, _ = RATES[name]
    return F.try_divide(F.col(f"{measures}.{part}"), F.col(f"{measures}.{whole}"))


def group_thresholds(docs: DataFrame, groups: tuple[str, str] = ("lang", "source"), measures: str = "measures",
                     strength: float = 50.0, spreads: float = 12.0) -> DataFrame:
    """The highest accepted rates per language and source: columns group_0, group_1 and one per rate.

    A threshold is the median plus ``spreads`` times the distance from there to the 90th percentile, so fewer
    outliers than a tenth of a group's texts don't raise it. Where the median is zero, most texts have nothing of
    the kind. What over a quarter of them have is then the group's own kind: the upper quartile takes the place of
    the 90th percentile, and the excess is at least the one that `RATES` names. All quantiles are mixed with those
    of the language as if ``strength`` further texts had them, and the language's in the same way with those of
    all texts. Nulls are a group of their own.
    """
    sketched = written(docs.groupBy(*(F.col(g).alias(f"group_{i}") for i, g in enumerate(groups))).agg(
        *(F.kll_sketch_agg_double(_rate(r, measures)).alias(r) for r in RATES)), "quantile-sketches")
    merge = [F.kll_merge_agg_double(r).alias(r) for r in RATES]
    language = sketched.groupBy(F.col("group_0").alias("language")).agg(F.struct(*merge).alias("of_language"))
    overall = sketched.agg(F.struct(*merge).alias("of_all"))
    found = (sketched.join(language, F.col("group_0").eqNullSafe(F.col("language"))).crossJoin(F.broadcast(overall)))

    def quantile(rate: str, q: float) -> Column:
        value = F.lit(None).cast("double")
        for sketch in (f"of_all.{rate}", f"of_language.{rate}", rate):
            n = F.kll_sketch_get_n_double(sketch)
            own = F.kll_sketch_get_quantile_double(F.when(n > 0, F.col(sketch)), F.lit(q))
            value = F.coalesce((n * own + strength * value) / (n + strength), own, value)
        return value

    def threshold(rate: str) -> Column:
        median, quartile, high = (quantile(rate, q) for q in (0.5, 0.75, 0.9))
        rare = F.greatest(F.lit(RATES[rate][2]), quartile * spreads)
        return F.when((median > 0) & (high > median), median + (high - median) * spreads).otherwise(median + rare).alias(rate)

    return found.select("group_0", "group_1", *(threshold(r) for r in RATES))


def judge_quality(docs: DataFrame, groups: tuple[str, str] = ("lang", "source"), measures: str = "measures",
                  into: str = "quality", min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """`measured` documents with a struct column ``into`` of (base_failed, kept).

    A text fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeated`` of them lie in repeated windows. Others are kept unless one of their rates is
    above the threshold of their language and source. Repeated rows are judged alike. ``docs`` is
    read twice: for the thresholds and for the verdicts. Existing columns named ``into`` are
    replaced, others are unchanged whatever their names.
    """
    limits = written(group_thresholds(docs, groups, measures), "quality-thresholds")
    limits = limits.select("group_0", "group_1", F.struct(*RATES).alias("limits"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != into)).alias("doc"))
    base_failed = ((F.col(f"doc.{measures}.n_words") < min_words) |
                   (F.col(f"doc.{measures}.n_repeat_words") > max_repeated * F.col(f"doc.{measures}.n_words")))
    fits = [F.coalesce(_rate(r, f"doc.{measures}") <= F.col(f"limits.{r}"), F.lit(True)) for r in RATES]
    same_group = [F.col(f"doc.{g}").eqNullSafe(F.col(f"group_{i}")) for i, g in enumerate(groups)]
    return (rows.join(broadcast_if_small(limits), same_group[0] & same_group[1], "left")
            .select("doc.*", F.struct(base_failed.alias("base_failed"),
                                      reduce(and_, fits, ~base_failed).alias("kept")).alias(into)))
