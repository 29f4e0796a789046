"""Token ids of whole texts, one tokenizer call per distinct word.

For tokenizers that drop white space, a text's ids are those of its words in a row. Words repeat
far more often than texts, so only words that a worker hasn't seen lately go through the
tokenizer. Texts that spell a special token are encoded as a whole.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.text import slices, split_words

KEPT_WORDS = 1_000_000
_AT_ONCE = 10_000
# Looked up apart from a letter or digit before them, so that "end", "end." and "end," need one
# entry: the tokenizer splits a word there anyway.
_CLOSING = ".,!?;:|"
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _gather(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[f:f + s]`` for each of ``first`` and ``size``, one after the other."""
    at = np.cumsum(size, dtype=np.int32) - size
    return values[np.arange(int(size.sum()), dtype=np.int32) + np.repeat((first - at).astype(np.int32), size)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, one per Python worker."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes Arrow columns with a `tokenizers` file whose pre-tokenizer drops white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words of these letters alone go straight to the vocabulary, each letter as the pre-tokenizer
        # spells it.
        self.spelling = str.maketrans(
            {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS})
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = pa.array([""]), np.empty(0, np.uint32), np.zeros(2, np.int32)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct ``words`` is in ``known``; its ids lie between two of ``ends``."""
        place = pc.index_in(words, value_set=self.known)
        if place.null_count and len(self.known) > KEPT_WORDS:
            self._forget()
            place = pc.index_in(words, value_set=self.known)
        new = words.filter(pc.is_null(place))
        if len(new):
            ids = self._word_ids(new)
            added = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.ids = np.concatenate([self.ids, *ids])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids], dtype=np.int32))
            found = place.fill_null(0).to_numpy().copy()
            found[pc.is_null(place).to_numpy(zero_copy_only=False)] = added
            return found
        return place.to_numpy()

    def _word_ids(self, words: pa.Array) -> list[np.ndarray]:
        simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        split = self.tokenizer.model.tokenize
        known = iter([np.array([t.id for t in split(w.translate(self.spelling))], np.uint32)
                      for w in words.filter(simple).to_pylist()])
        others = iter(self._ids(words.filter(pc.invert(simple)).to_pylist()))
        return [next(known if s else others) for s in simple.to_pylist()]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for first in range(0, len(texts), _AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[first:first + _AT_ONCE], add_special_tokens=False)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts`` (no nulls), each text's followed by ``end_id``, and each text's offset."""
        # ASCII capitals only: the tokenizer lower-cases everything after composing characters.
        plain = pc.ascii_lower(texts) if self._lower_cases else texts
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(plain, token).to_numpy(zero_copy_only=False)
        words = split_words(pc.if_else(pa.array(whole), "", plain) if whole.any() else plain)
        stems = pc.utf8_rtrim(words.distinct, characters=_CLOSING)
        # İ in lower case ends with a combining dot, which the tokenizer doesn't split from signs after it.
        ends = pc.and_not(pc.match_substring_regex(stems, r"[\p{L}\p{N}]$"), pc.ends_with(stems, "İ"))
        stems = pc.if_else(ends, stems, words.distinct)
        tails = pc.if_else(pc.equal(stems, words.distinct), "", pc.struct_field(
            pc.extract_regex(words.distinct, rf"(?P<tail>[{_CLOSING}]*)$"), "tail"))
        parts = pa.concat_arrays([stems, tails]).dictionary_encode()
        place = self._places(parts.dictionary)[parts.indices.to_numpy()]

        # The ids of each distinct word are those of its stem and its tail.
        place = place.reshape(2, -1).T.ravel()
        first, size = self.ends[place], self.ends[place + 1] - self.ends[place]
        whole_ids = self._ids(texts.filter(pa.array(whole)).to_pylist()) if whole.any() else []
        pool = np.concatenate([_gather(self.ids, first, size), *whole_ids, np.array([end_id], np.uint32)])
        size = np.concatenate([size.reshape(-1, 2).sum(axis=1), [len(i) for i in whole_ids], [1]]).astype(np.int32)

        # Each text is its words, or one unit if it was encoded as a whole, and then the end.
        counts = np.where(whole, 1, np.diff(words.offsets)) + 1
        ends = np.cumsum(counts) - 1
        order = np.full(int(counts.sum()), len(size) - 1, np.int32)
        is_word = np.ones(len(order), bool)
        is_word[ends] = is_word[ends[whole] - 1] = False
        order[ends[whole] - 1] = len(words.distinct) + np.arange(len(whole_ids))
        order[is_word] = words.codes
        sizes = size[order]
        return (_gather(pool, (np.cumsum(size) - size)[order], sizes),
                np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)[ends]]))

    @property
    def _lower_cases(self) -> bool:
        return self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"


def encode_rows(texts: pa.Array, path: str, end_id: int) -> pa.Array:
    """The ids of each text (nulls as empty) and ``end_id`` as one binary value, see `id_type`."""
    tokenizer, parts = word_tokenizer(path), []
    for part in slices(texts, 16 << 20):
        ids, offsets = tokenizer.encode(part, end_id)
        parts.append(binary_rows(ids.astype(id_type(tokenizer.size)), offsets))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def id_type(vocabulary: int) -> np.dtype:
    """Two bytes an id if all ids fit, else four."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """``values`` cut at ``offsets`` into one binary value each."""
    at = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, at, pa.py_buffer(np.ascontiguousarray(values))])
