"""Encode texts word by word, each distinct word of a batch once.

The tokenizers used here never join text across a single space that stands
between two words, so a text's ids are its words' ids in a row.  A batch of
texts holds each word many times; encoding the distinct words and gathering
their ids costs a fraction of encoding every text.  Each Python worker keeps
the ids of words it has met, up to a fixed number; words that it meets again
stay longest.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ENCODE_SLICE = 5_000
"""Distinct words given to a tokenizer at a time, which bounds its memory."""

SLICE_BYTES = 8 << 20
"""Bytes of text that are split at a time, which bounds memory whatever the size of a batch."""

KEPT_WORDS = 400_000
"""Words whose ids a worker keeps; beyond that it forgets those that it has not met again."""

SPARING_SLICE_BYTES = 2 << 20
SPARING_KEPT_WORDS = 100_000
"""The same two bounds where workers share their memory with other operators; encoding then takes more time."""

# Bytes that may stand before or after a cut.  White space never does, and
# neither do bytes that can belong to a white-space character beyond ASCII or
# to U+2581, which sentencepiece uses for a space.
_BEFORE_CUT = np.arange(256) > 0x20
_BEFORE_CUT[0x81] = False
_AFTER_CUT = np.arange(256) > 0x20
_AFTER_CUT[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(string.punctuation.encode(), np.uint8))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Whole texts in order, a few at a time: up to ``most`` bytes, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield texts[at:to]
        at = to


def row_slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch whose second column has texts, cut like ``text_slices`` does."""
    at = 0
    for texts in text_slices(batch.column(1), most):
        yield batch.slice(at, len(texts))
        at += len(texts)


def split_words(texts: pa.Array, at_punctuation: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Cut texts without nulls into words that keep their leading space.

    ``at_punctuation`` also cuts between a letter and the punctuation after it,
    for tokenizers that never join the two.  Returns the words of all texts in order and, per text, the position of its
    first word (with the number of words as last entry).
    """
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    own = texts.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0])  # other slices share the buffer
    data, bounds = np.frombuffer(own, np.uint8), bounds - bounds[0]
    cut = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
    cut[spaces] = _BEFORE_CUT[data[spaces - 1]] & _AFTER_CUT[data[spaces + 1]]
    if at_punctuation:
        letter = (data | 0x20) - ord("a") < 26  # bytes below "a" wrap around
        after_letters = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
        cut[after_letters] |= _PUNCTUATION[data[after_letters]]
    filled = bounds[1:] > bounds[:-1]
    spaces_at_end = bounds[1:][filled] - 1
    cut[spaces_at_end[data[spaces_at_end] == 0x20]] = False
    cut[bounds[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, bounds[-1])), own)
    return words, np.searchsorted(starts, bounds)


class KnownWords:
    """Ids of words met before, in one array, with the place of each word in it."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}
        self.ends, self.ids = array("q", [0]), array("i")
        self.met_again = bytearray()

    def _ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at some places in a row, and where each word's begin."""
        ends = np.frombuffer(self.ends, np.int64)
        starts, lengths = ends[places], ends[places + 1] - ends[places]
        bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
        if not bounds[-1]:
            return bounds, np.zeros(0, np.int32)
        return bounds, np.frombuffer(self.ids, np.int32)[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]

    def forget_beyond(self, most: int) -> None:
        """Forget words if there are more than ``most``."""
        if len(self.places) > most:
            self.forget()

    def forget(self) -> None:
        """Keep only words met again since they came or since the last time."""
        bounds, ids = self._ids_at(np.flatnonzero(np.frombuffer(self.met_again, np.uint8)))
        self.places = {word: k for k, word in enumerate(compress(self.places, self.met_again))}
        self.ends, self.ids = array("q", bounds.tobytes()), array("i", ids.tobytes())
        self.met_again = bytearray(len(self.places))

    def encoded(self, words: pa.Array, encode: Callable[[Sequence[str]], list[Sequence[int]]]) -> pa.LargeListArray:
        """The ids of distinct words; those not met before are encoded and kept."""
        self.forget_beyond(KEPT_WORDS)
        before, at = len(self.places), np.empty(len(words), np.int64)
        for first in range(0, len(words), ENCODE_SLICE):
            some = words[first : first + ENCODE_SLICE].to_pylist()
            new = [word for word in some if word not in self.places]
            for word, found in zip(new, encode(new) if new else [], strict=True):
                self.places[word] = len(self.places)
                self.ids.extend(found)
                self.ends.append(len(self.ids))
            at[first : first + len(some)] = np.fromiter(map(self.places.__getitem__, some), np.int64, len(some))
        self.met_again.extend(bytes(len(self.places) - before))
        np.frombuffer(self.met_again, np.uint8)[at[at < before]] = 1
        return pa.LargeListArray.from_arrays(*self._ids_at(at))


def encode_by_word(
    texts: pa.Array,
    encode: Callable[[Sequence[str]], list[Sequence[int]]],
    known: KnownWords,
    at_punctuation: bool = False,
) -> pa.Array:
    """Token ids of each text (null: none) as a list array; ``encode`` turns distinct words into ids."""
    parts = [_encode_slice(part, encode, known, at_punctuation) for part in text_slices(pc.fill_null(texts, ""))]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _encode_slice(
    texts: pa.Array, encode: Callable[[Sequence[str]], list[Sequence[int]]], known: KnownWords, at_punctuation: bool
) -> pa.Array:
    words, first_word = split_words(texts, at_punctuation)
    coded = words.dictionary_encode()
    in_order = known.encoded(coded.dictionary, encode).take(coded.indices)
    offsets = in_order.offsets.to_numpy() if len(in_order) else np.zeros(1, np.int64)
    return pa.ListArray.from_arrays(offsets[first_word].astype(np.int32), in_order.values)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer of a file, a pattern of its special tokens' names, and the words it has encoded in this worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    names = "|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values())
    return tokenizer, names, KnownWords()


def sparing_slices(batches: Iterable[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches of a task, cut like ``row_slices`` does, to encode them in little memory.

    Slices are small, and few words are kept from one to the next.  After the
    last one, the worker frees all that it keeps for encoding: Spark reuses
    workers for other work, which needs that memory.
    """
    for batch in batches:
        for part in row_slices(batch, SPARING_SLICE_BYTES):
            yield part
            _tokenizer(tokenizer_file)[2].forget_beyond(SPARING_KEPT_WORDS)
            pa.default_memory_pool().release_unused()
    _tokenizer.cache_clear()
    pa.default_memory_pool().release_unused()


def encode_with_tokenizer(texts: pa.Array, tokenizer_file: str) -> pa.Array:
    """Ids that the ``tokenizers`` library gives each text, without added special tokens.

    The name of a special token within a text becomes that token.  It can hold
    places where words are cut, so such texts are encoded whole.
    """
    tokenizer, names, known = _tokenizer(tokenizer_file)

    def encode(words: Sequence[str]) -> list[Sequence[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    texts = pc.fill_null(texts, "")
    named = pc.match_substring_regex(texts, names) if names else pa.array(np.zeros(len(texts), bool))
    if not named.true_count:
        return encode_by_word(texts, encode, known, at_punctuation=True)
    by_word = encode_by_word(pc.if_else(named, "", texts), encode, known, at_punctuation=True)
    whole = pa.array(encode(texts.filter(named).to_pylist()), by_word.type)
    at = np.arange(len(texts))
    at[named.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(whole))
    return pa.concat_arrays([by_word, whole]).take(pa.array(at))
