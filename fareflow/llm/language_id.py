"""Identify languages by how many bits a text takes under each language's statistics.

For every language, prediction by partial matching keeps which bytes follow
the last three, two, one or no bytes.  A byte new to a context is coded as an
escape and then in the next shorter context, without the bytes that the longer
one would have coded.  The statistics are frozen after training, so all
probabilities stand in one table, and a text's code length is a sum over it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.llm.word_encoding import text_slices

CONTEXT_BYTES = 3
UNUSUAL = 1.5
"""Times the usual bits that a text of a known language may take; texts in others take over twice as many."""

SPARE_BITS = 64
"""Bits that any text may take besides, since a few words tell little."""

UNDETERMINED = "und"
SLICE_BYTES = 1 << 17
"""Bytes whose code lengths are looked up at a time."""

TEXT_BYTES = 1 << 20
"""Bytes of text taken at a time; counting their sequences takes many times that memory."""

# Letters count without ASCII case and all digits alike, so these never tell languages apart.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes of all texts, each text after ``CONTEXT_BYTES`` line ends, and where the texts begin and end."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    own = _FOLD[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]] if data else np.zeros(0, np.uint8)
    starts = bounds - bounds[0] + CONTEXT_BYTES * np.arange(1, len(bounds) + 1)
    lead = np.repeat(bounds[:-1] - bounds[0], CONTEXT_BYTES)
    return np.insert(own, lead, 10), starts[:-1], starts[1:] - CONTEXT_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits: ``bits[rows[context] + symbol]`` has one column for each language."""

    languages: tuple[str, ...]
    symbols: np.ndarray
    rows: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text (without nulls) takes in each language."""
        data, starts, ends = _grams(texts)
        width = int(self.symbols.max()) + 1
        total = np.zeros((len(starts), len(self.languages)))
        coded = self.symbols[data]
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
            for begin in range(int(starts[at]), int(ends[to - 1]), SLICE_BYTES):
                end = min(begin + SLICE_BYTES, int(ends[to - 1]))
                context = np.zeros(end - begin, np.int64)
                for back in range(CONTEXT_BYTES, 0, -1):
                    context = context * width + coded[begin - back : end - back]
                bits = self.bits[self.rows[context] + coded[begin:end]]
                inside = np.arange(at, to)[(starts[at:to] < end) & (ends[at:to] > begin) & (ends[at:to] > starts[at:to])]
                if len(inside):
                    sums = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
                    low, high = np.clip(starts[inside], begin, end), np.clip(ends[inside], begin, end)
                    total[inside] += sums[high - begin] - sums[low - begin]
            at = to
        return total

    def classify(self, texts: pa.Array) -> pa.Array:
        """Per text a struct of ``language`` and ``score``, its probability if all languages are as likely."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if self.languages and letters.any():
            bits = np.concatenate([self.code_lengths(part) for part in text_slices(pc.fill_null(texts, ""))])
            likelihood = np.exp2(bits.min(axis=1, keepdims=True) - bits)
            names[letters] = np.array(self.languages, object)[bits.argmin(axis=1)][letters]
            score[letters] = (1 / likelihood.sum(axis=1))[letters]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["language", "score"])


def _frozen(languages: tuple[str, ...], counts: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Turn counts of grams (context and next byte as one integer) per language into code lengths."""
    if not languages:
        return LanguageModel((), np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    grams = np.unique(np.concatenate([g for g, _ in counts]))
    seen = np.unique([grams >> 8 * k & 255 for k in range(CONTEXT_BYTES + 1)])
    symbols = np.zeros(256, np.uint8)  # 0 stands for all bytes that were never seen
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1

    def coded(gram: np.ndarray) -> np.ndarray:
        out = np.zeros(len(gram), np.int64)
        for k in range(CONTEXT_BYTES, -1, -1):
            out = out * width + symbols[gram >> 8 * k & 255]
        return out

    by_language = [(coded(gram), count) for gram, count in counts]
    share_unseen = np.ones(width) / 256
    share_unseen[0] = (256 - len(seen)) / 256
    chance = np.broadcast_to(share_unseen[None, :, None], (1, width, len(languages)))
    contexts, rows = np.zeros(1, np.int64), np.zeros(1, np.int64)
    tables, first_row = [], 0
    for order in range(CONTEXT_BYTES + 1):
        own = np.unique(np.concatenate([g % width ** (order + 1) // width for g, _ in by_language]))
        shorter = chance[np.searchsorted(contexts, own % width ** max(order - 1, 0))] if order else chance
        longer = np.empty((len(own), width, len(languages)), np.float32)
        for k, (gram, count) in enumerate(by_language):
            tally = np.zeros(len(own) * width)
            place = np.searchsorted(own, gram % width ** (order + 1) // width) * width + gram % width
            np.add.at(tally, place, count)
            tally = tally.reshape(-1, width)
            known, total = (tally > 0).sum(axis=1, keepdims=True), tally.sum(axis=1, keepdims=True)
            base = shorter[:, :, k]
            rest = np.where(tally > 0, 0, base)
            escaped = known / np.maximum(total + known, 1) * rest / np.maximum(rest.sum(axis=1, keepdims=True), 1e-12)
            longer[:, :, k] = np.where(total > 0, tally / np.maximum(total + known, 1) + escaped, base)
        # A context leads to the row of the longest part of it that has statistics.
        rows = np.tile(rows, width) if order else rows
        rows[own] = first_row + width * np.arange(len(own))
        first_row += width * len(own)
        tables.append(longer.reshape(-1, len(languages)))
        contexts, chance = own, longer
    bits = -np.log2(np.maximum(np.concatenate(tables), 1e-12))
    return LanguageModel(languages, symbols, rows.astype(np.int32), bits.astype(np.float32))


def train(texts: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Learn from the whole texts of all rows with a language and a text.

    Executors count byte sequences; the driver gets one sum for each distinct
    sequence of a language, however many texts have it.  Without labelled texts
    the model knows no language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch.column(1)):
                for part in text_slices(batch.column(0).filter(pc.equal(batch.column(1), name)), TEXT_BYTES):
                    data, starts, ends = _grams(part)
                    gram = np.zeros(len(data), np.uint32)
                    for back in range(CONTEXT_BYTES, -1, -1):
                        gram[CONTEXT_BYTES:] = gram[CONTEXT_BYTES:] << 8 | data[CONTEXT_BYTES - back : len(data) - back]
                    inside = np.zeros(len(data) + 1, np.int8)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, ends, -1)
                    found, times = np.unique(gram[np.cumsum(inside, dtype=np.int8)[:-1] > 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(times)],
                        names=["language", "gram", "times"],
                    )
            pa.default_memory_pool().release_unused()  # Spark reuses workers for stages that need the memory

    labelled = texts.select(F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    labelled = labelled.where("language is not null and text is not null")
    counted = (
        labelled.mapInArrow(count, "language string, gram long, times long")
        .groupBy("language", "gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    languages = tuple(sorted(pc.unique(counted["language"]).to_pylist()))
    parts = [counted.filter(pc.equal(counted["language"], name)) for name in languages]
    return _frozen(languages, [(part["gram"].to_numpy(), part["times"].to_numpy()) for part in parts])


def identified(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) of each whole text.

    A text that is null or has no letter is ``und`` with score 0.
    """

    @F.arrow_udf(T.StructType().add("language", "string").add("score", "double"))
    def classify(texts: pa.Array) -> pa.Array:
        return model.classify(texts)

    return classify(text)


def closest(text: Column, model: LanguageModel) -> Column:
    """Struct of the ``language`` that codes a text best and the ``bits`` a byte this takes; null without letters."""

    @F.arrow_udf(T.StructType().add("language", "string").add("bits", "double"))
    def measure(texts: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        filled = pc.fill_null(texts, "")
        if not model.languages or not len(texts):
            return pa.nulls(len(texts), pa.struct([("language", pa.string()), ("bits", pa.float64())]))
        lengths = np.concatenate([model.code_lengths(part) for part in text_slices(filled, TEXT_BYTES)])
        size = np.maximum(pc.binary_length(filled).to_numpy(zero_copy_only=False), 1)
        names = pa.array(np.array(model.languages, object)[lengths.argmin(axis=1)], pa.string())
        pa.default_memory_pool().release_unused()  # Spark reuses workers for stages that need the memory
        return pa.StructArray.from_arrays(
            [names, pa.array(lengths.min(axis=1) / size)], ["language", "bits"], mask=pc.invert(letters)
        )

    return measure(text)


def usual_bits(texts: DataFrame, text_col: str = "text", language_col: str = "lang", key_col: str = "doc_id") -> dict[str, float]:
    """Median bits a byte of labelled texts in each language, under a model that has not seen them.

    All texts with a language count: the model learns from four fifths of them,
    by ``key_col``, and the others are measured.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col(key_col).cast("string")), F.lit(5)) == 0, F.lit(False))
    model = train(texts.where(~held_out), text_col, language_col)
    labelled = texts.where(held_out & F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    found = labelled.select(F.col(language_col).alias("known"), closest(F.col(text_col), model).alias("closest"))
    medians = found.where("known = closest.language").groupBy("known").agg(F.percentile_approx("closest.bits", 0.5)).collect()
    return dict(map(tuple, medians))


def in_known_language(text: Column, model: LanguageModel, usual: dict[str, float]) -> Column:
    """Whether a text has letters and takes no clearly unusual number of bits in the language closest to it.

    A language without a usual number gets the largest of the others.  If there
    is none at all, nothing tells languages apart and letters are enough.
    """
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    if not usual:
        return letters
    found, limit = closest(text, model), F.lit(max(usual.values()))
    for language, bits in usual.items():
        limit = F.when(found["language"] == language, bits).otherwise(limit)
    return letters & ((found["bits"] - UNUSUAL * limit) * F.octet_length(text) <= SPARE_BITS)
