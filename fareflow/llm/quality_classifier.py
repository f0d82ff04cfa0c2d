"""Score document quality with a linear model on n-grams scaled by naive Bayes.

A document is the set of its n-grams.  Each n-gram's indicator is scaled by the
log-ratio of how often it occurs in good and in bad documents, and a linear
model with hinge loss is fitted on the scaled indicators by dual coordinate
descent.  N-grams are taken over words and over their shapes - case, digits,
punctuation, and whether a word repeats the one before - since junk shows in its
form more than in its vocabulary.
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

from fareflow.llm.sampling import sampled_by_label

HASH_BITS = 18
TRAINING_TEXTS = 2_500
"""Labelled texts to train on for each label, at most (on average over samples)."""

SMOOTHING = 1.0
PENALTY = 1.0
"""Most weight that the fit gives a single training text."""

EPOCHS = 12
MARGIN_SCALE = 3.0
"""How steeply the score rises with the distance from the separating plane."""

SLICE_BYTES = 1 << 20

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SHAPE = np.full(256, ord("a"), np.uint64)
_SHAPE[33:48] = np.arange(33, 48)
_SHAPE[48:58] = ord("0")
_SHAPE[58:65] = np.arange(58, 65)
_SHAPE[65:91] = ord("A")
_SHAPE[91:97] = np.arange(91, 97)
_SHAPE[123:128] = np.arange(123, 128)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = np.uint64(0xD1B54A32D192ED03)


def _hashed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _slice_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted document numbers and the distinct features of each, for texts at ``bounds`` of ``data``."""
    inside, begins = ~_BLANK[data], np.zeros(len(data) + 1, bool)
    begins[bounds[:-1]] = True
    begins[1:-1] |= ~inside[:-1]
    begins = begins[:-1] & inside
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    document = np.searchsorted(bounds, starts, "right") - 1
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    weight = _hashed(np.arange(1, 257, dtype=np.uint64))[np.clip(place, 0, 255)] * inside
    word = _hashed(np.add.reduceat(data.astype(np.uint64) * weight, starts))
    # The shape looks at the first character and the last three, whatever the word's length.
    length = np.add.reduceat(inside.astype(np.int64), starts)
    shape = _SHAPE[data[starts]]
    for back in (3, 2, 1):
        shape = shape << np.uint64(8) | _SHAPE[data[starts + np.maximum(length - back, 0)]]
    same_document = document[1:] == document[:-1]
    shape[1:][same_document & (word[1:] == word[:-1])] = _REPEATED
    shape = _hashed(shape)
    grams = [word, shape]
    owners = [document, document]
    for tokens in (word, shape):
        grams.append(_hashed(tokens[:-1] * np.uint64(3) + tokens[1:])[same_document])
        owners.append(document[1:][same_document])
    feature = np.concatenate(grams) >> np.uint64(64 - HASH_BITS)
    keys = np.unique(np.concatenate(owners) << HASH_BITS | feature.astype(np.int64))
    return keys >> HASH_BITS, keys & ((1 << HASH_BITS) - 1)


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct n-grams of whole texts (null: none), a few texts at a time.

    Yields the number of the first text, where each text's features begin and
    end, and the features.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        document, feature = _slice_features(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        yield at, np.searchsorted(document, np.arange(to - at + 1)), feature
        at = to


@dataclass(frozen=True)
class QualityModel:
    """Per feature its log-count ratio and weight, and the constant term."""

    ratio: np.ndarray
    weight: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        out = np.zeros(len(texts))
        for first, bounds, feature in text_features(texts):
            value = np.concatenate([[0], np.cumsum((self.ratio * self.weight)[feature])])
            norm = np.concatenate([[0], np.cumsum(self.ratio[feature] ** 2)])
            size = np.sqrt(np.maximum(norm[bounds[1:]] - norm[bounds[:-1]], 1e-9))
            out[first : first + len(size)] = (value[bounds[1:]] - value[bounds[:-1]]) / size
        return 1 / (1 + np.exp(-MARGIN_SCALE * (out + self.constant)))


def _log_ratio(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.full((2, 1 << HASH_BITS), SMOOTHING)
    for row, label in zip(rows, good, strict=True):
        counts[int(label), row] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on the feature sets of texts and whether each is good, by dual coordinate descent."""
    ratio = _log_ratio(rows, good)
    weight, constant, dual = np.zeros(1 << HASH_BITS), 0.0, np.zeros(len(rows))
    # Unit length makes texts of all lengths comparable; a constant feature of size 1 is added to each.
    scaled = [ratio[row] / max(np.linalg.norm(ratio[row]), 1e-9) for row in rows]
    squared = [float(x @ x) + 1 for x in scaled]
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            sign = 1.0 if good[i] else -1.0
            slope = sign * (weight[rows[i]] @ scaled[i] + constant) - 1
            step = min(max(dual[i] - slope / squared[i], 0.0), PENALTY) - dual[i]
            if step:
                dual[i] += step
                weight[rows[i]] += step * sign * scaled[i]
                constant += step * sign
    return QualityModel(ratio.astype(np.float32), weight.astype(np.float32), constant)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Learn from the texts of labelled documents (label 1: good, 0: bad; null: not labelled).

    About ``TRAINING_TEXTS`` documents of each label are used.  Their ids are
    few, so finding their texts takes one pass without a shuffle; the driver
    gets the hashed n-grams of the sample only.  Without labels every text
    scores 0.5.
    """

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, feature in text_features(batch.column(1)):
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), feature.astype(np.int32))
                good = batch.column(0).slice(first, len(lists))
                yield pa.RecordBatch.from_arrays([good, lists], names=["good", "features"])

    labelled = labels.select(F.col(id_col).alias("key"), (F.col(label_col) == 1).alias("good")).dropna()
    chosen = F.broadcast(sampled_by_label(labelled, "good", "key", TRAINING_TEXTS))
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(chosen, "key")
    sample = texts.select("good", "text").mapInArrow(features, "good boolean, features array<int>").toArrow()
    lists = sample["features"].combine_chunks()
    bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    good = sample["good"].to_numpy()
    if len(set(good.tolist())) < 2:
        return QualityModel(np.zeros(1 << HASH_BITS, np.float32), np.zeros(1 << HASH_BITS, np.float32), 0.0)
    return fit([values[a:b] for a, b in zip(bounds, bounds[1:])], good)


def quality(text: Column, model: QualityModel) -> Column:
    """Score of each whole text, 0 to 1; null and empty texts get what the constant term says."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        scores = pa.array(model.scores(texts), pa.float64())
        pa.default_memory_pool().release_unused()  # Spark reuses workers for stages that need the memory
        return scores

    return score(text)
