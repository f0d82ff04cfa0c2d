"""Encode texts with a byte-pair model of the sentencepiece library, without running its merges.

The pieces that merging would give are the only sequence in which every two
neighbours are compatible: merged again from characters, the two come out as
they are.  So a word is covered from left to right with the longest pieces that
an Aho-Corasick automaton finds in it and that fit the piece before; where none
fits, the search steps back and marks the position as failed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from fareflow.llm.word_encoding import KnownWords, encode_by_word

SPACE = "▁"
KEPT_PAIRS = 300_000
"""Answers on neighbouring pieces that a worker keeps."""


class PieceEncoder:
    """The vocabulary of one model file and what this worker has encoded with it."""

    def __init__(self, model_file: str):
        self.library = SentencePieceProcessor(model_file=model_file)
        self.known = KnownWords()
        self.scores: dict[str, float] = {}
        self.shorter = [-1] * self.library.get_piece_size()
        self.bytes = [self.library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.automaton = ahocorasick.Automaton()
        self.pieces = []
        for i in range(self.library.get_piece_size()):
            piece = self.library.id_to_piece(i)
            self.pieces.append(piece)
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)):
                self.scores[piece] = self.library.get_score(i)
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.longest_piece = max(map(len, self.scores))
        # The longest other piece that each piece begins with.
        for piece in self.scores:
            begins = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self.shorter[self.automaton.get(piece)] = next((self.automaton.get(b) for b in begins if b in self.scores), -1)
        self.compatible = lru_cache(KEPT_PAIRS)(self._compatible)

    def merged(self, text: str) -> list[str]:
        """Pieces by the model's rule: merge the neighbours whose union scores best, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = scores.index(max(scores))
            if scores[at] == -np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, before: int, piece: int) -> bool:
        """Whether a piece can follow another, or begin a word if ``before`` is -1."""
        pair = ([] if before < 0 else [self.pieces[before]]) + [self.pieces[piece]]
        return self.merged("".join(pair)) == pair

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word; its spaces count as U+2581, and characters without a piece become their bytes."""
        word = word.replace(" ", SPACE)
        ids, at, failed = [], 0, bytearray(len(word) // 8 + 1)
        while at < len(word):
            found, at = self._cover(word, at, failed)
            ids += found
            if at < len(word):
                ids += [self.bytes[value] for value in word[at].encode()]
                at += 1
        return ids

    def _longest(self, word: str, at: int) -> int:
        """The longest piece at a position, or -1 at the word's end or a character without a piece."""
        if at == len(word):
            return -1
        last, piece = next(self.automaton.iter_long(word[at : at + self.longest_piece]), (-1, -1))
        return piece if last + 1 == len(self.pieces[piece]) else -1

    def _cover(self, word: str, begin: int, failed: bytearray) -> tuple[list[int], int]:
        """Compatible pieces from ``begin`` up to the next character without a piece.

        ``failed`` has a bit for every position from which no pieces lead on.
        """
        path, at, before = [], begin, -1
        piece = self._longest(word, at)
        while piece >= 0 or at > begin:
            while piece >= 0:
                end = at + len(self.pieces[piece])
                if not failed[end >> 3] >> (end & 7) & 1 and self.compatible(before, piece):
                    break
                piece = self.shorter[piece]
            if piece < 0:
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at -= len(self.pieces[piece])
                before, piece = path[-1] if path else -1, self.shorter[piece]
                continue
            path.append(piece)
            at, before = end, piece
            piece = self._longest(word, at)
            if piece < 0:
                break
        return path, at

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        return [self.encode_word(word) for word in words]


@lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(texts: pa.Array, model_file: str) -> pa.Array:
    """Ids of each text as the library gives them, without begin and end ids; null and empty texts have none."""
    encoder = piece_encoder(model_file)
    texts = pc.fill_null(texts, "")
    led = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    return encode_by_word(led, encoder.encode, encoder.known)


def round_trip_digest(model_file: str):
    """A column function of a text: its ids' number and hash, and the hash of the text decoded from them.

    Begin and end ids enclose the ids.  Fields: ``n_tokens``, ``ids_sha256``
    (of little-endian 32-bit integers) and ``decoded_sha256`` (of UTF-8).  A
    null text counts as empty.
    """
    digest = T.StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")

    @F.arrow_udf(digest)
    def digests(texts: pa.Array) -> pa.Array:
        library = piece_encoder(model_file).library
        encoded = encode_pieces(texts, model_file)
        bounds, values = encoded.offsets.to_numpy(), encoded.values.to_numpy()
        counts, ids_hashes, text_hashes = [], [], []
        for a, b in zip(bounds, bounds[1:]):
            ids = np.concatenate([[library.bos_id()], values[a:b], [library.eos_id()]]).astype("<u4")
            counts.append(len(ids))
            ids_hashes.append(hashlib.sha256(ids).hexdigest())
            text_hashes.append(hashlib.sha256(library.decode(ids.tolist()).encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_hashes, pa.string()), pa.array(text_hashes, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return digests
