import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from fareflow.llm import piece_codec
from tests.llm.odd_documents import ODD_TEXTS, odd_documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_s(model_file):
    library = SentencePieceProcessor(model_file=model_file)
    dice = random.Random(5)
    alphabet = "aeinorstlhdTHEu .,\n\t!é漢😀▁  <>0x1"
    texts = ["".join(dice.choices(alphabet, k=dice.randrange(60))) for _ in range(4000)]
    texts += [f"{' ' * n}a{' ' * n}" for n in range(70)] + ["!" * n for n in range(40)] + ["=" * n for n in range(90)]
    texts += [text or "" for text in ODD_TEXTS] + ["<s> </s> <0x41> <unk>", "internationalisation's antidisestablishment"]
    found = piece_codec.encode_pieces(pa.array(texts), model_file).to_pylist()
    for text, ids in zip(texts, found, strict=True):
        assert ids == library.encode(text), text


def test_a_very_long_text_without_spaces_takes_seconds(model_file):
    dice = random.Random(6)
    texts = ["".join(dice.choices(alphabet, k=1_000_000)) for alphabet in ("aeinorstlhd", "漢字かなé")]
    began = time.monotonic()
    found = piece_codec.encode_pieces(pa.array(texts), model_file).to_pylist()
    assert time.monotonic() - began < 120
    assert found == SentencePieceProcessor(model_file=model_file).encode(texts)


def test_digests_cover_every_document(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    digest = piece_codec.round_trip_digest(model_file)
    for doc_id, found in odd_documents(spark).select("doc_id", digest("text")).collect():
        ids = library.encode(ODD_TEXTS[doc_id] or "", add_bos=True, add_eos=True)
        assert found["n_tokens"] == len(ids)
        assert found["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert odd_documents(spark, []).select(digest("text")).count() == 0
