"""Encoders give exactly the ids of the libraries whose files they read, and packing loses no token."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from vigil.llm import packing, pieces

PARTS = [" ", "  ", "a", "b", "ab", "the", "heck", "c", "ing", "é", "\n", "中", "🎉", ".", "▁", "      ", "'s", "_", "1",
         "Ñ", "×", "<", "|", "́", "ll", "aa", "Σ"]
ODD = ["", " ", "\n", "x" * 3000, " " * 100 + "the" + " " * 17 + "a", "<s> <unk>", "<|endoftext|> x", "don't IT'S _a_b",
       "\x1ca\x1cb\xa0d", "İstanbul ß ẞ ½ ²", "ab" * 300, "checkheckheck" * 50]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for _ in range(800)]


def test_piece_ids_and_decoding_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_model(path)
    ids = [i.tolist() for i in pieces.Encoder(model).encode(texts)]
    assert ids == library.encode(texts)
    assert [pieces.decode(model, np.array(i, int)) for i in ids] == [library.decode(i) for i in ids]


def test_word_ids_equal_the_library(texts):
    ours = packing.WordTokenizer(packing.read_tokenizer())
    whole = ours.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [i.tolist() for i in ours.encode(texts, 1)] == [w.ids + [1] for w in whole]


def test_every_token_is_packed_once_without_padding(spark):
    texts = ["word " * n for n in (0, 1, 5, 700, 2047, 2048, 9000)] + [None]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "a", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(2)
    packed = packing.pack_documents(documents, packing.read_tokenizer()).toPandas()
    assert packed.length.sum() == sum(len((t or "").split()) + 1 for _, t, _ in rows)
    assert (packed.ids.map(len) == 4 * packed.length).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() in {1 << i for i in range(12)}
    assert packing.pack_documents(documents.limit(0), packing.read_tokenizer()).count() == 0


def test_a_full_word_store_keeps_the_words_in_use():
    words = packing.WordTokenizer(packing.read_tokenizer(), keep=4)
    words.encode(["one two three"], 1)
    encoded, encode_units = [], words._encode_units
    words._encode_units = lambda units: encoded.extend(units) or encode_units(units)
    ids = words.encode(["two three four five"], 1)[0]
    assert sorted(encoded) == ["five", "four"] and sorted(words.units) == ["five", "four", "three", "two"]
    assert ids.tolist() == [*words.tokenizer.encode("two three four five", add_special_tokens=False).ids, 1]
