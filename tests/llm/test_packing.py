"""Packed pieces put together again are the tokens of whole texts."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm.packing import pack_sequences


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
@pytest.mark.parametrize("word_by_word", [True, False])
def test_pieces_round_trip(spark, word_by_word):
    file = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    texts = {1: "Some words, d'été\x0b\n\n\tand  more. " * 40, 2: None, 3: "", 4: "x\x1cy a\u0085b", 5: "end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    pieces = pack_sequences(docs, file, end_id=1, length=64, word_by_word=word_by_word, remembered_words=2).collect()
    assert pack_sequences(docs.limit(0), file, end_id=1, word_by_word=word_by_word).count() == 0
    model = Tokenizer.from_file(file)
    for doc, text in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 1]
    places = sorted((p["sequence_id"] * 64 + p["offset"], p["length"]) for p in pieces)
    assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
