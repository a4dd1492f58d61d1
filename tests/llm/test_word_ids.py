"""Token ids from parts of words equal those of the whole text."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from healthmart.llm import packing
from healthmart.llm.packing import WordIds, word_ids


def test_ids_equal_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words, rng = Tokenizer.from_file(path), word_ids(path), random.Random(6)
    assert word_ids(path) is words and words.cuts
    texts = ["", "It's THEY'RE 'S..'s ''ll o'd x'tt 12ab½ É×÷ß ÀÉÎ", "İstanbul ΣΑΣ é a\tb\x0bc \xa0x\xa0 ªº µ ﬁ don''t 'Re l'ÉTÉ"]
    texts += ["".join(chr(rng.randrange(32, 256)) for _ in range(80)) for _ in range(500)]
    for text in texts:
        assert words.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_tokens_named_in_a_text_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), WordIds(path)
    for text in ("a<|endoftext|>b", "“a” <|startoftext|> c", "<|endoftext |>"):
        assert words.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_pieces_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_PIECES", 10)
    words, asked = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    learn = words.of_parts

    class Counting:
        def encode_batch_fast(self, pieces, **options):
            asked.extend(pieces)
            return learn.encode_batch_fast(pieces, **options)

    words.of_parts = Counting()
    for i in range(40):
        words.encode(f"often, word{chr(97 + i % 26)}{chr(97 + i // 26)}")
    assert asked.count("often") == asked.count(",") == 1
    assert len(words.known) + len(words.earlier) < 30
