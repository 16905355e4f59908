"""Token ids looked up word by word equal those of the whole text."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lendkit.llm.packing import WordIds

# Made up for the test: contractions, marks after punctuation, control strings, odd capitals.
TEXTS = [
    "", " ", "Don't, stop.", "A\u0301bc, E\u0301.", "<|endoftext|>, <|ENDOFTEXT|>.", "x's. X'S, rock'n'roll!", "a.b,c 12,3.",
    "\u03a3\u0391\u03a3, \u0130a.", "K\u212a. caf\xe9,", "abc.\u0301 d", "a\u00a0b\u2003C.\u0085d", "x" * 300 + ",", "one\x1ctwo\x00three.",
]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_by_word_equal_ids_of_whole_texts(file):
    words = WordIds(Path(os.environ["TOKENIZER_DIR"], file).read_text(), entries=5)
    for text in TEXTS:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.of_text(text) == b"".join(i.to_bytes(4, "little") for i in ids), ascii(text)
