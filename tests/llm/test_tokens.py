"""Ids from remembered words against the tokenizers library on whole texts."""

import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from inkwell.llm import tokens


@pytest.fixture(scope="module")
def both():
    path = tokens.default_tokenizer()
    return tokens.WordEncoder(path), Tokenizer.from_file(path)


def differing(both, texts, end_id=7):
    """The texts whose ids are not the library's."""
    fast, library = both
    wrong = []
    for begin in range(0, len(texts), 20_000):
        part = texts[begin : begin + 20_000]
        ids, starts = fast.encode(pa.array(part, pa.string()), end_id)
        whole = library.encode_batch_fast([text or "" for text in part], add_special_tokens=False)
        for text, a, b, right in zip(part, starts[:-1], starts[1:], whole, strict=True):
            if not np.array_equal(ids[a:b], [*right.ids, end_id]):
                wrong.append(text)
    return wrong


def test_characters(both):
    """Every assigned one, but for most ideographs, between letters and beside punctuation."""
    kinds = ((chr(c), unicodedata.category(chr(c))) for c in range(sys.maxunicode + 1))
    points = [c for c, kind in kinds if kind not in ("Cn", "Co", "Cs") and (kind != "Lo" or ord(c) < 0x3000 or ord(c) > 0xF000 and ord(c) < 0x17000 or ord(c) % 50 == 0)]
    assert differing(both, [f"a{c}b {c}. b,{c}!" for c in points]) == []


def test_mixed_texts(both):
    draw = random.Random(2)
    parts = ["The", "don't", "क़", "שׁ", "é", "é", "İ", "ΑΣ", "<|endoftext|>", "", "\x1c", "\n", "\t", "...", "$5.00", "#tag", "日本", "🤷🏽", "12,345", "|", "a.b", " ", "́"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " ", "  "]) for _ in range(draw.randrange(40))) for _ in range(4000)]
    assert differing(both, [*texts, None, "", " ", "word " * 30_000]) == []
