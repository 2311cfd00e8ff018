"""Tokenizer alignment against both libraries on whole texts and a plain count of pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inkwell.llm import token_alignment, tokens


def byte_length(token):
    return len(token)


def expected(docs, path_a, path_b):
    a_tokens, b_tokens = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a_tokens.encode_special_tokens = True
    rows, of_pair = [], Counter()
    for doc_id, text in docs:
        a = a_tokens.encode(" " + text, add_special_tokens=False) if text else None
        b = b_tokens.encode(text) if text else []
        pieces = b"".join(
            bytes([int(p[3:5], 16)]) if b_tokens.is_byte(k) else p.replace("▁", " ").encode()
            for k, p in ((k, b_tokens.id_to_piece(k)) for k in b)
        )
        if not text or pieces != (" " + text).encode():
            rows.append((doc_id, 0, 0, 0, [], ""))
            continue
        ends_a = np.cumsum([byte_length(token) for token in a.tokens]).tolist()
        ends_b = np.cumsum([1 if b_tokens.is_byte(k) else len(b_tokens.id_to_piece(k).replace("▁", " ").encode()) for k in b]).tolist()
        assert ends_a[-1] == ends_b[-1]
        links, groups = [], []
        for end in sorted(set(ends_a) & set(ends_b)):
            start = groups[-1][0] if groups else 0
            inside = lambda ids, ends: [i for i, e in zip(ids, ends, strict=True) if start < e <= end]
            groups.append((end, inside(a.ids, ends_a), inside(b, ends_b)))
        j = 0
        for i, stop in enumerate(ends_a):
            begin = ends_a[i - 1] if i else 0
            while j and ends_b[j - 1] > begin:
                j -= 1
            while j < len(b) and (ends_b[j - 1] if j else 0) < stop:
                if ends_b[j] > begin:
                    links.append((a.ids[i], b[j]))
                j += 1
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for _, x, y in groups)
        rows.append((doc_id, len(a.ids), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()))
        of_pair.update(set(links))
    best = defaultdict(int)
    for (a, _), n in of_pair.items():
        best[a] = max(best[a], n)
    return [
        (doc_id, n_a, n_b, n_groups, len(links), sum(of_pair[p] == best[p[0]] for p in links), sum(of_pair[p] for p in links), digest)
        for doc_id, n_a, n_b, n_groups, links, digest in rows
    ]


@pytest.fixture
def docs():
    draw = random.Random(11)
    odd = ["▁", "<s>", "</s>", "<0x41>", "<|endoftext|>", "᠎", " ", "　", "\x1c", "\x00", "\x85", "é", "́", "क़.", "日本語", "🤷🏽‍♀️", "ﬁ", "'s", "don't", "12345", "--", "\n", "\n\n", "\t", " ", "  ", "\r\n"]
    plain = "the quick Brown fox jumps, over unbelievably lazy. dogs été größer niño THE".split()
    glue = lambda: draw.choice([" "] * 12 + ["", "\n", "  "])
    text = lambda n: "".join(draw.choice(plain * 4 + odd[1:]) + glue() for _ in range(n))
    rows = [(n, text(draw.randrange(1, 60))) for n in range(150)]
    return [*rows, (200, None), (201, ""), (202, " "), (203, "a ▁ b"), (3, "again " * 3000), (None, "no id"), rows[0]]


def test_matches_both_libraries(spark, monkeypatch, docs):
    """Over several slices and merges, with repeated and missing ids."""
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    monkeypatch.setattr(token_alignment, "BLOCK", 8)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 600)
    paths = [tokens.default_tokenizer(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, keys string, slice int")
    found = token_alignment.align_tokenizers(table.repartition(5), *paths).collect()
    order = lambda rows: sorted((tuple(row) for row in rows), key=lambda row: (row[0] is None, row))
    assert order(found) == order(expected(docs, *paths))


def test_empty_table(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    table = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(table, *paths).collect() == []


def test_merge_adds_up_equal_keys(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 4)
    draw = np.random.default_rng(5)
    runs = []
    for _ in range(9):
        keys = np.unique(draw.integers(0, 60, draw.integers(0, 40)))
        runs.append((keys, draw.integers(1, 5, len(keys))))
    total = Counter()
    for keys, counts in runs:
        for key, n in zip(keys.tolist(), counts.tolist(), strict=True):
            total[key] += n
    merged = [(k, n) for keys, counts in token_alignment.merge_runs(runs) for k, n in zip(keys.tolist(), counts.tolist(), strict=True)]
    assert merged == sorted(total.items())
