"""Plain-Python restatements of the definitions, for small inputs built by the tests."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

from inkwell.functions.text import STOPWORDS, TOKEN_PATTERN

_TOKEN = re.compile(TOKEN_PATTERN)
_STOP = set(STOPWORDS)


def fold(text) -> str:
    s = "" if text is None else str(text)
    s = unicodedata.normalize("NFD", s.lower())
    return "".join(c for c in s if unicodedata.category(c) != "Mn")


def raw_tokens(text) -> list[str]:
    return _TOKEN.findall(fold(text))


def terms(text) -> list[str]:
    return [t for t in raw_tokens(text) if t not in _STOP]


def postings(rows, min_df=1, max_df_ratio=0.8):
    """rows: list of (doc_id, text); returns {(term, doc_id): (tf, idf, tfidf)}."""
    n = len(rows)
    tf = defaultdict(float)
    for doc_id, text in rows:
        ts = terms(text)
        for t, c in Counter(ts).items():
            tf[(t, doc_id)] += c / len(ts)
    df = Counter(t for (t, _d) in tf)
    max_df = math.floor(n * max_df_ratio)
    out = {}
    for (t, d), v in tf.items():
        if min_df <= df[t] <= max_df:
            idf = math.log((n + 1) / (df[t] + 1)) + 1
            out[(t, d)] = (v, idf, v * idf)
    return out


def search(post, metadata, query, top=10):
    """Ranked rows (rank, doc_id, score, matched_terms, title) as the search defines them."""
    qt = list(dict.fromkeys(terms(query)))
    score, matched = defaultdict(float), defaultdict(set)
    for (t, d), (_tf, _idf, w) in post.items():
        if t in qt:
            score[d] += w
            matched[d].add(t)
    titles = defaultdict(list)
    for d, title in metadata:
        titles[d].append(title)
    rows = []
    for d, s in score.items():
        for title in titles.get(d) or [None]:
            rows.append((d, s, sorted(matched[d]), title))
    rows.sort(key=lambda r: (-r[1], r[0], (r[3] is not None, r[3] or "")))
    return [(i + 1, *r) for i, r in enumerate(rows[:top])]
