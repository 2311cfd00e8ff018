"""Text normalization and tokenization as Spark column expressions.

A text becomes terms in three steps, all inside the JVM:

1. fold: lower-case, canonical decomposition (NFD) and removal of combining
   marks (Unicode category Mn).  Spark has no NFD function, but tokens are
   ASCII, so only three facts about a character matter: it folds to one ASCII
   word character, it disappears, or it separates words.  A single
   ``translate`` call with a table derived from :mod:`unicodedata` reproduces
   exactly that for every code point.
2. match: every non-overlapping match of :data:`TOKEN_PATTERN`, left to right,
   with no word boundary (``9abc`` gives ``abc``, ``don't`` gives ``don``).
3. filter: drop the stopwords of :data:`STOPWORDS`.

The same expression tokenizes documents and queries, so a query word and an
indexed word always agree.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern: a letter followed by at least two letters, digits or underscores.
TOKEN_PATTERN = r"[a-zA-Z][a-zA-Z0-9_]{2,}"

# The project's fixed English stopword list (83 words; the 1-2 letter ones can
# never match the token pattern but are kept so the list reads as defined).
STOPWORDS = (
    "the", "and", "for", "are", "with", "that", "this", "from", "was", "were",
    "has", "have", "had", "not", "but", "you", "your", "its", "his", "her",
    "they", "them", "their", "into", "about", "than", "then", "also", "been",
    "can", "may", "such", "when", "where", "which", "while", "who", "what",
    "how", "why", "all", "any", "one", "two", "more", "most", "other",
    "some", "each", "many", "much", "very", "will", "would", "could",
    "should", "there", "these", "those", "between", "because", "through",
    "over", "under", "after", "before", "during", "within", "without",
    "is", "a", "an", "of", "to", "in", "on", "by", "as", "at", "or",
    "it", "be", "if",
)

_WORD_CHARS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789_")


def _folded(ch: str) -> str:
    lowered = unicodedata.normalize("NFD", ch.lower())
    return "".join(c for c in lowered if unicodedata.category(c) != "Mn")


@functools.lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """Return ``(from_chars, to_chars)`` for ``translate``.

    ``from_chars`` lists first every character that folds to a single ASCII
    word character (``to_chars`` holds those results, position by position),
    then every character that folds to nothing; ``translate`` deletes
    characters that have no counterpart.  Characters that fold to anything
    else separate words both before and after folding, so they are left out.
    """
    mapped_from, mapped_to, deleted = [], [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = _folded(ch)
        if folded == ch:
            continue
        if folded == "":
            deleted.append(ch)
        elif len(folded) == 1 and folded in _WORD_CHARS:
            mapped_from.append(ch)
            mapped_to.append(folded)
    return "".join(mapped_from) + "".join(deleted), "".join(mapped_to)


def fold(col: Column) -> Column:
    """Case- and accent-folded text; null becomes the empty string.

    Exact for tokenization purposes: the tokens of ``fold(c)`` equal the
    tokens of the NFD/Mn-stripped lower-cased text.
    """
    src, dst = fold_table()
    return F.translate(F.coalesce(col.cast("string"), F.lit("")), src, dst)


def raw_tokens(col: Column) -> Column:
    """All token-pattern matches of the folded text, stopwords included."""
    return F.regexp_extract_all(fold(col), F.lit(TOKEN_PATTERN), 0)


def terms(col: Column) -> Column:
    """Terms of a text: folded tokens minus stopwords, in text order."""
    stop = list(STOPWORDS)
    return F.filter(raw_tokens(col), lambda t: ~t.isin(stop))


def query_terms(col: Column) -> Column:
    """Distinct terms of a query, first occurrence order kept."""
    return F.array_distinct(terms(col))


def term_buckets(terms_col: Column) -> Column:
    """Sorted distinct first characters of an array of terms."""
    return F.array_sort(F.array_distinct(F.transform(terms_col, lambda t: F.substring(t, 1, 1))))


def normalized_query(col: Column) -> Column:
    """Query text trimmed, inner white space collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))
