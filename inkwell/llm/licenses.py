"""Find license notices in texts by patience alignment with known wordings.

A wording counts as found where ``COVERED`` of its words stand in the text in
the same order and close together.  The alignment anchors on words that occur
once in both, takes the longest run of anchors that rises in both, and goes on
in the gaps between them.

Places to align are those where one of the wording's rarest words stands in
the text.  Enough of these words are tried that a copy with ``COVERED`` of all
words must hold one of them.

Case, punctuation and line breaks do not matter.  Null and empty texts hold no
notice.  A notice that occurs several times is reported each time.  Where
wordings overlap, the one with more words found stands.

Words that tell licenses apart, such as NonCommercial or Lesser, must be the same
in the notice and the wording.  So a restricted license never passes as the
plain one whose words it also holds.  SPDX tags are reported with the
expression they give, whatever licenses it names.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches

COVERED = 0.8
WORD = re.compile(
    r"(?i:non[\s-]+commercial|share[\s-]+alike|no[\s-]+deriv(?:s|atives?)(?:[\s-]+works)?)\b|\w+(?:\.\d+)*"
)
SEPARATOR = re.compile(r"[\s-]+")
TAG = re.compile(
    r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+:-]*\)*)*)"
)
#: Restrictions of Creative Commons licenses as they are written out, and in short.
SHORT = {
    "noncommercial": "nc",
    "sharealike": "sa",
    **dict.fromkeys(("noderivs", "noderivative", "noderivatives", "noderivativeworks", "noderivativesworks"), "nd"),
}
#: Words that tell one license from another.
TELLING = frozenset(
    "apache mit isc bsd zlib boost artistic eclipse mozilla lesser library affero cc commons attribution nc sa nd".split()
)

#: Parts that the BSD licenses have in common.
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)

#: SPDX identifiers and the wordings that announce each license.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", BSD),
    ("BSD-2-Clause", f"{BSD}: {BSD_CONDITIONS}"),
    ("BSD-3-Clause", f"{BSD}: {BSD_CONDITIONS} {BSD_NAMES}"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
WORDINGS += [
    (license_id, f"{verb} under the {name}")
    for verb in ("Licensed", "Released")
    for license_id, name in [
        ("MIT", "MIT License"),
        ("Apache-2.0", "Apache License 2.0"),
        ("BSD", "BSD License"),
        ("BSD-2-Clause", "BSD 2-Clause License"),
        ("BSD-3-Clause", "BSD 3-Clause License"),
        ("ISC", "ISC License"),
        ("Zlib", "zlib License"),
        ("BSL-1.0", "Boost Software License"),
        ("Artistic", "Artistic License"),
        ("Artistic-2.0", "Artistic License 2.0"),
        ("EPL", "Eclipse Public License"),
        ("EPL-1.0", "Eclipse Public License 1.0"),
        ("EPL-2.0", "Eclipse Public License 2.0"),
        ("MPL", "Mozilla Public License"),
        ("MPL-2.0", "Mozilla Public License 2.0"),
    ]
    if (license_id, verb) != ("MIT", "Released")
]
# File headers of the GNU licenses.  Every version has wordings, so the one in the text always fits best.
for _license, _name, _versions in [
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
]:
    _terms, _by = f"you can redistribute it and/or modify it under the terms of the {_name}", "as published by the Free Software Foundation"
    for _version in _versions:
        _full = f"{_license}-{_version}" if "." in _version else f"{_license}-{_version}.0"
        WORDINGS += [
            (_full, f"{_terms} {_by}, either version {_version} of the License, or (at your option) any later version"),
            (_full, f"{_terms} {_by}; version {_version} of the License"),
            (_full, f"{_terms} version {_version} {_by}"),
        ]
for _kind in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND"):
    WORDINGS += [(f"CC-BY{_kind}", f"Licensed under CC BY{_kind}"), (f"CC-BY{_kind}", f"Creative Commons Attribution{_kind}")]
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _reach = {"4.0": " International", "3.0": " Unported"}.get(_version, "")
        WORDINGS += [
            (f"CC-BY{_kind}-{_version}", wording)
            for wording in (
                f"CC BY{_kind} {_version}",
                f"Licensed under CC BY{_kind} {_version}",
                f"Creative Commons Attribution{_kind} {_version}",
                f"This work is licensed under a Creative Commons Attribution{_kind} {_version}{_reach} License",
            )
        ]


def _words(text: str) -> list[str]:
    """Words in lower case, with restrictions that are written out in their short form."""
    found = (word.lower() for word in WORD.findall(text))
    return [SHORT.get(word if word.isalnum() else SEPARATOR.sub("", word), word) for word in found]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by their first part, that also rises in the second."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before[k] = last[pile - 1] if pile else -1
        tops[pile : pile + 1] = [place]
        last[pile : pile + 1] = [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def align(text: list[str], wording: list[str]) -> list[tuple[int, int]]:
    """Patience alignment: places (in text, in wording) of words that match in order."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(wording))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == wording[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == wording[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        counts, own = Counter(text[a:b]), Counter(wording[c:d])
        at = {word: k for k, word in enumerate(text[a:b], a)}
        single = (k for k in range(c, d) if own[wording[k]] == 1 and counts[wording[k]] == 1)
        anchors = _rising(sorted((at[wording[k]], k) for k in single))
        found += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            for (x, y), (v, w) in zip(edges, edges[1:], strict=False):
                if x + 1 < v and y + 1 < w:
                    gaps.append((x + 1, v, y + 1, w))
    found.sort()
    # Of equal words the one nearest to what follows belongs to the notice.
    for k in range(len(found) - 2, -1, -1):
        place, word = found[k]
        found[k] = (next(x for x in range(found[k + 1][0] - 1, place - 1, -1) if text[x] == wording[word]), word)
    return found


def _notices(
    words: list[str], wordings: list[tuple[str, list[str], Counter, set[str]]], known: set[str]
) -> list[tuple[int, int, str, float]]:
    """First and last word, license and coverage of each notice in a text.

    Wordings come with the count of their words and those that tell licenses apart.
    """
    places: dict[str, list[int]] = {}
    for k, word in enumerate(words):
        if word in known:
            places.setdefault(word, []).append(k)
    found = []
    for license_id, wording, total, telling in wordings:
        if not telling <= places.keys():
            continue
        if sum(min(n, len(places.get(w, ()))) for w, n in total.items()) < COVERED * len(wording):
            continue
        order = sorted(range(len(wording)), key=lambda k: len(places.get(wording[k], ())))
        slack = len(wording) // 5 + 1
        starts = {at - k for k in order[: int(len(wording) * (1 - COVERED)) + 1] for at in places.get(wording[k], ())}
        for start in starts:
            low = max(0, start - slack)
            pairs = align(words[low : max(0, start + len(wording) + slack)], wording)
            if len(pairs) < COVERED * len(wording):
                continue
            if telling == TELLING.intersection(words[pairs[0][0] + low : pairs[-1][0] + low + 1]):
                found.append((len(pairs), pairs[0][0] + low, pairs[-1][0] + low, license_id, len(pairs) / len(wording)))
    kept: list[tuple[int, int, str, float]] = []
    for _, first, last, license_id, covered in sorted(found, key=lambda x: (-x[4] * x[0], x)):
        if all(last < a or b < first for a, b, _, _ in kept):
            kept.append((first, last, license_id, covered))
    return sorted(kept)


def license_notices(docs: DataFrame, wordings: list[tuple[str, str]] | None = None) -> DataFrame:
    """doc_id, license, coverage, start and end (code points, end exclusive) of every notice."""
    split = [(name, _words(text)) for name, text in wordings or WORDINGS]
    split = [(name, words, Counter(words), TELLING.intersection(words)) for name, words in split]
    known = {word for _, words, _, _ in split for word in words} | TELLING

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.pieces(rows, "text"):
            owners, found = [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                text = text or ""
                notices = _notices(_words(text), split, known)
                spans = [match.span() for match in WORD.finditer(text)] if notices else []
                for first, last, license_id, covered in notices:
                    owners.append(k)
                    found.append((license_id, covered, spans[first][0], spans[last][1]))
                for tag in TAG.finditer(text):
                    owners.append(k)
                    found.append((tag[1], 1.0, *tag.span()))
            names, covered, starts, ends = zip(*found, strict=True) if found else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owners, pa.int64())),
                    pa.array(names, pa.string()),
                    pa.array(covered, pa.float64()),
                    pa.array(starts, pa.int64()),
                    pa.array(ends, pa.int64()),
                ],
                names=["doc_id", "license", "coverage", "start", "end"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, license string, coverage double, start long, end long"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(search, schema)
