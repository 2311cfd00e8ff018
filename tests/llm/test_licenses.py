"""License notices in texts that the test makes up."""

from inkwell.llm import licenses


def test_alignment_keeps_order_and_skips_changes():
    text = "x permission is now hereby granted granted free of any charge y".split()
    wording = "permission is hereby granted free of charge".split()
    pairs = licenses.align(text, wording)
    assert [text[a] for a, _ in pairs] == wording and pairs == sorted(pairs)


def test_finds_notices_and_their_places(spark):
    apache, mit = "licensed under the\nAPACHE license; version 2.0", "Released under the new MIT License"
    texts = [None, "", "the license of the version", f"Words. {apache}. {mit}! {apache}", "released " * 2000 + mit]
    docs = spark.createDataFrame([(n, t, "own") for n, t in enumerate(texts)], "doc_id long, text string, license string")
    found = sorted(map(tuple, licenses.license_notices(docs).drop("coverage").collect()))
    assert [(n, name, texts[n][a:b]) for n, name, a, b in found] == [
        (3, "Apache-2.0", apache),
        (3, "Apache-2.0", apache),
        (3, "MIT", mit),
        (4, "MIT", mit),
    ]


def test_tells_restricted_and_other_licenses_apart(spark):
    cases = [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC-BY-NC-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-Noncommercial-Share Alike 3.0 Unported License", "CC-BY-NC-SA-3.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
        ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("Licensed under CC BY-NC", "CC-BY-NC"),
        ("available under the Creative Commons Attribution-No Derivative Works 2.5 license", "CC-BY-ND-2.5"),
        ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
        ("Licensed under the Eclipse Public License 2.0", "EPL-2.0"),
        ("Released under the zlib License", "Zlib"),
        ("Distributed under the Boost Software License, Version 1.0", "BSL-1.0"),
        ("Licensed under the Artistic License 2.0", "Artistic-2.0"),
        ("// SPDX-License-Identifier: (EUPL-1.2 OR MIT)\nint x;", "(EUPL-1.2 OR MIT)"),
        ("Licensed under the Unheard Public License", None),
    ]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = sorted((row.doc_id, row.license) for row in licenses.license_notices(docs).collect())
    assert found == [(n, name) for n, (_, name) in enumerate(cases) if name]


CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer.
 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
NAMES = """ 3. Neither the name of the Velorin Project nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written permission."""
PROGRAM = "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU "
FOUNDATION = " as published by\n * the Free Software Foundation"


def test_each_text_gives_one_license(spark):
    cases = [
        (CONDITIONS, "BSD-2-Clause"),
        (f"{CONDITIONS}\n{NAMES}", "BSD-3-Clause"),
        (f"{PROGRAM}General Public License{FOUNDATION}, either version 3 of the License, or\n * (at your option) any later version.", "GPL-3.0"),
        (f"{PROGRAM}General Public License{FOUNDATION}; either version 2 of the License, or (at your option) any later version.", "GPL-2.0"),
        (f"{PROGRAM}General Public License version 2{FOUNDATION}.", "GPL-2.0"),
        (f"{PROGRAM}General Public License{FOUNDATION}; version 2 of the License.", "GPL-2.0"),
        (f"{PROGRAM}Lesser General Public License{FOUNDATION}; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
        (f"{PROGRAM}Affero General Public License{FOUNDATION}, either version 3 of the License, or (at your option) any later version.", "AGPL-3.0"),
        (f"{PROGRAM}General Public License{FOUNDATION}.", "GPL"),
        ("To the extent possible under law, Velorin Tamask has waived all copyright and related or neighboring rights to Lanterns.", "CC0-1.0"),
    ]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = sorted((row.doc_id, row.license) for row in licenses.license_notices(docs).collect())
    assert found == [(n, name) for n, (_, name) in enumerate(cases)]
