"""Licence notices planted in other text (made up for the test)."""

import os
import random

from salescope.llm import licenses


def noise(rng, n):
    return " ".join(rng.choice(["the", "of", "software", "lärm", "under", "license", "any", "x1", "granted,", "Version"]) for _ in range(n))


def test_planted_notices_are_found_where_they_are(spark):
    rng = random.Random(6)
    rows, want = [], {}
    for i, (name, template) in enumerate(licenses.TEMPLATES.items()):
        before, after = noise(rng, 30 * i) + " é|", "|" + noise(rng, 40)
        rows.append((i, f"{before}{template.upper()}{after}", "x"))
        want[i] = (name, 1.0, template.strip("\")").split()[0].upper())
        words = template.split()
        if len(words) > 15:
            words[7] = "another"
            del words[11]
            rows.append((100 + i, before + "\n * ".join(words) + after, "x"))
            want[100 + i] = (name, None, words[0])
    rows += [(500, None, "x"), (501, "", "x"), (502, noise(rng, 5000), "x"), (503, "under the License " * 3000, "x"), (504, "MIT", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    texts = {r[0]: r[1] for r in rows}
    got = {}
    for r in licenses.find_licenses(docs).collect():
        assert r.doc_id not in got
        got[r.doc_id] = (r.license, r.coverage, texts[r.doc_id][r.start:r.end])
    assert got.keys() == want.keys()
    for i, (name, coverage, first) in want.items():
        assert got[i][0] == name and got[i][2].startswith(first)
        assert got[i][1] == coverage or (coverage is None and 0.8 <= got[i][1] < 1)
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_matches_a_plain_search_for_short_notices(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    phrases = {"MIT (named)": "released under the mit license", "Apache-2.0 (named)": "licensed under the apache license, version 2.0",
               "CC BY-NC 4.0 (named)": "licensed under cc by-nc 4.0",
               "GPL-3.0 (named)": "licensed under the gnu general public license, version 3"}
    want = {(r.doc_id, name) for r in docs.collect() for name, phrase in phrases.items() if phrase in r.text.lower()}
    assert want and got == want


def test_related_licences_are_told_apart(spark):
    # made-up notices
    cases = {
        "It is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0 (named)",
        "It is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1 (named)",
        "It is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0 (named)",
        "It is licensed under the GNU General Public License, version 2.": "GPL-2.0 (named)",
        "It is licensed under the GNU General Public License (GPL), version 3.": "GPL-3.0 (named)",
        "It is licensed under the GNU Example General Public License, version 3.": None,
        "Licensed under the Apache License 2.0": "Apache-2.0 (named)",
        "Licensed under the Apache License, Version 1.1": None,
        "Released under the BSD License": "BSD (named)",
        "Released under the Example License": None,
        "Licensed under CC BY-NC-SA 4.0": "CC BY-NC-SA 4.0 (named)",
        "Licensed under CC BY-SA 3.0": "CC BY-SA 3.0 (named)",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution (CC BY) 4.0 International License": "CC BY 4.0 (both names)",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
        "version.": "LGPL-2.1",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.find_licenses(docs).collect()}
    assert [got.get(i) for i in range(len(cases))] == list(cases.values())
