"""Licence notices in texts: winnowed fingerprints find candidates, a banded alignment confirms them.

Texts and templates are read as lower-case words. Of every few neighbouring word
groups the one with the smallest hash is a fingerprint, so a text and a template
that share enough words in a row share a fingerprint. An inverted index from
fingerprints to template places gives candidates, and aligning the template with
the text near the shared place tells how much of it is there and where.

Licences of one family differ in a word or a number. A template has the words that
tell it from its relatives in braces: they must all be in the notice, side by side.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.hashing import PrefixHashes, mixed

GROUP = 3  # words hashed together
WINDOW = 3  # neighbouring groups of which one is a fingerprint; five shared words are always noticed
BAND = 8  # words that may be missing or added before the alignment is given up
CHUNK = 1 << 20

# Usual notices, as their authors ask to put them, and the one-line forms in common use.
TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "MIT (named)": "Released under the {MIT License}",
    "Apache-2.0": "Licensed under the {Apache License}, Version {2.0} (the \"License\"); you may not use this file except in compliance "
                  "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Apache-2.0 (named)": "Licensed under the {Apache License}, Version {2.0}",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "BSD (named)": "Released under the {BSD License}",
    "BSD-2-Clause (named)": "Released under the {BSD 2-Clause} License",
    "BSD-3-Clause (named)": "Released under the {BSD 3-Clause} License",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla {Public License}, v. {2.0}",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

for _name, _kind, _version in [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
                               ("LGPL-2.0 (Library)", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
                               ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
                               ("AGPL-3.0", "Affero General", "3")]:
    TEMPLATES[_name] = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {_kind} Public "
                        f"License}} as published by the Free Software Foundation, either version {{{_version}}} of the License, or (at your "
                        "option) any later version")
    TEMPLATES[f"{_name} (named)"] = f"licensed under the {{GNU {_kind} Public License}}, version {{{_version}}}"

for _name, _terms in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                      "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        _title = _terms if _version == "4.0" else _terms.replace("NoDerivatives", "NoDerivs")
        TEMPLATES[f"CC {_name} {_version}"] = f"licensed under a {{Creative Commons {_title} {_version}}} {_scope} License"
        TEMPLATES[f"CC {_name} {_version} (named)"] = f"Licensed under {{CC {_name} {_version}}}"
    TEMPLATES[f"CC {_name} 4.0 (both names)"] = f"licensed under a {{Creative Commons {_terms} (CC {_name}) 4.0}} International License"

_LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0 for b in range(256)], np.uint8)


def _words(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Hash, text number, start and end (in its text) of every word."""
    data = _LETTERS[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    inside = np.r_[False, data > 0, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(begins, start, "right") - 1
    return mixed(PrefixHashes(data).of(start, end)) + (end - start).astype(np.uint64), owner, start - begins[owner], end - begins[owner]


def _fingerprints(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the winnowed word groups; groups do not cross texts."""
    n = len(words) - GROUP + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, int)
    hashed = mixed(sum(words[i:i + n] * np.uint64(2 * i + 3) for i in range(GROUP)))
    whole = owner[:n] == owner[GROUP - 1:]
    # the smallest of each window, or of the shorter run at an end of a text
    least = np.where(whole, hashed, np.iinfo(np.uint64).max)
    padded = np.pad(least, WINDOW - 1, constant_values=np.iinfo(np.uint64).max)
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)
    place = np.unique(np.arange(len(windows)) + windows.argmin(1) - WINDOW + 1)
    place = place[(place >= 0) & (place < n)]
    place = place[whole[place]]
    return hashed[place], place


def align(template: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int, int]:
    """Words of ``template`` found in order near word ``start`` of ``text``: their number, the first and the last place.

    Missing, added and other words cost one each; the template's first word is
    expected within ``BAND`` words of ``start``.
    """
    width, low = 2 * BAND + 1, start - BAND
    best = (0, 0, start, start)
    row = [(0, 0, -1, -1)] * (width + 1)  # score, matches, first and last place per shift
    for i, word in enumerate(template):
        new = []
        for d in range(width):
            at = low + i + d
            score, found, first, last = row[d]
            if 0 <= at < len(text) and text[at] == word:
                here = (score + 1, found + 1, first if found else at, at)
            else:
                here = (score - 1, found, first, last)
            for other in (row[d + 1], *new[-1:]):  # a template word is missing; a text word was added
                if other[0] - 1 > here[0]:
                    here = (other[0] - 1, *other[1:])
            new.append(here if here[0] > 0 else (0, 0, -1, -1))
            best = max(best, here)
        row = [*new, (0, 0, -1, -1)]
    return best[1:]


def _has(words: np.ndarray, phrases: list[bytes]) -> bool:
    """Whether each of ``phrases``, the bytes of word hashes, is in ``words`` without a gap."""
    data = words.tobytes()
    for phrase in phrases:
        at = data.find(phrase)
        while at % 8 and at > 0:  # not at the beginning of a word's hash
            at = data.find(phrase, at + 1)
        if at < 0:
            return False
    return True


class Index:
    """Templates by the fingerprints in them."""

    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        self.words, self.phrases, places = [], [], []
        for i, text in enumerate(templates.values()):
            words, owner, _, _ = _words([text.encode()])
            self.words.append(words)
            self.phrases.append([_words([phrase.encode()])[0].tobytes() for phrase in re.findall(r"\{(.*?)\}", text)])
            hashed, place = _fingerprints(words, owner)
            places += [(h, i, p) for h, p in zip(hashed.tolist(), place.tolist())]
        places.sort()
        self.hashes = np.array([h for h, _, _ in places], np.uint64)
        self.places = [p[1:] for p in places]

    def scan(self, texts: list[bytes], least: float) -> Iterator[tuple[int, str, float, int, int, int]]:
        """Notices as (text number, template, coverage, words matched, start, end), the positions in bytes."""
        words, owner, starts, ends = _words(texts)
        hashed, place = _fingerprints(words, owner)
        first, last = np.searchsorted(self.hashes, hashed), np.searchsorted(self.hashes, hashed, "right")
        begins = defaultdict(set)
        for i in np.flatnonzero(last > first).tolist():
            for template, at in self.places[first[i]:last[i]]:
                begins[int(owner[place[i]]), template].add(int(place[i]) - at)
        found = defaultdict(list)
        for (number, template), places in begins.items():
            low, high = np.searchsorted(owner, (number, number + 1)).tolist()
            known = -BAND - 1
            for begin in sorted(places):
                if begin <= known + BAND:  # another fingerprint of the same notice
                    continue
                near = words[max(low, begin - BAND):min(high, max(low, begin + len(self.words[template]) + BAND))]
                if not _has(near, self.phrases[template]):
                    continue
                matched, a, b = align(self.words[template], words[low:high], begin - low)
                if matched >= least * len(self.words[template]) and _has(words[low + a:low + b + 1], self.phrases[template]):
                    found[number].append((matched, matched / len(self.words[template]), -a, b, template))
                    known = begin
        for number, notices in found.items():
            low, taken = np.searchsorted(owner, number), []
            for matched, coverage, a, b, template in sorted(notices, reverse=True):
                if all(b < x or -a > y for x, y in taken):  # of overlapping notices, the one with most words counts
                    taken.append((-a, b))
                    yield number, self.names[template], coverage, matched, int(starts[low - a]), int(ends[low + b])


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence notices of which at least the share ``least`` of a template's words is there in order, and all words in braces.

    One row per notice: the id, ``license``, ``coverage``, ``words`` matched, and
    ``start`` and ``end`` in characters of the text. Texts without one, null and
    empty texts give no row; other columns are ignored.
    """
    index = Index(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, start, size = batch[1].to_pylist(), [], 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= CHUNK or i == len(texts) - 1:
                    rows += [(start + row, *notice) for row, *notice in index.scan(texts[start:i + 1], least)]
                    start, size = i + 1, 0
            row, name, coverage, words, begin, end = zip(*rows) if rows else ((),) * 6
            begin = [len(texts[r][:b].decode()) for r, b in zip(row, begin)]
            end = [len(texts[r][:e].decode()) for r, e in zip(row, end)]
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(coverage, pa.float64()),
                 pa.array(words, pa.int32()), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                names=["id", "license", "coverage", "words", "start", "end"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, license string, coverage double, words int, start int, end int"
                           ).withColumnRenamed("id", id_col)
