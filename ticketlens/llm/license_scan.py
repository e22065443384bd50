"""Search for license notices in whole texts.

The notices are cut into three-word grams, and winnowing keeps the smallest hash of every few
consecutive grams. An inverted index of these fingerprints picks the places in a text where a
notice may stand. There a banded alignment of the two word sequences, which allows for changed,
missing and added words, tells how much of the notice is present and where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.hashing import shingle_hashes, text_bytes, word_hashes
from ticketlens.llm.tables import table

#: License notices as they are printed in works, by license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "AGPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."),
    "BSD-2-Clause text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution."),
    "BSD-3-Clause text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission."),
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0 header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "ISC header": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "LGPL-2.1 header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version."),
    "LGPL-3.0 header": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."),
    "MIT": "Released under the MIT License",
    "MIT header": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "Unlicense header": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."),
}

#: Words per gram, and consecutive grams of which winnowing keeps the smallest.
GRAM, WINNOW = 3, 3
#: Words by which an alignment may shift, and the share of a notice that must be found.
BAND = 8
COVERAGE = 0.8
#: Share of their words that two notices must have in common to stand for one another.
SAME_PLACE = 0.8
#: Share of a notice's fingerprints that must meet in one place before it is aligned.
CANDIDATE_SHARE = 0.1

#: Punctuation does not count: everything but letters and digits parts words.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[[i for i in range(128) if not chr(i).isalnum()]] = 32


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(_FOLDED[data])


def winnow(grams: np.ndarray) -> list[tuple[int, int]]:
    """Hash and position of the smallest of every WINNOW consecutive grams, each position once."""
    spans = range(max(1, len(grams) - WINNOW + 1))
    return sorted({(int(grams[i + (j := int(np.argmin(grams[i : i + WINNOW])))]), i + j) for i in spans}) if len(grams) else []


class NoticeIndex:
    """Fingerprints of all notices, and where in which notice each of them stands."""

    def __init__(self, notices: dict[str, str]) -> None:
        self.names = list(notices)
        self.words = [_words(np.frombuffer(text.encode(), np.uint8))[0].tolist() for text in notices.values()]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, words in enumerate(self.words):
            kept = winnow(shingle_hashes(np.array(words, dtype=np.uint64), GRAM))
            self.needed.append(max(1, CANDIDATE_SHARE * len(kept)))
            for gram, at in kept:
                self.places[gram].append((number, at))
        self.grams = np.array(sorted(self.places), dtype=np.int64)

    def candidates(self, words: np.ndarray) -> list[tuple[int, list[int]]]:
        """For every stretch where enough fingerprints of a notice line up, the notice and its possible first words."""
        grams = shingle_hashes(words, GRAM)
        shifts = defaultdict(list)
        for at in np.flatnonzero(np.isin(grams, self.grams)).tolist():
            for number, place in self.places[int(grams[at])]:
                shifts[number].append(at - place)
        found = []
        for number, starts in shifts.items():
            starts.sort()
            cuts = [0, *(i for i in range(1, len(starts)) if starts[i] - starts[i - 1] > BAND), len(starts)]
            found += [(number, sorted(set(starts[a:b]))) for a, b in zip(cuts, cuts[1:], strict=False) if b - a >= self.needed[number]]
        return found


def align(notice: list[int], words: list[int], start: int, least: int = 0) -> tuple[int, int, int]:
    """Best local alignment of a notice with the words around ``start``, from the word ``least`` on.

    Returns how many words match, and the first and last matching word of the text. Matches add
    two, changed, missing and added words cost one; shifts stay within BAND words. Of equally good
    places the first counts.
    """
    nothing = (0, 0, -1, -1)  # score, matches, first, last
    before, best = [nothing] * (2 * BAND + 3), nothing
    for i, word in enumerate(notice):
        row = [nothing] * (2 * BAND + 3)
        for k in range(1, 2 * BAND + 2):
            at = start + i + k - BAND - 1
            if not least <= at < len(words):
                continue
            score, matches, first, last = before[k]
            if words[at] == word:
                here = (score + 2, matches + 1, first if first >= 0 else at, at)
            else:
                here = (score - 1, matches, first, last)
            for other in (before[k + 1], row[k - 1]):
                here = max(here, (other[0] - 1, *other[1:]))
            row[k] = here if here[0] > 0 else nothing
            if row[k][:2] > best[:2]:
                best = row[k]
        before = row
    return best[1:]


def _best_in_place(found: list[tuple]) -> list[tuple]:
    """In order of the text, without notices in whose place another one fits better."""
    kept: list[tuple] = []
    for entry in sorted(found, key=lambda e: (-e[0], -e[1], e[2:])):
        first, last = entry[3:]
        if all(min(last, e[4]) - max(first, e[3]) + 1 < SAME_PLACE * (max(last, e[4]) - min(first, e[3]) + 1) for e in kept):
            kept.append(entry)
    return sorted(kept, key=lambda e: (e[3], e[2]))


def _scan(data: np.ndarray, index: NoticeIndex) -> list[tuple[str, int, float, int, int]]:
    """Name, matched words, coverage and character span of every notice in one text."""
    words, starts = _words(data)
    found = []
    listed: list[int] = []
    for number, places in index.candidates(words):
        listed = listed or words.tolist()
        notice, free = index.words[number], 0
        for start in places:  # copies may follow each other within the same stretch
            if start < free - min(BAND, len(notice) // 2):
                continue
            matches, first, last = align(notice, listed, start, free)
            if matches >= COVERAGE * len(notice):
                found.append((matches / len(notice), matches, number, first, last))
                free = last + 1
    out, ahead = [], data & 0xC0 != 0x80  # the first byte of every character
    for _, matches, number, first, last in _best_in_place(found):
        gap = np.flatnonzero(_FOLDED[data[starts[last] : starts[last] + 100]] == 32)
        end = starts[last] + int(gap[0]) if len(gap) else len(data)
        begin = int(np.count_nonzero(ahead[: starts[first]]))
        out.append((index.names[number], matches, matches / len(index.words[number]), begin,
                    begin + int(np.count_nonzero(ahead[starts[first] : end]))))
    return out


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Find license notices in whole texts.

    ``docs`` needs an integer ``doc_id`` and a string ``text``; other columns are ignored.
    ``notices`` maps names to texts of at least one word each and travels to every task.

    Returns a row per notice found: ``doc_id``, ``license``, ``matched_words``, ``coverage``
    (share of the notice's words) and its span in characters, ``span_start`` and ``span_end``. A
    notice that stands several times in a text is reported each time, and so are notices inside
    others. Where several notices fit the same words, only the one with the highest coverage is. Texts without a notice, null and empty texts have no row. Repeated rows and null ids
    are reported like any other; an empty table gives an empty result.
    """
    index = NoticeIndex(NOTICES if notices is None else notices)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = ["doc_id", "license", "matched_words", "coverage", "span_start", "span_end"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, data in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True)
                    for found in _scan(data, shared.value)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scanned, "doc_id long, license string, matched_words long, coverage double, span_start long, span_end long")


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    return scan_licenses(table(spark, data_dir, "documents"))
