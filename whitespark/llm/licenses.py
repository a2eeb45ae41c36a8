"""License notices in documents, matched against templates word by word.

Three neighbouring words of a template make a fingerprint; of every three
fingerprints in a row the smallest is kept (winnowing) and leads, through an
inverted index, to the template.  Fingerprints found in a document pick the
templates and places to compare; an alignment within a band of eight words then
tells how much of the template is there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.llm.common import annotated, lists, read_documents
from whitespark.llm.words import shingles, text_bytes, text_words

GRAM = 3
WINDOW = 3
BAND = 8
LEAST_COVERAGE = 0.8
SHORT = 16

# Notices as projects print them, by license identifier.  Words between asterisks stand together
# in every copy of the notice: they tell the license from its relatives.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the *Apache License, Version 2.0*.",
        "Licensed under the *Apache License, Version 2.0* (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the *MIT License*.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    "GPL-2.0": (
        "This work is licensed under the *GNU General Public License, version 2*.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the *GNU General Public License* as published "
        "by the Free Software Foundation; either *version 2 of the License*, or (at your option) any later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the *GNU General Public License, version 3*.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU General Public License* as published "
        "by the Free Software Foundation, either *version 3 of the License*, or (at your option) any later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the *GNU Lesser General Public License, version 2.1*.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the *GNU Lesser General Public License* as "
        "published by the Free Software Foundation; either *version 2.1 of the License*, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the *GNU Lesser General Public License, version 3*.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU Lesser General Public License* as "
        "published by the Free Software Foundation, either *version 3 of the License*, or (at your option) any later version.",
    ),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU Affero General Public License* as "
        "published by the Free Software Foundation, either *version 3 of the License*, or (at your option) any later version.",
    ),
    "CC-BY-4.0": (
        "Licensed under *CC BY 4.0*.",
        "This work is licensed under a Creative Commons *Attribution 4.0* International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under *CC BY-SA 4.0*.",
        "This work is licensed under a Creative Commons *Attribution-ShareAlike 4.0* International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under *CC BY-NC 4.0*.",
        "This work is licensed under a Creative Commons *Attribution-NonCommercial 4.0* International License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under *CC BY-ND 4.0*.",
        "This work is licensed under a Creative Commons *Attribution-NoDerivatives 4.0* International License.",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*.",),
    # Not a license but the refusal of one.
    "All-Rights-Reserved": ("All rights reserved.",),
}

NOTICE = pa.struct([("license", pa.string()), ("template", pa.int32()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
NOTICES = "array<struct<license: string, template: int, coverage: double, start: long, end: long>>"


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of each ``window`` neighbours, the last of equal ones; all of a shorter row is one window."""
    window = min(window, len(grams))
    if not window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - np.argmin(views, axis=1))


class Alignment(NamedTuple):
    matched: int
    start: int
    end: int


def align(template: np.ndarray, text: np.ndarray, band: int) -> Alignment:
    """Most words of ``template`` found in order in ``text``, word i at most ``band`` places from i + ``band``.

    Returns their number and the places of the first and behind the last.  Of equally
    good alignments, the one that starts last.
    """
    # A cell holds the number of matches, the place of the first and that of the last, as digits of one number.
    unit = len(text) + 1
    cells = np.zeros(2 * band + 1, np.int64)
    text = np.append(text, np.zeros(max(len(template) + 2 * band - len(text), 0), text.dtype))
    for i, word in enumerate(template):
        at = i + np.arange(len(cells))
        longer = np.where(cells > 0, cells - cells % unit, at * unit) + unit * unit + at
        matched = np.where((text[at] == word) & (at < unit - 1), longer, cells)
        # Column j of this row stands one word later than column j of the row before.
        cells = np.maximum.accumulate(np.maximum(matched, np.append(cells[1:], 0)))
    best = int(cells.max(initial=0))
    return Alignment(best // unit**2, best // unit % unit, best % unit + 1)


def _holds(words: np.ndarray, part: np.ndarray) -> bool:
    """Whether ``part`` stands in ``words`` without a gap."""
    return len(part) <= len(words) and bool((np.lib.stride_tricks.sliding_window_view(words, len(part)) == part).all(1).any())


def _best(found: list[tuple[int, int, dict]]) -> list[tuple[int, int, dict]]:
    """Of overlapping notices the one with most matched words, then the best covered; in text order."""
    kept: list[tuple[int, int, dict]] = []
    for text, matched, notice in sorted(found, key=lambda f: (f[0], -f[1], -f[2]["coverage"], f[2]["start"])):
        rivals = (n for t, _, n in reversed(kept) if t == text)
        if all(notice["end"] <= n["start"] or n["end"] <= notice["start"] for n in rivals):
            kept.append((text, matched, notice))
    return sorted(kept, key=lambda f: (f[0], f[2]["start"]))


class Templates:
    """Winnowed fingerprints of license templates in an inverted index."""

    def __init__(self, templates: dict[str, tuple[str, ...]]) -> None:
        self.names = [(name, i) for name, notices in templates.items() for i in range(len(notices))]
        parts = [part for notices in templates.values() for n in notices for part in [n.split("*")]]
        words, row, _, _ = text_words(pa.array([part for own in parts for part in own], pa.string()))
        by_part = iter(np.split(words, np.cumsum(np.bincount(row, minlength=sum(map(len, parts))))[:-1]))
        split = [[next(by_part) for _ in own] for own in parts]
        self.words = [np.concatenate(own) for own in split]
        self.fixed = [[part for part in own[1::2] if len(part)] for own in split]
        entries = []
        for i, own in enumerate(self.words):
            grams, _ = shingles(own, np.zeros(len(own)), GRAM)
            # A short notice keeps all fingerprints, since one changed word can spoil three of them.
            entries += [(int(grams[place]), i, int(place)) for place in winnow(grams, WINDOW if len(own) > SHORT else 1)]
        entries.sort()
        self.grams = np.array([e[0] for e in entries], np.uint64)
        self.template, self.place = (np.array([e[k] for e in entries], np.int64) for k in (1, 2))

    def notices(self, column: pa.Array) -> pa.Array:
        """License notices of each text, in text order."""
        words, row, first, last = text_words(column)
        grams, valid = shingles(words, row, GRAM)
        low, high = (np.searchsorted(self.grams, grams, side) for side in ("left", "right"))
        at = np.flatnonzero((high > low) & valid)
        number = (high - low)[at]
        entry = np.repeat(low[at] - np.cumsum(number) + number, number) + np.arange(number.sum())
        at = np.repeat(at, number)
        begin = at - self.place[entry]
        order = np.lexsort((begin, self.template[entry], row[at]))
        text_ends = np.cumsum(np.bincount(row, minlength=len(column)))
        data, ends = text_bytes(column)
        found, last_tried = [], (-1, -1, 0)
        for text, template, place in zip(row[at][order].tolist(), self.template[entry][order].tolist(), begin[order].tolist()):
            own = self.words[template]
            band = min(BAND, len(own) // 2)
            if last_tried[:2] == (text, template) and place <= last_tried[2] + band:
                continue  # within the band of the alignment before
            last_tried = (text, template, place)
            low_word = max(place - band, text_ends[text - 1] if text else 0)
            pad = low_word - (place - band)
            stretch = words[low_word : min(place + len(own) + band, text_ends[text])]
            result = align(own, np.append(np.zeros(pad, np.uint64), stretch), band)
            passage = np.append(np.zeros(pad, np.uint64), stretch)[result.start : result.end]
            if result.matched >= LEAST_COVERAGE * len(own) and all(_holds(passage, part) for part in self.fixed[template]):
                start, end = (len(data[ends[text] : x].tobytes().decode())
                              for x in (first[low_word - pad + result.start], last[low_word - pad + result.end - 1]))
                name, number_ = self.names[template]
                found.append((text, result.matched, {"license": name, "template": number_, "coverage": result.matched / len(own), "start": start, "end": end}))
        found = _best(found)
        return lists([f[2] for f in found], np.array([f[0] for f in found], np.int64), len(column), NOTICE)


def with_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """All columns of ``docs`` plus ``licenses``: the license notices in each text.

    A notice counts if at least 80% of a template's words stand there in order, with no more
    than eight words (half of the template, if less) between their places in both, among them the words that name the
    license, unchanged.  At least three words in a row must be those of the template, five in
    one of more than 16 words.  An entry names the license, the number of the template,
    its covered share and the characters ``start`` to ``end``.  Of overlapping notices only
    the one with most matched words is reported.  Null and empty texts have no notices.
    """
    known = Templates(templates)
    return annotated(docs, "licenses", NOTICES, known.notices)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    marked = with_licenses(read_documents(spark, data_dir))
    return marked.select("doc_id", F.explode("licenses").alias("notice")).select("doc_id", "notice.*")
