"""Licence notices and texts inside documents.

Each line, each paragraph and the whole text of a document is compared with
licence templates by the Dice coefficient of their distinct word pairs, after
case, punctuation and spacing are taken out.  Two sets of very different sizes
cannot reach the threshold, so size bounds settle most comparisons before any
pair is looked at.  A notice may also stand among other words: each run of as
many words as a template has is compared with it, if it starts with one of the
template's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geopanel.llm.shingles import NOT_ALNUM, chunks, combine, word_hashes

# Licences and the names that notices give them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}
NOTICES = ["Licensed under the {}", "Released under the {}", "Distributed under the {}",
           "This work is licensed under the {}", "This project is licensed under the terms of the {}"]

# Paragraphs that every whole copy of a licence has, and the notices that licences prescribe for files.
TEXTS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"],
    "Apache-2.0": ["\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
                   "Sections 1 through 9 of this document."],
    "GPL-1.0": ["The General Public License applies to the Free Software Foundation's software and to any other program whose "
                "authors commit to using it.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 1, or (at your option) any later "
                "version."],
    "GPL-2.0": ["This General Public License applies to most of the Free Software Foundation's software and to any other "
                "program whose authors commit to using it.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."],
    "GPL-3.0": ["The GNU General Public License is a free, copyleft license for software and other kinds of works.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."],
    "LGPL-2.0": ["This license, the Library General Public License, applies to some specially designated Free Software "
                 "Foundation software, and to any other libraries whose authors decide to use it.",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
                 "(at your option) any later version."],
    "LGPL-2.1": ["This license, the Lesser General Public License, applies to some specially designated software "
                 "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."],
    "LGPL-3.0": ["This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
                 "the GNU General Public License, supplemented by the additional permissions listed below.",
                 "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."],
    "MPL-2.0": ["\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice in "
                "Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in each "
                "case including portions thereof.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC0-1.0": ["The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
                "Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original "
                "work of authorship and/or a database (each, a \"Work\")."],
    "All rights reserved": ["All rights reserved."],
}
CC_TEXT = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
           "this {} (\"Public License\").")


def default_templates() -> list[tuple[str, str]]:
    """(licence, text) of the notices and texts above."""
    names = [(licence, notice.format(name).replace("the CC", "CC"))
             for licence, known in NAMES.items() for name in known for notice in NOTICES]
    commons = [(licence, CC_TEXT.format(known[1].replace("License", "Public License")))
               for licence, known in NAMES.items() if licence.startswith("CC-")]
    return names + [(licence, text) for licence, texts in TEXTS.items() for text in texts] + commons


def _pairs(text: str) -> np.ndarray:
    _, offsets, data = next(chunks(pa.array([text])))
    return combine(word_hashes(offsets, data, NOT_ALNUM)[0], 2)


def _distinct(at: np.ndarray, before: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many distinct pairs each window has of those at the positions ``at``.

    ``before`` has the last earlier position of the same pair.  Neither starts
    nor ends of the windows decrease.
    """
    # A pair counts in the windows that reach it and start after its earlier position.
    first = np.maximum(np.searchsorted(ends, at, "right"), np.searchsorted(starts, before, "right"))
    last = np.searchsorted(starts, at, "right")
    counted, n = first < last, len(starts) + 1
    return np.cumsum(np.bincount(first[counted], minlength=n) - np.bincount(last[counted], minlength=n))[:-1]


def licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """(doc_id, licence, dice, matched): for each document and licence the
    passage that is most like one of the licence's templates, if its Dice
    coefficient is ``least`` or more.

    A passage counts for the licence that it is most like, the first of equals.  It must have more than half
    of the template's pairs that are not just the wording of notices.  Null, empty and one-word
    texts match nothing, nor do templates of one word.
    """
    sequences = [(licence, pairs) for licence, text in (default_templates() if templates is None else templates)
                 if len(pairs := _pairs(text))]
    known = [(licence, np.unique(pairs)) for licence, pairs in sequences]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(pairs for _, pairs in known)]))
    wording = np.concatenate([_pairs(notice.format("")) for notice in NOTICES])
    own_words = [own if len(own := np.setdiff1d(pairs, wording)) else pairs for _, pairs in known]
    members = [tuple(np.isin(vocabulary, x) for x in (pairs, own, np.intersect1d(pairs, wording)))
               for (_, pairs), own in zip(known, own_words)]
    bound = least / (2 - least)  # of the smaller to the larger size

    def best(found: dict[str, tuple[float, int, int]], pairs: np.ndarray, start: int, end: int) -> None:
        """Note the licence that a passage is most like."""
        pairs, most, like = np.unique(pairs), 0.0, ""
        for (licence, template), own in zip(known, own_words):
            if not bound * len(pairs) <= len(template) <= len(pairs) / bound:
                continue
            shared = len(np.intersect1d(pairs, template, assume_unique=True))
            dice = 2 * shared / (len(pairs) + len(template))
            if dice > most and (dice < least or 2 * len(np.intersect1d(pairs, own, assume_unique=True)) > len(own)):
                most, like = dice, licence
        if most >= least and most > found.get(like, (0.0,))[0]:
            found[like] = most, start, end

    def among_words(pairs: np.ndarray, rows: np.ndarray, hits: np.ndarray, ids: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
        """(licence, dice, first pair, end) of runs of pairs that are like a
        template of their length; where such runs overlap, only the best.  A
        licence that is only named, without the wording of a notice, is left out.

        ``hits`` are the positions of known pairs, ``ids`` their places in the vocabulary.
        """
        stops = rows[np.searchsorted(rows, hits, "right")] - 1
        before, runs = None, []
        for k, ((_, template), (_, sequence), (member, own, worded)) in enumerate(zip(known, sequences, members)):
            mine = member[ids]
            at = hits[mine]
            ends = np.minimum(at + len(sequence), stops[mine])
            likely = np.searchsorted(at, ends) - np.arange(len(at)) >= bound * len(template)
            if not likely.any():
                continue
            if before is None:
                order = np.argsort(pairs, kind="stable")
                before = np.full(len(pairs), -1)
                same = pairs[order[1:]] == pairs[order[:-1]]
                before[order[1:][same]] = order[:-1][same]
            starts, ends = at[likely], ends[likely]
            shared = _distinct(at, before[at], starts, ends)
            named = hits[own[ids]]
            likely = (shared >= bound * len(template)) & (2 * _distinct(named, before[named], starts, ends) > own.sum())
            if worded.any():
                said = hits[worded[ids]]
                likely &= np.searchsorted(said, starts) < np.searchsorted(said, ends)
            if not likely.any():
                continue
            starts, ends, shared = starts[likely], ends[likely], shared[likely]
            inside = np.bincount(starts, minlength=len(pairs) + 1) - np.bincount(ends, minlength=len(pairs) + 1)
            every = np.flatnonzero(np.cumsum(inside))
            dice = 2 * shared / (_distinct(every, before[every], starts, ends) + len(template))
            runs += [(-d, k, a, b) for d, a, b in zip(dice.tolist(), starts.tolist(), ends.tolist()) if d >= least]
        taken = np.zeros(len(pairs), bool)
        for dice, k, start, end in sorted(runs):
            if not taken[start:end].any():
                taken[start:end] = True
                yield known[k][0], -dice, start, end

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int | None, str, float, str]] = []
            for row, offsets, data in chunks(batch.column(1)):
                words, rows = word_hashes(offsets, data, NOT_ALNUM)
                pairs = combine(words, 2)
                at = np.minimum(np.searchsorted(vocabulary, pairs), max(0, len(vocabulary) - 1))
                hits = np.flatnonzero(vocabulary[at] == pairs) if len(vocabulary) else pairs[:0].astype(int)
                hits = hits[np.searchsorted(rows, hits, "right") == np.searchsorted(rows, hits + 1, "right")]
                if not len(hits):
                    continue
                starts = word_starts(data, offsets)
                runs: dict[int, list[tuple[str, float, int, int]]] = {}
                for run in among_words(pairs, rows, hits, at[hits]):
                    runs.setdefault(int(np.searchsorted(rows, run[2], "right")) - 1, []).append(run)
                breaks = np.flatnonzero(data == 10)
                for k in np.unique(np.searchsorted(rows, hits, "right") - 1).tolist():
                    found: dict[str, tuple[float, int, int]] = {}
                    a, b = int(offsets[k]), int(offsets[k + 1])
                    lines = [a, *(breaks[np.searchsorted(breaks, a):np.searchsorted(breaks, b)] + 1).tolist(), b]
                    blank = [a, *(y for x, y in zip(lines, lines[1:]) if not data[x:y].tobytes().strip()), b]
                    own = hits[np.searchsorted(hits, rows[k]):np.searchsorted(hits, rows[k + 1])]
                    for cuts in (lines, blank, [a, b]):
                        edges = np.searchsorted(starts, cuts)
                        for p in np.unique(np.searchsorted(edges, own, "right") - 1).tolist():
                            best(found, pairs[edges[p]:edges[p + 1] - 1], cuts[p], cuts[p + 1])
                    for licence, dice, p, q in runs.get(k, ()):
                        if dice > found.get(licence, (0.0,))[0]:
                            found[licence] = dice, int(starts[p]), int(starts[q + 1]) if q + 1 < rows[k + 1] else b
                    doc_id = batch.column(0)[row + k].as_py()
                    out += [(doc_id, licence, dice, data[x:y].tobytes().decode().strip())
                            for licence, (dice, x, y) in sorted(found.items())]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(
                zip(*out) if out else [[]] * 4, (pa.int64(), pa.string(), pa.float64(), pa.string()))],
                ["doc_id", "licence", "dice", "matched"])

    def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        word = ~NOT_ALNUM[data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        first[inner] = word[inner]
        return np.flatnonzero(first)

    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(
        scan, "doc_id long, licence string, dice double, matched string")
