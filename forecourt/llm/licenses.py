"""Finding license texts and notices in documents.

Templates leave fingerprints: hashes of runs of three words, thinned by
winnowing, in an inverted index.  A document's runs looked up there name the
templates it may hold and the diagonals they lie on.  A banded alignment of
words then says how much of the template is there, and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.alignment import align
from forecourt.llm.words import mix, word_hashes

RUN, WINDOW = 3, 4
#: Letters, digits and everything beyond ASCII make words; the rest separates them.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

#: License notices by SPDX identifier, as their licenses ask for them or as texts commonly put them.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "reserved": ("All rights reserved",),
}


def _words(text: str) -> np.ndarray:
    return word_hashes(text.encode("utf-8", "replace").lower().translate(_PLAIN)).view(np.int64)


def _runs(words: np.ndarray) -> np.ndarray:
    if len(words) < RUN:
        return np.empty(0, np.uint64)
    parts = [words[k : len(words) - RUN + 1 + k].view(np.uint64) for k in range(RUN)]
    return mix(parts[0] + mix(parts[1] + mix(parts[2])))


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash of every window."""
    if len(hashes) <= WINDOW:
        return np.array([np.argmin(hashes)]) if len(hashes) else np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class Scanner:
    """Templates with the inverted index of their fingerprints."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], coverage: float):
        self.coverage = coverage
        self.names = [name for name, texts in templates.items() for _ in texts]
        self.words = [_words(text) for texts in templates.values() for text in texts]
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for which, words in enumerate(self.words):
            runs = _runs(words)
            for at in winnow(runs):
                self.index[int(runs[at])].append((which, int(at)))
        self.marks = np.array(sorted(self.index), np.uint64)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, matched share of its notice, start, end), the best of overlapping finds, by place."""
        words = _words(text or "")
        runs = _runs(words)
        place = np.minimum(np.searchsorted(self.marks, runs), len(self.marks) - 1)
        near = {
            (which, (int(at) - start) // (len(self.words[which]) // 4 + 1))
            for at in np.flatnonzero(self.marks[place] == runs)
            for which, start in self.index[int(runs[at])]
        }
        found = []
        for which, band in near:
            pattern = self.words[which]
            slack = len(pattern) // 4 + 1
            edits, start, end = align(pattern, words, (band - 1) * slack, 3 * slack)
            share = 1 - edits / len(pattern)
            if share >= self.coverage:
                found.append((share, len(pattern), which, start, end))
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        kept: list[tuple[int, int, int, float]] = []
        for share, _, which, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if not any(start < b and a < end for a, b, *_ in kept):
                kept.append((start, end, which, share))
        return [(self.names[which], share, spans[start][0], spans[end - 1][1]) for start, end, which, share in sorted(kept)]


def license_scan(
    docs: DataFrame,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, license, coverage, start, end``: a row for every notice found.

    ``coverage`` is the share of the notice's words that match; those below
    the given one are left out.  Places are characters of the text, end
    exclusive.  Null, empty and unlicensed texts have no row.
    """
    names = ["doc_id", "license", "coverage", "start", "end"]
    types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, coverage)
        for batch in batches:
            rows = [(i, *m) for i, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for m in scanner.scan(t.as_py())]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id long, license string, coverage double, start long, `end` long")
