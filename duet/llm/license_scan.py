"""License scan: find license notices in documents with MinHash bands over text windows.

Notices are short and documents long, so whole texts cannot be compared. Each
document is covered with overlapping windows as long as the notices looked for, and a
window's minimum under each of 24 hash functions is one band. A window that holds
four fifths of a notice shares at least 0.3 of its shingles with it, so at
least one band agrees with probability 1 - 0.7 ** 24, above 0.9998. Windows that
agree are verified exactly: the notice is found if at least four fifths of its
five-word shingles occur in the window. Notices of two licenses may differ in a word only, such as
the version. So four fifths of the shingles that tell a notice from each similar one of another license
must occur too. A notice that is part of a longer one found at the same place is not reported.

A notice of fewer than five words is one shingle of its own length. It is found
wherever exactly these words stand, and each place counts.

Words are runs of letters and digits in lower case, so punctuation and line breaks
do not matter. Null and empty texts hold no notice. The notices are a
parameter; their tables are a few kilobytes and travel with the task. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duet.llm.text import Texts, mix, runs, slices

# Well-known license notices, as their publishers word them.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL": ["Licensed under the GNU General Public License.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.",
                "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.",
                "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "All-Rights-Reserved": ["All rights reserved."],
}

WORDS = 5
CONTAINED = 0.8
SIMILAR = 0.5
"""Notices are similar if at most this share of one's shingles is missing in the other."""

BANDS = 24
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words end to end, and the first word of each text."""
    texts = Texts.of(column).lowered()
    starts, ends, first = texts.spans(_LETTER[texts.data])
    return texts.hashes(starts, ends), first


def _shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles end to end, their first word's number, and the first shingle of each text."""
    hashes, whole = runs(words, first, WORDS)
    at = np.flatnonzero(whole)
    return hashes[at], at - np.repeat(first[:-1], np.diff(first))[at], np.searchsorted(at, first)


class NoticeIndex:
    """Band tables of the notices, grouped by window length."""

    def __init__(self, notices: Mapping[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        words, bounds = _words(pa.array([t for texts in notices.values() for t in texts], pa.string()))
        hashes, _, first = _shingles(words, bounds)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        # What tells a notice from similar ones of other licenses, and the longer notices that it is part of.
        others = [[j for j, name in enumerate(self.names) if name != self.names[i]] for i in range(len(self.names))]
        self.telling = [[rest for j in others[i] if 0 < len(rest := np.setdiff1d(own, self.sets[j])) <= SIMILAR * len(own)] for i, own in enumerate(self.sets)]
        self.longer = [{j for j in others[i] if len(own) and not len(np.setdiff1d(own, self.sets[j]))} for i, own in enumerate(self.sets)]
        self.groups: dict[int, list[int]] = {}
        for i, shingles in enumerate(self.sets):
            if len(shingles):
                self.groups.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(i)
        # Notices too short for a shingle, by their number of words: the hash of all their words, and their number.
        self.short: dict[int, list[tuple[np.uint64, int]]] = {}
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if 0 < b - a < WORDS:
                self.short.setdefault(int(b - a), []).append((runs(words[a:b], np.array([0, b - a]), int(b - a))[0][0], i))
        # For each window length and band: which leading 16 bits of a minimum any notice has.
        self.tables = {}
        for length, members in self.groups.items():
            table = self.tables[length] = np.zeros((BANDS, 1 << 16), bool)
            for i in members:
                table[np.arange(BANDS), ((self.sets[i][:, None] * _FACTORS).min(axis=0) >> np.uint64(48)).astype(np.int64)] = True

    def _windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, int, int]:
        """Windows of which some band agrees with a notice, the step between windows and their size."""
        step = max(1, length // 4)
        size = length + step if length > 1 else 1
        per = size // step
        pad = -len(hashes) % step
        found = np.zeros((len(hashes) + pad) // step, bool)
        for band in range(BANDS if length > 1 else 1):
            values = np.concatenate([hashes * _FACTORS[band], np.full(pad, ~np.uint64(0))])
            blocks = values.reshape(-1, step).min(axis=1) if step > 1 else values
            least = blocks.copy()
            for i in range(1, per):
                np.minimum(least[:-i], blocks[i:], out=least[:-i])
            found |= self.tables[length][band][(least >> np.uint64(48)).astype(np.int32)]
        return np.flatnonzero(found) * step, step, size

    def scan(self, column: pa.Array) -> list[list[tuple[int, str]]]:
        """Per text: first word and name of each notice found, in order."""
        all_words, bounds = _words(column)
        hashes, words, first = _shingles(all_words, bounds)
        found: list[set[tuple[int, int]]] = [set() for _ in range(len(column))]
        for length, members in self.groups.items() if len(hashes) else ():
            starts, _, size = self._windows(hashes, length)
            for start in starts:
                # A window may run over the end of a text: each text in it is looked at by itself.
                text = int(np.searchsorted(first, start, side="right")) - 1
                while text < len(found) and first[text] < start + size:
                    a, b = max(start, first[text]), min(start + size, first[text + 1])
                    for i in members if b > a else ():
                        inside = np.isin(hashes[a:b], self.sets[i])
                        shared = np.unique(hashes[a:b][inside])
                        if len(shared) >= CONTAINED * len(self.sets[i]) and all(np.isin(t, shared).sum() >= CONTAINED * len(t) for t in self.telling[i]):
                            found[text].add((int(words[a + np.argmax(inside)]), i))
                    text += 1
        exact = self._exact(all_words, bounds)
        return [sorted({*self._merged(self._whole(x)), *exact.get(text, ())}) for text, x in enumerate(found)]

    def _whole(self, found: set[tuple[int, int]]) -> list[tuple[int, str]]:
        """First word and name of each notice that is not part of a longer one around it."""
        part = lambda word, i: any(j in self.longer[i] and -WORDS <= word - at <= len(self.sets[j]) + WORDS for at, j in found)
        return sorted((word, self.names[i]) for word, i in found if not (self.longer[i] and part(word, i)))

    def _exact(self, words: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, str]]]:
        """First word and name of each short notice, by text."""
        found: dict[int, list[tuple[int, str]]] = {}
        for length, members in self.short.items():
            hashes, whole = runs(words, bounds, length)
            for value, i in members:
                for at in np.flatnonzero((hashes == value) & whole):
                    text = int(np.searchsorted(bounds, at, side="right")) - 1
                    found.setdefault(text, []).append((int(at - bounds[text]), self.names[i]))
        return found

    @staticmethod
    def _merged(found: list[tuple[int, str]]) -> list[tuple[int, str]]:
        """Neighbouring windows report one notice at slightly different words; the first stays."""
        out, last = [], {}
        for word, name in found:
            if name not in last or word - last[name] > WORDS:
                out.append((word, name))
            last[name] = word
        return out


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: the distinct licenses found, sorted, and each notice as ``license:word``, by position."""
    kind = docs.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in slices(batches, text_column):
            found = index.scan(batch.column(text_column))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array([len(x) for x in found], pa.int64()), pa.array([sorted({n for _, n in x}) for x in found], pa.list_(pa.string())),
                 pa.array([[f"{n}:{w}" for w, n in x] for x in found], pa.list_(pa.string()))], [id_column, "n_notices", "licenses", "notices"])

    return docs.select(id_column, text_column).mapInArrow(scan, f"{id_column} {kind}, n_notices long, licenses array<string>, notices array<string>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document of a data folder."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
