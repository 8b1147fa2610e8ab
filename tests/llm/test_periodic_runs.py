"""Periodic runs against a search over every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import frame

from duet.llm.periodic_runs import document_runs, find_runs, periodic_runs
from duet.llm.text import mix


def all_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """Begin, end and smallest period of every run, by comparing words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            e = i
            while e + q < len(words) and words[e] == words[e + q]:
                e += 1
            if e - i >= q and e - i + q >= min_length:
                found.setdefault((i, e + q), q)
            i = e + 1
    return sorted((b, e, q) for (b, e), q in found.items())


def searched(texts: list[list[int]], min_length: int) -> list[tuple[int, int, int]]:
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    words = np.array([x for t in texts for x in t], np.uint64)
    salt = np.repeat(mix(np.arange(1, len(texts) + 1, dtype=np.uint64)), np.diff(bounds))
    return [tuple(r) for r in find_runs(mix(words + np.uint64(1 << 32)) ^ salt, bounds, min_length).tolist()]


@pytest.mark.parametrize("min_length", [2, 3, 4, 12])
def test_every_run_is_found(min_length):
    rng = random.Random(min_length)
    texts = []
    for _ in range(400):
        letters, words = rng.choice([1, 2, 2, 3, 50]), []
        while len(words) < rng.randrange(1, 260):
            part = [rng.randrange(letters) for _ in range(rng.randrange(1, rng.choice([4, 20, 90])))]
            if rng.random() < 0.5 and len(part) > 2:  # a period that is itself periodic but for a remainder
                part = (part[:2] * len(part))[:len(part) | 1]
            words += (part * rng.randrange(1, 6))[:rng.randrange(1, 200)]
        texts.append(words)
    texts += [[1, 2] * 60 + [1] + [1, 2] * 60 + [1], [0] * 500, [], [5]]
    begin, expected = 0, []
    for words in texts:
        expected += [(begin + b, begin + e, q) for b, e, q in all_runs(words, min_length)]
        begin += len(words)
    assert searched(texts, min_length) == expected


def test_texts_and_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(40))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "ha " * 20 + "end"), (5, f"{line}\n{line}\x0b{line} tail"), (5, "né " * 12), (6, "x"), (7, "ab " * 200_000)]
    docs = frame(spark, [(i, t, "extra") for i, t in rows], "doc_id long, text string, runs string")
    out = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs(docs).collect()}
    assert out == {(1, ""): [], (2, ""): [], (3, ""): [], (4, "ha end"): [(0, 20, 1)], (5, f"{line} tail"): [(0, 120, 40)], (5, "né"): [(0, 12, 1)],
                   (6, "x"): [], (7, "ab"): [(0, 200_000, 1)]}
    digests = {r.doc_id: r for r in document_runs(docs.where("doc_id in (1, 4)")).collect()}
    assert digests[1].n_runs == 0 and digests[1].start is None and digests[1].exponent_milli is None and len(digests[1].runs_sha256) == 64
    assert (digests[4].start, digests[4].length, digests[4].period, digests[4].exponent_milli) == (0, 20, 1, 20000)
    assert periodic_runs(docs.limit(0)).count() == 0
