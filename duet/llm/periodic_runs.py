"""Periodic runs: stretches in which a text repeats the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends, at least ``max(min_length, 2 q)`` words long.
Every run is found, whatever its period:

- Periods below twice ``min_length`` are scanned directly: each word is compared with the
  one ``q`` further on.
- Longer periods are searched at scales that double. At each scale the smallest hash of
  ``k`` words is picked in every window that fits into one period. Inside a run the same
  hashes are picked again one period later, so equal ones at such a distance
  seed a run, which is then extended word by word.
- ``k`` words that themselves have a period of ``k / 2`` or less are passed over, since they
  would pair with all their neighbours. A run whose whole period consists of such words
  begins in one run of that shorter period and ends in the next, and is read off these two.

Null and empty texts have no runs and collapse to an empty text. Rows with equal ids are
separate texts. Other columns of the table are ignored, whatever their names. A text of
any length is handled whole, by one task, in memory proportional to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.llm import text
from duet.llm.text import Texts, mix, slices

MIN_LENGTH = 12
SLICE_TEXT = 1 << 20

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Runs:
    """Runs found so far. A stretch that has several periods keeps the smallest."""

    def __init__(self, min_length: int):
        self.min_length, self.period = min_length, {}

    def add(self, begin: int, end: int, period: int) -> None:
        if end - begin >= max(self.min_length, 2 * period) and period < self.period.get((begin, end), period + 1):
            self.period[begin, end] = period

    def rows(self) -> np.ndarray:
        """Begin, end and period of each run, in this order."""
        return np.array(sorted((b, e, p) for (b, e), p in self.period.items()), np.int64).reshape(-1, 3)


def _of_neighbours(values: np.ndarray, width: int, pick: np.ufunc, beyond: np.uint64) -> np.ndarray:
    """``pick`` (minimum or maximum) of every value and the ``width - 1`` after it."""
    size = len(values)
    blocks = np.full((-(-size // width) + 1, width), beyond)
    blocks.reshape(-1)[:size] = values
    ahead = pick.accumulate(blocks, axis=1).reshape(-1)[width - 1:width - 1 + size]
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)[:size]
    return pick(ahead, behind)


def _agreeing(words: np.ndarray, a: int, b: int, back: bool = False) -> int:
    """How many words from places ``a < b`` on are equal pair by pair; ``back`` counts those before these places."""
    done, size, room = 0, 64, a if back else len(words) - b
    while done < room:
        take = min(size, room - done)
        if back:
            same = (words[a - done - take:a - done] == words[b - done - take:b - done])[::-1]
        else:
            same = words[a + done:a + done + take] == words[b + done:b + done + take]
        if not same.all():
            return done + int(np.argmin(same))
        done, size = done + take, 2 * size
    return done


def _seeds(grams: np.ndarray, place: np.ndarray, usable: np.ndarray, k: int) -> np.ndarray:
    """Distance and place of equal picked hashes of ``k`` words that lie 2k to 4k words apart, in this order."""
    hashes = np.where(usable, grams, _NONE)
    least = _of_neighbours(hashes, k + 1, np.minimum, _NONE)
    # A hash is picked if it is the smallest of any window that holds it.
    most = _of_neighbours(np.concatenate([np.zeros(k, np.uint64), least]), k + 1, np.maximum, np.uint64(0))[:len(hashes)]
    picked = np.flatnonzero(usable & (most == hashes))
    picked = picked[np.argsort(hashes[picked], kind="stable")]
    found = [np.zeros((0, 2), np.int64)]
    for ahead in range(1, 8):  # usable equal hashes are more than k / 2 apart, so at most seven follow within 4k
        same = hashes[picked[:-ahead]] == hashes[picked[ahead:]]
        if not same.any():
            break
        first, second = place[picked[:-ahead][same]], place[picked[ahead:][same]]
        apart = second - first
        fits = (apart >= 2 * k) & (apart < 4 * k)
        found.append(np.stack([apart[fits], first[fits]], axis=1))
    seeds = np.concatenate(found)
    return seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]


def _across_breaks(words: np.ndarray, runs: _Runs, k: int) -> None:
    """Add the runs of periods from 2k to 4k that consist of two neighbouring runs of one period of k / 2 or less."""
    short = runs.rows()
    short = short[(2 * short[:, 2] <= k) & (short[:, 1] - short[:, 0] >= 2 * k)]
    for period in np.unique(short[:, 2]).tolist():
        own = short[short[:, 2] == period].tolist()
        for (b1, e1, _), (b2, e2, _) in zip(own[:-1], own[1:]):
            if b2 > e1 or e1 + period > e2:
                continue
            top = min(e1 - b1, e2 - b2, 4 * k - 1)
            # One shift within each period lays the first run on the second.
            for shift in range(2 * k, min(2 * k + period, top + 1)):
                if (words[e1 - shift:e1 - shift + period] == words[e1:e1 + period]).all():
                    for q in range(shift, top + 1, period):
                        begin, end = max(b1, b2 - q), min(e1, e2 - q) + q
                        runs.add(begin - _agreeing(words, begin, begin + q, back=True), end + _agreeing(words, end - q, end), q)


def find_runs(words: np.ndarray, bounds: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs in the word hashes of texts laid end to end: begin, end and period, in order.

    Equal words of one text have equal hashes; words of different texts never do, so that no
    run crosses from one text into the next. ``bounds`` has each text's first word, and the end.
    """
    runs, sizes = _Runs(min_length), np.diff(bounds)
    longest = int(sizes.max(initial=0))
    for q in range(1, min(2 * min_length - 1, longest // 2) + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words[:-q] == words[q:], [False]])))
        begin, end = edges[::2], edges[1::2]
        long = end - begin >= max(min_length - q, q)
        for b, e in zip(begin[long].tolist(), end[long].tolist()):
            runs.add(b, e + q, q)
    k, place, sizes_here = min_length, np.arange(len(words)), np.repeat(sizes, sizes)
    if longest >= 4 * k:
        grams, _ = text.runs(words, bounds, k)
    while longest >= 4 * k:
        kept = sizes_here >= 4 * k  # shorter texts have no room for two periods
        grams, place, sizes_here = grams[kept], place[kept], sizes_here[kept]
        known = runs.rows()
        known = known[(2 * known[:, 2] <= k) & (known[:, 1] - known[:, 0] >= k)]
        repetitive = np.zeros(len(words) + 1, np.int32)
        np.add.at(repetitive, known[:, 0], 1)
        np.add.at(repetitive, known[:, 1] - k + 1, -1)
        before, covered = 0, -1
        for apart, first in _seeds(grams, place, np.cumsum(repetitive)[place] == 0, k).tolist():
            if apart == before and first < covered:
                continue  # inside the stretch just extended
            on, back = _agreeing(words, first, first + apart), _agreeing(words, first, first + apart, back=True)
            runs.add(first - back, first + apart + on, apart)
            before, covered = apart, first + on
        _across_breaks(words, runs, k)
        following = np.full(len(grams), _NONE)
        following[:-k] = grams[k:]
        grams, k = mix(grams * _LEFT ^ following * _RIGHT), 2 * k
    return runs.rows()


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    ``runs`` has the first word's number, the length and the period of each run, ordered by
    start and period. ``collapsed`` has all words, joined by single spaces, but for those that
    a run contains after its first period.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, SLICE_TEXT):
            texts = Texts.of(batch.column(text_column))
            starts, ends, bounds = texts.words()
            own = mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64))  # tells the texts of a slice apart
            found = find_runs(texts.hashes(starts, ends) ^ np.repeat(own, np.diff(bounds)), bounds, min_length)
            first = np.searchsorted(found[:, 0], bounds)
            collapsed = []
            for i, (a, b) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:])):
                words = texts.data[a:b].tobytes().split()
                for begin, end, period in found[first[i]:first[i + 1]].tolist():
                    words[begin + period - bounds[i]:end - bounds[i]] = [None] * (end - begin - period)
                collapsed.append(b" ".join(w for w in words if w is not None) if first[i] < first[i + 1] else b" ".join(words))
            starts_within = found[:, 0] - bounds[np.searchsorted(bounds, found[:, 0], side="right") - 1]
            fields = [pa.array(x) for x in (starts_within, found[:, 1] - found[:, 0], found[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(fields, fields=list(run_type)))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(id_column, text_column).mapInArrow(search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def document_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, per document.

    Of runs that tie for the longest, the first counts, then the one of the shortest period.
    """
    rows = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return rows.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
