"""Vectorised text primitives over Arrow string columns.

Texts are handled as one flat UTF-8 byte array with document bounds, so words,
lines and shingles of thousands of documents are found and hashed by a handful
of NumPy passes instead of a Python loop. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
"""Text handled at once inside a task; bounds the working memory of every operator here."""

BATCH_BYTES = 4 << 20
"""Rows that Spark hands to a Python worker at once; both sides hold such a batch more than once."""

LONG_SPAN = 4096
"""Spans of more bytes are hashed one by one instead of eight bytes a pass."""

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Texts:
    """Texts laid end to end: ``data`` ends with eight bytes of padding, ``bounds`` has one entry more than there are texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        size = int(offsets[-1] - offsets[0])
        data = np.zeros(size + 8, np.uint8)
        if size:
            data[:size] = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        return cls(data, offsets - offsets[0])

    def lowered(self) -> "Texts":
        """The same texts with A-Z in lower case; other letters stay."""
        return Texts(LOWER[self.data], self.bounds)

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are set in ``mask``."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``inside``, and the first run of each text; runs never cross texts."""
        size = int(self.bounds[-1])
        if not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self.bounds), np.int64)
        before, after = np.zeros(size, bool), np.zeros(size, bool)
        before[1:], after[:-1] = inside[:size - 1], inside[1:size]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < size)]
        before[edges], after[edges - 1] = False, False
        starts = np.flatnonzero(inside[:size] & ~before)
        ends = np.flatnonzero(inside[:size] & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of anything but ASCII white space."""
        return self.spans(~WHITESPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes wherever they lie."""
        words = np.ndarray(shape=(max(len(self.data) - 7, 0),), dtype="<u8", buffer=self.data, strides=(1,))
        sizes = ends - starts
        out = mix((words[starts] & _MASKS[np.minimum(sizes, 8)]) ^ (sizes.astype(np.uint64) * _ODD[0])) if len(starts) else np.zeros(0, np.uint64)
        left = np.flatnonzero((sizes > 8) & (sizes <= LONG_SPAN))
        done = 8
        while len(left):
            part = words[starts[left] + done] & _MASKS[np.minimum(sizes[left] - done, 8)]
            out[left] = mix(out[left] * _ODD[1] ^ part)
            done += 8
            left = left[sizes[left] > done]
        for i in np.flatnonzero(sizes > LONG_SPAN):
            out[i] = int.from_bytes(hashlib.blake2b(self.data[starts[i]:ends[i]], digest_size=8).digest(), "little")
        return out


def runs(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``k`` consecutive words, and say which of these runs stay inside one text.

    ``first`` has the first word of each text. The result has one entry per word: the run that starts there.
    """
    size = len(hashes)
    out = np.zeros(size, np.uint64)
    for i in range(min(k, size)):
        out[:size - i] += hashes[i:] * _ODD[i % len(_ODD)] + np.uint64(i)
        if i % len(_ODD) == len(_ODD) - 1:
            out = mix(out)
    lengths = np.diff(first)
    left = np.repeat(first[1:], lengths) - np.arange(size)
    return mix(out), left >= k


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the size of Arrow batches to ``BATCH_BYTES``, unless it is lower already."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(spark.conf.get(limit).rstrip("bB")) <= BATCH_BYTES:
        spark.conf.set(limit, str(BATCH_BYTES))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each has at most ``most`` bytes of text, or a single row.

    After each batch the memory that its slices needed goes back to the system: Python workers live on
    between tasks, and would otherwise keep the most that any of them ever took.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            base = int(sizes[at - 1]) if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, base + most, side="right")))
            yield batch.slice(at, end - at)
            at = end
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
