"""Token files: tokenized documents as Parquet that can be read selectively.

Documents are tokenized and written in ascending id order. The ids of a document are
one list value. Row groups and pages have a fixed size and carry indexes, the token
column is dictionary or delta encoded, and the columns ``doc_id``, ``n_tokens`` and
``offset`` answer length and position queries without touching any token.

A text is encoded piece by piece: white space and punctuation always end a token here,
so a Python worker sends each distinct word through the tokenizer only once. Null texts are empty and
still get the end id. Repeated ids are kept, ordered by their text. Extra columns
are ignored.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duet.llm.text import LOWER, WHITESPACE, Texts, limit_batches, slices
from duet.session import shared_path

END_ID = 2
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
VOCABULARY_FILE = "word_bpe_49k.json"
CACHED_WORDS = 250_000
"""Distinct words that a Python worker remembers (about 40 bytes each) before it starts afresh."""


# Between neighbouring characters of these kinds the tokenizer always starts a new piece:
# letters a-z, digits, punctuation, apostrophes. Characters beyond ASCII are never cut off.
_KIND = np.full(256, 4, np.uint8)
_KIND[:128] = 2
_KIND[ord("'")] = 3
_KIND[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = 0
_KIND[ord("0"):ord("9") + 1] = 1
_PARTS = np.zeros(25, bool)
for _before, _after in ((0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3), (2, 0), (2, 1), (3, 1)):
    _PARTS[5 * _before + _after] = True

# Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on for the others.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class WordEncoder:
    """Encodes texts piece by piece and remembers the ids of the pieces it has seen.

    Made for tokenizers that ignore case and white space, and that separate letters,
    digits and punctuation before they merge; the result equals encoding whole texts.
    """

    def __init__(self, definition: str, most_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer
        self.tokenizer, self.most_words = Tokenizer.from_str(definition), most_words
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.lengths, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, size = texts.data, int(texts.bounds[-1])
        starts, ends, first = texts.words()
        kinds = _KIND[data[:size]]
        cut = np.zeros(size + 1, bool)
        cut[1:size] = _PARTS[kinds[:-1] * np.uint8(5) + kinds[1:]]
        cut[texts.bounds] = False
        lowered = LOWER[data]
        # Special tokens look like <|name|>: words with such a mark are encoded as they are.
        marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        for word in np.unique(np.searchsorted(starts, marks, side="right") - 1):
            cut[starts[word]:ends[word]] = False
            lowered[starts[word]:ends[word]] = data[starts[word]:ends[word]]
        blank = WHITESPACE[data[:size]]
        cut[:size] &= ~blank
        cut[1:] &= ~blank
        texts.data = lowered
        begin, end = cut.copy(), cut
        begin[starts], end[ends] = True, True
        starts = np.flatnonzero(begin)
        return starts, np.flatnonzero(end), np.searchsorted(starts, texts.bounds)

    def _ids(self, words: list[str]) -> list[list[int]]:
        """Ids of single pieces. A run of Latin letters goes straight to the merge rules, which is several times faster."""
        ids, other = [], []
        for word in words:
            letters = normalize("NFC", word).lower()
            if letters.isalpha() and max(letters) < "\u0250":
                ids.append([t.id for t in self.model.tokenize(letters.encode().decode("latin-1").translate(_BYTE_LETTERS))])
            else:
                other.append(len(ids))
                ids.append([])
        for i in range(0, len(other), 4096):
            for at, e in zip(other[i:i + 4096], self.tokenizer.encode_batch([words[j] for j in other[i:i + 4096]], add_special_tokens=False)):
                ids[at] = e.ids
        return ids

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.keys) + len(keys) > self.most_words:
            self._forget()
        ids = self._ids(words)
        lengths = np.array([len(x) for x in ids], np.int64)
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(lengths) - lengths])
        self.at = np.concatenate([self.at, len(self.lengths) + np.arange(len(keys))])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))])
        self.keys = np.concatenate([self.keys, keys])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.at = self.keys[order], self.at[order]

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.at[at], self.keys[at] == keys

    def encode(self, column: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by ``end_id``, and the bounds of each text in them."""
        texts = Texts.of(column)
        starts, ends, first = self._pieces(texts)
        codes, keys = pd.factorize(texts.hashes(starts, ends))
        _, known = self._places(keys)
        if not known.all():
            seen = np.zeros(len(keys), np.int64)
            seen[codes[::-1]] = np.arange(len(codes))[::-1]
            new = np.flatnonzero(~known) if len(self.keys) + np.count_nonzero(~known) <= self.most_words else np.arange(len(keys))
            self._learn(keys[new], [bytes(texts.data[starts[i]:ends[i]]).decode() for i in seen[new]])
        used = self._places(keys)[0][codes]
        lengths, begins = self.lengths[used], self.first[used]
        pool = self.pool
        if end_id is not None:  # one more piece, the end, after each text
            lengths, begins = np.insert(lengths, first[1:], 1), np.insert(begins, first[1:], len(pool))
            pool = np.append(pool, np.uint32(end_id))
            first = first + np.arange(len(first))
        stops = np.concatenate([[0], np.cumsum(lengths)])
        ids = pool[np.repeat(begins - stops[:-1], lengths) + np.arange(stops[-1])]
        return ids, stops[first]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, id_column: str = "doc_id", text_column: str = "text", end_id: int | None = END_ID,
                      encoding: str = "dictionary", row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Tokenize ``docs`` with the tokenizer JSON ``definition`` and write them to the new folder ``path``.

    ``encoding`` is "dictionary" or "delta". Ids are sorted over all files; ``part``
    numbers the files in that order, and ``offset`` counts the ids before a document in its file.
    """
    limit_batches(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    delta = {"dictionary": False, "delta": True}[encoding]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at = _encoder(definition), 0
        for batch in slices(batches, text_column):
            ids, bounds = encoder.encode(batch.column(text_column), end_id)
            tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(at + bounds[:-1]), pa.array(np.diff(bounds)), tokens],
                                             ["doc_id", "offset", "n_tokens", "tokens"])
            at += int(bounds[-1])

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column, text_column)
    (ordered.mapInArrow(encode, f"doc_id {kind}, offset long, n_tokens long, tokens array<int>").withColumn("part", F.spark_partition_id())
     .write.option("compression", "zstd").option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", str(not delta).lower()).parquet(path))


def read_tokens(spark: SparkSession, path: str, columns: tuple[str, ...] = ("doc_id", "start", "n_tokens", "tokens")) -> DataFrame:
    """Read token files back, only the columns named.

    ``start`` counts the ids of all documents before one, over all files. Filters on
    ``doc_id`` skip the row groups and pages that cannot hold a match.
    """
    rows = spark.read.parquet(path)
    if "start" in columns:
        # One row per file: how many ids the files before it hold.
        bases = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
        bases = bases.select("part", F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
        rows = rows.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("offset"))
    return rows.select(*columns)


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` of each row's ``tokens`` as little-endian 32-bit integers, in place of the tokens."""
    kept = [f for f in tokens.schema if f.name != "tokens"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            flat, bounds = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(sums, pa.int64())], [*(f.name for f in kept), "ids_crc32"])

    return tokens.mapInArrow(check, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", ids_crc32 long")


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files to a new folder below the shared one and read their checksums back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY_FILE), encoding="utf-8") as file:
        definition = file.read()
    path = posixpath.join(shared_path(spark, "tokens"), uuid.uuid4().hex)
    write_token_files(docs, path, definition)
    return token_checksums(read_tokens(spark, path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read from its token file."""
    return tokenized_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
