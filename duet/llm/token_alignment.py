"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

Both tokenizers encode each text (after one space, which the second adds by itself). Byte
offsets where tokens of both end cut the text into groups; inside a group every token of one
is linked with every token of the other. Corpus-wide, the links say which token ids
of the two vocabularies correspond.

Neither tokenizer has a token that reaches over a single space before a visible character, so
texts are encoded word by word and each distinct word of a task only once. A text of more than
``RANGE_BYTES`` is aligned in several tasks, one per byte range: a token belongs to the range it
ends in. A range yields a fragment: an open head, whose group began in an earlier range, closed
groups, and an open tail. Putting neighbouring fragments together is associative, and only their
open ends matter for it, so the fragments of a text are joined in a tree.

Null and empty texts have no tokens, nor have texts that either tokenizer alters, so that its
tokens don't spell the text. Rows with equal ids are separate texts. Other columns are ignored,
whatever their names.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from duet.llm.text import Texts, limit_batches, slices
from duet.session import materialize, shared_path

FIRST_VOCABULARY, SECOND_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
RANGE_BYTES = 64 << 10
BLOCK_BYTES = 4 << 20
CACHED_WORDS = 400_000
"""Distinct words that a task remembers before it starts afresh."""
FAN_IN = 16
"""Fragments joined by one task at each level of the tree."""

# What may follow a space where a text is cut: visible ASCII, or a character whose first byte begins no kind of white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False

Group = tuple[tuple[int, ...], tuple[int, ...]]


def _cuts(texts: Texts) -> np.ndarray:
    """Where words begin: at each single space before a visible character, and at each text's start."""
    data, size = texts.data, int(texts.bounds[-1])
    cut = np.zeros(size, bool)
    cut[1:] = (data[1:size] == 0x20) & (data[:size - 1] != 0x20) & _VISIBLE[data[2:size + 1]]
    cut[texts.bounds[:-1]] = True  # no text is empty, since each begins with a space
    return np.flatnonzero(cut)


def _numbered(ends: tuple[np.ndarray, np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The group of each token on both sides, counted from 0, and the offsets that close the groups."""
    closing = np.intersect1d(*ends, assume_unique=True)
    return [np.searchsorted(closing, e) for e in ends], closing


class TokenizerPair:
    """Encodes words with a byte-level tokenizer (JSON) and a sentencepiece model."""

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.first, self.second = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
        self.first.encode_special_tokens = True  # their strings are ordinary text here
        # Byte-level vocabularies write a byte as itself where that is printable, and as a letter from U+0100 on elsewhere.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
        model, names = self.second, [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        self.spelling = ([bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names],
                         [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())])
        self.lengths = [np.array([len(x) for x in side]) for side in self.spelling]

    def encode(self, words: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of both sides, the offset in the joined words where each token ends, tokens per word, and which words the tokens spell.

        A word that either side alters has no tokens.
        """
        texts = [w.decode() for w in words]
        # Without offsets, and some thousand words at once, the library needs little time and memory.
        firsts = (self.first.encode_batch_fast(texts[i:i + 8192], add_special_tokens=False) for i in range(0, len(texts), 8192))
        both = [e.ids for part in firsts for e in part], self.second.encode([t[1:] for t in texts], num_threads=1)
        spelled = np.ones(len(words), bool)
        for ids, spelling in zip(both, self.spelling):
            spelled &= [b"".join([spelling[i] for i in own]) == word for own, word in zip(ids, words)]
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes) - sizes
        out_ids, out_ends, counts = [], [], []
        for ids, lengths in zip(both, self.lengths):
            many = np.fromiter(map(len, ids), np.int64, len(ids)) * spelled
            flat = np.fromiter(chain.from_iterable(own for own, ok in zip(ids, spelled) if ok), np.int64, int(many.sum()))
            ends, first = np.cumsum(lengths[flat]), np.cumsum(many) - many
            before = np.concatenate([[0], ends])[first]  # bytes of the tokens of all words before
            out_ids.append(flat)
            out_ends.append(ends + np.repeat(starts - before, many))
            counts.append(many)
        return out_ids, out_ends, counts, spelled


class WordAlignments:
    """Alignments of the distinct words seen so far: sums, links and groups as text, by the words' hashes."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        # What stands for a token in the text of its groups: with the mark that follows inside a side, and at its end.
        self.names = [[np.array([f"{i}{mark}" for i in range(len(side))], object) for mark in marks] for side, marks in zip(pair.spelling, (",|", ",;"))]
        self._forget()

    def _forget(self) -> None:
        self.known, self.written = {}, []
        self.sums, self.spelled, self.links = np.zeros((0, 4), np.int64), np.zeros(0, bool), np.zeros(0, np.int64)

    def _learn(self, keys: list[int], words: list[bytes]) -> None:
        ids, ends, counts, spelled = self.pair.encode(words)
        groups, closing = _numbered(ends)
        sizes = [np.bincount(g, minlength=len(closing)) for g in groups]
        partners = sizes[1][groups[0]]
        at = np.repeat((np.cumsum(sizes[1]) - sizes[1])[groups[0]] - (np.cumsum(partners) - partners), partners) + np.arange(partners.sum())
        links = np.repeat(ids[0], partners) << 32 | ids[1][at]
        word_ends = np.cumsum([len(w) for w in words])
        closed = np.searchsorted(closing, word_ends, side="right")
        linked = np.concatenate([[0], np.cumsum(sizes[0] * sizes[1])])[closed]
        parts = np.concatenate([np.where(np.append(g[1:] != g[:-1], True)[:len(g)], last[i], inner[i]) for i, g, (inner, last) in zip(ids, groups, self.names)])
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        parts, stops = parts[order].tolist(), np.cumsum(counts[0] + counts[1]).tolist()
        self.known.update(zip(keys, range(len(self.written), len(self.written) + len(keys))))
        self.written += ["".join(parts[a:b]) for a, b in zip([0, *stops], stops)]
        self.sums = np.concatenate([self.sums, np.stack([*counts, np.diff(closed, prepend=0), np.diff(linked, prepend=0)], axis=1)])
        self.spelled, self.links = np.concatenate([self.spelled, spelled]), np.concatenate([self.links, links])

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of ``texts`` begin, and the row of each word in the alignments."""
        starts = _cuts(texts)
        ends = np.append(starts[1:], texts.bounds[-1])
        codes, keys = pd.factorize(texts.hashes(starts, ends))
        keys = keys.tolist()
        if len(self.known) > CACHED_WORDS:
            self._forget()
        if new := [i for i, key in enumerate(keys) if key not in self.known]:
            place = np.zeros(len(keys), np.int64)
            place[codes[::-1]] = np.arange(len(codes))[::-1]
            self._learn([keys[i] for i in new], [texts.data[starts[p]:ends[p]].tobytes() for p in place[new]])
        return starts, np.array([self.known[key] for key in keys], np.int64)[codes]


def _pairs(groups: Iterable[Group]) -> list[int]:
    """All links of the groups, each as the first id times 2^32 plus the second."""
    return [a << 32 | b for left, right in groups for a in left for b in right]


def _written(groups: Iterable[Group]) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def _spaced(column: pa.Array) -> Texts:
    """The texts, each after one space."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return Texts.of(pc.binary_join_element_wise(space, pc.fill_null(column.cast(pa.large_string()), ""), nothing))


_SUMS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = ", ".join(f"{c} long" for c in _SUMS) + ", groups_sha256 string, pairs array<long>, times array<int>, block long, block_pairs array<long>, block_docs array<int>"


def _short_texts(words: WordAlignments, ids: pa.Array, column: pa.Array, block: int) -> pa.RecordBatch:
    """Sums, digest and distinct links of each text. The first row also has the links of the whole block and how many texts hold each."""
    texts = _spaced(column)
    starts, found = words.find(texts)
    first = np.searchsorted(starts, texts.bounds)
    usable = (np.diff(texts.bounds) > 1) & np.logical_and.reduceat(words.spelled[found], first[:-1])
    own = np.repeat(np.arange(len(usable)), np.diff(first))
    sums = np.where(usable[:, None], np.add.reduceat(words.sums[found], first[:-1]), 0)
    digests = [hashlib.sha256("".join([words.written[w] for w in found[a:b].tolist()])[:-1].encode()).hexdigest() if ok else "" for ok, a, b in zip(usable, first[:-1], first[1:])]
    # The links of all words as numbers of the block's distinct links. Sorting texts and links together counts them.
    distinct_words, found = np.unique(found[usable[own]], return_inverse=True)
    own, many = own[usable[own]], words.sums[distinct_words, 3]
    inside = lambda sizes: np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = np.cumsum(words.sums[:, 3]) - words.sums[:, 3]
    distinct, numbers = np.unique(words.links[np.repeat(before[distinct_words], many) + inside(many)], return_inverse=True)
    linked = numbers[np.repeat((np.cumsum(many) - many)[found], many[found]) + inside(many[found])]
    held, times = np.unique(np.repeat(own, many[found]) * max(len(distinct), 1) + linked, return_counts=True)
    text, link = np.divmod(held, max(len(distinct), 1))
    bounds = pa.array(np.searchsorted(text, np.arange(len(usable) + 1)).astype(np.int32))
    return _rows(ids, list(sums.T), digests, pa.ListArray.from_arrays(bounds, pa.array(distinct[link])), pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
                 block, distinct, np.bincount(link, minlength=len(distinct)))


def _rows(ids: pa.Array, sums: list, digests: list[str], pairs: pa.Array, times: pa.Array, block: int, block_pairs: np.ndarray, block_docs: np.ndarray) -> pa.RecordBatch:
    rest, used = [None] * (len(ids) - 1), block_docs > 0
    return pa.RecordBatch.from_arrays(
        [ids, *(pa.array(s, pa.int64()) for s in sums), pa.array(digests, pa.string()), pairs, times, pa.array([block] * len(ids), pa.int64()),
         pa.array([block_pairs[used], *rest], pa.list_(pa.int64())), pa.array([block_docs[used].astype(np.int32), *rest], pa.list_(pa.int32()))],
        ["doc_id", *_SUMS, "groups_sha256", "pairs", "times", "block", "block_pairs", "block_docs"])


@dataclass
class Fragment:
    """A part of a text: its first group, the range that closes it, and the tokens after the last closed group.

    If no group is closed (-1), all tokens are ``head``. ``joints`` are groups that began in one
    range and were closed by another.
    """
    head: Group
    closed: int
    tail: Group
    joints: list[tuple[int, Group]]

    def then(self, after: "Fragment") -> "Fragment":
        """This fragment followed by the next one."""
        join = lambda x, y: (x[0] + y[0], x[1] + y[1])
        joints = self.joints + after.joints
        if self.closed < 0:
            return Fragment(join(self.head, after.head), after.closed, after.tail, joints)
        if after.closed < 0:
            return Fragment(self.head, self.closed, join(self.tail, after.head), joints)
        return Fragment(self.head, self.closed, after.tail, sorted([*joints, (after.closed, join(self.tail, after.head))]))


def _ranges(data: Texts, size: int) -> list[tuple[int, int, int, int]]:
    """Byte ranges of one text, each with the words that reach into it: begin of the words, of the range, end of the range, of the words."""
    cuts = np.append(_cuts(data), data.bounds[-1])
    total, marks, last = int(data.bounds[-1]), [0], -1
    for mark in range(size, total, size):
        word = int(np.searchsorted(cuts, mark, side="right"))
        if word != last:  # a word of several ranges' length is cut once at most
            marks.append(mark)
            last = word
    marks.append(total)
    return [(int(cuts[np.searchsorted(cuts, a, side="right") - 1]), a, b, int(cuts[np.searchsorted(cuts, b)])) for a, b in zip(marks[:-1], marks[1:])]


def _long_texts(docs: DataFrame, vocabularies: tuple[str, bytes], kind: str, range_bytes: int) -> DataFrame:
    """Alignment of texts longer than a range: ranges are aligned apart, and their fragments joined in a tree."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            for i in range(batch.num_rows):
                data = _spaced(batch.column("text").slice(i, 1))
                for place, (a, begin, end, b) in enumerate(_ranges(data, range_bytes)):
                    yield pa.RecordBatch.from_arrays([batch.column("key").slice(i, 1), batch.column("doc_id").slice(i, 1), pa.array([place]), pa.array([begin - a]), pa.array([end - a]),
                                                      pa.array([data.data[a:b].tobytes()])], ["key", "doc_id", "place", "skip", "stop", "part"])

    group = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])
    group_type = "struct<a:array<int>,b:array<int>>"
    as_row = lambda g: {"a": g[0], "b": g[1]}
    as_group = lambda r: (tuple(r["a"]), tuple(r["b"]))
    schema = pa.schema([("key", pa.int64()), ("place", pa.int64()), ("head", group), ("closed", pa.int64()), ("tail", group), ("joints", pa.list_(pa.struct([("place", pa.int64()), ("group", group)])))])
    columns = f"key long, place long, head {group_type}, closed long, tail {group_type}, joints array<struct<place:long,group:{group_type}>>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*vocabularies)
        for row in (row for batch in batches for row in batch.to_pylist()):
            part = row["part"]
            texts = Texts(np.frombuffer(part + bytes(8), np.uint8), np.array([0, len(part)]))
            starts = _cuts(texts)
            ids, ends, _, spelled = pair.encode([part[a:b] for a, b in zip(starts, [*starts[1:], len(part)])])
            inside = [(row["skip"] < e) & (e <= row["stop"]) for e in ends]
            numbers, closing = _numbered([e[i] for e, i in zip(ends, inside)])
            # The groups of both sides, and last the tokens that no offset closes.
            sides = [np.split(i[kept], np.searchsorted(n, np.arange(1, len(closing) + 1))) for i, kept, n in zip(ids, inside, numbers)]
            *closed, tail = [(a.tolist(), b.tolist()) for a, b in zip(*sides)]
            head, groups = (closed[0], closed[1:]) if closed else (tail, [])
            yield pa.RecordBatch.from_pylist([{"key": row["key"], "doc_id": row["doc_id"], "place": row["place"], "spelled": bool(spelled.all()), "groups": [as_row(g) for g in groups],
                                               "head": as_row(head), "closed": row["place"] if closed else -1, "tail": as_row(tail if closed else ((), ())), "joints": []}],
                                             pa.schema([("key", pa.int64()), ("doc_id", ids_type), ("place", pa.int64()), ("spelled", pa.bool_()), ("groups", pa.list_(group)), *list(schema)[2:]]))

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["place"])
        whole = reduce(Fragment.then, (Fragment(as_group(r["head"]), r["closed"], as_group(r["tail"]), [(j["place"], as_group(j["group"])) for j in r["joints"]]) for r in rows))
        return pa.Table.from_pylist([{"key": rows[0]["key"], "place": rows[0]["place"], "head": as_row(whole.head), "closed": whole.closed, "tail": as_row(whole.tail),
                                      "joints": [{"place": p, "group": as_row(g)} for p, g in whole.joints]}], schema)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up each text from its groups, which come in order."""
        def row() -> pa.RecordBatch:
            links = np.array(sorted(pairs) if spelled else [], np.int64)
            times = np.array([pairs[x] for x in links.tolist()], np.int32)
            return _rows(pa.array([doc], ids_type), [[s if spelled else 0] for s in (*sums, int(times.sum()))], [digest.hexdigest() if spelled else ""], pa.array([links], pa.list_(pa.int64())),
                         pa.array([times], pa.list_(pa.int32())), -1 - key, links, np.ones(len(links), np.int64))

        key = None
        for r in (r for batch in batches for r in batch.to_pylist()):
            if r["key"] != key:
                if key is not None:
                    yield row()
                key, doc, digest, pairs, sums, spelled = r["key"], r["doc_id"], hashlib.sha256(), Counter(), [0, 0, 0], True
            spelled &= r["spelled"]
            if groups := [as_group(g) for g in r["groups"]]:
                digest.update((";" * (sums[2] > 0) + _written(groups)).encode())
                pairs.update(_pairs(groups))
                sums = [sums[0] + sum(len(a) for a, _ in groups), sums[1] + sum(len(b) for _, b in groups), sums[2] + len(groups)]
        if key is not None:
            yield row()

    ids_type = to_arrow_type(docs.schema["doc_id"].dataType)
    # The keys number the rows; they are written down before anything depends on them.
    parts = materialize(docs.withColumn("key", F.monotonically_increasing_id()).mapInArrow(cut, f"key long, doc_id {kind}, place long, skip long, stop long, part binary"))
    found = materialize(parts.repartition("key", "place").mapInArrow(align, f"key long, doc_id {kind}, place long, spelled boolean, groups array<{group_type}>, " + columns.split(", ", 2)[2]))
    joined, width, most = found.select(*schema.names), 1, found.agg(F.max("place")).first()[0] or 0
    while True:  # each level joins up to FAN_IN neighbours, until one fragment is left of each text
        width *= FAN_IN
        joined = joined.groupBy("key", F.floor(F.col("place") / width)).applyInArrow(join, columns)
        if width > most:
            break
    ends = joined.join(found.groupBy("key").agg(F.first("doc_id").alias("doc_id")), "key")
    at = lambda place, group: F.struct(F.lit(place).cast("double").alias("order") if isinstance(place, float) else place.alias("order"), group.alias("group"))
    between = ends.select("key", "doc_id", F.inline(F.concat(
        F.array(at(-1.0, F.col("head")), at(float("inf"), F.col("tail"))), F.transform("joints", lambda j: at(j.place - 0.5, j.group)))))
    between = between.where("size(group.a) + size(group.b) > 0").select("key", "doc_id", "order", F.lit(True).alias("spelled"), F.array("group").alias("groups"))
    ordered = found.select("key", "doc_id", F.col("place").cast("double").alias("order"), "spelled", "groups").unionByName(between)
    return ordered.repartition("key").sortWithinPartitions("key", "order").mapInArrow(total, f"doc_id {kind}, {_ALIGNED}")


def aligned_texts(docs: DataFrame, vocabularies: tuple[str, bytes], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Token, group and link counts of each text, a digest of its groups, and its distinct links with how often each occurs.

    ``docs`` has ``doc_id`` and ``text``. Texts are aligned in blocks; the first row of a block has the links found in it.
    """
    limit_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = WordAlignments(TokenizerPair(*vocabularies)), TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", BLOCK_BYTES):
            yield _short_texts(words, batch.column("doc_id"), batch.column("text"), block)
            block += 1

    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.octet_length("text"), F.lit(0)) >= range_bytes
    return docs.where(~long).mapInArrow(align, f"doc_id {kind}, {_ALIGNED}").unionByName(_long_texts(docs.where(long), vocabularies, kind, range_bytes))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many texts hold each link, and whether no other link of its first token stands in more."""
    found = aligned.where("block_pairs is not null").select(F.explode(F.arrays_zip("block_pairs", "block_docs")).alias("x"))
    counts = found.groupBy(F.col("x.block_pairs").alias("pair")).agg(F.sum("x.block_docs").alias("texts"))
    # A token has at most as many partners as the other vocabulary has tokens.
    return counts.withColumn("best", F.col("texts") == F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32))))


def weighed_texts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each text the sum of its links' counts and how many of its links are the best of their first token.

    Each block of texts gets the counts of the links that it holds, once.
    """
    kept = ["doc_id", *_SUMS, "groups_sha256"]
    needed = aligned.where("block_pairs is not null").select(F.col("block").alias("known_block"), F.explode("block_pairs").alias("pair")).join(counts, "pair")

    def weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pairs, counted, best = (known[c].to_numpy()[order] for c in ("pair", "texts", "best"))
        links, times = texts["pairs"].combine_chunks(), texts["times"].combine_chunks()
        own = np.repeat(np.arange(len(texts)), pc.list_value_length(links).to_numpy())
        at, times = np.searchsorted(pairs, links.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
        n_best, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        if len(at):
            np.add.at(n_best, own, times * best[at])
            np.add.at(total, own, times * counted[at])
        return texts.select(kept).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(total))

    kind = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.select("block", *kept, "pairs", "times").groupBy("block").cogroup(needed.groupBy("known_block")).applyInArrow(
        weigh, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in _SUMS) + ", groups_sha256 string, n_best long, count_sum long")


def read_vocabularies(tokenizer_dir: str | None = None) -> tuple[str, bytes]:
    """The definitions of both tokenizers, which the tasks get with their code."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST_VOCABULARY), encoding="utf-8") as first, open(os.path.join(folder, SECOND_VOCABULARY), "rb") as second:
        return first.read(), second.read()


def align_documents(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align all texts, count their links and weigh each text by them. The aligned texts are written below the shared folder first."""
    spark = docs.sparkSession
    path = posixpath.join(shared_path(spark, "alignments"), uuid.uuid4().hex)
    aligned_texts(docs, read_vocabularies(), range_bytes).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    return weighed_texts(aligned, materialize(link_counts(aligned)))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers' tokens line up in every document."""
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
