"""Remove passages that an earlier document already has, with sparse suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document
with a smaller id. Sorting every suffix of a corpus would move many times its size, so
only suffixes that matter are sorted:

1. Exact copies of an earlier document go as a whole.
2. Of each window of ``LENGTH`` bytes the run with the smallest hash is its anchor. Equal
   windows have equal anchors, so anchors that one document alone has are dropped.
3. Each task first settles what it can by itself: where an anchor has the very surroundings
   that it has in an earlier document of the same slice, they all go. So a passage that
   many documents share is dealt out once for each slice and not for each document.
   The other anchors' surroundings are dealt out by the anchor's hash, and each
   task sorts what follows and what precedes its anchors: two suffix arrays, built by
   deep-shallow sorting. Sorts by eight bytes at a time order them to a shallow depth, and blind
   tries order the groups that still have a long prefix in common.
   An anchor that stands in very many places would bring all its surroundings to one
   task. Its windows are dealt out instead, each by its own 128 bits of hash and once for each slice.
4. Two windows are equal if they are in the same class of both arrays, cut at the
   lengths that lie behind and before the anchor. Each class knows its smallest document.

Null and empty texts have nothing to remove. Texts are UTF-8 bytes, and matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.llm.text import Texts, mix, slices
from duet.session import materialize

LENGTH = 50
RUN = 20
REACH = LENGTH - RUN
"""Bytes before an anchor that any window around it can cover."""

SHALLOW_WORDS = 4
"""Depth of the shallow sorts, in words of eight bytes; an anchor's own run takes the first 20 bytes."""

BIT_WORDS = 1 << 20
"""64-bit words in the set of shared anchors (8 MB), whatever the size of the corpus."""

KEY_BITS = np.uint64((1 << 48) - 1)
"""Part of an anchor's hash that is counted; more only guards against false candidates."""

PROBES = (0, 21)
"""Bits of a hash from which its places in the set are read."""

BROADCAST_ROWS = 1_000_000
"""Ids (8 bytes each) that are broadcast at most; above it Spark joins by shuffling."""

COMMON_ROWS = 5000
"""Places of an anchor from which on its windows are dealt out one by one."""

TASK_ROWS = 100_000
"""Anchors sorted at once. A larger group of equal anchors is worked through in parts, by document."""

SLICE = 1 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors, and the anchor's hash for the window at each position (0 for none). Ties in a window are all anchors."""
    size = int(texts.bounds[-1])
    if size < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    words = np.ndarray(shape=(size + 1,), dtype="<u8", buffer=texts.data, strides=(1,))
    count = size - RUN + 1
    hashes = words[:count] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += words[8:count + 8]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    hashes += words[RUN - 8:count + RUN - 8]
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    least = _sliding(hashes, REACH + 1, np.minimum)
    # Windows that run over the end of a text do not count.
    whole = np.ones(len(least), bool)
    for end in texts.bounds[1:-1]:
        whole[max(end - LENGTH + 1, 0):end] = False
    least[~whole] = 0
    edge = np.zeros(REACH, np.uint64)
    chosen = np.flatnonzero((_sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == hashes) & (hashes != 0))
    return chosen, hashes[chosen], least


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Sorted order of strings of one length that share a long prefix.

    A blind trie keeps only the positions at which strings part. A new string follows
    them without looking at what is skipped, is compared once with the leaf it
    reaches, and is then hung in where the two differ.
    """
    size = len(strings[0])
    numbers = [int.from_bytes(s, "big") for s in strings]
    # A node is [depth, {byte: node}, a leaf below]; a leaf has depth size and a list of equal strings.
    root = [size, [0], 0]
    for i in range(1, len(strings)):
        s, node = strings[i], root
        while node[0] < size:
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        difference = numbers[i] ^ numbers[node[2]]
        if not difference:
            node[1].append(i)
            continue
        depth, other = size - (difference.bit_length() + 7) // 8, strings[node[2]]
        above, node = None, root
        while node[0] < depth:
            above, node = node, node[1][s[node[0]]]
        leaf = [size, [i], i]
        if node[0] == depth:
            node[1][s[depth]] = leaf
        else:
            parted = [depth, {other[depth]: node, s[depth]: leaf}, i]
            if above is None:
                root = parted
            else:
                above[1][s[above[0]]] = parted
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if node[0] == size:
            order += node[1]
        else:
            todo += [node[1][b] for b in sorted(node[1], reverse=True)]
    return order


def deep_shallow_order(rows: np.ndarray) -> np.ndarray:
    """Sorted order of the rows of a byte matrix."""
    count, size = rows.shape
    padded = np.zeros((count, -(-size // 8) * 8), np.uint8)
    padded[:, :size] = rows
    words = padded.view(">u8").astype(np.uint64)
    depth = min(SHALLOW_WORDS, words.shape[1])
    order = np.argsort(words[:, 0], kind="stable")
    group = np.concatenate([[0], np.cumsum(words[order[1:], 0] != words[order[:-1], 0])]) if count else order
    for d in range(1, depth):
        # Only groups that are still tied are sorted by their next word.
        sizes = np.bincount(group)
        tied = np.flatnonzero(sizes[group] > 1)
        part = order[tied]
        order[tied] = part[np.lexsort((words[part, d], group[tied]))]
        group = np.concatenate([[0], np.cumsum((group[1:] != group[:-1]) | (words[order[1:], d] != words[order[:-1], d]))]) if count else group
    if depth < words.shape[1] and count:
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        last = np.append(first[1:], count)
        for a, b in zip(first[last - first > 1], last[last - first > 1]):
            part = order[a:b]
            flat = rows[part].tobytes()
            order[a:b] = part[blind_trie_order([flat[i:i + size] for i in range(0, len(flat), size)])]
    return order


def _common(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix each row shares with the one before it in sorted order."""
    differs = rows[order[1:]] != rows[order[:-1]]
    return np.concatenate([[-1], np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])])


def repeated_spans(docs: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of ``docs`` around equal anchors that a document with a smaller id has too.

    ``around`` has the REACH bytes before and the LENGTH bytes from each anchor, of which
    ``before`` and ``after`` bytes belong to the document. Returns document, start and end.
    """
    edges = np.column_stack([around, before.astype(np.uint8), after.astype(np.uint8)])
    _, one, same = np.unique(np.ascontiguousarray(edges).view(np.dtype((np.void, edges.shape[1]))).ravel(), return_index=True, return_inverse=True)
    first = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(first, same, docs)
    right, left = around[one, REACH:], around[one, REACH - 1::-1]
    classes = []
    for rows in (right, left):
        order = deep_shallow_order(rows)
        classes.append((order, _common(rows, order)))
    start = np.full(len(docs), LENGTH)
    end = np.full(len(docs), -1)
    for behind in range(REACH + 1):
        ahead = LENGTH - behind
        number = []
        for (order, common), length in zip(classes, (ahead, behind)):
            label = np.empty(len(one), np.int64)
            label[order] = np.cumsum(common < length)
            number.append(label)
        fits = (before[one] >= behind) & (after[one] >= ahead)
        key = (number[0] * (len(one) + 1) + number[1])[fits]
        where = np.flatnonzero(fits)
        order = np.lexsort((first[where], key))
        fresh = np.concatenate([[True], key[order[1:]] != key[order[:-1]]]) if len(order) else np.zeros(0, bool)
        least = np.full(len(one), np.iinfo(np.int64).max)
        least[where[order]] = first[where[order]][np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(order) else 0
        hit = least[same] < docs
        start[hit] = -behind
        end[hit] = np.maximum(end[hit], ahead)
    hit = end > 0
    return docs[hit], at[hit] + start[hit], at[hit] + end[hit]


def _bits(shared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The bits of all shared anchors and of the common ones among them, gathered as tables of fixed size."""
    places = ", ".join(f"struct(cast(shiftrightunsigned(anchor, {p + 6}) & {BIT_WORDS - 1} as int) as word, cast(shiftrightunsigned(anchor, {p}) & 63 as int) as bit)" for p in PROBES)
    bit = F.expr("shiftleft(1L, bit)")
    words = shared.select((F.col("places") > COMMON_ROWS).alias("common"), F.expr(f"inline(array({places}))")) \
        .groupBy("word").agg(F.bit_or(bit).alias("bits"), F.bit_or(F.when(F.col("common"), bit).otherwise(F.lit(0).cast("long"))).alias("common")).toArrow()
    out = np.zeros((2, BIT_WORDS), np.int64)
    for row, name in enumerate(("bits", "common")):
        out[row, words["word"].to_numpy()] = words[name].to_numpy()
    return out[0].view(np.uint64), out[1].view(np.uint64)


def _in_bits(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    held = np.ones(len(hashes), bool)
    for probe in PROBES:
        held &= (bits[(hashes >> np.uint64(probe + 6)) & np.uint64(BIT_WORDS - 1)] >> ((hashes >> np.uint64(probe)) & np.uint64(63))) & np.uint64(1) == 1
    return held


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _shared_anchors(texts: DataFrame) -> DataFrame:
    """Anchors that more than one document has.

    Each task first reduces equal anchors to one row, so that a common passage is not
    dealt out once for each document. ``more`` is how far the largest id lies from the
    smallest, and ``again`` how often the anchor comes after the first time; both are
    nearly always 0, which takes no room in a shuffle.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            text = Texts.of(batch.column("text"))
            at, hashes, _ = anchors(text)
            doc = batch.column("doc").to_numpy()[np.searchsorted(text.bounds, at, side="right") - 1]
            order = np.lexsort((doc, hashes))
            hashes, doc = hashes[order] & KEY_BITS, doc[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(at) else at
            last = np.append(first[1:], len(at))[:len(first)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(doc[first]), pa.array(doc[last] - doc[first]), pa.array(last - first)], ["anchor", "doc", "more", "again"])

    rows = texts.mapInArrow(find, "anchor long, doc long, more long, again long").repartition("anchor")
    return rows.groupBy("anchor").agg(F.min("doc").alias("least"), F.max(F.col("doc") + F.col("more")).alias("most"), F.sum(F.col("again") + 1).alias("places")).where("least < most")


def settled(docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which rows have the same key as a row of a smaller document."""
    order = np.lexsort((docs, keys))
    fresh = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])[:len(order)]
    out = np.empty(len(docs), bool)
    out[order] = docs[order] > docs[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(docs) else False
    return out


def _surroundings(texts: DataFrame, bits: np.ndarray, common: np.ndarray) -> DataFrame:
    """Anchors that several documents may have, with the bytes around them.

    Rows with an empty ``around`` are windows whose anchor is common: ``anchor`` and ``half`` are hashes of
    the whole window, which starts at ``at``, and of its second half; both together tell windows apart. Of equal windows in a slice only those of the smallest document are left.

    Rows without such bytes are spans that are known to go: ``before`` and ``after`` count from
    ``at`` as in the others. They need no partner, so they are dealt out by document.
    """
    names = ["anchor", "half", "doc", "at", "before", "after", "around"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            text = Texts.of(batch.column("text"))
            at, hashes, least = anchors(text)
            held = _in_bits(hashes, bits) & ~_in_bits(hashes, common)
            at, hashes = at[held], hashes[held]
            number = np.searchsorted(text.bounds, at, side="right") - 1
            begin, end = text.bounds[number], text.bounds[number + 1]
            data = np.concatenate([np.zeros(REACH, np.uint8), text.data, np.zeros(LENGTH, np.uint8)])
            around = np.lib.stride_tricks.sliding_window_view(data, REACH + LENGTH)[at]
            doc, before, after = batch.column("doc").to_numpy()[number], np.minimum(at - begin, REACH), np.minimum(end - at, LENGTH)
            edges = np.ascontiguousarray(np.column_stack([around, before.astype(np.uint8), after.astype(np.uint8)]))
            gone = settled(doc, np.unique(edges.view(np.dtype((np.void, edges.shape[1]))).ravel(), return_inverse=True)[1])

            left = ~gone
            offsets = pa.py_buffer((np.arange(np.count_nonzero(left) + 1) * (REACH + LENGTH)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[left]) for x in (hashes.view(np.int64), np.zeros(len(doc), np.int64), doc, at - begin, before, after)),
                 pa.Array.from_buffers(pa.binary(), np.count_nonzero(left), [None, offsets, pa.py_buffer(around[left].tobytes())])], names)

            yield known((at - before)[gone], (at + after)[gone], number[gone], batch, text)

            at = np.flatnonzero(least)
            at = at[_in_bits(least[at], common)]
            number = np.searchsorted(text.bounds, at, side="right") - 1
            doc, half = batch.column("doc").to_numpy()[number], text.hashes(at + LENGTH // 2, at + LENGTH)
            windows = mix(text.hashes(at, at + LENGTH // 2) ^ mix(half))
            whole = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text.data, LENGTH)[at]) if len(at) else np.zeros((0, LENGTH), np.uint8)
            gone = settled(doc, np.unique(whole.view(np.dtype((np.void, LENGTH))).ravel(), return_inverse=True)[1])
            left, none = ~gone, np.zeros(np.count_nonzero(~gone), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (windows[left].view(np.int64), half[left].view(np.int64), doc[left], (at - text.bounds[number])[left], none, none + LENGTH)), pa.array([b""] * len(none), pa.binary())], names)
            yield known(at[gone], at[gone] + LENGTH, number[gone], batch, text)

    def known(starts: np.ndarray, ends: np.ndarray, number: np.ndarray, batch: pa.RecordBatch, text: Texts) -> pa.RecordBatch:
        """Overlapping spans of one text become one; both their starts and their ends ascend."""
        first = np.flatnonzero(np.concatenate([[True], (starts[1:] > ends[:-1]) | (number[1:] != number[:-1])])[:len(starts)])
        last = np.append(first[1:], len(starts))[:len(first)] - 1
        doc, base = batch.column("doc").to_numpy()[number[first]], text.bounds[number[first]]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (mix(doc.astype(np.uint64)).view(np.int64), np.zeros(len(doc), np.int64), doc, starts[first] - base, np.zeros(len(first), np.int64), ends[last] - starts[first])),
             pa.nulls(len(first), pa.binary())], names)

    return texts.mapInArrow(find, "anchor long, half long, doc long, at long, before long, after long, around binary")


def _sorted_spans(surroundings: DataFrame) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: pa.Table) -> pa.RecordBatch:
            around = np.frombuffer(b"".join(rows["around"].to_pylist()), np.uint8).reshape(-1, REACH + LENGTH)
            found = repeated_spans(*(rows[c].to_numpy() for c in ("doc", "at", "before", "after")), around)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc", "start", "end"])

        def known(rows: pa.Table) -> pa.Table:
            """Of the last anchor's rows, the first of each distinct surroundings: all that later documents are compared with."""
            rows = rows.slice(int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"][-1].as_py())))
            firsts = {key: i for i, key in reversed(list(enumerate(zip(*(rows[c].to_pylist() for c in ("around", "before", "after"))))))}
            return rows.take(sorted(firsts.values()))

        def first_documents(rows: pa.Table, window: tuple[int, int] | None, least: int) -> np.ndarray:
            """The first document that has each row's window. ``window`` and ``least`` are the last window of the rows before and its first document."""
            windows, halves, docs = (rows[c].to_numpy() for c in ("anchor", "half", "doc"))
            fresh = np.flatnonzero(np.concatenate([[True], (windows[1:] != windows[:-1]) | (halves[1:] != halves[:-1])]))
            firsts = docs[fresh]
            if (windows[0], halves[0]) == window:
                firsts[0] = least
            return np.repeat(firsts, np.diff(np.append(fresh, len(docs))))

        held, fresh, window, least = None, 0, None, 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            gone = rows.filter(pc.is_null(rows["around"]))
            yield from pa.table({"doc": gone["doc"], "start": gone["at"], "end": pc.add(gone["at"], gone["after"])}).to_batches()
            rows = rows.filter(pc.is_valid(rows["around"]))
            single = pc.equal(pc.binary_length(rows["around"]), 0)
            windows, rows = rows.filter(single), rows.filter(pc.invert(single))
            if len(windows):
                firsts = first_documents(windows, window, least)
                window, least = (windows["anchor"][-1].as_py(), windows["half"][-1].as_py()), firsts[-1]
                gone = windows.filter(pa.array(firsts < windows["doc"].to_numpy()))
                yield from pa.table({"doc": gone["doc"], "start": gone["at"], "end": pc.add(gone["at"], gone["after"])}).to_batches()
            if not len(rows):
                continue
            held, fresh = rows if held is None else pa.concat_tables([held, rows]), fresh + len(rows)
            if fresh >= TASK_ROWS:
                yield spans(held)
                held, fresh = known(held), 0
        if fresh:
            yield spans(held)

    return surroundings.repartition("anchor").sortWithinPartitions("anchor", "half", "doc").mapInArrow(search, "doc long, start long, end long")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: bytes, removed bytes, removed runs, and the bytes that are left as ``kept``."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    digests = materialize(docs.select("doc", F.md5("text").alias("digest")))
    copies = digests.join(digests.groupBy("digest").agg(F.min("doc").alias("first")), "digest").where("doc > first").select("doc", F.lit(True).alias("copied"))
    small = _broadcast_if_small(materialize(copies.distinct()))
    unique = docs.join(small, "doc", "left_anti")
    spans = _sorted_spans(_surroundings(unique, *_bits(_shared_anchors(unique))))
    spans = materialize(spans.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for doc, text, copied, spans in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "copied", "spans"))):
                data, left, until, removed, runs = text.encode(), [], 0, 0, 0
                whole = [{"start": 0, "end": len(data)}] if copied and len(data) >= LENGTH else []
                last = -1
                for s in whole or spans or ():
                    a, b = max(s["start"], until), s["end"]
                    if b > a:
                        left.append(data[until:a])
                        runs += a > last
                        removed += b - a
                        until = last = b
                out.append((doc, len(data), removed, runs, b"".join(left) + data[until:]))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    # Only texts that lose a part are moved to their spans; the others stay where they are read.
    marked = docs.join(small, "doc", "left")
    touched = _broadcast_if_small(spans.select("doc"))
    texts = (marked.join(touched, "doc", "left_semi").join(spans, "doc")
             .unionByName(marked.join(touched, "doc", "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))))
    return (texts.select("doc", "text", "copied", "spans")
            .mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("doc", id_column))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of a data folder without its repeated passages, as a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
