"""Similarity self-join on word shingles, answered as T-occurrence searches.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. A document that reaches it shares at least T shingles with the other,
which bounds what has to be looked at:

1. Documents with equal sets collapse to one representative, however many there are.
2. Each representative emits its smallest shingle hashes, enough of them that two
   linked documents share several. Shingles that no other document emits are
   dropped, and documents left with too few can have no partner. Of the others only
   the rarest shared shingles count, again as many as any link needs.
3. Documents that share such a shingle meet in the block of its most typical
   document, the block's pivot. Large blocks are split.
4. Inside a block the documents are first compared with the pivot. Those that do not
   link to it search the block's inverted lists: short lists are merged, long ones
   are only probed for candidates that can still reach T (the DivideSkip order).
5. Only links that join two groups are emitted, so a large group of copies gives a
   tree and not all pairs. Components come from these links.

Every comparison is exact on 64-bit shingle hashes. Null and empty texts have an
empty set and link with nothing; repeated rows of one id are joined as one set.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.llm.components import connected_components
from duet.llm.text import Texts, mix, runs, slices
from duet.session import materialize

BROADCAST_ROWS = 1_000_000
"""Ids (8 bytes each) that are broadcast at most; above it Spark joins by shuffling."""

BLOCK_SHINGLES = 2_000_000
"""Shingles that one part of a block holds on average at most (16 MB of hashes)."""


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    texts = Texts.of(column).lowered()
    starts, ends, first = texts.words()
    hashes = texts.hashes(starts, ends)
    run, whole = runs(hashes, first, words)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            part = np.sort(run[a:b - words + 1])
            out.append(part[np.concatenate([[True], part[1:] != part[:-1]])])
        elif b > a:
            out.append(runs(hashes[a:b], np.array([0, b - a]), int(b - a))[0][:1])
        else:
            out.append(hashes[:0])
    return out


def needed_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares at least with any set it links to."""
    return -(-percent * size // 100)


def shared_least(size: int) -> int:
    """How many emitted shingles two linked sets share, counted by the smaller one."""
    return 1 + size // 20


def emitted(size: int, percent: int) -> int:
    """Length of the prefix, in hash order, in which two linked sets share ``shared_least`` shingles."""
    return min(size, size - needed_overlap(size, percent) + shared_least(size))


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, two hashes of the whole set, and the emitted prefix."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            sums = np.array([[np.sum(s), np.bitwise_xor.reduce(mix(s))] if len(s) else [0, 0] for s in sets], np.uint64).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                 _longs([s[:emitted(len(s), percent)] for s in sets])], ["doc", "n", "sum_key", "xor_key", "prefix"])
    return docs.mapInArrow(sketch, "doc long, n long, sum_key long, xor_key long, prefix array<long>")


def _blocks(unique: DataFrame, percent: int) -> DataFrame:
    """Pairs of a pivot and a document that shares one of its rare emitted shingles. Repeated rows count as one."""
    tokens = unique.select("doc", "n", F.explode("prefix").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    # The smallest partner has percent of the size, and the fewest shingles in common.
    least = F.expr(f"1 + cast(ceil({percent} * n / 100) as long) div 20")
    shared = (tokens.join(counts, "token").groupBy("doc", "n")
              .agg(F.array_sort(F.collect_set(F.struct("df", "token"))).alias("shared")).where(F.size("shared") >= least)
              .select("doc", "n", (F.size("shared") / F.col("n")).alias("typical"),
                      F.explode(F.slice("shared", F.lit(1), (F.size("shared") - least + 1).cast("int"))).alias("t"))
              .select("doc", "n", "typical", F.col("t.token").alias("token")))
    shared = materialize(shared)
    pivots = shared.groupBy("token").agg(F.max_by("doc", F.struct("typical", -F.col("doc"))).alias("pivot"), F.count("*").alias("df")).where("df > 1")
    return shared.join(pivots.select("token", "pivot"), "token").where("doc <> pivot").select("pivot", "doc", "n").distinct()


def _linked(shared: np.ndarray, a: int, b: np.ndarray, percent: int) -> np.ndarray:
    return shared * (100 + percent) >= percent * (a + b)


class InvertedLists:
    """Shingle to documents, over the sets of one block part."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens, docs = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.docs = docs[order]
        self.tokens, self.first = np.unique(tokens[order], return_index=True)
        self.last = np.append(self.first[1:], len(tokens))

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Documents whose similarity with ``query`` reaches the threshold.

        The T/2 longest lists are set aside. Merging the rest leaves documents that
        can still reach T occurrences; only these are looked up in the long lists.
        """
        at = np.searchsorted(self.tokens, query)
        at = at[(at < len(self.tokens))]
        found = self.tokens[at] == query[:len(at)]
        at = at[found]
        least = needed_overlap(len(query), percent)
        if len(at) < least:
            return np.zeros(0, np.int64)
        lengths = self.last[at] - self.first[at]
        at = at[np.argsort(lengths, kind="stable")]
        long = at[len(at) - least // 2:] if least > 1 else at[:0]
        short = at[:len(at) - len(long)]
        seen = np.bincount(np.concatenate([self.docs[self.first[i]:self.last[i]] for i in short]), minlength=len(self.sizes))
        candidates = np.flatnonzero((seen >= least - len(long)) & (self.sizes * 100 >= percent * len(query)) & (self.sizes * percent <= 100 * len(query)))
        total = seen[candidates]
        for i in long:
            docs = self.docs[self.first[i]:self.last[i]]
            total += docs[np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)] == candidates
        return candidates[_linked(total, len(query), self.sizes[candidates], percent)]


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(a, b)
    return int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b)) if len(a) else 0


def _group_links(keys: list[int], roles: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect everything connected in one block part, at most one for each document.

    Role 0 is the pivot and 2 a document that only searches: it was compared with its own part before.
    """
    group = list(range(len(keys)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links, alone = [], []
    for i in range(len(keys)):
        if roles[0] == 0 and i and bool(_linked(np.array(_overlap(sets[0], sets[i])), len(sets[0]), np.array(len(sets[i])), percent)):
            group[i] = 0
            links.append((keys[0], keys[i]))
        elif i or roles[0]:
            alone.append(i)
    if not alone or len(keys) < 2:
        return links
    lists = InvertedLists(sets)
    for i in alone:
        if 2 in roles and roles[i] != 2:
            continue
        for j in lists.search(sets[i], percent):
            a, b = root(i), root(int(j))
            if a != b:
                group[a] = b
                links.append((keys[i], keys[j]))
    return links


def _part_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links of every block part; ``rows`` come sorted by ``part``, so one part at a time is in memory.

    Repeated rows of a document lie side by side there, and only the first one counts.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, roles, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            found = np.array(_group_links(keys, roles, sets, percent), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), part[0])), pa.array(found[:, 0]), pa.array(found[:, 1])], ["pivot", "a", "b"])

        for batch in batches:
            values = batch.column("shingles")
            flat, bounds = values.values.to_numpy().view(np.uint64), values.offsets.to_numpy()
            columns = [batch.column(c).to_numpy() for c in ("pivot", "part", "doc", "role")]
            for i, (pivot, number, doc, role) in enumerate(zip(*columns)):
                if part != (pivot, number):
                    if len(keys) > 1:
                        yield links()
                    part, keys, roles, sets = (pivot, number), [], [], []
                elif keys[-1] == doc:
                    continue
                keys.append(doc)
                roles.append(role)
                sets.append(flat[bounds[i]:bounds[i + 1]].copy())
        if len(keys) > 1:
            yield links()

    return (rows.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "role", "doc")
            .select("pivot", "part", "doc", "role", "shingles").mapInArrow(search, "pivot long, a long, b long"))


def _forget_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that are no longer used.

    It does so when the driver collects its garbage, which can take until the disks of the executors are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def similar_links(docs: DataFrame, unique: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between representatives, enough to connect all that belongs together."""
    blocks = materialize(_blocks(unique, percent))
    _forget_shuffles(docs.sparkSession)
    members = blocks.select("doc").union(blocks.select(F.col("pivot"))).distinct()
    members = F.broadcast(members) if members.count() <= BROADCAST_ROWS else members

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc"), _longs(shingle_sets(batch.column("text"), words))], ["doc", "shingles"])

    shingles = materialize(docs.join(members, "doc", "left_semi").mapInArrow(sets, "doc long, shingles array<long>"))
    parts = blocks.groupBy("pivot").agg(F.expr(f"cast(ceil(sum(n) / {BLOCK_SHINGLES}) as int)").alias("parts"))
    dealt = blocks.join(parts, "pivot").withColumn("part", F.expr("pmod(xxhash64(doc), parts)").cast("int"))
    pivots = parts.select("pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("pivot").alias("doc"), F.lit(0).alias("role"))
    rows = dealt.select("pivot", "part", "doc", F.lit(1).alias("role")).union(pivots)
    links = materialize(_part_links(rows.join(shingles, "doc"), percent))
    _forget_shuffles(docs.sparkSession)

    # Blocks of several parts: what did not link to its pivot still has to search the other parts.
    wide = dealt.where("parts > 1")
    if wide.isEmpty():
        return links.select("a", "b")
    to_pivot = links.where("pivot = a").select("pivot", F.col("b").alias("doc"))
    alone = wide.join(to_pivot, ["pivot", "doc"], "left_anti")
    # A search part is a pair: documents left over in one part against all of another.
    searching = alone.select("pivot", "doc", F.col("part").alias("own"), "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).where("own <> other")
    cells = searching.select("pivot", "own", "other", "parts").distinct()
    searched = wide.select("pivot", "doc", F.col("part").alias("other")).join(cells, ["pivot", "other"])
    pair = (F.col("own") * F.col("parts") + F.col("other")).alias("part")
    rows = searching.select("pivot", pair, "doc", F.lit(2).alias("role")).union(searched.select("pivot", pair, "doc", F.lit(1).alias("role")))
    return links.select("a", "b").union(_part_links(rows.join(shingles, "doc"), percent).select("a", "b"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Set size and component of every document.

    ``component_id`` is the smallest id reachable over links of similarity
    ``percent`` / 100 or more between sets of ``words``-word shingles.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    sketches = materialize(_sketches(docs, words, percent))
    keys = ["n", "sum_key", "xor_key"]
    same = sketches.where("n > 0").groupBy(*keys).agg(F.min("doc").alias("same_as"))
    # Only documents with copies are moved; the others represent themselves.
    found = materialize(sketches.drop("prefix").join(same, keys, "left").select("doc", "n", F.coalesce("same_as", "doc").alias("same_as")))
    copies = found.where("doc <> same_as").select("doc").distinct()
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies
    unique = sketches.where("n > 0").select("doc", "n", "prefix").join(copies, "doc", "left_anti")
    components = connected_components(similar_links(docs, unique, words, percent)).withColumnRenamed("node", "same_as")
    return (found.join(components, "same_as", "left")
            .select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "same_as").alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, with its columns unchanged."""
    groups = similar_documents(docs)
    others = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct())
    others = F.broadcast(others) if others.count() <= BROADCAST_ROWS else others
    return docs.join(others, "doc_id", "left_anti")
