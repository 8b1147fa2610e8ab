"""Quality rules: reject anomalous documents with an isolation forest over rule statistics.

Every document gets a few counts (words, symbols, repeated lines, repeated word
runs, capitals). An isolation forest is fitted on the statistics of documents
labelled as good: it splits a random feature at a random value again and again,
and a document that ends up alone after few splits is unlike the good ones. The
path length below which a document is rejected is calibrated on all labelled rows.

Null and empty texts have no words and fail the base rules. Repeated rows are
judged alike. Without labels of both kinds only the base rules decide. Extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.llm.text import Texts, WHITESPACE, limit_batches, mix, runs, slices
from duet.session import materialize

LEAST_WORDS = 50
MOST_REPEATED = 0.5
TREES = 100
TREE_ROWS = 256
FIT_ROWS = 20_000
"""Labelled good documents the forest is fitted on at most, chosen by a hash of their id."""

SCORE_BINS = 1000
GOOD_KEPT = 0.995
"""Share of the documents labelled good that the calibrated threshold must keep."""

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?;:=_~^{}[]()\\/@+\"")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def rule_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts behind the rules, one value per text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` the lines with a
    word that equal an earlier line, and ``n_repeat_words`` the words inside any
    run of three words that occurs at least twice in the text.
    """
    texts = Texts.of(column)
    rows, size = len(column), int(texts.bounds[-1])
    inside = ~WHITESPACE[texts.data]
    starts, ends, first = texts.spans(inside)
    continued = (texts.data & 0xC0) == 0x80
    salt = mix(np.arange(1, rows + 1, dtype=np.uint64))
    n_words = np.diff(first)

    run, whole = runs(texts.hashes(starts, ends), first, 3)
    at = np.flatnonzero(whole)
    again = np.zeros(len(starts), bool)
    again[at] = _repeated(run[at] ^ np.repeat(salt, n_words)[at])
    # A run that starts at word i covers i, i + 1 and i + 2.
    covered = again.copy()
    covered[1:] |= again[:-1]
    covered[2:] |= again[:-2]
    repeated = np.concatenate([[0], np.cumsum(covered)])

    line_starts, line_ends, line_first = texts.spans(texts.data != ord("\n"))
    line_text = np.repeat(np.arange(rows), np.diff(line_first))
    letters = np.concatenate([[0], np.cumsum(inside[:size], dtype=np.int64)])
    spoken = letters[line_ends] > letters[line_starts]
    keys = texts.hashes(line_starts[spoken], line_ends[spoken]) ^ salt[line_text[spoken]]
    distinct = np.unique(keys, return_index=True)[1]
    n_lines = np.bincount(line_text[spoken], minlength=rows)
    return {
        "n_words": n_words, "word_chars": texts.counts(inside[:size] & ~continued[:size]),
        "n_symbols": texts.counts(_SYMBOL[texts.data[:size]]),
        "n_dup_lines": n_lines - np.bincount(line_text[spoken][distinct], minlength=rows),
        "n_repeat_words": repeated[first[1:]] - repeated[first[:-1]], "n_lines": n_lines,
        "n_upper": texts.counts(_UPPER[texts.data[:size]]), "n_marks": texts.counts(_MARK[texts.data[:size]]),
    }


def rule_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of counts per document."""
    limit_batches(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            counts = rule_counts(batch.column(text_column))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], [id_column, *COUNTS])

    return docs.select(id_column, text_column).mapInArrow(count, f"{id_column} {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def failed_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or more than half of them in repeated runs."""
    return (n_words < LEAST_WORDS) | (n_repeat_words > MOST_REPEATED * n_words)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares between 0 and 1 that do not depend on a document's length, one row per document.

    Densities are squashed, since going from none to a few symbols a word says more than any further rise.
    """
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    squashed = lambda density: density / (density + 0.1)
    return np.column_stack([
        squashed(counts["n_symbols"] / words), squashed(counts["n_marks"] / words), squashed(counts["n_upper"] / chars),
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1), counts["n_repeat_words"] / words, chars / words / (10 + chars / words)])


class IsolationForest:
    """Random splits of the unit cube around small row samples; anomalies are isolated after few of them.

    Cuts are drawn over the whole box of a node, not over the range of its rows: a
    document far from all sampled ones then falls into an empty box early, also
    along a feature in which the sample does not vary.
    """

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, depth: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.depth, self.longest = depth, depth + self.expected(tree_rows)
        self.feature, self.value, self.left, self.length = [], [], [], []
        for _ in range(trees):
            feature, value, left, length = [-1], [0.0], [0], [0.0]
            sample = rows[rng.choice(len(rows), min(tree_rows, len(rows)), replace=False)]
            todo = [(0, 0, sample, np.zeros(rows.shape[1]), np.ones(rows.shape[1]))]
            while todo:
                node, level, part, low, high = todo.pop()
                if level == depth or len(part) <= 1:
                    length[node] = level + self.expected(len(part))
                    continue
                f = int(rng.integers(rows.shape[1]))
                cut = float(rng.uniform(low[f], high[f]))
                feature[node], value[node], left[node] = f, cut, len(feature)
                below = part[:, f] < cut
                feature += [-1, -1]
                value += [0.0, 0.0]
                left += [0, 0]
                length += [0.0, 0.0]
                lower, upper = high.copy(), low.copy()
                lower[f] = upper[f] = cut
                todo += [(left[node], level + 1, part[below], low, lower), (left[node] + 1, level + 1, part[~below], upper, high)]
            for kept, new in ((self.feature, feature), (self.value, value), (self.left, left), (self.length, length)):
                kept.append(np.array(new))

    @staticmethod
    def expected(n: int) -> float:
        """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
        return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short means anomalous."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, left, length in zip(self.feature, self.value, self.left, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f >= 0, left[node] + (rows[every, f] >= value[node]), node)
            total += length[node]
        return total / len(self.feature)


def _scored(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = forest.paths(features({c: batch.column(c).to_numpy() for c in COUNTS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths)], [*batch.schema.names, "path_length"])

    return stats.mapInArrow(score, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stats.schema) + ", path_length double")


def calibrated_threshold(scored: DataFrame, labels: DataFrame, longest: float, id_column: str = "doc_id") -> float:
    """Path length that best separates all labelled rows while it keeps nearly all good ones.

    The rows are counted in a fixed number of bins, so the driver sees the same few counts at every size.
    """
    bins = (scored.join(labels, id_column).where("quality is not null").groupBy(
        F.floor(F.least(F.col("path_length") / longest, F.lit(1.0)) * (SCORE_BINS - 1)).cast("int").alias("bin"), (F.col("quality") > 0).alias("good"))
        .count().collect())
    good, bad = np.zeros(SCORE_BINS), np.zeros(SCORE_BINS)
    for row in bins:
        (good if row["good"] else bad)[row["bin"]] += row["count"]
    if not good.sum() or not bad.sum():
        return 0.0
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    caught = np.concatenate([[0], np.cumsum(bad)]) / bad.sum()
    gain = np.where(lost <= 1 - GOOD_KEPT, caught - lost, -1)
    best = np.flatnonzero(gain == gain.max())
    return float(best[len(best) // 2]) * longest / (SCORE_BINS - 1)


@dataclass
class QualityRules:
    """Base rules plus the fitted forest; without a forest only the base rules decide."""

    forest: IsolationForest | None
    threshold: float = 0.0

    def verdicts(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Whether each document is kept."""
        passed = (counts["n_words"] >= LEAST_WORDS) & (counts["n_repeat_words"] <= MOST_REPEATED * counts["n_words"])
        return passed & (self.forest.paths(features(counts)) >= self.threshold) if self.forest else passed

    def keeps(self, text: str) -> Column:
        """The verdict as a column over a text column, for filters that must not join or move the texts."""
        def judge(texts: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            return pa.array(np.concatenate([self.verdicts(rule_counts(part.column(0))) for part in slices(iter([batch]), "text")] or [np.zeros(0, bool)]))
        return F.arrow_udf(judge, "boolean")(F.col(text))


def _fit(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> tuple[QualityRules, DataFrame]:
    stats = materialize(rule_statistics(docs, id_column, text_column).withColumn(
        "base_failed", failed_base(F.col("n_words"), F.col("n_repeat_words"))))
    labels = labels.select(id_column, "quality").dropDuplicates([id_column])
    good = (stats.where("not base_failed").join(labels.where("quality > 0"), id_column)
            .orderBy(F.xxhash64(id_column), id_column).limit(FIT_ROWS).select(*COUNTS).collect())
    if len(good) < 2:
        return QualityRules(None), stats.withColumn("path_length", F.lit(None).cast("double"))
    forest = IsolationForest(features(dict(zip(COUNTS, np.array(good, dtype=np.int64).T))))
    scored = _scored(stats, forest)
    return QualityRules(forest, calibrated_threshold(scored.where("not base_failed"), labels, forest.longest, id_column)), scored


def judge_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, ``base_failed``, the path length and the verdict ``kept`` of every document.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad) for some of the documents.
    """
    rules, scored = _fit(docs, labels, id_column, text_column)
    return scored.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("path_length") >= rules.threshold, F.lit(True)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document of a data folder."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge_documents(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    rules, _ = _fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "text")
    return docs.where(rules.keeps("text"))
