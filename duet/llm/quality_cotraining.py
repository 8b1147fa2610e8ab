"""Quality classifier by co-training: two views of a document teach each other.

One classifier sees only what the text says (hashed words, word pairs and word forms), the other only what
is known about the page (source, language, length, layout). Both start from the
labelled documents. In each round Spark scores every unlabelled document with both. Either
model labels those it is surest about, and the other learns from them too. In the end both are
calibrated on held-out labels and their log odds add up to the score of every document.

Only the labelled documents that the models start from are a sample, of documented size. The threshold is
read from all labelled ones. Documents that a model can't tell apart, such as copies, are
taught once. Ties go to the smallest id. Null and empty texts have no
words and are scored by the page view alone. Null sources and languages are values of
their own. Without labels of both kinds every score is null and all documents are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.llm.text import Texts, WHITESPACE, runs, slices
from duet.session import materialize

LABELLED_ROWS = 4000
"""Labelled documents that the two models are fitted on at most, chosen by a hash of their id."""

ROUNDS = 5
TAUGHT = 200
"""Documents that each model labels for the other in a round, split as the classes are: the surest of all."""

FORM_SIZE = 256
"""Slots each for hashed word beginnings and endings."""

WORD_SIZE = 512
"""Slots each for hashed whole words and pairs of neighbouring words."""

TEXT_SIZE = 2 * FORM_SIZE + 2 * WORD_SIZE
PAGE_SIZE = 48
SHORT_WORDS = 20
"""Texts of about this length count half: a few words say little about the whole."""

SCORE_BINS = 1000
GOOD_KEPT = 0.99
"""Share of the documents labelled good that the threshold must keep."""


def text_view(column: pa.Array) -> np.ndarray:
    """Shares of hashed word beginnings and endings, words and word pairs, and of words that repeat one of the four before, one row per text."""
    texts = Texts.of(column)
    starts, ends, first = texts.words()
    row = np.repeat(np.arange(len(column)), np.diff(first)) * TEXT_SIZE
    hashes, again = texts.hashes(starts, ends), np.zeros(len(starts), bool)
    pairs, whole = runs(hashes, first, 2)
    out = np.zeros(len(column) * TEXT_SIZE)
    base = 0
    for values, at, size in ((texts.hashes(starts, np.minimum(starts + 2, ends)), row, FORM_SIZE), (texts.hashes(np.maximum(ends - 2, starts), ends), row, FORM_SIZE),
                             (hashes, row, WORD_SIZE), (pairs[whole], row[whole], WORD_SIZE)):
        out += np.bincount(at + base + (values >> np.uint64(40)).astype(np.int64) % size, minlength=len(out))
        base += size
    for back in range(1, 5):
        again[back:] |= (hashes[back:] == hashes[:-back]) & (row[back:] == row[:-back])
    repeated = np.bincount(row // TEXT_SIZE, weights=again, minlength=len(column))
    words = np.diff(first)[:, None]
    shares = np.column_stack([out.reshape(len(column), TEXT_SIZE), 9 * repeated]) / np.maximum(words, 1)
    return np.sqrt(shares) * (words / (words + SHORT_WORDS))


def page_view(source: pa.Array, lang: pa.Array, column: pa.Array) -> np.ndarray:
    """Hashed source and language, length, and how the page is laid out."""
    texts = Texts.of(column)
    size, rows = int(texts.bounds[-1]), len(column)
    data, chars = texts.data[:size], np.maximum(np.diff(texts.bounds), 1)
    out = np.zeros((rows, PAGE_SIZE))
    for values, first in ((source, 0), (lang, 32)):
        keys = Texts.of(pc.fill_null(values.cast(pa.string()), "\x00"))
        out[np.arange(rows), first + ((keys.hashes(keys.bounds[:-1], keys.bounds[1:]) >> np.uint64(40)) % np.uint64(32 if first == 0 else 8)).astype(np.int64)] = 0.3
    upper = (data >= ord("A")) & (data <= ord("Z"))
    mark = (data > 0x20) & (data < 0x7F) & ~(((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))) & ~((data >= ord("0")) & (data <= ord("9")))
    lines = texts.counts(data == ord("\n"))
    for i, share in enumerate((texts.counts(upper), texts.counts(mark), texts.counts(WHITESPACE[data]), lines)):
        out[:, 40 + i] = 3 * np.sqrt(share / chars) * (chars / (chars + 6 * SHORT_WORDS))
    out[:, 44] = np.log1p(chars) / 10
    return out


class LogisticModel:
    """Ridge logistic regression with balanced classes, fitted by Newton steps."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, ridge: float = 0.01, steps: int = 12):
        x = np.column_stack([rows, np.ones(len(rows))])
        weight = np.where(labels, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / len(labels)
        self.w = np.zeros(x.shape[1])
        penalty = np.full(x.shape[1], ridge / 10)
        penalty[-1] = 1e-9
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.w, -30, 30)))
            curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty)
            change = np.linalg.solve(curve, x.T @ (weight * (p - labels)) + penalty * self.w)
            self.w -= change
            if np.abs(change).max() < 1e-6:
                break

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of being good."""
        return rows @ self.w[:-1] + self.w[-1]


class CoTrained:
    """The two models, what they have learnt from, and the calibration of their log odds."""

    def __init__(self, views: tuple[np.ndarray, np.ndarray], labels: np.ndarray):
        held = np.random.default_rng(0).permutation(len(labels)) % 4 == 0 if min(labels.sum(), (~labels).sum()) >= 8 else np.zeros(len(labels), bool)
        self.known = [[view[~held]] for view in views]
        self.taught = [[labels[~held]], [labels[~held]]]
        check = held if held.any() else ~held
        self.check, self.good = ([view[check] for view in views], labels[check]), labels.mean()
        self.fit()

    def teach(self, pupil: int, view: np.ndarray, labels: np.ndarray) -> None:
        self.known[pupil].append(view)
        self.taught[pupil].append(labels)

    def fit(self) -> None:
        self.models = [LogisticModel(np.concatenate(self.known[v]), np.concatenate(self.taught[v])) for v in (0, 1)]

    def calibrate(self) -> None:
        """One slope and shift for each view, so that both speak of the same probabilities."""
        views, labels = self.check
        self.scales = [LogisticModel(m.odds(v)[:, None] / 10, labels, ridge=0.001) for m, v in zip(self.models, views)]
        self.known = self.taught = self.check = None  # the tasks only need the models

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated log odds by text, by page, and the probability of being good by both."""
        by_text, by_page = (s.odds(m.odds(v)[:, None] / 10) for s, m, v in zip(self.scales, self.models, (text, page)))
        by_text = np.where(text.any(axis=1), by_text, 0.0)
        return by_text, by_page, 1 / (1 + np.exp(-np.clip((by_text + by_page) / 2, -30, 30)))


def _views(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both views of a bounded sample, computed by the executors."""
    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            both = np.column_stack([text_view(batch.column("text")), page_view(batch.column("source"), batch.column("lang"), batch.column("text"))]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array([x.tobytes() for x in both], pa.binary())], ["doc_id", "quality", "view"])

    got = rows.select("doc_id", "quality", "text", "source", "lang").mapInArrow(view, "doc_id long, quality int, view binary").collect()
    got.sort(key=lambda r: (r["doc_id"], r["view"]))
    both = np.frombuffer(b"".join(r["view"] for r in got), np.float32).reshape(-1, TEXT_SIZE + 1 + PAGE_SIZE).astype(float)
    return both, np.array([r["quality"] or 0 for r in got], bool)


def _split(both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return both[:, :TEXT_SIZE + 1], both[:, TEXT_SIZE + 1:]


def _exchange(model: CoTrained, docs: DataFrame, labels: DataFrame, taken: list[int]) -> None:
    """One round: score all documents, and let each model label the surest that have no label for the other. ``taken`` gets their ids."""
    models = model.models

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            views = text_view(batch.column("text")), page_view(batch.column("source"), batch.column("lang"), batch.column("text"))
            # Rounded, so that equal views have equal odds wherever they are computed.
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.round(m.odds(v), 9)) for m, v in zip(models, views))], ["doc_id", "odds0", "odds1"])

    # Labelled documents are left out afterwards, when only ids and odds have to be moved.
    scored = materialize(docs.mapInArrow(odds, "doc_id long, odds0 double, odds1 double").join(labels.select("doc_id"), "doc_id", "left_anti"))
    n_good = round(TAUGHT * model.good)
    for teacher, pupil in ((0, 1), (1, 0)):
        left = scored.where(~F.col("doc_id").isin(taken)) if taken else scored
        distinct = left.groupBy(F.col(f"odds{teacher}").alias("odds")).agg(F.min("doc_id").alias("doc_id"))
        good = {r.doc_id for r in distinct.where("odds > 0").orderBy(F.desc("odds"), "doc_id").limit(n_good).collect()}
        bad = {r.doc_id for r in distinct.where("odds < 0").orderBy("odds", "doc_id").limit(TAUGHT - n_good).collect()}
        if good or bad:
            chosen = docs.sparkSession.createDataFrame([(i, int(i in good)) for i in sorted(good | bad)], "doc_id long, quality int")
            views, labels = _views(docs.join(F.broadcast(chosen), "doc_id"))
            model.teach(pupil, _split(views)[pupil], labels)
            taken += good | bad
    model.fit()


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``, ``labels`` ``doc_id`` and ``quality``.

    Returns ``doc_id``, the log odds of both views, ``score`` (probability of being good) and ``kept``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality is not null").dropDuplicates(["doc_id"])
    ids = docs.select("doc_id").join(labels, "doc_id")
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    # The rarer class counts most, so both get the same room in the sample.
    chosen = [ids.where(part).orderBy(*order).limit(LABELLED_ROWS // 2) for part in ("quality > 0", "quality <= 0")]
    known, quality = _views(docs.join(F.broadcast(materialize(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"]))), "doc_id"))
    if quality.all() or not quality.any():
        nothing = F.lit(None).cast("double")
        return docs.select("doc_id", nothing.alias("text_odds"), nothing.alias("page_odds"), nothing.alias("score"), F.lit(True).alias("kept"))
    model, taken = CoTrained(_split(known), quality), []
    for _ in range(ROUNDS):
        _exchange(model, docs, labels, taken)
    model.calibrate()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.scores(text_view(batch.column("text")), page_view(batch.column("source"), batch.column("lang"), batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores)], ["doc_id", "text_odds", "page_odds", "score"])

    scored = materialize(docs.mapInArrow(score, "doc_id long, text_odds double, page_odds double, score double"))
    return scored.withColumn("kept", F.col("score") >= _threshold(scored, labels))


def _threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score that best separates all labelled documents and keeps nearly all good ones, from counts in a fixed number of bins."""
    counts = np.zeros((2, SCORE_BINS))
    for row in scored.join(labels, "doc_id").groupBy(F.floor(F.col("score") * (SCORE_BINS - 1)).cast("int").alias("bin"), (F.col("quality") > 0).cast("int").alias("good")).count().collect():
        counts[row["good"], row["bin"]] += row["count"]
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(counts, axis=1)], axis=1) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    gain = np.where(below[1] <= 1 - GOOD_KEPT, below[0] - below[1], -1)
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(best[len(best) // 2]) / (SCORE_BINS - 1)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of a data folder."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return classify_documents(docs, labels)
