"""Benchmark decontamination: find benchmark passages in training documents by winnowing.

Both sides hash every run of five words and keep the smallest hash of each window
of six such runs. Any ten consecutive words that a document shares with a
benchmark item therefore leave the same fingerprint on both sides. Shared
fingerprints are extended word by word in both directions, and ten or more equal
words in a row are a hit.

Everything is DataFrame expressions. A bit set of fixed size holds the benchmark's
fingerprints, so that only document runs that may match are kept, compared and
moved; with a huge benchmark it fills up and the join does the whole selection.

Null texts have no words, and neither side's empty texts match anything. An item of
fewer than ten words matches as a whole. Repeated rows get the same result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.llm.shingle_join import BROADCAST_ROWS
from duet.session import materialize

SPAN = 10
"""Shared words that make a hit."""

RUN = 5
"""Words hashed together; a window has SPAN - RUN + 1 runs, which together cover SPAN words."""

WINDOW = SPAN - RUN + 1
BIT_WORDS = 1 << 14
"""64-bit words in the fingerprint bit set (128 KB), whatever the benchmark's size."""

PROBES = (0, 20)
"""Bits of a hash from which its places in the bit set are read."""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: Column) -> Column:
    """Lower-case words: runs of digits, letters a-z and all characters beyond ASCII."""
    words = F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def _positions(count: Column) -> Column:
    """0 up to ``count`` - 1, also for a count of zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _run_hashes(words: Column, length: int) -> Column:
    return F.transform(_positions(F.size(words) - (length - 1)), lambda i: F.xxhash64(F.lit(length), *(F.get(words, i + j) for j in range(length))))


def _is_fingerprint(hashes: Column, i: Column) -> Column:
    """Whether run ``i`` has the smallest hash of a window; ties all count, so both sides agree."""
    first, last = F.greatest(i - (WINDOW - 1), F.lit(0)), F.least(i, F.size(hashes) - WINDOW)
    return (last >= first) & F.exists(F.sequence(first, F.greatest(first, last)), lambda s: F.get(hashes, i) <= F.array_min(F.slice(hashes, s + 1, WINDOW)))


def _spots(words: Column, positions: Column, hashes: Column, length: int, reach: int) -> Column:
    """Position, hash and neighbouring words of chosen runs."""
    def spot(i: Column) -> Column:
        first = F.greatest(i - reach, F.lit(0))
        return F.struct(F.get(hashes, i).alias("hash"), i.alias("at"), first.alias("first"), F.lit(length).alias("length"),
                        F.slice(words, first + 1, i - first + length + reach).alias("near"))
    return F.transform(positions, spot)


def _item_spots(items: DataFrame) -> DataFrame:
    items = items.select("item_id", word_list(F.col("text")).alias("words")).where("size(words) > 0")
    long = (items.where(F.size("words") >= SPAN).withColumn("hashes", _run_hashes(F.col("words"), RUN))
            .select("item_id", F.inline(_spots(F.col("words"), F.filter(_positions(F.size("hashes")), lambda i: _is_fingerprint(F.col("hashes"), i)),
                                               F.col("hashes"), RUN, SPAN - RUN))))
    short = items.where(F.size("words") < SPAN)
    whole = F.lit(None).cast("long")
    for length in range(1, SPAN):
        whole = F.when(F.size("words") == length, F.get(_run_hashes(F.col("words"), length), F.lit(0))).otherwise(whole)
    short = short.select("item_id", whole.alias("hash"), F.lit(0).alias("at"), F.lit(0).alias("first"), F.size("words").alias("length"), F.col("words").alias("near"))
    return materialize(long.union(short))


def _place(value: Column, probe: int) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a hash."""
    return (F.shiftrightunsigned(value, probe + 6).bitwiseAND(F.lit(BIT_WORDS - 1)).cast("int"),
            F.shiftrightunsigned(value, probe).bitwiseAND(F.lit(63)).cast("int"))


def _bit_set(spots: DataFrame) -> Column:
    """The fingerprints' bits as one array literal, the same size for every benchmark."""
    places = [F.struct(*(x.alias(n) for x, n in zip(_place(F.col("hash"), p), ("word", "bit")))) for p in PROBES]
    held = dict(spots.select(F.inline(F.array(*places))).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)"))).collect())
    return F.split(F.lit(",".join(str(held.get(i, 0)) for i in range(BIT_WORDS))), ",").cast("array<long>")


def _may_match(bits: Column, value: Column) -> Column:
    tests = [F.getbit(F.get(bits, word), bit) == 1 for word, bit in (_place(value, p) for p in PROBES)]
    return tests[0] & tests[1]


def _equal_words(step: int, most: int) -> Column:
    """How many words in a row are the same on both sides, going out from the shared run."""
    near = lambda side, d: F.get(F.col(f"{side}.near"), F.col(f"{side}.at") - F.col(f"{side}.first") + (F.lit(-d) if step < 0 else F.col(f"{side}.length") - 1 + d))
    count = F.lit(most)
    for d in range(most, 0, -1):
        count = F.when(F.coalesce(near("doc", d) == near("item", d), F.lit(False)), count).otherwise(d - 1)
    return count


def contaminated_words(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: words, words inside a benchmark passage, and the items found.

    ``items`` has ``item_id`` and ``text``. Returns the id, ``n_words``, ``n_hit`` and
    ``item_ids`` (distinct, sorted as strings).
    """
    fingerprints = _item_spots(items)
    lengths = sorted(r[0] for r in fingerprints.select("length").where(f"length <> {RUN} or size(near) = {RUN}").distinct().collect())
    bits = _bit_set(fingerprints)
    words, hashes = F.col("words"), F.col("hashes")
    read = (docs.select(F.col(id_column).alias("doc_id"), word_list(F.col(text_column)).alias("words"))
            .withColumn("hashes", _run_hashes(words, RUN)))
    may = F.filter(_positions(F.size(hashes)), lambda i: _may_match(bits, F.get(hashes, i)))
    spots = [_spots(words, F.filter(may, lambda i: _is_fingerprint(hashes, i)), hashes, RUN, SPAN - RUN)]
    for length in lengths:
        own = _run_hashes(words, length)
        spots.append(F.filter(_spots(words, _positions(F.size(words) - (length - 1)), own, length, 0), lambda s: _may_match(bits, s["hash"])))
    read = materialize(read.select("doc_id", F.size("words").cast("long").alias("n_words"), F.concat(*spots).alias("spots")))

    found = read.select("doc_id", F.explode("spots").alias("doc")).withColumn("hash", F.col("doc.hash"))
    shared = found.join(fingerprints.select("hash", "item_id", F.struct("at", "first", "length", "near").alias("item")), "hash")
    shared = shared.where("doc.length = item.length and slice(doc.near, doc.at - doc.first + 1, doc.length) = slice(item.near, item.at - item.first + 1, item.length)")
    whole = F.size("item.near") < SPAN
    spans = (shared.select("doc_id", "item_id", "doc.at", "doc.length", whole.alias("whole"),
                           _equal_words(-1, SPAN - RUN).alias("before"), _equal_words(1, SPAN - RUN).alias("after"))
             .withColumns({"before": F.when(F.col("whole"), 0).otherwise(F.col("before")), "after": F.when(F.col("whole"), 0).otherwise(F.col("after"))})
             .where(F.col("whole") | (F.col("before") + F.col("length") + F.col("after") >= SPAN))
             .select("doc_id", "item_id", F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("length") + F.col("after")).alias("end")).alias("span")))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["until"], s["start"]))).alias("n"), F.greatest(a["until"], s["end"]).alias("until")),
        lambda a: a["n"].cast("long"))
    hits = (spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .select("doc_id", covered.alias("n_hit"), "item_ids"))
    return (read.select("doc_id", "n_words").join(hits, "doc_id", "left")
            .select(F.col("doc_id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of a data folder, the found items as a digest."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated_words(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any benchmark passage, with their columns unchanged."""
    hit = materialize(contaminated_words(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("n_hit > 0").select("doc_id").distinct())
    return docs.join(F.broadcast(hit) if hit.count() <= BROADCAST_ROWS else hit, "doc_id", "left_anti")
