"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled by a hash and laid end to end, and this line
is cut into blocks of equal token count. The mixture is a sequence of slots. Slot i
takes the i-th van der Corput point, and the cumulative target weights
say which source the point falls in. The r-th slot of a source holds its r-th block;
a source that is wanted more than once starts its line again. At every length the
mixture is therefore close to its target weights, without any random draw.

Everything is DataFrame expressions. Running totals over a source are built from
totals of hash buckets, so no task holds a whole source. Null and empty texts have
size 0 and are never taken. Repeated rows are separate documents of the mixture.
A null source is a source of its own, after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duet.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
"""Tokens of the mixture for each token of all sources."""

MOST_REPEATS = 2
BLOCK_TOKENS = 4096
BUCKETS = 1024
"""Parts a source is dealt into for running totals."""

POINTS = 10_000
"""Slots that one row lists at most."""


def text_size(text: Column) -> Column:
    """Words: runs of anything but ASCII white space."""
    cleaned = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(cleaned), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Tokens wanted of each source: columns ``source``, ``source_size`` and ``target``.

    Sources in code point order get the weights in turn. What a source is short of,
    at ``most`` times its size, goes to the others by weight. Sorted by size over weight,
    the sources up to some point are full and the rest share alike, which two running
    totals over the table of sources (one row each) find without a loop.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights)
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place)).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    line = Window.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    sources = sources.withColumns({
        "filled": F.coalesce(F.sum(most * F.col("source_size")).over(line), F.lit(0.0)),
        "weight_left": F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(line), F.lit(0.0)),
        "total": share * F.sum("source_size").over(whole)})
    level = (F.col("total") - F.col("filled")) / F.col("weight_left")
    # The first source that its share does not fill sets the share of all that follow; the level falls from there on.
    sources = sources.withColumn("level", F.max(F.when(level < F.col("full_at"), level)).over(whole))
    return sources.select("source", "source_size", F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).cast("double").alias("target"))


def _running(rows: DataFrame, keys: list[str], bucket: str, order: list[Column | str], value: Column) -> DataFrame:
    """Add ``before``: the total of ``value`` over all earlier rows with the same keys, by ``bucket`` and then ``order``."""
    rows = rows.withColumn("value", value)
    totals = rows.groupBy(*keys, bucket).agg(F.sum("value").alias("in_bucket"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*keys, bucket, F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("value").over(within), F.lit(0)))
    return rows.join(bases, [*keys, bucket]).withColumn("before", F.col("before") + F.col("base")).drop("base", "value")


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mixture: ``slot``, the source's number ``source_no`` and the ``block`` it holds.

    Laid end to end, the sources' wanted ``blocks`` are the cumulative weights in whole numbers. Slot i
    takes the i-th van der Corput point, the bits of i reversed, so the slot of every point
    is known without a search. Points beyond the last block are no slots, which leaves gaps in the numbers.
    """
    line = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    wanted = targets.where("blocks > 0").select("source_no", "blocks", F.coalesce(F.sum("blocks").over(line), F.lit(0)).alias("first"))
    whole = targets.agg(F.sum("blocks").alias("blocks")).first()["blocks"] or 0
    bits = max(1, (whole - 1).bit_length())
    # A large source is listed in parts, so that no task lists all its points.
    parts = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / POINTS)))).repartition("source_no", "part")
    last = F.least((F.col("part") + 1) * POINTS, F.col("blocks")) - 1
    points = parts.select("source_no", F.explode(F.sequence(F.col("first") + F.col("part") * POINTS, F.col("first") + last)).alias("point"))
    slots = points.select("source_no", F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long").alias("slot"))
    slots = slots.withColumn("bucket", F.shiftright("slot", max(0, bits - 10)))
    return _running(slots, ["source_no"], "bucket", ["slot"], F.lit(1)).select("slot", "source_no", F.col("before").alias("block"))


def mix_sources(docs: DataFrame, sizes: Column | None = None, id_column: str = "doc_id", source_column: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS,
                block_tokens: int = BLOCK_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Schedule documents into a mixture.

    Returns the documents with ``size``, ``source_size``, ``target``, their source's number ``source_no`` and
    their place ``before`` in its line, and the pieces of the mixture: ``id``, ``source_no`` and ``before`` of
    the document, ``pass`` (0 for the first time a document is used), ``slot``, ``start`` in the source's
    repeated line, and ``tokens``. Every piece lies within one slot; by ``slot`` and ``start`` they are in order.
    """
    sized = materialize(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), (text_size(F.col("text")) if sizes is None else sizes).alias("size")))
    targets = source_targets(sized, weights, share, most)
    wanted = F.round("target").cast("long")
    targets = materialize(targets.withColumns({
        "source_no": F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")), "blocks": F.ceil(wanted / block_tokens)}))
    rows = sized.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, sized["source"].eqNullSafe(targets["source"])).drop("source", "blocks")
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)))
    rows = materialize(_running(rows, ["source_no"], "bucket", [F.xxhash64(F.lit(1), "id"), "id", "size"], F.col("size")))

    # A source's line in blocks, as often as it may repeat. The slots choose among them.
    start = F.col("before") + F.col("pass") * F.col("source_size")
    pieces = (rows.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))))
              .withColumns({"start": start, "end": start + F.col("size")})
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_tokens), F.floor((F.col("end") - 1) / block_tokens))))
              .withColumns({"start": F.greatest("start", F.col("block") * block_tokens), "end": F.least("end", (F.col("block") + 1) * block_tokens)}))
    pieces = pieces.join(slot_schedule(targets), ["source_no", "block"])
    # The last block of a source ends at its target.
    pieces = pieces.withColumn("tokens", F.least("end", wanted) - F.col("start")).where("tokens > 0")
    return rows.select("id", "size", "source_size", "target", "source_no", "before"), pieces.select("id", "source_no", "before", "pass", "slot", "start", "tokens")


def mixture_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes of every document of a data folder, and the slot in which it first does (null: never)."""
    rows, pieces = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    # Documents with words differ in their place, even if their ids are equal.
    taken = pieces.groupBy("source_no", "before", F.lit(True).alias("has_words")).agg(F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot"))
    rows = rows.withColumn("has_words", F.col("size") > 0).join(taken, ["source_no", "before", "has_words"], "left")
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the order of the mixture, each as often as the mixture uses it, with their columns unchanged."""
    _, pieces = mix_sources(docs)
    begun = materialize(pieces.groupBy("id", "pass").agg(F.min(F.struct("slot", "start")).alias("place")))
    begun = F.broadcast(begun) if begun.count() <= 1_000_000 else begun
    # The document travels as one value, so that its columns may have any names.
    return docs.select(F.struct("*").alias("document")).join(begun, F.col("document.doc_id") == F.col("id")).orderBy("place").select("document.*")
