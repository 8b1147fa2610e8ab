"""Web archives: pages as WARC files, and a capture index merged from all of them.

``write_archives`` writes one WARC 1.1 record per page. Of pages with equal payloads of at
least ``REVISIT_BYTES``, the one with the largest id holds the payload, and the others are revisit
records that refer to it. The files are plain, uncompressed WARC files. Spark's text sink
writes them, so a lost task leaves no half-written file behind.

``archived_captures`` reads archives back. Each file gives a run of captures sorted by URL key,
time and page. The runs are then merged, one range of captures per task: a loser tree picks
the next capture from the heads of all runs. Ranges are cut by key, time and page, so a URL
with very many captures is spread over several tasks. In the order of ``range`` and ``position``
the result is the history of every URL.

A null payload is empty. A null or empty URL has an empty key and comes first. A page without a
capture time gets one from its id, which counts pages in the order of their capture. Other
columns of the table are ignored, whatever their names. An empty table gives no captures.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.session import materialize, shared_path

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 16 << 20
"""Intended size of a file: as many records as have this size on average. Tasks read files whole, so this bounds their memory; larger pages give a larger file."""
BROADCAST_REVISITS = 4_000_000
"""Revisits (two ids each) that are broadcast at most; above it Spark joins by shuffling the pages."""
RANGE_CAPTURES = 200_000
"""Captures that one task merges."""

_RECORD_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = pa.schema([("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("page_id", pa.int64()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("file", pa.string()), ("offset", pa.int64())])
_COLUMNS = "url_key string, captured_at timestamp, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, file string, offset long"


def _header(name: str, value: Column) -> Column:
    """One header line; a null value leaves it out."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", time_column: str | None = None,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` as WARC files to the new folder ``path``. Ids are whole numbers and distinct."""
    given = F.lit(None).cast("timestamp") if time_column is None else F.col(time_column).cast("timestamp")
    counted = F.timestamp_seconds(F.pmod(F.col(id_column).cast("long"), F.lit(1 << 32)))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.nullif(F.col(url_column), F.lit("")).alias("url"), F.coalesce(payload_column, F.lit("")).alias("payload"),
                        F.to_utc_timestamp(F.coalesce(given, counted), F.current_timezone()).alias("at"))
    # Only ids and digests are compared, and equal digests are reduced to one row before they are shuffled.
    digests = materialize(rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")))
    large = digests.where(F.col("size") >= REVISIT_BYTES)
    holders = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = materialize(large.join(holders, "digest").where("page_id <> holder").select("page_id", "holder"))
    revisits = F.broadcast(revisits) if revisits.count() <= BROADCAST_REVISITS else revisits

    held = F.col("holder").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(held, "revisit").otherwise("response")), _header("WARC-Record-ID", _record_id("page_id")),
        _header("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.when(F.col("url").rlike(r"^[\x21-\x7E]+$"), F.col("url")).otherwise(F.url_encode("url"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        _header("WARC-Refers-To", _record_id("holder")), _header("WARC-Profile", F.when(held, _PROFILE)),
        F.lit("Content-Type: application/http;msgtype=response\r\n"), _header("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"))
    count, size = digests.agg(F.count("*"), F.sum("size")).first()
    (rows.join(revisits, "page_id", "left").withColumn("block", F.concat(http, F.when(held, "").otherwise(F.col("payload"))))
     .select(record.alias("value"))
     .write.option("lineSep", _RECORD_END.decode()).option("maxRecordsPerFile", max(1, count * archive_bytes // max(size or 0, 1))).text(path))


def url_key(url: str) -> str:
    """The key that sorts captures by site: the host's parts from last to first, then path and query, in lower case.

    The scheme, a leading ``www``, the fragment and closing slashes make no difference.
    """
    host, path = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\d*\.)?([^/?#]*)([^#]*)", url.lower(), re.DOTALL).groups()
    return f"{','.join(reversed(host.split('.')))}){path.rstrip('/')}" if url else ""


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers (names in lower case) and block of every record of an uncompressed WARC file."""
    at = 0
    while at < len(archive):
        end = archive.index(_RECORD_END, at)
        lines = archive[at:end].decode().split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        begin = end + len(_RECORD_END)
        size = int(headers["content-length"])
        yield at, headers, archive[begin:begin + size]
        at = begin + size + len(_RECORD_END)


def _captures(file: str, archive: bytes) -> list[tuple]:
    """The captures of one archive, sorted. Size and digest are taken from the payload, or for revisits from their headers."""
    number = lambda record_id: int(record_id.rpartition(":")[2].rstrip(">"))
    rows = []
    for offset, headers, block in read_records(archive):
        if (kind := headers.get("warc-type")) not in ("response", "revisit"):
            continue
        head, _, payload = block.partition(_RECORD_END)
        if kind == "response":
            refers, size, digest = None, len(payload), hashlib.sha1(payload).hexdigest()
        else:
            refers, digest = number(headers["warc-refers-to"]), headers["warc-payload-digest"].rpartition(":")[2]
            size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
        at = datetime.strptime(headers["warc-date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
        rows.append((url_key(headers.get("warc-target-uri", "")), at, number(headers["warc-record-id"]), kind, refers, size, digest, file, offset))
    return sorted(rows, key=lambda row: row[:3])


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there, so the next winner meets one run per level."""
    left = [iter(run) for run in runs]
    advance = lambda i: (False, item) if (item := next(left[i], None)) is not None else (True, ())
    size = len(runs)
    heads, winner, loser = [advance(i) for i in range(size)], [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (b, a) if heads[b] < heads[a] else (a, b)
    best = winner[1] if size > 1 else 0
    while size and not heads[best][0]:
        yield heads[best][1]
        heads[best] = advance(best)
        node = (best + size) // 2
        while node:
            if heads[loser[node]] < heads[best]:
                best, loser[node] = loser[node], best
            node //= 2


def archived_captures(spark: SparkSession, path: str, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """Every capture of the archives in folder ``path``, with its place in the order of all captures and in its file."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, archive in zip(*batch.columns):
                run = _captures(file.as_py(), archive.as_buffer().to_pybytes())
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*run), CAPTURES)] if run else [pa.array([], f.type) for f in CAPTURES], schema=CAPTURES)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, CAPTURES)
        runs: dict[str, list[tuple]] = {}
        for row in zip(*(table.column(name).to_pylist() for name in ("url_key", "captured_at", "page_id", "file")), range(len(table))):
            runs.setdefault(row[3], []).append(row)
        # Spark may deliver the blocks of a run in another order; sorting costs nothing where they are in order.
        order = [row[4] for row in merge_runs([sorted(run) for run in runs.values()])]
        ordered = table.take(pa.array(order, pa.int64())).append_column("position", pa.array(range(len(order)), pa.int64()))
        yield from ordered.combine_chunks().to_batches()

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = materialize(files.mapInArrow(index, _COLUMNS))
    ranges = runs.count() // range_captures + 1
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, f"{_COLUMNS}, position long").withColumn("range", F.spark_partition_id())


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages of ``data_dir`` in a new folder below the shared one and read their captures back."""
    path = posixpath.join(shared_path(spark, "archives"), uuid.uuid4().hex)
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return archived_captures(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "range", "position", "file", "offset")
