"""Archives read back record by record, against the pages they were written from."""

from __future__ import annotations

import hashlib
import random
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pytest
from conftest import frame

from duet.llm.web_archive import archived_captures, merge_runs, read_records, url_key, write_archives


def test_runs_are_merged_in_order():
    rng = random.Random(4)
    for k in (0, 1, 2, 3, 7, 40):
        runs = [sorted((rng.randrange(50), i) for _ in range(rng.randrange(20))) for i in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


@pytest.mark.parametrize("url, key", [("http://www.b.example.org/A/?q=1#top", "org,example,b)/a/?q=1"), ("b.example.org", "org,example,b)"), ("", ""), ("https://x.org/a//", "org,x)/a")])
def test_url_keys(url, key):
    assert url_key(url) == key


def test_captures_equal_the_pages(spark, tmp_path):
    same = "é" * 600
    fake = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up for the test: a page that looks like a record
    pages = [(1, "http://a.org/x", same), (2, "http://a.org/x", same), (3, None, same), (4, "", None), (5, "http://b.org/ü y", ""), (6, "http://a.org/x", "short"), (7, "http://c.org", "short"),
             (8, "http://a.org/%20", fake * 40), (9, "http://a.org/x#f", "a" * 999), (10, "http://a.org/x", "a" * 999), (11, "http://d.org", "z" * 1000), (12, "http://d.org", "z" * 1000)]
    docs = frame(spark, [(*p, "extra") for p in pages], "page_id long, url string, html string, payload string")
    path = str(tmp_path / uuid.uuid4().hex)
    write_archives(docs, path, archive_bytes=5000)
    got = archived_captures(spark, path, range_captures=5).collect()
    holder = {p: max(i for i, _, q in pages if q == p) for _, _, p in pages if p and len(p.encode()) >= 1000}
    expected = {i: (len((p or "").encode()), hashlib.sha1((p or "").encode()).hexdigest(), holder.get(p) if holder.get(p, i) != i else None) for i, _, p in pages}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == expected and len(got) == len(pages)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    ordered = [(r.url_key, r.page_id) for r in sorted(got, key=lambda r: (r.range, r.position))]
    assert ordered == sorted(ordered) and len({r.range for r in got}) > 1 and len({r.file for r in got}) > 1
    for r in got:  # offsets lead to the records
        with open(r.file.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            _, headers, block = next(read_records(file.read()))
        assert headers["warc-record-id"] == f"<urn:page:{r.page_id}>"
        if r.record_type == "response":
            assert block.partition(b"\r\n\r\n")[2] == (pages[r.page_id - 1][2] or "").encode()


def test_given_times_and_empty_tables(spark, tmp_path):
    at = datetime(2024, 2, 29, 12, tzinfo=timezone.utc)
    docs = spark.createDataFrame([(1, "http://a.org", "x", at), (2, "http://a.org", "y", None)], "page_id long, url string, html string, seen timestamp")
    write_archives(docs, str(tmp_path / "a"), time_column="seen")
    assert [r.page_id for r in archived_captures(spark, str(tmp_path / "a")).orderBy("range", "position").collect()] == [2, 1]
    assert f"WARC-Date: {at:%Y-%m-%dT%H:%M:%SZ}" in "".join(p.read_text() for p in Path(tmp_path / "a").glob("part-*"))
    write_archives(docs.limit(0), str(tmp_path / "b"))
    assert archived_captures(spark, str(tmp_path / "b")).count() == 0


def test_pages_are_archived_where_they_lie(spark, tmp_path):
    docs = spark.range(0, 40, 1, 1).selectExpr("id AS page_id", "'http://a.org' AS url", "repeat('x', 100) AS html")
    write_archives(docs, str(tmp_path / "a"), archive_bytes=1000)
    files = {}
    for r in archived_captures(spark, str(tmp_path / "a")).collect():
        files.setdefault(r.file, []).append(r.page_id)
    assert sorted(sorted(ids) for ids in files.values()) == [list(range(first, first + 10)) for first in (0, 10, 20, 30)]
