"""Archives round-trip, whatever their compression."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from rowtide.llm import warc

PAGES = [(1, "http://a.example/", "<p>é</p>"), (2, "http://b.example/x y", "<p>é</p>"), (3, None, None), (4, "", ""),
         (5, "http://c.example/\n", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 3), (None, "http://d.example", "<p>é</p>"),
         (7, "http://e.example/ü", "x" * 300_000), (1, "http://a.example/", "<p>é</p>")]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    got = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in warc.archive_pages(pages).collect()), key=str)
    first = {"<p>é</p>": 1, "": 3}
    want = []
    for i, _, html in PAGES:
        data = (html or "").encode()
        whole = first.get(html or "", i) == i
        want.append((i or 0, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if whole else "revisit", None if whole else first[html or ""]))
    assert got == sorted(want, key=str)
    assert warc.archive_pages(pages.limit(0)).collect() == []


@pytest.mark.parametrize("members", [1, 3])
def test_normalised_records_can_be_fetched_alone(spark, tmp_path, members):
    made = [warc.make_record(i, f"http://x.example/{i}", b"page %d" % i, None, False, "2020-01-01T00:00:00Z") for i in range(9)]
    parts = [b"".join(made[k::members]) for k in range(members)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    index = warc.normalise_archives(spark.createDataFrame([(str(tmp_path / "crawl.warc.gz"),)], "path string"))
    for r in index.collect():
        data = open(r.path, "rb").read()[r.offset:r.offset + r.length]
        assert gzip.decompress(data) == made[int(r.record_id.rpartition(":")[2])]
        assert f"{r.offset}\t{r.length}\t{r.record_id}\tresponse\n" in open(f"{r.path}.index").read()
    assert {(r.page_id, r.payload) for r in warc.read_records(index).collect()} == {(i, b"page %d" % i) for i in range(9)}


def test_truncated_archive_is_refused(spark, tmp_path):
    record = warc.make_record(1, "http://x.example/", b"page", None, False, "2020-01-01T00:00:00Z")
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record[:-8]))
    with pytest.raises(Exception, match="ends within a record"):
        warc.normalise_archives(spark.createDataFrame([(str(tmp_path / "cut.warc.gz"),)], "path string"))
