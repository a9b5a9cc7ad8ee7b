"""Pages written as archives and read back."""

import glob
import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from gridtally.llm.archives import archive_index, normalise_archives, page_records, pages_archived, read_records, write_archives

PAGES = [
    (1, "http://a.example/x", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://a.example/y z\r\nWARC-Type: none", "<p>same</p>"),
    (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\n"), (6, "u", "größer\n漢字\x00\x85" * 9), (7, "u", "x" * 3_000_000),
    (None, "u", "<p>unnamed</p>"), (8, "u", "\r\n"),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_every_page_comes_back(spark, pages, tmp_path):
    pages.selectExpr("*", "1 bytes", "'x' digest", "2 salt").repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    largest = {payload: max((i or 0) for i, own in payloads.items() if own == payload) or None for payload in payloads.values()}
    wanted = set()
    for i, payload in payloads.items():
        original = largest[payload]
        revisit = i != original
        wanted.add((i, len(payload), b32encode(sha1(payload).digest()).decode(), "revisit" if revisit else "response", original if revisit else None))
    found = [tuple(row) for row in pages_archived(spark, str(tmp_path)).collect()]
    assert set(found) == wanted and len(found) == len(PAGES)


def test_each_record_is_a_member_at_its_offset(spark, pages, tmp_path):
    streams, archives = str(tmp_path / "streams"), str(tmp_path / "archives")
    write_archives(page_records(pages, "2020-01-02T03:04:05Z", smallest=5).repartition(2), streams)
    assert normalise_archives(spark, streams, archives) == len(PAGES)
    assert normalise_archives(spark, streams, archives) == len(PAGES)
    whole = lambda folder: sorted(gzip.open(name).read() for name in glob.glob(f"{folder}/*.gz"))
    assert whole(streams) == whole(archives) and len(glob.glob(f"{archives}/*")) == 2 * len(whole(streams))
    index = archive_index(spark, archives)
    one = read_records(index.where(F.col("record_id") == "<urn:page:6>")).collect()
    assert [(r.payload.decode(), r.target_uri, r.record_type) for r in one] == [(PAGES[6][2], "u", "response")]
    kinds = {r.record_id: (r.record_type, r.target_uri) for r in index.join(read_records(index).select("record_id", "target_uri"), "record_id").collect()}
    # Payloads below the smallest size are kept each, and a line break in an address adds no field.
    assert kinds["<urn:page:3>"][0] == kinds["<urn:page:4>"][0] == "response" and kinds["<urn:page:2>"] == ("revisit", None)
    assert kinds["<urn:page:9>"] == ("response", "http://a.example/y%20z%20%20WARC-Type:%20none")


def test_no_pages(spark, pages, tmp_path):
    pages.where("false").write.parquet(str(tmp_path / "pages.parquet"))
    assert pages_archived(spark, str(tmp_path)).count() == 0
