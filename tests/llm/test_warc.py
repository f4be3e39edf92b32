"""Archives read back exactly, with each shared payload stored once."""

import hashlib
from collections import Counter

from roadcast.llm.warc import read_archives, resolve_revisits, write_archives
from roadcast.session import work_path


def test_round_trip(spark):
    big, tricky = "é" * 600, "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    rows = [(1, "http://a/ b\r\nX: y", big), (2, "http://a/é", big), (5, None, big), (5, None, big), (3, "u", "small"),
            (4, "u", "small"), (6, "u", None), (7, "", ""), (None, "u", big), (8, "u", tricky), (9, "u", tricky),
            (None, "u", "x" * 1000), (None, "u", "x" * 1000), (10, "u", "y" * 999), (11, "u", "y" * 999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    files = write_archives(resolve_revisits(pages), work_path(spark, "warc"))
    got = read_archives(files).collect()
    assert len(got) == len(rows)
    original = {hashlib.sha1(big.encode()).hexdigest(): 5, hashlib.sha1(tricky.encode()).hexdigest(): 9}
    expected = Counter()
    for page, _, html in rows:
        data = (html or "").encode()
        digest = hashlib.sha1(data).hexdigest()
        to = original.get(digest)
        to = None if to == page else to
        expected[page, len(data), digest, "revisit" if to else "response", to, None if to else data] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in got) == expected
    assert "http://a/%20b%0D%0AX:%20y" in {r.url for r in got}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(resolve_revisits(pages), work_path(spark, "warc"))).count() == 0
