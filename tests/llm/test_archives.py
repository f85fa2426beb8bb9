"""Archives read back give every payload; revisits point at the smallest page with their payload."""

import hashlib

import pyarrow.fs as pafs
import zstandard

from fleetlake.llm.archives import DICTIONARY_MAGIC, read_archives, records, write_archives


def rows():
    body = lambda i: f"<html><body><nav>Home | About | Contact</nav><p>Article number {i} says {i * i}</p>" + "é" * 60 + "</body></html>"
    out = [(i, f"http://a.example/{i}", body(i % 700)) for i in range(1500)]
    return out + [(2000, None, None), (2001, "http://a.example/\n x", ""), (2002, "u", "short"), (2003, "u", "short"), (None, "u", body(5))]


def test_round_trip(spark):
    archives = write_archives(spark.createDataFrame(rows(), "page_id long, url string, html string").repartition(3))
    got = {r.page_id: r for r in read_archives(archives).collect()}
    first = {}
    for page, _, html in rows():
        if len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page), page) if page is not None else first[html]
    assert len(got) == len(rows())
    for page, url, html in rows():
        payload, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        refers = first.get(html, page)
        assert (r.record_type, r.refers_to) == (("response", None) if refers == page else ("revisit", refers))
        assert r.payload == (payload if refers == page else None)


def test_dictionary_leads_and_records_stand_alone(spark):
    path = write_archives(spark.createDataFrame(rows(), "page_id long, url string, html string").coalesce(1)).collect()[0].path
    files, path = pafs.FileSystem.from_uri(path)
    data = files.open_input_stream(path).read()
    size = int.from_bytes(data[4:8], "little")
    assert int.from_bytes(data[:4], "little") == DICTIONARY_MAGIC
    first = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data[8:8 + size])).decompressobj()
    assert first.decompress(data[8 + size:]).startswith(b"WARC/1.1\r\n") and first.unused_data
    assert sum(1 for _ in records(files.open_input_stream(path))) == len(rows())


def test_no_pages(spark):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
