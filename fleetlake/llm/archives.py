"""Web archives (WARC 1.1) whose records are compressed one by one with a shared dictionary.

Each archive begins with a skippable frame that holds its Zstandard dictionary, so
any record can be read by itself and the file needs nothing beside it.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.staging import stored
from .arrays import shuffle_partitions, slices, small_batches

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on an archive's first records, up to this size.
SAMPLE_BYTES = 4 << 20
LEAST_REVISIT = 100
DATE = "1970-01-01T00:00:00Z"


def write_archives(pages: DataFrame, folder: str | None = None, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write one archive for each partition of ``pages`` and return their paths.

    Of the rows with equal payloads of at least ``least_revisit`` bytes the one with
    the smallest id is a response and the others revisit it; shorter payloads are all
    responses.  A null payload is empty, a null id comes last, and rows that share
    the smallest id are all responses.  ``folder`` must be one that all executors
    reach; it defaults to a fresh one under the shared state folder.  Archives have
    unique names, and only those of tasks that ended well are returned, so a
    repeated task does no harm.
    """
    spark = pages.sparkSession
    small_batches(spark)
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"),
                        payload.alias("text"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    # Written, so that Spark can split the join on a payload that very many pages share.
    first = stored(rows.where(F.octet_length("text") >= least_revisit).groupBy("digest").agg(
        F.min("page").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "repeated-payloads")
    return stored(rows.join(first, "digest", "left").mapInArrow(
        _writer(folder or scratch_path(spark, "archives")), "path string, records long, bytes long"), "archive-list")


def _record(page: int | None, url: str | None, text: str, digest: str, first: int | None) -> bytes:
    payload = text.encode("utf-8", "replace")
    revisit = first is not None and first != page
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
             f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{first}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _trained(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8, level=3)
    except zstandard.ZstdError:  # too few records to learn from
        return None


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*row) for part in slices(batches)
                   for row in zip(*(part.column(c).to_pylist() for c in ("page", "url", "text", "digest", "first"))))
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        dictionary = _trained(sample)
        count = 0
        with files.open_output_stream(path) as out:
            if dictionary is not None:
                data = dictionary.as_bytes()
                out.write(DICTIONARY_MAGIC.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data)
            packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
            for source in (sample, records):
                for record in source:
                    out.write(packer.compress(record))
                    count += 1
            size = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path.rsplit('/', 1)[1]}"]), pa.array([count]), pa.array([size])],
                                         ["path", "records", "bytes"])
    return run


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives whose ``path`` is given.

    ``payload`` is null for a revisit, whose payload the record it refers to holds;
    ``payload_bytes`` and ``payload_digest`` describe the full payload of either.
    """
    slots = shuffle_partitions(archives.sparkSession)
    return archives.select("path").repartition(slots, "path").mapInArrow(
        _read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
               "payload binary")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in an open archive."""
    head = stream.read(8)
    dictionary = None
    if head[:4] == DICTIONARY_MAGIC.to_bytes(4, "little"):
        dictionary = zstandard.ZstdCompressionDict(stream.read(int.from_bytes(head[4:], "little")))
        head = b""
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        _Rest(head, stream), read_across_frames=True), 1 << 20)
    while line := reader.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a record must begin with its version")
        fields = {}
        while (line := reader.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, reader.read(int(fields["content-length"]))
        reader.read(4)


class _Rest:
    """A stream with its first bytes put back."""

    def __init__(self, head: bytes, stream):
        self.head, self.stream = head, stream

    def read(self, size: int = -1) -> bytes:
        head, self.head = self.head, b""
        return head or self.stream.read(size)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda urn: int(digits) if (digits := urn[len("<urn:page:"):-1]) else None
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
    for batch in batches:
        for uri in batch.column("path").to_pylist():
            files, path = pafs.FileSystem.from_uri(uri)
            rows, size = [], 0
            with files.open_input_stream(path) as stream:
                for fields, block in records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                    revisit = fields["warc-type"] == "revisit"
                    rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                                 number(fields["warc-refers-to"]) if revisit else None,
                                 fields["warc-payload-digest"].removeprefix("sha256:"), length, None if revisit else payload))
                    size += len(block)
                    if size > 4 << 20:
                        yield as_batch(rows)
                        rows, size = [], 0
            if rows:
                yield as_batch(rows)
