"""Web archives (WARC) with one Zstandard frame per record.

A file starts with a skippable frame that holds the compression dictionary of its records, and
goes on with one frame per record, so that a reader can decode a record without those before
it. Files are written by Spark's text writer: it commits each task's file at once, wherever the
output folder is, and a lost executor leaves no half-written archive. The writer needs a
separator between rows, which here is an empty skippable frame that every reader passes over.

Pages with equal payloads are stored once. The page with the smallest id is a response record,
and the others are revisit records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.common import record_batches
from outletlens.session import scratch_path
from outletlens.sources.tables import read_table

#: First bytes of frames: a dictionary, any skippable frame (after its low digit), a record.
DICTIONARY_MAGIC, SKIPPABLE_MAGIC, FRAME_MAGIC = b"\x5d\x2a\x4d\x18", b"\x2a\x4d\x18", b"\x28\xb5\x2f\xfd"
SEPARATOR = "P*M\x18\0\0\0\0"
#: The dictionary is trained on at most this many pages, of at most this many characters each.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 20_000, 65_536
RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")
RECORDS = pa.schema({"record_type": pa.string(), "page_id": pa.int64(), "refers_to": pa.int64(), "url": pa.string(),
                     "payload_bytes": pa.int64(), "payload_digest": pa.string(), "problem": pa.string(),
                     "payload": pa.binary()})


def _train(pages: DataFrame) -> bytes:
    """A compression dictionary, or none where the pages are too few or too short for one."""
    rows = pages.where("length(html) > 0").select(F.substring("html", 1, SAMPLE_CHARS)).limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, date: str, html: str | None) -> bytes:
    payload = (html or "").encode("utf-8", "replace")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(digest)).decode()
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:sha1:{hashlib.sha1(f'{url} {digest}'.encode()).hexdigest()}"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _compress(batches: Iterator[pa.RecordBatch], dictionary: bytes, date: str) -> Iterator[pa.RecordBatch]:
    def frames() -> Iterator[tuple[bytes]]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor, first = zstandard.ZstdCompressor(level=6, dict_data=trained), True
        for batch in batches:
            for row in zip(*batch.columns):
                if first and dictionary:
                    yield (DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary,)
                first = False
                page_id, url, digest, refers_to, html = (x.as_py() for x in row)
                yield (compressor.compress(_record(page_id, url, digest, refers_to, date, html)),)

    return record_batches(frames(), pa.schema({"frame": pa.binary()}))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` to ``*.warc.zst`` files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes only the one with the smallest
    id keeps its payload. Null html is an empty payload. Rows without an id refer to the
    smallest id of their payload, and are responses if there is none. One file is written per input
    partition.
    """
    keyed = pages.select("page_id", "url", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"), "html")
    shared = (keyed.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = keyed.join(shared, "digest", "left").select("page_id", "url", "digest", refers_to.alias("refers_to"), "html")
    dictionary, date = _train(pages), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = rows.mapInArrow(lambda b: _compress(b, dictionary, date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)
    spark = pages.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-"):
            files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix(".txt") + ".warc.zst"))


def _parse(record: bytes) -> tuple:
    """A row of ``RECORDS`` from one decoded record, with the first problem found in it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    kind, length = headers.get("warc-type"), headers.get("content-length", "")
    page_id, refers_to = (int(m[1]) if (m := RECORD_ID.fullmatch(headers.get(h, ""))) else None
                          for h in ("warc-record-id", "warc-refers-to"))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    problem, size, payload = None, None, b""
    if not version.startswith("WARC/") or not kind or "warc-record-id" not in headers or "warc-date" not in headers:
        problem = "missing header"
    elif not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        problem = "wrong length"
    else:
        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(stated[1]) if stated else len(payload)
        if kind == "response" and size != len(payload):
            problem = "wrong payload length"
        elif kind == "response" and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            problem = "wrong digest"
    return kind, page_id, refers_to, headers.get("warc-target-uri"), size, digest, problem, payload


def _decode(content: memoryview, chunk: int = 1 << 16) -> Iterator[tuple]:
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic = bytes(content[at:at + 4])
        if magic[1:] == SKIPPABLE_MAGIC and magic[0] >> 4 == 5:
            end = at + 8 + int.from_bytes(content[at + 4:at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC:
                held = bytes(content[8:end])
                held = zstandard.ZstdDecompressor().decompress(held) if held.startswith(FRAME_MAGIC) else held
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at = end
            continue
        frame, parts, end = decompressor.decompressobj(), [], at
        try:
            while not frame.eof and end < len(content):
                parts.append(frame.decompress(content[end:end + chunk]))
                end = min(end + chunk, len(content))
            if not frame.eof:
                raise zstandard.ZstdError("the file ends inside a frame")
            at = end - len(frame.unused_data)
            yield _parse(b"".join(parts))
        except zstandard.ZstdError:
            yield None, None, None, None, None, None, "damaged frame", b""
            following = bytes(content[at + 1:]).find(FRAME_MAGIC)
            at = at + 1 + following if following >= 0 else len(content)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ``*.warc.zst`` files in ``path``, one row each.

    ``payload`` is empty for revisits, whose ``payload_bytes`` and ``payload_digest`` describe the
    payload of the record they refer to. A record whose headers, lengths or digest are wrong has
    ``problem`` set, and reading goes on with the next frame. A file is decoded within one task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches((row for batch in batches for content in batch.column(0)
                               for row in _decode(memoryview(content.as_buffer()))), RECORDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return files.select("content").mapInArrow(read, "record_type string, page_id long, refers_to long, url string, "
                                                    "payload_bytes long, payload_digest string, problem string, "
                                                    "payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and describe the records that read back from them."""
    path = scratch_path(spark, "web-archive")
    write_archives(read_table(spark, root, "pages", ["page_id", "url", "html"]), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
