"""Writing pages to WARC archives, and reading archives that may be damaged.

The reader checks every record: its version line, its length, the blank lines
after it and the digest of its payload.  After a failed check it searches on
for the next compressed member or version line that holds a sound record, and
reports the bytes in between as a gap.

Odd rows: a null html is an empty payload; a null url leaves the address out;
a null page_id gives a record without a number.  An archive without any record
is one gap; an empty folder gives no rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.sources.tables import read_table
from backlog.workspace import fresh_dir, sized_broadcast, store

END = "\r\n\r\n"
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISITED = 1000
#: Bounds an archive's size: readers take one archive at a time.
PAGES_PER_ARCHIVE = 10_000
PAGE_URN = "urn:page:"

#: A head ends at a blank line; the next version line before one means that it is broken.
HEAD_END = re.compile(rb"\r\n(\r\n|(?=WARC/1\.[01]\r\n))")
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
RECORD = pa.schema([
    ("file", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("problem", pa.string()),
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
COLUMNS = ("file string, begin long, end long, problem string, record_id string, record_type string, url string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page (page_id, url, html) below ``path``.

    Of equal payloads the page with the largest page_id is stored in full; the
    others become revisits that refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    repeated = store(pages.where(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_payloads")
    pages = pages.join(sized_broadcast(repeated), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.col("page_id").isNull() & F.col("original").isNotNull())

    def field(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(page):
        return F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("page_id"))), field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Payload-Length", F.col("size").cast("string")),
        field("WARC-Refers-To", F.when(revisit, urn(F.col("original")))), field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")))
    # The two blank lines that end a record are the writer's line separator.
    (pages.select(record.alias("value")).write.option("lineSep", END).option("compression", "none")
     .option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(path))


def _page(urn: str | None) -> str | None:
    return urn.strip("<>").removeprefix(PAGE_URN) or None if urn else None


def parse_record(data: bytes, at: int) -> tuple[dict | None, int, str | None]:
    """The record at ``at``, where it ends, and what is wrong with it if anything."""
    head = HEAD_END.search(data, at) if START.match(data, at) else None
    if not head or not head[1]:
        return None, at, "no record head"
    body, lines = head.end(), data[at:head.start()].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = head.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None, at, "no length"
    begin = body
    end = begin + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return None, at, "wrong length"
    payload, revisit = data[begin:end], head.get("warc-type") == "revisit"
    digest, stated = sha1(payload).hexdigest(), head.get("warc-payload-digest", "").removeprefix("sha1:")
    if re.fullmatch("[0-9a-f]{40}", stated) and not revisit and stated != digest:
        return None, end + 4, "wrong digest"
    size = head.get("warc-payload-length", "") if revisit else ""
    return {"record_id": _page(head.get("warc-record-id")), "record_type": head.get("warc-type"),
            "url": head.get("warc-target-uri"), "refers_to": _page(head.get("warc-refers-to")),
            "payload_bytes": int(size) if size.isdigit() else len(payload),
            "payload_digest": stated if revisit else digest, "payload": payload}, end + 4, None


def unpack_member(data: bytes, at: int) -> tuple[bytes | None, int]:
    """The content of the gzip member at ``at`` and where it ends; None if it is damaged."""
    unpack, parts, view = zlib.decompressobj(31), [], memoryview(data)
    try:
        while not unpack.eof and at < len(data):
            parts.append(unpack.decompress(view[at:at + (1 << 20)]))
            at = min(at + (1 << 20), len(data)) - len(unpack.unused_data)
    except zlib.error:
        return None, at
    return (b"".join(parts) if unpack.eof else None), at


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive in order, and a row with ``problem`` for every gap between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        if data[at:at + 3] == b"\x1f\x8b\x08":
            content, end = unpack_member(data, at)
            found = list(salvage(content)) if content is not None else []
            wrong = "damaged member" if content is None else None
            if found and all(r["problem"] for r in found):
                found, wrong = [], found[0]["problem"]
            found = [r | {"begin": at, "end": end} for r in found]
        else:
            record, end, wrong = parse_record(data, at)
            found = [record | {"begin": at, "end": end, "problem": None}] if record else []
        if wrong:
            gap, problem = (at, wrong) if gap is None else (gap, problem)
            following = START.search(data, end if wrong == "wrong digest" else at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"begin": gap, "end": at, "problem": problem}
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield {"begin": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives below ``path``; gaps have a ``problem`` and no record columns."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"file": file.as_py()} | row)
                    held += len(row.get("payload", b""))
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(records, COLUMNS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: what each page is stored as."""
    path = fresh_dir(spark, "page_archives")
    pages = read_table(spark, tables_dir, "pages")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).where("problem is null").select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url")
