"""WARC archives: writing pages, and making whole-file gzip archives addressable.

An archive compressed as one gzip stream must be inflated from its start to reach any
record.  The normaliser inflates such a stream once and writes every record as a gzip
member of its own, which is still one valid archive, and beside it an index of offsets
by which a record can be read alone.

Spark's text writer puts all files into place, so jobs work on any storage and survive
lost executors.  It ends every row with a separator; here that is the last byte of
each member, which is always zero (see ``as_member``).
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
CHUNK = 1 << 16
INDEX = (
    "file string, offset long, length long, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long"
)


def originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``digest`` and ``original``, the largest ``page_id``, of payloads of at least ``least_bytes`` found twice or more."""
    rows = pages.where(F.octet_length("html") >= least_bytes).groupBy(F.sha1("html").alias("digest"))
    return rows.agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def record(date: str) -> Column:
    """One WARC record without its closing blank lines; a revisit has only the HTTP header."""
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        F.lit("Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(END),
    )
    revisit = F.col("original").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.when(revisit, line("WARC-Refers-To", urn("original"))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write(pages: DataFrame, path: str, least_bytes: int = 1000, per_file: int = 5_000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives of one gzip stream each.

    Of pages with equal payloads of at least ``least_bytes`` bytes only the one with the
    largest ``page_id`` is stored; the others become revisit records that refer to it.
    Null payloads are stored as empty ones.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    known = rows.withColumn("digest", F.sha1("html")).join(originals(rows, least_bytes), "digest", "left")
    own = F.col("original").eqNullSafe(F.col("page_id"))
    known = known.withColumn("original", F.when(~own, F.col("original")))
    writer = known.select(record(date).alias("value")).write.option("maxRecordsPerFile", per_file)
    writer.option("compression", "gzip").option("lineSep", END).text(path)


def inflate(content: bytes) -> Iterator[bytes]:
    """The data of a gzip file in chunks, also of several members one after another."""
    stream, view = zlib.decompressobj(31), memoryview(content)
    for at in range(0, len(view), CHUNK):
        part = bytes(view[at : at + CHUNK])
        while part:
            yield stream.decompress(part)
            part = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(31)


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, from ``WARC/`` to the closing blank lines, holding one at a time."""
    held = bytearray()
    need = 0
    for chunk in chunks:
        held += chunk
        while True:
            if not need:
                head = held.find(END.encode())
                if head < 0:
                    break
                size = re.search(rb"\r\nContent-Length: *(\d+)", held[: head + 2], re.IGNORECASE)
                need = head + 4 + int(size[1]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError(f"the archive ends within a record: {bytes(held[:80])!r}")


def as_member(data: bytes) -> bytes:
    """A gzip member that ends in a zero byte.

    The last byte of a member is the highest of its data's 32-bit length.  From 16 MiB
    on that may not be zero, so an empty member follows there.
    """
    member = gzip.compress(data, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and data of every gzip member that holds data."""
    stream, data, start, view = zlib.decompressobj(31), [], 0, memoryview(content)
    for at in range(0, len(view), CHUNK):
        part = bytes(view[at : at + CHUNK])
        end = at + len(part)
        while part:
            data.append(stream.decompress(part))
            part = stream.unused_data
            if stream.eof:
                whole = b"".join(data)
                if whole:
                    yield start, end - len(part) - start, whole
                stream, data, start = zlib.decompressobj(31), [], end - len(part)


def describe(data: bytes) -> tuple:
    """Index columns of one record; digest and size are those of the whole payload.

    A revisit's come from its headers, as the payload lies in the record it refers to.
    """
    head, _, block = data.partition(END.encode())
    fields = dict(re.findall(r"\r\n([^:\r\n]+): ?([^\r\n]*)", head.decode("utf-8", "replace")))
    http, _, payload = block[: -len(END)].partition(END.encode())
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"\r\nContent-Length: *(\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        fields["WARC-Target-URI"],
        fields.get("WARC-Refers-To"),
        digest,
        size,
    )


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives under ``source`` with one gzip member a record; returns the index.

    The archives go to ``target/archives`` and the index to ``target/index``: for each
    record its file, the offset and length of its member, and what its headers say.  An
    archive is read by one task, so ``per_file`` in ``write`` bounds a task's memory.  One
    that ends within a record fails the job.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for data in split_records(inflate(content)):
                    held.append(as_member(data)[:-1])
                    size += len(held[-1])
                    if size > 1 << 24:
                        yield pd.DataFrame({"member": held})
                        held, size = [], 0
                yield pd.DataFrame({"member": held}, dtype=object)

    archives = spark.read.format("binaryFile").load(source).select("content")
    rewritten = archives.mapInPandas(rewrite, "member binary").select(F.col("member").cast("string"))
    rewritten.write.option("lineSep", "\0").text(f"{target}/archives")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in INDEX.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = [(path, at, length, *describe(data)) for at, length, data in members(content)]
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(f"{target}/archives").select("path", "content")
    files.mapInPandas(scan, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")
