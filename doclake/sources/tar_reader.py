"""Streaming tar reader used inside Spark tasks.

This is the one piece of per-archive Python in the library: a tar stream (plain,
gzip, bzip2 or xz) can only be read front to back, so each archive is expanded by
one task.  Everything else (path rewriting, UTF-8 validation, grouping) runs in
the JVM on the rows this module yields.
"""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import tarfile
import zlib
from collections.abc import Iterator

MAGIC = (
    (b"\x1f\x8b", "gzip"),
    (b"BZh", "bzip2"),
    (b"\xfd7zXZ\x00", "xz"),
)

# Errors a damaged or non-tar stream can raise while being read.
READ_ERRORS = (tarfile.TarError, EOFError, OSError, ValueError, zlib.error, lzma.LZMAError)


def compression_of(content: bytes) -> str:
    """Codec named by the leading magic bytes; ``none`` for anything else."""
    for magic, name in MAGIC:
        if content.startswith(magic):
            return name
    return "none"


class StrictInfo(tarfile.TarInfo):
    """Member headers where only the end-of-archive block ends an archive.

    ``tarfile`` takes a damaged, cut or missing header for the end and drops what follows.
    """

    @classmethod
    def fromtarfile(cls, archive):
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(f"damaged header: {error}") from error


class Salvaged(io.RawIOBase):
    """A decompressed stream that hands over everything in front of a damaged place.

    A decompressor's own ``read`` collects several blocks and drops them if a later one is
    damaged or missing.  Here every call gives one block, so the error comes with the next.
    """

    def __init__(self, stream: io.BufferedIOBase) -> None:
        self.stream = stream

    def read(self, size: int = -1) -> bytes:
        return self.stream.read1(size)


def decompressed(content: bytes) -> io.IOBase:
    """The tar stream.  Joined streams are read as one, and checksums are verified at their end."""
    codec, raw = compression_of(content), io.BytesIO(content)
    if codec == "gzip":
        return Salvaged(gzip.GzipFile(fileobj=raw))
    if codec == "none":
        return raw
    return Salvaged({"bzip2": bz2.BZ2File, "xz": lzma.LZMAFile}[codec](raw))


def open_tar(stream: io.IOBase) -> tarfile.TarFile:
    return tarfile.open(fileobj=stream, mode="r|", tarinfo=StrictInfo, bufsize=1 << 17)


def printable(name: str) -> str:
    """A member name whose bytes aren't UTF-8 has them written as ``\\xNN``."""
    return name.encode("utf-8", "surrogateescape").decode("utf-8", "backslashreplace")


def iter_members(content: bytes, with_data: bool = True) -> Iterator[tuple[str | None, bytes | None, int]]:
    """Yield ``(name, data, size)`` for each regular file member, in archive order.

    Directories, links and other entry types are skipped; names are not filtered.
    If the archive cannot be opened, breaks part way, lacks its end block or has a wrong
    checksum, the members read completely so far have been yielded and one final
    ``(None, None, -1)`` marks the failure.  With ``with_data=False`` the bytes are still
    read (a member only counts when it is complete) but not returned.
    """
    try:
        with decompressed(content) as stream:
            with open_tar(stream) as archive:
                for info in archive:
                    if not info.isfile():
                        continue
                    handle = archive.extractfile(info)
                    data = handle.read() if handle is not None else b""
                    yield printable(info.name), (data if with_data else None), len(data)
            while stream.read(1 << 20):  # to the end, where the checksum is
                pass
    except READ_ERRORS:
        yield None, None, -1


def is_utf8(data: bytes) -> bool:
    try:
        data.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def is_tar(content: bytes) -> bool:
    """True when the (possibly compressed) stream starts with a valid tar header."""
    try:
        with decompressed(content) as stream, open_tar(stream):
            return True
    except READ_ERRORS:
        return False


# ---------------------------------------------------------------------------
# Arrow batch functions for ``DataFrame.mapInArrow``.  They import nothing from
# the rest of the library so that they can be shipped to executors by value.

RAW_SCHEMA = (
    "path string, record string, filename string, content binary, "
    "member_bytes bigint, compression string, undecodable boolean"
)

# Output batches are flushed at this many bytes or rows, whichever comes first,
# so one large archive never builds one huge Arrow batch in the Python worker.
FLUSH_BYTES = 32 << 20
FLUSH_ROWS = 4096


def expand_batches(batches, with_data: bool = True):
    """mapInArrow body: archives ``(path, content)`` -> one row per record.

    ``record`` is ``member`` for a regular member, ``error`` for the marker row of
    an archive that failed, and ``summary`` for one row per archive carrying its
    compression (null when the content is not a tar in any supported codec).
    ``undecodable`` tells of a member without its bytes whether they aren't UTF-8.
    """
    import pyarrow as pa

    schema = pa.schema(
        [
            ("path", pa.string()),
            ("record", pa.string()),
            ("filename", pa.string()),
            ("content", pa.binary()),
            ("member_bytes", pa.int64()),
            ("compression", pa.string()),
            ("undecodable", pa.bool_()),
        ]
    )
    columns: dict[str, list] = {name: [] for name in schema.names}
    size = 0

    def add(path, record, filename, data, nbytes, compression, undecodable=None):
        columns["path"].append(path)
        columns["record"].append(record)
        columns["filename"].append(filename)
        columns["content"].append(data)
        columns["member_bytes"].append(nbytes)
        columns["compression"].append(compression)
        columns["undecodable"].append(undecodable)

    def flush():
        batch = pa.RecordBatch.from_pydict(columns, schema=schema)
        for values in columns.values():
            values.clear()
        return batch

    for batch in batches:
        paths = batch.column("path")
        contents = batch.column("content")
        for i in range(batch.num_rows):
            path = paths[i].as_py()
            content = contents[i].as_py() or b""
            codec = compression_of(content) if is_tar(content) else None
            add(path, "summary", None, None, None, codec)
            for name, data, nbytes in iter_members(content):
                if name is None:
                    add(path, "error", "Error", b"" if with_data else None, None, codec)
                elif with_data:
                    add(path, "member", name, data, nbytes, codec)
                    size += nbytes
                else:
                    add(path, "member", name, None, nbytes, codec, not is_utf8(data))
                if size >= FLUSH_BYTES or len(columns["path"]) >= FLUSH_ROWS:
                    size = 0
                    yield flush()
    if columns["path"]:
        yield flush()


def expand_names_batches(batches):
    """``expand_batches`` without member bytes, for jobs that only count members or need their names."""
    return expand_batches(batches, with_data=False)
