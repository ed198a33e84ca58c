"""Task functions for one plain tar file that is read in several places at once.

``index_batches`` walks the headers and jumps over the contents, so it reads little of even a very
large file; ``read_batches`` then fetches the contents of any members by their place.
"""

from __future__ import annotations

import tarfile

from doclake.sources.tar_reader import FLUSH_BYTES, FLUSH_ROWS, READ_ERRORS, StrictInfo, printable

INDEX_SCHEMA = "path string, position long, filename string, start long, member_bytes long"
MEMBER_SCHEMA = "path string, position long, record string, filename string, content binary, member_bytes long"


def open_file(path: str):
    """A file at any storage that Arrow knows, opened for reading at any place."""
    from pyarrow import fs

    local = path.removeprefix("file:")
    if local.startswith("/"):
        return fs.LocalFileSystem().open_input_file("/" + local.lstrip("/"))
    storage, name = fs.FileSystem.from_uri(path)
    return storage.open_input_file(name)


def members(file):
    """``(filename, start, size)`` of each regular member; ``(None, None, 0)`` last if the archive is damaged.

    A member whose bytes aren't all there is left out, like everything behind it.
    """
    end = file.size()
    try:
        with tarfile.open(fileobj=file, mode="r:", tarinfo=StrictInfo) as archive:
            while info := archive.next():
                archive.members.clear()  # it would keep every header
                if info.isfile():
                    if info.offset_data + info.size > end:
                        raise tarfile.ReadError("cut member")
                    yield printable(info.name), info.offset_data, info.size
    except READ_ERRORS:
        yield None, None, 0


def _flush(rows: list[tuple], names: list[str], types):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def index_batches(batches):
    """Files ``path`` -> where each regular member lies, counted from 1."""
    import pyarrow as pa

    names, types = ["path", "position", "filename", "start", "member_bytes"], [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = []
            with open_file(path) as file:
                for position, member in enumerate(members(file), 1):
                    rows.append((path, position, *member))
                    if len(rows) == FLUSH_ROWS:
                        yield _flush(rows, names, types)
                        rows = []
            if rows:
                yield _flush(rows, names, types)


def read_batches(batches):
    """Rows of the index -> the members with their bytes; a row without a ``start`` is an error."""
    import pyarrow as pa

    names = ["path", "position", "record", "filename", "content", "member_bytes"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64()]
    opened, file = None, None
    rows, held = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            path, start, size = row["path"], row["start"], row["member_bytes"]
            if start is None:
                rows.append((path, row["position"], "error", "Error", None, 0))
                continue
            if path != opened:
                opened, file = path, open_file(path)
            file.seek(start)
            rows.append((path, row["position"], "member", row["filename"], file.read(size), size))
            held += size
            if held >= FLUSH_BYTES or len(rows) >= FLUSH_ROWS:
                yield _flush(rows, names, types)
                rows, held = [], 0
    if rows:
        yield _flush(rows, names, types)
