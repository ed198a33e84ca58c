"""What one XML document holds, for ``DataFrame.mapInArrow``: its paths, or its row elements.

The per-document work is a small ElementTree walk; all counting and merging across
documents runs in Spark.  Imports only what can be shipped to executors by value.
"""

from __future__ import annotations

import codecs
import io
import re
import xml.etree.ElementTree as ET
from collections import Counter

from doclake.sources.tar_ranges import open_file

PATHS_SCHEMA = "path string, occurrences bigint, data_type string, repeated boolean"
ROWS_SCHEMA = "position bigint, xml_value string"

# Files are read in parts of this size, and output batches end at these many characters or rows.
PART_BYTES = 1 << 20
FLUSH_CHARS = 8 << 20
FLUSH_ROWS = 4096
# The paths of so many documents are held at once; each has dozens.
DOCUMENTS = 200

# A number written plainly: no plus sign, leading zeros or negative zero.
INTEGER = re.compile(r"0|-?[1-9][0-9]{0,18}")


def text_type(text: str) -> str | None:
    """``bigint`` for a plainly written 64-bit integer, ``string`` for other text, None for blank text."""
    text = text.strip()
    if not text:
        return None
    return "bigint" if INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63 else "string"


def document_paths(text: str) -> dict[str, list]:
    """``[occurrences, type, repeated]`` of each ``a/b/c`` element and ``a/b/@attr`` attribute path.

    The type covers all text that stands directly in the elements; ``string`` covers all types.  A path
    is repeated if one parent has it more than once.
    """
    found: dict[str, list] = {}

    def add(path: str, value: str) -> None:
        entry, kind = found.setdefault(path, [0, None, False]), text_type(value)
        entry[0] += 1
        entry[1] = max(filter(None, (entry[1], kind)), default=None)

    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return found
    stack = [(root, root.tag)]
    while stack:
        elem, path = stack.pop()
        add(path, "".join([elem.text or "", *[child.tail or "" for child in elem]]))
        for name, value in elem.attrib.items():
            add(f"{path}/@{name}", value)
        stack += [(child, f"{path}/{child.tag}") for child in elem]
        for tag, n in Counter(child.tag for child in elem).items():
            if n > 1:
                found.setdefault(f"{path}/{tag}", [0, None, False])[2] = True
    return found


def path_batches(batches):
    """mapInArrow body: column ``xml`` -> one row for each document and path; other columns are repeated."""
    import pyarrow as pa

    kinds = (pa.string(), pa.int64(), pa.string(), pa.bool_())
    for whole in batches:
        for start in range(0, whole.num_rows, DOCUMENTS):
            batch = whole.slice(start, DOCUMENTS)
            others = [name for name in batch.schema.names if name != "xml"]
            taken, rows = [], []
            for i, text in enumerate(batch.column("xml")):
                for path, entry in document_paths(text.as_py()).items() if text.is_valid else ():
                    taken.append(i)
                    rows.append((path, *entry))
            columns = [batch.column(name).take(pa.array(taken, pa.int64())) for name in others]
            columns += [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "path", "occurrences", "data_type", "repeated"])


def text_parts(file):
    """The text of an open UTF-8 file from its start, a part at a time."""
    file.seek(0)
    decoder = codecs.getincrementaldecoder("utf-8-sig")()
    while data := file.read(PART_BYTES):
        yield decoder.decode(data)
    yield decoder.decode(b"", final=True)


def is_well_formed(file) -> bool:
    """Whether all of an open file is well-formed XML; builds no tree."""
    parser = ET.XMLParser(target=object())
    try:
        for text in text_parts(file):
            parser.feed(text)
        parser.close()
    except (ET.ParseError, UnicodeDecodeError):
        return False
    return True


def row_elements(file, row_tag: str):
    """The elements named ``row_tag`` at any depth of a well-formed file, each as a document of its own.

    One inside another is part of that one.  What has been given or stands outside is dropped from
    the tree, so memory doesn't grow with the file.
    """
    parser, parents, row = ET.XMLPullParser(("start", "end")), [], None
    for text in text_parts(file):
        parser.feed(text)
        for event, elem in parser.read_events():
            if event == "start":
                row = elem if row is None and elem.tag == row_tag else row
                parents.append(elem)
                continue
            parents.pop()
            if elem is row:
                elem.tail, row = None, None
                yield ET.tostring(elem, encoding="unicode")
            if row is None and parents:
                parents[-1].remove(elem)


def row_batches(row_tag: str):
    """mapInArrow body: files ``place`` -> their row elements, counted from 1; position 0 marks a broken file."""

    def rows_of(place):
        with open_file(place) as opened:
            # A small file is fetched once; a large one is read once to check it and once for its rows.
            file = io.BytesIO(opened.read()) if opened.size() <= PART_BYTES else opened
            if is_well_formed(file):
                yield from enumerate(row_elements(file, row_tag), 1)
            else:
                yield 0, None

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            others = [name for name in batch.schema.names if name != "place"]
            taken, rows, held = [], [], 0

            def flush():
                columns = [batch.column(name).take(pa.array(taken, pa.int64())) for name in others]
                columns += [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())]
                return pa.RecordBatch.from_arrays(columns, names=[*others, "position", "xml_value"])

            for i, place in enumerate(batch.column("place").to_pylist()):
                for row in rows_of(place):
                    taken.append(i)
                    rows.append(row)
                    held += len(row[1] or "")
                    if held >= FLUSH_CHARS or len(rows) >= FLUSH_ROWS:
                        yield flush()
                        taken, rows, held = [], [], 0
            if rows:
                yield flush()

    return run
