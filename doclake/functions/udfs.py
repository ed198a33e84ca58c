"""Python entry points for custom selection logic: scalar UDF, pandas UDF and a UDTF.

The jobs use the native column functions (``functions.languages``); these exist
for users who need to plug their own Python rule in.  Each default rule agrees
with ``languages.title_by_language``: the text of the first title tagged exactly
``lang``, else the first title's text, trimmed, empty as null.  The pandas form
moves whole Arrow batches per call; the row-at-a-time form is the slowest path.

``ArchiveMembers`` is the archive reader as a table function, usable from SQL
with a ``LATERAL`` join::

    spark.udtf.register("archive_members", ArchiveMembers)
    spark.sql("SELECT a.path, m.* FROM archives a, LATERAL archive_members(a.content) m")
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from doclake.sources import tar_reader

# Shipped by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(tar_reader)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = " \t\n\r\x0b\x0c"


def pick_title(titles, lang: str = "en") -> str | None:
    """Plain-Python title rule over a list of title structs (``_lang``, ``_VALUE``)."""
    if not titles:
        return None
    chosen = next((t for t in titles if t is not None and t["_lang"] == lang), None)
    entry = chosen if chosen is not None else titles[0]
    if entry is None or entry["_VALUE"] is None:
        return None
    text = entry["_VALUE"].strip(_WS)
    return text or None


def title_udf(lang: str = "en"):
    """Row-at-a-time Python UDF: ``array<struct<..., _lang, _VALUE>> -> string``."""
    return F.udf(lambda titles: pick_title(titles, lang), "string")


def title_pandas_udf(lang: str = "en"):
    """Arrow-batched iterator pandas UDF with the same rule."""

    @F.pandas_udf("string")
    def title(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for titles in batches:
            yield titles.map(lambda arr: None if arr is None else pick_title(list(arr), lang))

    return title


@udtf(returnType="filename string, content binary, member_bytes bigint, failed boolean")
class ArchiveMembers:
    """One row per regular member of a tar archive; a final ``failed`` row on damage."""

    def eval(self, content: bytes):
        for name, data, size in tar_reader.iter_members(bytes(content or b"")):
            if name is None:
                yield None, None, None, True
            else:
                yield name, data, size, False
