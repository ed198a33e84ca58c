"""Profiling raw XML before declaring a schema: paths, types and what new deliveries change."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclake.operators.versions import delivery_rank
from doclake.sources import tar_ranges, tar_reader, xml_paths

for module in (xml_paths, tar_ranges, tar_reader):
    cloudpickle.register_pickle_by_value(module)


def document_paths(parsed: DataFrame, *keep: Column) -> DataFrame:
    """``keep``, ``path``, ``occurrences``, ``data_type`` and ``repeated`` of each path of every document.

    ``parsed`` is the output of ``documents.documents``; only documents count.
    """
    docs = parsed.where("is_document").select(*keep, F.col("xml_value").alias("xml"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.drop("xml").schema)
    return docs.mapInArrow(xml_paths.path_batches, kept + xml_paths.PATHS_SCHEMA)


def path_profile(parsed: DataFrame) -> DataFrame:
    """Documents containing each element/attribute path, and its total occurrences.

    Inline elements are listed like all others.  Python yields one
    row per (document, path); the sum and count run as a grouped aggregate.
    """
    return document_paths(parsed).groupBy("path").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("occurrences").cast("bigint").alias("occurrences")
    )


def merged_paths(parsed: DataFrame) -> DataFrame:
    """``path``, common ``data_type`` and ``repeated`` over all documents: a schema as rows.

    Each document tells what it holds, and a grouped aggregate picks what covers them all.  A
    path without text anywhere has no type.
    """
    # Types are named so that the greater name covers the smaller one.
    return document_paths(parsed).groupBy("path").agg(
        F.max("data_type").alias("data_type"), F.max("repeated").alias("repeated")
    )


def nested_schema(merged: DataFrame) -> T.StructType:
    """The rows of ``merged_paths`` as the schema with which ``from_xml`` reads the documents.

    Paths are as many as the documents have kinds of elements and attributes, so they fit into the
    driver.  Attributes start with ``_``; the text of an element that has attributes or children is ``_VALUE``.
    """
    types = {"bigint": T.LongType()}
    inner: dict[str, list] = {}
    for path, data_type, repeated in sorted(merged.select("path", "data_type", "repeated").collect()):
        parent, _, name = path.rpartition("/")
        inner.setdefault(parent, []).append((path, name, types.get(data_type, T.StringType()), data_type, repeated))

    def fields_of(parent: str) -> T.StructType:
        fields = []
        for path, name, kind, data_type, repeated in inner.get(parent, []):
            if path in inner:
                own = fields_of(path)
                kind = T.StructType([T.StructField("_VALUE", kind), *own.fields]) if data_type else own
            name = f"_{name[1:]}" if name.startswith("@") else name
            fields.append(T.StructField(name, T.ArrayType(kind) if repeated else kind))
        return T.StructType(fields)

    roots = fields_of("").fields
    return roots[0].dataType if roots and isinstance(roots[0].dataType, T.StructType) else T.StructType(roots)


def schema_table(merged: DataFrame) -> DataFrame:
    """``path`` and ``type`` of every path; an element with attributes or children is a ``struct``."""
    inner = merged.where(F.contains("path", F.lit("/")))
    parents = inner.select(F.regexp_replace("path", "/[^/]*$", "").alias("path"), F.lit(True).alias("nested"))
    found = merged.join(parents.distinct(), "path", "left")
    own = F.when(F.col("nested"), "struct").otherwise(F.coalesce("data_type", F.lit("string")))
    return found.select("path", F.when(F.col("repeated"), F.concat(F.lit("array<"), own, F.lit(">"))).otherwise(own).alias("type"))


def delivery_changes(parsed: DataFrame) -> DataFrame:
    """What each delivery's XML adds to the deliveries before it.

    One row for each delivery and path in it.  ``change`` is ``new`` for a path that no earlier delivery has, and
    ``wider`` if its type or its repetition goes beyond all earlier ones together.  Documents without
    a delivery week come first, as the delivery ``''``.
    """
    per_doc = document_paths(parsed, delivery_rank(F.col("file_path")).alias("rank"))
    found = per_doc.groupBy("rank", "path").agg(F.max("data_type").alias("data_type"), F.max("repeated").alias("repeated"))
    earlier = Window.partitionBy("path").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    had_type, had_repeated = F.max("data_type").over(earlier), F.max("repeated").over(earlier)
    wider_type = F.col("data_type").isNotNull() & (had_type.isNull() | (F.col("data_type") > had_type))
    change = F.when(had_repeated.isNull(), "new").when(wider_type | (F.col("repeated") & ~had_repeated), "wider")
    week = F.format_string("%04dwk%02d", F.floor(F.col("rank") / 100), F.col("rank") % 100)
    return found.select(
        F.when(F.col("rank") < 0, "").otherwise(week).alias("delivery"), "path", "data_type", "repeated", change.alias("change")
    )
