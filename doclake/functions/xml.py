"""XML document helpers: the declared schema, root test and inline-markup removal.

Spark's ``from_xml`` is used for parsing.  Two of its behaviours need help:

* it does not check the name of the root element, so ``is_document`` tests it
  with a regular expression over the prologue;
* mixed content such as ``CO<sub>2</sub> trap`` comes back as raw markup or in part, so
  titles and paragraphs are reduced to their plain text before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT_TAG = "questel-patent-document"

# Elements whose text is read; any markup inside them belongs to that text.
TEXT_ELEMENTS = ("invention-title", "p", "title", "name")

CORRUPT_FIELD = "_corrupt_record"


def _text_struct(*attributes: str) -> T.StructType:
    fields = [T.StructField("_VALUE", T.StringType())]
    fields += [T.StructField(f"_{a}", T.StringType()) for a in attributes]
    return T.StructType(fields)


TITLE_TYPE = _text_struct("format", "id", "lang")

ABSTRACT_TYPE = T.StructType(
    [T.StructField("_lang", T.StringType()), T.StructField("p", T.ArrayType(T.StringType()))]
)

MATH_TYPE = T.StructType([T.StructField("title", T.ArrayType(T.StringType()))])
MATHS_TYPE = T.StructType([T.StructField("math", T.ArrayType(MATH_TYPE))])
HEADING_TYPE = T.StructType([T.StructField("maths", T.ArrayType(MATHS_TYPE))])

GRANT_DATE_TYPE = T.StructType(
    [
        T.StructField(
            "publication-of-grant-date",
            T.StructType([T.StructField("date", T.StringType())]),
        )
    ]
)


def _repeated(*path: str) -> T.StructType:
    """Elements below one another, each of which may repeat; the last one is text."""
    inner = T.StringType() if len(path) == 1 else _repeated(*path[1:])
    return T.StructType([T.StructField(path[0], T.ArrayType(inner))])


PARTIES_TYPE = _repeated("applicants", "applicant", "name")

# Only the paths the jobs read are declared: from_xml keeps its whole schema, so a
# narrow schema is what prunes parsing work.  Repeated elements are always arrays
# (a single element then parses as a one-item array); dates and ids stay strings.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_lang", T.StringType()),
        T.StructField(
            "bibliographic-data",
            T.StructType(
                [
                    T.StructField("invention-title", T.ArrayType(TITLE_TYPE)),
                    T.StructField("dates-of-public-availability", GRANT_DATE_TYPE),
                    T.StructField("parties", T.ArrayType(PARTIES_TYPE)),
                ]
            ),
        ),
        T.StructField("abstract", T.ArrayType(ABSTRACT_TYPE)),
        T.StructField(
            "description",
            T.StructType([T.StructField("heading", T.ArrayType(HEADING_TYPE))]),
        ),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


# XML declaration, processing instructions, comments and DOCTYPE before the root.
PROLOGUE_PATTERN = r"(?s)^\x{FEFF}?\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>\[]*(?:\[.*?\])?\s*>\s*)*"


def root_pattern(root_tag: str = ROOT_TAG) -> str:
    """Regex: optional BOM, XML declaration, comments and DOCTYPE, then the root tag."""
    return PROLOGUE_PATTERN + "<" + root_tag.replace("-", r"\-") + r"[\s/>]"


def has_root(xml: Column, root_tag: str = ROOT_TAG) -> Column:
    """The text is one root element, with only comments and white space around it.

    ``from_xml`` stops reading at the end of the root element, so content after it, which
    makes the text not well-formed, is caught here: the root's end tag must be the only one
    and the last tag, or the root is empty and all there is.
    """
    name = root_tag.replace("-", r"\-")
    after = r"\s*(?:<!--(?:(?!-->).)*-->\s*|<\?(?:(?!\?>).)*\?>\s*)*\z"
    end = F.substring_index(xml, f"</{root_tag}", -1)
    closed = end.rlike(r"(?s)^\s*>" + after) & (F.size(F.split(xml, f"</{name}\\s*>", 3)) == 2)
    empty = xml.rlike(PROLOGUE_PATTERN + "<" + name + r"(?:\s[^<>]*)?/>" + after)
    return xml.rlike(root_pattern(root_tag)) & F.when(F.contains(xml, F.lit(f"</{root_tag}")), closed).otherwise(empty)


def plain_text(xml: Column, elements: tuple[str, ...] = TEXT_ELEMENTS) -> Column:
    """The document with the content of ``elements`` reduced to its text.

    Tags and comments inside them go, whatever their names; CDATA sections become
    ordinary escaped text.  Everything else stays as it is.
    """
    names = "|".join(e.replace("-", r"\-") for e in elements)
    whole = rf"(?s)^(<[^<>]*[^<>/]>)(.*?)(</(?:{names})\s*>.*)$"
    tokens = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<[^<>]*>|[^<]+"

    def text_of(token: Column) -> Column:
        data = F.regexp_replace(token, r"(?s)^<!\[CDATA\[|\]\]>$", "")
        escaped = F.replace(F.replace(data, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
        return F.when(token.startswith("<![CDATA["), escaped).when(token.startswith("<"), "").otherwise(token)

    def reduced(part: Column) -> Column:
        inner = F.regexp_extract(part, whole, 2)
        text = F.array_join(F.transform(F.regexp_extract_all(inner, F.lit(tokens), F.lit(0)), text_of), "")
        joined = F.concat(F.regexp_extract(part, whole, 1), text, F.regexp_extract(part, whole, 3))
        return F.when(F.contains(inner, F.lit("<")), joined).otherwise(part)

    return F.array_join(F.transform(F.split(xml, rf"(?=<(?:{names})[\s>])"), reduced), "")


def parse_document(xml: Column, schema: T.StructType = DOCUMENT_SCHEMA) -> Column:
    """``from_xml`` in permissive mode with the declared schema, over the plain text."""
    return F.from_xml(plain_text(xml), schema, XML_OPTIONS)


def is_well_formed(xml: Column) -> Column:
    """Whether the untouched text parses up to the end of its root element (true for null)."""
    parsed = F.from_xml(xml, T.StructType([T.StructField(CORRUPT_FIELD, T.StringType())]), XML_OPTIONS)
    return parsed[CORRUPT_FIELD].isNull()
