"""Brute-force Python statements of the document rules, used as test oracles.

They follow the rules line by line with ElementTree and plain loops, sharing no
code with the Spark implementation.
"""

from __future__ import annotations

import datetime
import re
import xml.etree.ElementTree as ET

WS = " \t\n\r\x0b\x0c"
ROOT = "questel-patent-document"


def clean(s):
    if s is None:
        return None
    s = s.strip(WS)
    return s or None


def text(e):
    return clean("".join(e.itertext())) if e is not None else None


def year(d):
    if d is None or not re.fullmatch(r"[0-9]{8}", d):
        return None
    try:
        return datetime.date(int(d[:4]), int(d[4:6]), int(d[6:])).year
    except ValueError:
        return None


def parse(x):
    if x is None:
        return None
    try:
        root = ET.fromstring(x)
    except ET.ParseError:
        return None
    return root if root.tag == ROOT else None


def distinct(rows):
    best = {}
    for fp, fn, x in rows:
        k = (fp, fn)
        if k not in best:
            best[k] = x
        elif x is not None and (best[k] is None or x > best[k]):
            best[k] = x
    return best


def silver(rows):
    out = {}
    for (fp, fn), x in distinct(rows).items():
        root = parse(x)
        if root is None:
            reason = "archive_error" if (fn == "Error" and x == "") else "undecodable" if x is None else "corrupt"
            out[(fp, fn)] = (None, None, None, None, False, reason)
            continue
        titles = root.findall("bibliographic-data/invention-title")
        en = [t for t in titles if t.get("lang") == "en"]
        title = text(en[0]) if en else (text(titles[0]) if titles else None)
        abstracts = [a for a in root.findall("abstract") if a.get("lang") == "en"]
        abstract = None
        if abstracts:
            paragraphs = [text(p) for p in abstracts[0].findall("p")]
            abstract = " ".join(p for p in paragraphs if p) or None
        grant = text(root.find("bibliographic-data/dates-of-public-availability/publication-of-grant-date/date"))
        qualified = bool(abstracts) and bool(en)
        reason = None if qualified else ("no_english_abstract" if not abstracts else "no_english_title")
        out[(fp, fn)] = (title, abstract, grant, year(grant), qualified, reason)
    return out


WORD = re.compile(r"[^\W_]+")


def words(s):
    """Lower-cased maximal runs of letters and digits."""
    return WORD.findall(s.lower()) if s else []


def documents(rows):
    """{(file_path, filename): (root element or None, value)} over distinct pairs."""
    return {k: (parse(x), x) for k, x in distinct(rows).items()}


def titles_of(root):
    return root.findall("bibliographic-data/invention-title")


def abstract_text(a):
    paragraphs = [text(p) for p in a.findall("p")]
    return " ".join(p for p in paragraphs if p) or None


def strict_day(d):
    if d is None or not re.fullmatch(r"[0-9]{8}", d):
        return None
    try:
        return datetime.date(int(d[:4]), int(d[4:6]), int(d[6:]))
    except ValueError:
        return None


def region(filename):
    return filename.split("/")[-1][:2]
