"""Plain-Python readings of the day-document rules, used as a second opinion in tests.

They parse each document with the standard library and apply the rules one
file at a time; the Spark jobs must agree with them on every file.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

FIELDS = ("borough", "desc_crime", "desc_specificity", "jurisdiction")
FILE_RE = re.compile(r"(?:^|/)NYP_([0-9]{2})_([0-9]{2})_([0-9]{4})\.xml$")


def _day(year, month_text, day_text):
    if month_text is None or day_text is None:
        return None
    m, d = month_text.strip(" "), day_text.strip(" ")
    if not (re.fullmatch(r"[0-9]{1,2}", m) and re.fullmatch(r"[0-9]{1,2}", d)):
        return None
    try:
        return dt.date(year, int(m), int(d))
    except ValueError:
        return None


def _text(el):
    return "".join(el.itertext())


def parse(content):
    try:
        return ET.fromstring(content.lstrip("﻿"))
    except ET.ParseError:
        return None


def check(content, year=2012):
    """(reason, header_date, n_crimes) of one document read by tag."""
    root = parse(content)
    if root is None:
        return "malformed", None, None
    crimes = [c for c in root if c.tag == "crime"]
    header = None
    for d in root:
        if d.tag == "date":
            jour = next((c for c in d if c.tag == "jour"), None)
            mois = next((c for c in d if c.tag == "mois"), None)
            if jour is not None and mois is not None:
                header = _day(year, _text(mois), _text(jour))
            break
    if root.tag != "resultats":
        return "root", header, len(crimes)
    if header is None:
        return "header", header, len(crimes)
    for c in crimes:
        tags = {x.tag for x in c}
        if not all(f in tags for f in FIELDS):
            return "field", header, len(crimes)
    return None, header, len(crimes)


def elements(content, year=2012):
    """[(position, date, borough, desc_crime, desc_specificity, jurisdiction)] of a valid document."""
    reason, header, _ = check(content, year)
    if reason is not None:
        return []
    root = parse(content)
    out = []
    for i, c in enumerate([c for c in root if c.tag == "crime"], start=1):
        values = {}
        for x in c:
            values.setdefault(x.tag, _text(x))
        out.append((i, header, *[values[f] for f in FIELDS]))
    return out


def positional_elements(content, year=2012):
    """Rows of a document read by position, or [] when it is invalid that way."""
    root = parse(content)
    if root is None:
        return []
    children = list(root)
    first_crime = next((i for i, c in enumerate(children) if c.tag == "crime"), len(children))
    header_at = next((i for i, c in enumerate(children) if c.tag == "date"), None)
    if header_at is None or header_at > first_crime:
        return []
    head = list(children[header_at])
    if len(head) < 2:
        return []
    day = _day(year, _text(head[1]), _text(head[0]))
    if day is None:
        return []
    crimes = [c for c in children if c.tag == "crime"]
    if any(len(list(c)) < 4 for c in crimes):
        return []
    return [(i, day, *[_text(x) for x in list(c)[:4]]) for i, c in enumerate(crimes, start=1)]


def file_day(path):
    m = FILE_RE.search(path)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
