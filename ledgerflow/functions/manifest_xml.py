"""Read the report entries of a filing's report manifest (``FilingSummary.xml``).

A small per-document helper run inside ``mapInArrow`` tasks. It uses the
standard library's XML parser, which refuses documents that are not
well-formed (a manifest cut off mid-file), so such a document yields no
entries and is reported as malformed instead.

Report elements are taken in document order at any depth, with tag names
matched ignoring case and namespaces. Each entry carries the text of its
first ``ShortName``, ``HtmlFileName`` and ``XmlFileName`` descendants (None
when absent).
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

MALFORMED = "malformed"
OK = "ok"


def _local(tag) -> str:
    if not isinstance(tag, str):
        return ""
    return tag.rsplit("}", 1)[-1].lower()


def _first_text(element: ET.Element, name: str) -> str | None:
    for child in element.iter():
        if child is not element and _local(child.tag) == name:
            return child.text if child.text is not None else ""
    return None


def report_entries(document: str | None):
    """(status, entries) where entries are (short_name, html_name, xml_name)."""
    if document is None:
        return MALFORMED, []
    try:
        root = ET.fromstring(document)
    except ET.ParseError:
        return MALFORMED, []
    entries = []
    for element in root.iter():
        if _local(element.tag) == "report":
            entries.append((_first_text(element, "shortname"),
                            _first_text(element, "htmlfilename"),
                            _first_text(element, "xmlfilename")))
    return OK, entries
